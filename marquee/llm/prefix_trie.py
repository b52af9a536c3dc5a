"""The trie of conversation beginnings, found by digests of whole blocks of turns.

Conversations that begin with the same turns share a path from the root. They are
first grouped by the digests of successive blocks of a few turns: a block that many
conversations have is one row from then on, whatever their number. Single turns
count only inside distinct blocks, and only blocks that follow the same beginning
and differ are grouped again, turn by turn, to find where they part.

The digest of a beginning is an exclusive-or over its turns, each hashed with its
place, in two lanes of 64 bits. It can be summed up in any order, so a conversation
of any length is spread over tasks.

Totals over a subtree need no walk through the levels. Every node is named after the
smallest conversation that begins with it, its owner. A conversation owns the end of
its path, from some depth on, so what lies below a node is a sum over the
conversations that pass it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import attach, checkpointed
from marquee.operators.ranking import global_rank

#: The two lanes of a beginning's digest.
LANES = ("one", "two")


def turn_positions(turns: DataFrame, tie: list[str]) -> DataFrame:
    """``turns`` with ``depth``: their place from 1 in their conversation, by ``turn`` (null first), then ``tie``.

    Rows are numbered over sorted ranges, so a long conversation is no single task's work.
    """
    ranked = global_rank(turns, [F.col("conv_id").asc(), F.col("turn").asc_nulls_first(), *map(F.col, tie)], "_rank")
    firsts = checkpointed(ranked.groupBy("conv_id").agg(F.min("_rank").alias("_first"), F.count("*").alias("_n")))
    placed = attach(ranked, firsts, ["conv_id"], size="_n", spread="_rank")
    return placed.withColumn("depth", F.col("_rank") - F.col("_first") + 1).drop("_rank", "_first", "_n")


def _before(blocks: DataFrame, fan_out: int = 64) -> DataFrame:
    """``blocks`` (``conv_id``, ``block`` and totals) with the totals of all earlier blocks as ``up_one``, ``up_two`` and ``up_chars``.

    No more than ``fan_out`` blocks of a conversation are summed up in one place; longer
    ones go up a level, where each run of blocks is one row.
    """
    totals = [F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"), F.sum("chars").alias("chars")]
    run = F.floor(F.col("block") / fan_out)
    earlier = Window.partitionBy("conv_id", "_run").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    here = blocks.withColumn("_run", run)
    sums = {f"up_{c}": F.coalesce(f(c).over(earlier), F.lit(0)) for c, f in (("one", F.bit_xor), ("two", F.bit_xor), ("chars", F.sum))}
    here = here.withColumns(sums)
    if (blocks.agg(F.max("block")).first()[0] or 0) < fan_out:
        return here.drop("_run")
    runs = checkpointed(blocks.groupBy("conv_id", run.alias("block")).agg(*totals))
    above = _before(runs, fan_out).select("conv_id", F.col("block").alias("_run"), *(F.col(c).alias(f"_{c}") for c in sums))
    joined = here.join(above, ["conv_id", "_run"])
    both = {f"up_{c}": F.col(f"up_{c}").bitwiseXOR(F.col(f"_up_{c}")) for c in LANES}
    return joined.withColumns(both | {"up_chars": F.col("up_chars") + F.col("_up_chars")}).select(*blocks.columns, *sums)


def _turn_nodes(blocks: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """One row per node from distinct blocks: owner, digests, the turn's length, members, and ``sums`` over its blocks.

    In ``sums``, ``i`` is the turn's place in its block. Only blocks with siblings are grouped turn by turn.
    """
    key = ["depth", *LANES]
    siblings = blocks.groupBy("block", "up_one", "up_two").agg(F.count("*").alias("_n"), F.min(F.struct(*LANES)).alias("_only"))
    alone = siblings.where("_n = 1").select("block", "_only.*", F.lit(True).alias("_alone"))
    marked = blocks.withColumnsRenamed({c: f"to_{c}" for c in LANES}).join(
        alone.withColumnsRenamed({c: f"to_{c}" for c in LANES}), ["block", "to_one", "to_two"], "left"
    )

    def digest(lane: str, count: str) -> Column:
        return F.expr(f"aggregate(slice(turns, 1, {count}), up_{lane}, (h, t) -> h ^ t.{lane})")

    turns = marked.withColumn("i", F.explode(F.sequence(F.lit(1), F.size("turns")))).select(
        "_alone",
        F.expr("turns[i - 1].depth").alias("depth"),
        *(digest(lane, "i").alias(lane) for lane in LANES),
        *(digest(lane, "i - 1").alias(f"parent_{lane}") for lane in LANES),
        F.expr("turns[i - 1].chars").alias("chars"),
        "conv_id",
        "n_convs",
        *(value.alias(name) for name, value in sums.items()),
    )
    single = turns.where("_alone").drop("_alone")
    same = [F.min(c).alias(c) for c in ("parent_one", "parent_two", "chars", "conv_id")]
    parted = turns.where("_alone is null").groupBy(*key).agg(*same, *(F.sum(c).alias(c) for c in ("n_convs", *sums)))
    return single.unionByName(parted)


def _root(totals: DataFrame) -> DataFrame:
    """The node without turns, unless there are no conversations; nobody reads its parent's digest."""
    zero = F.lit(0).cast("bigint")
    return totals.where("n_convs > 0").select("*", *(zero.alias(c) for c in ("depth", *LANES, "parent_one", "parent_two", "chars")))


def _joined_hashes(ends: DataFrame, width: int = 4096) -> DataFrame:
    """``n_ends`` and ``ends_sha256`` per node: the hash of all ``conv_id`` that end there, ascending, joined by commas.

    Ids of one range of ``width`` are joined first; one task then reads a node's pieces in order and holds one at a time.
    """
    key = ["depth", *LANES]
    pieces = ends.groupBy(*key, F.floor(F.col("conv_id") / width).alias("piece")).agg(
        F.count("*").alias("n"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, count, digest = None, 0, None
        for batch in batches:
            done = []
            for *node, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == now:
                    digest.update(b"," + ids.encode())
                    count += n
                    continue
                if now:
                    done.append((*now, count, digest.hexdigest()))
                now, count, digest = node, n, hashlib.sha256(ids.encode())
            yield _rows(done)
        if now:
            yield _rows([(*now, count, digest.hexdigest())])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 4 + [pa.string()]
        return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names=[*key, "n_ends", "ends_sha256"])

    order = pieces.repartition(*key).sortWithinPartitions(*key, "piece").select(*key, "n", "ids")
    return order.mapInArrow(hashed, "depth bigint, one bigint, two bigint, n_ends bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, block_turns: int = 4) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest member; ``depth`` the number of turns; ``parent_conv_id`` names the parent (null for
    the root); ``n_convs`` counts members, ``n_children`` and ``n_leaves`` nodes below. ``saved_tokens`` is what
    sharing saves in the subtree: the characters of each node's last text for every member but one.
    ``ends_sha256`` is the hash of the members without further turns.

    Turns are ordered by ``turn``, null first; equal ones by role, then by a hash of the text. Null roles and texts
    count as empty. ``ids`` (``conv_id``) adds conversations that may have no turns. Rows without ``conv_id`` belong to
    no conversation and are left out. No conversations give no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"), F.length(text).cast("bigint").alias("chars"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"),
    )
    placed = turn_positions(rows, ["role", "a", "b"])
    tagged = checkpointed(placed.select("conv_id", "depth", "chars", F.xxhash64("depth", "a", "b").alias("one"), F.xxhash64("b", "a", "depth").alias("two")))

    totals = [F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"), F.sum("chars").alias("chars")]
    convs = tagged.groupBy("conv_id").agg(F.max("depth").alias("depth"), *totals)
    if ids is not None:
        known = ids.where("conv_id is not null").select(F.col("conv_id").cast("bigint")).distinct()
        convs = known.join(convs, "conv_id", "full_outer").fillna(0)
    convs = checkpointed(convs)
    ends = checkpointed(_joined_hashes(convs.select("conv_id", "depth", *LANES)))
    root = _root(convs.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")))

    of_turn = F.sort_array(F.collect_list(F.struct("depth", *LANES, "chars"))).alias("turns")
    blocks = tagged.groupBy("conv_id", F.floor((F.col("depth") - 1) / block_turns).alias("block")).agg(of_turn, *totals)
    blocks = _before(checkpointed(blocks))
    blocks = checkpointed(blocks.withColumns({c: F.col(c).bitwiseXOR(F.col(f"up_{c}")) for c in LANES}))
    block = ["block", "up_one", "up_two", *LANES]
    same_turns = F.min("turns").alias("turns")

    # First the owners: which node of its path is the first that each conversation gives its name to.
    distinct = blocks.groupBy(*block).agg(same_turns, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    named = _turn_nodes(checkpointed(distinct), {}).unionByName(root).join(ends, ["depth", *LANES], "left")
    childless = F.col("n_convs") == F.coalesce("n_ends", F.lit(0))
    owners = named.groupBy("conv_id").agg(
        F.min("depth").alias("owns_from"), F.sum("chars").alias("owned_chars"), F.max(childless.cast("bigint")).alias("leaf")
    )
    about = convs.select("conv_id", F.col("depth").alias("n_turns"), F.col("chars").alias("all_chars")).join(owners, "conv_id", "left")
    about = checkpointed(about.fillna(0, ["owned_chars", "leaf"]))

    # Then what lies below every block, as a sum over its conversations.
    passing = attach(blocks, about, ["conv_id"], size="n_turns", spread="block")
    last = F.element_at("turns", -1)["depth"]
    rest = F.col("all_chars") - F.col("up_chars") - F.expr("aggregate(turns, 0L, (s, t) -> s + t.chars)")
    owns_next = F.coalesce(F.col("owns_from") <= last + 1, F.lit(False))
    below = passing.groupBy(*block).agg(
        same_turns,
        F.min(F.struct("conv_id", "owns_from")).alias("owner"),
        F.count("*").alias("n_convs"),
        F.sum(F.when(owns_next, 0).otherwise(rest - F.col("owned_chars"))).alias("saved_below"),
        F.sum("leaf").alias("leaves"),
        F.sum((owns_next & (F.col("n_turns") > last)).cast("bigint")).alias("next"),
    )
    below = checkpointed(below.select("*", "owner.*").drop("owner"))
    saved = F.expr("saved_below + aggregate(slice(turns, i, size(turns)), 0L, (s, t) -> s + t.chars * (n_convs - if(t.depth >= owns_from, 1, 0)))")
    children = F.expr("if(i = size(turns), next, if(turns[i].depth >= owns_from, 1L, 0L))")
    nodes = _turn_nodes(below, {"saved_tokens": saved, "n_leaves": F.col("leaves"), "n_children": children})
    whole = about.agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.sum(F.col("all_chars") - F.col("owned_chars")).alias("saved_tokens"),
        F.sum("leaf").alias("n_leaves"),
        F.sum((F.coalesce(F.col("owns_from") <= 1, F.lit(False)) & (F.col("n_turns") > 0)).cast("bigint")).alias("n_children"),
    )
    nodes = checkpointed(nodes.unionByName(_root(whole)).join(ends.drop("n_ends"), ["depth", *LANES], "left"))

    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("one").alias("parent_one"), F.col("two").alias("parent_two"),
        F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_children"),
    )
    linked = attach(nodes, parents, ["depth", "parent_one", "parent_two"], size="_children", spread="conv_id")
    return linked.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
