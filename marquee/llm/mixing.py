"""A mix of sources with target weights, apportioned by highest quotients.

Targets share the size of the whole corpus by weight. A source gives at most
``max_repeats`` times what it has; the excess goes to the others by weight.

The mix is dealt in blocks of ``block_words`` words by the Sainte-Lague method:
the next block goes to the source with the highest ``target / (2 * blocks + 1)``.
Each source's blocks are then dealt to its shards by the same method, in
proportion to their words, which gives an integer quota per shard. A shard fills
its quota from its documents in a seeded order, whole rounds first, so at most
one document of a shard is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import WHITE_SPACE, WORD, attach, checkpointed, numbered


def source_targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to ``sources`` (one row per ``source`` with ``source_size``).

    Sources take ``weights`` in turn, by code point with null last. A limited
    source takes all it may; every other takes the same amount per weight.
    """
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))) + 1
    s = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
    s = s.withColumn("most", F.col("source_size") * F.lit(float(max_repeats))).withColumn("limit", F.col("most") / F.col("weight"))
    # If all sources before this one (by limit) are limited, the rest is shared at this level.
    before = Window.orderBy("limit", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    s = s.withColumn("level", level).withColumn("level", F.max(F.when(F.col("level") <= F.col("limit"), F.col("level"))).over(everything))
    return s.withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))).drop("weight", "most", "limit", "level")


def apportion(parties: DataFrame, group: Sequence[str], party: str, votes: str, seats: str, to: str) -> DataFrame:
    """Add ``to``: how many of its group's ``seats`` each party wins by highest quotients.

    A divisor that surely gives too few seats settles all but about one seat per
    party; only the quotients for the rest are ranked. Groups and parties are not null.
    """
    all_ = Window.partitionBy(*group)
    share = F.col(votes) / F.sum(votes).over(all_)
    n = F.count("*").over(all_)
    sure = F.greatest(F.floor(share * (F.col(seats) - n / 2) + 0.5), F.lit(0))
    p = parties.where(F.col(votes) > 0).select(*group, party, votes, seats, sure.alias("_sure"), (F.ceil(share * n).cast("int") + 1).alias("_more"))
    p = p.withColumn("_left", F.col(seats) - F.sum("_sure").over(all_)).withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_more"))))
    quotient = F.col(votes) / (2 * (F.col("_sure") + F.col("_k")) + 1)
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(quotient.desc(), party))
    won = p.withColumn("_won", (rank <= F.col("_left")).cast("bigint")).groupBy(*group, party)
    won = won.agg((F.first("_sure") + F.sum("_won")).cast("bigint").alias(to))
    return parties.join(won, [*group, party], "left").na.fill(0, [to])


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_words: int = 16,
    shard_rows: int = 100_000,
    seed: int = 1,
    row_col: str | None = None,
) -> DataFrame:
    """One row per document: identifier, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` words.

    Null and empty texts have no words and give none. A null source is a source
    like any other. Reruns give the same result.

    Where identifiers are null or repeated, ``row_col`` names a column of unique
    numbers that tells the rows apart. It is returned too.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = [] if row_col is None else [F.col(row_col).alias("_row"), F.xxhash64(text).alias("_text")]

    def drawn(number: int) -> Column:
        by_id = F.xxhash64("_id", F.lit(number))
        return F.when(F.col("_id").isNull(), F.xxhash64("_text", F.lit(number))).otherwise(by_id) if own else by_id

    rows = checkpointed(
        docs.select(
            *own,
            F.col(id_col).alias("_id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_key"),
            F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
        )
    )
    sources = rows.groupBy("_key", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    sources = source_targets(sources, weights, max_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("bigint")
    sources = checkpointed(apportion(sources.withColumn("_all", blocks), [], "_key", "target", "_all", "_blocks").drop("_all", "source"))

    spread = "_row" if own else "_id"
    rows = attach(rows, sources, ["_key"], size="_rows", spread=spread)
    rows = rows.withColumn("_shard", F.pmod(drawn(seed), F.ceil(F.col("_rows") / shard_rows)))
    held = rows.groupBy("_key", "_shard").agg(F.sum("size").alias("_words"), F.first("_blocks").alias("_blocks"), F.count("*").alias("_held"))
    quotas = checkpointed(apportion(held, ["_key"], "_shard", "_words", "_blocks", "_quota").drop("_blocks"))

    order = Window.partitionBy("_key", "_shard").orderBy(drawn(seed + 1), "_id", "size", *(["_text", "_row"] if own else []))
    rows = rows.withColumn("_end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = attach(rows, quotas, ["_key", "_shard"], size="_held", spread=spread)
    words = F.greatest("_words", F.lit(1))
    wanted = F.least(F.col("_quota") * block_words, F.col("_words") * max_repeats)
    cut = wanted % words
    part = F.least("_end", cut) - F.least(F.col("_end") - F.col("size"), cut)
    taken = F.floor(wanted / words) * F.col("size") + part
    key = [F.col("_row").alias(row_col)] if own else []
    return rows.select(*key, F.col("_id").alias(id_col), "source", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns, whatever these are called.

    Where the mix cuts a document, its last copy has only the first words.
    Every row has a decision of its own, also where identifiers are null or repeated.
    """
    rows = numbered(docs.select(F.struct("*").alias("doc")))
    narrow = rows.select("_row", *(F.col("doc")[c].alias(c) for c in dict.fromkeys((id_col, text_col, source_col))))
    taken = mix(narrow, id_col=id_col, text_col=text_col, source_col=source_col, row_col="_row", **options).where("taken > 0")
    rows = rows.join(taken.select("_row", F.col("size").alias("_size"), F.col("taken").alias("_taken")), "_row")
    copies = F.sequence(F.lit(0), (F.ceil(F.col("_taken") / F.col("_size")) - 1).cast("int"))
    rows = rows.withColumn("_copy", F.explode(copies)).withColumn("_left", (F.col("_taken") - F.col("_copy") * F.col("_size")).cast("int"))
    words = F.regexp_extract_all(F.col("doc")[text_col], F.lit(f"({WHITE_SPACE[:-1]}*{WORD})"), F.lit(1))
    text = F.when(F.col("_left") < F.col("_size"), F.array_join(F.slice(words, 1, F.col("_left")), "")).otherwise(F.col("doc")[text_col])
    return rows.select(*((text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns))
