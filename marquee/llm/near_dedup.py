"""Near-duplicate documents: one-permutation minhash, banded buckets, star-shaped candidates, exact checks.

A document is the set of its ``shingle_words``-word shingles, in lower case
(A to Z). Documents with equal sets are one node. One pass over the text hashes
every shingle once; the smallest hash in each of ``bands * band_rows`` bins is
the signature, and an empty bin borrows from a bin drawn at random.

Documents that agree on a band share a bucket. A bucket never becomes a list of
all its pairs: it links its members to one centre, the member that shares most
buckets, and each candidate is checked on the full sets. After two such stars
nearly all members of a bucket are in one component. Those that aren't are
compared with all the others, block by block, so no link between two members of
a bucket is lost. Only documents that share no bucket are missed: with 32 bands
of 5 rows, a pair at a similarity of 0.8 is missed about 3 times in a million.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import wordhash
from marquee.llm.common import attach, checkpointed
from marquee.llm.components import connected_components


def shingle_set(text: str, size: int) -> set[tuple[bytes, ...]]:
    """The distinct shingles of a text; a text with fewer words is one shingle, without words none."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return set(zip(*(words[i:] for i in range(size)))) or ({tuple(words)} if words else set())


class _Signer:
    """Signatures of texts. ``order`` holds, for every bin, the bins it borrows from, in a fixed random order."""

    def __init__(self, shingle_words: int, bands: int, band_rows: int):
        self.size, self.bands, self.bins = shingle_words, bands, bands * band_rows
        rng = np.random.default_rng(11)
        self.order = np.array([rng.permutation(self.bins) for _ in range(self.bins)])
        self.place = rng.integers(1, 1 << 63, max(self.bins, shingle_words), dtype="uint64") | np.uint64(1)

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Sorted distinct hashes of the shingles of one text's word hashes."""
        size = min(self.size, len(words))
        if not size:
            return words
        n = len(words) - size + 1
        return np.unique(wordhash.mix(reduce(np.add, (words[i : i + n] * self.place[i] for i in range(size))) + np.uint64(size)))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        bins = ((shingles >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).astype("int64")
        first = np.flatnonzero(np.diff(bins, prepend=-1))
        least, filled = np.zeros(self.bins, "uint64"), np.zeros(self.bins, bool)
        least[bins[first]], filled[bins[first]] = shingles[first], True
        empty = np.flatnonzero(~filled)
        if len(empty):
            order = self.order[empty]
            least[empty] = least[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
        return least

    def rows(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, np.ndarray | None]]:
        """Number of shingles, two hashes of their set, and the bands' keys."""
        band = np.arange(self.bands, dtype="uint64")
        for _, part in wordhash.batches([(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]):
            words, bounds = wordhash.word_hashes(part)
            for a, b in zip(bounds, bounds[1:]):
                found = self.shingles(words[a:b])
                if not len(found):
                    yield 0, 0, 0, None
                    continue
                keys = (self.signature(found) * self.place[: self.bins]).reshape(self.bands, -1)
                keys = wordhash.mix(wordhash.mix(keys).sum(axis=1, dtype="uint64") + band)
                both = np.bitwise_xor.reduce(found), wordhash.mix(found).sum(dtype="uint64")
                yield len(found), *(int(x.astype("int64")) for x in both), keys.astype("int64")


def signatures(docs: DataFrame, shingle_words: int, bands: int, band_rows: int) -> DataFrame:
    """``id``, ``text_key``, ``n_shingles``, two hashes of the shingle set and the keys of its ``bands`` (null if empty)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = _Signer(shingle_words, bands, band_rows)
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                n, one, two, keys = zip(*signer.rows(part.column(2).to_pylist()))
                arrays = [part.column(0), part.column(1), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64())]
                yield pa.record_batch([*arrays, pa.array(keys, pa.list_(pa.int64()))], names=["id", "text_key", "n", "one", "two", "bands"])

    return docs.select("id", "text_key", "text").mapInArrow(
        sign, "id bigint, text_key bigint, n bigint, one bigint, two bigint, bands array<bigint>"
    )


def similar(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets share at least ``percent`` of their union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, set()
        for batch in batches:
            found = []
            for a, b, one, two in zip(*(c.to_pylist() for c in batch.columns)):
                if a != last:
                    last, held = a, shingle_set(one or "", shingle_words)
                other = shingle_set(two or "", shingle_words)
                both = len(held & other)
                if 100 * both >= percent * (len(held) + len(other) - both):
                    found.append((a, b))
            yield pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    second = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("two")), "b")
    both = second.join(texts.select(F.col("node").alias("a"), F.col("text").alias("one")), "a")
    return both.select("a", "b", "one", "two").mapInArrow(check, "a bigint, b bigint").distinct()


def _spanning_links(rows: pd.DataFrame, shingle_words: int, percent: int) -> list[tuple[int, int]]:
    """Enough links between the parts of one block of a bucket to connect all that are similar.

    Rows that ``ask`` are compared with all others, through an index from shingles to rows.
    """
    sets = [shingle_set(t or "", shingle_words) for t in rows["text"]]
    sizes = np.array([len(s) for s in sets])
    index = defaultdict(list)
    for i, (ask, own) in enumerate(zip(rows["ask"], sets)):
        if not ask:
            for shingle in own:
                index[shingle].append(i)
    index = {k: np.array(v) for k, v in index.items()}
    node, part = rows["node"].to_numpy(), rows["part"].to_numpy().copy()
    links = []
    for i in np.flatnonzero(rows["ask"].to_numpy()):
        held = [index[s] for s in sets[i] if s in index]
        if held:
            both = np.bincount(np.concatenate(held), minlength=len(sets))
            for j in np.flatnonzero((both > 0) & (100 * both >= percent * (sizes + sizes[i] - both))):
                if part[i] != part[j]:
                    links.append((int(node[i]), int(node[j])))
                    part[part == part[j]] = part[i]
    return links


def remaining_links(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int, block: int = 1000) -> DataFrame:
    """Links between the parts of every bucket, from exact comparisons.

    Two members of different parts can't both be in the bucket's largest part,
    so those outside it ask all members. Near copies share many buckets, so all
    questions of a member are put together in the largest bucket where it asks,
    and every text it asks goes there once. Both sides come in blocks of about
    ``block`` rows; a pair of blocks is one group, and only links leave it.
    """
    parts = members.groupBy("bucket", "part").agg(F.count("*").alias("held"))
    whole = parts.groupBy("bucket").agg(F.sum("held").alias("_all"), F.max(F.struct("held", "part")).alias("_main"))
    outside = members.join(whole, "bucket").where("part != _main.part")
    home = outside.groupBy("node", "part").agg(F.max(F.struct("_all", "bucket"))["bucket"].alias("home"))
    asking = checkpointed(home)
    asked = outside.select("bucket", "node").join(asking.select("node", "home"), "node").select("bucket", "home").distinct()
    answering = checkpointed(members.join(asked, "bucket").select("home", "node", "part").distinct())

    def in_blocks(rows: DataFrame, own: str) -> DataFrame:
        return rows.groupBy("home").agg(F.ceil(F.count("*") / block).cast("int").alias(own))

    counts = in_blocks(asking, "_asking").join(in_blocks(answering, "_answering"), "home")

    def placed(rows: DataFrame, own: str, other: str, ask: bool, columns: tuple[str, str]) -> DataFrame:
        """Every row in one block of its own side, once for each block of the other."""
        mine, theirs = F.pmod(F.xxhash64("node", F.lit(ask)), own).cast("int"), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        both = rows.join(counts, "home").select("home", "node", "part", F.lit(ask).alias("ask"), mine.alias(columns[0]), theirs.alias(columns[1]))
        return both.select("home", "node", "part", "ask", "i", "j")

    rows = placed(asking, "_asking", "_answering", True, ("i", "j")).union(placed(answering, "_answering", "_asking", False, ("j", "i")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_spanning_links(group, shingle_words, percent), columns=["a", "b"], dtype="int64")

    return rows.join(texts, "node").groupBy("home", "i", "j").applyInPandas(compare, "a bigint, b bigint").distinct()


def _relabel(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts`` (``node``, ``part``) after joining the parts that ``links`` connect."""
    of = {x: parts.select(F.col("node").alias(x), F.col("part").alias(f"part_{x}")) for x in "ab"}
    between = links.join(of["a"], "a").join(of["b"], "b").select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))
    roots = connected_components(between).withColumnRenamed("node", "part")
    return checkpointed(parts.join(roots, "part", "left").select("node", F.coalesce("root", "part").alias("part")))


def linked_nodes(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int, stars: int = 2) -> DataFrame:
    """``node`` and ``part``: the components of all similar pairs that share a bucket.

    ``members`` has ``bucket``, ``node``, ``n`` (shingles) and ``shared`` (how many others the node meets).
    """
    parts = checkpointed(members.select("node", F.col("node").alias("part")).distinct())

    def still_apart(members: DataFrame) -> DataFrame:
        now = members.join(parts, "node")
        split = now.groupBy("bucket").agg(F.min("part").alias("_low"), F.max("part").alias("_high")).where("_low != _high")
        return checkpointed(now.join(split.select("bucket"), "bucket"))

    for _ in range(stars):
        now = still_apart(members)
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.col("shared").desc(), "node"))
        centre = now.withColumn("_rank", rank).where("_rank = 1")
        centre = checkpointed(centre.select("bucket", F.col("node").alias("a"), F.col("part").alias("part_a"), F.col("n").alias("n_a")))
        close = 100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a")
        pairs = now.join(centre, "bucket").where((F.col("part") != F.col("part_a")) & close)
        links = similar(checkpointed(pairs.select("a", F.col("node").alias("b")).distinct()), texts, shingle_words, percent)
        parts = _relabel(parts, checkpointed(links))
        # A centre has met all others of its bucket.
        members = now.drop("part").join(centre.select("bucket", F.col("a").alias("node")), ["bucket", "node"], "left_anti")
    return _relabel(parts, checkpointed(remaining_links(still_apart(members), texts, shingle_words, percent)))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 32,
    band_rows: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: identifier, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets share at least ``percent`` of
    their union; ``component_id`` is the smallest identifier that links reach.
    A text without words, or null, is linked with nothing. A null identifier
    takes part but never names a component.
    """
    text = F.col(text_col).cast("string")
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    marks = checkpointed(signatures(docs, shingle_words, bands, band_rows).withColumn("row", F.monotonically_increasing_id()))
    first = F.struct("row", "id", "text_key", "n", "bands")
    nodes = marks.where("n > 0").groupBy("one", "two").agg(F.min(first).alias("of"), F.min("id").alias("first_id"), F.count("*").alias("copies"))
    nodes = checkpointed(nodes.select("one", "two", "first_id", "copies", "of.*").withColumnRenamed("row", "node"))

    buckets = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1")
    members = checkpointed(buckets.join(shared, "bucket"))
    meets = members.groupBy("node").agg(F.sum("held").alias("shared"))
    members = checkpointed(members.drop("held").join(meets, "node"))

    wanted = nodes.join(meets, "node").select("node", F.col("id").alias("_id"), F.col("text_key").alias("_key"))
    same = (F.col("text_key") == F.col("_key")) & F.col("id").eqNullSafe(F.col("_id"))
    texts = checkpointed(docs.join(wanted, same).select("node", "text"))
    parts = linked_nodes(members, texts, shingle_words, percent)

    grouped = nodes.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node")).select("one", "two", "copies", "first_id", "part")
    names = checkpointed(grouped.groupBy("part").agg(F.min("first_id").alias("component_id"), F.count("*").alias("nodes")))
    named = attach(grouped, names, ["part"], size="nodes", spread="one").select("one", "two", "copies", "component_id")
    of = attach(marks.withColumns({k: F.when(F.col("n") > 0, F.col(k)) for k in ("one", "two")}), checkpointed(named), ["one", "two"], "copies", "row")
    component = F.coalesce("component_id", "id")
    return of.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")
    )
