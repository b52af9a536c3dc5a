"""Connected components: by alternating stars, or in one task where the links are known to be few."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import checkpointed


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest node around them: a node's larger neighbours, or itself and its smaller ones."""
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = edges.join(least, "a")
    if larger:
        linked = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return linked.where("a != b").distinct()


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node that every other node of one task's links reaches."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := above.get(node, node)) != node:
            above[node] = above.get(up, up)
            node = up
        return node

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns)):
            low, high = sorted((root(a), root(b)))
            above[high] = low
            above.setdefault(a, a)
    nodes = [node for node in above if root(node) != node]
    yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(map(root, nodes), pa.int64())], names=["node", "root"])


def connected_components(edges: DataFrame, few: int = 500_000) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of ``edges`` (``a``, ``b``) but the roots.

    Self-links and repeated edges do no harm. Rounds grow with the logarithm of
    the longest path; star-shaped edges need two. Up to ``few`` distinct links,
    some megabytes, are merged by one task instead, with the same result.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = checkpointed(edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")))
    if edges.count() <= few:
        return edges.coalesce(1).mapInArrow(_merged, "node bigint, root bigint")
    state = None
    while True:
        edges = checkpointed(_star(_star(edges, larger=True), larger=False))
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
