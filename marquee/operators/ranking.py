"""Consecutive numbering in a total order, without a single-task window.

``row_number()`` over a window with no partition runs on one task. Instead:

1. range-partition by the ordering keys (sampling splits even one hot key
   value, because the secondary keys break ties) and sort within partitions;
   adaptive execution may merge adjacent ranges, never reorder them;
2. checkpoint, so partition boundaries stay fixed if tasks re-run;
3. number rows inside each partition from ``monotonically_increasing_id``
   (partition index in the upper bits, row index in the lower 33 bits);
4. add each partition's offset: a prefix sum over per-partition counts, a
   table bounded by the number of partitions, so it is broadcast.

Only the range exchange moves the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sinks.tables import ensure_checkpoint_dir

LOW_BITS = (1 << 33) - 1


def global_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    group_cols: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1..n in ``order`` within each group of ``group_cols`` (or overall)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    groups = list(group_cols or [])
    keys = [F.col(g).asc() for g in groups] + list(order)
    # Without an explicit count, adaptive execution may merge adjacent ranges,
    # which keeps every partition one contiguous range in order.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    indexed = ranged.withColumn("_mid", mid).select(
        "*",
        F.shiftright(F.col("_mid"), 33).alias("_pid"),
        F.col("_mid").bitwiseAND(F.lit(LOW_BITS)).alias("_local"),
    )
    stats = indexed.groupBy(*groups, "_pid").agg(F.count("*").alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = indexed.join(F.broadcast(offsets.drop("_n")), [*groups, "_pid"], "inner")
    return joined.withColumn(rank_col, F.col("_offset") + F.col("_local") - F.col("_first") + 1).drop(
        "_mid", "_pid", "_local", "_first", "_offset"
    )
