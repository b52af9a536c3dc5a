"""Cutting change feeds into batches of ids, and the cursor each feed saves.

A pass works through each feed in ``(changed_at, id)`` order in batches of a
fixed size; the cursor it saves is the change time of the first row of the
last batch, so an interrupted pass resends at most that batch (selection is
inclusive).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import global_rank

BATCH_SIZE = 100


def batch_plan(rows: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """``feed, batch_no, ids, first_changed_at, n_ids`` from ``feed, id, changed_at`` rows."""
    ranked = global_rank(
        rows, order=[F.col("changed_at").asc(), F.col("id").asc()], rank_col="_rank", group_cols=["feed"]
    )
    return (
        ranked.withColumn("batch_no", F.floor((F.col("_rank") - 1) / F.lit(size)).cast("bigint"))
        .groupBy("feed", "batch_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("_rank", "id"))).alias("_members"),
            F.min("changed_at").alias("first_changed_at"),
            F.count("*").cast("int").alias("n_ids"),
        )
        .select("feed", "batch_no", F.transform("_members", lambda m: m["id"]).alias("ids"), "first_changed_at", "n_ids")
    )


def watermarks(
    spark: SparkSession, rows: DataFrame, cursors: dict[str, dt.datetime], size: int = BATCH_SIZE
) -> DataFrame:
    """``feed, old_since, n_rows, new_since`` for every feed in ``cursors``.

    The last batch holds the ``n - size * floor((n - 1) / size)`` greatest rows,
    so only the top ``size`` rows per feed are needed: ``row_number() <= size``
    is planned with a per-partition group limit before the shuffle, so each
    map task sends at most ``size`` rows per feed.
    """
    counts = rows.groupBy("feed").agg(F.count("*").alias("n_rows"))
    w = Window.partitionBy("feed").orderBy(F.col("changed_at").desc(), F.col("id").desc())
    top = rows.withColumn("_desc", F.row_number().over(w)).where(F.col("_desc") <= size)
    last_first = (
        top.join(counts, "feed")
        .where(F.col("_desc") == F.col("n_rows") - F.lit(size) * F.floor((F.col("n_rows") - 1) / F.lit(size)))
        .select("feed", F.col("changed_at").alias("_new"))
    )
    old = spark.createDataFrame(list(cursors.items()), "feed string, old_since timestamp")
    return (
        old.join(counts, "feed", "left")
        .join(last_first, "feed", "left")
        .select(
            "feed",
            "old_since",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("_new", "old_since").alias("new_since"),
        )
    )
