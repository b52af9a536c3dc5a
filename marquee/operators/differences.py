"""What changed between two reads of a table, and tables kept as sums of differences."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def changed_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """``key``, ``change`` (insert, update or delete) and ``changed_columns`` of every row that differs between two reads.

    Repeated rows count once and null equals null. Only hashes of the values are
    shuffled, so long texts stay where they are read.
    """
    values = sorted(set(before.columns) - set(key))
    hashes = F.array(*(F.xxhash64(F.col(v).isNull(), v) for v in values)).cast("array<bigint>")

    def side(rows: DataFrame, later: bool) -> DataFrame:
        return rows.select(*key, F.lit(later).alias("_later"), hashes.alias("_values"))

    both = side(before, False).unionByName(side(after, True)).groupBy(*key).agg(
        F.max(~F.col("_later")).alias("_had"),
        F.max("_later").alias("_has"),
        F.max(F.when(~F.col("_later"), F.col("_values"))).alias("_old"),
        F.max(F.when(F.col("_later"), F.col("_values"))).alias("_new"),
    )
    names = F.array(*map(F.lit, values)).cast("array<string>")
    differing = F.filter(names, lambda _, i: F.col("_old")[i] != F.col("_new")[i])
    edited = F.when(F.col("_had") & F.col("_has"), differing).otherwise(F.array().cast("array<string>"))
    change = F.when(~F.col("_has"), "delete").when(~F.col("_had"), "insert").when(F.size("changed_columns") > 0, "update")
    return both.withColumn("changed_columns", edited).select(*key, change.alias("change"), "changed_columns").where("change is not null")


def added_up(differences: DataFrame, key: Sequence[str]) -> DataFrame:
    """The current rows of a table that is stored as differences: all other columns summed by ``key``, without zero rows."""
    sums = [c for c in differences.columns if c not in key]
    total = differences.groupBy(*key).agg(*(F.sum(c).alias(c) for c in sums))
    return total.where(reduce(Column.__or__, (F.col(c) != 0 for c in sums)))
