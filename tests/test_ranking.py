"""Consecutive numbering against a plain sort, with ties, nulls and groups."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.ranking import global_rank


@pytest.mark.parametrize("num_partitions", [None, 3, 64])
def test_global_rank_matches_a_plain_sort(spark, num_partitions):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.choice([None, 1, 2, 2, 2, 3]), f"id{i:05d}") for i in range(3000)]
    rows += [("a", 2, f"hot{i:05d}") for i in range(1000)]  # one value shared by a quarter of the rows
    df = spark.createDataFrame(rows, "g string, v int, id string")
    ranked = global_rank(df, [F.col("v").asc_nulls_last(), F.col("id").asc()], "r", ["g"], num_partitions)
    got = {(r["g"], r["id"]): r["r"] for r in ranked.collect()}

    def key(row):
        return (row[1] is None, row[1] or 0, row[2])

    want = {}
    for g in "abc":
        for i, row in enumerate(sorted((r for r in rows if r[0] == g), key=key), start=1):
            want[(g, row[2])] = i
    assert got == want
