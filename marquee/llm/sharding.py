"""Shards of near-equal size by sampled splitters.

1. Draw keys with a chance in proportion to their row's size and take their
   quantiles as splitters of many more ranges than there are shards.
2. Range-partition the rows and measure every range. A range that is overfull
   (a key with more than its share, or a poor sample) is subdivided.
3. Lay the ranges end to end and cut this line into shards of equal size.

The key is a hash of the text, so equal texts lie together and a cut keeps them
in one shard, except for a group larger than ``whole`` of a shard, which is cut
between its rows. Slots number the rows of a shard by the same line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import checkpointed, range_of


def sampled_splitters(rows: DataFrame, total: int, ranges: int, per_range: int = 64) -> list[int]:
    """At most ``2 * ranges`` sorted keys that split ``rows`` (``key``, ``size``, ``row``) into near-equal ranges.

    A key that several quantiles fall on gets a range to itself.
    """
    if not total:
        return []
    chance = F.pmod(F.xxhash64("row", F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    drawn = rows.where(chance * total < F.col("size") * (ranges * per_range))
    cuts = [i / ranges for i in range(1, ranges)]
    found = drawn.agg(F.percentile_approx("key", cuts, 10 * ranges)).first()[0] or []
    alone = {b for a, b in zip(found, found[1:]) if a == b}
    return sorted(set(found) | {k + 1 for k in alone})


def balanced_shards(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", ranges: int = 1024, whole: float = 0.02
) -> DataFrame:
    """One row per document: identifier, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is its text's length in bytes plus one; a null text has none.
    Repeated rows each take a slot. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = checkpointed(
        docs.select(
            F.col(id_col).alias("_id"),
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftright(F.xxhash64(text), 11).alias("key"),  # quantiles are exact up to 53 bits
            F.monotonically_increasing_id().alias("row"),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    rows = rows.withColumn("range", range_of(F.col("key"), sampled_splitters(rows, total, ranges)))

    share = F.lit(total / ranges)
    measured = rows.groupBy("range").agg(F.sum("size").alias("held"), (F.min("key") == F.max("key")).alias("one_key"))
    overfull = measured.where(F.col("held") > 2 * share).select("range", "one_key", F.ceil(F.col("held") / share).alias("parts"))
    part = F.pmod(F.when(F.col("one_key"), F.xxhash64("row")).otherwise(F.xxhash64("key")), F.col("parts"))
    rows = rows.join(F.broadcast(overfull), "range", "left").withColumn("part", F.coalesce(part, F.lit(0))).drop("one_key", "parts")

    # A few thousand cells at most, whatever the number of rows.
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("range", "part").agg(F.sum("size").alias("_size"), F.count("*").alias("_rows"))
    cells = cells.select("range", "part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_size", "_rows")))

    cell = Window.partitionBy("range", "part").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    group = Window.partitionBy("range", "part", "key")
    placed = (
        rows.join(F.broadcast(cells), ["range", "part"])
        .withColumns({"start": F.col("_size_before") + F.sum("size").over(cell) - F.col("size"), "at": F.col("_rows_before") + F.count("*").over(cell) - 1})
        .withColumns({"group_size": F.sum("size").over(group), "group_start": F.min("start").over(group)})
    )
    middle = F.when(F.col("group_size") <= F.lit(whole * total / shards), F.col("group_start") + F.col("group_size") / 2).otherwise(
        F.col("start") + F.col("size") / 2
    )
    shard = F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int")
    placed = checkpointed(placed.select("_id", "size", "text_crc32", shard.alias("shard"), "at"))
    first = placed.groupBy("shard").agg(F.min("at").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("_id").alias(id_col), "size", "text_crc32", "shard", (F.col("at") - F.col("_first")).alias("slot")
    )
