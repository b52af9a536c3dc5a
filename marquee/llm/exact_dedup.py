"""Exact duplicates by a tree merge of digest runs.

Each partition of the documents is a run of text digests. In every round,
groups of ``fan_in`` runs exchange entries: each member of the group takes over
the digests with one value of the next digit and merges what the others hold
of them, keeping the smallest identifier and the number of rows. After the last
round every digest is in one place. No run ever holds more than its share, and
a text on a third of all rows sends one entry per run in the first round and
one per group after it.

Entries merge only where the SHA-256 digest, a second 64-bit hash and the length agree.

Two texts are equal when they are the same after each run of ASCII white space
is replaced by one space. A null text counts as empty. Of rows with equal
texts the one with the smallest identifier stays, null identifiers last; of
repeated rows with the same identifier exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import WHITE_SPACE, attach, checkpointed

#: What must agree for two texts to count as equal.
DIGEST = ("_sha", "_check", "_length")


def with_digests(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the digest columns of the normalised text."""
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    return docs.select("*", F.unhex(F.sha2(text, 256)).alias("_sha"), F.xxhash64(text).alias("_check"), F.length(text).alias("_length"))


def merge_runs(entries: DataFrame, fan_in: int = 32, rounds: int = 2) -> DataFrame:
    """One row per digest with the smallest ``keep`` and the summed ``group_size`` of ``entries``.

    ``entries`` has the digest columns, ``run`` (any integer), ``keep`` and ``group_size``.
    """
    level = entries.withColumn("_slot", F.pmod(F.col("run"), F.lit(fan_in**rounds)))
    for place in (fan_in**r for r in range(rounds)):
        held = F.pmod(F.floor(F.col("_slot") / place), F.lit(fan_in))
        taken = F.pmod(F.shiftright("_check", 8 + place.bit_length()), F.lit(fan_in))
        level = (
            level.withColumn("_slot", F.col("_slot") + (taken - held) * place)
            .groupBy("_slot", *DIGEST)
            .agg(F.min("keep").alias("keep"), F.sum("group_size").alias("group_size"))
        )
    return level.drop("_slot")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its identifier, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    rows = with_digests(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_text").drop("_text")
    rows = checkpointed(
        rows.withColumns({"run": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).sortWithinPartitions("_sha")
    )
    first = F.struct(F.col("_id").isNull(), F.col("_id").alias("id"), F.col("_row").alias("row"))
    merged = checkpointed(merge_runs(rows.select(*DIGEST, "run", first.alias("keep"), F.lit(1).cast("bigint").alias("group_size"))))
    return attach(rows, merged, DIGEST, size="group_size", spread="_row").select(
        F.col("_id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("keep.row") == F.col("_row")).alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
    )


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, whatever these are called.

    Of repeated rows with one identifier and text, any one stays; each partition
    first drops its own repeats, so many of them never meet in one task.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.lit(""))
    stay = exact_duplicates(docs, id_col, text_col).where("kept").select(name.alias("_name"), F.unhex("text_sha256").alias("_sha"))
    rows = with_digests(docs.select(F.struct("*").alias("doc"), name.alias("_name"), F.col(text_col).alias("_text")), "_text")
    once = rows.groupBy("_name", "_sha").agg(F.first("doc").alias("doc"))
    return once.join(stay, ["_name", "_sha"], "left_semi").select("doc.*")
