"""The log of documents sent to the search indexes, and the index state it implies.

A log row is accepted when its body is one JSON object whose fields are all
declared by its index's strict mapping; refused writes are logged too but never
reached the index. Replaying the accepted rows, the latest write (highest
``seq_no``) per ``(index_name, doc_id)`` wins and replaces the whole document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.jsonfields import is_json_object, unknown_fields
from marquee.sources.catalog import read_table


def read_index_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "index_log")


def classify_log(log: DataFrame) -> DataFrame:
    """Add ``is_object`` and ``unknown`` (offending field paths) to each log row."""
    return log.withColumn("is_object", is_json_object(F.col("body"))).withColumn(
        "unknown", unknown_fields(F.col("body"), F.col("index_name"))
    )


def accepted_log(log: DataFrame) -> DataFrame:
    """Log rows the strict mappings accept."""
    classified = classify_log(log)
    return classified.where(F.col("is_object") & (F.size("unknown") == 0)).drop("is_object", "unknown")


def current_index(log: DataFrame) -> DataFrame:
    """Current content of the indexes: ``index_name, doc_id, seq_no, sent_at, document``."""
    return latest_writes(accepted_log(log))


def latest_writes(accepted: DataFrame) -> DataFrame:
    """The last of the ``accepted`` writes per document.

    ``max_by`` is a declarative aggregate, so a document re-sent many times is
    reduced map-side before the shuffle.
    """
    latest = accepted.groupBy("index_name", "doc_id").agg(
        F.max_by(F.struct("seq_no", "sent_at", "body"), F.col("seq_no")).alias("w")
    )
    return latest.select(
        "index_name",
        "doc_id",
        F.col("w.seq_no").alias("seq_no"),
        F.col("w.sent_at").alias("sent_at"),
        F.col("w.body").alias("document"),
    )
