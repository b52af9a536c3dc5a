"""Bulk-action files for the search engine's bulk API.

Each document becomes two lines: the action ``{"index": {"_index", "_id"}}``
(a whole-document create-or-replace) followed by its source. A deletion is one
line without a source. Files are
newline-delimited and hold at most ``batch_size`` documents each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def action_json(index_name: Column, doc_id: Column, action: str = "index") -> Column:
    return F.to_json(F.struct(F.struct(index_name.alias("_index"), doc_id.alias("_id")).alias(action)))


def bulk_rows(index_rows: DataFrame) -> DataFrame:
    """``index_name, doc_id, action, source`` from ``index_name, doc_id, document`` rows; one without a document is deleted."""
    name, doc_id = F.col("index_name"), F.col("doc_id")
    return index_rows.select(
        "index_name",
        "doc_id",
        F.when(F.col("document").isNull(), action_json(name, doc_id, "delete")).otherwise(action_json(name, doc_id)).alias("action"),
        F.col("document").alias("source"),
    )


def write_bulk_files(rows: DataFrame, out_dir: str, batch_size: int = 100) -> None:
    """Write action and source line pairs, at most ``batch_size`` documents per file."""
    (
        rows.select(F.concat_ws("\n", "action", "source").alias("value"))
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", batch_size)
        .text(out_dir)
    )
