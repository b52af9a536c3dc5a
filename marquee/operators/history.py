"""Versions of documents, from a log of whole documents written again and again.

Successive writes of equal documents form one version. The log is numbered once
in the order of documents and writes; a write's predecessor then is the row with
the number before it, found by a join. So a document with a large share of all
writes is spread like the others, where a window would gather it in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import global_rank


def field_states(document: Column) -> Column:
    """The top-level fields of a JSON object, sorted: each one's name and a digest of its parsed value.

    Key order, spacing and number format make no difference. List order does,
    and a field that is null differs from a missing one.
    """
    values = F.map_entries(F.from_json(document, "map<string,variant>"))

    def state(entry: Column) -> Column:
        text = F.coalesce(F.to_json(entry["value"]), F.lit("null"))
        # A number written with an exponent is rendered with a fraction.
        return F.struct(entry["key"].alias("name"), F.sha2(F.regexp_replace(text, r"^(-?\d+)\.0$", "$1"), 256).alias("value"))

    return F.array_sort(F.transform(values, state))


def document_versions(writes: DataFrame) -> DataFrame:
    """One row per version of every document in ``writes`` (``index_name, doc_id, seq_no, sent_at, body``).

    ``version`` counts from 1; ``valid_to`` is null for the last one;
    ``n_writes`` is how often it was sent; ``changed_fields`` are the sorted
    top-level fields that differ from the version before.
    """
    # A struct of nulls equals another one, so documents without an id have a history too.
    named = writes.select(F.struct("index_name", "doc_id").alias("doc"), "seq_no", "sent_at", "body", field_states(F.col("body")).alias("fields"))
    ranked = global_rank(named, [F.col("doc"), F.col("seq_no")], "write")

    before = ranked.select("doc", (F.col("write") + 1).alias("write"), F.col("fields").alias("before"))
    differ = F.array_union(F.array_except("fields", "before"), F.array_except("before", "fields"))
    names = F.array_sort(F.array_distinct(F.transform(differ, lambda f: f["name"])))
    starts = (
        ranked.select("doc", "write", "sent_at", "fields")
        .join(before, ["doc", "write"], "left")
        .where(F.col("before").isNull() | (F.col("fields") != F.col("before")))
        .select("doc", "write", "sent_at", F.coalesce(names, F.array().cast("array<string>")).alias("changed_fields"))
    )
    starts = global_rank(starts, [F.col("write")], "start")

    following = starts.select("doc", (F.col("start") - 1).alias("start"), F.col("sent_at").alias("valid_to"), F.col("write").alias("next_write"))
    whole = ranked.groupBy("doc").agg((F.max("write") + 1).alias("end")).join(starts.groupBy("doc").agg(F.min("start").alias("first")), "doc")
    return (
        starts.join(following, ["doc", "start"], "left")
        .join(whole, "doc")
        .join(ranked.select("write", "body"), "write")
        .select(
            "doc.index_name",
            "doc.doc_id",
            (F.col("start") - F.col("first") + 1).cast("int").alias("version"),
            F.col("sent_at").alias("valid_from"),
            "valid_to",
            (F.coalesce("next_write", "end") - F.col("write")).alias("n_writes"),
            "changed_fields",
            F.col("body").alias("document"),
        )
    )
