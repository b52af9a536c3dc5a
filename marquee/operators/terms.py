"""Term tables of the analyzed text fields of a document collection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.analysis import analyzed, tokens
from marquee.schemas import DOCUMENT_SCHEMAS, TEXT_FIELDS


def _field_of(child: str) -> Callable:
    """A one-argument lambda for ``transform`` picking ``child`` of each object."""
    return lambda o: o[child]


def field_values(docs: DataFrame, collection: str) -> DataFrame:
    """``id, field, element, text``: one row per value of every text field.

    List fields give one row per element (``element`` is its index); fields
    of nested objects are named ``parent.child``. All fields are unpacked by
    one ``explode`` over an array of (field, element, text) structs, so the
    documents are read once whatever the number of fields.
    """
    schema = DOCUMENT_SCHEMAS[collection]
    entries = []
    for field in TEXT_FIELDS[collection]:
        if "." in field:
            parent, child = field.split(".")
            values = F.transform(parent, _field_of(child))
        elif isinstance(schema[field].dataType, T.ArrayType):
            values = F.col(field)
        else:
            values = F.array(F.col(field))
        entries.append(F.transform(values, _tagged(field)))
    out = docs.select("id", F.explode(F.concat(*entries)).alias("v"))
    return out.select("id", "v.field", "v.element", "v.text").where(F.col("text").isNotNull())


def _tagged(field: str) -> Callable:
    return lambda v, i: F.struct(F.lit(field).alias("field"), i.alias("element"), v.alias("text"))


def term_rows(docs: DataFrame, collection: str, revised: bool = False) -> DataFrame:
    """``id, field, element, position, term`` for every surviving token of every text field.

    ``revised`` takes the English stemmer with its later changes.
    """
    toks = field_values(docs, collection).select(
        "id", "field", "element", F.posexplode(tokens(F.col("text"))).alias("position", "token")
    )
    return analyzed(toks, revised=revised).select("id", "field", "element", F.col("position").cast("int").alias("position"), "term")


def dealt_by_document(rows: DataFrame, document: list[str]) -> DataFrame:
    """The same ``rows``, those of a document in one task: its id is shuffled once and not with every term."""
    others = [c for c in rows.columns if c not in document]
    gathered = rows.groupBy(*document).agg(F.collect_list(F.struct(*others)).alias("_rows"))
    return gathered.select(*document, F.explode("_rows").alias("_row")).select(*document, *(F.col(f"_row.{c}").alias(c) for c in others))


def term_table(docs: DataFrame, collection: str) -> DataFrame:
    """``id, field, term, freq``: occurrences of each term per document field (summed over list elements)."""
    return (
        dealt_by_document(term_rows(docs, collection).select("id", "field", "term"), ["id"])
        .groupBy("id", "field", "term")
        .agg(F.count("*").cast("int").alias("freq"))
    )
