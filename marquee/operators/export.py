"""Documents as JSON text, the form the search indexes store and the bulk API sends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import DOCUMENT_SCHEMAS

JSON_OPTIONS = {"ignoreNullFields": "false"}


def document_json(fields: list[str]) -> Column:
    """A document of ``fields`` as JSON, nulls written as null."""
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def as_index_rows(docs: DataFrame, collection: str) -> DataFrame:
    """``index_name, doc_id, document`` rows of typed documents, which hold the fields of their schema and no others."""
    return docs.select(
        F.lit(collection).alias("index_name"), F.col("id").alias("doc_id"), document_json(docs.columns).alias("document")
    )


def canonical_json(document: Column, collection: str) -> Column:
    """A canonical rendering of document text for comparison as parsed JSON.

    Parsing with the collection schema fixes key order and number format. What
    the schema would hide is kept beside it: which keys there are, at the top
    and in nested objects, and the text of a value that should be a number.
    """
    schema = DOCUMENT_SCHEMAS[collection]
    parsed = F.from_json(document, schema)
    hidden = {f.name: f.dataType for f in schema.fields if isinstance(f.dataType, T.DoubleType) or _holds_objects(f.dataType)}
    parts = [parsed, F.array_sort(F.json_object_keys(document))]
    if hidden:
        texts = F.from_json(document, T.StructType([T.StructField(name, T.StringType()) for name in hidden]))
        for name, kind in hidden.items():
            if _holds_objects(kind):
                keys = F.transform(F.from_json(texts[name], "array<string>"), lambda x: F.array_sort(F.json_object_keys(x)))
                parts.append(keys)
            else:
                parts.append(F.when(parsed[name].isNull(), texts[name]))
    return F.when(document.isNotNull(), F.to_json(F.struct(*[p.alias(f"p{i}") for i, p in enumerate(parts)]), JSON_OPTIONS))


def _holds_objects(kind: T.DataType) -> bool:
    return isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType)


def canonical_document(document: Column, index_name: Column) -> Column:
    """``canonical_json`` under the schema of the row's own index."""
    return F.coalesce(*[F.when(index_name == F.lit(c), canonical_json(document, c)) for c in DOCUMENT_SCHEMAS])


def document_digest(document: Column, index_name: Column) -> Column:
    """A SHA-256 digest of ``canonical_document``, which compares like the text and is shuffled at 32 bytes."""
    return F.unhex(F.sha2(canonical_document(document, index_name), 256))


def document_status(indexed: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every document of either side, with the other columns of ``indexed`` and its ``status``.

    ``indexed`` has the column ``document``, or ``digest`` if its digests were taken before.
    ``missing``: only fresh; ``orphan``: only indexed; ``current``: in both and equal; ``stale``: in both and different.
    """
    keys = ["index_name", "doc_id"]
    digest = document_digest(F.col("document"), F.col("index_name"))
    old = F.col("digest") if "digest" in indexed.columns else digest
    others = [c for c in indexed.columns if c not in (*keys, "document", "digest")]
    both = indexed.select(*keys, *others, old.alias("_old")).join(fresh.select(*keys, digest.alias("_new")), keys, "full_outer")
    status = (
        F.when(F.col("_old").isNull(), "missing")
        .when(F.col("_new").isNull(), "orphan")
        .when(F.col("_new") == F.col("_old"), "current")
        .otherwise("stale")
    )
    return both.select(*keys, *others, status.alias("status"))
