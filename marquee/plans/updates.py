"""Jobs that carry a change of the sources into stored results by applying what changed, and nothing else.

Each compares two reads of the source tables. What is kept between passes lies in a store,
filled from the first read when it is empty.
"""

from __future__ import annotations

from dataclasses import fields, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.builds import part_for
from marquee.operators.caching import few_to_all
from marquee.operators.collections import BUILT_IN, GENRES, PERSONS, Collection
from marquee.operators.differences import added_up, changed_rows
from marquee.operators.export import as_index_rows
from marquee.operators.links import edited_links
from marquee.operators.lists import DOC, ENTRY, entry_counts, list_changes, named_entities, visibility, with_changed_lists
from marquee.operators.terms import dealt_by_document, term_rows, term_table
from marquee.schemas import TEXT_FIELDS
from marquee.sinks.store import SyncStore
from marquee.sinks.tables import VersionedTable, new_workspace
from marquee.sources.catalog import Catalog, read_catalog

#: Suffix of the tables of the later read.
LATER = "_later"
TERM = ["index_name", "doc_id", "field", "term"]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def source_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every film, person, genre and link that differs between two reads of the sources, silent edits and deletions included."""
    first, later = read_catalog(spark, base_dir), read_catalog(spark, base_dir, LATER)
    none = F.lit(None).cast("string")
    out = []
    for table, name in (("films", "film_work"), ("persons", "person"), ("genres", "genre")):
        rows = changed_rows(getattr(first, table), getattr(later, table), ["id"])
        out.append(rows.select(F.lit(name).alias("source_table"), "id", none.alias("linked_id"), none.alias("role"), "change", "changed_columns"))
    for table, name, other in (("credit_links", "person_film_work", "person_id"), ("genre_links", "genre_film_work", "genre_id")):
        rows = changed_rows(getattr(first, table), getattr(later, table), getattr(first, table).columns)
        role = F.col("role") if "role" in rows.columns else none
        out.append(rows.select(F.lit(name).alias("source_table"), F.col("film_id").alias("id"), F.col(other).alias("linked_id"), role.alias("role"), "change", "changed_columns"))
    return _union(out)


def _changes(first: Catalog, later: Catalog) -> Catalog:
    """The changed rows of every table."""
    entities = {table: changed_rows(getattr(first, table), getattr(later, table), ["id"]) for table in ("films", "persons", "genres")}
    return Catalog(**entities, **{table: edited_links(getattr(first, table), getattr(later, table)) for table in ("credit_links", "genre_links")})


def _stored(store: SyncStore, collection: Collection) -> DataFrame:
    """The documents of an index table with their fields as columns."""
    rows = store.index_table(collection.name).read()
    return rows.select(F.from_json("document", collection.schema).alias("d")).select("d.*")


def _load(store: SyncStore, cat: Catalog, collection: Collection) -> None:
    docs = collection.documents(cat).where("valid").select(*collection.schema.names)
    store.index_table(collection.name).replace_all(as_index_rows(docs, collection.name).withColumn("written_by", F.lit("first load")))


def _put(store: SyncStore, collection: Collection, docs: DataFrame, gone: DataFrame) -> None:
    """Replace the documents ``docs`` and remove those of ``gone`` (``doc_id``)."""
    rows = as_index_rows(docs.select(*collection.schema.names), collection.name).withColumn("written_by", F.lit("update"))
    store.index_table(collection.name).upsert(rows, delete_ids=gone, index_name=collection.name)


def film_list_updates(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The entries that every film and role list of genre and person documents gained or lost, applied to the stored documents.

    The number of links behind every entry is stored. Where it differs from the
    sources, lists change entry by entry; no list is gathered again. The counts are
    saved last, so a pass that stops midway can run again, and a second one over the
    same sources changes nothing.
    """
    later = read_catalog(spark, base_dir, LATER)
    store = SyncStore(spark, store_dir or new_workspace(spark, "film-lists"))
    entries, log = (VersionedTable(spark, f"{store.root}/{name}") for name in ("list_entries", "list_changes"))
    if not entries.exists():
        first = read_catalog(spark, base_dir)
        for collection in (GENRES, PERSONS):
            _load(store, first, collection)
        entries.write(entry_counts(first.credit_links.distinct(), first.genre_links.distinct()))

    counts = added_up(entries.read_all(), ENTRY)
    fresh = entry_counts(later.credit_links.distinct(), later.genre_links.distinct())
    differences = added_up(fresh.unionByName(counts.withColumn("n_links", -F.col("n_links"))), ENTRY).persist()
    held = _union([store.index_table(c.name).read().select(*DOC) for c in (GENRES, PERSONS)])
    visible = visibility(counts, differences, held, named_entities(later)).persist()
    log.write(list_changes(counts, differences, visible))
    changes = log.read()
    for collection in (GENRES, PERSONS):
        own = visible.where(F.col("index_name") == collection.name)
        edited = changes.where(F.col("index_name") == collection.name)
        lists = [f.name for f in collection.schema if isinstance(f.dataType, T.ArrayType)]
        others = [f.name for f in collection.schema if f.name not in lists]
        entity, stored = getattr(later, collection.root).withColumnRenamed("full_name", "name").select(*others), _stored(store, collection)
        renamed = changed_rows(stored.select(*others), entity, ["id"]).select(F.col("id").alias("doc_id"))
        touched = own.join(edited.select("doc_id").union(renamed), "doc_id", "left_semi")
        now = entity.join(touched.where("is_now").select(F.col("doc_id").alias("id")), "id", "left_semi")
        docs = now.join(stored.select("id", *lists), "id", "left")
        gone = own.where("was and not is_now").select("doc_id")
        _put(store, collection, with_changed_lists(docs, edited, lists), gone)
    entries.write(differences)
    differences.unpersist()
    visible.unpersist()
    return changes


def term_table_update(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The term frequencies that changed in the three indexes, applied to the stored term tables and document counts.

    Only documents that a changed source row can reach are rebuilt, and only those with
    another text than the index holds are analyzed. The term tables are kept as
    differences, so a pass writes the terms that changed. The index is written last:
    a pass that stops midway finds the same documents again.
    """
    first, later = read_catalog(spark, base_dir), read_catalog(spark, base_dir, LATER)
    store = SyncStore(spark, store_dir or new_workspace(spark, "terms"))
    terms, counts = term_tables(store)
    if not terms.exists():
        for collection in BUILT_IN.values():
            _load(store, first, collection)
        loaded = [_term_rows(_stored(store, c), c) for c in BUILT_IN.values()]
        terms.write(_union(loaded))
        counts.write(_document_counts(terms.read().withColumn("before", F.lit(0)).withColumnRenamed("freq", "after")))

    edited = {f.name: getattr(_changes(first, later), f.name).persist() for f in fields(Catalog) if f.name != "hot"}
    changed = Catalog(**{table: few_to_all(rows) for table, rows in edited.items()})
    links = {t: getattr(first, t).unionByName(getattr(later, t)) for t in ("credit_links", "genre_links")}
    found, rebuilt = [], []
    for collection in BUILT_IN.values():
        ids = collection.touched(replace(later, hot={}, **links), changed).persist()
        docs = collection.documents(part_for(later, collection, ids)).where("valid").select(*collection.schema.names).persist()
        texts = F.xxhash64(*sorted({field.split(".")[0] for field in TEXT_FIELDS[collection.name]}))
        held = _stored(store, collection).select("id", texts.alias("old")).join(few_to_all(ids), "id", "left_semi")
        both = held.join(docs.select("id", texts.alias("new")), "id", "full_outer")
        other = both.where("not old <=> new").select("id").persist()
        few = few_to_all(other)
        old = terms.read_all().where(F.col("index_name") == collection.name).join(few.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
        new = term_rows(docs.join(few, "id", "left_semi"), collection.name)
        # Stored differences and single occurrences are added up together, in one shuffle.
        found.append(old.select(*TERM, F.col("freq").alias("before"), F.lit(0).cast("bigint").alias("after")))
        found.append(new.select(F.lit(collection.name).alias("index_name"), F.col("id").alias("doc_id"), "field", "term", F.lit(0).cast("bigint").alias("before"), F.lit(1).cast("bigint").alias("after")))
        rebuilt.append((collection, ids, docs, other))
    changes = dealt_by_document(_union(found), TERM[:2]).groupBy(*TERM).agg(F.sum("before").alias("before"), F.sum("after").alias("after")).where("before != after")
    log = VersionedTable(spark, f"{store.root}/term_changes")
    log.write(changes)
    changes = log.read()
    counts.write(_document_counts(changes))
    terms.write(changes.select(*TERM, (F.col("after") - F.col("before")).alias("freq")))
    for collection, ids, docs, other in rebuilt:
        gone = ids.join(docs, "id", "left_anti").select(F.col("id").alias("doc_id"))
        _put(store, collection, docs, gone)
        for kept in (ids, docs, other):
            kept.unpersist()
    for rows in edited.values():
        rows.unpersist()
    return changes.select(*TERM, F.col("before").cast("int").alias("freq_before"), F.col("after").cast("int").alias("freq_after"))


def term_tables(store: SyncStore) -> tuple[VersionedTable, VersionedTable]:
    """The stored terms (``freq`` per document) and their document counts, both as differences to be added up."""
    return VersionedTable(store.spark, f"{store.root}/terms"), VersionedTable(store.spark, f"{store.root}/term_documents")


def _term_rows(docs: DataFrame, collection: Collection) -> DataFrame:
    rows = term_table(docs, collection.name)
    return rows.select(F.lit(collection.name).alias("index_name"), F.col("id").alias("doc_id"), "field", "term", F.col("freq").cast("bigint").alias("freq"))


def _document_counts(changes: DataFrame) -> DataFrame:
    """What term changes add to the number of documents that hold a term, and to its occurrences."""
    holds = (F.col("after") > 0).cast("bigint") - (F.col("before") > 0).cast("bigint")
    return changes.groupBy("index_name", "field", "term").agg(F.sum(holds).alias("n_docs"), F.sum(F.col("after") - F.col("before")).alias("n_occurrences"))
