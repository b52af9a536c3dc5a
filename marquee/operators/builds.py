"""Rebuild a collection's documents for a set of ids, split into valid and rejected.

Before any aggregation the root table and the link tables are semi-joined to
the requested ids, so an incremental pass touching 1% of ids aggregates about
1% of the links.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.caching import few_to_all, persist_adaptive
from marquee.operators.changes import tagged_feeds
from marquee.operators.collections import Collection, declared
from marquee.operators.export import as_index_rows
from marquee.sources.catalog import Catalog
from marquee.sources.state import EPOCH


@dataclass
class Build:
    """The outcome of rebuilding one collection.

    ``docs``: typed documents of valid entities; ``rejected``:
    ``collection, id, reasons``. ``table`` is the persisted frame both come
    from; call ``release`` once both are written.
    """

    collection: Collection
    docs: DataFrame
    rejected: DataFrame
    table: DataFrame

    def index_rows(self) -> DataFrame:
        return as_index_rows(self.docs, self.collection.name)

    def release(self) -> None:
        self.table.unpersist()


def part_for(cat: Catalog, collection: Collection, ids: DataFrame | None) -> Catalog:
    """The part of the catalogue that the documents of ``ids``, a persisted set, are built from.

    If most entities are asked for, the link tables stay whole: picking rows from them would
    shuffle them once more and leave out little.
    """
    if ids is None:
        return cat
    root, few = getattr(cat, collection.root), few_to_all(ids)
    if 2 * ids.count() > root.count():
        return replace(cat, **{collection.root: root.join(few, "id", "left_semi")})
    return collection.restrict(cat, few)


def build(cat: Catalog, collection: str | Collection, ids: DataFrame | None = None) -> Build:
    """Rebuild ``collection`` for ``ids``, a persisted set (all entities when None)."""
    c = declared(collection)
    table = persist_adaptive(c.documents(part_for(cat, c, ids)))
    docs = table.where("valid").select(*c.schema.names)
    rejected = table.where(~F.col("valid")).select(F.lit(c.name).alias("collection"), "id", "reasons")
    return Build(c, docs, rejected, table)


def selected_ids(cat: Catalog, collection: str | Collection, cursors: dict | None = None) -> DataFrame:
    """Distinct ids the collection's feeds return (from the epoch unless ``cursors`` given)."""
    return tagged_feeds(cat, declared(collection).feeds, cursors or {}).select("id").distinct()


def first_load_part(cat: Catalog, collection: str | Collection, only: DataFrame | None = None) -> tuple[Catalog, DataFrame]:
    """The part of the catalogue a first load builds from, or what it needs for the persisted ids ``only``.

    An entity's own edit time selects nearly all of them. Only for entities without one are the
    links followed to see whether another feed returns them; those that none returns are left out.
    They come as second value, persisted, to be released once the documents are written.
    """
    c = declared(collection)
    part = part_for(cat, c, only)
    root = getattr(part, c.root).where("id is not null")
    dated = F.coalesce(F.col("modified") >= F.lit(EPOCH), F.lit(False))
    undated = persist_adaptive(root.where(~dated).select("id").distinct())
    around = replace(c.restrict(cat, few_to_all(undated)), hot={})
    unreached = persist_adaptive(undated.join(selected_ids(around, c), "id", "left_anti"))
    root = root.join(few_to_all(unreached), "id", "left_anti")
    undated.unpersist()
    return replace(part, **{c.root: root}), unreached


def full_build_docs(cat: Catalog, collection: str | Collection, only: DataFrame | None = None) -> DataFrame:
    """Typed documents a first load of ``collection`` writes (not persisted), or those with an ``id`` of ``only``."""
    c = declared(collection)
    part, _ = first_load_part(cat, c, only)
    return c.documents(part).where("valid").select(*c.schema.names)
