"""Jobs that hold existing indexes against the sources and against each other, and mend what is wrong."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.collections import BUILT_IN
from marquee.operators.export import document_digest
from marquee.plans.index import built_rows
from marquee.schemas import DOCUMENT_SCHEMAS
from marquee.sinks.bulk import bulk_rows, write_bulk_files
from marquee.sinks.store import SyncStore
from marquee.sinks.tables import VersionedTable, new_workspace
from marquee.sources.catalog import read_catalog
from marquee.sources.index_log import current_index, read_index_log

KEY = ["index_name", "doc_id"]


def live_index_repair(spark: SparkSession, base_dir: str, store_dir: str | None = None, snapshot: str = "_later") -> DataFrame:
    """What must change to make the existing indexes equal a fresh build of the sources, applied to them.

    The indexes are those of the store, or what the log of sent documents left if it
    has none. Documents that are right are not written. The actions also go to
    bulk files in the store, for the search engine.
    """
    store = SyncStore(spark, store_dir or new_workspace(spark, "index-repair"), initial_log=read_index_log(spark, base_dir))
    for name in BUILT_IN:
        store.ensure_index(name)
    digest = document_digest(F.col("document"), F.col("index_name"))
    indexed = reduce(DataFrame.unionByName, [store.index_table(name).read(document=digest) for name in BUILT_IN])
    old = indexed.select(*KEY, F.col("document").alias("_old"), F.lit(True).alias("_indexed"))
    both = old.join(built_rows(read_catalog(spark, base_dir, snapshot)).select(*KEY, "document", digest.alias("_new")), KEY, "full_outer")
    action = (
        F.when(F.col("_indexed").isNull(), "create")
        .when(F.col("document").isNull(), "delete")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "replace")
    )
    log = VersionedTable(spark, f"{store.root}/repairs")
    log.write(both.select(*KEY, action.alias("action"), "document").where("action is not null"))
    actions = log.read()
    # The bulk files come first: a repair that stops midway finds the same work again.
    write_bulk_files(bulk_rows(actions), f"{store.root}/bulk/{uuid.uuid4().hex}")
    for name in BUILT_IN:
        own = actions.where(F.col("index_name") == name)
        new = own.where("action != 'delete'").withColumn("written_by", F.lit("repair"))
        store.index_table(name).upsert(new, delete_ids=own.where("action = 'delete'").select("doc_id"), index_name=name)
    return actions


def broken_index_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """References between documents that lead nowhere, carry an outdated name, or aren't returned.

    Genres and persons refer to films by ``film_ids``, films to genres, actors and
    writers. A person's films aren't expected to refer back, as directors have no ids there.
    """
    indexed = current_index(read_index_log(spark, base_dir)).select(*KEY, "document").persist()

    def documents(name: str) -> DataFrame:
        return indexed.where(F.col("index_name") == name).select("doc_id", F.from_json("document", DOCUMENT_SCHEMAS[name]).alias("d")).select("doc_id", "d.*")

    def references(name: str, field: str, target: str) -> DataFrame:
        """One row per element; only objects have a name to compare."""
        objects = field != "film_ids"
        rows = documents(name).select("doc_id", F.explode(field).alias("e"))
        return rows.select(
            F.lit(name).alias("index_name"), "doc_id", F.lit(field).alias("field"), F.lit(target).alias("target"),
            (F.col("e.id") if objects else F.col("e")).alias("target_id"), (F.col("e.name") if objects else F.lit(None).cast("string")).alias("named"),
        ).where("target_id is not null")

    fields = [("movies", "genres", "genres"), ("movies", "actors", "persons"), ("movies", "writers", "persons"), ("genres", "film_ids", "movies"), ("persons", "film_ids", "movies")]
    found = reduce(DataFrame.unionByName, [references(*f) for f in fields])
    names = [documents(n).select(F.lit(n).alias("target"), F.col("doc_id").alias("target_id"), (F.col("name") if n != "movies" else F.lit(None).cast("string")).alias("name")) for n in BUILT_IN]
    there = reduce(DataFrame.unionByName, names).withColumn("there", F.lit(True))
    back = found.select(
        F.col("target").alias("index_name"), F.col("target_id").alias("doc_id"), F.col("index_name").alias("target"), F.col("doc_id").alias("target_id"), F.lit(True).alias("returned")
    ).distinct()
    held = found.join(there, ["target", "target_id"], "left").join(back, [*KEY, "target", "target_id"], "left")
    exists = F.col("there").isNotNull()
    problems = F.array_compact(
        F.array(
            F.when(~exists, "missing"),
            F.when(exists & (F.col("field") != "film_ids") & ~F.col("named").eqNullSafe(F.col("name")), "name"),
            F.when(exists & (F.col("index_name") != "persons") & F.col("returned").isNull(), "one_sided"),
        )
    )
    each = held.select(*KEY, "field", "target_id", F.explode(problems).alias("problem"))
    return each.groupBy(*KEY, "field", "target_id").agg(F.sort_array(F.collect_set("problem")).alias("problems"))
