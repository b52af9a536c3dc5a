"""Continuous, restartable sync of the three indexes from streaming sources.

The five catalogue tables arrive as file streams, in any order and split into
any micro-batches. They are unioned into one stream (a ``table`` tag plus one
struct column per source), so a single query, with a single checkpoint,
drives everything. For every micro-batch ``foreachBatch``:

1. lands the new rows of each source in a landing table under the store
   (one uniquely named folder per batch and attempt; a replayed batch only
   repeats rows); many batch folders are folded into a base folder, after
   which only the base and later batches are read. Of the versions of one
   film, person or genre the one edited last counts, whenever it arrives;
2. derives the ids whose documents the new rows can change, in each
   collection, by joining the new rows to the landed link tables;
3. rebuilds exactly those documents from the landed tables, with the same
   selection and validation as a first load, and quarantines rejected rows;
4. upserts them into a new version of each index table, deleting affected
   ids that no longer yield a document (for example a film whose newly
   arrived credit carries an unknown role).

Every step is a function of the landed rows, so a restart at any point,
replaying the last micro-batch, ends with the same index.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.functions.ids import norm_id
from marquee.operators.builds import build, first_load_part
from marquee.operators.caching import persist_adaptive
from marquee.operators.collections import BUILT_IN, Collection
from marquee.sinks.store import SyncStore
from marquee.sinks.tables import COMPRESSION, is_file, list_names, new_workspace, path_exists
from marquee.sources.catalog import Catalog, catalog_from_frames, table_path

SOURCES = ["film_work", "person", "genre", "person_film_work", "genre_film_work"]
BATCH_RE = re.compile(r"^batch=(\d+)-")
BASE_RE = re.compile(r"^base=(\d+)-")
ENTITY_SOURCES = {"film_work", "person", "genre"}


def source_stream(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None, snapshots: Sequence[str] = ("",)
) -> DataFrame:
    """A file stream of source ``name``: a folder ``<name>.parquet/`` of arriving files, or a single file of that name.

    Several extracts of the table, told apart by the suffixes ``snapshots``, come as one stream; ``_snapshot`` is
    the number of a row's extract.
    """
    reader = spark.readStream.schema(schemas.SOURCE_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    names = [f"{name}{s}.parquet" for s in snapshots]
    every = "{" + ",".join(names) + "}"
    if is_file(spark, table_path(base_dir, name + snapshots[0])):
        rows = reader.option("pathGlobFilter", every).load(base_dir)
    else:
        rows = reader.load(f"{base_dir}/{every}" if len(names) > 1 else f"{base_dir}/{names[0]}")
    path = F.col("_metadata.file_path")
    number = reduce(lambda n, i: F.when(path.contains(f"/{names[i]}"), i).otherwise(n), range(1, len(names)), F.lit(0))
    return rows.select("*", number.alias("_snapshot"))


def envelope(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of ``table`` plus a struct column per source (null for other sources)."""
    out = None
    for name, df in streams.items():
        tagged = df.select(F.lit(name).alias("table"), F.struct(*df.columns).alias(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per entity id, compared in canonical form: the one with the latest ``modified``, null being earliest.

    Of equal times the later extract counts, then the later batch.
    """
    order = ["modified", "_snapshot", "_epoch"]
    version = F.struct(*order, *(c for c in rows.columns if c not in order))
    return rows.groupBy(norm_id("id").alias("_key")).agg(F.max(version).alias("v")).select(*(F.col(f"v.{c}").alias(c) for c in rows.columns))


class StreamingCatalogSync:
    """The ``foreachBatch`` handler and the landed state it maintains under ``root``."""

    def __init__(self, spark: SparkSession, root: str, max_landing_folders: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = SyncStore(spark, self.root + "/store")
        self.max_landing_folders = max_landing_folders

    def landing_path(self, name: str) -> str:
        return f"{self.root}/landing/{name}"

    def _landing_folders(self, name: str) -> list[str]:
        """The folders holding the landed rows: the latest complete base and the batches after it."""
        path = self.landing_path(name)
        names = list_names(self.spark, path)
        bases = sorted(
            (int(m.group(1)), n)
            for n in names
            if (m := BASE_RE.match(n)) and path_exists(self.spark, f"{path}/{n}/_SUCCESS")
        )
        since = bases[-1][0] if bases else -1
        batches = [n for n in names if (m := BATCH_RE.match(n)) and int(m.group(1)) > since]
        return ([f"{path}/{bases[-1][1]}"] if bases else []) + [f"{path}/{n}" for n in sorted(batches)]

    def _landed_rows(self, name: str) -> DataFrame | None:
        folders = self._landing_folders(name)
        if not folders:
            return None
        base = schemas.SOURCE_SCHEMAS[name]
        schema = T.StructType([*base.fields, T.StructField("_snapshot", T.IntegerType()), T.StructField("_epoch", T.LongType())])
        return self.spark.read.schema(schema).parquet(*folders)

    def landed(self, name: str, before: int | None = None) -> DataFrame:
        """Landed rows of a source, or those of the batches ``before`` one; of an entity's versions only the latest."""
        schema = schemas.SOURCE_SCHEMAS[name]
        rows = self._landed_rows(name)
        if rows is None:
            return self.spark.createDataFrame([], schema)
        rows = rows if before is None else rows.where(F.col("_epoch") < before)
        if name in ENTITY_SOURCES:
            rows = latest_versions(rows)
        return rows.select(*schema.fieldNames())

    def compact_landing(self, epoch_id: int, max_folders: int = 32) -> None:
        """Fold a source's landed batches into one base folder once more than ``max_folders`` are read.

        The base keeps the latest version of every entity and one row per
        distinct link, and bears the number of the batch just handled, so every
        earlier folder is covered. Those stay in place and are no longer read.
        """
        for name in SOURCES:
            folders = self._landing_folders(name)
            if len(folders) <= max_folders:
                continue
            rows = self._landed_rows(name)
            schema = schemas.SOURCE_SCHEMAS[name]
            if name in ENTITY_SOURCES:
                folded = latest_versions(rows)
            else:
                folded = rows.groupBy(*schema.fieldNames()).agg(*(F.max(c).alias(c) for c in ("_snapshot", "_epoch")))
            target = f"{self.landing_path(name)}/base={epoch_id:012d}-{uuid.uuid4().hex[:8]}"
            folded.write.mode("errorifexists").option("compression", COMPRESSION).parquet(target)

    def catalog(self) -> Catalog:
        return catalog_from_frames(*[self.landed(n) for n in SOURCES])

    def handle(self, batch: DataFrame, epoch_id: int) -> None:
        new = {}
        for name in SOURCES:
            rows = batch.where(F.col("table") == name).select(f"{name}.*").withColumn("_epoch", F.lit(epoch_id).cast("long"))
            if rows.isEmpty():
                new[name] = rows
                continue
            folder = f"{self.landing_path(name)}/batch={epoch_id:012d}-{uuid.uuid4().hex[:8]}"
            rows.write.mode("errorifexists").option("compression", COMPRESSION).parquet(folder)
            new[name] = self.spark.read.parquet(folder)
        cat = self.catalog()
        # The latest versions are found once for all collections.
        kept = {table: persist_adaptive(getattr(cat, table)) for table in ("films", "persons", "genres")}
        cat = replace(cat, **kept)
        fresh = catalog_from_frames(*[new[n].drop("_epoch", "_snapshot") for n in SOURCES])
        # A new link names its document itself. Edited entities are followed over the links that were there before.
        earlier = catalog_from_frames(*[self.landed(n, before=epoch_id) for n in SOURCES])
        for collection in BUILT_IN.values():
            self._rebuild(cat, collection, collection.touched(earlier, fresh), epoch_id)
        for table in kept.values():
            table.unpersist()
        self.compact_landing(epoch_id, self.max_landing_folders)

    def _rebuild(self, cat: Catalog, collection: Collection, ids: DataFrame, epoch_id: int) -> None:
        ids, name = persist_adaptive(ids), collection.name
        part, unreached = first_load_part(cat, collection, ids)
        b = build(part, collection)
        new_rows = b.index_rows().withColumn("written_by", F.lit(f"batch-{epoch_id}"))
        gone = ids.select(F.col("id").alias("doc_id")).join(new_rows.select("doc_id"), "doc_id", "left_anti")
        self.store.index_table(name).upsert(new_rows, delete_ids=gone, index_name=name)
        self.store.index_table(name).compact_if_needed()
        self.store.quarantine(name, ids, b.rejected.withColumn("written_by", F.lit(f"batch-{epoch_id}")))
        b.release()
        unreached.unpersist()
        ids.unpersist()

    def index(self) -> DataFrame:
        """``index_name, doc_id, document`` over the three index tables."""
        out = None
        for c in BUILT_IN:
            df = self.store.read_index(c).select("index_name", "doc_id", "document")
            out = df if out is None else out.unionByName(df)
        return out


def start_catalog_sync(
    spark: SparkSession,
    base_dir: str,
    root: str,
    available_now: bool = True,
    interval: str = "60 seconds",
    max_files_per_trigger: int | None = None,
    max_landing_folders: int = 32,
    snapshots: Sequence[str] = ("",),
) -> tuple[StreamingQuery, StreamingCatalogSync]:
    """Start (or resume, from ``root``'s checkpoint) the continuous catalogue sync."""
    sync = StreamingCatalogSync(spark, root, max_landing_folders)
    streams = {n: source_stream(spark, base_dir, n, max_files_per_trigger, snapshots) for n in SOURCES}
    writer = envelope(streams).writeStream.foreachBatch(sync.handle).option(
        "checkpointLocation", sync.root + "/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(), sync


def catalog_streaming_sync(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the continuous sync until the input is drained; return the three indexes."""
    return _drained(*start_catalog_sync(spark, base_dir, root or new_workspace(spark, "streaming-sync")))


def streaming_sync_with_updates(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The continuous sync over two extracts of every source: the version edited last counts, the later extract's on equal times."""
    return _drained(*start_catalog_sync(spark, base_dir, root or new_workspace(spark, "streaming-updates"), snapshots=("", "_later")))


def _drained(query: StreamingQuery, sync: StreamingCatalogSync) -> DataFrame:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sync.index()
