"""Resumable sync jobs: cursors, batch plans, full builds and incremental passes.

One pass, per collection (movies, then genres, then persons):

1. read the saved cursors (epoch for a first load);
2. select the ids the collection's feeds return since those cursors;
3. rebuild and validate only those documents, quarantining rejected entities;
4. upsert them by id into a new version of the collection's index table;
5. only then save the collection's advanced cursors as a new state version.

Documents are committed before the cursors that cover them, and selection is
inclusive, so a pass stopped anywhere and run again from its saved state ends
as an uninterrupted pass does.
"""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.times import EPOCH_TEXT, format_cursor_text
from marquee.operators.batching import batch_plan, watermarks
from marquee.operators.builds import build
from marquee.operators.caching import few_to_all, persist_adaptive
from marquee.operators.changes import tagged_feeds
from marquee.operators.collections import FEEDS, Collection, declared
from marquee.operators.export import canonical_json
from marquee.plans.reference_sql import (
    CATALOG_CTES,
    CURSOR_CTES,
    FEED_ROWS_CTES,
    FILM_LISTS_CTES,
    FULL_BUILD_SELECTION_CTES,
)
from marquee.sinks.store import SyncStore
from marquee.sinks.tables import new_workspace
from marquee.sources.catalog import Catalog, read_catalog, read_table
from marquee.sources.state import EPOCH, cursor_table, epoch_cursors, read_cursors

COLLECTIONS = ["movies", "genres", "persons"]
STEPS = [f"{c}.{s}" for c in COLLECTIONS for s in ("index", "cursors")]


class PassStopped(RuntimeError):
    """Raised by a pass asked to stop after a given step (to exercise restarts)."""


class RejectedEntityError(ValueError):
    """Raised by a fail-fast pass on the first entity that validation rejects."""

    def __init__(self, collection: str, entity_id: str, reasons: list[str]):
        super().__init__(f"{collection}: {entity_id} rejected ({', '.join(reasons)})")
        self.entity_id = entity_id


@dataclass
class PassResult:
    pass_id: str
    store: SyncStore
    collections: list[str]

    def index(self, collection: str, document: Column | None = None) -> DataFrame:
        """The collection's index after the pass with ``rebuilt`` for rows this pass wrote; ``document`` as in ``KeyedTable.read``."""
        return self.store.index_table(collection).read(document=document).select(
            "index_name", "doc_id", (F.col("written_by") == F.lit(self.pass_id)).alias("rebuilt"), "document"
        ).fillna(False, subset=["rebuilt"])


# ---------------------------------------------------------------- cursors


def sync_cursor_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved cursor of each of the seven feeds; missing or null means the epoch.

    An unreadable saved value fails the job instead of restarting from the epoch.
    """
    return cursor_table(spark, read_table(spark, base_dir, "sync_state"))


def _feed_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict[str, dt.datetime]]:
    cat = read_catalog(spark, base_dir)
    cursors = read_cursors(spark, read_table(spark, base_dir, "sync_state"))
    return tagged_feeds(cat, list(FEEDS.values()), cursors), cursors


def feed_batch_plan(spark: SparkSession, base_dir: str, size: int = 100) -> DataFrame:
    """Each feed cut, in (changed_at, id) order, into consecutive batches of ``size`` ids."""
    rows, _ = _feed_rows(spark, base_dir)
    return batch_plan(rows, size)


def feed_watermarks(spark: SparkSession, base_dir: str, size: int = 100) -> DataFrame:
    """The cursor each feed saves after a pass: the first change time of its last batch."""
    rows, cursors = _feed_rows(spark, base_dir)
    return watermarks(spark, rows, cursors, size)


def updated_state(state: DataFrame | None, marks: DataFrame, spark: SparkSession) -> DataFrame:
    """State rows after a pass: advanced feeds get their new cursor text, other keys stay.

    A feed that returned nothing keeps its old text; a missing or null one
    becomes the epoch.
    """
    if state is None:
        state = spark.createDataFrame([], "state_key string, state_value string")
    new_text = F.when(F.col("n_rows") > 0, format_cursor_text(F.col("new_since")))
    m = marks.select(F.col("feed").alias("state_key"), new_text.alias("_new"), F.lit(True).alias("_fed"))
    return (
        state.select("state_key", "state_value")
        .join(m, "state_key", "full_outer")
        .select(
            "state_key",
            F.when(F.col("_fed"), F.coalesce("_new", "state_value", F.lit(EPOCH_TEXT)))
            .otherwise(F.col("state_value"))
            .alias("state_value"),
        )
    )


def _save_state(store: SyncStore, marks: DataFrame, spark: SparkSession) -> None:
    new_state = updated_state(store.read_state(), marks, spark).withColumn("saved_at", F.current_timestamp())
    # The state is tiny (one row per key); one file keeps the version atomic.
    store.state_table().write(new_state.coalesce(1))


def sync_state_update(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write the advanced cursors of all seven feeds as a new state version, keeping other keys."""
    state = read_table(spark, base_dir, "sync_state")
    store = SyncStore(spark, store_dir or new_workspace(spark, "state"), initial_state=state)
    rows, cursors = _feed_rows(spark, base_dir)
    marks = watermarks(spark, rows, cursors)
    _save_state(store, marks, spark)
    return store.state_table().read().select("state_key", "state_value")


# ---------------------------------------------------------------- passes


def run_pass(
    spark: SparkSession,
    cat: Catalog,
    store: SyncStore,
    collections: list[str | Collection] | None = None,
    full: bool = False,
    stop_after: str | None = None,
    pass_id: str | None = None,
    lookback: dt.timedelta = dt.timedelta(0),
    fail_fast: bool = False,
) -> PassResult:
    """One sync pass over ``collections``: names of built-in ones or declarations (default the built-in three, in order).

    ``full`` starts from no state and empty indexes (a first load).
    ``stop_after`` names a step of ``STEPS`` after which the pass raises
    ``PassStopped``, leaving the store as a crash at that point would.
    ``lookback`` selects from that long before each saved cursor, so that rows
    committed late are found; no cursor moves back. ``fail_fast`` stops at a
    collection with a rejected entity, before its index and any cursor is written;
    otherwise rejected entities go to quarantine.
    """
    pass_id = pass_id or uuid.uuid4().hex
    chosen = [declared(c) for c in collections or COLLECTIONS]
    feeds = [f for c in chosen for f in c.feeds]
    names = [f.name for f in feeds]
    cursors = epoch_cursors(names) if full else read_cursors(spark, store.read_state(), names)
    result = PassResult(pass_id, store, [c.name for c in chosen])
    # Several collections share one read of the sources. A single one reads only the columns and rows it needs.
    with cat.read_once() if len(chosen) > 1 else nullcontext(cat) as tables:
        edited = []

        def keep(entities: DataFrame) -> DataFrame:
            edited.append(persist_adaptive(entities))
            return few_to_all(edited[-1])

        all_rows = persist_adaptive(tagged_feeds(tables, feeds, looking_back(cursors, lookback), keep))
        try:
            _run_collections(spark, tables, store, chosen, full, stop_after, pass_id, cursors, all_rows, fail_fast)
        finally:
            for kept in (all_rows, *edited):
                kept.unpersist()
    return result


def looking_back(cursors: dict[str, dt.datetime], lookback: dt.timedelta) -> dict[str, dt.datetime]:
    """Cursors moved back by ``lookback``; one at the epoch already selects everything."""
    return {name: since if since == EPOCH else since - lookback for name, since in cursors.items()}


def _run_collections(
    spark: SparkSession,
    cat: Catalog,
    store: SyncStore,
    chosen: list[Collection],
    full: bool,
    stop_after: str | None,
    pass_id: str,
    cursors: dict[str, dt.datetime],
    all_rows: DataFrame,
    fail_fast: bool,
) -> None:
    """Rebuild and write each collection in turn from the pass's feed rows, then save all cursors."""
    for declaration in chosen:
        collection = declaration.name
        rows = all_rows.where(F.col("feed").isin([f.name for f in declaration.feeds]))
        ids = persist_adaptive(rows.select("id").distinct())
        b = build(cat, declaration, ids)
        bad = b.rejected.first() if fail_fast else None
        if bad is not None:
            b.release()
            raise RejectedEntityError(collection, bad["id"], bad["reasons"])
        new_rows = b.index_rows().withColumn("written_by", F.lit(pass_id))
        if full:
            store.index_table(collection).replace_all(new_rows)
        else:
            store.ensure_index(collection)
            store.index_table(collection).upsert(new_rows)
            store.index_table(collection).compact_if_needed()
        store.quarantine(collection, ids, b.rejected.withColumn("written_by", F.lit(pass_id)))
        b.release()
        ids.unpersist()
        if stop_after == f"{collection}.index":
            raise PassStopped(stop_after)
        if stop_after == f"{collection}.cursors" and declaration != chosen[-1]:
            raise PassStopped(stop_after)
    # One version for all feeds: a pass that stops before it starts again from the same cursors.
    marks = watermarks(spark, all_rows, cursors)
    _save_state(store, marks.withColumn("new_since", F.greatest("new_since", "old_since")), spark)
    if stop_after == f"{chosen[-1].name}.cursors":
        raise PassStopped(stop_after)


def _store(spark: SparkSession, base_dir: str, store_dir: str | None, purpose: str) -> SyncStore:
    return SyncStore(
        spark,
        store_dir or new_workspace(spark, purpose),
        initial_log=read_table(spark, base_dir, "index_log"),
        initial_state=read_table(spark, base_dir, "sync_state"),
    )


def _typed(index: DataFrame, collection: Collection) -> DataFrame:
    schema = collection.schema
    parsed = index.select(F.from_json("document", schema).alias("d"))
    return parsed.select(*[F.col(f"d.{f.name}").alias(f.name) for f in schema.fields])


def first_load(spark: SparkSession, base_dir: str, collection: str | Collection, store_dir: str | None = None) -> DataFrame:
    """Load ``collection``, a built-in one or a declaration, from the epoch into its index table; return its documents."""
    c = declared(collection)
    store = SyncStore(spark, store_dir or new_workspace(spark, f"{c.name}-full"))
    run_pass(spark, read_catalog(spark, base_dir), store, [c], full=True)
    return _typed(store.index_table(c.name).read(), c)


def movies_full_build(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """First load of the movies index through the three movie feeds from the epoch."""
    return first_load(spark, base_dir, "movies", store_dir)


def genres_full_build(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """First load of the genres index through the two genre feeds from the epoch."""
    return first_load(spark, base_dir, "genres", store_dir)


def persons_full_build(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """First load of the persons index through the two person feeds from the epoch."""
    return first_load(spark, base_dir, "persons", store_dir)


def _incremental(
    spark: SparkSession, base_dir: str, collection: str, store_dir: str | None, lookback: dt.timedelta
) -> DataFrame:
    store = _store(spark, base_dir, store_dir, f"{collection}-sync")
    res = run_pass(spark, read_catalog(spark, base_dir), store, [collection], lookback=lookback)
    return res.index(collection)


def movies_incremental_sync(
    spark: SparkSession, base_dir: str, store_dir: str | None = None, lookback: dt.timedelta = dt.timedelta(0)
) -> DataFrame:
    """One resumable movies pass from the saved cursors into the current movies index."""
    return _incremental(spark, base_dir, "movies", store_dir, lookback)


def genres_incremental_sync(
    spark: SparkSession, base_dir: str, store_dir: str | None = None, lookback: dt.timedelta = dt.timedelta(0)
) -> DataFrame:
    """One resumable genres pass from the saved cursors into the current genres index."""
    return _incremental(spark, base_dir, "genres", store_dir, lookback)


def persons_incremental_sync(
    spark: SparkSession, base_dir: str, store_dir: str | None = None, lookback: dt.timedelta = dt.timedelta(0)
) -> DataFrame:
    """One resumable persons pass from the saved cursors into the current persons index."""
    return _incremental(spark, base_dir, "persons", store_dir, lookback)


def _all_indexes(res: PassResult, rebuilt_by: list[str] | None = None) -> DataFrame:
    out = None
    for c in COLLECTIONS:
        t = res.store.index_table(c).read()
        writers = rebuilt_by or [res.pass_id]
        df = t.select(
            "index_name", "doc_id", F.coalesce(F.col("written_by").isin(writers), F.lit(False)).alias("rebuilt"), "document"
        )
        out = df if out is None else out.unionByName(df)
    return out


def catalog_sync_pass(
    spark: SparkSession, base_dir: str, store_dir: str | None = None, lookback: dt.timedelta = dt.timedelta(0)
) -> DataFrame:
    """The whole pass: movies, genres, persons from one source snapshot and one state."""
    store = _store(spark, base_dir, store_dir, "catalog-sync")
    res = run_pass(spark, read_catalog(spark, base_dir), store, lookback=lookback)
    return _all_indexes(res)


def sync_resume_after_stop(
    spark: SparkSession, base_dir: str, stop_after: str = "movies.index", store_dir: str | None = None
) -> DataFrame:
    """A pass stopped after ``stop_after`` and run again from the state and index it left.

    ``rebuilt`` is true for documents either run wrote.
    """
    store = _store(spark, base_dir, store_dir, "resume")
    cat = read_catalog(spark, base_dir)
    first_id = uuid.uuid4().hex
    try:
        run_pass(spark, cat, store, stop_after=stop_after, pass_id=first_id)
    except PassStopped:
        pass
    res = run_pass(spark, cat, store)
    return _all_indexes(res, rebuilt_by=[first_id, res.pass_id])


def sync_replay_idempotence(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Two passes over unchanged sources: what the second writes, and whether it changed anything."""
    store = _store(spark, base_dir, store_dir, "replay")
    cat = read_catalog(spark, base_dir)
    run_pass(spark, cat, store)
    before = {c: store.index_table(c).latest_commit() for c in COLLECTIONS}
    second = run_pass(spark, cat, store)
    out = None
    for c in COLLECTIONS:
        old_df = store.index_table(c).read(as_of=before[c]).select(
            "doc_id", canonical_json(F.col("document"), c).alias("_old")
        )
        new_df = store.index_table(c).read().where(F.col("written_by") == F.lit(second.pass_id))
        df = new_df.join(old_df, "doc_id", "left").select(
            "index_name",
            "doc_id",
            (~F.coalesce(canonical_json(F.col("document"), c) == F.col("_old"), F.lit(False))).alias("changed"),
        )
        out = df if out is None else out.unionByName(df)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

SYNC_CURSOR_READ_SQL = CATALOG_CTES + CURSOR_CTES + """
SELECT cur.feed, cur.since, CASE WHEN s.state_value IS NULL THEN 'default' ELSE 'saved' END AS origin
  FROM cur LEFT JOIN sync_state s ON s.state_key = cur.feed"""

_RANKED = CATALOG_CTES + FEED_ROWS_CTES + """,
ranked AS (SELECT feed, id, changed_at,
                  row_number() OVER (PARTITION BY feed ORDER BY changed_at, id) AS rn,
                  count(*) OVER (PARTITION BY feed) AS n
             FROM feed_rows)
"""

FEED_BATCH_PLAN_SQL = _RANKED + """
SELECT feed, CAST((rn - 1) // 100 AS BIGINT) AS batch_no, list(id ORDER BY rn) AS ids,
       min(changed_at) AS first_changed_at, CAST(count(*) AS INTEGER) AS n_ids
  FROM ranked GROUP BY feed, (rn - 1) // 100"""

FEED_WATERMARKS_SQL = _RANKED + """
SELECT cur.feed, cur.since AS old_since, coalesce(m.n, 0) AS n_rows, coalesce(m.changed_at, cur.since) AS new_since
  FROM cur LEFT JOIN (SELECT feed, n, changed_at FROM ranked WHERE rn = 100 * ((n - 1) // 100) + 1) m
    ON m.feed = cur.feed"""

_FULL = CATALOG_CTES + FILM_LISTS_CTES + FULL_BUILD_SELECTION_CTES

MOVIES_FULL_BUILD_SQL = _FULL + """
SELECT id, imdb_rating, genre, genres, title, description, director, actors_names, writers_names, actors, writers
  FROM movie_docs"""
GENRES_FULL_BUILD_SQL = _FULL + "SELECT id, name, description, film_ids FROM genre_docs"
PERSONS_FULL_BUILD_SQL = _FULL + "SELECT id, name, role, film_ids FROM person_docs"
