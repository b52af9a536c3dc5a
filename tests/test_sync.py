"""Invariants of the resumable sync on sf0.001."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from marquee.operators.export import as_index_rows, canonical_json
from marquee.plans import sync
from marquee.sinks.store import SyncStore
from marquee.sources.catalog import read_catalog, read_table
from marquee.sources.state import read_cursors


def _store(spark, base_dir, root):
    return SyncStore(
        spark, root, initial_log=read_table(spark, base_dir, "index_log"),
        initial_state=read_table(spark, base_dir, "sync_state"),
    )


def _documents(store, collection):
    t = store.index_table(collection).read()
    return {r["doc_id"]: r["d"] for r in t.select("doc_id", canonical_json(F.col("document"), collection).alias("d")).collect()}


def _state(store):
    return {r["state_key"]: r["state_value"] for r in store.read_state().collect()}


@pytest.fixture(scope="module")
def uninterrupted(spark, sf0001, scratch):
    store = _store(spark, sf0001, os.path.join(scratch, "uninterrupted"))
    sync.run_pass(spark, read_catalog(spark, sf0001), store)
    return store


@pytest.mark.parametrize("step", sync.STEPS)
def test_restart_after_any_write_ends_as_an_uninterrupted_pass(spark, sf0001, scratch, uninterrupted, step):
    store = _store(spark, sf0001, os.path.join(scratch, f"stopped-{step}"))
    cat = read_catalog(spark, sf0001)
    with pytest.raises(sync.PassStopped):
        sync.run_pass(spark, cat, store, stop_after=step)
    sync.run_pass(spark, cat, store)
    for c in sync.COLLECTIONS:
        assert _documents(store, c) == _documents(uninterrupted, c)
    assert _state(store) == _state(uninterrupted)


def test_a_pass_reads_every_source_row_once(spark, sf0001, scratch):
    cat = read_catalog(spark, sf0001)
    keys = {"films": "id", "persons": "id", "genres": "id", "credit_links": "film_id", "genre_links": "film_id"}
    read = {name: spark.sparkContext.accumulator(0) for name in keys}

    def counted(name, key):
        def seen(value):
            read[name].add(1)
            return value

        return getattr(cat, name).withColumn(key, F.udf(seen, "string").asNondeterministic()(key))

    sync.run_pass(spark, replace(cat, **{n: counted(n, k) for n, k in keys.items()}), _store(spark, sf0001, os.path.join(scratch, "once")))
    assert {n: a.value for n, a in read.items()} == {n: getattr(cat, n).count() for n in keys}


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_second_pass_rewrites_only_the_last_batches_and_changes_nothing(spark, request, dataset):
    out = sync.sync_replay_idempotence(spark, request.getfixturevalue(dataset))
    rows = out.collect()
    assert rows and not any(r["changed"] for r in rows)


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_incremental_pass_from_nothing_equals_the_full_build(spark, request, scratch, dataset):
    base_dir = request.getfixturevalue(dataset)
    store = SyncStore(spark, os.path.join(scratch, f"from-nothing-{dataset}"))
    sync.run_pass(spark, read_catalog(spark, base_dir), store)
    for c in sync.COLLECTIONS:
        full = getattr(sync, f"{c}_full_build")(spark, base_dir)
        want = {r["doc_id"]: r["d"] for r in as_index_rows(full, c).select(
            "doc_id", canonical_json(F.col("document"), c).alias("d")).collect()}
        assert _documents(store, c) == want


def test_written_state_reads_back_as_the_new_cursors(spark, sf0001, scratch):
    out = sync.sync_state_update(spark, sf0001, store_dir=os.path.join(scratch, "state-update"))
    state = {r["state_key"]: r["state_value"] for r in out.collect()}
    assert state["movies_since_v1"] == "2024-01-01"  # a key naming no feed is kept as it was
    assert len(state) == 8
    marks = {r["feed"]: r for r in sync.feed_watermarks(spark, sf0001).collect()}
    back = read_cursors(spark, out)
    for feed, m in marks.items():
        assert back[feed].replace(tzinfo=None) == m["new_since"]


def test_incremental_output_marks_rebuilt_documents(spark, sf0001):
    out = sync.movies_incremental_sync(spark, sf0001)
    rebuilt = {r["doc_id"] for r in out.where("rebuilt").collect()}
    affected = {r["id"] for r in sync.read_catalog(spark, sf0001).films.select("id").collect()}
    assert rebuilt and rebuilt <= affected
    assert out.select("doc_id").distinct().count() == out.count()


def test_rebuilt_documents_equal_fresh_documents(spark, sf0001):
    from marquee.plans import documents

    out = sync.catalog_sync_pass(spark, sf0001).where("rebuilt")
    fresh = {
        "movies": documents.movie_documents(spark, sf0001),
        "genres": documents.genre_documents(spark, sf0001),
        "persons": documents.person_documents(spark, sf0001),
    }
    for c, docs in fresh.items():
        want = {r["doc_id"]: r["d"] for r in as_index_rows(docs, c).select(
            "doc_id", canonical_json(F.col("document"), c).alias("d")).collect()}
        got = {r["doc_id"]: r["d"] for r in out.where(F.col("index_name") == c).select(
            "doc_id", canonical_json(F.col("document"), c).alias("d")).collect()}
        assert got and all(want[k] == v for k, v in got.items())
