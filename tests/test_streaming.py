"""The streaming sync equals the full builds, across restarts and split input."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators.export import as_index_rows, canonical_json
from marquee.plans import sync
from marquee.streaming.sync import SOURCES, start_catalog_sync, streaming_sync_with_updates


def _split_sources(sf_dir, parts):
    """Copy each source table into ``parts`` files, one folder per table; returns the file lists."""
    files = {}
    for name in SOURCES:
        table = pq.read_table(os.path.join(sf_dir, f"{name}.parquet"))
        n = table.num_rows
        files[name] = []
        for i in range(parts):
            chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
            files[name].append((chunk, f"part-{i}.parquet"))
    return files


def _add(out_dir, files, i):
    for name, chunks in files.items():
        folder = os.path.join(out_dir, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        chunk, fname = chunks[i]
        pq.write_table(chunk, os.path.join(folder, fname))


def _want(spark, sf_dir):
    out = {}
    for c in sync.COLLECTIONS:
        full = getattr(sync, f"{c}_full_build")(spark, sf_dir)
        for r in as_index_rows(full, c).select("doc_id", canonical_json(F.col("document"), c).alias("d")).collect():
            out[(c, r["doc_id"])] = r["d"]
    return out


def _got(index):
    out = {}
    for c in sync.COLLECTIONS:
        part = index.where(F.col("index_name") == c)
        for r in part.select("doc_id", canonical_json(F.col("document"), c).alias("d")).collect():
            out[(c, r["doc_id"])] = r["d"]
    return out


def test_stream_in_pieces_with_a_restart_equals_the_full_builds(spark, sf0001, scratch):
    src = os.path.join(scratch, "stream-src")
    root = os.path.join(scratch, "stream-root")
    files = _split_sources(sf0001, 3)
    # The links arrive before the entities they point at, in a later file.
    _add(src, {k: v for k, v in files.items() if k in ("person_film_work", "genre_film_work")}, 0)
    _add(src, {k: v for k, v in files.items() if k not in ("person_film_work", "genre_film_work")}, 0)
    q, _ = start_catalog_sync(spark, src, root, max_files_per_trigger=1, max_landing_folders=2)
    q.awaitTermination()
    assert q.exception() is None
    for i in (1, 2):
        _add(src, files, i)
    q, s = start_catalog_sync(spark, src, root, max_files_per_trigger=1, max_landing_folders=2)  # restart
    q.awaitTermination()
    assert q.exception() is None
    assert _got(s.index()) == _want(spark, sf0001)
    landing = os.listdir(os.path.join(root, "landing", "film_work"))
    assert any(n.startswith("base=") for n in landing)  # batches were folded into a base


def test_later_rows_update_and_invalidate_documents(spark, scratch):
    from marquee.schemas import SOURCE_SCHEMAS
    from tests.builder import ts, uid

    src = os.path.join(scratch, "stream-edge-src")
    root = os.path.join(scratch, "stream-edge-root")
    film_a, film_b, person = uid(1), uid(2), uid(3)

    def add(name, rows, part):
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(src, f"{name}.parquet", f"part={part}"))

    t1, t2 = ts("2026-01-01 00:00:00"), ts("2026-02-01 00:00:00")
    for name in SOURCES:
        os.makedirs(os.path.join(src, f"{name}.parquet"), exist_ok=True)
    add("film_work", [(film_a, "Old title", None, 1.0, "movie", t1, t1), (film_b, "B", None, 2.0, "movie", t1, t1)], 0)
    add("person", [(person, "Someone", t1)], 0)
    add("person_film_work", [(film_b, person, "actor")], 0)
    q, s = start_catalog_sync(spark, src, root)
    q.awaitTermination()
    movies = {r["doc_id"] for r in s.index().where("index_name = 'movies'").collect()}
    assert movies == {film_a, film_b}

    add("film_work", [(film_a, "New title", None, 1.0, "movie", t1, t2)], 1)  # a later version of film A
    add("person_film_work", [(film_b, person, "producer")], 1)  # makes film B invalid
    q, s = start_catalog_sync(spark, src, root)
    q.awaitTermination()
    docs = {r["doc_id"]: r["document"] for r in s.index().where("index_name = 'movies'").collect()}
    assert set(docs) == {film_a}
    assert '"New title"' in docs[film_a]
    roles = [r["document"] for r in s.index().where("index_name = 'persons'").collect()]
    assert any('"producer"' in d for d in roles)


def test_the_version_edited_last_counts_whenever_it_arrives(spark, scratch):
    from marquee.schemas import SOURCE_SCHEMAS
    from tests.builder import ts, uid

    src, root = os.path.join(scratch, "stream-versions-src"), os.path.join(scratch, "stream-versions-root")
    film, person, genre = uid(11), uid(12), uid(13)
    old, new = ts("2026-01-01 00:00:00"), ts("2026-02-01 00:00:00")
    for name in SOURCES:
        os.makedirs(os.path.join(src, f"{name}.parquet"))

    def arrive(part, **tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(src, f"{name}.parquet", f"part={part}"))
        query, sync_ = start_catalog_sync(spark, src, root, max_landing_folders=1)  # a restart every time
        query.awaitTermination()
        assert query.exception() is None
        return {(r["index_name"], r["doc_id"]): r["document"] for r in sync_.index().collect()}

    first = arrive(
        0,
        film_work=[(film, "New title", None, 1.0, "movie", old, new)],
        person=[(person, None, new)],
        genre=[(genre, "Drama", None, None)],
        person_film_work=[(film, person, "actor")],
        genre_film_work=[(film, genre)],
    )
    assert set(first) == {("movies", film), ("genres", genre)}  # the person has no name and is rejected
    # An older film row, in another spelling of its id, and a genre row that has a time arrive later.
    second = arrive(
        1,
        film_work=[(f" {film.upper()}", "Old title", None, 1.0, "movie", old, old)],
        person=[(person, "Old name", old)],
        genre=[(genre, "Comedy", None, old)],
    )
    assert set(second) == set(first)
    assert '"New title"' in second["movies", film] and '"Comedy"' in second["movies", film] and '"Comedy"' in second["genres", genre]
    # The person is named at last, and leaves the quarantine.
    third = arrive(2, person=[(person, "New name", ts("2026-03-01 00:00:00"))])
    assert set(third) == {*first, ("persons", person)} and '"New name"' in third["movies", film]
    assert spark.read.parquet(os.path.join(root, "store", "quarantine", "persons", "v=*")).count() == 2


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_two_extracts_equal_the_full_builds_of_their_latest_rows(spark, scratch, request, dataset):
    base_dir = request.getfixturevalue(dataset)
    merged = os.path.join(scratch, f"latest-{dataset}")
    os.makedirs(merged)
    for name in SOURCES:
        rows = [r | {"later": i} for i, n in enumerate((name, f"{name}_later")) for r in pq.read_table(os.path.join(base_dir, f"{n}.parquet")).to_pylist()]
        if "modified" in rows[0]:
            rows.sort(key=lambda r: (r["modified"] is not None, r["modified"] or 0, r["later"]))
            rows = list({r["id"].strip().lower(): r for r in rows}.values())
        table = pa.Table.from_pylist([{k: v for k, v in r.items() if k != "later"} for r in rows], pq.read_schema(os.path.join(base_dir, f"{name}.parquet")))
        pq.write_table(table, os.path.join(merged, f"{name}.parquet"))
    assert _got(streaming_sync_with_updates(spark, base_dir)) == _want(spark, merged)
