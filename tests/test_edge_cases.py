"""Edge cases on a small catalogue written by the test."""

import os
import tempfile

import pytest

from marquee.plans import changes, documents, quality, sync, text
from marquee.sources.state import UnreadableCursorError, read_cursors
from tests.builder import ts, uid, write_tables

F1, F2, F3, F4, F5 = (uid(i) for i in range(1, 6))
P1, P2, P3, P4 = (uid(i) for i in range(101, 105))
G1, G2, G3 = (uid(i) for i in range(201, 204))
T0 = ts("2026-05-01 00:00:00")


@pytest.fixture(scope="module")
def catalog(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    films = [
        (F1, " Star Wars", "A lighthouse keeper's tale", 8.6, "movie", T0, ts("2026-05-20 08:00:00")),
        (F2, "LONELY", None, None, "movie", T0, ts("2026-05-20 08:00:00")),  # no links at all
        (F3, "Rejected", "x", 1.0, "movie", T0, ts("2026-01-01 00:00:00")),
        (F4, "Invisible", "y", 2.0, None, T0, None),  # null modified
        (F5, "Namesakes", "z", 3.0, "tv_show", T0, ts("2026-02-01 00:00:00")),
    ]
    persons = [
        (P1, "Mark Hamill", ts("2026-05-19 00:00:00")),
        (P2, "George Lucas", ts("2025-01-01 00:00:00")),
        (P3, "Mark Hamill", ts("2025-01-01 00:00:00")),  # a namesake of P1
        (P4, None, ts("2025-01-01 00:00:00")),  # no name
    ]
    genres = [
        (G1, "Sci-Fi", None, ts("2024-01-01 00:00:00")),
        (G2, "Drama", "d", ts("2026-05-21 00:00:00")),
        (G3, "Unlinked", None, ts("2024-01-01 00:00:00")),
    ]
    credits = [
        (F1, P2, "director"),
        (F1.upper(), P1, "actor"),  # upper-case film id
        (F1, P1, "actor"),  # repeated link
        (F1, P1, "writer"),  # one person, two roles
        (F3, P2, "producer"),
        (F3, P1, None),
        (F5, P1, "actor"),
        (F5, P3, "actor"),
        (F4, P2, "actor"),
        (F1, uid(999), "actor"),  # person that does not exist
    ]
    genre_links = [(F1, G2), (F1, G1), (F1, G1.upper()), (F5, G2), (uid(998), G2)]
    state = [
        ("movie_film_work_since", "2026-05-20 08:00:00+00", ts("2026-05-21 00:00:00")),
        ("movie_genre_since", None, ts("2026-05-21 00:00:00")),
        ("old_key", "2024-01-01", ts("2024-01-02 00:00:00")),
    ]
    log = [
        (1, "movies", F2, ts("2026-01-01 00:00:00"), '{"id": "%s", "title": "old"}' % F2),
        (2, "movies", F2, ts("2026-01-02 00:00:00"), '{"id": "%s", "title": "new", "type": "movie"}' % F2),
        (3, "movies", F3, ts("2026-01-03 00:00:00"), '{"id": "%s", "actors": [{"id": "a", "role": "x"}]}' % F3),
        (4, "movies", F5, ts("2026-01-04 00:00:00"), '{"id": "%s", "title": "trunc' % F5),
        (5, "genres", G1, ts("2026-01-05 00:00:00"), "[1, 2]"),
    ]
    return write_tables(
        spark, root, film_work=films, person=persons, genre=genres, person_film_work=credits,
        genre_film_work=genre_links, sync_state=state, index_log=log,
    )


def by_id(df, key="id"):
    return {r[key]: r for r in df.collect()}


def test_film_without_links_gets_empty_lists(spark, catalog):
    d = by_id(documents.movie_documents(spark, catalog))[F2]
    for field in ("genre", "genres", "director", "actors_names", "writers_names", "actors", "writers"):
        assert d[field] == []
    assert d["imdb_rating"] is None and d["description"] is None


def test_lists_are_sorted_distinct_and_keep_namesakes(spark, catalog):
    docs = by_id(documents.movie_documents(spark, catalog))
    d = docs[F1]
    assert d["genre"] == ["Drama", "Sci-Fi"]
    assert [g["id"] for g in d["genres"]] == sorted([G1, G2])
    assert d["director"] == ["George Lucas"]
    assert d["actors_names"] == ["Mark Hamill"]  # repeated link counts once; missing person dropped
    assert d["writers_names"] == ["Mark Hamill"]  # same person, second role
    assert d["title"] == " Star Wars"  # untrimmed
    assert docs[F5]["actors_names"] == ["Mark Hamill", "Mark Hamill"]


def test_unknown_and_null_roles_reject_the_film(spark, catalog):
    assert F3 not in by_id(documents.movie_documents(spark, catalog))
    rejected = by_id(quality.rejected_films(spark, catalog))
    assert rejected[F3]["bad_roles"] == [None, "producer"]
    q = {(r["collection"], r["id"]): r["reasons"] for r in quality.quarantined_rows(spark, catalog).collect()}
    assert q[("movies", F3)] == ["bad_role"]
    assert q[("persons", P1)] == ["null_role"]
    assert q[("persons", P4)] == ["null_name"]


def test_unlinked_genre_and_person_are_valid_with_empty_lists(spark, catalog):
    g = by_id(documents.genre_documents(spark, catalog))[G3]
    assert g["film_ids"] == []
    p = by_id(documents.person_documents(spark, catalog))
    assert P1 not in p and P4 not in p  # null role link, null name
    assert p[P2]["role"] == ["actor", "director", "producer"]


def test_feeds_are_inclusive_and_skip_null_times(spark, catalog):
    changed = by_id(changes.changed_films(spark, catalog, since=ts("2026-05-20 08:00:00")))
    assert set(changed) == {F1, F2}
    everything = by_id(changes.changed_films(spark, catalog))
    assert F4 not in everything


def test_affected_ids_merge_feeds_with_their_cursors(spark, catalog):
    got = by_id(changes.affected_movie_ids(spark, catalog))
    assert got[F1]["n_feeds"] == 3  # own edit, genre G2 edit, person P1 edit
    assert uid(998) in got  # link to a film that does not exist still yields its id
    # F3's own edit predates its cursor and it has no genre; the person feed has no saved
    # cursor, so it runs from the epoch and reaches F3 through its credits.
    assert got[F3]["n_feeds"] == 1
    assert got[F5]["n_feeds"] == 2
    assert F4 in got  # null modified, but credited to a person the person feed returns


def test_cursor_read_and_unreadable_value(spark, catalog, scratch):
    cur = by_id(sync.sync_cursor_read(spark, catalog), "feed")
    assert cur["movie_genre_since"]["origin"] == "default"
    assert cur["movie_film_work_since"]["origin"] == "saved"
    assert len(cur) == 7
    bad = spark.createDataFrame([("genre_genre_since", "yesterday", None)], "state_key string, state_value string, saved_at timestamp")
    with pytest.raises(UnreadableCursorError):
        read_cursors(spark, bad)
    assert set(read_cursors(spark, None)) == set(cur)


def test_ties_at_one_instant_split_at_exactly_100(spark, scratch):
    root = os.path.join(scratch, "ties")
    films = [(uid(5000 + i), f"t{i}", None, None, "movie", T0, T0) for i in range(250)]
    write_tables(spark, root, film_work=films)
    plan = sync.feed_batch_plan(spark, root).where("feed = 'movie_film_work_since'").orderBy("batch_no").collect()
    assert [r["n_ids"] for r in plan] == [100, 100, 50]
    assert plan[0]["ids"] == sorted(f[0] for f in films)[:100]
    marks = by_id(sync.feed_watermarks(spark, root), "feed")["movie_film_work_since"]
    assert marks["n_rows"] == 250


def test_omitted_rating_defaults_but_null_stays(spark, catalog):
    films = spark.read.parquet(os.path.join(catalog, "film_work.parquet")).drop("rating")
    out = by_id(documents.film_field_defaults_from(spark, catalog, films))
    assert out[F2]["imdb_rating"] == 0.0
    assert by_id(documents.movie_documents(spark, catalog))[F2]["imdb_rating"] is None


def test_term_tables_follow_the_declared_order(spark, catalog):
    terms = {(r["id"], r["field"], r["term"]): r["freq"] for r in text.movie_term_table(spark, catalog).collect()}
    assert terms[(F1, "description", "keeper'")] == 1
    assert terms[(F1, "actors.name", "hamil")] == 1
    assert (F1, "description", "a") not in terms


def test_timestamp_text_and_omitted_fields(spark):
    from marquee.sources.catalog import normalize_films, normalize_genres

    # Made-up extract rows: timestamps as text, in the forms a text-based export produces.
    raw = spark.createDataFrame(
        [(F1, "t", "d", "movie", "2021-06-16 20:14:09.313086+00", "June 16, 2021")],
        "id string, title string, description string, type string, created string, modified string",
    )
    row = normalize_films(raw).collect()[0]
    assert row["rating"] == 0.0
    assert str(row["created"]) == "2021-06-16 20:14:09.313086"
    assert str(row["modified"]) == "2021-06-16 00:00:00"
    g = normalize_genres(spark.createDataFrame([(G1, "n")], "id string, name string")).collect()[0]
    assert g["description"] == ""


def test_one_json_object_exactly(spark):
    from pyspark.sql import functions as F

    from marquee.functions.jsonfields import is_json_object

    # Made-up bodies: valid, truncated, not an object, trailing text, two values, single quotes, repeated keys.
    bodies = {
        '{"a": 1, "b": {"c": [1, 2]}}': True,
        '{"a": 1, "b": [1, 2': False,
        "[1, 2]": False,
        '{"a": 1} xx': False,
        '{"a": 1}}': False,
        '{"a": 1},{"b": 2}': False,
        "{'a': 1}": False,
        '{"a": 1, "a": 2}': True,
        ' {"t": "x ] } \\" ,"} ': True,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r["body"]: r["ok"] for r in df.select("body", is_json_object(F.col("body")).alias("ok")).collect()}
    assert got == bodies
