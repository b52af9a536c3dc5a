"""Jobs on a catalogue where one person holds a third of all credits and one genre most links."""

import os
import random

import pytest

from marquee.plans import changes, documents, quality
from tests.builder import ts, uid, write_tables
from marquee.operators.skew import HOT_KEY_ROWS_SETTING, SPLIT_SETTING, hot_keys, split_needed
from tests.compare import assert_same


@pytest.fixture(scope="module")
def skewed(spark, scratch):
    rnd = random.Random(7)
    films = [(uid(i), f"Film {i}", None, 5.0, "movie", ts("2025-01-01 00:00:00"),
              ts("2026-05-01 00:00:00") if i % 3 else None) for i in range(1, 601)]
    persons = [(uid(10_000 + i), f"Person {i % 50}", ts("2026-04-01 00:00:00")) for i in range(200)]
    genres = [(uid(20_000 + i), f"Genre {i}", None, ts("2026-03-01 00:00:00")) for i in range(10)]
    hot_person, hot_genre = persons[0][0], genres[0][0]
    credits = []
    for f in films:
        credits.append((f[0], hot_person, "actor"))  # the placeholder credited everywhere
        for _ in range(2):
            credits.append((f[0], rnd.choice(persons[1:])[0], rnd.choice(["actor", "writer", "director"])))
    genre_links = [(f[0], hot_genre) for f in films] + [(f[0], rnd.choice(genres[1:])[0]) for f in films[::4]]
    return write_tables(spark, os.path.join(scratch, "skewed"), film_work=films, person=persons, genre=genres,
                        person_film_work=credits, genre_film_work=genre_links)


@pytest.mark.parametrize("job,sql", [
    (documents.movie_documents, documents.MOVIE_DOCUMENTS_SQL),
    (documents.genre_documents, documents.GENRE_DOCUMENTS_SQL),
    (documents.person_documents, documents.PERSON_DOCUMENTS_SQL),
    (changes.affected_movie_ids, changes.AFFECTED_MOVIE_IDS_SQL),
    (changes.change_fanout, changes.CHANGE_FANOUT_SQL),
    (quality.unlinked_entities, quality.UNLINKED_ENTITIES_SQL),
    (documents.namesake_credits, documents.NAMESAKE_CREDITS_SQL),
])
@pytest.mark.parametrize("split", ["auto", "always"])
def test_hot_keys_give_exact_results(spark, skewed, job, sql, split):
    spark.conf.set(SPLIT_SETTING, split)
    spark.conf.set(HOT_KEY_ROWS_SETTING, "100")  # with "always", the placeholder person and the hot genre split off
    try:
        assert_same(job(spark, skewed), sql, skewed)
    finally:
        spark.conf.unset(HOT_KEY_ROWS_SETTING)
        spark.conf.unset(SPLIT_SETTING)


def test_split_runs_only_without_adaptive_skew_handling(spark):
    assert not split_needed(spark)
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        assert split_needed(spark)
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def test_hot_keys_are_found_and_bounded(spark, skewed):
    from marquee.sources.catalog import read_catalog

    cat = read_catalog(spark, skewed)
    hot = hot_keys(cat.credit_links, "person_id", 100)
    assert hot == [uid(10_000)]
    assert len(hot_keys(cat.credit_links, "person_id", 0)) <= cat.credit_links.count()


def test_forced_split_broadcasts_only_the_hot_rows(spark, skewed):
    import contextlib
    import io

    spark.conf.set(SPLIT_SETTING, "always")
    spark.conf.set(HOT_KEY_ROWS_SETTING, "100")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            documents.movie_documents(spark, skewed).explain()
        plan = buf.getvalue()
    finally:
        spark.conf.unset(HOT_KEY_ROWS_SETTING)
        spark.conf.unset(SPLIT_SETTING)
    assert "Union" in plan and "BroadcastExchange" in plan
    assert uid(10_000) in plan  # the hot person's id is the split predicate
