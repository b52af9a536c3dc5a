"""Cases at the edges of cursors, index mappings, the quarantine and person credits."""

from pyspark.sql import functions as F

from marquee.functions.jsonfields import is_json_object, unknown_fields
from marquee.functions.times import format_cursor_text, parse_cursor_text
from marquee.plans.documents import person_credit_documents, person_documents
from marquee.sinks.store import SyncStore


def test_cursor_text_survives_clock_changes(spark):
    texts = ["2021-03-14 02:30:00+00:00", "2021-11-07 05:30:00.000001+00:00", "1969-12-31 23:59:59.500000+00:00"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        assert [r[0] for r in df.select(format_cursor_text(parse_cursor_text(F.col("t")))).collect()] == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_single_nested_object_is_checked_like_a_list(spark):
    bodies = ['{"actors": {"id": "1", "role": "x"}}', '{"actors": [{"id": "1", "name": "x"}]}', '{"actors": null}']
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    assert [r[0] for r in df.select(unknown_fields(F.col("b"), F.lit("movies"))).collect()] == [["actors.role"], [], []]


def test_large_body_is_one_object(spark):
    ids = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(700_000)), lambda i: F.format_string('"%036d"', i)), ",")
    df = spark.range(1).select(F.concat(F.lit('{"film_ids": ['), ids, F.lit("]}")).alias("b"))
    assert df.select(is_json_object(F.col("b"))).first()[0]


def test_quarantine_keeps_unchecked_ids(spark, tmp_path):
    store = SyncStore(spark, str(tmp_path))

    def rejected(*ids):
        return spark.createDataFrame([("movies", i, ["unknown_role"], "p") for i in ids], "collection string, id string, reasons array<string>, written_by string")

    store.quarantine("movies", rejected("a", "b"), rejected("a", "b"))
    store.quarantine("movies", rejected("b", "c"), rejected("c"))
    assert sorted(r.id for r in store.quarantine_table("movies").read().collect()) == ["a", "c"]


def test_person_credits_hold_the_same_roles_and_films(spark, sf0001):
    whole = person_credit_documents(spark, sf0001).select("id", F.array_sort(F.array_distinct("credits.role")).alias("role"), F.array_sort(F.array_distinct("credits.film_id")).alias("film_ids"))
    assert whole.exceptAll(person_documents(spark, sf0001).select("id", "role", "film_ids")).isEmpty()
    assert whole.count() == person_documents(spark, sf0001).count()
