"""What jobs over large tables send between tasks: each test pins one way of keeping it small, and that the rows stay right."""

import re

from pyspark.sql import functions as F

from marquee.functions.ids import packed_id, unpacked_id
from marquee.operators.builds import part_for
from marquee.operators.caching import FEW_IDS_SETTING, few_to_all
from marquee.operators.collections import MOVIES
from marquee.operators.export import document_digest
from marquee.operators.terms import term_table
from marquee.schemas import DOCUMENT_SCHEMAS
from marquee.sinks.keyed import KeyedTable
from marquee.sources.catalog import read_catalog
from marquee.streaming.sync import StreamingCatalogSync
from tests.builder import uid


def shuffles(df):
    """The keys of every shuffle that the plan of ``df`` holds."""
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", df._jdf.queryExecution().executedPlan().toString())


def test_terms_are_dealt_out_by_document(spark):
    docs = spark.createDataFrame([(uid(1), "harbour lights harbour", "x"), (uid(2), "harbour", None)], "id string, name string, description string")
    docs = docs.withColumn("film_ids", F.array().cast("array<string>")).select(DOCUMENT_SCHEMAS["genres"].names)
    terms = term_table(docs, "genres")
    assert [re.sub(r"#\d+", "", keys) for keys in shuffles(terms)] == ["id"]
    assert {(r.id, r.field, r.freq) for r in terms.where("term like 'harb%'").collect()} == {(uid(1), "name", 2), (uid(2), "name", 1)}


def test_only_links_of_earlier_batches_are_followed(spark, tmp_path):
    sync = StreamingCatalogSync(spark, str(tmp_path))
    for epoch in (0, 1):
        links = spark.createDataFrame([(uid(epoch), uid(9))], "film_work_id string, genre_id string")
        rows = links.withColumns({"_snapshot": F.lit(0), "_epoch": F.lit(epoch).cast("long")})
        rows.write.parquet(f"{sync.landing_path('genre_film_work')}/batch={epoch:012d}-a")
    assert sync.landed("genre_film_work").count() == 2
    assert [r.film_work_id for r in sync.landed("genre_film_work", before=1).collect()] == [uid(0)]


def test_packed_ids_are_small_and_come_back_unchanged(spark):
    ids = [uid(77), "0123456789abcdef", "", "é-1", uid(5).upper(), None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", packed_id("id"))
    rows = df.withColumn("back", unpacked_id(F.col("packed"))).collect()
    assert [r.back for r in rows] == ids and len(rows[0].packed) == 16
    assert len({bytes(r.packed) for r in rows if r.packed is not None}) == len(ids) - 1


def test_commits_merge_what_is_asked_of_a_document_and_not_its_text(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path))
    rows = spark.createDataFrame([("movies", "a", "xx", "w"), ("movies", "b", "yyy", "w")], "index_name string, doc_id string, document string, written_by string")
    table.replace_all(rows)
    table.upsert(rows.where("doc_id = 'a'").withColumn("document", F.lit("zzzz")), rows.where("doc_id = 'b'").select("doc_id"), "movies")
    found = table.read(document=F.length("document"))
    assert [(r.doc_id, r.document) for r in found.collect()] == [("a", 4)]


def test_links_stay_whole_when_most_documents_are_rebuilt(spark, sf0001):
    cat = read_catalog(spark, sf0001)
    every = cat.films.select("id").distinct().persist()
    few = every.limit(3).persist()
    assert part_for(cat, MOVIES, every).credit_links is cat.credit_links
    assert part_for(cat, MOVIES, few).credit_links.select("film_id").distinct().count() <= 3
    every.unpersist()
    few.unpersist()


def test_few_ids_go_to_the_large_table(spark):
    ids = spark.range(3).persist()
    large = spark.range(100).withColumn("v", F.lit(1))
    before = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold", FEW_IDS_SETTING)}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        near = large.join(few_to_all(ids), "id", "left_semi")
        assert not shuffles(near) and near.count() == 3
        spark.conf.set(FEW_IDS_SETTING, "2")
        far = large.join(few_to_all(ids), "id", "left_semi")
        assert shuffles(far) and far.count() == 3
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
        ids.unpersist()


def test_digests_compare_like_documents(spark):
    texts = ['{"id": "a", "name": "n"}', '{"name":"n","id":"a"}', '{"id": "a", "name": null}', None]
    df = spark.createDataFrame([(t,) for t in texts], "d string").select(document_digest(F.col("d"), F.lit("genres")).alias("d"))
    one, same, other, none = (r.d for r in df.collect())
    assert one == same != other and none is None and len(one) == 32
