"""The append-only keyed table: upserts, tombstones, incomplete commits, compaction."""

import os

from marquee.sinks.keyed import KeyedTable


def rows(spark, items, writer):
    return spark.createDataFrame(
        [("movies", k, v, writer) for k, v in items], "index_name string, doc_id string, document string, written_by string"
    )


def content(table, as_of=None):
    return {r["doc_id"]: r["document"] for r in table.read(as_of).collect()}


def test_upserts_replace_whole_documents_and_tombstones_remove(spark, scratch):
    t = KeyedTable(spark, os.path.join(scratch, "keyed"))
    assert content(t) == {}
    first = t.replace_all(rows(spark, [("a", "1"), ("b", "1"), ("c", "1")], "p1"))
    t.upsert(rows(spark, [("b", "2"), ("d", "2")], "p2"),
             delete_ids=spark.createDataFrame([("c",)], "doc_id string"), index_name="movies")
    assert content(t) == {"a": "1", "b": "2", "d": "2"}
    assert content(t, as_of=first) == {"a": "1", "b": "1", "c": "1"}

    # A writer that stopped midway leaves a commit without _SUCCESS: readers skip it.
    broken = t.commit_path(3)
    rows(spark, [("a", "broken")], "p3").selectExpr("*", "false AS deleted").write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert content(t) == {"a": "1", "b": "2", "d": "2"}
    t.upsert(rows(spark, [("e", "4")], "p4"))
    assert t.latest_commit() == 4

    t.compact()
    assert content(t) == {"a": "1", "b": "2", "d": "2", "e": "4"}
    assert len(t._live_commits()) == 1


def test_compaction_bounds_the_commits_read(spark, scratch):
    t = KeyedTable(spark, os.path.join(scratch, "keyed-many"))
    for i in range(4):
        t.upsert(rows(spark, [(f"k{i}", str(i))], f"p{i}"))
    assert t.compact_if_needed(max_live_commits=8) is None
    assert t.compact_if_needed(max_live_commits=3) is not None
    assert len(t._live_commits()) == 1
    assert content(t) == {f"k{i}": str(i) for i in range(4)}
