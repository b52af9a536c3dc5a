"""Physical plans: pushed filters, pruned scans, no cartesian products, Python only where needed."""

import contextlib
import io

from marquee.plans import changes, documents, sync, text
from tests.builder import ts


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cursor_filter_and_projection_reach_the_scan(spark, sf0001):
    p = plan(changes.changed_films(spark, sf0001, since=ts("2026-05-20 00:00:00")))
    assert "GreaterThanOrEqual(modified" in p
    assert "ReadSchema: struct<id:string,modified:timestamp>" in p


def test_saved_cursors_become_pushed_filters(spark, sf0001):
    p = plan(changes.affected_movie_ids(spark, sf0001))
    assert p.count("GreaterThanOrEqual(modified") >= 3


def test_documents_are_aggregated_per_branch_before_the_film_join(spark, sf0001):
    p = plan(documents.movie_documents(spark, sf0001))
    assert p.count("ObjectHashAggregate") >= 4  # partial and final per branch
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_watermarks_limit_rows_per_feed_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in plan(sync.feed_watermarks(spark, sf0001))
