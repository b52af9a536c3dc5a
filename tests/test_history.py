"""Versions of indexed documents, against plain Python."""

import json
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from marquee.operators.history import document_versions


def plain_history(rows):
    """The versions of accepted writes, one dict per version."""
    found = {}
    for row in sorted(rows, key=lambda r: r["seq_no"]):
        versions = found.setdefault((row["index_name"], row["doc_id"]), [])
        new = json.loads(row["body"])
        if versions and versions[-1]["document"] == new:
            versions[-1]["n"] += 1
            continue
        old = versions[-1]["document"] if versions else new
        changed = sorted(f for f in old.keys() | new.keys() if (f in old, old.get(f)) != (f in new, new.get(f)))
        if versions:
            versions[-1]["to"] = row["sent_at"]
        versions.append({"from": row["sent_at"], "to": None, "n": 1, "changed": changed, "document": new})
    return found


def collected(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: r.version):
        versions = found.setdefault((r.index_name, r.doc_id), [])
        versions.append({"from": r.valid_from, "to": r.valid_to, "n": r.n_writes, "changed": r.changed_fields, "document": json.loads(r.document)})
        assert r.version == len(versions)
    return found


def test_what_makes_a_new_version(spark):
    # Bodies made up for the test: other spellings of one document, then a null field, a missing one, other list orders.
    bodies = [
        '{"id": "a", "imdb_rating": 5, "genres": [{"id": "g", "name": "é"}]}',
        '{"genres":[{"name":"\\u00e9","id":"g"}],"imdb_rating":5.0,"id":"a"}',
        '{"id": "a", "imdb_rating": 5e0, "genres": [{"id": "g", "name": "é"}]}',
        '{"id": "a", "imdb_rating": null, "genres": [{"id": "g", "name": "é"}]}',
        '{"id": "a", "genres": [{"id": "g", "name": "é"}]}',
        '{"id": "a", "genre": ["x", "y"]}',
        '{"id": "a", "genre": ["y", "x"]}',
        '{"id": "a", "imdb_rating": 5, "genres": [{"id": "g", "name": "é"}]}',
    ]
    start = datetime(2024, 1, 1)
    rows = [("movies", doc, i * 2 + n, start + timedelta(hours=i), b) for n, doc in enumerate(["a", None]) for i, b in enumerate(bodies)]
    writes = spark.createDataFrame(rows, "index_name string, doc_id string, seq_no bigint, sent_at timestamp, body string")
    want = plain_history([dict(zip(writes.columns, r)) for r in rows])
    assert [v["n"] for v in want["movies", None]] == [3, 1, 1, 1, 1, 1]
    assert collected(document_versions(writes.repartition(4))) == want
    assert document_versions(writes.limit(0)).count() == 0
