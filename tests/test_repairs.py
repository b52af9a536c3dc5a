"""The repair jobs: what each returns obeys its laws and agrees with separate full builds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators.export import canonical_document, canonical_json
from marquee.sources.catalog import read_catalog

DATA = pytest.mark.parametrize("dataset", ["sf0001", "odd"])


def documents(df):
    text = canonical_document(F.col("document"), F.col("index_name"))
    rows = df.select("index_name", "doc_id", text.alias("d")).collect()
    found = {(r["index_name"], r["doc_id"]): r["d"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_comparison_tells_text_from_numbers_and_missing_from_null(spark):
    same = [('{"id": "a", "imdb_rating": 7.50}', '{"imdb_rating": 7.5, "id": "a"}')]
    different = [
        ('{"imdb_rating": "7.5"}', '{"imdb_rating": null}'),
        ('{"imdb_rating": "7.5"}', '{"imdb_rating": 7.5}'),
        ('{"actors": [{"id": "a"}]}', '{"actors": [{"id": "a", "name": null}]}'),
        ('{"title": null}', "{}"),
    ]
    df = spark.createDataFrame(same + different, "a string, b string")
    equal = df.select((canonical_json(F.col("a"), "movies") == canonical_json(F.col("b"), "movies")).alias("e"))
    assert [r["e"] for r in equal.collect()] == [True] + [False] * len(different)
