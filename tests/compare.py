"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["film_work", "person", "genre", "person_film_work", "genre_film_work", "sync_state", "index_log"]


def canon(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> list:
    cols = df.columns
    return sorted((tuple(canon(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(sql: str, base_dir: str, columns: list[str]) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(canon(r[i]) for i in idx) for r in rows), key=repr)


def assert_same(df, sql: str, base_dir: str) -> None:
    got = spark_rows(df)
    want = duck_rows(sql, base_dir, df.columns)
    if got != want:
        missing = [r for r in want if r not in set(got)][:3]
        extra = [r for r in got if r not in set(want)][:3]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; expected-not-got {missing}; got-not-expected {extra}"
        )
