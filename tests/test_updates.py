"""Jobs that apply only what changed: their rows follow from two full builds, and the stored results equal the later one."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.operators import documents as D
from marquee.operators.differences import added_up, changed_rows
from marquee.operators.lists import ENTRY
from marquee.plans import updates
from marquee.plans.text import genre_term_table, movie_term_table, person_term_table
from marquee.operators.terms import term_table
from marquee.sinks.store import SyncStore
from marquee.sinks.tables import VersionedTable
from marquee.sources.catalog import read_catalog

DATA = pytest.mark.parametrize("dataset", ["sf0001", "odd"])
SOURCES = {
    "film_work": ["id"], "person": ["id"], "genre": ["id"],
    "person_film_work": ["film_work_id", "person_id", "role"], "genre_film_work": ["film_work_id", "genre_id"],
}


def read_plain(base_dir, name, key):
    rows = {}
    for row in pq.read_table(f"{base_dir}/{name}.parquet").to_pylist():
        row |= {k: row[k].strip().lower() for k in key if k != "role"}
        rows[tuple(row[k] for k in key)] = {k: v for k, v in row.items() if k not in key}
    return rows


@DATA
def test_change_log_names_every_difference(spark, request, dataset):
    base_dir = request.getfixturevalue(dataset)
    want = []
    for name, key in SOURCES.items():
        old, new = read_plain(base_dir, name, key), read_plain(base_dir, f"{name}_later", key)
        for k in {*old, *new}:
            columns = sorted(c for c in old.get(k, {}) if k in new and old[k][c] != new[k][c])
            if k not in old or k not in new or columns:
                change = "insert" if k not in old else "update" if k in new else "delete"
                want.append((name, *k, *[None] * (3 - len(k)), change, columns))
    found = [tuple(r) for r in updates.source_change_log(spark, base_dir).collect()]
    assert want and sorted(found, key=repr) == sorted(want, key=repr)


def test_null_and_a_value_differ_and_equal_nulls_do_not(spark):
    schema = "id int, a string, b double"
    old = spark.createDataFrame([(1, None, 1.0), (2, None, None), (3, "", 0.0), (3, "", 0.0)], schema)
    new = spark.createDataFrame([(1, "", 1.5), (2, None, None), (4, None, None)], schema)
    found = {r.id: (r.change, r.changed_columns) for r in changed_rows(old, new, ["id"]).collect()}
    assert found == {1: ("update", ["a", "b"]), 3: ("delete", []), 4: ("insert", [])}


def film_lists(cat):
    lists = {("genres", r.id, "film_ids"): r.film_ids for r in D.genre_documents(cat).collect()}
    for r in D.person_documents(cat).collect():
        lists |= {("persons", r.id, "film_ids"): r.film_ids, ("persons", r.id, "role"): r.role}
    return lists


@DATA
def test_list_updates_lead_from_one_build_to_the_other(spark, request, dataset, tmp_path):
    base_dir = request.getfixturevalue(dataset)
    first, later = read_catalog(spark, base_dir), read_catalog(spark, base_dir, "_later")
    old, new = film_lists(first), film_lists(later)
    want = {}
    for k in {*old, *new}:
        before, after = set(old.get(k, [])), set(new.get(k, []))
        if before != after:
            want[k] = (sorted(after - before), sorted(before - after))
    found = updates.film_list_updates(spark, base_dir, str(tmp_path)).collect()
    assert want and {(r.index_name, r.doc_id, r.field): (r.added, r.removed) for r in found} == want and len(found) == len(want)

    store = SyncStore(spark, str(tmp_path))
    for collection, fresh in ((updates.GENRES, D.genre_documents(later)), (updates.PERSONS, D.person_documents(later))):
        assert sorted(updates._stored(store, collection).collect()) == sorted(fresh.collect())
    # What the pass wrote, and what it reads next time, follows the change and not the size of the lists.
    entries = VersionedTable(spark, f"{tmp_path}/list_entries")
    links = updates.source_change_log(spark, base_dir).where(F.col("source_table").endswith("film_work") & (F.col("source_table") != "film_work"))
    assert entries.read().count() <= 2 * links.count() < spark.read.parquet(entries.version_path(1)).count()
    counts = updates.entry_counts(later.credit_links.distinct(), later.genre_links.distinct())
    assert sorted(added_up(entries.read_all(), ENTRY).collect()) == sorted(counts.collect())
    # A second pass over the same sources finds nothing left to do.
    assert updates.film_list_updates(spark, base_dir, str(tmp_path)).count() == 0


@DATA
def test_term_updates_lead_from_one_build_to_the_other(spark, request, dataset, tmp_path):
    base_dir = request.getfixturevalue(dataset)
    later = read_catalog(spark, base_dir, "_later")
    builds = {"movies": (movie_term_table, D.movie_documents), "genres": (genre_term_table, D.genre_documents), "persons": (person_term_table, D.person_documents)}
    old, new = Counter(), Counter()
    for name, (job, documents) in builds.items():
        old.update({(name, r.id, r.field, r.term): r.freq for r in job(spark, base_dir).collect()})
        new.update({(name, r.id, r.field, r.term): r.freq for r in term_table(documents(later), name).collect()})
    found = updates.term_table_update(spark, base_dir, str(tmp_path)).collect()
    want = {k: (old[k], new[k]) for k in {*old, *new} if old[k] != new[k]}
    assert want and {tuple(r)[:4]: tuple(r)[4:] for r in found} == want and len(found) == len(want)

    terms, counts = updates.term_tables(SyncStore(spark, str(tmp_path)))
    assert {tuple(r)[:4]: r.freq for r in added_up(terms.read_all(), updates.TERM).collect()} == dict(new)
    held, occurrences = Counter(), Counter()
    for (name, _, field, term), freq in new.items():
        held[name, field, term] += 1
        occurrences[name, field, term] += freq
    current = added_up(counts.read_all(), ["index_name", "field", "term"]).collect()
    assert {tuple(r)[:3]: (r.n_docs, r.n_occurrences) for r in current} == {k: (held[k], occurrences[k]) for k in held}
    # A second pass over the same sources finds nothing left to do.
    assert updates.term_table_update(spark, base_dir, str(tmp_path)).count() == 0
