"""Text jobs against a plain-Python pipeline over the same documents, on sf0.001."""

from collections import Counter, defaultdict

import pytest
import regex

from marquee.functions.analysis import TOKEN_PATTERN, analyze_token
from marquee.plans import changes, documents, text
from tests.compare import duck_rows

PATTERN = regex.compile(TOKEN_PATTERN)
MOVIE_FIELDS = ["title", "description", "director", "actors_names", "writers_names", "actors.name", "writers.name"]


def values(doc, field):
    if field == "actors.name":
        return [a["name"] for a in doc["actors"]]
    if field == "writers.name":
        return [w["name"] for w in doc["writers"]]
    v = doc[field]
    return v if isinstance(v, list) else [v]


def terms_of(value):
    if value is None:
        return []
    out = []
    for tok in PATTERN.findall(value.lower()):
        term = analyze_token(tok)
        if term:
            out.append(term)
    return out


@pytest.fixture(scope="module")
def movie_terms(spark, sf0001):
    table = Counter()
    for d in documents.movie_documents(spark, sf0001).collect():
        d = d.asDict(recursive=True)
        for field in MOVIE_FIELDS:
            for v in values(d, field):
                for term in terms_of(v):
                    table[(d["id"], field, term)] += 1
    return table


def test_movie_term_table(spark, sf0001, movie_terms):
    got = {(r["id"], r["field"], r["term"]): r["freq"] for r in text.movie_term_table(spark, sf0001).collect()}
    assert got == dict(movie_terms)


def test_term_document_frequency_and_estimate(spark, sf0001, movie_terms):
    docs, occ, vocab = Counter(), Counter(), defaultdict(set)
    for (doc_id, field, term), n in movie_terms.items():
        docs[(field, term)] += 1
        occ[(field, term)] += n
        vocab[field].add(term)
    got = {(r["field"], r["term"]): (r["n_docs"], r["n_occurrences"])
           for r in text.term_document_frequency(spark, sf0001).collect()}
    assert got == {k: (docs[k], occ[k]) for k in docs}
    for r in text.distinct_terms_estimate(spark, sf0001).collect():
        exact = len(vocab[r["field"]])
        assert abs(r["estimate"] - exact) <= 0.03 * exact


def test_films_matching_term(spark, sf0001, movie_terms):
    term = terms_of("Lighthouse")[0]
    want = defaultdict(lambda: [set(), 0])
    for (doc_id, field, t), n in movie_terms.items():
        if t == term:
            want[doc_id][0].add(field)
            want[doc_id][1] += n
    got = {r["id"]: (r["fields"], r["freq"]) for r in text.films_matching_term(spark, sf0001, word="Lighthouse").collect()}
    assert got == {k: (sorted(v[0]), v[1]) for k, v in want.items()}
    assert text.films_matching_term(spark, sf0001, word="the").count() == 0


def test_nested_credit_filter_matches_on_one_credit(spark, sf0001):
    docs = [d.asDict(recursive=True) for d in documents.movie_documents(spark, sf0001).collect()]
    actor = next(a for d in docs for a in d["actors"] if a["name"] and terms_of(a["name"]))
    word = actor["name"].split()[0]
    term = terms_of(word)[0]
    want = {d["id"] for d in docs if any(a["id"] == actor["id"] and term in terms_of(a["name"]) for a in d["actors"])}
    got = {r["id"] for r in text.nested_credit_filter(spark, sf0001, actor_id=actor["id"], word=word).collect()}
    assert got == want and want


def test_stemmed_terms(spark, sf0001):
    import pyarrow.parquet as pq
    import os

    want = {}
    for row in pq.read_table(os.path.join(sf0001, "film_work.parquet")).to_pylist():
        for field in ("title", "description"):
            if row[field] is None:
                continue
            for pos, tok in enumerate(PATTERN.findall(row[field].lower())):
                term = analyze_token(tok)
                if term:
                    want[(row["id"].strip().lower(), field, pos)] = term
    got = {(r["id"], r["field"], r["position"]): r["term"] for r in text.stemmed_terms(spark, sf0001).collect()}
    assert got == want


def test_rebuild_size_estimate_is_within_three_percent(spark, sf0001):
    exact = dict(duck_rows(changes.REBUILD_SIZE_ESTIMATE_SQL, sf0001, ["collection", "estimate"]))
    for r in changes.rebuild_size_estimate(spark, sf0001).collect():
        assert abs(r["estimate"] - exact[r["collection"]]) <= 0.03 * exact[r["collection"]]
