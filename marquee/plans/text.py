"""Text-analysis jobs: tokens, stop filtering, stemming, term tables and term lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.analysis import analyze_text, analyzed, token_rows, without_stop_words
from marquee.operators import documents as D
from marquee.operators.builds import full_build_docs
from marquee.operators.terms import term_rows, term_table
from marquee.functions.stopwords import ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS
from marquee.sources.catalog import read_catalog, read_table


def _film_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    films = read_table(spark, base_dir, "film_work").select(F.lower(F.trim("id")).alias("id"), "title", "description")
    return token_rows(films, "id", {"title": F.col("title"), "description": F.col("description")})


def text_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased word tokens of film titles and descriptions with their positions."""
    return _film_tokens(spark, base_dir)


def stop_filtered_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title and description tokens without English and Russian stop words; positions kept."""
    return without_stop_words(_film_tokens(spark, base_dir))


def stemmed_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index terms of film titles and descriptions after the full analysis chain."""
    return analyzed(_film_tokens(spark, base_dir)).select("id", "field", "position", "term")


def movie_term_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term table of every analyzed text field of the movie documents."""
    return term_table(D.movie_documents(read_catalog(spark, base_dir)), "movies")


def genre_term_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term table of the analyzed name and description of the genre documents."""
    return term_table(D.genre_documents(read_catalog(spark, base_dir)), "genres")


def person_term_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term table of the analyzed name and roles of the person documents."""
    return term_table(D.person_documents(read_catalog(spark, base_dir)), "persons")


def term_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per field and term of the movies index: documents holding it and total occurrences."""
    t = term_table(D.movie_documents(read_catalog(spark, base_dir)), "movies")
    return t.groupBy("field", "term").agg(
        F.count("*").alias("n_docs"), F.sum("freq").cast("bigint").alias("n_occurrences")
    )


def distinct_terms_estimate(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate vocabulary size of each analyzed text field of the movies index (HyperLogLog++)."""
    rows = term_rows(D.movie_documents(read_catalog(spark, base_dir)), "movies")
    return rows.groupBy("field").agg(F.approx_count_distinct("term", rsd).cast("double").alias("estimate"))


def films_matching_term(spark: SparkSession, base_dir: str, word: str = "lighthouse") -> DataFrame:
    """Movie documents holding the analyzed ``word`` in any text field, with fields and frequency."""
    terms = analyze_text(spark, word)
    if not terms:
        return spark.createDataFrame([], "id string, fields array<string>, freq int")
    rows = term_rows(D.movie_documents(read_catalog(spark, base_dir)), "movies").where(F.col("term") == F.lit(terms[0]))
    return rows.groupBy("id").agg(
        F.sort_array(F.collect_set("field")).alias("fields"), F.count("*").cast("int").alias("freq")
    )


def nested_credit_filter(
    spark: SparkSession, base_dir: str, actor_id: str | None = None, word: str = "ensemble"
) -> DataFrame:
    """Films with one actor credit matching both ``actor_id`` and the analyzed ``word``.

    Both conditions hold on the same element of ``actors``. With ``actor_id``
    None, any actor whose name holds the term qualifies.
    """
    terms = analyze_text(spark, word)
    if not terms:
        return spark.createDataFrame([], "id string, title string")
    docs = D.movie_documents(read_catalog(spark, base_dir))
    credits = docs.select("id", "title", F.explode("actors").alias("actor"))
    if actor_id is not None:
        credits = credits.where(F.col("actor.id") == F.lit(actor_id.strip().lower()))
    toks = token_rows(credits, "id", {"actors.name": F.col("actor.name")}, extra=[F.col("title")])
    return analyzed(toks).where(F.col("term") == F.lit(terms[0])).select("id", "title").distinct()


def ru_en_analysis_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms of every text field of the three full builds, as a search engine's ``ru_en`` analyzer gives them.

    ``index_name, doc_id, field, element, position, term``: ``element`` is the
    list index for list fields, ``position`` the token index within the value.
    """
    cat = read_catalog(spark, base_dir)
    out = None
    for c in ("movies", "genres", "persons"):
        rows = term_rows(full_build_docs(cat, c), c, revised=True).select(
            F.lit(c).alias("index_name"), F.col("id").alias("doc_id"), "field", "element", "position", "term"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

TEXT_TOKENS_SQL = r"""
WITH t AS (
  SELECT lower(trim(id)) AS id, 'title' AS field, regexp_extract_all(lower(title), '[\p{L}\p{Nd}\p{M}]+(?:[''’.][\p{L}\p{Nd}\p{M}]+)*') AS toks FROM film_work
  UNION ALL
  SELECT lower(trim(id)), 'description', regexp_extract_all(lower(description), '[\p{L}\p{Nd}\p{M}]+(?:[''’.][\p{L}\p{Nd}\p{M}]+)*') FROM film_work
),
tokens AS (
  SELECT id, field, CAST(i - 1 AS INTEGER) AS position, toks[i] AS token
    FROM (SELECT id, field, toks, unnest(range(1, len(toks) + 1)) AS i FROM t WHERE toks IS NOT NULL)
)
"""

_STOP_LIST = ", ".join("'" + w + "'" for w in ENGLISH_STOP_WORDS + RUSSIAN_STOP_WORDS)

TEXT_TOKENS_ONLY_SQL = TEXT_TOKENS_SQL + "SELECT id, field, position, token FROM tokens"
STOP_FILTERED_TOKENS_SQL = TEXT_TOKENS_SQL + f"SELECT id, field, position, token FROM tokens WHERE token NOT IN ({_STOP_LIST})"
