"""The ``ru_en`` analysis chain as Spark column expressions plus one Arrow-batched UDF.

Order: tokenize and lower-case; drop English stop words; Porter English stem;
strip a trailing possessive ``'s`` / ``’s``; drop Russian stop words; Snowball
Russian stem; drop empty results. The possessive strip runs after the English
stemmer, which may already have removed the ``s`` (``river's`` -> ``river'``).

Tokenizing, lower-casing and the English stop filter run in the JVM
(``regexp_extract_all`` + ``posexplode``). The remaining steps need the
stemmers, so they run in a pandas UDF that stems each distinct token of an
Arrow batch once and caches results per Python worker: no shuffle or join is
added, so a very frequent token cannot skew anything.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import porter, russian, stopwords
from marquee.functions.stopwords import ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS

# The UDF and the stemmers travel to Python workers by value, so executors
# need nothing installed beyond PySpark.
for _module in (porter, russian, stopwords, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

# A token is a maximal run of letters, digits and combining marks; an
# apostrophe (' or U+2019) or a period between two such characters stays inside.
TOKEN_PATTERN = r"[\p{L}\p{Nd}\p{M}]+(?:['’.][\p{L}\p{Nd}\p{M}]+)*"

_RUSSIAN_STOP = frozenset(RUSSIAN_STOP_WORDS)
_ENGLISH_STOP = frozenset(ENGLISH_STOP_WORDS)


def tokens(text: Column) -> Column:
    """Array of lower-cased tokens of a text column (null text gives null)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def token_rows(df: DataFrame, id_col: str, fields: dict[str, Column], extra: list[Column] | None = None) -> DataFrame:
    """One row per token: ``id, field, position, token`` (+ ``extra``) for each named text column."""
    parts = []
    for name, text in fields.items():
        parts.append(
            df.select(
                F.col(id_col).alias("id"),
                F.lit(name).alias("field"),
                *(extra or []),
                F.posexplode(tokens(text)).alias("position", "token"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("position", F.col("position").cast("int"))


def without_english_stop_words(df: DataFrame, token_col: str = "token") -> DataFrame:
    return df.where(~F.col(token_col).isin(ENGLISH_STOP_WORDS))


def without_stop_words(df: DataFrame, token_col: str = "token") -> DataFrame:
    """Drop English and Russian stop words (matched on the lower-cased token)."""
    return df.where(~F.col(token_col).isin(ENGLISH_STOP_WORDS + RUSSIAN_STOP_WORDS))


def strip_possessive(token: str) -> str:
    if token.endswith(("'s", "’s")):
        return token[:-2]
    return token


def _analyze(token: str, revised: bool) -> str | None:
    if token in _ENGLISH_STOP:
        return None
    t = strip_possessive(porter.stem(token, revised))
    if t in _RUSSIAN_STOP:
        return None
    t = russian.stem(t)
    return t or None


# Terms already computed in this Python worker; a vocabulary grows slowly, so
# nearly every token after the first batches is a lookup. Bounded in size.
_TERMS: dict[tuple[str, bool], str | None] = {}
_TERMS_LIMIT = 1 << 20


def analyze_token(token: str, revised: bool = False) -> str | None:
    """Term of one lower-cased token after the stop filter, or None when dropped.

    ``revised`` takes the English stemmer with its later changes, as search engines do.
    """
    try:
        return _TERMS[token, revised]
    except KeyError:
        if len(_TERMS) >= _TERMS_LIMIT:
            _TERMS.clear()
        term = _TERMS[token, revised] = _analyze(token, revised)
        return term


def _analyze_udf(revised: bool) -> Callable[[Column], Column]:
    def analyze_batch(batch: pd.Series) -> pd.Series:
        """Each distinct token of the batch is stemmed once."""
        return batch.map({t: analyze_token(t, revised) for t in batch.dropna().unique()})

    # Marked non-deterministic only so that the optimizer evaluates it once: a
    # filter on its result would otherwise re-run it beside the projection.
    return F.pandas_udf(analyze_batch, T.StringType()).asNondeterministic()


def analyzed(token_df: DataFrame, token_col: str = "token", term_col: str = "term", revised: bool = False) -> DataFrame:
    """Rows of ``token_df`` that survive analysis, with their ``term``."""
    kept = without_english_stop_words(token_df, token_col)
    with_term = kept.withColumn(term_col, _analyze_udf(revised)(F.col(token_col)))
    return with_term.where(F.col(term_col).isNotNull() & (F.col(term_col) != ""))


def analyze_text(spark: SparkSession, text: str) -> list[str]:
    """Terms of a parameter string, with the same chain as the jobs."""
    found = spark.createDataFrame([(text,)], "text string").select(tokens(F.col("text")).alias("tokens")).first().tokens
    return [term for token in found if (term := analyze_token(token))]
