"""A toxicity score from averaged subword embeddings.

A text is the bag of its character n-grams, taken over words with their
borders. The n-grams' vectors are averaged and go into a linear softmax; both
are trained together, in numpy. A misspelt word that no labelled text has still
shares most of its n-grams with the right one.

With two classes only the difference of their outputs counts, so the trained
model is one number per n-gram bucket and scoring is one pass over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import labelled_sample, with_text_scores
from marquee.llm.wordhash import batches

#: Lower-case letters as they are, every other ASCII character as a border between words.
_FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], "uint8")
_SIZES = (4, 5, 6)


@dataclass
class Model:
    """What each n-gram bucket adds to the log-odds of a toxic text, before averaging."""

    weights: np.ndarray
    bias: float


def subwords(texts: list[bytes], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket at every place of the joined texts, whether an n-gram is there, and where texts begin.

    An n-gram lies in one word, with the word's borders as its first or last character.
    """
    folded = _FOLD[np.frombuffer(b" " + b"".join(t + b" " for t in texts), "uint8")]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    borders = np.concatenate([np.zeros(1, "int32"), np.cumsum(folded == 32, dtype="int32")])
    h = np.full(len(folded), 2166136261, "uint32")
    for n in range(1, max(_SIZES) + 1):
        if len(folded) < n:
            return
        h = (h[: len(folded) - n + 1] ^ folded[n - 1 :]) * np.uint32(16777619)
        if n in _SIZES:
            whole = borders[n - 1 : -1] == borders[1 : len(borders) - n + 1]
            yield (h ^ (h >> np.uint32(15)) ^ np.uint32(n)) % np.uint32(buckets), whole, begins


def train(
    texts: list[bytes],
    toxic: np.ndarray,
    importance: np.ndarray,
    buckets: int = 1 << 17,
    width: int = 4,
    min_texts: int = 5,
    steps: int = 800,
    batch: int = 64,
    rate: float = 0.05,
    decay: float = 0.003,
) -> Model:
    """Embeddings and softmax fitted together by Adam on the weighted cross-entropy; ``decay`` matters less the more texts there are.

    Without texts the model calls nothing toxic.
    """
    if not texts:
        return Model(np.zeros(buckets, "float32"), -30.0)
    rng = np.random.default_rng(3)
    parts, seen_in = [], np.zeros(buckets, "int32")
    for _, part in batches(texts):
        ids, docs = [], []
        for found, whole, begins in subwords(part, buckets):
            at = np.flatnonzero(whole)
            ids.append(found[at])
            docs.append((np.searchsorted(begins, at, "right") - 1).astype("int32"))
        docs = np.concatenate([*docs, np.zeros(0, "int32")])
        ids = np.concatenate([*ids, np.zeros(0, "uint32")])[np.argsort(docs, kind="stable")]
        parts.append((ids, np.bincount(docs, minlength=len(part))))
        for own in np.split(ids, np.cumsum(parts[-1][1])[:-1]):
            seen_in[np.unique(own)] += 1
    # What only a few texts have would be learnt by heart; it counts towards the average, with no weight.
    grams, kept, sizes = [], [], np.concatenate([own for _, own in parts])
    for ids, own in reversed([parts.pop() for _ in range(len(parts))]):
        common = seen_in[ids] >= min_texts
        grams.append(ids[common])
        kept.append(np.bincount(np.repeat(np.arange(len(own)), own)[common], minlength=len(own)))
    grams, bounds = np.concatenate(grams), np.cumsum([0, *np.concatenate(kept)])

    values = [rng.normal(0, 0.1, (buckets, width)).astype("float32"), rng.normal(0, 1, width).astype("float32"), np.zeros(1, "float32")]
    means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
    turns = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps * batch // len(texts)))])
    for step in range(1, steps + 1):
        some = turns[(step - 1) * batch : step * batch]
        size = np.maximum(sizes[some], 1)
        doc = np.repeat(np.arange(len(some)), np.diff(bounds)[some])
        gram = np.concatenate([grams[bounds[d] : bounds[d + 1]] for d in some])
        vectors, output, bias = values
        odds = np.bincount(doc, np.einsum("ij,j->i", vectors, output)[gram], len(some)) / size + bias[0]
        error = (1 / (1 + np.exp(-odds)) - toxic[some]) * importance[some] / batch
        pull = np.bincount(gram, (error / size)[doc], buckets).astype("float32")
        slopes = [np.outer(pull, output) + decay / len(texts) * vectors, np.einsum("i,ij->j", pull, vectors), np.array([error.sum()], "float32")]
        for v, m, s, g in zip(values, means, squares, slopes):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    vectors, output, bias = values
    return Model(vectors @ output, float(bias[0]))


def scores(model: Model, texts: list[bytes]) -> np.ndarray:
    """The chance that each text is toxic, from 0 to 1."""
    found = []
    for _, part in batches(texts):
        odds, count = np.zeros(len(part)), np.zeros(len(part))
        for ids, whole, begins in subwords(part, len(model.weights)):
            ends = np.minimum(begins, len(ids))
            odds += np.diff(np.concatenate([np.zeros(1), np.cumsum(model.weights[ids] * whole, dtype="float64")])[ends])
            count += np.diff(np.concatenate([np.zeros(1, "int64"), np.cumsum(whole)])[ends])
        found.append(1 / (1 + np.exp(-np.clip(odds / np.maximum(count, 1) + model.bias, -30, 30))))
    return np.concatenate([np.zeros(0), *found])


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text", most: tuple[int, int] = (3000, 1500)) -> Model:
    """Train on a sample of labelled documents, with at most ``most[label]`` of each label.

    The sample is weighted back to the labels' true shares.
    """
    drawn, there = labelled_sample(docs, labels, label_col, most, id_col, text_col)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        toxic = np.array([label for _, label, _ in rows], "float64")
        drawn_of = {1: toxic.sum(), 0: (1 - toxic).sum()}
        importance = np.array([there[label] / drawn_of[label] for _, label, _ in rows])
        model = train([text.encode("utf-8", "surrogatepass") for _, _, text in rows], toxic, importance / importance.mean() if rows else importance)
        yield pa.record_batch([pa.array([model.weights.astype("<f4").tobytes()]), pa.array([model.bias])], names=["weights", "bias"])

    # The sample is small, so one task trains on all of it.
    learnt = drawn.repartition(1).mapInArrow(learn, "weights binary, bias double").first()
    return Model(np.frombuffer(learnt.weights, "<f4"), learnt.bias) if learnt else train([], np.zeros(0), np.zeros(0))


def with_scores(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1; a null text counts as empty. An earlier column of that name goes."""
    return with_text_scores(docs, lambda texts: scores(model, texts), text_col, score_col)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of all identifiers whose labels training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))
