"""A quality score that reads every passage of a text: attention-based multiple-instance learning.

Labels say whether a document is good, not which part of it. A document is a bag of
passages of some dozens of words. A small network encodes every passage, a gated
attention decides from the encodings how much each passage counts, and the weighted
mean of the encodings gives the score. All parts are trained together from the
documents' labels, in numpy.

A passage is described by what separates prose from junk in any language: which kinds
of characters follow each other, and how often words and word pairs repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import labelled_sample, with_text_scores
from marquee.llm.wordhash import batches, mix, word_hashes

#: Kinds of characters; letters, digits, line ends and bytes outside ASCII have kinds of their own, other spaces are kind 0.
_PUNCTUATION = [".,;:?", "!", "'\"`", "()[]{}<>", "|", "-_=~+", "#$%&*^@\\/"]
_KINDS = len(_PUNCTUATION) + 6


def _kind_of(byte: int) -> int:
    character = chr(byte)
    tests = [character == "\n", "a" <= character <= "z", "A" <= character <= "Z", character.isdecimal() and byte < 128, byte >= 128]
    return next((i for i, found in enumerate([*tests, *(character in group for group in _PUNCTUATION)], 1) if found), 0)


_KIND = np.array([_kind_of(b) for b in range(256)], "int64")
#: What a passage's features are, besides the shares of its pairs of kinds.
_MEASURES = 6


def passages(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of ``words`` words, and where each text's passages begin; a text without words has an empty one."""
    buffer = np.frombuffer(b" ".join([*texts, b""]), "uint8")
    hashes, bounds = word_hashes(texts)
    per_text = np.maximum(-(-np.diff(bounds) // words), 1)
    begins = np.cumsum([0, *per_text])
    found = np.zeros((begins[-1], _KINDS**2 + _MEASURES), "float32")
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    passage = begins[text_of] + (np.arange(len(hashes)) - bounds[text_of]) // words
    count = np.bincount(passage, minlength=len(found))
    some = np.maximum(count, 1)

    # A passage reaches to the next one's first word, and with spaces around it from end to end of its text.
    white = (buffer == 32) | ((buffer >= 9) & (buffer <= 13))
    starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]]))
    ends = np.cumsum([len(t) + 1 for t in texts])
    from_byte = np.zeros(len(found), "int64")
    first = np.flatnonzero(np.diff(passage, prepend=-1))
    from_byte[passage[first]] = starts[first]
    from_byte[begins[:-1]] = [0, *ends[:-1]]
    of_byte = np.repeat(np.arange(len(found)), np.diff(from_byte, append=len(buffer)))
    kind = _KIND[buffer]
    following = np.append(kind[1:], 0)
    following[ends - 1] = 0
    pairs = np.bincount(of_byte * _KINDS**2 + kind * _KINDS + following, minlength=len(found) * _KINDS**2).reshape(-1, _KINDS**2)
    size = np.bincount(of_byte, minlength=len(found))
    found[:, :-_MEASURES] = np.sqrt(pairs / np.maximum(size, 1)[:, None])

    def distinct(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many different values each passage has, and how often its most frequent one occurs."""
        if not len(values):
            return np.zeros(len(found)), np.zeros(len(found))
        # A passage has few words, so 40 bits of a hash tell them apart.
        keys = np.sort(owner.astype("uint64") << np.uint64(40) | values >> np.uint64(24))
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        owner = (keys[new] >> np.uint64(40)).astype("int64")
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        most = np.zeros(len(found))
        most[owner[first]] = np.maximum.reduceat(np.diff(new, append=len(keys)), first)
        return np.bincount(owner, minlength=len(found)), most

    different, most = distinct(hashes, passage)
    inside = passage[1:] == passage[:-1]
    two = np.maximum(np.bincount(passage[1:][inside], minlength=len(found)), 1)
    different_pairs, _ = distinct((mix(hashes[:-1]) + hashes[1:])[inside], passage[1:][inside])
    again = np.bincount(passage[1:][inside & (hashes[1:] == hashes[:-1])], minlength=len(found))
    measures = [different / some, most / some, different_pairs / two, again / two, np.log1p(size / some), np.log1p(count)]
    found[:, -_MEASURES:] = np.stack(measures, axis=1)
    return found, begins


@dataclass
class Model:
    """Scales of the features and the layers: ``encode``, the attention's two gates and its weights, and ``output``."""

    words: int
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def odds(self, features: np.ndarray, begins: np.ndarray, errors: np.ndarray | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """The log-odds of every text, and the layers' slopes for the ``errors`` that ``odds`` leave, a function of them."""
        encode, shift, gate, open_, weigh, output, bias = self.layers
        text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        x = (features - self.centre) / self.scale
        h = np.tanh(x @ encode + shift)
        turned, opened = np.tanh(h @ gate), 1 / (1 + np.exp(-(h @ open_)))
        heard = (turned * opened) @ weigh
        share = np.exp(heard - np.maximum.reduceat(heard, begins[:-1])[text])
        share /= np.add.reduceat(share, begins[:-1])[text]
        whole = np.add.reduceat(share[:, None] * h, begins[:-1])
        odds = whole @ output + bias[0]
        if errors is None:
            return odds, []
        error = errors(odds)
        pull = error[text][:, None] * output
        told = (h * pull).sum(axis=1)
        told = share * (told - np.add.reduceat(share * told, begins[:-1])[text])
        both = told[:, None] * weigh
        to_gate, to_open = both * opened * (1 - turned**2), both * turned * opened * (1 - opened)
        to_code = (share[:, None] * pull + to_gate @ gate.T + to_open @ open_.T) * (1 - h**2)
        slopes = [x.T @ to_code, to_code.sum(axis=0), h.T @ to_gate, h.T @ to_open, (turned * opened).T @ told, whole.T @ error, error.sum(keepdims=True)]
        return odds, slopes


def train(
    texts: list[bytes], good: np.ndarray, importance: np.ndarray, words: int = 64, width: int = 16, steps: int = 1500, batch: int = 64, rate: float = 0.003, decay: float = 1e-3
) -> Model:
    """All layers fitted together by Adam on the weighted cross-entropy. Without texts the model calls everything good."""
    rng = np.random.default_rng(5)
    n_features = _KINDS**2 + _MEASURES
    shapes = [(n_features, width), (width,), (width, width), (width, width), (width,), (width,), (1,)]
    layers = [rng.normal(0, shape[0] ** -0.5, shape) if len(shape) > 1 else np.zeros(shape) for shape in shapes]
    if not texts:
        return Model(words, np.zeros(n_features), np.ones(n_features), [*layers[:-1], np.array([30.0])])
    layers[5] = rng.normal(0, width**-0.5, width)
    found = [passages(part, words) for _, part in batches(texts)]
    features = np.concatenate([f for f, _ in found])
    sizes = np.concatenate([np.diff(b) for _, b in found])
    begins = np.cumsum([0, *sizes])
    # A feature that hardly varies must not become loud where it does.
    model = Model(words, features.mean(axis=0), features.std(axis=0) + 0.02, layers)
    means, squares = ([np.zeros_like(v) for v in layers] for _ in range(2))
    turns = np.concatenate([rng.permutation(len(texts)) for _ in range(-(-steps * batch // len(texts)))])
    for step in range(1, steps + 1):
        some = turns[(step - 1) * batch : step * batch]
        rows = np.concatenate([np.arange(begins[t], begins[t + 1]) for t in some])
        _, slopes = model.odds(features[rows], np.cumsum([0, *sizes[some]]), lambda odds: (1 / (1 + np.exp(-odds)) - good[some]) * importance[some] / batch)
        for v, m, s, g in zip(layers, means, squares, slopes):
            g = g + decay * v / batch
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def scores(model: Model, texts: list[bytes]) -> np.ndarray:
    """The chance that each text is good, from 0 to 1."""
    odds = [model.odds(*passages(part, model.words))[0] for _, part in batches(texts)]
    return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *odds]), -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", most: tuple[int, int] = (3000, 3000)) -> Model:
    """Train on a sample of labelled documents, with at most ``most[label]`` of each label, weighted back to the labels' true shares."""
    drawn, there = labelled_sample(docs, labels, label_col, most, id_col, text_col)

    def learn(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches_ for row in zip(*(c.to_pylist() for c in batch.columns)))
        good = np.array([label for _, label, _ in rows], "float64")
        drawn_of = {1: good.sum(), 0: (1 - good).sum()}
        importance = np.array([there[label] / drawn_of[label] for _, label, _ in rows])
        model = train([text.encode("utf-8", "surrogatepass") for _, _, text in rows], good, importance / importance.mean() if rows else importance)
        parts = [model.centre, model.scale, *model.layers]
        yield pa.record_batch([pa.array([[p.astype("<f8").tobytes() for p in parts]]), pa.array([[[*p.shape] for p in parts]])], names=["parts", "shapes"])

    # The sample is small, so one task trains on all of it.
    learnt = drawn.repartition(1).mapInArrow(learn, "parts array<binary>, shapes array<array<bigint>>").first()
    if not learnt:
        return train([], np.zeros(0), np.zeros(0))
    centre, scale, *layers = (np.frombuffer(p, "<f8").reshape(shape) for p, shape in zip(learnt.parts, learnt.shapes))
    return Model(64, centre, scale, layers)


def with_scores(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1; a null text counts as empty. An earlier column of that name goes."""
    return with_text_scores(docs, lambda texts: scores(model, texts), text_col, score_col)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of all identifiers whose labels training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))
