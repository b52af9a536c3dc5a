"""The quality score, on documents that are made up for the test: a bad one has a single bad passage."""

import numpy as np
import pytest

from marquee.llm import quality

WORDS = "river stone garden window letter morning summer bridge paper kitchen market shoulder forest candle silver".split()


def made_up_documents(n, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = [str(w) for w in rng.choice(WORDS, 400)]
        if i % 4 == 0:
            at = int(rng.integers(0, 340))
            words[at : at + 60] = [["BUY NOW!!", "|", "same"][i // 4 % 3]] * 60
        rows.append((i, " ".join(words), int(i % 4 != 0)))
    return rows


def test_one_bad_passage_is_found_in_unseen_documents(spark):
    table = spark.createDataFrame(made_up_documents(800, 1), "doc_id bigint, text string, quality int")
    odd = spark.createDataFrame([(0, 7), (1, None), (5000, 1), (None, 1)], "doc_id bigint, quality int")
    model = quality.fit(table.drop("quality").union(table.drop("quality").limit(5)), table.drop("text").union(odd))
    unseen = made_up_documents(200, 2)
    found = quality.scores(model, [text.encode() for _, text, _ in unseen])
    right = [(score >= 0.3) == bool(good) for score, (*_, good) in zip(found, unseen)]
    assert np.mean(right) > 0.97


def test_slopes_are_those_of_the_loss():
    texts = [text.encode() for _, text, _ in made_up_documents(6, 3)]
    model = quality.train(texts, np.array([0.0, 1, 1, 1, 0, 1]), np.ones(6), steps=3)
    features, begins = quality.passages(texts, 64)
    good = np.array([0.0, 1, 1, 1, 0, 1])

    def loss():
        odds = model.odds(features, begins)[0]
        return (np.log1p(np.exp(odds)) - good * odds).sum()

    slopes = model.odds(features, begins, lambda odds: 1 / (1 + np.exp(-odds)) - good)[1]
    rng = np.random.default_rng(0)
    for layer, slope in zip(model.layers, slopes):
        place = tuple(int(rng.integers(0, s)) for s in layer.shape)
        kept, layer[place] = layer[place], layer[place] + 1e-5
        above = loss()
        layer[place] = kept - 1e-5
        below = loss()
        layer[place] = kept
        assert slope[place] == pytest.approx((above - below) / 2e-5, rel=1e-4, abs=1e-7)


def test_every_word_is_in_a_passage():
    texts = ["", "one", " ".join(WORDS * 10), " \n ", "two words"]
    features, begins = quality.passages([t.encode() for t in texts], 64)
    assert np.diff(begins).tolist() == [1, 1, 3, 1, 1]
    assert np.expm1(features[:, -1]).round().tolist() == [0, 1, 64, 64, 22, 0, 2]
    # What stands beside a text in a batch has no part in its features.
    for i, text in enumerate(texts):
        assert (quality.passages([text.encode()], 64)[0] == features[begins[i] : begins[i + 1]]).all()


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (None, "x " * 50_000, 9)], "doc_id bigint, text string, score int")
    model = quality.fit(docs.limit(0), docs.select("doc_id", "score").limit(0).withColumnRenamed("score", "quality"))
    found = quality.with_scores(docs, model)
    assert found.columns == ["doc_id", "text", "score"]
    assert [r.score > 0.5 for r in found.collect()] == [True] * 3
    assert quality.with_scores(docs.limit(0), model).count() == 0
