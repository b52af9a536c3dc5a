"""The jobs over a folder of tables, held against plain Python."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from marquee.llm import packing, plans


@pytest.fixture(scope="module")
def texts(sf0001):
    return {r["doc_id"]: r["text"] or "" for r in pq.read_table(f"{sf0001}/documents.parquet").to_pylist()}


@pytest.mark.parametrize("job, fold, held_out, least", [(plans.toxicity_scores, 3, 1, 0.7), (plans.quality_scores, 5, 0, 0.3)])
def test_scores_keep_their_folds_and_thresholds(spark, sf0001, texts, job, fold, held_out, least):
    rows = job(spark, sf0001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % fold == held_out)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)


def test_packed_pieces_bear_the_checksum_of_their_tokens(spark, sf0001, texts):
    encoder, rows = packing.Encoder(packing.vocabulary_path()), plans.packed_sequences(spark, sf0001).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        ids = [*encoder.full.encode(texts[r.doc_id], add_special_tokens=False).ids, 0][r.start : r.start + r.length]
        assert len(ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_shards_hold_the_sizes_of_their_texts(spark, sf0001, texts):
    rows = plans.balanced_shards(spark, sf0001).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)} and {r.shard for r in rows} <= set(range(16))
