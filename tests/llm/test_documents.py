"""Operators on text documents, against plain computations over small tables. All texts are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

import corpus_pipeline
from marquee.llm import exact_dedup, fingerprints, mixing, near_dedup, packing, sharding, toxicity

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, size string, key int"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def made_up_rows():
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(WORDS, rng.integers(1, 120))) for _ in range(60)]
    texts += [texts[0].replace(" ", "\t\n", 1), texts[0], texts[1] + " end", "", None, None, " ", "one", "x " * 5000, "Grüße 🙂 an alle"]
    rows = [(i * 3, t, [None, "a", "b", "c"][i % 4], None, "clash", i) for i, t in enumerate(texts)]
    return [*rows, rows[2]]


ROWS = made_up_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_duplicates(docs, none):
    groups = {}
    for row in ROWS:
        groups.setdefault(plain(row[1]), []).append(row[0])
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    text = {r[0]: plain(r[1]) for r in ROWS}
    for r in found:
        same = groups[text[r.doc_id]]
        assert (r.keep_id, r.group_size) == (min(same), len(same))
        assert r.text_sha256 == hashlib.sha256(text[r.doc_id].encode()).hexdigest()
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_near_duplicates(docs, none):
    sets = {r[0]: near_dedup.shingle_set(r[1] or "", 2) for r in ROWS}
    part = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and part[i] != part[j]:
                low, high = sorted((part[i], part[j]))
                part = {k: low if p == high else p for k, p in part.items()}
    found = near_dedup.near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), part[i]) for i in sets}
    assert near_dedup.near_duplicates(none).count() == 0


def test_leftover_members_are_all_compared(spark):
    texts = ["a b c d e f g h i j k", "a b c d e f g h i j k l", "a b c d e f g h i j k l m", "q r s t"]
    members = spark.createDataFrame([(1, i, i) for i in range(4)], "bucket int, node bigint, part bigint")
    table = spark.createDataFrame(list(enumerate(texts)), "node bigint, text string")
    for block in (1, 2, 1000):
        links = {frozenset(r) for r in near_dedup.remaining_links(members, table, 2, 80, block).collect()}
        # Any two links between the three similar texts connect them.
        assert len(links) >= 2 and set().union(*links) == {0, 1, 2}


def test_mix_comes_near_its_targets(docs, none):
    found = mixing.mix(docs, block_words=1).collect()
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in ROWS}
    assert len(found) == len(ROWS) and all(r["size"] == size[r.doc_id] and r.taken <= 3 * r["size"] for r in found)
    target = {r.source: r.target for r in found}
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in found))
    for source, wanted in target.items():
        assert abs(sum(r.taken for r in found if r.source == source) - wanted) <= 2
    assert mixing.mix(none).count() == 0


def test_mixed_documents_hold_the_taken_words(docs):
    taken = {r.doc_id: r.taken for r in mixing.mix(docs).collect()}
    mixed = mixing.mixed_documents(docs).where("doc_id != 6").collect()
    held = {}
    for r in mixed:
        held[r.doc_id] = held.get(r.doc_id, 0) + len(r.text.split())
    assert held == {i: n for i, n in taken.items() if n and i != 6}


def test_the_mix_decides_for_every_row(spark):
    rows = [(None, "a b c"), (None, ""), (None, "d e"), (None, None), (1, "f g h i"), (1, ""), (1, "j"), (2, "k l")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id bigint, text string, source string")
    assert sorted(r.text for r in mixing.mixed_documents(docs, block_words=1).collect()) == ["a b c", "d e", "f g h i", "j", "k l"]


def test_near_copies_are_dropped_by_row(spark):
    one, two, three = (" ".join(f"{w}{n}" for n in range(40)) for w in WORDS[:3])
    rows = [(None, one), (None, f"{one} end"), (7, two), (3, three), (7, f"{three} end"), (None, ""), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(left) == 5 and {(7, two), (3, three)} < set(left)
    assert left.count((None, "")) == 2 and sum(text.startswith(one) for _, text in left) == 1


def test_shards_are_even_and_gapless(docs, none):
    found = sharding.balanced_shards(docs, shards=4).collect()
    assert len(found) == len(ROWS)
    sizes = [sum(r["size"] for r in found if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in found)
    for s in range(4):
        slots = sorted(r.slot for r in found if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.balanced_shards(none).count() == 0


def test_a_hot_text_is_spread_over_shards(spark):
    rows = [(i, "same text again" if i % 2 else f"text {i}") for i in range(4000)]
    found = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=8)
    sizes = [r[0] for r in found.groupBy("shard").agg({"size": "sum"}).select("sum(size)").collect()]
    # Groups of up to 2% of a shard stay whole.
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 8


def test_packing_round_trip(docs, none):
    from tokenizers import Tokenizer

    path = packing.vocabulary_path()
    pieces = packing.token_pieces(docs, path, capacity=64)
    found = packing.pack(pieces, capacity=64).collect()
    tokenizer, ids = Tokenizer.from_file(path), {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        assert r.length == len(r.ids) // 4 and (r.piece == 0 or r.length == 64)
        ids.setdefault(r.doc_id, {})[r.piece] = np.frombuffer(r.ids, "<u4").tolist()
    for doc_id, text, *_ in ROWS:
        assert sum(ids[doc_id].values(), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    sequences = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64 and len(sequences) <= sum(sequences.values()) / 64 * 1.05 + 1
    assert packing.pack(packing.token_pieces(none, path)).count() == 0


def test_special_tokens_and_spaces_encode_like_the_tokenizer():
    encoder = packing.Encoder(packing.vocabulary_path())
    for text in ["a<|endoftext|>b", "  two\n\n lines ", "don't we'll", "\t", "1234 $$$"]:
        assert encoder.encode(text) == encoder.full.encode(text, add_special_tokens=False).ids


def test_fingerprints_tell_edits(docs, none):
    text = "\n".join(f"Line {i} says {w} and then more words about {w}." for i, w in enumerate(WORDS))
    old, new = fingerprints.fingerprint(text), fingerprints.fingerprint(text.replace("says theta", "said theta"))
    assert fingerprints.edited_paragraphs(old, new) == [WORDS.index("theta")]
    assert 0.9 < fingerprints.likeness(old, new) < 1 and fingerprints.likeness(old, old) == 1
    assert fingerprints.fingerprint(text + " ") != old
    found = fingerprints.edit_study(docs, ranges=3).collect()
    order = sorted(((r[0], r[1] or "") for r in ROWS))
    want = []
    for (i, a), (_, b) in zip(order, order[1:] + order[:1]):
        n = len(a) // 4
        want.append((i, len(a), hashlib.sha256((a[: len(a) - n] + b[:n]).encode()).hexdigest()))
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == sorted(want)
    assert fingerprints.edit_study(none).count() == 0


def test_toxicity_catches_unseen_spellings(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        words = list(rng.choice(WORDS, 40))
        if i % 3 == 0:
            words[5] = words[20] = rng.choice(["grumblehead", "sourpickle"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.drop("text"))
    bad, good = toxicity.scores(model, [b"alpha grumbleheads beta gamma grumblehed " * 3, " ".join(WORDS).encode()])
    assert bad > 0.7 > 0.3 > good
    odd = toxicity.with_scores(spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string"), model).collect()
    assert odd[0].score == odd[1].score and 0 <= odd[0].score <= 1
    assert toxicity.with_scores(table, toxicity.fit(table.limit(0), table.limit(0))).where("score > 0.5").isEmpty()


def test_documents_without_an_identifier_follow_the_others(spark):
    rows = [(i, f"text number {i} of the table") for i in range(20)] + [(None, f"nameless text {i}") for i in range(30)]
    found = fingerprints.edit_study(spark.createDataFrame(rows, "doc_id bigint, text string"), ranges=4).collect()
    assert len(found) == 50 and sum(r.doc_id is None for r in found) == 30
    of = [t for _, t in rows]
    digests = {hashlib.sha256((a[: len(a) - len(a) // 4] + b[: len(a) // 4]).encode()).hexdigest() for a in of for b in of}
    assert {r.edited_sha256 for r in found} <= digests


def test_stages_keep_columns_named_like_their_helpers(spark):
    names = "_name _sha _check _length _row _size _taken _copy _left toxicity doc first".split()
    rows = [(i, f"{w} " * 9 + f"and {w}", "web", *(f"{n}{i}" for n in names)) for i, w in enumerate([*WORDS, WORDS[0]])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for stage, stay in [(corpus_pipeline.drop_copies, 20), (corpus_pipeline.drop_near_copies, 20), (corpus_pipeline.mix_sources, 21)]:
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        # The mix may cut a text.
        found = sorted((r.doc_id, *r[2:]) for r in left.collect())
        assert found == [(r[0], *r[2:]) for r in rows[:stay]]


def test_the_whole_pipeline_packs_what_stays(spark, tmp_path):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"{w}{rng.integers(1000)}" for w in rng.choice(WORDS, 60)) for _ in range(40)]
    rows = [(i if i % 5 else None, t) for i, t in enumerate(texts)]
    rows += [(7, texts[7]), (100, texts[8]), (101, texts[9] + " end"), (7, "another text with this number"), (102, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id bigint, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(40)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    whole = sorted(r.doc_id if r.doc_id is not None else -1 for r in packed)
    # Copies and the near copy go; texts without words are in no mix.
    assert whole == sorted([i if i % 5 else -1 for i in range(40)] + [7])
