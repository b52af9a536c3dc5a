"""Document fingerprints: a hash tree over sections, paragraphs and phrases.

Lines are paragraphs. A blank line ends a section, and so does a paragraph whose
own hash says so (one in eight), which keeps the other sections as they are
when text is put in or taken out. A paragraph's leaves are phrases of a few
words; where they end depends only on the last letter before the break.

A fingerprint is text: the root, a colon, and the short leaf hashes, with ``.``
between paragraphs and ``/`` between sections. Equal roots mean equal texts. Two
trees are compared from the top, so only branches that differ are searched for edits.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import range_of

#: A leaf ends with the white space after one of these bytes: ends of sentences and a quarter of all others.
_LEAF_END = re.compile(rb"[.!?%s]\s+" % re.escape(bytes(b for b in range(33, 256) if b % 4 == 0)))
#: Characters of a leaf's hash.
_LEAF = 6


def _leaves(paragraph: bytes) -> list[bytes]:
    ends = [m.end() for m in _LEAF_END.finditer(paragraph)]
    return [paragraph[a:b] for a, b in zip([0, *ends], [*ends, len(paragraph)]) if b > a] or [b""]


def fingerprint(text: str) -> str:
    """The fingerprint of a whole text; an empty text has one too."""
    sections, section = [], []
    digests, root = [], blake2b(digest_size=16)
    for paragraph in text.encode("utf-8", "surrogatepass").split(b"\n"):
        leaves = [blake2b(leaf, digest_size=16).digest() for leaf in _leaves(paragraph)]
        section.append("".join(leaf[: _LEAF // 2].hex() for leaf in leaves))
        digests.append(blake2b(b"".join(leaves), digest_size=16).digest())
        if not paragraph or digests[-1][0] % 8 == 0:
            root.update(blake2b(b"".join(digests), digest_size=16).digest())
            sections.append(".".join(section))
            section, digests = [], []
    if section:
        root.update(blake2b(b"".join(digests), digest_size=16).digest())
        sections.append(".".join(section))
    return f"{root.hexdigest()}:{'/'.join(sections)}"


def _leaf_counts(print_: str) -> Counter[str]:
    tree = print_.partition(":")[2].replace("/", "").replace(".", "")
    return Counter(tree[i : i + _LEAF] for i in range(0, len(tree), _LEAF))


def likeness(one: str, two: str) -> float:
    """The share of leaves that two fingerprints have in common, from 0 to 1; 1 for equal texts only."""
    if one.partition(":")[0] == two.partition(":")[0]:
        return 1.0
    a, b = _leaf_counts(one), _leaf_counts(two)
    return min(2 * (a & b).total() / (a.total() + b.total()), 1 - 2**-20)


def edited_paragraphs(old: str, new: str) -> list[int]:
    """The numbers of the paragraphs of ``new`` that ``old`` doesn't have, found in sections that differ."""
    if old.partition(":")[0] == new.partition(":")[0]:
        return []
    known = {s: s.split(".") for s in old.partition(":")[2].split("/")}
    paragraphs = {p for ps in known.values() for p in ps}
    found, number = [], 0
    for section in new.partition(":")[2].split("/"):
        parts = section.split(".")
        if section not in known:
            found += [number + i for i, p in enumerate(parts) if p not in paragraphs]
        number += len(parts)
    return found


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Identifier and ``fingerprint`` of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or "") for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string())], names=[id_col, "fingerprint"])

    kept = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return kept.mapInArrow(run, f"{id_col} bigint, fingerprint string")


STUDY = """doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string,
    edited_fingerprint string, near_edited double, near_next double"""


def _edit(doc_id: int, text: str, print_: str, next_text: str, next_print: str) -> tuple:
    end = len(text) // 4
    edited = text[: len(text) - end] + next_text[:end]
    edited_print = fingerprint(edited)
    digest = sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), digest, print_, edited_print, likeness(print_, edited_print), likeness(print_, next_print)


def edit_study(docs: DataFrame, ranges: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints tell an edited text from another one, for every document.

    The edited text ends in the beginning of the next document (by identifier;
    after the last comes the first) in place of its own last quarter. Texts move
    once, into ranges of identifiers; the first document of each range also goes
    to the end of the range before. Of repeated identifiers the order is by
    text. Null identifiers come last, by a hash of the text, in ranges of their
    own. A single document is followed by itself.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    even = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts, nameless, all_rows = rows.agg(F.percentile_approx("doc", even, 10 * ranges), F.count_if(F.col("doc").isNull()), F.count("*")).first()
    cuts = sorted(set(cuts or []))
    # Hashes keep 48 bits, so that equal parts of them are ranges too.
    key, more = F.shiftrightunsigned(F.xxhash64("text"), 16), -(-ranges * nameless // max(all_rows, 1))
    nameless_range = F.lit(len(cuts) + 1) + F.shiftright(key * more, 48)
    rows = rows.withColumns({"id": F.coalesce("doc", key), "range": F.when(F.col("doc").isNull(), nameless_range).otherwise(range_of(F.col("doc"), cuts)).cast("int")})
    firsts = sorted(rows.groupBy("range").agg(F.min("id")).collect())
    if not firsts:
        return spark.createDataFrame([], STUDY)
    # By range: the one before it, and its first identifier.
    before, first = [0] * (firsts[-1][0] + 1), [0] * (firsts[-1][0] + 1)
    for (r, i), (p, _) in zip(firsts, [firsts[-1], *firsts]):
        before[r], first[r] = p, i
    at = F.col("range") + 1
    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.element_at(F.lit(before), at).alias("range"), F.lit(True).alias("guest"))
    places = F.when(F.col("id") == F.element_at(F.lit(first), at), F.array(own, guest)).otherwise(F.array(own))
    placed = rows.select("doc", "id", "text", F.explode(places).alias("to")).select("to.range", "to.guest", "id", "text", "doc")
    ordered = placed.repartitionById(len(before), F.col("range")).sortWithinPartitions("range", "guest", "id", "text")

    names = [c.split()[0] for c in STUDY.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                found = []
                for _, is_guest, _, text, doc_id in zip(*(c.to_pylist() for c in part.columns)):
                    print_ = None if is_guest and held is None else fingerprint(text)
                    if held:
                        found.append(_edit(*held, text, print_))
                    held = None if is_guest else (doc_id, text, print_)
                if found:
                    yield pa.record_batch([pa.array(c) for c in zip(*found)], names=names)

    return ordered.mapInArrow(run, STUDY)
