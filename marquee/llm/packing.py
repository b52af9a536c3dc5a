"""Packing tokenized documents into fixed-length sequences, best-two-fit.

Documents become token ids followed by a separator. Only a document longer than
a sequence is cut: into whole sequences, after a first piece with what is over.

Pieces are packed in groups of bounded size, each in one task. A sequence takes
the longest piece that is left, then again and again the longest that still
fits. When nothing fits the gap, its smallest piece may give way to two pieces
that fill the gap and its place more tightly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import numbered

#: How the byte-level BPE vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|re|ve)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Encoder:
    """Token ids of a byte-level BPE vocabulary, whose JSON file ``vocabulary`` names.

    The merges run in the faster of the two tokenizer libraries; only a text
    that spells a special token needs the other.
    """

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_file(vocabulary)
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        # The file writes each byte as one character: printable bytes first, then the others, in order.
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        others = sorted(set(range(256)) - set(printable))
        byte_of = dict(zip(sorted(pre_tokenizers.ByteLevel.alphabet()), printable + others))
        ids = self.full.get_vocab(with_added_tokens=True).items()
        ranks = {bytes(map(byte_of.get, w)): i for w, i in ids if w not in self.special}
        self.ordinary = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.ordinary.encode_ordinary(text)


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, separator: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit).

    An empty or null text is one piece that holds only the separator.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                found = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.array([*encoder.encode(text or ""), separator], dtype="<u4")
                    n = len(ids)
                    starts = [0, *range(n % capacity or capacity, n, capacity)]
                    found += [(doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
                columns = zip(*found)
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(cut, PIECES)


class _Pool:
    """Lengths that are left, as bits, so that the longest fit and the tightest pair are found in one step."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.capacity = capacity
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]
        for row, length in enumerate(lengths.tolist()):
            self.rows[length].append(row)
        self.bits = self.mirror = 0
        for length, rows in enumerate(self.rows):
            if rows:
                self._flip(length)

    def _flip(self, length: int) -> None:
        self.bits ^= 1 << length
        self.mirror ^= 1 << (self.capacity - length)

    def take(self, length: int) -> int:
        row = self.rows[length].pop()
        if not self.rows[length]:
            self._flip(length)
        return row

    def put_back(self, length: int, row: int) -> None:
        if not self.rows[length]:
            self._flip(length)
        self.rows[length].append(row)

    def longest(self, room: int) -> int:
        """The longest length of at most ``room``, or 0."""
        return max((self.bits & ((2 << room) - 1)).bit_length() - 1, 0)

    def pair(self, room: int, above: int) -> tuple[int, int] | None:
        """Two lengths with the largest sum of at most ``room`` and more than ``above``."""
        for total in range(room, above, -1):
            both = self.bits & (self.mirror >> (self.capacity - total))
            if both and total % 2 == 0 and both >> (total // 2) & 1 and len(self.rows[total // 2]) < 2:
                both ^= 1 << (total // 2)
            if both:
                longer = both.bit_length() - 1
                return longer, total - longer
        return None


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of every piece; ``lengths`` are from 1 to ``capacity``."""
    pool = _Pool(lengths, capacity)
    sequence, offset = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    number = 0
    while length := pool.longest(capacity):
        held, room = [], capacity
        while length:
            held.append((length, pool.take(length)))
            room -= length
            length = pool.longest(room) if room else 0
        while room and len(held) > 1 and (pair := pool.pair(room + held[-1][0], held[-1][0])):
            length, row = held.pop()
            held += [(p, pool.take(p)) for p in pair]
            held.sort(reverse=True)
            pool.put_back(length, row)
            room += length - sum(pair)
        at = 0
        for length, row in held:
            sequence[row], offset[row] = number, at
            at += length
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length", group_rows: int = 100_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of at most ``capacity``.

    Groups are drawn by a hash of the row's place, so repeated rows spread too.
    Each group leaves at most a few sequences that aren't full. Only lengths are
    packed; the other columns, tokens among them, join their places afterwards.
    """
    rows = numbered(pieces)
    groups = max(1, -(-rows.count() // group_rows))

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(group["length"].to_numpy(), capacity)
        return pd.DataFrame({"_row": group["_row"], "sequence_id": (int(key[0]) << 32) + sequence, "offset": offset})

    lengths = rows.select("_row", F.col(length_col).alias("length"), F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))
    places = lengths.groupBy("_group").applyInPandas(place, "_row bigint, sequence_id bigint, offset bigint")
    return rows.join(places, "_row").drop("_row")


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
