"""Hashes of all words of many texts at once, with numpy.

A word's hash is a sum over its bytes, each weighted by its place, taken from
one running sum over the whole buffer. Hashes are 64-bit, depend only on the
word, and are the same on every machine.
"""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype="uint64") | np.uint64(1)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes hashed at a time; texts are never cut, so a longer one makes a longer buffer.
BUFFER = 1 << 21


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    up = down = np.ones(1, "uint64")

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BUFFER + (BUFFER >> 2))
            cls.up = np.multiply.accumulate(np.concatenate([np.ones(1, "uint64"), np.full(size - 1, _STEP, "uint64")]))
            cls.down = np.multiply.accumulate(np.concatenate([np.ones(1, "uint64"), np.full(size - 1, _STEP_INVERSE, "uint64")]))
        return cls.up[:n], cls.down[:n]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts``, and at ``i`` and ``i + 1`` where those of text ``i`` begin and end."""
    buffer = np.frombuffer(b" ".join([*texts, b""]) or b" ", "uint8")
    white = _WHITE[buffer]
    edge = np.flatnonzero(np.diff(white, prepend=True, append=True))
    starts, ends = edge[0::2], edge[1::2]
    up, down = _Powers.of(len(buffer))
    total = np.concatenate([np.zeros(1, "uint64"), np.cumsum(_BYTES[buffer] * up, dtype="uint64")])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, bounds)


def batches(texts: list[bytes]):
    """``texts`` in runs of about ``BUFFER`` bytes, each with the number of its first."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BUFFER:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, texts[first:]
