"""Vectorized word hashing for batches of texts inside tasks.

Words are runs of characters other than space and ``\\t \\n \\v \\f \\r``. Those
six are single bytes in UTF-8 that occur in no other character, so words are cut
on the encoded bytes and the whole batch is hashed with a few numpy passes: no
Python loop over words or documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text hashed at once; a longer single text is still taken whole.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Odd multipliers for polynomial hashes modulo 2**64, and their inverses.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1B54A32D192ED03
_TABLE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


class _PowerTable:
    """Powers of a base and of its inverse, grown on demand and kept per worker."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(self.base, n), _powers(self.inverse, n)
        return self.up, self.down


_BYTES, _WORDS = _PowerTable(_BYTE_BASE), _PowerTable(_WORD_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of some texts, in order: byte ranges in ``data``, hashes, and where texts begin."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # of each text, the index of its first word; one more entry at the end
    text_start: np.ndarray  # of each text, its first byte in ``data``

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def hash_words(texts: list[str | None]) -> Words:
    """Cut and hash the words of all texts at once; a null text has no words."""
    encoded = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join([*encoded, b""])
    lengths = np.fromiter((len(e) + 1 for e in encoded), dtype=np.int64, count=len(encoded))
    text_start = np.concatenate(([0], np.cumsum(lengths)))
    raw = np.frombuffer(data, dtype=np.uint8)
    space = _SPACE[raw]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
    start, end = edge[::2], edge[1::2]
    up, down = _BYTES.get(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_TABLE[raw] * up[:len(raw)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(data, start, end, hashes, np.searchsorted(start, text_start), text_start[:-1])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words, by its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= np.uint64(_WORD_BASE)
        total += hashes[k:k + n]
    return mix(total)


def run_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each run of words [start, end), the same wherever the run stands."""
    up, down = _WORDS.get(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def blocks(sizes: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut rows into slices of at most ``limit`` in total; a larger single row stands alone."""
    begin, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield slice(begin, i)
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield slice(begin, len(sizes))
