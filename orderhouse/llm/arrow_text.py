"""Texts of Arrow batches as byte arrays, and hashes of their words.

A table's texts are handled as one long byte array with the documents'
offsets, so that numpy works on all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = (1 << 20) - 1) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each hold ``most`` bytes at most, or one text."""
    for batch in batches:
        offsets = texts(batch[column])[1]
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    # The worker stays for later tasks, so it gives back what the batches took.
    pa.default_memory_pool().release_unused()


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts; a null is empty."""
    column = (column.fill_null("") if column.null_count else column).cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


@lru_cache(maxsize=2)
def _powers(base: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Keys with every bit depending on all others, so that any part of them serves as a hash."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


class Spans:
    """64-bit hashes of any stretches of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        base = (_ODD + 2 * seed * 0x1234567) % 2**64 | 1
        size = 1 << max(16, int(len(data)).bit_length())
        self._back = _powers(pow(base, -1, 2**64), size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(base, size)[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))


#: The two largest primes below 2**32; a product of two remainders fits in 64 bits.
PRIMES = (4294967291, 4294967279)


@lru_cache(maxsize=4)
def _remainders(base: int, prime: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo a prime."""
    out = np.ones(length, np.uint32)
    filled = 1
    while filled < length:
        more = out[: min(filled, length - filled)].astype(np.uint64)
        out[filled : 2 * filled] = more * np.uint64(pow(base, filled, prime)) % np.uint64(prime)
        filled *= 2
    return out


class PatternSafeSpans:
    """Like ``Spans``, but modulo primes, so that regular patterns such as repeated halves don't share a hash."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data)).bit_length())
        self._parts = []
        for prime in PRIMES:
            base = _ODD % prime
            terms = (_BYTE_VALUES % np.uint64(prime))[data]
            terms *= _remainders(base, prime, size)[: len(data)]
            terms %= np.uint64(prime)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(terms, out=sums[1:])
            self._parts.append((np.uint64(prime), sums, _remainders(pow(base, -1, prime), prime, size)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        high, low = ((sums[ends] - sums[starts]) % prime * back[starts] % prime for prime, sums, back in self._parts)
        return mixed((high << np.uint64(32) | low) + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and how many words come before each document (one entry more than documents)."""
    solid = ~SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring bounds; 0 where there are none."""
    total = np.zeros(len(values) + 1, values.dtype if values.dtype.kind != "b" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def shingles(column: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of ``size`` words as sorted hashes, and where each text's begin.

    A text of fewer words has one run of all its words; that without any word is 0.
    """
    data, offsets = texts(column)
    starts, ends, bounds = words(data, offsets)
    word = Spans(data).hashes(starts, ends)
    count = np.diff(bounds)
    runs = np.maximum(count - size + 1, 1)
    text_no = np.repeat(np.arange(len(count)), runs)
    first = np.arange(len(text_no)) - np.repeat(np.cumsum(runs) - runs, runs) + bounds[:-1][text_no]
    key = np.zeros(len(first), np.uint64)
    for k in range(size):
        inside = first + k < bounds[1:][text_no]
        key[inside] = key[inside] * np.uint64(0xA0761D6478BD642F) + word[first[inside] + k]
    key = mixed(key)
    order = np.lexsort((key, text_no))
    key, text_no = key[order], text_no[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text_no[1:] != text_no[:-1])
    return key[new], np.searchsorted(text_no[new], np.arange(len(count) + 1))
