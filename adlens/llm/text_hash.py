"""Vectorised hashing of words and byte strings in Arrow text columns.

Hashes are polynomial sums modulo 2**64 over the bytes, finished with a
bit mixer. Prefix sums give the hash of any slice in constant time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
# From this many bytes on, words exist that such hashes confuse whatever the base.
LONG_WORD = 512
_BASE = 0x9E3779B97F4A7C15
_FOLD = np.uint64(0xD6E8FEB86659FD93)

# Word separators: space and the control characters 0x09 to 0x0D.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for exponents 0 to n."""
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers[0][: n + 1], _powers[1][: n + 1]


class SliceHashes:
    """Hashes of arbitrary slices of one byte array."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _power_tables(len(data))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def of_width(self, width: int) -> np.ndarray:
        """Hash of every slice of ``width`` bytes, by its start."""
        count = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:count]) * self.inverse[:count])


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every word. Long words get a cryptographic one, since texts can be made whose sums collide."""
    found = SliceHashes(data).of(start, end)
    for k in np.flatnonzero(end - start >= LONG_WORD).tolist():
        digest = hashlib.blake2b(data[start[k] : end[k]].tobytes(), digest_size=8).digest()
        found[k] = int.from_bytes(digest, "little")
    return found


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``size`` bytes: first row, their bytes, and each row's offsets.

    Null texts count as empty. A text longer than ``size`` is a run of its own.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's range of words.

    Text ``d`` holds the words ``bounds[d]`` to ``bounds[d + 1]``.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = SPACE[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    before, after = breaks[:-1].copy(), breaks[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    start, end = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    return start, end, np.searchsorted(start, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words gives one hash of its whole word sequence, a text
    without words none.
    """
    for _, data, offsets in text_blocks(texts):
        start, end, bounds = word_places(data, offsets)
        words = word_hashes(LOWER[data], start, end)
        runs = np.zeros(0, np.uint64)
        if len(words) >= width:
            runs = words[: len(words) - width + 1]
            for k in range(1, width):
                runs = runs * _FOLD + words[k : len(words) - width + 1 + k]
            runs = mix(runs)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                whole = words[a : a + 1]
                for k in range(a + 1, b):
                    whole = whole * _FOLD + words[k : k + 1]
                yield mix(whole + np.uint64(b - a))
            else:
                yield runs[:0]
