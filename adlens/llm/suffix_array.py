"""Suffix arrays by induced sorting, in whole-array steps.

Suffixes are classified as larger or smaller than their right neighbour. The
leftmost smaller (LMS) suffixes are sorted first; the order of all others
follows from theirs in two linear passes over the buckets of first bytes. The
LMS suffixes are sorted by naming the substrings between them, which the same
two passes sort, and ordering the shorter string of names in turn.
"""

from __future__ import annotations

import numpy as np


def _last_true(mask: np.ndarray) -> np.ndarray:
    """Index of the last true value at or before each place (0 before the first)."""
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask), dtype=np.int32), 0))


def _smaller(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next; the end of the text counts as smallest."""
    n = len(text)
    changes = np.ones(n, dtype=bool)
    changes[:-1] = text[1:] != text[:-1]
    rising = np.zeros(n, dtype=bool)
    rising[:-1] = text[:-1] < text[1:]
    # A run of equal bytes takes the direction in which it ends.
    end = n - 1 - _last_true(changes[::-1])[::-1]
    return rising[end]


def _spread_runs(first: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Entries for whole runs of one byte, given those of the runs' last places in order.

    ``run`` is the length of the run that ends at each place. The entries come
    by their distance from the end of the run, then in the order given.
    """
    lengths = run[first]
    if not len(first) or lengths.max() == 1:
        return first
    total = np.repeat(first, lengths)
    back = np.arange(len(total), dtype=np.int32) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return (total - back)[np.argsort(back, kind="stable")].astype(np.int32)


def _deal(places: np.ndarray, keys: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append places to the buckets of their keys, in order."""
    if not len(places):
        return
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    for part, key in zip(np.split(places, cuts), keys[np.concatenate(([0], cuts))].tolist(), strict=True):
        buckets[key].append(part)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def _induce(text: np.ndarray, run: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Order of all suffixes that follows from the given order of the LMS suffixes."""
    seeds, larger, smaller = ([[] for _ in range(256)] for _ in range(3))
    _deal(lms, text[lms], seeds)
    larger[text[-1]].append(np.array([len(text) - 1], dtype=np.int32))
    sorted_larger, sorted_smaller = [None] * 256, [None] * 256
    for c in range(256):
        found = _spread_runs(_joined(larger[c]), run)
        sorted_larger[c] = found
        before = np.concatenate((found, _joined(seeds[c]))) - 1
        before = before[before >= 0]
        key = text[before]
        _deal(before[key > c], key[key > c], larger)
    for c in range(255, -1, -1):
        found = _spread_runs(_joined(smaller[c]), run)
        sorted_smaller[c] = found[::-1]
        before = np.concatenate((found, sorted_larger[c][::-1])) - 1
        before = before[before >= 0]
        key = text[before]
        _deal(before[key < c], key[key < c], smaller)
    return np.concatenate([part for c in range(256) for part in (sorted_larger[c], sorted_smaller[c])])


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one integer; zeros follow the end."""
    padded = np.concatenate((text, np.zeros(16, np.uint8)))
    return np.ndarray((len(text) + 8,), dtype="<u8", buffer=padded, strides=(1,))


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of the suffixes at each ``a`` and ``b``."""
    words, length = _words(text), np.zeros(len(a), dtype=np.int64)
    limit = len(text) - np.maximum(a, b).astype(np.int64)
    left = np.arange(len(a))
    while len(left):
        done = length[left]
        differ = words[a[left] + done] ^ words[b[left] + done]
        lowest = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        length[left] = np.minimum(done + same, limit[left])
        left = left[(differ == 0) & (length[left] < limit[left])]
    return length


def _suffix_ranks(names: np.ndarray) -> np.ndarray:
    """Rank of each suffix of a string of integers, by sorting twice the depth each time."""
    n = len(names)
    order = np.argsort(names, kind="stable")
    head = np.ones(n, dtype=bool)
    head[1:] = names[order][1:] != names[order][:-1]
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order], rank[n] = _last_true(head), -1
    open_ = order[~(head & np.append(head[1:], True))]
    depth = 1
    while len(open_):
        key = rank[open_] * (n + 1) + rank[np.minimum(open_ + depth, n)] + 1
        by = np.argsort(key, kind="stable")
        open_, key = open_[by], key[by]
        group = rank[open_]
        new_group, new_key = np.ones(len(key), dtype=bool), np.ones(len(key), dtype=bool)
        new_group[1:], new_key[1:] = group[1:] != group[:-1], key[1:] != key[:-1]
        place = group + np.arange(len(key)) - _last_true(new_group)
        rank[open_] = place[_last_true(new_key)]
        open_ = open_[~(new_key & np.append(new_key[1:], True))]
        depth *= 2
    return rank[:n]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of a byte array, smallest suffix first."""
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    smaller = _smaller(text)
    changes = np.ones(n, dtype=bool)
    changes[1:] = text[1:] != text[:-1]
    run = np.arange(n, dtype=np.int32) - _last_true(changes) + 1
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if len(lms) < 2:
        return _induce(text, run, lms)
    # The substring of an LMS suffix reaches to the next one and includes its first byte.
    by_substring = _induce(text, run, lms)
    number = np.full(n, -1, dtype=np.int32)
    number[lms] = np.arange(len(lms))
    by_substring = number[by_substring]
    by_substring = by_substring[by_substring >= 0]
    length = np.append(np.diff(lms), n).astype(np.int64) + 1
    a, b = by_substring[:-1], by_substring[1:]
    alike = np.flatnonzero(length[a] == length[b])
    words, done = _words(text), 0
    new = np.ones(len(lms), dtype=bool)
    while len(alike):
        x, y, rest = a[alike], b[alike], length[a[alike]] - done
        differ = words[np.minimum(lms[x] + done, n)] ^ words[np.minimum(lms[y] + done, n)]
        differ <<= (8 * np.maximum(8 - rest, 0)).astype(np.uint64)
        alike, rest = alike[differ == 0], rest[differ == 0]
        new[alike[rest <= 8] + 1] = False
        alike, done = alike[rest > 8], done + 8
    names = np.empty(len(lms), dtype=np.int64)
    names[by_substring] = np.cumsum(new)
    order = np.empty(len(lms), dtype=np.int32)
    order[_suffix_ranks(names)] = lms
    return _induce(text, run, order)


def permuted_common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the suffix that sorts just before it (-1: none) and their common prefix.

    A place whose preceding byte equals that of its neighbour shares one byte
    less than the place before it; only the others are compared.
    """
    n = len(text)
    neighbour = np.full(n, -1, dtype=np.int32)
    neighbour[suffixes[1:]] = suffixes[:-1]
    places = np.arange(n)
    compared = (places == 0) | (neighbour <= 0)
    compared |= text[places - 1] != text[np.maximum(neighbour, 1) - 1]
    at = np.flatnonzero(compared & (neighbour >= 0))
    known = np.zeros(n, dtype=np.int64)
    known[at] = common_prefixes(text, at, neighbour[at])
    last = _last_true(compared)
    return neighbour, known[last] - (places - last)
