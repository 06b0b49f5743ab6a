"""Byte-pair encoding by speculation, and decoding.

Merging pair by pair is slow in Python. Here each word is first cut greedily
into the longest tokens of the vocabulary. Such a guess is the true encoding
exactly when every two neighbouring tokens would also come out next to each
other when merging their bytes alone, which is checked for all pairs of a batch
at once. Only the words with a failing pair are merged step by step.

Null texts count as empty.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.text_ids import WordVocabulary

_NEVER = np.iinfo(np.int64).max


class Merges:
    """The merge rules of a vocabulary file whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        n = max(self.ids.values()) + 1
        self.left, self.right = np.full(n, -1), np.full(n, -1)
        self.merged: dict[tuple[int, int], int] = {}
        for a, b in model["merges"]:
            pair, whole = (self.ids[a], self.ids[b]), self.ids[a + b]
            self.merged[pair] = whole
            self.left[whole], self.right[whole] = pair
        pairs = np.array([a * n + b for a, b in self.merged], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs = np.append(pairs[order], _NEVER)
        self.wholes = np.append(np.fromiter(self.merged.values(), np.int64, len(order))[order], _NEVER)
        # A token that its own bytes do not merge into must not be proposed.
        ids = np.arange(n)
        own = self.left < 0
        own[~own] = self.stay_apart(self.left[~own], self.right[~own], ids[~own])
        for i in ids[self.left >= 0]:
            own[i] &= own[self.left[i]] & own[self.right[i]]
        self.tokens = {token: i for token, i in self.ids.items() if own[i]}
        self.longest = max(map(len, self.tokens))

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge crosses the border between tokens ``a`` and ``b`` before both are complete.

        The merges on both sides are undone from the latest on. At each state
        the two parts at the border must not form a pair that ranks before the
        merge which ended that state; of equal merges the left one comes first.
        """
        apart = np.ones(len(a), dtype=bool)
        left, right, live = a.copy(), b.copy(), np.arange(len(a))
        until = np.full(len(a), _NEVER) if until is None else until.copy()
        while len(live):
            x, y = left[live], right[live]
            pair = x * len(self.left) + y
            at = np.searchsorted(self.pairs, pair)
            whole = np.where(self.pairs[at] == pair, self.wholes[at], _NEVER)
            crossed = whole < until[live]
            apart[live[crossed]] = False
            last = np.maximum(x, y)
            go_on = ~crossed & (self.left[last] >= 0)
            live, x, y = live[go_on], x[go_on], y[go_on]
            on_left = x > y
            until[live] = np.where(on_left, x, y + 1)
            left[live[on_left]] = self.right[x[on_left]]
            right[live[~on_left]] = self.left[y[~on_left]]
        return apart

    def propose(self, word: str) -> list[int] | None:
        """Greedy longest tokens of a word in byte letters."""
        tokens, out, at, n = self.tokens, [], 0, len(word)
        while at < n:
            stop = min(n, at + self.longest)
            found = tokens.get(word[at:] + self.end) if stop == n else None
            if found is None and self.end and stop == n:
                stop -= 1  # the last letter is part of a word end
            while found is None and stop > at:
                found = tokens.get(word[at:stop])
                stop -= found is None
            if found is None:
                return None
            out.append(found)
            at = stop
        return out

    def merge(self, word: str) -> list[int]:
        """Exact merging: always the pair that ranks first, leftmost among equals."""
        letters = list(word)
        letters[-1] += self.end
        ids: list[int | None] = [self.ids[x] for x in letters]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merged, heap = self.merged, []
        for i in range(len(ids) - 1):
            if (whole := merged.get((ids[i], ids[i + 1]))) is not None:
                heap.append((whole, i, ids[i], ids[i + 1]))
        heapq.heapify(heap)
        while heap:
            whole, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j] = whole, None
            after[i] = k = after[j]
            if k < len(ids):
                before[k] = i
                if (new := merged.get((whole, ids[k]))) is not None:
                    heapq.heappush(heap, (new, i, whole, ids[k]))
            if (h := before[i]) >= 0 and (new := merged.get((ids[h], whole))) is not None:
                heapq.heappush(heap, (new, h, ids[h], whole))
        return [i for i in ids if i is not None]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        guesses = [self.propose(word) for word in words]
        size = np.fromiter((len(g or ()) for g in guesses), np.int64, len(guesses))
        flat = np.fromiter((i for g in guesses for i in g or ()), np.int64, int(size.sum()))
        owner = np.repeat(np.arange(len(words)), size)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(flat[inner] * len(self.left) + flat[inner + 1], return_inverse=True)
        good = self.stay_apart(*np.divmod(pairs, len(self.left)))[where]
        for k in {*owner[inner[~good]].tolist(), *(k for k, g in enumerate(guesses) if g is None)}:
            guesses[k] = self.merge(words[k])
        return guesses


@functools.cache
def speculative_vocabulary(path: str) -> WordVocabulary:
    """One instance per Python worker."""
    return WordVocabulary(path, Merges(path).encode_words)


@functools.cache
def token_texts(path: str) -> np.ndarray:
    """The text of each id. The vocabulary file names no decoder, so texts are joined by spaces."""
    tokenizer = speculative_vocabulary(path).tokenizer
    return np.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], dtype=object)


def decode(ids: np.ndarray, path: str) -> str:
    """The text of a sequence of ids, special tokens included."""
    return " ".join(token_texts(path)[ids].tolist())


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([x.astype(np.int32) for x in speculative_vocabulary(path).encode(batch["text"])], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return _texts(docs).mapInArrow(run, f"doc_id {_id_type(docs)}, ids array<int>")


def round_trip_digest(docs: DataFrame, path: str) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    Ids are hashed as little-endian unsigned 32-bit integers, the decoded text as UTF-8.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decode(ids, path).encode()).hexdigest())
                for ids in speculative_vocabulary(path).encode(batch["text"])
            ]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.string()), strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(run, f"doc_id {_id_type(docs)}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("string").alias("text"))


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()
