"""Suffix arrays against plain sorting, and removal of repeats against comparing all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from adlens.llm import suffix_dedup
from adlens.llm.suffix_array import permuted_common_prefixes, suffix_array
from tests.llm.corpus import SCHEMA, documents


def test_suffix_array_and_common_prefixes():
    rng = random.Random(3)
    for _ in range(400):
        letters = rng.choice([b"a", b"ab", b"abc\x00\xff", b"aaaaab"])
        text = bytes(rng.choice(letters) for _ in range(rng.randrange(1, 70)))
        text = rng.choice([text, (text[:5] * 20)[: len(text)]])
        want = sorted(range(len(text)), key=lambda i: text[i:])
        data = np.frombuffer(text, np.uint8)
        suffixes = suffix_array(data)
        assert suffixes.tolist() == want
        neighbour, common = permuted_common_prefixes(data, suffixes)
        for a, b in zip(want, want[1:], strict=False):
            length = next((k for k in range(len(text)) if text[a + k : a + k + 1] != text[b + k : b + k + 1]), 0)
            assert (neighbour[b], common[b]) == (a, min(length, len(text) - max(a, b)))


def expected(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for r, t in zip(rows, texts, strict=True):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        rest = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((str(r[0]), len(t), sum(gone), spans, hashlib.sha256(rest).hexdigest()))
    return out


@pytest.mark.parametrize("key_bytes", [suffix_dedup.KEY_BYTES, 2000])
def test_removal(spark, monkeypatch, key_bytes):
    monkeypatch.setattr(suffix_dedup.repeated_spans, "__defaults__", (400, 64, 5000, key_bytes))
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = suffix_dedup.removal_digest(docs)
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == sorted(expected(rows, 400))


def test_texts_keep_their_other_columns(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = suffix_dedup.remove_repeats(docs)
    assert kept.columns == docs.columns
    found = {(str(r["doc_id"]), hashlib.sha256((r["text"] or "").encode()).hexdigest()) for r in kept.collect()}
    # The cut texts of the made-up rows all end between characters.
    assert found == {(r[0], r[4]) for r in expected(rows, 400)}


def test_pipeline_cuts_passages_of_51_words(spark):
    passage = " ".join(f"p{k:02}" for k in range(51))
    docs = spark.createDataFrame([(i, f"{i} own words {i}{passage}{i} more words {i}") for i in range(2)], "doc_id long, text string")
    kept = corpus_pipeline.repeated_strings(spark, docs, "").collect()
    assert sorted(tuple(r) for r in kept) == [(i, f"{i} own words {i}{i} more words {i}") for i in range(2)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.removal_digest(empty).count() == suffix_dedup.remove_repeats(empty).count() == 0
