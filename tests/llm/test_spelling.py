"""Spelling variants against comparing every two words, on words made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from adlens.llm import spelling

WORD = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a: str, b: str) -> bool:
    """By trying every deletion and replacement."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts: list[str | None]) -> dict[str, tuple]:
    runs = (w for t in texts for w in WORD.findall(t or ""))
    counts = Counter("".join(c.lower() if c <= "Z" else c for c in w) for w in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if counts[x] >= 5 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_up_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    letters = "abÀé"
    words = ["".join(rng.choices(letters, k=rng.randrange(4, 11))) for _ in range(60)]
    for w in words[:40]:  # edits of edits, so that roots lie several steps away
        for _ in range(3):
            i = rng.randrange(len(w))
            w = rng.choice([w[:i] + w[i + 1 :], w[:i] + rng.choice(letters) + w[i:], w[:i] + rng.choice(letters) + w[i + 1 :]])
            words.append(w)
    texts = [" ".join([w.upper() if w.isascii() else w] * rng.choice([1, 5, 6, 30, 200, 1100])) for w in words]
    long = "x" * 3000
    return [*texts, None, "", " 12 ", f"{long} " * 5, f"{long}y " * 30, texts[0], texts[0]]


@pytest.mark.parametrize("block", [2, 512])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    texts = made_up_texts(block)
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    found = spelling.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = {r[0]: tuple(r[1:]) for r in found.collect()}
    want = variants(texts)
    assert rows == want
    assert any(form and root != form for form, root, *_ in want.values())
    near = spelling.near_words(spark.createDataFrame([(w, v[2]) for w, v in want.items()], "word string, n long"), block)
    pairs = Counter((r["word"], r["near"]) for r in near.collect())
    assert set(pairs.values()) == {1} and len(pairs) == sum(v[3] for v in want.values())


def test_without_words(spark):
    docs = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling.spelling_variants(docs).collect() == []
    assert spelling.spelling_variants(docs.where("false")).collect() == []
