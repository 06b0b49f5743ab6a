"""Small documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, row string, key long"


def words(rng: random.Random, n: int, size: int = 400) -> list[str]:
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def documents(seed: int = 5) -> list[tuple]:
    """Random texts, exact and near copies, shared passages, and rows with nulls, blanks and repeats."""
    rng = random.Random(seed)
    texts: list[str | None] = []
    passage = " ".join(words(rng, 110))
    for k in range(60):
        own = words(rng, rng.choice([3, 8, 30, 60, 150]))
        texts.append(" ".join(own))
        if k % 3 == 0:
            for _ in range(rng.choice([1, 4, 12])):
                near = list(own)
                for _ in range(rng.randrange(4)):
                    near[rng.randrange(len(near))] = f"e{rng.randrange(99)}"
                texts.append(" ".join(near))
        if k % 5 == 0:
            texts.append(" ".join(own[:20]) + ". " + passage + ". " + " ".join(words(rng, 15)))
    texts += [None, "", "  \n\t ", "One", "one", "a b c d e", "a b c d E", "ü" * 500, "é ß Ü " * 120, "x" * 1500, "ab" * 700, texts[4], texts[4]]
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 4}", "r", 1) for i, t in enumerate(texts)]
    return [*rows, (None, texts[0], None, None, None, None), (None, None, None, None, None, None), rows[3], rows[3]]
