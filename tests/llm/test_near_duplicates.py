"""The n-gram join against comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest

from adlens.llm import ngram_join
from tests.llm.corpus import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text: str | None) -> frozenset:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = WORD.findall(lower)
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def components(rows: list[tuple]) -> dict[int, int]:
    sets = [(r[0], grams(r[1])) for r in rows if r[0] is not None]
    label = {i: i for i, _ in sets}
    changed = True
    links = [(a, b) for a, x in sets for b, y in sets if a < b and x and 100 * len(x & y) >= 80 * len(x | y)]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_equal_those_of_all_pairs(spark, seed):
    rows = documents(seed)
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    want = components(rows)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == want
    assert len(set(want.values())) < len(want) - 20
    assert sorted((r["doc_id"] or -1, r["n_shingles"]) for r in found) == sorted((r[0] or -1, len(grams(r[1]))) for r in rows)
    assert all(r["component_id"] is None for r in found if r["doc_id"] is None)


def test_links_that_no_hub_finds(spark):
    # Made-up chain: each text is near the next one only, so ends meet through the middle.
    base = [f"t{i}" for i in range(200)]
    texts = [" ".join(base[k : k + 150]) for k in range(0, 50, 10)]
    rows = [(i, t, None, None, None, None) for i, t in enumerate(texts)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["component_id"] for r in found} == {0} == set(components(rows).values())


def test_pages_of_shared_blocks_are_not_all_compared(spark, monkeypatch):
    # Made-up pages: each holds 12 of 40 blocks, so that most pairs share blocks. The last two are near copies.
    rng = random.Random(3)
    blocks = [" ".join(f"b{k}x{i}" for i in range(25)) for k in range(40)]
    texts = [" ".join(rng.sample(blocks, 12)) for _ in range(150)]
    texts.append(texts[7] + " end")
    rows = [(i, t, None, None, None, None) for i, t in enumerate(texts)]
    verified, compared = ngram_join._verified, []

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(ngram_join, "_verified", counted)
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == components(rows)
    assert len(compared) == 2 and 0 < sum(compared) < len(rows)


def test_one_of_each_group_stays(spark):
    rows = documents()
    kept = ngram_join.keep_one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    want = components(rows)
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == sorted(r[0] or -1 for r in rows if r[0] is None or want[r[0]] == r[0])


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ngram_join.near_duplicates(empty).count() == 0
    assert ngram_join.keep_one_per_group(empty).count() == 0
