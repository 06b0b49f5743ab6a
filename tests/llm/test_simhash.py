"""Fingerprint links against comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from adlens.llm import simhash
from tests.llm.corpus import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None) -> int:
    found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints: list[int]) -> list[int]:
    """The first place that each place reaches over links."""
    label = list(range(len(prints)))
    links = [(a, b) for a, x in enumerate(prints) for b, y in enumerate(prints[:a]) if (x ^ y).bit_count() <= 3]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return label


def test_components_equal_those_of_all_pairs(spark):
    rows = [r for r in documents() if r[0] is not None]
    rows = list({r[0]: r for r in rows}.values())
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [fingerprint(r[1]) for r in rows]
    assert {i: p for i, (p, _) in found.items()} == {r[0]: f"{p:016x}" for r, p in zip(rows, prints)}
    assert {i: c for i, (_, c) in found.items()} == {r[0]: rows[c][0] for r, c in zip(rows, components(prints))}
    assert len({c for _, c in found.values()}) < len(rows) - 20


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, None), (4, "", None, None, None, None), (4, "a b c", None, None, None, None), (9, "A  b\tc", None, None, None, None)]
    found = sorted(map(tuple, simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    print_of = f"{fingerprint('a b c'):016x}"
    assert found == sorted([(None, "0" * 16, 4), (4, "0" * 16, 4), (4, print_of, 4), (9, print_of, 4)], key=str)
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize(("group", "tile"), [(8192, 4096), (40, 16), (3, 2)])
def test_links_of_groups_and_tiles(spark, group, tile):
    # Made-up fingerprints: families around a centre, chains of three changed bits, and zero.
    rng = random.Random(group)
    prints = {0, 7, 15}
    for _ in range(12):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for _ in range(25)}
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.links(spark.createDataFrame(signed, "fingerprint long"), group=group, tile=tile).collect()
    place = {row[0]: i for i, row in enumerate(signed)}
    label = list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            low = min(label[place[a]], label[place[b]])
            label[place[a]] = label[place[b]] = low
    assert label == components(prints)


@pytest.mark.parametrize("groups", [1, 2, 70_000, 10**12])
def test_masks_meet_all_that_lie_within_the_radius(groups):
    masks = simhash.group_masks(groups, 3)
    rng = random.Random(1)
    for _ in range(2000):
        changed = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(changed & mask == 0 for mask in masks)
