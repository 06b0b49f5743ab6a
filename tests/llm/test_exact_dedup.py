"""Exact copies against grouping in plain Python, with and without heavy hitters."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from adlens.llm import exact_dedup
from tests.llm.corpus import SCHEMA, documents


@pytest.mark.parametrize("copies", [0, 300])
def test_groups(spark, copies):
    rows = documents() + [(1000 + i, "hot", None, None, None, None) for i in range(copies)]
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    want = []
    for r in rows:
        ids = groups[r[1] or ""]
        keep = max((i for i in ids if i is not None), default=None)
        want.append((str(r[0]), str(keep), len(ids), r[0] == keep, hashlib.sha256((r[1] or "").encode()).hexdigest()))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = exact_dedup.copy_groups(docs).collect()
    assert sorted((str(r[0]), str(r[1]), *r[2:]) for r in found) == sorted(want)

    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["text"] or "", str(r["doc_id"])) for r in kept.collect()) == sorted(
        (text, str(max((i for i in ids if i is not None), default=None))) for text, ids in groups.items()
    )


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.copy_groups(empty).count() == exact_dedup.drop_copies(empty).count() == 0
