"""Near duplicates by 64-bit fingerprints that differ in few bits.

A document's fingerprint has a bit set if more than half of the hashes of its runs of
three words have it set (SimHash, Charikar 2002). Documents link if their
fingerprints differ in at most ``radius`` bits. No link is missed:

1. Equal fingerprints are compared once, however many documents have them.
2. Fingerprints are put into tiles of equally many set bits. Two tiles are
   compared only if these counts lie within the radius, as each differing bit changes the count by one.
3. A pair of tiles is compared whole, by exclusive-or and bit counts in numpy. Of its
   links only as many are kept as connect the same fingerprints.

In large corpora tiles hold fingerprints that also agree in part: of ``c``
stretches of a fingerprint, ``radius`` differing bits leave ``c - radius`` unchanged. Each choice
of such stretches deals all fingerprints into groups, and two that link meet
in at least one of them. So the work grows with the corpus, not with its square.

Rows: null and blank texts have the fingerprint zero, which links like any other. A null
``doc_id`` gets the component of its fingerprint. Rows that repeat a ``doc_id`` are
documents of their own. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.text_hash import LOWER
from adlens.llm.tiles import with_slices
from adlens.operators.graph import connected_components
from adlens.session import materialize

BITS = 64
WORDS = 3
RADIUS = 3
SEED = 42
# Fingerprints in a group and in a tile, fingerprints compared, and hashes counted at a time.
GROUP = 8192
TILE = 4096
COMPARED = 1 << 20
COUNTED = 1 << 16


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """The text's fingerprint; zero without words. A text with fewer words is one run."""
    found = (text or "").encode().translate(LOWER.tobytes()).split()
    if not found:
        return 0
    runs = zip(*(found[k:] for k in range(words)), strict=False) if len(found) >= words else [found]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), COUNTED):
        part = hashes[i : i + COUNTED]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint(t.as_py(), words) for t in batch["text"]), np.uint64, len(batch))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, fingerprint`` of every row, the fingerprint as a signed number."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(lambda b: _fingerprints(b, words), "doc_id long, fingerprint long")


def group_masks(groups: int, radius: int) -> list[int]:
    """Bits by which fingerprints are dealt into ``groups``, once per mask.

    Fingerprints that differ in up to ``radius`` bits agree under at least one mask.
    """
    if groups <= 1:
        return [0]
    cuts = next(c for c in range(radius + 1, BITS) if 2 ** (BITS // c * (c - radius)) >= groups)
    edges = [BITS * k // cuts for k in range(cuts + 1)]
    stretches = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(stretches, cuts - radius)]


def _tiles(prints: DataFrame, radius: int, group: int, tile: int) -> DataFrame:
    """``mask, part, ones, slice, members``: fingerprints with equally many set bits, group by group."""
    groups = ceil(prints.count() / group)
    masks = np.array(group_masks(groups, radius), dtype=np.uint64).view(np.int64).tolist()
    parts = [
        F.struct(F.lit(k).alias("mask"), F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(m))), F.lit(max(groups, 1))).alias("part"))
        for k, m in enumerate(masks)
    ]
    dealt = prints.select(F.explode(F.array(*parts)).alias("g"), "fingerprint", F.bit_count("fingerprint").alias("ones"))
    keys = ["mask", "part", "ones"]
    cut = with_slices(dealt.select("g.*", "fingerprint", "ones"), keys, "fingerprint", tile)
    return cut.groupBy(*keys, "slice").agg(F.collect_list("fingerprint").alias("members"))


def _connected(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest place that each of ``size`` places reaches over links between ``a`` and ``b``."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        lower = label.copy()
        np.minimum.at(lower, a, low)
        np.minimum.at(lower, b, low)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _tile_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that connect what the links between two tiles connect; within one tile if ``other`` is null."""
    for batch in batches:
        for one, other in zip(batch["members"], batch["other"], strict=True):
            a = one.values.to_numpy().view(np.uint64)
            b = other.values.to_numpy().view(np.uint64) if other.is_valid else a
            step, found = max(1, COMPARED // len(b)), []
            for i in range(0, len(a), step):
                near = np.bitwise_count(a[i : i + step, None] ^ b) <= radius
                found.append(np.argwhere(near) + (i, 0))
            left, right = np.concatenate(found).T
            members = np.concatenate((a, b)) if other.is_valid else a
            label = _connected(left, right + len(a) * other.is_valid, len(members))
            moved = np.flatnonzero(label != np.arange(len(label)))
            ends = (members[moved].view(np.int64), members[label[moved]].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["src", "dst"])


def links(prints: DataFrame, radius: int = RADIUS, group: int = GROUP, tile: int = TILE) -> DataFrame:
    """Links ``src, dst`` that connect all distinct fingerprints that any links connect."""
    tiles = materialize(_tiles(prints, radius, group, tile), "fingerprint-tiles")
    b = tiles.select("mask", "part", F.col("ones").alias("b_ones"), F.col("slice").alias("b_slice"), F.col("members").alias("other"))
    later = (F.col("b_ones") > F.col("ones")) | ((F.col("b_ones") == F.col("ones")) & (F.col("b_slice") > F.col("slice")))
    pairs = tiles.join(b, ["mask", "part"]).where(later & (F.col("b_ones") <= F.col("ones") + radius)).select("members", "other")
    within = tiles.select("members", F.lit(None).cast("array<long>").alias("other"))
    return pairs.unionByName(within).mapInArrow(lambda x: _tile_links(x, radius), "src long, dst long")


def near_duplicates(docs: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    The fingerprint has 16 hexadecimal digits. ``component_id`` is the smallest
    ``doc_id`` reachable over links.
    """
    found = materialize(fingerprints(docs, words), "fingerprints")
    prints = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(prints.select(F.col("fingerprint").alias("id")), links(prints, radius))
    labelled = prints.join(components.withColumnRenamed("id", "fingerprint"), "fingerprint")
    smallest = materialize(labelled.groupBy("component").agg(F.min("first_id").alias("component_id")), "component-ids")
    labels = materialize(labelled.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-labels")
    return found.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
