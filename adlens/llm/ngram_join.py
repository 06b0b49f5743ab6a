"""Near-duplicate documents by an exact Jaccard join on word n-grams.

A document is the set of its distinct runs of five words (lower-cased A-Z;
a shorter document is one run). Two documents link when their sets have a
Jaccard similarity of at least 80 %. The join finds every link:

1. Documents with equal sets become one set, so copies cost nothing more.
2. A set that shares too few n-grams with the rest of the corpus cannot link.
   N-grams in a fixed part of the hash space are counted to find such sets;
   in most corpora these are nearly all of them.
3. The n-grams of the remaining sets are ordered rare first. Two sets that
   link share an n-gram within their prefixes, the first ``n - ceil(0.8 n) + 1``
   n-grams of each. N-grams that occur in one set only take up places in the
   prefix but are never joined on.
4. Candidates pass a length, a positional and a suffix filter and are then
   verified once, on their whole sets.

Large families of near copies are not expanded into all pairs. Every set is
first compared with one hub per prefix n-gram, the member with the smallest
share of n-grams of its own. What these links leave apart is then compared
across the remaining components, so that no link between components is lost.
Here the suffix filter is part of the join, as pages built from shared blocks
have n-grams in common with nearly all others and yet link with none.

Rows: a null or blank text has no n-grams and links with nothing. Rows with a
null ``doc_id`` are returned with a null component. Rows that repeat a
``doc_id`` count as the same document. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.text_hash import mix, shingle_sets
from adlens.operators.graph import connected_components
from adlens.operators.lookups import bounded_broadcast
from adlens.session import materialize

WORDS = 5
PERCENT = 80
# Share of the hash space whose n-grams are counted to drop sets that cannot link.
SCREENED_SHARE = 0.3
# Ranges of the hash space in which the suffix filter compares sets. Each takes one bit.
SUFFIX_PARTS = 1024


def _set_hashes(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that identify a set, as two signed words."""
    both = np.array([mix(grams).sum(), mix(grams ^ np.uint64(0x5BF03635)).sum()], dtype=np.uint64)
    return tuple(mix(both + np.uint64(len(grams))).view(np.int64).tolist())


def _set_sizes(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), *_set_hashes(s)) for s in shingle_sets(batch["text"], words)]
        n, high, low = (pa.array(x, pa.int64()) for x in (zip(*sets, strict=True) if sets else ([], [], [])))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], n, high, low], ["doc_id", "n", "high", "low"])


def _screened_grams(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The n-grams of each set in the counted part of the hash space; a task sends equal sets once."""
    limit, seen = np.uint64(int(SCREENED_SHARE * 2**64)), set()
    for batch in batches:
        grams, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for s in shingle_sets(batch["text"], words):
            high = _set_hashes(s)[0]
            if high not in seen:
                seen.add(high)
                grams.append(s[: np.searchsorted(s, limit)])
                owners.append(np.full(len(grams[-1]), high))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.concatenate(owners))], ["gram", "high"]
        )


def _whole_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Whole sets of the chosen documents. ``parts`` has a bit per hash range, set where the range holds an odd number of n-grams."""
    for batch in batches:
        rows = []
        for doc_id, high, s in zip(
            batch["doc_id"].to_pylist(), batch["high"].to_pylist(), shingle_sets(batch["text"], words), strict=True
        ):
            if _set_hashes(s)[0] == high:  # a repeated doc_id may come with another text
                sizes = np.bincount((s // np.uint64(2**64 // SUFFIX_PARTS)).astype(np.int64), minlength=SUFFIX_PARTS)
                rows.append((doc_id, len(s), np.packbits(sizes & 1).view(np.int64), s.view(np.int64)))
        ids, n, parts, grams = zip(*rows, strict=True) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(n, pa.int64()),
                pa.array(list(parts), pa.list_(pa.int64())),
                pa.array(list(grams), pa.list_(pa.int64())),
            ],
            ["id", "n", "parts", "grams"],
        )


def _least_common(n: Column, percent: int) -> Column:
    """The fewest n-grams that a set of ``n`` shares with any set it links with."""
    return F.ceil(n * percent / F.lit(100.0))


def _may_link(percent: int) -> Column:
    """Length and positional filter on sides ``a`` and ``b``.

    In rare-first order the n-grams of one set only (``own``) come first, so a
    common n-gram at place ``at`` leaves at most ``n - at`` shared ones.
    """
    most = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    return 100 * most >= percent * (F.col("a.n") + F.col("b.n") - most)


def _alike(a: str, b: str, percent: int) -> Column:
    """Suffix filter on sides ``a`` and ``b``: each hash range that is odd in one set only holds an n-gram that the other lacks."""
    words = range(SUFFIX_PARTS // 64)
    apart = sum((F.bit_count(F.get(f"{a}.parts", F.lit(i)).bitwiseXOR(F.get(f"{b}.parts", F.lit(i)))) for i in words), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose whole sets have the similarity."""
    grams = sets.select("id", "grams")
    common = F.size(F.array_intersect("grams_src", "grams_dst"))
    return (
        pairs.join(grams.toDF("src", "grams_src"), "src")
        .join(grams.toDF("dst", "grams_dst"), "dst")
        .where(100 * common >= percent * (F.size("grams_src") + F.size("grams_dst") - common))
        .select("src", "dst")
        .distinct()
    )


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Rare-first prefix n-grams of each set that other sets hold too: ``gram, id, n, at, own``."""
    grams = sets.select("id", "n", F.explode("grams").alias("gram"))
    counts = materialize(grams.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1"), "gram-counts")
    shared = grams.join(counts, "gram").groupBy("id", "n").agg(F.sort_array(F.collect_set(F.struct("sets", "gram"))).alias("g"))
    places = F.col("n") - _least_common(F.col("n"), percent) + 1
    return (
        shared.withColumn("own", F.col("n") - F.size("g"))
        .where(F.col("own") < places)
        .select("id", "n", "own", F.posexplode(F.slice("g", F.lit(1), (places - F.col("own")).cast("int"))).alias("k", "g"))
        .select("g.gram", "id", "n", (F.col("own") + F.col("k")).alias("at"), "own")
    )


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``src, dst`` that connect all sets that any links connect."""
    prefixes = materialize(_prefixes(sets, percent), "prefixes")
    hubs = materialize(
        prefixes.groupBy("gram")
        .agg(F.count("*").alias("members"), F.min(F.struct(F.col("own") / F.col("n"), "id", "n", "at")).alias("hub"))
        .where("members > 1")
        .select("gram", "hub.id", "hub.n", "hub.at"),
        "hubs",
    )
    to_hub = (
        prefixes.alias("a")
        .join(hubs.alias("b"), (F.col("a.gram") == F.col("b.gram")) & (F.col("a.id") != F.col("b.id")) & _may_link(percent))
        .select(F.col("a.id").alias("src"), F.col("b.id").alias("dst"))
        .distinct()
    )
    sizes = sets.select("id", "n", "parts")
    near_hub = (
        to_hub.join(sizes.alias("a"), F.col("src") == F.col("a.id"))
        .join(sizes.alias("b"), F.col("dst") == F.col("b.id"))
        .where(_alike("a", "b", percent))
        .select("src", "dst")
    )
    first = materialize(_verified(near_hub, sets, percent), "hub-links")
    labels = connected_components(sets.select("id"), first)
    member = materialize(prefixes.join(labels.join(sets.select("id", "parts"), "id"), "id"), "members")
    hub_labels = hubs.select("gram", "id").join(labels, "id").select("gram", F.col("component").alias("hub_component"))
    # Written out, as adaptive execution splits a frequent n-gram only if both sides come straight from a shuffle.
    apart = materialize(member.join(hub_labels, "gram").where("component != hub_component"), "members-apart")
    across = (
        apart.alias("a")
        .join(
            member.alias("b"),
            (F.col("a.gram") == F.col("b.gram"))
            & (F.col("a.component") != F.col("b.component"))
            & ((F.col("a.id") < F.col("b.id")) | (F.col("b.component") == F.col("a.hub_component")))
            & _may_link(percent)
            & _alike("a", "b", percent),
        )
        .select(F.least("a.id", "b.id").alias("src"), F.greatest("a.id", "b.id").alias("dst"))
        .distinct()
    )
    return first.unionByName(_verified(across, sets, percent))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sizes = materialize(
        texts.mapInArrow(lambda b: _set_sizes(b, words), "doc_id long, n long, high long, low long"), "set-sizes"
    )
    sets = materialize(
        sizes.where("n > 0 and doc_id is not null").groupBy("high", "low", "n").agg(F.min("doc_id").alias("id")), "sets"
    )
    own = (
        texts.mapInArrow(lambda b: _screened_grams(b, words), "gram long, high long")
        .groupBy("gram")
        .agg(F.min("high").alias("high"), F.max("high").alias("other"))
        .where("high = other")
        .groupBy("high")
        .agg(F.count("*").alias("own"))
    )
    alive = materialize(
        sets.join(own, "high", "left")
        .where(F.coalesce("own", F.lit(0)) <= F.col("n") - _least_common(F.col("n"), percent))
        .select(F.col("id").alias("doc_id"), "high"),
        "sets-that-may-link",
    )
    whole = materialize(
        texts.join(bounded_broadcast(alive), "doc_id").mapInArrow(
            lambda b: _whole_sets(b, words), "id long, n long, parts array<long>, grams array<long>"
        ),
        "whole-sets",
    )
    if whole.count() > alive.count():  # rows that repeat both doc_id and text
        whole = materialize(whole.dropDuplicates(["id"]), "whole-sets")
    linked = connected_components(whole.select("id"), _links(whole, percent))
    labels = materialize(
        sets.join(linked, "id", "left").select("high", "low", "n", F.coalesce("component", "id").alias("component")), "set-labels"
    )
    return sizes.join(labels, ["high", "low", "n"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents less those that link, over any links, with one of a smaller ``doc_id``.

    Rows without a ``doc_id`` stay. All columns of ``docs`` are kept.
    """
    dropped = materialize(
        near_duplicates(docs, words, percent).where("doc_id != component_id").select("doc_id").distinct(), "near-copies"
    )
    return docs.join(bounded_broadcast(dropped), "doc_id", "left_anti")
