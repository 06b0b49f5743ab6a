"""Which tags share the most users.

Two tags are alike by the users who carry both, divided by those who carry either.

Joining the tags of each user with one another would write a row for each pair, and a user with very
many tags (a placeholder id carries nearly all of them) has millions. Here tags are
numbered and dealt into blocks instead. A block's task fills a table with a row for each tag of
the block and a column for each tag there is. Its counts are then complete, so it
picks the best partners itself and no pair is ever written.

Most of what users carry are a few very common tags, such as those of the operating system or the carrier.
These are counted where the users' lists are read, and only the sums go to the blocks. The other
tags of a user go as one list of numbers to every block that holds one of them.

The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.lookups import bounded_broadcast
from adlens.session import materialize

# Most tags in a block, and most cells in its table of counts (4 bytes each).
BLOCK_TAGS = 256
_TABLE_CELLS = 1 << 25
# Pairs counted or sums sent in one step, and tags whose sizes travel in one row.
_STEP_PAIRS = 1 << 21
_SIZES_PER_ROW = 1 << 16
_MAX_PARTITIONS = 4096
_COUNTS = "block int, tags array<int>, counts array<int>"
_PARTNERS = "number int, rank int, other int, users long, shared_users long, similarity double"


def _numbered_tags(carried: DataFrame) -> DataFrame:
    """``tag, users, number``: the size of each tag's audience and the tag's place in code-point order, from 0."""
    sizes = carried.groupBy("tag").agg(F.count("*").alias("users"))
    # The id holds the partition and, in its lower 33 bits, the place in it.
    placed = sizes.orderBy("tag").withColumn("place", F.monotonically_increasing_id())
    placed = materialize(placed.withColumn("run", F.shiftright("place", 33)), "ordered-tags")
    before = F.sum("n").over(Window.orderBy("run")) - F.col("n")
    starts = placed.groupBy("run").agg(F.count("*").alias("n")).select("run", before.alias("start"))
    number = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)
    return materialize(placed.join(F.broadcast(starts), "run").select("tag", "users", number.cast("int").alias("number")), "tag-audiences")


def _table_rows(tags: np.ndarray, n_tags: int) -> np.ndarray:
    """For each tag there is, its row in a table of ``tags``, or -1."""
    rows = np.full(n_tags, -1)
    rows[tags] = np.arange(len(tags))
    return rows


def _add_lists(shared: np.ndarray, lists: pa.Array, table_rows: np.ndarray) -> None:
    """Count, for each tag of the table, the tags that stand in a list with it."""
    tags, lengths = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy().astype(np.int64)
    rows = table_rows[tags]
    own = np.flatnonzero(rows >= 0)
    holder = np.repeat(np.arange(len(lengths)), lengths)[own]
    starts, lengths = (np.cumsum(lengths) - lengths)[holder], lengths[holder]
    rows = rows[own] * shared.shape[1]
    steps = np.flatnonzero(np.diff(np.cumsum(lengths) // _STEP_PAIRS, prepend=-1))
    for a, b in pairwise([*steps, len(own)]):
        n = lengths[a:b]
        others = tags[np.repeat(starts[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        np.add.at(shared.reshape(-1), np.repeat(rows[a:b], n) + others, np.int32(1))


def _common_counts(batches: Iterable[pa.RecordBatch], common: np.ndarray, n_tags: int, n_blocks: int) -> Iterator[pa.RecordBatch]:
    """How many of these lists hold a common tag and another: for common tags a count for each tag, for others one for each common tag."""
    shared, table_rows = np.zeros((len(common), n_tags), np.int32), _table_rows(common, n_tags)
    for batch in batches:
        _add_lists(shared, batch.column("tags"), table_rows)
    others = np.flatnonzero((table_rows < 0) & shared.any(axis=0))
    for tags, counts in ((common, shared), (others, shared.T)):
        step = max(1, _STEP_PAIRS // max(1, counts.shape[1]))
        for a in range(0, len(tags), step):
            some = tags[a : a + step]
            sums = counts[a : a + step] if counts is shared else counts[some]
            ends = np.arange(len(some) + 1, dtype=np.int32)
            lists = [pa.ListArray.from_arrays(ends, some.astype(np.int32)), pa.ListArray.from_arrays(ends * sums.shape[1], sums.reshape(-1))]
            yield pa.RecordBatch.from_arrays([pa.array((some % n_blocks).astype(np.int32)), *lists], ["block", "tags", "counts"])


def _best_partners(shared: np.ndarray, users: np.ndarray, block: int, n_blocks: int, k: int) -> Iterator[pa.RecordBatch]:
    for tag, counts in zip(range(block, len(users), n_blocks), shared):
        counts[tag] = 0
        others = np.flatnonzero(counts)
        both = counts[others].astype(np.int64)
        similarity = both / (users[tag] + users[others] - both)
        if len(others) > k:
            near = np.flatnonzero(similarity >= np.partition(similarity, -k)[-k])
            others, both, similarity = others[near], both[near], similarity[near]
        best = np.lexsort((others, -similarity))[:k]
        n = len(best)
        columns = [np.full(n, tag, np.int32), np.arange(1, n + 1, dtype=np.int32), others[best].astype(np.int32), np.full(n, users[tag]), both[best], similarity[best]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["number", "rank", "other", "users", "shared_users", "similarity"])


def _block_partners(batches: Iterable[pa.RecordBatch], common: np.ndarray, n_tags: int, n_blocks: int, k: int) -> Iterator[pa.RecordBatch]:
    """The partners of the tags of each block, from rows ``block, tags, counts, users`` in order of blocks.

    A row with ``users`` tells the audience sizes of its tags, one with ``counts`` the users that its tag
    shares with every tag or with the common ones; any other is one user's list without common tags.
    """
    block = None
    for batch in batches:
        numbers = batch.column("block").to_numpy()
        for a, b in pairwise([*np.flatnonzero(np.diff(numbers, prepend=-1)), len(numbers)]):
            if numbers[a] != block:
                if block is not None:
                    yield from _best_partners(shared, users, block, n_blocks, k)
                block = int(numbers[a])
                own = np.arange(block, n_tags, n_blocks)
                shared, table_rows = np.zeros((len(own), n_tags), np.int32), _table_rows(own, n_tags)
                users = np.zeros(n_tags, np.int64)
            tags, counts, sizes = (batch.column(c).slice(a, b - a) for c in ("tags", "counts", "users"))
            told, counted = sizes.is_valid(), counts.is_valid()
            users[tags.filter(told).flatten().to_numpy()] = sizes.filter(told).flatten().to_numpy()
            for tag, sums in zip(tags.filter(counted).flatten().to_numpy(), counts.filter(counted)):
                sums = sums.values.to_numpy()
                shared[table_rows[tag], slice(None) if len(sums) == n_tags else common] += sums
            _add_lists(shared, tags.filter(pc.invert(pc.or_(told, counted))), table_rows)
    if block is not None:
        yield from _best_partners(shared, users, block, n_blocks, k)


def _block_rows(lists: DataFrame, tags: DataFrame, common: np.ndarray, n_tags: int, n_blocks: int) -> DataFrame:
    """What the blocks need, as ``_block_partners`` reads it."""
    counts = lists.mapInArrow(lambda batches: _common_counts(batches, common, n_tags, n_blocks), _COUNTS)
    rare = lists.select(F.filter("tags", lambda t: ~t.isin(common.tolist())).alias("tags")).where(F.size("tags") > 1)
    held = F.array_distinct(F.transform("tags", lambda t: t % n_blocks))
    sizes = tags.groupBy(F.floor(F.col("number") / _SIZES_PER_ROW)).agg(F.collect_list(F.struct("number", "users")).alias("t"))
    every = F.sequence(F.lit(0), F.lit(n_blocks - 1))
    sizes = sizes.select(F.explode(every).alias("block"), F.col("t.number").alias("tags"), F.col("t.users").alias("users"))
    rows = rare.select(F.explode(held).alias("block"), "tags").unionByName(counts, allowMissingColumns=True)
    return rows.unionByName(sizes, allowMissingColumns=True)


def overlapping_audiences(carried: DataFrame, k: int = 10, block_tags: int = BLOCK_TAGS) -> DataFrame:
    """The ``k`` tags most alike each tag: ``tag, rank, other_tag, users, shared_users, similarity``.

    ``carried`` has a row ``user, tag`` for each tag that a user carries; repeats do not
    matter. Equally alike tags rank by name. A tag that shares no user gives no row.
    """
    carried = materialize(carried.select("user", "tag").distinct(), "carried-tags")
    tags = _numbered_tags(carried)
    n_tags = tags.count()
    block_size = max(1, min(block_tags, _TABLE_CELLS // max(n_tags, 1)))
    n_blocks = -(-n_tags // block_size) or 1
    common = np.array(sorted(r["number"] for r in tags.orderBy(F.desc("users"), "number").limit(block_size // 2).collect()), np.int64)
    names = bounded_broadcast(tags.select("number", "tag"))

    lists = carried.join(names, "tag").groupBy("user").agg(F.collect_list("number").alias("tags")).where(F.size("tags") > 1)
    lists = materialize(lists.select("tags"), "tag-lists")
    rows = _block_rows(lists, tags, common, n_tags, n_blocks)
    dealt = rows.repartitionById(min(n_blocks, _MAX_PARTITIONS), F.col("block")).sortWithinPartitions("block")
    partners = dealt.mapInArrow(lambda batches: _block_partners(batches, common, n_tags, n_blocks, k), _PARTNERS)
    return (
        partners.join(names, "number")
        .join(names.toDF("other", "other_tag"), "other")
        .select("tag", "rank", "other_tag", "users", "shared_users", "similarity")
    )
