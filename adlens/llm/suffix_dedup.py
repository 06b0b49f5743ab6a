"""Removal of long byte strings that occur more than once in a corpus.

Every byte that lies in a string of ``LENGTH`` bytes which also starts
anywhere else, in the same text or another, is removed. Strings are judged on
the input, so all copies go. Suffix arrays find the repeats, in shards made so
that equal strings always meet in one of them:

1. Each string of ``LENGTH`` bytes is keyed by the smallest hash among the
   ``ANCHOR``-byte strings within it. Equal strings have equal keys. Neighbouring
   strings mostly share their key and travel as one stretch of text.
2. Keys whose anchor occurs once are dropped. Equal stretches are kept once, with their
   number.
3. Shards of whole keys are put through a suffix array (``suffix_array``);
   where the common prefix with the neighbour in suffix order reaches
   ``LENGTH``, a string is repeated.
4. A key whose distinct stretches outgrow a shard (a passage that very many
   texts embed) is instead split down to its single strings, which are counted.

Rows: a null text counts as empty. Rows that repeat both ``doc_id`` and text
count as further occurrences. Matches never span two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from adlens.llm.suffix_array import permuted_common_prefixes, suffix_array
from adlens.llm.text_hash import SliceHashes, mix, text_blocks
from adlens.operators.lookups import bounded_broadcast
from adlens.session import materialize

LENGTH = 400
ANCHOR = 64
SHARD_BYTES = 1 << 20
# Bytes of distinct stretches above which a key is split into single strings.
KEY_BYTES = 1 << 24
# Stands between the stretches of a shard; no UTF-8 text holds this byte.
_BREAK = b"\xff"

STRETCH = ["key", "content", "size"]
ROW = ["id", "row_key"]


def _texts(docs: DataFrame) -> DataFrame:
    """Texts with a null-free identity: rows equal in it are equal in ``doc_id`` and text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64(text).alias("row_key"), text.alias("text"))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    full[: len(values)] = values
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def _keyed_stretches(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Text number, start, size, key, content hash and anchors of each stretch of strings with one key.

    A stretch has a second anchor if one starts before its last string. Only
    then can it hold the same string twice.
    """
    count = len(data) - length + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes = SliceHashes(data)
    grams = hashes.of_width(anchor)
    key = _window_minima(grams, length - anchor + 1)
    anchors = np.concatenate(([0], np.cumsum(grams[:count] == key)))
    step = np.zeros(len(data) + 2, dtype=np.int32)
    held = np.flatnonzero(np.diff(offsets) >= length)
    step[offsets[held]] += 1
    step[offsets[held + 1] - length + 1] -= 1
    whole = np.cumsum(step[:count]) > 0  # strings that lie within one text
    change = key[1:] != key[:-1]
    first, last = whole.copy(), whole.copy()
    first[1:] &= ~whole[:-1] | change
    last[:-1] &= ~whole[1:] | change
    start, end = np.flatnonzero(first), np.flatnonzero(last) + length
    content = hashes.of(start, end)
    text = np.searchsorted(offsets, start, "right") - 1
    again = anchors[end - length] > anchors[start]
    return text, start - offsets[text], end - start, key[start].view(np.int64), content.view(np.int64), 1 + again


def _stretches(batches: Iterator[pa.RecordBatch], length: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"]):
            text, start, size, key, content, anchors = _keyed_stretches(data, offsets, length, anchor)
            rows = pa.array(row + text)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(rows),
                    batch["row_key"].take(rows),
                    pa.array(key),
                    pa.array(content),
                    pa.array(start.astype(np.int32)),
                    pa.array(size.astype(np.int32)),
                    pa.array(anchors.astype(np.int32)),
                ],
                [*ROW, "key", "content", "start", "size", "anchors"],
            )


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text."""
    for batch in batches:
        out = []
        for text, wanted in zip(batch["text"], batch["wanted"].to_pylist(), strict=True):
            data = text.as_buffer().to_pybytes()
            out += [(w["key"], w["content"], w["size"], w["times"], data[w["start"] : w["start"] + w["size"]]) for w in wanted]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("key", "content", "size", "times", "data"), row, strict=True)) for row in out], schema=_CUT
        )


_CUT = pa.schema([("key", pa.int64()), ("content", pa.int64()), ("size", pa.int32()), ("times", pa.int64()), ("data", pa.binary())])
_FOUND = pa.schema([("key", pa.int64()), ("content", pa.int64()), ("size", pa.int32()), ("first", pa.int32()), ("strings", pa.int32())])


def _repeats_in_shard(stretches: pa.Table, length: int) -> pa.RecordBatch:
    """Runs of repeated strings in each stretch: the first one's place and their number."""
    text = np.frombuffer(_BREAK.join(stretches["data"].to_pylist()), np.uint8)
    size = stretches["size"].to_numpy().astype(np.int64)
    begin = np.cumsum(size + 1) - size - 1
    neighbour, common = permuted_common_prefixes(text, suffix_array(text))
    repeated = np.zeros(len(text) + 1, dtype=bool)
    both = np.flatnonzero(common >= length)
    # A common prefix may run over a break into the next stretch.
    room = begin + size - length
    both = both[both <= room[np.searchsorted(begin, both, "right") - 1]]
    repeated[both] = True
    repeated[neighbour[both]] = True
    for at, n in zip(begin[many := stretches["times"].to_numpy() > 1], size[many], strict=True):
        repeated[at : at + n - length + 1] = True
    edge = np.flatnonzero(np.diff(repeated, prepend=False))
    first, end = edge[::2], edge[1::2]
    owner = np.searchsorted(begin, first, "right") - 1
    found = stretches.select(STRETCH).take(pa.array(owner))
    found = found.append_column("first", pa.array((first - begin[owner]).astype(np.int32)))
    found = found.append_column("strings", pa.array((end - first).astype(np.int32)))
    return found.cast(_FOUND).combine_chunks()


def _repeats(batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Gather sorted stretches into shards of whole keys and search each."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key, size = batch["key"].to_numpy(), np.cumsum(batch["size"].to_numpy())
        before, start = sum(pc.sum(b["size"]).as_py() or 0 for b in held), 0
        if held and len(key) and before >= shard_bytes and held[-1]["key"][-1].as_py() != key[0]:
            yield from _repeats_in_shard(pa.Table.from_batches(held), length).to_batches()
            held, before = [], 0
        for cut in (np.flatnonzero(key[1:] != key[:-1]) + 1).tolist():
            if before + size[cut - 1] - (size[start - 1] if start else 0) >= shard_bytes:
                held.append(batch.slice(start, cut - start))
                yield from _repeats_in_shard(pa.Table.from_batches(held), length).to_batches()
                held, before, start = [], 0, cut
        if start < len(key):
            held.append(batch.slice(start))
    if held:
        yield from _repeats_in_shard(pa.Table.from_batches(held), length).to_batches()


def _single_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The hash of every string of each stretch."""
    for batch in batches:
        for k, data in enumerate(batch["data"]):
            hashes = SliceHashes(np.frombuffer(data.as_buffer(), np.uint8)).of_width(length)
            rows = pa.array(np.full(len(hashes), k))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(rows) for c in (*STRETCH, "times")), pa.array(np.arange(len(hashes), dtype=np.int32)), pa.array(hashes.view(np.int64))],
                [*STRETCH, "times", "first", "string"],
            )


def merged_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping and touching spans of each text."""
    for batch in batches:
        starts, ends = [], []
        for spans in batch["spans"].to_pylist():
            begin, end = np.array([(s["begin"], s["end"]) for s in spans], dtype=np.int64).T
            reach = np.maximum.accumulate(end)
            new = np.append(True, begin[1:] > reach[:-1])
            starts.append(begin[new])
            ends.append(reach[np.append(new[1:], True)])
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (starts, ends)]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["row_key"], *lists], [*ROW, "starts", "ends"])


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, shard_bytes: int = SHARD_BYTES, key_bytes: int = KEY_BYTES) -> DataFrame:
    """Maximal byte spans to remove per text: ``id, row_key, starts, ends``; texts without any are left out."""
    texts = _texts(docs)
    stretches = materialize(
        texts.mapInArrow(lambda b: _stretches(b, length, anchor), "id long, row_key long, key long, content long, start int, size int, anchors int"),
        "stretches",
    )
    common = stretches.groupBy("key").agg(F.sum("anchors").alias("n")).where("n > 1").select("key")
    met = materialize(stretches.join(materialize(common, "common-keys"), "key"), "met-stretches")
    distinct = materialize(
        met.groupBy(*STRETCH).agg(F.count("*").alias("times"), F.min(F.struct(*ROW, "start")).alias("at")), "distinct-stretches"
    )
    wanted = distinct.groupBy("at.id", "at.row_key").agg(
        F.collect_list(F.struct(*STRETCH, "times", F.col("at.start").alias("start"))).alias("wanted")
    )
    holders = materialize(distinct.select("at.id", "at.row_key").distinct(), "stretch-holders")
    cut = (
        texts.join(bounded_broadcast(holders), ROW, "left_semi")
        .join(wanted, ROW)
        .dropDuplicates(ROW)
        .select("text", "wanted")
        .mapInArrow(_cut_stretches, "key long, content long, size int, times long, data binary")
    )
    large = materialize(distinct.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > key_bytes).select("key"), "large-keys")
    found_columns = "key long, content long, size int, first int, strings int"
    found = (
        cut.join(F.broadcast(large), "key", "left_anti")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda b: _repeats(b, length, shard_bytes), found_columns)
    )
    if not large.isEmpty():
        strings = materialize(
            cut.join(F.broadcast(large), "key").mapInArrow(
                lambda b: _single_strings(b, length), "key long, content long, size int, times long, first int, string long"
            ),
            "strings",
        )
        twice = materialize(strings.groupBy("string").agg(F.sum("times").alias("n")).where("n > 1").select("string"), "repeated-strings")
        found = found.unionByName(strings.join(twice, "string").select(*STRETCH, "first", F.lit(1).alias("strings")))
    begin = F.col("start") + F.col("first")
    return (
        met.join(materialize(found, "repeats"), STRETCH)
        .groupBy(*ROW)
        .agg(F.sort_array(F.collect_set(F.struct(begin.alias("begin"), (begin + F.col("strings") + length - 1).alias("end")))).alias("spans"))
        .mapInArrow(merged_spans, "id long, row_key long, starts array<long>, ends array<long>")
    )


def _rest(text: str | None, starts: np.ndarray | None, ends: np.ndarray | None) -> bytes:
    data = (text or "").encode()
    if starts is None:
        return data
    return b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True))


@F.pandas_udf(BinaryType())
def _kept_bytes(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([_rest(*row) for row in zip(text, starts, ends, strict=True)], dtype=object)


@F.pandas_udf(StringType())
def _kept_text(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([_rest(*row).decode(errors="ignore") for row in zip(text, starts, ends, strict=True)], dtype=object)


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    spans = materialize(repeated_spans(docs, length), "repeated-spans")
    rows = _texts(docs.select("doc_id", "text")).columns
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(
        F.struct("*").alias("row"), text.alias(rows[2]), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64(text).alias("row_key")
    )
    return keyed.join(bounded_broadcast(spans), ROW, "left")


def removal_digest(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    removed = F.aggregate(F.zip_with("ends", "starts", lambda b, a: b - a), F.lit(0).cast("long"), lambda s, x: s + x)
    return _with_spans(docs, length).select(
        "row.doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.when(F.col("starts").isNull(), 0).otherwise(F.size("starts")).cast("long").alias("n_spans"),
        F.sha2(_kept_bytes("text", "starts", "ends"), 256).alias("kept_sha256"),
    )


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated strings cut from ``text``, all other columns kept.

    A character that a cut splits goes as a whole.
    """
    rest = F.when(F.col("starts").isNull(), F.col("row.text")).otherwise(_kept_text("text", "starts", "ends"))
    return _with_spans(docs, length).select(*(rest.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
