"""Token ids in compact files, packed into 64-bit words.

Ids are stored in ascending order of ``doc_id``. Four bits of each word (the
selector) tell how many ids share its other 60 bits: 60 ids of one bit, 30 of
two, down to a single id, to which an id too wide for company escapes. Ids are
packed in lanes of ``LANE``; the number of words of each lane is stored, so that
all lanes are unpacked at once, or any one alone.

A file set is a Parquet folder with one row per block of documents:
``part, before, doc_ids, n_tokens, lane_words, words``. Blocks hold the number of
ids that precede them in their part, so that a reader needs only the parts'
totals to place every document.

A null text is empty and holds only its end id. Documents with a null ``doc_id``
come first; among equal ids the order is open.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.text_ids import byte_vocabulary

END_ID = 2
LANE = 256
BLOCK_IDS = 1 << 20

# Ids per word by selector; each gets 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all lanes in order, and the number of words of each lane."""
    lanes = -(-len(ids) // LANE)
    values = np.zeros((lanes, LANE + int(COUNTS[0])), dtype=np.uint64)
    full = np.zeros(lanes * LANE, dtype=np.uint64)
    full[: len(ids)] = ids
    values[:, :LANE] = full.reshape(lanes, LANE)
    bits = np.frexp(values[:, :LANE].astype(np.float64))[1]
    place = np.arange(LANE, dtype=np.int16)
    choice = np.full((lanes, LANE), len(COUNTS) - 1, dtype=np.int8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        wide = np.where(bits > WIDTHS[selector], place, np.int16(2 * LANE))
        next_wide = np.minimum.accumulate(wide[:, ::-1], axis=1)[:, ::-1]
        choice[next_wide - place >= COUNTS[selector]] = selector
    at, live, steps = np.zeros(lanes, dtype=np.int64), np.arange(lanes), []
    while len(live):
        selector = choice[live, at[live]]
        steps.append((live, at[live], selector))
        at[live] += COUNTS[selector]
        live = live[at[live] < LANE]
    if not steps:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    lane, start, selector = (np.concatenate(x) for x in zip(*steps, strict=True))
    order = np.argsort(lane, kind="stable")
    lane, start, selector = lane[order], start[order], selector[order]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        for k in range(COUNTS[s]):
            words[mine] |= values[lane[mine], start[mine] + k] << np.uint64(k * WIDTHS[s])
    return words, np.bincount(lane, minlength=lanes).astype(np.int32)


def unpack_ids(words: np.ndarray, lane_words: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids that ``pack_ids`` packed."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    sizes = COUNTS[selector]
    lane = np.repeat(np.arange(len(lane_words)), lane_words)
    begin = np.cumsum(sizes) - sizes
    start = begin - begin[(np.cumsum(lane_words) - lane_words)[lane]] if len(words) else begin
    out = np.zeros((len(lane_words), LANE + int(COUNTS[0])), dtype=np.uint32)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            out[lane[mine], start[mine] + k] = (words[mine] >> np.uint64(k * WIDTHS[s])) & mask
    return out[:, :LANE].ravel()[:count]


def _blocks(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    vocabulary, part, before = byte_vocabulary(path), TaskContext.get().partitionId(), 0
    end = np.array([end_id], dtype=np.uint32)
    doc_ids: list[int | None] = []
    held: list[np.ndarray] = []
    size = 0

    def block() -> pa.RecordBatch:
        words, lane_words = pack_ids(np.concatenate(held))
        row = {
            "part": part,
            "before": before,
            "doc_ids": doc_ids,
            "n_tokens": [len(x) for x in held],
            "lane_words": lane_words,
            "words": words.astype("<u8").tobytes(),
        }
        return pa.RecordBatch.from_pylist([row], schema=_BLOCK)

    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), vocabulary.encode(batch["text"]), strict=True):
            doc_ids.append(doc_id)
            held.append(np.concatenate((ids, end)))
            size += len(ids) + 1
            if size >= BLOCK_IDS:
                yield block()
                before, doc_ids, held, size = before + size, [], [], 0
    if held:
        yield block()


_BLOCK = pa.schema(
    [
        ("part", pa.int32()),
        ("before", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int32())),
        ("lane_words", pa.list_(pa.int32())),
        ("words", pa.binary()),
    ]
)


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID) -> None:
    """Tokenize whole texts, append ``end_id`` to each, and write them to the new folder ``path``."""
    schema = "part int, before long, doc_ids array<long>, n_tokens array<int>, lane_words array<int>, words binary"
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(lambda b: _blocks(b, vocabulary, end_id), schema)
        .write.parquet(path)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            size = np.array(block["n_tokens"], dtype=np.int64)
            end = np.cumsum(size)
            ids = unpack_ids(np.frombuffer(block["words"], "<u8"), np.array(block["lane_words"]), int(end[-1])).astype("<u4")
            checks = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip((end - size).tolist(), end.tolist(), strict=True)]
            columns = (block["doc_ids"], block["first"] + end - size, size, checks)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before it. The checksum is that of
    the unpacked ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    ends = F.max(F.col("before") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda s, x: s + x))
    # One row per part of the file set, so their number is that of the writing tasks.
    totals = blocks.groupBy("part").agg(ends.alias("ids")).orderBy("part").collect()
    firsts, total = [], 0
    for row in totals:
        firsts.append((row["part"], total))
        total += row["ids"]
    parts = spark.createDataFrame(firsts, "part int, part_first long")
    return (
        blocks.join(F.broadcast(parts), "part")
        .select((F.col("part_first") + F.col("before")).alias("first"), "doc_ids", "n_tokens", "lane_words", "words")
        .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )
