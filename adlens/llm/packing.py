"""Packing of tokenized documents into training sequences of equal length.

Each document is cut into pieces of ``LENGTH`` tokens and a shorter rest. The
pieces are dealt into random groups of about ``GROUP_PIECES``, and each group is
packed on its own by first-fit decreasing: pieces in order of length go to the
first sequence with room for them. A tournament tree over the sequences' free
room finds that sequence in logarithmic time. A group of this size leaves well
under one per cent of padding, and groups run in parallel.

A null text is empty and gives one piece, its end token. Rows that repeat a
``doc_id`` are packed separately.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.text_ids import word_vocabulary
from adlens.session import materialize

LENGTH = 2048
END_ID = 1
GROUP_PIECES = 4096


def first_fit(sizes: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each item, for items in the order given.

    ``room[1]`` is the largest free room of all bins; the children of node ``k``
    are ``2 k`` and ``2 k + 1``, the bins are the leaves.
    """
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    placed = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        placed.append((node - leaves, capacity - room[node]))
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return placed


def _pieces(batches: Iterator[pa.RecordBatch], path: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    vocabulary, end = word_vocabulary(path), np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        rows, starts, lengths, checks, totals = [], [], [], [], []
        for row, found in enumerate(vocabulary.encode(batch["text"])):
            ids = found.tobytes() + end
            for at in range(0, len(ids), 4 * length):
                piece = ids[at : at + 4 * length]
                rows.append(row)
                starts.append(at // 4)
                lengths.append(len(piece) // 4)
                checks.append(zlib.crc32(piece))
                totals.append(len(ids) // 4)
        numbers = [pa.array(x, pa.int64()) for x in (starts, lengths, checks, totals)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), *numbers], ["doc_id", *PIECE])


PIECE = ["start", "length", "ids_crc32", "doc_tokens"]


def pack(docs: DataFrame, path: str, length: int = LENGTH, end_id: int = END_ID, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``path`` is the vocabulary file. ``start`` counts the document's ids before
    the piece, ``offset`` the sequence's. ``ids_crc32`` is the checksum of the
    piece's ids as little-endian unsigned 32-bit integers.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in PIECE)
    pieces = materialize(texts.mapInArrow(lambda b: _pieces(b, path, length, end_id), columns), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        placed = pd.DataFrame(first_fit(group["length"].tolist(), length), columns=["bin", "offset"])
        group["sequence_id"] = group["group"] * (2 * group_pieces + 1_000_000) + placed["bin"]
        group["offset"] = placed["offset"]
        return group.drop(columns="group")

    # The place in the written pieces spreads equal rows over all groups, and a task run again deals alike.
    place = F.monotonically_increasing_id()
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(place, *pieces.columns), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(pack_group, columns + ", sequence_id long, offset long")
