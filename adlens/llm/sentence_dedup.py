"""Removal of passages that repeat sentence by sentence across documents.

Every run of ``SPAN`` consecutive sentences is hashed (words only, A-Z
lower-cased, so spacing does not matter) and joined over the whole corpus. The
first occurrence, by ``doc_id`` and place, stays. Sentences covered by any later
occurrence are removed. A text of fewer sentences is one run. Fewer sentences
within a text are a run too if they hold ``LONG_WORDS`` words: one or two long
sentences can be a passage of their own. A run of fewer than ``MIN_WORDS`` words
is too common to judge, so it is lengthened by further sentences, those after it
and those before it, until it holds as many. Lists and verse are found that way.

A sentence ends at ``.``, ``!`` or ``?`` before white space, and at each line
end. Texts of fewer than ``MIN_WORDS`` words stay whole. Null and blank texts have
no sentences. Rows that repeat both ``doc_id`` and text count as one document and
get the same result. A null ``doc_id`` sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adlens.llm.suffix_dedup import merged_spans
from adlens.llm.text_hash import LOWER, SliceHashes, text_blocks, word_places
from adlens.operators.lookups import bounded_broadcast
from adlens.session import materialize

SPAN = 3
MIN_WORDS = 12
LONG_WORDS = 25
ROW = ["id", "row_key"]

_STOPS = np.zeros(256, dtype=bool)
_STOPS[[ord(c) for c in ".!?"]] = True


_CUT_COLUMNS = [StructField("kept_text", StringType()), StructField("n_sentences", LongType()), StructField("n_removed", LongType())]


def _identity() -> list[Column]:
    """``id, row_key, text`` without nulls; rows equal in the first two count as one document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    smallest = F.lit(-(2**63)).cast("long")
    return [F.coalesce(F.col("doc_id").cast("long"), smallest).alias("id"), F.xxhash64(text).alias("row_key"), text.alias("text")]


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words' starts, the first word of every sentence (and the end), and each text's range of sentences."""
    start, end, bounds = word_places(data, offsets)
    lines = np.cumsum(data == ord("\n"))
    first = np.zeros(len(start) + 1, dtype=bool)
    first[bounds] = True
    if len(start):
        first[1:-1] |= _STOPS[data[end[:-1] - 1]] | (lines[start[1:]] > lines[end[:-1] - 1])
    first = np.flatnonzero(first)
    return start, first, np.searchsorted(first, bounds)


def _run_places(first: np.ndarray, bounds: np.ndarray, span: int, min_words: int, long_words: int) -> tuple[np.ndarray, ...]:
    """Text, first sentence and end of every run to compare; sentences are numbered over all texts."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    begin, end, a = bounds[text], bounds[text + 1], np.arange(len(text))
    runs = []
    for n in range(1, span + 1):
        b = np.minimum(a + n, end)
        least = np.where((n == span) | (a == begin) & (b == end), min_words, long_words)
        fits = (a + n <= end) & (first[b] - first[a] >= least)
        runs.append((a[fits], b[fits]))
    # Short runs grow to both sides: only so is a passage covered up to its first and last sentence.
    b = np.searchsorted(first, first[a] + min_words)
    fits = (b > a + span) & (b <= end)
    runs.append((a[fits], b[fits]))
    b = a + 1
    a = np.searchsorted(first, first[b] - min_words, "right") - 1
    fits = (a < b - span) & (a >= begin)
    runs.append((a[fits], b[fits]))
    a, b = map(np.concatenate, zip(*runs, strict=True))
    return text[a], a, b


def _runs(batches: Iterator[pa.RecordBatch], span: int, min_words: int, long_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch["text"]):
            start, end, _ = word_places(data, offsets)
            _, first, bounds = _sentences(data, offsets)
            text, a, b = _run_places(first, bounds, span, min_words, long_words)
            words = SliceHashes(SliceHashes(LOWER[data]).of(start, end))
            rows = pa.array(row + text)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(rows),
                    batch["row_key"].take(rows),
                    pa.array((a - bounds[text]).astype(np.int32)),
                    pa.array((b - a).astype(np.int32)),
                    pa.array(words.of(first[a], first[b]).view(np.int64)),
                ],
                [*ROW, "place", "size", "run"],
            )


def repeated_runs(docs: DataFrame, span: int = SPAN, min_words: int = MIN_WORDS, long_words: int = LONG_WORDS) -> DataFrame:
    """Per text, the spans of sentences that occurred before: ``id, row_key, starts, ends``."""
    runs = docs.select(*_identity()).mapInArrow(
        lambda b: _runs(b, span, min_words, long_words), "id long, row_key long, place int, size int, run long"
    )
    here = F.struct(*ROW, "place")
    first = runs.groupBy("run").agg(F.min(here).alias("first"), F.max(here).alias("last")).where("first != last").select("run", "first")
    return (
        runs.join(materialize(first, "first-runs"), "run")
        .where(here != F.col("first"))
        .groupBy(*ROW)
        .agg(F.sort_array(F.collect_set(F.struct(F.col("place").alias("begin"), (F.col("place") + F.col("size")).alias("end")))).alias("spans"))
        .mapInArrow(merged_spans, "id long, row_key long, starts array<long>, ends array<long>")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by what stays of it, and count sentences and removed ones."""
    for batch in batches:
        starts, ends = batch["starts"].to_pylist(), batch["ends"].to_pylist()
        kept, total, removed = [], [], []
        for row, data, offsets in text_blocks(batch["text"]):
            start, first, bounds = _sentences(data, offsets)
            at = np.append(start, len(data))[first]
            for d in range(len(offsets) - 1):
                n = int(bounds[d + 1] - bounds[d])
                gone = np.zeros(n, dtype=bool)
                for a, b in zip(starts[row + d] or (), ends[row + d] or (), strict=True):
                    gone[a:b] = True
                # A sentence reaches to the start of the next one.
                edges = [offsets[d], *at[bounds[d] + 1 : bounds[d + 1]], offsets[d + 1]]
                kept.append(b"".join(data[edges[k] : edges[k + 1]].tobytes() for k in np.flatnonzero(~gone)).decode())
                total.append(n)
                removed.append(int(gone.sum()))
        columns = [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays([batch["row"], *columns], ["row", "kept_text", "n_sentences", "n_removed"])


def remove_repeated_sentences(docs: DataFrame, span: int = SPAN, min_words: int = MIN_WORDS, long_words: int = LONG_WORDS) -> DataFrame:
    """One row per document: ``row`` (all its columns), ``kept_text, n_sentences, n_removed``."""
    found = materialize(repeated_runs(docs, span, min_words, long_words), "repeated-runs")
    rows = docs.select(F.struct("*").alias("row"), *_identity())
    joined = rows.join(bounded_broadcast(found), ROW, "left").select("row", "text", "starts", "ends")
    schema = StructType([StructField("row", rows.schema["row"].dataType), *_CUT_COLUMNS])
    return joined.mapInArrow(_cut, schema)
