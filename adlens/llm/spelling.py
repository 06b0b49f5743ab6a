"""Spelling variants: frequent words grouped under the form that most texts use.

Words are the runs of letters in all texts, with A-Z lower-cased. Two words are near
if one inserted, deleted or replaced code point turns one into the other. That
is so exactly when their common prefix and common suffix together reach the length
of the longer word minus one.

Both lengths are found for whole blocks of words at once, in matrices of padded
code points. One edit leaves the first or the second half of a word as it
is, so only words that share a half are put into the same blocks. A half that
very many words share is cut into several blocks, which are compared pair by pair.

A word's form is its near word with the most occurrences, if it occurs at least
``dominance`` times as often as the word itself. Following forms leads to the root.

Null texts have no words. Repeated rows count again. Only ``text`` is read, so
further columns do not matter. Without frequent words the result is empty.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.tiles import with_slices
from adlens.session import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE = 5
# Words in a block, words gathered from small blocks, and code points compared at a time.
BLOCK_WORDS = 512
PACK_WORDS = 512
COMPARED = 1 << 22


def word_counts(docs: DataFrame, letters: str = LETTERS, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: words of at least ``min_length`` code points with at least ``min_count`` occurrences."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(letters), F.lit(0))).alias("run"))
    spelled = runs.where(F.length("run") >= min_length).groupBy("run").agg(F.count("*").alias("n"))
    lower = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return spelled.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _halves(longest: Column) -> list[Column]:
    """What a word shares with a near word if the longer of both has ``longest`` code points."""
    half = F.floor(longest / 2).cast("int")
    first, second = F.substring("word", F.lit(1), half), F.right("word", half)
    return [
        F.struct(longest.alias("longest"), side.alias("prefix"), text.alias("half"))
        for side, text in ((F.lit(True), first), (F.lit(False), second))
    ]


def _blocks(words: DataFrame, size: int) -> DataFrame:
    """One row per pair of blocks to compare: ``longest, prefix, words`` with each word's ``slice``."""
    length = F.length("word")
    shared = words.select(F.explode(F.array(*_halves(length), *_halves(length + 1))).alias("h"), "word", "n")
    keys = ["longest", "prefix", "half"]
    cut = with_slices(shared.select("h.*", "word", "n"), keys, "word", size)
    paired = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return (
        paired.groupBy(*keys, F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"))
        .agg(F.collect_list(F.struct("word", "n", "slice")).alias("words"), F.max(F.length("word")).alias("reached"))
        .where((F.size("words") > 1) & (F.col("reached") == F.col("longest")))
        .select("longest", "prefix", (F.col("low") == F.col("high")).alias("same"), "words")
    )


def _common_starts(matrix: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of rows ``a`` and ``b``, which all differ somewhere."""
    step = max(1, COMPARED // matrix.shape[1])
    parts = [(matrix[a[i : i + step]] != matrix[b[i : i + step]]).argmax(1) for i in range(0, len(a), step)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _code_points(words: list[str]) -> np.ndarray:
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _near_in_pack(words: list[str], block: np.ndarray, part: np.ndarray, same: np.ndarray, longest: np.ndarray, prefix: np.ndarray) -> np.ndarray:
    """Places of near words, as two rows. All arguments but ``words`` are arrays over the words.

    A pair that shares both halves is taken where the first half is shared.
    """
    met = np.triu(block[:, None] == block, 1) & (same[:, None] | (part[:, None] != part))
    length = np.fromiter(map(len, words), np.int64, len(words))
    met &= np.maximum(length[:, None], length) == longest
    a, b = np.nonzero(met)
    start = _common_starts(_code_points(words), a, b)
    end = _common_starts(_code_points([w[::-1] for w in words]), a, b)
    near = (start + end >= longest[a] - 1) & (prefix[a] | (start < longest[a] // 2))
    return np.stack((a[near], b[near]))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each pair of blocks, in both directions. Small blocks are compared in packs."""
    for batch in batches:
        batch = batch.take(pa.array(np.argsort(batch["longest"].to_numpy(), kind="stable")))  # alike widths pad little
        size = np.array([len(w) for w in batch["words"]])
        ends, first = np.cumsum(size), 0
        while first < len(size):
            done = ends[first] - size[first]
            last = max(first + 1, int(np.searchsorted(ends, done + PACK_WORDS, "right")))
            pack, first = batch.slice(first, last - first), last
            sizes = size[last - len(pack) : last]
            rows = pack["words"].flatten()
            word, n, part = (rows.field(c) for c in ("word", "n", "slice"))
            same, longest, prefix = (np.repeat(pack[c].to_numpy(zero_copy_only=False), sizes) for c in ("same", "longest", "prefix"))
            block = np.repeat(np.arange(len(pack)), sizes)
            pairs = _near_in_pack(word.to_pylist(), block, part.to_numpy(), same, longest, prefix)
            one, other = (pa.array(x) for x in np.concatenate((pairs, pairs[::-1]), axis=1))
            yield pa.RecordBatch.from_arrays([word.take(one), word.take(other), n.take(other)], ["word", "near", "near_n"])


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, near, near_n``: every word of ``words`` (``word, n``) with each word one edit away."""
    return _blocks(words, block_words).mapInArrow(_near_words, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the steps from ``word`` to ``form`` end. Each pass doubles the steps taken."""
    links = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-forms")
    while not links.where("moved").isEmpty():
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = materialize(
            links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "word-roots",
        )
    return links.select("word", "root")


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """One row per frequent word: ``word, form, root, n, n_near, form_n``.

    Of near words that occur equally often the first in code-point order is the form.
    """
    words = materialize(word_counts(docs, min_length=min_length, min_count=min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = materialize(
        words.join(near, "word", "left")
        .withColumn("chosen", -F.col("best.n") >= dominance * F.col("n"))
        .select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("chosen"), F.col("best.form")).alias("form"),
            F.when(F.col("chosen"), -F.col("best.n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
