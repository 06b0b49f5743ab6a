"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept. ``run`` writes every
stage's result to the session's shared folder and reads it back, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.llm import exact_dedup, ngram_join, packing, quality, suffix_dedup
from adlens.llm.queries import WORD_VOCABULARY
from adlens.llm.text_ids import tokenizer_path
from adlens.session import materialize

# 51 words of three letters and the spaces between them. Passages of shorter words need more words to be found.
PASSAGE_BYTES = 51 * 3 + 50


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a rejected host."""
    return quality.keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_per_group(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings as long as a passage of over 50 words that occur more than once."""
    return suffix_dedup.remove_repeats(docs, PASSAGE_BYTES)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences, one row per piece."""
    return packing.pack(docs, tokenizer_path(WORD_VOCABULARY))


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("repeated strings", repeated_strings),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
