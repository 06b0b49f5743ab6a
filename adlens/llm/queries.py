"""The corpus operations applied to stored tables.

Each function takes the session and the folder that holds the tables as
``<name>.parquet``, and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (
    bpe,
    centroids,
    exact_dedup,
    language,
    ngram_join,
    packing,
    quality,
    sentence_dedup,
    simhash,
    suffix_dedup,
    token_files,
    toxicity,
)
from adlens.llm.text_ids import tokenizer_path
from adlens.session import scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _fold(parts: int) -> Column:
    """A document's part out of ``parts``, fixed by its id, for holding out test documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of 80 % on five-word runs."""
    return ngram_join.near_duplicates(_documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it and its host pass."""
    return quality.judge(_documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens; one row per piece of a document."""
    return packing.pack(_documents(spark, tables_dir), tokenizer_path(WORD_VOCABULARY))


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without strings of 400 bytes that occur elsewhere."""
    return suffix_dedup.removal_digest(_documents(spark, tables_dir))


def repeated_sentence_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of each document that repeat an earlier passage, and a digest of the rest."""
    return sentence_dedup.remove_repeated_sentences(_documents(spark, tables_dir)).select(
        "row.doc_id", "n_sentences", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the documents is held out from learning."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    lexicon = toxicity.learn(docs, labels.where(_fold(5) != 0))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    return bpe.round_trip_digest(_documents(spark, tables_dir), tokenizer_path(WORD_VOCABULARY))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of each document, and the one that stays."""
    return exact_dedup.copy_groups(_documents(spark, tables_dir))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and list the documents found in them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, tables_dir), tokenizer_path(BYTE_VOCABULARY), path)
    return token_files.token_file_index(spark, path)


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; a third of the documents is held out from learning."""
    docs = _documents(spark, tables_dir)
    dictionaries = language.learn(docs.where(_fold(3) != 1))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language.identify(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of each embedding vector among 40, with its distance; one row per vector."""
    return centroids.cluster(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents connected by fingerprints that differ in at most three bits."""
    return simhash.near_duplicates(_documents(spark, tables_dir))
