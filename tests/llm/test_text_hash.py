"""Words made to collide, and texts that Arrow stores with wide offsets."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from adlens.llm import bpe, ngram_join, packing, sentence_dedup, simhash, spelling, suffix_dedup, text_ids, token_files
from tests.llm.corpus import SCHEMA, documents

WORDS = text_ids.tokenizer_path("word_bpe_49k.json") if "TOKENIZER_DIR" in os.environ else ""


def colliding_words(length: int) -> tuple[str, str]:
    """Two words of ``a`` and ``b`` (Thue-Morse) whose polynomial sums are equal modulo 2**64 for every base."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(length))
    return one, one.translate(str.maketrans("ab", "ba"))


@pytest.mark.parametrize("length", [1024, 4096])
def test_colliding_words_stay_apart(spark, length):
    texts = list(colliding_words(length))
    tokenizer = Tokenizer.from_file(WORDS)
    found = [ids.tolist() for ids in text_ids.WordVocabulary(WORDS).encode(pa.array(texts))]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert {r["component_id"] for r in ngram_join.near_duplicates(docs).collect()} == {0, 1}


def test_wide_offsets_change_nothing(spark, out_dir):
    docs = spark.createDataFrame([r for r in documents()[:150] if r[0] is not None], SCHEMA)

    def files(df):
        path = f"{out_dir}/{spark.conf.get('spark.sql.execution.arrow.useLargeVarTypes')}"
        token_files.write_token_files(df, text_ids.tokenizer_path("byte_bpe_50k.json"), path)
        return token_files.token_file_index(spark, path)

    jobs = [
        ngram_join.near_duplicates,
        simhash.near_duplicates,
        lambda d: spelling.spelling_variants(d, min_length=2),
        suffix_dedup.removal_digest,
        lambda d: sentence_dedup.remove_repeated_sentences(d).select("row.doc_id", "n_removed", "kept_text"),
        lambda d: bpe.round_trip_digest(d, WORDS),
        lambda d: packing.pack(d, WORDS).select("doc_id", "start", "length", "ids_crc32"),
        files,
    ]
    usual = [sorted(map(str, job(docs).collect())) for job in jobs]
    spark.conf.set("spark.sql.execution.arrow.useLargeVarTypes", "true")
    try:
        for job, rows in zip(jobs, usual, strict=True):
            assert sorted(map(str, job(docs).collect())) == rows
    finally:
        spark.conf.unset("spark.sql.execution.arrow.useLargeVarTypes")
