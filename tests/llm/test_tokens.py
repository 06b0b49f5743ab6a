"""Token ids against the tokenizers library, packing, and token files read back."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from adlens.llm import bpe, packing, text_ids, token_files
from tests.llm.corpus import SCHEMA, documents

WORD, BYTE = (text_ids.tokenizer_path(name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
# Made-up texts with white space, scripts, signs and special tokens that tokenizers treat in their own ways.
ODD = [
    "", "  a  b", "x\t y", "a\t\n\tY", "x \n y", "tail \n", "a\r\nb", "a b", "x y", "q　w", "a\x00b c", "a\x1cb \x1f c",
    "naïve É İstanbul ΣΑΣ ς", "<|endoftext|> hi<|startoftext|>x", "<|ENDOFTEXT|>", "it's don't WE'LL x'S .'s !!'ll", "１２３ ½ ②",
    "éa ́b", "日本語 text 漢字", "🙂🙂 ok", "ﬁ ŉ ẞ ß", "don’t “ok” … – €5", "x" * 3000 + "y", "ab" * 2000, "Mixed.Case,Words;here",
]


def ids_of(path: str, text: str | None) -> np.ndarray:
    return np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, dtype="<u4")


@pytest.mark.parametrize(
    "vocabulary", [text_ids.WordVocabulary(WORD), text_ids.ByteVocabulary(BYTE), bpe.speculative_vocabulary(WORD)], ids=["word", "byte", "speculative"]
)
def test_ids_equal_those_of_the_library(vocabulary):
    texts = ODD + [r[1] for r in documents()]
    for text, found in zip(texts, vocabulary.encode(pa.array(texts)), strict=True):
        want = vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found.tolist() == want, text


def test_round_trip_digest(spark):
    rows = documents()[::4] + [(5000 + i, t, None, None, None, None) for i, t in enumerate(ODD[:8])]
    found = bpe.round_trip_digest(spark.createDataFrame(rows, SCHEMA), WORD).collect()
    library, want = Tokenizer.from_file(WORD), []
    for r in rows:
        ids = library.encode(r[1] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        want.append((str(r[0]), len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(want)
    assert bpe.round_trip_digest(spark.createDataFrame([], SCHEMA), WORD).count() == 0


def test_first_fit_takes_the_first_bin_with_room():
    sizes = sorted(np.random.default_rng(1).integers(1, 101, 500).tolist(), reverse=True)
    bins: list[int] = []
    want = []
    for size in sizes:
        k = next((k for k, used in enumerate(bins) if used + size <= 100), len(bins))
        bins += [0] * (k == len(bins))
        want.append((k, bins[k]))
        bins[k] += size
    assert packing.first_fit(sizes, 100) == want


@pytest.mark.parametrize("group_pieces", [packing.GROUP_PIECES, 7])
def test_packed_sequences_hold_every_token_once(spark, group_pieces):
    rows = [r for r in documents() if r[0] is not None][:-2]
    found = packing.pack(spark.createDataFrame(rows, SCHEMA), WORD, length=256, group_pieces=group_pieces).collect()
    texts, pieces, sequences = {r[0]: r[1] for r in rows}, defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert set(pieces) == set(texts)
    for doc_id, parts in pieces.items():
        ids, at = np.append(ids_of(WORD, texts[doc_id]), np.uint32(1)), 0
        for r in sorted(parts, key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : at].astype("<u4").tobytes())
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256
    assert packing.pack(spark.createDataFrame([], SCHEMA), WORD).count() == 0


@pytest.mark.parametrize("top", [1, 2, 50_000, 2**32])
def test_packed_words(top):
    for size in (0, 1, 255, 256, 257, 5000):
        ids = np.random.default_rng(size).integers(0, top, size, dtype=np.uint32)
        words, lane_words = token_files.pack_ids(ids)
        assert (token_files.unpack_ids(words, lane_words, size) == ids).all()


def write_in_small_blocks(docs, path: str, block_ids: int) -> None:
    """Write token files whose blocks are closed at ``block_ids`` ids, in the tasks too."""

    def blocks(batches):
        token_files.BLOCK_IDS = block_ids
        return token_files._blocks(batches, BYTE, token_files.END_ID)

    ordered = docs.select("doc_id", "text").repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    schema = "part int, before long, doc_ids array<long>, n_tokens array<int>, lane_words array<int>, words binary"
    ordered.mapInArrow(blocks, schema).write.parquet(path)


@pytest.mark.parametrize("block_ids", [None, 700])
def test_token_files(spark, out_dir, block_ids):
    rows = [r for r in documents() if r[0] is not None][:-2]
    docs = spark.createDataFrame(rows, SCHEMA)
    if block_ids:
        write_in_small_blocks(docs, f"{out_dir}/tokens", block_ids)
        assert spark.read.parquet(f"{out_dir}/tokens").groupBy("part").count().where("count > 3").count() == 3
    else:
        token_files.write_token_files(docs, BYTE, f"{out_dir}/tokens")
    found = token_files.token_file_index(spark, f"{out_dir}/tokens").collect()
    want, start = [], 0
    for doc_id, text in sorted((r[0], r[1]) for r in rows):
        ids = np.append(ids_of(BYTE, text), np.uint32(2)).astype("<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found)) == want
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), BYTE, f"{out_dir}/none")
    assert token_files.token_file_index(spark, f"{out_dir}/none").count() == 0


def test_equal_rows_are_packed_in_many_groups(spark):
    rows = [(None, "the same text", None, None, None, None)] * 400
    found = packing.pack(spark.createDataFrame(rows, SCHEMA), WORD, length=16, group_pieces=20).collect()
    in_group = Counter(r["sequence_id"] // 1_000_040 for r in found)
    assert len(found) == 400 and len(in_group) > 15 and max(in_group.values()) < 50
