"""The whole pipeline on documents made up for the test, one kind for each stage."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

import corpus_pipeline
from adlens.llm.text_ids import tokenizer_path


def prose(rng: random.Random, n: int) -> str:
    return " ".join(f"word{rng.randrange(10**6)}" for _ in range(n))


def test_each_stage_takes_out_its_own_documents(spark, out_dir):
    rng = random.Random(8)
    kept = {i: (prose(rng, 60 + i), f"host{i % 3}") for i in range(40)}
    gone = {}
    # Quality: short and repetitive texts, and a good one from a host with little else.
    gone |= {100 + i: ("too short" if i % 2 else "again and " * 40, "junk") for i in range(30)}
    gone[130] = (prose(rng, 80), "junk")
    # Exact copies: the largest id stays.
    gone |= {-1: kept[3], -2: kept[3], -3: kept[4]}
    # Near copies: the smallest id stays.
    gone |= {200 + i: (kept[30 + i][0] + " more", "host1") for i in range(5)}
    # A passage of 60 words in three documents is cut from all of them.
    passage = prose(rng, 60)
    # What stands beside it differs from the first letter on.
    shared = {i: (f"{prose(rng, 90)} {x}", f"{x} {prose(rng, 90)}") for i, x in ((300, "a"), (301, "b"), (302, "c"))}
    rows = {**kept, **gone, **{i: (f"{a} {passage} {b}", "host2") for i, (a, b) in shared.items()}}
    table = spark.createDataFrame([(i, text, "en", host, len(text)) for i, (text, host) in rows.items()], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{out_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, out_dir).collect()

    tokens = {i: sum(p["length"] for p in pieces if p["doc_id"] == i) for i in {p["doc_id"] for p in pieces}}
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    # A cut passage takes the spaces around it along.
    want = {i: text for i, (text, _) in kept.items()} | {i: a + b for i, (a, b) in shared.items()}
    assert tokens == {i: len(library.encode(text, add_special_tokens=False).ids) + 1 for i, text in want.items()}
