"""Repeated passages against comparing all runs of sentences in plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

from adlens.llm import sentence_dedup
from tests.llm.corpus import SCHEMA, documents


def sentences(text: str | None) -> list[str]:
    return [s for s in re.split(r"(?<=[.!?])(?=[\x20\x09-\x0D])|(?<=\n)", text or "") if s.strip(" \t\n\x0b\x0c\r")]


def test_removed_sentences(spark):
    passage = "one two three four five. six seven eight nine! ten eleven twelve thirteen?\nfourteen fifteen sixteen"
    extra = [f"own{i} words here. {passage} and more{i}. " + " ".join(f"z{i}x{k}." for k in range(9)) for i in range(30)]
    extra += ["short one. two. three.", "short one. two. three.", passage.upper(), passage]
    rows = [r for r in documents() if r[0] is not None][:-2] + [(2000 + i, t, None, None, None, None) for i, t in enumerate(extra)]
    cut, runs = {r[0]: sentences(r[1]) for r in rows}, defaultdict(list)
    for doc_id in sorted(cut):
        count = len(cut[doc_id])
        for k, n in ((k, n) for k in range(count) for n in range(1, count - k + 1)):
            words = re.findall(r"[^\x20\x09-\x0D]+", " ".join(cut[doc_id][k : k + n]))
            if len(words) >= (12 if n >= min(3, count) else 25):
                runs[tuple("".join(c.lower() if c.isascii() else c for c in w) for w in words)].append((doc_id, k, n))
    gone = {(d, k + j) for places in runs.values() for d, k, n in places[1:] for j in range(n)}
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sentence_dedup.remove_repeated_sentences(docs).select("row.doc_id", "n_sentences", "n_removed", "kept_text").collect()
    assert len(found) == len(rows) and len(gone) > 60
    for r in found:
        kept = [s for k, s in enumerate(cut[r["doc_id"]]) if (r["doc_id"], k) not in gone]
        assert (r["n_sentences"], r["n_removed"]) == (len(cut[r["doc_id"]]), len(cut[r["doc_id"]]) - len(kept))
        assert r["kept_text"].split() == " ".join(kept).split()
    everything = sentence_dedup.remove_repeated_sentences(spark.createDataFrame(documents(), SCHEMA))
    assert everything.count() == len(documents())
    renamed = sentence_dedup.remove_repeated_sentences(docs.withColumnRenamed("lang", "spoken: language"))
    assert renamed.select("row.`spoken: language`").count() == len(rows)
    assert sentence_dedup.remove_repeated_sentences(spark.createDataFrame([], SCHEMA)).count() == 0


def kept(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sentence_dedup.remove_repeated_sentences(docs).select("row.doc_id", "kept_text").collect()
    return [" ".join(r["kept_text"].split()) for r in sorted(found)]


def test_passages_of_one_or_two_long_sentences(spark):
    one = " ".join(f"a{k}" for k in range(55)) + "."
    two = " ".join(f"b{k}" for k in range(45)) + ". " + " ".join(f"c{k}" for k in range(8)) + "."
    texts = [f"First {i} here. Second {i}. {p} Third {i}. Fourth {i}." for i, p in enumerate([one, one, two, two])]
    assert kept(spark, texts) == [texts[0], "First 1 here. Second 1. Third 1. Fourth 1.", texts[2], "First 3 here. Second 3. Third 3. Fourth 3."]


def test_passages_of_short_lines(spark):
    words = "\n".join(f"d{k}" for k in range(55)) + "\n"
    uneven = " ".join(f"e{k}" for k in range(10)) + ".\n" + "".join(f"f{k}.\n" for k in range(6))
    texts = [f"First {i} here.\n{p}Last {i}." for i, p in enumerate([words, words, uneven, uneven, "g. h. i.\n", "g. h. i.\n"])]
    whole = [" ".join(t.split()) for t in texts]
    assert kept(spark, texts) == [whole[0], "First 1 here. Last 1.", whole[2], "First 3 here. Last 3.", *whole[4:]]
