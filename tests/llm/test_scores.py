"""Language and toxicity on made-up words: accuracy on documents held out from learning, and odd rows."""

from __future__ import annotations

import math
import random

import pytest
import zstandard
from pyspark.sql import functions as F

from adlens.llm import language, toxicity
from tests.llm.corpus import SCHEMA, documents

SYLLABLES = {"aa": "ka lo mi ru ten sha vo".split(), "bb": "gro splü ach enz über tz".split(), "cc": "ción eza illo que ñar os".split()}
INSULTS = ["blorgface", "snidwick", "grumblot"]


def text(rng: random.Random, lang: str, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n)]


def test_languages(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(text(rng, lang, rng.randrange(8, 200))), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=400))]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 34 !!", "cc"), (None, "ka lo mi ru", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    dictionaries = language.learn(docs.where("doc_id % 2 = 0"))
    found = docs.select("doc_id", "lang", language.identify(F.col("text"), dictionaries).alias("f")).select("doc_id", "lang", "f.*").toDF("doc_id", "lang", "found", "score", "accepted").collect()
    held_out = [r["lang"] == r["found"] for r in found if r["doc_id"] is not None and r["doc_id"] < 900 and r["doc_id"] % 2]
    assert sum(held_out) >= 0.98 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["found"] for r in found if r["doc_id"] in (900, 901, 902)} == {"und"}
    assert language.learn(docs.where("false")) == {}
    assert docs.select(language.identify(F.col("text"), {})["lang"]).distinct().collect() == [("und",)]


def test_copies_do_not_fill_a_dictionary(spark):
    rng = random.Random(3)
    texts = [" ".join(text(rng, "aa", 30)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in enumerate(texts + texts[:1] * 60)], "doc_id long, text string, lang string")
    lines = language.learn(docs)["aa"].decode().splitlines()
    assert sorted(lines) == sorted(texts) and lines != sorted(lines)


def test_folding():
    assert toxicity.fold("Grümbl0t, SN1DWіCK!! 2024") == " grumblot snidwick "
    assert toxicity.fold("") == "  "


def test_toxicity(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        words, toxic = text(rng, "aa", rng.randrange(10, 120)), int(i % 4 == 0)
        for _ in range(3 * toxic):
            word = rng.choice(INSULTS)
            words.insert(rng.randrange(len(words)), rng.choice([word, word.upper() + "!", word.replace("o", "0")]))
        if not toxic and i % 3 == 0:
            words += ["grumblot", "cheese"]  # harmless in this phrase
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (None, "ka")], "doc_id long, text string")
    known = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn(docs, known.where("doc_id % 5 != 0"))
    assert {f" {w} " for w in INSULTS[:2]} <= set(lexicon.weights)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.score(F.col("text"), lexicon)).collect()}
    held_out = [(scores[i] >= 0.5) == bool(toxic) for i, toxic in labels if i % 5 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert all(0 <= s <= 1 for s in scores.values()) and max(scores[900], scores[901]) < 0.5
    none = toxicity.learn(docs, known.where("false"))
    assert docs.select(toxicity.score(F.col("text"), none).alias("s")).where("s < 0.5").count() == docs.count()


def test_scores_equal_a_plain_count_of_entries(spark):
    # A made-up lexicon over the words of the made-up documents, one entry being a word's beginning.
    lexicon = toxicity.Lexicon({" w1 ": 2.5, " wi ": 1.5, " one ": 4.0, " ab": 3.5, " xxxxx": 5.0}, {" one w": 1.0, " e ss ": 0.5}, slope=1.3, offset=-2.0)
    rows = [*documents(), (7000, "One abbey, wl wi ONE w1se 0ne", None, None, None, None)]
    found = spark.createDataFrame(rows, SCHEMA).select("text", toxicity.score(F.col("text"), lexicon).alias("score")).collect()
    entries = {**lexicon.weights, **{phrase: -weight for phrase, weight in lexicon.exceptions.items()}}
    scores = set()
    for row in found:
        folded = toxicity.fold(row["text"] or "")
        total = sum(weight for entry, weight in entries.items() for at in range(len(folded)) if folded.startswith(entry, at))
        strength = max(total, 0.0) / math.log(20 + folded.count(" "))
        assert row["score"] == pytest.approx(1 / (1 + math.exp(2.0 - 1.3 * strength)))
        scores.add(round(row["score"], 6))
    assert len(found) == len(rows) and len(scores) > 3


def test_languages_equal_those_of_the_smallest_compressed_text(spark):
    rng = random.Random(6)
    dictionaries = {lang: " ".join(text(rng, lang, 900)).encode() for lang in SYLLABLES}
    texts = [" ".join(text(rng, rng.choice(list(SYLLABLES)), 12) + text(rng, "aa", rng.randrange(12))) for _ in range(80)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in docs.select("text", language.identify(F.col("text"), dictionaries).alias("f")).select("text", "f.*").collect():
        sizes = []
        for lang, content in dictionaries.items():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            alone = zstandard.ZstdCompressor(level=language.LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)
            sizes.append((len(alone.compress(row["text"].encode())), lang))
        (best, lang), (second, _), _ = sorted(sizes)
        assert (row["lang"], row["score"]) == (lang, pytest.approx(1 - best / second))
        assert row["accepted"] == (1 - best / second >= language.MIN_MARGIN)
