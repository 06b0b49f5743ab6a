"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that disguised words match: lower case, accents and
look-alike letters of other scripts to Latin ones, and digits and signs that
stand in for letters inside words. An Aho-Corasick automaton then finds all
lexicon entries in one pass over the whole text. The summed weight of the hits,
less that of hits inside exception phrases, is normalised by the text's length
and turned into a score from 0 to 1.

The lexicon is learned from labelled documents: words, and beginnings of words,
that occur far more often in toxic ones. Exception phrases are word pairs with a
lexicon word that occur mostly in clean documents. A bounded sample of
``TRAINING_DOCS`` labelled documents is used for fitting; all documents are
scored. Null and empty texts have no hits and get the lowest score.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCS = 20_000
LEXICON_SIZE = 1_000
MIN_TOXIC_DOCS = 5
# Smallest log-odds of an entry to be taken into the lexicon.
MIN_WEIGHT = 3.0
STEM = 5

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("авекмнорстухіѕјԁɡαβεικνορτυχ", "abekmhopctyxisjdgabeikvoptux", strict=True))
# Digits and signs written in place of letters.
STAND_INS = dict(zip("013457@$!", "oieastasi", strict=True))


class _Folding(dict):
    """Translation of single characters, worked out when first met."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKD", chr(code).lower())
        char = "".join(LOOK_ALIKES.get(c, c) for c in char if not unicodedata.combining(c))
        self[code] = char = char if char.isalnum() or char in STAND_INS else " "
        return char


_FOLDING = _Folding()
_LETTERS = str.maketrans(STAND_INS)


def fold(text: str) -> str:
    """Plain lower-case words, each between single spaces."""
    words = text.translate(_FOLDING).split()
    plain = [w if w.isalpha() else w.rstrip("!").translate(_LETTERS) if any(c.isalpha() for c in w) else "" for w in words]
    return f" {' '.join(filter(None, plain))} "


@dataclass
class Lexicon:
    """Weights by folded entry (`` word `` or a word's beginning `` stem``), exception phrases, and the score's curve."""

    weights: dict[str, float]
    exceptions: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, weight in {**self.weights, **{k: -v for k, v in self.exceptions.items()}}.items():
            automaton.add_word(entry, weight)
        automaton.make_automaton()
        return automaton


def strength(text: str | None, matcher: ahocorasick.Automaton) -> float:
    """Summed weight of all hits, on a scale that a longer text reaches less easily."""
    folded = fold(text or "")
    total = sum(weight for _, weight in matcher.iter(folded)) if len(matcher) else 0.0
    return max(total, 0.0) / math.log(20 + folded.count(" "))


def _features(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:STEM]}" for w in words if len(w) > STEM}


def _log_odds(toxic: pd.Series, clean: pd.Series, n_toxic: int, n_clean: int) -> pd.Series:
    return np.log((toxic + 0.5) / (n_toxic - toxic + 0.5)) - np.log((clean + 0.5) / (n_clean - clean + 0.5))


def _counted(sample: DataFrame, features) -> DataFrame:
    """Toxic and clean documents per feature, summed within each batch before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame({"entry": [sorted(features(fold(t or ""))) for t in batch["text"]], "toxic": batch["toxic"]}).explode("entry")
            found = found.dropna()
            sums = found.groupby("entry")["toxic"].agg(["sum", "count"]).reset_index()
            yield pd.DataFrame({"entry": sums["entry"], "toxic": sums["sum"].astype(int), "clean": (sums["count"] - sums["sum"]).astype(int)})

    return sample.mapInPandas(count, "entry string, toxic long, clean long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the labels, by Newton's method with a weak prior."""
    design, beta = np.column_stack((x, np.ones_like(x))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 1e-2 * beta
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), slope)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def learn(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> Lexicon:
    """Fit a lexicon on at most ``training_docs`` of the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are passed over.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropna().dropDuplicates(["doc_id"])
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs).toPandas()
    if chosen.empty:
        return Lexicon({}, {}, offset=-1.0)
    chosen = docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    n_toxic, n_clean = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()

    counts = _counted(sample, _features).where(F.col("toxic") >= MIN_TOXIC_DOCS)
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic - F.col("toxic") + 0.5)) - F.log((F.col("clean") + 0.5) / (n_clean - F.col("clean") + 0.5))
    top = counts.withColumn("weight", odds).where(F.col("weight") >= MIN_WEIGHT).orderBy(F.desc("weight"), "entry").limit(LEXICON_SIZE).collect()
    weights = {row["entry"]: row["weight"] for row in top}

    def phrases(folded: str) -> set[str]:
        words = folded.split()
        return {f" {a} {b} " for a, b in zip(words, words[1:], strict=False) if f" {a} " in weights or f" {b} " in weights}

    clean = _counted(sample, phrases).where((F.col("clean") >= MIN_TOXIC_DOCS) & (F.col("clean") > 4 * F.col("toxic")))
    exceptions = {
        row["entry"]: sum(weights.get(f" {w} ", 0.0) for w in row["entry"].split())
        for row in clean.orderBy(F.desc("clean"), "entry").limit(LEXICON_SIZE).collect()
    }
    lexicon = Lexicon(weights, exceptions)
    strengths = sample.select(_strengths(lexicon)(F.col("text")).alias("x"), "toxic").toPandas()
    lexicon.slope, lexicon.offset = _curve(strengths["x"].to_numpy(), strengths["toxic"].to_numpy())
    return lexicon


def _strengths(lexicon: Lexicon):
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = lexicon.matcher()
        for texts in batches:
            yield pd.Series([strength(text, matcher) for text in texts], dtype=float)

    return run


def score(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of a text column."""
    return 1 / (1 + F.exp(-(F.lit(lexicon.slope) * _strengths(lexicon)(text.cast("string")) + lexicon.offset)))
