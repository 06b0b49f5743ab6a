"""Quality measures against counting in plain Python, and the verdict on hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from adlens.llm import quality
from tests.llm.corpus import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n, chars, symbols = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text)
    failed = n < 10 or 100 * len(covered) > 20 * n
    return n, chars, symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures(spark):
    texts = ["a b c d e f a b c d e x y\n\na b\n a b\na b\n", "# * $ | <tag> &amp; é" * 3, "one two three four five six seven " * 9, "q " * 400]
    rows = documents() + [(900 + i, t, None, None, None, None) for i, t in enumerate(texts)]
    found = quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted((str(r["doc_id"]), *(r[c] for c in names)) for r in found) == sorted((str(r[0]), *measures(r[1])) for r in rows)
    assert not any(r["kept"] for r in found if r["base_failed"])


def test_documents_of_a_failing_host_go(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), "too short"
    rows = [(h * 100 + i, bad if i < fails else good, None, f"h{h}", None, None) for h, fails in enumerate([0, 2, 1, 3, 97, 0]) for i in range(100)]
    rows.append((9999, bad, None, "single", None, None))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = quality.judge(docs).collect()
    assert {r["doc_id"] // 100 for r in found if r["host_failed"] and r["doc_id"] != 9999} == {4}
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in found if r["kept"])


def rejected(hosts: dict[str, tuple[int, int]]) -> set[str]:
    """Hosts (documents, failures) over half of whose documents fail after shrinking, by the beta-binomial moments."""
    total, failures = (sum(h[k] for h in hosts.values()) for k in (0, 1))
    p = failures / total
    spread = sum(n * (f / n - p) ** 2 for n, f in hosts.values()) / (p * (1 - p))
    chance = len(hosts) - 1
    likeness = min(1, (spread - chance) / (total - sum(n * n for n, _ in hosts.values()) / total - chance))
    if likeness <= 0:
        return set(hosts) if p > 0.5 else set()
    weight = 1 / likeness - 1
    return {h for h, (n, f) in hosts.items() if (f + weight * p) / (n + weight) > 0.5}


def verdicts(spark, hosts: dict[str, tuple[int, int]]) -> set[str]:
    rows = [(h, i < f) for h, (n, f) in hosts.items() for i in range(n)]
    return {r["host"] for r in quality.rejected_hosts(spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}


def test_hosts_are_judged_by_more_than_chance(spark):
    rng = random.Random(8)
    sizes = [rng.randrange(1, 4) for _ in range(3000)]
    alike = {f"h{k}": (n, sum(rng.random() < 0.1 for _ in range(n))) for k, n in enumerate(sizes)}
    assert verdicts(spark, alike) == rejected(alike)
    assert not any(n > f for n, f in (alike[h] for h in verdicts(spark, alike)))  # no good document goes
    mixed = {f"h{k}": (n := rng.randrange(1, 60), sum(rng.random() < rng.choice([0.02, 0.9]) for _ in range(n))) for k in range(200)}
    mixed |= {"bad": (50, 48), "hot": (4000, 90), "one": (1, 1)}
    assert verdicts(spark, mixed) == rejected(mixed)
    assert "bad" in verdicts(spark, mixed)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality.judge(empty).count() == quality.keep_good(empty).count() == 0
