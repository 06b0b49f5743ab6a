"""Quality rules per document, backed by the record of its host.

A document fails the base rules when it has fewer than ten words, or when more
than a fifth of its words lie in five-word runs that the text repeats. Hosts
(the ``source`` column) are judged by the share of their documents that fail.
Small hosts have noisy shares, so each is shrunk towards the mean of all hosts
with a beta prior whose strength is estimated from the spread of the hosts'
own shares beyond what chance alone gives hosts of their sizes. Where nothing is left
of that spread, all hosts have the same share. All documents of a host whose shrunk share passes
``MAX_HOST_FAILURES`` are rejected.

Words are runs of characters other than space and 0x09 to 0x0D. A null text
has no words and fails. Documents with a null source form one host. Built-in
functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.lookups import bounded_broadcast
from adlens.session import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
RUN = 5
# Share of failing documents above which a host's other documents go too.
MAX_HOST_FAILURES = 0.5

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _without(text: F.Column, characters: str) -> F.Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def measure(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed`` to documents.

    The columns of ``docs`` are kept in a struct column ``row``, so their names cannot clash.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("t"))
    # Each step refers to the last one's columns several times, which makes
    # Spark compute them once and keep them.
    rows = rows.select("row", "t", F.btrim("t", F.lit(_SPACE)).alias("trimmed"))
    rows = rows.select(
        "row",
        "t",
        F.when(F.col("trimmed") != "", F.transform(F.split("trimmed", r"[\x20\x09-\x0D]+"), lambda x: F.xxhash64(x)))
        .otherwise(F.array().cast("array<bigint>"))
        .alias("words"),
        F.filter(F.split("t", "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "").alias("lines"),
    )
    runs = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - (RUN - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *(F.get("words", i + k) for k in range(1, RUN))),
    )
    rows = rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("t"), _SPACE)).cast("long").alias("word_chars"),
        (F.length("t") - F.length(_without(F.col("t"), _SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        runs.alias("runs"),
    )
    measures = ["row", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    repeats = F.size("runs") > F.size(F.array_distinct("runs"))
    rows = rows.select(
        *measures, F.when(repeats, F.array_sort(F.transform("runs", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))).alias("s")
    )
    same = lambda x, k: (F.get("s", k - 1)["h"] == x["h"]) | (F.get("s", k + 1)["h"] == x["h"])
    repeated = F.filter("s", lambda x, k: F.coalesce(same(x, k), F.get("s", k + 1)["h"] == x["h"], F.get("s", k - 1)["h"] == x["h"]))
    rows = rows.select(*measures, F.array_sort(F.transform(repeated, lambda x: x["i"])).alias("at"))
    # A run covers its own words, less those that the next repeated run covers again.
    gaps = F.zip_with(
        F.slice("at", F.lit(2), F.size("at") - 1),
        F.slice("at", F.lit(1), F.size("at") - 1),
        lambda b, a: F.least(b - a, F.lit(RUN)),
    )
    covered = F.when(F.size("at") > 0, F.aggregate(gaps, F.lit(RUN), lambda s, x: s + x)).otherwise(0)
    rows = rows.select(*measures, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed)


def rejected_hosts(measured: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Hosts (``host, n, failures, rate``) whose shrunk failure rate passes ``max_failures``.

    ``measured`` has ``host`` and ``base_failed``. The prior is fitted by moments of a
    beta-binomial: ``likeness`` is the correlation between documents of one host, and a
    rate counts against the mean as if ``1 / likeness - 1`` documents stood behind the latter.
    """
    hosts = materialize(
        measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failures")), "hosts"
    )
    n, failed = F.col("n").cast("double"), F.col("failures").cast("double")
    count, total, squares, failures, spread = hosts.agg(
        F.count("*"), F.sum(n), F.sum(n * n), F.sum(failed), F.sum(failed * failed / n)
    ).first()
    if not failures or failures == total or count == 1:
        return hosts.withColumn("rate", failed / n).where(F.col("rate") > max_failures)
    mean = failures / total
    beyond_chance = (spread - mean * failures) / (mean * (1 - mean)) - (count - 1)
    room = total - squares / total - (count - 1)
    likeness = min(beyond_chance / room, 1.0) if room > 0 else 1.0
    shrunk = (failed + (1 / likeness - 1) * mean) / (n + 1 / likeness - 1) if likeness > 0 else F.lit(mean)
    return hosts.withColumn("rate", shrunk).where(F.col("rate") > max_failures)


def judge(docs: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """One row per document: ``doc_id``, the measures, ``base_failed``, ``host_failed`` and ``kept``."""
    measured = measure(docs).select("*", "row.doc_id", F.col("row.source").alias("host")).drop("row")
    measured = materialize(measured, "measures")
    bad = rejected_hosts(measured, max_failures).select(F.col("host").alias("bad_host"), F.lit(True).alias("bad"))
    return (
        measured.join(bounded_broadcast(materialize(bad, "bad-hosts")), F.col("host").eqNullSafe(F.col("bad_host")), "left")
        .withColumn("host_failed", F.coalesce("bad", F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
        .drop("bad_host", "bad", "host")
    )


def keep_good(docs: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """The documents that pass the rules and come from no rejected host, with all their columns."""
    # Written once: the measures cost far more than reading the rows back for the second use.
    measured = materialize(measure(docs).select("row", "base_failed"), "measured-rows")
    hosts = measured.select(F.col("row.source").alias("host"), "base_failed")
    bad = materialize(rejected_hosts(hosts, max_failures).select(F.col("host").alias("bad_host")), "bad-hosts")
    return (
        measured.where(~F.col("base_failed"))
        .join(bounded_broadcast(bad), F.col("row.source").eqNullSafe(F.col("bad_host")), "left_anti")
        .select("row.*")
    )
