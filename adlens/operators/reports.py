"""Funnel reports by one dimension, by every dimension at once, and by app."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.labels import device_label, media_label, os_label
from adlens.functions.text import not_blank
from adlens.operators.funnel import COUNT_MEASURES, MEASURES, funnel_report, measure_aggregates, measure_conditions
from adlens.operators.apps import UNKNOWN_APP
from adlens.operators.lookups import bounded_broadcast


def region_report(log: DataFrame, rules: str = "regional") -> DataFrame:
    return funnel_report(log, ["provincename", "cityname"], rules)


def carrier_report(log: DataFrame, rules: str = "terminal") -> DataFrame:
    return funnel_report(log, ["ispname"], rules)


def network_report(log: DataFrame, rules: str = "terminal") -> DataFrame:
    return funnel_report(log, ["networkmannername"], rules)


def device_report(log: DataFrame, rules: str = "terminal") -> DataFrame:
    return funnel_report(log, [device_label().alias("device_type")], rules)


def os_report(log: DataFrame, rules: str = "terminal") -> DataFrame:
    return funnel_report(log, [os_label().alias("os")], rules)


def channel_report(log: DataFrame, rules: str = "terminal") -> DataFrame:
    return funnel_report(log, ["channelid"], rules)


def media_report(log: DataFrame, rules: str = "terminal") -> DataFrame:
    return funnel_report(log, [media_label().alias("media")], rules)


def _dimensions() -> list[tuple[str, Column, Column]]:
    none = F.lit(None).cast("string")
    return [
        ("region", F.col("provincename"), F.col("cityname")),
        ("carrier", F.col("ispname"), none),
        ("network", F.col("networkmannername"), none),
        ("device", device_label(), none),
        ("os", os_label(), none),
        ("channel", F.col("channelid"), none),
        ("media", media_label(), none),
    ]


def all_dimension_report(log: DataFrame, strict: bool = False) -> DataFrame:
    """All seven single-dimension reports from one scan and one shuffle.

    Each event is fanned out to its seven (dimension, key1, key2) keys inside
    the scan stage and partially aggregated there, so the shuffle carries one
    row per key and task, not seven per event. The region dimension uses the
    regional rules and the others the terminal rules, unless ``strict``.
    """
    regional = measure_conditions("strict" if strict else "regional")
    keyed = log.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("dimension"), k1.alias("key1"), k2.alias("key2"))
                    for name, k1, k2 in _dimensions()
                ]
            )
        ).alias("k"),
        *[regional[m].alias(m) for m in MEASURES],
    ).select("k.*", *MEASURES)
    cond = {m: F.col(m) for m in MEASURES}
    if not strict:
        cond["raw_requests"] = (F.col("dimension") != "region") | F.col("raw_requests")
    return keyed.groupBy("dimension", "key1", "key2").agg(*measure_aggregates(cond))


def app_report(log: DataFrame, apps: DataFrame, rules: str = "regional", fallback: str = UNKNOWN_APP) -> DataFrame:
    """Funnel per app name: the logged name when not blank, else the dictionary's, else ``fallback``.

    The events are first summed per (logged name, app id) inside the scan, so
    only one row per app and task reaches the dictionary join and the final
    shuffle; the big table is never joined.
    """
    named = not_blank(F.col("appname"))
    pre = log.groupBy(
        F.when(named, F.col("appname")).alias("logged_name"),
        F.when(~named, F.col("appid")).alias("lookup_id"),
    ).agg(*measure_aggregates(measure_conditions(rules)))
    resolved = pre.join(
        bounded_broadcast(apps.select(F.col("appid").alias("lookup_id"), "appname")),
        "lookup_id",
        "left",
    ).select(
        F.coalesce("logged_name", "appname", F.lit(fallback)).alias("app_name"), *MEASURES
    )
    return resolved.groupBy("app_name").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in COUNT_MEASURES],
        *[F.sum(m).alias(m) for m in MEASURES[len(COUNT_MEASURES):]],
    )


def request_day(first_day: str) -> Column:
    """The day of ``requestdate``, or the bucket of a date that names no day of the report.

    ``empty`` (null or ''), ``zero`` (the year 0000), ``invalid`` (no real
    yyyy-MM-dd date in front) and ``late`` (before ``first_day``).
    """
    day = F.substring("requestdate", 1, 10)
    real = day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & day.try_cast("date").isNotNull()
    return (
        F.when(F.col("requestdate").isNull() | (F.col("requestdate") == ""), "empty")
        .when(F.col("requestdate").startswith("0000"), "zero")
        .when(~real, "invalid")
        .when(day < first_day, "late")
        .otherwise(day)
    )


def request_day_report(log: DataFrame, first_day: str) -> DataFrame:
    """The funnel per request day, province and city; every event counts in exactly one row."""
    return funnel_report(log.withColumn("request_day", request_day(first_day)), ["request_day", "provincename", "cityname"], "regional")


def advertiser_billing(log: DataFrame) -> DataFrame:
    """Auctions won per advertiser and order, with replayed log rows charged once.

    Rows equal in every column are copies of one event. Only winning rows are
    shuffled, and copies are counted within the scan tasks first.
    """
    won = measure_conditions("regional")
    events = log.where(won["wins"]).groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_copies"))
    again = F.col("_copies") - 1
    return events.groupBy("advertisersid", "adorderid").agg(
        F.count(F.lit(1)).alias("wins"),
        F.sum(won["win_amount"]).alias("win_amount"),
        F.sum(won["payment_amount"]).alias("payment_amount"),
        F.sum(again).alias("replayed_wins"),
        F.sum(won["payment_amount"] * again).alias("replayed_payment"),
    )
