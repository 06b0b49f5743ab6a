"""Profile days compared and merged, and billing of replayed rows, on rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.operators import profiles, reports
from adlens.sources.tables import read_events

STORE = "user_id string, day string, ids array<string>, tags array<struct<tag:string,weight:bigint>>"


def test_day_diff(spark):
    store = spark.createDataFrame(
        [
            ("u1", "d1", ["u1"], [("a", 1), ("b", 2), ("b", 3), (None, 9), None]),
            ("u1", "d2", ["u1"], [("a", 7), ("c", None), ("c", 4)]),
            ("u2", "d2", ["u2"], [("a", 1)]),
            ("u3", "d1", ["u3"], []),
            ("u3", "d3", ["u3"], [("z", 1)]),
        ],
        STORE,
    )
    found = {tuple(r) for r in profiles.day_diff(store, "d1", "d2").collect()}
    assert found == {("u1", "b", "lost", 5, True), ("u1", "c", "gained", 4, True), ("u2", "a", "gained", 1, False)}
    swapped = {tuple(r) for r in profiles.day_diff(store, "d2", "d1").collect()}
    other = {"lost": "gained", "gained": "lost"}
    assert swapped == {(u, t, other[c], w, b) for u, t, c, w, b in found}


def test_lifetime_profiles_follow_a_new_key(spark, data_root):
    store = spark.createDataFrame(
        [
            ("IMb", "d1", ["IMb", None], [("a", 1), ("a", 2)]),
            ("IMb", "d2", ["IMb", "MCx"], [("a", 4), ("b", None)]),
            ("IMa", "d3", ["IMa"], [("a", 8)]),
            ("IMz", "d3", ["IMz"], [("a", 16)]),
        ],
        STORE,
    )
    # One event that carries both IMa and MCx joins the first two users.
    columns = read_events(spark, f"{data_root}/sf0.001").limit(1)
    blank = {c: F.lit("") for c in columns.columns if any(c.startswith(k) for k in ("imei", "mac", "idfa", "openudid", "androidid"))}
    log = columns.withColumns({**blank, "imei": F.lit("a"), "mac": F.lit("x")})
    found = {tuple(r) for r in profiles.lifetime_profiles(store, log).collect()}
    assert found == {("IMa", "a", 15, 3, "d1", "d3"), ("IMa", "b", 0, 1, "d2", "d2"), ("IMz", "a", 16, 1, "d3", "d3")}


def test_replays_are_charged_once(spark, data_root):
    one = read_events(spark, f"{data_root}/sf0.001").limit(1).withColumns(
        {**{c: F.lit(1) for c in ("iseffective", "isbilling", "isbid", "iswin", "adorderid", "advertisersid")},
         "winprice": F.lit(2000.0), "adpayment": F.lit(3000.0)}
    )
    nan = one.withColumn("winprice", F.lit(float("nan")))
    lost = one.withColumn("iswin", F.lit(0))
    log = one.unionByName(one).unionByName(one).unionByName(nan).unionByName(nan).unionByName(lost)
    assert [tuple(r) for r in reports.advertiser_billing(log).collect()] == [(1, 1, 2, 2.0, 6.0, 3, 9.0)]


def test_billing_covers_the_wins_of_the_funnel(spark, data_root):
    log = read_events(spark, f"{data_root}/sf0.01")
    billed = reports.advertiser_billing(log).agg(F.sum(F.col("wins") + F.col("replayed_wins"))).first()[0]
    assert billed == reports.region_report(log).agg(F.sum("wins")).first()[0]
    by_day = reports.request_day_report(log, "2026-12-01")
    assert by_day.agg(F.sum("impressions")).first() == reports.region_report(log).agg(F.sum("impressions")).first()
