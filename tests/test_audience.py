"""Audiences and events in order of time, against plain Python on the stored tables and on rows made up for the tests."""

from __future__ import annotations

import random
import time
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.functions.ids import ID_COLUMNS, first_device_id
from adlens.operators import attribution, audience, identity, overlap, profiles, segments, user_keys
from adlens.plans import attribution as attribution_jobs
from adlens.plans import audience as audience_jobs
from adlens.plans import deliveries
from adlens.plans import identity as identity_jobs
from adlens.plans.profiles import profile_inputs
from adlens.sources.deliveries import delivery_days, land_deliveries
from tests.bruteforce import UnionFind
from tests.oracle import assert_matches_sql

FIELDS = "advertisersid int, channelid string, requestdate string, requestmode int, imei string, adpayment double, sessionid string"


@pytest.fixture(scope="module")
def template(spark, data_root):
    """One event with every id blank, a win, to lay made-up fields over."""
    one = spark.read.parquet(f"{data_root}/sf0.001/ad_events.parquet").limit(1).collect()
    flags = {c: F.lit(1) for c in ("iseffective", "isbilling", "isbid", "iswin", "adorderid")}
    table = spark.createDataFrame(one, spark.read.parquet(f"{data_root}/sf0.001/ad_events.parquet").schema)
    return table.withColumns({**{c: F.lit("") for c, _ in ID_COLUMNS}, **flags})


def events(template, rows: list[tuple]):
    made_up = template.sparkSession.createDataFrame(rows, FIELDS)
    return made_up.crossJoin(template.drop(*made_up.columns)).select(*template.columns)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (audience_jobs.lookalike_audience, audience_jobs.LOOKALIKE_AUDIENCE_SQL),
        (audience_jobs.overlapping_audiences, audience_jobs.OVERLAPPING_AUDIENCES_SQL),
        (attribution_jobs.click_credit_by_channel, attribution_jobs.CLICK_CREDIT_BY_CHANNEL_SQL),
        (identity_jobs.identity_without_placeholders, identity_jobs.IDENTITY_WITHOUT_PLACEHOLDERS_SQL),
    ],
)
def test_jobs_match_sql(spark, data_root, job, sql):
    tables = f"{data_root}/sf0.001"
    assert_matches_sql(job(spark, tables), tables, sql)


def test_likeness_to_clickers(spark):
    weights = spark.createDataFrame(
        [("a", "x", 3), ("a", "y", 4), ("b", "x", 7), ("c", "x", 1), ("c", "z", 1), ("d", "z", 5), ("e", "y", 2)], "user_id string, tag string, weight long"
    )
    clickers = spark.createDataFrame([("a",), ("b",)], "user_id string")
    found = dict(map(tuple, audience.lookalike_scores(weights, clickers).collect()))
    # The mean of (0.6, 0.8) and (1, 0) is (0.8, 0.4).
    assert found == pytest.approx({"c": 0.8 / 2**0.5, "d": 0.0, "e": 0.4})
    assert {r["score"] for r in audience.lookalike_scores(weights, clickers.where("false")).collect()} == {0.0}


@pytest.mark.parametrize("broad", [0, 4, 12, 1000])
def test_overlap_with_broad_users(spark, broad):
    rng = random.Random(broad)
    tags = [f"t{i:02}" for i in range(40)]
    users = {f"u{i}": set(rng.sample(tags, rng.choice([1, 2, 3, 3, 8]))) for i in range(50)}
    users |= {"all": {*tags, "alone"}, "most": set(tags[:30]), "many": set(tags[10:25]), "own": {"own"}}
    audience_of = defaultdict(set)
    for user, carried in users.items():
        for tag in carried:
            audience_of[tag].add(user)
    want = set()
    for tag, own in audience_of.items():
        others = [(-len(own & them) / len(own | them), other) for other, them in audience_of.items() if other != tag and own & them]
        for rank, (similarity, other) in enumerate(sorted(others)[:5], 1):
            want.add((tag, rank, other, len(own), len(own & audience_of[other]), -similarity))
    rows = [(user, tag) for user, carried in users.items() for tag in carried for _ in range(rng.randrange(1, 3))]
    found = overlap.overlapping_audiences(spark.createDataFrame(rows, "user string, tag string"), 5, broad)
    assert {tuple(r) for r in found.collect()} == want


def test_overlap_of_tags_with_many_broad_users(spark):
    # Made-up users who each carry half of all tags, so that nearly every tag shares users with every other.
    carried = np.random.default_rng(7).random((150, 3000)) < 0.5
    rows = [(user, f"t{tag:04}") for user, tag in zip(*map(np.ndarray.tolist, np.nonzero(carried)))]
    start = time.monotonic()
    found = overlap.overlapping_audiences(spark.createDataFrame(rows, "user long, tag string"), 3).collect()
    assert time.monotonic() - start < 90
    both = carried.T.astype(int) @ carried.astype(int)
    users = both.diagonal().copy()
    similarity = both / (users[:, None] + users - both)
    np.fill_diagonal(similarity, -1)
    best = np.argsort(-similarity, axis=1, kind="stable")[:, :3]
    want = {(f"t{a:04}", rank, f"t{b:04}", int(users[a]), int(both[a, b])) for a in range(3000) for rank, b in enumerate(best[a], 1)}
    assert {tuple(r)[:5] for r in found} == want


def test_lists_of_common_tags_are_not_sent_to_blocks(spark):
    # Made-up users who all carry tags 0 to 3 and one tag of their own.
    lists = spark.range(300).selectExpr("array(0, 1, 2, 3, cast(id + 4 as int)) as tags")
    tags = spark.range(304).selectExpr("cast(id as int) as number", "if(id < 4, 300L, 1L) as users")
    rows = overlap._block_rows(lists, tags, np.arange(4), 304, 8)
    assert rows.where("counts is null and users is null").count() == 0
    shared = rows.where("tags[0] = 2 and counts is not null").selectExpr("posexplode(counts) as (other, n)").groupBy("other").sum("n")
    assert dict(map(tuple, shared.collect())) == dict.fromkeys(range(304), 1) | dict.fromkeys(range(4), 300)


def test_overlap_with_nulls_and_without_rows(spark):
    rows = [(None, "a"), (None, "b"), ("u", "a"), ("u", "a"), ("u", None), ("v", None), ("v", ""), ("v", "b")]
    carried = spark.createDataFrame(rows, "user string, tag string")
    found = {tuple(r) for r in overlap.overlapping_audiences(carried).collect()}
    assert found == {("", 1, "b", 1, 1, 0.5), ("b", 1, "", 2, 1, 0.5), ("b", 2, "a", 2, 1, 1 / 3), ("a", 1, "b", 2, 1, 1 / 3)}
    assert overlap.overlapping_audiences(carried.where("false")).count() == 0


def test_clicks_are_credited_to_the_last_view(template):
    rows = [
        (1, "tv", "2026-12-01 10:00:00", 2, "u", 0.0, ""),
        (1, "b", "2026-12-01 10:59:59", 2, "u", 0.0, ""),
        (1, "a", "2026-12-01 10:59:59", 2, "u", 0.0, ""),
        (1, "c", "2026-12-01 10:59:59", 3, "u", 0.0, ""),  # at the time of the views
        (1, "c", "2026-12-08 10:59:59", 3, "u", 0.0, ""),  # exactly seven days later
        (1, "c", "2026-12-08 11:00:00", 3, "u", 0.0, ""),  # too late
        (1, "c", "2026-12-01 10:00:00", 3, "v", 0.0, ""),  # another user
        (2, "c", "2026-12-01 11:00:00", 3, "u", 0.0, ""),  # another advertiser
        (1, "d", "2026-12-01", 3, "u", 0.0, ""),
        (1, "d", "2026-12-01 11:00:00", 3, "", 0.0, ""),
    ]
    found = {tuple(r) for r in attribution.click_credits(events(template, rows)).collect()}
    assert found == {(1, "tv", 1, 0, 0), (1, "b", 1, 0, 0), (1, "a", 1, 2, 0), (1, "c", 0, 0, 2), (1, "d", 0, 0, 2), (2, "c", 0, 0, 1)}


@pytest.mark.parametrize("cap", [1, 3])
def test_frequency_cap(template, cap):
    rng = random.Random(cap)
    start = datetime(2026, 12, 1)
    rows = []
    for k in range(400):
        when = start + timedelta(hours=rng.randrange(60), seconds=rng.choice([0, 0, 1]))
        rows.append((rng.randrange(2), "", str(when), 2, rng.choice("uuuv"), float(rng.randrange(1, 9) * 1000), str(k)))
    rows += [(0, "", "no time", 2, "u", 1000.0, "x"), (1, "", "2026-12-01 00:00:00", 2, "", 1000.0, "y"), rows[0]]
    kept, wins = defaultdict(list), defaultdict(list)
    for advertiser, _, when, _, user, paid, _ in sorted(set(rows), key=lambda r: (r[2], -r[5])):
        wins[advertiser].append(paid / 1000)
        times = kept[advertiser, user]
        if not user or when == "no time":
            wins[advertiser, "kept"].append(paid / 1000)
        elif sum(datetime.fromisoformat(when) - t < timedelta(hours=24) for t in times) < cap:
            times.append(datetime.fromisoformat(when))
            wins[advertiser, "kept"].append(paid / 1000)
    want = {(a, len(wins[a]), sum(wins[a]), len(wins[a, "kept"]), sum(wins[a, "kept"])) for a in (0, 1)}
    assert {tuple(r) for r in attribution.frequency_capped_billing(events(template, rows), cap).collect()} == want


def test_reach_over_any_days(spark, data_root, out_dir):
    log = spark.read.parquet(f"{data_root}/sf0.01/ad_events.parquet")
    views = log.where("requestmode = 2 and iseffective = 1").select("advertisersid", F.substring("requestdate", 1, 10).alias("day"), first_device_id().alias("user"))
    seen = defaultdict(list)
    for advertiser, day, user in views.where("try_cast(day as date) is not null").collect():
        seen[advertiser].append((day, user))

    def users(advertiser, first, last):
        return len({u for d, u in seen[advertiser] if first <= d <= last and u is not None})

    audience.store_audiences(log, out_dir)
    audience.store_audiences(log.where("requestdate like '2026-12-03%'"), out_dir)  # one day redone
    report = audience.reach_report(spark, out_dir).collect()
    assert len(report) == len({(a, d) for a, rows in seen.items() for d, _ in rows})
    for r in report:
        week = str((datetime.fromisoformat(r["day"]) - timedelta(days=6)).date())
        assert r["views"] == sum(d == r["day"] for d, _ in seen[r["advertisersid"]])
        for found, first in ((r["users_day"], r["day"]), (r["users_week"], week), (r["users_total"], "")):
            want = users(r["advertisersid"], first, r["day"])
            assert abs(found - want) <= max(2, 0.15 * want)
    for r in audience.reach_between(spark, out_dir, "2026-12-02", "2026-12-04").collect():
        want = users(r["advertisersid"], "2026-12-02", "2026-12-04")
        assert abs(r["users"] - want) <= max(2, 0.15 * want)


def test_ids_are_not_broadcast_to_follow_keys(spark, data_root, out_dir):
    landed = land_deliveries(spark.read.parquet(f"{data_root}/sf0.001/ad_log_lines.parquet"), [c for c, _ in ID_COLUMNS])
    day = delivery_days(landed)[0]
    user_keys.load_delivery(landed, out_dir, day)
    keys = user_keys._current_keys(spark.createDataFrame([("IM1",)], "id string"), out_dir, day)
    assert keys._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 3


def test_events_find_their_users_before_they_are_tagged(spark, data_root):
    inputs = profile_inputs(spark, f"{data_root}/sf0.001")
    users = identity.identity_components(inputs[0])
    for weights in (profiles.user_tag_weights(*inputs, users), segments.interests(*inputs, users)):
        after, tagged, _ = weights._jdf.queryExecution().executedPlan().toString().partition("Generate explode")
        assert tagged and after.count("Exchange hashpartitioning") == 1


def test_keys_followed_by_day(spark, data_root, out_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/ad_log_lines.parquet")
    landed = land_deliveries(lines, [c for c, _ in ID_COLUMNS])
    days = delivery_days(landed)[:5]
    linked, keys, want = UnionFind(), set(), set()
    for day in days:
        for (ids,) in identity.event_ids(landed.where(F.col("delivery_day") == day), ()).collect():
            for i in ids:
                linked.union(ids[0], i)
        want |= {(k, day, linked.find(k)) for k in keys if linked.find(k) != k}
        keys = set(linked.labels().values())
        user_keys.load_delivery(landed, out_dir, day)
    assert {tuple(r) for r in user_keys.key_changes(spark, out_dir).collect()} == want
    assert want
    user_keys.load_delivery(landed, out_dir, days[2])  # once more
    assert {tuple(r) for r in user_keys.key_changes(spark, out_dir).collect()} == want
    assert dict(map(tuple, user_keys.current_users(spark, out_dir).collect())) == linked.labels()
