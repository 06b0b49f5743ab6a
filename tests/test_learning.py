"""Click prediction and user segments, against plain versions on the stored tables and on rows made up for the tests."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.operators import click_model, identity, segments
from adlens.operators.tags import event_tags
from adlens.plans import audience, clicks
from adlens.plans.profiles import profile_inputs
from adlens.sources.tables import read_events


def log_loss(rows, score) -> float:
    return -sum(math.log(score(r) if r.clicked else 1 - score(r)) for r in rows) / len(rows)


def auc(rows, score) -> float:
    """The chance that a click scores above a view, ties counting half."""
    by_score = defaultdict(lambda: [0, 0])
    for r in rows:
        by_score[score(r)][r.clicked] += 1
    below = wins = 0
    for _, (views, hits) in sorted(by_score.items()):
        wins += hits * (below + views / 2)
        below += views
    return wins / below / sum(hits for _, hits in by_score.values())


@pytest.fixture(scope="module")
def made_up_log(spark, data_root):
    """Twelve thousand made-up views and clicks on five days. Columns are drawn at random; ``draw`` decides clicks."""

    def pick(column: str, values: int):
        return F.pmod(F.xxhash64("id", F.lit(column)), F.lit(values)).cast("string")

    kinds = {c: 2500 if c in ("appid", "advertisersid") else 12 for c in click_model.COLUMNS}
    rows = spark.range(15000).select(
        "id", F.col("id").cast("string").alias("sessionid"), F.lit(1).alias("iseffective"),
        F.format_string("2026-12-0%d %02d:00:00", F.col("id") % 5 + 1, F.pmod(F.xxhash64("id"), F.lit(24))).alias("requestdate"),
        (F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1000)) / 1000).alias("draw"),
        *[pick(c, n).alias(c) for c, n in kinds.items()],
    )
    others = [c for c in read_events(spark, f"{data_root}/sf0.001").columns if c not in rows.columns and c != "requestmode"]
    return rows.select("*", *[F.lit(1).alias(c) for c in others])


@pytest.mark.parametrize("deciding", ["cityname", "mediatype", "hour"])
def test_a_column_that_decides_clicks_is_found(made_up_log, deciding):
    value = F.substring("requestdate", 12, 2) if deciding == "hour" else F.col(deciding)
    chance = 0.1 + value.cast("int") % 4 * 0.15
    log = made_up_log.withColumn("requestmode", F.when(F.col("draw") < chance, 3).otherwise(2))
    rows = click_model.click_scores(log, "2026-12-05").join(log.select("sessionid", chance.alias("chance")), "sessionid").collect()
    assert len(rows) == 3000
    assert auc(rows, lambda r: r.score) > auc(rows, lambda r: r.chance) - 0.05
    assert log_loss(rows, lambda r: r.score) < 1.02 * log_loss(rows, lambda r: r.chance)


def test_chance_clicks_score_near_their_share(made_up_log):
    log = made_up_log.withColumn("requestmode", F.when(F.col("draw") < 0.3, 3).otherwise(2))
    rows = click_model.click_scores(log, "2026-12-05").collect()
    assert log_loss(rows, lambda r: r.score) < 1.02 * log_loss(rows, lambda r: 0.3)


def test_scores_without_both_views_and_clicks(made_up_log):
    views = made_up_log.withColumn("requestmode", F.lit(2)).where("id < 100")
    assert {r.score for r in click_model.click_scores(views, "2026-12-01").collect()} == {0.5}
    assert {r.score for r in click_model.click_scores(views, "2026-12-02").collect()} == {1 / 22}
    assert click_model.click_scores(views, "2026-12-09").count() == 0


def test_click_prediction_covers_the_day(spark, data_root):
    tables = f"{data_root}/sf0.01"
    day = read_events(spark, tables).where("iseffective = 1 and requestmode in (2, 3) and substring(requestdate, 1, 10) = '2026-12-06'")
    found = clicks.click_prediction(spark, tables, "2026-12-06")
    assert found.columns == ["sessionid", "clicked", "score"]
    expected = Counter((r.sessionid, r.requestmode == 3) for r in day.select("sessionid", "requestmode").collect())
    rows = found.collect()
    assert Counter((r.sessionid, r.clicked) for r in rows) == expected
    assert all(0 < r.score < 1 for r in rows)


def plain_interests(spark, tables: str) -> dict[str, Counter]:
    """Tags per user, event by event."""
    log, *side = profile_inputs(spark, tables)
    users = {r.id: r.user_id for r in identity.components_without_placeholders(log).collect()}
    numbered = spark.createDataFrame(log.toPandas().reset_index(names="row"), "row long, " + log.schema.simpleString()[7:-1])
    tags = {user: Counter() for user in users.values() if user}
    owners = {}
    for r in identity.event_ids(numbered, ["row"]).collect():
        owners[r.row] = next((users[i] for i in r.ids if users[i]), None)
    for r in event_tags(numbered, *side, keys=["row"]).collect():
        if owners[r.row]:
            tags[owners[r.row]][r.tag] += 1
    return tags


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def plain_k_means(points: np.ndarray, k: int, seed: int) -> float:
    """Sum of squared distances once k-means from random points no longer moves."""
    centres = points[np.random.default_rng(seed).choice(len(points), k, replace=False)]
    label = None
    while True:
        squares = squared_distances(points, centres)
        if label is not None and (squares.argmin(1) == label).all():
            return squares.min(1).sum()
        label = squares.argmin(1)
        centres = np.array([points[label == i].mean(0) if (label == i).any() else centres[i] for i in range(k)])


def test_user_segments_are_as_tight_as_plain_k_means(spark, data_root):
    tables = f"{data_root}/sf0.01"
    tags = plain_interests(spark, tables)
    found = {r.user_id: r for r in audience.user_segments(spark, tables).collect()}
    assert found.keys() == tags.keys()
    column = {tag: i for i, tag in enumerate(sorted(set().union(*tags.values())))}
    users = sorted(tags)
    points = np.zeros((len(users), len(column)))
    for i, user in enumerate(users):
        for tag, n in tags[user].items():
            points[i, column[tag]] = n
    points /= np.maximum(np.linalg.norm(points, axis=1), 1)[:, None]
    label = np.array([found[user].segment for user in users])
    assert set(label) == set(range(8))
    squares = squared_distances(points, np.array([points[label == i].mean(0) for i in range(8)]))
    own = squares[np.arange(len(users)), label]
    assert np.allclose(np.sqrt(own), [found[user].distance for user in users], atol=1e-6)
    assert (squares.min(1) < own - 1e-9).mean() <= 0.01
    assert own.sum() <= 1.05 * min(plain_k_means(points, 8, seed) for seed in range(10))


def segments_of(spark, rows, k):
    table = spark.createDataFrame(rows, "user_id string, tag string, weight long")
    return {r.user_id: (r.segment, r.distance) for r in segments.user_segments(table, k).collect()}


def test_equal_users_share_a_segment_and_none_stays_empty(spark):
    # Nine made-up kinds of users, one of them very common; kind 8 has no tags.
    rows = []
    for user in range(120):
        kind = user % 9 if user < 27 else 0
        rows.append((f"u{user}", None, None))
        if kind < 8:
            rows += [(f"u{user}", f"t{kind}", 3 * (user + 1)), (f"u{user}", "all", user + 1)]
    for k in (3, 8, 9, 12):
        found = segments_of(spark, rows, k)
        assert len(found) == 120
        kinds = {(user % 9 if user < 27 else 0, found[f"u{user}"][0]) for user in range(120)}
        assert len(kinds) == 9
        assert len({segment for _, segment in kinds}) == min(k, 9)
        if k >= 9:
            assert max(distance for _, distance in found.values()) < 1e-6


def test_no_users(spark):
    assert segments_of(spark, [], 8) == {}
