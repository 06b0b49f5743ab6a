"""Results stay whole and equal when one key holds a third of all rows and
joins run as shuffle joins split for skew."""

import pytest
from pyspark.sql import functions as F

from adlens.operators import identity as I
from adlens.operators import lookups
from adlens.operators.apps import resolve_app_names
from adlens.operators.graph import large_star, small_star
from adlens.operators.tags import filter_keywords
from adlens.operators import profiles as P
from adlens.operators import reports as R
from adlens.sources.dictionaries import app_dictionary, stop_words
from tests import bruteforce
from tests.oracle import assert_same_rows

PLACEHOLDER_IMEI = "000000000000000"

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def hot_log(spark, data_root):
    """sf0.01 events plus as many again at half their count, all on one place, app and IMEI."""
    log = spark.read.parquet(f"{data_root}/sf0.01/ad_events.parquet")
    hot = log.limit(1900).withColumns(
        {"provincename": F.lit("HOT"), "cityname": F.lit("HOT"), "appid": F.lit("hotapp"),
         "appname": F.lit(""), "imei": F.lit(PLACEHOLDER_IMEI)}
    )
    return log.unionByName(hot)


@pytest.fixture
def skewed_shuffles(spark, monkeypatch):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    monkeypatch.setattr(lookups, "BROADCAST_ROW_LIMIT", 0)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _side(spark, data_root):
    d = f"{data_root}/sf0.01"
    return (
        app_dictionary(spark.read.parquet(f"{d}/app_dictionary.parquet")),
        stop_words(spark.read.parquet(f"{d}/stop_words.parquet")),
        spark.read.parquet(f"{d}/area_cache.parquet"),
    )




def test_skew_split_joins_give_the_same_results(spark, data_root, hot_log, skewed_shuffles):
    apps, stop, cache = _side(spark, data_root)
    ids_per_row = [r.ids for r in I.event_ids(hot_log, ()).collect()]
    uf = bruteforce.UnionFind()
    for ids in ids_per_row:
        for i in ids:
            uf.union(ids[0], i)
    comps = I.identity_components(hot_log)
    assert sorted(map(tuple, comps.collect())) == sorted(uf.labels().items())
    skewed = {
        "region": R.region_report(hot_log).collect(),
        "app": R.app_report(hot_log, apps).collect(),
        "weights": P.user_tag_weights(hot_log, apps, stop, cache, comps).collect(),
    }
    assert "broadcast" not in P.user_tag_weights(hot_log, apps, stop, cache, comps)._jdf.queryExecution().analyzed().toString().lower()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    lookups.BROADCAST_ROW_LIMIT = 2_000_000
    try:
        normal = {
            "region": R.region_report(hot_log).collect(),
            "app": R.app_report(hot_log, apps).collect(),
            "weights": P.user_tag_weights(hot_log, apps, stop, cache).collect(),
        }
    finally:
        lookups.BROADCAST_ROW_LIMIT = 0
    for k in skewed:
        assert_same_rows(skewed[k], normal[k], k)


def _plan_after_run(df) -> str:
    """The plan that adaptive execution settled on."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString()


def test_hot_keys_are_split_past_the_broadcast_bound(spark, data_root, hot_log, skewed_shuffles):
    apps, stop, _ = _side(spark, data_root)
    hot = hot_log.repartition(8)
    assert "skew=true" in _plan_after_run(resolve_app_names(hot.select("sessionid", "appid", "appname"), apps))
    words = hot.withColumn("keywords", F.lit("hotword|rare"))
    assert "skew=true" in _plan_after_run(filter_keywords(words, stop))


def test_hub_vertex_is_split_in_both_star_steps(spark, skewed_shuffles):
    # A made-up graph in which one hub holds most edges, as a parent and as a child.
    pairs = [(n, 500_000) for n in range(500_001, 520_000)] + [(500_000, n) for n in range(20_000)] + [(n + 1, n) for n in range(900_000, 903_000)]
    edges = spark.createDataFrame(pairs, "child long, parent long").repartition(8)
    assert "skew=true" in _plan_after_run(large_star(edges))
    assert "skew=true" in _plan_after_run(small_star(edges))
