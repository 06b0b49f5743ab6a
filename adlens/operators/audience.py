"""Audiences: users who resemble clickers, and how many users an advertiser reaches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions.ids import first_device_id
from adlens.functions.times import real_day
from adlens.operators.funnel import measure_conditions
from adlens.operators.lookups import bounded_broadcast
from adlens.session import materialize
from adlens.sources.parts import read_parts, write_parts


def clicking_users(log: DataFrame, components: DataFrame) -> DataFrame:
    """``user_id`` of each user (``components``: ``id, user_id``) with an effective click."""
    clicks = log.where(measure_conditions("strict")["clicks"])
    ids = clicks.select(first_device_id().alias("id")).where("id is not null").distinct()
    return ids.join(components, "id").select("user_id").distinct()


def lookalike_scores(weights: DataFrame, clickers: DataFrame) -> DataFrame:
    """``user_id, score`` of every user in ``weights`` (``user_id, tag, weight``) who is no clicker.

    The score is the mean cosine similarity to all clickers. Users are never
    paired: that mean equals one product with the mean of the clickers' vectors, each scaled
    to length 1. The mean has one row per tag.
    """
    weights = materialize(weights.select("user_id", "tag", F.col("weight").cast("double").alias("weight")), "tag-weights")
    clickers = materialize(clickers, "clickers")
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    clicked = weights.join(bounded_broadcast(clickers), "user_id", "left_semi")
    lengths = clicked.groupBy("user_id").agg(length.alias("length"))
    count = max(clickers.count(), 1)
    mean = (
        clicked.join(bounded_broadcast(lengths), "user_id")
        .groupBy("tag")
        .agg((F.sum(F.col("weight") / F.col("length")) / count).alias("mean"))
    )
    rest = weights.join(bounded_broadcast(clickers), "user_id", "left_anti").join(
        bounded_broadcast(materialize(mean, "mean-clicker")), "tag", "left"
    )
    alike = F.coalesce(F.sum(F.col("weight") * F.col("mean")), F.lit(0.0)) / length
    return rest.groupBy("user_id").agg(F.least(alike, F.lit(1.0)).alias("score"))


_SUMMARY = "advertisersid int, views long, users binary"


def daily_audiences(log: DataFrame) -> DataFrame:
    """One summary per advertiser and day (``part``): effective views, and a sketch of the users who had them."""
    views = log.where(measure_conditions("strict")["impressions"]).withColumn("part", real_day(F.col("requestdate")))
    return (
        views.where("part is not null")
        .groupBy("advertisersid", "part")
        .agg(F.count("*").alias("views"), F.hll_sketch_agg(first_device_id()).alias("users"))
        .select("advertisersid", "views", "users", "part")
    )


def store_audiences(log: DataFrame, store_path: str) -> None:
    """Summarise the days found in ``log`` into the store; other stored days stay as they are."""
    summaries = materialize(daily_audiences(log), "daily-audiences")
    write_parts(summaries, store_path, [row[0] for row in summaries.select("part").distinct().collect()])


def reach_between(spark: SparkSession, store_path: str, first_day: str, last_day: str) -> DataFrame:
    """``advertisersid, views, users`` over any range of stored days, both included."""
    days = read_parts(spark, store_path, _SUMMARY, first_day, last_day)
    users = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return days.groupBy("advertisersid").agg(F.sum("views").alias("views"), users.alias("users"))


def reach_report(spark: SparkSession, store_path: str) -> DataFrame:
    """Users per advertiser and stored day: on that day, in the seven days up to it, and on all days up to it."""
    days = read_parts(spark, store_path, _SUMMARY).withColumn("at", F.unix_date(F.col("part").cast("date")))
    up_to = Window.partitionBy("advertisersid").orderBy("at")

    def users(first: int) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("users").over(up_to.rangeBetween(first, Window.currentRow)))

    return days.select(
        "advertisersid",
        F.col("part").alias("day"),
        "views",
        F.hll_sketch_estimate("users").alias("users_day"),
        users(-6).alias("users_week"),
        users(Window.unboundedPreceding).alias("users_total"),
    )
