"""Approximate distinct-user jobs (HyperLogLog sketches).

A user is an event's first device id; events without ids are ignored.
Estimates stay within a few percent (relative standard error about 1.6%).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import first_device_id
from adlens.functions.text import not_blank
from adlens.operators.apps import UNKNOWN_APP
from adlens.operators.lookups import bounded_broadcast
from adlens.sources.dictionaries import app_dictionary
from adlens.sources.tables import read_events, read_table

# log2 of the sketch size: 4096 registers.
SKETCH_LG_K = 12


def _with_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_events(spark, tables_dir)
    return log.withColumn("user", first_device_id()).where(F.col("user").isNotNull())


def approx_distinct_users_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per (province, city)."""
    return (
        _with_users(spark, tables_dir)
        .groupBy("provincename", "cityname")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user", SKETCH_LG_K)).alias("users"))
    )


def approx_distinct_users_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per resolved app name.

    Sketches are built per (logged name, app id) inside the scan, named with
    the dictionary, and merged per app name, so the events are never joined
    and users who use an app under two ids are not counted twice.
    """
    named = not_blank(F.col("appname"))
    sketches = (
        _with_users(spark, tables_dir)
        .groupBy(
            F.when(named, F.col("appname")).alias("logged_name"),
            F.when(~named, F.col("appid")).alias("lookup_id"),
        )
        .agg(F.hll_sketch_agg("user", SKETCH_LG_K).alias("sketch"))
    )
    apps = app_dictionary(read_table(spark, tables_dir, "app_dictionary")).select(
        F.col("appid").alias("lookup_id"), "appname"
    )
    resolved = sketches.join(bounded_broadcast(apps), "lookup_id", "left").select(
        F.coalesce("logged_name", "appname", F.lit(UNKNOWN_APP)).alias("app_name"), "sketch"
    )
    return resolved.groupBy("app_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users")
    )
