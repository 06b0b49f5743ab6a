"""Funnel totals per request day, restated as late log files arrive.

A delivery day's files hold events of that day and late ones of earlier days. Loading a
delivery day stores, for each request day that it touches, what the delivery
adds. The totals of a request day as of any delivery day are the sum of what was added up to
then. So a load neither reads nor changes other deliveries, every
earlier version of a day stays readable, and loading a delivery again replaces
its own share only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.operators.funnel import COUNT_MEASURES, MEASURE_INPUTS, MEASURES, measure_aggregates, measure_conditions
from adlens.sources.deliveries import DELIVERY_DAY
from adlens.sources.parts import read_parts, write_parts

# Event columns that a load reads.
INPUTS = ["requestdate", *MEASURE_INPUTS]
_TOTALS = ["n_lines", *MEASURES]
_SCHEMA = ", ".join(["request_day string", *(f"{m} {'double' if m in MEASURES and m not in COUNT_MEASURES else 'long'}" for m in _TOTALS)])


def load_delivery(events: DataFrame, store_path: str, day: str) -> None:
    """Store what delivery day ``day`` of ``events`` adds to each request day."""
    added = (
        events.where(F.col(DELIVERY_DAY) == day)
        .groupBy(F.substring("requestdate", 1, 10).alias("request_day"))
        .agg(F.count("*").alias("n_lines"), *measure_aggregates(measure_conditions("regional")))
    )
    write_parts(added.withColumn("part", F.lit(day)), store_path, [day])


def restated_totals(spark: SparkSession, store_path: str, as_of: str | None = None) -> DataFrame:
    """One row per version: a request day's totals after each delivery day that touched it.

    With ``as_of``, only deliveries up to that day count.
    """
    so_far = Window.partitionBy("request_day").orderBy(DELIVERY_DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = read_parts(spark, store_path, _SCHEMA, last=as_of).withColumnRenamed("part", DELIVERY_DAY)
    return added.select("request_day", DELIVERY_DAY, *(F.sum(m).over(so_far).alias(m) for m in _TOTALS))
