"""Click prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.click_model import click_scores
from adlens.sources.tables import read_events


def click_prediction(spark: SparkSession, tables_dir: str, day: str = "2026-12-07") -> DataFrame:
    """The chance of a click for each ad shown on ``day``, learned from all earlier days."""
    return click_scores(read_events(spark, tables_dir), day)
