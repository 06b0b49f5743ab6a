"""The daily profile store: Parquet partitioned by day, one row per (user, day).

An upsert replaces only the given day's rows of the users in the batch.
Other users of that day and all other days survive. The merged day is
staged in a scratch folder first and then swapped in with a dynamic
partition overwrite, so the store is never read and overwritten at once,
and rerunning the same day gives the same store. One writer at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.profiles import merge_day
from adlens.session import scratch_path

STORE_SCHEMA = "user_id string, ids array<string>, tags array<struct<tag:string,weight:bigint>>, day string"
STORE_COLUMNS = ["user_id", "day", "ids", "tags"]


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The store's rows (``user_id, day, ids, tags``), or None when it does not exist."""
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(path).select(*STORE_COLUMNS)
    except AnalysisException:
        return None


def _write_days(df: DataFrame, path: str, mode: str) -> None:
    (
        df.select(*STORE_COLUMNS)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def create_store(rows: DataFrame, path: str) -> None:
    """Create a store holding ``rows``; fails if ``path`` exists."""
    _write_days(rows, path, "errorifexists")


def upsert_day(spark: SparkSession, new_rows: DataFrame, path: str, day: str) -> DataFrame:
    """Merge the day's new profile rows into the store at ``path`` and return the store."""
    new_rows = new_rows.select(*STORE_COLUMNS).where(F.col("day") == day)
    stored = read_store(spark, path)
    if stored is None:
        create_store(new_rows, path)
    else:
        staging = scratch_path(spark, "profile-day")
        _write_days(merge_day(stored, new_rows, day), staging, "errorifexists")
        staged = spark.read.schema(STORE_SCHEMA).parquet(staging)
        _write_days(staged, path, "overwrite")
    return read_store(spark, path)
