"""Locate and read the Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table. Column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ad event table (85 columns)."""
    return read_table(spark, tables_dir, "ad_events")
