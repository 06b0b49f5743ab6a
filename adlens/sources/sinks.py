"""Sinks: headerless text reports, relational tables and partitioned JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.funnel import MEASURES
from adlens.session import materialize


def _text(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def report_lines(report: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Render a report as ``value`` lines: the key, then the measures, comma separated.

    A composite key is written as ``(k1,k2)``; null prints as ``null``. Every
    measure is printed as a double (``3.0``, ``1.0E7``), the format readers of
    these text reports expect.
    """
    key = _text(keys[0]) if len(keys) == 1 else F.concat(
        F.lit("("), F.concat_ws(",", *[_text(k) for k in keys]), F.lit(")")
    )
    values = [F.col(m).cast("double").cast("string") for m in measures]
    return report.select(F.concat_ws(",", key, *values).alias("value"))


def write_report_text(report: DataFrame, keys: Sequence[str], path: str, mode: str = "errorifexists") -> None:
    """Write the report as headerless comma-separated text files under ``path``."""
    report_lines(report, keys).write.mode(mode).text(path)


def report_with_text(report: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Materialize a report once, write its text form to ``path`` and return it."""
    report = materialize(report, "report")
    write_report_text(report, keys, path)
    return report


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Write ``df`` into a relational table. The default mode appends, so a rerun adds the rows again."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


def write_partitioned_json(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists") -> None:
    """Write JSON files in one folder per value of each ``by`` column, in order.

    Rows are first grouped by the folder columns so each folder gets its
    files from one task instead of a small file from every task.
    """
    df.repartition(*by).write.mode(mode).partitionBy(*by).json(path)


def read_partitioned_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a partitioned JSON folder back with a fixed schema.

    The schema names the partition columns too, so their values keep their
    declared types instead of being guessed from folder names. A partition
    value that was '' or null reads back as null.
    """
    return spark.read.schema(schema).json(path)
