"""Ingest of raw comma-separated ad log lines into the typed event table.

A raw line holds the 85 event fields in order, separated by commas with no
quoting, so a comma inside a value shifts the later fields. Lines with fewer
than 85 fields are rejected; extra fields are ignored. Text fields are kept
as they are; a numeric field that is empty or unreadable becomes 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.text import is_decimal_text, is_integer_text, parse_decimal, parse_integer
from adlens.schema import EVENT_FIELD_COUNT, EVENT_SCHEMA

FIELD_SEPARATOR = ","


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """Read raw log text files as ``file_name, line`` rows."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the line split at every comma, empty fields kept."""
    return lines.withColumn("fields", F.split(F.col("line"), FIELD_SEPARATOR, -1))


def _field(i: int):
    return F.col("fields")[i]


def typed_events(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The typed 85-column event table from ``line`` rows with enough fields, after the columns ``keep``."""
    cols = list(keep)
    for i, f in enumerate(EVENT_SCHEMA.fields):
        if isinstance(f.dataType, T.IntegerType):
            cols.append(parse_integer(_field(i)).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(parse_decimal(_field(i)).alias(f.name))
        else:
            cols.append(_field(i).alias(f.name))
    return with_fields(lines).where(F.size("fields") >= EVENT_FIELD_COUNT).select(*cols)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines with too few fields, with ``n_fields``; every other column kept."""
    return (
        with_fields(lines)
        .withColumn("n_fields", F.size("fields"))
        .where(F.col("n_fields") < EVENT_FIELD_COUNT)
        .drop("fields")
    )


def field_audit(lines: DataFrame) -> DataFrame:
    """Per numeric column: how many accepted lines hold an empty or unreadable field.

    One global aggregate (partial per task, then one tiny merge) counts all
    37 columns in a single pass; the counts are then turned into rows.
    """
    accepted = with_fields(lines).where(F.size("fields") >= EVENT_FIELD_COUNT)
    aggs, names = [], []
    for i, f in enumerate(EVENT_SCHEMA.fields):
        if isinstance(f.dataType, T.IntegerType):
            valid = is_integer_text(_field(i))
        elif isinstance(f.dataType, T.DoubleType):
            valid = is_decimal_text(_field(i))
        else:
            continue
        empty = _field(i) == F.lit("")
        aggs.append(F.count_if(empty).alias(f"e{i}"))
        aggs.append(F.count_if(~empty & ~valid).alias(f"b{i}"))
        names.append((i, f.name))
    counts = accepted.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"e{i}").alias("empty_fields"),
                F.col(f"b{i}").alias("bad_fields"),
            )
            for i, name in names
        ]
    )
    return counts.select(F.inline(rows))


def write_events(events: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the typed events as Snappy Parquet; by default fail if ``path`` exists."""
    events.write.mode(mode).option("compression", "snappy").parquet(path)
