"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import EVENT_SCHEMA


def event_stream(
    spark: SparkSession, source_dir: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Typed events arriving as Parquet files in ``source_dir`` whose names match ``pattern``.

    Each file is read once; the checkpoint of the query using the stream
    records which files it has consumed.
    """
    reader = spark.readStream.schema(EVENT_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log lines (``file_name, line_no, line``) arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema("file_name string, line_no long, line string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run(writer, available_now: bool = True, processing_time: str | None = None):
    """Start a stream writer: drain what is available and stop, or run on a timer."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
