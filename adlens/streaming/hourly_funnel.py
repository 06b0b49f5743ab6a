"""The funnel per hour of request, kept while raw log files stream in.

An hour takes in lines until a fixed delay after its day has passed; lines delivered later are
late. They are counted apart and set aside in a table of their own. Whether a line is late
follows from its own two dates, so neither the cutting into micro-batches nor
a restart changes the result.

Each micro-batch adds its lines to the totals of the hours that are still open and writes
these totals once. Hours that the newest delivery closes are written a last time and
leave the running state, which so holds the last few days' hours only. A batch replayed after a failure
replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.text import flag
from adlens.functions.times import is_real_time, real_day
from adlens.operators.funnel import COUNT_MEASURES, MEASURE_INPUTS, MEASURES, measure_aggregates, measure_conditions
from adlens.session import materialize
from adlens.sources.deliveries import DELIVERY_DAY, delivery_day
from adlens.sources.parts import latest_writes, read_parts, write_parts
from adlens.sources.raw_log import typed_events
from adlens.streaming.sources import run

UNDATED = "undated"
DELAY_DAYS = 1
LINE_COLUMNS = ["file_name", "line_no", "line"]
_COUNTS = ["n_lines", *COUNT_MEASURES, "late_lines"]
_AMOUNTS = MEASURES[len(COUNT_MEASURES) :]
_SCHEMA = ", ".join(["hour string", *(f"{c} long" for c in _COUNTS), *(f"{a} double" for a in _AMOUNTS), "open boolean"])


def request_hour() -> Column:
    """The hour of ``requestdate`` as ``yyyy-MM-dd HH``, or 'undated' if that is no real time."""
    date = F.col("requestdate")
    return F.when(is_real_time(date), F.substring(date, 1, 13)).otherwise(UNDATED)


def _closes_before(delivered: Column, delay_days: int) -> Column:
    """Whether the hour takes in no lines delivered on the day ``delivered``, which is null if no real date."""
    last = F.date_add(F.to_date(F.substring("hour", 1, 10)), delay_days)
    return F.when(F.col("hour") != UNDATED, delivered.isNull() | flag(delivered.cast("date") > last)).otherwise(False)


def with_lateness(lines: DataFrame, delay_days: int = DELAY_DAYS) -> DataFrame:
    """Lines with enough fields, with what the funnel reads, their ``hour`` and whether they are ``late``."""
    events = typed_events(lines.withColumn(DELIVERY_DAY, delivery_day()), keep=[*LINE_COLUMNS, DELIVERY_DAY])
    hours = events.select(*LINE_COLUMNS, DELIVERY_DAY, request_hour().alias("hour"), *MEASURE_INPUTS)
    whole = F.when(F.length(DELIVERY_DAY) == 10, real_day(F.col(DELIVERY_DAY)))
    return hours.withColumn("delivered", whole).withColumn("late", _closes_before(F.col("delivered"), delay_days))


def _batch_totals(lines: DataFrame) -> DataFrame:
    """Totals per hour of the lines that are not late, the number of late ones, and the newest delivery."""
    on_time = ~F.col("late")
    counted = {m: F.when(on_time, c) for m, c in measure_conditions("regional").items()}
    sums = measure_aggregates(counted)
    return lines.groupBy("hour").agg(
        F.count_if(on_time).alias("n_lines"), *sums, F.count_if("late").alias("late_lines"), F.max("delivered").alias("newest")
    )


def _added(totals: DataFrame) -> DataFrame:
    return totals.groupBy("hour").agg(
        *(F.sum(c).alias(c) for c in _COUNTS), *(F.coalesce(F.sum(a), F.lit(0.0)).alias(a) for a in _AMOUNTS)
    )


def _part(batch_id: int) -> str:
    return f"{batch_id:012d}"


def add_batch(lines: DataFrame, table_path: str, batch_id: int, delay_days: int = DELAY_DAYS) -> None:
    """Add the lines of micro-batch ``batch_id`` to the open hours and set its late lines aside."""
    spark, part = lines.sparkSession, _part(batch_id)
    known = with_lateness(lines, delay_days)
    late = known.where("late").select(*LINE_COLUMNS, "hour", F.lit(part).alias("part"))
    write_parts(late, f"{table_path}/late", [part])

    new = materialize(_batch_totals(known), "batch-hours")
    newest = new.agg(F.max("newest")).first()[0]
    earlier = [p for p in latest_writes(spark, f"{table_path}/hours") if p < part]
    totals = new.drop("newest")
    if earlier:
        state = read_parts(spark, f"{table_path}/hours", _SCHEMA, first=max(earlier), last=max(earlier)).where("open")
        totals = totals.unionByName(state.drop("open", "part"))
    closed = _closes_before(F.lit(newest), delay_days) if newest else F.lit(False)
    merged = _added(totals).withColumn("open", ~closed).withColumn("part", F.lit(part))
    # Added up by many tasks before one task gathers the few rows.
    write_parts(materialize(merged, "batch-totals").coalesce(1), f"{table_path}/hours", [part])


def start_hourly_funnel(
    lines: DataFrame,
    table_path: str,
    checkpoint_path: str,
    delay_days: int = DELAY_DAYS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the hourly funnel over ``lines`` (a streaming DataFrame of raw log lines)."""
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: add_batch(batch, table_path, batch_id, delay_days))
    return run(writer.option("checkpointLocation", checkpoint_path), available_now, processing_time)


def read_hourly_funnel(spark: SparkSession, table_path: str) -> DataFrame:
    """The current totals of every hour: those closed so far and those still open."""
    last = max(latest_writes(spark, f"{table_path}/hours"), default="")
    hours = read_parts(spark, f"{table_path}/hours", _SCHEMA)
    return _added(hours.where(~F.col("open") | (F.col("part") == last))).select("hour", "n_lines", *MEASURES, "late_lines")


def read_late_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """The lines set aside, each with the ``hour`` that it came too late for."""
    return read_parts(spark, f"{table_path}/late", "file_name string, line_no long, line string, hour string").drop("part")
