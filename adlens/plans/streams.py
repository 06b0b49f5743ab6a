"""Streaming jobs run to completion over the events available now.

Each job reads its table as a file stream, processes every file not yet
recorded in its checkpoint, stops, and returns the table it maintains.
Run again with the same folders, it picks up only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.plans.deliveries import DELIVERED_LINES_SQL
from adlens.plans.sql_fragments import measures_sql
from adlens.session import scratch_path
from adlens.streaming import hourly_funnel, region_funnel
from adlens.streaming import identity as stream_identity
from adlens.streaming.sources import event_stream, line_stream

# Patterns that name the table both as a single file and as a folder of files.
EVENTS_TABLE = "{ad_events}.parquet"
LINES_TABLE = "{ad_log_lines}.parquet"


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_region_funnel(
    spark: SparkSession,
    tables_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Keep the province and city funnel current over the event stream; return the report."""
    table_path = table_path or scratch_path(spark, "region-funnel-table")
    checkpoint_path = checkpoint_path or scratch_path(spark, "region-funnel-checkpoint")
    events = event_stream(spark, f"{tables_dir}/{EVENTS_TABLE}")
    _finish(region_funnel.start_region_funnel(events, table_path, checkpoint_path))
    return region_funnel.read_region_funnel(spark, table_path)


def stream_identity_components(
    spark: SparkSession,
    tables_dir: str,
    state_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Merge device-id components as events stream in; return the current labels."""
    state_path = state_path or scratch_path(spark, "identity-labels")
    checkpoint_path = checkpoint_path or scratch_path(spark, "identity-checkpoint")
    events = event_stream(spark, f"{tables_dir}/{EVENTS_TABLE}")
    _finish(stream_identity.start_identity_components(events, state_path, checkpoint_path))
    return stream_identity.read_labels(spark, state_path)


def stream_hourly_funnel(
    spark: SparkSession,
    tables_dir: str,
    table_path: str | None = None,
    checkpoint_path: str | None = None,
    delay_days: int = hourly_funnel.DELAY_DAYS,
) -> DataFrame:
    """Keep the funnel per hour over the stream of raw log lines, late lines apart; return all hours."""
    table_path = table_path or scratch_path(spark, "hourly-funnel-table")
    checkpoint_path = checkpoint_path or scratch_path(spark, "hourly-funnel-checkpoint")
    lines = line_stream(spark, f"{tables_dir}/{LINES_TABLE}")
    _finish(hourly_funnel.start_hourly_funnel(lines, table_path, checkpoint_path, delay_days))
    return hourly_funnel.read_hourly_funnel(spark, table_path)


# Reference SQL for the hourly funnel, over the input tables as views.

_REAL_DAY = "regexp_matches({0}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') and try_cast({0} as date) is not null"
_MEASURES = measures_sql("regional")
_HOUR_MEASURES = ", ".join(
    f"coalesce(cast(sum(cast({sql} as int)) filter (not late) as bigint), 0) as {name}" if name not in ("win_amount", "payment_amount")
    else f"coalesce(sum({sql}) filter (not late), 0.0) as {name}"
    for name, sql in _MEASURES.items()
)
STREAM_HOURLY_FUNNEL_SQL = f"""with lines as ({DELIVERED_LINES_SQL}),
  hours as (select *, case when regexp_matches(requestdate, '^.{{10}} [0-2][0-9]:[0-5][0-9]:[0-5][0-9]$')
      and {_REAL_DAY.format("substr(requestdate, 1, 10)")} and substr(requestdate, 12, 2) < '24'
      then substr(requestdate, 1, 13) else 'undated' end as hour from lines),
  dated as (select *, hour <> 'undated' and not coalesce({_REAL_DAY.format("delivery_day")}
      and try_cast(delivery_day as date) <= try_cast(substr(hour, 1, 10) as date) + {hourly_funnel.DELAY_DAYS}, false) as late from hours)
select hour, count(*) filter (not late) as n_lines, {_HOUR_MEASURES}, count(*) filter (late) as late_lines
from dated group by hour"""
