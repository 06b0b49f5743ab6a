"""Jobs over raw log files as they are delivered, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.ids import ID_COLUMNS
from adlens.operators import restatement, user_keys
from adlens.operators.funnel import MEASURE_INPUTS
from adlens.plans.ingest import typed_fields_sql
from adlens.plans.sql_fragments import measure_sums_sql
from adlens.session import scratch_path
from adlens.sources.deliveries import delivery_days, land_deliveries
from adlens.sources.tables import read_table


def late_log_restatement(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Load each delivery day in turn; return every version of each request day's funnel totals.

    With ``store_path`` the deliveries are added to the store there.
    """
    store_path = store_path or scratch_path(spark, "restated-totals")
    landed = land_deliveries(read_table(spark, tables_dir, "ad_log_lines"), restatement.INPUTS)
    for day in delivery_days(landed):
        restatement.load_delivery(landed, store_path, day)
    return restatement.restated_totals(spark, store_path)


def user_key_changes(spark: SparkSession, tables_dir: str, state_path: str | None = None) -> DataFrame:
    """Load each delivery day in turn; return the user keys that a later day replaced, with their successors.

    With ``state_path`` the days are added to the links stored there.
    """
    state_path = state_path or scratch_path(spark, "user-keys")
    landed = land_deliveries(read_table(spark, tables_dir, "ad_log_lines"), [column for column, _ in ID_COLUMNS])
    for day in delivery_days(landed):
        user_keys.load_delivery(landed, state_path, day)
    return user_keys.key_changes(spark, state_path)


# Reference SQL for the jobs above, over the input tables as views.

DELIVERED_LINES_SQL = f"""select case when strpos(file_name, 'dt=') > 0
    then substr(file_name, strpos(file_name, 'dt=') + 3, 10) else '' end as delivery_day,
  file_name, line_no, {typed_fields_sql(["requestdate", *MEASURE_INPUTS])}
from (select *, string_split(line, ',') as f from ad_log_lines) where len(f) >= 85"""

LATE_LOG_RESTATEMENT_SQL = f"""with lines as ({DELIVERED_LINES_SQL}),
  days as (select distinct substr(requestdate, 1, 10) as request_day, delivery_day as version from lines)
select d.request_day, d.version as delivery_day, count(*) as n_lines, {measure_sums_sql("regional")}
from days d join lines l on substr(l.requestdate, 1, 10) = d.request_day and l.delivery_day <= d.version
group by all"""
