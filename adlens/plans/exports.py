"""Export jobs: SQL over the log view, relational reporting tables and
partitioned JSON folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.sql import REGION_COUNT_SQL, query_log
from adlens.session import scratch_path
from adlens.sources.sinks import read_partitioned_json, write_jdbc, write_partitioned_json
from adlens.sources.tables import read_events

REPORT_TABLE = "procity"


def log_sql_query(spark: SparkSession, tables_dir: str, sql: str = REGION_COUNT_SQL) -> DataFrame:
    """Run caller-supplied SQL over the events exposed as the view ``log``."""
    return query_log(read_events(spark, tables_dir), sql)


def region_event_counts(
    spark: SparkSession,
    tables_dir: str,
    jdbc_url: str | None = None,
    table: str = REPORT_TABLE,
    mode: str = "append",
    properties: dict | None = None,
) -> DataFrame:
    """Events per province and city, queried through the ``log`` view.

    With ``jdbc_url`` the counts are also written to the relational table
    ``table``; the default mode appends, so a rerun adds the counts again.
    """
    counts = query_log(read_events(spark, tables_dir), REGION_COUNT_SQL)
    if jdbc_url:
        write_jdbc(counts, jdbc_url, table, mode, properties)
    return counts


def region_counts_json_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write per-province, per-city counts as JSON partitioned by province then city; read them back.

    A key that was '' or null reads back as null; such groups stay separate rows.
    """
    counts = query_log(read_events(spark, tables_dir), REGION_COUNT_SQL)
    path = out_dir or scratch_path(spark, "region-counts-json")
    write_partitioned_json(counts.select("ct", "provincename", "cityname"), path, ["provincename", "cityname"])
    back = read_partitioned_json(spark, path, "ct bigint, provincename string, cityname string")
    return back.select("provincename", "cityname", "ct")


# Reference SQL for the jobs above, over the input tables as views.

LOG_SQL_QUERY_SQL = "select provincename, cityname, count(*) as ct from ad_events group by provincename, cityname"
REGION_EVENT_COUNTS_SQL = LOG_SQL_QUERY_SQL
REGION_COUNTS_JSON_EXPORT_SQL = """select nullif(provincename, '') as provincename, nullif(cityname, '') as cityname, count(*) as ct
from ad_events group by provincename, cityname"""
