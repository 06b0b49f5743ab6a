"""Funnel report jobs over the event table.

Each single-dimension report reads only the key and measure columns of the
events, aggregates partially inside the scan tasks and shuffles one row per
key and task. The text-report jobs also write the legacy headerless text
form of the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import reports
from adlens.operators.funnel import event_measures, funnel_report
from adlens.functions.labels import device_label, media_label, os_label
from adlens.plans.sql_fragments import (
    app_dictionary_sql,
    device_label_sql,
    measure_sums_sql,
    measures_sql,
    media_label_sql,
    not_blank_sql,
    os_label_sql,
)
from adlens.session import scratch_path
from adlens.sources.dictionaries import app_dictionary
from adlens.sources.sinks import report_with_text
from adlens.sources.tables import read_events, read_table


def _with_text(spark: SparkSession, report: DataFrame, keys: list[str], name: str, report_dir: str | None) -> DataFrame:
    return report_with_text(report, keys, report_dir or scratch_path(spark, name))


def region_funnel_report(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Funnel per (provincename, cityname), regional rules; also written as text."""
    report = reports.region_report(read_events(spark, tables_dir))
    return _with_text(spark, report, ["provincename", "cityname"], "region-funnel-report", report_dir)


def funnel_by_request_day(spark: SparkSession, tables_dir: str, first_day: str = "2026-12-01") -> DataFrame:
    """Funnel per request day and region; undated, late and unreadable rows have buckets of their own."""
    return reports.request_day_report(read_events(spark, tables_dir), first_day)


def advertiser_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wins and spend per advertiser and order, each replayed log row charged once."""
    return reports.advertiser_billing(read_events(spark, tables_dir))


def carrier_funnel_report(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Funnel per carrier name (ispname), terminal rules; also written as text."""
    report = reports.carrier_report(read_events(spark, tables_dir))
    return _with_text(spark, report, ["ispname"], "carrier-funnel-report", report_dir)


def network_funnel_report(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Funnel per network type name, terminal rules; also written as text."""
    report = reports.network_report(read_events(spark, tables_dir))
    return _with_text(spark, report, ["networkmannername"], "network-funnel-report", report_dir)


def device_funnel_report(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Funnel per device kind (phone, tablet, other), terminal rules; also written as text."""
    report = reports.device_report(read_events(spark, tables_dir))
    return _with_text(spark, report, ["device_type"], "device-funnel-report", report_dir)


def os_funnel_report(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Funnel per operating system, terminal rules; also written as text."""
    report = reports.os_report(read_events(spark, tables_dir))
    return _with_text(spark, report, ["os"], "os-funnel-report", report_dir)


def channel_funnel_report(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Funnel per channel id, terminal rules; also written as text."""
    report = reports.channel_report(read_events(spark, tables_dir))
    return _with_text(spark, report, ["channelid"], "channel-funnel-report", report_dir)


def media_funnel_report(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Funnel per media publisher, terminal rules; also written as text."""
    report = reports.media_report(read_events(spark, tables_dir))
    return _with_text(spark, report, ["media"], "media-funnel-report", report_dir)


def region_funnel_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per (provincename, cityname) counting only effective impressions and clicks."""
    return reports.region_report(read_events(spark, tables_dir), rules="strict")


def funnel_by_province_and_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The generic funnel over a caller-chosen pair of columns: province and carrier."""
    return funnel_report(read_events(spark, tables_dir), ["provincename", "ispname"], "regional")


def all_dimension_funnels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven single-dimension reports in one scan and one shuffle."""
    return reports.all_dimension_report(read_events(spark, tables_dir))


def all_dimension_funnels_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven single-dimension reports under the strict rules."""
    return reports.all_dimension_report(read_events(spark, tables_dir), strict=True)


def app_funnel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel per app name, naming apps from the log or else the app dictionary."""
    apps = app_dictionary(read_table(spark, tables_dir, "app_dictionary"))
    return reports.app_report(read_events(spark, tables_dir), apps)


def event_funnel_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its nine regional-rule measures, ready for any grouping."""
    return event_measures(read_events(spark, tables_dir), "regional")


def event_dimension_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its device kind, OS and media labels."""
    return read_events(spark, tables_dir).select(
        "sessionid",
        device_label().alias("device_type"),
        os_label().alias("os"),
        media_label().alias("media"),
    )


# Reference SQL for the jobs above, over the input tables as views.

def _report_sql(keys: str, rules: str) -> str:
    return f"select {keys},\n  {measure_sums_sql(rules)}\nfrom ad_events group by all"


REGION_FUNNEL_REPORT_SQL = _report_sql("provincename, cityname", "regional")
CARRIER_FUNNEL_REPORT_SQL = _report_sql("ispname", "terminal")
NETWORK_FUNNEL_REPORT_SQL = _report_sql("networkmannername", "terminal")
DEVICE_FUNNEL_REPORT_SQL = _report_sql(f"{device_label_sql()} as device_type", "terminal")
OS_FUNNEL_REPORT_SQL = _report_sql(f"{os_label_sql()} as os", "terminal")
CHANNEL_FUNNEL_REPORT_SQL = _report_sql("channelid", "terminal")
MEDIA_FUNNEL_REPORT_SQL = _report_sql(f"{media_label_sql()} as media", "terminal")
REGION_FUNNEL_STRICT_SQL = _report_sql("provincename, cityname", "strict")
FUNNEL_BY_PROVINCE_AND_CARRIER_SQL = _report_sql("provincename, ispname", "regional")


def _all_dimensions_sql(strict: bool) -> str:
    region = "strict" if strict else "regional"
    other = "strict" if strict else "terminal"
    dims = [
        ("region", "provincename", "cityname", region),
        ("carrier", "ispname", "null", other),
        ("network", "networkmannername", "null", other),
        ("device", device_label_sql(), "null", other),
        ("os", os_label_sql(), "null", other),
        ("channel", "channelid", "null", other),
        ("media", media_label_sql(), "null", other),
    ]
    parts = [
        f"select '{d}' as dimension, {k1} as key1, cast({k2} as varchar) as key2,\n  {measure_sums_sql(r)}\n"
        f"from ad_events group by all"
        for d, k1, k2, r in dims
    ]
    return "\nunion all\n".join(parts)


ALL_DIMENSION_FUNNELS_SQL = _all_dimensions_sql(strict=False)
ALL_DIMENSION_FUNNELS_STRICT_SQL = _all_dimensions_sql(strict=True)

APP_FUNNEL_REPORT_SQL = f"""
select coalesce(case when {not_blank_sql('e.appname')} then e.appname end, d.appname, '其它') as app_name,
  {measure_sums_sql('regional')}
from ad_events e left join {app_dictionary_sql(False)} d
  on d.appid = e.appid and not {not_blank_sql('e.appname')}
group by all
"""

EVENT_FUNNEL_MEASURES_SQL = "select sessionid,\n  " + ",\n  ".join(
    [f"cast({v} as int) as {k}" for k, v in list(measures_sql("regional").items())[:7]]
    + [f"{v} as {k}" for k, v in list(measures_sql("regional").items())[7:]]
) + "\nfrom ad_events"

EVENT_DIMENSION_LABELS_SQL = f"""
select sessionid, {device_label_sql()} as device_type, {os_label_sql()} as os, {media_label_sql()} as media
from ad_events
"""
