"""Raw log lines by the day that delivered them.

Log files arrive in a folder per day, ``.../dt=yyyy-MM-dd/<file>.log``. A file may hold
events requested on earlier days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import scratch_path
from adlens.sources.raw_log import typed_events

DELIVERY_DAY = "delivery_day"


def delivery_day() -> Column:
    """The ten characters after the first ``dt=`` in ``file_name``; '' without one."""
    at = F.locate("dt=", F.col("file_name"))
    return F.when(at > 0, F.substring("file_name", at + 3, F.lit(10))).otherwise("")


def delivered_events(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``delivery_day`` and the typed event ``columns`` of all lines with enough fields."""
    dated = lines.withColumn(DELIVERY_DAY, delivery_day())
    return typed_events(dated, keep=[DELIVERY_DAY]).select(DELIVERY_DAY, *columns)


def land_deliveries(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``delivered_events`` written to the shared folder by delivery day.

    The raw lines are read and typed once. Loads of single days then read only the
    rows of their day, and of these only the columns asked for.
    """
    events = delivered_events(lines, columns)
    path = scratch_path(lines.sparkSession, "deliveries")
    events.write.partitionBy(DELIVERY_DAY).parquet(path)
    landed = lines.sparkSession.read.schema(events.schema).parquet(path)
    # An empty partition name is read back as null.
    return landed.withColumn(DELIVERY_DAY, F.coalesce(DELIVERY_DAY, F.lit("")))


def delivery_days(landed: DataFrame) -> list[str]:
    """The delivery days of landed events, in text order."""
    return sorted(row[0] for row in landed.select(DELIVERY_DAY).distinct().collect())
