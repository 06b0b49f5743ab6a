"""Run caller-supplied SQL over the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame

LOG_VIEW = "log"

# Events per province and city, the standard count over the log view.
REGION_COUNT_SQL = (
    "select provincename, cityname, count(*) as ct from log group by provincename, cityname"
)


def query_log(log: DataFrame, sql: str = REGION_COUNT_SQL) -> DataFrame:
    """Expose ``log`` as the temporary view ``log`` and run ``sql`` over it.

    Catalyst plans the SQL together with the scan, so filters and column
    pruning in the query still reach the Parquet reader.
    """
    log.createOrReplaceTempView(LOG_VIEW)
    return log.sparkSession.sql(sql)
