"""Tables kept in parts (a day, a micro-batch), in which writing a part again replaces it.

Each write puts its rows into a folder of its own and then records, in a second
small folder, which parts they make up. Readers take every part from the
latest write that holds it, so they never meet a half-written part, a part may also
become empty, and a write repeated after a failure changes nothing. Nothing is overwritten or
removed: earlier versions stay until the storage expires them. One writer at a time.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parts(rows: DataFrame, path: str, parts: Iterable[str], folders: Sequence[str] = ()) -> None:
    """Write ``parts``, whose rows name theirs in the column ``part``.

    Rows are put into a folder per value of the columns ``folders``, for readers that filter by them.
    """
    write = time.time_ns()
    rows.write.partitionBy(*folders).parquet(f"{path}/rows/write={write}")
    held = rows.sparkSession.createDataFrame([(p,) for p in parts], "part string")
    held.coalesce(1).write.parquet(f"{path}/parts/write={write}")


def latest_writes(spark: SparkSession, path: str) -> dict[str, int]:
    """The write that holds each part now; none before the first one."""
    try:
        held = spark.read.schema("part string, write long").parquet(f"{path}/parts")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {row["part"]: row["write"] for row in held.groupBy("part").agg(F.max("write").alias("write")).collect()}


def read_parts(spark: SparkSession, path: str, schema: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """The rows of all parts from ``first`` to ``last`` in text order, both included, with their ``part``."""
    wanted = {
        part: write
        for part, write in latest_writes(spark, path).items()
        if (first is None or part >= first) and (last is None or part <= last)
    }
    if not wanted:
        return spark.createDataFrame([], f"{schema}, part string")
    rows = spark.read.schema(f"{schema}, part string, write long").parquet(f"{path}/rows")
    held = spark.createDataFrame(list(wanted.items()), "part string, write long")
    found = rows.where(F.col("write").isin(list(set(wanted.values()))))
    return found.join(F.broadcast(held), ["part", "write"], "left_semi").select(*rows.columns[:-1])
