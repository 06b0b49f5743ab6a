"""The province and city funnel report, kept current while events stream in.

Running totals per key live in Spark's state store, which is checkpointed
with the stream's offsets. Each micro-batch publishes the whole current
report (bounded by the number of regions) as a version of its own, in one file
that appears at once; readers take the latest. A batch replayed after a failure
publishes the same version again, so a restart neither loses nor double-counts
rows, and a report stays readable throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.operators.funnel import MEASURES, funnel_report
from adlens.session import materialize
from adlens.streaming.sources import run

REGION_KEYS = ["provincename", "cityname"]


def start_region_funnel(
    events: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming report over ``events`` (a streaming DataFrame)."""
    report = funnel_report(events, REGION_KEYS, "regional")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The tasks that keep the totals write them first. One task would otherwise hold every share of the state at once.
        report = materialize(batch.select(*REGION_KEYS, *MEASURES), "region-totals").coalesce(1)
        report.write.mode("overwrite").parquet(f"{table_path}/version={batch_id}")

    writer = (
        report.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    return run(writer, available_now, processing_time)


def read_region_funnel(spark: SparkSession, table_path: str) -> DataFrame:
    """The report as last published."""
    versions = spark.read.parquet(table_path)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).select(*REGION_KEYS, *MEASURES)
