"""Device-id components merged incrementally as events stream in.

Two tables are kept, both partitioned by micro-batch and only ever appended to:

* ``ids`` (``id, user_id``): every id once, with the user it belonged to when
  it was first seen.
* ``links`` (``user_id, linked_to``): users that later turned out to be one.

A batch replaces the ends of its links by their stored users, finds the
components of these pairs alone, and writes its new ids and new user links. What
it writes follows the size of the batch, not that of the graph. The current
labels are the ids with the components of the user links applied.

Every ``SNAPSHOT_EVERY`` batches the current labels are written as one snapshot. From then
on only the snapshot and the batches after it are read, so that neither small files nor
links between users pile up while the stream goes on. Older files are left to the storage to expire.

A batch reads only what earlier batches wrote. Replayed after a failure, it
appends the same rows again, which readers merge.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.operators.graph import connected_components
from adlens.operators.identity import identity_edges
from adlens.operators.lookups import bounded_broadcast
from adlens.session import materialize
from adlens.sources.parts import latest_writes, read_parts, write_parts
from adlens.streaming.sources import run

IDS = "ids"
LINKS = "links"
SNAPSHOTS = "snapshots"
SNAPSHOT_EVERY = 100
_COLUMNS = {IDS: ("id", "user_id"), LINKS: ("user_id", "linked_to")}


def read_state(spark: SparkSession, state_path: str, table: str) -> DataFrame:
    """The rows of ``ids`` or ``links`` with their ``batch``; none before the first batch."""
    schema = ", ".join(f"{c} string" for c in _COLUMNS[table]) + ", batch long"
    try:
        return spark.read.schema(schema).parquet(f"{state_path}/{table}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _append(rows: DataFrame, state_path: str, table: str, batch_id: int) -> None:
    rows = rows.select(*_COLUMNS[table], F.lit(batch_id).cast("long").alias("batch"))
    rows.write.mode("append").partitionBy("batch").parquet(f"{state_path}/{table}")


def _part(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _since_snapshot(spark: SparkSession, state_path: str, before: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``id, user_id`` and ``user_id, linked_to`` as batches before ``before`` left them: the last snapshot and what follows."""
    path = f"{state_path}/{SNAPSHOTS}"
    last = max((p for p in latest_writes(spark, path) if before is None or p < _part(before)), default=None)
    ids, links = (read_state(spark, state_path, table) for table in (IDS, LINKS))
    if before is not None:
        ids, links = ids.where(F.col("batch") < before), links.where(F.col("batch") < before)
    if last is not None:
        ids, links = ids.where(F.col("batch") > int(last)), links.where(F.col("batch") > int(last))
    ids, links = ids.drop("batch"), links.drop("batch")
    if last is not None:
        ids = ids.unionByName(read_parts(spark, path, "id string, user_id string", last, last).drop("part"))
    return ids.groupBy("id").agg(F.min("user_id").alias("user_id")), links.distinct()


def read_labels(spark: SparkSession, state_path: str, before: int | None = None) -> DataFrame:
    """The current ``id, user_id`` of every id seen: the smallest id of its component.

    With ``before``, as the batches before that one left them.
    """
    ids, links = _since_snapshot(spark, state_path, before)
    links = materialize(links.toDF("src", "dst"), "user-links")
    users = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)
    return ids.join(bounded_broadcast(users.withColumnRenamed("id", "user_id")), "user_id", "left").select(
        "id", F.coalesce("component", "user_id").alias("user_id")
    )


def write_snapshot(spark: SparkSession, state_path: str, batch_id: int) -> None:
    """Write the labels after batch ``batch_id`` for later batches to start from."""
    part = _part(batch_id)
    labels = read_labels(spark, state_path, batch_id + 1).withColumn("part", F.lit(part))
    write_parts(labels, f"{state_path}/{SNAPSHOTS}", [part])


def merge_links(spark: SparkSession, state_path: str, new_edges: DataFrame, batch_id: int) -> None:
    """Add the links ``src, dst`` of batch ``batch_id`` to the stored components."""
    edges = materialize(new_edges, "batch-links")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    earlier, links = _since_snapshot(spark, state_path, batch_id)
    stored = earlier.join(bounded_broadcast(ends), "id", "left_semi")
    known = ends.join(stored, "id", "left").select("id", F.coalesce("user_id", "id").alias("user"), F.col("user_id").isNull().alias("new"))
    known = materialize(known, "batch-ids")

    user_of = bounded_broadcast(known.select("id", "user"))
    pairs = edges.join(user_of.toDF("src", "src_user"), "src").join(user_of.toDF("dst", "dst_user"), "dst")
    users = connected_components(
        known.select(F.col("user").alias("id")), pairs.select(F.col("src_user").alias("src"), F.col("dst_user").alias("dst"))
    ).toDF("user", "component")
    labelled = known.join(users, "user")

    new_ids = labelled.where("new").select("id", F.col("component").alias("user_id"))
    _append(new_ids, state_path, IDS, batch_id)
    moved = labelled.where("not new and user != component").select(F.col("user").alias("user_id"), F.col("component").alias("linked_to"))
    _append(moved.distinct().join(links, ["user_id", "linked_to"], "left_anti"), state_path, LINKS, batch_id)


def start_identity_components(
    events: DataFrame,
    state_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start merging the identity graph of ``events`` (a streaming DataFrame)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_links(batch.sparkSession, state_path, identity_edges(batch), batch_id)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            write_snapshot(batch.sparkSession, state_path, batch_id)

    writer = events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    return run(writer, available_now, processing_time)
