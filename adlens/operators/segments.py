"""Segments of users with similar interests: k-means over their tags.

Users with proportional tag weights have equal vectors. They are merged first, so that a
crowd of users with one common tag is a single weighted point. Spark's k-means finds the
centres over hashed tags, and exact steps over the tags themselves finish them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adlens.functions.ids import device_ids
from adlens.operators.identity import event_ids
from adlens.operators.lookups import bounded_broadcast
from adlens.operators.tags import event_tags
from adlens.session import materialize, scratch_path

# Tags that share a slot look alike to the search for centres, not to the exact steps after it.
_SLOTS = 1 << 13
_SEEDS = (1, 2, 3, 4)
# The exact steps end once at most one user in a thousand is nearer to another segment.
_SETTLED = 1000
_ROUNDING = 1e-9


def interests(log: DataFrame, apps: DataFrame, stop_words: DataFrame, cache: DataFrame, components: DataFrame) -> DataFrame:
    """``user_id, tag, weight``: tags per user over all events, and one row with a null tag per user.

    An event belongs to the user of its first id that has one in ``components`` (``id,
    user_id``). Users are looked up per list of ids, before the events are tagged: an event
    is much smaller than the rows of its tags.
    """
    linked = materialize(components.where("user_id is not null").select("id", "user_id"), "linked-ids")
    list_key = F.unhex(F.md5(F.to_json("ids")))
    lists = event_ids(log, ()).distinct().select(list_key.alias("list"), F.posexplode("ids").alias("at", "id"))
    owners = materialize(lists.join(linked, "id").groupBy("list").agg(F.min_by("user_id", "at").alias("owner")), "id-list-users")
    owned = log.withColumn("ids", device_ids()).withColumn("list", list_key).join(owners, "list")
    tags = event_tags(owned, apps, stop_words, cache, keys=["owner"])
    weights = tags.groupBy(F.col("owner").alias("user_id"), "tag").agg(F.sum("weight").alias("weight"))
    return weights.unionByName(linked.select("user_id").distinct(), allowMissingColumns=True)


def _added_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's slots once, in order, with the sum of the numbers that fell into them."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("slots")).to_numpy()
        places = np.repeat(np.arange(len(lengths)), lengths) * _SLOTS + batch.column("slots").flatten().to_numpy()
        places, at = np.unique(places, return_inverse=True)
        sums = np.bincount(at, batch.column("x").flatten().to_numpy(), len(places))
        ends = pa.array(np.searchsorted(places, np.arange(len(lengths) + 1) * _SLOTS).astype(np.int32))
        slots, x = pa.array((places % _SLOTS).astype(np.int32)), pa.array(sums.astype(np.float64))
        columns = [batch.column("vector"), batch.column("users"), pa.ListArray.from_arrays(ends, slots), pa.ListArray.from_arrays(ends, x)]
        yield pa.RecordBatch.from_arrays(columns, ["vector", "users", "slots", "x"])


def _first_segments(vectors: DataFrame, k: int) -> DataFrame:
    """``vector, segment`` by the best of several k-means runs over hashed tags."""
    slot = F.transform("tags", lambda t: F.pmod(F.xxhash64(t["tag"]), F.lit(_SLOTS)).cast("int"))
    hashed = vectors.select("vector", "users", slot.alias("slots"), F.col("tags.x").alias("x"))
    slots = hashed.mapInArrow(_added_slots, "vector string, users long, slots array<int>, x array<double>")
    # Written as the fields of a sparse vector, and read back as one.
    sparse = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(_SLOTS).alias("size"), F.col("slots").alias("indices"), F.col("x").alias("values"))
    path = scratch_path(vectors.sparkSession, "hashed-tags")
    slots.select("vector", "users", sparse.alias("features")).write.parquet(path)
    fields = [StructField("vector", StringType()), StructField("users", LongType()), StructField("features", VectorUDT())]
    points = vectors.sparkSession.read.schema(StructType(fields)).parquet(path)

    def run(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=100, weightCol="users", predictionCol="segment").fit(points)

    # Each step of a run is a short job, so the runs share the cluster instead of waiting for each other.
    with ThreadPoolExecutor(len(_SEEDS)) as pool:
        runs = list(pool.map(run, _SEEDS))
    best = min(runs, key=lambda model: model.summary.trainingCost)
    return best.transform(points).select("vector", "segment")


def _measure(vectors: DataFrame, segments: DataFrame, k: int) -> tuple[DataFrame, list[int]]:
    """Each vector's ``distance`` to the centre of its segment, the ``nearest`` segment, and the segments without members."""
    placed = materialize(vectors.join(segments, "vector"), "placed-vectors")
    sizes = dict(map(tuple, placed.groupBy("segment").agg(F.sum("users")).collect()))
    sums = [F.sum(F.when(F.col("segment") == i, F.col("users") * F.col("t.x"))) / sizes.get(i, 1) for i in range(k)]
    members = placed.select("segment", "users", F.explode("tags").alias("t"))
    centres = materialize(members.groupBy("t.tag").agg(*[F.coalesce(s, F.lit(0.0)).alias(f"c{i}") for i, s in enumerate(sums)]), "centres")
    norms = centres.agg(*[F.coalesce(F.sum(F.col(f"c{i}") * F.col(f"c{i}")), F.lit(0.0)) for i in range(k)]).first()
    products = (
        placed.select("vector", "users", "segment", F.explode_outer("tags").alias("t"))
        .select("vector", "users", "segment", "t.tag", "t.x")
        .join(bounded_broadcast(centres), "tag", "left")
        .groupBy("vector", "users", "segment")
        .agg(F.coalesce(F.sum(F.col("x") * F.col("x")), F.lit(0.0)).alias("norm"), *[F.sum(F.col("x") * F.col(f"c{i}")).alias(f"p{i}") for i in range(k)])
    )
    squares = [
        F.greatest(F.col("norm") - 2 * F.coalesce(f"p{i}", F.lit(0.0)) + norms[i], F.lit(0.0)) if i in sizes else F.lit(float("inf"))
        for i in range(k)
    ]
    measured = products.select("vector", "users", "segment", F.array(*squares).alias("squares"))
    own, least = F.get("squares", F.col("segment")), F.array_min("squares")
    nearest = F.when(least < own - _ROUNDING, F.array_position("squares", least).cast("int") - 1).otherwise(F.col("segment"))
    measured = measured.select("vector", "users", "segment", F.sqrt(own).alias("distance"), nearest.alias("nearest"))
    return materialize(measured, "measured-vectors"), [i for i in range(k) if i not in sizes]


def user_segments(weights: DataFrame, k: int = 8) -> DataFrame:
    """``user_id, segment, distance``: ``k`` segments of the users in ``weights`` (``user_id, tag, weight``).

    A row with a null tag stands for a user who may have no tags. ``distance`` is that of the
    user's weights, scaled to length 1, to their mean in the segment. Equal users share a
    segment. Segments stay empty only if there are fewer than ``k`` different users.
    """
    tag = F.when(F.col("tag").isNotNull(), F.struct("tag", F.col("weight").cast("double").alias("x")))
    users = weights.groupBy("user_id").agg(F.array_sort(F.collect_list(tag)).alias("tags"))
    # Dividing by the smallest weight gives proportional weights the very same numbers.
    least = F.array_min(F.col("tags.x"))
    users = users.withColumn("tags", F.transform("tags", lambda t: F.struct(t["tag"].alias("tag"), (t["x"] / least).alias("x"))))
    users = materialize(users.withColumn("vector", F.sha2(F.to_json("tags"), 256)), "user-tags")
    length = F.sqrt(F.aggregate("tags", F.lit(0.0), lambda total, t: total + t["x"] * t["x"]))
    vectors = users.groupBy("vector").agg(F.count("*").alias("users"), F.first("tags").alias("tags")).withColumn("length", length)
    unit = F.transform("tags", lambda t: F.struct(t["tag"].alias("tag"), (t["x"] / F.col("length")).alias("x")))
    vectors = materialize(vectors.select("vector", "users", unit.alias("tags")), "user-vectors")
    different, total = vectors.agg(F.count("*"), F.sum("users")).first()
    if different > k:
        segments = _first_segments(vectors, k)
    else:
        segments = vectors.select("vector", (F.row_number().over(Window.orderBy("vector")) - 1).alias("segment"))
    while True:
        measured, free = _measure(vectors, segments, k)
        # Segments without members start anew from the users farthest from their centres.
        far = measured.where(F.col("distance") > 1e-4).orderBy(F.desc("distance"), "vector").limit(len(free)).collect() if free else []
        moving = measured.where("nearest <> segment").agg(F.coalesce(F.sum("users"), F.lit(0))).first()[0]
        if not far and moving * _SETTLED <= (total or 0):
            return users.join(measured, "vector").select("user_id", "segment", "distance")
        segment = F.col("nearest")
        for row, number in zip(far, free):
            segment = F.when(F.col("vector") == row["vector"], number).otherwise(segment)
        segments = measured.select("vector", segment.alias("segment"))
