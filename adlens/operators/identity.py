"""The identity graph: device ids seen on one event belong to one user.

Each event contributes star edges from its first id to each of its ids, so
an event with n ids adds n edges, never all n^2 pairs. Users are the
connected components of the graph, keyed by their smallest id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import device_ids, first_device_id, primary_user_id
from adlens.operators.graph import connected_components
from adlens.operators.lookups import bounded_broadcast
from adlens.session import materialize


def event_ids(log: DataFrame, keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """``*keep, ids``: each event's prefixed device ids in priority order (possibly empty)."""
    return log.select(*keep, device_ids().alias("ids"))


def primary_user_ids(log: DataFrame, keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """``*keep, user_id``: the first id, or the fixed 'other' key when the event has none."""
    return log.select(*keep, primary_user_id().alias("user_id"))


def identity_vertices(log: DataFrame, keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """One row per event and id; ``first`` marks position 0, the carrier of the event's tags."""
    return event_ids(log, keep).select(*keep, F.posexplode("ids").alias("pos", "id")).select(
        *keep, "id", (F.col("pos") == 0).alias("first")
    )


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct (src, dst): src an event's first id, dst each of its ids (src included)."""
    ids = event_ids(log, ()).where(F.size("ids") > 0)
    return ids.select(F.get("ids", 0).alias("src"), F.explode("ids").alias("dst")).distinct()


def identity_components(log: DataFrame, reused: bool = True) -> DataFrame:
    """``id, user_id`` for every id seen: the smallest id of its connected component.

    ``reused`` keeps the labels in the shared folder for callers that read
    them more than once.
    """
    edges = materialize(identity_edges(log), "identity-edges")
    comps = connected_components(edges.select(F.col("dst").alias("id")), edges, reused=reused)
    return comps.select("id", F.col("component").alias("user_id"))


def component_sizes(log: DataFrame, components: DataFrame) -> DataFrame:
    """Per user: distinct ids and events whose first id lies in the component.

    Events are first counted per first id inside the scan, so the join with
    the components sees one row per id.
    """
    per_first = (
        log.select(first_device_id().alias("id"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    events = per_first.join(components, "id").groupBy("user_id").agg(F.sum("n").alias("n_events"))
    ids = components.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ids"))
    return ids.join(events, "user_id", "left").select(
        "user_id", "n_ids", F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events")
    )


def top_linked_ids(log: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` ids present in the most events (once per event), ties to the smaller id.

    Counts are partially aggregated in each scan task; the top ``n`` are then
    taken per partition and merged, never sorting the whole id set.
    """
    counts = (
        event_ids(log, ())
        .select(F.explode(F.array_distinct("ids")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return counts.orderBy(F.desc("events"), F.asc("id")).limit(n)


def id_neighbours(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each id with its number of ``neighbours``, and the distinct pairs ``src < dst`` of ids seen on one event.

    Events of one device mostly carry the same ids, so equal id lists are
    merged before they are taken apart.
    """
    lists = event_ids(log, ()).select(F.array_sort(F.array_distinct("ids")).alias("ids")).where(F.size("ids") > 0).distinct()
    lists = materialize(lists, "id-lists")
    others = F.slice("ids", F.col("at") + 2, F.size("ids"))
    pairs = lists.select("ids", F.posexplode("ids").alias("at", "src")).select("src", F.explode(others).alias("dst"))
    pairs = materialize(pairs.distinct(), "id-pairs")
    met = pairs.select(F.explode(F.array("src", "dst")).alias("id"), F.lit(1).alias("n"))
    seen = lists.select(F.explode("ids").alias("id")).distinct().withColumn("n", F.lit(0))
    return met.unionByName(seen).groupBy("id").agg(F.sum("n").alias("neighbours")), pairs


def components_without_placeholders(log: DataFrame, limit: int = 20) -> DataFrame:
    """``id, neighbours, user_id``: users linked over ids with at most ``limit`` neighbours.

    An id seen next to more ids than that is a placeholder or shared by strangers. It
    links nobody and gets a null ``user_id``. What it hides is kept: two other ids of
    the same event are still linked to each other.
    """
    counts, pairs = id_neighbours(log)
    counts = materialize(counts, "id-neighbours")
    cut = bounded_broadcast(counts.where(F.col("neighbours") > limit).select("id"))
    links = pairs.join(cut.withColumnRenamed("id", "src"), "src", "left_anti").join(
        cut.withColumnRenamed("id", "dst"), "dst", "left_anti"
    )
    users = connected_components(counts.where(F.col("neighbours") <= limit), links, reused=False)
    return counts.join(users, "id", "left").select("id", "neighbours", F.col("component").alias("user_id"))
