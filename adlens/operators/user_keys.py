"""User keys that change as log files link more devices, followed day by day.

A user's key is the smallest of its device ids, so a new id or a link between two users
can end a key. What the links say is kept between days, in one part per delivery day
with three kinds of rows:

* ``id``: an id that the day brought, with its user's key on that day.
* ``link``: a replaced key with the key that holds its ids now. Every day writes all of
  these anew with steps shortened to one, so that looking up a key takes one join however many
  days have passed.
* ``ended``: a key that ended on the day, with its successor.

Loading a day reads the parts of earlier days only, never earlier lines, and loading it again
replaces its part by the same rows.

Both sides of every join grow with a day's ids. They are shuffled, so that none passes through Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.graph import connected_components
from adlens.operators.identity import identity_edges
from adlens.session import materialize
from adlens.sources.deliveries import DELIVERY_DAY
from adlens.sources.parts import latest_writes, read_parts, write_parts

_SCHEMA = "kind string, id string, user_id string"


def _stored(spark: SparkSession, state_path: str, kind: str, first: str | None = None, last: str | None = None) -> DataFrame:
    return read_parts(spark, state_path, _SCHEMA, first, last).where(F.col("kind") == kind)


def _current_keys(ids: DataFrame, state_path: str, last: str | None) -> DataFrame:
    """``id, user_id, known``: the users of ``ids`` after part ``last``; a new id is its own user."""
    if last is None:
        return ids.select("id", F.col("id").alias("user_id"), F.lit(False).alias("known"))
    spark = ids.sparkSession
    stored = _stored(spark, state_path, "id", last=last).select("id", F.col("user_id").alias("first_key"))
    found = stored.join(ids.hint("merge"), "id", "left_semi")
    links = _stored(spark, state_path, "link", last, last).select(F.col("id").alias("first_key"), F.col("user_id").alias("now"))
    keys = found.join(links.hint("merge"), "first_key", "left").select("id", F.coalesce("now", "first_key").alias("key"))
    return ids.join(keys.hint("merge"), "id", "left").select("id", F.coalesce("key", "id").alias("user_id"), F.col("key").isNotNull().alias("known"))


def load_delivery(events: DataFrame, state_path: str, day: str) -> None:
    """Link the device ids of delivery day ``day`` and store the keys that this ends."""
    spark = events.sparkSession
    before = max((p for p in latest_writes(spark, state_path) if p < day), default=None)
    edges = materialize(identity_edges(events.where(F.col(DELIVERY_DAY) == day)), "delivered-links")
    ids = materialize(edges.select(F.col("dst").alias("id")).distinct(), "delivered-ids")
    known = materialize(_current_keys(ids, state_path, before), "delivered-keys")

    key_of = known.select("id", "user_id").hint("merge")
    pairs = edges.join(key_of.toDF("src", "a"), "src").join(key_of.toDF("dst", "b"), "dst").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    users = connected_components(known.select(F.col("user_id").alias("id")), pairs, reused=False).toDF("user_id", "component")
    labelled = materialize(known.join(users.hint("merge"), "user_id"), "delivered-users")

    def rows(found: DataFrame, kind: str, key: str, successor: str) -> DataFrame:
        return found.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col(successor).alias("user_id"))

    ended = materialize(labelled.where("known and user_id != component").select("user_id", "component").distinct(), "ended-keys")
    state = rows(labelled.where("not known"), "id", "id", "component")
    state = state.unionByName(rows(ended, "ended", "user_id", "component")).unionByName(rows(ended, "link", "user_id", "component"))
    if before is not None:
        links = _stored(spark, state_path, "link", before, before).join(ended.hint("merge"), "user_id", "left")
        state = state.unionByName(rows(links.withColumn("now", F.coalesce("component", "user_id")), "link", "id", "now"))
    write_parts(state.withColumn("part", F.lit(day)), state_path, [day], folders=["kind"])


def key_changes(spark: SparkSession, state_path: str) -> DataFrame:
    """``old_user_id, delivery_day, new_user_id`` of every key that ended, on the day that ended it."""
    return _stored(spark, state_path, "ended").select(
        F.col("id").alias("old_user_id"), F.col("part").alias(DELIVERY_DAY), F.col("user_id").alias("new_user_id")
    )


def current_users(spark: SparkSession, state_path: str) -> DataFrame:
    """``id, user_id`` of all ids after the last loaded day."""
    last = max(latest_writes(spark, state_path), default=None)
    return _current_keys(_stored(spark, state_path, "id").select("id"), state_path, last).select("id", "user_id")
