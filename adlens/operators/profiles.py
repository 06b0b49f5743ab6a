"""User profiles: every linked user's ids and the summed weights of their tags.

An event's tags count toward the user of its first device id; events
without ids count nowhere. Events are joined with the components before
they are tagged, as an event is much smaller than the rows of its tags. These are
summed per (user, tag) and stay flat until the last step builds one row per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.ids import first_device_id
from adlens.operators.graph import connected_components
from adlens.operators.identity import identity_components, identity_edges
from adlens.operators.tags import event_tags
from adlens.session import materialize


def merge_tags(tags: DataFrame, user: str = "user_id") -> DataFrame:
    """Sum tag weights per user and tag: ``user, tag, weight`` (bigint)."""
    return tags.groupBy(user, "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def user_tag_weights(
    log: DataFrame, apps: DataFrame, stop_words: DataFrame, cache: DataFrame, components: DataFrame | None = None
) -> DataFrame:
    """``user_id, tag, weight``: each linked user's tags with summed weights."""
    comps = identity_components(log) if components is None else components
    owners = comps.select(F.col("id").alias("first_id"), F.col("user_id").alias("owner"))
    carried = log.withColumn("first_id", first_device_id()).join(owners, "first_id")
    return merge_tags(event_tags(carried, apps, stop_words, cache, keys=["owner"]).withColumnRenamed("owner", "user_id"))


def user_profiles(
    log: DataFrame, apps: DataFrame, stop_words: DataFrame, cache: DataFrame, components: DataFrame | None = None
) -> DataFrame:
    """``user_id, ids, tags``: ids ascending, tags a map from tag to summed weight.

    One row per component; a user whose events carry no tag gets an empty map.
    """
    comps = identity_components(log) if components is None else components
    weights = user_tag_weights(log, apps, stop_words, cache, comps)
    ids = comps.groupBy("user_id").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    tags = weights.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias("tags")
    )
    return ids.join(tags, "user_id", "left").select(
        "user_id", "ids", F.coalesce("tags", F.create_map().cast("map<string,bigint>")).alias("tags")
    )


def profile_text(profiles: DataFrame) -> DataFrame:
    """``user_id, profile``: the legacy text cell of a profile.

    Entries are the ids at weight 0 and the tags at their weights, sorted by
    text then weight, each written ``(text,weight)`` and joined by ','.
    """
    entries = F.concat(
        F.transform("ids", lambda i: F.struct(i.alias("text"), F.lit(0).cast("bigint").alias("weight"))),
        F.transform(
            F.map_entries("tags"), lambda e: F.struct(e["key"].alias("text"), e["value"].alias("weight"))
        ),
    )
    text = F.array_join(
        F.transform(
            F.array_sort(entries),
            lambda e: F.concat(F.lit("("), e["text"], F.lit(","), e["weight"].cast("string"), F.lit(")")),
        ),
        ",",
    )
    return profiles.select("user_id", text.alias("profile"))


def profile_rows(profiles: DataFrame, day: str) -> DataFrame:
    """Profiles in store form: ``user_id, day, ids, tags`` with tags an array of
    (tag, weight) sorted by tag."""
    tags = F.array_sort(
        F.transform(F.map_entries("tags"), lambda e: F.struct(e["key"].alias("tag"), e["value"].alias("weight")))
    )
    return profiles.select("user_id", F.lit(day).alias("day"), "ids", tags.alias("tags"))


def merge_day(stored: DataFrame, new_rows: DataFrame, day: str) -> DataFrame:
    """The stored rows of ``day`` after the merge: rows of users in the batch are
    replaced by their new rows; everyone else's rows stay as they were."""
    kept = stored.where(F.col("day") == day).join(new_rows.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(new_rows)


def _stored_tags(store: DataFrame) -> DataFrame:
    """``user_id, day, tag, weight`` of every tag entry; null tags are dropped, null weights count 0."""
    entries = store.select("user_id", "day", F.explode("tags").alias("t"))
    return entries.select("user_id", "day", "t.tag", F.coalesce("t.weight", F.lit(0)).cast("bigint").alias("weight")).where(
        F.col("tag").isNotNull()
    )


def day_diff(store: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """Tags that a user has on exactly one of two days: ``user_id, tag, change, weight, both_days``."""
    two = store.where(F.col("day").isin(from_day, to_day))
    before, after = F.col("day") == from_day, F.col("day") == to_day
    stored = two.groupBy("user_id").agg((F.max(before) & F.max(after)).alias("both_days"))
    tags = (
        _stored_tags(two)
        .groupBy("user_id", "tag")
        .agg(F.max(before).alias("had"), F.max(after).alias("has"), F.sum("weight").alias("weight"))
        .where(F.col("had") != F.col("has"))
    )
    change = F.when(F.col("has"), "gained").otherwise("lost")
    return tags.join(stored, tags["user_id"].eqNullSafe(stored["user_id"])).select(
        tags["user_id"], "tag", change.alias("change"), "weight", "both_days"
    )


def lifetime_profiles(store: DataFrame, log: DataFrame) -> DataFrame:
    """All stored days merged per user: ``user_id, tag, weight, n_days, first_day, last_day``.

    Users are components over the ids that events and stored rows hold
    together, so a profile follows its user when a later event gives the user
    a smaller key. Tags are summed per stored key before the join.
    """
    holder = F.coalesce("user_id", F.get(F.array_compact("ids"), 0))
    kept = store.withColumn("user_id", holder).where(F.col("user_id").isNotNull())
    together = kept.select(
        F.col("user_id").alias("src"), F.explode(F.array_union(F.array("user_id"), F.coalesce("ids", F.array("user_id")))).alias("dst")
    ).where(F.col("dst").isNotNull())
    edges = materialize(identity_edges(log).unionByName(together).distinct(), "lifetime-edges")
    users = connected_components(edges.select(F.col("dst").alias("id")), edges).toDF("stored", "user_id")
    days = _stored_tags(kept).groupBy(F.col("user_id").alias("stored"), "tag", "day").agg(F.sum("weight").alias("weight"))
    return (
        days.join(users, "stored")
        .groupBy("user_id", "tag", "day")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("user_id", "tag")
        .agg(
            F.sum("weight").alias("weight"),
            F.count("day").alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
