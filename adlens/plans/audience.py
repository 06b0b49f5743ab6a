"""Audience jobs: users who resemble clickers, segments of users, and the reach of advertisers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.ids import first_device_id
from adlens.operators import audience, overlap, segments
from adlens.operators.identity import components_without_placeholders, identity_components
from adlens.operators.profiles import user_tag_weights
from adlens.operators.tags import event_tags
from adlens.plans.profiles import profile_inputs, weights_ctes
from adlens.plans.sql_fragments import device_ids_sql
from adlens.plans.tags import event_tags_sql
from adlens.session import scratch_path
from adlens.sources.tables import read_events


def lookalike_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user who has not clicked an ad, scored by the likeness of their tags to those of the users who have."""
    log, apps, stop_words, cache = profile_inputs(spark, tables_dir)
    components = identity_components(log)
    weights = user_tag_weights(log, apps, stop_words, cache, components)
    return audience.lookalike_scores(weights, audience.clicking_users(log, components))


def advertiser_reach(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Estimated users per advertiser: each day, over seven days and in total, from stored daily summaries.

    With ``store_path`` the days of the events are added to the summaries there.
    """
    store_path = store_path or scratch_path(spark, "daily-audiences")
    audience.store_audiences(read_events(spark, tables_dir), store_path)
    return audience.reach_report(spark, store_path)


def overlapping_audiences(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each tag, the ``k`` other tags whose users overlap most with its own."""
    log, apps, stop_words, cache = profile_inputs(spark, tables_dir)
    carried = log.withColumn("user", first_device_id()).where("user is not null")
    return overlap.overlapping_audiences(event_tags(carried, apps, stop_words, cache, keys=["user"]), k)


def user_segments(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """The users, linked without placeholder ids, in ``k`` segments of similar tags."""
    inputs = profile_inputs(spark, tables_dir)
    users = components_without_placeholders(inputs[0])
    return segments.user_segments(segments.interests(*inputs, users), k)


# Reference SQL for the jobs above, over the input tables as views.

LOOKALIKE_AUDIENCE_SQL = f"""with recursive {weights_ctes()},
  clickers as (select distinct c.comp as user_id from ev join ids on ids.rid = ev.rid join cc c on c.id = ids.ids[1]
    where len(ids.ids) > 0 and requestmode = 3 and iseffective = 1),
  unit as (select user_id, tag, weight / sqrt(sum(weight * weight) over (partition by user_id)) as x from w),
  centre as (select tag, sum(x) / (select count(*) from clickers) as x from unit where user_id in (from clickers) group by tag)
select u.user_id, coalesce(sum(u.x * centre.x), 0.0) as score
from unit u left join centre using (tag) where u.user_id not in (from clickers) group by u.user_id"""

OVERLAPPING_AUDIENCES_SQL = f"""with ev as materialized (select row_number() over () as rid, * from ad_events),
  carried as materialized (select distinct t.tag, {device_ids_sql()}[1] as user_id
    from ({event_tags_sql("ev", "rid")}) t join ev using (rid) where user_id is not null),
  sizes as (select tag, count(*) as users from carried group by tag),
  pairs as (select a.tag, b.tag as other_tag, count(*) as shared from carried a join carried b using (user_id) where a.tag <> b.tag group by all),
  sized as (select p.*, s.users, shared / (s.users + o.users - shared) as similarity
    from pairs p join sizes s on s.tag = p.tag join sizes o on o.tag = p.other_tag)
select tag, cast(row_number() over (partition by tag order by similarity desc, other_tag) as int) as rank, other_tag, users, shared as shared_users, similarity
from sized qualify rank <= 10"""
