"""User profile jobs: tag weights per user, profiles, their legacy text form,
the daily profile store and tag reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import first_device_id
from adlens.operators import profiles as P
from adlens.operators.tags import approx_tag_reach as tag_reach
from adlens.operators.tags import event_tags
from adlens.plans.identity import identity_ctes
from adlens.plans.tags import event_tags_sql
from adlens.session import scratch_path
from adlens.sources import profile_store
from adlens.sources.dictionaries import app_dictionary, stop_words
from adlens.sources.tables import read_events, read_table

# Default day label of the daily upsert. The label names the stored day;
# events are not filtered by date.
DEFAULT_DAY = "2026-12-03"


def profile_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        read_events(spark, tables_dir),
        app_dictionary(read_table(spark, tables_dir, "app_dictionary")),
        stop_words(read_table(spark, tables_dir, "stop_words")),
        read_table(spark, tables_dir, "area_cache"),
    )


def user_tag_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linked user's tags with summed weights, one row per user and tag."""
    return P.user_tag_weights(*profile_inputs(spark, tables_dir))


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per linked user: ids ascending and a map of summed tag weights."""
    return P.user_profiles(*profile_inputs(spark, tables_dir))


def profile_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user profile rendered as the legacy text cell."""
    return P.profile_text(P.user_profiles(*profile_inputs(spark, tables_dir)))


def profile_day_diff(spark: SparkSession, tables_dir: str, from_day: str = "2026-12-02", to_day: str = DEFAULT_DAY) -> DataFrame:
    """Tags that each user gained and lost between two stored days."""
    return P.day_diff(read_table(spark, tables_dir, "profile_store"), from_day, to_day)


def lifetime_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lasting tag history of each user over all stored days."""
    return P.lifetime_profiles(read_table(spark, tables_dir, "profile_store"), read_events(spark, tables_dir))


def daily_profile_upsert(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, store_path: str | None = None
) -> DataFrame:
    """Merge the day's user profiles into the profile store and return the store.

    With ``store_path`` the store there is updated (and created when absent).
    Without it, a new store is created under the shared folder from the
    delivered ``profile_store`` table and then updated.
    """
    if store_path is None:
        store_path = scratch_path(spark, "profile-store")
        profile_store.create_store(read_table(spark, tables_dir, "profile_store"), store_path)
    new_rows = P.profile_rows(P.user_profiles(*profile_inputs(spark, tables_dir)), day)
    return profile_store.upsert_day(spark, new_rows, store_path, day)


def approx_tag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag, an estimate of the distinct users (first device ids) carrying it."""
    log, apps, stop, cache = profile_inputs(spark, tables_dir)
    carried = log.withColumn("first_id", first_device_id()).where(F.col("first_id").isNotNull())
    return tag_reach(event_tags(carried, apps, stop, cache, keys=["first_id"]))


# Reference SQL for the jobs above, over the input tables as views. Events
# are numbered once so that tags can be keyed by row.

def weights_ctes() -> str:
    return f"""ev as materialized (select row_number() over () as rid, * from ad_events),
  {identity_ctes("ev", "rid")},
  tags as ({event_tags_sql("ev", "rid")}),
  w as (
    select c.comp as user_id, t.tag, count(*) as weight
    from tags t join ids on ids.rid = t.rid join cc c on c.id = ids.ids[1]
    where len(ids.ids) > 0
    group by c.comp, t.tag),
  ids_per as (select comp as user_id, list(id order by id) as ids from cc group by comp)"""


USER_TAG_WEIGHTS_SQL = f"with recursive {weights_ctes()}\nselect user_id, tag, weight from w"
USER_PROFILES_SQL = f"""with recursive {weights_ctes()}
select i.user_id, i.ids,
  coalesce(t.tags, cast(map() as map(varchar, bigint))) as tags
from ids_per i left join (select user_id, map(list(tag order by tag), list(weight order by tag)) as tags from w group by user_id) t
  on t.user_id = i.user_id"""
PROFILE_TEXT_SQL = f"""with recursive {weights_ctes()},
  entries as (select comp as user_id, id as text, cast(0 as bigint) as weight from cc
              union all select user_id, tag, weight from w)
select user_id, string_agg('(' || text || ',' || cast(weight as varchar) || ')', ',' order by text, weight) as profile
from entries group by user_id"""
DAILY_PROFILE_UPSERT_SQL = f"""with recursive {weights_ctes()},
  new as (
    select i.user_id, '{DEFAULT_DAY}' as day, i.ids,
      coalesce(t.tags, []) as tags
    from ids_per i left join (
      select user_id, list({{'tag': tag, 'weight': weight}} order by tag) as tags from w group by user_id) t
    on t.user_id = i.user_id)
select user_id, day, ids, tags from profile_store s
where not (s.day = '{DEFAULT_DAY}' and s.user_id in (select user_id from new))
union all
select user_id, day, ids, tags from new"""
