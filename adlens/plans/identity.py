"""Identity jobs: device ids per event, the identity graph and its users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import identity as I
from adlens.plans.sql_fragments import components_ctes, device_ids_sql
from adlens.sources.tables import read_events


def event_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event's prefixed device ids in priority order (empty when none)."""
    return I.event_ids(read_events(spark, tables_dir))


def event_primary_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event's user key: its first device id, else the fixed 'other' key."""
    return I.primary_user_ids(read_events(spark, tables_dir))


def identity_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per event and id, the first id marked as the tag carrier."""
    return I.identity_vertices(read_events(spark, tables_dir))


def identity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges from each event's first id to each of its ids."""
    return I.identity_edges(read_events(spark, tables_dir))


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id with its user: the smallest id of its connected component."""
    return I.identity_components(read_events(spark, tables_dir), reused=False)


def identity_component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: distinct ids and events, exposing placeholder ids that glue users together."""
    log = read_events(spark, tables_dir)
    return I.component_sizes(log, I.identity_components(log))


def top_linked_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 device ids present in the most events."""
    return I.top_linked_ids(read_events(spark, tables_dir), 100)


def identity_without_placeholders(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """Users linked without ids that stand next to more than ``limit`` others, and those ids."""
    return I.components_without_placeholders(read_events(spark, tables_dir), limit)


# Reference SQL for the jobs above, over the input tables as views.

_IDS = f"(select sessionid, {device_ids_sql()} as ids from ad_events)"

EVENT_USER_IDS_SQL = f"select sessionid, ids from {_IDS}"
EVENT_PRIMARY_USER_ID_SQL = f"select sessionid, coalesce(ids[1], '其他') as user_id from {_IDS}"
IDENTITY_VERTICES_SQL = f"""select sessionid, unnest(ids) as id, unnest(generate_series(1, len(ids))) = 1 as first
from {_IDS} where len(ids) > 0"""
IDENTITY_EDGES_SQL = f"select distinct ids[1] as src, unnest(ids) as dst from {_IDS} where len(ids) > 0"
TOP_LINKED_IDS_SQL = f"""select id, count(*) as events
from (select unnest(list_distinct(ids)) as id from {_IDS})
group by id order by events desc, id limit 100"""


def identity_ctes(src: str = "ad_events", key: str | None = None) -> str:
    """CTEs ``ids`` (per row: ``key`` and its id list) and ``cc(id, comp)``: the users."""
    keep = f"{key}, " if key else ""
    return f"""ids as (select {keep}{device_ids_sql()} as ids from {src}),
  {components_ctes(
        "select unnest(ids) as id from ids",
        "select ids[1] as a, unnest(ids) as b from ids where len(ids) > 0",
    )}"""


IDENTITY_COMPONENTS_SQL = f"with recursive {identity_ctes()}\nselect id, comp as user_id from cc"
IDENTITY_COMPONENT_SIZES_SQL = f"""with recursive {identity_ctes()},
  n_ids as (select comp, count(*) as n from cc group by comp),
  n_events as (select c.comp, count(*) as n from ids join cc c on c.id = ids.ids[1] where len(ids.ids) > 0 group by c.comp)
select i.comp as user_id, i.n as n_ids, coalesce(e.n, 0) as n_events
from n_ids i left join n_events e on e.comp = i.comp"""

IDENTITY_WITHOUT_PLACEHOLDERS_SQL = f"""with recursive lists as (select distinct list_distinct({device_ids_sql()}) as ids from ad_events),
  one as (select ids, unnest(ids) as a from lists),
  near as (select distinct a, b from (select a, unnest(ids) as b from one) where a <> b),
  counts as (select v.a as id, count(near.b) as neighbours from (select distinct a from one) v left join near on near.a = v.a group by v.a),
  usual as (select id from counts where neighbours <= 20),
  {components_ctes("select id from usual", "select a, b from near where a in (from usual) and b in (from usual)")}
select counts.id, neighbours, cc.comp as user_id from counts left join cc on cc.id = counts.id"""
