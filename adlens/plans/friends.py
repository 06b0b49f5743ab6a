"""Friend graph jobs: components and the members of each friend group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.graph import component_members, connected_components
from adlens.plans.sql_fragments import components_ctes
from adlens.sources.tables import read_table


def _components(spark: SparkSession, tables_dir: str, reused: bool = False) -> DataFrame:
    vertices = read_table(spark, tables_dir, "friend_vertices")
    edges = read_table(spark, tables_dir, "friend_edges")
    ids = (
        vertices.select("id")
        .unionByName(edges.select(F.col("src").alias("id")))
        .unionByName(edges.select(F.col("dst").alias("id")))
    )
    return connected_components(ids, edges, reused=reused)


def friend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex (listed or only an edge endpoint) with its component's smallest id."""
    return _components(spark, tables_dir)


def friend_group_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per component: its listed members (id, name, age), sorted by id, name, then age."""
    comps = _components(spark, tables_dir)
    vertices = read_table(spark, tables_dir, "friend_vertices").where(F.col("id").isNotNull())
    members = component_members(comps, vertices)
    return members.groupBy("component").agg(
        F.array_sort(F.collect_list(F.struct("id", "name", "age"))).alias("members")
    )


# Reference SQL for the jobs above, over the input tables as views.

_FRIEND_CC = components_ctes(
    "select id from friend_vertices union all select src from friend_edges union all select dst from friend_edges",
    "select src as a, dst as b from friend_edges",
)
FRIEND_COMPONENTS_SQL = f"with recursive {_FRIEND_CC}\nselect id, comp as component from cc"
FRIEND_GROUP_MEMBERS_SQL = f"""with recursive {_FRIEND_CC}
select c.comp as component,
  list({{'id': v.id, 'name': v.name, 'age': v.age}} order by v.id, v.name, v.age nulls first) as members
from friend_vertices v join cc c on c.id = v.id
group by c.comp"""
