"""Connected components of large graphs with DataFrame joins and aggregates.

The algorithm alternates the large-star and small-star steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Edges are
kept oriented from the larger to the smaller endpoint (``child > parent``).

* Large-star: every edge (v, u) with v > u is replaced by (v, m(u)), where
  m(u) is the smallest of u and its neighbours.
* Small-star: every node u hangs itself and all of its smaller neighbours on
  the smallest of them.

The rounds end when the edges form a forest of stars (each child has one
parent and no parent is a child); then each star's centre is the smallest
id of its component. The number of rounds grows with the logarithm of the
graph size, not its diameter, so long chains do not need long loops.

Each round is written as Parquet to the session's shared checkpoint folder,
which cuts the lineage and lets a lost executor resume from the last round. Every step is
a join or an aggregate with partial aggregation. A hub vertex (a placeholder
id shared by millions of events) makes one join key hot. The smallest
neighbours are therefore written out before they are joined, so that adaptive
execution can split that key. Nothing is collected to the driver, nor broadcast
through it: joins are told to shuffle, as both sides grow with the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import materialize

DEFAULT_MAX_ROUNDS = 100


def _oriented(edges: DataFrame) -> DataFrame:
    """Undirected, deduplicated edges without self-loops, as (child > parent)."""
    return (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.greatest("src", "dst").alias("child"), F.least("src", "dst").alias("parent"))
        .distinct()
    )


def _smallest_parent(e: DataFrame) -> DataFrame:
    return materialize(e.groupBy("child").agg(F.min("parent").alias("m")), "cc-smallest")


def large_star(e: DataFrame) -> DataFrame:
    """Hang every larger neighbour of u on m(u), the smallest of u and its neighbours."""
    m = _smallest_parent(e).withColumnRenamed("child", "parent")
    return e.join(m.hint("merge"), "parent", "left").select("child", F.coalesce("m", "parent").alias("parent")).distinct()


def small_star(e: DataFrame) -> DataFrame:
    """Hang u and all of its smaller neighbours on the smallest of them."""
    m = _smallest_parent(e)
    moved = e.join(m.hint("merge"), "child").select(F.col("parent").alias("child"), F.col("m").alias("parent"))
    return (
        moved.where(F.col("child") != F.col("parent"))
        .unionByName(m.select("child", F.col("m").alias("parent")))
        .distinct()
    )


def is_star_forest(e: DataFrame) -> bool:
    """True when every child has exactly one parent and no parent is itself a child."""
    roles = e.select(F.col("child").alias("v"), F.lit(1).alias("c"), F.lit(0).alias("p")).unionByName(
        e.select(F.col("parent").alias("v"), F.lit(0).alias("c"), F.lit(1).alias("p"))
    )
    bad = roles.groupBy("v").agg(F.sum("c").alias("c"), F.max("p").alias("p")).where(
        (F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1))
    )
    return bad.isEmpty()


def star_forest(edges: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Rewrite ``src, dst`` edges into ``child, parent`` stars, one per component.

    Raises when the rounds do not converge within ``max_rounds``.
    """
    e = materialize(_oriented(edges), "cc-edges")
    if is_star_forest(e):
        return e
    for _ in range(max_rounds):
        # Both steps read their input three times; writing each step's
        # output keeps Spark from recomputing the previous step per read.
        e = materialize(large_star(e), "cc-large-star")
        e = materialize(small_star(e), "cc-small-star")
        if is_star_forest(e):
            return e
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(
    vertices: DataFrame, edges: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS, reused: bool = True
) -> DataFrame:
    """Label every vertex with the smallest id of its connected component.

    ``vertices`` has an ``id`` column and ``edges`` has ``src, dst`` of the
    same type; direction, repeats and self-loops do not matter. Null ids are
    ignored. A vertex without edges labels itself. Returns ``id, component``.
    When the caller reads the labels more than once (``reused``), they are
    written to the shared folder so later reads do not repeat the final join.
    """
    stars = star_forest(edges, max_rounds)
    ids = vertices.select("id").where(F.col("id").isNotNull()).distinct()
    labels = ids.join(stars.withColumnRenamed("child", "id").hint("merge"), "id", "left").select(
        "id", F.coalesce("parent", "id").alias("component")
    )
    return materialize(labels, "cc-labels") if reused else labels


def component_members(components: DataFrame, records: DataFrame) -> DataFrame:
    """Attach each record (with an ``id`` column) to its vertex's component; all records are kept."""
    return records.join(components, "id")
