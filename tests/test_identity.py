import random

import pytest
from pyspark.sql import functions as F

from adlens.operators.graph import connected_components
from adlens.plans import friends, identity as J
from adlens.plans.sql_fragments import device_ids_sql
from tests import bruteforce
from tests.oracle import assert_matches_sql, assert_same_rows, duck

CASES = [
    (J.event_user_ids, J.EVENT_USER_IDS_SQL),
    (J.event_primary_user_id, J.EVENT_PRIMARY_USER_ID_SQL),
    (J.identity_vertices, J.IDENTITY_VERTICES_SQL),
    (J.identity_edges, J.IDENTITY_EDGES_SQL),
    (J.top_linked_ids, J.TOP_LINKED_IDS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_identity_job_matches_reference_sql(spark, data_root, tables, job, sql):
    tables_dir = f"{data_root}/{tables}"
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, job.__name__)


def _row_ids(tables_dir):
    con = duck(tables_dir)
    return [r[0] for r in con.execute(f"select {device_ids_sql()} from ad_events").fetchall()]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_identity_components_match_union_find(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    uf = bruteforce.UnionFind()
    for ids in _row_ids(tables_dir):
        for i in ids:
            uf.union(ids[0], i)
    expected = sorted(uf.labels().items())
    got = J.identity_components(spark, tables_dir)
    assert got.columns == ["id", "user_id"]
    assert sorted(map(tuple, got.collect())) == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_component_sizes_match_union_find(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    rows = _row_ids(tables_dir)
    uf = bruteforce.UnionFind()
    for ids in rows:
        for i in ids:
            uf.union(ids[0], i)
    labels = uf.labels()
    n_ids, n_events = {}, {}
    for i, u in labels.items():
        n_ids[u] = n_ids.get(u, 0) + 1
    for ids in rows:
        if ids:
            u = labels[ids[0]]
            n_events[u] = n_events.get(u, 0) + 1
    expected = [(u, n_ids[u], n_events.get(u, 0)) for u in n_ids]
    got = J.identity_component_sizes(spark, tables_dir)
    assert got.columns == ["user_id", "n_ids", "n_events"]
    assert_same_rows(got.collect(), expected, "identity_component_sizes")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_friend_components_match_union_find(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    con = duck(tables_dir)
    vertices = [r[0] for r in con.execute("select id from friend_vertices").fetchall()]
    edges = con.execute("select src, dst from friend_edges").fetchall()
    ends = [v for e in edges for v in e]
    expected = sorted(bruteforce.components(vertices + ends, edges).items())
    got = friends.friend_components(spark, tables_dir)
    assert got.columns == ["id", "component"]
    assert sorted(map(tuple, got.collect())) == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_friend_group_members(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    con = duck(tables_dir)
    vertex_rows = con.execute("select id, name, age from friend_vertices where id is not null").fetchall()
    edges = con.execute("select src, dst from friend_edges").fetchall()
    labels = bruteforce.components([v[0] for v in vertex_rows] + [v for e in edges for v in e], edges)
    groups = {}
    for v in vertex_rows:
        groups.setdefault(labels[v[0]], []).append(v)

    def order(m):
        return (m[0], m[1], m[2] is not None, m[2] if m[2] is not None else 0)

    expected = [
        (c, [{"id": m[0], "name": m[1], "age": m[2]} for m in sorted(ms, key=order)]) for c, ms in groups.items()
    ]
    got = friends.friend_group_members(spark, tables_dir)
    assert got.columns == ["component", "members"]
    assert_same_rows(got.collect(), expected, "friend_group_members")


def test_ring_tail_and_pair(spark):
    # A made-up graph: the ring 30-70-50-90 with the tail 90-20-80, the pair 40-60, and 10 alone.
    edges = [(30, 70), (70, 50), (50, 90), (90, 30), (20, 90), (80, 20), (60, 40), (10, 10)]
    e = spark.createDataFrame(edges, "src long, dst long")
    v = spark.createDataFrame([(i,) for i in range(10, 100, 10)], "id long")
    got = dict(map(tuple, connected_components(v, e).collect()))
    assert got == {10: 10, 20: 20, 30: 20, 50: 20, 70: 20, 80: 20, 90: 20, 40: 40, 60: 40}


def test_long_chain_and_random_graph(spark):
    rnd = random.Random(7)
    n = 3000
    chain = [(i, i + 1) for i in range(1000, 1000 + n)]
    rnd.shuffle(chain)
    extra = [(rnd.randrange(10000, 20000), rnd.randrange(10000, 20000)) for _ in range(4000)]
    edges = chain + extra + [(5, 5), (17, 17)]
    vertices = [5, 17, 99]
    e = spark.createDataFrame(edges, "src long, dst long")
    v = spark.createDataFrame([(x,) for x in vertices + [a for ed in edges for a in ed]], "id long")
    expected = bruteforce.components(vertices + [a for ed in edges for a in ed], edges)
    got = dict(map(tuple, connected_components(v, e).collect()))
    assert got == expected


def test_string_ids_keep_case_and_spaces(spark):
    edges = [("IMa", "IMA"), (" x", "x2"), ("x", "x3")]
    e = spark.createDataFrame(edges, "src string, dst string")
    v = e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id")))
    got = dict(map(tuple, connected_components(v, e).collect()))
    assert got == {"IMa": "IMA", "IMA": "IMA", " x": " x", "x2": " x", "x": "x", "x3": "x"}


SQL_CASES = [
    (J.identity_components, J.IDENTITY_COMPONENTS_SQL),
    (J.identity_component_sizes, J.IDENTITY_COMPONENT_SIZES_SQL),
    (friends.friend_components, friends.FRIEND_COMPONENTS_SQL),
    (friends.friend_group_members, friends.FRIEND_GROUP_MEMBERS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_component_jobs_match_reference_sql(spark, data_root, tables, job, sql):
    tables_dir = f"{data_root}/{tables}"
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, job.__name__)
