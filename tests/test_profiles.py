import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from adlens.operators import profiles as P
from adlens.plans import profiles as J
from adlens.plans import reach
from adlens.plans.sql_fragments import device_ids_sql
from adlens.plans.tags import EVENT_TAGS_SQL
from adlens.schema import EVENT_SCHEMA
from tests import bruteforce
from tests.oracle import assert_same_rows, duck


def _events(spark, rows):
    """Events with every column present: unspecified text '' and numbers 0."""
    full = []
    for r in rows:
        zero = {"string": "", "int": 0, "double": 0.0}
        d = {f.name: zero[f.dataType.simpleString()] for f in EVENT_SCHEMA.fields}
        d.update(r)
        full.append(tuple(d[f.name] for f in EVENT_SCHEMA.fields))
    return spark.createDataFrame(full, EVENT_SCHEMA)


def _side_tables(spark):
    apps = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    cache = spark.createDataFrame([], "cell string, areas string")
    return apps, stop, cache


def test_worked_profile_example(spark):
    log = _events(
        spark,
        [
            {"sessionid": "1", "imei": "a", "mac": "b", "keywords": "car"},
            {"sessionid": "2", "mac": "b", "idfa": "c", "keywords": "car"},
            {"sessionid": "3", "idfa": "c", "keywords": "toy"},
            {"sessionid": "4", "imei": "Aa", "keywords": "toy|toy"},
            {"sessionid": "5", "imei": "BB", "keywords": "car"},
            {"sessionid": "6", "mac": " ", "keywords": "car"},
        ],
    )
    profiles = P.user_profiles(log, *_side_tables(spark))
    got = {r.user_id: (r.ids, {k: v for k, v in r.tags.items() if k.startswith("K")}) for r in profiles.collect()}
    assert got == {
        "IDc": (["IDc", "IMa", "MCb"], {"Kcar": 2, "Ktoy": 1}),
        "IMAa": (["IMAa"], {"Ktoy": 2}),
        "IMBB": (["IMBB"], {"Kcar": 1}),
    }
    # every event with an id carries its four always-present tags
    assert sum(profiles.collect()[0].tags.values()) >= 4


def test_profile_text_format(spark):
    profiles = spark.createDataFrame(
        [Row(user_id="IDc", ids=["IDc", "IMa"], tags={"Kcar": 2, "D00010004": 3})],
        "user_id string, ids array<string>, tags map<string,bigint>",
    )
    got = P.profile_text(profiles).collect()[0]
    assert got.profile == "(D00010004,3),(IDc,0),(IMa,0),(Kcar,2)"


def _numbered(tables_dir):
    con = duck(tables_dir)
    con.execute(
        f"create table numbered as select row_number() over () as rid, * from read_parquet('{tables_dir}/ad_events.parquet')"
    )
    con.execute("create or replace view ad_events as select * replace (cast(rid as varchar) as sessionid) from numbered")
    rows_ids = {int(r[0]): r[1] for r in con.execute(f"select sessionid, {device_ids_sql()} from ad_events").fetchall()}
    rows_tags = [(int(r[0]), r[1]) for r in con.execute(f"select sessionid, tag from ({EVENT_TAGS_SQL})").fetchall()]
    return con, rows_ids, rows_tags


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def expected_profiles(request, data_root):
    tables_dir = f"{data_root}/{request.param}"
    con, rows_ids, rows_tags = _numbered(tables_dir)
    labels, weights = bruteforce.user_tag_weights(rows_ids, rows_tags)
    return tables_dir, con, rows_ids, rows_tags, labels, weights


def test_user_tag_weights_match_brute_force(spark, expected_profiles):
    tables_dir, _, _, _, _, weights = expected_profiles
    got = J.user_tag_weights(spark, tables_dir)
    assert got.columns == ["user_id", "tag", "weight"]
    assert_same_rows(got.collect(), [(u, t, w) for (u, t), w in weights.items()], "user_tag_weights")


def test_user_profiles_and_text_match_brute_force(spark, expected_profiles):
    tables_dir, _, _, _, labels, weights = expected_profiles
    ids = bruteforce.group_ids(labels)
    tags = {u: {} for u in ids}
    for (u, t), w in weights.items():
        tags[u][t] = w
    got = J.user_profiles(spark, tables_dir)
    assert got.columns == ["user_id", "ids", "tags"]
    rows = got.collect()
    assert {r.user_id: (r.ids, dict(r.tags)) for r in rows} == {u: (ids[u], tags[u]) for u in ids}

    def text(u):
        entries = sorted([(i, 0) for i in ids[u]] + list(tags[u].items()))
        return ",".join(f"({t},{w})" for t, w in entries)

    texts = J.profile_text(spark, tables_dir)
    assert texts.columns == ["user_id", "profile"]
    assert {r.user_id: r.profile for r in texts.collect()} == {u: text(u) for u in ids}


def test_daily_upsert_replaces_only_the_day_of_batch_users(spark, expected_profiles, out_dir):
    tables_dir, con, _, _, labels, weights = expected_profiles
    day = "2026-12-03"
    ids = bruteforce.group_ids(labels)
    new = {}
    for u in ids:
        tags = sorted((t, w) for (uu, t), w in weights.items() if uu == u)
        new[u] = (u, day, ids[u], [{"tag": t, "weight": w} for t, w in tags])
    stored = con.execute("select user_id, day, ids, tags from profile_store").fetchall()
    kept = [
        (u, d, i, t)
        for u, d, i, t in stored
        if not (d == day and u in new)
    ]
    expected = kept + list(new.values())
    got = J.daily_profile_upsert(spark, tables_dir, day=day)
    assert got.columns == ["user_id", "day", "ids", "tags"]
    assert_same_rows(got.collect(), expected, "daily_profile_upsert")


def test_upsert_creates_store_and_rerun_is_stable(spark, out_dir):
    store = f"{out_dir}/store"
    rows = spark.createDataFrame(
        [("u1", "2026-12-01", ["u1"], [("Ka", 1)]), ("u2", "2026-12-02", ["u2"], [("Kb", 2)])],
        "user_id string, day string, ids array<string>, tags array<struct<tag:string,weight:bigint>>",
    )
    from adlens.sources import profile_store

    first = profile_store.upsert_day(spark, rows.where(F.col("day") == "2026-12-01"), store, "2026-12-01")
    assert sorted(r.user_id for r in first.collect()) == ["u1"]
    batch = spark.createDataFrame(
        [("u1", "2026-12-02", ["u1"], [("Kz", 9)])],
        "user_id string, day string, ids array<string>, tags array<struct<tag:string,weight:bigint>>",
    )
    profile_store.upsert_day(spark, rows.where(F.col("day") == "2026-12-02"), store, "2026-12-02")
    once = sorted(map(str, profile_store.upsert_day(spark, batch, store, "2026-12-02").collect()))
    twice = sorted(map(str, profile_store.upsert_day(spark, batch, store, "2026-12-02").collect()))
    assert once == twice
    assert len(once) == 3


def _within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 15 else 0.15 * exact)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_users(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    con = duck(tables_dir)
    first = f"({device_ids_sql()})[1]"
    exact_region = {
        (p, c): n
        for p, c, n in con.execute(
            f"select provincename, cityname, count(distinct {first}) from ad_events where {first} is not null group by all"
        ).fetchall()
    }
    got = {(r.provincename, r.cityname): r.users for r in reach.approx_distinct_users_by_region(spark, tables_dir).collect()}
    assert got.keys() == exact_region.keys()
    assert all(_within(got[k], exact_region[k]) for k in got)

    from adlens.plans.tags import _DICT
    from adlens.plans.sql_fragments import not_blank_sql

    rows = con.execute(
        f"""select coalesce(case when {not_blank_sql('e.appname')} then e.appname end, d.appname, '其它') as app, count(distinct e.u)
            from (select appid, appname, {first} as u from ad_events) e left join {_DICT} d on d.appid = e.appid
            where e.u is not null group by 1"""
    ).fetchall()
    exact_app = dict(rows)
    got_app = {r.app_name: r.users for r in reach.approx_distinct_users_by_app(spark, tables_dir).collect()}
    assert got_app.keys() == exact_app.keys()
    assert all(_within(got_app[k], exact_app[k]) for k in got_app)


def test_approx_tag_reach(spark, expected_profiles):
    tables_dir, _, rows_ids, rows_tags, _, _ = expected_profiles
    users = {}
    for row, tag in rows_tags:
        ids = rows_ids.get(row)
        if ids:
            users.setdefault(tag, set()).add(ids[0])
    got = {r.tag: r.users for r in J.approx_tag_reach(spark, tables_dir).collect()}
    assert got.keys() == users.keys()
    assert all(_within(got[t], len(users[t])) for t in got)


PROFILE_SQL_CASES = [
    (J.user_tag_weights, J.USER_TAG_WEIGHTS_SQL),
    (J.user_profiles, J.USER_PROFILES_SQL),
    (J.profile_text, J.PROFILE_TEXT_SQL),
    (J.daily_profile_upsert, J.DAILY_PROFILE_UPSERT_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PROFILE_SQL_CASES, ids=[c[0].__name__ for c in PROFILE_SQL_CASES])
def test_profile_jobs_match_reference_sql(spark, data_root, tables, job, sql):
    from tests.oracle import assert_matches_sql

    tables_dir = f"{data_root}/{tables}"
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, job.__name__)
