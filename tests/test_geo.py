import pytest
from pyspark.sql import functions as F

from adlens.functions.geohash import with_geohash
from adlens.operators import geo
from adlens.plans import geo as G
from tests.oracle import assert_matches_sql

CASES = [
    (G.located_events, G.LOCATED_EVENTS_SQL),
    (G.geohash_cells, G.GEOHASH_CELLS_SQL),
    (G.geocoder_area_names, G.GEOCODER_AREA_NAMES_SQL),
    (G.uncached_geo_cells, G.UNCACHED_GEO_CELLS_SQL),
    (G.point_business_areas, G.POINT_BUSINESS_AREAS_SQL),
    (G.business_area_event_counts, G.BUSINESS_AREA_EVENT_COUNTS_SQL),
    (G.business_area_cache_refresh, G.BUSINESS_AREA_CACHE_REFRESH_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_geo_job_matches_reference_sql(spark, data_root, tables, job, sql):
    tables_dir = f"{data_root}/{tables}"
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, job.__name__)


def _bisect_geohash(lon, lat, precision=6):
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lon_rng, lat_rng = [-180.0, 180.0], [-90.0, 90.0]
    bits, even, out = [], True, ""
    while len(bits) < 5 * precision:
        rng, v = (lon_rng, lon) if even else (lat_rng, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            bits.append(1)
            rng[0] = mid
        else:
            bits.append(0)
            rng[1] = mid
        even = not even
    for i in range(0, len(bits), 5):
        out += alphabet[int("".join(map(str, bits[i : i + 5])), 2)]
    return out


def test_geohash_matches_bisection_including_cell_edges(spark):
    w_lon, w_lat = 360 / 2**15, 180 / 2**15
    points = [(104.0657, 30.6595), (73.0, 3.0), (136.0, 52.999), (90.0, 45.0), (121.5, 31.2)]
    # points exactly on cell edges and one unit in the last place either side
    import math

    for k in (20000, 23456, 28671):
        for j in (16000, 17000, 24575):
            lon, lat = -180 + k * w_lon, -90 + j * w_lat
            points += [(lon, lat), (math.nextafter(lon, -1e9), math.nextafter(lat, -1e9))]
    df = with_geohash(spark.createDataFrame(points, "lon double, lat double"), "lon", "lat")
    for r in df.collect():
        assert r.cell == _bisect_geohash(r.lon, r.lat), (r.lon, r.lat)




def test_box_edges(spark):
    rows = [("a", "73", "3"), ("b", "136", "52.999"), ("c", "136", "53"), ("d", "72.999", "30"), ("e", "", ""),
            ("f", " 116.3 ", "39.9d"), ("g", "NaN", "30"), ("h", None, "30")]
    log = spark.createDataFrame(rows, "sessionid string, long string, lat string")
    got = sorted(r.sessionid for r in geo.located_events(log).collect())
    assert got == ["a", "b", "f"]


def test_answer_areas_cases(spark):
    # made-up geocoder answers covering each parsing rule
    bodies = [
        ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},{"name":"B"}]}}}', ["A", "B"]),
        ('{"status":1,"regeocode":{"addressComponent":{"businessAreas":[[],{"name":"A"},7]}}}', ["A"]),
        ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A,B"}]}}}', ["A", "B"]),
        ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[]]}}}', []),
        ('{"status":"1","regeocode":{}}', []),
        ('{"status":"0","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}', []),
        ('{"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}', []),
        ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"id":"x"},{"name":" "},{"name":5}]}}}', []),
        ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}', []),
        ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}} x', []),
        ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}}', []),
        ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}{"status":"0"}', []),
        (' {"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}} ', ["A"]),
        # repeated keys: the last value counts, at every level
        ('{"status":"0","status":"1","regeocode":5,"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}', ["A"]),
        ('{"status":"1","status":"0","regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}', []),
        ('{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"A","name":"B,C"},"x",{"name":5}]}}}', ["B", "C"]),
        ('{"status":"1","x":{"y":1,"y":2},"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"}]}}}', ["A"]),
        ("{'status':'1','regeocode':{'addressComponent':{'businessAreas':[{'name':'A'}]}}}", []),
    ]
    df = spark.createDataFrame([(b,) for b, _ in bodies], "body string")
    got = [r.areas for r in geo.with_answer_areas(df).collect()]
    assert got == [want for _, want in bodies]


def test_cache_refresh_is_idempotent(spark):
    cache = spark.createDataFrame([("wm6n2j", "Old")], "cell string, areas string")
    # made-up answers: two for one new cell, one for a cached cell
    responses = spark.createDataFrame(
        [
            (121.5, 31.2, '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"Later"}]}}}', "2026-11-02"),
            (121.5, 31.2, '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"First"}]}}}', "2026-11-01"),
            (104.0657, 30.6595, '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"New"}]}}}', "2026-11-01"),
        ],
        "lon double, lat double, body string, fetched_at string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    wanted = spark.createDataFrame([("wtw3kz",), ("wm6n2j",)], "cell string")
    once = geo.refresh_area_cache(cache, wanted, responses)
    assert sorted(map(tuple, once.collect())) == [("wm6n2j", "Old"), ("wtw3kz", "First")]
    twice = geo.refresh_area_cache(once, wanted, responses)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
