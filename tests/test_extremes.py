"""Coordinates far outside the globe, and events without a usable date."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adlens.functions.geohash import with_geohash
from adlens.operators import geo, reports
from adlens.plans import tags
from adlens.sources.tables import read_events

EXTREMES = ["1e18", "-1e18", "1e400", "99999999999999999999"]


def test_geohash_of_any_number(spark):
    rows = [(1e18, 1e18), (-1e18, -1e18), (math.inf, -math.inf), (180.0, 90.0), (None, 10.0)]
    cells = with_geohash(spark.createDataFrame(rows, "lon double, lat double"), "lon", "lat").collect()
    assert [r["cell"] for r in cells] == ["zzzzzz", "000000", "pbpbpb", "zzzzzz", None]


@pytest.mark.parametrize("column", ["long", "lat"])
def test_extreme_coordinates_only_lose_the_area_tag(spark, data_root, tmp_path, column):
    tables_dir = f"{data_root}/sf0.001"
    log = read_events(spark, tables_dir)
    value = F.element_at(F.array(*map(F.lit, EXTREMES)), (F.pmod(F.xxhash64("sessionid"), F.lit(4)) + 1).cast("int"))
    for name in ("app_dictionary", "stop_words", "area_cache"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    log.withColumn(column, value).write.parquet(f"{tmp_path}/ad_events.parquet")
    found = tags.event_tags(spark, str(tmp_path))
    assert found.count() == tags.event_tags(spark, tables_dir).count() - tags.business_area_tags(spark, tables_dir).count()
    assert geo.with_event_cells(read_events(spark, str(tmp_path))).where("cell is not null").isEmpty()


def test_request_days(spark):
    cases = {
        None: "empty", "": "empty", "0000-00-00 00:00:00": "zero", "2026-02-30 10:00:00": "invalid", "soon": "invalid",
        " 2026-12-01": "invalid", "2026-12-1 10:00": "invalid", "2026-11-30 23:59:59": "late", "2026-12-01": "2026-12-01",
        "2026-12-05 01:02:03": "2026-12-05",
    }
    rows = spark.createDataFrame([(d,) for d in cases], "requestdate string")
    assert [r[0] for r in rows.select(reports.request_day("2026-12-01")).collect()] == list(cases.values())
