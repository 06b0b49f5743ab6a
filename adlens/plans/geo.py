"""Geography jobs: located events, geohash cells, geocoder answers and the
business-area cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import geo
from adlens.plans.sql_fragments import decimal_sql, geohash_sql, in_box_sql, not_blank_sql
from adlens.session import scratch_path
from adlens.sources.tables import read_events, read_table


def located_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose coordinates parse and lie inside the mainland box."""
    return geo.located_events(read_events(spark, tables_dir))


def geohash_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct located point with its six-character geohash cell."""
    return geo.assign_cells(geo.distinct_points(read_events(spark, tables_dir)))


def geocoder_area_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business area names extracted from each stored geocoder answer."""
    return geo.parse_area_responses(read_table(spark, tables_dir, "geo_responses")).drop("body")


def uncached_geo_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of located events the area cache lacks, each with one point to geocode."""
    points = geo.assign_cells(geo.distinct_points(read_events(spark, tables_dir)))
    return geo.uncached_cells(points, read_table(spark, tables_dir, "area_cache"))


def point_business_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct located point with its cell and the cell's cached areas (null if none)."""
    points = geo.assign_cells(geo.distinct_points(read_events(spark, tables_dir)))
    return geo.lookup_business_areas(points, read_table(spark, tables_dir, "area_cache")).select(
        "lon", "lat", "cell", "areas"
    )


def business_area_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many event tags each business area receives."""
    return geo.area_event_counts(read_events(spark, tables_dir), read_table(spark, tables_dir, "area_cache"))


def business_area_cache_refresh(spark: SparkSession, tables_dir: str, cache_out: str | None = None) -> DataFrame:
    """Add answered areas for newly seen cells to the cache and write the new cache.

    Existing entries never change; cells without an answer naming an area
    are not added. The new cache is written as Parquet to ``cache_out`` (a
    fresh folder under the shared folder by default) and read back.
    """
    cache = read_table(spark, tables_dir, "area_cache")
    points = geo.assign_cells(geo.distinct_points(read_events(spark, tables_dir)))
    wanted = geo.uncached_cells(points, cache).select("cell")
    refreshed = geo.refresh_area_cache(cache, wanted, read_table(spark, tables_dir, "geo_responses"))
    path = cache_out or scratch_path(spark, "area-cache")
    refreshed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Reference SQL for the jobs above, over the input tables as views.

_POINTS = f"""(select sessionid, lon, lat from
  (select sessionid, {decimal_sql('long')} as lon, {decimal_sql('lat')} as lat from ad_events)
  where {in_box_sql('lon', 'lat')})"""
_CELLS = f"(select distinct lon, lat, {geohash_sql('lon', 'lat')} as cell from (select distinct lon, lat from {_POINTS}))"
_CACHE_LISTS = "(select cell, list_filter(string_split(areas, ','), lambda a: length(a) > 0) as areas from area_cache)"
_ANSWER_AREAS = f"""case when json_valid(body) then (
    case when json_type(body, '$.status') in ('VARCHAR', 'UBIGINT', 'BIGINT') and body->>'$.status' = '1'
              and json_type(body, '$.regeocode.addressComponent.businessAreas') = 'ARRAY'
         then flatten(list_transform(
                list_filter(json_extract(body, '$.regeocode.addressComponent.businessAreas[*]'),
                            lambda e: json_type(e) = 'OBJECT' and coalesce(json_type(e, '$.name') = 'VARCHAR', false)
                                 and {not_blank_sql("e->>'$.name'")}),
                lambda e: list_filter(string_split(e->>'$.name', ','), lambda p: length(p) > 0)))
         else cast([] as varchar[]) end)
  else cast([] as varchar[]) end"""
_UNCACHED = f"""(select cell, lon, lat from (
    select cell, lon, lat, row_number() over (partition by cell order by lon, lat) as rn from {_CELLS})
  where rn = 1 and cell not in (select cell from area_cache))"""

LOCATED_EVENTS_SQL = f"select sessionid, lon, lat from {_POINTS}"
GEOHASH_CELLS_SQL = f"select lon, lat, cell from {_CELLS}"
GEOCODER_AREA_NAMES_SQL = f"select lon, lat, fetched_at, {_ANSWER_AREAS} as areas from geo_responses"
UNCACHED_GEO_CELLS_SQL = f"select cell, lon, lat from {_UNCACHED}"
POINT_BUSINESS_AREAS_SQL = f"select p.lon, p.lat, p.cell, c.areas from {_CELLS} p left join {_CACHE_LISTS} c on c.cell = p.cell"
BUSINESS_AREA_EVENT_COUNTS_SQL = f"""select a.area, count(*) as events
from (select {geohash_sql('lon', 'lat')} as cell from {_POINTS}) p
join (select cell, unnest(areas) as area from {_CACHE_LISTS}) a on a.cell = p.cell
group by a.area"""
BUSINESS_AREA_CACHE_REFRESH_SQL = f"""with answers as (
  select lon, lat, fetched_at, body, {_ANSWER_AREAS} as areas from geo_responses),
answered as (
  select {geohash_sql('lon', 'lat')} as cell, lon, lat, fetched_at, body, areas from answers where len(areas) > 0),
best as (
  select cell, areas from (
    select cell, areas, row_number() over (partition by cell order by lon, lat, fetched_at, body) as rn from answered)
  where rn = 1)
select cell, areas from area_cache
union all
select b.cell, array_to_string(b.areas, ',') as areas from best b join {_UNCACHED} u on u.cell = b.cell"""
