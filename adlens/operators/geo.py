"""Geography: locate events, bucket points into geohash cells, read geocoder
answers and keep the cache of business areas per cell.

A point is located when 73 <= lon <= 136 and 3 <= lat < 53 (the mainland
box). Coordinates arrive as text; anything that is not a decimal number
counts as 0 and so falls outside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import with_geohash
from adlens.functions.text import not_blank, parse_decimal
from adlens.operators.lookups import bounded_broadcast

# The mainland bounding box: lon in [73, 136], lat in [3, 53).
LON_MIN, LON_MAX = 73.0, 136.0
LAT_MIN, LAT_MAX = 3.0, 53.0
CELL_PRECISION = 6


def event_lon() -> Column:
    return parse_decimal(F.col("long"))


def event_lat() -> Column:
    return parse_decimal(F.col("lat"))


def in_box(lon: Column, lat: Column) -> Column:
    return (lon >= LON_MIN) & (lon <= LON_MAX) & (lat >= LAT_MIN) & (lat < LAT_MAX)


def located_events(log: DataFrame, keep: list[str] | tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """Events inside the box, with parsed ``lon`` and ``lat``; others are dropped."""
    return (
        log.select(*keep, event_lon().alias("lon"), event_lat().alias("lat"))
        .where(in_box(F.col("lon"), F.col("lat")))
    )


def with_event_cells(log: DataFrame, out: str = "cell") -> DataFrame:
    """Add ``out``: the event's cell when it is located, else null."""
    df = log.withColumns({"_lon": event_lon(), "_lat": event_lat()})
    located = in_box(F.col("_lon"), F.col("_lat"))
    df = df.withColumns({c: F.when(located, F.col(c)) for c in ("_lon", "_lat")})
    return with_geohash(df, "_lon", "_lat", out).drop("_lon", "_lat")


def assign_cells(points: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """Add ``cell``, the geohash of (lon, lat)."""
    return with_geohash(points, "lon", "lat", "cell", precision)


def split_areas(areas: Column) -> Column:
    """Area text split at every ',', empty pieces dropped, order kept."""
    return F.filter(F.split(areas, ",", -1), lambda a: F.length(a) > 0)


def cache_entries(cache: DataFrame) -> DataFrame:
    """The area cache as ``cell, areas`` with ``areas`` an array of names."""
    return cache.select("cell", split_areas(F.col("areas")).alias("areas"))


def lookup_business_areas(points: DataFrame, cache: DataFrame) -> DataFrame:
    """Attach the cached areas of each point's cell (null when the cell is unknown)."""
    return points.join(bounded_broadcast(cache_entries(cache)), "cell", "left")


def uncached_cells(points: DataFrame, cache: DataFrame) -> DataFrame:
    """Cells of ``points`` missing from the cache, each with its smallest (lon, lat).

    Points are reduced to one row per cell inside each task before the
    shuffle, so a crowded cell costs one row per task.
    """
    per_cell = points.groupBy("cell").agg(F.min(F.struct("lon", "lat")).alias("p"))
    missing = per_cell.join(bounded_broadcast(cache.select("cell")), "cell", "left_anti")
    return missing.select("cell", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"))


# What is read of an answer. Of a repeated key, the last value counts.
_ANSWER = "struct<status:string,regeocode:struct<addressComponent:struct<businessAreas:{areas}>>,end:boolean>"
_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def _parsed_body(body: Column, areas: str) -> Column:
    """The body and an end mark as an array.

    Spark's JSON parser ignores what follows a complete value. In an array that has
    to end with a second element, such text becomes an error or a further element.
    """
    return F.from_json(
        F.concat(F.lit("["), body, F.lit(',{"end":true}]')), f"array<{_ANSWER.format(areas=areas)}>", _JSON_OPTIONS
    )


def _answer(parsed: Column) -> Column:
    """The fields of a body that is exactly one JSON object, else null."""
    return F.when((F.size(parsed) == 2) & F.get(parsed, 1)["end"], F.get(parsed, 0))


def with_answer_areas(responses: DataFrame) -> DataFrame:
    """Add ``areas``: the business area names in each reverse-geocoder answer ``body``.

    The answer counts when the body is valid JSON whose ``status`` is the
    string "1" or the integer 1. Names are taken from the objects in
    ``regeocode.addressComponent.businessAreas`` that carry a non-blank string
    ``name``; each name is split at ',' and empty pieces are dropped. Anything
    else, malformed JSON included, gives an empty array.
    """
    parsed = responses.withColumn("_parsed", _parsed_body(F.col("body"), "array<variant>")).withColumn(
        "_answer", _answer(F.col("_parsed"))
    )
    elements = F.col("_answer.regeocode.addressComponent.businessAreas")
    names = F.transform(elements, lambda e: F.try_variant_get(e, "$.name", "variant"))
    # A variant cannot hold an object that repeats a key. Such areas are read again, one by one.
    texts = _answer(_parsed_body(F.col("body"), "array<string>"))["regeocode"]["addressComponent"]["businessAreas"]
    objects = F.filter(texts, lambda e: e.startswith("{"))
    again = F.transform(objects, lambda e: F.from_json(e, "name variant", _JSON_OPTIONS)["name"])
    answered = F.col("_answer.status") == "1"
    parsed = parsed.withColumn("_names", F.when(answered, F.when(elements.isNotNull(), names).otherwise(again)))
    words = F.transform(
        F.filter("_names", lambda n: F.schema_of_variant(n) == "STRING"), lambda n: F.try_variant_get(n, "$", "string")
    )
    pieces = F.flatten(F.transform(F.filter(words, lambda n: not_blank(n)), lambda n: split_areas(n)))
    return parsed.withColumn("areas", F.coalesce(pieces, F.array().cast("array<string>"))).drop("_parsed", "_answer", "_names")


def parse_area_responses(responses: DataFrame) -> DataFrame:
    """Geocoder answers with ``areas``: the business area names (empty when none)."""
    return with_answer_areas(responses.select("lon", "lat", "fetched_at", "body")).select("lon", "lat", "fetched_at", "areas", "body")


def refresh_area_cache(cache: DataFrame, wanted_cells: DataFrame, responses: DataFrame) -> DataFrame:
    """The cache plus newly answered cells; existing entries never change.

    ``wanted_cells`` lists cells that events need (one ``cell`` column). For
    each wanted cell the cache lacks, the answers whose point falls in it and
    that name at least one area are considered, and the one with the smallest
    (lon, lat), then earliest ``fetched_at``, then smallest body is stored,
    its names joined by ','. Running it again on its own output adds nothing.
    """
    missing = wanted_cells.select("cell").distinct().join(cache.select("cell"), "cell", "left_anti")
    asked = assign_cells(responses).join(missing, "cell", "left_semi")
    new = (
        with_answer_areas(asked.select("cell", "lon", "lat", "fetched_at", "body"))
        .where(F.size("areas") > 0)
        .groupBy("cell")
        .agg(F.min(F.struct("lon", "lat", "fetched_at", "body", "areas")).alias("best"))
        .select("cell", F.array_join(F.col("best.areas"), ",").alias("areas"))
    )
    return cache.select("cell", "areas").unionByName(new)


def distinct_points(log: DataFrame) -> DataFrame:
    """Distinct located (lon, lat) points of the events."""
    return located_events(log, keep=()).distinct()


def area_event_counts(log: DataFrame, cache: DataFrame) -> DataFrame:
    """How many event tags each business area receives.

    Events are counted per cell first (partial counts in each scan task),
    so the cache join and the final shuffle see one row per cell, not one
    per event. An entry naming an area twice counts it twice.
    """
    per_cell = (
        with_event_cells(log.select("long", "lat"))
        .where(F.col("cell").isNotNull())
        .groupBy("cell")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    tagged = per_cell.join(cache_entries(cache), "cell").select(F.explode("areas").alias("area"), "n")
    return tagged.groupBy("area").agg(F.sum("n").alias("events"))
