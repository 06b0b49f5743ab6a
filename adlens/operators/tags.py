"""Event taggers and the keyword filter.

A tagger turns events into ``*keys, tag, weight`` rows, one per tag with
weight 1; ``keys`` are whatever columns the caller carries along (the
session id for reports, the user's first device id for profiles). Tags are
a bag: the same tag twice on one event gives two rows.

Pure taggers are column expressions yielding an array of tags per event.
Three taggers need a side table: app names (app dictionary), keywords (stop
list) and business areas (area cache). ``event_tags`` runs all ten in one
scan of the events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import not_blank, not_empty
from adlens.operators.apps import resolve_app_names
from adlens.operators.geo import cache_entries, with_event_cells
from adlens.operators.lookups import bounded_broadcast

# Tag prefixes.
AD_TYPE_PREFIX = "LV"
APP_PREFIX = "APP"
CHANNEL_PREFIX = "CN"
KEYWORD_PREFIX = "K"
PROVINCE_PREFIX = "ZP"
CITY_PREFIX = "ZC"

# client code -> OS tag; any other value gets OS_OTHER_TAG.
OS_TAGS = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER_TAG = "D00010004"

# Exact network type name -> network tag; anything else gets NETWORK_OTHER_TAG.
NETWORK_TAGS = {"Wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER_TAG = "D00020005"

# Exact carrier name -> carrier tag; anything else gets CARRIER_OTHER_TAG.
CARRIER_TAGS = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER_TAG = "D00030004"

# Keywords are split at every '|' and kept when 3 to 8 characters long.
KEYWORD_SEPARATOR = r"\|"
KEYWORD_MIN_LENGTH, KEYWORD_MAX_LENGTH = 3, 8


def _lookup(c: Column, table: dict, other: str) -> Column:
    expr = None
    for key, tag in table.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(key), F.lit(tag))
    return expr.otherwise(F.lit(other))


# Pure tag expressions: each gives one tag or null for an event.

def ad_type_tag() -> Column:
    """'LV' + ad slot type, two digits below 10; none for 0 or below."""
    c = F.col("adspacetype")
    return F.when(c > 0, F.format_string(f"{AD_TYPE_PREFIX}%02d", c))


def ad_name_tag() -> Column:
    """'LV' + ad slot type name when it is not blank; untrimmed."""
    c = F.col("adspacetypename")
    return F.when(not_blank(c), F.concat(F.lit(AD_TYPE_PREFIX), c))


def channel_tag() -> Column:
    """'CN' + ad platform provider id as a decimal integer."""
    return F.concat(F.lit(CHANNEL_PREFIX), F.col("adplatformproviderid").cast("string"))


def os_tag() -> Column:
    return _lookup(F.col("client"), OS_TAGS, OS_OTHER_TAG)


def network_tag() -> Column:
    """Exact, case-sensitive network name match; 'WIFI' and '4G ' are other."""
    return _lookup(F.col("networkmannername"), NETWORK_TAGS, NETWORK_OTHER_TAG)


def carrier_tag() -> Column:
    return _lookup(F.col("ispname"), CARRIER_TAGS, CARRIER_OTHER_TAG)


def province_tag() -> Column:
    c = F.col("provincename")
    return F.when(not_empty(c), F.concat(F.lit(PROVINCE_PREFIX), c))


def city_tag() -> Column:
    c = F.col("cityname")
    return F.when(not_empty(c), F.concat(F.lit(CITY_PREFIX), c))


def app_tag(name: Column) -> Column:
    return F.concat(F.lit(APP_PREFIX), name)


def keyword_pieces() -> Column:
    """Keyword pieces of usable length (in code points), repeats kept, untrimmed."""
    pieces = F.split(F.col("keywords"), KEYWORD_SEPARATOR, -1)
    return F.filter(
        pieces, lambda p: (F.length(p) >= KEYWORD_MIN_LENGTH) & (F.length(p) <= KEYWORD_MAX_LENGTH)
    )


def explode_tags(log: DataFrame, keys: Sequence[str], *tags: Column) -> DataFrame:
    """Rows ``*keys, tag, weight`` for the non-null tag expressions of each event."""
    return log.select(
        *keys, F.explode(F.array_compact(F.array(*tags))).alias("tag"), F.lit(1).alias("weight")
    )


def ad_type_tags(log: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    return explode_tags(log, keys, ad_type_tag())


def ad_name_tags(log: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    return explode_tags(log, keys, ad_name_tag())


def channel_tags(log: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    return explode_tags(log, keys, channel_tag())


def os_tags(log: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    return explode_tags(log, keys, os_tag())


def network_tags(log: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    return explode_tags(log, keys, network_tag())


def carrier_tags(log: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    return explode_tags(log, keys, carrier_tag())


def location_tags(log: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    return explode_tags(log, keys, province_tag(), city_tag())


def app_tags(log: DataFrame, apps: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    """'APP' + name: the logged name unless empty, else the dictionary's, else '其它'."""
    named = resolve_app_names(log.select(*keys, "appid", "appname"), apps, missing="empty")
    return explode_tags(named, keys, app_tag(F.col("app_name")))


def filter_keywords(
    log: DataFrame, stop_words: DataFrame, mode: str = "exclude", keys: Sequence[str] = ("sessionid",)
) -> DataFrame:
    """``*keys, keyword``: each usable keyword piece that is (``'include'``) or
    is not (``'exclude'``) exactly on the stop list. The list is broadcast
    when its size allows, so the events are never shuffled."""
    if mode not in ("exclude", "include"):
        raise ValueError("mode must be 'exclude' or 'include'")
    pieces = log.select(*keys, F.explode(keyword_pieces()).alias("keyword"))
    words = bounded_broadcast(stop_words.select(F.col("word").alias("keyword")).distinct())
    return pieces.join(words, "keyword", "left_anti" if mode == "exclude" else "left_semi").select(
        *keys, "keyword"
    )


def keyword_tags(
    log: DataFrame, stop_words: DataFrame, mode: str = "exclude", keys: Sequence[str] = ("sessionid",)
) -> DataFrame:
    kept = filter_keywords(log, stop_words, mode, keys)
    return kept.select(*keys, F.concat(F.lit(KEYWORD_PREFIX), "keyword").alias("tag"), F.lit(1).alias("weight"))


def business_area_tags(log: DataFrame, cache: DataFrame, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    """One unprefixed tag per cached area of a located event's cell."""
    cells = with_event_cells(log.select(*keys, "long", "lat")).where(F.col("cell").isNotNull())
    joined = cells.join(bounded_broadcast(cache_entries(cache)), "cell")
    return joined.select(*keys, F.explode("areas").alias("tag"), F.lit(1).alias("weight"))


def event_tags(
    log: DataFrame,
    apps: DataFrame,
    stop_words: DataFrame,
    cache: DataFrame,
    keys: Sequence[str] = ("sessionid",),
    extra_taggers: Sequence = (),
) -> DataFrame:
    """The bag of all ten taggers' tags, from one scan of the events.

    The app dictionary and the area cache are looked up with broadcast joins
    (when their size allows), every candidate tag of an event is exploded
    once, and keyword candidates are checked against the stop list with one
    anti join. Other candidates carry a null keyword and always pass.
    ``extra_taggers`` (see ``union_tags``) add tags of one's own to the bag.
    """
    needed = [
        "adspacetype", "adspacetypename", "appid", "appname", "adplatformproviderid", "client",
        "networkmannername", "ispname", "provincename", "cityname", "keywords", "long", "lat",
    ]
    events = resolve_app_names(log.select(*keys, *needed), apps, missing="empty")
    events = with_event_cells(events).join(
        bounded_broadcast(cache_entries(cache)), "cell", "left"
    )

    def plain(tag: Column) -> Column:
        return F.struct(F.lit(None).cast("string").alias("keyword"), tag.alias("tag"))

    fixed = F.filter(
        F.array(
            *[
                plain(t)
                for t in (
                    ad_type_tag(), ad_name_tag(), app_tag(F.col("app_name")), channel_tag(), os_tag(),
                    network_tag(), carrier_tag(), province_tag(), city_tag(),
                )
            ]
        ),
        lambda s: s["tag"].isNotNull(),
    )
    keywords = F.transform(
        F.coalesce(keyword_pieces(), F.array().cast("array<string>")), lambda p: F.struct(p.alias("keyword"), F.concat(F.lit(KEYWORD_PREFIX), p).alias("tag"))
    )
    areas = F.transform(F.coalesce(F.col("areas"), F.array().cast("array<string>")), lambda a: plain(a))
    candidates = events.select(*keys, F.explode(F.concat(fixed, keywords, areas)).alias("c")).select(
        *keys, "c.keyword", "c.tag"
    )
    words = bounded_broadcast(stop_words.select(F.col("word").alias("stop")).distinct())
    kept = candidates.join(words, F.col("keyword") == F.col("stop"), "left_anti")
    bag = kept.select(*keys, "tag", F.lit(1).alias("weight"))
    if extra_taggers:
        bag = bag.unionByName(union_tags(log, extra_taggers, keys))
    return bag


def union_tags(log: DataFrame, taggers: Sequence, keys: Sequence[str] = ("sessionid",)) -> DataFrame:
    """Bag union of any taggers: callables ``(log, keys) -> *keys, tag, weight``.

    This is the extension point for taggers of one's own; side tables are
    bound into the callable (for example with ``functools.partial``).
    """
    frames = [t(log, keys=keys) for t in taggers]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def approx_tag_reach(tags: DataFrame, user: str = "first_id", rsd: float = 0.03) -> DataFrame:
    """Per tag, an estimate of the distinct users carrying it (HyperLogLog++)."""
    return tags.groupBy("tag").agg(F.approx_count_distinct(user, rsd).alias("users"))

