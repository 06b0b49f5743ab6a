"""Tagging, keyword and dictionary jobs.

Every tagger job returns ``sessionid, tag, weight`` rows, one per tag of
every event (repeats kept). ``event_tags`` gathers all ten taggers from one
scan of the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import apps as A
from adlens.operators import tags as T
from adlens.plans.sql_fragments import app_dictionary_sql, decimal_sql, geohash_sql, in_box_sql, not_blank_sql
from adlens.sources.dictionaries import app_dictionary, stop_words
from adlens.sources.tables import read_events, read_table


def _apps(spark: SparkSession, tables_dir: str, keep_trailing: bool = False) -> DataFrame:
    return app_dictionary(read_table(spark, tables_dir, "app_dictionary"), keep_trailing=keep_trailing)


def _stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stop_words(read_table(spark, tables_dir, "stop_words"))


def _cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "area_cache")


def ad_type_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'LV01'..'LV09', 'LV10'.. per ad slot type code above 0."""
    return T.ad_type_tags(read_events(spark, tables_dir))


def ad_name_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'LV' + ad slot type name when not blank."""
    return T.ad_name_tags(read_events(spark, tables_dir))


def app_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'APP' + app name, looked up in the app dictionary when the log has none."""
    return T.app_tags(read_events(spark, tables_dir), _apps(spark, tables_dir))


def channel_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'CN' + ad platform provider id."""
    return T.channel_tags(read_events(spark, tables_dir))


def os_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating system code tag."""
    return T.os_tags(read_events(spark, tables_dir))


def network_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network type code tag."""
    return T.network_tags(read_events(spark, tables_dir))


def carrier_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile carrier code tag."""
    return T.carrier_tags(read_events(spark, tables_dir))


def keyword_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'K' + each usable keyword that is not a stop word."""
    return T.keyword_tags(read_events(spark, tables_dir), _stop(spark, tables_dir))


def location_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'ZP' + province and 'ZC' + city when not empty."""
    return T.location_tags(read_events(spark, tables_dir))


def business_area_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tag per cached business area of a located event's geohash cell."""
    return T.business_area_tags(read_events(spark, tables_dir), _cache(spark, tables_dir))


def event_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bag of all ten taggers' tags, from one scan of the events."""
    return T.event_tags(
        read_events(spark, tables_dir), _apps(spark, tables_dir), _stop(spark, tables_dir), _cache(spark, tables_dir)
    )


def event_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's usable keywords that are not stop words."""
    return T.filter_keywords(read_events(spark, tables_dir), _stop(spark, tables_dir), "exclude")


def event_stop_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's usable keywords that are on the stop list."""
    return T.filter_keywords(read_events(spark, tables_dir), _stop(spark, tables_dir), "include")


def stop_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop list as a set of exact words."""
    return _stop(spark, tables_dir)


def app_dictionary_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per app id; trailing empty fields dropped; the later line wins."""
    return _apps(spark, tables_dir)


def app_dictionary_entries_keep_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per app id, keeping trailing empty fields (a trailing separator maps id '')."""
    return _apps(spark, tables_dir, keep_trailing=True)


def event_app_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's app name: logged when not blank, else the dictionary's, else '其它'."""
    log = read_events(spark, tables_dir).select("sessionid", "appid", "appname")
    return A.resolve_app_names(log, _apps(spark, tables_dir)).select("sessionid", "appid", "app_name")


def unresolved_app_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App ids of unnamed events the dictionary does not cover, with event counts."""
    return A.unresolved_app_ids(read_events(spark, tables_dir), _apps(spark, tables_dir))


def app_name_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct 'APP' + resolved name once (trailing dictionary fields kept, fallback 'null')."""
    return A.distinct_app_tags(read_events(spark, tables_dir), _apps(spark, tables_dir, keep_trailing=True))


# Reference SQL for the jobs above, over the input tables as views.
# The tagger SQL is built over any event relation and row key, so profile
# SQL can key tags by row instead of by session id.

_DICT = app_dictionary_sql(False)
_DICT_KEEP = app_dictionary_sql(True)
_STOP = "(select distinct word from stop_words where word is not null)"
_CACHE_PIECES = "(select cell, unnest(string_split(areas, ',')) as area from area_cache)"


def ad_type_tags_sql(src: str = "ad_events", key: str = "sessionid") -> str:
    return f"""select {key},
  case when adspacetype < 10 then 'LV0' || cast(adspacetype as varchar) else 'LV' || cast(adspacetype as varchar) end as tag,
  1 as weight
from {src} where adspacetype > 0"""


def ad_name_tags_sql(src: str = "ad_events", key: str = "sessionid") -> str:
    return f"select {key}, 'LV' || adspacetypename as tag, 1 as weight from {src} where {not_blank_sql('adspacetypename')}"


def app_tags_sql(src: str = "ad_events", key: str = "sessionid") -> str:
    return f"""select e.{key},
  'APP' || coalesce(case when length(e.appname) > 0 then e.appname end, d.appname, '其它') as tag, 1 as weight
from {src} e left join {_DICT} d on d.appid = e.appid"""


def channel_tags_sql(src: str = "ad_events", key: str = "sessionid") -> str:
    return f"select {key}, 'CN' || cast(adplatformproviderid as varchar) as tag, 1 as weight from {src}"


def os_tags_sql(src: str = "ad_events", key: str = "sessionid") -> str:
    return f"""select {key},
  case client when 1 then 'D00010001' when 2 then 'D00010002' when 3 then 'D00010003' else 'D00010004' end as tag,
  1 as weight from {src}"""


def network_tags_sql(src: str = "ad_events", key: str = "sessionid") -> str:
    return f"""select {key},
  case when networkmannername = 'Wifi' then 'D00020001' when networkmannername = '4G' then 'D00020002'
       when networkmannername = '3G' then 'D00020003' when networkmannername = '2G' then 'D00020004'
       else 'D00020005' end as tag,
  1 as weight from {src}"""


def carrier_tags_sql(src: str = "ad_events", key: str = "sessionid") -> str:
    return f"""select {key},
  case when ispname = '移动' then 'D00030001' when ispname = '联通' then 'D00030002'
       when ispname = '电信' then 'D00030003' else 'D00030004' end as tag,
  1 as weight from {src}"""


def _pieces_sql(src: str, key: str) -> str:
    return f"(select {key}, unnest(string_split(keywords, '|')) as keyword from {src})"


def event_keywords_sql(src: str = "ad_events", key: str = "sessionid", on_list: bool = False) -> str:
    return f"""select {key}, keyword from {_pieces_sql(src, key)}
where length(keyword) between 3 and 8 and keyword {'in' if on_list else 'not in'} {_STOP}"""


def keyword_tags_sql(src: str = "ad_events", key: str = "sessionid") -> str:
    return f"select {key}, 'K' || keyword as tag, 1 as weight from ({event_keywords_sql(src, key)})"


def location_tags_sql(src: str = "ad_events", key: str = "sessionid") -> str:
    return f"""select {key}, 'ZP' || provincename as tag, 1 as weight from {src} where length(provincename) > 0
union all
select {key}, 'ZC' || cityname as tag, 1 as weight from {src} where length(cityname) > 0"""


def business_area_tags_sql(src: str = "ad_events", key: str = "sessionid") -> str:
    cells = f"""(select {key}, {geohash_sql('lon', 'lat')} as cell
   from (select {key}, {decimal_sql('long')} as lon, {decimal_sql('lat')} as lat from {src})
   where {in_box_sql('lon', 'lat')})"""
    return f"""select c.{key}, a.area as tag, 1 as weight
from {cells} c join {_CACHE_PIECES} a on a.cell = c.cell
where length(a.area) > 0"""


def event_tags_sql(src: str = "ad_events", key: str = "sessionid") -> str:
    """The bag of all ten taggers' rows over ``src``, keyed by ``key``."""
    builders = (
        ad_type_tags_sql, ad_name_tags_sql, app_tags_sql, channel_tags_sql, os_tags_sql, network_tags_sql,
        carrier_tags_sql, keyword_tags_sql, location_tags_sql, business_area_tags_sql,
    )
    return "\nunion all\n".join(f"({b(src, key)})" for b in builders)


AD_TYPE_TAGS_SQL = ad_type_tags_sql()
AD_NAME_TAGS_SQL = ad_name_tags_sql()
APP_TAGS_SQL = app_tags_sql()
CHANNEL_TAGS_SQL = channel_tags_sql()
OS_TAGS_SQL = os_tags_sql()
NETWORK_TAGS_SQL = network_tags_sql()
CARRIER_TAGS_SQL = carrier_tags_sql()
EVENT_KEYWORDS_SQL = event_keywords_sql()
EVENT_STOP_KEYWORDS_SQL = event_keywords_sql(on_list=True)
KEYWORD_TAGS_SQL = keyword_tags_sql()
LOCATION_TAGS_SQL = location_tags_sql()
BUSINESS_AREA_TAGS_SQL = business_area_tags_sql()
EVENT_TAGS_SQL = event_tags_sql()
STOP_WORD_LIST_SQL = f"select word from {_STOP}"
APP_DICTIONARY_ENTRIES_SQL = f"select appid, appname from {_DICT}"
APP_DICTIONARY_ENTRIES_KEEP_TRAILING_SQL = f"select appid, appname from {_DICT_KEEP}"
EVENT_APP_NAMES_SQL = f"""select e.sessionid, e.appid,
  coalesce(case when {not_blank_sql('e.appname')} then e.appname end, d.appname, '其它') as app_name
from ad_events e left join {_DICT} d on d.appid = e.appid"""
UNRESOLVED_APP_IDS_SQL = f"""select e.appid, count(*) as events
from ad_events e
where not {not_blank_sql('e.appname')}
  and not exists (select 1 from {_DICT} d where d.appid = e.appid)
group by e.appid"""
APP_NAME_TAGS_SQL = f"""select distinct 'APP' || coalesce(case when {not_blank_sql('e.appname')} then e.appname end, d.appname, 'null') as tag,
  1 as weight
from ad_events e left join {_DICT_KEEP} d on d.appid = e.appid"""
