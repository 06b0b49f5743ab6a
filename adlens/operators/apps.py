"""App names for events: the logged name, else the dictionary's, else a fallback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import not_blank, not_empty
from adlens.operators.lookups import bounded_broadcast

# Fallback name when neither the log nor the dictionary names the app.
UNKNOWN_APP = "其它"


def resolve_app_names(
    log: DataFrame,
    apps: DataFrame,
    missing: str = "blank",
    fallback: str | None = UNKNOWN_APP,
    output: str = "app_name",
) -> DataFrame:
    """Add ``output``: ``appname`` unless it is missing, else the dictionary name of ``appid``.

    ``missing`` is ``'blank'`` (null, empty or only whitespace) or ``'empty'``
    (null or ''). The dictionary (``appid, appname``) is broadcast when its
    size allows; a null ``appid`` finds no entry. With ``fallback`` None an
    unresolved name stays null.
    """
    present: Column = not_blank(F.col("appname")) if missing == "blank" else not_empty(F.col("appname"))
    side = bounded_broadcast(apps.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_name")))
    joined = log.join(side, F.col("appid") == F.col("_dict_appid"), "left")
    name = F.when(present, F.col("appname")).otherwise(F.col("_dict_name"))
    if fallback is not None:
        name = F.coalesce(name, F.lit(fallback))
    return joined.withColumn(output, name).drop("_dict_appid", "_dict_name")


def unresolved_app_ids(log: DataFrame, apps: DataFrame) -> DataFrame:
    """App ids of events with a blank name that the dictionary lacks, with event counts.

    The events are counted per app id inside the scan first, so the anti
    join sees one row per app id, not one per event.
    """
    counts = log.where(~not_blank(F.col("appname"))).groupBy("appid").agg(F.count(F.lit(1)).alias("events"))
    known = apps.select("appid").where(F.col("appid").isNotNull())
    return counts.join(bounded_broadcast(known), "appid", "left_anti")


# Name listed for an app that neither the log nor the dictionary names.
UNNAMED_APP_TEXT = "null"


def distinct_app_tags(log: DataFrame, apps: DataFrame, fallback: str = UNNAMED_APP_TEXT) -> DataFrame:
    """Each distinct 'APP' + resolved name once, with weight 1 (a set, not a count).

    Names resolve as in ``resolve_app_names`` with blank names looked up.
    Events are first reduced to distinct (logged name, app id) pairs inside
    the scan, so only those pairs meet the dictionary.
    """
    present = not_blank(F.col("appname"))
    pairs = log.select(
        F.when(present, F.col("appname")).alias("logged"),
        F.when(~present, F.col("appid")).alias("appid"),
        present.alias("present"),
    ).distinct()
    side = bounded_broadcast(apps.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_name")))
    named = pairs.join(side, (~F.col("present")) & (F.col("appid") == F.col("_dict_appid")), "left")
    name = F.when(F.col("present"), F.col("logged")).otherwise(F.coalesce("_dict_name", F.lit(fallback)))
    return named.select(F.concat(F.lit("APP"), name).alias("tag")).distinct().select(
        "tag", F.lit(1).alias("weight")
    )
