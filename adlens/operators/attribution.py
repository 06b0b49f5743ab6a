"""What led to a click, and what a cap on ads per user would have saved.

Both look at the events of one user and advertiser in order of time. A
placeholder id makes one such group very large, so groups are cut by time or
thinned out within the scan tasks before they are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.ids import first_device_id
from adlens.functions.times import clock_seconds
from adlens.operators.funnel import measure_conditions

DAY_SECONDS = 86400
# Views and clicks of one user and advertiser are put in order hour by hour.
_SLOT_SECONDS = 3600
_LONG_AGO = -(1 << 60)


def _credits(events: DataFrame, lookback: int) -> DataFrame:
    """``advertisersid, channelid, view, n`` of the clicks: ``view`` is the one credited, or null.

    ``events`` has ``user, advertisersid, second, channelid, clicked, n``.
    """
    user = ["user", "advertisersid"]
    view = F.when(~F.col("clicked"), F.struct("second", "channelid"))
    slots = events.withColumns({"slot": F.floor(F.col("second") / _SLOT_SECONDS), "view": view})
    # The last view before each hour joins the events of the hour as its first one.
    before = Window.partitionBy(*user).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        slots.groupBy(*user, "slot")
        .agg(F.max("view").alias("view"))
        .withColumn("view", F.last("view", ignorenulls=True).over(before))
        .where("view is not null")
        .select(*user, "slot", "view", F.col("view.second").alias("second"), F.lit(False).alias("clicked"))
    )
    so_far = Window.partitionBy(*user, "slot").orderBy("second", "clicked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = slots.unionByName(carried, allowMissingColumns=True).withColumn("view", F.last("view", ignorenulls=True).over(so_far))
    recent = F.when(F.col("view.second") >= F.col("second") - lookback, F.col("view"))
    return last.where("clicked").select("advertisersid", "channelid", recent.alias("view"), "n")


def click_credits(log: DataFrame, lookback: int = 7 * DAY_SECONDS) -> DataFrame:
    """Views and clicks per advertiser and channel, clicks credited to the channel of the last view.

    ``advertisersid, channelid, views, credited_clicks, uncredited_clicks``. The view
    must be of the same user and advertiser and at most ``lookback`` seconds old. Of several views
    at one time, that of the smallest ``channelid`` counts. A click without such a view, or
    without a user or time, stays uncredited with its own channel.
    """
    strict = measure_conditions("strict")
    key = ["advertisersid", "channelid"]
    events = log.where(strict["impressions"] | strict["clicks"]).select(
        *key, strict["clicks"].alias("clicked"), first_device_id().alias("user"), clock_seconds(F.col("requestdate")).alias("second")
    )
    counts = events.groupBy(*key, "clicked", "user", "second").agg(F.count("*").alias("n"))
    traced = F.col("user").isNotNull() & F.col("second").isNotNull()
    views = events.where(~F.col("clicked") & traced).groupBy("user", "advertisersid", "second").agg(F.min("channelid").alias("channelid"))
    clicks = counts.where(F.col("clicked") & traced)
    credits = _credits(clicks.unionByName(views.withColumns({"clicked": F.lit(False), "n": F.lit(0)})), lookback)

    def share(rows: DataFrame, measure: str, n: Column, channel: str = "channelid") -> DataFrame:
        named = {m: (n if m == measure else F.lit(0)).cast("long") for m in ("views", "credited_clicks", "uncredited_clicks")}
        return rows.select("advertisersid", F.col(channel).alias("channelid"), *(c.alias(m) for m, c in named.items()))

    n = F.col("n")
    shares = share(events, "views", (~F.col("clicked")).cast("int"))
    shares = shares.unionByName(share(credits.where("view is not null"), "credited_clicks", n, "view.channelid"))
    shares = shares.unionByName(share(credits.where("view is null"), "uncredited_clicks", n))
    shares = shares.unionByName(share(counts.where(F.col("clicked") & ~traced), "uncredited_clicks", n))
    return shares.groupBy(*key).agg(*(F.sum(m).alias(m) for m in ("views", "credited_clicks", "uncredited_clicks")))


def _kept(wins: Column, cap: int, period: int) -> Column:
    """Number and payment of the ``wins`` (``second, amount`` in order) that a cap lets through.

    The times of the last ``cap`` kept wins tell whether another one fits.
    """
    start = F.struct(
        F.array_repeat(F.lit(_LONG_AGO).cast("long"), cap).alias("recent"), F.lit(0).cast("long").alias("wins"), F.lit(0.0).alias("amount")
    )

    def step(kept: Column, win: Column) -> Column:
        more = F.struct(
            F.concat(F.slice(kept["recent"], 2, cap - 1), F.array(win["second"])).alias("recent"),
            (kept["wins"] + 1).alias("wins"),
            (kept["amount"] + win["amount"]).alias("amount"),
        )
        return F.when(F.get(kept["recent"], 0) <= win["second"] - period, more).otherwise(kept)

    return F.aggregate(wins, start, step)


def frequency_capped_billing(log: DataFrame, cap: int = 3, period: int = DAY_SECONDS) -> DataFrame:
    """Per advertiser, all wins and those kept if a user were bought at most ``cap`` times in any ``period`` seconds.

    ``advertisersid, wins, payment_amount, kept_wins, kept_payment``. Replayed rows
    count once. Wins are taken in order of time, at equal times the higher payment first;
    those without a user or time are always kept. Of one user's wins at one second no
    more than ``cap`` can be kept, so the rest is left out before the shuffle: a group
    never holds more than ``cap`` wins for each second of the log.
    """
    if cap < 1:
        raise ValueError("cap must be at least 1")
    won = measure_conditions("regional")
    wins = log.where(won["wins"]).dropDuplicates().select(
        "advertisersid",
        won["payment_amount"].alias("amount"),
        first_device_id().alias("user"),
        clock_seconds(F.col("requestdate")).alias("second"),
    )
    traced = F.col("user").isNotNull() & F.col("second").isNotNull()
    totals = wins.groupBy("advertisersid").agg(
        F.count("*").alias("wins"),
        F.sum("amount").alias("payment_amount"),
        F.count_if(~traced).alias("kept_wins"),
        F.coalesce(F.sum(F.when(~traced, F.col("amount"))), F.lit(0.0)).alias("kept_payment"),
    )
    second = Window.partitionBy("user", "advertisersid", "second").orderBy(F.desc("amount"))
    possible = wins.where(traced).withColumn("place", F.row_number().over(second)).where(F.col("place") <= cap)
    in_order = F.transform(
        F.array_sort(F.collect_list(F.struct("second", "place", "amount"))), lambda w: F.struct(w["second"].alias("second"), w["amount"].alias("amount"))
    )
    kept = possible.groupBy("user", "advertisersid").agg(in_order.alias("in_order")).select("advertisersid", _kept(F.col("in_order"), cap, period).alias("kept"))
    capped = kept.select("advertisersid", F.col("kept.wins").alias("kept_wins"), F.col("kept.amount").alias("kept_payment"))
    both = totals.unionByName(capped, allowMissingColumns=True)
    return both.groupBy("advertisersid").agg(*(F.sum(c).alias(c) for c in ("wins", "payment_amount", "kept_wins", "kept_payment")))
