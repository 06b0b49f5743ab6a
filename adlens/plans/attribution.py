"""Jobs that follow a user's events in time: credit for clicks, and billing under a frequency cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import attribution
from adlens.plans.sql_fragments import clock_seconds_sql, device_ids_sql
from adlens.sources.tables import read_events


def click_credit_by_channel(spark: SparkSession, tables_dir: str, lookback_days: int = 7) -> DataFrame:
    """Views per advertiser and channel, and the clicks credited to the channel that last showed the user an ad."""
    return attribution.click_credits(read_events(spark, tables_dir), lookback_days * attribution.DAY_SECONDS)


def frequency_capped_billing(spark: SparkSession, tables_dir: str, cap: int = 3, period_hours: int = 24) -> DataFrame:
    """What each advertiser paid, and would have paid if no user had been bought more than ``cap`` times in the period."""
    return attribution.frequency_capped_billing(read_events(spark, tables_dir), cap, period_hours * 3600)


# Reference SQL for the jobs above, over the input tables as views.

CLICK_CREDIT_BY_CHANNEL_SQL = f"""with ev as (
    select row_number() over () as rid, advertisersid, channelid, requestmode = 3 as clicked,
      {device_ids_sql()}[1] as user_id, {clock_seconds_sql("requestdate")} as second
    from ad_events where iseffective = 1 and requestmode in (2, 3)),
  credited as (
    select c.rid, arg_min(v.channelid, row(-v.second, v.channelid)) as channelid, count(v.rid) > 0 as found
    from ev c left join ev v on not v.clicked and v.user_id = c.user_id and v.advertisersid = c.advertisersid
      and v.second between c.second - 604800 and c.second
    where c.clicked group by c.rid)
select advertisersid, channelid, cast(sum(views) as bigint) as views, cast(sum(credited) as bigint) as credited_clicks,
  cast(sum(uncredited) as bigint) as uncredited_clicks
from (
  select advertisersid, channelid, cast(not clicked as int) as views, 0 as credited, 0 as uncredited from ev
  union all
  select e.advertisersid, case when found then c.channelid else e.channelid end, 0, cast(found as int), cast(not found as int)
  from ev e join credited c using (rid))
group by all"""
