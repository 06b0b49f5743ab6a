"""The nine funnel measures of an ad event and the generic funnel report.

Measures, in report order:

* ``raw_requests``, ``valid_requests``, ``ad_requests``: request stages
  (requestmode 1 with processnode 1-3, 2-3 and 3).
* ``impressions``, ``clicks``: with *shown* = requestmode 2 and iseffective 1
  and *clicked* = requestmode 3 and iseffective 1.
* ``bids``: iseffective, isbilling and isbid all 1; ``wins``: a bid with
  iswin 1 and an order (adorderid not 0).
* ``win_amount``, ``payment_amount``: winprice/1000 and adpayment/1000 on a
  win, else 0; NaN and infinite prices count 0.

Three rule sets exist:

* ``regional`` (region and app reports): impressions are rows that are not
  clicked and clicks are rows that are not shown, so a row that is neither
  counts as both. This keeps the historical numbers comparable.
* ``terminal`` (carrier, network, device, OS, channel and media reports):
  as ``regional`` but every row is a raw request.
* ``strict``: impressions are shown rows, clicks are clicked rows.

Null codes match no condition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import flag

MEASURES = [
    "raw_requests",
    "valid_requests",
    "ad_requests",
    "impressions",
    "clicks",
    "bids",
    "wins",
    "win_amount",
    "payment_amount",
]
COUNT_MEASURES = MEASURES[:7]
AMOUNT_MEASURES = MEASURES[7:]
RULE_SETS = ("regional", "terminal", "strict")

# Columns the measures read; a report scans only these and its keys.
MEASURE_INPUTS = [
    "requestmode",
    "processnode",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adorderid",
    "winprice",
    "adpayment",
]


def _finite_thousandths(c: Column) -> Column:
    """Price in whole currency units; NaN, infinite and null count 0."""
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c / F.lit(1000.0))


def measure_conditions(rules: str = "regional") -> dict[str, Column]:
    """The seven count measures as boolean columns and the two amounts as doubles."""
    if rules not in RULE_SETS:
        raise ValueError(f"rules must be one of {RULE_SETS}, not {rules!r}")
    mode, node = F.col("requestmode"), F.col("processnode")
    effective = F.col("iseffective") == 1
    request = flag(mode == 1)
    shown = flag((mode == 2) & effective)
    clicked = flag((mode == 3) & effective)
    bid = flag(effective & (F.col("isbilling") == 1) & (F.col("isbid") == 1))
    win = bid & flag((F.col("iswin") == 1) & (F.col("adorderid") != 0))
    raw = F.lit(True) if rules == "terminal" else request & flag(node.isin(1, 2, 3))
    return {
        "raw_requests": raw,
        "valid_requests": request & flag(node.isin(2, 3)),
        "ad_requests": request & flag(node == 3),
        "impressions": shown if rules == "strict" else ~clicked,
        "clicks": clicked if rules == "strict" else ~shown,
        "bids": bid,
        "wins": win,
        "win_amount": F.when(win, _finite_thousandths(F.col("winprice"))).otherwise(F.lit(0.0)),
        "payment_amount": F.when(win, _finite_thousandths(F.col("adpayment"))).otherwise(F.lit(0.0)),
    }


def _with(log: DataFrame, cond: dict[str, Column], names: Sequence[str]) -> DataFrame:
    return log.withColumns({m: (cond[m].cast("int") if m in COUNT_MEASURES else cond[m]) for m in names})


def request_measures(log: DataFrame, rules: str = "regional") -> DataFrame:
    """Add the cumulative request flags ``raw_requests``, ``valid_requests``, ``ad_requests`` (0/1)."""
    return _with(log, measure_conditions(rules), MEASURES[:3])


def engagement_measures(log: DataFrame, rules: str = "regional") -> DataFrame:
    """Add the ``impressions`` and ``clicks`` flags (0/1) under ``rules``."""
    return _with(log, measure_conditions(rules), MEASURES[3:5])


def auction_measures(log: DataFrame) -> DataFrame:
    """Add ``bids`` and ``wins`` (0/1) and the ``win_amount`` and ``payment_amount`` of wins."""
    return _with(log, measure_conditions("regional"), MEASURES[5:])


def event_measures(log: DataFrame, rules: str = "regional", keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """One row per event: the ``keep`` columns and the nine measures (0/1 ints, amounts)."""
    cond = measure_conditions(rules)
    return log.select(
        *keep,
        *[cond[m].cast("int").alias(m) for m in COUNT_MEASURES],
        *[cond[m].alias(m) for m in AMOUNT_MEASURES],
    )


def measure_aggregates(cond: dict[str, Column]) -> list[Column]:
    """Aggregate expressions that sum the measures: bigint counts, double amounts."""
    return [F.count_if(cond[m]).alias(m) for m in COUNT_MEASURES] + [
        F.sum(cond[m]).alias(m) for m in AMOUNT_MEASURES
    ]


def funnel_report(log: DataFrame, by: Sequence[str | Column], rules: str = "regional") -> DataFrame:
    """Sum the nine measures per key. Every row counts; '' and null are keys too.

    One shuffle: Spark aggregates partially inside each scan task and merges
    per key, so a hot key costs no more than a cold one.
    """
    return log.groupBy(*by).agg(*measure_aggregates(measure_conditions(rules)))
