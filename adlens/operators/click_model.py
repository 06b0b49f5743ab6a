"""The chance that an ad is clicked, learned from earlier days.

Each column of an example (advertiser, app, place, hour, ...) is turned into one number: how
much more often ads with its value were clicked than ads in general. A logistic regression
over these few numbers weighs the columns. It stays as small for a million apps as for ten.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.funnel import measure_conditions
from adlens.operators.lookups import bounded_broadcast
from adlens.session import materialize

COLUMNS = [
    "advertisersid", "adplatformproviderid", "channelid", "appid", "adspacetype", "provincename",
    "cityname", "client", "devicetype", "ispname", "networkmannername", "mediatype",
]
FEATURES = [*COLUMNS, "hour"]

# An earlier example is described by the clicks of the other parts only, never by its own.
_PARTS = 5
_NO_PART = -1
# A value's click share counts as if this many average examples had been seen besides.
_AVERAGE_EXAMPLES = 20


def click_examples(log: DataFrame, day: str) -> DataFrame:
    """``sessionid, clicked, part, *FEATURES``: effective views and clicks up to ``day``.

    Those of the day itself have no part (-1). Values are text that tells null from empty.
    """
    rules = measure_conditions("strict")
    at = F.substring("requestdate", 1, 10)
    raw = {c: F.col(c).cast("string") for c in COLUMNS} | {"hour": F.substring("requestdate", 12, 2)}
    values = [F.coalesce(F.concat(F.lit("="), value), F.lit("")).alias(name) for name, value in raw.items()]
    part = F.pmod(F.xxhash64("sessionid", "requestdate", *COLUMNS), F.lit(_PARTS)).cast("int")
    return log.where((rules["impressions"] | rules["clicks"]) & (at <= day)).select(
        "sessionid", rules["clicks"].alias("clicked"), F.when(at < day, part).otherwise(_NO_PART).alias("part"), *values
    )


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def value_evidence(earlier: DataFrame, share: float) -> DataFrame:
    """``feature, value, part, evidence``: log odds of a click for the value, above those of the overall ``share``.

    Each row leaves out the examples of its own part; part -1 leaves out none.
    """
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES]))
    counts = (
        earlier.select("part", "clicked", values.alias("of"))
        .groupBy("of.feature", "of.value", "part")
        .agg(F.count_if("clicked").alias("clicks"), F.count("*").alias("n"))
    )
    value = Window.partitionBy("feature", "value")
    totals = counts.withColumns({"all_clicks": F.sum("clicks").over(value), "all_n": F.sum("n").over(value)})
    left_out = totals.select("feature", "value", "part", (F.col("all_clicks") - F.col("clicks")).alias("clicks"), (F.col("all_n") - F.col("n")).alias("n"))
    whole = totals.select("feature", "value", F.lit(_NO_PART).alias("part"), F.col("all_clicks").alias("clicks"), F.col("all_n").alias("n")).distinct()
    smoothed = (F.col("clicks") + _AVERAGE_EXAMPLES * share) / (F.col("n") + _AVERAGE_EXAMPLES)
    return left_out.unionByName(whole).select(
        "feature", "value", "part", (_log_odds(smoothed) - math.log(share / (1 - share))).alias("evidence")
    )


def _with_evidence(examples: DataFrame, evidence: DataFrame) -> DataFrame:
    """Replace each feature's value by its evidence; values never seen before have none (0)."""
    for feature in FEATURES:
        known = evidence.where(F.col("feature") == feature).select(F.col("value").alias(feature), "part", F.col("evidence").alias("_found"))
        examples = (
            examples.join(bounded_broadcast(known), [feature, "part"], "left")
            .withColumn(feature, F.coalesce("_found", F.lit(0.0)))
            .drop("_found")
        )
    return examples


def click_scores(log: DataFrame, day: str) -> DataFrame:
    """``sessionid, clicked, score`` of each effective view or click of ``day``, repeats included.

    Only earlier days are learned from, days being compared as text. Without both views and
    clicks among them, every score is their click share (one half if there is nothing at all).
    """
    examples = materialize(click_examples(log, day), "click-examples")
    earlier = examples.where(F.col("part") != _NO_PART)
    clicks, n = earlier.agg(F.count_if("clicked"), F.count("*")).first()
    share = (clicks + 1) / (n + 2)
    if clicks in (0, n):
        return examples.where(F.col("part") == _NO_PART).select("sessionid", "clicked", F.lit(share).alias("score"))
    described = materialize(_with_evidence(examples, materialize(value_evidence(earlier, share), "click-evidence")), "described-examples")
    training = described.where(F.col("part") != _NO_PART).withColumn("label", F.col("clicked").cast("double"))
    # Evidence for a click never counts against one, so columns that say nothing get no weight.
    regression = LogisticRegression(lowerBoundsOnCoefficients=Matrices.dense(1, len(FEATURES), [0.0] * len(FEATURES)))
    model = regression.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(training))
    odds = F.lit(float(model.intercept))
    for feature, weight in zip(FEATURES, model.coefficients):
        odds = odds + F.col(feature) * float(weight)
    return described.where(F.col("part") == _NO_PART).select("sessionid", "clicked", (1 / (1 + F.exp(-odds))).alias("score"))
