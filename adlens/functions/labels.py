"""Readable labels for the integer codes of device kind, OS and media."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# devicetype codes: phone, tablet; anything else is "other".
DEVICE_LABELS = {1: "手机", 2: "平板"}
DEVICE_OTHER = "其他"

# client codes: operating systems; anything else is "other".
OS_LABELS = {1: "android", 2: "ios", 3: "wp"}
OS_OTHER = "其它"

# mediatype codes: publishers; anything else is "other".
MEDIA_LABELS = {0: "爱奇艺", 1: "腾讯新闻", 2: "PPTV"}
MEDIA_OTHER = "其它"


def code_label(c: Column, labels: dict, other: str) -> Column:
    """Map a code column through ``labels``; unknown codes and null give ``other``."""
    expr = None
    for code, label in labels.items():
        expr = (F.when if expr is None else expr.when)(c == F.lit(code), F.lit(label))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def device_label(labels: dict | None = None, other: str = DEVICE_OTHER) -> Column:
    return code_label(F.col("devicetype"), labels or DEVICE_LABELS, other)


def os_label(labels: dict | None = None, other: str = OS_OTHER) -> Column:
    return code_label(F.col("client"), labels or OS_LABELS, other)


def media_label(labels: dict | None = None, other: str = MEDIA_OTHER) -> Column:
    return code_label(F.col("mediatype"), labels or MEDIA_LABELS, other)


def decode_dimensions(
    log,
    device_labels: dict | None = None,
    os_labels: dict | None = None,
    media_labels: dict | None = None,
):
    """Add ``device_type``, ``os`` and ``media`` labels to the events; label tables can be overridden."""
    return log.withColumns(
        {
            "device_type": device_label(device_labels),
            "os": os_label(os_labels),
            "media": media_label(media_labels),
        }
    )
