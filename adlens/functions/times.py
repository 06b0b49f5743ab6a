"""Request dates and times, which arrive as text, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import flag

_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def real_day(text: Column) -> Column:
    """The text's first ten characters if they are a real yyyy-MM-dd date in ASCII digits, else null."""
    day = F.substring(text, 1, 10)
    return F.when(flag(day.rlike(rf"\A{_DAY}\z")) & day.try_cast("date").isNotNull(), day)


def is_real_time(text: Column) -> Column:
    """True when the whole text is a real ``yyyy-MM-dd HH:mm:ss`` time in ASCII digits."""
    return flag(text.rlike(rf"\A{_DAY} {_TIME}\z")) & real_day(text).isNotNull()


def clock_seconds(text: Column) -> Column:
    """Seconds from 1970-01-01 to a real time, both by the text's own clock; else null."""
    day = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    hour, minute, second = (F.substring(text, at, 2).try_cast("int") for at in (12, 15, 18))
    return F.when(is_real_time(text), day * 86400 + hour * 3600 + minute * 60 + second)
