"""Device identifiers of an event, prefixed by kind, in priority order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import not_blank

# Id kinds in priority order, each with the prefix that marks its kind.
ID_KINDS = [("imei", "IM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AD")]

# Raw ids first, then their md5 digests, then their sha1 digests.
ID_SUFFIXES = ["", "md5", "sha1"]

# (column, prefix) for all fifteen id columns in priority order.
ID_COLUMNS = [(base + suffix, prefix) for suffix in ID_SUFFIXES for base, prefix in ID_KINDS]

# The user key of an event that carries no device id.
NO_USER = "其他"


def _prefixed_ids() -> list[Column]:
    """Each id column with its prefix, null where it is blank."""
    return [F.when(not_blank(F.col(c)), F.concat(F.lit(p), F.col(c))) for c, p in ID_COLUMNS]


def device_ids() -> Column:
    """Array of the event's non-blank ids, each prefixed by its kind, in priority order.

    Values are neither trimmed nor case-folded; the same value found in two
    columns appears twice. An event with no id gets an empty array.
    """
    return F.array_compact(F.array(*_prefixed_ids()))


def first_device_id(ids: Column | None = None) -> Column:
    """The first id of the list, or null when there is none.

    Without a list the columns are tried in turn, up to the first id present.
    """
    return F.coalesce(*_prefixed_ids()) if ids is None else F.get(ids, 0)


def primary_user_id(ids: Column | None = None) -> Column:
    """The first id of the list, or the fixed 'other' key when there is none."""
    return F.coalesce(first_device_id(ids), F.lit(NO_USER))
