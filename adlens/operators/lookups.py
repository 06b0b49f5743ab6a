"""Joins against side tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import materialize

# Largest side table shipped to every task: rows and bytes of its JSON text.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def side_table_size(side: DataFrame) -> tuple[int, int]:
    """(rows, bytes of the rows as JSON text) of a side table, in one small job."""
    row = side.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*side.columns)))), F.lit(0)).alias("bytes"),
    ).collect()[0]
    return int(row["rows"]), int(row["bytes"])


def bounded_broadcast(side: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Mark ``side`` for broadcast only when its measured size is within bounds.

    The size is measured with one aggregate over the side table (its row
    count and the length of its rows as JSON, a bound on what is shipped).
    Beyond the bounds Spark shuffles both sides. The side is then written out
    and read back: adaptive execution splits a hot key only when both sides
    come straight from a shuffle, not when one is an aggregate on the key.
    """
    max_rows = BROADCAST_ROW_LIMIT if max_rows is None else max_rows
    max_bytes = BROADCAST_BYTE_LIMIT if max_bytes is None else max_bytes
    rows, size = side_table_size(side)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(side)
    return materialize(side, "lookup")
