"""Standard base-32 geohash cells, computed with built-in column functions.

Each coordinate is cut into 2**bits equal slices; the slice index is
computed with a floor and then corrected against the exact slice edges, so
points on an edge land where bisection puts them. The two indexes are
interleaved bit by bit, longitude first, and read five bits per character.

The work is staged over three projections (slice indexes, interleaved
code, characters). Each stage reads the previous stage's columns, which
keeps every expression small enough for whole-stage code generation;
Catalyst does not merge projections that would repeat a costly expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 digits, in value order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def slice_index(value: Column, low: float, span: float, bits: int) -> Column:
    """Index of the slice of [low, low + span] that holds ``value`` (exact at edges)."""
    n = 1 << bits
    width = span / n  # a power-of-two fraction of 360 or 180: exact in binary

    def edge(k: Column) -> Column:
        return k.cast("double") * F.lit(width) + F.lit(low)

    # Values outside the range count as its edges; a null stays null.
    value = F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(low + span)))
    guess = F.floor((value - F.lit(low)) / F.lit(width))
    fixed = (
        guess
        - F.when(edge(guess) > value, 1).otherwise(0)
        + F.when(edge(guess + 1) <= value, 1).otherwise(0)
    )
    return F.when(value.isNotNull(), F.least(F.greatest(fixed, F.lit(0)), F.lit(n - 1)))


def _bit_counts(precision: int) -> tuple[int, int, int]:
    total = 5 * precision
    return total, (total + 1) // 2, total // 2


def interleave(x: Column, y: Column, precision: int) -> Column:
    """Interleave the slice indexes from the most significant end, x (longitude) first."""
    total, lon_bits, lat_bits = _bit_counts(precision)
    terms = [
        F.shiftleft(F.shiftright(x, lon_bits - 1 - i).bitwiseAND(1), total - 1 - 2 * i) for i in range(lon_bits)
    ] + [
        F.shiftleft(F.shiftright(y, lat_bits - 1 - i).bitwiseAND(1), total - 2 - 2 * i) for i in range(lat_bits)
    ]
    code = terms[0]
    for t in terms[1:]:
        code = code.bitwiseOR(t)
    return code


def base32(code: Column, precision: int) -> Column:
    """Read the interleaved code five bits per character."""
    total = 5 * precision
    digits = F.array(*[F.lit(ch) for ch in GEOHASH_ALPHABET])
    return F.concat(
        *[
            F.element_at(digits, (F.shiftright(code, total - 5 * (i + 1)).bitwiseAND(31) + 1).cast("int"))
            for i in range(precision)
        ]
    )


def with_geohash(df: DataFrame, lon: str, lat: str, out: str = "cell", precision: int = 6) -> DataFrame:
    """Add column ``out``: the ``precision``-character geohash of columns (lon, lat)."""
    _, lon_bits, lat_bits = _bit_counts(precision)
    return (
        df.withColumns(
            {
                "_gh_x": slice_index(F.col(lon), -180.0, 360.0, lon_bits).cast("long"),
                "_gh_y": slice_index(F.col(lat), -90.0, 180.0, lat_bits).cast("long"),
            }
        )
        .withColumn("_gh_code", interleave(F.col("_gh_x"), F.col("_gh_y"), precision))
        # element_at with a null index is not null in generated code, so nulls are kept out of it.
        .withColumn(out, F.when(F.col("_gh_code").isNotNull(), base32(F.col("_gh_code"), precision)))
        .drop("_gh_x", "_gh_y", "_gh_code")
    )
