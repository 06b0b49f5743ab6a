"""Text tests and lenient number parsing as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not JVM whitespace (Character.isWhitespace): tabs,
# line breaks, U+3000 and the other Unicode spaces count as whitespace,
# no-break spaces do not.
_NON_WHITESPACE = r"\P{javaWhitespace}"

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent and one optional d/f type suffix,
# surrounded by optional spaces. \A and \z anchor at the very ends (a
# trailing line break is not ignored).
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]? *\z"

# An integer: optional sign and ASCII digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def flag(condition: Column) -> Column:
    """A condition where null counts as false."""
    return F.coalesce(condition, F.lit(False))


def not_blank(c: Column) -> Column:
    """True when the text holds a non-whitespace character; null and '' are blank."""
    return flag(c.rlike(_NON_WHITESPACE))


def not_empty(c: Column) -> Column:
    """True when the text has at least one character; null is empty."""
    return flag(F.length(c) > 0)


def is_decimal_text(c: Column) -> Column:
    """True when the text is a decimal number as ``parse_decimal`` accepts it."""
    return flag(c.rlike(DECIMAL_PATTERN))


def parse_decimal(c: Column) -> Column:
    """Text to double: a decimal number as written, anything else (null too) 0.0.

    NaN, Infinity and non-ASCII digits are not numbers here. A value too
    large for a double becomes infinite, as the JVM parser does.
    """
    return F.when(is_decimal_text(c), F.coalesce(F.trim(c).try_cast("double"), F.lit(0.0))).otherwise(
        F.lit(0.0)
    )


def is_integer_text(c: Column) -> Column:
    """True when the text is an optionally signed ASCII integer within 32 bits."""
    return flag(c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull())


def parse_integer(c: Column) -> Column:
    """Text to int: an optionally signed ASCII integer within 32 bits, else 0."""
    return F.when(is_integer_text(c), c.try_cast("int")).otherwise(F.lit(0))


def split_keep_empty(c: Column, pattern: str) -> Column:
    """Split at every match of ``pattern``, keeping empty fields, trailing ones too."""
    return F.split(c, pattern, -1)


def split_drop_trailing(c: Column, pattern: str) -> Column:
    """Split at every match of ``pattern``, dropping trailing empty fields."""
    return F.split(F.regexp_replace(c, f"(?:{pattern})+\\z", ""), pattern, -1)
