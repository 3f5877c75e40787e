"""Column-level helpers for numbers and strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """``NVL(c, default)`` for each named column, keeping its type."""
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()
    })


def split_decimal(value: Column) -> tuple[Column, Column]:
    """Split a feet.inches decimal such as 5.11 into (5, 11).

    The whole part is truncated toward zero.  The fraction is read from the
    decimal's text with trailing zeros removed, so 5.10 and 5.1 both give 1
    inch and 6.00 gives 0.  Works on the exact decimal, never on a double,
    so 7.3 cannot turn into 7.2999."""
    whole = value.cast("int")
    frac = F.regexp_extract(value.cast("string"), r"\.([0-9]*[1-9])", 1)
    return whole, F.when(frac == "", F.lit(0)).otherwise(frac.cast("int"))


def linear_convert(value: Column, mul: float | int, div: float | int, offset: float | int,
                   digits: int | None = None) -> Column:
    """``value * mul / div + offset``, optionally rounded half away from zero
    to ``digits`` places (e.g. Celsius to Fahrenheit: 9, 5, 32)."""
    out = value * F.lit(mul) / F.lit(div) + F.lit(offset)
    return F.round(out, digits) if digits is not None else out


def explode_chars(df: DataFrame, col: str, pos: str = "pos", ch: str = "ch") -> DataFrame:
    """One row per character (Unicode code point) of ``col`` with its 1-based
    position; empty and NULL strings give no rows."""
    n = F.char_length(F.col(col))
    positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return (df.withColumn(pos, F.explode(positions))
              .withColumn(ch, F.substring(F.col(col), F.col(pos), 1)))


def split_words(text: Column) -> Column:
    """Split text at every single space after removing trailing spaces; case,
    tabs and other characters stay inside words and two spaces in a row give
    an empty word.  Text that is empty after the trim gives an empty array."""
    t = F.rtrim(text)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " ", -1))
