"""Integrity rules as bulk data-quality checks.

A database refuses one bad row at a time.  These checks instead run over a
whole table and return every row with a ``violation`` column (NULL when the
row is valid), so a load can keep the good rows and quarantine the rest in
one pass.

Key checks count rows per key with an aggregation (a hot key collapses to one
partial count per task) and join the counts back, instead of a window over
the key, which would hold every row of a hot key in one task's buffer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubestat.operators.ordering import assign_sequence as _assign_sequence


def _pred(predicate: str | Column) -> Column:
    return F.expr(predicate) if isinstance(predicate, str) else predicate


def _key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*[F.col(k).alias(f"_qk{i}") for i, k in enumerate(keys)]) \
             .agg(F.count(F.lit(1)).alias("_q_n"))


def _join_counts(df: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b,
                  [F.col(k).eqNullSafe(F.col(f"_qk{i}")) for i, k in enumerate(keys)])
    return df.join(counts, cond, "left").select(*df.columns, "_q_n")


def count_key(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """``df`` with the number of rows that share a row's key; NULL where a key
    column is NULL, since NULL equals no key."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return _join_counts(df, _key_counts(df.filter(present), keys), keys).withColumnRenamed("_q_n", out)


def violations(rules: Mapping[str, Column]) -> Column:
    """The names of all rules that a row breaks, in the order of ``rules``.  Each
    condition is true for a broken rule; an unknown one counts as kept."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys must be non-NULL and unique: ``null_key`` for a row with a NULL
    key column, else ``duplicate_key`` for every row of a repeated key."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = _join_counts(df, _key_counts(df.filter(~any_null), keys), keys)
    violation = (F.when(any_null, F.lit("null_key"))
                  .when(F.col("_q_n") > 1, F.lit("duplicate_key")))
    return counted.withColumn("violation", violation).drop("_q_n")


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Composite uniqueness: ``duplicate`` for every row whose key occurs in
    more than one row, NULLs comparing equal; rows whose key columns are all
    NULL are exempt.  The order of ``keys`` does not matter."""
    all_null = reduce(lambda a, b: a & b, [F.col(k).isNull() for k in keys])
    counted = _join_counts(df, _key_counts(df, sorted(keys)), sorted(keys))
    violation = F.when(~all_null & (F.col("_q_n") > 1), F.lit("duplicate"))
    return counted.withColumn("violation", violation).drop("_q_n")


def check_constraint(df: DataFrame, predicate: str | Column,
                     label: str = "check_failed") -> DataFrame:
    """``CHECK (p)``: violated only when ``p`` is false; unknown passes."""
    return df.withColumn("violation",
                         F.when(~F.coalesce(_pred(predicate), F.lit(True)), F.lit(label)))


def check_view_option(df: DataFrame, view_predicate: str | Column,
                      label: str = "not_visible") -> DataFrame:
    """``WITH CHECK OPTION``: a row written through a view must be visible in
    it, so it is violated when the view condition is false or unknown."""
    return df.withColumn("violation",
                         F.when(~F.coalesce(_pred(view_predicate), F.lit(False)), F.lit(label)))


def whole_number(text: Column, max_digits: int | None = None) -> Column:
    """Trimmed text read as an optionally signed whole number (``+12``,
    ``-7``, ``0042``), as a long; anything else, or an overflow, is NULL."""
    t = F.trim(text)
    digits = f"{{1,{max_digits}}}" if max_digits else "+"
    return F.when(t.rlike(f"^[+-]?[0-9]{digits}$"), t.try_cast("long"))


def too_long(text: Column, max_chars: int) -> Column:
    """True when text has more than ``max_chars`` characters (Unicode code
    points); NULL text breaks no length rule."""
    return F.coalesce(F.char_length(text) > F.lit(max_chars), F.lit(False))


def conform_types(df: DataFrame, numbers: Mapping[str, tuple[str, int, int]] | None = None,
                  lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Coerce text to declared numbers and flag broken length rules.

    ``numbers`` maps a text column to ``(output name, precision, scale 0)``:
    the output holds the value as ``decimal(precision, 0)`` or NULL, and
    ``{output}_bad`` is true when the text was present but did not conform.
    ``lengths`` maps a column to its maximum length; ``{column}_too_long``
    flags longer values."""
    out = df
    for src, (name, precision, _scale) in (numbers or {}).items():
        value = whole_number(F.col(src), precision).cast(f"decimal({precision},0)")
        out = out.withColumn(name, value).withColumn(
            f"{name}_bad", F.col(src).isNotNull() & F.col(name).isNull())
    for col, n in (lengths or {}).items():
        out = out.withColumn(f"{col}_too_long", too_long(F.col(col), n))
    return out


def assign_sequence(df: DataFrame, order_by: Sequence[str], start: int = 101,
                    out: str = "seq") -> DataFrame:
    """Surrogate keys ``start, start + 1, ...`` in a fixed order (see
    ``operators.ordering.assign_sequence``)."""
    return _assign_sequence(df, order_by, start=start, out=out)
