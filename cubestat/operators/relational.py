"""Projections, filters, set operations, limits and duplicate finding.

Thin where Spark already has the operator; the value is in the semantics
each function pins down (NULL handling, duplicates, determinism).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pred(predicate: Column | str) -> Column:
    return F.expr(predicate) if isinstance(predicate, str) else predicate


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; new names may hold spaces (``"Total Spend"``)."""
    return df.withColumnsRenamed(dict(mapping))


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every named column has a value."""
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def derived_view(df: DataFrame, name: str, exprs: Sequence[Column | str] | None = None,
                 where: Column | str | None = None) -> DataFrame:
    """Define a named temporary view with filtered and computed columns and
    return it; Catalyst inlines the view into queries that read it."""
    out = df
    if where is not None:
        out = out.filter(_pred(where))
    if exprs is not None:
        out = out.select(*[F.expr(e) if isinstance(e, str) else e for e in exprs])
    out.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Append batches by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), batches)


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs; NULLs compare equal."""
    return a.intersect(b)


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` equal to no row of ``b``; duplicates of surviving rows
    stay.  NULLs compare equal.  An anti join, so ``b`` is never
    de-duplicated on the driver."""
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in a.columns])
    return a.join(b, cond, "left_anti")


#: Keys of :func:`join_frequent` that are joined by broadcast.
FREQUENT_KEYS = 1000


def join_frequent(rows: DataFrame, keyed: DataFrame, key: str, frequency: str, how: str = "inner",
                  most: int = FREQUENT_KEYS) -> DataFrame:
    """Join ``rows`` with ``keyed``, which has one row per ``key`` and tells in
    ``frequency`` how many rows have it; ``how`` is ``inner`` or ``left``.

    The ``most`` frequent keys are joined by broadcast, whatever the size of the
    data, so by default no single key holds more than a thousandth of what is shuffled.
    (AQE cannot split a key here: ``keyed`` mostly comes from an aggregation.)"""
    often = F.broadcast(keyed.orderBy(F.desc(frequency), key).limit(most))
    rest = rows.join(often.select(key), key, "left_anti").join(keyed, key, how)
    return rows.join(often, key).unionByName(rest)


def top_by_metric(df: DataFrame, metric: str, larger_is_better: bool = True, k: int = 1,
                  tiebreak: Sequence[str] = (), rank_col: str | None = None) -> DataFrame:
    """The ``k`` best rows by a metric, ties broken by ``tiebreak`` ascending;
    optionally numbered 1..k in ``rank_col``."""
    m = F.col(metric).desc() if larger_is_better else F.col(metric).asc()
    order = [m, *[F.col(c).asc() for c in tiebreak]]
    top = df.orderBy(*order).limit(k)
    if rank_col:
        top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top


def find_duplicates(df: DataFrame, keys: Sequence[str], select: Sequence[str] | None = None,
                    count_col: str | None = None) -> DataFrame:
    """One row per key group holding more than one row (``HAVING COUNT(*) >
    1``); NULL keys group together.  Projected to ``select`` with no further
    de-duplication."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    if count_col:
        groups = groups.withColumnRenamed("_n", count_col)
    return groups.select(*(select or keys), *([count_col] if count_col else []))
