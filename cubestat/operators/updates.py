"""Joins and keyed updates that return the next snapshot of a table.

Parquet tables are immutable, so ``UPDATE ... FROM``, ``MERGE`` and
``DELETE`` are expressed as a DataFrame that computes the updated table; the
caller writes it as the next version (see ``sources.tables``).

The source side of an update is first reduced to one row per key with a
count.  That aggregation shuffles on the key, and the join that follows
reuses the same partitioning, so the duplicate check costs no extra shuffle.
A target row that matches two source rows fails the job through
``raise_error`` inside the plan, so nothing is written.  A hot target key is
one source row joined to many target rows: the join streams them, and AQE's
skew handling splits the hot partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MATCH = "_upd_matched"
_DUPS = "_upd_n"


def equi_join(left: DataFrame, right: DataFrame, on: Sequence[str] | Column,
              how: str = "inner") -> DataFrame:
    """Equi-join; with a list of names the key columns appear once."""
    return left.join(right, on, how)


def _keyed_source(source: DataFrame, on: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return source.groupBy(*on).agg(
        F.count(F.lit(1)).alias(_DUPS),
        *[F.first(c).alias(f"_src_{c}") for c in cols],
        F.lit(True).alias(_MATCH),
    )


def _checked(matched: Column, dups: Column, value: Column, on: Sequence[str]) -> Column:
    keys = ", ".join(on)
    return F.when(matched & (dups > 1),
                  F.raise_error(F.lit(f"update source has several rows for one key ({keys})"))
                  ).otherwise(value)


def _update(target: DataFrame, source: DataFrame, on: Sequence[str],
            new_values: Mapping[str, Column], src_cols: Sequence[str]) -> DataFrame:
    keyed = _keyed_source(source, on, src_cols)
    joined = target.join(keyed, list(on), "left")
    matched = F.coalesce(F.col(_MATCH), F.lit(False))
    out = []
    for c in target.columns:
        if c in new_values:
            value = F.when(matched, new_values[c]).otherwise(F.col(c))
            out.append(_checked(matched, F.col(_DUPS), value, on).cast(target.schema[c].dataType)
                       .alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def update_from_join(target: DataFrame, source: DataFrame, on: Sequence[str],
                     cols: Sequence[str]) -> DataFrame:
    """``UPDATE target SET c = s.c FROM source s WHERE key matches``.

    Matched rows take the source values, even NULL; unmatched rows keep
    theirs.  Row count, order of columns and repeats are unchanged."""
    return _update(target, source, on, {c: F.col(f"_src_{c}") for c in cols}, cols)


def check_merge_assignments(on: Sequence[str], assignments: Mapping[str, object]) -> None:
    """Refuse a merge that assigns to a join key (raises ``ValueError``)."""
    bad = sorted(set(assignments) & set(on))
    if bad:
        raise ValueError(f"cannot assign to join key column(s) {bad} in a merge")


def merge_update(target: DataFrame, source: DataFrame, on: Sequence[str],
                 assignments: Mapping[str, str | Column]) -> DataFrame:
    """``MERGE INTO target USING source ON key WHEN MATCHED THEN UPDATE``.

    ``assignments`` maps target columns to expressions; in SQL text, source
    columns are written ``s.name`` and target columns ``t.name``.  No rows
    are inserted or deleted.  Assigning to a join key is refused with
    ``ValueError`` before any data is read."""
    check_merge_assignments(on, assignments)
    unknown = sorted(set(assignments) - set(target.columns))
    if unknown:
        raise ValueError(f"merge assigns to unknown column(s) {unknown}")
    src_cols = [c for c in source.columns if c not in on]
    keyed = _keyed_source(source, on, src_cols)
    s = keyed.select(*on, _DUPS, _MATCH,
                     *[F.col(f"_src_{c}").alias(c) for c in src_cols]).alias("s")
    t = target.alias("t")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in on]
    joined = t.join(s, cond, "left")
    matched = F.coalesce(F.col(f"s.{_MATCH}"), F.lit(False))
    out = []
    for c in target.columns:
        if c in assignments:
            e = assignments[c]
            e = F.expr(e) if isinstance(e, str) else e
            value = F.when(matched, e).otherwise(F.col(f"t.{c}"))
            out.append(_checked(matched, F.col(f"s.{_DUPS}"), value, on)
                       .cast(target.schema[c].dataType).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def update_from_lookup(target: DataFrame, source: DataFrame, on: Sequence[str],
                       col: str) -> DataFrame:
    """``UPDATE target t SET c = (SELECT s.c FROM source s WHERE key matches)``.

    Unlike :func:`update_from_join`, a row with no match becomes NULL."""
    keyed = _keyed_source(source, on, [col])
    joined = target.join(keyed, list(on), "left")
    matched = F.coalesce(F.col(_MATCH), F.lit(False))
    value = _checked(matched, F.col(_DUPS), F.col(f"_src_{col}"), on)
    return joined.select(*[value.cast(target.schema[c].dataType).alias(c) if c == col
                           else F.col(c) for c in target.columns])


def delete_rows(df: DataFrame, predicate: str | Column | None = None) -> DataFrame:
    """``DELETE FROM t [WHERE p]``: rows for which ``p`` is true go; false or
    unknown stay.  Without a predicate every row goes and the schema stays."""
    if predicate is None:
        return df.filter(F.lit(False))
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.filter(~F.coalesce(p, F.lit(False)))
