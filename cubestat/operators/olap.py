"""Aggregations, cubes, slices and pivots.

Cube rows carry a ``grouping_id`` whose bits follow the order of the
dimensions: the first dimension is the highest bit, and a set bit means that
dimension is rolled up (and shown as NULL).  A real NULL member and a rolled-up
dimension look alike, so slices always select on ``grouping_id``.

All of these are single aggregations: Spark computes partial aggregates inside
each map task (so a hot key such as one customer holding a third of the rows
collapses to one partial row per task before the shuffle) and merges them
after one shuffle on the grouping keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubestat.operators.bloom import listed_in
from cubestat.session import ensure_checkpoint_dir


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """Count all rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "n_rows") -> DataFrame:
    """Count rows per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_count_sum(df: DataFrame, keys: Sequence[str], measure: str,
                    count_name: str = "n_rows", sum_name: str = "total") -> DataFrame:
    """Count rows and sum a measure per group in one pass."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name),
                                 F.sum(measure).alias(sum_name))


def _grouping_id() -> Column:
    # Spark returns the id as a long; it never exceeds 2^d - 1.
    return F.grouping_id().cast("int").alias("grouping_id")


def cube_count(df: DataFrame, dims: Sequence[str], name: str = "n_rows") -> DataFrame:
    """Count rows for every subset of ``dims`` (2^d groupings)."""
    return df.cube(*dims).agg(F.count(F.lit(1)).alias(name), _grouping_id())


def cube_measures(df: DataFrame, dims: Sequence[str], measure: str,
                  prefix: str = "", suffix: str = "") -> DataFrame:
    """Sum, non-NULL count, max and min of ``measure`` over all 2^d groupings.

    A cell whose measure values are all NULL has count 0 and NULL elsewhere.
    Output columns are ``{prefix}sum{suffix}`` and so on.

    Facts are shuffled once, by all dimensions but the last, which serves the two
    finest groupings.  The others are formed from the finest cells, so that no task
    holds every row once for each grouping.
    """
    m, names = F.col(measure), {part: f"{prefix}{part}{suffix}" for part in ("sum", "count", "max", "min")}
    finest = df.select(*dims, measure).repartition(*(dims[:-1] or dims)).groupBy(*dims).agg(
        F.sum(m).alias(names["sum"]), F.count(m).alias(names["count"]), F.max(m).alias(names["max"]), F.min(m).alias(names["min"]))
    merged = [F.sum(names["sum"]).alias(names["sum"]), F.sum(names["count"]).alias(names["count"]),
              F.max(names["max"]).alias(names["max"]), F.min(names["min"]).alias(names["min"])]
    cells = finest.withColumn("grouping_id", F.lit(0))
    if len(dims) > 1:
        last = F.lit(None).cast(df.schema[dims[-1]].dataType).alias(dims[-1])
        cells = cells.unionByName(finest.groupBy(*dims[:-1]).agg(*merged).select("*", last, F.lit(1).alias("grouping_id")))
    kept = [[d for d in dims if d not in out] for n in range(1, len(dims) + 1) for out in combinations(dims, n)]
    rest = finest.groupingSets([[F.col(d) for d in some] for some in kept if some != list(dims[:-1]) or not some], *dims)
    return cells.unionByName(rest.agg(*merged, _grouping_id()))


def refresh_cube(stored: DataFrame, late: DataFrame, dims: Sequence[str], suffix: str = "") -> DataFrame:
    """Fold the cube of late facts into a stored one (both by :func:`cube_measures`
    with ``suffix``): the cube of all facts, from cells alone.

    Also tells whether a cell is ``changed`` by a late fact, its stored sum as
    ``prior_sum``, and whether it ``is_new``.  A filter of keys tells most stored
    cells that no late fact touches, which are passed on as they are; only the others
    are shuffled, and grouped with the late cells, which matches NULL members."""
    ensure_checkpoint_dir(stored.sparkSession)
    late, keys, total = late.checkpoint(), [*dims, "grouping_id"], F.col(f"sum{suffix}")
    touched = listed_in(late.select(F.xxhash64(*keys).alias("key")))(F.xxhash64(*keys))
    stored = stored.select(*late.columns)
    cells = stored.filter(touched).withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))
    folded = cells.groupBy(*keys).agg(
        F.sum(total).alias(f"sum{suffix}"),
        F.sum(f"count{suffix}").alias(f"count{suffix}"),
        F.max(f"max{suffix}").alias(f"max{suffix}"),
        F.min(f"min{suffix}").alias(f"min{suffix}"),
        F.max("late").alias("changed"),
        F.max(F.when(~F.col("late"), total)).alias("prior_sum"),
        F.min("late").alias("is_new"))
    return folded.unionByName(stored.filter(~touched).withColumns(
        {"changed": F.lit(False), "prior_sum": total, "is_new": F.lit(False)}))


def grouping_mask(dims: Sequence[str], rolled_up: Sequence[str]) -> int:
    """The ``grouping_id`` of the grouping that rolls up ``rolled_up``."""
    n = len(dims)
    return sum(1 << (n - 1 - dims.index(d)) for d in rolled_up)


def cube_slice(cube: DataFrame, dims: Sequence[str], fixed: Mapping[str, object],
               rolled_up: Sequence[str]) -> DataFrame:
    """Cells of a stored cube with some dimensions fixed and others rolled up.

    Dimensions neither fixed nor rolled up stay as members.  Selecting on
    ``grouping_id`` first lets a cube stored partitioned by ``grouping_id``
    read one partition only.
    """
    cond = F.col("grouping_id") == F.lit(grouping_mask(dims, rolled_up))
    for name, value in fixed.items():
        cond = cond & F.col(name).eqNullSafe(F.lit(value))
    return cube.filter(cond)


def cube_members(df: DataFrame, dims: Sequence[str], fixed: Mapping[str, object]) -> DataFrame:
    """Cube cells (without measures) whose fixed dimensions equal given values.

    Equivalent to cubing all of ``dims`` and keeping the groupings that retain
    the fixed dimensions, but the filter runs first and reaches the scan, and
    only the remaining dimensions are expanded.
    """
    rest = [d for d in dims if d not in fixed]
    n = len(dims)
    cond = F.lit(True)
    for name, value in fixed.items():
        cond = cond & F.col(name).eqNullSafe(F.lit(value))
    gid = F.lit(0)
    for d in rest:
        gid = gid + F.grouping(d).cast("int") * F.lit(1 << (n - 1 - list(dims).index(d)))
    cells = df.filter(cond).cube(*rest).agg(gid.alias("grouping_id"))
    fixed_cols = {name: F.lit(value).cast(df.schema[name].dataType)
                  for name, value in fixed.items()}
    return cells.withColumns(fixed_cols).select(*dims, "grouping_id")


def pivot_count(df: DataFrame, keys: Sequence[str], pivot: Column | str,
                values: Sequence[object], prefix: str = "n_") -> DataFrame:
    """Cross-tabulate row counts: one column per listed pivot value.

    Written as conditional counts in one aggregation (one shuffle), so an
    empty cell is 0 rather than NULL; rows whose pivot value is NULL or not
    listed count in no column.
    """
    p = F.col(pivot) if isinstance(pivot, str) else pivot
    return df.groupBy(*keys).agg(*[
        F.count_if(p == F.lit(v)).alias(f"{prefix}{v}") for v in values
    ])


def rollup_pivot_sum(df: DataFrame, dim: str, pivot: Column | str, values: Sequence[object],
                     measure: str, prefix: str = "sum_", total: str = "sum_all",
                     all_flag: str = "all_members") -> DataFrame:
    """Sum a measure by one dimension with its grand total, pivoted.

    One row per member of ``dim`` (NULL is a member) plus one all-members row
    flagged by ``all_flag``.  One column per listed pivot value and ``total``
    over every row whatever its pivot value.  Empty cells are 0.
    """
    p = F.col(pivot) if isinstance(pivot, str) else pivot
    m = F.col(measure)
    zero = F.lit(0.0)
    aggs = [F.coalesce(F.sum(F.when(p == F.lit(v), m)), zero).alias(f"{prefix}{v}")
            for v in values]
    aggs.append(F.coalesce(F.sum(m), zero).alias(total))
    aggs.append((F.grouping_id() == 1).alias(all_flag))
    out = df.rollup(dim).agg(*aggs)
    return out.select(dim, all_flag, *[f"{prefix}{v}" for v in values], total)
