"""Global order without a single-task window.

A window with an ORDER BY but no PARTITION BY runs in one task, and a
window partitioned by a key with few values (a label, a column name) puts a
whole stratum in one task.  Both break at scale.  ``running_total`` instead:

1. range-partitions the rows on (group keys, order keys) into ``buckets``
   slices, so every slice holds a contiguous run of the order,
2. computes a running sum inside each slice with a window partitioned by the
   slice,
3. adds the total of all earlier slices of the same group, from a table with
   at most ``buckets + groups`` rows.

The sliced rows are checkpointed once, because range boundaries are sampled
anew each time a range exchange is computed.

Equal keys always land in the same slice, so ties are never split.  Callers
that need ranks over heavily repeated values first reduce rows to distinct
values with counts, so a value held by a third of the rows is one row here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubestat.session import ensure_checkpoint_dir

_BUCKET = "_cs_bucket"


def default_buckets(df: DataFrame) -> int:
    """Number of range slices: the session's shuffle partition count."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_total(df: DataFrame, order_by: Sequence[Column | str], weight: Column | str,
                  out: str, partition_by: Sequence[str] = (), buckets: int | None = None,
                  inclusive: bool = False) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows before this one in the
    order ``order_by`` within the group ``partition_by`` (plus this row's own
    weight when ``inclusive``).  Rows tied on every order key must not occur
    unless their relative order does not matter to the caller."""
    n = buckets or default_buckets(df)
    w = F.col(weight) if isinstance(weight, str) else weight
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    keys = [F.col(c) for c in partition_by] + order
    ranged = (df.withColumn("_cs_w", w)
                .repartitionByRange(n, *keys)
                .withColumn(_BUCKET, F.spark_partition_id()))
    # The range boundaries are sampled each time the exchange runs, so the
    # bucket totals and the in-bucket sums must read one materialisation:
    # a reliable checkpoint in the shared checkpoint folder, which also
    # survives the loss of an executor.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)

    groups = [F.col(c).alias(f"_cs_g{i}") for i, c in enumerate(partition_by)]
    gnames = [f"_cs_g{i}" for i in range(len(partition_by))]
    totals = ranged.groupBy(*groups, F.col(_BUCKET).alias("_cs_b")).agg(
        F.sum("_cs_w").alias("_cs_bt"))
    before = Window.partitionBy(*gnames).orderBy("_cs_b").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*gnames, "_cs_b",
                            F.coalesce(F.sum("_cs_bt").over(before), F.lit(0)).alias("_cs_off"))

    end = 0 if inclusive else -1
    inside = Window.partitionBy(*partition_by, _BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, end)
    local = ranged.withColumn("_cs_in", F.coalesce(F.sum("_cs_w").over(inside), F.lit(0)))
    # Group keys may be NULL (a NULL stratum is a group), so match null-safely.
    cond = F.col(_BUCKET) == F.col("_cs_b")
    for c, g in zip(partition_by, gnames):
        cond = cond & F.col(c).eqNullSafe(F.col(g))
    joined = local.join(offsets, cond, "inner")
    return joined.withColumn(out, F.col("_cs_in") + F.col("_cs_off")).drop(
        "_cs_w", "_cs_in", "_cs_off", "_cs_b", _BUCKET, *gnames)


def average_ranks(counts: DataFrame, value: str, count: str, out: str = "rank",
                  partition_by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Average 1-based ranks of distinct values with their row counts.

    ``counts`` has one row per (group, value).  A value held by ``c`` rows
    after ``b`` smaller rows takes rank ``b + (c + 1) / 2``, the average of
    the ranks its rows would take."""
    with_before = running_total(counts, [value], count, "_ar_before", partition_by, buckets)
    return with_before.withColumn(
        out, F.col("_ar_before").cast("double") + (F.col(count).cast("double") + 1.0) / 2.0
    ).drop("_ar_before")


# Rows of one identical group are numbered in chunks of this size, so a group
# holding a large share of the table is spread over many tasks.
SEQUENCE_CHUNK = 1 << 16


def assign_sequence(df: DataFrame, order_by: Sequence[str], start: int = 1,
                    out: str = "seq", buckets: int | None = None) -> DataFrame:
    """Number rows consecutively from ``start`` in the order of ``order_by``
    (ascending, NULLs first), ties broken by the remaining columns.

    Identical rows are interchangeable, so they are counted once, given a
    block of numbers and expanded again; the block is split into chunks so
    that no task expands more than ``SEQUENCE_CHUNK`` rows of one group.
    """
    cols = df.columns
    order = list(order_by) + [c for c in cols if c not in order_by]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_sq_n"))
    chunk = F.lit(SEQUENCE_CHUNK).cast("long")
    chunks = counted.withColumn(
        "_sq_k", F.explode(F.sequence(F.lit(0).cast("long"),
                                      F.ceil(F.col("_sq_n") / chunk).cast("long") - 1)))
    chunks = chunks.withColumn(
        "_sq_len", F.least(chunk, F.col("_sq_n") - F.col("_sq_k") * chunk))
    numbered = running_total(chunks, [*order, "_sq_k"], "_sq_len", "_sq_before", (), buckets)
    rows = numbered.withColumn(
        "_sq_i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_sq_len") - 1)))
    seq = (F.lit(start).cast("long") + F.col("_sq_before") + F.col("_sq_i")).alias(out)
    return rows.select(seq, *cols)


def with_row_key(df: DataFrame, out: str = "row_key") -> DataFrame:
    """Add a text key made of a row's content and its number among identical
    rows, so a keyed sample is the same however the rows are stored.

    Identical rows are counted and expanded again in chunks, so a row repeated
    very often is never numbered in one task."""
    chunk = F.lit(SEQUENCE_CHUNK).cast("long")
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rk_n"))
    chunks = counted.withColumn("_rk_first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_rk_n") - 1, chunk)))
    rows = chunks.withColumn("_rk_i", F.explode(F.sequence(
        F.col("_rk_first"), F.least(F.col("_rk_first") + chunk, F.col("_rk_n")) - 1)))
    content = F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)
    return rows.withColumn(out, F.concat_ws(":", content, F.col("_rk_i"))).select(*df.columns, out)
