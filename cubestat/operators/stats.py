"""Summary statistics, correlation and chi-square tests as aggregations.

Every statistic here is one or a few aggregations: partial aggregates are
computed per task and merged after a shuffle of a handful of rows, so the
work grows linearly with the data and no task or driver ever holds the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cubestat.functions.chisq import chisq_p_value
from cubestat.operators.ordering import average_ranks
from cubestat.session import ensure_checkpoint_dir


def _unpivot_structs(wide: DataFrame, names: Sequence[str], name_col: str) -> DataFrame:
    """Turn one row of ``struct`` columns into one row per column name."""
    long = wide.unpivot([], list(names), name_col, "_s")
    return long.select(name_col, "_s.*")


def column_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: non-NULL count ``n``, ``mean``, sample ``variance`` (NULL
    when n < 2) and ``num_nonzeros``; one pass over the data."""
    stats = []
    for c in cols:
        x = F.col(c).cast("double")
        stats.append(F.struct(
            F.count(x).alias("n"),
            F.avg(x).alias("mean"),
            F.var_samp(x).alias("variance"),
            F.count_if(x != 0).alias("num_nonzeros"),
        ).alias(c))
    return _unpivot_structs(df.agg(*stats), cols, "column_name")


def column_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: ``n_rows``, ``n_nulls``, ``n_distinct`` non-NULL values, and
    ``min_value`` and ``max_value`` of a numeric column (NULL for others).

    Text is compared exactly and numbers as doubles, with NaN above all others.
    Rows are counted by value first, so all columns share one pass and a
    frequent value costs one row per task.  No rows give no profile."""
    numeric = {f.name for f in df.schema if isinstance(f.dataType, NumericType)}
    none = F.lit(None)
    values = F.array(*[F.struct(
        F.lit(c).alias("column_name"), (none if c in numeric else F.col(c)).cast("string").alias("text"),
        (F.col(c) if c in numeric else none).cast("double").alias("number")) for c in cols])
    counts = df.select(F.inline(values)).groupBy("column_name", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    is_null = F.col("text").isNull() & F.col("number").isNull()
    return counts.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("n_nulls"),
        F.count_if(~is_null).alias("n_distinct"), F.min("number").alias("min_value"), F.max("number").alias("max_value"))


def _pearson(x: Column, y: Column) -> Column:
    # NULL instead of a division error when a series is constant or too short.
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def pearson_pair(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson correlation of two columns over rows where both are non-NULL:
    one row ``(n, r)``; ``r`` is NULL when n < 2 or a series is constant."""
    pairs = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
              .dropna()
    return pairs.agg(F.count(F.lit(1)).alias("n"), _pearson(F.col("x"), F.col("y")).alias("r"))


def pearson_matrix(df: DataFrame, cols: Sequence[str], drop_incomplete: bool = True) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, long form
    ``(col_a, col_b, r)``: 1.0 on the diagonal, NULL for a constant column.

    All pairs come from one aggregation over the rows.  Its single result row
    is unpivoted to one row per pair and each pair emitted in both orders;
    the diagonal is a constant table, so the data is aggregated once."""
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    if drop_incomplete:
        data = data.dropna()
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    names = [f"_r{k}" for k in range(len(pairs))]
    wide = data.agg(*[_pearson(F.col(a), F.col(b)).alias(n) for n, (a, b) in zip(names, pairs)])
    long = wide.unpivot([], names, "_pair", "r")
    first = F.lit(None).cast("string")
    second = F.lit(None).cast("string")
    for n, (a, b) in zip(names, pairs):
        first = F.when(F.col("_pair") == n, F.lit(a)).otherwise(first)
        second = F.when(F.col("_pair") == n, F.lit(b)).otherwise(second)
    named = long.select(first.alias("_a"), second.alias("_b"), F.col("r").cast("double").alias("r"))
    both = named.select(F.explode(F.array(
        F.struct(F.col("_a").alias("col_a"), F.col("_b").alias("col_b"), "r"),
        F.struct(F.col("_b").alias("col_a"), F.col("_a").alias("col_b"), "r"))).alias("_e")
    ).select("_e.*")
    diagonal = df.sparkSession.createDataFrame([(c, c, 1.0) for c in cols],
                                               "col_a string, col_b string, r double")
    return both.unionByName(diagonal)


def spearman_matrix(df: DataFrame, cols: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Spearman correlation: Pearson correlation of average ranks.

    Rows with a NULL in any column are dropped.  Values are ranked per column
    over distinct values with counts (so ties, however many, cost one row),
    ranks are joined back and the rows re-assembled by a row id, then the
    Pearson matrix is taken over the ranks."""
    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna() \
             .withColumn("_rid", F.monotonically_increasing_id())
    long = data.unpivot(["_rid"], list(cols), "_col", "_v")
    counts = long.groupBy("_col", "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranks = average_ranks(counts, "_v", "_c", "_rank", ["_col"], buckets).drop("_c")
    ranked = long.join(ranks, ["_col", "_v"], "inner")
    wide = ranked.groupBy("_rid").agg(*[
        F.max(F.when(F.col("_col") == F.lit(c), F.col("_rank"))).alias(c) for c in cols])
    return pearson_matrix(wide, cols, drop_incomplete=False)


# --- chi-square tests ---------------------------------------------------------

def chisq_from_cells(cells: DataFrame, a: str, b: str, observed: str = "o",
                     by: Sequence[str] = ()) -> DataFrame:
    """Pearson's independence test from a long contingency table.

    ``cells`` holds one row per non-empty cell ``(by..., a, b, observed)``.
    Empty cells still count: each adds its expected count ``e = R * C / N``,
    and all expected counts sum to ``N``, so the statistic is the sum of
    ``(o - e)^2 / e`` over non-empty cells plus ``N`` less their ``e``.  The
    r x c table is never materialised, and no digits cancel for large ``N``.  Output per group:
    ``n, statistic, df, p_value``; a test with no degrees of freedom has
    statistic 0 and p-value 1.

    The cells are read three times (row totals, column totals, the final
    sum), so they are checkpointed once: the raw rows behind them are
    scanned and aggregated a single time, and a lost executor re-reads the
    checkpoint instead of the source."""
    ensure_checkpoint_dir(cells.sparkSession)
    cells = cells.filter(F.col(observed) > 0).checkpoint(eager=True)
    rows = cells.groupBy(*by, a).agg(F.sum(observed).alias("_R"))
    cols = cells.groupBy(*by, b).agg(F.sum(observed).alias("_C"))
    totals = rows.groupBy(*by).agg(F.sum("_R").alias("_N"))
    joined = cells.join(rows, [*by, a]).join(cols, [*by, b])
    joined = joined.join(totals, list(by)) if by else joined.join(F.broadcast(totals))
    o = F.col(observed).cast("double")
    e = F.col("_R").cast("double") * F.col("_C").cast("double") / F.col("_N")
    agg = joined.groupBy(*by).agg(
        F.sum((o - e) * (o - e) / e).alias("_s"), F.sum(e).alias("_e"), F.count(F.lit(1)).alias("_cells"),
        F.sum(observed).alias("n"),
        F.count_distinct(a).alias("_r"),
        F.count_distinct(b).alias("_c"),
    )
    dof = ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("int")
    # With no empty cell nothing is missing; rounding must not make up a rest.
    empty = F.when(F.col("_cells") == F.col("_r") * F.col("_c"), F.lit(0.0)) \
        .otherwise(F.greatest(F.col("n") - F.col("_e"), F.lit(0.0)))
    stat = F.when(dof > 0, F.col("_s") + empty).otherwise(F.lit(0.0))
    return (agg.withColumn("df", dof).withColumn("statistic", stat)
               .withColumn("p_value", chisq_p_value(F.col("statistic"), F.col("df")))
               .select(*by, "n", "statistic", "df", "p_value"))


def chisq_independence(df: DataFrame, a: str, b: str, weight: str | None = None) -> DataFrame:
    """Independence test of two categorical columns; rows with a NULL in
    either are dropped.  One row ``(n, statistic, df, p_value)``."""
    w = F.col(weight) if weight else F.lit(1)
    cells = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull()) \
              .groupBy(a, b).agg(F.sum(w).alias("o"))
    return chisq_from_cells(cells, a, b)


def chisq_features(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """One independence test per feature against ``label``.

    The features are unpivoted (as text) into one long table, so all tests
    run in the same few aggregations regardless of how many features there
    are.  Per feature, rows with a NULL feature value or label are dropped."""
    long = df.filter(F.col(label).isNotNull()).select(
        F.col(label).alias("_y"),
        *[F.col(f).cast("string").alias(f) for f in features],
    ).unpivot(["_y"], list(features), "feature", "_x").filter(F.col("_x").isNotNull())
    cells = long.groupBy("feature", "_x", "_y").agg(F.count(F.lit(1)).alias("o"))
    return chisq_from_cells(cells, "_x", "_y", by=["feature"])


def chisq_sparse_features(entries: DataFrame, labels: DataFrame, features: DataFrame) -> DataFrame:
    """One independence test per feature of sparse points against their label.

    ``entries`` holds the stored values (``feature_index``, ``value``,
    ``label``), ``labels`` the number of points of each ``label`` in ``total``,
    and ``features`` every ``feature_index`` to report.  An absent value is 0.
    Only stored non-zero values make rows: a feature's zeros follow from the
    totals, and labels that never occur with it add one common term."""
    ensure_checkpoint_dir(entries.sparkSession)
    n, n_labels = labels.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.lit(1))).first()
    cells = entries.filter(F.col("value") != 0).groupBy("feature_index", "value", "label") \
        .agg(F.count(F.lit(1)).alias("o")).checkpoint()

    e = F.col("of_value") * F.col("total") / F.lit(float(n))
    of_values = cells.groupBy("feature_index", "value").agg(F.sum("o").cast("double").alias("of_value"))
    stored = cells.join(of_values, ["feature_index", "value"]).join(labels, "label").groupBy("feature_index").agg(
        F.sum((F.col("o") - e) * (F.col("o") - e) / e).alias("s"), F.sum(e).alias("e"), F.sum("o").alias("nonzero"),
        F.count(F.lit(1)).alias("n_cells"), F.count_distinct("value").alias("n_values"))
    # With no empty cell nothing is missing; rounding must not make up a rest.
    empty = F.when(F.col("n_cells") == F.col("n_values") * n_labels, F.lit(0.0)) \
        .otherwise(F.greatest(F.col("nonzero") - F.col("e"), F.lit(0.0)))

    zeros = F.lit(n) - F.col("nonzero")
    e = zeros * F.col("total") / F.lit(float(n))
    o = F.col("total") - F.col("o")
    absent = cells.groupBy("feature_index", "label").agg(F.sum("o").alias("o")).join(labels, "label") \
        .join(stored.select("feature_index", "nonzero"), "feature_index").filter(zeros > 0) \
        .groupBy("feature_index").agg(F.sum((o - e) * (o - e) / e).alias("s_zero"), F.sum("total").alias("seen"))
    share = F.col("nonzero") / F.lit(float(n))
    unseen = (F.lit(n) - F.col("seen")) * share * share / (1 - share)

    dof = F.coalesce((F.col("n_values") - F.when(zeros > 0, 0).otherwise(1)) * (n_labels - 1), F.lit(0)).cast("int")
    total = F.col("s") + empty + F.coalesce(F.col("s_zero") + F.when(F.col("seen") < n, unseen).otherwise(0.0), F.lit(0.0))
    return features.join(stored, "feature_index", "left").join(absent, "feature_index", "left") \
        .select("feature_index", F.when(dof > 0, total).otherwise(0.0).alias("statistic"), dof.alias("df")) \
        .withColumn("p_value", chisq_p_value(F.col("statistic"), F.col("df")))


def chisq_goodness_of_fit(df: DataFrame, category: str, categories: Sequence[object] | None = None,
                          expected: Mapping[object, float] | None = None,
                          weight: str | None = None) -> DataFrame:
    """Goodness-of-fit test of observed category frequencies.

    ``expected`` maps each category to its probability (normalised to sum
    1); without it the distribution is uniform over ``categories``, or over
    the observed categories when none are given.  Listed categories with no
    rows count as zero; rows whose category is NULL or not listed are
    dropped.  Observed frequencies are row counts, or sums of ``weight``.
    One row ``(n, statistic, df, p_value)`` with ``df = k - 1``."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    data = df.filter(F.col(category).isNotNull())
    if expected is not None:
        categories = list(expected.keys())
    if categories is not None:
        data = data.filter(F.col(category).isin(list(categories)))
    counts = data.groupBy(category).agg(F.sum(w).alias("o"))
    if expected is not None:
        total_p = float(sum(expected.values()))
        p = F.lit(None).cast("double")
        for cat, prob in expected.items():
            p = F.when(F.col(category) == F.lit(cat), F.lit(prob / total_p)).otherwise(p)
        counts = counts.withColumn("_p", p)
        k = F.lit(len(expected))
        agg = counts.agg(F.sum("o").alias("_n"),
                         F.sum(F.col("o") * F.col("o") / F.col("_p")).alias("_q"))
        stat = F.try_divide(F.col("_q"), F.col("_n")) - F.col("_n")
    else:
        agg = counts.agg(F.sum("o").alias("_n"), F.avg("o").alias("_mean"), F.var_pop("o").alias("_var"),
                         F.count(F.lit(1)).alias("_k"))
        k = F.col("_k") if categories is None else F.lit(len(categories))
        # Squared distances from e = n / k, by way of the mean of the categories that have rows:
        # no large squares cancel.  Each of the others lies e away.
        e = F.try_divide(F.col("_n"), k.cast("double"))
        shift = F.col("_mean") - e
        stat = F.try_divide(F.col("_k") * (F.col("_var") + shift * shift) + (k - F.col("_k")) * e * e, e)
    dof = (k - 1).cast("int")
    stat = F.when(dof > 0, stat).otherwise(F.lit(0.0))
    n = F.coalesce(F.col("_n"), F.lit(0.0))
    n = n.cast("long") if weight is None else n
    return agg.select(n.alias("n"), stat.alias("statistic"), dof.alias("df")).withColumn(
        "p_value", chisq_p_value(F.col("statistic"), F.col("df")))
