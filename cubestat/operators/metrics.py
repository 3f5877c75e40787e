"""Model evaluation metrics as aggregations over scored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubestat.operators.ordering import running_total


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def area_under_roc(df: DataFrame, score: Column | str, positive: Column,
                   buckets: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve: the probability that a random positive
    row scores above a random negative one, ties counting one half.

    Rows are first reduced to distinct scores with positive and negative
    counts, then each score's positives are credited with the negatives below
    it from a distributed running total, so no task sorts the whole table.
    Rows with a NULL score or label are ignored.  One row ``(n_pos, n_neg,
    auc)``, or one for each group of the columns ``by``; ``auc`` is NULL when a
    class is empty."""
    rows = df.select(*by, _c(score).cast("double").alias("_s"), positive.alias("_pos")) \
             .filter(F.col("_s").isNotNull() & F.col("_pos").isNotNull())
    per_score = rows.groupBy(*by, "_s").agg(F.count_if(F.col("_pos")).alias("_p"),
                                            F.count_if(~F.col("_pos")).alias("_q"))
    ranked = running_total(per_score, ["_s"], "_q", "_below", by, buckets)
    agg = ranked.groupBy(*by).agg(
        F.coalesce(F.sum("_p"), F.lit(0)).alias("n_pos"),
        F.coalesce(F.sum("_q"), F.lit(0)).alias("n_neg"),
        F.sum(F.col("_p").cast("double") * (F.col("_below").cast("double")
                                            + F.col("_q").cast("double") / 2.0)).alias("_num"),
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return agg.select(*by, "n_pos", "n_neg", auc.alias("auc"))


def regression_rmse(df: DataFrame, prediction: Column | str, label: Column | str) -> DataFrame:
    """Root mean squared error over rows with both values: one row ``(n,
    rmse)``; ``rmse`` is NULL when there are none."""
    err = (_c(prediction).cast("double") - _c(label).cast("double"))
    rows = df.select(err.alias("_e")).filter(F.col("_e").isNotNull())
    return rows.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("_e") * F.col("_e")))
                    .alias("rmse"))


def balanced_accuracy(df: DataFrame, predicted_positive: Column, positive: Column) -> DataFrame:
    """Mean of the true positive and true negative rates: one row
    ``(n, balanced_accuracy)``.  On hard 0/1 predictions this equals the
    area under the ROC curve."""
    rows = df.select(predicted_positive.alias("_h"), positive.alias("_y"))
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_h") & F.col("_y")).alias("_tp"),
        F.count_if(F.col("_y")).alias("_p"),
        F.count_if(~F.col("_h") & ~F.col("_y")).alias("_tn"),
        F.count_if(~F.col("_y")).alias("_q"),
    )
    rate = (F.try_divide(F.col("_tp").cast("double"), F.col("_p").cast("double"))
            + F.try_divide(F.col("_tn").cast("double"), F.col("_q").cast("double"))) / 2.0
    return agg.select("n", rate.alias("balanced_accuracy"))


def hard_predictions(df: DataFrame, predicted_positive: Column, positive: Column) -> DataFrame:
    """One row ``(n, accuracy, precision, recall)`` of yes-or-no predictions; a
    measure is NULL where it is undefined (no rows, none predicted, none positive)."""
    rows = df.select(predicted_positive.alias("_h"), positive.alias("_y"))
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_h") == F.col("_y")).alias("_right"),
                      F.count_if(F.col("_h") & F.col("_y")).alias("_tp"), F.count_if("_h").alias("_p"), F.count_if("_y").alias("_t"))
    return counts.select("n", *[F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")).alias(name) for name, a, b in (
        ("accuracy", "_right", "n"), ("precision", "_tp", "_p"), ("recall", "_tp", "_t"))])
