"""Customer jobs over ``card_txns``: retention by cohort, segments by spending
habits, and purchases far above a customer's usual amount.

Each job is a function of ``(spark, folder)``.  A customer may hold a large share
of all rows, so rows shrink to counts or sums within each task before customers meet.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubestat.operators.ordering import running_total
from cubestat.plans.spend import TXN_DATE_SQL, card_facts
from cubestat.session import new_run_dir
from cubestat.sources.tables import read_table, write_table

INFINITY = float("inf")


# --- retention ----------------------------------------------------------------

def retention_cohorts(facts: DataFrame) -> DataFrame:
    """How many customers of ``facts`` (``cifid``, ``txn_date``) are active in each
    month after their first.  Rows without a date play no part."""
    month = F.trunc("txn_date", "month").alias("month")
    active = facts.filter(F.col("txn_date").isNotNull()).select("cifid", month).distinct() \
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("cifid")))
    counts = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n_active"))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    months_after = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", months_after.cast("int").alias("months_after"), "cohort_size", "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """The share of customers still active in each month after their first one."""
    return retention_cohorts(card_facts(spark, folder))


CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT cifid, date_trunc('month', {TXN_DATE_SQL})::DATE AS month FROM card_txns),
c AS (SELECT cifid, month, min(month) OVER (PARTITION BY cifid) AS cohort_month FROM a WHERE month IS NOT NULL),
s AS (SELECT cohort_month, count(DISTINCT cifid) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, any_value(cohort_size) AS cohort_size,
       count(*) AS n_active, count(*) / any_value(cohort_size) AS retention
FROM c JOIN s USING (cohort_month) GROUP BY cohort_month, month
"""


# --- unusual purchases ----------------------------------------------------------

def exact_medians(rows: DataFrame, key: str, value: str, out: str = "median") -> DataFrame:
    """The median of ``value`` for each ``key``: the middle value, or the mean of
    the two middle ones.

    Rows shrink to distinct values with counts, which are ranked slice by slice, so
    no task holds all values of one key."""
    counts = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_size"))
    ranked = running_total(counts, [value], "_n", "_before", [key]).join(sizes, key)
    # Places from 0: the middle ones are (size - 1) div 2 and size div 2.
    middle = ranked.filter("_before <= _size div 2 and _before + _n > (_size - 1) div 2")
    return middle.groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias(out))


def unusual_purchases(txns: DataFrame, factor: float = 20.0) -> DataFrame:
    """Rows of ``txns`` whose ``amount`` is more than ``factor`` times the median
    purchase of their ``cifid``.  Refunds, NULL and non-finite amounts are no purchases."""
    purchases = txns.filter((F.col("amount") > 0) & (F.col("amount") < INFINITY))
    usual = exact_medians(purchases, "cifid", "amount", "usual_amount")
    return purchases.join(usual, "cifid").withColumn("ratio", F.col("amount") / F.col("usual_amount")) \
        .filter(F.round("ratio", 6) > factor).select(*txns.columns, "usual_amount", "ratio")


def txn_unusual_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of more than 20 times what the customer usually pays."""
    return unusual_purchases(read_table(spark, folder, "card_txns"))


TXN_UNUSUAL_SPEND_SQL = """
WITH p AS (SELECT * FROM card_txns WHERE amount > 0 AND isfinite(amount)),
m AS (SELECT cifid, median(amount) AS usual_amount FROM p GROUP BY cifid)
SELECT p.*, usual_amount, amount / usual_amount AS ratio FROM p JOIN m USING (cifid) WHERE round(amount / usual_amount, 6) > 20
"""


# --- segments ---------------------------------------------------------------------

SEGMENTS = 5
#: Clusterings from different starts, of which the tightest is kept.
SEGMENT_SEEDS = (1, 2, 3)


def customer_figures(facts: DataFrame) -> DataFrame:
    """How often, how much and how recently each customer spends, over rows with
    a date and a finite amount."""
    counted = facts.filter(F.col("txn_date").isNotNull() & (F.abs("amount") < INFINITY))
    figures = counted.groupBy("cifid").agg(F.count(F.lit(1)).alias("n_txns"), F.sum("amount").alias("total_amount"),
                                           F.max("txn_date").alias("last_date"))
    latest = figures.agg(F.max("last_date").alias("latest"))
    return figures.crossJoin(F.broadcast(latest)).select(       # one row
        "cifid", "n_txns", "total_amount", F.datediff("latest", "last_date").alias("days_since_last"))


def fit_segments(figures: DataFrame, k: int = SEGMENTS) -> PipelineModel:
    """A pipeline that puts customers into ``k`` segments by k-means over the scaled
    logarithms of their figures.  It needs one customer at least."""
    logs = SQLTransformer(statement="SELECT *, ln(1 + n_txns) AS _often, ln(1 + greatest(total_amount, 0)) AS _much, "
                                    "ln(1 + days_since_last) AS _ago FROM __THIS__")
    scaling = Pipeline(stages=[logs, VectorAssembler(inputCols=["_often", "_much", "_ago"], outputCol="_logs"),
                               StandardScaler(inputCol="_logs", outputCol="_scaled", withMean=True)]).fit(figures)
    scaled = scaling.transform(figures).select("_scaled")
    # The solver for blocks fails where fewer than ``k`` customers differ.
    fits = [KMeans(featuresCol="_scaled", predictionCol="segment", k=k, seed=seed, solver="row").fit(scaled) for seed in SEGMENT_SEEDS]
    return PipelineModel([*scaling.stages, min(fits, key=lambda fit: fit.summary.trainingCost)])


def customer_segments(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Customers in five segments by their spending habits.

    Below ``path`` it stores the customers' figures, the fitted ``model`` and a table
    ``segments`` with the size and mean figures of each segment."""
    path = path or new_run_dir(spark, "customer_segments")
    write_table(customer_figures(card_facts(spark, folder)), f"{path}/figures")
    figures = spark.read.parquet(f"{path}/figures")
    model = fit_segments(figures)
    model.save(f"{path}/model")
    placed = model.transform(figures).select(*figures.columns, "segment")
    write_table(placed.groupBy("segment").agg(F.count(F.lit(1)).alias("n_customers"), *[
        F.avg(name).alias(f"mean_{name}") for name in ("n_txns", "total_amount", "days_since_last")]), f"{path}/segments")
    return placed
