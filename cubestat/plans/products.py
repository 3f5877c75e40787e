"""Product sale facts (``product_facts``): count cubes, batch comparison, a
fixed price formula's error, and price models.

Rows come from two files, told apart by ``batch_no``.  Product, price and the
coded name and city may be NULL, as in a CSV read; a NULL is a cube member of
its own, told apart from a rolled-up dimension by ``grouping_id``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestat.operators import models, olap
from cubestat.operators.features import FeatureExtractor
from cubestat.operators.metrics import regression_rmse
from cubestat.session import new_run_dir
from cubestat.operators.ordering import with_row_key
from cubestat.sources.tables import read_table

PRODUCT_COLS = ["product", "price", "name", "city"]


def product_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_facts")


def product_cube_count(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts for every combination of product and price, with
    subtotals and the grand total (4 groupings)."""
    facts = product_facts(spark, folder).select("product", "price")
    return olap.cube_count(facts, ["product", "price"]) \
        .select("product", "price", "grouping_id", "n_rows")


PRODUCT_CUBE_COUNT_SQL = """
SELECT product, price, CAST(grouping_id(product, price) AS INTEGER) AS grouping_id,
       count(*) AS n_rows
FROM product_facts GROUP BY CUBE (product, price)
"""


def product_cube_four_dims(spark: SparkSession, folder: str) -> DataFrame:
    """Append batch 2 to batch 1, drop rows without a product and count every
    combination of product, price, name and city (16 groupings).

    Both batches live in one table, so their union is one scan filtered to
    the two batch numbers (counts do not depend on the order of the rows)."""
    facts = product_facts(spark, folder)
    rows = facts.filter(F.col("batch_no").isin(1, 2) & F.col("product").isNotNull()) \
                .select(*PRODUCT_COLS)
    return olap.cube_count(rows, PRODUCT_COLS) \
        .select(*PRODUCT_COLS, "grouping_id", "n_rows")


PRODUCT_CUBE_FOUR_DIMS_SQL = """
SELECT product, price, name, city,
       CAST(grouping_id(product, price, name, city) AS INTEGER) AS grouping_id,
       count(*) AS n_rows
FROM (SELECT * FROM product_facts WHERE batch_no = 1
      UNION ALL SELECT * FROM product_facts WHERE batch_no = 2)
WHERE product IS NOT NULL
GROUP BY CUBE (product, price, name, city)
"""


def product_cube_members(spark: SparkSession, folder: str, product: int = 2) -> DataFrame:
    """Cells of the product and price cube (no measures) for one product:
    the product's own row and one per price it was sold at."""
    facts = product_facts(spark, folder).select("product", "price")
    return olap.cube_members(facts, ["product", "price"], {"product": product})


PRODUCT_CUBE_MEMBERS_SQL = """
SELECT product, price, CAST(grouping_id(product, price) AS INTEGER) AS grouping_id
FROM product_facts WHERE product = 2 GROUP BY GROUPING SETS ((product, price), (product))
"""


PRODUCT_CODES = range(1, 51)


def product_price_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts by price with one column per product code, and a row over
    all prices.  ``n_all`` also counts facts without a listed product."""
    return product_facts(spark, folder).rollup("price").agg(
        (F.grouping_id() == 1).alias("all_prices"),
        *[F.count_if(F.col("product") == code).alias(f"product_{code}") for code in PRODUCT_CODES],
        F.count(F.lit(1)).alias("n_all"))


PRODUCT_PRICE_PIVOT_SQL = f"""
SELECT price, grouping(price) = 1 AS all_prices,
       {", ".join(f"count(*) FILTER (product = {code}) AS product_{code}" for code in PRODUCT_CODES)}, count(*) AS n_all
FROM product_facts GROUP BY ROLLUP (price)
"""


def product_batch_intersect(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (product, price, name, city) tuples present in both batches;
    NULLs match NULLs.

    Both batches come from one table, so instead of intersecting two scans
    the rows are grouped once by tuple (grouping treats NULLs as equal) and a
    tuple is kept when it occurs in each batch."""
    facts = product_facts(spark, folder).filter(F.col("batch_no").isin(1, 2))
    seen = facts.groupBy(*PRODUCT_COLS).agg(
        F.max((F.col("batch_no") == 1).cast("int")).alias("_in1"),
        F.max((F.col("batch_no") == 2).cast("int")).alias("_in2"))
    return seen.filter((F.col("_in1") == 1) & (F.col("_in2") == 1)).select(*PRODUCT_COLS)


PRODUCT_BATCH_INTERSECT_SQL = """
SELECT product, price, name, city FROM product_facts WHERE batch_no = 1
INTERSECT
SELECT product, price, name, city FROM product_facts WHERE batch_no = 2
"""


def price_formula_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared error of ``150 + 20 * product`` against the price."""
    facts = product_facts(spark, folder).filter(
        F.col("product").isNotNull() & F.col("price").isNotNull())
    scored = facts.select((F.lit(150.0) + F.lit(20.0) * F.col("product")).alias("prediction"),
                          F.col("price").cast("double").alias("price"))
    return regression_rmse(scored, "prediction", "price")


PRICE_FORMULA_RMSE_SQL = """
SELECT count(*) AS n, sqrt(avg(power(150 + 20 * product - price, 2))) AS rmse
FROM product_facts WHERE product IS NOT NULL AND price IS NOT NULL
"""


# --- price regression ----------------------------------------------------------

# The elastic-net grid searched by the price regression job.
PRICE_GRID = {
    "regParam": [0.3, 0.8],
    "fitIntercept": [True, False],
    "elasticNetParam": [0.3, 0.8],
    "maxIter": [50, 100],
}
PRICE_FEATURES = ["product", "name", "city"]
PRICE_FOLDS = 10
PRICE_FOLD_SEED = 3


def tune_price_regression(spark: SparkSession, folder: str, path: str | None = None) -> dict:
    """Tune an elastic-net regression of price on product, name and city
    codes by 10-fold cross-validation over :data:`PRICE_GRID`, refit the best
    point on all rows, and store its intercept and named coefficients.

    With three features each fit is one aggregation of summary statistics
    followed by a small solve on the driver, so the 161 fits cost 161 passes
    over the cached rows."""
    path = path or new_run_dir(spark, "price_regression")
    facts = product_facts(spark, folder).select("price", *PRICE_FEATURES) \
        .dropna().transform(with_row_key, "_key")
    data = models.assemble_features(
        facts.select(F.col("price").cast("double").alias("label"),
                     *[F.col(c).cast("double").alias(c) for c in PRICE_FEATURES],
                     models.fold_column(PRICE_FOLD_SEED, "_key", PRICE_FOLDS).alias("fold")),
        PRICE_FEATURES).select("features", "label", "fold").cache()
    tuned = models.grid_search_cv(data, models.elastic_net(), PRICE_GRID,
                                  models.rmse_evaluator(), "fold", PRICE_FOLDS, parallelism=4)
    data.unpersist()
    best = tuned.model
    coefficients = [("intercept", float(best.intercept))] + [
        (name, float(v)) for name, v in zip(PRICE_FEATURES, best.coefficients.toArray())]
    report = spark.createDataFrame(coefficients, "name string, value double")
    report.write.mode("errorifexists").parquet(f"{path}/best_model_coefficients")
    models.save_model(best, f"{path}/best_model")
    grid_rows = [(float(r["regParam"]), bool(r["fitIntercept"]), float(r["elasticNetParam"]),
                  int(r["maxIter"]), float(r["metric"])) for r in tuned.grid]
    best_i = min(range(len(grid_rows)), key=lambda i: grid_rows[i][4])
    spark.createDataFrame([(*row, i == best_i) for i, row in enumerate(grid_rows)], GRID_SCHEMA) \
        .write.mode("errorifexists").parquet(f"{path}/grid")
    return load_price_fit(spark, path)


GRID_SCHEMA = ("reg_param double, fit_intercept boolean, elastic_net_param double, max_iter int, "
               "avg_rmse double, is_best boolean")


def load_price_fit(spark: SparkSession, path: str) -> dict:
    """A stored price tuning (as written by :func:`tune_price_regression`):
    the grid with its metrics, the best model and its coefficients."""
    return {"grid": spark.read.schema(GRID_SCHEMA).parquet(f"{path}/grid"),
            "coefficients": spark.read.parquet(f"{path}/best_model_coefficients"),
            "model": LinearRegressionModel.load(f"{path}/best_model"), "path": path}


def _price_fit(spark: SparkSession, folder: str, fit_path: str | None) -> dict:
    return load_price_fit(spark, fit_path) if fit_path else tune_price_regression(spark, folder)


def price_regression_tuning(spark: SparkSession, folder: str,
                            fit_path: str | None = None) -> DataFrame:
    """Every grid point of the price regression with its average RMSE over
    10 folds; ``is_best`` marks the smallest."""
    return _price_fit(spark, folder, fit_path)["grid"]


def price_regression_coefficients(spark: SparkSession, folder: str,
                                  fit_path: str | None = None) -> DataFrame:
    """Intercept and named coefficients of the best price regression, refitted
    on all rows, as stored by the tuning job."""
    return _price_fit(spark, folder, fit_path)["coefficients"]


# --- price prediction in a later job ---------------------------------------------

def _model_rows(facts: DataFrame) -> DataFrame:
    """Facts with the stored row in ``row``, and without NULLs in the model's columns."""
    return facts.select(F.struct(*PRODUCT_COLS).alias("row"), *[F.coalesce(c, F.lit(0)).alias(c) for c in PRODUCT_COLS])


def fit_price_model(facts: DataFrame, path: str) -> PipelineModel:
    """Fit prices on product, name and city codes of complete ``facts`` and save the
    model with its feature stage at ``path``."""
    stages = [FeatureExtractor(inputCols=PRICE_FEATURES, labelCol="price", keepCols=["row"]),
              models.elastic_net().setRegParam(0.3).setElasticNetParam(0.3).setMaxIter(100)]
    model = Pipeline(stages=stages).fit(_model_rows(facts.dropna(subset=PRODUCT_COLS)))
    models.save_model(model, path)
    return model


def predict_prices(model: PipelineModel, facts: DataFrame) -> DataFrame:
    """Every row of ``facts`` as stored, with its ``predicted_price``: NULL where a
    code is missing.  The price itself has no influence."""
    complete = F.col("row.product").isNotNull() & F.col("row.name").isNotNull() & F.col("row.city").isNotNull()
    return model.transform(_model_rows(facts)).select(
        "row.product", "row.name", "row.city", "row.price", F.when(complete, F.col("prediction")).alias("predicted_price"))


def product_price_prediction(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit a price model on the first batch and save it; then, as a later job does,
    load it in a session of its own and predict the prices of the second batch."""
    path = path or new_run_dir(spark, "price_model")
    fit_price_model(product_facts(spark, folder).filter("batch_no = 1"), f"{path}/model")
    later = spark.newSession()
    return predict_prices(models.load_pipeline(later, f"{path}/model"), product_facts(later, folder).filter("batch_no = 2"))
