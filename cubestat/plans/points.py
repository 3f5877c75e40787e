"""Labelled sparse points from LIBSVM text (``svm_lines``): parsing with
quarantine, a reproducible train/test split, per-feature chi-square tests
and a linear SVM scored by area under ROC."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestat.functions.keyed_random import keyed_uniform_sql
from cubestat.operators import metrics, models, relational, sampling, stats
from cubestat.session import new_run_dir
from cubestat.sources.libsvm import libsvm_scan, libsvm_text, parse_lines
from cubestat.sources.tables import read_table, write_split

NUM_FEATURES = 400
SPLIT_SEED = 11
TRAIN_FRACTION = 0.6


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lines(read_table(spark, folder, "svm_lines"))


def points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid points ``(line_id, label, indices, values)``."""
    return parsed_lines(spark, folder).filter(F.col("kind") == "point") \
        .select("line_id", "label", "indices", "values")


def libsvm_ingest(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Parse the lines, write valid points and quarantine malformed lines
    (empty and comment lines are neither), and return the stored points."""
    parsed = parsed_lines(spark, folder).filter(F.col("kind") != "skip")
    path = path or new_run_dir(spark, "libsvm_ingest")
    good, _ = write_split(parsed, path, F.col("kind") == "point")
    return good.select("line_id", "label", "indices", "values")


def svm_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid point tagged 'train' (60%, keyed by line id) or 'test'."""
    return sampling.train_test_split(points(spark, folder), TRAIN_FRACTION, SPLIT_SEED,
                                     "line_id").select("line_id", "split")


def svm_test_by_subtract(spark: SparkSession, folder: str) -> DataFrame:
    """The test points as all valid points minus the training sample: an
    anti-join on every column (NULL-safe), so duplicates of surviving rows
    stay and the training side is never collected."""
    pts = points(spark, folder)
    train = sampling.bernoulli_sample(pts, TRAIN_FRACTION, SPLIT_SEED, "line_id")
    return relational.subtract_rows(pts, train)


def svm_feature_chisq(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of each feature's values (0 where absent) against the
    label, for every index up to the largest one seen.  The points are parsed
    and stored once (as by :func:`libsvm_ingest`)."""
    pts = libsvm_ingest(spark, folder, f"{new_run_dir(spark, 'svm_feature_chisq')}/points")
    entries = pts.select("label", F.explode(F.arrays_zip("indices", "values")).alias("_e")) \
        .select("label", F.col("_e.indices").alias("feature_index"), F.col("_e.values").alias("value"))
    labels = pts.groupBy("label").agg(F.count(F.lit(1)).alias("total"))
    largest = pts.agg(F.max(F.array_max("indices"))).first()[0]
    features = spark.range(0 if largest is None else largest + 1).select(F.col("id").cast("int").alias("feature_index"))
    return stats.chisq_sparse_features(entries, labels, features)


def fit_margin_svm(spark: SparkSession, folder: str, path: str | None = None) -> dict:
    """The whole SVM job: parse (quarantining bad lines), split 60/40, train a
    linear SVM on the training part, and write test margins with labels."""
    path = path or new_run_dir(spark, "svm_margin")
    pts = libsvm_ingest(spark, folder, f"{path}/points")
    line = libsvm_text((F.col("label") > 0).cast("int"), F.col("indices"), F.col("values"))
    sampling.train_test_split(pts, TRAIN_FRACTION, SPLIT_SEED, "line_id").select("split", line.alias("value")) \
        .write.partitionBy("split").text(f"{path}/sets")
    data = libsvm_scan(spark, f"{path}/sets", NUM_FEATURES)
    train = data.filter(F.col("split") == "train")
    model = models.linear_svm(train)
    margins = model.transform(data.filter(F.col("split") == "test")).select(
        "label", vector_to_array("rawPrediction")[1].alias("margin"))
    margins.write.mode("errorifexists").parquet(f"{path}/test_margins")
    n_train = train.count()
    return {"model": model, "n_train": n_train,
            "margins": spark.read.parquet(f"{path}/test_margins")}


def svm_margin_auc(spark: SparkSession, folder: str) -> DataFrame:
    """One row: training and test sizes and the test area under ROC of the
    SVM's raw margins."""
    fit = fit_margin_svm(spark, folder)
    auc = metrics.area_under_roc(fit["margins"], "margin", F.col("label") == 1.0)
    return auc.select(F.lit(fit["n_train"]).cast("long").alias("n_train"),
                      (F.col("n_pos") + F.col("n_neg")).alias("n_test"), "auc")


def _points_sql() -> str:
    num = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return rf"""
WITH t AS (SELECT line_id, string_split_regex(trim(regexp_replace(line, '[\t\r\n]', ' ', 'g')), ' +') AS tok
           FROM svm_lines
           WHERE trim(regexp_replace(line, '[\t\r\n]', ' ', 'g')) <> ''
             AND NOT starts_with(trim(regexp_replace(line, '[\t\r\n]', ' ', 'g')), '#')),
f AS (SELECT line_id, tok[1] AS lab, tok[2:] AS feats FROM t),
p AS (SELECT line_id, lab, feats,
             list_transform(feats, lambda x: try_cast(split_part(x, ':', 1) AS INTEGER)) AS idx,
             list_transform(feats, lambda x: CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
      FROM f
      WHERE regexp_full_match(lab, '{num}')
        AND list_bool_and(list_transform(feats, lambda x: regexp_full_match(x, '[0-9]+:{num}'))) IS NOT FALSE)
SELECT line_id, CAST(lab AS DOUBLE) AS label, list_transform(idx, lambda i: i - 1) AS indices, vals AS "values"
FROM p
WHERE list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i >= 1)) IS NOT FALSE
  AND list_bool_and(list_transform(range(2, len(idx) + 1), lambda k: idx[k] > idx[k - 1])) IS NOT FALSE
"""


LIBSVM_INGEST_SQL = _points_sql()
SVM_TRAIN_TEST_SPLIT_SQL = f"""
SELECT line_id, CASE WHEN {keyed_uniform_sql(11, 'line_id')} < 0.6 THEN 'train' ELSE 'test' END AS split
FROM ({_points_sql()})
"""

SVM_TEST_BY_SUBTRACT_SQL = f"""
SELECT * FROM ({_points_sql()}) WHERE {keyed_uniform_sql(11, 'line_id')} >= 0.6
"""
