"""Our aggregation forms of the statistics against MLlib's own on the odd
churn table (NULLs dropped the same way on both sides)."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import ChiSquareTest, Correlation, Summarizer
from pyspark.sql import functions as F

from cubestat.operators import metrics, stats
from cubestat.plans import churn

COLS = ["tdmins", "tdcalls", "numcs", "numvmail"]


@pytest.fixture()
def complete(spark, odd):
    raw = spark.read.parquet(f"{odd}/churn_accounts.parquet")
    return raw.select(*COLS, churn.churn_label(F.col("churn")).alias("label")).dropna()


def test_summary_matches_summarizer(complete):
    ours = {r["column_name"]: r for r in stats.column_summary(complete, COLS).collect()}
    vec = VectorAssembler(inputCols=COLS, outputCol="v").transform(complete)
    row = vec.select(Summarizer.metrics("mean", "variance", "numNonZeros").summary(F.col("v"))
                     .alias("s")).first()["s"]
    for i, c in enumerate(COLS):
        assert math.isclose(ours[c]["mean"], row["mean"][i], rel_tol=1e-9)
        assert math.isclose(ours[c]["variance"], row["variance"][i], rel_tol=1e-9)
        assert ours[c]["num_nonzeros"] == row["numNonZeros"][i]


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_correlation_matches_mllib(complete, method):
    fn = stats.pearson_matrix if method == "pearson" else stats.spearman_matrix
    ours = {(r["col_a"], r["col_b"]): r["r"] for r in fn(complete, COLS).collect()}
    vec = VectorAssembler(inputCols=COLS, outputCol="v").transform(complete)
    m = Correlation.corr(vec, "v", method).first()[0].toArray()
    for i, a in enumerate(COLS):
        for j, b in enumerate(COLS):
            assert math.isclose(ours[(a, b)], m[i][j], rel_tol=1e-9, abs_tol=1e-12)


def test_chisq_matches_mllib(complete):
    ours = {r["feature"]: r for r in stats.chisq_features(complete, ["numcs", "numvmail"],
                                                          "label").collect()}
    vec = VectorAssembler(inputCols=["numcs", "numvmail"], outputCol="v").transform(complete)
    theirs = ChiSquareTest.test(vec, "v", "label", flatten=True).collect()
    for r in theirs:
        name = ["numcs", "numvmail"][r["featureIndex"]]
        assert ours[name]["df"] == r["degreesOfFreedom"]
        assert math.isclose(ours[name]["statistic"], r["statistic"], rel_tol=1e-9)
        assert math.isclose(ours[name]["p_value"], r["pValue"], rel_tol=1e-6, abs_tol=1e-12)


def test_auc_matches_exact_evaluator(complete):
    ours = metrics.area_under_roc(complete, "tdmins", F.col("label") == 1.0).first()["auc"]
    ev = BinaryClassificationEvaluator(rawPredictionCol="tdmins", labelCol="label",
                                       metricName="areaUnderROC", numBins=0)
    assert math.isclose(ours, ev.evaluate(complete), rel_tol=1e-9)
