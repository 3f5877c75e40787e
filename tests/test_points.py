"""LIBSVM jobs: parsing rules, split laws, chi-square cells and SVM quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cubestat.operators import stats
from cubestat.plans import points
from cubestat.sources.libsvm import libsvm_scan, parse_lines
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    (points.libsvm_ingest, points.LIBSVM_INGEST_SQL),
    (points.svm_train_test_split, points.SVM_TRAIN_TEST_SPLIT_SQL),
], ids=["libsvm_ingest", "svm_train_test_split"])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_parse_rules(spark):
    # Made-up lines covering each rule.
    rows = [(1, "1 3:4 7:1"), (2, "+1 1:2 "), (3, "-1 2:1 1:5"), (4, "0 7:x"), (5, ""),
            (6, "# note"), (7, "1"), (8, "1 0:3"), (9, "  0\t2:1.5  4:2")]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = {r["line_id"]: r for r in parse_lines(df).collect()}
    assert got[1]["kind"] == "point" and list(got[1]["indices"]) == [2, 6]
    assert got[2]["label"] == 1.0 and list(got[2]["values"]) == [2.0]
    assert got[3]["kind"] == "malformed"
    assert got[4]["kind"] == "malformed"
    assert got[5]["kind"] == "skip" and got[6]["kind"] == "skip"
    assert got[7]["kind"] == "point" and list(got[7]["indices"]) == []
    assert got[8]["kind"] == "malformed"
    assert got[9]["kind"] == "point" and list(got[9]["indices"]) == [1, 3]


def test_feature_chisq_against_dense_counts(spark, odd):
    out = {r["feature_index"]: r for r in points.svm_feature_chisq(spark, odd).collect()}
    pts = points.points(spark, odd).collect()
    max_index = max((max(p["indices"]) for p in pts if p["indices"]), default=-1)
    assert set(out) == set(range(max_index + 1))
    for f in [0, 5, max_index]:
        cells: dict = {}
        for p in pts:
            v = dict(zip(p["indices"], p["values"])).get(f, 0.0)
            cells[(v, p["label"])] = cells.get((v, p["label"]), 0) + 1
        n = sum(cells.values())
        rows = {a: sum(o for (x, _), o in cells.items() if x == a) for a, _ in cells}
        cols = {b: sum(o for (_, y), o in cells.items() if y == b) for _, b in cells}
        stat = sum((cells.get((a, b), 0) - rows[a] * cols[b] / n) ** 2 / (rows[a] * cols[b] / n)
                   for a in rows for b in cols)
        df = (len(rows) - 1) * (len(cols) - 1)
        assert out[f]["df"] == df
        assert abs(out[f]["statistic"] - (stat if df > 0 else 0.0)) < 1e-6 * max(1.0, stat)


def test_sparse_chisq_with_many_labels(spark):
    # Made-up points: feature 0 is stored for few of many labels, 1 everywhere and 2 never.
    rows = [(float(i % 40), [(0, 2.0)] * (i % 40 < 3) + [(1, float(i % 2 + 1))]) for i in range(400)]
    entries = spark.createDataFrame([(f, v, label) for label, found in rows for f, v in found],
                                    "feature_index int, value double, label double")
    labels = spark.createDataFrame([(float(i), 10) for i in range(40)], "label double, total long")
    features = spark.createDataFrame([(0,), (1,), (2,)], "feature_index int")
    got = {r["feature_index"]: r for r in stats.chisq_sparse_features(entries, labels, features).collect()}
    # Feature 0 tells three labels from the rest, and feature 1 is fixed by the label: both reach n.
    for feature in (0, 1):
        assert got[feature]["df"] == 39 and got[feature]["statistic"] == pytest.approx(400)
    assert tuple(got[2])[1:] == (0.0, 0, 1.0)


def test_svm_quality(spark, data_dir):
    # 300 training points in 400 dimensions (sf0.01) are too few for the bar;
    # sf0.1 has ten times as many.
    sf = f"{data_dir}/sf0.1"
    row = points.svm_margin_auc(spark, sf).first()
    split = points.svm_train_test_split(spark, sf)
    assert row["n_train"] == split.filter(F.col("split") == "train").count()
    assert row["n_test"] == split.filter(F.col("split") == "test").count()
    assert row["auc"] >= 0.80


def test_index_beyond_the_features_is_not_dropped(spark, tmp_path):
    # Made-up points, one with an index above the number of features.
    spark.createDataFrame([("1 1:2 4:1",), ("0 2:1 9:5",)], "value string").coalesce(1).write.text(f"{tmp_path}/points")
    assert libsvm_scan(spark, f"{tmp_path}/points", 9).count() == 2
    with pytest.raises(Exception, match="out of bounds"):
        libsvm_scan(spark, f"{tmp_path}/points", 5).collect()
