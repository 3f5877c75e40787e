"""Churn jobs: SQL statements, chi-square p-values, the model's quality bar
and the leaf rules' laws."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cubestat.plans import churn
from tests.oracle import assert_same, duck_rows

CASES = [
    (churn.churn_csv_ingest, churn.ACCEPTED_ACCOUNTS_SQL),
    (churn.churn_assemble_features, churn.CHURN_ASSEMBLE_FEATURES_SQL),
    (churn.churn_feature_extractor_roundtrip, churn.CHURN_FEATURE_EXTRACTOR_SQL),
    (churn.churn_state_index, churn.CHURN_STATE_INDEX_SQL),
    (churn.churn_class_counts, churn.CHURN_CLASS_COUNTS_SQL),
    (churn.churn_column_summary, churn.CHURN_COLUMN_SUMMARY_SQL),
    (churn.churn_pearson_pair, churn.CHURN_PEARSON_PAIR_SQL),
    (churn.churn_pearson_matrix, churn.CHURN_PEARSON_MATRIX_SQL),
    (churn.churn_spearman_matrix, churn.CHURN_SPEARMAN_MATRIX_SQL),
    (churn.churn_numcs_auc, churn.CHURN_NUMCS_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_intlplan_independence_p_value(spark, odd):
    row = churn.churn_intlplan_independence(spark, odd).first()
    _, cells = duck_rows(odd, f"""
        SELECT lower(trim(intlplan)) AS p, ({churn._label_sql()}) AS y, count(*) AS o
        FROM churn_accounts WHERE ({churn._label_sql()}) IS NOT NULL
          AND lower(trim(intlplan)) IN ('yes', 'no') GROUP BY ALL""")
    n = sum(c[2] for c in cells)
    rows = {p: sum(c[2] for c in cells if c[0] == p) for p, _, _ in cells}
    cols = {y: sum(c[2] for c in cells if c[1] == y) for _, y, _ in cells}
    obs = {(c[0], c[1]): c[2] for c in cells}
    stat = sum((obs.get((p, y), 0) - rows[p] * cols[y] / n) ** 2 / (rows[p] * cols[y] / n)
               for p in rows for y in cols)
    assert row["n"] == n and row["df"] == 1
    assert math.isclose(row["statistic"], stat, rel_tol=1e-9)
    assert math.isclose(row["p_value"], math.erfc(math.sqrt(stat / 2)), rel_tol=1e-6, abs_tol=1e-12)


def test_chisq_features_shape(spark, odd):
    out = {r["feature"]: r for r in churn.churn_chisq_features(spark, odd).collect()}
    assert set(out) == {"state", "acode", "intlplan", "vplan", "numcs"}
    for r in out.values():
        assert r["statistic"] >= 0 and 0 <= r["p_value"] <= 1


def test_rebalance_keeps_all_churners(spark, odd):
    kept = churn.churn_rebalance(spark, odd)
    train = churn.accepted_accounts(spark, odd).filter(F.col("file_set") == "train")
    n_pos = train.filter("label = 1.0").count()
    n_neg = train.filter("label = 0.0").count()
    k_pos = kept.filter("label = 1.0").count()
    k_neg = kept.filter("label = 0.0").count()
    assert k_pos == n_pos
    assert abs(k_neg - 0.17 * n_neg) <= 4 * math.sqrt(0.17 * 0.83 * n_neg) + 1
    again = churn.churn_rebalance(spark, odd)
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, again.collect()))


def test_sparse_encode_slots(spark, odd):
    rows = churn.churn_sparse_encode(spark, odd).collect()
    n_states = churn.churn_sparse_encode(spark, odd).first()["size"] - 2
    for r in rows:
        assert list(r["indices"]) == sorted(r["indices"])
        assert len(r["indices"]) == len(r["values"])
        assert all(0 <= i < 2 + n_states for i in r["indices"])
        assert all(v != 0 for v in r["values"])


def test_assemble_features_brute_force(spark, odd):
    rows = churn.accepted_accounts(spark, odd).collect()
    counts: dict = {}
    for r in rows:
        counts[r["intlplan"]] = counts.get(r["intlplan"], 0) + 1
    order = sorted(counts, key=lambda v: (-counts[v], v))
    index = {v: float(i) for i, v in enumerate(order)}
    expected = sorted(
        (r["file_set"], tuple(float(index[r["intlplan"]]) if c == "iplan" else float(r[c])
                              for c in churn.FEATURE_COLS), r["label"]) for r in rows)
    got = sorted((r["file_set"], tuple(r["features"]), r["label"])
                 for r in churn.churn_assemble_features(spark, odd).collect())
    assert got == expected


def test_chisq_features_brute_force(spark, odd):
    out = {r["feature"]: r for r in churn.churn_chisq_features(spark, odd).collect()}
    raw = churn.labelled_raw(spark, odd).select("state", "numcs", "label").collect()
    for feature in ("state", "numcs"):
        cells: dict = {}
        for r in raw:
            if r[feature] is not None:
                key = (str(r[feature]), r["label"])
                cells[key] = cells.get(key, 0) + 1
        n = sum(cells.values())
        rows = {a: sum(o for (x, _), o in cells.items() if x == a) for a, _ in cells}
        cols = {b: sum(o for (_, y), o in cells.items() if y == b) for _, b in cells}
        stat = sum((cells.get((a, b), 0) - rows[a] * cols[b] / n) ** 2 / (rows[a] * cols[b] / n)
                   for a in rows for b in cols)
        assert out[feature]["n"] == n
        assert out[feature]["df"] == (len(rows) - 1) * (len(cols) - 1)
        assert math.isclose(out[feature]["statistic"], stat, rel_tol=1e-9)


def test_model_selection_quality(spark, sf01):
    row = churn.churn_model_selection(spark, sf01).first()
    test_rows = churn.accepted_accounts(spark, sf01).filter(F.col("file_set") == "test").count()
    assert 2 <= row["best_depth"] <= 7 and row["n_test"] == test_rows
    assert row["test_auc"] >= 0.70 and row["test_balanced_accuracy"] >= 0.60


def test_cv_depth_metrics_and_predictions(spark, odd):
    depths = churn.churn_cv_depth_metrics(spark, odd).collect()
    assert sorted(r["max_depth"] for r in depths) == churn.TREE_DEPTHS
    assert sum(r["is_best"] for r in depths) == 1
    best = [r for r in depths if r["is_best"]][0]
    assert best["cv_metric"] == max(r["cv_metric"] for r in depths)
    preds = churn.churn_test_predictions(spark, odd)
    n_test = churn.accepted_accounts(spark, odd).filter(F.col("file_set") == "test").count()
    assert preds.count() == n_test
    assert preds.filter("probability < 0 OR probability > 1").count() == 0


def test_sparse_encode_brute_force(spark, odd):
    rows = churn.accepted_accounts(spark, odd).collect()
    counts: dict = {}
    for r in rows:
        if r["state"] is not None:
            counts[r["state"]] = counts.get(r["state"], 0) + 1
    index = {s: i for i, s in enumerate(sorted(counts, key=lambda s: (-counts[s], s)))}
    expected = []
    for r in rows:
        slots = []
        if r["len"]:
            slots.append((0, float(r["len"])))
        if r["intlplan"] == "yes":
            slots.append((1, 1.0))
        if r["state"] is not None:
            slots.append((2 + index[r["state"]], 1.0))
        expected.append((2 + len(index), tuple(i for i, _ in slots), tuple(v for _, v in slots),
                         r["label"]))
    got = [(r["size"], tuple(r["indices"]), tuple(r["values"]), r["label"])
           for r in churn.churn_sparse_encode(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_jobs_reuse_a_stored_fit(spark, odd):
    fit = churn.fit_churn_tree(spark, odd)
    again = churn.churn_model_selection(spark, odd, fit_path=fit["path"]).first()
    assert again["best_depth"] == fit["best_depth"]
    rules = churn.churn_tree_rules(spark, odd, fit_path=fit["path"])
    assert rules.agg(F.sum("n_rows")).first()[0] == fit["predictions"].count()
    assert churn.churn_cv_depth_metrics(spark, odd, fit_path=fit["path"]).count() == 6


def test_chisq_of_coded_features_against_counts(spark, odd):
    out = {r["feature"]: r for r in churn.churn_feature_chisq_on_indexed(spark, odd).collect()}
    accounts = churn.accepted_accounts(spark, odd).collect()
    assert set(out) == {*churn.FEATURE_COLS, "vplan"}
    for feature, column in (("iplan", "intlplan"), ("vplan", "vplan"), ("numcs", "numcs")):
        cells = Counter((r[column], r["label"]) for r in accounts)
        values, labels = Counter(r[column] for r in accounts), Counter(r["label"] for r in accounts)
        expected = {(v, y): values[v] * labels[y] / len(accounts) for v in values for y in labels}
        statistic = sum((cells[cell] - e) ** 2 / e for cell, e in expected.items())
        assert out[feature]["n"] == len(accounts)
        assert out[feature]["df"] == (len(values) - 1) * (len(labels) - 1)
        assert abs(out[feature]["statistic"] - statistic) < 1e-6 * max(1.0, statistic)
