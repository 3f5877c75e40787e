"""The comparison of text classifiers: its bars on stored documents, and training rows of one class."""

from __future__ import annotations

import tempfile
from cubestat.plans import documents


def test_best_model_is_chosen_stored_and_used(spark, sf01):
    path = tempfile.mkdtemp(prefix="comparison-") + "/t"
    rows = {r.model: r for r in documents.text_model_comparison(spark, sf01, path).collect()}
    assert sorted(rows) == ["logistic_regression", "naive_bayes_tfidf", "naive_bayes_words", "neural_network", "random_forest"]
    best = [r for r in rows.values() if r.is_best]
    assert len(best) == 1 and best[0].validation_auc == max(r.validation_auc for r in rows.values())
    assert best[0].n_train >= 250 and best[0].test_auc >= 0.80
    labelled = documents.labelled_documents(spark, sf01)
    assert best[0].n_train + best[0].n_validation + best[0].n_test == labelled.count()
    scored = {r.id: r for r in spark.read.parquet(f"{path}/predictions").collect()}
    assert scored.keys() == {r.id for r in documents.unscored_documents(spark, sf01).collect()}
    assert all((r.probability > 0.5) == (r.prediction == 1.0) for r in scored.values())


def test_one_class_gives_no_model(spark):
    docs = spark.createDataFrame([(1, "a b", 1.0, 0.1), (2, "c", 1.0, 0.7), (3, "d", 0.0, 0.9)], "id long, text string, label double, u double")
    rows = documents.compare_text_models(docs, docs.select("id", "text"), tempfile.mkdtemp(prefix="comparison-") + "/t").collect()
    assert [r.model for r in rows if r.is_best] == ["logistic_regression"]
    assert {(r.n_train, r.n_validation, r.n_test, r.validation_auc, r.test_auc) for r in rows} == {(1, 1, 1, None, None)}
