"""Model jobs: quality bars, reload equality, repeatability and the
document-vector law."""

from __future__ import annotations

import math
import statistics
import tempfile

from pyspark.sql import functions as F
from cubestat.plans import documents, products


def test_word_vectors_repeat_and_average(spark, odd):
    a = {r["word"]: r["vector"] for r in documents.word2vec_word_vectors(spark, odd).collect()}
    b = {r["word"]: r["vector"] for r in documents.word2vec_word_vectors(spark, odd).collect()}
    assert a == b
    assert all(len(v) == 3 and all(math.isfinite(x) for x in v) for v in a.values())
    docs = {r["id"]: r["words"] for r in documents._words(spark, odd).collect()}
    vecs = {r["id"]: r["vector"] for r in documents.word2vec_doc_vectors(spark, odd).collect()}
    assert vecs.keys() == docs.keys()
    for i, words in list(docs.items())[:50]:
        expected = [0.0, 0.0, 0.0]
        for w in words:
            expected = [e + x for e, x in zip(expected, a[w])]
        expected = [e / len(words) for e in expected] if words else expected
        assert all(abs(x - y) < 1e-6 for x, y in zip(vecs[i], expected))


def test_price_tuning_grid(spark, sf01):
    from cubestat.plans import products
    fit = products.tune_price_regression(spark, sf01)
    grid = fit["grid"].collect()
    assert len(grid) == 16 and sum(r["is_best"] for r in grid) == 1
    best = [r for r in grid if r["is_best"]][0]
    assert best["avg_rmse"] == min(r["avg_rmse"] for r in grid) and best["avg_rmse"] <= 35
    coef = {r["name"]: r["value"] for r in fit["coefficients"].collect()}
    assert set(coef) == {"intercept", "product", "name", "city"}
    assert all(math.isfinite(v) for v in coef.values())


def test_price_jobs_reuse_a_stored_fit(spark, odd):
    from cubestat.plans import products
    fit = products.tune_price_regression(spark, odd)
    grid = products.price_regression_tuning(spark, odd, fit_path=fit["path"]).collect()
    assert sorted(map(repr, grid)) == sorted(map(repr, fit["grid"].collect()))
    coef = products.price_regression_coefficients(spark, odd, fit_path=fit["path"]).count()
    assert coef == 4 and fit["model"].coefficients.size == 3


def test_word_vectors_on_three_sentences(spark):
    from cubestat.functions.scalars import split_words
    from cubestat.operators import features
    sentences = spark.createDataFrame(
        [("Hi I heard about Spark",), ("I wish Java could use case classes",),
         ("Logistic regression models are neat",)], "text string")
    words = sentences.select("text", split_words(F.col("text")).alias("words"))
    vectors = features.word_vectors(words, "words")
    found = {r["word"]: r["vector"] for r in vectors.collect()}
    assert len(found) == 16 and all(len(v) == 3 and any(v) for v in found.values())
    assert found == {r["word"]: r["vector"] for r in features.word_vectors(words.repartition(3), "words").collect()}
    docs = features.document_vectors(words, "text", "words", vectors).collect()
    assert len(docs) == 3 and all(len(r["vector"]) == 3 for r in docs)


def test_classifier_holds_up_on_unseen_documents(spark, sf01):
    path = tempfile.mkdtemp(prefix="holdout-") + "/run"
    row = documents.text_classifier_holdout(spark, sf01, path).first()
    known = documents.labelled_documents(spark, sf01)
    assert row["n_train"] + row["n_test"] == known.count() and row["n_train"] >= 250
    assert row["auc"] >= 0.80 and min(row["accuracy"], row["precision"], row["recall"]) > 0.6
    scored = spark.read.parquet(f"{path}/predictions")
    assert scored.count() == row["n_test"]
    learned = known.filter(F.col("u") < documents.TRAIN_SHARE).select("text")
    assert known.join(scored.select("id"), "id").join(learned, "text").isEmpty()
