"""Document jobs over ``doc_texts`` (id, text, label): tokens, words,
hashed term counts, TF-IDF, duplicate texts, reproducible samples, word
vectors and a text classifier.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestat.functions.keyed_random import keyed_uniform, keyed_uniform_sql
from cubestat.functions.scalars import split_words
from cubestat.functions.text import tokenizer_stage
from cubestat.operators import features, metrics, models, sampling
from cubestat.session import ensure_checkpoint_dir, new_run_dir
from cubestat.sources.tables import read_table, write_table

# Keep-probabilities per label stratum; NULL labels (unscored documents) are a
# stratum of their own.
LABEL_FRACTIONS = {0.0: 0.1, 1.0: 0.6, None: 0.3}


def doc_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doc_texts")


def doc_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased tokens of each document with text, split at whitespace."""
    docs = doc_texts(spark, folder).filter(F.col("text").isNotNull()).select("id", "text")
    return features.tokenize_docs(docs).select("id", "tokens")


DOC_TOKENIZE_SQL = r"""
SELECT id, CASE WHEN regexp_replace(lower(text), '\s+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split_regex(regexp_replace(lower(text), '\s+$', ''), '\s') END AS tokens
FROM doc_texts WHERE text IS NOT NULL
"""


def doc_split_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word (split at single spaces, case kept) with its
    1-based position."""
    docs = doc_texts(spark, folder).filter(F.col("text").isNotNull()).select("id", "text")
    words = docs.select("id", F.posexplode(split_words(F.col("text"))).alias("pos", "word"))
    return words.select("id", (F.col("pos") + 1).cast("int").alias("pos"), "word")


DOC_SPLIT_WORDS_SQL = r"""
WITH w AS (SELECT id, string_split(rtrim(text, ' '), ' ') AS words FROM doc_texts
           WHERE text IS NOT NULL AND rtrim(text, ' ') <> '')
SELECT id, CAST(generate_subscripts(words, 1) AS INTEGER) AS pos, unnest(words) AS word FROM w
"""


def doc_hashing_tf(spark: SparkSession, folder: str, num_features: int = 1000) -> DataFrame:
    """Token counts per document in ``num_features`` hashed buckets, one row
    per non-empty bucket."""
    docs = features.tokenize_docs(
        doc_texts(spark, folder).filter(F.col("text").isNotNull()).select("id", "text"))
    return features.hashing_tf_long(docs, "id", "tokens", num_features)


def doc_tfidf_terms(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weight of every term in every document with text."""
    docs = doc_texts(spark, folder).filter(F.col("text").isNotNull()).select("id", "text")
    return features.tf_idf(features.tokenize_docs(docs), "id", "tokens", n_docs=docs.count())


DOC_TFIDF_TERMS_SQL = r"""
WITH d AS (SELECT id, CASE WHEN regexp_replace(lower(text), '\s+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split_regex(regexp_replace(lower(text), '\s+$', ''), '\s') END AS tokens
           FROM doc_texts WHERE text IS NOT NULL),
n AS (SELECT count(*) AS n FROM d),
t AS (SELECT id, term, count(*)::DOUBLE AS tf FROM (SELECT id, unnest(tokens) AS term FROM d)
      GROUP BY id, term),
f AS (SELECT term, count(*) AS df FROM t GROUP BY term)
SELECT t.id, t.term, t.tf, ln((n.n + 1.0) / (f.df + 1.0)) AS idf,
       t.tf * ln((n.n + 1.0) / (f.df + 1.0)) AS tfidf
FROM t JOIN f USING (term), n
"""


def doc_hashed_tfidf(spark: SparkSession, folder: str, num_features: int = 20) -> DataFrame:
    """TF-IDF of each document over ``num_features`` hashed term buckets: a
    fixed-width feature space with no vocabulary to build or ship."""
    docs = features.tokenize_docs(
        doc_texts(spark, folder).filter(F.col("text").isNotNull()).select("id", "text"))
    return features.hashed_tf_idf(docs, "id", "tokens", num_features)


def doc_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts (compared exactly) held by two or more documents, with their
    count and smallest id."""
    docs = doc_texts(spark, folder).filter(F.col("text").isNotNull())
    groups = docs.groupBy("text").agg(F.count(F.lit(1)).alias("n_docs"), F.min("id").alias("min_id"))
    return groups.filter(F.col("n_docs") > 1)


DOC_DUPLICATE_TEXTS_SQL = """
SELECT text, count(*) AS n_docs, min(id) AS min_id FROM doc_texts
WHERE text IS NOT NULL GROUP BY text HAVING count(*) > 1
"""


def doc_bernoulli_sample(spark: SparkSession, folder: str, fraction: float = 0.6,
                         seed: int = 11) -> DataFrame:
    """Documents kept with probability ``fraction``, decided by their id."""
    return sampling.bernoulli_sample(doc_texts(spark, folder), fraction, seed, "id")


DOC_BERNOULLI_SAMPLE_SQL = f"""
SELECT * FROM doc_texts WHERE {keyed_uniform_sql(11, 'id')} < 0.6
"""


def doc_stratified_sample(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Documents kept with a probability per label stratum."""
    return sampling.stratified_sample(doc_texts(spark, folder), "label", LABEL_FRACTIONS, seed,
                                      "id")


DOC_STRATIFIED_SAMPLE_SQL = f"""
SELECT * FROM doc_texts
WHERE {keyed_uniform_sql(7, 'id')} < CASE WHEN label IS NULL THEN 0.3 WHEN label = 0.0 THEN 0.1
                                          WHEN label = 1.0 THEN 0.6 END
"""


def doc_stratified_sample_exact(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Exactly ``ceil(fraction x size)`` documents per label stratum, those
    with the smallest keyed uniform numbers."""
    return sampling.stratified_sample_exact(doc_texts(spark, folder), "label", LABEL_FRACTIONS,
                                            seed, "id")


DOC_STRATIFIED_SAMPLE_EXACT_SQL = f"""
WITH r AS (SELECT d.*, CASE WHEN label IS NULL THEN 0.3 WHEN label = 0.0 THEN 0.1
                            WHEN label = 1.0 THEN 0.6 END::DECIMAL(20,10) AS f,
                  row_number() OVER (PARTITION BY label ORDER BY {keyed_uniform_sql(7, 'id')}, id) AS pos,
                  count(*) OVER (PARTITION BY label) AS n
           FROM doc_texts d)
SELECT id, text, label FROM r WHERE f IS NOT NULL AND pos <= ceil(f * n)
"""


# --- models -------------------------------------------------------------------

WORD2VEC_SEED = 42
# Labelled texts are split by their content.
HOLDOUT_SEED = 11
TRAIN_SHARE = 0.6
VALIDATION_SHARE = 0.2


def _words(spark: SparkSession, folder: str) -> DataFrame:
    docs = doc_texts(spark, folder).filter(F.col("text").isNotNull())
    return docs.select("id", split_words(F.col("text")).alias("words"))


def word2vec_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A learned three-dimensional vector for every distinct word."""
    return features.word_vectors(_words(spark, folder), "words", seed=WORD2VEC_SEED).select("word", "vector")


def word2vec_doc_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The average of each document's word vectors."""
    ensure_checkpoint_dir(spark)
    words = _words(spark, folder)
    vectors = features.word_vectors(words, "words", seed=WORD2VEC_SEED).checkpoint()
    return features.document_vectors(words, "id", "words", vectors)


def fit_text_classifier(spark: SparkSession, folder: str, path: str | None = None) -> dict:
    """Fit the classifier on labelled documents and save it with all its
    stages below ``path``; returns the model and where it is stored."""
    path = path or new_run_dir(spark, "text_classifier")
    docs = doc_texts(spark, folder).filter(F.col("text").isNotNull())
    train = docs.filter(F.col("label").isNotNull())
    model = models.text_classifier(train)
    models.save_model(model, f"{path}/model")
    return {"model": model, "model_path": f"{path}/model", "path": path}


def unscored_documents(spark: SparkSession, folder: str) -> DataFrame:
    return doc_texts(spark, folder).filter(F.col("text").isNotNull() & F.col("label").isNull())


def text_classifier_train_score(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save, and score every unlabelled document with a probability of
    label 1.0 and a prediction."""
    fit = fit_text_classifier(spark, folder)
    return models.batch_score(fit["model"], unscored_documents(spark, folder), ["id"])


def text_model_save_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the classifier, then load it in a new session and score
    the unlabelled documents with the reloaded model."""
    fit = fit_text_classifier(spark, folder)
    later = spark.newSession()
    reloaded = models.load_pipeline(later, fit["model_path"])
    return models.batch_score(reloaded, unscored_documents(later, folder), ["id"])


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with text and a label, and ``u``, a number in [0, 1) that is the
    same for all copies of a text."""
    docs = doc_texts(spark, folder).filter(F.col("text").isNotNull() & F.col("label").isin(0.0, 1.0))
    return docs.withColumn("u", keyed_uniform(HOLDOUT_SEED, "text"))


def text_classifier_holdout(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """How well the text classifier does on documents it has not seen: fitted on
    about 60% of the labelled texts, measured on the others, whose scores are written
    to ``{path}/predictions``.  Copies of a text are never on both sides."""
    path = path or new_run_dir(spark, "text_holdout")
    docs = labelled_documents(spark, folder)
    train, test = docs.filter(F.col("u") < TRAIN_SHARE), docs.filter(F.col("u") >= TRAIN_SHARE)
    write_table(models.batch_score(models.text_classifier(train), test, ["id", "label"]), f"{path}/predictions")
    scored, positive = spark.read.parquet(f"{path}/predictions"), F.col("label") == 1.0
    return train.agg(F.count(F.lit(1)).alias("n_train")) \
        .crossJoin(metrics.hard_predictions(scored, F.col("prediction") == 1.0, positive)) \
        .crossJoin(metrics.area_under_roc(scored, "probability", positive)) \
        .select("n_train", F.col("n").alias("n_test"), "accuracy", "precision", "recall", "auc")


COMPARISON_SCHEMA = ("model string, n_train long, n_validation long, n_test long, validation_auc double, test_auc double, "
                     "is_best boolean")


def compare_text_models(docs: DataFrame, unlabelled: DataFrame, path: str, num_features: int = 1000) -> DataFrame:
    """Fit five kinds of classifier on ``docs`` (``id``, ``text``, ``label``, ``u``)
    with a ``u`` below 0.6, choose the one that ranks those up to 0.8 best, and
    measure all of them on the rest, too.  One row per kind of classifier.

    Below ``path`` it stores the term counts, each document's score by each model, the
    best ``model`` with all its stages, and the ``predictions`` of that model for
    ``unlabelled`` documents.  Where the training part lacks a class, nothing can be
    fitted: all areas are NULL, and there is no model and no predictions."""
    spark = docs.sparkSession
    part = F.when(F.col("u") < TRAIN_SHARE, "train").when(F.col("u") < TRAIN_SHARE + VALIDATION_SHARE, "validation").otherwise("test")
    reading = PipelineModel([tokenizer_stage("text", "_tokens"), HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)])
    write_table(reading.transform(docs).select("id", "label", part.alias("part"), "_tf"), f"{path}/term_counts")
    counted = spark.read.parquet(f"{path}/term_counts")
    sizes = {(r["part"], r["label"]): r["count"] for r in counted.groupBy("part", "label").count().collect()}
    kinds, areas = models.term_count_classifiers("_tf", num_features), {}

    fitted = {}
    if ("train", 0.0) in sizes and ("train", 1.0) in sizes:
        train, others = counted.filter("part = 'train'"), counted.filter("part <> 'train'")
        n_train = sizes["train", 0.0] + sizes["train", 1.0]
        train = models.spread_vectors(train, "id", n_train, num_features)
        fitted = {name: kind.fit(train) for name, kind in kinds.items()}
        for name, model in fitted.items():
            # The margin still ranks documents whose probabilities are all rounded to 1.
            raw = vector_to_array("rawPrediction")
            write_table(model.transform(others).select("id", "part", "label", (raw[1] - raw[0]).alias("margin")), f"{path}/scores/kind={name}")
        scores = spark.read.parquet(f"{path}/scores")
        areas = {(r["kind"], r["part"]): r["auc"] for r in metrics.area_under_roc(
            scores, "margin", F.col("label") == 1.0, by=["kind", "part"]).collect()}     # ten rows

    def rank(name: str) -> tuple:
        area = areas.get((name, "validation"))
        return area is None, -(area or 0.0), name

    best = min(kinds, key=rank)
    if fitted:
        whole = PipelineModel([*reading.stages, *fitted[best].stages])
        models.save_model(whole, f"{path}/model")
        write_table(models.batch_score(whole, unlabelled, ["id"]), f"{path}/predictions")
    n = [sum(count for (some, _), count in sizes.items() if some == name) for name in ("train", "validation", "test")]
    return spark.createDataFrame([(name, *n, areas.get((name, "validation")), areas.get((name, "test")), name == best)
                                  for name in sorted(kinds)], COMPARISON_SCHEMA)


def text_model_comparison(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Which of five kinds of text classifier ranks unseen documents best; the best
    one scores the unlabelled documents."""
    return compare_text_models(labelled_documents(spark, folder), unscored_documents(spark, folder),
                               path or new_run_dir(spark, "text_comparison"))
