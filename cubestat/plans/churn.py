"""Telecom churn jobs over ``churn_accounts``: validation and train/test
tables, features, summary statistics, correlation and chi-square tests, and
a decision tree tuned by cross-validation with readable leaf rules.

Raw rows come from CSV files, so any field may be NULL and the label and
plan flags vary in case and blanks.  :func:`validated_accounts` normalises
them once; jobs that need valid rows read through it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestat.operators import features, metrics, models, sampling, stats
from cubestat.operators.olap import group_count
from cubestat.operators.ordering import with_row_key
from cubestat.session import ensure_checkpoint_dir, new_run_dir
from cubestat.sources.csv import csv_scan_headerless
from cubestat.sources.tables import cached_view, read_table

# The 14 numeric measurements of an account, in file order.
NUMERIC_COLS = ["numvmail", "tdmins", "tdcalls", "tdcharge", "temins", "tecalls", "techarge",
                "tnmins", "tncalls", "tncharge", "timins", "ticalls", "ticharge", "numcs"]
# Columns a valid account must have.
REQUIRED_COLS = ["len", "numvmail", "tdmins", "tdcalls", "temins", "tecalls", "tnmins",
                 "tncalls", "timins", "ticalls", "numcs"]
# The twelve model features, in vector order (iplan is the indexed plan flag).
FEATURE_COLS = ["len", "iplan", "numvmail", "tdmins", "tdcalls", "temins", "tecalls", "tnmins",
                "tncalls", "timins", "ticalls", "numcs"]
ACCOUNT_COLS = ["file_set", "state", "len", "acode", "intlplan", "vplan", *NUMERIC_COLS, "label"]
# Account files: headerless, columns in this order.
FILE_SCHEMA = "state string, len int, acode string, intlplan string, vplan string, " \
    + ", ".join(f"{c} double" for c in NUMERIC_COLS) + ", churn string"
# Down-sampling of the majority class before fitting, and its seed.
REBALANCE_FRACTIONS = {0.0: 0.17, 1.0: 1.0}
REBALANCE_SEED = 36
TREE_DEPTHS = [2, 3, 4, 5, 6, 7]
CV_FOLDS = 3
CV_SEED = 5


def churn_label(raw: Column) -> Column:
    """1.0 for 'true', 0.0 for 'false' (trimmed, any case), else NULL."""
    t = F.lower(F.trim(raw))
    return F.when(t == "true", F.lit(1.0)).when(t == "false", F.lit(0.0))


def yes_no(raw: Column) -> Column:
    """Trimmed lower-case 'yes' or 'no', else NULL."""
    t = F.lower(F.trim(raw))
    return F.when(t.isin("yes", "no"), t)


def validated_accounts(spark: SparkSession, folder: str, keyed: bool = False) -> DataFrame:
    """All accounts with ``label``, normalised plan flags, and ``reason`` (NULL when
    the row is valid); ``keyed`` adds a ``row_key`` for samples and folds, which costs
    a shuffle."""
    raw = read_table(spark, folder, "churn_accounts")
    key = ["row_key"] if keyed else []
    raw = with_row_key(raw) if keyed else raw
    label = churn_label(F.col("churn"))
    reason = (F.when(label.isNull(), F.lit("bad_label"))
               .when(yes_no(F.col("intlplan")).isNull() | yes_no(F.col("vplan")).isNull(),
                     F.lit("bad_plan_flag")))
    for c in REQUIRED_COLS:
        reason = reason.when(F.col(c).isNull(), F.lit(f"missing_{c}"))
    return raw.select(
        "file_set", "state", "len", "acode",
        F.coalesce(yes_no(F.col("intlplan")), F.col("intlplan")).alias("intlplan"),
        F.coalesce(yes_no(F.col("vplan")), F.col("vplan")).alias("vplan"),
        *NUMERIC_COLS, label.alias("label"), "churn", *key, reason.alias("reason"))


def accepted_accounts(spark: SparkSession, folder: str, keyed: bool = False) -> DataFrame:
    """Valid accounts of both file sets; with a stable ``row_key``, if ``keyed``."""
    return validated_accounts(spark, folder, keyed).filter(F.col("reason").isNull()).drop("churn", "reason")


def ingest_accounts(spark: SparkSession, folder: str, path: str, keyed: bool = False) -> dict[str, DataFrame]:
    """Write valid training rows, valid test rows and refused rows as three
    tables in one pass: ``{path}/outcome=accepted/file_set=train``,
    ``.../file_set=test`` and ``{path}/outcome=quarantine``."""
    checked = validated_accounts(spark, folder, keyed).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise("quarantine"))
    checked.write.mode("errorifexists").partitionBy("outcome", "file_set").parquet(path)
    stored = spark.read.schema(checked.schema).parquet(path)
    accepted = stored.filter(F.col("outcome") == "accepted").select(*ACCOUNT_COLS, *(["row_key"] if keyed else []))
    return {"train": accepted.filter(F.col("file_set") == "train"),
            "test": accepted.filter(F.col("file_set") == "test"),
            "quarantine": stored.filter(F.col("outcome") == "quarantine").drop("outcome")}


def churn_csv_ingest(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Validate accounts, write the train, test and quarantine tables, and
    return the accepted rows of both file sets."""
    tables = ingest_accounts(spark, folder, path or new_run_dir(spark, "churn_ingest"))
    return tables["train"].unionByName(tables["test"]).select(*ACCOUNT_COLS)


def _label_sql() -> str:
    return ("CASE lower(trim(churn)) WHEN 'true' THEN 1.0 WHEN 'false' THEN 0.0 END")


ACCEPTED_ACCOUNTS_SQL = f"""
SELECT file_set, state, len, acode, lower(trim(intlplan)) AS intlplan, lower(trim(vplan)) AS vplan,
       {", ".join(NUMERIC_COLS)}, ({_label_sql()})::DOUBLE AS label
FROM churn_accounts
WHERE ({_label_sql()}) IS NOT NULL AND lower(trim(intlplan)) IN ('yes', 'no')
  AND lower(trim(vplan)) IN ('yes', 'no') AND {" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLS)}
"""


# --- features -------------------------------------------------------------------

def indexed_plan(accounts: DataFrame) -> DataFrame:
    """Add ``iplan``: the plan flag indexed by descending frequency over the
    given rows (ties alphabetical), carrying category metadata for trees."""
    indexer = StringIndexer(inputCol="intlplan", outputCol="iplan",
                            stringOrderType="frequencyDesc")
    return indexer.fit(accounts).transform(accounts)


def churn_assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve model features of each valid account as one ordered
    vector, with its label and file set."""
    rows = indexed_plan(accepted_accounts(spark, folder))
    assembled = models.assemble_features(rows, FEATURE_COLS)
    return assembled.select("file_set", vector_to_array("features").alias("features"), "label")


def churn_feature_extractor_roundtrip(spark: SparkSession, folder: str,
                                      path: str | None = None) -> DataFrame:
    """Valid accounts through a pipeline whose custom stage outputs exactly
    ``(label, features)``, saved and loaded back before use: the stage a later
    job would score with."""
    rows = indexed_plan(accepted_accounts(spark, folder))
    stage = features.FeatureExtractor(inputCols=FEATURE_COLS, labelCol="label")
    fitted = Pipeline(stages=[stage]).fit(rows)
    model_path = f"{path or new_run_dir(spark, 'churn_feature_extractor')}/model"
    models.save_model(fitted, model_path)
    return models.load_pipeline(spark, model_path).transform(rows) \
        .select("label", vector_to_array("features").alias("features"))


def churn_sparse_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse encoding of each valid account: slot 0 account age, slot 1 the
    international plan flag, slots 2.. a one-hot state."""
    rows = accepted_accounts(spark, folder)
    states = features.frequency_index(rows, "state", out="state_index") \
        .select(F.col("state").alias("_state"), "state_index")
    n_states = states.count()
    joined = rows.join(states, rows["state"] == states["_state"], "left")
    return joined.select(*features.sparse_encode(F.col("len").cast("double"),
                                                 (F.col("intlplan") == "yes"),
                                                 F.col("state_index"), n_states), "label")


def churn_state_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each state with its row count and index by descending frequency."""
    raw = read_table(spark, folder, "churn_accounts")
    return features.frequency_index(raw, "state", out="state_index")


CHURN_STATE_INDEX_SQL = """
SELECT state, count(*) AS n_rows,
       (row_number() OVER (ORDER BY count(*) DESC, state) - 1)::DOUBLE AS state_index
FROM churn_accounts WHERE state IS NOT NULL GROUP BY state
"""


def churn_rebalance(spark: SparkSession, folder: str) -> DataFrame:
    """Valid training accounts with the non-churners down-sampled (0.17) and
    all churners kept."""
    train = accepted_accounts(spark, folder, keyed=True).filter(F.col("file_set") == "train")
    kept = sampling.rebalance_classes(train, "label", REBALANCE_FRACTIONS, REBALANCE_SEED,
                                      "row_key")
    return kept.select(*ACCOUNT_COLS)


# --- statistics -------------------------------------------------------------------

def churn_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw churn value, NULL included."""
    return group_count(read_table(spark, folder, "churn_accounts"), ["churn"])


CHURN_CLASS_COUNTS_SQL = "SELECT churn, count(*) AS n_rows FROM churn_accounts GROUP BY churn"


def churn_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample variance and non-zero count of each measurement."""
    return stats.column_summary(read_table(spark, folder, "churn_accounts"), NUMERIC_COLS)


CHURN_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, var_samp({c}) AS variance, "
    f"count({c}) FILTER (WHERE {c} <> 0) AS num_nonzeros FROM churn_accounts"
    for c in NUMERIC_COLS)


def churn_pearson_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of day minutes and day charge."""
    return stats.pearson_pair(read_table(spark, folder, "churn_accounts"), "tdmins", "tdcharge")


CHURN_PEARSON_PAIR_SQL = """
SELECT count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_samp(tdmins) > 0 AND stddev_samp(tdcharge) > 0
                           THEN corr(tdmins, tdcharge) END AS r
FROM churn_accounts WHERE tdmins IS NOT NULL AND tdcharge IS NOT NULL
"""


def churn_pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of measurements (196 rows)."""
    return stats.pearson_matrix(read_table(spark, folder, "churn_accounts"), NUMERIC_COLS)


def _matrix_sql(source: str) -> str:
    parts = []
    for a in NUMERIC_COLS:
        for b in NUMERIC_COLS:
            if a == b:
                parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, 1.0 AS r")
                continue
            r = f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN corr({a}, {b}) END"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM {source}")
    return " UNION ALL ".join(parts)


_COMPLETE = ("(SELECT * FROM churn_accounts WHERE "
             + " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_COLS) + ")")
CHURN_PEARSON_MATRIX_SQL = _matrix_sql(_COMPLETE)

_RANKED = ("(SELECT " + ", ".join(
    f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}"
    for c in NUMERIC_COLS) + f" FROM {_COMPLETE})")
CHURN_SPEARMAN_MATRIX_SQL = _matrix_sql(_RANKED)


def churn_spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman rank correlation of every ordered pair of measurements."""
    return stats.spearman_matrix(read_table(spark, folder, "churn_accounts"), NUMERIC_COLS)


def labelled_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw accounts with a valid churn label."""
    raw = read_table(spark, folder, "churn_accounts")
    return raw.withColumn("label", churn_label(F.col("churn"))).filter(F.col("label").isNotNull())


def churn_intlplan_independence(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of independence of the international plan and churn."""
    rows = labelled_raw(spark, folder).withColumn("plan", yes_no(F.col("intlplan")))
    return stats.chisq_independence(rows, "plan", "label")


def churn_chisq_features(spark: SparkSession, folder: str) -> DataFrame:
    """One chi-square independence test per categorical feature (state, area
    code, plan flags as raw text, and service calls) against churn."""
    rows = labelled_raw(spark, folder)
    return stats.chisq_features(rows, ["state", "acode", "intlplan", "vplan", "numcs"], "label")


def churn_feature_chisq_on_indexed(spark: SparkSession, folder: str) -> DataFrame:
    """Feature-selection report: an independence test of each model feature,
    and of the voice-mail plan, against the label, plan flags coded 0 or 1."""
    accounts = accepted_accounts(spark, folder)
    coded = accounts.select("label", (F.col("intlplan") == "yes").cast("double").alias("iplan"),
                            (F.col("vplan") == "yes").cast("double").alias("vplan"),
                            # Adding zero makes one value of 0.0 and -0.0.
                            *[(F.col(c).cast("double") + F.lit(0.0)).alias(c) for c in FEATURE_COLS if c != "iplan"])
    return stats.chisq_features(coded, [*FEATURE_COLS, "vplan"], "label")


def profile_account_files(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Profile every column of the training and test account files side by
    side.  The typed training accounts stay registered as the view ``account``; each
    file is read once."""
    ensure_checkpoint_dir(spark)
    profiles = []
    for name, view, path in (("train", "account", train_path), ("test", "test_account", test_path)):
        with cached_view(csv_scan_headerless(spark, path, FILE_SCHEMA), view) as accounts:
            profile = stats.column_profile(accounts, accounts.columns).select(F.lit(name).alias("file_set"), "*")
            profiles.append(profile.checkpoint())
    return profiles[0].unionByName(profiles[1])


def churn_numcs_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under ROC of customer-service calls as a churn score."""
    rows = labelled_raw(spark, folder)
    return metrics.area_under_roc(rows, "numcs", F.col("label") == 1.0)


CHURN_NUMCS_AUC_SQL = f"""
WITH r AS (SELECT numcs, ({_label_sql()}) = 1.0 AS pos FROM churn_accounts
           WHERE ({_label_sql()}) IS NOT NULL AND numcs IS NOT NULL),
k AS (SELECT pos, rank() OVER (ORDER BY numcs) + (count(*) OVER (PARTITION BY numcs) - 1) / 2.0 AS rk
      FROM r),
s AS (SELECT count(*) FILTER (WHERE pos) AS n_pos, count(*) FILTER (WHERE NOT pos) AS n_neg,
             sum(rk) FILTER (WHERE pos) AS rs FROM k)
SELECT n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0
                          THEN (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc
FROM s
"""


# --- the model job ------------------------------------------------------------------

def fit_churn_tree(spark: SparkSession, folder: str, path: str | None = None) -> dict:
    """The whole churn model job.

    Validates and writes the train/test/quarantine tables, rebalances the
    training rows, tunes the tree depth by 3-fold cross-validation on the
    area under ROC of hard predictions, refits the best depth on all training
    rows, saves the model, and writes the test predictions to a table.
    Returns the model, its depth and CV metric, and the stored predictions.
    """
    path = path or new_run_dir(spark, "churn_model")
    tables = ingest_accounts(spark, folder, f"{path}/accounts", keyed=True)
    accepted = tables["train"].unionByName(tables["test"])
    indexer = StringIndexer(inputCol="intlplan", outputCol="iplan",
                            stringOrderType="frequencyDesc").fit(accepted)
    train = sampling.rebalance_classes(tables["train"], "label", REBALANCE_FRACTIONS,
                                       REBALANCE_SEED, "row_key")
    train = models.assemble_features(indexer.transform(train), FEATURE_COLS) \
        .withColumn("fold", models.fold_column(CV_SEED, "row_key", CV_FOLDS)) \
        .select("features", "label", "fold").cache()
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label",
                                         impurity="gini", maxBins=32, seed=CV_SEED)
    tuned = models.grid_search_cv(train, tree, {"maxDepth": TREE_DEPTHS},
                                  models.hard_prediction_auc(), "fold", CV_FOLDS, parallelism=4)
    train.unpersist()
    model = tuned.model
    models.save_model(model, f"{path}/model")
    test = models.assemble_features(indexer.transform(tables["test"]), FEATURE_COLS)
    scored = model.transform(test).select(
        "row_key", "state", "acode", "label", "features",
        vector_to_array("probability")[1].alias("probability"), "prediction")
    scored.write.mode("errorifexists").parquet(f"{path}/test_predictions")
    stored = spark.read.parquet(f"{path}/test_predictions")
    best_depth = int(tuned.best_params["maxDepth"])
    spark.createDataFrame(
        [(int(r["maxDepth"]), float(r["metric"]), int(r["maxDepth"]) == best_depth)
         for r in tuned.grid], CV_METRICS_SCHEMA
    ).write.mode("errorifexists").parquet(f"{path}/cv_metrics")
    return load_churn_fit(spark, path)


CV_METRICS_SCHEMA = "max_depth int, cv_metric double, is_best boolean"


def load_churn_fit(spark: SparkSession, path: str) -> dict:
    """A stored churn fit (as written by :func:`fit_churn_tree`): the model,
    the chosen depth and its CV metric, all depths' metrics and the test
    predictions, so later jobs reuse one fit instead of refitting."""
    metrics_ = spark.read.schema(CV_METRICS_SCHEMA).parquet(f"{path}/cv_metrics")
    grid = metrics_.collect()
    best = next(r for r in grid if r["is_best"])
    return {"model": DecisionTreeClassificationModel.load(f"{path}/model"),
            "best_depth": best["max_depth"], "cv_metric": best["cv_metric"],
            "cv_metrics": metrics_, "predictions": spark.read.parquet(f"{path}/test_predictions"),
            "path": path}


def _fit(spark: SparkSession, folder: str, fit_path: str | None) -> dict:
    return load_churn_fit(spark, fit_path) if fit_path else fit_churn_tree(spark, folder)


def churn_model_selection(spark: SparkSession, folder: str,
                          fit_path: str | None = None) -> DataFrame:
    """One row: chosen depth, its CV metric, test size, test AUC from
    probabilities and test balanced accuracy (from a stored fit when
    ``fit_path`` is given)."""
    fit = _fit(spark, folder, fit_path)
    pred = fit["predictions"]
    auc = metrics.area_under_roc(pred, "probability", F.col("label") == 1.0)
    bal = metrics.balanced_accuracy(pred, F.col("prediction") == 1.0, F.col("label") == 1.0)
    # Both metrics are single-row aggregates: stack them and take the one
    # value each column has.
    stacked = auc.select((F.col("n_pos") + F.col("n_neg")).alias("n"), "auc",
                         F.lit(None).cast("double").alias("balanced_accuracy")) \
        .unionByName(bal.select(F.lit(None).cast("long").alias("n"),
                                F.lit(None).cast("double").alias("auc"), "balanced_accuracy"))
    row = stacked.agg(F.max("n").alias("n"), F.max("auc").alias("auc"),
                      F.max("balanced_accuracy").alias("balanced_accuracy"))
    return row.select(F.lit(fit["best_depth"]).cast("int").alias("best_depth"),
                      F.lit(fit["cv_metric"]).cast("double").alias("cv_metric"),
                      F.col("n").cast("long").alias("n_test"),
                      F.col("auc").alias("test_auc"),
                      F.col("balanced_accuracy").alias("test_balanced_accuracy"))


def churn_test_predictions(spark: SparkSession, folder: str,
                           fit_path: str | None = None) -> DataFrame:
    """The tuned tree's churn probability and prediction for every valid
    test account, read from the table the model job writes."""
    fit = _fit(spark, folder, fit_path)
    return fit["predictions"].select("state", "acode", "label", "probability", "prediction")


def churn_cv_depth_metrics(spark: SparkSession, folder: str,
                           fit_path: str | None = None) -> DataFrame:
    """Cross-validated area under ROC (of hard predictions) for each tree
    depth tried, with the chosen depth marked."""
    return _fit(spark, folder, fit_path)["cv_metrics"]


def churn_tree_rules(spark: SparkSession, folder: str, fit_path: str | None = None) -> DataFrame:
    """Each leaf of the refitted churn tree as a readable rule, with the
    number of test accounts reaching it and their churn rate."""
    fit = _fit(spark, folder, fit_path)
    return models.tree_rules(fit["model"], fit["predictions"], "features",
                             F.col("label") == 1.0, FEATURE_COLS)


# The accepted rows with the plan flag indexed by descending frequency, ties
# alphabetical, and the twelve features in vector order.
_FEATURES_SQL = f"""
WITH a AS ({ACCEPTED_ACCOUNTS_SQL}),
i AS (SELECT intlplan, (row_number() OVER (ORDER BY count(*) DESC, intlplan) - 1)::DOUBLE AS iplan
      FROM a GROUP BY intlplan)
SELECT a.file_set, [{", ".join("i.iplan" if c == "iplan" else f"CAST(a.{c} AS DOUBLE)" for c in FEATURE_COLS)}]
         AS features, a.label
FROM a JOIN i USING (intlplan)
"""
CHURN_ASSEMBLE_FEATURES_SQL = _FEATURES_SQL
CHURN_FEATURE_EXTRACTOR_SQL = f"SELECT label, features FROM ({_FEATURES_SQL})"
