"""Loading card transactions: a clean table with a quarantine, an incremental
append by load day that resumes after a stop, and CSV files with a load report.

A row is accepted when its date text parses (``dd-MMM-yyyy``) and it has an
amount; refused rows keep their raw columns and get the first reason that
applies: ``missing_date``, ``bad_date``, ``missing_amount``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cubestat.functions.dates import parse_dmy
from cubestat.plans.spend import TXN_DATE_SQL, card_facts
from cubestat.session import new_run_dir
from cubestat.sources.csv import TIMESTAMP_FORMAT, csv_records
from cubestat.sources.tables import write_split, write_table

CLEAN_COLS = ["cifid", "txn_date", "vendor", "amount", "loaded_at"]
RAW_COLS = ["cifid", "tran_date", "vendor", "amount", "loaded_at"]


def reject_reason() -> Column:
    """Why a parsed card row is refused, or NULL when it is accepted."""
    return (F.when(F.col("tran_date").isNull() | (F.trim("tran_date") == ""), F.lit("missing_date"))
             .when(F.col("txn_date").isNull(), F.lit("bad_date"))
             .when(F.col("amount").isNull(), F.lit("missing_amount")))


def ingest_card_txns(spark: SparkSession, folder: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean table and the quarantine in one pass over the raw
    rows; returns both as stored."""
    checked = card_facts(spark, folder).withColumn("reason", reject_reason())
    clean, rejected = write_split(checked, path, F.col("reason").isNull(),
                                  names=("clean", "quarantine"))
    return clean.select(*CLEAN_COLS), rejected.select(*RAW_COLS, "reason")


def txn_csv_ingest(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The accepted card rows, as written to the clean table."""
    return ingest_card_txns(spark, folder, path or new_run_dir(spark, "txn_ingest"))[0]


def txn_rejects(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The refused card rows with their reason, as written to quarantine."""
    return ingest_card_txns(spark, folder, path or new_run_dir(spark, "txn_ingest"))[1]


TXN_CSV_INGEST_SQL = f"""
SELECT cifid, {TXN_DATE_SQL} AS txn_date, vendor, amount, loaded_at FROM card_txns
WHERE {TXN_DATE_SQL} IS NOT NULL AND amount IS NOT NULL
"""

TXN_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT cifid, tran_date, vendor, amount, loaded_at,
         CASE WHEN tran_date IS NULL OR trim(tran_date) = '' THEN 'missing_date'
              WHEN {TXN_DATE_SQL} IS NULL THEN 'bad_date'
              WHEN amount IS NULL THEN 'missing_amount' END AS reason
  FROM card_txns) WHERE reason IS NOT NULL
"""


# --- incremental append by load day ------------------------------------------------

TARGET_SCHEMA = ("cifid long, txn_date date, vendor string, amount double, loaded_at timestamp_ntz, "
                 "load_day date")


def read_load_days(spark: SparkSession, target: str) -> DataFrame:
    """The target table as it stands; empty before the first append."""
    try:
        return spark.read.schema(TARGET_SCHEMA).parquet(target)
    except AnalysisException:
        return spark.createDataFrame([], TARGET_SCHEMA)


def append_load_days(accepted: DataFrame, target: str, last_day: str | None = None) -> DataFrame:
    """Append every load day of ``accepted`` up to ``last_day`` that ``target`` lacks,
    and return the table.

    A load day is a partition, and Spark moves the finished folder of each day into the
    table at once.  So a day is there as a whole or not at all, the partitions are the
    record of committed days, and a run after a stop takes up the days that are missing.
    A daily run appends one day; catching up a history is one write for all its days."""
    spark = accepted.sparkSession
    committed = read_load_days(spark, target).select("load_day").distinct()
    pending = accepted.withColumn("load_day", F.to_date("loaded_at")).join(committed, "load_day", "left_anti")
    if last_day is not None:
        pending = pending.filter(F.col("load_day") <= F.lit(last_day).cast("date"))
    # By load time, tasks get equally many rows: many small days, or a part of a large one.
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pending.repartitionByRange(n_tasks, "loaded_at").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("load_day").parquet(target)
    return read_load_days(spark, target)


def accepted_card_rows(spark: SparkSession, folder: str) -> DataFrame:
    checked = card_facts(spark, folder).withColumn("reason", reject_reason())
    return checked.filter(F.col("reason").isNull()).select(*CLEAN_COLS)


def txn_incremental_append(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Append the accepted card rows of every load day that the target table lacks,
    and return the table."""
    path = path or new_run_dir(spark, "txn_incremental")
    return append_load_days(accepted_card_rows(spark, folder), f"{path}/target")


TXN_INCREMENTAL_APPEND_SQL = f"""
SELECT cifid, {TXN_DATE_SQL} AS txn_date, vendor, amount, loaded_at, CAST(loaded_at AS DATE) AS load_day
FROM card_txns WHERE {TXN_DATE_SQL} IS NOT NULL AND amount IS NOT NULL
"""


# --- CSV files with a load report ----------------------------------------------------

def load_card_files(spark: SparkSession, files: str, path: str) -> DataFrame:
    """Load CSV files with a header line from the folders ``load_month=...`` of
    ``files`` and reconcile each month: its records (``n_records``), how many were
    loaded, unreadable or incomplete, and the amount loaded.

    A record is unreadable when it has too few or too many fields, or a date or number
    that is neither blank nor readable; it goes to quarantine as it stands in the file.
    It is incomplete without a date or an amount.  The tables are the parts
    ``outcome=loaded``, ``outcome=unreadable`` and ``outcome=incomplete`` of ``path``,
    written in one pass."""
    texts = csv_records(spark, files, RAW_COLS)
    numbers = {c: F.trim(c).try_cast(kind) for c, kind in (("cifid", "long"), ("amount", "double"))}
    loaded_at = F.try_to_timestamp("loaded_at", F.lit(TIMESTAMP_FORMAT)).cast("timestamp_ntz")
    typed = texts.select(
        F.col("load_month").cast("date").alias("load_month"), numbers["cifid"].alias("cifid"), parse_dmy("tran_date").alias("txn_date"), "vendor",
        numbers["amount"].alias("amount"), loaded_at.alias("loaded_at"), "record",
        # Every transaction has a load time, the last field; without it fields are missing.
        (F.col("surplus").isNotNull() | loaded_at.isNull() | numbers["cifid"].isNull()).alias("bad_record"),
        *((F.coalesce(F.trim(c), F.lit("")) != "").alias(f"has_{c}") for c in ("tran_date", "amount")))
    unreadable = F.col("bad_record") | F.col("has_tran_date") & F.col("txn_date").isNull() | F.col("has_amount") & F.col("amount").isNull()
    outcome = F.when(unreadable, "unreadable").when(F.col("txn_date").isNull() | F.col("amount").isNull(), "incomplete").otherwise("loaded")
    tagged = typed.withColumn("outcome", outcome).select(
        "load_month", *CLEAN_COLS, F.when(F.col("outcome") == "unreadable", F.col("record")).alias("record"), "outcome")
    write_table(tagged, path, partition_by=["outcome"])
    is_ = {name: F.col("outcome") == name for name in ("loaded", "unreadable", "incomplete")}
    return spark.read.schema(tagged.schema).parquet(path).groupBy("load_month").agg(
        F.count(F.lit(1)).alias("n_records"), *(F.count_if(is_[name]).alias(f"n_{name}") for name in is_),
        F.sum(F.when(is_["loaded"], F.col("amount"))).alias("loaded_amount"))
