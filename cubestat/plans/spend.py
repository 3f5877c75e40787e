"""Card spend jobs over ``card_txns``: the spend cube and its slices,
per-vendor pivots, yearly totals, top vendors, date parsing reports.

Raw facts carry their date as text (``05-Mar-2020``); every job reads it
through :func:`card_facts`, which adds the parsed ``txn_date``.  Vendors are
kept exactly as stored: case and blanks count, NULL is a member.

Each job is a function of ``(spark, folder)`` where ``folder`` holds the
``card_txns`` Parquet table, and returns a DataFrame.  The ``*_SQL``
constants state the same results in DuckDB SQL over a view ``card_txns``;
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cubestat.functions.dates import format_dmy_long, parse_dmy
from cubestat.operators import olap
from cubestat.operators.relational import top_by_metric
from cubestat.operators.stats import chisq_goodness_of_fit
from cubestat.session import new_run_dir
from cubestat.sources.tables import read_table, store_cube

SPEND_DIMS = ["cifid", "txn_date", "vendor"]
SPEND_YEARS = [2019, 2020, 2021]

# DuckDB form of the day-month-year parse used by every oracle below.
TXN_DATE_SQL = (
    "CASE WHEN regexp_full_match(trim(tran_date), '[0-9]{2}-[A-Za-z]{3}-[0-9]{4}') "
    "THEN try_strptime(trim(tran_date), '%d-%b-%Y')::DATE END"
)


def card_facts(spark: SparkSession, folder: str) -> DataFrame:
    """``card_txns`` with ``txn_date`` parsed from ``tran_date``."""
    txns = read_table(spark, folder, "card_txns")
    return txns.withColumn("txn_date", parse_dmy("tran_date"))


# --- the spend cube -----------------------------------------------------------

CUBE_SCHEMA = T.StructType([
    T.StructField("cifid", T.LongType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("sum_amount", T.DoubleType()),
    T.StructField("count_amount", T.LongType()),
    T.StructField("max_amount", T.DoubleType()),
    T.StructField("min_amount", T.DoubleType()),
    T.StructField("grouping_id", T.IntegerType()),
])


def build_spend_cube(facts: DataFrame, path: str) -> DataFrame:
    """Cube spend by customer, date and vendor and store it at ``path``,
    partitioned by ``grouping_id`` and clustered by customer; returns the
    stored cube.

    Slices then read only the partition of their grouping and only the row
    groups holding their customer."""
    cube = olap.cube_measures(facts.select(*SPEND_DIMS, "amount"), SPEND_DIMS,
                              "amount", suffix="_amount")
    store_cube(cube, path, cluster_by=["cifid"])
    return read_spend_cube(facts.sparkSession, path)


def read_spend_cube(spark: SparkSession, path: str) -> DataFrame:
    """A stored spend cube."""
    return spark.read.schema(CUBE_SCHEMA).parquet(path)


def spend_cube_build(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Cube card spend (sum, non-NULL count, max, min of amount) over all 8
    groupings of customer, date and vendor, stored partitioned by grouping."""
    path = path or new_run_dir(spark, "spend_cube")
    return build_spend_cube(card_facts(spark, folder), path)


SPEND_CUBE_SQL = f"""
WITH f AS (SELECT cifid, {TXN_DATE_SQL} AS txn_date, vendor, amount FROM card_txns)
SELECT cifid, txn_date, vendor, sum(amount) AS sum_amount, count(amount) AS count_amount,
       max(amount) AS max_amount, min(amount) AS min_amount,
       CAST(grouping_id(cifid, txn_date, vendor) AS INTEGER) AS grouping_id
FROM f GROUP BY CUBE (cifid, txn_date, vendor)
"""


def refresh_spend_cube(stored: DataFrame, late: DataFrame, path: str) -> DataFrame:
    """Fold late card facts into a stored spend cube and store the result at
    ``path``, for :func:`read_spend_cube`; early facts are not read again.  Returns the
    cells that hold a late fact, with their stored sum and whether they are new.

    The refresh's own columns are stored beside the cube's, so one write serves both."""
    cube = olap.cube_measures(late.select(*SPEND_DIMS, "amount"), SPEND_DIMS, "amount", suffix="_amount")
    refreshed = store_cube(olap.refresh_cube(stored, cube, SPEND_DIMS, suffix="_amount"), path, cluster_by=["cifid"])
    return refreshed.filter("changed").select(
        *SPEND_DIMS, "grouping_id", "sum_amount", "count_amount", "max_amount", "min_amount", "prior_sum", "is_new")


def spend_cube_refresh(spark: SparkSession, folder: str, cut: str = "2022-01-01 00:00:00",
                       path: str | None = None) -> DataFrame:
    """Store the cube of the rows loaded before ``cut`` as version 1, and fold the
    later ones in as version 2; returns every cell that changed."""
    path = path or new_run_dir(spark, "spend_cube")
    facts, late = card_facts(spark, folder), F.col("loaded_at") >= F.lit(cut).cast("timestamp_ntz")
    stored = build_spend_cube(facts.filter(~late), f"{path}/version=1")
    return refresh_spend_cube(stored, facts.filter(late), f"{path}/version=2")


SPEND_CUBE_REFRESH_SQL = f"""
WITH f AS (SELECT cifid, {TXN_DATE_SQL} AS txn_date, vendor, amount, loaded_at >= '2022-01-01' AS late FROM card_txns)
SELECT cifid, txn_date, vendor, CAST(grouping_id(cifid, txn_date, vendor) AS INTEGER) AS grouping_id,
       sum(amount) AS sum_amount, count(amount) AS count_amount, max(amount) AS max_amount, min(amount) AS min_amount,
       sum(amount) FILTER (NOT late) AS prior_sum, bool_and(late) AS is_new
FROM f GROUP BY CUBE (cifid, txn_date, vendor) HAVING bool_or(late)
"""


def customer_vendor_spend_slice(spark: SparkSession, folder: str, cifid: int = 100,
                                cube_path: str | None = None) -> DataFrame:
    """One customer's spend at each vendor over all dates, read from a stored
    spend cube (built first when ``cube_path`` is not given)."""
    cube = (read_spend_cube(spark, cube_path) if cube_path
            else spend_cube_build(spark, folder))
    cells = olap.cube_slice(cube, SPEND_DIMS, {"cifid": cifid}, rolled_up=["txn_date"])
    return cells.select("vendor", "sum_amount", "count_amount", "max_amount", "min_amount")


CUSTOMER_VENDOR_SPEND_SQL = """
SELECT vendor, sum(amount) AS sum_amount, count(amount) AS count_amount,
       max(amount) AS max_amount, min(amount) AS min_amount
FROM card_txns WHERE cifid = 100 GROUP BY vendor
"""


def customer_date_spend_slice(spark: SparkSession, folder: str, cifid: int = 100,
                              cube_path: str | None = None) -> DataFrame:
    """One customer's spend on each transaction date over all vendors, read
    from a stored spend cube (built first when ``cube_path`` is not given)."""
    cube = (read_spend_cube(spark, cube_path) if cube_path
            else spend_cube_build(spark, folder))
    cells = olap.cube_slice(cube, SPEND_DIMS, {"cifid": cifid}, rolled_up=["vendor"])
    return cells.select("txn_date", "sum_amount", "count_amount", "max_amount", "min_amount")


CUSTOMER_DATE_SPEND_SQL = f"""
SELECT {TXN_DATE_SQL} AS txn_date, sum(amount) AS sum_amount, count(amount) AS count_amount,
       max(amount) AS max_amount, min(amount) AS min_amount
FROM card_txns WHERE cifid = 100 GROUP BY 1
"""


def spend_cube_members(spark: SparkSession, folder: str, cifid: int = 100) -> DataFrame:
    """Cube cells (no measures) of one customer: the four groupings that keep
    the customer, over its own rows only."""
    facts = card_facts(spark, folder).select(*SPEND_DIMS)
    return olap.cube_members(facts, SPEND_DIMS, {"cifid": cifid})


SPEND_CUBE_MEMBERS_SQL = f"""
WITH f AS (SELECT cifid, {TXN_DATE_SQL} AS txn_date, vendor FROM card_txns WHERE cifid = 100)
SELECT cifid, txn_date, vendor, CAST(grouping_id(cifid, txn_date, vendor) AS INTEGER) AS grouping_id
FROM f GROUP BY GROUPING SETS ((cifid, txn_date, vendor), (cifid, txn_date), (cifid, vendor), (cifid))
"""


def customer_date_vendor_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend and row count per customer, date and vendor."""
    facts = card_facts(spark, folder)
    return facts.groupBy(*SPEND_DIMS).agg(F.sum("amount").alias("total_amount"),
                                          F.count(F.lit(1)).alias("n_rows"))


CUSTOMER_DATE_VENDOR_SPEND_SQL = f"""
SELECT cifid, {TXN_DATE_SQL} AS txn_date, vendor, sum(amount) AS total_amount,
       count(*) AS n_rows
FROM card_txns GROUP BY ALL
"""


def txn_resend_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Each card transaction once, however often and however late it was sent again:
    rows with equal customer, date, vendor and amount are one transaction.

    One aggregation, so a transaction sent very often is one row a task before the
    shuffle, and no order of arrival or gap between sendings matters."""
    facts = card_facts(spark, folder).filter(F.col("txn_date").isNotNull() & F.col("amount").isNotNull())
    return facts.groupBy(*SPEND_DIMS, "amount").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"), F.count(F.lit(1)).alias("n_sent"))


TXN_RESEND_DEDUPE_SQL = f"""
SELECT cifid, {TXN_DATE_SQL} AS txn_date, vendor, amount, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, count(*) AS n_sent
FROM card_txns WHERE {TXN_DATE_SQL} IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
"""


# --- pivots and totals ----------------------------------------------------------

def vendor_year_pivot(spark: SparkSession, folder: str, years=SPEND_YEARS) -> DataFrame:
    """Transaction counts by vendor, one column per year; empty cells are 0."""
    facts = card_facts(spark, folder)
    return olap.pivot_count(facts, ["vendor"], F.year("txn_date"), years, prefix="n_")


VENDOR_YEAR_PIVOT_SQL = f"""
WITH f AS (SELECT vendor, year({TXN_DATE_SQL}) AS y FROM card_txns)
SELECT vendor, count(*) FILTER (WHERE y = 2019) AS n_2019,
       count(*) FILTER (WHERE y = 2020) AS n_2020, count(*) FILTER (WHERE y = 2021) AS n_2021
FROM f GROUP BY vendor
"""


def vendor_spend_cube_pivot(spark: SparkSession, folder: str, years=SPEND_YEARS) -> DataFrame:
    """Spend by vendor with an all-vendors row, years pivoted into columns,
    plus the spend over all dates."""
    facts = card_facts(spark, folder)
    return olap.rollup_pivot_sum(facts, "vendor", F.year("txn_date"), years, "amount",
                                 prefix="spend_", total="spend_all", all_flag="all_vendors")


VENDOR_SPEND_CUBE_PIVOT_SQL = f"""
WITH f AS (SELECT vendor, year({TXN_DATE_SQL}) AS y, amount FROM card_txns)
SELECT vendor, grouping(vendor) = 1 AS all_vendors,
       coalesce(sum(amount) FILTER (WHERE y = 2019), 0) AS spend_2019,
       coalesce(sum(amount) FILTER (WHERE y = 2020), 0) AS spend_2020,
       coalesce(sum(amount) FILTER (WHERE y = 2021), 0) AS spend_2021,
       coalesce(sum(amount), 0) AS spend_all
FROM f GROUP BY ROLLUP (vendor)
"""


def yearly_txn_count_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and amount total per transaction year (NULL year for rows
    without a valid date)."""
    facts = card_facts(spark, folder).withColumn("year", F.year("txn_date").cast("int"))
    return olap.group_count_sum(facts, ["year"], "amount", "n_rows", "total_amount")


YEARLY_TXN_COUNT_SUM_SQL = f"""
SELECT CAST(year({TXN_DATE_SQL}) AS INTEGER) AS year, count(*) AS n_rows,
       sum(amount) AS total_amount
FROM card_txns GROUP BY 1
"""


def top_vendors_by_spend(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the largest total spend; ties by vendor name."""
    facts = card_facts(spark, folder).filter(F.col("vendor").isNotNull())
    totals = facts.groupBy("vendor").agg(F.sum("amount").alias("total_amount")) \
                  .filter(F.col("total_amount").isNotNull())
    return top_by_metric(totals, "total_amount", larger_is_better=True, k=k,
                         tiebreak=["vendor"], rank_col="rank") \
        .select("rank", "vendor", "total_amount")


TOP_VENDORS_BY_SPEND_SQL = """
WITH t AS (SELECT vendor, sum(amount) AS total_amount FROM card_txns
           WHERE vendor IS NOT NULL GROUP BY vendor HAVING sum(amount) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, vendor) AS INTEGER) AS rank,
       vendor, total_amount
FROM t QUALIFY rank <= 10
"""


def txn_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of card transaction rows."""
    return olap.row_count(read_table(spark, folder, "card_txns"))


TXN_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM card_txns"


def txn_latest_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` most recently loaded rows, newest first, with their position.

    A top-n (each task keeps its best n, the driver merges n per task), never
    a global sort of the table."""
    txns = read_table(spark, folder, "card_txns")
    order = [F.col("loaded_at").desc(), F.col("cifid").asc(),
             F.col("tran_date").asc_nulls_first(), F.col("vendor").asc_nulls_first(),
             F.col("amount").asc_nulls_first()]
    top = txns.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")) \
              .select("position", "cifid", "tran_date", "vendor", "amount", "loaded_at")


TXN_LATEST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY loaded_at DESC, cifid ASC, tran_date ASC NULLS FIRST,
            vendor ASC NULLS FIRST, amount ASC NULLS FIRST) AS INTEGER) AS position,
       cifid, tran_date, vendor, amount, loaded_at
FROM card_txns QUALIFY position <= 20
"""


# --- dates ----------------------------------------------------------------------

def txn_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw date text (NULL included) with its parsed date."""
    texts = read_table(spark, folder, "card_txns").select("tran_date").distinct()
    return texts.withColumn("txn_date", parse_dmy("tran_date"))


TXN_DATE_PARSE_SQL = f"""
SELECT tran_date, {TXN_DATE_SQL} AS txn_date FROM (SELECT DISTINCT tran_date FROM card_txns)
"""


def txn_date_format(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct valid transaction date rendered as ``DD-MONTH    -YYYY``."""
    dates = card_facts(spark, folder).select("txn_date") \
        .filter(F.col("txn_date").isNotNull()).distinct()
    return dates.withColumn("date_text", format_dmy_long("txn_date"))


TXN_DATE_FORMAT_SQL = f"""
WITH d AS (SELECT DISTINCT {TXN_DATE_SQL} AS txn_date FROM card_txns)
SELECT txn_date,
       strftime(txn_date, '%d') || '-' || rpad(upper(strftime(txn_date, '%B')), 9, ' ')
       || '-' || strftime(txn_date, '%Y') AS date_text
FROM d WHERE txn_date IS NOT NULL
"""


def txn_weekday_goodness_of_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test that valid-dated transactions spread evenly over the
    seven weekdays."""
    facts = card_facts(spark, folder).filter(F.col("txn_date").isNotNull()) \
        .select(F.dayofweek("txn_date").alias("weekday"))
    return chisq_goodness_of_fit(facts, "weekday", categories=list(range(1, 8)))


# With 6 degrees of freedom the p-value has the closed form
# Q(3, x/2) = exp(-x/2) * (1 + x/2 + (x/2)^2 / 2).
TXN_WEEKDAY_GOODNESS_OF_FIT_SQL = f"""
WITH d AS (SELECT dayofweek(txn_date) AS wd
           FROM (SELECT {TXN_DATE_SQL} AS txn_date FROM card_txns) WHERE txn_date IS NOT NULL),
c AS (SELECT wd, count(*) AS o FROM d GROUP BY wd),
s AS (SELECT CAST(sum(o) AS BIGINT) AS n, 7.0 * sum(o * o) / sum(o) - sum(o) AS statistic FROM c)
SELECT n, statistic, 6 AS df,
       exp(-statistic / 2) * (1 + statistic / 2 + (statistic / 2) ^ 2 / 2) AS p_value
FROM s
"""
