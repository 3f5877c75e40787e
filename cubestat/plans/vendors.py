"""Vendor jobs over ``card_txns``: one master row for all spellings of a vendor,
and vendors that share customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubestat.session import ensure_checkpoint_dir, new_run_dir
from cubestat.sources.tables import read_table, write_table


def vendor_key(vendor: str = "vendor") -> Column:
    """What spellings of one vendor share: no outer spaces, lower case; NULL for
    a blank name.  Accents count."""
    return F.nullif(F.lower(F.trim(vendor)), F.lit(""))


def build_vendor_master(txns: DataFrame, mapping_path: str) -> DataFrame:
    """One row per vendor of ``txns`` (``vendor``, ``amount``), under its most
    frequent spelling (ties: the first in code-point order), and at
    ``mapping_path`` a table of every stored spelling with its ``vendor_key``.

    Rows shrink to spellings first, within each task; so the vendor with most rows
    is as small as any other when its spellings meet."""
    spellings = txns.filter(vendor_key().isNotNull()).groupBy("vendor").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")).withColumn("vendor_key", vendor_key())
    write_table(spellings, mapping_path)
    names = txns.sparkSession.read.parquet(mapping_path).groupBy("vendor_key", F.trim("vendor").alias("name")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    return names.groupBy("vendor_key").agg(
        F.min_by("name", F.struct(-F.col("n"), "name")).alias("vendor_name"), F.sum("spellings").alias("n_spellings"),
        F.sum("n").alias("n_rows"), F.sum("amount").alias("total_amount"))


def vendor_master_build(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Vendors with all their spellings merged, and their total spend."""
    path = path or new_run_dir(spark, "vendor_master")
    return build_vendor_master(read_table(spark, folder, "card_txns"), f"{path}/spellings")


VENDOR_MASTER_BUILD_SQL = """
WITH v AS (SELECT vendor, trim(vendor, ' ') AS name, lower(name) AS vendor_key, amount FROM card_txns WHERE trim(vendor, ' ') <> ''),
n AS (SELECT vendor_key, name, count(*) AS n FROM v GROUP BY ALL),
best AS (SELECT vendor_key, name FROM n QUALIFY row_number() OVER (PARTITION BY vendor_key ORDER BY n DESC, name) = 1)
SELECT vendor_key, any_value(best.name) AS vendor_name, count(DISTINCT vendor) AS n_spellings, count(*) AS n_rows,
       sum(amount) AS total_amount
FROM v JOIN best USING (vendor_key) GROUP BY vendor_key
"""


#: Vendors of one customer that a task pairs with all others of that customer.
PAIRED_VENDORS = 500


def shared_customers(txns: DataFrame, least: int = 5) -> DataFrame:
    """Pairs of vendors of ``txns`` (``cifid``, ``vendor``) with at least ``least``
    customers in common, and how many times more those are than chance would give.

    Vendors with fewer customers drop out before pairs are made.  The vendors of a
    customer who buys everywhere are dealt to several tasks, each of which pairs its
    part with all of them; counts are added up within each task first."""
    ensure_checkpoint_dir(txns.sparkSession)
    bought = txns.select("cifid", vendor_key().alias("vendor_key")).filter("vendor_key is not null").distinct().checkpoint()
    sizes = bought.groupBy("vendor_key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    n_customers = bought.agg(F.count_distinct("cifid")).first()[0]

    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("cifid")) / PAIRED_VENDORS).cast("int")
    kept = bought.join(sizes.select("vendor_key"), "vendor_key").withColumn("parts", parts)
    one = kept.select("cifid", F.pmod(F.hash("vendor_key"), "parts").alias("part"), F.col("vendor_key").alias("vendor_a"))
    every = kept.select("cifid", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("vendor_key").alias("vendor_b"))
    pairs = one.join(every, ["cifid", "part"]).filter("vendor_a < vendor_b") \
        .groupBy("vendor_a", "vendor_b").agg(F.count(F.lit(1)).alias("n_both")).filter(F.col("n_both") >= least)
    return pairs.join(sizes.toDF("vendor_a", "n_a"), "vendor_a").join(sizes.toDF("vendor_b", "n_b"), "vendor_b").select(
        "vendor_a", "vendor_b", "n_a", "n_b", "n_both",
        (F.col("n_both").cast("double") * n_customers / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def vendor_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Vendors that share five customers or more, as a basis for joint offers."""
    return shared_customers(read_table(spark, folder, "card_txns"))


VENDOR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT cifid, lower(trim(vendor, ' ')) AS v FROM card_txns WHERE trim(vendor, ' ') <> ''),
s AS (SELECT v, count(*) AS n FROM b GROUP BY v),
p AS (SELECT x.v AS vendor_a, y.v AS vendor_b, count(*) AS n_both FROM b x JOIN b y ON x.cifid = y.cifid AND x.v < y.v
      GROUP BY ALL HAVING count(*) >= 5)
SELECT vendor_a, vendor_b, a.n AS n_a, c.n AS n_b, n_both,
       n_both::DOUBLE * (SELECT count(DISTINCT cifid) FROM b) / (a.n::DOUBLE * c.n) AS lift
FROM p JOIN s a ON a.v = vendor_a JOIN s c ON c.v = vendor_b
"""
