"""Parquet tables by name, and the sinks that write tables back.

Every reader returns a lazy DataFrame: Catalyst prunes columns and pushes
filters into the Parquet scan, so callers select and filter freely.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table; optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_split(df: DataFrame, path: str, accepted: Column,
                names: tuple[str, str] = ("accepted", "quarantine")) -> tuple[DataFrame, DataFrame]:
    """Write a table and its quarantine in one pass over the input.

    Rows where ``accepted`` is true go to ``{path}/outcome=accepted``, all
    others to ``{path}/outcome=quarantine``: two Parquet tables written by one
    job, so every input row lands in exactly one of them and the input is
    read once.  Returns both tables read back from storage.
    """
    good, bad = names
    tagged = df.withColumn("outcome", F.when(F.coalesce(accepted, F.lit(False)), F.lit(good))
                           .otherwise(F.lit(bad)))
    tagged.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    spark = df.sparkSession
    stored = spark.read.schema(tagged.schema).parquet(path)
    return (stored.filter(F.col("outcome") == good).drop("outcome"),
            stored.filter(F.col("outcome") == bad).drop("outcome"))


def store_cube(cube: DataFrame, path: str, cluster_by: list[str] | None = None) -> DataFrame:
    """Keep a computed cube for later slices: write it partitioned by
    ``grouping_id`` and return it read back, so a slice that fixes its
    grouping reads one partition only.

    ``cluster_by`` orders rows inside each written file (the writer sorts by
    ``grouping_id`` anyway), so a slice that fixes those columns skips the
    Parquet row groups whose min/max exclude its values."""
    if cluster_by:
        cube = cube.sortWithinPartitions("grouping_id", *cluster_by)
    cube.write.mode("errorifexists").partitionBy("grouping_id").parquet(path)
    return cube.sparkSession.read.schema(cube.schema).parquet(path) \
        .select(*cube.columns)


@contextmanager
def cached_view(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Register ``df`` as a temporary view that is computed once for all scans
    within the ``with`` block.  Afterwards the view stays, without its cache."""
    df.createOrReplaceTempView(name)
    df.sparkSession.catalog.cacheTable(name)
    try:
        yield df.sparkSession.table(name)
    finally:
        df.sparkSession.catalog.uncacheTable(name)


def table_append(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a Parquet table (creating it on first use) and return
    the whole table as it now stands."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --- versioned snapshots ----------------------------------------------------
#
# Parquet files are immutable, so an UPDATE, DELETE or MERGE produces the next
# snapshot of a table.  Each attempt writes a folder of its own; only when it is
# complete does a row in the table's log give it a version number.  A failed
# attempt is never read and never in the way, and an empty snapshot counts.

VERSION_LOG = "version long, snapshot string"


def _versions(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(VERSION_LOG).parquet(f"{root}/versions")
    except AnalysisException:
        return spark.createDataFrame([], VERSION_LOG)


def latest_version(spark: SparkSession, root: str) -> int:
    """Highest version of the table under ``root``; 0 when there is none yet."""
    return _versions(spark, root).agg(F.max("version")).first()[0] or 0


def write_next_version(df: DataFrame, root: str) -> tuple[int, DataFrame]:
    """Write ``df`` as the next snapshot under ``root``.

    Returns the new version number and the snapshot read back from storage,
    so later steps start from the written data rather than the lineage."""
    spark = df.sparkSession
    snapshot = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{root}/snapshot={snapshot}")
    version = latest_version(spark, root) + 1
    spark.createDataFrame([(version, snapshot)], VERSION_LOG).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version, spark.read.schema(df.schema).parquet(f"{root}/snapshot={snapshot}")


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Read one snapshot (the latest by default)."""
    if version is None:
        version = latest_version(spark, root)
    logged = _versions(spark, root).filter(F.col("version") == version).first()
    if logged is None:
        raise ValueError(f"{root} has no version {version}")
    return spark.read.parquet(f"{root}/snapshot={logged['snapshot']}")
