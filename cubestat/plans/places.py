"""Keyed updates of alternate locations from the location master, and
weather readings: row deletion and a Fahrenheit view.

Each update computes the next snapshot of its target table and writes it as
a new version (``sources.tables.write_next_version``); the returned
DataFrame is that snapshot read back from storage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestat.functions.scalars import linear_convert
from cubestat.operators import updates
from cubestat.session import new_run_dir
from cubestat.sources.tables import read_table, write_next_version

# The default merge copies the master's country onto matched rows.
DEFAULT_LOCATION_MERGE = {"country": "s.country"}


def _targets(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "alt_locations"), read_table(spark, folder, "locations")


def _store(df: DataFrame, table_root: str | None, name: str) -> DataFrame:
    root = table_root or new_run_dir(df.sparkSession, name)
    return write_next_version(df, root)[1]


def location_update_from_join(spark: SparkSession, folder: str,
                              table_root: str | None = None) -> DataFrame:
    """Matched alternate locations take the master's country (even NULL);
    unmatched rows keep theirs."""
    target, source = _targets(spark, folder)
    updated = updates.update_from_join(target, source, ["locid"], ["country"])
    return _store(updated, table_root, "alt_locations")


LOCATION_UPDATE_FROM_JOIN_SQL = """
SELECT a.locid, CASE WHEN l.locid IS NOT NULL THEN l.country ELSE a.country END AS country
FROM alt_locations a LEFT JOIN locations l ON a.locid = l.locid
"""


def location_merge_update(spark: SparkSession, folder: str,
                          assignments: Mapping[str, str | Column] = DEFAULT_LOCATION_MERGE,
                          table_root: str | None = None) -> DataFrame:
    """MERGE of the master into alternate locations, updating matched rows
    only; assigning to ``locid`` is refused before any data is read."""
    updates.check_merge_assignments(["locid"], assignments)
    target, source = _targets(spark, folder)
    merged = updates.merge_update(target, source, ["locid"], assignments)
    return _store(merged, table_root, "alt_locations")


def location_update_from_lookup(spark: SparkSession, folder: str,
                                table_root: str | None = None) -> DataFrame:
    """Each alternate location's country looked up by ``locid``; NULL when
    the master has no such location."""
    target, source = _targets(spark, folder)
    updated = updates.update_from_lookup(target, source, ["locid"], "country")
    return _store(updated, table_root, "alt_locations")


LOCATION_UPDATE_FROM_LOOKUP_SQL = """
SELECT a.locid, (SELECT l.country FROM locations l WHERE l.locid = a.locid) AS country
FROM alt_locations a
"""

# Readings removed by the default deletion: missing or implausibly cold.
COLD_OR_MISSING = "temp_c IS NULL OR temp_c < -20"


def weather_delete_rows(spark: SparkSession, folder: str, predicate: str | None = COLD_OR_MISSING,
                        table_root: str | None = None) -> DataFrame:
    """Delete readings for which the predicate is true; keep the rest."""
    remaining = updates.delete_rows(read_table(spark, folder, "weather_obs"), predicate)
    return _store(remaining, table_root, "weather_obs")


WEATHER_DELETE_ROWS_SQL = """
SELECT * FROM weather_obs WHERE NOT coalesce(temp_c IS NULL OR temp_c < -20, false)
"""


def weather_fahrenheit_view(spark: SparkSession, folder: str, offset: int = 32,
                            view: str = "weather_fahrenheit") -> DataFrame:
    """Register a view of readings with the temperature in Fahrenheit,
    exact (``decimal(8,2)``) and rounded half away from zero."""
    obs = read_table(spark, folder, "weather_obs")
    exact = linear_convert(F.col("temp_c"), 9, 5, offset).cast("decimal(8,2)")
    out = obs.select("location", "obs_at", "temp_c", exact.alias("temp_f"))
    out = out.withColumn("temp_f_round", F.round("temp_f", 0).cast("int"))
    out.createOrReplaceTempView(view)
    return spark.table(view)


WEATHER_FAHRENHEIT_VIEW_SQL = """
SELECT location, obs_at, temp_c, CAST(temp_c * 9 / 5 + 32 AS DECIMAL(8,2)) AS temp_f,
       CAST(round(CAST(temp_c * 9 / 5 + 32 AS DECIMAL(8,2)), 0) AS INTEGER) AS temp_f_round
FROM weather_obs
"""
