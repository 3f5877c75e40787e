"""Prepare a training corpus from raw documents, stage by stage.

Every stage is a function of ``(spark, docs, folder)``, where ``docs`` are the
documents that the stage before kept and ``folder`` holds the other tables.  The
result of each stage is written and read again, so a later failure never repeats
an earlier stage, and plans stay short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cubestat.llm.decontamination import drop_contaminated
from cubestat.llm.language import drop_unidentified
from cubestat.llm.mixing import repeat_documents
from cubestat.llm.near_duplicates import keep_one_of_each
from cubestat.llm.sharding import shard_documents
from cubestat.session import new_run_dir
from cubestat.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return drop_unidentified(docs)


def join_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return repeat_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every document a shard and a place in it."""
    return shard_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identify_languages),
    ("near-duplicate join", join_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs, out = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/stage={number}")
        docs = spark.read.parquet(f"{out}/stage={number}")
    return docs
