"""The operators applied to whole tables, each as a function of ``(spark, folder)``.

``folder`` holds the tables as ``{name}.parquet``.  The functions return a digest
of each operator's output that is small enough to compare: counts, hashes and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestat.llm import (chat, decontamination, divergence, language, licences, lines, mixing, near_duplicates, neighbours, periodic_runs, quality,
                          sharding, warc)
from cubestat.sources.tables import read_table


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from models that never saw the third of
    the documents marked ``held_out``."""
    docs = read_table(spark, folder, "documents")
    models = language.fit_languages(docs.filter(~language.held_out()))
    return language.identify(docs, models).select(
        "doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "entropy", "rejected")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record reads after a round trip through WARC archives."""
    index, archives = warc.write_archives(read_table(spark, folder, "pages"))
    return warc.read_archives(index, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def digest_formatted_turns(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and describe what reads back from the
    formatted text: turns, learned text and their hashes."""
    read_back = chat.format_conversations(conversations).withColumn("formatted", chat.formatted_text()) \
        .withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn("learned", chat.learned_text())
    lines_ = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines_, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")


def label_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, tags and labels of every document."""
    return licences.scan_licences(read_table(spark, folder, "documents"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before and after repeated ones are dropped."""
    return lines.drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal size; equal texts share a shard."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), n_shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def total_mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    pieces = mixing.mix_sources(read_table(spark, folder, "documents"))
    return pieces.groupBy("row", "doc_id", "size", "source_size", "target").agg(
        F.coalesce(F.sum(F.col("last_word") - F.col("first_word")), F.lit(0)).cast("long").alias("taken")).drop("row")


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = decontamination.hit_words()
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, from labels of all but the fifth of the
    documents marked ``held_out``; from a score of 0.3 on a document counts as good."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.filter(~quality.held_out()))
    return quality.score_quality(docs, model).select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def digest_periodic_runs(docs: DataFrame) -> DataFrame:
    """Describe the periodic runs of each document: their number, the one with the
    greatest exponent (length over period; the first one, then the shortest period
    among equals), and hashes of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs)
    # Quotients of such small whole numbers are equal only where the fractions are.
    ranked = F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length")))
    lines_ = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = found.withColumn("best", F.array_max(ranked)).withColumn("lines", lines_)
    start, period, length = -F.col("best.col2"), -F.col("best.col3"), F.col("best.length")
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("lines", lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the vocabulary of each source differs from others of its language."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
