"""Mix sources to target weights with a low-discrepancy schedule.

The words of a source, its documents in shuffled order, form a stream that is
cut into blocks of equal length; a stream shorter than its target starts over.
Slot ``i`` of the mix belongs to the source in whose share of the unit interval
the golden-ratio point ``i * phi mod 1`` falls, so every stretch of the mix,
short or long, holds the sources close to their weights.  The n-th slot of a
source takes its n-th block; what no slot takes is not in the mix.  Slots go on until
every source has reached its target, and a source that has leaves its slots empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cubestat.llm.textbytes import NON_SPACE, text_slices
from cubestat.operators.ordering import running_total
from cubestat.session import ensure_checkpoint_dir

BLOCK_WORDS = 256
#: Most times a source, and so a document, is taken.
MOST_PASSES = 3
#: Weights given to the sources in turn, ordered by name.
WEIGHTS = (1, 2, 3)
#: Least width of a source in the schedule, in blocks, so that the smallest do not prolong it.
_LEAST_BLOCKS = 64
_GOLDEN = 0.6180339887498949
_SLOTS_PER_CHUNK = 1 << 16

SIZES = pa.schema({"doc_id": pa.int64(), "source": pa.string(), "size": pa.int64()})
SLOTS = pa.schema({"chunk": pa.int64(), "source_no": pa.int32(), "place": pa.int64(), "slot": pa.int64()})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.zeros(len(batch), dtype=np.int64)
        for texts in text_slices(batch["text"]):
            sizes[texts.first_row:texts.first_row + len(texts)] = np.diff(texts.words(NON_SPACE).row_words)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["source"].cast(pa.string()), pa.array(sizes)], schema=SIZES)


def targets(sizes: Sequence[int], weights: Sequence[float], most_passes: int = MOST_PASSES) -> list[float]:
    """Share the total size out by weight.  No target exceeds ``most_passes``
    times its source's size; what lies above goes to the other sources by weight."""
    out, left, open_ = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        above = [i for i in open_ if unit * weights[i] > most_passes * sizes[i]]
        for i in above or open_:
            out[i] = float(most_passes * sizes[i]) if above else unit * weights[i]
            left -= out[i]
        open_ = [i for i in open_ if i not in set(above)] if above else []
    return out


def _slot_maker(shares: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The slots of each chunk with their source and their place among its
    slots in the chunk."""
    ends = np.cumsum(shares) / shares.sum()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch["id"].to_pylist():
                slots = np.arange(chunk * _SLOTS_PER_CHUNK, (chunk + 1) * _SLOTS_PER_CHUNK)
                owner = np.minimum(np.searchsorted(ends, slots * _GOLDEN % 1.0, side="right"), len(ends) - 1)
                order = np.argsort(owner, kind="stable")
                first = np.searchsorted(owner[order], owner[order])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(slots), chunk)), pa.array(owner[order].astype(np.int32)),
                     pa.array(np.arange(len(slots)) - first), pa.array(slots[order])], schema=SLOTS)
    return make


def schedule(spark, shares: Sequence[float], n_slots: int) -> DataFrame:
    """``slot``, ``source_no`` and ``block``: the slots of a mix, each with its
    source and its rank among the slots of that source, from 0."""
    chunks = spark.range(max(1, -(-n_slots // _SLOTS_PER_CHUNK)))
    slots = chunks.mapInArrow(_slot_maker(np.array(shares, dtype=float)), from_arrow_schema(SLOTS))
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.groupBy("source_no", "chunk").agg(F.count(F.lit(1)).alias("n")) \
        .select("source_no", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # Spark takes the slots for as few as the chunks they are made from and would broadcast them.
    return slots.hint("merge").join(before, ["source_no", "chunk"]) \
        .select("slot", "source_no", (F.col("before") + F.col("place")).alias("block"))


def plan_slots(shares: Sequence[float], block_words: int) -> tuple[list[float], int]:
    """The width of each source in the schedule, and how many slots fill all targets.

    Among n golden-ratio points, those in an interval differ from its share of n by less
    than 2 ln n + 4, so each source waits for that many slots more than it needs."""
    widths = [max(share, _LEAST_BLOCKS * block_words) if share else 0.0 for share in shares]
    total = sum(widths)
    spare = 2 * math.log(total / block_words + 2) + 4
    return widths, max((math.ceil((share / block_words + 1 + spare) * total / width) for share, width in zip(shares, widths) if share), default=0)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_passes: int = MOST_PASSES,
                block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix of ``docs`` (``doc_id``, ``source``, ``text``), a row for each
    piece of a document in a slot: ``row`` (a number of the document's row),
    ``doc_id``, ``size`` in words, ``source``, ``source_size``, ``target``,
    ``passes`` (from 0), ``slot``, and the piece as ``first_word`` and
    ``last_word`` (not included).  A row that the mix leaves out, or one without
    words, appears once with a null piece.

    Words are separated by ASCII white space; a null text has none.  Sources,
    ordered by code point with the null source last, take ``weights`` in turn
    and share the total number of words (see ``targets``).  The table of sources, one row each, is held by the
    driver.  Equal input gives an equal mix, however it is partitioned."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sized = docs.select("doc_id", "source", "text").mapInArrow(_count_words, from_arrow_schema(SIZES)) \
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    totals = [tuple(r) for r in sized.groupBy("source").agg(F.sum("size")).collect()]
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    shares = targets([n for _, n in totals], [weights[i % len(weights)] for i in range(len(totals))], most_passes)
    sources = spark.createDataFrame(
        [(name, i, n, share) for i, ((name, n), share) in enumerate(zip(totals, shares))],
        "name string, source_no int, source_size long, target double")
    placed = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name") \
        .withColumn("shuffled", F.xxhash64("doc_id", "size", F.lit(seed)))
    stream = running_total(placed, ["shuffled", "doc_id", "size"], "size", "before", partition_by=["source_no"])

    # Where each pass over a document lies in the source's repeated stream.
    start = F.col("passes") * F.col("source_size") + F.col("before")
    taken = stream.withColumn("passes", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1)))) \
        .withColumn("start", start) \
        .withColumn("end", F.least(start + F.col("size"), F.round("target").cast("long"))) \
        .filter((F.col("passes") == 0) | (F.col("start") < F.col("end")))
    blocks = F.when(F.col("start") < F.col("end"), F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)))
    pieces = taken.select("*", F.explode_outer(blocks).alias("block"))
    widths, n_slots = plan_slots(shares, block_words)
    slots = schedule(spark, widths, n_slots) if n_slots else spark.createDataFrame([], "slot long, source_no int, block long")
    first = F.greatest("start", F.col("block") * block_words) - F.col("start")
    last = F.least("end", (F.col("block") + 1) * block_words) - F.col("start")
    is_taken = F.col("slot").isNotNull()
    is_first = F.col("block").isNull() | (F.col("passes") == 0) & (F.col("block") == F.floor(F.col("start") / block_words))
    return pieces.join(slots.hint("merge"), ["source_no", "block"], "left").filter(is_taken | is_first).select(
        "row", "doc_id", "size", "source", "source_size", "target", "passes", "slot",
        F.when(is_taken, first).alias("first_word"), F.when(is_taken, last).alias("last_word"))


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them, in the order of its slots: a document stands
    where each pass over it starts, so not at all where its source fills its target
    without it.  All columns are kept; documents without words stay once, in front.
    Rows that share a ``doc_id`` are repeated alike."""
    copies = mix_sources(docs, **options).filter("slot is not null or size = 0") \
        .groupBy(F.col("doc_id").alias("_mixed_id"), "passes").agg(F.min("slot").alias("_slot")).drop("passes")
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_mixed_id"))).orderBy("_slot", "_mixed_id").select(docs.columns)
