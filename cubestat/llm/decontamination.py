"""Find passages of a benchmark inside training documents.

Every run of ``WINDOW`` words of a benchmark item is a window (an item with
fewer words is one window).  The hashes of all windows travel to the tasks as
a broadcast set; each document is scanned once, hash hits are verified word by
word, and every document word inside an occurrence counts as hit.

A benchmark with more words than ``BLOCK_WORDS`` is scanned in blocks, one
after another over the same rows, so no broadcast exceeds that bound.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cubestat.llm.textbytes import ALPHANUMERIC, Words, mix, text_slices

WINDOW = 10
#: Most benchmark words in one broadcast: about 100 bytes each once indexed.
BLOCK_WORDS = 2_000_000
_TABLE_BITS = 22
_FACTOR = np.uint64(0xD6E8FEB86659FD93)

SCANNED = pa.schema({
    "doc_id": pa.int64(), "text": pa.string(), "n_words": pa.int64(),
    "spans": pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32()})), "items": pa.list_(pa.string())})


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total = total * _FACTOR + words[i:i + n]
    return mix(total)


class WindowIndex:
    """The windows of some benchmark items, by their text and by their hash."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.items_of: dict[bytes, set[str | None]] = defaultdict(set)
        hashes: dict[int, list[np.ndarray]] = defaultdict(list)
        for item_id, text in items:
            for part in text_slices(pa.array([text], pa.string())):
                words = part.words(ALPHANUMERIC)
                length = min(window, len(words))
                if length:
                    hashes[length].append(window_hashes(words.hashes(), length))
                    for first in range(len(words) - length + 1):
                        self.items_of[words.lower(first, first + length)].add(item_id)
        # A small table over the low bits rules out nearly every document window.
        self.tables = {}
        for length, found in hashes.items():
            table = np.zeros(1 << _TABLE_BITS, dtype=bool)
            table[np.concatenate(found) & np.uint64(len(table) - 1)] = True
            self.tables[length] = (table, np.unique(np.concatenate(found)))

    def occurrences(self, words: Words) -> list[tuple[int, int, set]]:
        """(first word, word after the last, items) of every window found, within rows."""
        out = []
        hashes = words.hashes()
        for length, (table, known) in self.tables.items():
            windows = window_hashes(hashes, length)
            at = np.flatnonzero(table[windows & np.uint64(len(table) - 1)])
            at = at[np.isin(windows[at], known)]
            row_end = words.row_words[np.searchsorted(words.row_words, at, side="right")] if len(at) else at
            for first in at[at + length <= row_end].tolist():
                items = self.items_of.get(words.lower(first, first + length))
                if items:
                    out.append((first, first + length, items))
        return sorted(out, key=lambda x: x[:2])


def _merge(spans: list[tuple[int, int]]) -> list[dict]:
    """Spans sorted and joined where they touch or overlap."""
    out: list[dict] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def _scanner(index, keep_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = np.zeros(len(batch), np.int64), {}, {}
            for part in text_slices(batch["text"]):
                words = part.words(ALPHANUMERIC)
                counts[part.first_row:part.first_row + len(part)] = np.diff(words.row_words)
                for first, last, found in index.value.occurrences(words):
                    row = int(np.searchsorted(words.row_words, first, side="right")) - 1
                    begin, row = int(words.row_words[row]), row + part.first_row
                    spans.setdefault(row, []).append((first - begin, last - begin))
                    items.setdefault(row, set()).update(x for x in found if x is not None)
            had = batch.select(["spans", "items"]).to_pylist() if "spans" in batch.schema.names else None
            all_spans, all_items = [], []
            for row in range(len(batch)):
                old = had[row] if had else {"spans": [], "items": []}
                all_spans.append(_merge([(s["first"], s["last"]) for s in old["spans"]] + spans.get(row, [])))
                all_items.append(sorted(items.get(row, set()).union(old["items"])))
            text = batch["text"] if keep_text else pa.nulls(len(batch), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], text.cast(pa.string()), pa.array(counts), pa.array(all_spans, SCANNED.field("spans").type),
                 pa.array(all_items, SCANNED.field("items").type)], schema=SCANNED)
    return scan


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its word count
    ``n_words``, the word ``spans`` that occur in ``benchmark`` (``item_id``,
    ``text``), merged, counted from 0 and without their last, and the sorted
    ``items`` found.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared
    with A-Z lower-cased.  A null or empty text has no words and no spans; a
    null or empty item has no window.  Words of an item with a null id count as
    hit, but the item is not listed.  Repeated rows and ids are kept as they
    are, and an empty benchmark finds nothing."""
    sized = benchmark.select(F.col("item_id").cast("string"), "text",
                             F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    # A word and its separator take two bytes at least.
    total = sized.agg(F.sum("size")).first()[0] or 0
    blocks = max(1, -(-total // (2 * block_words)))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = docs.select("doc_id", "text")
    for i in range(blocks):
        items = [tuple(r) for r in sized.filter(block == i).select("item_id", "text").toLocalIterator()]
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex(items, window))
        found = found.mapInArrow(_scanner(index, keep_text=i < blocks - 1), from_arrow_schema(SCANNED))
    return found.drop("text")


def hit_words(spans: str = "spans") -> F.Column:
    """Number of words inside merged spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a benchmark passage occurs; all
    columns are kept.  Rows that share a ``doc_id`` leave together if any of
    them is contaminated; rows with a null ``doc_id`` are judged as one."""
    hit = (find_benchmark_passages(docs, benchmark).filter(F.size("spans") > 0)
           .select(F.col("doc_id").alias("_hit_id")).distinct())
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("_hit_id")), "left_anti")
