"""Find stretches of texts that repeat themselves, and cut them to one period.

A dictionary of basic factors gives every run of 1, 2, 4, 8, ... words a name, equal
for equal runs; the names of one length follow from pairs of names of half that
length.  Where a run of words occurs again at no more than its own length, the two
occurrences tell a period.  Places that tell the same period one after another
form a progression, which extends to a maximal periodic run.

A run of words that occurs once in a text cannot be part of a longer one that
occurs twice, so few places are left to name after the first lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cubestat.llm.textbytes import NON_SPACE, Words, mix, text_slices

#: A run has at least so many words and repeats its period so often.
LEAST_WORDS = 6
LEAST_REPEATS = 4

FOUND = pa.schema({
    "doc_id": pa.int64(), "n_words": pa.int64(),
    "runs": pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})), "text": pa.string()})


def _names(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each key, equal for equal keys, and whether another key equals it."""
    _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return names, counts[names] > 1


def _proposals(places: np.ndarray, names: np.ndarray, length: int) -> np.ndarray:
    """``first``, ``end`` and ``period`` of the stretch that each progression covers,
    among runs of ``length`` words that start at ``places`` (ascending) and are called
    ``names``.

    The last place of a progression extends it by its own words and their next
    occurrence.  The word behind breaks the period, or that place would not be the last;
    the same holds in front, so the stretch is maximal."""
    order = np.argsort(names, kind="stable")
    again = names[order[1:]] == names[order[:-1]]
    distance = np.zeros(len(places), dtype=np.int64)
    distance[order[:-1][again]] = (places[order[1:]] - places[order[:-1]])[again]
    # Shorter distances were told by shorter runs of words.
    near = np.flatnonzero((distance <= length) & (2 * distance > length))
    if not len(near):
        return np.zeros((0, 3), dtype=np.int64)
    at, period = places[near], distance[near]
    new = np.ones(len(near), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(period) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(near)) - 1
    return np.stack([at[first], at[last] + length + period[first], period[first]], axis=1)


def find_runs(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """``first``, ``end`` and ``period`` of every maximal periodic run among word
    hashes, where ``row`` numbers the text of each word; by first word, then period."""
    # Equal words of different texts get different names, so no run crosses texts.
    own = mix(words + mix(row.astype(np.uint64) + np.uint64(1)))
    names, repeated = _names(own)
    places, found, length = np.arange(len(own)), [], 1
    while True:
        names, places = names[repeated], places[repeated]
        if not len(places):
            break
        found.append(_proposals(places, names, length))
        # A run of twice the length starts where both its halves have a name.
        at = np.searchsorted(places, places + length)
        at[at == len(places)] = 0
        both = np.flatnonzero(places[at] == places + length)
        doubled, repeated = _names(names[both] * (int(names.max()) + 1) + names[at[both]]) if len(both) else (both, both > 0)
        names, places, length = doubled, places[both], 2 * length
    if not found:
        return np.zeros((0, 3), dtype=np.int64)
    runs = np.concatenate(found)
    size = runs[:, 1] - runs[:, 0]
    # Each period was told by one length only, so no run is here twice.
    runs = runs[(size >= LEAST_WORDS) & (size >= LEAST_REPEATS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: Words, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts of ``words`` with every run cut to its first period and one blank
    between words, as bytes and the offsets of rows."""
    data, size = words.texts.data, len(words)
    inside = np.zeros(size + 1, dtype=np.int64)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(inside[:size]) == 0)
    row = np.searchsorted(words.row_words, kept, side="right")
    # The white space behind a word becomes its blank, but for the last word of a text.
    followed = np.zeros(len(kept), dtype=bool)
    followed[:-1] = row[1:] == row[:-1]
    out = np.append(data, np.uint8(32))
    out[words.ends[kept[followed]]] = 32
    border = np.zeros(len(out) + 1, dtype=np.int8)
    np.add.at(border, words.starts[kept], 1)
    np.add.at(border, words.ends[kept] + followed, -1)
    chosen = np.cumsum(border[:-1], dtype=np.int8) > 0
    before = np.concatenate(([0], np.cumsum(chosen)))
    return out[chosen], before[words.texts.offsets]


def _finder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch["text"]):
            words = texts.words(NON_SPACE)
            counts = np.diff(words.row_words)
            runs = find_runs(texts.exact_hashes(words.starts, words.ends), np.repeat(np.arange(len(texts)), counts))
            row = np.searchsorted(words.row_words, runs[:, 0], side="right") - 1
            columns = [pa.array(c) for c in (runs[:, 0] - words.row_words[row], runs[:, 1] - runs[:, 0], runs[:, 2])]
            kind = FOUND.field("runs").type
            listed = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()),
                pa.StructArray.from_arrays(columns, fields=list(kind.value_type)), type=kind)
            data, offsets = without_repeats(words, runs)
            text = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(texts.first_row, len(texts)), pa.array(counts, pa.int64()), listed, text.cast(pa.string())], schema=FOUND)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its word count
    ``n_words``, its periodic ``runs`` (``start`` from word 0, ``length`` and
    ``period`` in words, by start, then period), and its ``text`` without the words that a run
    repeats after its first period, one blank between words.

    Words are runs of characters other than ASCII white space, compared exactly.  A
    run is a stretch of words with smallest period q, at least ``LEAST_WORDS`` and
    ``LEAST_REPEATS`` * q long, that no neighbouring word continues.  A null, empty
    or blank text has no words, no runs and an empty text.  Repeated rows each give
    a row.  A text is searched as a whole, since a period may be a quarter of it, so
    memory follows the longest text: some 150 bytes a word."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_finder, from_arrow_schema(FOUND))
