"""Drop lines that repeat across documents, keeping the first occurrence.

Two Bloom filters see the hash of every line: the first holds hashes seen
once, the second those seen again.  Only lines that the second filter
suspects are shuffled, by a strong digest, to confirm the repeat and to find
the first document that holds the line.  A full filter lets more lines
through to that check but never changes the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cubestat.operators.bloom import Bloom
from cubestat.llm.textbytes import NON_SPACE, Texts, text_slices
from cubestat.session import ensure_checkpoint_dir

#: Shortest key, in code points, that can count as a repeated line.
SHORTEST = 10
#: Largest size of the second filter, which every executor holds.
MOST_FILTER_BITS = 1 << 30

HASHES = pa.schema({"part": pa.int32(), "once": pa.binary(), "again": pa.binary()})
FILTER = pa.schema({"part": pa.int32(), "bits": pa.binary()})
SUSPECTS = pa.schema({"line": pa.binary(), "id": pa.int64()})
KEPT = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()})


def line_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line long enough to count: its row, and the bytes of its key
    (the line without white space at both ends)."""
    words = texts.words(NON_SPACE)
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    # Words between two breaks (a line feed or a new row) form a line.
    breaks = np.zeros(len(texts.data) + 1, dtype=np.int64)
    breaks[1:] = texts.data == 10
    np.add.at(breaks, texts.offsets[:-1], 1)
    line = np.cumsum(breaks)[words.starts]
    first = np.flatnonzero(np.diff(line, prepend=-1))
    starts, ends = words.starts[first], words.ends[np.append(first[1:], len(words)) - 1]
    points = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    long = points[ends] - points[starts] >= SHORTEST
    starts, ends = starts[long], ends[long]
    return np.searchsorted(texts.offsets, starts, side="right") - 1, starts, ends


def _digest(texts: Texts, start: int, end: int) -> bytes:
    return hashlib.blake2b(texts.data[start:end].tobytes().lower(), digest_size=16).digest()


def _hash_sender(parts: int):
    """Send each task's line hashes to the filter parts, each hash once, apart
    by whether one or more documents of the batch hold it."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["id"])
            pairs = []
            for texts in text_slices(batch["text"]):
                row, starts, ends = line_keys(texts)
                pair = np.empty(len(row), dtype=[("hash", np.uint64), ("id", np.int64)])
                pair["hash"], pair["id"] = texts.hashes(starts, ends), ids[row + texts.first_row]
                pairs.append(pair)
            hashes, counts = np.unique(np.unique(np.concatenate(pairs))["hash"], return_counts=True) \
                if pairs else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            part = (hashes >> np.uint64(40)) % np.uint64(parts)
            rows = [{"part": i, "once": hashes[(part == i) & (counts == 1)].tobytes(),
                     "again": hashes[(part == i) & (counts > 1)].tobytes()} for i in np.unique(part).tolist()]
            yield pa.RecordBatch.from_pylist(rows, schema=HASHES)
    return send


def _filter_builder(bits: int):
    def build(group: pa.Table) -> pa.Table:
        once, again = Bloom(bits), Bloom(bits)
        for sent in group.to_batches(max_chunksize=64):
            for single, repeated in zip(sent["once"], sent["again"]):
                hashes = np.frombuffer(single.as_buffer(), np.uint64)
                again.add(hashes[once.holds(hashes)])
                once.add(hashes)
                hashes = np.frombuffer(repeated.as_buffer(), np.uint64)
                again.add(hashes)
                once.add(hashes)
        return pa.table({"part": group["part"][:1], "bits": [again.data.tobytes()]}, schema=FILTER)
    return build


def _suspect_finder(filters):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_again = {part: Bloom(8 * len(data), data) for part, data in filters.value.items()}
        parts = np.uint64(len(seen_again))
        for batch in batches:
            ids, found = np.asarray(batch["id"]), set()
            for texts in text_slices(batch["text"]):
                row, starts, ends = line_keys(texts)
                hashes = texts.hashes(starts, ends)
                part = (hashes >> np.uint64(40)) % parts
                for i in np.unique(part).tolist():
                    own = np.flatnonzero(part == i)
                    for k in own[seen_again[i].holds(hashes[own])].tolist():
                        found.add((_digest(texts, starts[k], ends[k]), int(ids[row[k] + texts.first_row])))
            yield pa.RecordBatch.from_pylist([{"line": line, "id": i} for line, i in found], schema=SUSPECTS)
    return find


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove from each text the lines whose digests stand in ``drop``."""
    for batch in batches:
        drops, rows = batch["drop"].to_pylist(), []
        for i, text in enumerate(batch["text"]):
            raw, n_dropped = (text.as_py() or "").encode(), 0
            lines = raw.split(b"\n")
            if drops[i]:
                drop = set(drops[i])
                kept = [x for x in lines if hashlib.blake2b(
                    x.strip(b" \t\n\v\f\r").lower(), digest_size=16).digest() not in drop]
                n_dropped, raw = len(lines) - len(kept), b"\n".join(kept)
            rows.append((raw.decode(), len(lines), n_dropped))
        texts, n_lines, n_dropped = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
             pa.array(n_dropped, pa.int64())], schema=KEPT)


def drop_repeated_lines(docs: DataFrame, filter_bits: int | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the ``text`` without
    repeated lines, ``n_lines`` before and ``n_dropped``.

    Lines end at a line feed and are compared without ASCII white space at
    both ends and with A-Z lower-cased.  Lines of at least ``SHORTEST`` code
    points found in two documents or more stay only in the document with the
    smallest ``doc_id`` among them, there with all their repeats.  Rows that
    share a ``doc_id`` count as one document, and rows with a null one as a
    single document after all others.  A null or empty text is one empty line.

    ``filter_bits`` sizes the filters; by default it follows the text size."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    last = F.lit((1 << 63) - 1)
    rows = docs.select(F.coalesce("doc_id", last).alias("id"), "doc_id", "text")
    if filter_bits is None:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        filter_bits = min(MOST_FILTER_BITS, 1 << max(16, (size // 16).bit_length()))
    parts = max(1, min(64, filter_bits >> 20))
    part_bits = 1 << (filter_bits // parts).bit_length() - 1

    texts = rows.select("id", "text")
    sent = texts.mapInArrow(_hash_sender(parts), from_arrow_schema(HASHES))
    built = sent.groupBy("part").applyInArrow(_filter_builder(part_bits), from_arrow_schema(FILTER))
    filters = {part: b"\0" * (part_bits // 8) for part in range(parts)} | {r["part"]: bytes(r["bits"]) for r in built.collect()}
    suspects = texts.mapInArrow(_suspect_finder(spark.sparkContext.broadcast(filters)),
                                from_arrow_schema(SUSPECTS)).checkpoint()

    repeated = suspects.groupBy("line").agg(F.min("id").alias("keeper"), F.max("id").alias("other")) \
        .filter("keeper < other").select("line", "keeper")
    drops = suspects.join(repeated, "line").filter("id > keeper") \
        .groupBy("id").agg(F.collect_set("line").alias("drop"))
    return rows.join(drops.hint("shuffle_hash"), "id", "left").select("doc_id", "text", "drop") \
        .mapInArrow(_rewrite, from_arrow_schema(KEPT))
