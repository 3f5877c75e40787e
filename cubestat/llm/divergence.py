"""Report how the words of each source differ from other sources of its language.

Only terms that enough documents of a language hold are compared.  They are found by
refining prefixes: first the documents that hold any term with the same first bytes are
counted, then longer prefixes, but only below prefixes that enough documents hold, and
at last whole terms.  A rare term never leaves its task unless a prefix of it is
frequent, so what is shuffled follows the frequent vocabulary, not the text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cubestat.operators.bloom import key_filter
from cubestat.llm.textbytes import Texts, Words, mix, text_slices
from cubestat.session import ensure_checkpoint_dir

#: Bytes of the prefixes that are counted before whole terms.
PREFIX_BYTES = (3, 6)
#: Documents of a language that must hold a term.
LEAST_DOCS = 30
#: Added to each count, so that an absent term has a share, too.
PRIOR = 5
#: Terms reported for each source.
TOP_TERMS = 50
#: Shares are whole numbers of billionths.
UNIT = 1_000_000_000
_WHOLE = 1 << 30
_MOST_PENDING = 1 << 20

#: Bytes of terms: ASCII letters and every non-ASCII character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

COUNTS = pa.schema({"key": pa.int64(), "n_docs": pa.int64()})
TERMS = pa.schema({"lang": pa.string(), "source": pa.string(), "term": pa.string(), "n_docs": pa.int64(), "n": pa.int64()})
DISTANCES = pa.schema({"lang": pa.string(), "source": pa.string(), "item": pa.string(), "value": pa.int64()})


def _prefixed(words: Words, salt: np.ndarray, n_bytes: int) -> np.ndarray:
    """A key for the first bytes of each word in its language.  A term that is
    shorter has a key of its own, apart from longer terms that begin with it."""
    return mix(words.texts.hashes(words.starts, np.minimum(words.ends, words.starts + n_bytes)) ^ salt).view(np.int64)


def _frequent(texts: Texts, languages: np.ndarray, kept, n_bytes: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words whose prefix of ``n_bytes`` is ``kept`` (all, if None), their rows
    and their languages' hashes."""
    words = texts.words(LETTERS)
    row = np.repeat(np.arange(len(texts)), np.diff(words.row_words))
    salt = languages[row]
    if kept is not None:
        chosen = np.flatnonzero(kept.value.may_hold(_prefixed(words, salt, n_bytes)))
        words, row, salt = Words(texts, words.starts[chosen], words.ends[chosen], words.row_words), row[chosen], salt[chosen]
    return words, row, salt


def _first_of_each(keys: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Where each key occurs for the first time in its row."""
    return np.unique(mix(keys.view(np.uint64) + mix(row.astype(np.uint64) + np.uint64(1))), return_index=True)[1]


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def _prefix_counter(kept, before: int, n_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the documents of each prefix of ``n_bytes`` whose prefix of ``before``
    bytes is kept.  Each task adds up its counts as long as they are few."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, pending = [], [], 0
        for batch in batches:
            languages = np.asarray(batch["language"]).view(np.uint64)
            for texts in text_slices(batch["text"]):
                words, row, salt = _frequent(texts, languages[texts.first_row:texts.first_row + len(texts)], kept, before)
                found = _prefixed(words, salt, n_bytes)
                distinct, n = np.unique(found[_first_of_each(found, row)], return_counts=True)
                keys.append(distinct)
                counts.append(n)
                pending += len(distinct)
                if pending > 2 * _MOST_PENDING:
                    distinct, n = _summed(keys, counts)
                    keys, counts, pending = [distinct], [n], len(distinct)
                    if pending > _MOST_PENDING:
                        yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(n)], schema=COUNTS)
                        keys, counts, pending = [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(keys, counts)], schema=COUNTS)
    return count


def _term_counter(kept) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the documents and occurrences of each kept term for each source."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, groups = (np.asarray(batch[c]).view(np.uint64) for c in ("language", "group"))
            for texts in text_slices(batch["text"], 4 << 20):
                own = slice(texts.first_row, texts.first_row + len(texts))
                words, row, salt = _frequent(texts, languages[own], kept, _WHOLE)
                keys = mix(_prefixed(words, salt, _WHOLE).view(np.uint64) + groups[own][row])
                _, first, at = np.unique(keys, return_index=True, return_inverse=True)
                n = np.bincount(at, minlength=len(first))
                n_docs = np.bincount(at[_first_of_each(keys, row)], minlength=len(first))
                term = [texts.data[s:e].tobytes().lower().decode() for s, e in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                rows = pa.array(row[first] + texts.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(rows), batch["source"].take(rows), pa.array(term, pa.string()), pa.array(n_docs), pa.array(n)], schema=TERMS)
    return count


def frequent_terms(docs: DataFrame, least_docs: int = LEAST_DOCS, prefix_bytes: tuple[int, ...] = PREFIX_BYTES) -> DataFrame:
    """``lang``, ``term``, its occurrences ``n`` and ``sources`` (an array of
    ``source`` and ``n``) for each term in at least ``least_docs`` rows of ``docs``
    (``text``, ``lang``, ``source``; none null) with one language.

    Prefixes that are kept travel to the tasks as a filter of bounded size.  It may let
    others pass, above all once it is full; they are counted in vain and then dropped,
    so the result is exact."""
    rows = docs.select("text", "lang", "source", F.xxhash64("lang").alias("language"), F.xxhash64("source").alias("group"))
    kept, before = None, 0
    for n_bytes in (*prefix_bytes, _WHOLE):
        counts = rows.select("text", "language").mapInArrow(_prefix_counter(kept, before, n_bytes), from_arrow_schema(COUNTS))
        frequent = counts.groupBy("key").agg(F.sum("n_docs").alias("n_docs")).filter(F.col("n_docs") >= least_docs).select("key")
        kept, before = docs.sparkSession.sparkContext.broadcast(key_filter(frequent.checkpoint())), n_bytes
    counts = rows.mapInArrow(_term_counter(kept), from_arrow_schema(TERMS)) \
        .groupBy("lang", "source", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"))
    return counts.groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources")) \
        .filter(F.col("n_docs") >= least_docs).drop("n_docs")


def shares(n: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(``UNIT`` * (``n`` + ``PRIOR``) / ``totals``) without rounding or
    overflow: three digits at a time, as in a division by hand."""
    out, rest = np.divmod(n + PRIOR, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        out = out * 1000 + digits
    return out + 1


def share(n: str, total: str) -> Column:
    """The same for columns."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10,0)) * cast({n} + {PRIOR} as decimal(20,0))) div {total}")


def _distance_adder(sources) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up how far the shares of each two sources lie apart over all terms of a task."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distances = {lang: np.zeros((len(names), len(names)), np.int64) for lang, (names, _) in sources.value.items()}
        touched = set()
        for batch in batches:
            for terms in (batch.slice(first, 1024) for first in range(0, len(batch), 1024)):
                for lang in pc.unique(terms["lang"]).to_pylist():
                    held = terms.filter(pc.equal(terms["lang"], lang))["sources"]
                    names, totals = sources.value[lang]
                    source = np.asarray(pc.index_in(held.flatten().field("source"), value_set=names))
                    term = np.repeat(np.arange(len(held)), np.asarray(pc.list_value_length(held)))
                    # Terms that a source lacks have the share of a count of 0.
                    rows = np.tile(shares(np.zeros(1, np.int64), totals), (len(held), 1))
                    rows[term, source] = shares(np.asarray(held.flatten().field("n")), totals[source])
                    for i in range(len(names)):
                        distances[lang][i] += np.abs(rows - rows[:, i:i + 1]).sum(axis=0)
                    touched.add(lang)
        for lang in touched:
            names = sources.value[lang][0]
            for i, source in enumerate(names.to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names), pa.string()), pa.array([source] * len(names), pa.string()),
                                                  names, pa.array(distances[lang][i])], schema=DISTANCES)
    return add


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For each source of each language, the other sources by distance (``part``
    ``pair``) and the terms it uses more than its language does (``part`` ``term``,
    the ``top_terms`` first): ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of letters and non-ASCII characters of ``docs`` (``text``, ``lang``,
    ``source``), A-Z lower-cased, that at least ``least_docs`` rows of the language
    hold.  A term's share of a source is its count there plus ``PRIOR``, over the sum of
    these for all kept terms, in billionths.  A distance is the sum of differences over
    all kept terms, 0 where there are none; a term's value is how far its share exceeds
    that of the language.  Greater values come first, then items in order of their bytes.

    Null columns count as empty text, so rows without a source form one source.  Repeated
    rows count each time, and no rows give no report.  Each two sources of a language have
    a row, so memory grows with the square of their number, as the report does."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    terms = frequent_terms(docs, least_docs).checkpoint()
    counts = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
    languages = terms.groupBy("lang").agg((F.sum("n") + PRIOR * F.count("*")).alias("lang_total"), (PRIOR * F.count("*")).alias("least"))
    groups = docs.select("lang", "source").distinct() \
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").join(languages, "lang", "left") \
        .select("lang", "source", "lang_total", (F.coalesce("n", F.lit(0)) + F.col("least")).alias("total")).checkpoint()

    known: dict[str, list] = defaultdict(list)
    for r in groups.filter("total is not null").orderBy("lang", "source").collect():
        known[r["lang"]].append((r["source"], r["total"]))
    shared = docs.sparkSession.sparkContext.broadcast(
        {lang: (pa.array([s for s, _ in rows], pa.string()), np.array([t for _, t in rows], np.int64)) for lang, rows in known.items()})
    distances = terms.select("lang", "sources").mapInArrow(_distance_adder(shared), from_arrow_schema(DISTANCES)) \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source != item") \
        .join(distances, ["lang", "source", "item"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    words = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (share("n", "total") - share("lang_n", "lang_total")).alias("value")).filter("value > 0")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(words.select("*", rank).filter(F.col("rank") <= top_terms))
