"""Identify the language of texts with character language models.

Each language has an interpolated Kneser-Ney model over runs of ``ORDER``
characters.  The models of all languages share sorted arrays of hashed runs,
one row of log-probabilities per run, so one binary search scores a character
for every language.  The language with the lowest cross-entropy per character
wins; a text that fits it clearly worse than any labelled text fitted its own, or
hardly better than shuffled characters would, is marked as rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cubestat.llm.textbytes import Texts, text_slices

ORDER = 4
#: Labelled documents that the models of one language are made from, about.
SAMPLE_DOCS = 500
#: Of the labelled sample, one document in so many only calibrates rejection.
CALIBRATION_SHARE = 5
#: Draws for the sample are below this, far above the number of documents of any language.
_DRAWS = 1 << 62
UNDETERMINED = "und"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BITS = 16
#: Nats per character above the usual entropy that are never rejected, and how
#: far beyond the worst calibration text the limit lies.
LEAST_EXCESS = 0.5
SLACK = 1.5
#: From so many characters on, the limit is at most halfway to shuffled characters.
CLEAR_CHARS = 100

GRAMS = pa.schema({"lang": pa.string(), "gram": pa.binary(), "n": pa.int64()})
SCORES = pa.schema({"doc_id": pa.int64(), "lang_pred": pa.string(), "score": pa.float64(),
                    "entropy": pa.float64(), "n_chars": pa.int64(), "rejected": pa.bool_()})


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point the number of its lower-case letter, 0 for other characters."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for point in range(sys.maxunicode + 1):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all rows in lower case, other characters between them as one
    0, and ``ORDER - 1`` zeros before each row; the places that are scored; and
    the first scored place of each row, with the end of the last."""
    points = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    before = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))
    rows = before[texts.offsets]
    codes = letters()[points]
    keep = codes > 0
    # One 0 ends each run of letters.
    keep[1:] |= codes[:-1] > 0
    starts = rows[:-1][np.diff(rows) > 0]
    keep[starts] = codes[starts] > 0
    kept = np.concatenate(([0], np.cumsum(keep)))[rows]
    places = np.arange(kept[-1]) + (ORDER - 1) * np.repeat(np.arange(1, len(rows)), np.diff(kept))
    out = np.zeros(int(kept[-1]) + (ORDER - 1) * (len(rows) - 1), dtype=np.uint32)
    out[places] = codes[keep]
    return out, places, kept


def _hash(columns: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        total *= _FACTOR
        total += column
        total += np.uint64(1)
    total ^= total >> np.uint64(32)
    total *= _FACTOR
    return total


@dataclass
class Level:
    """Runs of one length: sorted hashes, closed by the largest number, with a
    log-probability per language; where hashes with the same first bits begin;
    and the contexts (runs without the last character) with their weight for
    shorter runs."""

    runs: np.ndarray
    log_p: np.ndarray
    first: np.ndarray
    contexts: np.ndarray
    log_weight: np.ndarray


@dataclass
class LanguageModels:
    languages: list[str]
    levels: list[Level]                 # for runs of 1 to ORDER characters
    log_unseen: np.ndarray              # for each language, as are the next two
    usual: np.ndarray                   # entropy per character of labelled texts
    halfway: np.ndarray                 # from there to the entropy of shuffled characters
    excess: float = float("inf")        # what a text may have above the usual, times the root of its length

    def log_likelihoods(self, chars: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of the character at each place, a column per language."""
        longest = self.levels[-1]
        runs = _hash([chars[i:len(chars) - ORDER + 1 + i] for i in range(ORDER)])
        found, at = _look_up(longest, runs[places - (ORDER - 1)])
        out = longest.log_p[at]
        left = np.flatnonzero(~found)
        out[left] = 0
        for length in range(ORDER, 0, -1):
            level = self.levels[length - 1]
            run = [chars[places[left] - i] for i in range(length - 1, -1, -1)]
            if length < ORDER:
                found, at = _look_up(level, _hash(run))
                out[left[found]] += level.log_p[at[found]]
                left, run = left[~found], [c[~found] for c in run]
            if length > 1 and len(left):
                context = _hash(run[:-1])
                at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
                known = level.contexts[at] == context
                out[left[known]] += level.log_weight[at[known]]
        out[left] += self.log_unseen
        return out


def _look_up(level: Level, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash stands in the level's array, and where.  Hashes are
    spread evenly, so their first bits lead close to their place."""
    at = level.first[(sought >> np.uint64(64 - _FIRST_BITS)).astype(np.int64)]
    behind = np.flatnonzero(level.runs[at] < sought)
    while len(behind):
        at[behind] += 1
        behind = behind[level.runs[at[behind]] < sought[behind]]
    return level.runs[at] == sought, at


def kneser_ney(runs: np.ndarray, counts: np.ndarray, languages: list[str]) -> LanguageModels:
    """Models from the distinct longest runs (a row of characters each) and
    their counts (a column per language)."""
    by_length = [(runs, counts.astype(float))]
    for _ in range(ORDER - 1):
        # A shorter run counts the different characters seen before it.
        longer, seen = by_length[0]
        shorter, group = np.unique(longer[:, 1:], axis=0, return_inverse=True)
        total = np.zeros((len(shorter), len(languages)))
        np.add.at(total, group.ravel(), seen > 0)
        by_length.insert(0, (shorter, total))

    n_chars = len(by_length[0][0]) + 1
    levels: list[Level] = []
    lower = np.full((1, len(languages)), 1.0 / n_chars)
    lower_keys = None
    for grams, seen in by_length:
        columns = [grams[:, i] for i in range(grams.shape[1])]
        keys = _hash(columns)
        context = _hash(columns[:-1]) if len(columns) > 1 else np.zeros(len(grams), np.uint64)
        contexts, group = np.unique(context, return_inverse=True)
        once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
        discount = np.clip((once + 0.5) / (once + 2 * twice + 1.0), 0.1, 0.9)
        total, different = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, group, seen)
        np.add.at(different, group, seen > 0)
        weight = np.where(total > 0, discount * different / np.maximum(total, 1), 1.0)
        shorter = lower if lower_keys is None else lower[np.searchsorted(lower_keys, _hash(columns[1:]))]
        p = np.maximum(seen - discount, 0) / np.maximum(total[group], 1) + weight[group] * shorter
        order = np.argsort(keys)
        lower, lower_keys = p[order], keys[order]
        closed = np.append(lower_keys, np.uint64(2**64 - 1))
        first = np.searchsorted(closed, np.arange(1 << _FIRST_BITS, dtype=np.uint64) << np.uint64(64 - _FIRST_BITS))
        levels.append(Level(closed, np.log(np.vstack([lower, lower[-1:]])).astype(np.float32), first,
                            contexts, np.log(weight).astype(np.float32)))
    # An unseen character has the weight left over by single characters.
    return LanguageModels(languages, levels, levels[0].log_weight[0] - np.log(n_chars),
                          np.zeros(len(languages)), np.full(len(languages), np.inf))


def shuffled_entropy(models: LanguageModels, chars: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The entropy per character that each language's model gives to its own
    characters in random order; ``counts`` has a column per language."""
    draw, out = np.random.default_rng(0), []
    for i, n in enumerate(counts.T):
        shuffled = draw.choice(chars, 5000, p=n / n.sum())
        out.append(-models.log_likelihoods(shuffled, np.arange(ORDER - 1, len(shuffled)))[:, i].mean())
    return np.array(out)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, language = np.unique(np.array(batch["lang"].to_pylist(), dtype=str), return_inverse=True)
        for texts in text_slices(batch["text"]):
            chars, places, kept = characters(texts)
            columns = [chars[places - i] for i in range(ORDER - 1, -1, -1)]
            hashes, runs = _hash(columns), np.stack(columns, axis=1)
            owner = np.repeat(language[texts.first_row:texts.first_row + len(texts)], np.diff(kept))
            for i in np.unique(owner).tolist():
                own = np.flatnonzero(owner == i)
                _, first, n = np.unique(hashes[own], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([languages[i]] * len(n), pa.string()),
                     pa.array([run.tobytes() for run in runs[own[first]]], pa.binary()), pa.array(n)], schema=GRAMS)


def in_sample(sizes: dict[str, int], sample_docs: int) -> Column:
    """Whether a row (``doc_id``, ``lang``) is among about ``sample_docs`` of its
    language, which has ``sizes[lang]`` rows; a hash of ``doc_id`` decides."""
    limits = [min(sample_docs * _DRAWS // n, _DRAWS) for n in sizes.values()]
    limit = F.element_at(F.map_from_arrays(F.lit(list(sizes)), F.lit(limits)), F.col("lang"))
    return F.pmod(F.xxhash64("doc_id"), F.lit(_DRAWS)) < limit


def fit_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModels | None:
    """Models of every language in ``labelled`` (``doc_id``, ``text``, ``lang``),
    made from about ``sample_docs`` documents of each, chosen by a hash of
    ``doc_id``; None where there is no labelled letter.  Rows with a null
    language or id, or without text, are not used."""
    rows = labelled.select("doc_id", "text", "lang").dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    sample = rows.filter(in_sample(sizes, sample_docs))
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATION_SHARE))
    runs = sample.filter(part != 0).mapInArrow(_count_runs, from_arrow_schema(GRAMS)) \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not len(runs):
        return None
    languages = sorted(set(runs["lang"].to_pylist()))
    grams = np.frombuffer(b"".join(runs["gram"].to_pylist()), np.uint32).reshape(-1, ORDER)
    distinct, at = np.unique(grams, axis=0, return_inverse=True)
    counts = np.zeros((len(distinct), len(languages)))
    np.add.at(counts, (at.ravel(), np.searchsorted(languages, runs["lang"].to_pylist())), np.asarray(runs["n"]))
    models = kneser_ney(distinct, counts, languages)

    known = identify(sample.filter(part == 0), models).filter("n_chars > 0") \
        .select("lang_pred", "entropy", "n_chars").toArrow()
    found, entropy = np.array(known["lang_pred"].to_pylist(), dtype=str), np.asarray(known["entropy"])
    if len(known):
        own = [found == name for name in languages]
        models.usual = np.array([np.median(entropy[some] if some.any() else entropy) for some in own])
        above = entropy - models.usual[np.searchsorted(languages, found)]
        models.excess = SLACK * float(np.max(above * np.sqrt(np.asarray(known["n_chars"])), initial=0.0))
        models.halfway = (shuffled_entropy(models, distinct[:, -1], counts) - models.usual) / 2
    return models


def _identifier(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models: LanguageModels = shared.value
        names = np.array([*models.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            best, score, entropy = np.full(len(batch), -1), np.zeros(len(batch)), np.full(len(batch), np.nan)
            length = np.zeros(len(batch), dtype=np.int64)
            for texts in text_slices(batch["text"], 1 << 19):
                chars, places, kept = characters(texts)
                n, rows = np.diff(kept), texts.first_row + np.flatnonzero(np.diff(kept))
                if not len(rows):
                    continue
                total = np.add.reduceat(models.log_likelihoods(chars, places), kept[:-1][n > 0], axis=0, dtype=np.float64)
                per_char = -total / n[n > 0, None]
                best[rows], entropy[rows], length[rows] = per_char.argmin(axis=1), per_char.min(axis=1), n[n > 0]
                # How much likelier the best language makes a run of ten characters.
                score[rows] = 1.0 / np.exp(10 * (per_char.min(axis=1, keepdims=True) - per_char)).sum(axis=1)
            root = np.sqrt(np.maximum(length, 1))
            most = models.halfway[best] * np.maximum(1, np.sqrt(CLEAR_CHARS) / root)
            limit = np.maximum(LEAST_EXCESS, np.minimum(models.excess / root, most))
            rejected = (best < 0) | (entropy - models.usual[best] > limit)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score), pa.array(entropy, from_pandas=True),
                 pa.array(length), pa.array(rejected)], schema=SCORES)
    return score


def identify(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the language
    ``lang_pred``, its ``score`` from 0 to 1, the ``entropy`` per character,
    ``n_chars`` scored, and whether the text is ``rejected``.

    A null text or one without a letter is ``und`` with score 0 and rejected, as
    is every text where there are no models.  Only the text counts; repeated
    rows each give their own row."""
    if models is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("entropy"), F.lit(0).cast("long").alias("n_chars"),
                           F.lit(True).alias("rejected"))
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return docs.select("doc_id", "text").mapInArrow(_identifier(shared), from_arrow_schema(SCORES))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """The third of all documents that models never learn from; false for a null id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text fits no language that the others
    are labelled with; all columns are kept.  Where no row has a label, only
    texts without a letter go.  Rows that share a ``doc_id`` stay if any of them does."""
    models = fit_languages(docs)
    if models is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    kept = identify(docs, models).filter("not rejected").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi").filter(F.col("text").isNotNull())
