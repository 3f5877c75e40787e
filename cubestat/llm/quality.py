"""Score the quality of texts with a linear classifier over n-gram indicators.

Features say which n-grams a text holds: runs of one and two words as they are
written, and runs of one to three word shapes (case, digits, punctuation, length,
repetition), which also carry over to words never seen.  Each indicator is scaled
by the log of how much likelier good texts hold it than bad ones (naive Bayes),
and a support vector machine is fitted to the scaled indicators by dual
coordinate descent.

The model learns from a bounded sample of labelled documents; every text is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cubestat.llm.textbytes import NON_SPACE, Texts, mix, text_slices

#: Labelled documents of each class that a model is made from, about.
SAMPLE_DOCS = 6_000
#: Of these, one in so many only turns margins into probabilities.
CALIBRATION_SHARE = 5
FEATURE_BITS = 18
PASSES = 10
COST = 1.0
_DRAWS = 1 << 30

FEATURES = pa.schema({"quality": pa.int32(), "calibrates": pa.bool_(), "features": pa.binary()})
SCORES = pa.schema({"doc_id": pa.int64(), "score": pa.float64()})


def _kind(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=np.int32)
    for first, last in ranges:
        table[first:last + 1] = 1
    return table


UPPER, LOWER, DIGIT = _kind((65, 90)), _kind((97, 122)), _kind((48, 57))
PUNCTUATION = _kind((33, 47), (58, 64), (91, 96), (123, 126))


def _shapes(texts: Texts, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A small number for the form of each word, whatever its letters."""
    def count(kind: np.ndarray, most: int) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(kind[texts.data], dtype=np.int32)))
        return np.minimum(total[ends] - total[starts], most)

    repeated = np.zeros(len(hashes), dtype=np.int64)
    repeated[1:] = hashes[1:] == hashes[:-1]
    shape = np.log2(ends - starts).astype(np.int64)
    for part, size in ((count(UPPER, 2), 3), (count(LOWER, 1), 2), (count(DIGIT, 1), 2), (count(PUNCTUATION, 3), 4), (repeated, 2)):
        shape = shape * size + part
    return shape


def text_features(texts: Texts) -> Iterator[np.ndarray]:
    """For each row the distinct numbers below ``2 ** FEATURE_BITS`` of its n-grams."""
    words = texts.words(NON_SPACE)
    exact = texts.exact_hashes(words.starts, words.ends)
    shapes = mix(_shapes(texts, words.starts, words.ends, exact).astype(np.uint64) + np.uint64(1))
    grams = [exact, shapes]
    for single, longest in ((exact, 2), (shapes, 3)):
        run = single
        for length in range(2, longest + 1):
            run = mix(run[:-1] * np.uint64(3) + single[length - 1:])
            grams.append(run)
    grams = [(g >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for g in grams]
    lengths = (1, 1, 2, 2, 3)
    last = np.zeros(1 << FEATURE_BITS, dtype=np.int32)
    for first, end in zip(words.row_words[:-1].tolist(), words.row_words[1:].tolist()):
        row = np.concatenate([g[first:max(first, end - n + 1)] for g, n in zip(grams, lengths)])
        # Only the last of equal numbers finds its own place noted.
        places = np.arange(len(row), dtype=np.int32)
        last[row] = places
        yield row[last[row] == places]


@dataclass
class QualityModel:
    """A weight for each feature, with scaling by log-count ratios multiplied in,
    and the line from margins to log-odds.  Without weights all texts score alike."""

    weights: np.ndarray | None
    scaled: np.ndarray | None
    bias: float
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        if self.weights is None or not len(features):
            return self.bias
        length = np.sqrt(np.square(self.scaled[features]).sum())
        return self.bias + float(self.weights[features].sum() / max(length, 1e-9))

    def score(self, margins: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each feature, the log of its share in good texts over that in bad ones,
    each count raised by one."""
    shares = []
    for wanted in (True, False):
        counts = np.ones(1 << FEATURE_BITS)
        for features in (r for r, g in zip(rows, good) if g == wanted):
            counts[features] += 1
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray,
                            cost: float = COST, passes: int = PASSES) -> tuple[np.ndarray, float]:
    """Weights and bias of the support vector machine with hinge loss.

    Each step solves for the multiplier of one row exactly while the others stay.
    Errors on the rarer class cost more, so that both classes weigh the same."""
    weights, bias = np.zeros(1 << FEATURE_BITS), 0.0
    sign = np.where(good, 1.0, -1.0)
    most = np.where(good, cost * len(good) / (2 * good.sum()), cost * len(good) / (2 * (~good).sum()))
    multipliers = np.zeros(len(rows))
    squares = np.array([np.square(v).sum() for v in values]) + 1.0
    draw = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in draw.permutation(len(rows)).tolist():
            gradient = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1.0
            new = min(max(multipliers[i] - gradient / squares[i], 0.0), most[i])
            step = (new - multipliers[i]) * sign[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                multipliers[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


def _log_odds_line(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through weighted outcomes, by Newton's method.
    Outcomes are drawn in a little, so that classes a margin separates stay finite."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, line = np.stack([margins, np.ones(len(margins))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (weight * (p - target)) + 1e-3 * line
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        change = np.linalg.solve(curve, slope)
        line -= np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-6:
            break
    return float(max(line[0], 0.0)), float(line[1])


def fit_model(sample: pa.Table, sizes: dict[int, int]) -> QualityModel:
    """A model from sampled rows (see ``FEATURES``), where ``sizes`` has all
    labelled documents of each class."""
    rows = [np.frombuffer(f, np.int32) for f in sample["features"].to_pylist()]
    good, calibrates = np.array(sample["quality"].to_pylist()) == 1, np.array(sample["calibrates"].to_pylist(), dtype=bool)
    # Enough of each class on both sides, or all rows serve for both.
    if min(np.bincount(good * 2 + calibrates, minlength=4)) < 5:
        fits = tells = np.arange(len(rows))
    else:
        fits, tells = np.flatnonzero(~calibrates), np.flatnonzero(calibrates)
    ratio = log_count_ratios([rows[i] for i in fits], good[fits])
    values = [ratio[rows[i]] / max(np.sqrt(np.square(ratio[rows[i]]).sum()), 1e-9) for i in fits]
    weights, bias = dual_coordinate_descent([rows[i] for i in fits], values, good[fits])
    model = QualityModel((weights * ratio).astype(np.float32), ratio.astype(np.float32), bias, 1.0, 0.0)
    margins = np.array([model.margin(rows[i]) for i in tells])
    share = np.where(good[tells], sizes[1] / max(good[tells].sum(), 1), sizes[0] / max((~good[tells]).sum(), 1))
    model.slope, model.shift = _log_odds_line(margins, good[tells], share * len(tells) / share.sum())
    return model


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch["text"]):
            rows = [features.tobytes() for features in text_features(texts)]
            own = batch.slice(texts.first_row, len(texts))
            yield pa.RecordBatch.from_arrays([own["quality"], own["calibrates"], pa.array(rows, pa.binary())], schema=FEATURES)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) what ``labels`` (``doc_id``,
    ``quality``: 1 good, 0 bad) says of them.

    A hash of ``doc_id`` chooses about ``sample_docs`` labels of each class; only
    these documents are read into the model, whatever the size of the tables.
    Labels with a null id or quality are not used; an id with both labels counts
    as both.  Where a class has no document, every text scores the share of good
    labels, one half without any label."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("quality in (0, 1)").dropna().distinct()
    sizes = {0: 0, 1: 0} | {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(_DRAWS))
    limit = [min(_DRAWS, sample_docs * _DRAWS // max(sizes[c], 1)) for c in (0, 1)]
    chosen = known.filter(drawn < F.when(F.col("quality") == 1, limit[1]).otherwise(limit[0]))
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATION_SHARE)) == 0
    # The sample's ids take a fraction of a megabyte at any size of the tables.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("quality", part.alias("calibrates"), "text") \
        .mapInArrow(_describe, from_arrow_schema(FEATURES)).toArrow()
    if len(set(sample["quality"].to_pylist())) < 2:
        total = sizes[0] + sizes[1]
        odds = (sizes[1] + 0.5) / (sizes[0] + 0.5) if total else 1.0
        return QualityModel(None, None, 0.0, 1.0, float(np.log(odds)))
    return fit_model(sample, sizes)


def _scorer(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: QualityModel = shared.value
        for batch in batches:
            margins = [model.margin(f) for texts in text_slices(batch["text"]) for f in text_features(texts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(np.array(margins, dtype=float)))], schema=SCORES)
    return score


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier good) for each row of
    ``docs`` (``doc_id``, ``text``).

    Only the text counts.  A null, empty or blank text has no n-gram and gets the
    score that the model gives without evidence; repeated rows each give a row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scorer(shared), from_arrow_schema(SCORES))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """The fifth of all documents whose labels models never learn; false for a null id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
