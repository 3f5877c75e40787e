"""Quality scores, periodic runs and source divergence against brute force and held-out labels.

All texts here are made up for the tests, among them empty, repeated and very long
ones, nulls in every column, and extra columns named like the operators' own.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cubestat.llm import divergence, periodic_runs, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, runs string, score string, n_docs string"
ODD_TEXTS = [None, "", " \n\t", "...", "x", "né", "a b a b", "é" * 9, "long " * 40000]


def rows_of(texts: list[str | None]) -> list[tuple]:
    rows = [(i, t, ["en", "de", None, ""][i % 4], ["a", "b", "É", None][i // 3 % 4], "x", None, "y") for i, t in enumerate(texts)]
    return rows + rows[:3] + [(None, "a b " * 9, None, "a", None, None, None)]


def periodic_texts(draw: random.Random) -> list[str]:
    texts = []
    for _ in range(150):
        words = [draw.choice(["a", "B", "é", "the"]) for _ in range(draw.randint(0, 40))]
        period = [draw.choice(["a", "b", "A", "né"]) for _ in range(draw.randint(1, 9))]
        at = draw.randint(0, len(words))
        words[at:at] = (period * 9)[:draw.randint(0, 9 * len(period))]
        texts.append(draw.choice([" ", "\n ", "  "]).join(words) + draw.choice(["", " ", "\n"]))
    return texts


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying every period at every place."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        first = 0
        while first + q < len(words):
            end = first
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            size = end + q - first
            run = words[first:first + size]
            if end > first and size >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((first, size, q))
            first = max(end, first + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_all_periods_at_all_places(spark):
    rows = rows_of(periodic_texts(random.Random(3)) + ODD_TEXTS[:-1])
    expected = Counter()
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = all_runs(words)
        repeated = {k for start, length, q in runs for k in range(start + q, start + length)}
        expected[i, len(words), tuple(runs), " ".join(w for k, w in enumerate(words) if k not in repeated)] += 1
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert Counter((r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["text"]) for r in found) == expected


def test_a_very_long_run_is_one_run(spark):
    docs = spark.createDataFrame([(1, ODD_TEXTS[-1])], "doc_id long, text string")
    assert [tuple(r) for r in periodic_runs.collapse_runs(docs).collect()] == [(1, 40000, [(0, 40000, 1)], "long")]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def labelled_texts(draw: random.Random) -> list[tuple[str, int]]:
    """Plain sentences, and worse texts in capitals, with marks or with one word again and again."""
    out = []
    for i in range(600):
        words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(1, 9))) for _ in range(draw.randint(3, 60))]
        if i % 4:
            out.append((" ".join(words).capitalize() + ".", 1))
        else:
            out.append(([" ".join(words).upper(), "&& ".join(words), (words[0] + " ") * 30][i // 4 % 3], 0))
    return out


def test_quality_is_learned_for_unseen_documents(spark):
    texts = labelled_texts(random.Random(7))
    docs = spark.createDataFrame(rows_of([t for t, _ in texts] + ODD_TEXTS), SCHEMA).repartition(3)
    # Ids without a document, null ids and null labels do not count.
    labels = [(i, q, 0) for i, (_, q) in enumerate(texts)] + [(99999, 0, 1), (None, 0, None), (5, None, None)]
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, known.filter(~quality.held_out())))
    assert scored.count() == docs.count() and scored.filter("score is null or score < 0 or score > 1").isEmpty()
    tested = scored.filter(quality.held_out()).join(known.dropna(), "doc_id").select("score", "quality").collect()
    right = sum((r["score"] >= 0.5) == (r["quality"] == 1) for r in tested)
    assert len(tested) > 90 and right >= 0.97 * len(tested)


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 2.5 / 3), ([(1, 0)], 0.25)])
def test_without_both_classes_all_texts_score_alike(spark, labels, expected):
    docs = spark.createDataFrame(rows_of(["a b", "c", None]), SCHEMA)
    model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert {round(r["score"], 9) for r in quality.score_quality(docs, model).collect()} == {round(expected, 9)}


def audited(rows: list[tuple], least_docs: int, top_terms: int) -> set[tuple]:
    """The whole report with plain dictionaries and whole numbers."""
    docs, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        own = {source: n for (of, source), n in counts.items() if of == lang}

        def shares(n: Counter) -> dict[str, int]:
            total = sum(n[t] + 5 for t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // total for t in kept}
        usual, of = shares(sum(own.values(), Counter())), {s: shares(n) for s, n in own.items()}
        for s in own:
            pairs = sorted((-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode()) for o in own if o != s)
            above = sorted((usual[t] - of[s][t], t.encode()) for t in kept if own[s][t] and of[s][t] > usual[t])[:top_terms]
            for part, items in (("pair", pairs), ("term", above)):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize(("least_docs", "top_terms"), [(1, 1000), (4, 3), (1000, 50)])
def test_divergence_matches_counts_of_all_terms(spark, least_docs, top_terms):
    draw = random.Random(9)
    texts = [" ".join(draw.choices(["the", "The", "theory", "theories", "th", "né", "néz", "x1y", "日本語", "of"], k=draw.randint(0, 30))) for _ in range(90)]
    rows = rows_of(texts + ODD_TEXTS)
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), least_docs, top_terms).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == audited(rows, least_docs, top_terms)


def test_no_documents_give_no_report(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
