"""Operators over documents, compared with brute-force versions on small rows.

All texts here are made up for the tests, among them broken, repeated and very
long ones, nulls in every column, and extra columns named like the operators' own.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cubestat.llm import decontamination, language, licences, lines, mixing, near_duplicates, sharding
from cubestat.session import ensure_checkpoint_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACE = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string, lang string, source string, size long, shard string, item string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_documents() -> list[tuple]:
    draw = random.Random(5)
    words = ["Ärger", "the", "cat", "x1", "ßa", "of", "tree", "née", "Licence", "mit", "Apache", "license", "cc", "by", "日本"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(40)]
    for text in texts[:12]:                      # near and exact copies
        parts = text.split(" ")
        parts[draw.randrange(len(parts))] = "changed"
        texts += [" ".join(parts), text]
    texts += [None, "", " \t ", "\n\n", "...", "one", "two words", "two  WORDS\n", "a shared line here\nand more\n a SHARED line here ",
              "A shared line here\t\nother", "word " * 30000, texts[0].upper(), "GNU General,Public\nLicense", "cc"]
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None, ""][i % 4], i, "x", None) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[1], None, None, 1, None, "y"), (None, "own text of a null id", "en", "a", 1, None, None)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def shingles(text: str | None) -> frozenset:
    words = [w for w in re.split(f"[{SPACE}]+", lower(text)) if w]
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups(rows: list[tuple]) -> list[int]:
    """A number for each row, the same for all rows of a component."""
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def components(rows: list[tuple]) -> Counter:
    sets, group = [shingles(r[1]) for r in rows], groups(rows)
    smallest = defaultdict(list)
    for g, r in zip(group, rows):
        smallest[g] += [r[0]] if r[0] is not None else []
    return Counter((r[0], len(s), min(smallest[g], default=None) if s else r[0]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("region_shingles", [near_duplicates.REGION_SHINGLES, 150])
def test_near_duplicates_match_all_pairs(docs, rows, region_shingles):
    assert counted(near_duplicates.near_duplicates(docs, region_shingles)) == components(rows)


@pytest.mark.parametrize("passage", [10, 40])
@pytest.mark.parametrize("pivots", [1, 16])
def test_cells_of_a_region_lose_no_link(monkeypatch, pivots, passage):
    monkeypatch.setattr(near_duplicates, "PIVOTS", pivots)
    draw = np.random.default_rng(8)
    sets = []
    for start in range(12):                      # texts that drift away from a first one, step by step, over common shingles
        changes = start * (1 + passage // 40)
        now = np.concatenate([np.arange(passage), draw.integers(passage, 1 << 40, 60)])
        for _ in range(25):
            now = now.copy()
            now[draw.integers(passage, len(now), changes)] = draw.integers(passage, 1 << 40, changes)
            sets.append(np.unique(now).astype(np.uint64))
    draw.shuffle(order := np.arange(len(sets)))
    table = pa.table({"region": [b"r"] * len(sets), "node": [b"%d" % i for i in order], "n": [len(sets[i]) for i in order],
                      "shingles": [sets[i].tobytes() for i in order], "pivot": [None] * len(sets)}).cast(near_duplicates.MEMBERS)
    divided = []
    monkeypatch.setattr(near_duplicates, "windows", lambda d, whole=near_duplicates.windows: divided.append(d.shape) or whole(d))

    def joined(pairs) -> set[frozenset]:
        group = {i: {i} for i in range(len(sets))}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for i in group[b]:
                    group[i] = group[a]
        return {frozenset(g) for g in group.values()}

    similar = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
               if 100 * (common := len(np.intersect1d(a, b))) >= 75 * (len(a) + len(b) - common)]
    expected = joined(similar)
    assert 12 < len(expected) < len(sets)
    assert joined((int(a), int(b)) for a, b in near_duplicates.join_region(table)) == expected
    assert divided


def test_quoted_passages_do_not_tie_regions_together(spark):
    draw = np.random.default_rng(4)
    own = draw.integers(0, 1 << 62, (30, 90))
    sets = []
    for i, text in enumerate(own):               # two near copies each, which quote a passage of the next text
        for _ in range(2):
            values = np.concatenate([text[:88], draw.integers(0, 1 << 62, 2), own[(i + 1) % len(own)][:10]])
            sets.append((b"%d %d" % (i, len(sets)), len(values), np.sort(values).tobytes()))
    ensure_checkpoint_dir(spark)
    frame = spark.createDataFrame(sets, "node binary, n long, shingles binary").repartition(3)
    regions = near_duplicates.similarity_regions(frame).groupBy("component").count().collect()
    assert [r["count"] for r in regions] == [2] * 30


def test_one_row_of_each_group_stays(spark, rows):
    # Made up for the test: copies whose ids are null or repeated, and a text of its own with the id of a copy.
    rows = rows + [(None, f"only null ids have this text {i}", None, "a", 1, None, None) for i in (1, 1, 1)]
    rows += [(500, "a text with a repeated smallest id", None, "a", i, None, None) for i in (1, 2)]
    rows += [(500, "A text with a repeated smallest ID", None, "a", 3, None, None), (501, "a text with a repeated smallest id", None, "a", 4, None, None),
             (501, "nobody else has written these words", None, "a", 5, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids, of_text = defaultdict(list), {}
    for group, (i, text, *_) in zip(groups(rows), rows):
        ids[group].append(i)
        of_text[text] = group if shingles(text) else None
    expected = Counter((g, min(some, key=lambda i: (i is None, i))) for g, some in ids.items() if g in of_text.values())
    expected += Counter((None, r[0]) for r in rows if not shingles(r[1]))
    found = kept.collect()
    assert Counter((of_text[r["text"]], r["doc_id"]) for r in found) == expected
    assert not Counter(map(tuple, found)) - Counter(rows)


def test_repeated_lines_stay_in_the_first_document(docs, rows):
    holders, last = defaultdict(set), 1 << 63
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(SPACE))].add(last if i is None else i)
    expected = Counter()
    for i, text, *_ in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(key := lower(x.strip(SPACE))) < 10 or min(holders[key]) == (last if i is None else i)]
        expected[i, "\n".join(kept), len(every), len(every) - len(kept)] += 1
    assert counted(lines.drop_repeated_lines(docs)) == expected
    # A filter that is full suspects every line and changes nothing.
    assert counted(lines.drop_repeated_lines(docs, filter_bits=8)) == expected


def test_benchmark_passages_match_a_search_of_all_places(spark, docs, rows):
    texts = [r[1] for r in rows if r[1] and len(WORD.findall(r[1])) > 12]
    items = [("a", texts[0]), ("b", " ".join(WORD.findall(texts[3])[2:14])), ("b", "née"), (None, "x1"), ("c", None), ("d", "- -"), ("e", "absent")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = WORD.findall(lower(text))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])].add(item)
    expected = Counter()
    for i, text, *_ in rows:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(words[k:k + n])]
        expected[i, len(words), len(hit), ",".join(sorted(found - {None}))] += 1
    for block_words in (decontamination.BLOCK_WORDS, 20):
        found = decontamination.find_benchmark_passages(docs, benchmark, block_words=block_words)
        assert counted(found.select("doc_id", "n_words", decontamination.hit_words(), F.array_join("items", ","))) == expected
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns


def test_licence_phrases_match_a_search_of_all_places(docs, rows):
    expected = Counter()
    for i, text, *_ in rows:
        words = WORD.findall(lower(text))
        places = [(k, label) for phrase, label in licences.LICENCE_PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        expected[i, len(words), len(places), min(starts, default=None), max(starts, default=None),
                 ",".join(sorted({label for _, label in places}))] += 1
    found = licences.scan_licences(docs)
    assert counted(found.drop("labels", "score")) == expected
    assert found.filter("score < 0 or score > 1").isEmpty()


@pytest.mark.parametrize(("text", "expected"), [
    ("MIT", (["mit"], "permissive")), ("GPL-2.0 or Apache-2.0", (["gpl-2.0", "apache-2.0"], "permissive")),
    ("GPL-2.0 AND (MIT OR BSD-3-Clause)", (["gpl-2.0", "mit", "bsd-3-clause"], "restricted")),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", (["gpl-2.0", "mit"], "restricted")),
    ("BSL-1.0", (["bsl-1.0"], "permissive")), ("Apache-2.0+", (["apache-2.0+"], "permissive")), ("CC-BY-NC-SA-4.0", (["cc-by-nc-sa-4.0"], "restricted")),
    ("BSD-Protection", (["bsd-protection"], "unknown")), ("Own-1.0 OR MIT", (["own-1.0", "mit"], "permissive")),
    ("Own-1.0 AND GPL-3.0-or-later", (["own-1.0", "gpl-3.0-or-later"], "restricted")), ("Own-1.0 AND MIT", (["own-1.0", "mit"], "unknown")),
    ("MIT OR", None), ("(MIT", None), ("MIT)", None), ("", None), ("AND", None),
])
def test_licence_expressions(text, expected):
    assert licences.parse_expression(text) == expected


def test_identifier_tag_is_evaluated(spark):
    docs = spark.createDataFrame([(1, "x\n# SPDX-License-Identifier: MIT OR GPL-3.0\nrest")], "doc_id long, text string")
    found = licences.scan_licences(docs).first()
    assert (found["labels"], found["score"], found["n_base"]) == ("id:gpl-3.0,id:mit,permissive", 1.0, 0)


@pytest.mark.parametrize(("line", "expected"), [
    (": MIT -->", "MIT"), (": MIT-->", "MIT"), (": MIT */", "MIT"), ('": "MIT",', "MIT"), (": GPL-2.0+ OR MIT see the file", "GPL-2.0+ OR MIT"),
    (": MIT. All rights", "MIT"), (": (MIT OR ISC) AND Zlib) x", "(MIT OR ISC) AND Zlib"), (": MIT OR", "MIT"), (": (MIT", ""), (": --", ""),
])
def test_an_expression_ends_before_other_text(line, expected):
    assert licences.leading_expression(line) == expected


def test_tags_in_comments_and_before_prose_count(spark):
    texts = ["<!-- SPDX-License-Identifier: MIT -->", "SPDX-License-Identifier: MIT is the licence of this file"]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [(r["labels"], r["score"]) for r in found.collect()] == [("id:mit,permissive", 1.0)] * 2


def test_shards_are_even_and_keep_groups(docs, rows):
    shards = [r.asDict() for r in sharding.shard_documents(docs.filter("length(text) < 5000 or text is null"), 4).collect()]
    assert len(shards) == len(rows) - 1
    totals, slots, by_text = Counter(), defaultdict(list), defaultdict(set)
    for r in shards:
        totals[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        by_text[r["size"], r["text_crc32"]].add(r["shard"])
    assert max(totals.values()) - min(totals.values()) <= 0.02 * sum(totals.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_text.values())


def test_a_group_above_one_shard_is_divided(spark):
    docs = spark.createDataFrame([(i, "the same text for most" if i % 3 else f"own {i}") for i in range(600)], "doc_id long, text string")
    totals = Counter({r[0]: r[1] for r in sharding.shard_documents(docs, 4).groupBy("shard").agg(F.sum("size")).collect()})
    assert len(totals) == 4 and max(totals.values()) <= 1.1 * min(totals.values())


def test_best_fit_decreasing_fills_the_tightest_shard():
    assert sharding.best_fit_decreasing([5, 7, 3, 4, 1], 10) == [1, 0, 0, 1, 1]
    draw = random.Random(1)
    for _ in range(30):
        sizes, room, expected = [draw.randint(1, 50) for _ in range(60)], [], {}
        for i in sorted(range(60), key=lambda i: (-sizes[i], i)):
            fits = [k for k, free in enumerate(room) if free >= sizes[i]]
            best = min(fits, key=lambda k: (room[k], k)) if fits else len(room)
            room += [] if fits else [60]
            room[best] -= sizes[i]
            expected[i] = best
        assert sharding.best_fit_decreasing(sizes, 60) == [expected[i] for i in range(60)]


def test_mix_meets_its_targets(docs, rows):
    mix = mixing.mix_sources(docs, block_words=7)
    total = mix.groupBy("row", "doc_id", "size", "source", "source_size", "target").agg(
        F.coalesce(F.sum(F.col("last_word") - F.col("first_word")), F.lit(0)).alias("taken")).collect()
    assert len(total) == len(rows)
    by_source = defaultdict(lambda: [0, 0, 0.0])
    for r in total:
        assert r["taken"] <= 3 * r["size"]
        mine = by_source[r["source"]]
        mine[0], mine[1], mine[2] = mine[0] + r["size"], mine[1] + r["taken"], r["target"]
    assert sum(t for _, _, t in by_source.values()) == pytest.approx(sum(n for n, _, _ in by_source.values()))
    assert all(abs(taken - target) <= 1 for _, taken, target in by_source.values())
    again = mixing.mix_sources(docs.repartition(5), block_words=7)
    assert counted(again.drop("row")) == counted(mix.drop("row"))


def test_only_scheduled_blocks_are_taken(docs, rows, monkeypatch):
    full = mixing.mix_sources(docs, block_words=7)
    assert full.filter("last_word is not null and slot is null").isEmpty()
    monkeypatch.setattr(mixing, "schedule", lambda spark, *_: spark.createDataFrame([], "slot long, source_no int, block long"))
    none = mixing.mix_sources(docs, block_words=7)
    assert none.count() == len(rows) and none.filter("last_word is not null").isEmpty()


def test_repeated_documents_are_interleaved(spark):
    # Made up for the test: two sources of equal size, one behind the other.
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(50)), "ab"[i // 200]) for i in range(400)]
    found = mixing.repeat_documents(spark.createDataFrame(texts, "doc_id long, text string, source string"), weights=[1, 1]).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(400))
    for first in range(0, 400, 50):
        assert 15 <= sum(r["source"] == "a" for r in found[first:first + 50]) <= 35


def test_targets_stop_at_three_passes():
    assert mixing.targets([10, 100, 100], [1, 2, 3]) == [30.0, 72.0, 108.0]
    assert mixing.targets([0, 0], [1, 2]) == [0.0, 0.0]


def test_schedule_spreads_sources_evenly(spark):
    slots = mixing.schedule(spark, [1, 2, 5], 100_000).orderBy("slot").limit(800).collect()
    for first in range(0, 800, 80):
        share = Counter(r["source_no"] for r in slots[first:first + 80])
        assert all(abs(share[i] - n) <= 3 for i, n in enumerate((10, 20, 50)))
    ranks = sorted(r["block"] for r in slots if r["source_no"] == 1)
    assert ranks == list(range(len(ranks)))


def test_language_models_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    models = language.fit_languages(docs.filter(~language.held_out()))
    found = language.identify(docs, models).join(docs.filter(language.held_out()).select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right / n > 0.98
    assert found.filter("rejected").filter("n_chars > 0").isEmpty()


def test_foreign_scripts_and_random_letters_are_rejected(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test: a language whose letters are much harder to guess, and texts in none.
    draw = random.Random(3)
    han = [(10**9 + i, "".join(chr(0x4E00 + draw.randrange(1000)) for _ in range(1000)), "zh") for i in range(400)]
    junk = [(i, "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=400))) for i in range(20)]
    junk += [(20 + i, "Съешь же ещё этих мягких французских булок да выпей чаю") for i in range(2)]
    every = docs.unionByName(spark.createDataFrame(han, docs.schema))
    models = language.fit_languages(every.filter(~language.held_out()))
    assert language.identify(spark.createDataFrame(junk, "doc_id long, text string"), models).filter("not rejected").isEmpty()
    assert language.identify(every.filter(language.held_out()), models).filter("rejected and n_chars > 0").isEmpty()


def test_languages_of_any_size_are_sampled(spark):
    # A part of the rows stands for languages of 600 million and 2 trillion documents.
    sizes = {"few": 300, "many": 6 * 10**8, "most": 2 * 10**12}
    for lang, n_rows, sample_docs, expected in (("few", 300, 500, 300), ("many", 10**8, 500, 83), ("most", 10**8, 10**6, 50)):
        rows = spark.range(n_rows).select(F.col("id").alias("doc_id"), F.lit(lang).alias("lang"))
        assert rows.filter(language.in_sample(sizes, sample_docs)).count() == pytest.approx(expected, rel=0.4)


def test_probabilities_of_all_characters_sum_to_one():
    import numpy as np
    runs = np.array([[0, 0, 0, a] for a in (97, 98, 99)] + [[0, 0, 97, 98], [0, 97, 98, 99]], dtype=np.uint32)
    models = language.kneser_ney(runs, np.arange(10).reshape(5, 2).astype(float), ["x", "y"])
    # Each alphabet character after an unseen context, and one character never seen.
    chars = np.array([0, 0, 0, 97, 0, 0, 0, 98, 0, 0, 0, 99, 0, 0, 0, 100], dtype=np.uint32)
    p = np.exp(models.log_likelihoods(chars, np.array([3, 7, 11, 15])))
    assert p.sum(axis=0) == pytest.approx([1, 1], abs=0.05)


def test_texts_without_letters_have_no_language(docs, rows):
    models = language.fit_languages(docs)
    found = {(r["doc_id"], r["lang_pred"] == "und") for r in language.identify(docs, models).collect()}
    assert found == {(r[0], not any(c.isalpha() for c in r[1] or "")) for r in rows}
    assert language.drop_unidentified(docs).filter("text is null or trim(text) = ''").isEmpty()


def test_empty_tables_give_empty_results(spark, no_docs):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.near_duplicates(no_docs), lines.drop_repeated_lines(no_docs), sharding.shard_documents(no_docs),
                   mixing.mix_sources(no_docs), licences.scan_licences(no_docs), language.drop_unidentified(no_docs),
                   decontamination.find_benchmark_passages(no_docs, benchmark), mixing.repeat_documents(no_docs)):
        assert result.isEmpty()


def test_hashes_do_not_depend_on_where_a_text_stands():
    import pyarrow as pa
    from cubestat.llm.textbytes import ALPHANUMERIC, text_slices
    texts = ["Alpha beta", None, "beta", "x ALPHA"]
    found = {}
    for part in text_slices(pa.array(texts), 8):
        words = part.words(ALPHANUMERIC)
        for i, h in enumerate(words.hashes().tolist()):
            assert found.setdefault(words.lower(i, i + 1), h) == h
    assert set(found) == {b"alpha", b"beta", b"x"} and len(set(found.values())) == 3
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")
