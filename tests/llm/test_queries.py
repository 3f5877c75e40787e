"""The corpus queries and the pipeline over whole stored tables, against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from cubestat.llm import queries
from cubestat.sources.tables import read_table
from tests.llm.test_documents import SPACE, WORD, components, counted, lower


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def checksum(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode())


@pytest.fixture(scope="module")
def stored(spark, sf001) -> list[tuple]:
    return [tuple(r) for r in read_table(spark, sf001, "documents").select("doc_id", "text", "lang", "source").collect()]


def passages(stored: list[tuple], items: list[tuple]) -> dict[int, tuple[int, set]]:
    """The number of words inside benchmark windows, and the items, for each document."""
    windows = defaultdict(set)
    for item, text in items:
        words = WORD.findall(lower(text))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])].add(item)
    found = {}
    for i, text, *_ in stored:
        words, hit, of_items = WORD.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    of_items |= windows[tuple(words[k:k + n])]
        found[i] = len(hit), of_items
    return found


def test_archived_pages(spark, sf001):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in read_table(spark, sf001, "pages").collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    expected = Counter()
    for page_id, html in pages.items():
        again = len(html) >= 100 and first[html] != page_id
        expected[page_id, len(html), hashlib.sha256(html).hexdigest(), "revisit" if again else "response", first[html] if again else None] += 1
    assert counted(queries.archive_pages(spark, sf001)) == expected


def test_formatted_turns(spark, sf001):
    table = read_table(spark, sf001, "conversations")
    turns = defaultdict(list)
    for r in table.orderBy("conv_id", "turn").collect():
        turns[r["conv_id"]].append((r["role"], r["text"] or ""))
    expected = Counter()
    for conv_id, some in turns.items():
        learned = "".join(text for role, text in some if role == "assistant")
        expected[conv_id, len(some), sha256("".join(f"{role}\n{text}\n" for role, text in some)), len(learned), sha256(learned)] += 1
    assert counted(queries.digest_formatted_turns(table).drop("formatted_chars", "valid")) == expected


def test_lines_without_repeats(spark, sf001, stored):
    def key(line: str) -> str:
        return lower(line.strip(SPACE))

    holders = defaultdict(set)
    for i, text, *_ in stored:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = Counter()
    for i, text, *_ in stored:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        expected[i, len(lines), len(lines) - len(kept), sha256("\n".join(kept))] += 1
    assert counted(queries.deduplicate_lines(spark, sf001)) == expected


def test_packed_documents(spark, sf001, stored):
    found = queries.pack_documents(spark, sf001).collect()
    raw = {i: (text or "").encode() for i, text, *_ in stored}
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in raw.items())
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_similar_documents(spark, sf001, stored):
    assert counted(queries.join_similar_documents(spark, sf001)) == components(stored)


def test_mixed_words(spark, sf001, stored):
    sizes = {i: len(re.findall(f"[^{SPACE}]+", text or "")) for i, text, *_ in stored}
    of_source = Counter()
    for i, _, _, source in stored:
        of_source[source] += sizes[i]
    source_of, taken, target = {i: source for i, _, _, source in stored}, Counter(), {}
    found = queries.total_mixed_words(spark, sf001).collect()
    assert Counter((r["doc_id"], r["size"], r["source_size"]) for r in found) == Counter((i, n, of_source[source_of[i]]) for i, n in sizes.items())
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source_of[r["doc_id"]]] += r["taken"]
        target[source_of[r["doc_id"]]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(taken[s] == pytest.approx(target[s], abs=1) for s in target)


def test_contaminated_documents(spark, sf001, stored):
    found = passages(stored, [tuple(r) for r in read_table(spark, sf001, "benchmark").select("item_id", "text").collect()])
    expected = Counter()
    for i, text, *_ in stored:
        hit, items = found[i]
        expected[i, len(WORD.findall(lower(text))), hit, len(items), sha256(",".join(sorted(map(str, items)))), hit > 0] += 1
    assert counted(queries.find_contamination(spark, sf001)) == expected


def test_learned_answers_cover_every_document(spark, sf001, stored):
    languages = {lang for i, _, lang, _ in stored if lang is not None and checksum(i) % 3 != 1} | {"und"}
    found = {r["doc_id"]: r for r in queries.predict_languages(spark, sf001).collect()}
    assert {i: r["held_out"] for i, r in found.items()} == {i: checksum(i) % 3 == 1 for i, *_ in stored}
    assert all(r["lang_pred"] in languages and 0 <= r["score"] <= 1 for r in found.values())
    assert all(found[i]["lang_pred"] == "und" for i, text, *_ in stored if not any(map(str.isalpha, text or "")))

    found = {r["doc_id"]: r for r in queries.score_documents(spark, sf001).collect()}
    assert {i: r["held_out"] for i, r in found.items()} == {i: checksum(i) % 5 == 0 for i, *_ in stored}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found.values())


def test_each_stage_of_the_pipeline_takes_effect(spark, sf001, stored):
    docs = read_table(spark, sf001, "documents")
    items = [tuple(r) for r in read_table(spark, sf001, "benchmark").select("item_id", "text").collect()]
    stages = dict(corpus_pipeline.STAGES)

    one_of_each = stages["near-duplicate join"](spark, docs, sf001)
    component = {i: c for (i, n, c), _ in components(stored).items() if n}
    without_words = {i for i, *_ in stored if i not in component}
    assert {r["doc_id"] for r in one_of_each.collect()} == set(component.values()) | without_words

    clean = stages["benchmark decontamination"](spark, docs, sf001)
    assert {r["doc_id"] for r in clean.collect()} == {i for i, (hit, _) in passages(stored, items).items() if not hit}
    assert one_of_each.columns == clean.columns == docs.columns

    found = corpus_pipeline.run(spark, sf001).collect()
    ids = {r["doc_id"] for r in found}
    assert ids and ids <= {r["doc_id"] for r in clean.collect()}
    assert max(Counter(component[i] for i in ids if i in component).values()) == 1
    assert len({(r["shard"], r["slot"]) for r in found}) == len(found)
