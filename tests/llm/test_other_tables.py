"""Archives, conversations and vectors: round trips and brute-force comparisons.

Pages, chat turns and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cubestat.llm import chat, neighbours, warc
from cubestat.llm.components import connected_components


def test_archives_give_back_every_page(spark):
    long = "<p>ünï " * 60
    pages = [(5, "http://a/", long), (3, "http://b/\r\nX: y", long), (9, None, long), (1, "u", "short"), (2, "u", "short"),
             (4, "u", None), (6, "u", ""), (None, "u", long), (7, "u", "<html>" + "x" * 3_000_000), (8, "u", "a\r\n\r\nb" * 40)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    index, folder = warc.write_archives(table)
    assert index.count() == len(pages)
    found = {r["page_id"]: r for r in warc.read_archives(index, folder).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        raw, record = (html or "").encode(), found[page_id]
        assert (record["payload_bytes"], record["payload_digest"]) == (len(raw), hashlib.sha256(raw).hexdigest())
        again = html == long and page_id != 3
        assert (record["record_type"], record["refers_to"]) == (("revisit", 3) if again else ("response", None))
        assert again or bytes(record["payload"]) == raw


def test_each_archive_is_read_by_its_own_task(spark):
    same = "a page that very many sites copy " * 9
    pages = [(i, None, same if i % 3 else f"{i} " * 99, "x") for i in range(400)] + [(1, None, same, "y")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, file string").repartition(5)
    index, folder = warc.write_archives(table)
    found = warc.read_archives(index, folder)
    n_archives = index.select("file").distinct().count()
    assert n_archives > 1 and found.select(F.spark_partition_id()).distinct().count() == n_archives
    assert found.groupBy("record_type", "refers_to").count().orderBy("count").collect() == [("response", None, 136), ("revisit", 1, 265)]


def test_a_cut_archive_is_an_error(spark):
    index, folder = warc.write_archives(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"))
    system, path = warc._open(folder)
    whole = system.open_input_stream(f"{path}/{index.first()['file']}").read()
    assert len(list(warc.read_archive(io.BytesIO(whole)))) == 1
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(whole[:-3])))


def test_no_pages_give_no_records(spark):
    index, folder = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.read_archives(index, folder).isEmpty()


def test_conversations_read_back_exactly(spark):
    marks = "</s>[INST] ok [/INST] &amp; &#60;s>"
    turns = [(1, 0, "system", "be [SYS] brief"), (1, 1, "user", marks), (1, 2, "assistant", marks), (1, 3, "user", "<"),
             (1, 4, "assistant", "/s>"), (2, 1, "assistant", None), (2, 0, "user", ""), (3, 0, "to[TEXT]ol", "x\ny"), (3, None, None, "first"),
             (None, 0, "user", "a" * 100_000), (1, 4, "assistant", "/s>")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(table).select(
        "conv_id", "n_turns", "valid", chat.learned_text().alias("learned"), chat.read_turns(chat.formatted_text()).alias("turns")).collect()
    by_id = defaultdict(list)
    for conv_id, turn, role, text in turns:
        by_id[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    assert {r["conv_id"] for r in found} == set(by_id)
    for r in found:
        expected = [(role, text) for _, _, role, text in sorted(by_id[r["conv_id"]])]
        assert [(t["role"], t["text"]) for t in r["turns"]] == expected
        assert r["learned"] == "".join(text for role, text in expected if role == "assistant")
    assert {r["conv_id"]: r["valid"] for r in found} == {1: False, 2: True, 3: False, None: False}


def test_ambiguous_templates_are_refused():
    with pytest.raises(ValueError):
        chat.Template(turns={"user": chat.Turn("<<U>>", "<</U>>")}, order={}, final=())


def made_up_vectors() -> dict[int, list]:
    draw = np.random.default_rng(3)
    vectors = {i: v.tolist() for i, v in enumerate(draw.normal(size=(300, 16)))}
    for i in range(40, 60):
        vectors[i] = vectors[40]                 # ties
    return vectors


def test_neighbours_match_a_full_comparison(spark):
    sound = made_up_vectors()
    odd = {1001: None, 1002: [0.0] * 16, 1003: [math.nan] * 16, 1004: [math.inf] + [1.0] * 15, 1005: [None] + [1.0] * 15, 1006: [1.0], 1010: []}
    table = spark.createDataFrame([(i, v, "x") for i, v in (sound | odd).items()] + [(None, sound[1], "x")], "vec_id long, embedding array<double>, bucket string")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"], r["rank"]))
    hits = 0
    for query in range(0, 300, 10):
        near = sorted((-float(np.dot(sound[query], v)), i) for i, v in sound.items() if i != query)[:7]
        assert [rank for *_, rank in found[query]] == list(range(1, 8))
        assert all(score == pytest.approx(np.dot(sound[query], sound[i])) for i, score, _ in found[query])
        hits += len({i for i, *_ in found[query]} & {i for _, i in near})
    assert set(found) == set(range(0, 300, 10)) and hits / 210 >= 0.9


def test_a_small_table_returns_all_candidates(spark):
    few = spark.createDataFrame([(i, [1.0 * i + 1, -1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(few, F.col("vec_id") == 0).count() == 3
    assert neighbours.nearest_neighbours(few.limit(0), F.col("vec_id") == 0).isEmpty()


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 50)] + [(7, 7), (200, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 50)}
