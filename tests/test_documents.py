"""Document jobs against SQL statements, a brute-force hash and invariants."""

from __future__ import annotations

import re
import struct

import pytest

from cubestat.plans import documents
from tests.oracle import assert_same

CASES = [
    (documents.doc_tokenize, documents.DOC_TOKENIZE_SQL),
    (documents.doc_split_words, documents.DOC_SPLIT_WORDS_SQL),
    (documents.doc_tfidf_terms, documents.DOC_TFIDF_TERMS_SQL),
    (documents.doc_duplicate_texts, documents.DOC_DUPLICATE_TEXTS_SQL),
    (documents.doc_bernoulli_sample, documents.DOC_BERNOULLI_SAMPLE_SQL),
    (documents.doc_stratified_sample, documents.DOC_STRATIFIED_SAMPLE_SQL),
    (documents.doc_stratified_sample_exact, documents.DOC_STRATIFIED_SAMPLE_EXACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 (x86, 32-bit) written out in plain Python, signed result."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF

    def mix_k(k):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * c2) & 0xFFFFFFFF

    n = len(data) // 4
    for i in range(n):
        h ^= mix_k(struct.unpack_from("<I", data, 4 * i)[0])
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail, k = data[4 * n:], 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        h ^= mix_k(k)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashing_tf_matches_brute_force(spark, odd):
    got = {(r["id"], r["bucket"]): r["tf"] for r in documents.doc_hashing_tf(spark, odd).collect()}
    expected: dict = {}
    for r in documents.doc_tokenize(spark, odd).collect():
        for tok in r["tokens"]:
            b = murmur3_x86_32(tok.encode("utf-8")) % 1000
            expected[(r["id"], b)] = expected.get((r["id"], b), 0.0) + 1.0
    assert got == expected


def test_exact_sample_quota(spark, odd):
    kept = documents.doc_stratified_sample_exact(spark, odd)
    docs = documents.doc_texts(spark, odd)
    sizes = {r["label"]: r["count"] for r in docs.groupBy("label").count().collect()}
    got = {r["label"]: r["count"] for r in kept.groupBy("label").count().collect()}
    import math
    from decimal import Decimal
    for label, f in documents.LABEL_FRACTIONS.items():
        assert got.get(label, 0) == math.ceil(Decimal(str(f)) * sizes.get(label, 0))


def test_hashed_tfidf_matches_mllib(spark, odd):
    from pyspark.ml.feature import IDF, HashingTF
    from pyspark.ml.functions import vector_to_array

    ours = {(r["id"], r["bucket"]): r["tfidf"]
            for r in documents.doc_hashed_tfidf(spark, odd).collect()}
    docs = documents.doc_tokenize(spark, odd)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=20).transform(docs)
    scaled = IDF(inputCol="tf", outputCol="w").fit(tf).transform(tf)
    theirs = {}
    for r in scaled.select("id", vector_to_array("w").alias("w")).collect():
        for b, v in enumerate(r["w"]):
            if v != 0.0:
                theirs[(r["id"], b)] = v
    assert {k for k, v in ours.items() if v != 0.0} == set(theirs)
    assert all(abs(ours[k] - v) < 1e-9 for k, v in theirs.items())


def test_tfidf_shuffles_documents_not_their_terms(spark, sf001, capsys):
    documents.doc_tfidf_terms(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(id#" in plan and not re.search(r"hashpartitioning\(id#\d+L?, term#", plan)
