"""Customer and vendor-pair jobs against SQL, and their laws on small made-up rows."""

from __future__ import annotations

import math
import statistics
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from cubestat.plans import customers, vendors
from tests.oracle import assert_same

CASES = [
    (customers.customer_retention_cohorts, customers.CUSTOMER_RETENTION_COHORTS_SQL),
    (customers.txn_unusual_spend, customers.TXN_UNUSUAL_SPEND_SQL),
    (vendors.vendor_affinity, vendors.VENDOR_AFFINITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table", ["odd", "sf01"])
def test_matches_sql(spark, request, job, sql, table):
    folder = request.getfixturevalue(table)
    assert_same(job(spark, folder), folder, sql)


def test_a_customer_who_returns_counts_again(spark):
    rows = [(1, "2020-01-05"), (1, "2020-01-09"), (1, "2021-03-01"), (2, "2020-01-31"), (2, "2020-02-01"), (3, "2020-02-02"), (4, None)]
    facts = spark.createDataFrame(rows, "cifid long, day string").selectExpr("cifid", "cast(day as date) as txn_date")
    got = {(str(r.cohort_month), r.months_after): (r.cohort_size, r.n_active, r.retention)
           for r in customers.retention_cohorts(facts).collect()}
    assert got == {("2020-01-01", 0): (2, 2, 1.0), ("2020-01-01", 1): (2, 1, 0.5), ("2020-01-01", 14): (2, 1, 0.5),
                   ("2020-02-01", 0): (1, 1, 1.0)}


def test_medians_of_odd_even_and_repeated_values(spark):
    values = {1: [5.0], 2: [1.0, 4.0], 3: [7.0, 1.0, 3.0], 4: [2.0] * 9 + [1.0], 5: [1.0, 1.0, 8.0, 9.0]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k long, v double")
    assert dict(customers.exact_medians(rows, "k", "v").collect()) == {k: statistics.median(vs) for k, vs in values.items()}


def test_refunds_and_missing_amounts_are_no_purchases(spark):
    amounts = [1.0, 1.0, 1.0, 21.0, 20.0, -500.0, None, math.inf, math.nan]
    txns = spark.createDataFrame([(1, a) for a in amounts] + [(2, 1.0), (2, 900.0)], "cifid long, amount double")
    assert [tuple(r) for r in customers.unusual_purchases(txns).collect()] == [(1, 21.0, 1.0, 21.0)]


def test_vendors_of_a_customer_who_buys_everywhere_are_split(spark, monkeypatch):
    monkeypatch.setattr(vendors, "PAIRED_VENDORS", 3)
    rows = [(c, f"v{v}") for c in range(4) for v in range(10) if c == 0 or v % (c + 1) == 0] + [(0, " V1 "), (0, None), (1, " ")]
    got = {(r.vendor_a, r.vendor_b): (r.n_a, r.n_b, r.n_both, r.lift)
           for r in vendors.shared_customers(spark.createDataFrame(rows, "cifid long, vendor string"), least=2).collect()}
    held = {f"v{v}": {c for c in range(4) if c == 0 or v % (c + 1) == 0} for v in range(10)}
    expected = {(a, b): (len(held[a]), len(held[b]), len(held[a] & held[b]), len(held[a] & held[b]) * 4 / len(held[a]) / len(held[b]))
                for a in held for b in held if a < b and len(held[a] & held[b]) >= 2}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)


@pytest.mark.parametrize("table", ["odd", "sf01"])
def test_segments_are_tight_and_stored(spark, request, table):
    path = tempfile.mkdtemp(prefix="segments-") + "/t"
    rows = customers.customer_segments(spark, request.getfixturevalue(table), path).toPandas()
    features = np.log1p(np.column_stack([rows.n_txns, rows.total_amount.clip(lower=0), rows.days_since_last]))
    scaled = (features - features.mean(axis=0)) / np.where(features.std(axis=0) > 0, features.std(axis=0), 1)
    within = sum(((scaled[rows.segment == s] - scaled[rows.segment == s].mean(axis=0)) ** 2).sum() for s in rows.segment.unique())
    assert rows.cifid.is_unique and rows.segment.between(0, 4).all()
    assert len(rows) < 100 or within <= 0.4 * (scaled ** 2).sum(), within / (scaled ** 2).sum()
    assert rows.groupby(["n_txns", "total_amount", "days_since_last"]).segment.nunique().max() == 1
    stored = spark.read.parquet(f"{path}/segments").toPandas().set_index("segment").n_customers
    assert stored.to_dict() == rows.segment.value_counts().to_dict()
    again = PipelineModel.load(f"{path}/model").transform(spark.read.parquet(f"{path}/figures")).select("cifid", "segment").toPandas()
    assert dict(again.values.tolist()) == dict(rows[["cifid", "segment"]].values.tolist())


def test_few_or_equal_customers_still_get_a_segment(spark):
    figures = spark.createDataFrame([(1, 3, 10.0, 0), (2, 3, 10.0, 0)], "cifid long, n_txns long, total_amount double, days_since_last int")
    placed = customers.fit_segments(figures).transform(figures).collect()
    assert placed[0]["segment"] == placed[1]["segment"]
