"""Card loads: the ingest split, reject reasons and resumable appends."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cubestat.plans import loads
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    (loads.txn_csv_ingest, loads.TXN_CSV_INGEST_SQL),
    (loads.txn_rejects, loads.TXN_REJECTS_SQL),
], ids=["txn_csv_ingest", "txn_rejects"])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_every_row_lands_once(spark, odd):
    folder = tempfile.mkdtemp(prefix="ingest-")
    clean, rejected = loads.ingest_card_txns(spark, odd, f"{folder}/t")
    total = spark.read.parquet(f"{odd}/card_txns.parquet").count()
    assert clean.count() + rejected.count() == total


def test_append_resumes_without_loss_or_doubles(spark, sf001):
    accepted = loads.accepted_card_rows(spark, sf001)
    target = tempfile.mkdtemp(prefix="append-") + "/target"
    assert loads.read_load_days(spark, target).count() == 0
    first = loads.append_load_days(accepted, target, last_day="2020-06-30")
    assert first.agg(F.max("load_day")).first()[0] <= dt.date(2020, 6, 30)
    # A stop between two days of a write: the second one is missing, later ones are there.
    gap = accepted.filter("to_date(loaded_at) != '2021-03-01'")
    loads.append_load_days(gap, target, last_day="2021-12-31")
    for _ in range(2):
        assert_same(loads.append_load_days(accepted, target), sf001, loads.TXN_INCREMENTAL_APPEND_SQL)


def test_card_files_are_reconciled_and_kept_as_they_stand(spark):
    # Made up for the test: lines with fields too many or too few, odd dates and numbers.
    lines = ['100,05-Mar-2020,"a, ""b""\n c",10.5,2020-03-06T00:00:00.000000', "100, 05-MAR-2020 ,x,-2,2020-03-06T00:00:00.000000",
             "100,,x,1,2020-03-06T00:00:00.000000", '100,"  ",x,1,2020-03-06T00:00:00.000000', "100,05-Mar-2020,x,,2020-03-06T00:00:00.000000"]
    bad = ["100,31-Feb-2020,x,1,2020-03-06T00:00:00.000000", "100,05-Mar-2020,x,ten,2020-03-06T00:00:00.000000",
           "100,05-Mar-2020,x,1", "100,05-Mar-2020,x,1,2020-03-06T00:00:00.000000,more", 'x,,"two\nlines",1,2020-03-06T00:00:00.000000']
    folder = tempfile.mkdtemp(prefix="files-")
    os.makedirs(f"{folder}/files/load_month=2020-03-01")
    with open(f"{folder}/files/load_month=2020-03-01/a.csv", "w") as file:
        file.write("\n".join(["cifid,tran_date,vendor,amount,loaded_at", *lines, *bad]) + "\n")
    report = loads.load_card_files(spark, f"{folder}/files", f"{folder}/tables")
    assert [tuple(r) for r in report.collect()] == [(dt.date(2020, 3, 1), 10, 2, 5, 3, 8.5)]
    stored = spark.read.parquet(f"{folder}/tables")
    assert {r["record"] for r in stored.filter("outcome = 'unreadable'").collect()} == set(bad)
    assert {r["vendor"] for r in stored.filter("outcome = 'loaded'").collect()} == {'a, "b"\n c', "x"}
