"""Card spend jobs against their SQL statements, on clean and odd data."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from cubestat.plans import spend
from tests.oracle import assert_same, duck_rows

CASES = [
    (spend.spend_cube_build, spend.SPEND_CUBE_SQL),
    (spend.customer_vendor_spend_slice, spend.CUSTOMER_VENDOR_SPEND_SQL),
    (spend.spend_cube_refresh, spend.SPEND_CUBE_REFRESH_SQL),
    (spend.txn_resend_dedupe, spend.TXN_RESEND_DEDUPE_SQL),
    (spend.spend_cube_members, spend.SPEND_CUBE_MEMBERS_SQL),
    (spend.customer_date_spend_slice, spend.CUSTOMER_DATE_SPEND_SQL),
    (spend.customer_date_vendor_spend, spend.CUSTOMER_DATE_VENDOR_SPEND_SQL),
    (spend.vendor_year_pivot, spend.VENDOR_YEAR_PIVOT_SQL),
    (spend.vendor_spend_cube_pivot, spend.VENDOR_SPEND_CUBE_PIVOT_SQL),
    (spend.yearly_txn_count_sum, spend.YEARLY_TXN_COUNT_SUM_SQL),
    (spend.top_vendors_by_spend, spend.TOP_VENDORS_BY_SPEND_SQL),
    (spend.txn_row_count, spend.TXN_ROW_COUNT_SQL),
    (spend.txn_latest_rows, spend.TXN_LATEST_ROWS_SQL),
    (spend.txn_date_parse, spend.TXN_DATE_PARSE_SQL),
    (spend.txn_date_format, spend.TXN_DATE_FORMAT_SQL),
    (spend.txn_weekday_goodness_of_fit, spend.TXN_WEEKDAY_GOODNESS_OF_FIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_cube_laws(spark, sf001):
    cube = spend.spend_cube_build(spark, sf001)
    total = spark.read.parquet(f"{sf001}/card_txns.parquet").agg(F.sum("amount")).first()[0]
    grand = cube.filter("grouping_id = 7").first()
    assert abs(grand["sum_amount"] - total) < 1e-6 * abs(total)
    per_grouping = cube.groupBy("grouping_id").agg(F.sum("sum_amount").alias("s")).collect()
    assert len(per_grouping) == 8
    for row in per_grouping:
        assert abs(row["s"] - total) < 1e-6 * abs(total)


def test_date_parse_rules(spark, odd):
    parsed = {r["tran_date"]: r["txn_date"] for r in spend.txn_date_parse(spark, odd).collect()}
    for text, value in parsed.items():
        if text is None:
            assert value is None
        elif text.strip()[:1].isdigit() and len(text.strip().split("-")[0]) == 1:
            assert value is None  # one-digit day
    _, rows = duck_rows(odd, "SELECT count(DISTINCT tran_date) + 1 FROM card_txns")
    assert len(parsed) == rows[0][0]


def _plan(df) -> str:
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_slice_reads_one_partition_of_the_stored_cube(spark, sf001):
    plan = _plan(spend.customer_vendor_spend_slice(spark, sf001))
    assert "PartitionFilters: [isnotnull(grouping_id" in plan and "= 2)]" in plan
    assert "EqualNullSafe(cifid,100)" in plan


def test_members_filter_reaches_the_scan(spark, sf001):
    plan = _plan(spend.spend_cube_members(spark, sf001))
    assert "PushedFilters: [EqualNullSafe(cifid,100)]" in plan
    assert "ReadSchema: struct<cifid:bigint,tran_date:string,vendor:string>" in plan


def test_cube_aggregates_partially_before_the_shuffle(spark, sf001):
    from cubestat.operators import olap
    facts = spend.card_facts(spark, sf001).select(*spend.SPEND_DIMS, "amount")
    plan = _plan(olap.cube_measures(facts, spend.SPEND_DIMS, "amount"))
    nodes = re.findall(r"([A-Z]\w+)[^()\n]*\(\d+\)", plan.split("\n\n")[0])
    # Facts are shuffled before they are multiplied, and the cells of coarser groupings merged before they are shuffled.
    assert nodes[-9:] == ["HashAggregate", "Exchange", "HashAggregate", "Expand", "HashAggregate", "HashAggregate", "Exchange", "Project", "Scan"]
    assert nodes.count("Expand") == 1 and plan.index("partial_sum(sum", plan.index(") Expand\n")) > plan.index("partial_sum(amount")


def test_latest_rows_is_a_top_n_not_a_sort(spark, sf001):
    plan = _plan(spend.txn_latest_rows(spark, sf001))
    assert "TakeOrderedAndProject" in plan and "Sort " not in plan


def test_refreshed_cube_equals_a_full_build(spark, odd):
    path = tempfile.mkdtemp(prefix="cube-") + "/t"
    changed = spend.spend_cube_refresh(spark, odd, path=path)
    assert_same(spend.read_spend_cube(spark, f"{path}/version=2"), odd, spend.SPEND_CUBE_SQL)
    assert 0 < changed.filter("is_new").count() < changed.count() < spend.read_spend_cube(spark, f"{path}/version=2").count()


def test_refresh_shuffles_no_cell_without_late_facts(spark, sf001):
    from cubestat.operators import olap
    facts = spend.card_facts(spark, sf001)
    late = F.col("loaded_at") >= F.lit("2022-01-01").cast("timestamp_ntz")
    stored = spend.build_spend_cube(facts.filter(~late), tempfile.mkdtemp(prefix="cube-") + "/t")
    cube = olap.cube_measures(facts.filter(late), spend.SPEND_DIMS, "amount", suffix="_amount")
    plan = _plan(olap.refresh_cube(stored, cube, spend.SPEND_DIMS, suffix="_amount")).split("\n\n")[0]
    untouched = plan[plan.rindex("\n   +- "):]
    assert "Scan parquet" in untouched and "Exchange" not in untouched
