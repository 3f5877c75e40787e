"""Product, staff, vendor and places jobs against their SQL statements."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest

from cubestat.plans import places, products, staff, vendors
from tests.oracle import assert_same

CASES = [
    (products.product_cube_count, products.PRODUCT_CUBE_COUNT_SQL),
    (products.product_price_pivot, products.PRODUCT_PRICE_PIVOT_SQL),
    (products.product_cube_four_dims, products.PRODUCT_CUBE_FOUR_DIMS_SQL),
    (products.product_batch_intersect, products.PRODUCT_BATCH_INTERSECT_SQL),
    (products.price_formula_rmse, products.PRICE_FORMULA_RMSE_SQL),
    (staff.emp_conform_types, staff.EMP_CONFORM_TYPES_SQL),
    (staff.emp_dept_join, staff.EMP_DEPT_JOIN_SQL),
    (staff.emp_duplicate_groups, staff.EMP_DUPLICATE_GROUPS_SQL),
    (staff.emp_salary_fill_nulls, staff.EMP_SALARY_FILL_NULLS_SQL),
    (staff.emp_view_check_option, staff.EMP_VIEW_CHECK_OPTION_SQL),
    (staff.test_scores_primary_key_check, staff.TEST_SCORES_PRIMARY_KEY_CHECK_SQL),
    (staff.test_scores_unique_check, staff.TEST_SCORES_UNIQUE_CHECK_SQL),
    (staff.test_name_check_constraint, staff.TEST_NAME_CHECK_CONSTRAINT_SQL),
    (staff.test_scores_conform_types, staff.TEST_SCORES_CONFORM_TYPES_SQL),
    (staff.test_scores_load, staff.TEST_SCORES_LOAD_SQL),
    (vendors.vendor_master_build, vendors.VENDOR_MASTER_BUILD_SQL),
    (staff.test_scores_assign_sequence, staff.TEST_SCORES_ASSIGN_SEQUENCE_SQL),
    (staff.people_split_height, staff.PEOPLE_SPLIT_HEIGHT_SQL),
    (staff.name_explode_chars, staff.NAME_EXPLODE_CHARS_SQL),
    (places.location_update_from_join, places.LOCATION_UPDATE_FROM_JOIN_SQL),
    (places.location_merge_update, places.LOCATION_UPDATE_FROM_JOIN_SQL),
    (places.location_update_from_lookup, places.LOCATION_UPDATE_FROM_LOOKUP_SQL),
    (places.weather_delete_rows, places.WEATHER_DELETE_ROWS_SQL),
    (places.weather_fahrenheit_view, places.WEATHER_FAHRENHEIT_VIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_merge_refuses_key_before_reading(spark):
    # The folder does not exist: the refusal must come before any read.
    with pytest.raises(ValueError):
        places.location_merge_update(spark, "/nonexistent/folder", {"locid": "s.locid"})


def test_product_cube_members(spark, odd):
    assert_same(products.product_cube_members(spark, odd), odd, products.PRODUCT_CUBE_MEMBERS_SQL)


def test_scores_land_in_one_table_each(spark, odd):
    path = tempfile.mkdtemp(prefix="scores-") + "/t"
    rows = staff.test_scores_load(spark, odd, path)
    loaded = spark.read.parquet(f"{path}/loaded")
    assert loaded.columns == staff.TEST_COLS and dict(loaded.dtypes)["test_score"] == "decimal(5,0)"
    assert loaded.count() == rows.filter("size(violations) = 0").count() == loaded.select("test_id").dropna().distinct().count()
    assert spark.read.parquet(f"{path}/checked").filter("outcome = 'quarantine'").count() == rows.filter("size(violations) > 0").count()


def test_every_stored_spelling_has_its_vendor(spark, odd):
    path = tempfile.mkdtemp(prefix="vendors-") + "/t"
    master = {r["vendor_key"]: r["n_spellings"] for r in vendors.vendor_master_build(spark, odd, path).collect()}
    spellings = defaultdict(int)
    for r in spark.read.parquet(f"{path}/spellings").collect():
        assert r["vendor_key"] == r["vendor"].strip(" ").lower()
        spellings[r["vendor_key"]] += 1
    assert spellings == master


def test_org_chart_matches_a_search_from_every_employee(spark, odd):
    rows = [(r["empid"].strip(" "), (r["managerid"] or "").strip(" ")) for r in spark.read.parquet(f"{odd}/emp.parquet").collect()]
    # Made up for the test: a chain, a loop, two managers with one above both, a manager who is no employee.
    rows += [(f"c{i}", f"c{i + 1}") for i in range(70)] + [("c70", ""), ("l1", "l2"), ("l2", "l3"), ("l3", "l1"), ("l4", "l1"),
                                                          ("m", "m1"), ("m", "m2"), ("m1", "top"), ("m2", "top"), ("top", ""), ("x", "nobody"), ("me", "me")]
    managers, direct, tops = defaultdict(set), defaultdict(set), set()
    for employee, manager in rows:
        managers[employee] |= {manager} - {""}
        tops |= set() if manager else {employee}
    below, level = defaultdict(int), {}
    for employee in managers:
        seen, now, steps = {employee}, {employee}, 0
        while now:
            if now & tops:
                level.setdefault(employee, steps)
            now, steps = {m for e in now for m in managers[e] if m in managers} - seen, steps + 1
            seen |= now
            for m in now:
                below[m] += 1
                if steps == 1:
                    direct[m].add(employee)
    chart = staff.org_chart(spark.createDataFrame(rows, "empid string, managerid string"))
    assert {tuple(r) for r in chart.collect()} == {(e, level.get(e), len(direct[e]), below[e]) for e in managers}
