"""Operators on small hand-made tables with known answers.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from decimal import Decimal

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cubestat.functions.dates import format_dmy_long, parse_date, parse_dmy
from cubestat.functions.scalars import explode_chars, linear_convert, split_decimal
from cubestat.operators.hierarchy import reachable
from cubestat.operators import (features, metrics, olap, ordering, quality, relational,
                                stats, updates)
from cubestat.sources import csv, tables


def close(a, b, tol=1e-6):
    return a is not None and b is not None and abs(a - b) <= tol


# --- cubes ------------------------------------------------------------------

@pytest.fixture()
def txns(spark):
    rows = [(100, "01-Jan-2020", "North", 10.0), (100, "02-Jan-2020", "North", 30.0),
            (100, None, "North", 5.0), (100, "02-Jan-2020", "South", None),
            (200, "01-Jan-2020", "North", 7.0)]
    df = spark.createDataFrame(rows, "cifid long, tran_date string, vendor string, amount double")
    return df.withColumn("txn_date", parse_dmy("tran_date")).drop("tran_date")


def test_cube_slice_tells_null_from_rolled_up(spark, txns):
    dims = ["cifid", "txn_date", "vendor"]
    cube = olap.cube_measures(txns, dims, "amount", suffix="_amount")
    cell = olap.cube_slice(cube, dims, {"cifid": 100, "vendor": "North"}, ["txn_date"]).collect()
    assert len(cell) == 1
    assert (cell[0]["sum_amount"], cell[0]["count_amount"], cell[0]["max_amount"],
            cell[0]["min_amount"]) == (45.0, 3, 30.0, 5.0)
    null_date = cube.filter("cifid = 100 AND vendor = 'North' AND txn_date IS NULL").collect()
    assert sorted(r["sum_amount"] for r in null_date) == [5.0, 45.0]
    grand = cube.filter("grouping_id = 7").first()
    assert (grand["sum_amount"], grand["count_amount"]) == (52.0, 4)
    south = olap.cube_slice(cube, dims, {"cifid": 100, "vendor": "South"}, ["txn_date"]).first()
    assert south["count_amount"] == 0 and south["sum_amount"] is None


def test_cube_members_equal_filtered_cube(spark, txns):
    dims = ["cifid", "txn_date", "vendor"]
    full = olap.cube_count(txns, dims).filter("cifid = 100 AND grouping_id < 4") \
        .select(*dims, "grouping_id")
    members = olap.cube_members(txns, dims, {"cifid": 100})
    assert sorted(map(repr, full.collect())) == sorted(map(repr, members.collect()))


def test_pivot_and_rollup_pivot(spark, txns):
    df = txns.withColumn("day", F.dayofmonth("txn_date"))
    p = {r["vendor"]: r for r in olap.pivot_count(df, ["vendor"], "day", [1, 2]).collect()}
    assert (p["North"]["n_1"], p["North"]["n_2"]) == (2, 1)
    assert (p["South"]["n_1"], p["South"]["n_2"]) == (0, 1)
    r = olap.rollup_pivot_sum(df, "vendor", "day", [1, 2], "amount", all_flag="all").collect()
    total = [x for x in r if x["all"]][0]
    assert (total["sum_1"], total["sum_2"], total["sum_all"]) == (17.0, 30.0, 52.0)


def test_group_count_sum_by_year(spark):
    rows = [(1, "A", 2005, 20), (2, "B", 2005, 33), (3, "C", 2005, 30), (4, "D", 2006, 27),
            (5, "E", 2008, 30), (6, "F", 2008, 29)]
    df = spark.createDataFrame(rows, "batchid long, batchname string, year long, n long")
    got = {r["year"]: (r["n_rows"], r["total"]) for r in
           olap.group_count_sum(df, ["year"], "n").collect()}
    assert got == {2005: (3, 83), 2006: (1, 27), 2008: (2, 59)}


# --- statistics ----------------------------------------------------------------

def test_column_summary(spark):
    df = spark.createDataFrame([(1.0, 10.0, 100.0), (2.0, 20.0, 200.0), (3.0, 30.0, 300.0)],
                               "a double, b double, c double")
    got = {r["column_name"]: r for r in stats.column_summary(df, ["a", "b", "c"]).collect()}
    assert [got[c]["mean"] for c in "abc"] == [2.0, 20.0, 200.0]
    assert [got[c]["variance"] for c in "abc"] == [1.0, 100.0, 10000.0]
    assert [got[c]["num_nonzeros"] for c in "abc"] == [3, 3, 3]


def test_pearson_pair_and_matrix(spark):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 3.0, 3.0, 5.0], [11.0, 22.0, 33.0, 33.0, 555.0])),
                               "x double, y double")
    assert close(stats.pearson_pair(df, "x", "y").first()["r"], 0.850029)
    m = spark.createDataFrame([(1.0, 10.0, 100.0), (2.0, 20.0, 200.0), (5.0, 33.0, 366.0)],
                              "a double, b double, c double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in stats.pearson_matrix(m, ["a", "b", "c"]).collect()}
    assert close(r[("a", "b")], 0.978883) and close(r[("a", "c")], 0.990390)
    assert close(r[("b", "c")], 0.997748) and r[("c", "b")] == r[("b", "c")] and r[("a", "a")] == 1.0


def test_pearson_and_spearman_with_constant_column(spark):
    rows = [(1.0, 0.0, 0.0, -2.0), (4.0, 5.0, 0.0, 3.0), (6.0, 7.0, 0.0, 8.0), (9.0, 0.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "c0 double, c1 double, c2 double, c3 double")
    cols = ["c0", "c1", "c2", "c3"]
    p = {(x["col_a"], x["col_b"]): x["r"] for x in stats.pearson_matrix(df, cols).collect()}
    s = {(x["col_a"], x["col_b"]): x["r"] for x in stats.spearman_matrix(df, cols).collect()}
    assert close(p[("c0", "c1")], 0.055641) and close(p[("c0", "c3")], 0.400471)
    assert close(p[("c1", "c3")], 0.913596)
    assert close(s[("c0", "c1")], 0.105409) and close(s[("c0", "c3")], 0.4)
    assert close(s[("c1", "c3")], 0.948683)
    assert p[("c0", "c2")] is None and s[("c2", "c3")] is None and s[("c2", "c2")] == 1.0


def test_chisq_goodness_of_fit_weighted(spark):
    df = spark.createDataFrame([(i, w) for i, w in enumerate([0.1, 0.15, 0.2, 0.3, 0.25])],
                               "cat int, w double")
    r = stats.chisq_goodness_of_fit(df, "cat", weight="w").first()
    assert close(r["statistic"], 0.125) and r["df"] == 4 and close(r["p_value"], 0.998126)
    e = stats.chisq_goodness_of_fit(df, "cat", weight="w",
                                    expected={i: 1.0 for i in range(5)}).first()
    assert close(e["statistic"], 0.125)


def test_chisq_independence_from_matrix(spark):
    cells = [(i, j, float(v)) for i, row in enumerate([(1, 2), (3, 4), (5, 6)])
             for j, v in enumerate(row)]
    df = spark.createDataFrame(cells, "a int, b int, w double")
    r = stats.chisq_independence(df, "a", "b", weight="w").first()
    assert close(r["statistic"], 0.141414) and r["df"] == 2 and close(r["p_value"], 0.931735)


def test_chisq_features(spark):
    rows = [(1.0, 1.0, 0.0, 3.0), (1.0, 1.0, 2.0, 0.0), (-1.0, -1.0, 0.0, -0.5)]
    df = spark.createDataFrame(rows, "label double, f0 double, f1 double, f2 double")
    got = {r["feature"]: r for r in stats.chisq_features(df, ["f0", "f1", "f2"], "label").collect()}
    assert [got[f]["df"] for f in ("f0", "f1", "f2")] == [1, 1, 2]
    assert close(got["f0"]["statistic"], 3.0) and close(got["f1"]["statistic"], 0.75)
    assert close(got["f2"]["statistic"], 3.0)
    assert close(got["f0"]["p_value"], 0.083265) and close(got["f1"]["p_value"], 0.386476)
    assert close(got["f2"]["p_value"], 0.223130)
    rows = [(0.0, 0.5, 10.0), (0.0, 1.5, 20.0), (1.0, 1.5, 30.0), (0.0, 3.5, 30.0),
            (0.0, 3.5, 40.0), (1.0, 3.5, 40.0)]
    df = spark.createDataFrame(rows, "label double, f0 double, f1 double")
    got = {r["feature"]: r for r in stats.chisq_features(df, ["f0", "f1"], "label").collect()}
    assert close(got["f0"]["statistic"], 0.75) and got["f0"]["df"] == 2
    assert close(got["f1"]["statistic"], 1.5) and got["f1"]["df"] == 3
    assert close(got["f0"]["p_value"], 0.687289) and close(got["f1"]["p_value"], 0.682270)


def test_auc_and_rmse(spark):
    rows = [(0.1, 0.0), (0.4, 1.0), (0.35, 0.0), (0.8, 1.0), (0.4, 0.0)]
    df = spark.createDataFrame(rows, "s double, y double")
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert close(metrics.area_under_roc(df, "s", F.col("y") == 1.0).first()["auc"], brute)
    one_class = df.filter("y = 1.0")
    assert metrics.area_under_roc(one_class, "s", F.col("y") == 1.0).first()["auc"] is None
    r = metrics.regression_rmse(df, "s", "y").first()
    assert r["n"] == 5 and close(r["rmse"], math.sqrt(sum((s - y) ** 2 for s, y in rows) / 5))


# --- ordering and sampling -------------------------------------------------------

def test_assign_sequence_matches_row_number(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/orders.parquet").select("o_orderkey", "o_custkey")
    doubled = orders.unionByName(orders.limit(300))
    got = ordering.assign_sequence(doubled, ["o_custkey"], start=101, buckets=5)
    rows = got.collect()
    assert sorted(r["seq"] for r in rows) == list(range(101, 101 + doubled.count()))
    ordered = sorted(rows, key=lambda r: r["seq"])
    keys = [(r["o_custkey"], r["o_orderkey"]) for r in ordered]
    assert keys == sorted(keys)


def test_assign_sequence_splits_huge_groups(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SEQUENCE_CHUNK", 7)
    df = spark.createDataFrame([("a",)] * 30 + [("b",)] * 3, "k string")
    rows = ordering.assign_sequence(df, ["k"], start=1, buckets=4).collect()
    assert sorted(r["seq"] for r in rows) == list(range(1, 34))
    assert all(r["k"] == "a" for r in rows if r["seq"] <= 30)


# --- relational and updates ---------------------------------------------------

def test_subtract_keeps_surviving_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(1,), (None,)], "x int")
    assert sorted(r["x"] for r in relational.subtract_rows(a, b).collect()) == [2, 2]


def test_intersect_and_top(spark):
    a = spark.createDataFrame([("ann", 80, "pass"), ("bob", 20, "fail"), ("cy", 90, "pass")],
                              "name string, score long, result string")
    b = a.filter("result = 'pass'").unionByName(a.filter("result = 'pass'"))
    assert relational.intersect_rows(a, b).count() == 2
    top = relational.top_by_metric(a, "score", k=2, tiebreak=["name"], rank_col="rank").collect()
    assert [(r["rank"], r["name"]) for r in sorted(top, key=lambda r: r["rank"])] == \
        [(1, "cy"), (2, "ann")]


def test_find_duplicates(spark):
    # Made-up employees; id 102 appears twice with the same name.
    rows = [(101, "Asha", 10), (102, "Ravi", 20), (102, "Ravi", 20), (103, "Mei", 10)]
    df = spark.createDataFrame(rows, "empid long, empname string, deptno long")
    got = relational.find_duplicates(df, ["empid", "empname", "deptno"], select=["empname"])
    assert [r["empname"] for r in got.collect()] == ["Ravi"]


@pytest.fixture()
def locations(spark):
    master = spark.createDataFrame([(60001, "India"), (60002, "Japan"), (60003, None)],
                                   "locid long, country string")
    alt = spark.createDataFrame([(60001, None), (60002, None), (60003, "Peru"), (70000, "Chile")],
                                "locid long, country string")
    return alt, master


def test_updates_tell_join_from_lookup(spark, locations):
    alt, master = locations
    j = dict(updates.update_from_join(alt, master, ["locid"], ["country"]).collect())
    m = dict(updates.merge_update(alt, master, ["locid"], {"country": "s.country"}).collect())
    lk = dict(updates.update_from_lookup(alt, master, ["locid"], "country").collect())
    assert j == m == {60001: "India", 60002: "Japan", 60003: None, 70000: "Chile"}
    assert lk == {60001: "India", 60002: "Japan", 60003: None, 70000: None}


def test_merge_refuses_key_assignment(spark, locations):
    alt, master = locations
    with pytest.raises(ValueError):
        updates.merge_update(alt, master, ["locid"], {"locid": "s.locid"})


def test_update_fails_on_two_source_rows(spark, locations):
    alt, master = locations
    twice = master.unionByName(master.filter("locid = 60002"))
    with pytest.raises(Exception):
        updates.update_from_join(alt, twice, ["locid"], ["country"]).collect()
    # A duplicated source key nobody matches is harmless.
    spare = master.unionByName(spark.createDataFrame([(1, "X"), (1, "Y")], master.schema))
    assert updates.update_from_join(alt, spare, ["locid"], ["country"]).count() == 4


def test_delete_and_snapshots(spark):
    df = spark.createDataFrame([(27.0,), (30.0,), (None,)], "t double")
    assert updates.delete_rows(df, "t > 28").count() == 2
    empty = updates.delete_rows(df)
    assert empty.count() == 0 and empty.schema == df.schema
    root = tempfile.mkdtemp(prefix="snap-")
    v1, _ = tables.write_next_version(df, f"{root}/t")
    v2, snap = tables.write_next_version(updates.delete_rows(df, "t IS NULL"), f"{root}/t")
    assert (v1, v2) == (1, 2) and snap.count() == 2
    assert tables.read_version(spark, f"{root}/t").count() == 2


# --- checks ----------------------------------------------------------------------

def test_checks(spark):
    rows = [(101, "java"), (102, "plsql"), (103, None), (103, "c"), (None, "sql")]
    df = spark.createDataFrame(rows, "tcode long, tname string")
    ck = {(r["tcode"], r["tname"]): r["violation"] for r in
          quality.check_constraint(df, F.col("tname").isin("java", "c", "c++", "sql")).collect()}
    assert ck[(102, "plsql")] == "check_failed" and ck[(103, None)] is None
    pk = [r["violation"] for r in quality.check_primary_key(df, ["tcode"]).orderBy("tname").collect()]
    assert sorted(v or "" for v in pk) == ["", "", "duplicate_key", "duplicate_key", "null_key"]
    seq = quality.assign_sequence(df.limit(2), ["tcode"], start=101)
    assert sorted(r["seq"] for r in seq.collect()) == [101, 102]


def test_unique_check_ignores_key_order(spark):
    rows = [(1, "a"), (1, "a"), (None, None), (None, None), (None, "b"), (None, "b")]
    df = spark.createDataFrame(rows, "pid long, pname string")
    one = sorted(map(repr, quality.check_unique(df, ["pid", "pname"]).collect()))
    two = sorted(map(repr, quality.check_unique(df, ["pname", "pid"]).collect()))
    assert one == two
    flags = [r["violation"] for r in quality.check_unique(df, ["pid", "pname"]).collect()
             if r["pid"] is None and r["pname"] is None]
    assert flags == [None, None]


# --- scalars, dates, text --------------------------------------------------------

def test_scalars(spark):
    df = spark.createDataFrame([(Decimal(h),) if h else (None,) for h in
                                ["6", "5.7", "5.6", "5.11", None, "5.9", "5.10"]],
                               "h decimal(4,2)")
    feet, inches = split_decimal(F.coalesce("h", F.lit(0).cast("decimal(4,2)")))
    got = [(r[0], r[1]) for r in df.select(feet, inches).collect()]
    assert got == [(6, 0), (5, 7), (5, 6), (5, 11), (0, 0), (5, 9), (5, 1)]
    t = spark.createDataFrame([(Decimal("27.0"),), (Decimal("30.0"),)], "c decimal(5,1)")
    out = t.select(linear_convert(F.col("c"), 9, 5, 32).alias("f"),
                   linear_convert(F.col("c"), 9, 5, 32, 0).alias("r")).collect()
    assert [(float(r["f"]), float(r["r"])) for r in out] == [(80.6, 81.0), (86.0, 86.0)]
    chars = explode_chars(spark.createDataFrame([("HELLO",), ("",), (None,)], "s string"), "s")
    assert [r["ch"] for r in chars.orderBy("pos").collect()] == list("HELLO")


def test_dates(spark):
    df = spark.createDataFrame([("02/12/2017",)], "s string")
    d = df.select(parse_date("s", "dd/MM/yyyy").alias("d")).first()["d"]
    assert d == dt.date(2017, 12, 2)
    txt = df.select(format_dmy_long(parse_date("s", "dd/MM/yyyy"))).first()[0]
    assert txt == "02-DECEMBER -2017"
    checks = {"05-Mar-2020": dt.date(2020, 3, 5), " 05-MAR-2020 ": dt.date(2020, 3, 5),
              "5-Mar-2020": None, "31-Feb-2020": None, "2020-03-05": None}
    df = spark.createDataFrame([(k,) for k in checks], "s string")
    got = {r["s"]: r["d"] for r in df.select("s", parse_dmy("s").alias("d")).collect()}
    assert got == checks


def test_tokens_and_idf(spark):
    rows = [(0, "Hi I heard about Spark"), (1, "I wish Java could use case classes"),
            (2, "Logistic regression models are neat")]
    df = features.tokenize_docs(spark.createDataFrame(rows, "id long, text string"))
    assert [len(r["tokens"]) for r in df.orderBy("id").collect()] == [5, 7, 5]
    tfidf = features.tf_idf(df, "id", "tokens").collect()
    assert len({r["term"] for r in tfidf}) == 16
    idf = {r["term"]: r["idf"] for r in tfidf}
    assert close(idf["i"], 0.287682) and close(idf["spark"], 0.693147)
    same = features.tokenize_docs(spark.createDataFrame([(0, "Ab cd "), (1, "ab CD")],
                                                        "id long, text string"))
    a, b = [r["tokens"] for r in same.orderBy("id").collect()]
    assert a == b == ["ab", "cd"]


def test_feature_extractor_round_trip(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (0, 4.0, 5.0)], "y int, a double, b double")
    stage = features.FeatureExtractor(inputCols=["a", "b"], labelCol="y")
    model = Pipeline(stages=[stage]).fit(df)
    path = tempfile.mkdtemp(prefix="fx-") + "/m"
    model.save(path)
    out = PipelineModel.load(path).transform(df)
    assert out.columns == ["label", "features"]
    assert [list(r["features"]) for r in out.collect()] == [[2.0, 3.0], [4.0, 5.0]]


def test_hashing_tf_vector_parts(spark):
    df = spark.createDataFrame([(1, ["a", "b", "a"])], "id long, tokens array<string>")
    long = features.hashing_tf_long(df, "id", "tokens", 20).collect()
    assert sum(r["tf"] for r in long) == 3.0
    dense = spark.createDataFrame([(Vectors.dense([0.0, 2.0]),)], ["v"])
    parts = dense.select(features.vector_parts("v").alias("p")).first()["p"]
    assert parts["type"] == 1 and list(parts["values"]) == [0.0, 2.0]


def test_csv_round_trip(spark, odd):
    # Made up for the test: texts that a CSV file could take for something else.
    texts = ["", None, " ", "\\N", "NULL", "x,y", 'q"uote', '"', '""', "back\\slash", '\\"', "line\nbreak", "cr\rx", "crlf\r\ny", " lead ", "#c", "é"]
    rows = spark.createDataFrame([(i, t, 1.5 if i % 2 else None, t) for i, t in enumerate(texts)], "i long, a string, n double, b string")
    for table in (rows, spark.read.parquet(f"{odd}/card_txns.parquet")):
        for header, scan in ((True, csv.csv_scan), (False, csv.csv_scan_headerless)):
            folder = tempfile.mkdtemp(prefix="csv-") + "/t"
            csv.csv_write(table, folder, header=header)
            assert sorted(map(repr, scan(spark, folder, table.schema).collect())) == sorted(map(repr, table.collect()))


def test_csv_dates(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/t.csv", "w") as fh:
        fh.write("Cifid,TranDate,Vendor,Amount\n100,05-MAR-2020,North,10.0\n100,xx,North,2\n")
    df = csv.csv_scan_dates(spark, f"{folder}/t.csv",
                            "Cifid int, TranDate date, Vendor string, Amount double")
    got = [r["TranDate"] for r in df.collect()]
    assert got == [dt.date(2020, 3, 5), None]


def test_paths_match_a_search_from_every_node(spark):
    # A chain, a loop with a tail, a node with two ways up, a loop of one, repeats and NULLs.
    edges = [(i, i + 1) for i in range(40)] + [(50, 51), (51, 52), (52, 50), (53, 50), (60, 61), (60, 62), (61, 63), (62, 64), (64, 63),
                                              (70, 70), (60, 61), (None, 1), (1, None)]
    above = {}
    for node, up in edges:
        above.setdefault(node, set()).add(up)
    expected = set()
    for node in above.keys() - {None}:
        reached, level, steps = {node}, {node}, 0
        while level:
            steps += 1
            level = {u for n in level for u in above.get(n, ()) if u is not None} - reached
            reached |= level
            expected |= {(node, u, steps) for u in level}
    found = reachable(spark.createDataFrame(edges, "node long, above long")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


# --- sources and views -----------------------------------------------------------

def test_libsvm_scan(spark):
    folder = tempfile.mkdtemp(prefix="svm-")
    with open(f"{folder}/p.txt", "w") as fh:
        fh.write("1 1:0.5 3:2\n0 2:1\n")
    from cubestat.sources.libsvm import libsvm_scan
    rows = libsvm_scan(spark, f"{folder}/p.txt", 4).orderBy("label").collect()
    assert [r["label"] for r in rows] == [0.0, 1.0]
    assert rows[1]["features"].toArray().tolist() == [0.5, 0.0, 2.0, 0.0]


def test_views_and_appends(spark):
    df = spark.createDataFrame([(1, 27.0), (2, None)], "id long, temp_c double")
    view = relational.derived_view(df, "temps_f", ["id", "temp_c * 9 / 5 + 32 AS temp_f"],
                                   where="temp_c IS NOT NULL")
    assert spark.sql("SELECT temp_f FROM temps_f").first()[0] == 80.6 and view.count() == 1
    with tables.cached_view(df, "temps_cached") as cached:
        assert spark.catalog.isCached("temps_cached") and cached.count() == 2
    assert not spark.catalog.isCached("temps_cached") and spark.table("temps_cached").count() == 2
    path = tempfile.mkdtemp(prefix="append-") + "/t"
    tables.table_append(df, path)
    assert tables.table_append(df, path).count() == 4
    mapped = features.map_rows(df, ["id * 2 AS id2", F.col("temp_c").isNull().alias("gap")])
    assert [tuple(r) for r in mapped.orderBy("id2").collect()] == [(2, False), (4, True)]
    renamed = relational.rename_columns(df, {"temp_c": "Temp C"})
    assert renamed.columns == ["id", "Temp C"]
    assert relational.filter_not_null(df, ["temp_c"]).count() == 1


def test_sparse_encode_columns(spark):
    df = spark.createDataFrame([(0.0, True, 2.0), (5.0, False, None), (3.0, True, 0.0)],
                               "n double, f boolean, c double")
    rows = df.select(*features.sparse_encode(F.col("n"), F.col("f"), F.col("c"), 3)).collect()
    assert [(r["size"], list(r["indices"]), list(r["values"])) for r in rows] == [
        (5, [1, 4], [1.0, 1.0]), (5, [0], [5.0]), (5, [0, 1, 2], [3.0, 1.0, 1.0])]


def test_union_batches_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([("x", 1), ("y", None)], "v string, k int")
    got = [(r["k"], r["v"]) for r in relational.union_batches(a, b).collect()]
    assert sorted(got, key=repr) == sorted([(1, "x"), (1, "x"), (1, "x"), (None, "y")], key=repr)


def test_goodness_of_fit_on_empty_input(spark):
    df = spark.createDataFrame([], "weekday int")
    r = stats.chisq_goodness_of_fit(df, "weekday", categories=list(range(1, 8))).first()
    assert r["n"] == 0 and r["df"] == 6 and r["statistic"] is None


def test_column_profile(spark):
    df = spark.createDataFrame([("a", 0.0), ("A ", -0.0), ("", float("nan")), (None, None), ("a", 2.0)], "t string, x double")
    got = {r["column_name"]: r for r in stats.column_profile(df, ["t", "x"]).collect()}
    assert tuple(got["t"])[1:] == (5, 1, 3, None, None)
    assert tuple(got["x"])[1:5] == (5, 1, 3, 0.0) and got["x"]["max_value"] != got["x"]["max_value"]
