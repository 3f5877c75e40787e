"""Relational jobs over employees (``emp``, ``dept``), test results
(``test_scores``) and heights (``people``): type coercion, joins, duplicate
reports and integrity checks that flag rows for quarantine.

Checks that a load must act on write their valid rows and their flagged rows
as two tables in one pass (``sources.tables.write_split``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubestat.functions.scalars import explode_chars, fill_nulls, split_decimal
from cubestat.operators import quality
from cubestat.operators.hierarchy import reachable
from cubestat.operators.relational import find_duplicates
from cubestat.operators.updates import equi_join
from cubestat.session import new_run_dir
from cubestat.sources.tables import read_table, write_split, write_table

TEST_COLS = ["student_name", "test_id", "test_name", "test_code", "test_score"]
# Test names a row may hold.
ALLOWED_TEST_NAMES = ["java", "c", "c++", "sql"]


# --- employees ----------------------------------------------------------------

def emp_conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Employee ids coerced from text to numbers; ``bad_id`` flags ids that
    are not whole numbers fitting a 64-bit integer."""
    emp = read_table(spark, folder, "emp")
    num = quality.whole_number(F.col("empid"))
    return emp.select("empid", num.alias("empid_num"), "empname",
                      num.isNull().alias("bad_id"))


EMP_CONFORM_TYPES_SQL = """
SELECT empid, CASE WHEN regexp_full_match(trim(empid), '[+-]?[0-9]+')
                   THEN try_cast(trim(empid) AS BIGINT) END AS empid_num,
       empname, empid_num IS NULL AS bad_id
FROM emp
"""


def emp_dept_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee with the name of its department (exact text match);
    employees with no or an unknown department are dropped."""
    emp = read_table(spark, folder, "emp").select("empid", "empname", "salary", "empdept")
    dept = read_table(spark, folder, "dept")
    joined = equi_join(emp, dept, emp["empdept"] == dept["deptid"])
    return joined.select("empid", "empname", "salary", "empdept", "deptname")


EMP_DEPT_JOIN_SQL = """
SELECT e.empid, e.empname, e.salary, e.empdept, d.deptname
FROM emp e JOIN dept d ON e.empdept = d.deptid
"""


def emp_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The name of each (id, name, department) group holding several rows."""
    emp = read_table(spark, folder, "emp")
    return find_duplicates(emp, ["empid", "empname", "empdept"], select=["empname"])


EMP_DUPLICATE_GROUPS_SQL = """
SELECT empname FROM emp GROUP BY empid, empname, empdept HAVING count(*) > 1
"""


def emp_salary_fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with a missing salary shown as 0.00."""
    return fill_nulls(read_table(spark, folder, "emp"), {"salary": 0})


EMP_SALARY_FILL_NULLS_SQL = """
SELECT empid, empname, coalesce(salary, 0)::DECIMAL(12,2) AS salary, empdept, managerid FROM emp
"""


def emp_view_check_option(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written through the view ``salary IS NOT NULL`` with check
    option: rows the view would not show are ``not_visible``."""
    emp = read_table(spark, folder, "emp").select("empid", "empname", "salary")
    return quality.check_view_option(emp, F.col("salary").isNotNull())


EMP_VIEW_CHECK_OPTION_SQL = """
SELECT empid, empname, salary,
       CASE WHEN NOT coalesce(salary IS NOT NULL, false) THEN 'not_visible' END AS violation
FROM emp
"""


def org_chart(emp: DataFrame) -> DataFrame:
    """``level`` below the top and people directly (``n_direct``) and altogether
    (``n_below``) under each employee id of ``emp`` (``empid``, ``managerid``).

    Ids are compared without outer blanks.  An id with a row that names no manager is
    at level 0; others take the fewest steps to such an id, NULL when no chain of
    managers ends at one.  Managers who are nobody's employee id lead nowhere."""
    rows = emp.select(F.trim("empid").alias("empid"), F.nullif(F.trim("managerid"), F.lit("")).alias("manager")).distinct()
    ids = rows.groupBy("empid").agg(F.max(F.col("manager").isNull()).alias("top"))
    known = rows.select(F.col("empid").alias("node"), F.col("manager").alias("above")) \
        .join(ids.select(F.col("empid").alias("above")), "above", "left_semi")
    chains = reachable(known)
    below = chains.groupBy(F.col("above").alias("empid")).agg(
        F.count_if(F.col("steps") == 1).alias("n_direct"), F.count(F.lit(1)).alias("n_below"))
    tops = ids.filter("top").select(F.col("empid").alias("above"))
    lowest = chains.join(tops, "above").groupBy(F.col("node").alias("empid")).agg(F.min("steps").alias("to_top"))
    none = F.lit(0).cast("long")
    return ids.join(below, "empid", "left").join(lowest, "empid", "left").select(
        "empid", F.when(F.col("top"), 0).otherwise(F.col("to_top")).alias("level"),
        F.coalesce("n_direct", none).alias("n_direct"), F.coalesce("n_below", none).alias("n_below"))


def emp_org_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee id's level below the top and the people under it."""
    return org_chart(read_table(spark, folder, "emp"))


# --- test scores --------------------------------------------------------------

def test_scores_primary_key_check(spark: SparkSession, folder: str,
                                  path: str | None = None) -> DataFrame:
    """Flag rows whose ``test_id`` is missing or repeated; load the valid rows
    into the target table and the flagged rows into quarantine.  Returns all
    rows with their violation, read back from the two tables."""
    scores = read_table(spark, folder, "test_scores")
    checked = quality.check_primary_key(scores, ["test_id"])
    path = path or new_run_dir(spark, "test_scores_pk")
    valid, flagged = write_split(checked, path, F.col("violation").isNull(),
                                 names=("loaded", "quarantine"))
    return valid.unionByName(flagged)


TEST_SCORES_PRIMARY_KEY_CHECK_SQL = """
SELECT s.*, CASE WHEN test_id IS NULL THEN 'null_key'
                 WHEN count(*) OVER (PARTITION BY test_id) > 1 THEN 'duplicate_key' END AS violation
FROM test_scores s
"""


def test_scores_unique_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rows whose (student, test name) pair occurs more than once."""
    scores = read_table(spark, folder, "test_scores")
    return quality.check_unique(scores, ["student_name", "test_name"])


TEST_SCORES_UNIQUE_CHECK_SQL = """
SELECT s.*, CASE WHEN NOT (student_name IS NULL AND test_name IS NULL)
                  AND count(*) OVER (PARTITION BY student_name, test_name) > 1
                 THEN 'duplicate' END AS violation
FROM test_scores s
"""


def test_name_check_constraint(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rows whose test name is not one of the allowed names (exact text);
    a NULL name passes."""
    scores = read_table(spark, folder, "test_scores")
    return quality.check_constraint(scores, F.col("test_name").isin(ALLOWED_TEST_NAMES))


TEST_NAME_CHECK_CONSTRAINT_SQL = """
SELECT s.*, CASE WHEN NOT coalesce(test_name IN ('java', 'c', 'c++', 'sql'), true)
                 THEN 'check_failed' END AS violation
FROM test_scores s
"""


def test_scores_conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Scores coerced to ``decimal(5,0)``, with flags for unreadable scores
    and names or codes longer than declared."""
    scores = read_table(spark, folder, "test_scores")
    conformed = quality.conform_types(
        scores, numbers={"test_score": ("score", 5, 0)},
        lengths={"student_name": 20, "test_name": 20, "test_code": 16})
    return conformed.select(*TEST_COLS, "score", "score_bad",
                            (F.col("student_name_too_long") | F.col("test_name_too_long")).alias("name_too_long"),
                            F.col("test_code_too_long").alias("code_too_long"))


TEST_SCORES_CONFORM_TYPES_SQL = """
SELECT s.*,
       CASE WHEN regexp_full_match(trim(test_score), '[+-]?[0-9]{1,5}')
            THEN CAST(trim(test_score) AS DECIMAL(5,0)) END AS score,
       test_score IS NOT NULL AND score IS NULL AS score_bad,
       coalesce(length(student_name) > 20, false) OR coalesce(length(test_name) > 20, false) AS name_too_long,
       coalesce(length(test_code) > 16, false) AS code_too_long
FROM test_scores s
"""


def test_scores_load(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load test scores into their declared table and quarantine the rows that
    break a rule.  All rules are checked together, so a row shows every violation;
    ``{path}/loaded`` holds the declared columns alone, with the score as a number.
    Returns all rows with their violations."""
    scores = read_table(spark, folder, "test_scores")
    conformed = quality.conform_types(
        quality.count_key(scores, ["test_id"], "n_same_id"), numbers={"test_score": ("score", 5, 0)},
        lengths={"student_name": 20, "test_name": 20, "test_code": 16})
    checked = conformed.select(*TEST_COLS, "score", quality.violations({
        "null_key": F.col("test_id").isNull(),
        "duplicate_key": F.col("n_same_id") > 1,
        "bad_test_name": ~F.col("test_name").isin(ALLOWED_TEST_NAMES),
        "too_long": F.col("student_name_too_long") | F.col("test_name_too_long") | F.col("test_code_too_long"),
        "bad_score": F.col("score_bad"),
    }).alias("violations"))
    path = path or new_run_dir(spark, "test_scores")
    loadable, refused = write_split(checked, f"{path}/checked", F.size("violations") == 0, names=("loadable", "quarantine"))
    write_table(loadable.select(*TEST_COLS[:-1], F.col("score").alias("test_score")), f"{path}/loaded")
    return loadable.unionByName(refused)


TEST_SCORES_LOAD_SQL = """
SELECT s.*,
       CASE WHEN regexp_full_match(trim(test_score), '[+-]?[0-9]{1,5}')
            THEN CAST(trim(test_score) AS DECIMAL(5,0)) END AS score,
       list_filter([CASE WHEN test_id IS NULL THEN 'null_key' END,
                    CASE WHEN test_id IS NOT NULL AND count(*) OVER (PARTITION BY test_id) > 1 THEN 'duplicate_key' END,
                    CASE WHEN test_name NOT IN ('java', 'c', 'c++', 'sql') THEN 'bad_test_name' END,
                    CASE WHEN length(student_name) > 20 OR length(test_name) > 20 OR length(test_code) > 16 THEN 'too_long' END,
                    CASE WHEN test_score IS NOT NULL AND score IS NULL THEN 'bad_score' END],
                   lambda v: v IS NOT NULL) AS violations
FROM test_scores s
"""


def test_scores_assign_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate keys from 101 in the order test code, student, id, name,
    score."""
    scores = read_table(spark, folder, "test_scores")
    order = ["test_code", "student_name", "test_id", "test_name", "test_score"]
    return quality.assign_sequence(scores, order, start=101)


TEST_SCORES_ASSIGN_SEQUENCE_SQL = """
SELECT CAST(100 + row_number() OVER (ORDER BY test_code NULLS FIRST, student_name NULLS FIRST,
            test_id NULLS FIRST, test_name NULLS FIRST, test_score NULLS FIRST) AS BIGINT) AS seq,
       student_name, test_id, test_name, test_code, test_score
FROM test_scores
"""


# --- people -------------------------------------------------------------------

def people_split_height(spark: SparkSession, folder: str) -> DataFrame:
    """Heights written as feet.inches split into whole feet and inches; a
    missing height counts as 0."""
    people = read_table(spark, folder, "people")
    feet, inches = split_decimal(F.coalesce(F.col("height"), F.lit(0).cast("decimal(4,2)")))
    return people.select("ename", "height", feet.alias("feet"), inches.alias("inches"))


PEOPLE_SPLIT_HEIGHT_SQL = """
SELECT ename, height, CAST(trunc(coalesce(height, 0)) AS INTEGER) AS feet,
       coalesce(CAST(nullif(regexp_extract(CAST(coalesce(height, 0) AS VARCHAR),
                                           '\\.([0-9]*[1-9])', 1), '') AS INTEGER), 0) AS inches
FROM people
"""


def name_explode_chars(spark: SparkSession, folder: str) -> DataFrame:
    """One row per character of each name, with its 1-based position."""
    people = read_table(spark, folder, "people").select("ename")
    return explode_chars(people, "ename").select("ename", F.col("pos").cast("int"), "ch")


NAME_EXPLODE_CHARS_SQL = """
SELECT ename, CAST(pos AS INTEGER) AS pos, substring(ename, pos, 1) AS ch
FROM (SELECT ename, unnest(range(1, length(ename) + 1)) AS pos FROM people)
"""
