"""Jobs over the staff, departments and pay_bands tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import checks, relational
from tallyloom.session import saved
from tallyloom.sources import staff as staff_src


def hire_date_by_prefix(spark: SparkSession, data_dir: str, prefix: str = "SMITH") -> DataFrame:
    """Hire date of every row whose name starts with ``prefix`` (case-sensitive): ename, hiredate."""
    return relational.by_prefix(staff_src.staff(spark, data_dir), prefix, "hiredate")


def job_by_prefix(spark: SparkSession, data_dir: str, prefix: str = "FORD") -> DataFrame:
    """Job of every row whose name starts with ``prefix`` (case-sensitive): ename, job."""
    return relational.by_prefix(staff_src.staff(spark, data_dir), prefix, "job")


def earliest_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hire by date, ties to the smaller empno then name: empno, ename, hiredate."""
    return relational.earliest_hire(staff_src.staff(spark, data_dir))


def headcount_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff-department pairs per department name: dname, cnt."""
    return relational.headcount_by(staff_src.staff(spark, data_dir), staff_src.departments(spark, data_dir), "dname")


def headcount_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff-department pairs per department city: loc, cnt."""
    return relational.headcount_by(staff_src.staff(spark, data_dir), staff_src.departments(spark, data_dir), "loc")


def avg_salary_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean salary over each city's staff-department pairs: loc, avg_sal."""
    return relational.avg_salary_by_city(staff_src.staff(spark, data_dir), staff_src.departments(spark, data_dir))


def approx_median_salary_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median salary per department city (rank error 1e-4): loc, median_sal."""
    return relational.approx_median_salary_by_city(
        staff_src.staff(spark, data_dir), staff_src.departments(spark, data_dir)
    )


def top_earners_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-paid staff of each department, ties kept: dname, ename, maxsal."""
    return relational.top_earners_by_dept(staff_src.staff(spark, data_dir), staff_src.departments(spark, data_dir))


def second_level_reports(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Managers with at least ``min_count`` staff exactly two levels below them."""
    return relational.second_level_reports(staff_src.staff(spark, data_dir), "MANAGER", min_count)


def second_level_reports_min1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The "at least one" reading: every manager with a second-level report."""
    return second_level_reports(spark, data_dir, min_count=1)


def hires_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows per calendar year of hire: hireyear, cnt."""
    return relational.hires_by_year(staff_src.staff(spark, data_dir))


def pay_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pay band holding each salary, bounds inclusive: empno, ename, grade."""
    return relational.pay_grade(staff_src.staff(spark, data_dir), staff_src.pay_bands(spark, data_dir))


def pay_grade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows per pay band, empty bands included: grade, n_staff."""
    return relational.pay_grade_histogram(staff_src.staff(spark, data_dir), staff_src.pay_bands(spark, data_dir))


def unbanded_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff whose salary falls in no band: empno, ename, sal."""
    return relational.unbanded_staff(staff_src.staff(spark, data_dir), staff_src.pay_bands(spark, data_dir))


def dept_pay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and salary range and mean per department number."""
    return relational.dept_pay_summary(staff_src.staff(spark, data_dir))


def direct_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct reports per referenced manager number and whether it exists: mgr, n_reports, known."""
    return relational.direct_report_counts(staff_src.staff(spark, data_dir))


def staff_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee numbers on several rows, with how many distinct versions: empno, n_rows, n_versions."""
    return relational.staff_duplicate_keys(staff_src.staff(spark, data_dir))


_RULES = [
    ("staff", staff_src.staff, checks.STAFF_RULES),
    ("departments", staff_src.departments, checks.DEPARTMENTS_RULES),
    ("pay_bands", staff_src.pay_bands, checks.PAY_BANDS_RULES),
]


def table_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every declared rule of the three tables, zero included."""
    reports = [checks.check_constraints(read(spark, data_dir), rules) for _, read, rules in _RULES]
    return reduce(DataFrame.unionByName, reports)


def staff_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff columns that determine others, up to 1% faulty rows: determinant, dependent, misfits."""
    columns = ["empno", "ename", "job", "mgr", "hiredate", "sal", "deptno"]
    return checks.dependencies(staff_src.staff(spark, data_dir), columns)


def load_staff_tables(spark: SparkSession, data_dir: str, table_prefix: str = "") -> DataFrame:
    """Strict load: read typed, check, and replace each named table only when clean.

    A table with any violation leaves the previously stored table untouched.
    Returns table_name, rows_read, violations, replaced.
    """
    results = []
    for name, read, rules in _RULES:
        df = read(spark, data_dir)
        report = checks.check_constraints(df, rules).agg(F.sum("violations").alias("v"))
        stats = df.agg(F.count(F.lit(1)).alias("rows_read")).join(report, how="inner")
        row = stats.first()
        rows_read, violations = int(row["rows_read"]), int(row["v"] or 0)
        replaced = violations == 0
        if replaced:
            staff_src.replace_table(df, f"{table_prefix}{name}")
        results.append((name, rows_read, violations, replaced))
    return spark.createDataFrame(
        results, "table_name string, rows_read bigint, violations bigint, replaced boolean"
    )


def load_staff_files(spark: SparkSession, files: dict[str, tuple[str, str]], table_prefix: str = "loaded_") -> DataFrame:
    """Load staff tables from delimited files; a table is replaced only if its file breaks no rule.

    ``files`` maps a table name to the file's path and its mark for nulls. A value that
    does not fit its column's type fails the job. Returns the keys that block a load:
    table_name, rule, column_name, key_value, n_rows.
    """
    blocking = []
    for name, _, rules in _RULES:
        if name in files:
            path, null_marker = files[name]
            df = staff_src.load_table(spark, path, staff_src.SCHEMAS[name], null_marker)
            blocking.append(saved(checks.violating_keys(df, rules), "violations"))
            if blocking[-1].isEmpty():
                staff_src.replace_table(df, f"{table_prefix}{name}")
    return reduce(DataFrame.unionByName, blocking)


def org_reports_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone who works below each manager, at any depth: mgr, n_below, n_levels."""
    return relational.reports_all_levels(staff_src.staff(spark, data_dir))


# DuckDB SQL stating the results over views ``staff``, ``departments`` and ``pay_bands``.
HIRE_DATE_BY_PREFIX_SQL = "SELECT ename, hiredate FROM staff WHERE starts_with(ename, 'SMITH')"

JOB_BY_PREFIX_SQL = "SELECT ename, job FROM staff WHERE starts_with(ename, 'FORD')"

EARLIEST_HIRE_SQL = """
SELECT empno, ename, hiredate FROM staff WHERE hiredate IS NOT NULL
ORDER BY hiredate, empno, ename NULLS LAST LIMIT 1"""

HEADCOUNT_BY_DEPT_SQL = """
SELECT d.dname, count(*) AS cnt FROM staff s JOIN departments d ON s.deptno = d.deptno GROUP BY d.dname"""

HEADCOUNT_BY_CITY_SQL = """
SELECT d.loc, count(*) AS cnt FROM staff s JOIN departments d ON s.deptno = d.deptno GROUP BY d.loc"""

AVG_SALARY_BY_CITY_SQL = """
SELECT d.loc, avg(s.sal) AS avg_sal FROM staff s JOIN departments d ON s.deptno = d.deptno GROUP BY d.loc"""

TOP_EARNERS_BY_DEPT_SQL = """
WITH pairs AS (SELECT DISTINCT deptno, dname FROM departments),
mx AS (SELECT deptno, max(sal) AS maxsal FROM staff WHERE sal IS NOT NULL GROUP BY deptno)
SELECT p.dname, s.ename, mx.maxsal
FROM pairs p JOIN mx ON p.deptno = mx.deptno JOIN staff s ON s.deptno = mx.deptno AND s.sal = mx.maxsal"""

_SECOND_LEVEL_SQL = """
SELECT a.empno AS m_no, a.ename AS m_name, count(*) AS subordinates_of_subordinates
FROM staff a JOIN staff b ON b.mgr = a.empno JOIN staff e ON e.mgr = b.empno
WHERE starts_with(a.job, 'MANAGER')
GROUP BY a.empno, a.ename HAVING count(*) >= {min_count}"""

SECOND_LEVEL_REPORTS_SQL = _SECOND_LEVEL_SQL.format(min_count=2)

SECOND_LEVEL_REPORTS_MIN1_SQL = _SECOND_LEVEL_SQL.format(min_count=1)

HIRES_BY_YEAR_SQL = "SELECT CAST(year(hiredate) AS INT) AS hireyear, count(*) AS cnt FROM staff GROUP BY 1"

PAY_GRADE_SQL = """
SELECT s.empno, s.ename, b.grade FROM staff s JOIN pay_bands b ON s.sal BETWEEN b.losal AND b.hisal"""

PAY_GRADE_HISTOGRAM_SQL = """
SELECT b.grade, count(s.sal) AS n_staff
FROM pay_bands b LEFT JOIN staff s ON s.sal BETWEEN b.losal AND b.hisal GROUP BY b.grade"""

UNBANDED_STAFF_SQL = """
SELECT empno, ename, sal FROM staff s WHERE sal IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM pay_bands b WHERE s.sal BETWEEN b.losal AND b.hisal)"""

DEPT_PAY_SUMMARY_SQL = """
SELECT deptno, count(*) AS n_staff, count(sal) AS n_paid, min(sal) AS min_sal, max(sal) AS max_sal,
       avg(sal) AS avg_sal FROM staff GROUP BY deptno"""

DIRECT_REPORT_COUNTS_SQL = """
SELECT mgr, count(*) AS n_reports, mgr IN (SELECT empno FROM staff) AS known
FROM staff WHERE mgr IS NOT NULL GROUP BY mgr"""

STAFF_DUPLICATE_KEYS_SQL = """
SELECT empno, count(*) AS n_rows,
       count(DISTINCT (ename, job, mgr, hiredate, sal, deptno)) AS n_versions
FROM staff GROUP BY empno HAVING count(*) >= 2"""

TABLE_CONSTRAINT_REPORT_SQL = """
SELECT 'staff' AS table_name, 'not_null' AS rule, c AS column_name, CAST(v AS BIGINT) AS violations FROM (
  SELECT 'empno' AS c, count(*) FILTER (WHERE empno IS NULL) AS v FROM staff
  UNION ALL SELECT 'ename', count(*) FILTER (WHERE ename IS NULL) FROM staff
  UNION ALL SELECT 'job', count(*) FILTER (WHERE job IS NULL) FROM staff
  UNION ALL SELECT 'hiredate', count(*) FILTER (WHERE hiredate IS NULL) FROM staff
  UNION ALL SELECT 'sal', count(*) FILTER (WHERE sal IS NULL) FROM staff
  UNION ALL SELECT 'deptno', count(*) FILTER (WHERE deptno IS NULL) FROM staff)
UNION ALL SELECT 'staff', 'primary_key', 'empno', count(empno) - count(DISTINCT empno) FROM staff
UNION ALL SELECT 'staff', 'max_length', 'ename', count(*) FILTER (WHERE length(ename) > 10) FROM staff
UNION ALL SELECT 'staff', 'max_length', 'job', count(*) FILTER (WHERE length(job) > 10) FROM staff
UNION ALL SELECT 'departments', 'not_null', 'deptno', count(*) FILTER (WHERE deptno IS NULL) FROM departments
UNION ALL SELECT 'departments', 'not_null', 'dname', count(*) FILTER (WHERE dname IS NULL) FROM departments
UNION ALL SELECT 'departments', 'not_null', 'loc', count(*) FILTER (WHERE loc IS NULL) FROM departments
UNION ALL SELECT 'departments', 'primary_key', 'deptno', count(deptno) - count(DISTINCT deptno) FROM departments
UNION ALL SELECT 'departments', 'max_length', 'dname', count(*) FILTER (WHERE length(dname) > 12) FROM departments
UNION ALL SELECT 'departments', 'max_length', 'loc', count(*) FILTER (WHERE length(loc) > 10) FROM departments
UNION ALL SELECT 'pay_bands', 'not_null', 'grade', count(*) FILTER (WHERE grade IS NULL) FROM pay_bands
UNION ALL SELECT 'pay_bands', 'not_null', 'losal', count(*) FILTER (WHERE losal IS NULL) FROM pay_bands
UNION ALL SELECT 'pay_bands', 'not_null', 'hisal', count(*) FILTER (WHERE hisal IS NULL) FROM pay_bands
UNION ALL SELECT 'pay_bands', 'primary_key', 'grade', count(grade) - count(DISTINCT grade) FROM pay_bands"""


ORG_REPORTS_ALL_LEVELS_SQL = """
WITH RECURSIVE direct AS (SELECT DISTINCT mgr, empno FROM staff WHERE mgr IS NOT NULL AND empno IS NOT NULL),
chain(mgr, empno, depth) AS (
  SELECT mgr, empno, 1 FROM direct
  UNION SELECT c.mgr, d.empno, depth + 1 FROM chain c JOIN direct d ON d.mgr = c.empno WHERE depth < 20),
shortest AS (SELECT mgr, empno, min(depth) AS depth FROM chain WHERE mgr <> empno GROUP BY mgr, empno)
SELECT m.mgr, count(s.empno) AS n_below, CAST(coalesce(max(s.depth), 0) AS INT) AS n_levels
FROM (SELECT DISTINCT mgr FROM staff WHERE mgr IS NOT NULL) m LEFT JOIN shortest s ON s.mgr = m.mgr GROUP BY m.mgr"""
