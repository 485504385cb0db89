"""Staff analytics over staff (empno, ename, job, mgr, hiredate, sal, deptno),
departments (deptno, dname, loc) and pay bands (grade, losal, hisal).

Tables are taken as they are: repeated staff rows count again, a staff row that
matches two department rows counts twice, and nulls never match in a join. Staff
is aggregated per department before it meets the department table wherever the
result allows it, so a department holding a large share of staff is one row per
task by the time it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import broadcast_if_small, range_join
from tallyloom.operators.routes import hop_distances


def by_prefix(staff: DataFrame, prefix: str, column: str) -> DataFrame:
    """Rows whose ename starts with ``prefix`` exactly (case-sensitive): ename, column."""
    return staff.where(F.col("ename").startswith(prefix)).select("ename", column)


def earliest_hire(staff: DataFrame) -> DataFrame:
    """The row with the smallest hiredate; ties to the smaller empno, then ename."""
    dated = staff.where(F.col("hiredate").isNotNull()).select("empno", "ename", "hiredate")
    return dated.orderBy(F.asc("hiredate"), F.asc("empno"), F.asc_nulls_last("ename")).limit(1)


def _dept_side(departments: DataFrame, *cols: str) -> DataFrame:
    side, _ = broadcast_if_small(departments.where(F.col("deptno").isNotNull()).select("deptno", *cols))
    return side


def _per_dept(staff: DataFrame) -> DataFrame:
    return staff.where(F.col("deptno").isNotNull()).groupBy("deptno").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("sal").cast("bigint").alias("sal_sum"),
        F.count("sal").alias("sal_n"),
    )


def headcount_by(staff: DataFrame, departments: DataFrame, key: str, out: str | None = None) -> DataFrame:
    """Staff-department pairs per department ``key`` (dname or loc): key, cnt."""
    joined = _per_dept(staff).join(_dept_side(departments, key), "deptno")
    return joined.groupBy(F.col(key).alias(out or key)).agg(F.sum("n").cast("bigint").alias("cnt"))


def avg_salary_by_city(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Mean salary over the staff-department pairs of each city: loc, avg_sal."""
    joined = _per_dept(staff).join(_dept_side(departments, "loc"), "deptno")
    agg = joined.groupBy("loc").agg(F.sum("sal_sum").alias("s"), F.sum("sal_n").alias("c"))
    return agg.select("loc", F.try_divide(F.col("s").cast("double"), F.col("c").cast("double")).alias("avg_sal"))


def approx_median_salary_by_city(staff: DataFrame, departments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median salary of each city's pairs, within 1/accuracy in rank: loc, median_sal."""
    pairs = staff.where(F.col("sal").isNotNull() & F.col("deptno").isNotNull()).select("deptno", "sal")
    joined = pairs.join(_dept_side(departments, "loc"), "deptno")
    return joined.groupBy("loc").agg(
        F.percentile_approx("sal", 0.5, accuracy).cast("int").alias("median_sal")
    )


def top_earners_by_dept(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Best-paid staff of each (deptno, dname), ties kept: dname, ename, maxsal.

    The rank filter becomes a partial group limit ahead of the shuffle, so a large
    department sends only its current top rows from each task.
    """
    paid = staff.where(F.col("sal").isNotNull() & F.col("deptno").isNotNull()).select("deptno", "ename", "sal")
    w = Window.partitionBy("deptno").orderBy(F.desc("sal"))
    top = paid.withColumn("r", F.rank().over(w)).where(F.col("r") == 1)
    names = departments.where(F.col("deptno").isNotNull()).select("deptno", "dname").distinct()
    names, _ = broadcast_if_small(names)
    return top.join(names, "deptno").select("dname", "ename", F.col("sal").alias("maxsal"))


def second_level_reports(staff: DataFrame, job_prefix: str = "MANAGER", min_count: int = 2) -> DataFrame:
    """Managers with at least ``min_count`` staff exactly two levels below.

    Counts every combination of rows A, B, E with B.mgr = A.empno and E.mgr = B.empno,
    where A's job starts with ``job_prefix``; grouped by (A.empno, A.ename). Each level
    is counted before it is joined, so no row triple is ever built.
    """
    reports = staff.where(F.col("mgr").isNotNull())
    under_b = reports.groupBy(F.col("mgr").alias("b_no")).agg(F.count(F.lit(1)).alias("n_e"))
    under_a = (
        reports.select(F.col("empno").alias("b_no"), F.col("mgr").alias("a_no"))
        .join(under_b, "b_no")
        .groupBy("a_no")
        .agg(F.sum("n_e").alias("n_be"))
    )
    managers = staff.where(F.col("job").startswith(job_prefix)).select("empno", "ename")
    return (
        managers.join(under_a, F.col("empno") == F.col("a_no"))
        .groupBy(F.col("empno").alias("m_no"), F.col("ename").alias("m_name"))
        .agg(F.sum("n_be").cast("bigint").alias("subordinates_of_subordinates"))
        .where(F.col("subordinates_of_subordinates") >= min_count)
    )


def hires_by_year(staff: DataFrame) -> DataFrame:
    """Rows per calendar year of hire: hireyear, cnt (null dates form one row)."""
    return staff.groupBy(F.year("hiredate").cast("int").alias("hireyear")).agg(F.count(F.lit(1)).alias("cnt"))


def _bands(pay_bands: DataFrame) -> DataFrame:
    return pay_bands.where(F.col("losal").isNotNull() & F.col("hisal").isNotNull()).select("grade", "losal", "hisal")


def pay_grade(staff: DataFrame, pay_bands: DataFrame) -> DataFrame:
    """Every band holding each salary, bounds inclusive: empno, ename, grade."""
    paid = staff.where(F.col("sal").isNotNull()).select("empno", "ename", "sal")
    return range_join(paid, "sal", _bands(pay_bands), "losal", "hisal").select("empno", "ename", "grade")


def pay_grade_histogram(staff: DataFrame, pay_bands: DataFrame) -> DataFrame:
    """Staff rows per pay band, zero included: grade, n_staff.

    Staff is first reduced to one row per distinct salary.
    """
    per_sal = staff.where(F.col("sal").isNotNull()).groupBy("sal").agg(F.count(F.lit(1)).alias("n"))
    matched = range_join(per_sal, "sal", _bands(pay_bands), "losal", "hisal")
    per_grade = matched.groupBy("grade").agg(F.sum("n").alias("n_staff"))
    return per_grade.join(pay_bands.select("grade"), "grade", "right").select(
        "grade", F.coalesce("n_staff", F.lit(0)).cast("bigint").alias("n_staff")
    )


def unbanded_staff(staff: DataFrame, pay_bands: DataFrame) -> DataFrame:
    """Staff rows with a salary in no band: empno, ename, sal."""
    paid = staff.where(F.col("sal").isNotNull()).select("empno", "ename", "sal")
    return range_join(paid, "sal", _bands(pay_bands), "losal", "hisal", how="left_anti")


def dept_pay_summary(staff: DataFrame) -> DataFrame:
    """Per deptno (null is a group): deptno, n_staff, n_paid, min_sal, max_sal, avg_sal."""
    return staff.groupBy("deptno").agg(
        F.count(F.lit(1)).alias("n_staff"),
        F.count("sal").alias("n_paid"),
        F.min("sal").alias("min_sal"),
        F.max("sal").alias("max_sal"),
        F.avg(F.col("sal").cast("double")).alias("avg_sal"),
    )


def direct_report_counts(staff: DataFrame) -> DataFrame:
    """Rows per non-null mgr and whether that manager exists: mgr, n_reports, known.

    One aggregation over managers and employee numbers together, no join.
    """
    as_mgr = staff.where(F.col("mgr").isNotNull()).select(
        F.col("mgr").alias("id"), F.lit(1).alias("is_report"), F.lit(False).alias("is_emp")
    )
    as_emp = staff.select(F.col("empno").alias("id"), F.lit(0).alias("is_report"), F.lit(True).alias("is_emp"))
    agg = as_mgr.unionByName(as_emp).groupBy("id").agg(
        F.sum("is_report").cast("bigint").alias("n_reports"), F.bool_or("is_emp").alias("known")
    )
    return agg.where(F.col("n_reports") > 0).select(F.col("id").alias("mgr"), "n_reports", "known")


def staff_duplicate_keys(staff: DataFrame) -> DataFrame:
    """Employee numbers on two or more rows: empno, n_rows, n_versions.

    Versions are distinct full rows, nulls comparing equal, as grouping treats them.
    """
    cols = ["empno", "ename", "job", "mgr", "hiredate", "sal", "deptno"]
    versions = staff.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("empno")
        .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


def reports_all_levels(staff: DataFrame) -> DataFrame:
    """Distinct employees below each manager by chains of reports: mgr, n_below, n_levels.

    ``n_levels`` is the longest of the shortest chains. Nobody counts below themselves,
    also where chains run in a circle.
    """
    managers = staff.where("mgr is not null").select("mgr").distinct()
    reports = staff.select(F.col("mgr").alias("src"), F.col("empno").alias("dst"))
    return hop_distances(reports, managers).groupBy(F.col("origin").alias("mgr")).agg(
        F.count_if(F.col("hops") > 0).alias("n_below"), F.max("hops").alias("n_levels")
    )
