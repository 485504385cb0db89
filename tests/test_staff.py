"""Staff jobs: golden values on a small company, join strategies, checks and DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import checks, relational
from tallyloom.operators.joins import range_join
from tallyloom.plans import staff_jobs
from tests import fixtures
from tests.oracle import assert_same


@pytest.fixture()
def company(spark):
    return fixtures.staff(spark), fixtures.departments(spark), fixtures.pay_bands(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_prefix_and_earliest(company):
    s, _, _ = company
    assert [r["ename"] for r in relational.by_prefix(s, "SMITH", "hiredate").orderBy("ename").collect()] == [
        "SMITH", "SMITHSON"]
    assert [tuple(r) for r in relational.by_prefix(s, "FORD", "job").collect()] == [("FORD", "ANALYST")]
    first = relational.earliest_hire(s).first()
    assert (first["empno"], first["ename"]) == (6, "SMITH")


def test_headcounts_and_means(company):
    s, d, _ = company
    assert rows(relational.headcount_by(s, d, "dname")) == [("FINANCE", 1), ("RESEARCH", 5), ("SALES", 3)]
    assert rows(relational.headcount_by(s, d, "loc")) == [("LIMA", 5), ("OSLO", 4)]
    assert rows(relational.avg_salary_by_city(s, d)) == [("LIMA", 2160.0), ("OSLO", 2400.25)]


def test_top_earners_keep_ties(company):
    s, d, _ = company
    assert rows(relational.top_earners_by_dept(s, d)) == [
        ("FINANCE", "ROOT", 5000), ("RESEARCH", "CY", 3000), ("RESEARCH", "FORD", 3000), ("SALES", "DEE", 2001)]


def test_second_level_reports(company):
    s, _, _ = company
    assert rows(relational.second_level_reports(s)) == [(2, "ADA", 2)]
    assert rows(relational.second_level_reports(s, min_count=1)) == [(2, "ADA", 2), (3, "BO", 1)]


def test_hires_by_year(company):
    s, _, _ = company
    assert rows(relational.hires_by_year(s)) == [(2000, 2), (2001, 3), (2002, 2), (2003, 2)]


@pytest.mark.parametrize("bucket_width", [500, 1_000_000])
def test_pay_grade_for_any_bucket_width(spark, company, bucket_width):
    s, _, b = company
    paid = s.select("empno", "ename", "sal")
    got = range_join(paid, "sal", b, "losal", "hisal", bucket_width=bucket_width).select("empno", "grade")
    assert rows(got) == [(1, 4), (2, 3), (3, 2), (4, 3), (4, 4), (5, 3), (5, 4), (6, 1), (7, 1), (8, 3)]
    anti = range_join(paid, "sal", b, "losal", "hisal", how="left_anti", bucket_width=bucket_width)
    assert [r["empno"] for r in anti.collect()] == [9]


def test_pay_grade_histogram_has_every_band(company):
    s, _, b = company
    assert rows(relational.pay_grade_histogram(s, b)) == [(1, 2), (2, 1), (3, 4), (4, 3)]


def test_constraint_checks(spark, company):
    s, _, _ = company
    # Made-up damage: a repeated empno, a null job and an 11-character name.
    broken = s.unionByName(s.where("empno = 2")).withColumn(
        "job", F.when(F.col("empno") == 3, None).otherwise(F.col("job"))
    ).withColumn("ename", F.when(F.col("empno") == 4, F.lit("ELEVENCHARS")).otherwise(F.col("ename")))
    report = {(r["rule"], r["column_name"]): r["violations"] for r in
              checks.check_constraints(broken, checks.STAFF_RULES).collect()}
    assert report[("primary_key", "empno")] == 1
    assert report[("not_null", "job")] == 1
    assert report[("max_length", "ename")] == 1
    assert sum(report.values()) == 3
    assert len(report) == 9


def test_load_staff_tables_replaces_only_clean(spark, sf001):
    spark.createDataFrame([(1,)], "marker int").write.mode("overwrite").saveAsTable("t_staff")
    result = {r["table_name"]: r for r in staff_jobs.load_staff_tables(spark, sf001, table_prefix="t_").collect()}
    assert result["staff"]["violations"] > 0 and not result["staff"]["replaced"]
    assert spark.table("t_staff").columns == ["marker"]
    assert result["pay_bands"]["replaced"] == (result["pay_bands"]["violations"] == 0)
    if result["pay_bands"]["replaced"]:
        assert spark.table("t_pay_bands").count() == result["pay_bands"]["rows_read"]


SQL_CASES = [(n[:-4].lower(), getattr(staff_jobs, n)) for n in dir(staff_jobs)
             if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_staff_jobs_match_duckdb_sql(spark, sf001, odd_dir, name, sql):
    for data_dir in (sf001, odd_dir):
        assert_same(getattr(staff_jobs, name)(spark, data_dir), data_dir, sql)
