"""Small hand-made inputs with known answers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.staff import DEPARTMENTS_SCHEMA, PAY_BANDS_SCHEMA, STAFF_SCHEMA

LINES_SCHEMA = "file_path string, line_no bigint, line string"


def corpus(spark: SparkSession) -> DataFrame:
    """Five short files; file a.txt delivers its second line twice."""
    rows = [
        ("a.txt", 1, "the cat sat"),
        ("a.txt", 2, "the cat ran"),
        ("a.txt", 2, "the cat ran"),
        ("b.txt", 1, "The  dog\tsat."),
        ("c.txt", 1, ""),
        ("e.txt", 1, "cat"),
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def edges(spark: SparkSession) -> DataFrame:
    rows = [("a", "b"), ("a", "c"), ("b", "c"), ("b", "d"), ("c", "a"), ("c", "d"), ("c", "e"), ("f", "a")]
    return spark.createDataFrame(rows, "src string, dst string")


def staff(spark: SparkSession) -> DataFrame:
    d = dt.date
    rows = [
        (1, "ROOT", "PRESIDENT", None, d(2001, 11, 1), 5000, 10),
        (2, "ADA", "MANAGER", 1, d(2001, 4, 1), 2900, 20),
        (3, "BO", "MANAGER", 1, d(2001, 5, 1), 2000, 30),
        (4, "FORD", "ANALYST", 2, d(2002, 1, 1), 3000, 20),
        (5, "CY", "ANALYST", 2, d(2002, 12, 31), 3000, 20),
        (6, "SMITH", "CLERK", 4, d(2000, 3, 1), 800, 20),
        (7, "SMITHSON", "CLERK", 5, d(2000, 3, 1), 1100, 20),
        (8, "DEE", "SALES", 3, d(2003, 2, 1), 2001, 30),
        (9, "ELI", "CLERK", 8, d(2003, 6, 1), 600, 30),
    ]
    return spark.createDataFrame(rows, STAFF_SCHEMA)


def departments(spark: SparkSession) -> DataFrame:
    rows = [(10, "FINANCE", "OSLO"), (20, "RESEARCH", "LIMA"), (30, "SALES", "OSLO"), (40, "OPS", "PERTH")]
    return spark.createDataFrame(rows, DEPARTMENTS_SCHEMA)


def pay_bands(spark: SparkSession) -> DataFrame:
    rows = [(1, 700, 1200), (2, 1201, 2000), (3, 2001, 3000), (4, 3000, 9999)]
    return spark.createDataFrame(rows, PAY_BANDS_SCHEMA)


def points(spark: SparkSession) -> DataFrame:
    rows = [(0, [0.0, 0.0]), (1, [0.0, 2.0]), (2, [10.0, 0.0]), (3, [10.0, 2.0]), (4, [5.0, 1.0])]
    return spark.createDataFrame(rows, "point_id bigint, coords array<double>")
