"""Typed loads of the staff tables and replacement of named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyloom.sources.tables import read_table

# Declared column types of the staff tables.
STAFF_SCHEMA = T.StructType(
    [
        T.StructField("empno", T.LongType()),
        T.StructField("ename", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("mgr", T.LongType()),
        T.StructField("hiredate", T.DateType()),
        T.StructField("sal", T.IntegerType()),
        T.StructField("deptno", T.LongType()),
    ]
)
DEPARTMENTS_SCHEMA = T.StructType(
    [
        T.StructField("deptno", T.LongType()),
        T.StructField("dname", T.StringType()),
        T.StructField("loc", T.StringType()),
    ]
)
PAY_BANDS_SCHEMA = T.StructType(
    [
        T.StructField("grade", T.LongType()),
        T.StructField("losal", T.IntegerType()),
        T.StructField("hisal", T.IntegerType()),
    ]
)
SCHEMAS = {"staff": STAFF_SCHEMA, "departments": DEPARTMENTS_SCHEMA, "pay_bands": PAY_BANDS_SCHEMA}


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff", STAFF_SCHEMA)


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments", DEPARTMENTS_SCHEMA)


def pay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pay_bands", PAY_BANDS_SCHEMA)


def load_table(spark: SparkSession, path: str, schema: T.StructType, null_marker: str = "") -> DataFrame:
    """Typed, header-less, tab-delimited load; a value of the wrong type fails the job."""
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "false")
        .option("nullValue", null_marker)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def replace_table(df: DataFrame, name: str) -> None:
    """Replace the named catalog table with ``df`` so SQL can query it."""
    df.write.mode("overwrite").saveAsTable(name)
