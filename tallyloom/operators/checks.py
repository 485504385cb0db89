"""Declared-constraint checks (not-null, primary key, maximum length) and column dependencies.

Spark neither enforces NOT NULL on files nor keys on Parquet tables, so a strict
load reads with the declared schema, runs these checks and only then replaces
the stored table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.session import saved


@dataclass(frozen=True)
class TableRules:
    """Declared rules of one table."""

    table_name: str
    not_null: Sequence[str] = ()
    primary_key: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)


def violating_keys(df: DataFrame, rules: TableRules) -> DataFrame:
    """The keys whose rows break a rule: table_name, rule, column_name, key_value, n_rows.

    ``n_rows`` counts the rows with the key that break the rule, for primary_key those
    beyond the first. Null keys form one group, which primary_key ignores. Summed over
    keys this is :func:`check_constraints`.
    """
    key = F.col(rules.primary_key[0])
    broken = [("not_null", c, F.col(c).isNull()) for c in rules.not_null]
    broken += [("max_length", c, F.length(c) > limit) for c, limit in rules.max_length.items()]
    broken.append(("primary_key", rules.primary_key[0], key.isNotNull()))
    found = [F.when(bad, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"))) for rule, c, bad in broken]
    counts = df.select(key.alias("key_value"), F.inline(F.array_compact(F.array(*found))))
    counts = counts.groupBy("rule", "column_name", "key_value").agg(F.count("*").alias("n"))
    beyond = F.col("n") - F.when(F.col("rule") == "primary_key", 1).otherwise(0)
    rows = counts.select(F.lit(rules.table_name).alias("table_name"), "rule", "column_name", "key_value", beyond.alias("n_rows"))
    return rows.where("n_rows > 0")


def check_constraints(df: DataFrame, rules: TableRules) -> DataFrame:
    """Violations per rule: table_name, rule, column_name, violations (zero included).

    not_null counts null rows; primary_key counts non-null rows minus distinct non-null
    values; max_length counts non-null values longer than the limit in code points.
    All counts come from one aggregation over the table.
    """
    metrics = []
    for c in rules.not_null:
        metrics.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c in rules.primary_key:
        metrics.append(("primary_key", c, F.count(c) - F.count_distinct(c)))
    for c, limit in rules.max_length.items():
        metrics.append(("max_length", c, F.count_if(F.length(c) > F.lit(limit))))
    agg = df.agg(*[m.cast("bigint").alias(f"m{i}") for i, (_, _, m) in enumerate(metrics)])
    entries = F.array(
        *[
            F.struct(
                F.lit(rules.table_name).alias("table_name"),
                F.lit(rule).alias("rule"),
                F.lit(c).alias("column_name"),
                F.col(f"m{i}").alias("violations"),
            )
            for i, (rule, c, _) in enumerate(metrics)
        ]
    )
    return agg.select(F.inline(entries))


def dependencies(df: DataFrame, columns: Sequence[str], share: float = 0.01) -> DataFrame:
    """Which columns determine which others: determinant (joined by commas), dependent, misfits.

    ``misfits`` is the least number of distinct rows to leave out so that all others alike
    in the determinant agree in the dependent column; at most ``share`` of all. Only smallest
    determinants are listed. They are tried by size, all of a size together, and none that
    holds a smaller one is tried again. Nulls equal each other.

    Where a further column splits the groups of a determinant into more, each added group
    costs a row or more. So groups are counted first, and misfits only where few are added.
    """
    rows = saved(df.select(*columns).distinct(), "distinct-rows")
    total, found, groups = rows.count(), [], {}

    def near(asked: list[tuple]) -> list[tuple]:
        """Questions that the groups counted so far leave open; a set has at least the groups of its parts."""
        return [
            (some, other) for some, other in asked
            if max((n for part, n in groups.items() if part <= {*some, other}), default=0) - groups.get(frozenset(some), total) <= share * total
        ]

    for size in range(1, len(columns) if total else 0):
        asked = [
            (some, other) for some in combinations(columns, size) for other in columns
            if other not in some and not any(set(less) <= set(some) and other == dependent for less, dependent, _ in found)
        ]
        for sets in (lambda some, other: frozenset(some), lambda some, other: frozenset({*some, other})):
            groups |= _group_counts(rows, columns, {sets(*question) for question in asked} - groups.keys())
            asked = near(asked)
        if asked:
            found += [(*asked[r.query], r.misfits) for r in _misfits(rows, asked).collect() if r.misfits <= share * total]
    listed = [(",".join(some), other, misfits) for some, other, misfits in found]
    return df.sparkSession.createDataFrame(listed, "determinant string, dependent string, misfits bigint")


def _hashes(columns: Sequence[str]) -> list[Column]:
    """128 bits that tell the values of ``columns`` apart, nulls included."""
    values = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit(1), *values).alias("h2")]


def _group_counts(rows: DataFrame, columns: Sequence[str], sets: set[frozenset]) -> dict[frozenset, int]:
    """The number of distinct values of each set of columns."""
    if not sets:
        return {}
    listed = [[c for c in columns if c in some] for some in sets]
    keys = [F.struct(F.lit(number).alias("query"), *_hashes(some)) for number, some in enumerate(listed)]
    counted = rows.select(F.inline(F.array(*keys))).distinct().groupBy("query").agg(F.count("*").alias("n"))
    return {frozenset(listed[r.query]): r.n for r in counted.collect()}


def _misfits(rows: DataFrame, asked: list[tuple]) -> DataFrame:
    """For each question (determinant, dependent) by number: query, misfits. One row each."""
    questions = [
        F.struct(F.lit(number).alias("query"), *_hashes(some), F.xxhash64(other, F.col(other).isNull()).alias("value"))
        for number, (some, other) in enumerate(asked)
    ]
    values = rows.select(F.inline(F.array(*questions))).groupBy("query", "h1", "h2", "value").agg(F.count("*").alias("n"))
    groups = values.groupBy("query", "h1", "h2").agg((F.sum("n") - F.max("n")).alias("misfits"))
    return groups.groupBy("query").agg(F.sum("misfits").alias("misfits"))


# Declared rules of the staff tables.
STAFF_RULES = TableRules(
    "staff",
    not_null=["empno", "ename", "job", "hiredate", "sal", "deptno"],
    primary_key=["empno"],
    max_length={"ename": 10, "job": 10},
)
DEPARTMENTS_RULES = TableRules(
    "departments",
    not_null=["deptno", "dname", "loc"],
    primary_key=["deptno"],
    max_length={"dname": 12, "loc": 10},
)
PAY_BANDS_RULES = TableRules(
    "pay_bands",
    not_null=["grade", "losal", "hisal"],
    primary_key=["grade"],
)
