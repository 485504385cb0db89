"""Copied passages against a plain search, and against SQL over whole tables."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from tallyloom.operators import passages
from tallyloom.plans import text_jobs
from tallyloom.session import saved
from tests import fixtures
from tests.conftest import data_root
from tests.oracle import assert_same


def plain_passages(files: dict[str, list[str]], n: int) -> set[tuple]:
    """Each window's first place by looking through all files in order; then the runs."""
    first, trace = {}, defaultdict(dict)
    for path in sorted(files):
        for i in range(len(files[path]) - n + 1):
            window = tuple(files[path][i : i + n])
            if window in first:
                trace[path][i + 1] = first[window]
            first.setdefault(window, (path, i + 1))
    found = set()
    for path, places in trace.items():
        for pos, (source, at) in places.items():
            if places.get(pos - 1) == (source, at - 1):
                continue
            more = 0
            while places.get(pos + more + 1) == (source, at + more + 1):
                more += 1
            found.add((path, pos, n + more, source, at))
    return found


@pytest.mark.parametrize("n, chunk", [(1, 4), (3, 5), (4, 3), (6, 4096)])
def test_passages_equal_plain_search(spark, n, chunk):
    draw = random.Random(n)
    texts = {f"f{k}.txt": [draw.choice("abcdefgh") for _ in range(draw.randint(0, 60))] for k in range(6)}
    texts["f6.txt"] = texts["f3.txt"] + ["new"] + texts["f1.txt"][5:]  # copies of whole files
    texts["f7.txt"] = ["again"] * 50
    texts["f8.txt"] = []
    rows = []
    for path, toks in texts.items():
        line_no, at = 1, 0
        while at < len(toks):
            step = draw.choice((0, 1, 2, 7, 30))
            rows.append((path, line_no, " ".join(toks[at : at + step])))
            line_no, at = line_no + draw.choice((1, 2)), at + step
    rows += draw.sample(rows, 5)  # lines delivered twice
    rows.append(("f8.txt", 1, " \t "))
    found = passages.copied_passages(spark.createDataFrame(rows, fixtures.LINES_SCHEMA), n, chunk).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_passages(texts, n)
    if n == 3:  # every window that stands twice counts as frequent
        found = passages.copied_passages(spark.createDataFrame(rows, fixtures.LINES_SCHEMA), n, chunk, sample=1.0, frequent=2).collect()
        assert {tuple(r) for r in found} == plain_passages(texts, n)


def test_places_are_shuffled_once_without_paths(spark, monkeypatch):
    plans = []

    def keep(df, label):
        plans.append((label, df._jdf.queryExecution().executedPlan().toString()))
        return saved(df, label)

    monkeypatch.setattr(passages, "saved", keep)
    lines = spark.createDataFrame([("f", 1, "a b c d"), ("g", 1, "a b c d")], fixtures.LINES_SCHEMA)
    assert passages.copied_passages(lines, 3).count() == 1
    runs = [plan for label, plan in plans if label == "short-runs"]
    assert len(runs) == 1 and runs[0].count("Exchange hashpartitioning(h1") == 1


def test_no_lines_and_no_length(spark):
    none = spark.createDataFrame([], fixtures.LINES_SCHEMA)
    assert passages.copied_passages(none, 2).count() == 0
    with pytest.raises(ValueError):
        passages.copied_passages(none, 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_passages_equal_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    found = text_jobs.copied_passages(spark, data_dir)
    assert not found.isEmpty()
    assert_same(found, data_dir, text_jobs.COPIED_PASSAGES_SQL)
