"""Spelling, next words, the word index and column dependencies against plain versions of them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallyloom.operators import checks, spelling
from tallyloom.plans import staff_jobs, text_jobs
from tests.oracle import assert_same, duckdb_result


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_corrections_equal_brute_force(spark):
    draw = random.Random(6)
    letters = "abcé漢"
    bases = ["".join(draw.choices(letters, k=n)) for n in (4, 5, 6, 6, 7, 8, 12, 18, 19, 20, 21, 22, 23, 40, 300)]
    counts = {word: draw.choice((10, 200, 3000)) for word in bases}
    for _ in range(350):  # made-up misspellings, and misspellings of these
        word = list(draw.choice(list(counts)))
        for _ in range(draw.randint(1, 3)):
            at = draw.randrange(len(word) + 1)
            word[at : at + draw.randint(0, 1)] = draw.choices(letters, k=draw.randint(0, 1))
        if word:
            counts.setdefault("".join(word), draw.choice((1, 1, 2, 20, 200)))

    def correction(word):
        near = [(edits(word, w), -n, w) for w, n in counts.items() if n >= 10 * counts[word] and abs(len(w) - len(word)) < 3]
        near = [c for c in near if c[0] <= 2]
        return min(near)[2] if near and len(word) >= 6 else None

    form = {}
    for word in counts:
        form[word] = word
        while (onward := correction(form[word])) is not None:
            form[word] = onward
    total = Counter()
    for word, n in counts.items():
        total[form[word]] += n
    assert sum(form[w] != w for w in counts) > 50
    found = spelling.corrected_counts(spark.createDataFrame(list(counts.items()), "word string, cnt bigint")).collect()
    assert sorted(tuple(r) for r in found) == sorted((w, n, form[w], total[form[w]]) for w, n in counts.items())


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_next_words_equal_their_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(text_jobs.next_word_model(spark, data_dir), data_dir, text_jobs.NEXT_WORD_MODEL_SQL)


def test_index_equals_its_sql(spark, odd_dir):
    found = text_jobs.inverted_index(spark, odd_dir)
    expected = duckdb_result(odd_dir, text_jobs.INVERTED_INDEX_SQL)
    rows = {(r.word, r.file_path, r.cnt, tuple(r.line_nos)) for r in found.collect()}
    assert rows == {(w, f, n, tuple(lines)) for w, f, n, lines in expected.itertuples(index=False)}


def test_shortened_forms_are_never_broadcast(spark, tmp_path):
    words = [(f"word{k:04}", 10 ** (k % 3)) for k in range(300)]  # made-up words
    spark.createDataFrame(words, "word string, cnt bigint").write.parquet(f"{tmp_path}/counts")
    found = spelling.corrections(spark.read.parquet(f"{tmp_path}/counts"))
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def brute_dependencies(rows, columns, share=0.01):
    rows, found = set(rows), []
    for size in range(1, len(columns)):
        for some in combinations(range(len(columns)), size):
            for y in set(range(len(columns))) - set(some):
                if any(set(less) <= set(some) and y == other for less, other, _ in found):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[i] for i in some)][row[y]] += 1
                misfits = sum(sum(g.values()) - max(g.values()) for g in groups.values())
                if misfits <= share * len(rows):
                    found.append((some, y, misfits))
    return {(",".join(columns[i] for i in some), columns[y], n) for some, y, n in found}


def test_dependencies_equal_brute_force(spark, odd_dir):
    draw = random.Random(3)
    rows = [(k % 20, k % 5 if k % 97 else None, draw.choice(["x", "", None]), k % 20 * 7 + k % 5) for k in range(400)]
    df = spark.createDataFrame(rows + rows[:9], "a int, b int, c string, d int")
    found = checks.dependencies(df, df.columns)
    assert {tuple(r) for r in found.collect()} == brute_dependencies(rows, df.columns)
    assert checks.dependencies(df.limit(0), df.columns).count() == 0
    staff = staff_jobs.staff_src.staff(spark, odd_dir)
    columns = ["empno", "ename", "job", "mgr", "hiredate", "sal", "deptno"]
    expected = brute_dependencies([tuple(r) for r in staff.select(columns).collect()], columns)
    assert {tuple(r) for r in staff_jobs.staff_dependencies(spark, odd_dir).collect()} == expected


def test_misfits_are_counted_only_where_groups_allow_few(spark, monkeypatch):
    rows = [(k, k % 7, k % 11, k % 7 * 2) for k in range(700)]
    asked, count = [], checks._misfits
    monkeypatch.setattr(checks, "_misfits", lambda *args: asked.extend(args[-1]) or count(*args))
    found = checks.dependencies(spark.createDataFrame(rows, "id int, a int, b int, c int"), ["id", "a", "b", "c"])
    assert {tuple(r) for r in found.collect()} == brute_dependencies(rows, ["id", "a", "b", "c"])
    assert set(asked) == {(("id",), "a"), (("id",), "b"), (("id",), "c"), (("a",), "c"), (("c",), "a")}
