"""Benchmark decontamination: find passages of evaluation items inside documents.

A prefix-filtered set join for full containment. Every item is cut into windows of
``window`` consecutive words (a shorter item is one window). The words of a window
are ordered by how rare they are in the documents; as all of them must occur, the
necessary prefix is one word, the rarest. Only document words equal to such a
prefix word propose a window. The position bound places the window around that
word, the length bound drops placements that stick out of the document, and the
words of what is left are compared one by one.

The items are the query side: their index is broadcast in blocks of bounded size,
and the documents pass each block in turn, so no text is shuffled or joined.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.llm.common import with_columns, word_bytes
from tallyloom.session import saved
from tallyloom.sources.tables import read_table

WINDOW = 13
BLOCK_BYTES = 8 << 20  # benchmark text in one broadcast index
FOUND = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType())),
]


def _windows(texts: list[bytes], size: int) -> dict[tuple, set[int]]:
    """The distinct windows of some items, each with the numbers of its items."""
    windows = defaultdict(set)
    for k, text in enumerate(texts):
        words = word_bytes(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[i : i + size])].add(k)
    return windows


def _word_counts(docs: DataFrame, text_col: str, vocabulary) -> dict[bytes, int]:
    """How often each word of a bounded vocabulary occurs in all documents."""

    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(filter(vocabulary.value.__contains__, word_bytes(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
            names=["word", "n"],
        )

    texts = docs.select(F.col(f"`{text_col}`").cast("binary"))
    counts = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in counts.collect()}


def _prefix_index(windows: dict[tuple, set[int]], counts: dict[bytes, int]) -> dict:
    """Rarest word -> [(its offset in the window, the window's words, item numbers)]."""
    index = defaultdict(list)
    for words, items in windows.items():
        at = min(range(len(words)), key=lambda i: (counts.get(words[i], 0), words[i], i))
        index[words[at]].append((at, list(words), sorted(items)))
    return dict(index)


def _search(words: list[bytes], index: dict) -> tuple[list[tuple[int, int]], set[int]]:
    """Places (start, end) of windows in a document, and the numbers of their items."""
    spans, items = set(), set()
    for i in [i for i, word in enumerate(words) if word in index]:
        for at, window, owners in index[words[i]]:
            start, end = i - at, i - at + len(window)
            if start >= 0 and end <= len(words) and words[start:end] == window:
                spans.add((start, end))
                items.update(owners)
    return sorted(spans), items


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Disjoint, ascending spans that cover the same words, as start, end, start, end."""
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def _pass(docs: DataFrame, text_col: str, block: list, window: int, again: bool) -> DataFrame:
    """One scan of the documents against the index of one block of items."""
    context = docs.sparkSession.sparkContext
    windows = _windows([text for _, text in block], window)
    vocabulary = context.broadcast({word for words in windows for word in words})
    index = context.broadcast(_prefix_index(windows, _word_counts(docs, text_col, vocabulary)))
    names = [name for name, _ in block]

    def judge(texts, *before):
        rows = []
        for k, text in enumerate(texts):
            words = word_bytes(text)
            spans, items = _search(words, index.value)
            found = {names[i] for i in items}
            if before:
                spans += list(zip(before[0][k][::2], before[0][k][1::2]))
                found.update(before[1][k])
            rows.append((len(words), _merged(spans), sorted(found)))
        return rows

    return with_columns(docs, [text_col] + ["hit_spans", "items"] * again, FOUND, judge)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans``, ``items`` and ``n_hit``.

    ``benchmark`` holds ``item_id`` and ``text``. ``hit_spans`` lists the disjoint
    word ranges covered by item windows (start, end, start, end, ...), ``n_hit``
    their words, ``items`` the ids with an occurring window, sorted as strings.
    Null and empty texts have no words and hit nothing; repeated documents are
    judged each; repeated item ids count once; an item without an id is reported
    as ``"null"``. Columns of ``docs`` with the names of new ones are replaced.
    """
    item = F.coalesce(F.col("item_id").cast("string"), F.lit("null"))
    items = benchmark.select(item.alias("name"), F.col("text").cast("binary").alias("text"))
    items = items.where(F.length("text") > 0).distinct()
    size = items.agg(F.sum(F.length("text") + F.length("name"))).first()[0] or 0
    blocks = size // block_bytes + 1
    number = F.pmod(F.xxhash64("text"), F.lit(blocks))
    for k in range(blocks):
        block = [(r.name, bytes(r.text)) for r in items.where(number == k).sort("name", "text").toLocalIterator()]
        if k:
            docs = saved(docs, "contamination")
        docs = _pass(docs, text_col, block, window, again=k > 0)
    covered = F.expr(
        "aggregate(hit_spans, 0L, (n, x) -> x - n)"  # alternating sum: ends less starts
    )
    return docs.withColumn("n_hit", covered)


def is_contaminated(share: int = 20) -> F.Column:
    """True where hit words are at least one in ``share`` of a document's words."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that do not repeat benchmark items, with their own columns."""
    return find_contamination(docs, benchmark).where(~is_contaminated()).select(docs.columns)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its benchmark overlap and whether that is contamination."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
