"""Ranked lexical search: the best documents for each of many text queries.

Documents are columns and query terms rows of a grid whose cells hold how much a term
counts in a document (its impact). Each task cuts its documents into ranges and keeps
the grid of a range as a K2-treap: a quadtree that stores occupied squares only, each
with the highest impact inside. A query follows the paths of all its rows down the tree
together. The sum of the weighted maxima bounds every score in a range of documents,
so the most promising ranges are opened first, and those that cannot reach the scores
found so far are never opened. Scores are whole numbers, so the results are exact.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.llm.common import with_columns, word_bytes
from tallyloom.operators.ranking import top_k_per_group
from tallyloom.session import saved
from tallyloom.sources.tables import read_table

BEST = 50
BLOCK_BYTES = 8 << 20  # text of the queries answered in one pass
CELLS = 1_500_000  # occupied cells of one grid, which bounds a task's memory
OPENED = 256  # ranges opened together
PARTS = 64  # a query's candidates are ranked in parts before all are
NO_ID = (1 << 63) - 1  # stands for a null id, which comes last among equals
FILLED = np.array([bin(m).count("1") for m in range(16)], np.int32)
POSTINGS = [
    T.StructField("n_terms", T.LongType()),
    T.StructField("terms", T.ArrayType(T.IntegerType())),
    T.StructField("counts", T.ArrayType(T.IntegerType())),
]


def _spread(numbers: np.ndarray) -> np.ndarray:
    """Numbers below 2**31 with a zero between any two of their bits."""
    spread = numbers.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        spread = (spread | spread << shift) & mask
    return spread


class Treap:
    """Occupied squares of a grid, from the whole grid down to single cells.

    ``quarters`` tells which quarters of a square are occupied (four bits), ``first``
    where they follow, and ``top`` the highest impact in the square.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        """The grid must have at least one cell, and each at most once."""
        self.depth = max(1, int(max(rows.max(), columns.max())).bit_length())
        keys = _spread(rows) << 1 | _spread(columns)
        order = np.argsort(keys)
        keys, top = keys[order], impacts[order]
        levels = [(np.zeros(0, np.uint8), np.zeros(0, np.int64), top)]
        for _ in range(self.depth):
            above = keys >> 2
            first = np.flatnonzero(np.diff(above, prepend=-1))
            quarters = np.bitwise_or.reduceat(1 << (keys & 3), first).astype(np.uint8)
            top = np.maximum.reduceat(top, first)
            levels.append((quarters, first, top))
            keys = above[first]
        levels.reverse()
        begins = np.cumsum([len(level[2]) for level in levels])
        self.quarters = np.concatenate([level[0] for level in levels])
        self.first = np.concatenate([level[1] + begin for level, begin in zip(levels, begins)]).astype(np.int32)
        self.top = np.concatenate([level[2] for level in levels])

    def halves(self, nodes: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
        """Squares below ``nodes`` in the left and right half; -1 for none. ``low``: in the lower half of rows."""
        occupied = np.where(nodes >= 0, self.quarters[nodes], 0)
        found = []
        for right in (0, 1):
            quarter = 2 * low + right
            below = self.first[nodes] + FILLED[occupied & ((1 << quarter) - 1)]
            found.append(np.where(occupied >> quarter & 1, below, -1))
        return found

    def search(self, rows: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: Best) -> None:
        """Add to ``best`` the columns with the highest weighted sums over ``rows``.

        ``ids`` names the columns, in ascending order.
        """
        open_nodes = np.zeros((1, len(rows)), np.int32)
        bounds, starts, depths = np.array([NO_ID]), np.zeros(1, np.int64), np.zeros(1, np.int64)
        while len(bounds):
            now = np.argpartition(-bounds, OPENED)[:OPENED] if len(bounds) > OPENED else np.arange(len(bounds))
            depth = depths[now]
            left = self.depth - 1 - depth  # halvings to come
            sides = self.halves(open_nodes[now], rows[None, :] >> left[:, None] & 1)
            nodes = np.concatenate(sides)
            start = np.concatenate([starts[now], starts[now] + (1 << left)])
            bound = np.where(nodes >= 0, self.top[nodes], 0) @ weights
            single = np.concatenate([left, left]) == 0
            hit = single & (bound > 0)
            if hit.any():
                best.add(bound[hit], ids[start[hit]])
            rest = np.ones(len(bounds), bool)
            rest[now] = False
            new = ~single
            bounds = np.concatenate([bounds[rest], bound[new]])
            starts = np.concatenate([starts[rest], start[new]])
            depths = np.concatenate([depths[rest], np.concatenate([depth, depth])[new] + 1])
            open_nodes = np.concatenate([open_nodes[rest], nodes[new]])
            able = best.could_enter(bounds, ids[np.minimum(starts, len(ids) - 1)])
            bounds, starts, depths, open_nodes = bounds[able], starts[able], depths[able], open_nodes[able]


class Best:
    """The ``k`` highest scores so far; of equal ones those with the lowest ids."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]

    def could_enter(self, bounds: np.ndarray, least_ids: np.ndarray) -> np.ndarray:
        """Whether scores up to ``bounds`` with ids from ``least_ids`` on may still enter."""
        if len(self.scores) < self.k:
            return bounds > 0
        last, last_id = self.scores[-1], self.ids[-1]
        return (bounds > last) | ((bounds == last) & (least_ids < last_id))


def _postings(docs: DataFrame, id_col: str, text_col: str, numbers: dict[bytes, int]) -> DataFrame:
    """Number of terms of every document, and which of the numbered terms it has how often."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def compute(texts):
        rows = []
        for text in texts:
            words, counts = word_bytes(text), {}
            for k in map(known.value.get, words):
                if k is not None:
                    counts[k] = counts.get(k, 0) + 1
            rows.append((len(words), list(counts), list(counts.values())))
        return rows

    named = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return saved(with_columns(named, ["text"], POSTINGS, compute, consume=True), "postings")


def _answer(postings: DataFrame, queries: list[np.ndarray], weights: np.ndarray, docs: int, terms: int, k: int) -> DataFrame:
    """Each task's best documents for each query: query (its number), id, score."""
    shared = postings.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches):
        queries, weights = shared.value
        best = [Best(k) for _ in queries]
        held, size = [], 0

        def flush():
            table = pa.Table.from_batches(held).combine_chunks()
            ids = table["id"].fill_null(NO_ID).to_numpy()
            order = np.argsort(ids, kind="stable")
            column = np.empty(len(ids), np.int64)
            column[order] = np.arange(len(ids))
            n = table["n_terms"].to_numpy()
            row = table["terms"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            count = table["counts"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            of = np.repeat(np.arange(len(ids)), table["terms"].combine_chunks().value_lengths().to_numpy())
            length = 50 + 50 * n * docs // terms
            impact = 1_000_000_000 * count // (1000 * count + 20 * length[of])
            treap = Treap(row, column[of], impact)
            for found, rows in zip(best, queries):
                treap.search(rows, weights[rows], ids[order], found)

        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                cells = len(part.column("terms").flatten())
                if cells:
                    held.append(part)
                    size += cells
                if size >= CELLS:
                    flush()
                    held, size = [], 0
        if held:
            flush()
        for number, found in enumerate(best):
            if len(found.ids):
                numbers = np.full(len(found.ids), number)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (numbers, found.ids, found.scores)], names=["query", "id", "score"])

    return postings.select("id", "n_terms", "terms", "counts").mapInArrow(search, "query long, id long, score long")


def _term_weight(docs: int, held_by: int) -> int:
    """How much a term tells that ``held_by`` of all documents have."""
    return math.floor(1000 * math.log((2 * docs + 2) / (2 * held_by + 1)))


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = BEST, id_col: str = "doc_id", text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``k`` best documents for each query: item_id, rank (from 1), the document's id and score.

    ``queries`` has ``item_id`` and ``text``. Terms are runs of letters and digits, only
    A-Z folded; a query's terms count once each. Documents without any term, null and
    empty ones included, are left out of all statistics. Only scores above 0 are listed,
    equal ones by ascending id. Texts of queries that share an id are one query;
    repeated documents are ranked each. Queries go through in blocks of bounded size.
    """
    items = queries.select("item_id", F.col("text").cast("binary").alias("text")).where(F.length("text") > 0)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    number: Column = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    answers = [_rank_block(docs, items.where(number == b), k, id_col, text_col) for b in range(blocks)]
    found = reduce(DataFrame.unionByName, answers)
    return found.select("item_id", "rank", F.nullif("id", F.lit(NO_ID)).alias(id_col), "score")


def _rank_block(docs: DataFrame, items: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    texts: dict = {}
    for r in items.toLocalIterator():
        texts.setdefault(r.item_id, set()).update(word_bytes(bytes(r.text)))
    names = list(texts)
    numbers = {word: n for n, word in enumerate(sorted(set().union(*texts.values())))}
    postings = _postings(docs, id_col, text_col, numbers)
    n_docs, n_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    # One row for each term of this block of queries at most.
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(numbers), np.int64)
    for term, count in held:
        weights[term] = _term_weight(n_docs, count)
    rows = [np.array(sorted(r for r in map(numbers.get, texts[name]) if weights[r]), np.int64) for name in names]
    found = _answer(postings, rows, weights, n_docs, n_terms or 1, k)
    order = [F.desc("score"), F.asc("id")]
    part = F.pmod(F.spark_partition_id(), F.lit(PARTS))
    found = top_k_per_group(found.withColumn("part", part), ["query", "part"], k, order).drop("rank", "part")
    ranked = top_k_per_group(found, ["query"], k, order)
    named = spark.createDataFrame(
        list(enumerate(names)), T.StructType([T.StructField("query", T.LongType()), items.schema["item_id"]])
    )
    return ranked.join(F.broadcast(named), "query").select("item_id", "rank", "id", "score")


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return rank_documents(docs, read_table(spark, data_dir, "benchmark"))
