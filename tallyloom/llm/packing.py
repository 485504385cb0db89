"""Best-fit packing of documents into training sequences by a grouping genetic algorithm.

Documents longer than a sequence are cut into full pieces; only last pieces and
shorter documents need packing. These are dealt into blocks of bounded size. On each
block several islands evolve packings. A gene is a whole sequence: crossover takes
the best-filled sequences of one parent into the other, removes the sequences there
that hold the same documents, and puts the documents displaced by this back, each time
with the combination that fits best. Between epochs the best packing of each island
migrates to the next one. A packing that no other can beat (``fewest``) is final.

Sequences that stay poorly filled are opened, and their documents go through another
level, dealt into fewer blocks, until one block holds them all.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.tokens import tokenizer_path, with_token_ids
from tallyloom.session import saved
from tallyloom.sources.tables import read_table

CAPACITY = 4096
BLOCK = 20_000  # pieces packed together
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 1000
POPULATION = 4
INJECTED = 40  # most sequences that one crossover passes on
REFITTED = 2000  # most displaced pieces whose combinations are searched
WELL_FILLED = 0.995


def best_fit(sizes: np.ndarray, order: np.ndarray, capacity: int, groups: list[list[int]]) -> list[list[int]]:
    """Put pieces into ``groups`` in the given order, each where the least room stays."""
    groups = [list(g) for g in groups]
    room = sorted((capacity - int(sizes[g].sum()), k) for k, g in enumerate(groups))
    for i in order.tolist():
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, k = room.pop(at)
            groups[k].append(i)
        else:
            left, k = capacity, len(groups)
            groups.append([i])
        if left > size:
            insort(room, (left - size, k))
    return groups


def fill_exactly(sizes: list[int], pieces: list[int], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    """Put pieces into new sequences, each with the choice of pieces that leaves least room.

    A sequence starts with a large piece. Bit ``k`` of ``sums`` says that some of the
    pieces seen so far have ``k`` tokens together; going back through these finds which.
    """
    noise = rng.uniform(0.8, 1, len(pieces)).tolist()
    left = [i for _, i in sorted((-sizes[i] * n, i) for i, n in zip(pieces, noise))]
    groups = []
    while left:
        first, *rest = left
        room = capacity - sizes[first]
        fits = (1 << (room + 1)) - 1
        sums = [1]
        for i in rest:
            sums.append((sums[-1] | sums[-1] << sizes[i]) & fits)
            if sums[-1] >> room:
                break
        total, group = sums[-1].bit_length() - 1, {first}
        for k in range(len(sums) - 1, 0, -1):
            if not sums[k - 1] >> total & 1:
                group.add(rest[k - 1])
                total -= sizes[rest[k - 1]]
        groups.append(list(group))
        left = [i for i in left if i not in group]
    return groups


def _numbered(groups: list[list[int]], count: int) -> np.ndarray:
    """The number of its sequence for each of ``count`` pieces."""
    numbers = np.empty(count, np.int64)
    for k, group in enumerate(groups):
        numbers[group] = k
    return numbers


def fewest(sizes: np.ndarray, capacity: int) -> int:
    """No packing has fewer sequences: all tokens need room, and no two pieces over half a sequence share one."""
    return max(-(-int(sizes.sum()) // capacity), int((2 * sizes > capacity).sum()))


def _score(sizes: np.ndarray, packing: np.ndarray, capacity: int) -> tuple[int, float]:
    """Smaller is better: number of sequences, then how unevenly room is spread."""
    fill = np.bincount(packing, sizes) / capacity
    return len(fill), -float((fill**2).sum())


def crossover(
    sizes: np.ndarray, giver: np.ndarray, taker: np.ndarray, capacity: int, rng: np.random.Generator
) -> np.ndarray:
    """``taker`` with well-filled sequences of ``giver`` injected and displaced pieces refitted.

    Packings are arrays with the sequence number of each piece. Sequences of ``taker``
    that hold an injected piece are opened, and its two emptiest with them.
    """
    given, filled = np.bincount(giver, sizes), np.bincount(taker, sizes)
    well = np.flatnonzero(given >= np.median(given))
    chosen = rng.choice(well, min(len(well), int(rng.integers(1, INJECTED + 1))), replace=False)
    injected = np.isin(giver, chosen)
    opened = np.zeros(len(filled), bool)
    opened[taker[injected]] = True
    opened[np.argsort(filled + rng.random(len(filled)))[:2]] = True
    displaced = np.flatnonzero(opened[taker] & ~injected)
    if len(displaced) > REFITTED:
        groups = best_fit(sizes, displaced[np.argsort(-sizes[displaced], kind="stable")], capacity, [])
    else:
        groups = fill_exactly(sizes.tolist(), displaced.tolist(), capacity, rng)
    child = np.where(injected, len(filled) + giver, taker)
    for k, group in enumerate(groups, len(filled) + len(given)):
        child[group] = k
    return np.unique(child, return_inverse=True)[1]


def evolve(sizes: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing after some generations of one island, started from ``elites``.

    Without any, it is the plain best fit of pieces by falling size.
    """
    rng = np.random.default_rng(seed)
    if not elites:
        return _numbered(best_fit(sizes, np.argsort(-sizes, kind="stable"), capacity, []), len(sizes))
    people = list(elites)
    while len(people) < POPULATION:
        noise = sizes * rng.uniform(0.8, 1.2, len(sizes))
        people.append(_numbered(best_fit(sizes, np.argsort(-noise), capacity, []), len(sizes)))
    ranked = [(_score(sizes, p, capacity), p) for p in people]
    least = fewest(sizes, capacity)
    for _ in range(GENERATIONS):
        if min(score[0] for score, _ in ranked) <= least:
            break
        giver, taker = rng.integers(0, len(ranked), 2)
        child = crossover(sizes, ranked[giver][1], ranked[taker][1], capacity, rng)
        score = _score(sizes, child, capacity)
        worst = max(range(len(ranked)), key=lambda k: ranked[k][0])
        replaced = int(taker) if score <= ranked[taker][0] else worst
        if score <= ranked[replaced][0]:
            ranked[replaced] = (score, child)
    return min(ranked, key=lambda r: r[0])[1]


def _epoch(pieces: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """One epoch on all islands. ``own`` and ``guest`` hold packings to start from."""

    def island(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "row"], ignore_index=True)
        elites = [rows[c].to_numpy(np.int64) for c in ("own", "guest") if rows[c].notna().all()]
        seed = hash((int(rows.block[0]), int(rows.island[0]), epoch))
        sizes = rows.length.to_numpy()
        packing = evolve(sizes, elites, capacity, seed % (1 << 32))
        return rows.assign(own=packing, final=packing.max() < fewest(sizes, capacity))

    return pieces.groupBy("block", "island").applyInPandas(island, pieces.schema)


def _pack_level(pieces: DataFrame, blocks: int, capacity: int) -> DataFrame:
    """Pieces with ``block`` and ``own``, the sequence that the best island gave them."""
    number = F.pmod(F.xxhash64("doc_id", "piece", "row"), F.lit(blocks))
    none, islands = F.lit(None).cast("long"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))
    state = pieces.withColumns({"block": number, "own": none, "guest": none, "island": F.lit(0), "final": F.lit(False)})
    done = []
    for epoch in range(EPOCHS + 1):
        state = saved(_epoch(state, capacity, epoch), "packing")
        used = state.groupBy("block", "island").agg(F.max("own").alias("most"), F.first("final").alias("final"))
        ready = used if epoch == EPOCHS else used.where("final")
        best = ready.groupBy("block").agg(F.min_by("island", F.struct("most", "island")).alias("island"))
        done.append(state.join(best, ["block", "island"]).select(*pieces.columns, "block", "own"))
        state = state.join(best, "block", "left_anti")
        if epoch == EPOCHS or state.isEmpty():
            break
        if epoch == 0:  # the best fit starts every island
            state = state.withColumn("island", islands)
        else:  # elites move on: each island also starts from its neighbour's best packing
            guest = state.select(
                "row", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("own").alias("guest")
            )
            state = state.drop("guest").join(guest, ["row", "island"]).select(state.columns)
    return reduce(DataFrame.unionByName, done)


def pack(pieces: DataFrame, capacity: int = CAPACITY, block: int = BLOCK) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in few sequences of ``capacity`` tokens.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); its other
    columns pass through, but those named like the new ones are replaced. Offsets of a
    sequence are gapless from 0. Repeated rows are packed each; an empty table gives an
    empty result.
    """
    fixed = ["doc_id", "piece", "length", "row"]
    kept = [F.col(f"`{c}`") for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    whole = saved(pieces.select("doc_id", "piece", "length", F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("kept")), "pieces")
    pieces = whole.select(fixed)
    full = pieces.where(F.col("length") == capacity).select(*fixed, F.lit(0).alias("level"), F.col("row").alias("block"), F.lit(-1).cast("long").alias("own"))
    open_rows, level, placed = pieces.where(F.col("length") < capacity), 1, [full]
    while True:
        blocks = -(-open_rows.count() // block)
        if not blocks:
            break
        packed = saved(_pack_level(open_rows, blocks, capacity), "packed")
        if blocks == 1:
            placed.append(packed.select(*fixed, F.lit(level).alias("level"), "block", "own"))
            break
        # The fuller half of a block's sequences is final in any case, so each level has less to pack.
        sums = packed.groupBy("block", "own").agg(F.sum("length").alias("filled"))
        bars = sums.groupBy("block").agg(F.least(F.median("filled"), F.lit(WELL_FILLED * capacity)).alias("bar"))
        good = packed.join(sums.join(bars, "block"), ["block", "own"])
        well = F.col("filled") >= F.col("bar")
        placed.append(good.where(well).select(*fixed, F.lit(level).alias("level"), "block", "own"))
        open_rows, level = saved(good.where(~well).select(fixed), "packing-left"), level + 1
    places = reduce(DataFrame.unionByName, placed)
    inside = Window.partitionBy("level", "block", "own").orderBy("doc_id", "piece", "row")
    before = F.coalesce(F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A sequence is named by its first piece.
    found = places.select("row", F.first("row").over(inside).alias("sequence_id"), before.cast("long").alias("offset"))
    return whole.select("row", "kept").join(found, "row").select("kept.*", "sequence_id", "offset")


def cut(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY, text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length`` and its ``ids`` (32-bit, little-endian).

    The tokenizer must be one that ignores white space and letter case.
    """
    ids = with_token_ids(docs.select("doc_id", F.col(f"`{text_col}`").alias("text")), tokenizer, end_id, folds=True)
    starts = F.sequence(F.lit(0), (F.length("ids") / 4 - 1).cast("int"), F.lit(capacity))
    pieces = ids.select("doc_id", "ids", F.posexplode(starts).alias("piece", "start"))
    part = F.substring(F.col("ids"), F.col("start") * 4 + 1, F.lit(4 * capacity))
    return pieces.select(
        "doc_id", "piece", F.col("start").cast("long").alias("start"),
        (F.length(part) / 4).cast("long").alias("length"), part.alias("ids"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The layout of packed sequences: pieces, checksums of their ids, and their places."""
    pieces = cut(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
