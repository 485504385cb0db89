"""SimHash near-duplicates through a Gray-order hierarchical index.

Each text gets a 64-bit fingerprint; texts whose fingerprints differ in at most
``max_bits`` bits are linked, and linked texts form components.

Equal fingerprints are merged first. Distinct ones are dealt into buckets: of any
``max_bits + 1`` disjoint groups of bits, two linked fingerprints agree on one. A
bucket that is too large is dealt again by the bits its members don't share yet,
so every bucket is small and no link is lost. Inside a bucket the fingerprints are
sorted by Gray rank, which puts similar ones side by side, and a tree is built over
them: a node keeps the bits that all fingerprints below it share. Walking down
pairs of nodes adds up the differences in shared bits, and drops whole pairs of
groups as soon as these exceed the limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.llm.common import with_columns
from tallyloom.operators.joins import salted_join
from tallyloom.session import saved
from tallyloom.sources.tables import read_table

SHINGLE = 3
MAX_BITS = 3
BUCKET = 2048  # fingerprints that one bucket may hold
FAN_OUT = 8
PAIRS = 1 << 14  # node pairs expanded at once
BLOCK = 1 << 16  # fingerprints indexed at once, whole buckets


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text: bit k is set if most shingle hashes have it set.

    Words are split at ASCII white space and A-Z lower-cased. A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 15):
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), 42)
                for i in range(at, min(at + (1 << 15), count))
            ],
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with ``fingerprint`` (a signed long that holds the 64 bits) in place of the text."""

    def compute(texts):
        return [(int(np.uint64(fingerprint(t, shingle)).astype(np.int64)),) for t in texts]

    return with_columns(docs, [text_col], [T.StructField("fingerprint", T.LongType())], compute, consume=True)


def _gray_rank(bits: F.Column) -> F.Column:
    """Position of a bit pattern in Gray order (the inverse Gray code)."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _split_mask(mask: int, parts: int) -> list[int]:
    """``mask`` plus one of ``parts`` equal shares of the bits outside it, for each share."""
    free = [b for b in range(64) if not mask >> b & 1]
    cuts = [len(free) * k // parts for k in range(parts + 1)]
    return [mask | sum(1 << b for b in free[a:z]) for a, z in zip(cuts, cuts[1:]) if z > a]


def _buckets(prints: DataFrame, max_bits: int, bucket: int) -> DataFrame:
    """Fingerprints with the buckets (mask, shared bits) they belong to."""
    spark = prints.sparkSession
    rows, masks, done = prints.withColumn("mask", F.lit(0).cast("long")), [0], None
    while masks:
        children = {m: _split_mask(m, max_bits + 1) for m in masks}
        steps = spark.createDataFrame(
            [(_signed(m), _signed(c)) for m, cs in children.items() for c in cs],
            "mask long, finer long",
        )
        # The table of masks has at most (max_bits + 1) ** depth rows.
        rows = rows.join(F.broadcast(steps), "mask").select("fp", F.col("finer").alias("mask"))
        rows = rows.withColumn("shared", F.col("fp").bitwiseAND(F.col("mask"))).distinct()
        sizes = rows.groupBy("mask", "shared").count()
        large = saved(sizes.where(F.col("count") > bucket).drop("count"), "simhash-large")
        found = {r.mask % (1 << 64) for r in large.select("mask").distinct().collect()}
        fit = rows.join(large, ["mask", "shared"], "left_anti") if found else rows
        done = fit if done is None else done.unionByName(fit)
        rows = rows.join(large, ["mask", "shared"], "left_semi").select("fp", "mask")
        masks = sorted(found)
    return done


class GrayTree:
    """The hierarchical index over the fingerprints of some whole buckets.

    ``prints`` are sorted by bucket and Gray rank; ``starts`` are the first rows of
    the buckets. A node stores the AND and the OR of the fingerprints below it: bits
    that are equal in both are the shared ones.
    """

    def __init__(self, prints: np.ndarray, starts: np.ndarray):
        self.levels = [(prints, prints, np.arange(len(prints) + 1))]
        ends = np.append(starts[1:], len(prints))
        while True:
            low, high, _ = self.levels[-1]
            sizes = ends - starts
            if (sizes <= 1).all():
                break
            counts = -(-sizes // FAN_OUT)
            first = np.repeat(starts, counts)
            rank = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            cut = first + rank * FAN_OUT
            self.levels.append(
                (
                    np.bitwise_and.reduceat(low, cut),
                    np.bitwise_or.reduceat(high, cut),
                    np.append(cut, len(low)),
                )
            )
            ends = np.cumsum(counts)
            starts = ends - counts

    def links(self, max_bits: int):
        """Yield arrays (i, j) of rows in one bucket that differ in at most ``max_bits`` bits."""
        roots = np.arange(len(self.levels[-1][0]))
        stack = [(len(self.levels) - 1, roots, roots)]
        while stack:
            depth, a, b = stack.pop()
            if len(a) > PAIRS:
                half = len(a) // 2
                stack += [(depth, a[:half], b[:half]), (depth, a[half:], b[half:])]
                continue
            low, high, cut = self.levels[depth]
            # Bits that all fingerprints of one group have and none of the other.
            apart = (low[a] & ~high[b]) | (low[b] & ~high[a])
            near = np.bitwise_count(apart) <= max_bits
            a, b = a[near], b[near]
            if depth == 0:
                if (a != b).any():
                    yield a[a != b], b[a != b]
                continue
            wide, deep = cut[a + 1] - cut[a], cut[b + 1] - cut[b]
            each = wide * deep
            pair = np.repeat(np.arange(len(a)), each)
            k = np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
            i, j = cut[a][pair] + k // deep[pair], cut[b][pair] + k % deep[pair]
            stack.append((depth - 1, i[i <= j], j[i <= j]))


def _unite(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the classes of linked rows; a class is named by its smallest row."""
    while True:
        a, b = label[i], label[j]
        differ = a != b
        if not differ.any():
            return
        i, j, a, b = i[differ], j[differ], a[differ], b[differ]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def _linked(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """At most one link per row: to the first row of its class in these buckets."""
    label = np.arange(len(prints))
    for i, j in GrayTree(prints, starts).links(max_bits):
        _unite(label, i, j)
    moved = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays(
        [pa.array(prints[moved].view(np.int64)), pa.array(prints[label[moved]].view(np.int64))],
        names=["a", "b"],
    )


def find_links(prints: DataFrame, max_bits: int = MAX_BITS, bucket: int = BUCKET) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` within ``max_bits`` bits.

    Two fingerprints that differ in at most ``max_bits`` bits are always connected,
    directly or through others; links that add no connection are left out.
    """

    def search(batches):
        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            new = np.array([batch.column(c).to_numpy(zero_copy_only=False) for c in range(3)])
            rest = np.concatenate([rest, new], axis=1)
            heads = np.flatnonzero((np.diff(rest[:2], axis=1) != 0).any(axis=0)) + 1
            if len(heads) and heads[-1] >= BLOCK:
                yield _linked(rest[2, : heads[-1]].view(np.uint64), np.append(0, heads[:-1]), max_bits)
                rest = rest[:, heads[-1] :].copy()
        if rest.shape[1]:
            heads = np.flatnonzero((np.diff(rest[:2], axis=1) != 0).any(axis=0)) + 1
            yield _linked(np.ascontiguousarray(rest[2]).view(np.uint64), np.append(0, heads), max_bits)

    dealt = _buckets(prints, max_bits, bucket).repartition("mask", "shared")
    dealt = dealt.withColumn("rank", _gray_rank(F.col("fp"))).sortWithinPartitions("mask", "shared", "rank")
    return dealt.select("mask", "shared", "fp").mapInArrow(search, "a long, b long")


def find_roots(links: DataFrame) -> DataFrame:
    """Every linked fingerprint with the smallest one of its component: node, root.

    In each round a fingerprint hooks on to its smallest neighbour, if that is smaller,
    and follows these hooks to their end. Only the ends stay linked for the next round,
    at most half of those before. Roots themselves are not listed.
    """
    open_links, found = saved(links.where("a != b").distinct(), "links"), None
    while not open_links.isEmpty():
        both = open_links.select("a", "b").unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).where("root < node"), "hooks")
        while True:
            further = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            moved = saved(salted_join(hooks, further, ["root"], "left"), "hooks")
            hooks = moved.select("node", F.coalesce("next", "root").alias("root"))
            if moved.where("next is not null").isEmpty():
                break
        if found is None:
            found = hooks
        else:
            ends = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = salted_join(found, ends, ["root"], "left").select("node", F.coalesce("next", "root").alias("root"))
            found = saved(found.unionByName(hooks), "roots")
        for end in "ab":
            ends = hooks.select(F.col("node").alias(end), F.col("root").alias("next"))
            open_links = salted_join(open_links, ends, [end], "left").withColumn(end, F.coalesce("next", end)).drop("next")
        open_links = saved(open_links.where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0) if found is None else found


def _classes(named: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``named`` (id, text and more) with ``fingerprint``, ``root`` and ``component_id`` in place of the text.

    ``root`` is a fingerprint that names a component, also one of null ids alone.
    """
    hashed = saved(with_fingerprints(named, "text", shingle), "fingerprints")
    prints = saved(
        hashed.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("id").alias("first")), "fingerprints"
    )
    roots = find_roots(find_links(prints.select("fp"), max_bits))
    member = prints.join(roots, prints.fp == roots.node, "left")
    member = member.select("fp", "first", F.coalesce("root", "fp").alias("root"))
    named_roots = member.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = member.join(named_roots, "root").select("fp", "root", "component_id")
    return hashed.join(classes, hashed.fingerprint == classes.fp, "left").drop("fp")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Every document's id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id among the documents it is linked to, directly
    or through others, itself included. Null and empty texts share fingerprint 0 and
    are linked like any other. Repeated rows are returned each. Null ids are returned
    but never name a component; one made of them alone has a null ``component_id``.
    """
    named = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    found = _classes(named, shingle, max_bits)
    return found.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_per_component(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``docs`` with exactly one row of each component of near-duplicates.

    The smallest id stays; null ids come last. Where an id has several texts, each is a
    document of its own, and of equal rows one stays.
    """
    key = F.xxhash64(F.col(f"`{text_col}`"))
    named = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), key.alias("hash"))
    rows = _classes(named, shingle, max_bits).groupBy("root", "id", "hash").count()
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "hash", "count"))
    chosen = saved(rows.groupBy("root").agg(first.alias("first")).select("first.id", "first.hash", "first.count"), "chosen")

    def rows_of(chosen: DataFrame) -> DataFrame:
        same = docs[f"`{id_col}`"].eqNullSafe(chosen["id"]) & (key == chosen["hash"])
        return docs.join(chosen, same, "left_semi")

    repeated = rows_of(chosen.where("count > 1")).withColumn("_key", key).dropDuplicates([id_col, "_key"])
    return rows_of(chosen.where("count = 1")).unionByName(repeated.drop("_key"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash and the component of near-duplicates it is in."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", text.alias("fingerprint"), "component_id")
