"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

Ids are renumbered by how often they occur in the corpus, so the common ones take one
byte. Lengths stand apart from the data: a control byte holds those of four numbers.
A reader looks up each control byte in a table of byte masks and scatters the data
bytes through them, without a loop over the numbers.

A folder of such files has two Parquet tables: ``vocabulary`` (token, rank) and
``documents`` (doc_id, place, n_tokens, control, data), in ascending order of doc_id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.llm.common import ROWS, with_columns
from tallyloom.llm.tokens import shared_text_ids, tokenizer_path
from tallyloom.session import fresh_path
from tallyloom.sources.tables import read_table

# Control byte -> which of the 4 x 4 bytes of its four numbers are stored.
MASKS = (np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]).reshape(256, 16)
CODED = [T.StructField("control", T.BinaryType()), T.StructField("data", T.BinaryType())]


def _places(counts: np.ndarray) -> np.ndarray:
    """Where the numbers of several documents lie if each document starts a new control byte."""
    room = -(-counts // 4) * 4
    return np.arange(counts.sum()) + np.repeat(np.cumsum(room) - room - np.cumsum(counts) + counts, counts)


def encode(values: np.ndarray, counts: list[int]) -> list[tuple[bytes, bytes]]:
    """Control bytes and data bytes of each document, given the unsigned numbers of all and how many each has."""
    values, counts = values.astype("<u4"), np.array(counts, np.int64)
    controls = np.cumsum(-(-counts // 4))
    code = np.zeros(4 * int(controls[-1]) if len(counts) else 0, np.uint8)
    places = _places(counts)
    code[places] = (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    stored = MASKS.reshape(256, 4, 4)[code[places] * 85, 0]
    control = (code.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes()
    data = values.view(np.uint8).reshape(-1, 4)[stored].tobytes()
    ends = np.append(0, np.cumsum(code[places] + np.int64(1)))[np.cumsum(counts)]
    cuts = zip(np.append(0, controls).tolist(), controls.tolist(), np.append(0, ends).tolist(), ends.tolist())
    return [(control[a:b], data[c:d]) for a, b, c, d in cuts]


def decode(controls: list[bytes], data: list[bytes], counts: list[int]) -> np.ndarray:
    """The numbers of several documents, one after another."""
    stored = MASKS[np.frombuffer(b"".join(controls), np.uint8)].reshape(-1, 4)[_places(np.array(counts, np.int64))]
    values = np.zeros(stored.shape, np.uint8)
    values[stored] = np.frombuffer(b"".join(data), np.uint8)
    return values.reshape(-1).view("<u4")


def _first_coding(docs: DataFrame, text_col: str, tokenizer: str, end_id: int) -> DataFrame:
    """Documents in plain ids, coded; and one row of each task that counts its tokens instead."""
    encoder, end = shared_text_ids(docs.sparkSession, tokenizer), end_id.to_bytes(4, "little")
    named = docs.select("doc_id", F.col(f"`{text_col}`").cast("binary").alias("text"))
    tally = [T.StructField(c, T.ArrayType(T.LongType())) for c in ("tokens", "times")]
    schema = T.StructType([named.schema["doc_id"], T.StructField("n_tokens", T.LongType()), *CODED, *tally])

    def code(batches):
        text_ids, seen, kind = encoder().encode, np.zeros(0, np.int64), pa.null()
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            ids = [text_ids(text) + end for text in batch.column(1).to_pylist()]
            values, counts = np.frombuffer(b"".join(ids), "<u4"), [len(i) // 4 for i in ids]
            new = np.bincount(values, minlength=len(seen))
            new[: len(seen)] += seen
            seen, kind = new, batch.column(0).type
            control, data = zip(*encode(values, counts))
            none = pa.nulls(len(ids), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(control, pa.binary()), pa.array(data, pa.binary()), none, none],
                names=schema.names,
            )
        if len(seen):
            tokens = np.flatnonzero(seen)
            tallies = [pa.array([list_], pa.list_(pa.int64())) for list_ in (tokens, seen[tokens])]
            empty = [pa.nulls(1, t) for t in (kind, pa.int64(), pa.binary(), pa.binary())]
            yield pa.RecordBatch.from_arrays(empty + tallies, names=schema.names)

    return named.mapInArrow(code, schema)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, text_col: str = "text") -> None:
    """Encode all texts into token-id files below the new folder ``path``.

    Null texts count as empty: the end id alone. Documents with equal or null ids are
    written each, null ids first. The vocabulary is bounded by the tokenizer's.
    """
    spark = docs.sparkSession
    scratch = fresh_path(spark, "token-ids")
    _first_coding(docs, text_col, tokenizer, end_id).write.option("compression", "zstd").parquet(scratch)
    first = spark.read.parquet(scratch)
    tallies = first.where("tokens is not null").select(F.explode(F.arrays_zip("tokens", "times")).alias("t"))
    counts = tallies.groupBy(F.col("t.tokens").alias("token")).agg(F.sum("t.times").alias("n"))

    # At most one row per entry of the tokenizer's vocabulary.
    ranked = [r.token for r in counts.sort(F.desc("n"), "token").select("token").collect()]
    spark.createDataFrame(list(enumerate(ranked)), "rank long, token long").coalesce(1).write.parquet(f"{path}/vocabulary")
    rank = np.zeros(max(ranked, default=0) + 1, "<u4")
    rank[ranked] = np.arange(len(ranked))
    ranks = spark.sparkContext.broadcast(rank)

    def by_rank(controls, data, counts):
        return encode(ranks.value[decode(controls, data, counts)], counts)

    # Ordered first: a range shuffle computes what lies below it twice, to sample the ids.
    ids = first.where("tokens is null").select("doc_id", "n_tokens", "control", "data")
    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    coded = with_columns(ordered, ["control", "data", "n_tokens"], CODED, by_rank)
    coded.withColumn("place", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token-id files: ``doc_id, place, n_tokens`` and ``ids`` (32-bit, little-endian).

    ``place`` ascends in the order of the files.
    """
    vocabulary = spark.read.parquet(f"{path}/vocabulary").sort("rank").select("token").collect()
    tokens = spark.sparkContext.broadcast(np.array([r.token for r in vocabulary], "<u4"))

    def compute(controls, data, counts):
        ids, ends = tokens.value[decode(controls, data, counts)].tobytes(), (4 * np.cumsum(counts)).tolist()
        return [(ids[a:b],) for a, b in zip([0, *ends], ends)]

    stored = spark.read.parquet(f"{path}/documents")
    ids = [T.StructField("ids", T.BinaryType())]
    return with_columns(stored, ["control", "data", "n_tokens"], ids, compute, consume=True).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token-id files, and list from them what each one holds."""
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    held = read_token_files(spark, path).select(
        "doc_id", "place", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
    # Ids before a document: those of earlier files (one row each), then of its own file.
    held = held.withColumn("file", F.shiftright("place", 33))
    sizes = spark.read.parquet(f"{path}/documents").groupBy(F.shiftright("place", 33).alias("file")).agg(F.sum("n_tokens").alias("held"))
    earlier = F.sum("held").over(Window.orderBy("file")) - F.col("held")
    files = sizes.select("file", earlier.alias("earlier"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("place")) - F.col("n_tokens")
    return held.join(files, "file").select("doc_id", (F.col("earlier") + inside).alias("start"), "n_tokens", "ids_crc32")
