"""Results of whole text files, published while lines keep streaming in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import broadcast_if_small, salted_join
from tallyloom.operators.sequence import ngrams
from tallyloom.operators.text import shuffle_tasks
from tallyloom.session import saved
from tallyloom.sources.tables import FILE_ENDS_SCHEMA, TEXT_LINES_SCHEMA
from tallyloom.streaming.common import RunningTable, output_path, read_batches, reused, run, stream_table, write_batch

BLOCK = 64  # line numbers per stored mask
SENT_FILES = 1_000_000  # finished files whose names are sent to every task, in place of a shuffle of the text


def streaming_finished_file_ngrams(spark: SparkSession, data_dir: str, n: int = 2, out_path: str | None = None,
                                   available_now: bool = True, max_files: int | None = None) -> DataFrame:
    """N-gram counts of every text file that has arrived completely: file_path, ngram, cnt.

    A file is finished once ``file_ends`` names its last line (1 or more) and all lines up
    to it have arrived; lines with other numbers are ignored. Its counts are published once
    and never revised. The order of lines and notices, and repeats of them, change nothing.

    The job keeps no text. It marks which line numbers have arrived, one bit each, and in
    which data files of the table they stand. When a text file is finished, only these
    data files are read again, so data files must stay until their text files are published.
    """
    out_path = output_path(spark, "stream-finished-files", out_path)
    arrived = RunningTable(f"{out_path}/arrived", ("file_path", "block"), "lines bigint", "bit_or(lines)", ("string", "bigint"))
    places = RunningTable(f"{out_path}/places", ("file_path", "data_file"), "seen boolean", "max(seen)", ("string", "string"))
    ends = RunningTable(f"{out_path}/ends", ("file_path",), "last_line_no bigint", "max(last_line_no)")
    counts_path, done_path = f"{out_path}/counts", f"{out_path}/published"
    counts_schema = "file_path string, ngram string, cnt bigint"

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines = batch.where("line_no >= 1")
        block, bit = F.expr(f"line_no div {BLOCK}"), F.expr(f"shiftleft(1L, cast(line_no % {BLOCK} as int))")
        arrived.add(lines.groupBy("file_path", block.alias("block")).agg(F.bit_or(bit).alias("lines")), batch_id)
        places.add(lines.select("file_path", "data_file", F.lit(True).alias("seen")).distinct(), batch_id)
        ends.add(batch.where("last_line_no >= 1").groupBy("file_path").agg(F.max("last_line_no").alias("last_line_no")), batch_id)

        # Only files that this batch has touched can be finished by it.
        published = read_batches(session, done_path, "file_path string", before=batch_id)
        touched = batch.select("file_path").distinct().join(published, "file_path", "left_anti")
        asked = ends.read(session, batch_id + 1).join(touched, "file_path", "left_semi")
        masks = salted_join(arrived.read(session, batch_id + 1), asked, ["file_path"])
        # Bits beyond the last line are shifted out of the block that holds it.
        beyond = F.expr(f"{BLOCK - 1} - cast(last_line_no % {BLOCK} as int)")
        within = F.when(F.col("block") == F.expr(f"last_line_no div {BLOCK}"), F.call_function("shiftleft", "lines", beyond)).otherwise(F.col("lines"))
        held = masks.where(f"block <= last_line_no div {BLOCK}").groupBy("file_path", "last_line_no").agg(F.sum(F.bit_count(within)).alias("held"))
        finished = saved(held.where("held = last_line_no").select("file_path", "last_line_no"), "finished-files")
        stands = places.read(session, batch_id + 1).join(finished, "file_path", "left_semi").select("data_file").distinct()
        files = [r.data_file for r in stands.toLocalIterator()]
        if files:
            text = session.read.schema(TEXT_LINES_SCHEMA).parquet(*files).select("file_path", "line_no", "line")
            sent, small = broadcast_if_small(finished, SENT_FILES)
            whole = text.join(sent, "file_path") if small else salted_join(text, finished, ["file_path"])
            whole = whole.where("line_no between 1 and last_line_no")
            # N-grams seldom repeat within a file, so a task holds nearly all that it counts.
            grams = ngrams(whole.drop("last_line_no"), n, tasks=shuffle_tasks(text))
            found = grams.groupBy("file_path", "ngram").agg(F.count("*").alias("cnt"))
            write_batch(found, counts_path, batch_id)
        write_batch(finished.select("file_path"), done_path, batch_id)

    lines = stream_table(spark, data_dir, "text_lines", TEXT_LINES_SCHEMA, max_files).select(
        "file_path", "line_no", F.col("_metadata.file_path").alias("data_file"), F.lit(None).cast("bigint").alias("last_line_no"))
    notices = stream_table(spark, data_dir, "file_ends", FILE_ENDS_SCHEMA, max_files).select(
        "file_path", F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("data_file"), "last_line_no")
    run(lines.unionByName(notices), f"{out_path}/_checkpoint", reused(apply), output_mode="append", available_now=available_now)
    return read_batches(spark, counts_path, counts_schema).drop("batch_id")
