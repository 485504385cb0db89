"""Passages that repeat earlier text, however long, across lines and files.

The first place of a passage is the one in the lowest file path, then the lowest
position. Every window of ``min_tokens`` consecutive tokens that stood at an earlier
place is traced to the first place of its tokens; windows that follow each other both
here and there are one copied passage. So a copied file is one row, no matter how long,
and dropping all copied passages leaves one copy of everything.

No step compares pairs of places. Each window is sent once to the others with the same
tokens, as hashes and numbers. A window that fills a large share of the corpus would meet
in one task, so such windows, found in a sample of lines, are looked up where they stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.sequence import ngrams
from tallyloom.session import saved

# Positions per chunk of a file: bounds the places that are put in order together.
CHUNK_TOKENS = 1 << 12
SAMPLE = 1 / 1024  # share of lines searched for very frequent windows
FREQUENT = 1024  # times that such a window stands in the sample


def _windows(lines: DataFrame, n: int) -> DataFrame:
    """Every window of n tokens: two hashes, h1 and h2, pos (1-based) and file.

    Shuffled rows compress best with what neighbours share at the end.
    """
    hashes = F.xxhash64("ngram").alias("h1"), F.xxhash64(F.lit(1), "ngram").alias("h2")
    return ngrams(lines, n).select(*hashes, "pos", F.col("file_path").alias("file"))


def _traced(lines: DataFrame, n: int, sample: float, frequent: int) -> DataFrame:
    """Every window that stood earlier, with its first place: file, pos, first_file, first_pos."""
    keys, place = ["h1", "h2"], F.struct("file", "pos")
    windows = _windows(lines, n)
    # The sample only decides how a window is looked up; one that it misses is found all the same.
    hot = saved(_windows(lines.sample(sample, seed=1), n).groupBy(*keys).count().where(F.col("count") >= frequent).select(*keys), "frequent-windows")
    same = Window.partitionBy(*keys).orderBy("file", "pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.first(place).over(same)
    if hot.isEmpty():
        traced = windows.withColumn("first", first)
    else:
        firsts = windows.join(F.broadcast(hot), keys).groupBy(*keys).agg(F.min(place).alias("first"))
        looked_up = windows.join(F.broadcast(saved(firsts, "first-places")), keys)
        traced = windows.join(F.broadcast(hot), keys, "left_anti").withColumn("first", first).unionByName(looked_up)
    return traced.select("file", "pos", F.col("first.file").alias("first_file"), F.col("first.pos").alias("first_pos")).where(
        "file != first_file or pos != first_pos")


def _runs(places: DataFrame, chunk_tokens: int) -> DataFrame:
    """Join neighbouring places whose first places are neighbours too: file, start, end, first_file, shift.

    Runs are formed inside chunks of positions. Only those that reach the border of a chunk
    are then joined across chunks.
    """
    size = F.lit(chunk_tokens)
    inside = Window.partitionBy("file", "chunk").orderBy("pos")
    shift = F.col("pos") - F.col("first_pos")
    goes_on = (F.lag("pos").over(inside) == F.col("pos") - 1) & (F.lag("first_file").over(inside) == F.col("first_file")) & (
        F.lag("shift").over(inside) == F.col("shift"))
    short = (
        places.select("file", "pos", "first_file", shift.alias("shift"), F.floor(F.col("pos") / size).alias("chunk"))
        .withColumn("new", F.when(goes_on, 0).otherwise(1))
        .withColumn("run", F.sum("new").over(inside))
        .groupBy("file", "chunk", "run")
        .agg(F.min("pos").alias("start"), F.max("pos").alias("end"), F.first("first_file").alias("first_file"), F.first("shift").alias("shift"))
        .select("file", "start", "end", "first_file", "shift")
    )
    short = saved(short, "short-runs")
    at_border = (F.col("start") % size == 0) | ((F.col("end") + 1) % size == 0)
    along = ["file", "first_file", "shift"]
    order = Window.partitionBy(*along).orderBy("start")
    breaks = F.coalesce((F.col("start") != F.lag("end").over(order) + 1).cast("long"), F.lit(0))
    long = (
        short.where(at_border)
        .withColumn("new", breaks)
        .withColumn("run", F.sum("new").over(order))
        .groupBy(*along, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return short.where(~at_border).unionByName(long.drop("run"))


def copied_passages(lines: DataFrame, min_tokens: int, chunk_tokens: int = CHUNK_TOKENS,
                    sample: float = SAMPLE, frequent: int = FREQUENT) -> DataFrame:
    """Passages of ``min_tokens`` or more tokens that stood earlier: file_path, pos, n_tokens,
    first_file, first_pos.

    The ``n_tokens`` tokens from ``pos`` (1-based place in the file's token sequence) equal
    those from ``first_pos`` in ``first_file``. Where parts of a copied passage stood first
    in different places, each part is a row; these overlap by up to ``min_tokens`` - 1 tokens.
    Passages may also overlap their own first place, as in a word said many times over.

    ``lines`` holds file_path, line_no and line; copies of a line count once. Windows are
    compared by 128 bits of hashes. Those that stand ``frequent`` times in a ``sample`` of the
    lines are looked up without meeting in one task; the result is the same.
    """
    if min_tokens < 1:
        raise ValueError(f"min_tokens must be at least 1, got {min_tokens}")
    # Numbers in the order of the paths stand for files, so that no place carries a path.
    files = lines.select("file_path").distinct().sort("file_path").withColumn("file", F.monotonically_increasing_id())
    files = saved(files, "file-numbers")
    numbered = lines.join(files, "file_path").select(F.col("file").alias("file_path"), "line_no", "line")
    runs = _runs(_traced(numbered, min_tokens, sample, frequent), chunk_tokens)
    firsts = files.select(F.col("file").alias("first_file"), F.col("file_path").alias("first_path"))
    return runs.join(files, "file").join(firsts, "first_file").select(
        "file_path",
        F.col("start").alias("pos"),
        (F.col("end") - F.col("start") + min_tokens).alias("n_tokens"),
        F.col("first_path").alias("first_file"),
        (F.col("start") - F.col("shift")).alias("first_pos"),
    )
