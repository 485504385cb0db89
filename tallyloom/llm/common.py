"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words of a text whose letters A-Z are in lower case: runs of digits, letters and
# anything beyond ASCII. On UTF-8 bytes and in a Java regular expression.
WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ROWS = 256  # rows handled at once in Python, which bounds a worker's memory
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_bytes(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text; a null text has none."""
    return WORD_BYTES.findall(text.lower()) if text else []


def with_columns(
    df: DataFrame,
    inputs: list[str],
    outputs: list[T.StructField],
    compute: Callable[..., list[tuple]],
    consume: bool = False,
) -> DataFrame:
    """``df`` plus columns computed batch by batch in Python.

    ``compute`` gets one list per input column and returns one tuple of output
    values per row. Text and binary inputs arrive as UTF-8 bytes. Output columns
    replace columns of ``df`` with the same names; all others pass through, but with
    ``consume`` the input columns, which may be large, do not.
    """
    names = {f.name.lower() for f in outputs} | {c.lower() for c in inputs if consume}
    keep = [c for c in df.columns if c.lower() not in names]
    fed = df.select(
        *[F.col(f"`{c}`") for c in keep],
        *[_as_binary(df, c).alias(f"_in_{i}") for i, c in enumerate(inputs)],
    )
    schema = T.StructType([df.schema[c] for c in keep] + outputs)
    kinds = [_arrow_type(f.dataType) for f in outputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            rows = compute(*[batch.column(len(keep) + i).to_pylist() for i in range(len(inputs))])
            columns = list(zip(*rows)) if rows else [()] * len(kinds)
            made = [pa.array(list(v), type=k) for v, k in zip(columns, kinds)]
            arrays = [batch.column(i) for i in range(len(keep))] + made
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [f.name for f in outputs])

    return fed.mapInArrow(run, schema)


def _as_binary(df: DataFrame, name: str):
    column = F.col(f"`{name}`")
    return column.cast("binary") if isinstance(df.schema[name].dataType, T.StringType) else column


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
