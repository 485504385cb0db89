"""Secret scans: who else has this credential tells examples from live ones.

Patterns propose candidates in every text. The hash of each candidate is counted
over the whole corpus by distinct repositories and owners. One that many owners
have is a copied example; one that only a few have looks live.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.llm.common import with_columns
from tallyloom.llm.personal import span_list
from tallyloom.session import saved
from tallyloom.sources.tables import read_table

# Each run is entered at its first character only, so the search is linear.
PATTERNS = {
    "assign": re.compile(
        r"(?ai:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"(?<![0-9a-f])([0-9a-f]{24,})"),
    "host_token": re.compile(r"(?<![A-Za-z0-9_])(gh[pousr]_[A-Za-z0-9]{36,})"),
    "web_token": re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})"),
    "private_key": re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=\s]{32,})"),
}
BASE = ("assign", "access", "hex")
LEAST_LENGTH = 6  # shorter values are no secrets, and the search goes on after them
COPIED_OWNERS = 5  # owners that make a candidate a copied example
COPIED_REPOSITORIES = 8
SPAN = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("hash", T.BinaryType()),
    ]
)


def find_candidates(text: str) -> list[dict]:
    """Candidate secrets of a text by start, then in the order of ``PATTERNS``."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in pattern.finditer(text):
            if len(m[1]) < LEAST_LENGTH:
                continue
            digest = hashlib.sha256("".join(m[1].split()).encode()).digest()
            found.append((m.start(), rank, {"kind": kind, "start": m.start(), "end": m.end(), "hash": digest}))
    return [span for _, _, span in sorted(found, key=lambda f: f[:2])]


def ownership(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners of every candidate hash in the corpus.

    ``found`` has ``repository, owner, spans``. Copies within one repository are
    merged before anything is counted, so a widely copied example stays cheap.
    """
    seen = found.select("repository", "owner", F.explode("spans.hash").alias("hash")).distinct()
    owners = seen.groupBy("hash", "owner").agg(F.count("*").alias("n"))
    return owners.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))


def scan(docs: DataFrame, owner: Column, repository: Column, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``spans`` and those of them that look ``live``.

    Null and empty texts have no spans, repeated rows are scanned each, and null
    owners or repositories count as one. Columns named ``spans``, ``live``,
    ``owner``, ``repository`` or ``row`` are replaced.
    """
    named = docs.withColumns(
        {"_owner": F.coalesce(owner.cast("string"), F.lit("")), "_repository": F.coalesce(repository.cast("string"), F.lit(""))}
    ).drop("owner", "repository", "live", "row")
    named = named.withColumnsRenamed({"_owner": "owner", "_repository": "repository"})

    def compute(texts):
        return [(find_candidates(t.decode()) if t else [],) for t in texts]

    found = with_columns(named, [text_col], [T.StructField("spans", T.ArrayType(SPAN))], compute, consume=True)
    found = saved(found.withColumn("row", F.monotonically_increasing_id()), "secrets")
    copied = ownership(found).where((F.col("owners") >= COPIED_OWNERS) | (F.col("repositories") >= COPIED_REPOSITORIES))
    spans = found.select("row", F.explode("spans").alias("span"))
    live = spans.join(copied, F.col("span.hash") == F.col("hash"), "left_anti")
    live = live.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("span.start", "span.end", "span.kind"))).alias("live"))
    return found.join(live, "row", "left").drop("row", "owner", "repository")


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: candidate secrets, and how many of them look live.

    A document's source is taken as the owner, its part in one language as a repository.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    found = scan(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    counts = [
        F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in BASE
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_list(F.filter("spans", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        F.coalesce(F.size("live"), F.lit(0)).cast("long").alias("n_live"),
    )


def redact(docs: DataFrame, owner: Column, repository: Column, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every live-looking secret in its texts replaced by ``mark``.

    Overlapping secrets are replaced once, together. All other rows stay as they are.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # Rows are told apart by 128 bits; equal rows share a key, and their secrets.
    key = F.struct(F.xxhash64(*columns).alias("one"), F.xxhash64(F.lit(1), *columns).alias("two"))
    source = F.col(f"`{text_col}`")
    live = scan(docs.select(key.alias("key"), source.alias("text"), owner.alias("of"), repository.alias("within")), F.col("of"), F.col("within"))
    live = live.where("live is not null").groupBy("key").agg(F.first("live").alias("live"))
    joined = docs.select(key.alias("key"), F.struct(*columns).alias("doc")).join(live, "key", "left")
    text = F.col("doc").getField(text_col)
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    cut = F.aggregate(
        "live",
        start,
        lambda acc, s: F.struct(
            F.when(s["start"] < acc["end"], acc["text"])
            .otherwise(F.concat(acc["text"], F.substring(text, acc["end"] + 1, s["start"] - acc["end"]), F.lit(mark)))
            .alias("text"),
            F.greatest(acc["end"], s["end"]).alias("end"),
        ),
        lambda acc: F.concat(acc["text"], F.substring(text, acc["end"] + 1, F.length(text))),
    )
    redacted = F.when(F.col("live").isNull(), text).otherwise(cut)
    return joined.select(*[(redacted if c == text_col else F.col("doc").getField(c)).alias(c) for c in docs.columns])
