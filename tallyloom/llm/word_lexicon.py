"""Byte-pair encoding by a lexicon of frequent words, and decoding.

The words that are frequent in the corpus are compiled, with their token ids, into a
minimal acyclic transducer: words share the states of common beginnings and of common
endings. Each arc carries how many words come before those behind it, so the sum along
a path is the number of its word, which leads to the word's ids. The transducer is one
flat file that every Python worker of a machine maps into memory. Words that it lacks
are merged pair by pair by the tokenizer's own merge table.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from itertools import chain
from struct import pack

import numpy as np
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tallyloom.llm.common import with_columns
from tallyloom.llm.tokens import BYTE_LETTERS, tokenizer_path
from tallyloom.session import saved
from tallyloom.sources.tables import read_table

# How byte-level tokenizers cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
INNER_SPACE = regex.compile(r"(?<=\S) (?=\S)")  # a word always starts here
LEXICON = 100_000  # words compiled at most
LEAST = 2  # occurrences that make a word frequent
PART = 1 << 19  # characters cut into words at once
MERGED = 100_000  # merged words that one task remembers
LABELS = 257  # bytes, and the end of a word
END = 256


class Merger:
    """Merges the bytes of single words pair by pair, by the merge table of a tokenizer file."""

    def __init__(self, definition: str):
        self.model = Tokenizer.from_str(definition).model

    def ids(self, word: str) -> list[int]:
        letters = word if word.isalpha() and word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [t.id for t in self.model.tokenize(letters)]


def special_tokens(definition: str) -> dict[str, int]:
    """Tokens that stand for themselves in a text, whatever is around them."""
    return {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}


def token_bytes(definition: str) -> list[bytes]:
    """What each id of a byte-level tokenizer file stands for."""
    special, ids = special_tokens(definition), json.loads(definition)["model"]["vocab"]
    back = {letter: byte for byte, letter in BYTE_LETTERS.items()}
    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, k in ids.items():
        tokens[k] = token.translate(back).encode("latin-1")
    for token, k in special.items():
        tokens[k] = token.encode()
    return tokens


def compile_words(words: dict[bytes, list[int]]) -> np.ndarray:
    """The transducer of some words with their ids, as one flat array.

    It holds the numbers of arcs and words, then keys, targets and skipped words of all
    arcs in ascending order of key, where each word's ids start, and the ids.
    """
    ordered = sorted(words)
    states: dict[tuple, int] = {}  # arcs of a state -> its number; equal states are one
    held: list[int] = []  # words behind each state
    path: list[list[tuple[int, int]]] = [[]]
    last = b""

    def close(depth: int) -> None:
        """Finish the states of the last word below ``depth``."""
        while len(path) > depth + 1:
            arcs = tuple(path.pop())
            state = states.setdefault(arcs, len(states))
            if state == len(held):
                held.append(sum(1 if label == END else held[to] for label, to in arcs))
            path[-1].append((last[len(path) - 1], state))

    for word in ordered:
        shared = len(os.path.commonprefix((last, word)))
        close(shared)
        path.extend([] for _ in word[shared:])
        path[-1].append((END, 0))
        last = word
    close(0)
    root = tuple(path[0])
    rows = []
    for state, arcs in [(0, root)] + [(number + 1, arcs) for arcs, number in states.items()]:
        skipped = 0
        for label, to in arcs:
            rows.append((state * LABELS + label, to + 1, skipped))
            skipped += 1 if label == END else held[to]
    arcs = np.array(sorted(rows), np.int32).reshape(-1, 3)
    starts = np.cumsum([0] + [len(words[w]) for w in ordered])
    ids = [k for w in ordered for k in words[w]]
    return np.concatenate([[len(arcs), len(ordered)], *arcs.T, starts, ids]).astype("<i4")


class Lexicon:
    """Looks words up in a compiled transducer, all at once, one byte further in each step."""

    def __init__(self, table: np.ndarray):
        table = np.asarray(table)
        arcs, words = int(table[0]), int(table[1])
        parts = np.split(table[2:], np.cumsum([arcs, arcs, arcs, words + 1]))
        self.keys, self.targets, self.skips, self.starts, ids = parts
        self.ids = memoryview(ids.view(np.uint8))

    def _follow(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word as little-endian 32-bit integers; None where it is not listed."""
        found: list[bytes | None] = [None] * len(words)
        if not len(self.keys) or not words:
            return found
        text = np.frombuffer(b"".join(words) + b"\0", np.uint8).astype(np.int32)
        ends = np.cumsum([len(w) for w in words])
        row = np.arange(len(words))
        at = ends - [len(w) for w in words]
        state, number = np.zeros(len(words), np.int32), np.zeros(len(words), np.int64)
        while len(row):
            over = at == ends[row]
            arc, good = self._follow(state * LABELS + np.where(over, END, text[at]))
            number += self.skips[arc]
            done = good & over
            for k, n in zip(row[done].tolist(), number[done]):
                found[k] = bytes(self.ids[4 * self.starts[n] : 4 * self.starts[n + 1]])
            on = good & ~over
            row, at, state, number = row[on], at[on] + 1, self.targets[arc[on]], number[on]
        return found


def frequent_words(docs: DataFrame, text_col: str = "text", most: int = LEXICON) -> list[str]:
    """The most frequent words between spaces, at most ``most``, each with the space before it.

    They are counted over all texts.
    """
    words = docs.select(F.explode(F.split(F.col(f"`{text_col}`"), " ")).alias("word"))
    counts = words.where(F.col("word").rlike(r"^\p{L}{1,40}\z")).groupBy("word").count()
    counts = saved(counts.where(F.col("count") >= LEAST), "word-counts")
    # Words are taken in whole classes of similar counts, so few rows reach the driver.
    size = F.floor(8 * F.log2("count"))
    least, taken = None, 0
    for r in counts.groupBy(size.alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("size")).collect():
        taken += r.n
        if taken > most:
            break
        least = r.size
    if least is None:
        return []
    return [f" {r.word}" for r in counts.where(size >= least).select("word").collect()]


def _share_lexicon(spark: SparkSession, words: list[str], merger: Merger) -> str:
    """Compile words into a file that Spark hands to every executor; returns its name.

    The file is written where Spark keeps such files on the driver, and goes with them.
    Executors that join later fetch it too.
    """
    signs = [chr(c) for c in range(0x21, 0x7F)]
    listed = set(chain(words, signs, (f" {s}" for s in signs), (" ", "\n")))
    table = compile_words({w.encode(): merger.ids(w) for w in listed})
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    folder = os.path.join(SparkFiles.getRootDirectory(), "compiled")
    os.makedirs(folder, exist_ok=True)
    np.save(os.path.join(folder, name), table)
    spark.sparkContext.addFile(os.path.join(folder, name))
    return name


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that end where a word does."""
    start = 0
    while len(text) - start > PART:
        cut = INNER_SPACE.search(text, start + PART)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` in place of the text: its token ids as little-endian 32-bit integers.

    ``tokenizer`` is the path of a byte-level tokenizer file. The ids are those that its
    merges give for the whole text; its special tokens are recognised. Null and empty
    texts have no ids; repeated rows are encoded each; a column named ``ids`` is replaced.
    """
    spark = docs.sparkSession
    definition = _read(tokenizer)
    special = special_tokens(definition)
    name = _share_lexicon(spark, frequent_words(docs, text_col), Merger(definition))
    shared = spark.sparkContext.broadcast(definition)
    marks = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
    tools: list = []  # made by each task that needs them
    merged: dict[str, bytes] = {}

    def words_of(text: str) -> list[str]:
        if not special or not marks.search(text):
            return WORDS.findall(text)
        pieces = marks.split(text)  # every second piece is a special token
        return [w for k, p in enumerate(pieces) for w in ([p] if k % 2 else WORDS.findall(p))]

    def ids_of(words: list[str]) -> dict[str, bytes]:
        if not tools:
            tools.extend([Lexicon(np.load(SparkFiles.get(name), mmap_mode="r")), Merger(shared.value)])
        lexicon, merger = tools
        known = {w: merged.get(w) for w in words}
        new = [w for w, ids in known.items() if ids is None]
        for word, ids in zip(new, lexicon.find([w.encode() for w in new])):
            if ids is None:
                numbers = [special[word]] if word in special else merger.ids(word)
                ids = pack(f"<{len(numbers)}I", *numbers)
                if len(merged) < MERGED and len(word) < 64:
                    merged[word] = ids
            known[word] = ids
        return known

    def compute(texts):
        rows: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []

        def flush():
            known = ids_of(list(chain.from_iterable(words for _, words in waiting)))
            for k, words in waiting:
                rows[k].append(b"".join([known[w] for w in words]))
            waiting.clear()

        size = 0
        for k, text in enumerate(texts):
            for part in _parts((text or b"").decode()):
                waiting.append((k, words_of(part)))
                size += len(part)
                if size >= PART:
                    flush()
                    size = 0
        flush()
        return [(b"".join(parts),) for parts in rows]

    return with_columns(docs, [text_col], [T.StructField("ids", T.BinaryType())], compute, consume=True)


def decode(encoded: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its ``ids``, special tokens included.

    Bytes that are no UTF-8, as ids cut out of a text may give, become replacement
    characters. Null ids give an empty text; a column named like the text is replaced.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast(token_bytes(_read(tokenizer)))

    def compute(rows):
        table = tokens.value
        return [
            (b"".join([table[k] for k in np.frombuffer(ids or b"", "<u4").tolist()]).decode("utf-8", "replace"),)
            for ids in rows
        ]

    return with_columns(encoded, ["ids"], [T.StructField(text_col, T.StringType())], compute)


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, with digests of its ids and of the text decoded from them."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, tokenizer), tokenizer).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
