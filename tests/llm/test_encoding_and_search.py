"""Word lexicon, ranked search and fill-in-the-middle against plain versions of them."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm import fill_middle, ranked_search, word_lexicon
from tallyloom.llm.tokens import tokenizer_path

BYTE_LEVEL = tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd white space, letters of all kinds, marks and very long words."""
    draw = random.Random(8)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\xa0", "Word", "word", "é", "漢字", ",", "'s", "12", "½", "<|endoftext|>", "🙂", "the"]
    made = ["".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(400)]
    made += ["the cat sat on the mat, and the cat slept. " * 40, "ab" * 5000, "a" * 3001, "x y " * 400_000, "", None]
    return made


def test_transducer_finds_its_words_and_no_others():
    draw = random.Random(1)
    words = {"".join(draw.choices("abc", k=draw.randint(1, 7))).encode(): [draw.randint(0, 9) for _ in range(draw.randint(0, 3))] for _ in range(500)}
    words[b""] = [7]
    table = word_lexicon.compile_words(words)
    asked = list(words) + ["".join(draw.choices("abcd", k=draw.randint(1, 9))).encode() for _ in range(500)]
    expected = [np.array(words[w], "<u4").tobytes() if w in words else None for w in asked]
    assert word_lexicon.Lexicon(table).find(asked) == expected
    assert word_lexicon.Lexicon(word_lexicon.compile_words({})).find([b"a", b""]) == [None, None]


def test_endings_are_shared():
    stems, endings = [b"walk", b"talk", b"jump", b"look"], [b"", b"s", b"ed", b"ing", b"ings"]
    table = word_lexicon.compile_words({s + e: [1] for s in stems for e in endings})
    alone = word_lexicon.compile_words({b"walk" + e: [1] for e in endings})
    assert table[0] <= alone[0] + 4 * 3  # each further stem adds its own letters only


def test_encoding_equals_the_tokenizer(spark, texts):
    plain = Tokenizer.from_file(BYTE_LEVEL)
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    encoded = word_lexicon.encode(docs, BYTE_LEVEL)
    assert encoded.columns == ["doc_id", "ids"]
    found = word_lexicon.decode(encoded, BYTE_LEVEL).collect()
    assert len(found) == len(rows)
    for r in found:
        text = ("no id" if r.doc_id is None else texts[r.doc_id]) or ""
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.text == plain.decode(ids, skip_special_tokens=False)
    assert word_lexicon.encode(docs.limit(0), BYTE_LEVEL).count() == 0


def test_frequent_words_come_from_all_texts(spark):
    docs = spark.createDataFrame([("b a a b a",), ("a c b, b",), (None,)], "text string")
    assert sorted(word_lexicon.frequent_words(docs)) == [" a", " b"]
    assert word_lexicon.frequent_words(docs, most=1) == [" a"]


def brute_search(docs, items, k=50):
    terms = {d: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "") for d, t in docs}
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = {d: [w.translate(fold) for w in ws] for d, ws in terms.items() if ws}
    count, total = len(terms), sum(map(len, terms.values()))
    rows = []
    for item, text in items:
        scores = {}
        for word in {w.translate(fold) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")}:
            held = sum(word in ws for ws in terms.values())
            weight = math.floor(1000 * math.log((2 * count + 2) / (2 * held + 1)))
            for d, ws in terms.items():
                tf = ws.count(word)
                length = 100 - 50 + 50 * len(ws) * count // total
                scores[d] = scores.get(d, 0) + weight * (1_000_000_000 * tf // (1000 * tf + 20 * length))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        rows += [(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return rows


@pytest.mark.parametrize("cells, opened, block_bytes", [(1_500_000, 256, 1 << 20), (300, 3, 60)])
def test_search_equals_brute_force(spark, monkeypatch, cells, opened, block_bytes):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "OPENED", opened)
    draw = random.Random(2)
    words = [f"w{int(draw.paretovariate(0.6)) % 300}" for _ in range(6000)] + ["É", "é", "Mixed", "mixed"]
    docs = [(k, " ".join(draw.choices(words, k=draw.randint(1, 40)))) for k in draw.sample(range(10_000), 300)]
    docs += [(20_000 + k, docs[0][1]) for k in range(70)]  # more equal scores than are listed
    docs += [(30_000, None), (30_001, ""), (30_002, " .,;")]
    items = [(k, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for k in range(12)]
    items += [(50, docs[0][1]), (51, "unheard of"), (52, None), (53, ""), (None, "mixed w1")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(4)
    found = ranked_search.rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == set(brute_search(docs, items))


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [r.doc_id for r in ranked_search.rank_documents(docs, items).orderBy("rank").collect()] == [1, 1, None]
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def test_fill_in_middle(spark, texts):
    texts = [t for t in texts if t is None or len(t) < 50_000] + ["has <S> in it"]
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[3]], "doc_id long, text string, form string")
    made = fill_middle.fill_in_middle(docs).withColumn("restored", fill_middle.restored()).collect()
    assert len(made) == len(rows) + 1
    for r in made:
        text = texts[r.doc_id] or ""
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
        if not text or "<S>" in text or h3 % 100 >= 90:
            expected = ("plain", None, None, text)
        elif h4 % 100 < 20:
            expected = ("spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
        else:
            expected = ("psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == expected
        assert r.n_units == len(text) and r.restored == text
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_fill_in_middle_by_words(spark):
    docs = spark.createDataFrame([(k, "one two  three four five ") for k in range(40)] + [(None, "one ")], "doc_id long, text string")
    made = fill_middle.fill_in_middle(docs, unit=r"\S+\s*").withColumn("restored", fill_middle.restored()).collect()
    assert {r.n_units for r in made if r.doc_id is not None} == {5}
    assert all(r.restored == ("one two  three four five " if r.doc_id is not None else "one ") for r in made)
    assert {r.prefix_chars for r in made if r.prefix_chars is not None} <= {0, 4, 9, 15, 20, 25}
