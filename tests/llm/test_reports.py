"""What the reports return for a whole data folder, against plain Python over the same texts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tallyloom.llm import (
    credentials,
    decontaminate,
    fill_middle,
    licenses,
    packing,
    personal,
    quality,
    simhash,
    token_files,
    word_lexicon,
)
from tallyloom.llm.tokens import tokenizer_path

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


def columns(df, *names):
    rows = df.select("doc_id", *names).collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_contamination(spark, folder, texts):
    items = {r.item_id: WORD.findall((r.text or "").translate(LOWER))
             for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    windows = {}
    for item, words in items.items():
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(item)
    sizes = {len(w) for w in windows}
    expected = {}
    for doc, text in texts.items():
        words, hit, found = WORD.findall(text.translate(LOWER)), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if (window := tuple(words[k : k + size])) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[window]
        listed = ",".join(sorted(map(str, found)))
        expected[doc] = (len(words), len(hit), len(found), sha(listed), bool(hit) and 20 * len(hit) >= len(words))
    report = decontaminate.contamination_report(spark, folder)
    assert columns(report, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_quality(spark, folder, texts):
    expected = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         sum(lines.values()) - len(lines), len(repeated), failed)
    report = quality.quality_report(spark, folder)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert columns(report, *names) == expected
    assert report.where("base_failed and kept").isEmpty()


def test_licenses(spark, folder, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    expected = {}
    for doc, text in texts.items():
        words = WORD.findall(text.translate(LOWER))
        found = [(k, label) for phrase, label in phrases.items() for k in range(len(words))
                 if words[k : k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in found]
        expected[doc] = (len(words), len(found), min(places, default=None), max(places, default=None),
                         ",".join(sorted({label for _, label in found})))
    report = licenses.license_report(spark, folder)
    assert columns(report, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data(spark, folder, texts):
    def digits(match):
        return re.sub(r"[^0-9]", "", match)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    expected = {}
    for doc, text in texts.items():
        spans = {kind: [m.span() for m in re.finditer(pattern, text) if valid(m[0])] for kind, (pattern, valid) in kinds.items()}
        listed = ",".join(f"{kind}:{a}:{b}" for kind in kinds for a, b in spans[kind])
        expected[doc] = (*map(len, spans.values()), sha(listed))
    report = personal.personal_data_report(spark, folder)
    assert columns(report, "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected


def test_secrets(spark, folder, texts):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [("assign", assign, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]
    expected = {}
    for doc, text in texts.items():
        spans = [(m.start(), order, kind, m.end()) for order, (kind, pattern, group, least) in enumerate(kinds)
                 for m in re.finditer(pattern, text) if len(m[group]) >= least]
        counts = Counter(s[2] for s in spans)
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))
        expected[doc] = (counts["assign"], counts["access"], counts["hex"], sha(listed))
    report = credentials.credential_report(spark, folder)
    assert columns(report, "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_near_duplicates(spark, folder, texts):
    prints = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    least = {doc: doc for doc in prints}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    for _ in prints:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    report = simhash.simhash_components(spark, folder)
    assert columns(report, "fingerprint", "component_id") == {doc: (f"{prints[doc]:016x}", least[doc]) for doc in prints}


def test_packing(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = {}
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            expected[doc, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    rows = packing.packed_documents(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096
    assert len(filled) <= 1 + -(-sum(filled.values()) // 4096)


def test_encodings(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.no_truncation()
    files, encoded, at = {}, {}, 0
    for doc, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        encoded[doc] = (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(tokenizer.decode(ids, skip_special_tokens=False)))
        files[doc] = (at, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4").tobytes()))
        at += len(ids) + 1
    assert columns(token_files.token_file_index(spark, folder), "start", "n_tokens", "ids_crc32") == files
    assert columns(word_lexicon.encoding_report(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == encoded


def test_fill_in_middle(spark, folder, texts):
    expected = {}
    for doc, text in texts.items():
        n, digest = len(text), sha(f"1:{doc}")
        h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
        low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            expected[doc] = (n, "plain", None, None, sha(text), sha(text))
        else:
            form = "spm" if h4 % 100 < 20 else "psm"
            moved = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
            expected[doc] = (n, form, low, high - low, sha(moved), sha(text))
    report = fill_middle.fill_in_middle_report(spark, folder)
    assert columns(report, "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256") == expected
