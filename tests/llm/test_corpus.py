"""Near-duplicates, packing, token files, pages and URLs on small made-up rows."""

import os
import random
import time
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tallyloom.llm import html_text, packing, simhash, token_files, urls
from tallyloom.llm.tokens import TextIds, tokenizer_path


def brute_fingerprint(text):
    words = (text or "").lower().split(" ") if text else []
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    """Smallest reachable number for a list of fingerprints."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= 3 and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


@pytest.mark.parametrize("bucket", [2048, 16])
def test_links_connect_what_brute_force_connects(spark, bucket):
    draw = random.Random(3)
    prints = [0]
    for _ in range(400):  # chains, dense groups and lone fingerprints
        base = draw.choice(prints) if draw.random() < 0.8 else draw.getrandbits(64)
        prints.append(base ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))))
    prints = list(dict.fromkeys(prints))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.find_links(spark.createDataFrame(signed, "fp long"), bucket=bucket)
    root = {r.node: r.root for r in simhash.find_roots(links).collect()}
    expected = brute_components(prints)
    groups = {}
    for (p,), label in zip(signed, expected):
        groups.setdefault(label, set()).add(root.get(p, p))
    assert all(len(roots) == 1 for roots in groups.values())
    assert len({next(iter(r)) for r in groups.values()}) == len(groups)


@pytest.mark.parametrize("pairs", [
    [(k, k + 1) for k in range(40)] + [(-5, 40), (100, 101), (7, 7)],
    [(0, k) for k in range(1, 60)] + [(k, k + 100) for k in range(50, 70)],
    [(random.Random(k).randint(-90, 90), random.Random(-k).randint(-90, 90)) for k in range(110)],
])
def test_roots_of_components(spark, pairs):
    root = {n: n for pair in pairs for n in pair}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    found = simhash.find_roots(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == {n: r for n, r in root.items() if n != r}


def test_near_duplicates(spark):
    draw = random.Random(5)
    base = " ".join(draw.choice("abcdefgh") + str(draw.randint(0, 99)) for _ in range(300))
    texts = {7: base, 3: base.upper(), 9: base + " tail", 4: None, 5: "", 6: "one two", 8: base[: len(base) // 3]}
    rows = [(k, t, "x") for k, t in texts.items()] + [(7, base, "again"), (None, base, "x"), (None, "lone words here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    prints = {r.doc_id: r.fingerprint % (1 << 64) for r in found if r.doc_id is not None}
    assert prints == {k: brute_fingerprint(t) for k, t in texts.items()}
    ids = sorted(texts)
    label = brute_components([prints[k] for k in ids])
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == {k: ids[g] for k, g in zip(ids, label)}
    kept = simhash.one_per_component(docs)
    assert kept.columns == docs.columns
    named = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert sorted(named) == sorted({ids[g] for g in label})
    assert kept.where("doc_id is null").select("text").collect() == [("lone words here",)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_an_id_with_several_texts_loses_none_of_them(spark):
    rows = [(1, "first of all some words"), (5, "first of all some words"), (5, "another text stands here"), (5, "another text stands here")]
    kept = simhash.one_per_component(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[2]]


def test_cached_encoding_equals_the_tokenizer():
    texts = [
        "It's  two  spaces.\n\n New\tline ! end ", "don't stop!!! <|endoftext|> a.<|endoftext|>b", "Ünï  çödé,x 漢字。 1234 a1b2 é.",
        "\x1c!\x1c ?\x85   x", "", "<|ENDOFTEXT|> Big", "WORD(word)#word $9.99%", " \t \n",
    ]
    parts = [" ", " ", "\n", "\t", "\x1c", "\xa0", "Word", "word", "é", "漢", ",", ".", "'s", "-", "7", "<|endoftext|>"]
    draw = random.Random(5)
    texts += ["".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(5000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        with open(tokenizer_path(name), encoding="utf-8") as file:
            known = TextIds(file.read(), folds=name.startswith("word"))
        plain = Tokenizer.from_file(tokenizer_path(name))
        assert known.encode(None) == b""
        for text, ids in [(t, known.encode(t.encode())) for t in texts * 2]:
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def check_packing(pieces, packed, capacity):
    assert len(packed) == len(pieces)
    rooms = {}
    for r in packed:
        rooms.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in rooms.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(rooms)


def test_packing_is_whole_and_tight(spark):
    draw = random.Random(1)
    pieces = [(k, 0, draw.choice((100, draw.randint(1, 60), draw.randint(1, 99)))) for k in range(900)] + [(5, 0, 7), (5, 0, 7)]
    df = spark.createDataFrame(pieces, "doc_id long, piece int, length long")
    used = check_packing(pieces, packing.pack(df, capacity=100, block=200).collect(), 100)
    assert used <= 1.02 * sum(n for _, _, n in pieces) / 100 + 40  # pieces over half a sequence leave gaps
    assert packing.pack(df.limit(0)).count() == 0


@pytest.mark.parametrize("sizes", [(51, 60), (1, 99), (30, 35)])
def test_packing_of_awkward_sizes_over_many_blocks(spark, sizes):
    """Pieces that hardly combine, and columns with any name."""
    draw = random.Random(7)
    pieces = [(k, 0, draw.randint(*sizes), k, "x", k) for k in range(700)]
    df = spark.createDataFrame(pieces, "doc_id long, piece int, length long, block long, own string, row long")
    packed = packing.pack(df, capacity=100, block=150)
    assert packed.columns == [*df.columns, "sequence_id", "offset"]
    packed = packed.collect()
    assert {(r.block, r.own, r.row) for r in packed} == {(k, "x", k) for k in range(700)}
    lengths = [p[2] for p in pieces]
    plain = packing.best_fit(np.array(lengths), np.argsort(-np.array(lengths)), 100, [])
    assert check_packing(pieces, packed, 100) <= 1.03 * len(plain)


@pytest.mark.parametrize("refitted", [0, 2000])
def test_crossover_keeps_every_piece_once(monkeypatch, refitted):
    monkeypatch.setattr(packing, "REFITTED", refitted)
    rng = np.random.default_rng(0)
    sizes = rng.integers(20, 60, 200)
    giver = packing.evolve(sizes, [], 100, seed=1)
    taker = np.arange(200)  # every piece alone
    child = packing.crossover(sizes, giver, taker, 100, rng)
    assert len(child) == 200 and set(child) == set(range(child.max() + 1))
    assert np.bincount(child, sizes).max() <= 100
    assert child.max() < taker.max()
    assert packing.evolve(sizes, [giver, taker], 100, seed=1).max() <= giver.max()


def test_filling_finds_the_best_combination():
    draw = random.Random(2)
    for _ in range(30):
        sizes = [draw.randint(1, 60) for _ in range(9)]
        groups = packing.fill_exactly(sizes, list(range(9)), 100, np.random.default_rng(0))
        assert sorted(i for g in groups for i in g) == list(range(9))
        left = set(range(9))
        for group in groups:
            total = sum(sizes[i] for i in group)
            first = [i for i in group if all(
                sum(sizes[i] for i in choice) <= total or sum(sizes[i] for i in choice) > 100
                for n in range(len(left)) for choice in ((i, *more) for more in combinations(left - {i}, n))
            )]
            assert total <= 100 and first  # no choice around one of its pieces fills the sequence better
            left -= set(group)


def test_evolved_packing_beats_plain_best_fit(spark):
    """Pieces that fill 200 sequences exactly, in threes; plain best fit needs far more."""
    draw, sizes = random.Random(4), []
    for _ in range(200):
        a = draw.randint(1560, 2000)
        b = draw.randint(1030, (4096 - a) // 2)
        sizes += [a, b, 4096 - a - b]
    pieces = [(k, 0, n) for k, n in enumerate(sizes)]
    plain = packing.best_fit(np.array(sizes), np.argsort(-np.array(sizes)), 4096, [])
    packed = packing.pack(spark.createDataFrame(pieces, "doc_id long, piece int, length long")).collect()
    used = check_packing(pieces, packed, 4096)
    assert 200 <= used <= 0.93 * len(plain)


def test_long_documents_are_cut(spark):
    docs = spark.createDataFrame([(1, "word " * 9000), (2, None), (3, "")], "doc_id long, text string")
    pieces = packing.cut(docs, tokenizer_path("word_bpe_49k.json")).orderBy("doc_id", "piece").collect()
    assert [(r.doc_id, r.piece, r.start, r.length) for r in pieces] == [
        (1, 0, 0, 4096), (1, 1, 4096, 4096), (1, 2, 8192, 809), (2, 0, 0, 1), (3, 0, 0, 1),
    ]


def test_variable_length_coding_round_trip():
    rng = np.random.default_rng(2)
    counts = [0, 1, 3, 4, 0, 5, 1000, 2]
    values = (rng.integers(0, 1 << 32, sum(counts)) >> rng.integers(0, 32, sum(counts))).astype("<u4")
    coded = token_files.encode(values, counts)
    assert [len(control) for control, _ in coded] == [-(-n // 4) for n in counts]
    assert token_files.decode(*map(list, zip(*coded)), counts).tolist() == values.tolist()
    assert token_files.decode([coded[5][0]], [coded[5][1]], [5]).tolist() == values[8:13].tolist()


def test_token_files_round_trip(spark, scratch_dir):
    texts = {5: "Hello world, hello", 1: None, 3: "漢字 <b>", 9: "", 4: "a " * 5000}
    rows = [(k, t, "x") for k, t in texts.items()] + [(5, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, control string").repartition(3)
    path = os.path.join(scratch_dir, "files")
    token_files.write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    found = token_files.read_token_files(spark, path).orderBy("place").collect()
    assert [r.doc_id for r in found] == [None, 1, 3, 4, 5, 5, 9]
    plain = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for r in found:
        if r.doc_id in (1, 3, 4, 9):
            ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
            assert zlib.crc32(bytes(r.ids)) == zlib.crc32(np.array(ids, "<u4").tobytes()) and r.n_tokens == len(ids)
    token_files.write_token_files(docs.limit(0), path + "-none", tokenizer_path("byte_bpe_50k.json"), end_id=2)
    assert token_files.read_token_files(spark, path + "-none").count() == 0


@pytest.fixture(scope="module")
def page_model():
    return html_text.train(html_text.labelled_pages())


def test_page_model_on_unseen_pages(page_model):
    right = total = 0
    for page in html_text.labelled_pages(60, seed=99):
        blocks = html_text.page_blocks(page)
        labels = page_model.decode(blocks)
        right += sum(int(b[3]) == label for b, label in zip(blocks, labels))
        total += len(blocks)
    assert right >= 0.98 * total


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href=/>Menu</a></nav>"
        "<article><h1>Fish &amp; chips</h1><p>One\n  <b>bold</b> line.<p>Two&nbsp;<br>lines.</p></article>"
        "<aside>More</aside><footer>&copy; me</footer>"
    )
    rows = [(1, page, "x"), (2, None, "x"), (3, "", "x"), (1, page, "x"), (4, "<" * 2000 + "<p", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = html_text.extract(pages).collect()
    assert [r.text for r in found if r.page_id == 1] == ["Fish & chips\n\nOne bold line.\n\nTwo lines."] * 2
    assert [r.text for r in found if r.page_id in (2, 3)] == ["", ""] and len(found) == 5


@pytest.mark.parametrize("start", [
    "<head><title>T</title><body>",
    "<head><meta charset=utf-8><title>T</title><style>p {}</style>",
    "<head><noscript><link href=a.css></noscript><script>var t</script></head><body>",
    "<head><noscript><img src=a.png></noscript><title>T</title></head><body>",
    "<head><template><p>Row</p></template><title>T</title><body>",
])
def test_page_text_keeps_all_of_the_article(page_model, start):
    article = "<article><h1>Sums</h1><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> hold.</p><noscript><p>A table.</p></noscript></article>"
    assert [b[1] for b in html_text.page_blocks(f"<html>{start}{article}")] == ["Sums", "Let x=1 hold.", "A table."]
    assert [b[1] for b in html_text.page_blocks("<head><title>T</title>Only text")] == ["Only text"]
    assert html_text.main_text(f"<html>{start}<nav><a href=/>Menu</a></nav>{article}", page_model) == "Sums\n\nLet x=1 hold.\n\nA table."


@pytest.mark.parametrize("page, text", [
    ("<body><p>{0}</p><p>{0}</p>", "{0}\n\n{0}"),
    ('<body><article class="post comment-open has-sidebar"><h1>Head</h1><p>{0}</p><p>{0}</p></article><footer>&copy; me</footer>', "Head\n\n{0}\n\n{0}"),
    ("<body><nav><a href=/>Menu</a></nav><article><p>Two words.</p><p>Some more.</p></article>", "Two words.\n\nSome more."),
    ('<body><div id="cookie-notice"><p>{0}</p></div><div class="page"><h1>Head</h1><p>{0}</p></div><div class="comments"><div class="comment"><p>{0}</p></div></div>', "Head\n\n{0}"),
])
def test_ordinary_pages(page_model, page, text):
    words = "This sentence was made up for the test, and it has quite a few words in it."
    assert html_text.main_text(page.format(words), page_model) == text.format(words)


@pytest.mark.parametrize("broken", ["<b>x</i>", "<a ", "<!-- ", "<div class=a>", "<a b='", "<a b=\">", "<title>", "<", "</", "<p", "<head>", "<script>", "&#x", "<![CDATA["])
def test_broken_pages_take_linear_time(broken):
    start = time.process_time()
    html_text.page_blocks(broken * 100_000, {"tag=b", "name=a"})
    html_text.page_blocks(broken * 100_000 + ">", {"tag=b", "name=a"})
    html_text.page_blocks("".join(f"<div class=c{k}>x" for k in range(20_000)), {"tag=div"})
    assert time.process_time() - start < 20


def test_url_verdicts(spark):
    cases = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "https://b.com/fr/#/de/": ("b.com", "/fr/", "com/fr/", "allow"),
        "https://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
        "https://spam.net/win/7": ("spam.net", "/win/7", None, "block"),
        "https://spam.net/news/7": ("spam.net", "/news/7", None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    labelled = [(f"https://spam.net/win/{k}", True) for k in range(60)] + [(f"https://spam.net/news/{k}", False) for k in range(80)]
    labelled = spark.createDataFrame(labelled + [(None, None)], "url string, unwanted boolean")
    rows = spark.createDataFrame([(u, "x") for u in cases] + [("", "x")], "url string, host string")
    found = urls.judge(rows, labelled).collect()
    assert len(found) == len(cases) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases
    assert urls.judge(rows.limit(0), labelled.limit(0)).count() == 0
