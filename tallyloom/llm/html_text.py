"""Main text of web pages: a linear-chain conditional random field over page blocks.

A page is cut into leaf blocks of text. Features of a block are its ancestor tags, the
words in their class, id and role attributes, and the look of its text. The chain model
weighs them together with the label of the block before, and Viterbi decoding picks the
most probable labels of the whole page.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Container
from html import unescape

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.llm.common import with_columns
from tallyloom.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Formulas stand in the line of text around them.
INLINE |= set("math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics annotation annotation-xml".split())
HIDDEN = set("script style head title template svg iframe object select textarea".split())
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
WORD = re.compile(r"[a-z]+")
MARKUP = re.compile(r"<(?=[A-Za-z/!?])")
COMMENT_END = re.compile(r"--!?>")
NAME = re.compile(r"<(/?)([A-Za-z][^\s/>]*)")
# A tag with quoted values, which may hold a >. Without a fit a tag ends at the next >.
TAG = re.compile(r"""</?[A-Za-z][^\s/>]*+(?:[^>"']++|(?<==)"[^"]*+"|(?<==)'[^']*+'|(?<!=)["'])*+>""")
NAMING = re.compile(r"""(?i)(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
# Their content is no markup.
RAW = {tag: re.compile(f"(?i)</{tag}") for tag in ("script", "style", "textarea", "title")}


class PageBlocks:
    """Leaf blocks of a page: (features of the ancestors, text, characters in links, marked).

    Reads the source once from start to end, however broken it is. ``known`` limits the
    features that are kept, so that deep nesting does not add up.
    """

    def __init__(self, known: Container[str] | None = None):
        self.known = known
        self.stack: list[tuple[str, frozenset, bool]] = []
        self.opened: Counter[str] = Counter()
        self.unclosed: set[str] = set()
        self.blocks: list[tuple[frozenset, str, int, bool]] = []
        self.parts: list[str] = []
        self.linked = self.hidden = self.links = 0

    def read(self, html: str) -> None:
        at = 0
        while at < len(html):
            start = MARKUP.search(html, at)
            if start is None:
                self.text(html[at:])
                break
            self.text(html[at : start.start()])
            at = self.markup(html, start.start())
        self.end_block()

    def markup(self, html: str, at: int) -> int:
        """Handle what starts at ``at``, and return where it ends. Unfinished markup takes the rest."""
        if html.startswith("<!--", at):
            end = COMMENT_END.search(html, at + 2)
            return end.end() if end else len(html)
        tag = TAG.match(html, at)
        end = tag.end() if tag else html.find(">", at) + 1
        if not end:
            return len(html)
        name = NAME.match(html, at)
        if name is None:  # a declaration or the like
            return end
        if name[1]:
            self.end(name[2].lower())
            return end
        tag, attributes = name[2].lower(), html[name.end() : end - 1]
        self.start(tag, attributes)
        if tag in RAW and tag not in self.unclosed:
            close = RAW[tag].search(html, end)
            if close:
                return close.start()
            if tag != "title":
                return len(html)
            self.unclosed.add(tag)
        return end

    def end_head(self):
        """Close a head without an end tag: the first thing that cannot stand in it ends it."""
        depth = len(self.stack)
        while depth and self.stack[depth - 1][0] == "noscript":
            depth -= 1
        if depth and self.stack[depth - 1][0] == "head":
            while len(self.stack) >= depth:
                self.pop()

    def start(self, tag: str, attributes: str):
        if self.hidden and tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE:
            self.end_block()
            if self.stack and self.stack[-1][0] in ("p", "li", "td", "th", "dt", "dd") and tag in ("p", self.stack[-1][0]):
                self.pop()
        elif tag in ("br", "annotation"):
            self.parts.append(" ")
        if tag in VOID:
            return
        _, above, marked = self.stack[-1] if self.stack else ("", frozenset(), False)
        if tag not in INLINE:
            own = {f"tag={tag}"}
            for value in NAMING.findall(attributes):
                for token in value.strip("\"'").lower().split():
                    own.add(f"name={token}")
                    own.update(f"word={w}" for w in WORD.findall(token))
            own = own if self.known is None else {f for f in own if f in self.known}
            above = above if own <= above else above | own
        self.stack.append((tag, above, marked or "data-main" in attributes))
        self.opened[tag] += 1
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def pop(self):
        tag = self.stack.pop()[0]
        self.opened[tag] -= 1
        self.hidden -= tag in HIDDEN
        self.links -= tag == "a"

    def end(self, tag: str):
        if tag not in INLINE:
            self.end_block()
        if self.opened[tag]:
            while self.stack[-1][0] != tag:
                self.pop()
            self.pop()

    def text(self, source: str):
        data = unescape(source) if "&" in source else source
        if self.hidden and data.strip():
            self.end_head()
        if not self.hidden and data:
            self.parts.append(data)
            self.linked += len(data) * (self.links > 0)

    def end_block(self):
        text = " ".join("".join(self.parts).split())
        if text:
            _, above, marked = self.stack[-1] if self.stack else ("", frozenset(), False)
            self.blocks.append((above, text, self.linked, marked))
        self.parts, self.linked = [], 0


def page_blocks(html: str, known: Container[str] | None = None) -> list[tuple[frozenset, str, int, bool]]:
    page = PageBlocks(known)
    page.read(html)
    return page.blocks


def features(blocks: list[tuple[frozenset, str, int, bool]]) -> list[list[str]]:
    """Features of each block of a page: its ancestors, its text, and the text next to it."""
    rows = []
    for above, text, linked, _ in blocks:
        size, share = min(len(text).bit_length(), 10), min(4, 4 * linked // len(text))
        look = [f"length={size}", f"linked={share}", f"sentence={text[-1] in '.!?:\"»”'}"]
        if "©" in text or "®" in text:
            look.append("mark=rights")
        if size > 5 and not share:
            look.append("prose")
        rows.append([*above, *look])
    prose = ["prose" in row for row in rows]
    for i, row in enumerate(rows):
        row.append(f"near={sum(prose[max(0, i - 1) : i] + prose[i + 1 : i + 2])}")
    return rows


# Names that sites give to main text, to other parts of a page, and to anything.
MAIN_NAMES = "content article article-body entry-content post-body story text main post body-text".split()
OTHER_NAMES = (
    "menu nav ad ads advert banner sponsored promo sidebar widget related cookie notice consent newsletter subscribe "
    "comments comment reply share social breadcrumb footer header legal copyright login search tags"
).split()
ANY_NAMES = "row col wrap container page block box inner grid left right item section unit".split()
# Main text and other parts of a page. {} stands for words.
MAIN = """<h1>{}</h1><p>{}</p><p>{}</p><p><b>{}</b></p>
<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}</li><li>{}</li></ul>
<header><h1>{}</h1></header><p>{}</p><blockquote>{}</blockquote>
<h1>{}</h1><p>{}</p><p>{}</p><table><tr><td>{}</td><td>{}</td></tr></table>
<h2>{}</h2><p>{}</p><pre>{}</pre>
<p>{}</p><p>{}</p><ol><li>{}</li></ol>
<p>{}</p><p>{}</p>
<h1>{}</h1><div>{}</div><div>{}</div>""".split("\n")
OTHER = """<nav><ul><li><a href="/">{}</a></li><li><a href="/">{}</a></li></ul></nav>
<nav><a href="/">{}</a><p>{}</p></nav>
<header><h2>{}</h2><p>{}</p></header>
<header class="site"><a href="/">{}</a></header>
<aside><h3>{}</h3><p>{}</p><ul><li><a href="/">{}</a></li></ul></aside>
<form><p>{}</p><label>{}</label><button>{}</button></form>
<section id="comments"><h3>{}</h3><div class="comment"><p>{}</p></div></section>
<div class="comments"><article class="comment"><p>{}</p></article></div>
<footer>&copy; {} &middot; {}</footer>
<footer><p>{}</p><a href="/">{}</a></footer>
<ul><li><a href="/">{}</a></li><li><a href="/">{}</a></li></ul>""".split("\n")
NAMED = """<p>{}</p>
{}
<h3>{}</h3><p>{}</p>
<p>{}</p><button>{}</button>
<a href="/">{}</a><a href="/">{}</a>
<ul><li><a href="/">{}</a></li></ul>""".split("\n")


def labelled_pages(count: int = 300, seed: int = 7) -> list[str]:
    """Pages composed of such parts; elements with ``data-main`` hold main text.

    Main text stands in any container or in none, and may have names that tell of the
    parts around it, such as ``has-sidebar``.
    """
    draw = random.Random(seed)

    def filled(part: str, lengths: tuple[int, ...]) -> str:
        while "{}" in part:
            words = " ".join(["word"] * draw.choice(lengths)) + draw.choice(("", ".", "."))
            part = part.replace("{}", words, 1)
        return part

    def other() -> str:
        if draw.random() < 0.5:
            return filled(draw.choice(OTHER), (1, 3, 8, 20))
        name = draw.choice(" -").join(draw.sample(OTHER_NAMES, draw.randint(1, 2)))
        name = " ".join([name, *draw.sample(ANY_NAMES, draw.randint(0, 1))])
        return f'<div {draw.choice(("class", "id"))}="{name}">{filled(draw.choice(NAMED), (1, 3, 8, 20, 60))}</div>'

    def main() -> str:
        names = draw.sample(ANY_NAMES, draw.randint(0, 1))
        tag = draw.choice(("article", "article", "article", "main", "section", "div", ""))
        if tag in ("div", "section") or draw.random() < 0.3:
            names += draw.sample(MAIN_NAMES, draw.randint(0, 2))
        if draw.random() < 0.15:
            names += [draw.choice(("has-{}", "{}-open", "with-{}", "no-{}")).format(n) for n in draw.sample(OTHER_NAMES, 2)]
        longer = "<p>{}</p>" * draw.randint(0, 5)
        inner = f"<div data-main>{filled(draw.choice(MAIN) + longer, (1, 3, 8, 20, 60))}</div>"
        extra = other() if draw.random() < 0.3 else ""  # boilerplate inside the article
        return f'<{tag} class="{" ".join(names)}">{inner}{extra}</{tag}>' if tag else inner

    def around() -> str:
        return "".join(other() for _ in range(draw.randint(0, 4)))

    return [f"<html><body>{around()}{main()}{around()}</body></html>" for _ in range(count)]


class ChainModel:
    """Weights of a two-label linear chain: one per feature and label, one per label pair."""

    def __init__(self, names: dict[str, int], weights: np.ndarray, steps: np.ndarray):
        self.names, self.weights, self.steps = names, weights, steps

    def scores(self, blocks: list) -> np.ndarray:
        known = [[self.names[f] for f in row if f in self.names] for row in features(blocks)]
        return np.array([self.weights[k].sum(axis=0) for k in known]).reshape(-1, 2)

    def decode(self, blocks: list) -> list[int]:
        """The most probable labels of a page's blocks (Viterbi)."""
        if not blocks:
            return []
        scores, ((s00, s01), (s10, s11)) = self.scores(blocks).tolist(), self.steps.tolist()
        a, b = scores[0]
        back = []
        for x, y in scores[1:]:
            back.append((int(b + s10 > a + s00), int(b + s11 > a + s01)))
            a, b = x + max(a + s00, b + s10), y + max(a + s01, b + s11)
        labels = [int(b > a)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis)
    return most + np.log(np.exp(x - np.expand_dims(most, axis)).sum(axis=axis))


def train(pages: list[str], rounds: int = 60, rate: float = 0.5, decay: float = 1e-4) -> ChainModel:
    """Fit the chain to marked pages by gradient ascent on the conditional likelihood."""
    data = [b for b in map(page_blocks, pages) if b]
    names: dict[str, int] = {}
    rows = [[[names.setdefault(f, len(names)) for f in row] for row in features(page)] for page in data]
    truth = [np.array([int(b[3]) for b in page]) for page in data]
    used = [np.zeros((len(page), len(names))) for page in rows]
    for matrix, page in zip(used, rows):
        for i, found in enumerate(page):
            matrix[i, found] = 1
    model = ChainModel(names, np.zeros((len(names), 2)), np.zeros((2, 2)))
    total = sum(map(len, truth))
    speed_w, speed_s = np.full_like(model.weights, 1e-6), np.full_like(model.steps, 1e-6)
    for _ in range(rounds):
        up_w, up_s = -decay * total * model.weights, -decay * total * model.steps
        for x, y in zip(used, truth):
            score = x @ model.weights
            forward, backward = score.copy(), np.zeros_like(score)
            for i in range(1, len(y)):
                forward[i] += _log_sum(forward[i - 1][:, None] + model.steps, 0)
            for i in range(len(y) - 2, -1, -1):
                backward[i] = _log_sum(model.steps + (score[i + 1] + backward[i + 1])[None, :], 1)
            norm = _log_sum(forward[-1], 0)
            up_w += x.T @ (np.eye(2)[y] - np.exp(forward + backward - norm))
            for i in range(1, len(y)):
                pair = forward[i - 1][:, None] + model.steps + (score[i] + backward[i])[None, :]
                up_s -= np.exp(pair - norm)
                up_s[y[i - 1], y[i]] += 1
        speed_w += up_w**2
        speed_s += up_s**2
        model.weights += rate * up_w / np.sqrt(speed_w)
        model.steps += rate * up_s / np.sqrt(speed_s)
    return model


def main_text(html: str, model: ChainModel) -> str:
    """Main text of a page; its blocks are joined by an empty line."""
    blocks = page_blocks(html, model.names)
    return "\n\n".join(b[1] for b, label in zip(blocks, model.decode(blocks)) if label)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the source; empty for null or empty pages.

    Repeated rows are read each; a column named ``text`` is replaced.
    """
    model = train(labelled_pages())

    def compute(sources):
        return [(main_text(h.decode(), model) if h else "",) for h in sources]

    return with_columns(pages, [html_col], [T.StructField("text", T.StringType())], compute, consume=True)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    found = extract(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
