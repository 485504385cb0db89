"""Token ids of texts, by a tokenizer file of the ``tokenizers`` library.

Natural text repeats its words, and a tokenizer treats each word on its own. So
texts are split at spaces, and ids are looked up per word; only words not met before
are encoded, without the punctuation and line breaks around them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from struct import pack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tallyloom.llm.common import with_columns

# White space that both Python and the tokenizers count as such, and its complement.
BLANK, FULL = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# A letter run before common punctuation ends there; else a piece ends at white space.
WORD = rf"[^\s.,;:!?#*$%&()]++(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[.,;:!?#*$%&()])|{FULL}++"
PIECE = re.compile(rf"{BLANK}*+(?:{WORD})|{BLANK}++")
BARE_PIECE = re.compile(WORD)
# Pieces of a word without spaces: the last white space before a letter stands alone.
INNER_PIECE = re.compile(rf"{WORD}|{BLANK}(?={FULL})|{BLANK}+(?={BLANK}{FULL})|{BLANK}++")
# A space amid or at the end of longer white space, where a token may go on across it.
INNER_SPACE = re.compile(r"\s (?:\s|$)")
# Pieces that a tokenizer neither normalises nor splits, so its model takes them at once.
LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
LOWER_LETTERS = re.compile(r"[a-zß-öø-ÿ]+")
CACHE = 1_000_000  # words remembered by one worker process
LONGEST = 64  # characters of a word worth remembering


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, int]:
    """How byte-level tokenizers write each byte: printable ones as they are, others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: 0x100 + k for k, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


class WordIds(dict):
    """Ids of words that stand behind ``lead``, as little-endian 32-bit integers; new words are encoded when met.

    ``bare`` has the ids of pieces that stand behind no space.
    """

    def __init__(self, tokenizer: Tokenizer, lead: str, whole: re.Pattern, cut: re.Pattern, bare: WordIds | None = None):
        super().__init__()
        self.lead, self.model_lead = lead, lead.translate(BYTE_LETTERS)
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.whole, self.cut = whole.fullmatch, cut.findall
        self.bare = self if bare is None else bare

    def __missing__(self, word: str) -> bytes:
        if self.whole(word):
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = _packed([t.id for t in self.model.tokenize(self.model_lead + letters)])
        else:
            # White space at the start may form one token with the lead.
            pieces = [word] if word[:1].isspace() and self.lead else self.cut(word)
            if len(pieces) > 1:
                ids = self[pieces[0]] + b"".join(map(self.bare.__getitem__, pieces[1:]))
            else:
                ids = self.encode(word)
        # Common words come early; two words around a line break rarely meet again.
        if len(self) < CACHE and len(word) <= LONGEST and "\n" not in word[1:]:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` behind the lead, straight from the tokenizer."""
        return _packed(self.tokenizer.encode(self.lead + text, add_special_tokens=False).ids)


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class TextIds:
    """Ids of whole texts. ``definition`` is the text of a tokenizer file. ``folds``: see ``with_token_ids``."""

    def __init__(self, definition: str, folds: bool = False):
        self.folds = folds
        tokenizer = Tokenizer.from_str(definition)
        if folds:
            self.words = self.bare = WordIds(tokenizer, "", LOWER_LETTERS, BARE_PIECE)
        else:
            self.bare = WordIds(tokenizer, "", LETTERS, PIECE)
            self.words = WordIds(tokenizer, " ", LETTERS, INNER_PIECE, self.bare)

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a UTF-8 text; null counts as empty."""
        if not text:
            return b""
        special = b"<|" in text  # such tokens keep their case, and end white space before them
        if self.folds and not special:
            return b"".join(map(self.words.__getitem__, text.lower().decode().split(" ")))
        text = text.decode()
        if special or INNER_SPACE.search(text):
            return b"".join(map(self.bare.__getitem__, PIECE.findall(text)))
        first, *words = text.split(" ")
        return self.bare[first] + b"".join(map(self.words.__getitem__, words))


def shared_text_ids(spark: SparkSession, path: str, folds: bool = False) -> Callable[[], TextIds]:
    """A function for tasks that gives the encoder of a tokenizer file.

    A worker process makes one encoder, which remembers words from task to task: it is
    kept in the broadcast list, as long as the worker lives. Only the file's text travels.
    """
    with open(path, encoding="utf-8") as file:
        held = spark.sparkContext.broadcast([file.read()])

    def encoder() -> TextIds:
        if len(held.value) == 1:
            held.value.append(TextIds(held.value[0], folds))
        return held.value[1]

    return encoder


def with_token_ids(docs: DataFrame, path: str, end_id: int, text_col: str = "text", folds: bool = False) -> DataFrame:
    """``docs`` with ``ids`` in place of the text: its ids and ``end_id`` as little-endian 32-bit integers.

    ``folds``: the tokenizer ignores white space and case, so pieces may as well.
    """
    encoder = shared_text_ids(docs.sparkSession, path, folds)
    end = end_id.to_bytes(4, "little")

    def compute(texts):
        encode = encoder().encode
        return [(encode(text) + end,) for text in texts]

    return with_columns(docs, [text_col], [T.StructField("ids", T.BinaryType())], compute, consume=True)
