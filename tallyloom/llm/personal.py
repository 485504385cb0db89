"""Personal data: patterns propose spans, checksums confirm them, context adjusts a score.

Every pattern runs in time linear in the text: runs are entered at their first
character only, and addresses are searched from their ``@``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.llm.common import with_columns
from tallyloom.sources.tables import read_table

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
LETTER_OR_DIGIT = re.compile(r"[A-Za-z0-9]")
SOCIAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Characters of an international account number by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST",
        26: "DZ IR IS TR",
        27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}

# Per kind: the score of a confirmed span, and words nearby that raise it by NEARBY.
KINDS = {
    "email": (0.8, "email mail contact write courriel correo"),
    "ip": (0.6, "ip address host server login adresse"),
    "card": (0.8, "card visa mastercard credit payment carte karte tarjeta"),
    "phone": (0.6, "phone tel call mobile fax telefon téléphone teléfono"),
    "iban": (0.8, "iban account bank konto compte cuenta"),
    "social": (0.3, "ssn social security"),
}
CONTEXT = {kind: frozenset(words.split()) for kind, (_, words) in KINDS.items()}
NEARBY, REACH, LEAST_SCORE = 0.2, 40, 0.5
WORD = re.compile(r"\w+")
SPAN = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def luhn(digits: str) -> bool:
    """Whether the check digit of a payment card number is right."""
    total = 0
    for k, digit in enumerate(reversed(digits)):
        double = int(digit) * (1 + k % 2)
        total += double - 9 * (double > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an international account number are right."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    after = 0
    at = text.find("@")
    while at >= 0:
        first = at
        while first > after and LOCAL_PART.match(text, first - 1, first):
            first -= 1
        domain = DOMAIN.match(text, at + 1) if first < at else None
        if domain:
            after = domain.end()
            yield first, after
        else:
            after = max(after, first)
        at = text.find("@", max(at + 1, after))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """International account numbers; words in capitals or digits may stand right before and after."""
    after = 0
    for m in IBAN.finditer(text):
        start, last = m.span(1)
        if start < after:
            continue
        ends = [k for k in range(last, start + 14, -1) if text[k - 1] != " " and not LETTER_OR_DIGIT.match(text, k)]
        length = IBAN_LENGTHS.get(text[start : start + 2])
        for end in ends if length else ends[:1]:
            account = text[start:end].replace(" ", "")
            if len(account) == (length or max(15, len(account))) and mod97(account):
                after = end
                yield start, end
                break


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans (kind, start, end) in the order of ``KINDS``, then of the text."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in SOCIAL.finditer(text):
        yield "social", *m.span()


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Personal data in a text, with a score; spans below ``LEAST_SCORE`` are left out."""
    found = []
    for kind, start, end in candidates(text):
        score = KINDS[kind][0]
        around = text[max(0, start - REACH) : start] + " " + text[end : end + REACH]
        if not CONTEXT[kind].isdisjoint(WORD.findall(around.lower())):
            score += NEARBY
        if score >= LEAST_SCORE:
            found.append((kind, start, end, score))
    return found


def with_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans`` in place of the text: kind, start and end in code points, score.

    Null and empty texts have none; repeated rows are searched each; a column named
    ``spans`` is replaced.
    """

    def compute(texts):
        return [([dict(zip(SPAN.names, s)) for s in find_spans(t.decode())] if t else [],) for t in texts]

    return with_columns(docs, [text_col], [T.StructField("spans", T.ArrayType(SPAN))], compute, consume=True)


def span_list(spans: F.Column) -> F.Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts, digest and list of the personal data found, and the top score."""
    found = with_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = ("email", "ip", "card", "phone")
    counts = [
        F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_list(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"),
    )
