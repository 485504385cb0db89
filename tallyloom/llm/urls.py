"""URL filters: a list of rules first, then association rules mined from labels.

FP-growth finds combinations of URL tokens that go together with unwanted pages. Rules
with enough support and confidence are kept, unless a part of their tokens already
does as well, and are looked up by one of their tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.common import LOWER, UPPER
from tallyloom.sources.tables import read_table

# Host and path that a URL must start with, and what becomes of it. The longest wins.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
UNWANTED = "(unwanted)"  # no URL token has brackets
SUPPORT, CONFIDENCE = 0.002, 0.6
LEAST_ROWS = 25  # labelled URLs that a rule must occur in, however few there are


def with_parts(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with ``host`` (A-Z in lower case) and ``path``; both empty without ``://``."""
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path})


def list_rule(rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits ``host`` or a parent domain of it, and ``path``; else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, path = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{domain}") & F.col("path").startswith(f"/{path}")
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def tokens() -> Column:
    """Distinct tokens of a URL: its parent domains, host labels and path words."""
    labels = F.split("host", r"\.")
    words = F.filter(F.split(F.lower("path"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(
        F.concat(
            F.array(F.concat(F.lit("host="), "host")),
            F.transform(labels, lambda w: F.concat(F.lit("label="), w)),
            F.transform(words, lambda w: F.concat(F.lit("path="), w)),
        )
    )


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> list[tuple[list[str], float]]:
    """Token combinations that point to unwanted pages, with their confidence.

    ``labelled`` has ``host, path, unwanted``. A combination occurs in at least the share
    ``support`` of the rows, which also bounds how many there are.
    """
    items = F.when(F.col("unwanted"), F.array_append(tokens(), UNWANTED)).otherwise(tokens())
    baskets = labelled.select(items.alias("items"))
    count = baskets.count()
    if count < LEAST_ROWS:
        return []
    support = max(support, LEAST_ROWS / count)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent")[0] == UNWANTED)
    rules: list[tuple[list[str], float]] = []
    for r in sorted(found.collect(), key=lambda r: (len(r.antecedent), sorted(r.antecedent))):
        if not any(set(short) <= set(r.antecedent) and sure >= r.confidence for short, sure in rules):
            rules.append((sorted(r.antecedent), r.confidence))
    return rules


def mined_confidence(rules: list[tuple[list[str], float]]) -> Column:
    """Highest confidence of the mined rules whose tokens are all in a URL, 0 if none is."""
    if not rules:
        return F.lit(0.0)
    index: dict[str, list[Column]] = {}
    for words, sure in rules:
        # "host=..." sorts first and is the most selective token of a rule.
        entry = F.struct(F.array(*[F.lit(w) for w in words]).alias("tokens"), F.lit(float(sure)).alias("sure"))
        index.setdefault(words[0], []).append(entry)
    postings = F.create_map(*[c for token, entries in index.items() for c in (F.lit(token), F.array(*entries))])
    near = F.flatten(F.array_compact(F.transform(tokens(), lambda t: postings[t])))
    fit = F.filter(near, lambda r: F.size(F.array_except(r["tokens"], tokens())) == 0)
    return F.coalesce(F.array_max(F.transform(fit, lambda r: r["sure"])), F.lit(0.0))


def judge(urls: DataFrame, labelled: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with ``host, path, rule, confidence, verdict``.

    ``labelled`` has ``url`` and ``unwanted``. A listed rule decides alone; elsewhere a
    matching mined rule blocks. Null and malformed URLs have empty parts and are allowed.
    Repeated rows are judged each; columns with the names of new ones are replaced.
    """
    rules = mine_rules(with_parts(labelled))
    judged = with_parts(urls, url_col).withColumns({"rule": list_rule(), "confidence": mined_confidence(rules)})
    listed = F.create_map(*[F.lit(x) for pair in RULES.items() for x in pair])[F.col("rule")]
    mined = F.when(F.col("confidence") > 0, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(listed, mined))


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL.

    Labels are those of the document a page shows; its number ends the URL's path.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels")
    number = F.regexp_extract("url", r"/(\d{1,18})(?:\.html|/)?(?:[?#].*)?$", 1)
    unwanted = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")
    shown = pages.withColumn("doc_id", number.try_cast("long"))
    labelled = shown.join(labels, "doc_id").select("url", F.coalesce(unwanted, F.lit(False)).alias("unwanted"))
    return judge(pages, labelled).select("page_id", "host", "path", "rule", "verdict", "confidence")
