"""Licence scans with a positional index of rare words, in SQL expressions only.

Known notices are indexed by their rarest words, as measured over all documents. A
document's words that are in the index vote for a notice and the place where it would
start; enough votes within a few words of one place mean that the rare words stand in
about the right order and distance, also where words were added or left out. The
notice's mandatory phrase must then stand within as few words of its own place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.common import LOWER, UPPER, WORD_PATTERN
from tallyloom.llm.quality import _let
from tallyloom.sources.tables import read_table

# Phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Label, mandatory phrase, and the opening words of usual licence notices.
NOTICES = (
    ("gpl", "gnu general public license", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "gnu lesser general public license", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("gpl-3", "general public license version 3", "this work is licensed under the gnu general public license version 3"),
    ("apache-2", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license"),
    ("isc", "permission to use copy modify", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("public-domain", "released into the public domain", "this is free and unencumbered software released into the public domain"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
)
INDEXED = 8  # rarest words of a notice that are in the index, but half of a short one, and 4 at least
NEEDED = 3  # of them, in the right places
SLACK = 8  # words that may have been added or left out between them


def lower_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lower, F.lit(f"({WORD_PATTERN})"))


def _texts(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def document_frequency(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """In how many documents each word of the notices occurs (a bounded vocabulary)."""
    vocabulary = sorted({w for _, _, notice in NOTICES for w in notice.split()})
    present = F.array_intersect(lower_words(F.col(f"`{text_col}`")), _texts(vocabulary))
    counts = docs.select(F.explode(present).alias("word")).groupBy("word").count()
    return {r.word: r["count"] for r in counts.collect()}


def _index(frequency: dict[str, int]) -> tuple[Column, Column, list[str]]:
    """Postings (word, notice, place), the notices, and the indexed words."""
    postings, notices = [], []
    for k, (label, phrase, text) in enumerate(NOTICES):
        words, key = text.split(), phrase.split()
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        rare = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))[: min(INDEXED, max(4, len(words) // 2))]
        postings += [(w, k, words.index(w)) for w in rare]
        notices.append(
            F.struct(F.lit(label).alias("label"), F.lit(at).alias("at"), _texts(key).alias("key"), F.lit(len(rare)).alias("indexed"))
        )
    fields = [F.struct(F.lit(w).alias("word"), F.lit(k).alias("notice"), F.lit(i).alias("place")) for w, k, i in postings]
    return F.array(*fields), F.array(*notices), sorted({w for w, _, _ in postings})


def _phrase_places(words: Column, phrase: str) -> Column:
    """Where the words of a phrase stand one after the other; words count from 0."""
    key = phrase.split()
    alike = lambda w, i: reduce(lambda a, b: a & b, [w == key[0]] + [F.get(words, i + k) == key[k] for k in range(1, len(key))])
    places = F.transform(words, lambda w, i: F.when(F.coalesce(alike(w, i), F.lit(False)), i))
    return F.array_compact(places)


def _notices_found(words: Column, postings: Column, notices: Column, indexed: list[str]) -> Column:
    """Notices (label, share of indexed words) that stand in a document."""
    hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("i"))), lambda h: h["word"].isin(indexed))

    def votes(hit: Column) -> Column:
        same = F.filter(postings, lambda p: p["word"] == hit["word"])
        return F.transform(same, lambda p: F.struct(p["notice"].alias("notice"), (hit["i"] - p["place"]).alias("start"), p["place"].alias("place")))

    def places(sorted_votes: Column) -> Column:
        # Votes for one notice are neighbours, by start: each sees how many words vote from its start on.
        def count(v: Column, i: Column) -> Column:
            close = lambda o: (o["notice"] == v["notice"]) & (o["start"] <= v["start"] + SLACK)
            near = F.filter(F.slice(sorted_votes, i + 1, INDEXED * (SLACK + 1)), close)
            words_near = F.size(F.array_distinct(F.transform(near, lambda o: o["place"])))
            return F.when(close(F.get(sorted_votes, i + NEEDED - 1)), words_near).otherwise(0)

        counted = F.transform(
            sorted_votes, lambda v, i: F.struct(F.get(notices, v["notice"]).alias("n"), v["start"].alias("start"), count(v, i).alias("votes"))
        )
        return F.filter(counted, lambda c: c["votes"] >= NEEDED)

    def verified(place: Column) -> Column:
        first, key = place["start"] + place["n"]["at"] + 1, place["n"]["key"]
        around = F.sequence(F.greatest(first - SLACK, F.lit(1)), F.greatest(first + SLACK, F.lit(1)))
        return F.exists(around, lambda k: F.slice(words, k, F.size(key)) == key)

    found = F.filter(_let(F.sort_array(F.flatten(F.transform(hits, votes))), places), verified)
    return F.transform(found, lambda p: F.struct((p["votes"] / p["n"]["indexed"]).alias("share"), p["n"]["label"].alias("label")))


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct ``license``: n_words, places, base_labels, labels, score.

    ``places`` lists where phrases start. ``score`` is the share of a notice's rare words
    found in place, 0.5 for a phrase without a notice, 0 for neither. Null texts count
    as empty, repeated rows are scanned each, and a column ``license`` is replaced.
    """
    postings, notices, indexed = _index(document_frequency(docs, text_col))
    nothing = F.array().cast("array<struct<share:double,label:string>>")

    def result(words: Column) -> Column:
        starts = _texts(sorted({p.split()[0] for p in PHRASES}))
        per_phrase = [F.transform(_phrase_places(words, p), lambda i: F.struct(i.alias("i"), F.lit(label).alias("label"))) for p, label in PHRASES.items()]
        named = F.when(F.arrays_overlap(words, starts), F.concat(*per_phrase)).otherwise(F.array().cast("array<struct<i:int,label:string>>"))
        noticed = F.when(F.arrays_overlap(words, _texts(indexed)), _notices_found(words, postings, notices, indexed)).otherwise(nothing)
        return F.struct(F.size(words).cast("long").alias("n_words"), named.alias("named"), noticed.alias("noticed"))

    found = docs.withColumn("license", _let(lower_words(F.col(f"`{text_col}`")), result))
    named, noticed = F.col("license.named"), F.col("license.noticed")
    base = F.transform(named, lambda x: x["label"])
    every = F.concat(base, F.transform(noticed, lambda x: x["label"]))
    best = F.coalesce(F.array_max(F.transform(noticed, lambda x: x["share"])), F.lit(0.0))
    return found.withColumn(
        "license",
        F.struct(
            F.col("license.n_words").alias("n_words"),
            F.transform(named, lambda x: x["i"]).alias("places"),
            F.array_sort(F.array_distinct(base)).alias("base_labels"),
            F.array_sort(F.array_distinct(every)).alias("labels"),
            F.greatest(best, F.when(F.size(named) > 0, 0.5).otherwise(0.0)).alias("score"),
        ),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    of = F.col("license")
    return found.select(
        "doc_id",
        of["n_words"].alias("n_words"),
        F.size(of["places"]).cast("long").alias("n_base"),
        F.array_min(of["places"]).cast("long").alias("first_word"),
        F.array_max(of["places"]).cast("long").alias("last_word"),
        F.array_join(of["base_labels"], ",").alias("base_labels"),
        F.array_join(of["labels"], ",").alias("labels"),
        of["score"].alias("score"),
    )
