"""Scanning documents for licence texts with a positional index of rare words.

Every template is a run of words. Its rarest words in the corpus, by inverse document
frequency, are indexed with their positions. A document's words that are in the index each
propose where a template would have to begin; starts at which enough of its rare words stand
in their places, by weight, are candidates. A candidate counts if the template's key phrase stands at
its place word for word. A document without index words costs one array comparison.

Words are runs of ASCII letters and digits or of other non-ASCII characters, A to Z
lower-cased. Null and empty texts have no words. Rows are judged one by one, so repeated
ids and null ids need no care. On an empty table all words are equally rare.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.corpus import ascii_lower, read_corpus, text_or_empty

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 6
MIN_AGREEMENT = 0.75


@dataclass(frozen=True)
class Template:
    """Words of a licence or its notice; ``key_phrase`` is the part that must stand there exactly."""

    label: str
    text: str
    key_phrase: str


#: Short names that must be found wherever they stand.
NAMES = (
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
)
#: Opening sentences of widely used licences and notices.
NOTICES = (
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction",
        "permission is hereby granted free of charge",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "for any purpose with or without fee",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the"
        " following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license",
        "mozilla public license",
    ),
    Template(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        "free and unencumbered software",
    ),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Template("cc-by", "creative commons attribution 4 0 international", "creative commons attribution"),
)
TEMPLATES = NAMES + NOTICES


def words_of(text: str | Column = "text") -> Column:
    spaced = F.btrim(F.regexp_replace(ascii_lower(text_or_empty(text)), NOT_WORD, " "))
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def word_weights(words: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[str, float]:
    """Inverse document frequency of every template word over all rows of ``words``."""
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    held = words.select(F.explode(F.array_append(F.array_intersect("words", F.array(*map(F.lit, vocabulary))), F.lit(""))).alias("word"))
    found = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # at most one row per template word
    total = found.get("", 0)
    return {w: math.log((total + 1) / (found.get(w, 0) + 1)) + 1e-3 for w in vocabulary}


def licence_places(words: Column, templates: tuple[Template, ...], weights: dict[str, float]) -> Column:
    """An array of ``template`` (its number), ``start`` and ``score``, one for each place."""
    postings, needed = [], []
    for number, template in enumerate(templates):
        listed = template.text.split()
        rare = sorted(range(len(listed)), key=lambda i: (-weights[listed[i]], i))[:RARE_WORDS]
        whole = sum(weights[listed[i]] for i in rare)
        postings += [(listed[i], number, i, weights[listed[i]] / whole) for i in rare]
        phrase = template.key_phrase.split()
        at = next(i for i in range(len(listed)) if listed[i : i + len(phrase)] == phrase)
        needed.append(F.struct(F.lit(at).alias("at"), F.lit(len(phrase)).alias("length"), F.lit(template.key_phrase).alias("phrase")))
    index = F.array(
        *(
            F.struct(F.lit(w).alias("word"), F.lit(n).alias("template"), F.lit(i).alias("at"), F.lit(s).alias("share"))
            for w, n, i, s in postings
        )
    )
    rare_words = F.array(*(F.lit(w) for w in sorted({p[0] for p in postings})))
    phrases = F.array(*needed)
    longest = F.lit(max(len(t.text.split()) for t in templates)).cast("long")

    placed = F.transform(words, lambda w, i: F.struct(i.alias("i"), w.alias("w")))
    placed = F.filter(placed, lambda x: F.array_contains(rare_words, x["w"]))

    def starts(x: Column) -> Column:
        """Where templates that hold the word would begin, each as one number together with the template's."""
        return F.transform(F.filter(index, lambda p: p["word"] == x["w"]), lambda p: (x["i"] - p["at"] + longest) * len(templates) + p["template"])

    def place(code: Column) -> Column:
        """The template and its start, and the weight of the rare words that stand where they should."""
        template = F.pmod(code, F.lit(len(templates))).cast("int")
        start = (F.floor(code / len(templates)) - longest).cast("int")
        agreed = F.aggregate(
            F.filter(index, lambda p: p["template"] == template),
            F.lit(0.0),
            lambda score, p: score + F.when(F.get(words, start + p["at"]) == p["word"], p["share"]).otherwise(0.0),
        )
        return F.struct(template.alias("template"), start.alias("start"), agreed.alias("score"))

    def stands(c: Column) -> Column:
        need = F.element_at(phrases, c["template"] + 1)
        begin = c["start"] + need["at"]
        return (c["score"] >= MIN_AGREEMENT) & (begin >= 0) & (
            F.array_join(F.slice(words, F.greatest(begin, F.lit(0)) + 1, need["length"]), " ") == need["phrase"]
        )

    proposed = F.array_sort(F.array_distinct(F.flatten(F.transform(placed, starts))))
    nothing = F.array().cast("array<struct<template:int,start:int,score:double>>")
    places = F.filter(F.transform(proposed, place), stands)
    return F.when(F.arrays_overlap(words, rare_words), places).otherwise(nothing)


def scan_licences(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """``docs`` with ``n_words`` and ``places``; ``template`` in a place is the position in ``templates``."""
    words = docs.select(*docs.columns, words_of(docs["text"]).alias("_words"))
    weights = word_weights(words.select(F.col("_words").alias("words")), templates)
    kept = [c for c in docs.columns if c not in ("n_words", "places")]
    return words.select(
        *kept, F.size("_words").cast("long").alias("n_words"), licence_places(F.col("_words"), templates, weights).alias("places")
    )


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence names and their places, and the labels that longer notices add."""
    found = scan_licences(read_corpus(spark, folder).select("doc_id", "text")).withColumn(
        "named", F.filter("places", lambda p: p["template"] < len(NAMES))
    )
    names = F.array(*(F.lit(t.label) for t in TEMPLATES))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: F.element_at(names, p["template"] + 1)))), ",")

    starts = F.transform("named", lambda p: p["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("named").alias("base_labels"),
        labels("places").alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0))).alias("score"),
    )
