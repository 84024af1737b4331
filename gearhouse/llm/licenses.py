"""Licence scans: text blocks that contain the words of a licence template.

An exact set-similarity join. A document is cut into overlapping blocks of words; a template matches
a block that holds at least a given share of its distinct words, among them those that tell it from
other licences. Words are ordered by how many documents have them, rarest first. A match must then
include one of a template's first few words (prefix filter), a block with too few template words
can't match (length filter), nor can one with too few left behind the first word they share
(positional filter). Each block that gets through is compared word by word, and phrases are also
looked up in the order of their words.

Blocks are a few times as long as the templates compared with them, so that words scattered over a
long text don't add up to a match. Templates of very different lengths, such as a notice of one line and
the full text of a licence, are therefore searched one after the other, each with blocks of its own size.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearhouse.llm.staging import stage

#: Phrases whose words must stand one after the other, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Templates of which a block must hold the ``CONTAINMENT`` share of distinct words, in any order.
TEMPLATES = {
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under the creative commons attribution sharealike license": "cc-by-sa",
    "licensed under the creative commons attribution share alike license": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
CONTAINMENT = 0.8
#: Words that tell a template from the text of another licence; a block without them can't match.
TELLING = {"nc", "sharealike", "alike", "associated", "mozilla"}
#: Words that two neighbouring blocks share, in which a short template fits with room for words put in.
#: A block has three times as many, and the next one starts after two. Longer templates double them all.
SHARED = 32

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words, once capitals are small.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    plain = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL), _BETWEEN, " ")
    return F.array_remove(F.split(plain, " "), "")


def template_words(template: str) -> list[str]:
    """The words of a template, taken as those of documents are."""
    plain = re.sub(_BETWEEN, " ", template.translate(str.maketrans(_CAPITALS, _SMALL)))
    return [word for word in plain.split(" ") if word]


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _by_frequency(texts: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary``, rarest first by the number of documents with each word."""
    found = texts.select(F.explode_outer(F.array_intersect(_texts(vocabulary), "words")).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _template_rows(order: list[str], phrases: dict[str, str], templates: dict[str, str],
                   telling: set[str]) -> tuple[Column, list[str]]:
    """(templates as an array of structs, their prefix words)."""
    place, rows, prefixes = {w: k for k, w in enumerate(order)}, [], set()
    for exact, group in ((True, phrases), (False, templates)):
        for template, label in group.items():
            words = sorted(set(template.split()), key=place.get)
            least = len(words) if exact else math.ceil(CONTAINMENT * len(words))
            prefix = words[:len(words) - least + 1]
            prefixes.update(prefix)
            rows.append(F.struct(
                F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.lit(least).alias("least"),
                _texts(template.split() if exact else []).alias("phrase"), _texts(words).alias("tokens"),
                _texts(prefix).alias("prefix"), _texts([w for w in words if w in telling]).alias("telling")))
    return F.array(*rows), sorted(prefixes)


def shared_words(template: str) -> int:
    """Words that neighbouring blocks share when ``template`` is searched: at least a quarter more than
    it has."""
    shared = SHARED
    while shared * 4 < len(template.split()) * 5:
        shared *= 2
    return shared


def license_matches(texts: DataFrame, templates: dict[str, str] = TEMPLATES, telling: set[str] = TELLING) -> DataFrame:
    """(row columns, label, exact, place, containment) of each match in ``texts`` (row columns,
    words). ``place`` is the first word of a phrase, or of the block for the other templates."""
    order = _by_frequency(texts, sorted({w for t in (*PHRASES, *templates) for w in t.split()}))
    by_length = {SHARED: {}}
    for template, label in templates.items():
        by_length.setdefault(shared_words(template), {})[template] = label
    return reduce(DataFrame.unionByName, (
        _matches(texts, order, PHRASES if overlap == SHARED else {}, group, telling, overlap)
        for overlap, group in by_length.items()))


def _matches(texts: DataFrame, order: list[str], phrases: dict[str, str], templates: dict[str, str],
             telling: set[str], overlap: int) -> DataFrame:
    """The matches of templates that are searched with blocks of the same length."""
    keys, stride = [c for c in texts.columns if c != "words"], 2 * overlap
    rows, prefixes = _template_rows(order, phrases, templates, telling)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(stride))
    cut = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("words", s + 1, stride + overlap).alias("words")))
    # Spark computes the words once for each text here, not once for each block.
    blocks = texts.select(*keys, F.explode_outer(cut).alias("block")).select(*keys, "block.*")
    blocks = stage(blocks.filter(F.arrays_overlap("words", _texts(prefixes))), "blocks").withColumn(
        "tokens", F.array_intersect(_texts(order), "words"))
    index = texts.sparkSession.range(1).select(F.explode(rows).alias("t")).select(
        "t", F.posexplode("t.prefix").alias("at", "token"))
    pairs = blocks.withColumn("token", F.explode(F.array_intersect(_texts(prefixes), "tokens"))).join(
        F.broadcast(index), "token")  # as many rows as the templates have prefix words
    left_in_block = F.size("tokens") - F.array_position("tokens", F.col("token")) + 1
    shared = F.array_intersect("t.tokens", "tokens")
    pairs = pairs.filter((F.size("tokens") >= F.col("t.least"))
                         & (F.least(left_in_block, F.size("t.tokens") - F.col("at")) >= F.col("t.least")))
    pairs = pairs.withColumn("shared", shared).filter(
        (F.size("shared") >= F.col("t.least")) & (F.element_at("shared", 1) == F.col("token"))
        & (F.size(F.array_except("t.telling", "shared")) == 0))
    inside = F.sequence(F.lit(0), F.least(F.lit(stride), F.size("words")) - 1)
    places = F.filter(inside, lambda k: F.slice("words", k + 1, F.size("t.phrase")) == F.col("t.phrase"))
    places = F.when(F.col("t.exact"), places).otherwise(F.array(F.lit(0)))
    return pairs.select(
        *keys, "t.label", "t.exact", "start", (F.size("shared") / F.size("t.tokens")).alias("containment"),
        F.explode(places).alias("k")).select(
        *keys, "label", "exact", (F.col("start") + F.col("k")).cast("long").alias("place"), "containment").distinct()


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, telling: set[str] = TELLING) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score.

    ``n_base`` counts the places of the ``PHRASES``; ``first_word`` and ``last_word`` are the
    smallest and largest of them, null without any. ``score`` is the largest containment of any
    match, 0 without one. ``templates`` maps the texts to look for, of any length, to their labels;
    their words are taken as those of documents are. A block must hold the ``telling`` words that a
    template has. The phrases are always looked for. Null and empty texts have no words.
    Repeated rows each get a row.
    """
    templates = {" ".join(template_words(t)): label for t, label in templates.items()}
    if "" in templates:
        raise ValueError("a licence template has no words")
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                        _words(F.col("text")).alias("words"))
    matches = license_matches(texts, templates, telling).groupBy("doc_id", "text_key").agg(
        F.count_if("exact").alias("n_base"), F.min(F.when(F.col("exact"), F.col("place"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("place"))).alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base"),
        F.array_sort(F.collect_set("label")).alias("all"), F.max("containment").alias("score"))
    rows = texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
    same_row = rows["doc_id"].eqNullSafe(matches["doc_id"]) & (rows["text_key"] == matches["text_key"])
    none = F.lit(0).cast("long")
    return rows.join(matches, same_row, "left").select(
        rows["doc_id"], "n_words", F.coalesce("n_base", none).alias("n_base"), "first_word", "last_word",
        F.coalesce(F.array_join("base", ","), F.lit("")).alias("base_labels"),
        F.coalesce(F.array_join("all", ","), F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence mentions in all documents."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
