"""License notices in texts, by diagonal voting of word pairs."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words of texts in which A-Z were made lower case, and what parts them.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words before that.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Names of licenses, found word for word: phrase and label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common license notices, which may differ by some words: notice and label.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gnu-notice",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "subject to the terms of the mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
}


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every pair of neighbouring words of the templates, with its place in its template."""
    rows = []
    for exact, texts in ((True, phrases), (False, notices)):
        for text, label in texts.items():
            words = text.split()
            if len(words) < 2:
                raise ValueError(f"a template has two words or more: {text!r}")
            rows += [(text, label, exact, len(words) - 1, at, a, b) for at, (a, b) in enumerate(zip(words, words[1:]))]
    table = spark.createDataFrame(rows, "template string, label string, exact boolean, pairs int, at int, a string, b string")
    return table.withColumn("pair", F.xxhash64("a", "b"))


def text_words(text) -> F.Column:
    """Words of a text with A-Z in lower case; the first or last one may be empty."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), BREAK, -1)


def pair_of(a, b) -> F.Column:
    return F.struct(F.xxhash64(a, b).alias("pair"), a.alias("a"), b.alias("b"))


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, likeness: float = 0.8, drift: int = 3) -> DataFrame:
    """(doc_id, version, label, exact, first, share): places of the templates.

    All pairs of neighbouring words are joined, by hash, to the templates'
    pairs.  Each match votes for the diagonal on which the template would
    start.  Diagonals of a notice that lie within `drift` words are merged,
    so some words may be added or missing, but a span is no longer than its
    template and `drift`.  `share` is the part of the template's pairs found,
    1 for a phrase and at least `likeness` for a notice; the words themselves
    are compared before they vote.  Of spans that overlap, the best one counts."""
    text = F.col("text")
    pairs = F.transform(
        F.array(text_words(text)),  # holds the words once, instead of splitting the text for each pair
        lambda words: F.transform(words, lambda a, i: pair_of(a, F.get(words, i + 1))),
    )[0]
    # A text that begins with a break has an empty word first, which doesn't count.
    skipped = F.coalesce(text.rlike(r"\A[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]").cast("int"), F.lit(0)).alias("skipped")
    placed = docs.select("doc_id", F.xxhash64("text").alias("version"), skipped, F.posexplode(pairs).alias("place", "found"))
    # The templates are a given list, of a few thousand pairs at most where it holds whole licenses.
    known = F.broadcast(template_pairs(docs.sparkSession, phrases, notices))
    spot = ["doc_id", "version", "template", "label", "exact", "pairs"]
    diagonals = (
        placed.join(known, (F.col("found.pair") == known["pair"]) & (F.col("found.a") == known["a"]) & (F.col("found.b") == known["b"]))
        .groupBy(*spot, (F.col("place") - F.col("skipped") - F.col("at")).alias("start"))
        .agg(F.collect_set("at").alias("voted"))
    )
    order = Window.partitionBy(*spot).orderBy("start")
    near = order.rangeBetween(0, drift)
    merged = F.when(F.col("exact"), F.col("voted")).otherwise(F.array_distinct(F.flatten(F.collect_list("voted").over(near))))
    spans = diagonals.withColumn("share", F.size(merged) / F.col("pairs")).where(
        F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= likeness)
    )
    apart = F.col("exact") | (F.col("start") - F.lag("start", 1, -(1 << 30)).over(order) > drift)
    return (
        spans.withColumn("span", F.sum(apart.cast("int")).over(order))
        .groupBy(*spot, "span").agg(F.max(F.struct("share", "start")).alias("best"))
        .select("doc_id", "version", "label", "exact", F.greatest("best.start", F.lit(0)).cast("long").alias("first"), "best.share")
    )


def licenses(docs: DataFrame) -> DataFrame:
    """Number of words and licenses of each document.

    n_base counts the places of license names; first_word and last_word are
    the smallest and largest word on which one starts, from 0.  base_labels
    holds their labels, labels those of notices too, and score the best share
    of a template found (0 to 1).  Null counts as an empty text; repeated
    rows give repeated results."""
    base = F.col("exact")
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = license_spans(docs).groupBy(F.col("doc_id").alias("found_id"), F.col("version").alias("found_version")).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first"))).alias("first_word"),
        F.max(F.when(base, F.col("first"))).alias("last_word"),
        labels(F.when(base, F.col("label"))).alias("base_labels"),
        labels("label").alias("labels"),
        F.max("share").alias("score"),
    )
    counted = docs.select(
        "doc_id", F.xxhash64("text").alias("version"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
    )
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
