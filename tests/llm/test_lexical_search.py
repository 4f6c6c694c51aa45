"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from wasteflow.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or ""))


def brute_force(rows, items, k):
    docs = [(i, c) for i, c in ((i, words(t)) for i, t in rows) if c]
    total, holders = sum(c.total() for _, c in docs), Counter(t for _, c in docs for t in c)
    found = []
    for item, text in items:
        scored = []
        for i, c in docs:
            damping = 12 * (75 + 25 * c.total() * len(docs) // total)
            score = sum(
                n * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + damping))
                for t, n in words(text).items() if c[t]
            )
            if score:
                scored.append((-score, i is None, i or 0, i))
        found += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("shard_words", [300, 5_000, 2_000_000])
def test_best_documents_equal_those_of_a_full_scan(spark, shard_words):
    rng = random.Random(1)
    # Words of very different frequency; "a" is in every text.
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "é", "日本"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = ["A " + rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, weights, k=rng.randrange(1, 90))) for _ in range(900)]
    texts += [texts[0]] * 30 + [None, "", "...", "w5 " * 70_000, "w7 " * 400]
    rows = list(enumerate(texts)) + [(None, "w299 w298"), (3, "w299")]
    items = [(n, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 12)))) for n in range(40)]
    items += [(100, texts[0].upper()), (101, None), (102, "unknown"), (103, "a"), (104, "w299 w299 w1"), (105, "w5 w7")]
    docs = spark.createDataFrame([("x", t, i, 1) for i, t in rows], "terms string, text string, doc_id long, rank int").repartition(3)
    shards = lexical_search.index(docs, shard_words).checkpoint()
    got = lexical_search.search(shards, spark.createDataFrame(items, "item_id long, text string"), 7, block_chars=500)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force(rows, items, 7)


def test_no_documents_or_no_items_give_no_result(spark):
    one = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    items = one.selectExpr("doc_id AS item_id", "text")
    assert lexical_search.best_documents(one.limit(0), items).count() == 0
    assert lexical_search.best_documents(one, items.limit(0)).count() == 0
    assert lexical_search.best_documents(one, items).count() == 2
