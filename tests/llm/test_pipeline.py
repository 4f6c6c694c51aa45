"""The corpus pipeline keeps clean documents and drops or cuts the others."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from wasteflow.llm import decontamination, simhash, toxicity


def test_stages_take_effect_in_order(spark, tmp_path):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    texts = {i: "\n".join(" ".join(word() for _ in range(60)) for _ in range(4)) for i in range(1, 40)}
    item = " ".join(word() for _ in range(30))
    passage = " ".join(word() for _ in range(55))
    texts[50] = texts[3]  # an exact copy
    texts[51] = texts[4] + " " + item  # a leaked benchmark item
    texts[52], texts[53] = texts.pop(38) + "\n" + passage, texts.pop(39) + "\n" + passage
    texts[54] = texts.pop(37) + " grumbo grumbo"  # a made-up insult
    known = {1000 + i: " ".join(word() for _ in range(50)) + (" grumbo" if i % 2 else "") for i in range(60)}
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write([(i, t, "en", "s", len(t)) for i, t in (texts | known).items()], "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(i, int(i % 2)) for i in known], "doc_id long, toxic int", "labels")
    write([(1, item)], "item_id long, text string", "benchmark")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        before, docs = docs, spark.createDataFrame(kept.collect(), docs.schema)
        gone.append({r["doc_id"] for r in before.collect()} - {r["doc_id"] for r in docs.collect()})
        if name == "line dedup":
            cut = {r["doc_id"]: r["text"] for r in docs.collect()}
            assert cut[50] == "" and passage in cut[52] and passage not in cut[53]
    assert gone[0] == {54} | {i for i in known if i % 2} and gone[1] == set() and gone[2] == set() and gone[3] == {51}
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in result.collect()} == {r["doc_id"] for r in docs.collect()}


@pytest.mark.parametrize("shared", [None, 7])
def test_clean_rows_outlast_rejected_ones_of_the_same_id(spark, shared):
    rng = random.Random(12)
    words = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    first, clean, item = words(200), words(200), words(30)
    toxic, leak = words(200) + " grumbo grumbo", words(200) + " " + item  # a made-up insult
    # The copies in capitals are near-duplicates with another text.
    rows = [(1, first), *((shared, t) for t in (first.upper(), clean, clean.upper(), toxic, leak))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = lambda kept: sorted(r["text"].lower() for r in kept.collect())
    assert texts(simhash.first_of_groups(docs)) == sorted([first, clean, toxic, leak])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert texts(decontamination.decontaminate(docs, items)) == sorted([first, first, clean, clean, toxic])
    known = spark.createDataFrame([(1000 + i, words(50) + " grumbo" * (i % 2)) for i in range(60)], "doc_id long, text string")
    kept = toxicity.drop_toxic(docs.union(known), known.selectExpr("doc_id", "int(doc_id % 2) AS toxic"))
    assert texts(kept.where("doc_id IS NULL OR doc_id < 1000")) == sorted([first, first, clean, clean, leak])
