"""Later batches leave the stored warehouse alone where nothing changes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wasteflow.plans import continuation, normalize
from wasteflow.plans.context import Run
from wasteflow.plans.store import DIMENSION_KEYS, MEMBER_KEYS, Store

KEYED = ("entities", "sites", "manifests", *MEMBER_KEYS)


def rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)


def contents(store):
    found = {name: store.table(name) for name in KEYED} | {name: store.read(name).drop("batch_id") for name in ("history", *DIMENSION_KEYS)}
    return {name: rows(df) for name, df in (found | {"backlog": store.backlog(), "quarantined": store.quarantined()}).items()}


def files(store, name):
    """Data files of a table, with their times."""
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(f"{store.folder}/{name}") for f in names if f.endswith(".parquet")}


def test_a_batch_rewrites_only_what_it_touches(spark, sf0001, tmp_path):
    i = normalize.inputs(spark, sf0001)
    store = Store(spark, f"{tmp_path}/warehouse")
    outcomes = continuation.refresh(store, Run(spark, "first"), i, 1)
    batch = normalize.full_refresh(spark, i, Run(spark, "batch"))
    assert rows(outcomes) == rows(batch["outcomes"])
    assert rows(store.facts()) == rows(batch["manifests"]) and rows(store.items()) == rows(batch["manifest_items"])
    assert rows(store.read("history").drop("batch_id")) == rows(batch["history"])
    first, before = contents(store), {name: files(store, name) for name in (*KEYED, "history", "quarantine", "labels")}

    # A run without new input changes no table.
    nothing = normalize.Inputs(store.backlog(), i.stakeholders, i.registry, i.seed_docs)
    continuation.refresh(store, Run(spark, "second"), nothing, 2)
    assert contents(store) == first
    assert all(files(store, name) == before[name] for name in KEYED)

    # Two manifests come again with another receipt date: the partitions of the others keep their files.
    numbers = sorted(r.numero_mtr for r in store.facts().collect())[:2]
    changed = i.staging.filter(F.col("numero").isin(numbers)).withColumn("data_recebimento", F.lit("02/03/2026"))
    third = normalize.Inputs(changed, i.stakeholders, i.registry, i.seed_docs)
    for _ in range(2):  # run again under its number, as after a failure
        continuation.refresh(store, Run(spark, "third"), third, 3)
        dates = {r.numero_mtr: str(r.data_recebimento) for r in store.facts().collect()}
        assert [dates[n] for n in numbers] == ["2026-03-02"] * 2 and len(dates) == len(first["manifests"])
        assert store.read("history").count() == len(first["history"]) + 2
    now = files(store, "manifests")
    kept = {f for f in before["manifests"] if now.get(f) == before["manifests"][f]}
    folders = lambda found: {os.path.dirname(f) for f in found}
    assert len(folders(before["manifests"]) - folders(kept)) <= 2 and kept
    for name in ("history", "quarantine", "labels"):
        assert before[name].items() <= files(store, name).items()


def test_a_second_replay_accepts_nothing_more(spark, sf0001, tmp_path):
    i = normalize.inputs(spark, sf0001)
    store = Store(spark, f"{tmp_path}/warehouse")
    replayed = rows(continuation.quarantine_replay_job(spark, sf0001, store).select("numero", "accepted"))
    backlog = rows(store.backlog())
    left = {r.numero for r in store.quarantined().collect()}
    assert left == {numero for accepted, numero in replayed if not accepted} and len(left) < len(replayed)
    again = continuation.replay_quarantine(store, Run(spark, "again"), i, 3)
    assert {r.numero for r in again.collect()} == left and again.filter("accepted").isEmpty()
    assert rows(store.backlog()) == backlog
