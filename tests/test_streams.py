"""Streams against the batch jobs over the same input, including a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from wasteflow.plans import ingest, normalize
from wasteflow.plans.context import Run
from wasteflow.plans.store import Store
from wasteflow.streaming import jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_new_stakeholder_stream_plans_inserts_once(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run = Run(spark, "stream", root=folder, run_id="a")
    out = jobs.new_stakeholder_stream(spark, sf0001, run)
    base = {r.url for r in spark.read.parquet(os.path.join(sf0001, "report_requests.parquet")).collect()}
    got = rows(out)
    assert len({r[0] for r in got}) == len(got)
    assert base <= {r[0] for r in got}
    # A restart on the same checkpoint processes nothing new and changes nothing.
    again = jobs.new_stakeholder_stream(spark, sf0001, Run(spark, "stream", root=folder, run_id="a"))
    assert rows(again) == got


def test_new_stakeholder_stream_matches_batch_planning(spark, sf0001):
    changes = spark.read.parquet(os.path.join(sf0001, "stakeholder_changes.parquet"))
    inserted = changes.filter("event_name = 'INSERT'").select("unidade", "cpf_cnpj").distinct()
    planned, _ = jobs.plan_inserted(jobs.first_inserted(changes), dt.date(2026, 7, 1), dt.date(2020, 1, 1))
    want = {(r.url) for r in planned.collect()}
    assert {r.unidade for r in planned.select("unidade").distinct().collect()} <= {r.unidade for r in inserted.collect()}
    out = jobs.new_stakeholder_stream(spark, sf0001, Run(spark, "stream", root=tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    assert want <= {r.url for r in out.collect()}


def test_report_stream_equals_batch_ingest(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = jobs.report_stream_ingest(spark, sf0001, Run(spark, "s", root=folder))
    batch = ingest.report_ingest_job(spark, sf0001, Run(spark, "b", root=folder))
    assert rows(streamed.select("numero", "situacao", "cpfs_cnpjs", "residuos")) == rows(
        batch.select("numero", "situacao", "cpfs_cnpjs", "residuos")
    )


def add_file(df, root, name):
    df.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_stakeholders_of_later_files_are_planned_once(spark, sf0001, tmp_path):
    changes = spark.read.parquet(f"{sf0001}/stakeholder_changes.parquet")
    requests = spark.read.parquet(f"{sf0001}/report_requests.parquet")
    add_file(requests, tmp_path, "report_requests")
    add_file(spark.read.parquet(f"{sf0001}/stakeholder_sites.parquet"), tmp_path, "stakeholder_sites")
    sites = sorted({r.unidade for r in changes.filter("event_name = 'INSERT'").collect()})
    early = changes.filter(changes.unidade.isin(sites[: len(sites) // 2]))
    run = Run(spark, "stream", root=str(tmp_path), run_id="a")
    # Redelivered events and a second tax id of a site known by then arrive in the second file.
    other = early.filter("event_name = 'INSERT'").limit(3).withColumn("cpf_cnpj", F.lit("11222333000144"))
    for part in (early, changes.unionByName(other)):
        add_file(part, tmp_path, "stakeholder_changes")
        got = rows(jobs.new_stakeholder_stream(spark, str(tmp_path), run))
    assert len({r[0] for r in got}) == len(got)
    assert got == rows(jobs.new_stakeholder_stream(spark, sf0001, Run(spark, "stream", root=str(tmp_path), run_id="b")))
    added = spark.read.parquet(f"{run.folder}/added_requests")
    late = {r.unidade for r in added.filter("batch_id = 1").collect()}
    assert late and not late & {r.unidade for r in early.collect()}
    planned = spark.read.parquet(f"{run.folder}/stakeholders").filter("cpf_cnpj = '11222333000144' AND data_final IS NOT NULL")
    assert planned.count() == other.select("unidade").distinct().count()


def test_report_stream_takes_each_file_once_over_a_restart(spark, sf0001, tmp_path):
    files = spark.read.parquet(f"{sf0001}/report_files.parquet").orderBy("path")
    for name in ("manifest_staging", "stakeholder_sites"):
        add_file(spark.read.parquet(f"{sf0001}/{name}.parquet"), tmp_path, name)
    paths = [r.path for r in files.select("path").collect()]
    run = Run(spark, "stream", root=str(tmp_path), run_id="a")
    for part in (files.path.isin(paths[::2]), files.path.isin(paths[1::2])):
        add_file(files.filter(part), tmp_path, "report_files")
        got = jobs.report_stream_ingest(spark, str(tmp_path), run, max_files=1)
    assert spark.read.parquet(f"{run.folder}/incoming").select("batch_id").distinct().count() == 2
    whole = jobs.report_stream_ingest(spark, sf0001, Run(spark, "stream", root=str(tmp_path), run_id="b"))
    assert {r.numero for r in got.collect()} == {r.numero for r in whole.collect()}
    errors = lambda name: {r.reference for r in spark.read.parquet(f"{tmp_path}/stream/{name}/errors").collect()}
    assert errors("a") == errors("b") != set()


def test_a_number_staged_twice_is_stored_once(spark, sf0001, tmp_path):
    for name in ("stakeholder_sites", "registry_responses", "seed_documents"):
        add_file(spark.read.parquet(f"{sf0001}/{name}.parquet"), tmp_path, name)
    staged = spark.read.parquet(f"{sf0001}/manifest_staging.parquet")
    run = Run(spark, "stream", root=str(tmp_path), run_id="a")
    add_file(staged, tmp_path, "manifest_staging")
    first = {r.numero_mtr: r for r in jobs.staging_normalize_stream(spark, str(tmp_path), run).collect()}
    store = Store(spark, run.path("warehouse"))
    before = {r.numero_mtr: r for r in store.facts().collect()}
    again = sorted(first)[:2]
    # The second version has another status, no items, and the parties of another accepted manifest.
    donor = staged.filter(F.col("numero") == sorted(first)[-1]).first().asDict()
    parties = {c: F.lit(v) for c, v in donor.items() if c.startswith(("gerador", "transportador", "destinador", "cpfs"))}
    second = staged.filter(F.col("numero").isin(again)).withColumns(parties | {"situacao": F.lit("Made up status"), "residuos": F.lit("[]")})
    add_file(second.select(staged.columns), tmp_path, "manifest_staging")
    got = {r.numero_mtr: r for r in jobs.staging_normalize_stream(spark, str(tmp_path), run).collect()}
    assert got.keys() == first.keys() and all(got[n] == first[n] for n in first if n not in again)
    assert [(got[n].situacao, got[n].item_count) for n in again] == [("Made up status", 0)] * 2
    now = {r.numero_mtr: r for r in store.facts().collect()}
    assert all(now[n].gerador_unidade == before[n].gerador_unidade for n in first)
    added = store.read("labels").filter("batch_id = 1").collect()
    assert [(r.kind, r.descricao) for r in added] == [("status", "Made up status")]
    assert store.read("waste_catalog").filter("batch_id = 1").isEmpty()


def test_normalize_stream_equals_batch(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = jobs.staging_normalize_stream(spark, sf0001, Run(spark, "s", root=folder))
    batch = normalize.manifest_normalize_job(spark, sf0001, Run(spark, "b", root=folder))
    cols = ["numero_mtr", "situacao", "tratamento", "data_emissao", "item_count"]
    assert rows(streamed.select(cols)) == rows(batch.select(cols))
