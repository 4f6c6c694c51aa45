"""Jobs that continue from the stored warehouse of an earlier refresh.

The warehouse lies in a store, which outlives the runs.  Each run is one
numbered batch: it stages new or repaired input and merges only what that
input changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import ingest as ing
from wasteflow.operators import reports as rp
from wasteflow.operators import warehouse as wh
from wasteflow.plans import normalize as nz
from wasteflow.plans.context import Run, ensure_checkpoint_dir
from wasteflow.plans.ingest import insert_stakeholder_rows, manifests_of, upsert_staging_rows
from wasteflow.plans.store import BATCH, Store, merge_parties, normalize_batch
from wasteflow.sources import tables as tb


def refresh(store: Store, run: Run, i: nz.Inputs, number: int) -> DataFrame:
    """Entities, sites and staged manifests into the store; returns the manifests' outcomes."""
    ensure_checkpoint_dir(run.spark)
    merge_parties(store, run, i.stakeholders, i.registry)
    return normalize_batch(store, run, i.staging, i.seed_docs, number)


def refresh_with_reports(store: Store, run: Run, i: nz.Inputs, rows: DataFrame, number: int) -> DataFrame:
    """Stage the manifests of newly collected sheet rows beside the stored
    backlog, add their parties to the stakeholders, and refresh the store."""
    manifests = run.write(manifests_of(rows), "report_manifests", mode="overwrite")
    backlog = store.backlog(before=number)
    staging = i.staging if backlog is None else backlog
    new = run.write_all(
        {
            "stakeholders": insert_stakeholder_rows(i.stakeholders, ing.harvest_stakeholders(manifests), run.run_ts),
            "staged": upsert_staging_rows(staging, ing.latest_staged(manifests), run.run_ts),
        }
    )
    return refresh(store, run, nz.Inputs(new["staged"], new["stakeholders"], i.registry, i.seed_docs), number)


def incremental_refresh_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """A full refresh into a store, then a second run that merges the manifests
    of the collected reports; one row per stored manifest with the runs that
    accepted it."""
    i, job = nz.inputs(spark, root), "incremental_refresh_job"
    store = store or Store(spark, Run(spark, job).path("warehouse"))
    refresh(store, Run(spark, job), i, 1)
    refresh_with_reports(store, Run(spark, job), i, tb.scan_sheet_rows(spark, root), 2)
    first, last = F.min(BATCH), F.max(BATCH)
    runs = store.read("outcomes").filter("outcome = 'accepted'").groupBy(F.col("numero").alias("numero_mtr")).agg(
        F.when(first != last, "both").when(first == 1, "first").otherwise("second").alias("runs")
    )
    return store.table("manifests").join(runs, "numero_mtr").select(
        "numero_mtr", "runs", "situacao", "tratamento", "data_emissao", "data_recebimento", "gerador_cpf_cnpj",
        "transportador_cpf_cnpj", "destinador_cpf_cnpj", F.size("items").alias("item_count"),
    )


def replay_quarantine(store: Store, run: Run, i: nz.Inputs, number: int) -> DataFrame:
    """Validate the quarantined manifests again, their own parties added to the stakeholders.

    Accepted ones move to the warehouse and to history; the others stay in
    quarantine with the reason that still applies.  Returns a row per
    quarantined number."""
    ensure_checkpoint_dir(run.spark)
    quarantined = run.write(store.quarantined(before=number), "replayed", mode="overwrite")
    staged = quarantined.drop("error_dt", "error_description").withColumn("held", F.lit(False))
    stakeholders = insert_stakeholder_rows(i.stakeholders, wh.unlisted_parties(staged, i.stakeholders), run.run_ts)
    merge_parties(store, run, run.write(stakeholders, "stakeholders", mode="overwrite"), i.registry)
    outcomes = normalize_batch(store, run, staged, i.seed_docs, number, replayed=True)
    return quarantined.select("numero", F.col("error_description").alias("first_reason")).join(outcomes, "numero").select(
        "numero", "first_reason", (F.col("outcome") == "accepted").alias("accepted"), "reason"
    )


def quarantine_replay_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """A full refresh, then a second try for the manifests that it quarantined."""
    i, job = nz.inputs(spark, root), "quarantine_replay_job"
    store = store or Store(spark, Run(spark, job).path("warehouse"))
    refresh(store, Run(spark, job), i, 1)
    return replay_quarantine(store, Run(spark, job), i, 2)


def repair_held(store: Store, run: Run, i: nz.Inputs, number: int) -> DataFrame:
    """Validate the manifests held in staging again, missing tax ids filled in
    from the parties' sites.

    Accepted ones move to the warehouse and to history; the others stay in
    staging as they were.  Returns a row per held number."""
    ensure_checkpoint_dir(run.spark)
    filled = run.write(wh.fill_missing_ids(store.backlog(before=number), i.stakeholders), "filled", mode="overwrite")
    verdict = run.write(wh.validate_manifests(filled, *store.parties()), "verdict", mode="overwrite")
    ids = [f"{party}_filled" for _, party, _, _ in wh.ROLES]
    released = filled.drop(*ids).join(verdict.filter("accepted").select("numero"), "numero", "left_semi")
    normalize_batch(store, run, released.withColumn("held", F.lit(False)), i.seed_docs, number)
    return filled.select("numero", *ids).join(verdict, "numero")


def held_manifest_repair_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """A full refresh, then a repair of the manifests that it left in staging."""
    i, job = nz.inputs(spark, root), "held_manifest_repair_job"
    store = store or Store(spark, Run(spark, job).path("warehouse"))
    refresh(store, Run(spark, job), i, 1)
    return repair_held(store, Run(spark, job), i, 2)


VOLUME_KEYS = ("codigo_municipio_ibge", "uf", "classe", "ano")
VOLUME_VALUES = ("toneladas", "faixa", "geradores", "tratamento_principal")


def merge_volumes(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Changed groups take the place of the stored ones.

    A group that is gone stays as a row without values: a partition with no
    row left would not be overwritten."""
    changed = changes.select(*VOLUME_KEYS, *[F.col(f"after.{c}").alias(c) for c in VOLUME_VALUES])
    if stored is None:
        return changed
    same_group = [stored[c].eqNullSafe(changed[c]) for c in VOLUME_KEYS]
    return stored.join(changed, same_group, "left_anti").unionByName(changed)


def volume_report(store: Store) -> DataFrame | None:
    """The stored edition of the municipality volume report, or None before the first."""
    stored = store.table("volume_report")
    return None if stored is None else stored.filter(F.col("geradores").isNotNull())


def current_volumes(store: Store) -> DataFrame:
    """The municipality volume report over the warehouse as it is now."""
    dims, (entities, _) = store.dimensions(), store.parties()
    return rp.municipality_volume_bands(rp.scoped_tonnes(store.facts(), store.items(), entities, dims.classes, dims.units))


def update_volume_report(store: Store, run: Run, current: DataFrame) -> DataFrame:
    """Store the current report as the next edition; returns what changed.

    Only partitions with a changed group are written."""
    before = volume_report(store)
    before = current.filter(F.lit(False)) if before is None else before
    changes = run.write(rp.report_changes(before, current, VOLUME_KEYS, VOLUME_VALUES), "report_changes")
    store.merge(run, "volume_report", changes, "codigo_municipio_ibge", merge_volumes)
    return changes.select(
        *VOLUME_KEYS, "change", F.col("before.toneladas").alias("toneladas_before"),
        "after.toneladas", "after.geradores", "after.tratamento_principal",
    )


def volume_report_update_job(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Store the volume report after a full refresh, update it after the collected
    reports were merged, and return the groups that changed."""
    i, job = nz.inputs(spark, root), "volume_report_update_job"
    store = store or Store(spark, Run(spark, job).path("warehouse"))
    refresh(store, Run(spark, job), i, 1)
    update_volume_report(store, Run(spark, job), current_volumes(store))
    refresh_with_reports(store, Run(spark, job), i, tb.scan_sheet_rows(spark, root), 2)
    return update_volume_report(store, Run(spark, job), current_volumes(store))
