"""Normalisation jobs: seeds, entities, sites and manifests into the warehouse.

`build_*` functions are pure: they take DataFrames (and optional current
targets) and return DataFrames.  `*_job` functions run them over the input
tables of a folder, write every output table of the run, and return the
job's summary.  The remaining functions give each intermediate result as a
query over the input tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import entities as ent
from wasteflow.operators import warehouse as wh
from wasteflow.plans.context import RUN_TS, Run, ensure_checkpoint_dir
from wasteflow.sources import responses as rsp
from wasteflow.sources import seeds as sd
from wasteflow.sources import tables as tb

# --------------------------------------------------------------------- seeds


@dataclass
class Dimensions:
    labels: DataFrame
    coded: DataFrame
    units: DataFrame
    classes: DataFrame
    waste: DataFrame
    municipalities: DataFrame
    municipality_rejects: DataFrame


def build_dimensions(seed_docs: DataFrame, current: Dimensions | None = None) -> Dimensions:
    labels = sd.load_labels(seed_docs, current.labels if current else None)
    coded = sd.load_coded_dimension(seed_docs, current.coded if current else None)
    units = sd.units_of(coded)
    waste = sd.load_waste_catalog(seed_docs, units, current.waste if current else None)
    munis, rejects = sd.load_municipalities(seed_docs)
    return Dimensions(labels, coded, units, sd.classes_of(coded), waste, munis, rejects)


def dimension_members(d: Dimensions) -> DataFrame:
    """(dimension, code, description) across every seeded dimension."""
    return (
        d.labels.select(F.col("kind").alias("dimension"), F.col("descricao").alias("code"), F.col("descricao").alias("description"))
        .unionByName(d.coded.select(F.col("kind").alias("dimension"), F.col("code").cast("string").alias("code"), F.col("descricao").alias("description")))
        .unionByName(d.waste.select(F.lit("waste").alias("dimension"), F.col("codigo_residuo").alias("code"), F.col("descricao").alias("description")))
        .unionByName(
            d.municipalities.select(
                F.lit("municipality").alias("dimension"),
                F.col("codigo_municipio_ibge").cast("string").alias("code"),
                F.col("nome").alias("description"),
            )
        )
    )


def seed_insert_counts(d: Dimensions, current: Dimensions | None = None) -> DataFrame:
    """Members inserted per seed file by this load, 0 for a file that adds none."""

    def new(df, keys, old):
        return df if old is None else df.join(old.select(*keys), keys, "left_anti")

    file_of_kind = F.create_map(
        *[x for k, f in sd.LABEL_FILES.items() for x in (F.lit(k), F.lit(f))],
        F.lit("unit"), F.lit(sd.UNIT_FILE), F.lit("class"), F.lit(sd.CLASS_FILE),
    )
    labels = new(d.labels, ["kind", "label_key"], current.labels if current else None).select(
        file_of_kind[F.col("kind")].alias("metric")
    )
    coded = new(d.coded, ["kind", "code"], current.coded if current else None).select(
        file_of_kind[F.col("kind")].alias("metric")
    )
    waste = new(d.waste, ["codigo_residuo"], current.waste if current else None).select(
        F.lit(sd.WASTE_FILE).alias("metric")
    )
    munis = new(d.municipalities, ["codigo_municipio_ibge"], current.municipalities if current else None).select(
        F.substring_index("seed_path", "/", -1).alias("metric")
    )
    inserted = labels.unionByName(coded).unionByName(waste).unionByName(munis).withColumn("n", F.lit(1))
    fixed = F.explode(F.array(*map(F.lit, [*sd.LABEL_FILES.values(), sd.UNIT_FILE, sd.CLASS_FILE, sd.WASTE_FILE])))
    files = d.labels.sparkSession.range(1).select(fixed.alias("metric")).unionByName(
        d.municipalities.select(F.substring_index("seed_path", "/", -1).alias("metric"))
    )
    return (
        inserted.unionByName(files.distinct().withColumn("n", F.lit(0)))
        .groupBy("metric")
        .agg(F.sum("n").alias("value"))
        .select(F.lit("seeds").alias("stage"), "metric", "value")
    )


def write_dimensions(run: Run, d: Dimensions) -> Dimensions:
    w = run.write_all(
        {
            "seed_labels": d.labels,
            "coded": d.coded,
            "seed_waste_catalog": d.waste,
            "municipalities": d.municipalities,
            "municipality_rejects": d.municipality_rejects,
        }
    )
    coded = w["coded"]
    return Dimensions(
        w["seed_labels"], coded, sd.units_of(coded), sd.classes_of(coded), w["seed_waste_catalog"],
        w["municipalities"], w["municipality_rejects"],
    )


# ------------------------------------------------------------------ entities


def build_entities(
    stakeholders: DataFrame,
    registry_raw: DataFrame,
    entities: DataFrame | None = None,
    blocklist: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(new entity table with `action`, enrichment of this run's new ids)."""
    candidates = ent.entity_candidates(stakeholders, blocklist)
    new = ent.new_entities(candidates, entities)
    enriched = ent.enrich_entities(new, rsp.registry_records(registry_raw))
    merged = ent.upsert_entities(entities, ent.entity_rows(enriched))
    return merged, enriched


def entity_metrics(enriched: DataFrame, merged: DataFrame) -> DataFrame:
    e = enriched.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("tipo_pessoa") == "F").alias("persons"),
        F.count_if(F.col("tipo_pessoa") == "J").alias("companies"),
        F.count_if(F.col("registry_hit")).alias("registry_hits"),
        F.count_if(F.col("status") == "deferred").alias("deferred"),
    )
    m = merged.agg(
        F.count_if(F.col("action") == "inserted").alias("inserted"),
        F.count_if(F.col("action") == "updated").alias("updated"),
    )
    names = ["processed", "persons", "companies", "registry_hits", "deferred", "inserted", "updated"]
    return e.crossJoin(m).select(
        F.inline(F.array(*[F.struct(F.lit("entities").alias("stage"), F.lit(n).alias("metric"), F.col(n).cast("bigint").alias("value")) for n in names]))
    )


def build_sites(
    stakeholders: DataFrame, entities: DataFrame, sites: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(new site table with `action`, skipped stakeholder rows)."""
    candidates = ent.site_rows(stakeholders, entities)
    changed = ent.changed_sites(candidates, sites)
    return ent.upsert_sites(sites, changed), ent.skipped_sites(stakeholders, entities)


def site_metrics(merged: DataFrame, skipped: DataFrame) -> DataFrame:
    m = merged.agg(
        F.count_if(F.col("action") == "inserted").alias("inserted"),
        F.count_if(F.col("action") == "updated").alias("updated"),
    )
    s = skipped.agg(F.count(F.lit(1)).alias("skipped"))
    return m.crossJoin(s).select(
        F.inline(F.array(*[F.struct(F.lit("sites").alias("stage"), F.lit(n).alias("metric"), F.col(n).cast("bigint").alias("value")) for n in ("inserted", "updated", "skipped")]))
    )


# ----------------------------------------------------------------- manifests


@dataclass
class ManifestRun:
    verdict: DataFrame
    outcomes: DataFrame
    accepted: DataFrame
    label_values: DataFrame
    labels: DataFrame
    facts: DataFrame
    items: DataFrame
    item_rows: DataFrame
    waste: DataFrame
    roles: DataFrame
    people: DataFrame
    vehicles: DataFrame
    drivers: DataFrame
    history: DataFrame
    quarantine: DataFrame
    remaining: DataFrame


def build_manifests(
    staging: DataFrame,
    dims: Dimensions,
    entities: DataFrame,
    sites: DataFrame,
    run_ts,
    verdict: DataFrame | None = None,
    keep=None,
) -> ManifestRun:
    """Validate eligible staged manifests, then derive every warehouse output
    from the accepted ones only.

    `keep` (for example `DataFrame.checkpoint`) is applied to the verdict, to
    the judged manifests, to the labels and to the accepted manifests with
    their party keys, which the outputs share, so that they are computed once.  Staging that already says which
    rows are `held` is not tested for eligibility."""
    keep = keep or (lambda df: df)
    staged = staging if "held" in staging.columns else wh.eligible_manifests(staging)
    eligible = staged.filter(~F.col("held")).drop("held")
    if verdict is None:
        verdict = keep(wh.validate_manifests(eligible, entities, sites))
    accepted_numbers = verdict.filter(F.col("accepted")).select("numero")
    outcomes = staged.select("numero", "held").join(verdict, "numero", "left").select(
        "numero",
        F.when(F.col("held"), F.lit("held")).when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(~F.col("held") & ~F.col("accepted"), F.col("reason")).alias("reason"),
    )
    # One join brings the verdicts to the staged rows; both kinds are read from its stored result.
    per_number = verdict.groupBy("numero").agg(
        F.bool_or("accepted").alias("_accepted"), F.collect_list(F.when(~F.col("accepted"), F.col("reason"))).alias("_reasons")
    )
    judged = keep(eligible.join(per_number, "numero"))
    accepted_staged = judged.filter("_accepted").drop("_accepted", "_reasons")
    accepted = keep(wh.with_party_keys(accepted_staged).drop("residuos", "gerador", "destinador"))
    label_values, labels = wh.resolve_labels(eligible, accepted_numbers, dims.labels, keep)
    facts = wh.fact_rows(accepted, label_values)
    items = wh.resolve_unit(wh.resolve_class(wh.explode_items(accepted_staged), dims.classes), dims.units, dims.waste)
    item_rows = wh.item_rows(items)
    rejected_staged = judged.select(*eligible.columns, F.explode("_reasons").alias("reason"))
    return ManifestRun(
        verdict=verdict,
        outcomes=outcomes,
        accepted=accepted,
        label_values=label_values,
        labels=labels,
        facts=facts,
        items=items,
        item_rows=item_rows,
        waste=wh.learn_waste_codes(items, dims.waste),
        roles=wh.entity_roles(accepted),
        people=wh.responsible_people(accepted),
        vehicles=wh.carrier_vehicles(accepted),
        drivers=wh.carrier_drivers(accepted),
        history=wh.archive_processed(accepted_staged, run_ts),
        quarantine=wh.quarantine_rejected(rejected_staged, run_ts),
        remaining=staged.filter(F.col("held")).drop("held"),
    )


def manifest_summary(facts: DataFrame, item_rows: DataFrame) -> DataFrame:
    counts = item_rows.groupBy("numero_mtr").agg(F.count(F.lit(1)).cast("int").alias("item_count"))
    return facts.join(counts, "numero_mtr", "left").select(
        "numero_mtr",
        "situacao",
        "tipo_manifesto",
        "tratamento",
        "gerador_cpf_cnpj",
        "transportador_cpf_cnpj",
        "destinador_cpf_cnpj",
        "data_emissao",
        "data_recebimento",
        F.coalesce("item_count", F.lit(0)).alias("item_count"),
    )


def manifest_metrics(outcomes: DataFrame) -> DataFrame:
    c = outcomes.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.count_if(F.col("outcome") == "held").alias("held"),
    )
    return c.select(
        F.inline(F.array(*[F.struct(F.lit("manifests").alias("stage"), F.lit(n).alias("metric"), F.col(n).cast("bigint").alias("value")) for n in ("processed", "accepted", "rejected", "held")]))
    )


# ------------------------------------------------------------------- inputs


@dataclass
class Inputs:
    staging: DataFrame
    stakeholders: DataFrame
    registry: DataFrame
    seed_docs: DataFrame


def inputs(spark: SparkSession, root: str) -> Inputs:
    return Inputs(
        tb.staging(spark, root),
        tb.stakeholders(spark, root),
        tb.scan_table(spark, root, "registry_responses"),
        tb.seed_documents(spark, root),
    )


@dataclass
class Warehouse:
    dims: Dimensions
    entities: DataFrame
    enriched: DataFrame
    sites: DataFrame
    skipped_sites: DataFrame
    manifests: ManifestRun


def build_warehouse(i: Inputs, run_ts, materialize: bool = True) -> Warehouse:
    """The whole chain on empty targets, as in a full refresh.

    With `materialize`, the tables that many outputs share (entities, sites,
    the verdict and the accepted manifests) are
    checkpointed as they are built, so each is computed once and the plans
    of the outputs stay shallow; the outputs themselves stay lazy."""
    keep = (lambda df: df)
    if materialize:
        ensure_checkpoint_dir(i.staging.sparkSession)
        keep = (lambda df: df.checkpoint())
    dims = build_dimensions(i.seed_docs)
    entities, enriched = build_entities(i.stakeholders, i.registry)
    entities = keep(entities)
    sites, skipped = build_sites(i.stakeholders, entities)
    sites = keep(sites)
    m = build_manifests(i.staging, dims, entities, sites, run_ts, keep=keep)
    return Warehouse(dims, entities, enriched, sites, skipped, m)


# --------------------------------------------------------------------- jobs


def seed_load_job(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Load every seeded dimension; returns (dimension, code, description)."""
    run = run or Run(spark, "seed_load_job")
    d = write_dimensions(run, build_dimensions(tb.seed_documents(spark, root)))
    run.write(seed_insert_counts(d), "metrics")
    return dimension_members(d)


def entity_normalize_job(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Create or update entities; defers companies without a registry record."""
    run = run or Run(spark, "entity_normalize_job")
    i = inputs(spark, root)
    merged, enriched = build_entities(i.stakeholders, i.registry)
    enriched = run.write(enriched, "entity_enrichment")
    merged = run.write(merged, "entities")
    run.write(enriched.filter(F.col("status") == "deferred"), "deferred_entities")
    run.write(entity_metrics(enriched, merged), "metrics")
    return merged.select(
        "cpf_cnpj", "tipo_pessoa", "nome_razao_social", "uf", "codigo_municipio_ibge", "porte",
        "cnae_principal", "data_inicio_atividade",
    )


def site_normalize_job(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Store the sites of known entities with their latest address."""
    run = run or Run(spark, "site_normalize_job")
    i = inputs(spark, root)
    entities, _ = build_entities(i.stakeholders, i.registry)
    entities = run.write(entities, "entities")
    sites, skipped = build_sites(i.stakeholders, entities)
    sites = run.write(sites, "sites")
    run.write(site_metrics(sites, skipped), "metrics")
    return sites.select("cpf_cnpj", "unidade", "endereco")


def write_manifest_run(run: Run, m: ManifestRun) -> dict[str, DataFrame]:
    out = {
        "manifests": m.facts,
        "manifest_items": m.item_rows,
        "labels": m.labels,
        "waste_catalog": m.waste,
        "roles": m.roles,
        "people": m.people,
        "vehicles": m.vehicles,
        "drivers": m.drivers,
        "history": m.history,
        "quarantine": m.quarantine,
        "staging": m.remaining,
        "outcomes": m.outcomes,
    }
    return run.write_all(out)


def normalize_written(spark: SparkSession, run: Run, i: Inputs, dims: Dimensions, entities, sites) -> tuple[ManifestRun, dict]:
    """Validate once (written), then derive and write the manifest outputs."""
    staged = wh.eligible_manifests(i.staging)
    verdict = run.write(
        wh.validate_manifests(staged.filter(~F.col("held")).drop("held"), entities, sites), "verdict"
    )
    ensure_checkpoint_dir(spark)
    m = build_manifests(i.staging, dims, entities, sites, run.run_ts, verdict=verdict, keep=lambda df: df.checkpoint())
    written = write_manifest_run(run, m)
    run.write(manifest_metrics(written["outcomes"]), "metrics")
    return m, written


def manifest_normalize_job(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Normalise eligible staged manifests; returns one row per accepted manifest."""
    run = run or Run(spark, "manifest_normalize_job")
    i = inputs(spark, root)
    dims = write_dimensions(run, build_dimensions(i.seed_docs))
    entities, _ = build_entities(i.stakeholders, i.registry)
    entities = run.write(entities, "entities")
    sites, _ = build_sites(i.stakeholders, entities)
    sites = run.write(sites, "sites")
    _, written = normalize_written(spark, run, i, dims, entities, sites)
    return manifest_summary(written["manifests"], written["manifest_items"])


def full_refresh(spark: SparkSession, i: Inputs, run: Run) -> dict[str, DataFrame]:
    """Seeds, entities, sites and manifests in order, each seeing the previous outputs."""
    dims = write_dimensions(run, build_dimensions(i.seed_docs))
    entities, enriched = build_entities(i.stakeholders, i.registry)
    enriched = run.write(enriched, "entity_enrichment")
    entities = run.write(entities, "entities")
    sites, skipped = build_sites(i.stakeholders, entities)
    sites = run.write(sites, "sites")
    _, written = normalize_written(spark, run, i, dims, entities, sites)
    metrics = (
        entity_metrics(enriched, entities)
        .unionByName(site_metrics(sites, skipped))
        .unionByName(manifest_metrics(written["outcomes"]))
        .unionByName(seed_insert_counts(dims))
    )
    written["run_metrics"] = run.write(metrics, "run_metrics")
    written.update(dims=dims, entities=entities, sites=sites)
    return written


def full_refresh_job(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Whole-input refresh; one row per staged number with its outcome."""
    run = run or Run(spark, "full_refresh_job")
    written = full_refresh(spark, inputs(spark, root), run)
    return written["outcomes"]


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts per stage of a full refresh on empty targets."""
    written = full_refresh(spark, inputs(spark, root), Run(spark, "run_metrics"))
    # On empty targets nothing can be updated, so only outcome counts are reported.
    return written["run_metrics"].filter(F.col("value").isNotNull() & (F.col("metric") != "updated"))


# ------------------------------------------------------------------ queries


def load_labels(spark: SparkSession, root: str) -> DataFrame:
    return sd.load_labels(tb.seed_documents(spark, root)).select("kind", "descricao")


def load_coded_dimension(spark: SparkSession, root: str) -> DataFrame:
    return sd.load_coded_dimension(tb.seed_documents(spark, root))


def load_waste_catalog(spark: SparkSession, root: str) -> DataFrame:
    docs = tb.seed_documents(spark, root)
    return sd.load_waste_catalog(docs, sd.units_of(sd.load_coded_dimension(docs)))


def load_municipalities(spark: SparkSession, root: str) -> DataFrame:
    accepted, rejected = sd.load_municipalities(tb.seed_documents(spark, root))
    return accepted.select(
        "codigo_municipio_ibge", "nome", "uf", "microrregiao_id", "mesorregiao_id", "mesorregiao",
        "regiao_imediata_id", "regiao_intermediaria_id",
    )


def drop_blocked_ids(spark: SparkSession, root: str) -> DataFrame:
    return ent.drop_blocked_ids(tb.stakeholders(spark, root)).select("unidade", "cpf_cnpj")


def new_entities(spark: SparkSession, root: str) -> DataFrame:
    return ent.new_entities(ent.entity_candidates(tb.stakeholders(spark, root)))


def enrich_entities(spark: SparkSession, root: str) -> DataFrame:
    i = inputs(spark, root)
    _, enriched = build_entities(i.stakeholders, i.registry)
    return enriched.select("cpf_cnpj", "status", "tipo_pessoa", "nome_razao_social", "codigo_municipio_ibge")


def upsert_entities(spark: SparkSession, root: str) -> DataFrame:
    """A second merge of the same run into the entities of a first run."""
    i = inputs(spark, root)
    first, _ = build_entities(i.stakeholders, i.registry)
    first = first.drop("action")
    again = ent.entity_rows(ent.enrich_entities(ent.entity_candidates(i.stakeholders), rsp.registry_records(i.registry)))
    return ent.upsert_entities(first, again).select("cpf_cnpj", "tipo_pessoa", "nome_razao_social", "action")


def changed_sites(spark: SparkSession, root: str) -> DataFrame:
    i = inputs(spark, root)
    entities, _ = build_entities(i.stakeholders, i.registry)
    return ent.changed_sites(ent.site_rows(i.stakeholders, entities), None)


def upsert_sites(spark: SparkSession, root: str) -> DataFrame:
    i = inputs(spark, root)
    entities, _ = build_entities(i.stakeholders, i.registry)
    sites, _ = build_sites(i.stakeholders, entities)
    return sites.select("cpf_cnpj", "unidade", "endereco")


def _chain(spark: SparkSession, root: str, run_ts=RUN_TS) -> Warehouse:
    return build_warehouse(inputs(spark, root), run_ts)


def eligible_manifests(spark: SparkSession, root: str) -> DataFrame:
    return wh.eligible_manifests(tb.staging(spark, root)).select("numero", "held")


def party_keys(spark: SparkSession, root: str) -> DataFrame:
    return wh.party_keys(tb.staging(spark, root))


def unpivot_parties(spark: SparkSession, root: str) -> DataFrame:
    return wh.unpivot_parties(tb.staging(spark, root)).select("numero", "role", "unidade", "cpf_cnpj", "nome", "motorista")


def resolve_entities(spark: SparkSession, root: str) -> DataFrame:
    i = inputs(spark, root)
    entities, _ = build_entities(i.stakeholders, i.registry)
    r = wh.resolve_parties(wh.party_keys(i.staging), entities)
    return r.select("numero", "role", "cpf_cnpj", F.col("entity_found").alias("found"))


def resolve_sites(spark: SparkSession, root: str) -> DataFrame:
    i = inputs(spark, root)
    entities, _ = build_entities(i.stakeholders, i.registry)
    sites, _ = build_sites(i.stakeholders, entities)
    r = wh.resolve_parties(wh.party_keys(i.staging), entities, sites)
    return r.select("numero", "role", F.col("site_found").alias("found"))


def validate_manifests(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).manifests.verdict


def resolve_labels(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).manifests.label_values


def explode_items(spark: SparkSession, root: str) -> DataFrame:
    return wh.explode_items(tb.staging(spark, root)).select(
        "numero", "position", "codigo_residuo", "perigoso", "quantidade_indicada", "quantidade_recebida"
    )


def resolve_class(spark: SparkSession, root: str) -> DataFrame:
    i = inputs(spark, root)
    dims = build_dimensions(i.seed_docs)
    return wh.resolve_class(wh.explode_items(i.staging), dims.classes).select("numero", "position", "codigo_classe")


def resolve_unit(spark: SparkSession, root: str) -> DataFrame:
    i = inputs(spark, root)
    dims = build_dimensions(i.seed_docs)
    return wh.resolve_unit(wh.explode_items(i.staging), dims.units, dims.waste).select(
        "numero", "position", "codigo_unidade"
    )


def learn_waste_codes(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).manifests.waste


def replace_items(spark: SparkSession, root: str) -> DataFrame:
    """Items stored twice for the same manifests keep one copy."""
    m = _chain(spark, root).manifests
    numbers = m.verdict.filter(F.col("accepted")).select("numero")
    once = wh.replace_items(None, numbers, m.item_rows)
    return wh.replace_items(once, numbers, m.item_rows)


def upsert_manifests(spark: SparkSession, root: str) -> DataFrame:
    facts = _chain(spark, root).manifests.facts
    return wh.upsert_manifests(None, facts).select(
        "numero_mtr", "situacao", "tratamento", "data_emissao", "data_recebimento", "numero_cdf", "transportador_unidade"
    )


def archive_processed(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, "archive_processed")
    m = _chain(spark, root, run.run_ts).manifests
    history = run.write(m.history, "history")
    run.write(m.remaining, "staging")
    return history.select("numero", "situacao", "gerador_cpf_cnpj", "cpfs_cnpjs", "residuos", "history_dt")


def quarantine_rejected(spark: SparkSession, root: str) -> DataFrame:
    run = Run(spark, "quarantine_rejected")
    m = _chain(spark, root, run.run_ts).manifests
    q = run.write(m.quarantine, "quarantine")
    run.write(m.remaining, "staging")
    return q.select("numero", "cpfs_cnpjs", "error_description", "error_dt")


def entity_roles(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).manifests.roles


def responsible_people(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).manifests.people.select("cpf_cnpj", "tipo_responsavel", "nome")


def carrier_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).manifests.vehicles


def carrier_drivers(spark: SparkSession, root: str) -> DataFrame:
    return _chain(spark, root).manifests.drivers.select("cpf_cnpj", "nome", "proprio")


def flag_owner_drivers(spark: SparkSession, root: str) -> DataFrame:
    return wh.flag_owner_drivers(tb.staging(spark, root))


def warehouse_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Dangling-reference counts and the staged = accepted + rejected + held law,
    over the tables written by a full refresh."""
    run = Run(spark, "warehouse_integrity_audit")
    i = inputs(spark, root)
    w = full_refresh(spark, i, run)
    facts, items, sites, entities = w["manifests"], w["manifest_items"], w["sites"], w["entities"]
    dims = w["dims"]
    site_keys = sites.select("cpf_cnpj", "unidade", F.lit(True).alias("_s"))
    fact_parties = facts.select(
        "numero_mtr",
        F.inline(
            F.array(
                *[
                    F.struct(F.col(f"{p}_cpf_cnpj").alias("cpf_cnpj"), F.col(f"{p}_unidade").alias("unidade"))
                    for p in ("gerador", "transportador", "destinador")
                ]
            )
        ),
    )
    checks = {
        "staged": i.staging.select("numero"),
        "accepted": w["outcomes"].filter(F.col("outcome") == "accepted"),
        "rejected": w["outcomes"].filter(F.col("outcome") == "rejected"),
        "held": w["outcomes"].filter(F.col("outcome") == "held"),
        "item_without_manifest": items.join(facts.select("numero_mtr"), "numero_mtr", "left_anti"),
        "manifest_without_site": fact_parties.join(site_keys, ["cpf_cnpj", "unidade"], "left_anti")
        .select("numero_mtr")
        .distinct(),
        "site_without_entity": sites.join(entities.select("cpf_cnpj"), "cpf_cnpj", "left_anti"),
        "item_unknown_class_code": items.filter(F.col("codigo_classe").isNotNull()).join(
            dims.classes.select(F.col("codigo_classe")), "codigo_classe", "left_anti"
        ),
        "item_unknown_unit_code": items.filter(F.col("codigo_unidade").isNotNull()).join(
            dims.units.select(F.col("codigo_unidade")), "codigo_unidade", "left_anti"
        ),
    }
    out = None
    for name, df in checks.items():
        one = df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("check"), "value")
        out = one if out is None else out.unionByName(one)
    return out
