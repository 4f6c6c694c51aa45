"""Legal entities and their sites, built from the stakeholder table.

A stakeholder row is a raw (site, tax id) pair.  Entities are keyed by the
digits-only tax id; sites by (tax id, site code).  Companies are enriched
from registry records; persons are stored as reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.columns import (
    clean_text,
    clip_text,
    digits_only,
    lookup_key,
    person_type,
)
from wasteflow.operators.merge import upsert

# Tax ids that stand for "unknown" in the source data.
PLACEHOLDER_IDS = ("", "10", "0" * 11, "0" * 14)

ENTITY_ATTRS = (
    "uf", "municipio", "codigo_municipio_ibge", "cep", "logradouro", "numero", "complemento",
    "bairro", "porte", "data_inicio_atividade", "cnae_principal", "cnae_principal_descricao",
)
ENTITY_COLUMNS = (
    "cpf_cnpj", "tipo_pessoa", "nome_razao_social", *ENTITY_ATTRS, "cpf_cnpj_hash", "nome_fantasia",
    "latitude", "longitude",
)

SITE_CODE_LEN = 32
ADDRESS_LEN = 500


def drop_blocked_ids(stakeholders: DataFrame, blocklist: DataFrame | None = None) -> DataFrame:
    """Drop placeholder tax ids and those of a caller's blocklist (cpf_cnpj)."""
    ids = digits_only("cpf_cnpj")
    kept = stakeholders.filter(~ids.isin(*PLACEHOLDER_IDS))
    if blocklist is None:
        return kept
    blocked = blocklist.select(digits_only("cpf_cnpj").alias("_blocked")).distinct()
    return kept.join(blocked, ids == F.col("_blocked"), "left_anti")


def entity_candidates(stakeholders: DataFrame, blocklist: DataFrame | None = None) -> DataFrame:
    """One candidate per digits-only id, named after its lowest site code."""
    return (
        drop_blocked_ids(stakeholders, blocklist)
        .withColumn("_id", digits_only("cpf_cnpj"))
        .groupBy("_id")
        .agg(F.min(F.struct("unidade", "nome")).alias("f"))
        .select(F.col("_id").alias("cpf_cnpj"), F.col("f.nome").alias("nome"))
    )


def new_entities(candidates: DataFrame, entities: DataFrame | None = None) -> DataFrame:
    if entities is None:
        return candidates
    return candidates.join(entities.select("cpf_cnpj"), "cpf_cnpj", "left_anti")


def enrich_entities(new: DataFrame, registry: DataFrame) -> DataFrame:
    """Ready persons and registered companies, plus deferred companies.

    Returns every new id with `status` 'ready' or 'deferred' and the entity
    columns.  A company needs a registry record; its non-blank legal name
    replaces the reported one."""
    tipo = person_type("cpf_cnpj")
    is_person = tipo == "F"
    j = new.join(registry.withColumn("_hit", F.lit(True)), "cpf_cnpj", "left")
    has_record = F.coalesce(F.col("_hit"), F.lit(False))

    def company(c):
        return F.when(is_person, F.lit(None)).otherwise(F.col(c))

    return j.select(
        "cpf_cnpj",
        F.when(is_person | has_record, F.lit("ready")).otherwise(F.lit("deferred")).alias("status"),
        tipo.alias("tipo_pessoa"),
        F.when(~is_person & F.col("razao_social").isNotNull(), F.col("razao_social"))
        .otherwise(clean_text("nome"))
        .alias("nome_razao_social"),
        *[company(c).alias(c) for c in ENTITY_ATTRS if c != "cnae_principal_descricao" and c != "municipio"],
        company("municipio").alias("municipio"),
        company("cnae_fiscal_descricao").alias("cnae_principal_descricao"),
        F.when(~is_person, has_record).otherwise(F.lit(False)).alias("registry_hit"),
    )


def entity_rows(enriched: DataFrame) -> DataFrame:
    """Entity table columns of ready rows; id hash, trade name and
    coordinates are never filled."""
    ready = enriched.filter(F.col("status") == "ready")
    return ready.select(
        "cpf_cnpj",
        "tipo_pessoa",
        "nome_razao_social",
        *ENTITY_ATTRS,
        F.lit(None).cast("string").alias("cpf_cnpj_hash"),
        F.lit(None).cast("string").alias("nome_fantasia"),
        F.lit(None).cast("decimal(9,6)").alias("latitude"),
        F.lit(None).cast("decimal(9,6)").alias("longitude"),
    )


def upsert_entities(entities: DataFrame | None, ready: DataFrame) -> DataFrame:
    """Type-1 merge by tax id: name and registry attributes update (NULLs
    overwrite), person type does not.  Adds an `action` column."""
    if entities is None:
        return ready.withColumn("action", F.lit("inserted"))
    return upsert(
        entities.select(*ENTITY_COLUMNS),
        ready,
        keys=["cpf_cnpj"],
        update=["nome_razao_social", *ENTITY_ATTRS],
        keep=["tipo_pessoa", "cpf_cnpj_hash", "nome_fantasia", "latitude", "longitude"],
        action="action",
    )


def site_rows(stakeholders: DataFrame, entities: DataFrame) -> DataFrame:
    """Candidate site rows of known entities, one per (id, site).

    Site is trimmed and cut to 32 characters, address trimmed, cut to 500
    and NULL when blank; the lowest original tax id text wins a repeat."""
    rows = stakeholders.select(
        digits_only("cpf_cnpj").alias("_id"),
        clip_text(clean_text("unidade"), SITE_CODE_LEN).alias("_site"),
        F.col("cpf_cnpj").alias("_raw"),
        clip_text(clean_text("endereco", blank_as_null=True), ADDRESS_LEN).alias("endereco"),
    ).filter((F.col("_id") != "") & (F.col("_site") != ""))
    known = rows.join(entities.select(F.col("cpf_cnpj").alias("_id")), "_id", "left_semi")
    return (
        known.groupBy("_id", "_site")
        .agg(F.min(F.struct("_raw", "endereco")).alias("f"))
        .select(F.col("_id").alias("cpf_cnpj"), F.col("_site").alias("unidade"), F.col("f.endereco").alias("endereco"))
    )


def skipped_sites(stakeholders: DataFrame, entities: DataFrame) -> DataFrame:
    """Stakeholder rows that cannot become a site: blank id or site, or unknown entity."""
    rows = stakeholders.select(
        digits_only("cpf_cnpj").alias("_id"), clean_text("unidade").alias("_site")
    )
    known = entities.select(F.col("cpf_cnpj").alias("_id"), F.lit(True).alias("_known"))
    return (
        rows.join(known, "_id", "left")
        .filter((F.col("_id") == "") | (F.col("_site") == "") | F.col("_known").isNull())
    )


def _address_key(c):
    return lookup_key(c)


def changed_sites(candidates: DataFrame, sites: DataFrame | None) -> DataFrame:
    """Candidate sites that are new or whose address differs, ignoring case,
    Latin accents and surrounding space; NULL, '' and spaces compare equal."""
    if sites is None:
        return candidates
    stored = sites.select("cpf_cnpj", "unidade", F.col("endereco").alias("_stored"), F.lit(True).alias("_present"))
    return (
        candidates.join(stored, ["cpf_cnpj", "unidade"], "left")
        .filter(F.col("_present").isNull() | (_address_key("endereco") != _address_key("_stored")))
        .select("cpf_cnpj", "unidade", "endereco")
    )


def upsert_sites(sites: DataFrame | None, changed: DataFrame) -> DataFrame:
    """Existing (id, site) rows get the new address; others are inserted."""
    if sites is None:
        return changed.withColumn("action", F.lit("inserted"))
    return upsert(
        sites.select("cpf_cnpj", "unidade", "endereco"),
        changed,
        keys=["cpf_cnpj", "unidade"],
        update=["endereco"],
        action="action",
    )
