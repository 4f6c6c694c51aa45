"""Manifest normalisation: staged manifests to warehouse facts and dimensions.

Acceptance is decided for every manifest before any output is derived, so
a rejected manifest contributes nothing (all or nothing without
transactions).  Entity and site lookups run on a narrow long form of
(manifest, role, id, site) rows, once per distinct id and site; per-manifest item checks run on the item
array itself with higher-order functions, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.columns import (
    clean_text,
    clip_text,
    digits_only,
    is_blank,
    is_hazardous,
    json_is_array,
    lookup_key,
    name_key,
    name_similarity,
    parse_date,
    waste_code,
)
from wasteflow.operators.entities import PLACEHOLDER_IDS, SITE_CODE_LEN
from wasteflow.operators.merge import upsert

PARTY_JSON = (
    "Unidade string, CpfCnpj string, Nome string, Observacao string, "
    "Motorista string, PlacaVeiculo string"
)
PARTY_KEYS_JSON = "Unidade string, CpfCnpj string"
ITEMS_JSON = (
    "array<struct<CodigoInterno:string, Descricao:string, DescricaoInterna:string, "
    "Classe:string, Unidade:string, QuantidadeIndicada:double, QuantidadeRecebida:double>>"
)
# (role, staging JSON column, flat tax id column, warehouse role name)
ROLES = (
    ("generator", "gerador", "gerador_cpf_cnpj", "GERADOR"),
    ("carrier", "transportador", "transportador_cpf_cnpj", "TRANSPORTADOR"),
    ("receiver", "destinador", "destinador_cpf_cnpj", "DESTINADOR"),
)
ELIGIBLE_MIN_BYTES = 35
NUMBER_MAX_LEN = 20
CODE_MAX_LEN = 20
QUANTITY_TYPE = "decimal(14,4)"
REASON_MAX_LEN = 2048
# From this likeness of names on, a person carrier is taken to be the driver.
OWNER_SIMILARITY = 0.8

# Receipt date that the collector stores for a manifest not yet received, and
# how the status of a cancelled one starts.
NOT_RECEIVED = "01/01/1900"
CANCELLED_PREFIX = "CANCELADO"

MISSING_ENTITY = "missing entity"
MISSING_SITE = "missing site"
VALUE_TOO_LARGE = "value too large"
BAD_ITEMS = "bad items"

JSON_COLUMNS = ("residuos", "gerador", "transportador", "destinador")


def eligible_manifests(staging: DataFrame) -> DataFrame:
    """Adds `held`: false when the joined tax ids exceed 34 bytes."""
    return staging.withColumn(
        "held", ~F.coalesce(F.octet_length("cpfs_cnpjs") >= ELIGIBLE_MIN_BYTES, F.lit(False))
    )


def open_manifests(staging: DataFrame) -> DataFrame:
    """(numero, unidade, issued) of staged manifests neither received nor
    cancelled when collected; unidade is the generator's site."""
    received = ~clean_text("data_recebimento").isin("", NOT_RECEIVED)
    cancelled = F.upper(clean_text("situacao")).startswith(CANCELLED_PREFIX)
    return with_party_keys(staging.filter(~received & ~cancelled)).select(
        "numero", F.col("g_site").alias("unidade"), parse_date("data_emissao").alias("issued")
    )


def with_party_keys(staging: DataFrame) -> DataFrame:
    """Adds per-role digits-only tax id (`g_id`, `c_id`, `r_id`) and trimmed
    site (`g_site`, ...) from the party JSON, falling back to the flat id.

    Each party JSON is parsed once, in a step of its own."""
    out = staging.select("*", *[F.from_json(F.col(js), PARTY_KEYS_JSON).alias(f"_{role}") for role, js, _, _ in ROLES])
    for role, _, flat, _ in ROLES:
        p = F.col(f"_{role}")
        raw_id = F.when(is_blank(p["CpfCnpj"]), F.col(flat)).otherwise(p["CpfCnpj"])
        site = clip_text(clean_text(p["Unidade"]), 32)
        out = out.withColumn(f"{role[0]}_id", digits_only(raw_id)).withColumn(
            f"{role[0]}_site", F.nullif(site, F.lit(""))
        )
    return out.drop(*[f"_{role}" for role, *_ in ROLES])


def party_keys(staging: DataFrame) -> DataFrame:
    """Long form: one row per (numero, role) with the tax id and site."""
    keyed = with_party_keys(staging)
    return keyed.select(
        "numero",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(role).alias("role"),
                        F.col(f"{role[0]}_id").alias("cpf_cnpj"),
                        F.col(f"{role[0]}_site").alias("unidade"),
                    )
                    for role, *_ in ROLES
                ]
            )
        ),
    )


def unlisted_parties(staging: DataFrame, stakeholders: DataFrame) -> DataFrame:
    """(unidade, cpf_cnpj, nome) of parties on staged manifests whose site and
    tax id no stakeholder has, with their name on the first manifest.

    Ids compare by digits, sites by trimmed text; a blank site is ''."""
    parties = with_party_keys(staging).select(
        "numero",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("role"),
                        F.coalesce(f"{role[0]}_site", F.lit("")).alias("unidade"),
                        F.col(f"{role[0]}_id").alias("cpf_cnpj"),
                        F.from_json(F.col(js), PARTY_JSON)["Nome"].alias("nome"),
                    )
                    for i, (role, js, _, _) in enumerate(ROLES)
                ]
            )
        ),
    )
    listed = stakeholders.select(clip_text(clean_text("unidade"), 32).alias("unidade"), digits_only("cpf_cnpj").alias("cpf_cnpj"))
    return (
        parties.groupBy("unidade", "cpf_cnpj")
        .agg(F.min(F.struct("numero", "role", "nome")).alias("f"))
        .join(listed, ["unidade", "cpf_cnpj"], "left_anti")
        .select("unidade", "cpf_cnpj", F.col("f.nome").alias("nome"))
    )


def site_ids(stakeholders: DataFrame) -> DataFrame:
    """(unidade, cpf_cnpj) of the sites for which stakeholders name exactly one tax id."""
    ids = digits_only("cpf_cnpj")
    return (
        stakeholders.filter(~ids.isin(*PLACEHOLDER_IDS))
        .groupBy(clip_text(clean_text("unidade"), SITE_CODE_LEN).alias("unidade"))
        .agg(F.min(ids).alias("cpf_cnpj"), F.max(ids).alias("_last"))
        .filter((F.col("unidade") != "") & (F.col("cpf_cnpj") == F.col("_last")))
        .select("unidade", "cpf_cnpj")
    )


def fill_missing_ids(staging: DataFrame, stakeholders: DataFrame) -> DataFrame:
    """Staged manifests whose parties without a tax id take the one of their site.

    The id is written into the party's JSON and its flat column, as if it had
    been reported; `gerador_filled` and the like tell it, NULL where nothing
    was filled in.  Ids that were reported stay as they are."""
    lacking = party_keys(staging).filter(F.col("cpf_cnpj").isin(*PLACEHOLDER_IDS) & F.col("unidade").isNotNull())
    found = (
        lacking.drop("cpf_cnpj")
        .join(site_ids(stakeholders), "unidade")
        .groupBy("numero")
        .agg(*[F.max(F.when(F.col("role") == role, F.col("cpf_cnpj"))).alias(f"{js}_filled") for role, js, _, _ in ROLES])
    )
    out = staging.join(found, "numero", "left")
    for _, js, flat, _ in ROLES:
        filled = F.col(f"{js}_filled")
        party = F.to_json(F.from_json(F.col(js), PARTY_JSON).withField("CpfCnpj", filled))
        out = out.withColumn(js, F.when(filled.isNotNull(), party).otherwise(F.col(js))).withColumn(flat, F.coalesce(filled, flat))
    return out


def unpivot_parties(staging: DataFrame) -> DataFrame:
    """Raw party fields per staged manifest, in generator, carrier, receiver order.

    Each party JSON is parsed once; the driver and plate are the carrier's only."""
    parsed = staging.select(
        "numero", *[F.from_json(F.col(js), PARTY_JSON).alias(f"_{role}") for role, js, _, _ in ROLES]
    )
    none = F.lit(None).cast("string")
    return parsed.select(
        "numero",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("role"),
                        F.col(f"_{role}.Unidade").alias("unidade"),
                        F.col(f"_{role}.CpfCnpj").alias("cpf_cnpj"),
                        F.col(f"_{role}.Nome").alias("nome"),
                        (F.col(f"_{role}.Motorista") if role == "carrier" else none).alias("motorista"),
                        (F.col(f"_{role}.PlacaVeiculo") if role == "carrier" else none).alias("placa_veiculo"),
                    )
                    for i, (role, _, _, _) in enumerate(ROLES)
                ]
            )
        ),
    )


def resolve_parties(keys: DataFrame, entities: DataFrame, sites: DataFrame | None = None) -> DataFrame:
    """Per (numero, role): whether the id is an entity and (id, site) a site.

    Both are looked up once per distinct (id, site), which is few rows next to
    the manifests'.  A missing site is never found."""
    keys = keys.withColumn("unidade", F.coalesce("unidade", F.lit("")))
    pair = ["cpf_cnpj", "unidade"]
    found = keys.select(*pair).distinct().join(entities.select("cpf_cnpj", F.lit(True).alias("_e")), "cpf_cnpj", "left")
    if sites is None:
        found = found.withColumn("_s", F.lit(False))
    else:
        found = found.join(sites.filter("unidade <> ''").select(*pair, F.lit(True).alias("_s")), pair, "left")
    flags = found.select(
        *pair,
        F.coalesce("_e", F.lit(False)).alias("entity_found"),
        F.coalesce("_s", F.lit(False)).alias("site_found"),
    )
    return keys.join(flags, pair).select(
        "numero", "role", "cpf_cnpj", F.nullif("unidade", F.lit("")).alias("unidade"), "entity_found", "site_found"
    )


def _items(c: str = "residuos") -> F.Column:
    return F.from_json(F.col(c), ITEMS_JSON)


def _kept_items(items: F.Column) -> F.Column:
    return F.filter(items, lambda i: waste_code(i["Descricao"]) != "")


def _too_large(q: F.Column) -> F.Column:
    return q.isNotNull() & q.try_cast(QUANTITY_TYPE).isNull()


def validate_manifests(eligible: DataFrame, entities: DataFrame, sites: DataFrame) -> DataFrame:
    """Accept or reject each eligible manifest with the first failing reason.

    Reasons in order: missing entity, missing site (generator, carrier,
    receiver), value too large, bad items."""
    resolved = resolve_parties(party_keys(eligible), entities, sites)
    per_manifest = resolved.groupBy("numero").agg(
        F.bool_and("entity_found").alias("all_entities"),
        F.bool_and("site_found").alias("all_sites"),
    )
    items = _kept_items(_items())
    value_too_large = (F.length("numero") > NUMBER_MAX_LEN) | F.coalesce(
        F.exists(
            items,
            lambda i: (F.length(waste_code(i["Descricao"])) > CODE_MAX_LEN)
            | _too_large(i["QuantidadeIndicada"])
            | _too_large(i["QuantidadeRecebida"]),
        ),
        F.lit(False),
    )
    checks = eligible.select("numero", value_too_large.alias("too_large"), json_is_array("residuos").alias("items_ok"))
    reason = (
        F.when(~F.col("all_entities"), F.lit(MISSING_ENTITY))
        .when(~F.col("all_sites"), F.lit(MISSING_SITE))
        .when(F.col("too_large"), F.lit(VALUE_TOO_LARGE))
        .when(~F.col("items_ok"), F.lit(BAD_ITEMS))
    )
    return (
        checks.join(per_manifest, "numero", "inner")
        .select("numero", reason.alias("reason"))
        .select("numero", F.col("reason").isNull().alias("accepted"), "reason")
    )


LABEL_COLUMNS = (("status", "situacao"), ("manifest_type", "tipo_manifesto"), ("treatment", "tratamento"))


def _label_value(kind: str, col: str) -> F.Column:
    if kind == "treatment":
        return clean_text(col, blank_as_null=True)
    return clean_text(col)


def resolve_labels(
    eligible: DataFrame, accepted_numbers: DataFrame, labels: DataFrame, keep=lambda df: df
) -> tuple[DataFrame, DataFrame]:
    """Stored label text per eligible manifest, and the grown label table.

    Values match stored labels by lookup key; values of accepted manifests
    with no match are created with their first spelling in number order.
    A blank treatment is NULL; a blank type or status is the '' label.
    `keep` (for example `DataFrame.checkpoint`) is applied to the grown
    table, which is read once per kind of label."""
    values = eligible.select("numero", *[_label_value(kind, col).alias(col) for kind, col in LABEL_COLUMNS])
    base = labels.select("kind", "descricao", "label_key")
    created = (
        values.join(accepted_numbers, "numero", "left_semi")
        .select("numero", F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(col).alias("descricao")) for kind, col in LABEL_COLUMNS])))
        .filter(F.col("descricao").isNotNull())
        .groupBy("kind", lookup_key("descricao").alias("label_key"))
        .agg(F.min(F.struct("numero", "descricao")).alias("f"))
        .join(base.select("kind", "label_key"), ["kind", "label_key"], "left_anti")
        .select("kind", F.col("f.descricao").alias("descricao"), "label_key")
    )
    grown = keep(base.unionByName(created))
    for kind, col in LABEL_COLUMNS:
        stored = grown.filter(F.col("kind") == kind).select(F.col("label_key").alias("_key"), F.col("descricao").alias("_stored"))
        key = F.when(F.col(col).isNotNull(), lookup_key(col))
        values = values.join(stored, key == F.col("_key"), "left").withColumn(col, F.col("_stored")).drop("_key", "_stored")
    return values, grown


def explode_items(staging: DataFrame) -> DataFrame:
    """One row per staged item with its derived code and hazard flag.

    Items with an empty code are dropped; an absent indicated quantity is 0."""
    return (
        staging.select("numero", F.posexplode(_items()).alias("position", "i"))
        .select(
            "numero",
            F.col("position").cast("int").alias("position"),
            waste_code("i.Descricao").alias("codigo_residuo"),
            (is_hazardous("i.Descricao")).alias("perigoso"),
            F.col("i.Descricao").alias("descricao"),
            F.col("i.Classe").alias("classe"),
            F.col("i.Unidade").alias("unidade"),
            F.coalesce("i.QuantidadeIndicada", F.lit(0.0)).alias("quantidade_indicada"),
            F.col("i.QuantidadeRecebida").alias("quantidade_recebida"),
        )
        .filter(F.col("codigo_residuo") != "")
    )


def resolve_class(items: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds `codigo_classe` by lookup key of the class text; blank or unknown is NULL.

    Classes come only from the seed documents (no class is ever created from
    data), so the dimension is small."""
    dim = (
        classes.select(lookup_key("descricao").alias("_ck"), "codigo_classe")
        .groupBy("_ck")
        .agg(F.min("codigo_classe").alias("codigo_classe"))
    )
    return items.join(dim, lookup_key("classe") == F.col("_ck"), "left").drop("_ck")


def resolve_unit(items: DataFrame, units: DataFrame, waste_catalog: DataFrame) -> DataFrame:
    """Adds `codigo_unidade`: by abbreviation, else description, else the
    catalog default of the item's code, else NULL.

    Units come only from the seed documents; the waste catalog grows with
    learned codes."""
    by_sigla = (
        units.select(lookup_key("sigla").alias("_us"), "codigo_unidade")
        .groupBy("_us")
        .agg(F.min("codigo_unidade").alias("_u1"))
    )
    by_desc = (
        units.select(lookup_key("descricao").alias("_ud"), "codigo_unidade")
        .groupBy("_ud")
        .agg(F.min("codigo_unidade").alias("_u2"))
    )
    default = waste_catalog.select(F.col("codigo_residuo").alias("_code"), F.col("codigo_unidade_padrao").alias("_u3"))
    key = lookup_key("unidade")
    return (
        items.join(by_sigla, key == F.col("_us"), "left")
        .join(by_desc, key == F.col("_ud"), "left")
        .join(default, F.col("codigo_residuo") == F.col("_code"), "left")
        .withColumn("codigo_unidade", F.coalesce("_u1", "_u2", "_u3"))
        .drop("_us", "_ud", "_u1", "_u2", "_u3", "_code")
    )


def learn_waste_codes(items: DataFrame, waste_catalog: DataFrame) -> DataFrame:
    """Catalog plus unseen codes with their first full trimmed description,
    hazard flag and no default unit; known codes are never changed."""
    new = (
        items.join(waste_catalog.select("codigo_residuo"), "codigo_residuo", "left_anti")
        .groupBy("codigo_residuo")
        .agg(F.min(F.struct("numero", "position", "descricao", "perigoso")).alias("f"))
        .select(
            "codigo_residuo",
            clean_text("f.descricao").alias("descricao"),
            F.col("f.perigoso").alias("perigoso"),
            F.lit(None).cast("int").alias("codigo_unidade_padrao"),
        )
    )
    return waste_catalog.select(new.columns).unionByName(new)


def item_rows(items: DataFrame) -> DataFrame:
    """Stored item rows, quantities as DECIMAL(14,4) rounded half up."""
    return items.select(
        F.col("numero").alias("numero_mtr"),
        "position",
        "codigo_residuo",
        "codigo_classe",
        "codigo_unidade",
        F.col("quantidade_indicada").cast(QUANTITY_TYPE).alias("quantidade_indicada"),
        F.col("quantidade_recebida").cast(QUANTITY_TYPE).alias("quantidade_recebida"),
    )


def replace_items(manifest_items: DataFrame | None, accepted_numbers: DataFrame, new_items: DataFrame) -> DataFrame:
    """Earlier items of the accepted manifests are removed, then the new ones stored."""
    if manifest_items is None:
        return new_items
    kept = manifest_items.join(
        accepted_numbers.select(F.col("numero").alias("numero_mtr")), "numero_mtr", "left_anti"
    )
    return kept.unionByName(new_items)


def entity_roles(accepted: DataFrame) -> DataFrame:
    """Distinct (entity, role) over accepted manifests (keyed by with_party_keys)."""
    return (
        accepted.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.col(f"{role[0]}_id").alias("cpf_cnpj"), F.lit(name).alias("tipo"))
                        for role, _, _, name in ROLES
                    ]
                )
            )
        )
        .distinct()
    )


def responsible_people(accepted: DataFrame) -> DataFrame:
    """Issuers (of the generator, even blank) and recipients (of the
    receiver, non-blank), one per normalised name; first spelling by number."""
    people = accepted.select(
        "numero",
        F.inline(
            F.array(
                F.struct(
                    F.col("g_id").alias("cpf_cnpj"),
                    F.lit("EMISSAO").alias("tipo_responsavel"),
                    F.col("responsavel_emissao").alias("raw"),
                ),
                F.struct(
                    F.col("r_id").alias("cpf_cnpj"),
                    F.lit("RECEBIMENTO").alias("tipo_responsavel"),
                    F.col("responsavel_recebimento").alias("raw"),
                ),
            )
        ),
    ).filter((F.col("tipo_responsavel") == "EMISSAO") | ~is_blank("raw"))
    return (
        people.withColumn("name_key", name_key("raw"))
        .groupBy("cpf_cnpj", "tipo_responsavel", "name_key")
        .agg(F.min(F.struct("numero", clean_text("raw").alias("nome"))).alias("f"))
        .select("cpf_cnpj", "tipo_responsavel", F.col("f.nome").alias("nome"), "name_key")
    )


def _carrier(c: str) -> F.Column:
    return F.from_json(F.col("transportador"), PARTY_JSON)[c]


def _driver_similarity() -> F.Column:
    return name_similarity(_carrier("Motorista"), _carrier("Nome"))


def _owner_driver() -> F.Column:
    return F.when(F.length("c_id") == 11, _driver_similarity() >= OWNER_SIMILARITY)


def flag_owner_drivers(staging: DataFrame) -> DataFrame:
    """Driver-to-carrier name similarity; `proprio` only for person carriers."""
    keyed = staging if "c_id" in staging.columns else with_party_keys(staging)
    return keyed.filter(F.col("transportador").isNotNull()).select(
        "numero", _driver_similarity().alias("similarity"), _owner_driver().alias("proprio")
    )


def carrier_vehicles(accepted: DataFrame) -> DataFrame:
    """Distinct non-blank plates per carrier, trimmed and upper-cased."""
    return (
        accepted.select(F.col("c_id").alias("cpf_cnpj"), F.upper(clean_text(_carrier("PlacaVeiculo"))).alias("placa_veiculo"))
        .filter(F.col("placa_veiculo") != "")
        .distinct()
    )


def carrier_drivers(accepted: DataFrame) -> DataFrame:
    """One driver per (carrier, normalised name); spelling and owner flag
    are those of the first manifest by number."""
    return (
        accepted.select("numero", F.col("c_id").alias("cpf_cnpj"), _carrier("Motorista").alias("raw"), _owner_driver().alias("proprio"))
        .filter(~is_blank("raw"))
        .withColumn("name_key", name_key("raw"))
        .groupBy("cpf_cnpj", "name_key")
        .agg(F.min(F.struct("numero", clean_text("raw").alias("nome"), "proprio")).alias("f"))
        .select("cpf_cnpj", F.col("f.nome").alias("nome"), F.col("f.proprio").alias("proprio"), "name_key")
    )


FACT_UPDATABLE = (
    "tipo_manifesto", "situacao", "tratamento", "data_emissao", "data_recebimento",
    "justificativa", "numero_cdf",
)
FACT_FIRST = (
    "gerador_cpf_cnpj", "gerador_unidade", "transportador_cpf_cnpj", "transportador_unidade",
    "destinador_cpf_cnpj", "destinador_unidade", "responsavel_emissao", "responsavel_recebimento",
)


def fact_rows(accepted: DataFrame, labels: DataFrame) -> DataFrame:
    """Fact rows of accepted manifests: label texts, party keys, dates."""
    raw = accepted.drop(*[c for _, c in LABEL_COLUMNS])
    return raw.join(labels, "numero", "left").select(
        F.col("numero").alias("numero_mtr"),
        "tipo_manifesto",
        "situacao",
        "tratamento",
        F.col("g_id").alias("gerador_cpf_cnpj"),
        F.col("g_site").alias("gerador_unidade"),
        F.col("c_id").alias("transportador_cpf_cnpj"),
        F.col("c_site").alias("transportador_unidade"),
        F.col("r_id").alias("destinador_cpf_cnpj"),
        F.col("r_site").alias("destinador_unidade"),
        name_key(F.col("responsavel_emissao")).alias("responsavel_emissao"),
        F.when(~is_blank("responsavel_recebimento"), name_key(F.col("responsavel_recebimento"))).alias("responsavel_recebimento"),
        clean_text("numero_cdf", blank_as_null=True).alias("numero_cdf"),
        clean_text("justificativa", blank_as_null=True).alias("justificativa"),
        parse_date("data_emissao").alias("data_emissao"),
        parse_date("data_recebimento").alias("data_recebimento"),
    )


def upsert_manifests(manifests: DataFrame | None, facts: DataFrame) -> DataFrame:
    """By number: labels, dates, justification and certificate update (NULL
    overwrites); sites and responsible people keep their first values."""
    if manifests is None:
        return facts
    return upsert(manifests.select(facts.columns), facts, ["numero_mtr"], update=FACT_UPDATABLE, keep=FACT_FIRST)


def _snapshot(rows: DataFrame, run_ts, ts_name: str, *extra: F.Column) -> DataFrame:
    keyed = rows if "g_id" in rows.columns else with_party_keys(rows)
    text_cols = [
        c
        for c, t in rows.dtypes
        if t == "string" and c not in JSON_COLUMNS and not c.endswith("_id") and not c.endswith("_site")
    ]
    id_cols = {"gerador_cpf_cnpj": "g_id", "transportador_cpf_cnpj": "c_id", "destinador_cpf_cnpj": "r_id"}
    out = []
    for c in text_cols:
        if c in id_cols:
            out.append(digits_only(c).alias(c))
        elif c == "cpfs_cnpjs":
            out.append(
                F.concat_ws(",", digits_only("gerador_cpf_cnpj"), digits_only("transportador_cpf_cnpj"), digits_only("destinador_cpf_cnpj")).alias(c)
            )
        elif c == "tratamento":
            out.append(clean_text(c, blank_as_null=True).alias(c))
        elif c == "reason":
            continue
        else:
            out.append(F.when(F.col(c).isNotNull(), clean_text(c)).alias(c))
    for c in JSON_COLUMNS:
        out.append(F.col(c))
    if "created_dt" in rows.columns:
        out.append(F.col("created_dt"))
    out.append(F.lit(run_ts).cast("timestamp_ntz").alias(ts_name))
    return keyed.select(*out, *extra)


def archive_processed(accepted_staged: DataFrame, run_ts) -> DataFrame:
    """History snapshot of accepted staged rows: text trimmed, ids digits
    only, `cpfs_cnpjs` comma-joined, JSON untouched."""
    return _snapshot(accepted_staged, run_ts, "history_dt")


def quarantine_rejected(rejected_staged: DataFrame, run_ts) -> DataFrame:
    """The same snapshot of rejected rows, with the reason cut to 2048 characters."""
    return _snapshot(rejected_staged, run_ts, "error_dt", clip_text("reason", REASON_MAX_LEN).alias("error_description"))
