"""Raw service responses parsed into typed rows.

Responses are stored as fetched (status and body text), so parsing is a
pure DataFrame step that can be re-run.  Bodies are parsed on the
executors with `from_json`; `try_parse_json` tells broken JSON apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.columns import clean_text, digits_only, json_is_valid, parse_date

# Name of a site whose owner is not known.
UNNAMED = "SEM NOME"

REGISTRY_JSON = (
    "cnpj string, razao_social string, nome_fantasia string, uf string, municipio string, "
    "codigo_municipio_ibge int, cep string, logradouro string, numero string, "
    "complemento string, bairro string, porte string, cnae_fiscal bigint, "
    "cnae_fiscal_descricao string, data_inicio_atividade string"
)

REGISTRY_TEXT_FIELDS = (
    "uf",
    "municipio",
    "cep",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "porte",
    "cnae_fiscal_descricao",
)


def registry_records(responses: DataFrame) -> DataFrame:
    """One registry record per company id: the latest usable response.

    Usable means HTTP 200, a body that parses, and a body id whose digits
    equal the id looked up.  Blank text becomes NULL."""
    parsed = (
        responses.filter((F.col("http_status") == 200) & json_is_valid("body"))
        .withColumn("r", F.from_json("body", REGISTRY_JSON))
        .withColumn("cpf_cnpj", digits_only("cnpj"))
        .filter((F.col("cpf_cnpj") != "") & (digits_only("r.cnpj") == F.col("cpf_cnpj")))
    )
    latest = (
        parsed.groupBy("cpf_cnpj")
        .agg(F.max(F.struct("fetched_at", "response_id", "r")).alias("last"))
        .select("cpf_cnpj", F.col("last.r").alias("r"))
    )
    return latest.select(
        "cpf_cnpj",
        clean_text("r.razao_social", blank_as_null=True).alias("razao_social"),
        *[clean_text(f"r.{c}", blank_as_null=True).alias(c) for c in REGISTRY_TEXT_FIELDS],
        F.col("r.codigo_municipio_ibge").alias("codigo_municipio_ibge"),
        F.col("r.cnae_fiscal").alias("cnae_principal"),
        parse_date("r.data_inicio_atividade").alias("data_inicio_atividade"),
    )


def value_ignoring_case(m: F.Column, key: str) -> F.Column:
    """Value of the first map entry whose key equals `key` ignoring case."""
    hit = F.filter(F.map_entries(m), lambda e: F.lower(e["key"]) == F.lit(key.lower()))
    return F.try_element_at(hit, F.lit(1))["value"]


def partner_entries(responses: DataFrame) -> DataFrame:
    """Address entries of usable partner responses, keys matched ignoring case.

    Within one response the first entry per partner code is taken, and only
    then checked for a 14-digit company id and a non-blank address."""
    top = (
        responses.filter((F.col("http_status") == 200) & json_is_valid("body"))
        .withColumn("m", F.from_json("body", "map<string,string>"))
        .filter(~F.coalesce(F.lower(clean_text(value_ignoring_case(F.col("m"), "erro"))) == "true", F.lit(False)))
    )
    entries = top.select(
        "response_id",
        "fetched_at",
        F.posexplode(F.from_json(value_ignoring_case(F.col("m"), "objetoResposta"), "array<map<string,string>>")).alias(
            "pos", "e"
        ),
    ).select(
        "response_id",
        "fetched_at",
        "pos",
        value_ignoring_case(F.col("e"), "parCodigo").try_cast("bigint").cast("string").alias("unidade"),
        value_ignoring_case(F.col("e"), "parDescricao").alias("par_descricao"),
        value_ignoring_case(F.col("e"), "jurCnpj").alias("jur_cnpj"),
        value_ignoring_case(F.col("e"), "paeEndereco").alias("pae_endereco"),
    ).filter(F.col("unidade").isNotNull())
    first = (
        entries.groupBy("response_id", "unidade")
        .agg(F.min(F.struct("pos", "fetched_at", "par_descricao", "jur_cnpj", "pae_endereco")).alias("f"))
        .select("response_id", "unidade", "f.*")
    )
    name = clean_text("par_descricao")
    return (
        first.withColumn("cpf_cnpj", digits_only("jur_cnpj"))
        .withColumn("endereco", clean_text("pae_endereco"))
        .filter((F.length("cpf_cnpj") == 14) & (F.col("endereco") != ""))
        .withColumn("nome", F.when(name == "", F.lit(UNNAMED)).otherwise(name))
        .select("response_id", "fetched_at", "unidade", "cpf_cnpj", "nome", "endereco")
    )


def partner_addresses(responses: DataFrame) -> DataFrame:
    """One address per (site, company id); the latest response wins."""
    return (
        partner_entries(responses)
        .groupBy("unidade", "cpf_cnpj")
        .agg(F.max(F.struct("fetched_at", "response_id", "nome", "endereco")).alias("last"))
        .select("unidade", "cpf_cnpj", "last.nome", "last.endereco")
    )
