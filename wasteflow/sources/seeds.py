"""Reference dimensions loaded from the seed documents.

Seeds arrive as a table of (path, content) text documents.  Every loader
parses the JSON with `from_json` on the executors, keeps array order with
`posexplode`, and inserts only members whose key is not stored yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.columns import clean_text, lookup_key

SEED_DIR = "seeds"

# Label dimension name -> seed file holding its JSON array of strings.
LABEL_FILES = {
    "status": "situacao.json",
    "manifest_type": "tipoManifesto.json",
    "treatment": "tratamento.json",
}
UNIT_FILE = "unidade.json"
CLASS_FILE = "classe.json"
WASTE_FILE = "residuo.json"
CANDIDATES_FILE = "unidades_possiveis.csv"
MUNICIPALITY_DIR = "municipios"

LABELS_SCHEMA = "kind string, descricao string, label_key string"
CODED_SCHEMA = "kind string, code int, descricao string, extra string"
WASTE_SCHEMA = (
    "codigo_residuo string, descricao string, perigoso boolean, codigo_unidade_padrao int"
)

MUNICIPALITY_JSON = (
    "array<struct<id:int, nome:string, "
    "microrregiao:struct<id:int, nome:string, "
    "mesorregiao:struct<id:int, nome:string, UF:struct<sigla:string>>>, "
    "`regiao-imediata`:struct<id:int, nome:string, "
    "`regiao-intermediaria`:struct<id:int, nome:string, UF:struct<sigla:string>>>>>"
)


def _doc(seed_docs: DataFrame, name: str, seed_dir: str = SEED_DIR) -> DataFrame:
    return seed_docs.filter(F.col("path") == F.lit(f"{seed_dir}/{name}"))


def load_labels(
    seed_docs: DataFrame, target: DataFrame | None = None, seed_dir: str = SEED_DIR
) -> DataFrame:
    """Status, manifest-type and treatment labels, inserting only new keys.

    Values are trimmed and blanks skipped; the first spelling in array order
    is stored for each lookup key.  A missing document adds nothing."""
    kind = F.lit(None).cast("string")
    for k, name in LABEL_FILES.items():
        kind = F.when(F.col("path") == f"{seed_dir}/{name}", F.lit(k)).otherwise(kind)
    values = (
        seed_docs.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select("kind", F.posexplode(F.from_json("content", "array<string>")).alias("pos", "raw"))
        .withColumn("descricao", clean_text("raw"))
        .filter(F.col("descricao") != "")
        .withColumn("label_key", lookup_key("descricao"))
        .groupBy("kind", "label_key")
        .agg(F.min(F.struct("pos", "descricao")).alias("first"))
        .select("kind", F.col("first.descricao").alias("descricao"), "label_key")
    )
    if target is None:
        return values
    return target.select("kind", "descricao", "label_key").unionByName(
        values.join(target.select("kind", "label_key"), ["kind", "label_key"], "left_anti")
    )


def _coded(seed_docs, name, kind, code, desc, extra, seed_dir):
    schema = f"array<struct<{code}:int, {desc}:string, {extra}:string>>"
    return (
        _doc(seed_docs, name, seed_dir)
        .select(F.posexplode(F.from_json("content", schema)).alias("pos", "o"))
        .filter(F.col(f"o.{code}").isNotNull())
        .groupBy(F.col(f"o.{code}").alias("code"))
        .agg(F.min(F.struct("pos", F.col(f"o.{desc}").alias("d"), F.col(f"o.{extra}").alias("x"))).alias("first"))
        .select(
            F.lit(kind).alias("kind"),
            "code",
            clean_text("first.d").alias("descricao"),
            clean_text("first.x").alias("extra"),
        )
    )


def load_coded_dimension(
    seed_docs: DataFrame, target: DataFrame | None = None, seed_dir: str = SEED_DIR
) -> DataFrame:
    """Units (kind 'unit': code, description, abbreviation) and classes
    (kind 'class': code, description, resolution), inserted if the code is new."""
    loaded = _coded(seed_docs, UNIT_FILE, "unit", "uniCodigo", "uniDescricao", "uniSigla", seed_dir).unionByName(
        _coded(seed_docs, CLASS_FILE, "class", "claCodigo", "claDescricao", "claResolucao", seed_dir)
    )
    if target is None:
        return loaded
    return target.select(loaded.columns).unionByName(
        loaded.join(target.select("kind", "code"), ["kind", "code"], "left_anti")
    )


def units_of(coded: DataFrame) -> DataFrame:
    return coded.filter(F.col("kind") == "unit").select(
        F.col("code").alias("codigo_unidade"), "descricao", F.col("extra").alias("sigla")
    )


def classes_of(coded: DataFrame) -> DataFrame:
    return coded.filter(F.col("kind") == "class").select(
        F.col("code").alias("codigo_classe"), "descricao", F.col("extra").alias("resolucao")
    )


def load_waste_catalog(
    seed_docs: DataFrame,
    units: DataFrame,
    target: DataFrame | None = None,
    seed_dir: str = SEED_DIR,
) -> DataFrame:
    """Waste catalog: hazard flag and default unit by abbreviation, else description.

    The unit lookups are built from the unit seed document, a small list."""
    schema = (
        "array<struct<codigo_residuo:string, descricao:string, perigoso:int, "
        "unidade_medida_sigla:string>>"
    )
    items = (
        _doc(seed_docs, WASTE_FILE, seed_dir)
        .select(F.posexplode(F.from_json("content", schema)).alias("pos", "o"))
        .withColumn("codigo_residuo", clean_text("o.codigo_residuo"))
        .filter(F.col("codigo_residuo") != "")
        .groupBy("codigo_residuo")
        .agg(F.min(F.struct("pos", "o")).alias("first"))
        .select(
            "codigo_residuo",
            clean_text("first.o.descricao").alias("descricao"),
            F.coalesce(F.col("first.o.perigoso") != 0, F.lit(False)).alias("perigoso"),
            F.upper(clean_text("first.o.unidade_medida_sigla")).alias("unit_text"),
        )
    )
    u = units.select(
        "codigo_unidade",
        F.upper(clean_text("sigla")).alias("by_sigla"),
        F.upper(clean_text("descricao")).alias("by_desc"),
    )
    by_sigla = u.groupBy("by_sigla").agg(F.min("codigo_unidade").alias("unit_by_sigla"))
    by_desc = u.groupBy("by_desc").agg(F.min("codigo_unidade").alias("unit_by_desc"))
    catalog = (
        items.join(by_sigla, items.unit_text == by_sigla.by_sigla, "left")
        .join(by_desc, items.unit_text == by_desc.by_desc, "left")
        .select(
            "codigo_residuo",
            "descricao",
            "perigoso",
            F.coalesce("unit_by_sigla", "unit_by_desc").alias("codigo_unidade_padrao"),
        )
    )
    if target is None:
        return catalog
    return target.select(catalog.columns).unionByName(
        catalog.join(target.select("codigo_residuo"), "codigo_residuo", "left_anti")
    )


def load_municipalities(
    seed_docs: DataFrame, seed_dir: str = SEED_DIR
) -> tuple[DataFrame, DataFrame]:
    """Flatten municipality documents: (accepted, rejected).

    The state comes from the intermediate region, else the mesoregion.  A
    row with no state or no immediate region is rejected.  For a repeated
    code the last row in path, then array, order wins whole."""
    rows = (
        seed_docs.filter(F.col("path").startswith(f"{seed_dir}/{MUNICIPALITY_DIR}/"))
        .filter(F.col("path").endswith(".json"))
        .select("path", F.posexplode(F.from_json("content", MUNICIPALITY_JSON)).alias("pos", "m"))
        .select(
            "path",
            "pos",
            F.col("m.id").alias("codigo_municipio_ibge"),
            clean_text("m.nome").alias("nome"),
            F.coalesce(
                F.col("m.`regiao-imediata`.`regiao-intermediaria`.UF.sigla"),
                F.col("m.microrregiao.mesorregiao.UF.sigla"),
            ).alias("uf"),
            F.col("m.microrregiao.id").alias("microrregiao_id"),
            F.col("m.microrregiao.nome").alias("microrregiao"),
            F.col("m.microrregiao.mesorregiao.id").alias("mesorregiao_id"),
            F.col("m.microrregiao.mesorregiao.nome").alias("mesorregiao"),
            F.col("m.`regiao-imediata`.id").alias("regiao_imediata_id"),
            F.col("m.`regiao-imediata`.nome").alias("regiao_imediata"),
            F.col("m.`regiao-imediata`.`regiao-intermediaria`.id").alias("regiao_intermediaria_id"),
            F.col("m.`regiao-imediata`.`regiao-intermediaria`.nome").alias("regiao_intermediaria"),
        )
    )
    ok = F.col("uf").isNotNull() & F.col("regiao_imediata_id").isNotNull() & F.col(
        "codigo_municipio_ibge"
    ).isNotNull()
    rejected = rows.filter(~ok).withColumn(
        "reason",
        F.when(F.col("codigo_municipio_ibge").isNull(), F.lit("missing code"))
        .when(F.col("uf").isNull(), F.lit("missing state"))
        .otherwise(F.lit("missing immediate region")),
    )
    cols = [c for c in rows.columns if c not in ("path", "pos", "codigo_municipio_ibge")]
    accepted = (
        rows.filter(ok)
        .groupBy("codigo_municipio_ibge")
        .agg(F.max(F.struct("path", "pos", *cols)).alias("last"))
        .select(
            "codigo_municipio_ibge",
            *[F.col(f"last.{c}").alias(c) for c in cols],
            F.col("last.path").alias("seed_path"),
        )
    )
    return accepted, rejected


def candidate_codes(lines: DataFrame) -> DataFrame:
    """Distinct site codes of a column of lines (`line`), trimmed, without blank ones."""
    return lines.select(clean_text("line").alias("unidade")).filter(F.col("unidade") != "").distinct()


def candidate_lines(seed_docs: DataFrame, seed_dir: str = SEED_DIR) -> DataFrame:
    return _doc(seed_docs, CANDIDATES_FILE, seed_dir).select(F.explode(F.split("content", "\r?\n")).alias("line"))


def read_candidates(seed_docs: DataFrame, seed_dir: str = SEED_DIR) -> DataFrame:
    """Candidate site codes: one per line, trimmed, blanks dropped, distinct,
    ordered numerically with non-numeric codes last."""
    return candidate_codes(candidate_lines(seed_docs, seed_dir)).orderBy(
        F.col("unidade").try_cast("bigint").asc_nulls_last(), "unidade"
    )
