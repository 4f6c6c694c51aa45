"""Typed scans of the collector's tables.

Every table is a Parquet dataset named `<root>/<name>.parquet`.  Scans
declare their schema so that nothing is inferred, and tables whose rows may
arrive as repeated copies are reduced to one row per key with an
aggregate, so that the choice is deterministic and partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAKEHOLDER_SITES = (
    "unidade string, cpf_cnpj string, nome string, endereco string, "
    "endereco_verificado boolean, data_inicial date, data_final date, created_by string, "
    "created_dt timestamp_ntz, last_modified_by string, last_modified_dt timestamp_ntz"
)
STAGING = (
    "numero string, tipo_manifesto string, responsavel_emissao string, "
    "tem_mtr_complementar string, numero_mtr_provisorio string, data_emissao string, "
    "data_recebimento string, situacao string, responsavel_recebimento string, "
    "justificativa string, tratamento string, numero_cdf string, residuos string, "
    "residuos_codigo string, residuos_classe string, gerador string, "
    "transportador string, destinador string, gerador_cpf_cnpj string, "
    "transportador_cpf_cnpj string, destinador_cpf_cnpj string, cpfs_cnpjs string, "
    "created_by string, created_dt timestamp_ntz"
)
SHEET_ROWS = "file_name string, sheet_no int, row_no int, cells array<string>"
REPORT_FILES = "path string, modificationTime timestamp_ntz, length bigint, content binary"
REPORT_REQUESTS = (
    "url string, unidade string, status string, created_by string, "
    "created_dt timestamp_ntz, last_error string"
)
SITE_PROBES = (
    "unidade string, cpf_cnpj string, nome string, data_inicial date, data_final date, "
    "tested boolean, has_data boolean, created_by string, created_dt timestamp_ntz, "
    "last_modified_by string, last_modified_dt timestamp_ntz"
)
SITE_CANDIDATES = "line_id bigint, unidade string"
STAKEHOLDER_CHANGES = (
    "event_id bigint, event_name string, event_ts timestamp_ntz, unidade string, "
    "cpf_cnpj string, nome string, data_inicial date, data_final date"
)
PARTNER_RESPONSES = (
    "response_id bigint, cpf_cnpj string, fetched_at timestamp_ntz, http_status int, body string"
)
REGISTRY_RESPONSES = (
    "response_id bigint, cnpj string, fetched_at timestamp_ntz, http_status int, body string"
)
SEED_DOCUMENTS = "path string, content string"

SCHEMAS = {
    "stakeholder_sites": STAKEHOLDER_SITES,
    "manifest_staging": STAGING,
    "sheet_rows": SHEET_ROWS,
    "report_files": REPORT_FILES,
    "report_requests": REPORT_REQUESTS,
    "site_probes": SITE_PROBES,
    "site_candidates": SITE_CANDIDATES,
    "probe_files": REPORT_FILES,
    "stakeholder_changes": STAKEHOLDER_CHANGES,
    "partner_responses": PARTNER_RESPONSES,
    "registry_responses": REGISTRY_RESPONSES,
    "seed_documents": SEED_DOCUMENTS,
}

# Tables delivered at least once: copies of a key collapse to one row.  The
# other tables hold each natural key once, so their scans need no shuffle.
REDELIVERED_KEYS = {
    "stakeholder_changes": ["event_id"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path pattern a file stream reads a table from.

    The last character is written as a one-letter glob, which matches the
    table whether it is a folder of files or a single file."""
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse rows sharing a key to the smallest row, deterministically.

    A grouped `min` over a struct is partially aggregated before the shuffle,
    so a hot key never gathers all its copies in one task."""
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.distinct()
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*rest)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
    )


def scan_table(spark: SparkSession, root: str, name: str, dedupe: bool = True) -> DataFrame:
    """Typed scan of one table; redelivered copies collapse to one row."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if dedupe and name in REDELIVERED_KEYS:
        df = one_per_key(df, REDELIVERED_KEYS[name])
    return df


def scan_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Spreadsheet rows; exact copies of a row are tolerated downstream."""
    return spark.read.schema(SHEET_ROWS).parquet(table_path(root, "sheet_rows"))


def stakeholders(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "stakeholder_sites")


def staging(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "manifest_staging")


def requests(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "report_requests")


def seed_documents(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "seed_documents")
