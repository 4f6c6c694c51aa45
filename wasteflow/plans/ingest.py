"""Report ingestion jobs: workbooks and sheet rows to staged manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import coverage as cov
from wasteflow.operators import ingest as ing
from wasteflow.operators.merge import append_missing, upsert
from wasteflow.plans.context import RUN_TS, Run, ensure_checkpoint_dir
from wasteflow.sources import tables as tb
from wasteflow.sources import workbooks as wb


def lines_of(rows: DataFrame) -> DataFrame:
    """Projected manifest lines of sheet rows (file_name, sheet_no, row_no, cells).

    The rows are read three times: for the profile of each sheet, for header
    rows and for the lines.  Rows that are costly to make should be stored."""
    ensure_checkpoint_dir(rows.sparkSession)
    return ing.project_lines(rows, ing.layout_plan(rows, ing.alias_table(rows.sparkSession)))


def manifests_of(rows: DataFrame) -> DataFrame:
    return ing.nest_manifests(lines_of(rows))


def staged_of(rows: DataFrame) -> DataFrame:
    """Latest staging form per number of the manifests in the rows."""
    return ing.latest_staged(manifests_of(rows))


def upsert_staging_rows(staging: DataFrame, incoming: DataFrame, run_ts, created_by: str = "report_ingest") -> DataFrame:
    """Incoming rows replace every business column; creation audit kept."""
    src = incoming.select(
        "numero",
        *ing.STAGING_BUSINESS,
        F.lit(created_by).alias("created_by"),
        F.lit(run_ts).cast("timestamp_ntz").alias("created_dt"),
    )
    return upsert(
        staging.select("numero", *ing.STAGING_BUSINESS, "created_by", "created_dt"),
        src,
        ["numero"],
        update=ing.STAGING_BUSINESS,
        keep=["created_by", "created_dt"],
    )


def insert_stakeholder_rows(stakeholders: DataFrame, harvested: DataFrame, run_ts) -> DataFrame:
    """Unseen (site, tax id) pairs with their harvested name and no coverage."""
    new = harvested.select(
        "unidade",
        "cpf_cnpj",
        "nome",
        F.lit(None).cast("string").alias("endereco"),
        F.lit(None).cast("boolean").alias("endereco_verificado"),
        F.lit(None).cast("date").alias("data_inicial"),
        F.lit(None).cast("date").alias("data_final"),
        F.lit("harvest").alias("created_by"),
        F.lit(run_ts).cast("timestamp_ntz").alias("created_dt"),
        F.lit(None).cast("string").alias("last_modified_by"),
        F.lit(None).cast("timestamp_ntz").alias("last_modified_dt"),
    )
    return append_missing(stakeholders, new, ["unidade", "cpf_cnpj"])


def ingest_rows(
    run: Run,
    rows: DataFrame,
    staging: DataFrame,
    stakeholders: DataFrame,
) -> dict[str, DataFrame]:
    """Staging and stakeholder merges of one batch of sheet rows (written)."""
    manifests = run.write(manifests_of(rows), "manifests")
    incoming = ing.latest_staged(manifests)
    harvested = ing.harvest_stakeholders(manifests)
    out = run.write_all(
        {
            "staging": upsert_staging_rows(staging, incoming, run.run_ts),
            "stakeholders": insert_stakeholder_rows(stakeholders, harvested, run.run_ts),
        }
    )
    return {"manifests": manifests, **out}


def report_ingest(
    run: Run,
    files: DataFrame,
    staging: DataFrame,
    stakeholders: DataFrame,
    requests: DataFrame | None,
) -> dict[str, DataFrame]:
    """Parse landed workbooks, stage their manifests, harvest parties,
    settle requests, log unreadable files and archive the raw bytes."""
    parsed = run.write(wb.parse_files(files), "parsed_rows")
    rows = parsed.filter(F.col("error").isNull()).select(
        F.col("file").alias("file_name"), "sheet_no", "row_no", "cells"
    )
    out = ingest_rows(run, rows, staging, stakeholders)
    errors = parsed.filter(F.col("error").isNotNull()).select(
        F.lit("report_ingest").alias("source"),
        F.col("file").alias("reference"),
        F.col("error").alias("message"),
        F.lit(None).cast("string").alias("extra"),
        F.lit(run.run_ts).cast("timestamp_ntz").alias("logged_at"),
    )
    side = {"errors": errors}
    readable = parsed.groupBy("file").agg(F.bool_and(F.col("error").isNull()).alias("readable"))
    landed = files.select("path", "length").join(readable.withColumnRenamed("file", "path"), "path", "left").select(
        "path", "length", F.coalesce("readable", F.lit(True)).alias("readable")
    )
    if requests is not None:
        reconciled = cov.reconcile_downloads(requests, landed)
        side["requests"] = cov.settle_requests(requests, reconciled)
    keyed = cov.file_report_key(files.select("path", "content"))
    archive = keyed.filter(F.col("k_start").isNotNull()).select(
        F.format_string(
            "%s/%s_%s_%s_%s.xlsx",
            "k_site",
            "k_site",
            F.date_format("k_start", "yyyy-MM-dd"),
            F.date_format("k_end", "yyyy-MM-dd"),
            F.col("k_variant").cast("string"),
        ).alias("name"),
        F.trunc("k_start", "MM").alias("month"),
        "path",
        "content",
    )
    out.update(run.write_all(side))
    run.write(archive, "archive", partition_by=["month"])
    return out


def report_ingest_job(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Ingest every landed workbook into staging; returns the merged staging."""
    run = run or Run(spark, "report_ingest_job")
    out = report_ingest(
        run,
        tb.scan_table(spark, root, "report_files"),
        tb.staging(spark, root),
        tb.stakeholders(spark, root),
        tb.requests(spark, root),
    )
    return out["staging"].select("numero", "situacao", "data_emissao", "residuos", "cpfs_cnpjs")


# ------------------------------------------------------------------ queries


def read_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows of every landed workbook; error rows go to the run's error table."""
    run = Run(spark, "read_workbooks")
    parsed = run.write(wb.parse_files(tb.scan_table(spark, root, "report_files")), "parsed_rows")
    run.write(parsed.filter(F.col("error").isNotNull()).select("file", "error"), "errors")
    return parsed.filter(F.col("error").isNull()).select("file", "sheet_no", "row_no", "cells")


def pick_sheet(spark: SparkSession, root: str) -> DataFrame:
    return ing.pick_sheet(tb.scan_sheet_rows(spark, root))


def detect_header(spark: SparkSession, root: str) -> DataFrame:
    return ing.detect_header(tb.scan_sheet_rows(spark, root))


def resolve_columns(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    rows = tb.scan_sheet_rows(spark, root)
    return ing.resolve_columns(ing.header_cells(rows, ing.detect_header(rows)), ing.alias_table(spark))


def project_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return lines_of(tb.scan_sheet_rows(spark, root)).select(
        "file_name", "row_no", "number", "status", "issue_date", "description", "unit", "indicated_qty",
        "received_qty", "gen_tax_id", "car_tax_id", "rec_tax_id",
    )


def project_report_lines_fixed(spark: SparkSession, root: str) -> DataFrame:
    return ing.project_lines_fixed(tb.scan_sheet_rows(spark, root)).select(
        "file_name", "row_no", "number", "status", "provisional_number", "indicated_qty"
    )


def nest_manifests(spark: SparkSession, root: str) -> DataFrame:
    return manifests_of(tb.scan_sheet_rows(spark, root)).select(
        "file_name", "number", "status", F.col("car.tax_id").alias("car_tax_id"), "item_count", "first_row"
    )


def to_staging(spark: SparkSession, root: str) -> DataFrame:
    return ing.to_staging(manifests_of(tb.scan_sheet_rows(spark, root))).select(
        "file_name", "numero", "residuos_codigo", "residuos_classe", "cpfs_cnpjs", "data_recebimento"
    )


def upsert_staging(spark: SparkSession, root: str) -> DataFrame:
    merged = upsert_staging_rows(tb.staging(spark, root), staged_of(tb.scan_sheet_rows(spark, root)), RUN_TS)
    return merged.select("numero", "situacao", "cpfs_cnpjs", "residuos_codigo", "created_dt")


def harvest_stakeholders(spark: SparkSession, root: str) -> DataFrame:
    return ing.harvest_stakeholders(manifests_of(tb.scan_sheet_rows(spark, root)))


def insert_stakeholders(spark: SparkSession, root: str) -> DataFrame:
    harvested = ing.harvest_stakeholders(manifests_of(tb.scan_sheet_rows(spark, root)))
    return insert_stakeholder_rows(tb.stakeholders(spark, root), harvested, RUN_TS).select(
        "unidade", "cpf_cnpj", "nome", "data_final"
    )


def report_file_errors(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed report file that can't be read, with its error text,
    stored in the run's error table."""
    run = Run(spark, "report_file_errors")
    files = tb.scan_table(spark, root, "report_files")
    errors = wb.parse_files(files).where("error IS NOT NULL").select(F.col("file").alias("path"), "error")
    return run.write(errors.join(files.select("path", F.octet_length("content").alias("size"), "length"), "path").select(
        "path", "length", F.when(F.col("size") > 0, "unreadable").otherwise("empty").alias("state"), "error"
    ), "errors")


def manifest_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return ing.version_conflicts(manifests_of(tb.scan_sheet_rows(spark, root)))
