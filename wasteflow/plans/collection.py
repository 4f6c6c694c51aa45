"""Collection jobs: planning report downloads and settling their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import coverage as cov
from wasteflow.operators import warehouse as wh
from wasteflow.operators.merge import dedupe_by_order as _dedupe
from wasteflow.plans.context import AS_OF, ORIGIN, RUN_TS, Run
from wasteflow.sources import tables as tb
from wasteflow.sources import workbooks as wb


def plan(stakeholders: DataFrame, as_of=AS_OF, origin=ORIGIN, base: str = cov.BASE_URL) -> DataFrame:
    """Request rows planned for every stakeholder up to the day before as_of."""
    return cov.expand_requests(cov.plan_windows(stakeholders, as_of, origin, by_site=True), base, repeated=False)


def planning_counts(stakeholders: DataFrame, planned: DataFrame, before: DataFrame, after: DataFrame, as_of, origin) -> DataFrame:
    """Counts of one planning run; `before` and `after` are the requests, which only grow."""
    start, end = cov.uncovered_range(as_of, origin)
    s = stakeholders.agg(
        F.count(F.lit(1)).alias("stakeholders"), F.count_if(start <= end).alias("stakeholders_planned")
    )
    p = planned.agg(F.count(F.lit(1)).alias("requests_planned"))
    b = before.agg(F.count(F.lit(1)).alias("_before"))
    a = after.agg(F.count(F.lit(1)).alias("_after")).crossJoin(b).select((F.col("_after") - F.col("_before")).alias("requests_added"))
    names = ("stakeholders", "stakeholders_planned", "requests_planned", "requests_added")
    return s.crossJoin(p).crossJoin(a).select(
        F.inline(F.array(*[F.struct(F.lit("planning").alias("stage"), F.lit(n).alias("metric"), F.col(n).cast("bigint").alias("value")) for n in names]))
    )


def collection_planning_job(
    spark: SparkSession, root: str, run: Run | None = None, base: str = cov.BASE_URL
) -> DataFrame:
    """Plan downloads up to the cut-off day, merge them into the requests
    table and record the planned coverage on the stakeholders."""
    run = run or Run(spark, "collection_planning_job")
    written = plan_collection(run, tb.stakeholders(spark, root), tb.requests(spark, root), base)
    return written["requests"].select("url", "unidade", "status", "created_dt")


def plan_collection(run: Run, stakeholders: DataFrame, requests: DataFrame, base: str = cov.BASE_URL) -> dict[str, DataFrame]:
    """The requests and stakeholders tables after planning (written)."""
    planned = run.write(plan(stakeholders, run.as_of, run.origin, base), "planned")
    written = run.write_all(
        {
            "requests": cov.add_requests(requests, planned, run.run_ts),
            "stakeholders": cov.advance_coverage(stakeholders, run.as_of, run.run_ts, run.origin),
        }
    )
    run.write(planning_counts(stakeholders, planned, requests, written["requests"], run.as_of, run.origin), "metrics")
    return written


def open_manifest_recollection_job(
    spark: SparkSession, root: str, run: Run | None = None, base: str = cov.BASE_URL
) -> DataFrame:
    """Request the reports again that hold manifests still open when staged,
    so that their final status and receipt get collected."""
    run = run or Run(spark, "open_manifest_recollection_job")
    requests = tb.requests(spark, root)
    windows = cov.recollection_windows(wh.open_manifests(tb.staging(spark, root)), run.as_of)
    planned = run.write(cov.expand_requests(windows, base, "open_manifests"), "planned")
    run.write(cov.add_requests(requests, planned, run.run_ts), "requests")
    return planned.join(requests.select("url", F.lit(True).alias("known")), "url", "left").select(
        "url", "unidade", "window_start", "window_end", "open_manifests", F.col("known").isNull().alias("is_new")
    )


def stale_stakeholders(spark: SparkSession, root: str, cutoff=AS_OF) -> DataFrame:
    return cov.stale_stakeholders(tb.stakeholders(spark, root), cutoff).select("unidade", "cpf_cnpj", "data_final")


def plan_windows(spark: SparkSession, root: str, as_of=AS_OF, origin=ORIGIN) -> DataFrame:
    return cov.plan_windows(tb.stakeholders(spark, root), as_of, origin)


def expand_requests(spark: SparkSession, root: str, as_of=AS_OF, origin=ORIGIN) -> DataFrame:
    return plan(tb.stakeholders(spark, root), as_of, origin)


def add_requests(spark: SparkSession, root: str, as_of=AS_OF, origin=ORIGIN) -> DataFrame:
    merged = cov.add_requests(tb.requests(spark, root), plan(tb.stakeholders(spark, root), as_of, origin), RUN_TS)
    return merged.select("url", "unidade", "status", "last_error")


def advance_coverage(spark: SparkSession, root: str, as_of=AS_OF, origin=ORIGIN) -> DataFrame:
    return cov.advance_coverage(tb.stakeholders(spark, root), as_of, RUN_TS, origin).select(
        "unidade", "cpf_cnpj", "data_inicial", "data_final"
    )


def split_failed_windows(spark: SparkSession, root: str) -> DataFrame:
    return cov.split_failed_windows(tb.requests(spark, root), RUN_TS).select("url", "unidade", "status")


def pending_backlog(spark: SparkSession, root: str) -> DataFrame:
    return cov.pending_backlog(tb.requests(spark, root))


def oldest_pending(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    return cov.oldest_pending(tb.requests(spark, root), n)


def request_fields(spark: SparkSession, root: str) -> DataFrame:
    return cov.request_fields(tb.requests(spark, root))


def archive_report_names(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Archive name and month of each request; the bytes of the reports that
    landed for a request are stored under its name, partitioned by month."""
    run = run or Run(spark, "archive_report_names")
    names = cov.archive_names(tb.requests(spark, root))
    keys = ["k_site", "k_start", "k_end", "k_variant"]
    landed = cov.file_report_key(tb.scan_table(spark, root, "report_files").select("path", "content"))
    archive = names.join(cov.request_report_key(names.select("url")), "url").join(landed, keys, "inner").select(
        "name", "month", "path", "content"
    )
    run.write(archive, "archive", partition_by=["month"])
    return names


def log_request_errors(spark: SparkSession, root: str) -> DataFrame:
    """Append the error rows of failed requests to this run's error table."""
    run = Run(spark, "log_request_errors")
    return run.write(cov.request_errors(tb.requests(spark, root), run.run_ts), "errors")


def landed_files(files: DataFrame) -> DataFrame:
    """(path, length, readable) of landed report files; readability comes
    from parsing each workbook on the executors.  A file that can't be read
    has an error row, so one without any row is a readable, empty report."""
    parsed = wb.parse_files(files).groupBy("file").agg(F.bool_and(F.col("error").isNull()).alias("readable"))
    return files.select("path", "length").join(parsed.withColumnRenamed("file", "path"), "path", "left").select(
        "path", "length", F.coalesce("readable", F.lit(True)).alias("readable")
    )


def download_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    files = tb.scan_table(spark, root, "report_files")
    return cov.reconcile_downloads(tb.requests(spark, root), landed_files(files))


def coverage_gaps(spark: SparkSession, root: str, origin=ORIGIN) -> DataFrame:
    """Planned days for which neither a request nor an ingested report is left."""
    landed = landed_files(tb.scan_table(spark, root, "report_files")).where("readable").select("path")
    ingested = tb.scan_sheet_rows(spark, root).select(F.col("file_name").alias("path")).distinct()
    keys = ["k_site", "k_variant", "k_start", "k_end"]
    reports = cov.file_report_key(landed.unionByName(ingested)).select(*keys)
    covered = reports.unionByName(cov.request_report_key(tb.requests(spark, root)).select(*keys))
    return cov.coverage_gaps(tb.stakeholders(spark, root), covered, origin)


def settle_requests(spark: SparkSession, root: str) -> DataFrame:
    files = tb.scan_table(spark, root, "report_files")
    requests = tb.requests(spark, root)
    settled = cov.settle_requests(requests, cov.reconcile_downloads(requests, landed_files(files)))
    return settled.select("url", "status", "last_error")


def dedupe_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Latest change event per stakeholder (event time, then id)."""
    changes = tb.scan_table(spark, root, "stakeholder_changes")
    return _dedupe(changes, ["unidade", "cpf_cnpj"], ["event_ts", "event_id"], keep="last").select(
        "unidade", "cpf_cnpj", "event_id", "event_name", "event_ts"
    )
