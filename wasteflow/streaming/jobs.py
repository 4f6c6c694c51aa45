"""Structured Streaming jobs: planning new stakeholders, ingesting landed
reports and normalising newly staged manifests.

Every job runs the batch operators inside `foreachBatch`.  What a batch adds
goes to its own `<table>/batch_id=<n>` folder with overwrite, so a batch
replayed after a failure rewrites the same rows; the stream checkpoint
guarantees each input file is taken once.  What earlier batches hold is
known from keyed stream state or from the warehouse store, of which a batch
rewrites only the partitions that it touches.

`trigger(availableNow=True)` processes what has landed and stops; the same
code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import coverage as cov
from wasteflow.operators import ingest as ing
from wasteflow.operators.merge import dedupe_by_order
from wasteflow.plans import ingest as ingest_plan
from wasteflow.plans import normalize as nz
from wasteflow.plans.context import Run, ensure_checkpoint_dir
from wasteflow.plans.store import BATCH, BatchTables, Store, merge_parties, normalize_batch
from wasteflow.sources import tables as tb
from wasteflow.sources import workbooks as wb

INSERT = "INSERT"
#: State on disk, without space taken ahead of need: a partition's state can be small.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their keyed state in RocksDB."""
    before = {name: spark.conf.get(name, None) for name in STATE}
    for name, value in STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stream_of(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one input table (a folder or a single file)."""
    reader = spark.readStream.schema(tb.SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(tb.stream_path(root, name))


def _run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream.writeStream.trigger(availableNow=True)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .start()
    )
    q.awaitTermination()


# ------------------------------------------------------ new stakeholders


def first_inserted(changes: DataFrame) -> DataFrame:
    """(unidade, pair): each site, and each site with a tax id, at its first INSERT event.

    `pair` is null for the site alone.  Other events are ignored, so the
    job's own range updates never retrigger it.  On a stream the keys seen
    are its state, which doesn't expire."""
    pair = F.struct("cpf_cnpj")
    keys = F.explode(F.array(F.lit(None).cast("struct<cpf_cnpj:string>"), pair)).alias("pair")
    return changes.filter(F.col("event_name") == INSERT).select("unidade", keys).dropDuplicates(["unidade", "pair"])


def plan_inserted(first: DataFrame, as_of, origin) -> tuple[DataFrame, DataFrame]:
    """(planned requests, recorded ranges) of newly inserted sites and pairs.

    Requests name the site only, so each site is planned once, over its full backfill."""
    first = first.withColumn("data_final", F.lit(None).cast("date"))
    sites = first.filter("pair IS NULL").select("unidade", F.lit(None).cast("string").alias("cpf_cnpj"), "data_final")
    planned = cov.expand_requests(cov.plan_windows(sites, as_of, origin))
    start, end = cov.uncovered_range(as_of, origin)
    ranges = first.filter("pair IS NOT NULL").select(
        "unidade", "pair.cpf_cnpj", start.alias("data_inicial"), end.alias("data_final")
    ).filter(F.col("data_inicial") <= F.col("data_final"))
    return planned, ranges


def new_stakeholder_stream(spark: SparkSession, root: str, run: Run | None = None, max_files: int | None = None) -> DataFrame:
    """Plan the backfill of every stakeholder inserted in the change stream.

    Returns the requests table after the stream has caught up: the existing
    requests plus each batch's new urls as PENDING.  A batch plans only
    sites that no batch before it had, and reads none of their output."""
    run = run or Run(spark, "new_stakeholder_stream")
    tables = BatchTables(spark, run.folder)
    base = tb.requests(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        planned, ranges = plan_inserted(batch, run.as_of, run.origin)
        added = cov.new_requests(planned, base.select("url"), run.run_ts, "stakeholder_stream")
        tables.write(added, "added_requests", batch_id)
        tables.write(ranges.withColumn("last_modified_dt", F.lit(run.run_ts).cast("timestamp_ntz")), "coverage", batch_id)

    with state_on_disk(spark):
        _run_available(first_inserted(stream_of(spark, root, "stakeholder_changes", max_files)), handle, run.path("_checkpoint"))
    coverage = tables.read("coverage")
    if coverage is not None:
        run.write(record_coverage(tb.stakeholders(spark, root), coverage), "stakeholders", mode="overwrite")
    added = tables.read("added_requests")
    out = base if added is None else base.unionByName(added.drop(BATCH))
    return out.select("url", "unidade", "status")


def record_coverage(stakeholders: DataFrame, coverage: DataFrame) -> DataFrame:
    """Stakeholders with the range planned by the latest batch that planned them.

    Inserted pairs not in the table yet are added with their range."""
    latest = dedupe_by_order(coverage, ["unidade", "cpf_cnpj"], [BATCH], keep="last").select(
        "unidade", "cpf_cnpj", F.col("data_inicial").alias("_s"), F.col("data_final").alias("_e"),
        F.col("last_modified_dt").alias("_ts"), F.lit(True).alias("_hit"),
    )
    joined = stakeholders.join(latest, ["unidade", "cpf_cnpj"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    replace = {
        "data_inicial": F.when(hit, F.col("_s")).otherwise(F.col("data_inicial")),
        "data_final": F.when(hit, F.col("_e")).otherwise(F.col("data_final")),
        "last_modified_dt": F.when(hit, F.col("_ts")).otherwise(F.col("last_modified_dt")),
        "last_modified_by": F.when(hit, F.lit("stakeholder_stream")).otherwise(F.col("last_modified_by")),
    }
    updated = joined.select(*[replace.get(c, F.col(c)).alias(c) for c in stakeholders.columns])
    new = latest.join(stakeholders.select("unidade", "cpf_cnpj"), ["unidade", "cpf_cnpj"], "left_anti").select(
        "unidade", "cpf_cnpj", F.col("_s").alias("data_inicial"), F.col("_e").alias("data_final"),
        F.lit("stakeholder_stream").alias("created_by"), F.col("_ts").alias("created_dt"),
    )
    return updated.unionByName(new, allowMissingColumns=True)


# ------------------------------------------------------ landed reports


def ingest_batch(files: DataFrame, run_ts) -> dict[str, DataFrame]:
    """Staged rows, harvested parties and error rows of one batch of files.

    Within the batch the file with the greatest path, then the last row,
    wins per manifest number."""
    parsed = wb.parse_files(files.select("path", "content")).checkpoint()
    rows = parsed.filter(F.col("error").isNull()).select(
        F.col("file").alias("file_name"), "sheet_no", "row_no", "cells"
    )
    manifests = ingest_plan.manifests_of(rows).checkpoint()
    errors = parsed.filter(F.col("error").isNotNull()).select(
        F.lit("report_stream").alias("source"),
        F.col("file").alias("reference"),
        F.col("error").alias("message"),
        F.lit(run_ts).cast("timestamp_ntz").alias("logged_at"),
    )
    return {
        "incoming": ing.latest_staged(manifests),
        "harvested": ing.harvest_stakeholders(manifests),
        "errors": errors,
    }


def report_stream_ingest(spark: SparkSession, root: str, run: Run | None = None, max_files: int | None = None) -> DataFrame:
    """Ingest each landed report once; returns the staging table after the
    stream has caught up (later batches replace earlier ones per number)."""
    run = run or Run(spark, "report_stream_ingest")
    ensure_checkpoint_dir(spark)
    tables = BatchTables(spark, run.folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.write_all(ingest_batch(batch, run.run_ts), batch_id)

    _run_available(stream_of(spark, root, "report_files", max_files), handle, run.path("_checkpoint"))
    staging = tb.staging(spark, root)
    incoming = tables.read("incoming")
    if incoming is None:
        return staging.select("numero", "situacao", "cpfs_cnpjs", "residuos")
    harvested = dedupe_by_order(tables.read("harvested"), ["unidade", "cpf_cnpj"], [BATCH], keep="first").drop(BATCH)
    stakeholders = ingest_plan.insert_stakeholder_rows(tb.stakeholders(spark, root), harvested, run.run_ts)
    run.write(stakeholders, "stakeholders", mode="overwrite")
    latest = dedupe_by_order(incoming, ["numero"], [BATCH], keep="last").drop(BATCH)
    merged = ingest_plan.upsert_staging_rows(staging, latest, run.run_ts, "report_stream")
    return merged.select("numero", "situacao", "cpfs_cnpjs", "residuos")


# ------------------------------------------------------ staged manifests


def staging_normalize_stream(
    spark: SparkSession, root: str, run: Run | None = None, max_files: int | None = None, store: Store | None = None
) -> DataFrame:
    """Normalise staged manifests micro-batch by micro-batch into a store.

    Entities and sites are stored first.  Each batch adds only the labels and
    waste codes that are new, appends to history, quarantine and outcomes,
    and merges its manifests into the stored ones: a number seen in several
    batches keeps its first sites and people and has its latest labels, dates
    and items.  Returns one row per stored manifest."""
    run = run or Run(spark, "staging_normalize_stream")
    ensure_checkpoint_dir(spark)
    i = nz.inputs(spark, root)
    store = store or Store(spark, run.path("warehouse"))
    merge_parties(store, run, i.stakeholders, i.registry)

    def handle(batch: DataFrame, batch_id: int) -> None:
        normalize_batch(store, run, batch.select(*i.staging.columns), i.seed_docs, batch_id)

    _run_available(stream_of(spark, root, "manifest_staging", max_files), handle, run.path("_checkpoint"))
    manifests = store.table("manifests")
    if manifests is None:
        schema = "numero_mtr string, situacao string, tratamento string, data_emissao date, item_count int"
        return spark.createDataFrame([], schema)
    return manifests.select("numero_mtr", "situacao", "tratamento", "data_emissao", F.size("items").alias("item_count"))
