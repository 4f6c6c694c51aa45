"""Warehouse tables that outlive a run, written only where something changes.

A store has two kinds of tables under one folder:

- Logs (`history`, `quarantine`, `outcomes`, the backlog of `staging` and the
  dimensions) have a partition for each batch.  A batch writes its own rows
  and leaves all earlier ones alone.
- Keyed tables (`manifests` with their items, `entities`, `sites`, and the
  members found on manifests) lie in partitions by a hash of their key.  A
  batch rewrites only the partitions that its keys fall into.

Batches are numbered.  One that stopped halfway is run again under its
number: it sees the logs before it and merges the same rows again, so the
tables come out as if it had run once.  There is one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import entities as ent
from wasteflow.operators import warehouse as wh
from wasteflow.operators.merge import append_missing, dedupe_by_order, upsert
from wasteflow.plans import normalize as nz
from wasteflow.plans.context import Run
from wasteflow.sources import seeds as sd

BATCH = "batch_id"
BUCKET = "bucket"
#: Keys of the members found on manifests; the first one also places them.
MEMBER_KEYS = {
    "roles": ["cpf_cnpj", "tipo"],
    "vehicles": ["cpf_cnpj", "placa_veiculo"],
    "people": ["cpf_cnpj", "tipo_responsavel", "name_key"],
    "drivers": ["cpf_cnpj", "name_key"],
}
DIMENSION_KEYS = {
    "labels": ["kind", "label_key"],
    "coded": ["kind", "code"],
    "waste_catalog": ["codigo_residuo"],
    "municipalities": ["codigo_municipio_ibge"],
}


class BatchTables:
    """Tables written one folder per batch under a common folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/{BATCH}={batch_id}")

    def write_all(self, tables: dict[str, DataFrame], batch_id: int, workers: int = 4) -> None:
        """Write a batch's independent tables as concurrent Spark jobs."""
        with ThreadPoolExecutor(max_workers=workers) as pool:
            for f in [pool.submit(self.write, df, name, batch_id) for name, df in tables.items()]:
                f.result()

    def read(self, name: str, before: int | None = None) -> DataFrame | None:
        """Rows of all batches (or of those before `before`), with `batch_id`."""
        try:
            df = self.spark.read.parquet(f"{self.folder}/{name}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if before is not None:
            df = df.filter(F.col(BATCH) < before)
        return df


class Store(BatchTables):
    """The tables of one warehouse.

    `buckets` is the number of partitions of a keyed table.  It is fixed when
    the store is made; a later value is ignored."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 32):
        super().__init__(spark, folder)
        layout = self.read("layout")
        if layout is None:
            self.write(spark.createDataFrame([(buckets,)], "buckets int"), "layout", 0)
        self.buckets = buckets if layout is None else layout.first()["buckets"]

    def table(self, name: str) -> DataFrame | None:
        """A keyed table as it is now; read it again after a merge."""
        found = self.read(name)
        return None if found is None else found.drop(BUCKET)

    def merge(self, run: Run, name: str, changes: DataFrame, key: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame | None:
        """Merge rows into the partitions of a keyed table that their keys fall into.

        `merge` takes the rows stored there (None for a new table) and the
        changes.  The merged partitions are written to the run's folder, as
        Spark can't overwrite what it reads, and then take the place of the
        stored ones.  Returns them, or None if there is nothing to change."""
        bucket = F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")
        touched = [r[0] for r in changes.select(bucket).distinct().collect()]
        if not touched:
            return None
        stored = self.read(name)
        there = None if stored is None else stored.filter(F.col(BUCKET).isin(touched)).drop(BUCKET)
        merged = merge(there, changes).withColumn(BUCKET, bucket).repartition(BUCKET)
        merged = run.write(merged, f"merged_{name}", partition_by=[BUCKET], mode="overwrite")
        merged.drop("action").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(
            f"{self.folder}/{name}"
        )
        return merged.drop(BUCKET)

    # ------------------------------------------------------------- contents

    def parties(self) -> tuple[DataFrame, DataFrame]:
        """Entities and sites, without rows in an empty store."""
        nobody = lambda schema: self.spark.createDataFrame([], schema)
        entities, sites = self.table("entities"), self.table("sites")
        return (
            nobody("cpf_cnpj string") if entities is None else entities,
            nobody("cpf_cnpj string, unidade string") if sites is None else sites,
        )

    def dimensions(self, before: int | None = None) -> nz.Dimensions | None:
        """Labels, codes, waste catalog and municipalities, or None in an empty store."""
        found = {name: self.read(name, before) for name in DIMENSION_KEYS}
        if found["labels"] is None or found["labels"].isEmpty():
            return None
        labels, coded, waste, municipalities = (df.drop(BATCH) for df in found.values())
        return nz.Dimensions(labels, coded, sd.units_of(coded), sd.classes_of(coded), waste, municipalities, None)

    def facts(self) -> DataFrame:
        return self.table("manifests").drop("items")

    def items(self) -> DataFrame:
        return self.table("manifests").select("numero_mtr", F.inline("items"))

    def _last(self, name: str, outcome: str, judged: DataFrame, before: int | None) -> DataFrame:
        """The last stored version of each manifest whose last judgement is `outcome`."""
        still = dedupe_by_order(judged, ["numero"], [BATCH], keep="last").filter(F.col("outcome") == outcome)
        return dedupe_by_order(self.read(name, before), ["numero"], [BATCH], keep="last").join(still.select("numero"), "numero", "left_semi").drop(BATCH)

    def backlog(self, before: int | None = None) -> DataFrame | None:
        """Staged manifests held back so far, or None in an empty store."""
        judged = self.read("outcomes", before)
        return None if judged is None else self._last("staging", "held", judged.filter("NOT replayed"), before)

    def quarantined(self, before: int | None = None) -> DataFrame | None:
        """Rejected manifests that no later batch accepted, with their last reason, or None in an empty store."""
        judged = self.read("outcomes", before)
        return None if judged is None else self._last("quarantine", "rejected", judged.filter("outcome <> 'held'"), before)


# -------------------------------------------------------------------- batches


def merge_parties(store: Store, run: Run, stakeholders: DataFrame, registry: DataFrame) -> None:
    """Store the entities that stakeholders add, and sites that are new or have another address."""
    _, enriched = nz.build_entities(stakeholders, registry, store.table("entities"))
    ready = ent.entity_rows(run.write(enriched, "entity_enrichment", mode="overwrite"))
    store.merge(run, "entities", ready, "cpf_cnpj", ent.upsert_entities)
    entities = store.table("entities")
    if entities is None:
        return
    changed = ent.changed_sites(ent.site_rows(stakeholders, entities), store.table("sites"))
    store.merge(run, "sites", run.write(changed, "changed_sites", mode="overwrite"), "cpf_cnpj", ent.upsert_sites)


def with_items(facts: DataFrame, item_rows: DataFrame) -> DataFrame:
    """Facts with their items, in order, in one row: a manifest is stored and replaced as a whole."""
    columns = [c for c in item_rows.columns if c != "numero_mtr"]
    nested = item_rows.groupBy("numero_mtr").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("items"))
    joined = facts.join(nested, "numero_mtr", "left")
    return joined.withColumn("items", F.coalesce("items", F.array().cast(nested.schema["items"].dataType)))


def merge_facts(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """As `upsert_manifests`; the items are those of the incoming version."""
    if stored is None:
        return incoming
    return upsert(stored, incoming, ["numero_mtr"], update=[*wh.FACT_UPDATABLE, "items"], keep=wh.FACT_FIRST)


def unseen(rows: DataFrame, stored: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    return rows if stored is None else rows.join(stored.select(*keys), list(keys), "left_anti")


def normalize_batch(
    store: Store, run: Run, staged: DataFrame, seed_docs: DataFrame, number: int, replayed: bool = False
) -> DataFrame:
    """Validate staged manifests against the stored entities and sites and
    merge what comes of them into the store; returns their outcomes.

    Only labels and waste codes that are new are written.  `replayed` tells
    that the manifests come from quarantine and not from staging."""
    known = store.dimensions(before=number)
    dims = nz.build_dimensions(seed_docs, known)
    m = nz.build_manifests(staged, dims, *store.parties(), run.run_ts, keep=lambda df: df.checkpoint())
    grown = {"labels": m.labels, "coded": dims.coded, "waste_catalog": m.waste, "municipalities": dims.municipalities}
    stored = dict(zip(DIMENSION_KEYS, (known.labels, known.coded, known.waste, known.municipalities))) if known else {}
    store.write_all(
        {name: unseen(df, stored.get(name), DIMENSION_KEYS[name]) for name, df in grown.items()}
        | {"history": m.history, "quarantine": m.quarantine, "staging": m.remaining}
        | {"outcomes": m.outcomes.withColumn("replayed", F.lit(replayed))},
        number,
    )

    def merge_members(name: str, keys: list[str]) -> None:
        new = unseen(getattr(m, name), store.table(name), keys)
        store.merge(run, name, new, keys[0], lambda old, rows: rows if old is None else append_missing(old, rows, keys))

    with ThreadPoolExecutor(max_workers=5) as pool:
        merges = [pool.submit(merge_members, name, keys) for name, keys in MEMBER_KEYS.items()]
        merges.append(pool.submit(store.merge, run, "manifests", with_items(m.facts, m.item_rows), "numero_mtr", merge_facts))
        for done in merges:
            done.result()
    return store.read("outcomes").filter(F.col(BATCH) == number).drop(BATCH, "replayed")
