"""Run settings shared by the jobs: parameters, output folders, checkpoints.

Nothing reads the clock: the run timestamp, the planning day and the
origin are parameters with fixed defaults.  Jobs write every table to a
fresh folder of the run under one output root, which comes from the
session: `wasteflow.output.dir`, else `<spark.checkpoint.dir>/wasteflow`,
else `<spark.sql.warehouse.dir>/wasteflow`, which on a cluster must not be
a local path.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

RUN_TS = dt.datetime(2026, 7, 1, 0, 0, 0)
AS_OF = dt.date(2026, 7, 1)
ORIGIN = dt.date(2020, 1, 1)

OUTPUT_CONF = "wasteflow.output.dir"


def output_root(spark: SparkSession) -> str:
    conf = spark.conf
    explicit = conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/wasteflow"
    warehouse = conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith(("file:", "/")) and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(f"executors may not share {warehouse}: set {OUTPUT_CONF} or spark.checkpoint.dir to a shared folder")
    return warehouse.rstrip("/") + "/wasteflow"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under the output root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


@dataclass
class Run:
    """One job run: its parameters and the folder its tables go to."""

    spark: SparkSession
    job: str
    run_ts: dt.datetime = RUN_TS
    as_of: dt.date = AS_OF
    origin: dt.date = ORIGIN
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    root: str | None = None

    @property
    def folder(self) -> str:
        base = self.root or output_root(self.spark)
        return f"{base}/{self.job}/{self.run_id}"

    def stage(self, name: str) -> Run:
        """A stage of this run, whose tables go to a folder of its own within the run's."""
        return replace(self, job=f"{self.job}/{self.run_id}", run_id=name)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}"

    def write(
        self, df: DataFrame, table: str, partition_by: list[str] | None = None, mode: str = "errorifexists"
    ) -> DataFrame:
        """Persist a table of this run and return a DataFrame reading it back.

        `mode="overwrite"` is for tables that a restarted run derives again
        from its own earlier output (the same run folder)."""
        w = df.write.mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(table))
        # The written schema is given, so an empty (or empty partitioned) table reads back too.
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def write_all(self, tables: dict[str, DataFrame], workers: int = 4) -> dict[str, DataFrame]:
        """Write independent tables of this run as concurrent Spark jobs.

        Each table is its own job; submitting them from a few threads lets
        the scheduler overlap their stages instead of running them one by one."""
        with ThreadPoolExecutor(max_workers=workers) as pool:
            futures = {name: pool.submit(self.write, df, name) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}
