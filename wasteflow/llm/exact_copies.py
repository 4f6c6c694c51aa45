"""Exact copies among texts that keep arriving, by a stream that forgets no digest.

The stream's state is keyed by a text's digest, kept on disk (RocksDB) and
never expires.  It holds the row that stays of each group of copies, where
that row's content lies, and the size of the group.  Rows of the same digest
are then compared by their whole texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators.merge import dedupe_by_order
from wasteflow.sources.tables import stream_path
from wasteflow.streaming.jobs import BATCH, BatchTables, state_on_disk

#: A digest with over one in so many rows is spread over several tasks, so fewer digests than this are.
SHARE = 10_000


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def located(rows: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """doc_id, text (null as empty), its digest and `place`: the file and the row in it."""
    text = F.coalesce("text", F.lit(""))
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return rows.select("doc_id", text.alias("text"), digest(text).alias("digest"), place.alias("place"))


def remember(spark: SparkSession, root: str, folder: str, digest: Callable[[Column], Column] = sha256, table: str = "documents") -> DataFrame:
    """Take in the files of a table that `folder` hasn't seen yet; returns its whole memory:
    (digest, keeper (doc_id, place), size) for each distinct digest.

    Each batch adds a folder with the digests that it touched, and a batch
    that is run again after a failure writes the same rows.  A group of
    copies is counted in every task before it is shuffled."""
    seen = BatchTables(spark, folder)
    schema = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet").select("doc_id", "text").schema
    rows = located(spark.readStream.schema(schema).parquet(stream_path(root, table)), digest)
    groups = rows.groupBy("digest").agg(F.max(F.struct("doc_id", "place")).alias("keeper"), F.count("*").alias("size"))
    with state_on_disk(spark):
        query = (
            groups.writeStream.outputMode("update").trigger(availableNow=True)
            .option("checkpointLocation", f"{folder}/_checkpoint")
            .foreachBatch(lambda batch, n: seen.write(batch, "digests", n)).start()
        )
        query.awaitTermination()
    found = seen.read("digests")
    if found is None:  # no file yet
        found = spark.createDataFrame([], groups.schema).withColumn(BATCH, F.lit(0))
    return dedupe_by_order(found, ["digest"], [BATCH], keep="last").drop(BATCH)


def copies(spark: SparkSession, root: str, memory: DataFrame, digest: Callable[[Column], Column] = sha256, table: str = "documents") -> DataFrame:
    """doc_id, keep_id, group_size, kept and digest of every row of the table.

    Of equal texts the row with the largest doc_id stays; rows without doc_id
    go first, and of one doc_id the row that stands last in the files stays.
    A null text equals an empty one.  Rows of one digest whose texts differ
    are no copies: they are grouped by text."""
    memory = memory.checkpoint()
    share = (memory.agg(F.sum("size")).first()[0] or 0) / SHARE
    large = memory.where(F.col("size") > share).select("digest", F.ceil(F.col("size") / F.lit(share or 1)).cast("int").alias("spread"))
    rows = located(spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet"), digest)
    # There are at most SHARE large groups, whatever the size of the table.
    rows = rows.join(F.broadcast(large), "digest", "left").withColumn("part", F.pmod(F.xxhash64("place"), F.coalesce("spread", F.lit(1)))).drop("spread")
    parts = memory.join(F.broadcast(large), "digest", "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("spread", F.lit(1)) - 1))).drop("spread")
    grouped = rows.join(parts.withColumn("part", F.col("part").cast("long")), ["digest", "part"])

    hits = grouped.where("size > 1").select("digest", "text").distinct()
    different = hits.groupBy("digest").count().where("count > 1").select("digest").checkpoint()
    if not different.isEmpty():
        mixed = grouped.join(different, "digest", "left_semi").drop("keeper", "size")
        exact = mixed.groupBy("digest", "text").agg(F.max(F.struct("doc_id", "place")).alias("keeper"), F.count("*").alias("size"))
        grouped = grouped.join(different, "digest", "left_anti").unionByName(mixed.join(exact, ["digest", "text"]))
    return grouped.select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("place") == F.col("keeper.place")).alias("kept"), "digest",
    )
