"""Reading corpus tables and running per-text code in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = {"string": pa.string(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
KINDS |= {f"array<{name}>": pa.list_(kind) for name, kind in KINDS.items()}
#: Lower-case letters and digits stay, other ASCII characters part words.
PLAIN = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of a text as UTF-8, without ASCII punctuation."""
    return (text or "").lower().encode().translate(PLAIN).split()


def scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def per_text(
    docs: DataFrame, start: Callable[[], Callable[[list], list]], columns: dict[str, str], rows: int = 1000
) -> DataFrame:
    """doc_id and the given columns, computed from each text inside the tasks.

    `start` runs once per task and returns the function that turns a list of
    texts (None for null) into one list or array per column.  At most `rows`
    texts are held as Python objects at a time."""
    fields = [pa.field(name, KINDS[kind]) for name, kind in columns.items()]

    def run(batches):
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                found = compute(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(x, f.type) for x, f in zip(found, fields, strict=True))],
                    ["doc_id", *columns],
                )

    key = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {key}", *(f"{name} {kind}" for name, kind in columns.items())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def row_keyed(docs: DataFrame) -> DataFrame:
    """The documents with a row key as doc_id: never null, and different for
    different texts of one doc_id.  Keys of rows without doc_id sort last."""
    key = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", F.xxhash64("text").alias("version"))
    return docs.withColumn("doc_id", key)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row key is no doc_id of `rejected`, with all their columns."""
    keys = rejected.select(F.col("doc_id.doc_id").alias("rejected_id"), F.col("doc_id.version").alias("rejected_version")).distinct()
    same = docs["doc_id"].eqNullSafe(keys["rejected_id"]) & (F.xxhash64(docs["text"]) == keys["rejected_version"])
    return docs.join(keys, same, "left_anti")
