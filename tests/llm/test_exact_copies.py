"""Groups of equal texts, on rows made up here, as files arrive."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wasteflow.llm import exact_copies, queries

SCHEMA = "digest int, doc_id long, text string, place string"


def add_file(spark, root, rows):
    rows = [(1, i, t, "x") for i, t in rows]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/documents.parquet")


def groups(rows):
    """doc_id, keep_id, size and kept of each row, found by comparing all texts."""
    found = []
    for i, text in rows:
        same = [j for j, other in rows if (other or "") == (text or "")]
        known = [j for j in same if j is not None]
        found.append((i, max(known, default=None), len(same), i == max(known, default=None)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("digits", [1, 64])
def test_copies_are_found_across_files_even_where_digests_collide(spark, tmp_path, digits):
    rng = random.Random(1)
    digest = lambda text: F.substr(F.sha2(text, 256), F.lit(1), F.lit(digits))
    texts = [rng.choice(["same", "Same", "", None, f"text {rng.randrange(40)}"]) for _ in range(120)]
    rows = list(enumerate(texts)) + [(None, "text of no document")]
    spark.sparkContext.setCheckpointDir(f"{tmp_path}/checkpoints")
    for part in (rows[:50], rows[50:]):
        add_file(spark, tmp_path, part)
        memory = exact_copies.remember(spark, str(tmp_path), f"{tmp_path}/memory", digest)
        there = rows[:50] if part[0] == rows[0] else rows
        assert memory.agg(F.sum("size")).first()[0] == len(there)
        got = exact_copies.copies(spark, str(tmp_path), memory, digest)
        rest = lambda found: [r for r in found if r[0] is not None]
        assert rest(sorted((tuple(r)[:4] for r in got.collect()), key=repr)) == rest(groups(there))
    # The second call took in the second file only.
    assert spark.read.parquet(f"{tmp_path}/memory/digests").select("batch_id").distinct().count() == 2


def test_repeated_rows_keep_exactly_one(spark, tmp_path):
    add_file(spark, tmp_path, [(7, "a")] * 3 + [(None, "a"), (None, "b"), (None, "b"), (3, "x" * 2_000_000)])
    got = queries.exact_copy_groups(spark, str(tmp_path)).collect()
    assert got[0].asDict().keys() == {"doc_id", "keep_id", "group_size", "kept", "text_sha256"}
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got), key=repr) == sorted(
        [(7, 7, 4, True), (7, 7, 4, False), (7, 7, 4, False), (None, 7, 4, False), (None, None, 2, True), (None, None, 2, False), (3, 3, 1, True)], key=repr
    )


def test_an_empty_table_has_no_groups(spark, tmp_path):
    add_file(spark, tmp_path, [])
    assert queries.exact_copy_groups(spark, str(tmp_path)).count() == 0
