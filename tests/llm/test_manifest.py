"""The manifest's tree against one built in plain Python from sorted rows."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from wasteflow.llm import manifest

SCHEMA = "path int, doc_id long, text string, lang string, source string, n_chars long, n int, word string, branch string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [None if v is None else str(v) for v in (row[1], row[4], row[3], row[5], row[2])]
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes, paths):
    """The last digest over nodes (rows below, digest); adds each row's siblings on the way."""
    while len(nodes) > 1:
        above = []
        for run in (nodes[i : i + 8] for i in range(0, len(nodes), 8)):
            digests = [d for _, d in run]
            for at, (below, _) in enumerate(run):
                for row in below:
                    paths[row].append(("".join(digests[:at]), "".join(digests[at + 1 :])))
            above.append(([row for below, _ in run for row in below], sha(*digests)))
        nodes = above
    return nodes[0]


def table(spark, rows):
    return spark.createDataFrame([(0, i, t, lang, s, n, 1, "w", "b") for i, t, lang, s, n in rows], SCHEMA)


def test_every_document_leads_to_the_root(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-700, 700), 600) + [2**63 - 1, -(2**63), 2**40, 2**40 + 1]
    langs = ["en"] * 8 + ["de", "é", "", None]
    rows = [(i, rng.choice(["Text é", "", None]), rng.choice(langs), rng.choice(["s", None]), rng.choice([3, None])) for i in ids]
    rows.append((5000, "alone", "zz", "s", 1))
    leaves = {r[0]: leaf_of((0, r[0], r[1], r[2], r[3], r[4])) for r in rows}
    paths, tops = {i: [] for i in leaves}, []
    for lang in sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        tops.append(climb([([i], leaves[i]) for i in sorted(r[0] for r in rows if r[2] == lang)], paths))
    subroots = {i: top for below, top in tops for i in below}
    _, root = climb(tops, paths)
    got = manifest.manifest(table(spark, rows)).withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r["doc_id"]
        assert (r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]]) == (leaves[i], subroots[i], root, paths[i])
        assert r["again"] == root


def test_rows_that_share_a_doc_id_have_one_valid_leaf(spark):
    rows = [(None, "a", "en", "s", 1), (None, "b", "en", "s", 1), (4, "c", "en", "s", 1), (4, "c", "en", "s", 1), (4, "d", "en", "s", 1), (5, "x" * 1_000_000, None, None, None)]
    got = manifest.manifest(table(spark, rows)).withColumn("valid", manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")).collect()
    assert len(got) == len(rows) and len({r["root"] for r in got}) == 1
    for i in (None, 4):
        smallest = min(r["leaf"] for r in got if r["doc_id"] == i)
        assert all(r["valid"] == (r["leaf"] == smallest) for r in got if r["doc_id"] == i)


def test_an_empty_table_has_no_root(spark):
    docs = table(spark, [])
    assert manifest.build(manifest.leaves(docs)).root is None and manifest.manifest(docs).count() == 0
