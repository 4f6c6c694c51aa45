"""Merkle tree over a table of documents, built without sorting them.

The documents of a language are leaves in order of doc_id.  A leaf's place is
its doc_id's rank in the language's bitmap: the ids in earlier words, from a
directory of popcounts, and the bits before its own.  Each level then puts
its nodes into the slots of their parents, and the languages' last nodes are
the leaves of one more tree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.plans.context import ensure_checkpoint_dir

FANOUT = 8
#: Bits of a word's number that one level of the popcount directory takes; three levels take all of them.
STEP = 20
#: Added to a doc_id's word number, so that the least one is 1; rows without doc_id have word 0.
FIRST_WORD = (1 << 57) + 1


def leaf(text: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, `-` for null."""
    values = [c.cast("string") for c in (F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in values]), 256)


def branch() -> Column:
    """A language's key, never null; keys sort as null first, then by bytes."""
    return F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("-"))


def directory(words: DataFrame, level: int = 1) -> DataFrame:
    """Adds to (branch, word, ids): `before`, the ids in earlier words of the branch, and `n`, all its ids.

    Words are summed by blocks, which have a directory of their own, so no
    window covers more than 2^STEP words."""
    block = F.shiftrightunsigned("word", STEP)
    all_words = Window.partitionBy("branch", "block")
    earlier = all_words.orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    inside = words.withColumn("block", block).withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))
    if level == 3:
        return inside.withColumn("n", F.sum("ids").over(all_words)).drop("block")
    blocks = directory(words.groupBy("branch", block.alias("word")).agg(F.sum("ids").alias("ids")), level + 1)
    ahead = blocks.select("branch", F.col("word").alias("block"), F.col("before").alias("ahead"), "n")
    return inside.join(ahead, ["branch", "block"]).withColumn("before", F.col("before") + F.col("ahead")).drop("block", "ahead")


def _with_bit(rows: DataFrame) -> DataFrame:
    number = F.col("doc_id").cast("long")
    return rows.withColumn("word", F.coalesce(F.shiftright(number, 6) + FIRST_WORD, F.lit(0))).withColumn(
        "bit", F.coalesce(number.bitwiseAND(F.lit(63)), F.lit(0)).cast("int")
    )


def ranks(rows: DataFrame) -> DataFrame:
    """The bitmaps of doc_id (branch, word, bits) with their directory.

    Only words that hold an id are stored, and each task merges its bits of a word before they are shuffled."""
    words = _with_bit(rows).groupBy("branch", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return directory(words.withColumn("ids", F.bit_count("bits").cast("long")))


def placed(rows: DataFrame, ranked: DataFrame) -> DataFrame:
    """`place` of each row in its branch, from 0, and `n`, the number of places there."""
    ahead = F.bit_count(F.col("bits").bitwiseAND(F.expr("~shiftleft(-1L, bit)")))
    joined = _with_bit(rows).join(ranked.drop("ids"), ["branch", "word"])
    return joined.withColumn("place", F.col("before") + ahead).drop("word", "bit", "bits", "before")


def parents(nodes: DataFrame) -> DataFrame:
    """The nodes above (branch, n, place, digest), each with the digests in its slots.

    Of several leaves in one place the smallest digest counts."""
    slots = F.array_compact(F.array(*[F.min(F.when(F.col("place") % FANOUT == i, F.col("digest"))) for i in range(FANOUT)]))
    up = lambda c: F.floor(F.col(c) / FANOUT)
    made = nodes.groupBy("branch", (up("place")).alias("place"), (up("n") + (F.col("n") % FANOUT > 0).cast("long")).alias("n")).agg(slots.alias("slots"))
    return made.withColumn("digest", F.sha2(F.array_join("slots", ""), 256))


def climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above the leaves, lowest first, and the last node of each branch (branch, top).

    Each level has an eighth of the nodes of the one below."""
    levels, tops = [], nodes.where("n = 1").groupBy("branch").agg(F.min("digest").alias("top"))
    while True:
        made = parents(nodes.where("n > 1")).checkpoint()
        if made.isEmpty():
            return levels, tops
        levels.append(made)
        nodes = made
        tops = tops.union(made.where("n = 1").select("branch", F.col("digest").alias("top")))


def with_path(nodes: DataFrame, levels: list[DataFrame], crowns: DataFrame) -> DataFrame:
    """Adds to each node `path`, what stands left and right of it and of the
    nodes above it, and the columns of its branch's crown.

    `crowns` has one row for each branch, with the path above its last node."""
    extra = [c for c in crowns.columns if c not in ("branch", "path")]

    def attach(below: DataFrame, above: DataFrame | None) -> DataFrame:
        last = below.where("n = 1").join(crowns, "branch")
        if above is None:
            return last
        at = (F.col("place") % FANOUT).cast("int")
        beside = F.struct(
            F.array_join(F.slice("around", F.lit(1), at), "").alias("left"),
            F.array_join(F.slice("around", at + 2, F.lit(FANOUT)), "").alias("right"),
        )
        up = above.select("branch", F.col("place").alias("up"), F.col("slots").alias("around"), F.col("path").alias("further"), *extra)
        joined = below.where("n > 1").withColumn("up", F.floor(F.col("place") / FANOUT)).join(up, ["branch", "up"])
        return last.unionByName(joined.withColumn("path", F.concat(F.array(beside), "further")).drop("up", "around", "further"))

    above = None
    for level in reversed(levels):
        above = attach(level, above)
    return attach(nodes, above)


@dataclass
class Tree:
    """A manifest: its root, and what proves that a row belongs to it."""

    root: str | None
    ranked: DataFrame
    levels: list[DataFrame]
    crowns: DataFrame


def build(rows: DataFrame) -> Tree:
    """The tree over the rows (doc_id, branch, leaf).

    Rows of one language and doc_id share a place, where the smallest leaf
    counts; rows without doc_id share the first one.  An empty table has no root."""
    ensure_checkpoint_dir(rows.sparkSession)
    ranked = ranks(rows).checkpoint()
    levels, tops = climb(placed(rows, ranked).withColumnRenamed("leaf", "digest"))
    # One row for each language from here on.
    tops = tops.checkpoint()
    every = Window.partitionBy(F.lit(0))
    leaves = tops.select(
        F.lit("").alias("branch"), F.col("branch").alias("lang_branch"), F.col("top").alias("digest"),
        (F.row_number().over(every.orderBy("branch")) - 1).cast("long").alias("place"), F.count("*").over(every).alias("n"),
    )
    upper, top = climb(leaves)
    root = next((r["top"] for r in top.collect()), None)
    none = F.array().cast("array<struct<left:string,right:string>>")
    crowns = with_path(leaves, upper, top.select("branch", none.alias("path"))).select(
        F.col("lang_branch").alias("branch"), F.col("digest").alias("subroot"), "path"
    )
    return Tree(root, ranked, levels, crowns.checkpoint())


def prove(rows: DataFrame, tree: Tree) -> DataFrame:
    """Adds `subroot` and `path` to rows (doc_id, branch) of doc_ids that the tree holds."""
    return with_path(placed(rows, tree.ranked), tree.levels, tree.crowns).drop("place", "n")


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf leads to beside the siblings of `path`."""
    return F.aggregate(path, digest, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def proof(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def leaves(docs: DataFrame, *more: Column) -> DataFrame:
    """doc_id, branch, leaf and further columns of each document."""
    return docs.select("doc_id", branch().alias("branch"), leaf(F.col("text")).alias("leaf"), *more)


def manifest(docs: DataFrame) -> DataFrame:
    """doc_id, leaf, subroot, root and path (siblings left and right, from the leaf up) of each document.

    Repeated rows give repeated results.  Where rows of one language share a
    doc_id, only the smallest leaf leads to the root."""
    rows = leaves(docs).checkpoint()
    tree = build(rows)
    return prove(rows, tree).select("doc_id", "leaf", "subroot", F.lit(tree.root).alias("root"), "path")
