"""Removal of repeated runs of lines, by a suffix array over line ids.

Prefix doubling numbers the runs of 1, 2, 4, ... lines in sorted order.  Only
runs found more than once are numbered and followed further, so the work
shrinks with every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.plans.context import ensure_checkpoint_dir

#: What tells a document: whether its doc_id is missing, the doc_id (never null) and the hash of the text.
DOC = ["missing", "doc_id", "version"]


def split_lines(text) -> F.Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def ranked(rows: DataFrame, first: str, second: str) -> DataFrame:
    """`rank` in place of two columns: numbers in the sorted order of the pairs
    found more than once; other rows are gone.

    Sorting by range and counting on within each range numbers the distinct
    pairs in order without bringing them together."""
    pairs = rows.groupBy(first, second).count().where("count > 1").orderBy(first, second)
    numbered = pairs.select(first, second, F.monotonically_increasing_id().alias("rank")).checkpoint()
    return rows.join(numbered, [first, second]).drop(first, second)


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur more than once, with their rank, where enough of them follow each other.

    Columns: those of DOC, line, rank, words, island
    (equal for neighbouring lines) and end (words up to and including the line)."""
    line = F.posexplode(split_lines(F.col("text"))).alias("line", "content")
    known = F.coalesce("doc_id", F.lit(0).cast(docs.schema["doc_id"].dataType)).alias("doc_id")
    lines = docs.select(F.isnull("doc_id").alias("missing"), known, F.xxhash64("text").alias("version"), line).select(
        *DOC, "line", F.xxhash64("content").alias("a"), F.xxhash64(F.lit("line"), "content").alias("b"),
        F.regexp_count("content", F.lit(r"\S+")).alias("words"),
    )
    order = Window.partitionBy(*DOC).orderBy("line")
    island = Window.partitionBy(*DOC, "island")
    return (
        ranked(lines, "a", "b").distinct()
        .withColumn("island", F.col("line") - F.row_number().over(order))
        .withColumn("total", F.sum("words").over(island)).where(F.col("total") >= min_words)
        .select(*DOC, "line", "rank", "words", "island", F.sum("words").over(island.orderBy("line")).alias("end"))
    )


def shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """DOC, first and last: from each line on, and up to each line,
    the shortest run of `min_words` words.  Longer repeated runs consist of these."""
    island = Window.partitionBy(*DOC, "island")
    none = F.lit(None).cast("int")
    before = F.col("end") - F.col("words")
    on = (
        lines.select(*DOC, "island", F.col("end").alias("at"), F.col("line").alias("last"), none.alias("first"))
        .union(lines.select(*DOC, "island", before + min_words, none, "line"))
        .withColumn("last", F.min("last").over(island.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)))
    )
    up_to = (
        lines.select(*DOC, "island", before.alias("at"), F.col("line").alias("first"), none.alias("last"))
        .union(lines.select(*DOC, "island", F.col("end") - min_words, none, "line"))
        .withColumn("first", F.max("first").over(island.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)))
    )
    runs = on.select(*DOC, "first", "last").union(up_to.select(*DOC, "first", "last"))
    return runs.where("first IS NOT NULL AND last IS NOT NULL AND first <= last").distinct()


def later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, version, runs): maximal runs of lines that repeat earlier ones.

    runs is an array of (first, last) line numbers from 0.  A run has at
    least `min_words` words and stands, line for line, earlier in the order
    of (doc_id, text hash, line), where rows without doc_id come last."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = repeated_lines(docs, min_words).checkpoint()
    runs = shortest_runs(lines, min_words).withColumn("level", F.floor(F.log2(F.col("last") - F.col("first") + 1)).cast("int")).checkpoint()
    levels = {r["level"] for r in runs.select("level").distinct().collect()}
    ranks, found = lines.select(*DOC, "line", "rank"), None
    for level in range(max(levels, default=-1) + 1):
        if level:
            # The run of twice the length is this run and the one right behind it.
            ahead = Window.partitionBy(*DOC).orderBy("line").rangeBetween(half := 1 << (level - 1), half)
            longer = ranks.withColumn("behind", F.first("rank").over(ahead)).where("behind IS NOT NULL")
            ranks = ranked(longer.withColumnRenamed("rank", "ahead"), "ahead", "behind").checkpoint()
        if level not in levels:
            continue
        # Two runs of 2^level lines, which may overlap, cover any run of this level.
        named = (
            runs.where(F.col("level") == level)
            .join(ranks.select(*DOC, F.col("line").alias("first"), F.col("rank").alias("head")), [*DOC, "first"])
            .join(ranks.select(*DOC, (F.col("line") + (1 << level) - 1).alias("last"), F.col("rank").alias("tail")), [*DOC, "last"])
            .select(*DOC, "first", "last", (F.col("last") - F.col("first")).alias("more"), "head", "tail")
        )
        # Suffixes that share this whole run: an interval of the suffix array.
        interval = ["more", "head", "tail"]
        original = named.groupBy(*interval).agg(F.min(F.struct(*DOC, "first")).alias("original"), F.count("*").alias("n")).where("n > 1")
        copies = named.join(original, interval).where(~F.struct(*DOC, "first").eqNullSafe(F.col("original"))).select(*DOC, "first", "last")
        copies = copies.checkpoint()  # else the plan of all levels together takes a large part of the driver's memory
        found = copies if found is None else found.union(copies)
    if found is None:
        found = runs.select(*DOC, "first", "last").where("false")
    order = Window.partitionBy(*DOC).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joined = found.withColumn("new", F.when(F.col("first") <= reach + 1, 0).otherwise(1)).withColumn("group", F.sum("new").over(order))
    maximal = joined.groupBy(*DOC, "group").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    listed = maximal.groupBy(*DOC).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    return listed.select(F.when(~F.col("missing"), F.col("doc_id")).alias("doc_id"), "version", "runs")


def without_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """All columns of the documents, with later copies of repeated line runs cut
    out of `text`, and `removed_runs` (null where nothing was cut), which
    takes the place of an earlier column of that name.

    The first copy of a run stays, whether the copies are in one document or
    several.  Null texts stay null.  Repeated rows (same doc_id and text)
    count as one document and get the same result."""
    copies = later_copies(docs, min_words).select(
        F.col("doc_id").alias("copy_id"), F.col("version").alias("copy_version"), F.col("runs").alias("removed_runs")
    )
    docs = docs.drop("removed_runs")
    joined = docs.join(
        copies, docs["doc_id"].eqNullSafe(copies["copy_id"]) & (F.xxhash64(docs["text"]) == copies["copy_version"]), "left"
    )
    inside = lambda i: F.exists("removed_runs", lambda r: i.between(r["first"], r["last"]))
    kept = F.array_join(F.filter(split_lines(docs["text"]), lambda _, i: ~inside(i)), "\n")
    text = F.when(copies["removed_runs"].isNull(), docs["text"]).otherwise(kept).alias("text")
    return joined.select(*[text if c == "text" else docs[c] for c in docs.columns], "removed_runs")
