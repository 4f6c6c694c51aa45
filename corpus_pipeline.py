"""Preparation of a document table for language-model training, stage by stage.

Each stage takes (spark, docs, root) and returns what it keeps of `docs`;
`root` holds the tables of labels and benchmark items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.llm import bpe, decontamination, line_runs, simhash, toxicity
from wasteflow.llm.corpus import scan
from wasteflow.plans.context import Run


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose expected severity of toxic language is low."""
    return toxicity.drop_toxic(docs, scan(spark, root, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without later copies of repeated runs of lines."""
    cut = line_runs.without_repeats(docs).drop("removed_runs")
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document of smallest doc_id of each near-duplicate group."""
    return simhash.first_of_groups(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.decontaminate(docs, scan(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return bpe.encoded(docs, bpe.read_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    job, docs = Run(spark, "corpus_pipeline"), scan(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = job.write(stage(spark, docs, root), f"stage_{number}")
    return docs
