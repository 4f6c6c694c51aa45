"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.llm import (
    bpe, decontamination, exact_copies, language, lexical_search, licenses, line_runs, simhash, surrogates, token_counts, toxicity,
)
from wasteflow.llm.corpus import scan
from wasteflow.plans.context import Run, ensure_checkpoint_dir


def piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return token_counts.token_counts(scan(spark, root, "documents"), token_counts.default_pieces())


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, by 64-bit SimHash of 3-word shingles."""
    return simhash.near_duplicates(scan(spark, root, "documents"))


def pseudonymized_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data replaced by surrogates.

    Without the setting `wasteflow.surrogate.secret` the surrogates come from
    a random secret, and can't be matched with those of another run."""
    secret = spark.conf.get("wasteflow.surrogate.secret", None) or secrets.token_hex(32)
    return surrogates.pseudonymized(scan(spark, root, "documents"), secret)


def texts_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without later copies of line runs of 50 words or more."""
    return line_runs.without_repeats(scan(spark, root, "documents")).select("doc_id", "text", "removed_runs")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = scan(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    known = language.samples(docs.where(~F.col("held_out")))
    found = language.languages(docs, known)
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "lang_pred", "score")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.licenses(scan(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with hashes of its token ids and of the decoded text."""
    coded = bpe.encoded(scan(spark, root, "documents"), bpe.read_definition())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the share of each that is there."""
    return decontamination.benchmark_matches(scan(spark, root, "documents"), scan(spark, root, "benchmark"))


def toxic_severity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language in every document, learnt from the labels."""
    docs = scan(spark, root, "documents")
    return toxicity.severities(docs, toxicity.train(docs, scan(spark, root, "labels")))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by their words."""
    return lexical_search.best_documents(scan(spark, root, "documents"), scan(spark, root, "benchmark"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Of equal texts the document that stays, for every document."""
    ensure_checkpoint_dir(spark)
    memory = exact_copies.remember(spark, root, Run(spark, "exact_copies").folder)
    return exact_copies.copies(spark, root, memory).withColumnRenamed("digest", "text_sha256")
