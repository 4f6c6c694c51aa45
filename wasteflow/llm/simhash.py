"""Near-duplicate groups by SimHash fingerprints within a few differing bits."""

from __future__ import annotations

from itertools import islice

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.llm.components import components
from wasteflow.llm.corpus import per_text, row_keyed, without
from wasteflow.plans.context import ensure_checkpoint_dir

SEED = 42
HALF = 32


def fingerprint(text: str | None, width: int) -> int:
    """64 majority bits over the XXH64 hashes of the text's word shingles (signed).

    A-Z count as a-z; words end at ASCII white space.  A text of fewer than
    `width` words is one shingle; one without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(width, len(words))))))
    ones, total = np.zeros(64, np.int64), 0
    while part := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, 1 << 15)]:
        bits = np.unpackbits(np.array(part, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """doc_id and fingerprint (long) of each document."""
    return per_text(docs, lambda: lambda texts: [[fingerprint(t, width) for t in texts]], {"fingerprint": "long"})


def _halves(prints: DataFrame) -> DataFrame:
    """Both 32-bit halves of each fingerprint: (fingerprint, part, half)."""
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF) - 1))
    high = F.shiftrightunsigned("fingerprint", HALF)
    return prints.select("fingerprint", F.posexplode(F.array(low, high)).alias("part", "half"))


def close_pairs(prints: DataFrame, crowd: int = 1000) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most two bits.

    Two such fingerprints have a half that differs in one bit at most.  Every
    half is indexed as it is and with each bit left out; an equality join
    finds equal halves, and halves that differ in just the bit left out, and
    the whole fingerprints are then compared.  A half shared by over `crowd`
    fingerprints would pair too many: those, and their neighbours, are
    instead grouped by the fingerprint without each two bits, where all
    members of a group are close and one link each is enough."""
    halves = _halves(prints)
    common = halves.groupBy("part", "half").count().where(F.col("count") > crowd).select("part", "half")
    bit = F.expr("shiftleft(1L, bit)")
    flips = F.explode(F.concat(F.array(F.lit(0).cast("long")), F.transform(F.sequence(F.lit(0), F.lit(HALF - 1)), lambda b: F.call_function("shiftleft", F.lit(1).cast("long"), b))))
    around = common.select("part", "half", flips.alias("flip")).select("part", F.col("half").bitwiseXOR(F.col("flip")).alias("half")).distinct()

    variants = halves.join(common, ["part", "half"], "left_anti").select(
        "fingerprint", "part", "half", F.explode(F.sequence(F.lit(0), F.lit(HALF))).alias("bit")
    )
    # Bit 32 stands for "none left out": there both sides hold every half.
    there = F.col("half").bitwiseAND(bit) != 0
    signature = (F.col("part") * (HALF + 1) + F.col("bit")).alias("slot"), F.when(there, F.col("half").bitwiseXOR(bit)).otherwise(F.col("half")).alias("rest")
    left = variants.where(~there).select(F.col("fingerprint").alias("a"), *signature)
    right = variants.where(there | (F.col("bit") == HALF)).select(F.col("fingerprint").alias("b"), *signature)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2
    pairs = left.join(right, ["slot", "rest"]).where(near & ((F.col("slot") % (HALF + 1) != HALF) | (F.col("a") < F.col("b"))))

    crowded = halves.join(around, ["part", "half"], "left_semi").select("fingerprint").distinct()
    without = F.expr("fingerprint & ~(shiftleft(1L, i) | shiftleft(1L, j))").alias("rest")
    places = (
        crowded.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(62))))
        .withColumn("j", F.explode(F.sequence(F.col("i") + 1, F.lit(63))))
        .select("fingerprint", "i", "j", without)
    )
    first = places.groupBy("i", "j", "rest").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = places.join(first, ["i", "j", "rest"]).select(F.col("fingerprint").alias("a"), "b").where("a <> b")
    return pairs.select("a", "b").union(stars).distinct()


def near_duplicates(docs: DataFrame, width: int = 3, crowd: int = 1000) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of each document.

    component_id is the smallest doc_id that links of two differing bits or
    fewer lead to, the document's own included.  Null and wordless texts
    share fingerprint zero, which links like any other.  Repeated rows give
    repeated results; a null doc_id takes its group's smallest known id."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, width).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = components(close_pairs(prints.select("fingerprint"), crowd)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_groups(docs: DataFrame, width: int = 3) -> DataFrame:
    """All columns of one document of each near-duplicate group, that of smallest doc_id.

    Rows without doc_id come last.  Repeated rows (same doc_id and text) count as one document."""
    return without(docs, near_duplicates(row_keyed(docs), width).where("doc_id <> component_id"))
