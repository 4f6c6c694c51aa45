"""Severity of toxic language by cumulative-link ordinal regression."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.llm.corpus import per_text, plain_words, row_keyed, without
from wasteflow.plans.context import ensure_checkpoint_dir

GRADES = 4
#: Words that begin with the same letters count together, beside each word by itself.
ROOT = 5


def features(text: str | None) -> tuple[int, Counter]:
    """Number of words, and how often each root (`abcde*`, or a whole short word) and each longer word occurs."""
    words = Counter(w.decode() for w in plain_words(text))
    found = Counter()
    for w, n in words.items():
        found[w] += n
        if len(w) > ROOT:
            found[w[:ROOT] + "*"] += n
    return words.total(), found


def strength(count, words):
    """What a feature of so many places among so many words adds, before its weight."""
    return np.log1p(1000 * count / np.maximum(words, 1)) / 3


@dataclass
class SeverityModel:
    """One weight per feature, shared by all grades, and an ordered threshold below each grade above 0."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def severity(self, text: str | None) -> float:
        """Expected grade, from 0 to the highest."""
        words, found = features(text)
        latent = sum(self.weights[f] * strength(n, words) for f, n in found.items() if f in self.weights)
        return float(np.sum(1 / (1 + np.exp(self.thresholds - latent))))


def counted(texts: DataFrame) -> DataFrame:
    """doc_id, words, features and their counts of each text, counted inside the tasks."""

    def compute(batch):
        found = [features(t) for t in batch]
        return [n for n, _ in found], [list(c) for _, c in found], [list(c.values()) for _, c in found]

    return per_text(texts, lambda: compute, {"words": "long", "found": "array<string>", "counts": "array<long>"})


def select_features(sample: DataFrame, toxic: int, other: int, most: int, least_docs: int = 5, least_z: float = 5.0) -> DataFrame:
    """Features whose share of documents differs clearly between toxic and other
    texts; `marks` tells those that are typical of toxic ones."""
    seen = sample.select("toxic", F.explode("found").alias("feature")).groupBy("feature").agg(
        (F.count_if("toxic") / toxic).alias("bad"), (F.count_if(~F.col("toxic")) / other).alias("good"), F.count("*").alias("n")
    )
    share = F.col("n") / (toxic + other)
    spread = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-9)) * (1 / toxic + 1 / other))
    scored = seen.where(F.col("n") >= least_docs).withColumn("z", (F.col("bad") - F.col("good")) / spread)
    marks = (F.col("z") > 0) & (F.col("bad") > 5 * F.col("good"))
    return scored.where(F.abs("z") >= least_z).orderBy(F.desc(F.abs("z")), "feature").limit(most).select("feature", marks.alias("marks"))


def grade(toxic: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Severity grades of labelled texts: 0 for clean ones, 1 to 3 for the
    thirds of toxic ones by their share of words typical of toxic texts."""
    known = share[toxic & (share > 0)]
    cuts = np.quantile(known, [1 / 3, 2 / 3]) if len(known) else [0, 0]
    return np.where(toxic, 1 + (share > cuts[0]) + (share > cuts[1]), 0)


def fit_ordinal(x: np.ndarray, y: np.ndarray, steps: int = 600, rate: float = 0.05, decay: float = 1e-3):
    """Weights and thresholds of P(y >= j) = logistic(x.w - threshold j), by Adam.

    The gaps between thresholds are exponentials, which keeps them ordered."""
    w, free = np.zeros(x.shape[1]), np.array([1.0] + [0.0] * (GRADES - 2))
    moments = [np.zeros(len(w) + len(free)), np.zeros(len(w) + len(free))]
    for step in range(1, steps + 1):
        gaps = np.exp(free[1:])
        edges = np.concatenate([[-np.inf], free[0] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        latent = x @ w
        above, beyond = (1 / (1 + np.exp(np.clip(edges[y + i] - latent, -500, 500))) for i in (0, 1))
        inside = np.maximum(above - beyond, 1e-9)
        pull = np.zeros(GRADES + 1)
        np.add.at(pull, y, above * (1 - above) / inside)
        np.add.at(pull, y + 1, -beyond * (1 - beyond) / inside)
        pull = pull[1:-1] / len(y)
        slope = np.concatenate(
            [x.T @ (above + beyond - 1) / len(y) + decay * w, [pull.sum()], [pull[i + 1 :].sum() * gaps[i] for i in range(len(gaps))]]
        )
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.999 * moments[1] + 0.001 * slope**2
        move = rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        w, free = w - move[: len(w)], free - move[len(w) :]
    return w, free[0] + np.concatenate([[0], np.cumsum(np.exp(free[1:]))])


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, most: int = 1000) -> SeverityModel:
    """Fit on the whole texts of at most `sample` toxic and `sample` other
    labelled documents, chosen by hash of doc_id, with `most` features at most.

    The texts are counted in the tasks; only counts of the chosen features
    reach the driver.  Without labelled documents of both kinds every text has
    severity near 0."""
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic")).dropDuplicates(["doc_id"])
    # One quota for each label keeps the sample, and the broadcast ids, bounded.
    picked = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id") for kind in (True, False)]
    texts = [counted(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")).withColumn("toxic", F.lit(kind)) for ids, kind in zip(picked, (True, False))]
    rows = texts[0].union(texts[1]).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    about = rows.select("row", "toxic", "words").toArrow().to_pydict()
    toxic, words = np.array(about["toxic"], bool), np.array(about["words"], np.int64)
    if not toxic.any() or toxic.all():
        return SeverityModel({}, np.arange(GRADES - 1) + 10.0)
    chosen = select_features(rows, int(toxic.sum()), int((~toxic).sum()), most).collect()
    table = rows.sparkSession.createDataFrame([(i, r["feature"]) for i, r in enumerate(chosen)], "place int, feature string")
    there = rows.select("row", F.inline(F.arrays_zip(F.col("found").alias("feature"), F.col("counts").alias("count")))).join(F.broadcast(table), "feature")
    there = there.select("row", "place", "count").toArrow()
    number = {row: i for i, row in enumerate(about["row"])}
    counts = np.zeros((len(toxic), len(chosen)))
    counts[[number[r] for r in there["row"].to_pylist()], there["place"].to_numpy()] = there["count"].to_numpy()
    # Each word has one root, so the marks among roots count every word once.
    roots = np.array([r["marks"] and (r["feature"].endswith("*") or len(r["feature"]) <= ROOT) for r in chosen], bool)
    share = counts[:, roots].sum(axis=1) / np.maximum(words, 1)
    weights, thresholds = fit_ordinal(strength(counts, words[:, None]), grade(toxic, share))
    return SeverityModel({r["feature"]: float(w) for r, w in zip(chosen, weights)}, thresholds)


def severities(docs: DataFrame, model: SeverityModel, reject: float = 0.5) -> DataFrame:
    """doc_id, severity (expected grade, 0 to 3) and toxic (severity of `reject` or more).

    Null and empty texts are scored as texts without any listed word."""

    def start():
        def compute(texts):
            found = np.array([model.severity(t) for t in texts])
            return found, found >= reject

        return compute

    return per_text(docs, start, {"severity": "double", "toxic": "boolean"})


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't rejected as toxic, with all their columns."""
    return without(docs, severities(row_keyed(docs), train(docs, labels)).where("toxic"))
