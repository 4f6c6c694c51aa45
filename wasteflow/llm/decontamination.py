"""Benchmark items that occur inside documents, by MinHash containment search."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.llm.corpus import per_text, plain_words, row_keyed, without

#: Odd multipliers that fold the word hashes of a shingle into one.
FOLD = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """One hash per run of `width` words; equal only within one Python process."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    single = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - width + 1
    return sum(single[i : i + n] * FOLD[i] for i in range(width))


class ContainmentIndex:
    """MinHash sketches of items, in partitions by the items' number of shingles.

    An item's sketch is its smallest shingle hashes.  All items of a
    partition (sizes up to a power of two) get one sketch length: one more
    than the shingles a match may lack at the partition's largest size, so a
    text that contains enough of an item always holds a hash of its sketch."""

    def __init__(self, items: list[tuple[int, list[bytes]]], width: int, threshold: float):
        self.width, self.threshold = width, threshold
        self.items = []
        self.sketched = defaultdict(list)
        for name, words in items:
            shingles = set(zip(*(words[i:] for i in range(width))))
            largest = 1 << (len(shingles) - 1).bit_length()
            length = int((1 - threshold) * largest + 1e-9) + 1
            for h in np.unique(shingle_hashes(words, width))[:length].tolist():
                self.sketched[h].append(len(self.items))
            self.items.append((name, shingles))
        self.keys = np.array(sorted(self.sketched), np.uint64)
        self.mask = np.uint64((1 << 20) - 1)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys & self.mask] = True

    def search(self, words: list[bytes]) -> list[tuple[int, float]]:
        """(item, share of its shingles in the text) for each item found."""
        hashes = shingle_hashes(words, self.width)
        hashes = np.intersect1d(hashes[self.maybe[hashes & self.mask]], self.keys)
        if not len(hashes):
            return []
        there = set(zip(*(words[i:] for i in range(self.width))))
        shares = ((name, len(shingles & there) / len(shingles))
                  for name, shingles in (self.items[i] for i in sorted({i for h in hashes.tolist() for i in self.sketched[h]})))
        return [(name, share) for name, share in shares if share >= self.threshold]


def indexes(items: list[tuple[int, str | None]], width: int, threshold: float) -> list[ContainmentIndex]:
    """An index of the items of `width` words or more, and one for each smaller
    length, where an item's words are its one shingle."""
    by_width = defaultdict(list)
    for name, text in items:
        if words := plain_words(text):
            by_width[min(width, len(words))].append((name, words))
    return [ContainmentIndex(some, w, threshold) for w, some in by_width.items()]


def benchmark_matches(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8, block_chars: int = 8_000_000
) -> DataFrame:
    """(doc_id, item_id, containment) for each item of which a document holds enough.

    containment is the share of the item's distinct `width`-word shingles
    that occur in the document, at least `threshold`.  The items go to the
    tasks in blocks of about `block_chars` characters, so neither driver nor
    tasks hold more of them at once.  An item of fewer than `width` words is
    one shingle: all its words must follow each other in the document.  Texts
    and items without words match nothing; repeated rows repeat their matches."""
    items = items.select("item_id", "text")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        asked = [(r["item_id"], r["text"]) for r in rows]

        def start(asked=asked):
            built = indexes(asked, width, threshold)

            def compute(texts):
                hits = [[hit for index in built for hit in index.search(words)] for words in map(plain_words, texts)]
                return [[name for name, _ in h] for h in hits], [[share for _, share in h] for h in hits]

            return compute

        hits = per_text(docs, start, {"item_id": "array<long>", "containment": "array<double>"})
        hits = hits.select("doc_id", F.explode(F.arrays_zip("item_id", "containment")).alias("hit")).select("doc_id", "hit.*")
        found = hits if found is None else found.union(hits)
    return found


def decontaminate(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    return without(docs, benchmark_matches(row_keyed(docs), items))
