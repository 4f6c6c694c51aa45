"""Ranked search by words, over an inverted index in shards, by Block-Max MaxScore.

Each task turns its documents into shards: postings in compressed blocks of
128, with what bounds a block's scores kept outside.  A search reads every
shard.  The bounds of whole lists tell which lists a document must be on to
get among the best; the bounds of blocks on the other lists then reject most
candidates before any of those blocks is decompressed.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.llm.corpus import PLAIN
from wasteflow.plans.context import Run

BLOCK = 128
#: A shard ends after so many words, or as many documents as 16 bits can number.
SHARD_WORDS, SHARD_DOCS = 2_000_000, 1 << 16
#: Highest word frequency of each class of postings that a block has a bound for; the last class has no highest.
CLASSES = (1, 2, 4)
NO_ID = np.iinfo(np.int64).max

INDEX = (
    "docs long, words long, doc_ids binary, lengths binary, terms binary, holders binary, first binary, "
    "gap_width binary, gaps binary, count_width binary, counts binary, shortest binary, most binary"
)


def terms_of(text: str | None) -> list[bytes]:
    """Words as UTF-8: ASCII letters in lower case, ASCII digits, and everything beyond ASCII as it is."""
    return (text or "").encode().translate(PLAIN).split()


def squeeze(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes a value takes in each block, 1 to 4, and the values' bytes; blocks begin at `first`."""
    most = np.maximum.reduceat(values, first)
    width = (1 + (most > 0xFF) + (most > 0xFFFF) + (most > 0xFFFFFF)).astype(np.uint8)
    wide = np.repeat(width, np.diff(first, append=len(values))).astype(np.int64)
    at = np.cumsum(wide) - wide
    data = np.zeros(int(wide.sum()), np.uint8)
    for byte in range(4):
        some = wide > byte
        data[at[some] + byte] = (values[some] >> (8 * byte)) & 0xFF
    return width, data


def shard(numbers: dict[bytes, int], found: list[np.ndarray], doc_ids: list[int | None]) -> list:
    """One row of the index: the postings of some documents in order of word and document."""
    lengths = np.array([len(f) for f in found], np.int64)
    keys = np.concatenate(found).astype(np.int64) << 16 | np.repeat(np.arange(len(found)), lengths)
    keys, counts = np.unique(keys, return_counts=True)
    doc = keys & 0xFFFF
    holders = np.bincount(keys >> 16)
    place = np.arange(len(keys)) - np.repeat(np.cumsum(holders) - holders, holders)
    first = np.flatnonzero(place % BLOCK == 0)
    gaps = np.diff(doc, prepend=0)
    gaps[first] = 0
    shortest, below = [], 0
    for top in (*CLASSES, NO_ID):
        inside = (counts > below) & (counts <= top)
        shortest.append(np.minimum.reduceat(np.where(inside, lengths[doc], NO_ID), first))
        below = top
    ids = np.array([NO_ID if i is None else i for i in doc_ids], np.int64)
    arrays = [
        ids, lengths, b"\n".join(numbers), holders.astype(np.int32), doc[first].astype(np.uint16),
        *squeeze(gaps, first), *squeeze(counts, first), np.array(shortest), np.maximum.reduceat(counts, first),
    ]
    return [len(ids), int(lengths.sum()), *(a if isinstance(a, bytes) else a.tobytes() for a in arrays)]


def index(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The inverted index of all words of the documents, a row for each shard.

    Documents without a word (null texts too) are left out."""
    names = [field.split()[0] for field in INDEX.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, found, doc_ids, words = defaultdict(count().__next__), [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns)):
                    if not (terms := terms_of(text)):
                        continue
                    found.append(np.fromiter(map(numbers.__getitem__, terms), np.int32, len(terms)))
                    doc_ids.append(doc_id)
                    words += len(terms)
                    if words >= shard_words or len(found) == SHARD_DOCS:
                        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in shard(numbers, found, doc_ids)], names)
                        numbers, found, doc_ids, words = defaultdict(count().__next__), [], [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in shard(numbers, found, doc_ids)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX)


class Shard:
    """A shard opened for searches over `docs` documents of `words` words in all."""

    def __init__(self, row: dict, asked: set[bytes], docs: int, words: int):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        norm = lambda length: 75 + 25 * length * docs // words
        self.doc_ids = read("doc_ids", np.int64)
        self.norms = norm(read("lengths", np.int64))
        holders = read("holders", np.int32).astype(np.int64)
        blocks = -(-holders // BLOCK)
        ends = np.cumsum(blocks)
        self.lists = {t: (ends[i] - blocks[i], ends[i]) for i, t in enumerate(row["terms"].split(b"\n")) if t in asked}
        self.first = read("first", np.uint16).astype(np.int64)
        self.sizes = np.full(len(self.first), BLOCK)
        self.sizes[ends - 1] = holders - (blocks - 1) * BLOCK
        self.packed = [(read(f"{n}_width", np.uint8).astype(np.int64), read(f"{n}s", np.uint8)) for n in ("gap", "count")]
        self.starts = [np.cumsum(width * self.sizes) - width * self.sizes for width, _ in self.packed]
        shortest, most = read("shortest", np.int64).reshape(len(CLASSES) + 1, -1), read("most", np.int64)
        self.bounds = np.zeros(len(most), np.int64)
        for length, top in zip(shortest, (*CLASSES, None)):
            held = length < NO_ID
            tf = most[held] if top is None else np.minimum(most[held], top)
            self.bounds[held] = np.maximum(self.bounds[held], 1_000_000_000 * tf // (1000 * tf + 12 * norm(length[held])))
        self.opened = {}

    def postings(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents (numbered in the shard) and their part of the score, before the word's weight, in some blocks."""
        sizes = self.sizes[blocks]
        before = np.cumsum(sizes) - sizes
        within = np.arange(int(sizes.sum())) - np.repeat(before, sizes)
        gaps, tf = (self._values(i, blocks, sizes, within) for i in (0, 1))
        doc = np.cumsum(gaps)
        doc += np.repeat(self.first[blocks] - doc[before], sizes)
        return doc, 1_000_000_000 * tf // (1000 * tf + 12 * self.norms[doc])

    def _values(self, which: int, blocks: np.ndarray, sizes: np.ndarray, within: np.ndarray) -> np.ndarray:
        (widths, data), starts = self.packed[which], self.starts[which]
        width = np.repeat(widths[blocks], sizes)
        at = np.repeat(starts[blocks], sizes) + within * width
        values = data[at].astype(np.int64)
        for byte in range(1, int(width.max())):
            some = width > byte
            values[some] |= data[at[some] + byte].astype(np.int64) << (8 * byte)
        return values

    def whole(self, term: bytes) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.opened:
            self.opened[term] = self.postings(np.arange(*self.lists[term]))
        return self.opened[term]

    def search(self, weights: dict[bytes, int], best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The `best` k (scores, doc_ids) after this shard's documents."""
        lists = sorted(
            ((int(self.bounds[slice(*self.lists[t])].max()) * w, w, t) for t, w in weights.items() if t in self.lists), reverse=True
        )
        # ahead[i]: the most that a document can get from list i and all lists of smaller bounds.
        ahead = np.cumsum([0, *(bound for bound, _, _ in reversed(lists))])[::-1].tolist()
        least = max(1, int(best[0][-1])) if len(best[0]) == k else 1
        if ahead[0] < least:
            return best
        scores, at = np.zeros(len(self.norms), np.int64), 0
        while at < len(lists) and ahead[at] >= least:  # essential: on these lists alone a document could get far enough
            doc, part = self.whole(lists[at][2])
            scores[doc] += lists[at][1] * part
            at += 1
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        found = np.flatnonzero(scores)
        for i in range(at, len(lists)):
            found = found[scores[found] + ahead[i] >= least]
            if not len(found):
                return best
            start, end = self.lists[lists[i][2]]
            block = start + np.searchsorted(self.first[start:end], found, "right") - 1
            on_list = block >= start
            reach = scores[found] + np.where(on_list, self.bounds[block] * lists[i][1], 0) + ahead[i + 1] >= least
            found, needed = found[reach], np.unique(block[reach & on_list])
            if len(needed):
                doc, part = self.postings(needed)
                scores[doc] += lists[i][1] * part
        found = found[scores[found] >= least]
        both = np.concatenate([best[0], scores[found]]), np.concatenate([best[1], self.doc_ids[found]])
        order = np.lexsort((both[1], -both[0]))[:k]
        return both[0][order], both[1][order]


def holders(shards: DataFrame, asked: set[bytes]) -> dict[bytes, int]:
    """Number of documents that hold each asked word."""

    def run(batches):
        found = Counter()
        for batch in batches:
            for terms, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                numbers = np.frombuffer(numbers, np.int32)
                found.update({t: int(numbers[i]) for i, t in enumerate(terms.split(b"\n")) if t in asked})
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["term", "n"])

    counts = shards.select("terms", "holders").mapInArrow(run, "term binary, n long")
    return {bytes(r["term"]): r["n"] for r in counts.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def search(shards: DataFrame, items: DataFrame, k: int = 20, block_chars: int = 1_000_000) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the k best documents for each item.

    A document's score adds up, for each word of the item with repeats, the
    word's weight by how few documents hold it, times its frequency in the
    document, damped more in longer documents.  Equal scores go by doc_id,
    rows without one last; only scores above 0 count.  Repeated documents
    take a place each, and repeated items get a list each.  The items go to
    the tasks in blocks of about `block_chars` characters."""
    docs, words = shards.agg(F.sum("docs"), F.sum("words")).first()
    items = items.select("item_id", "text")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        asked = [Counter(terms_of(r["text"])) for r in rows]
        known = holders(shards, set().union(*asked)) if docs else {}
        weight = {t: math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for t, n in known.items()}
        weighted = [{t: weight[t] * n for t, n in terms.items() if weight.get(t)} for terms in asked]

        def run(batches, weighted=weighted, words=words, docs=docs):
            every = set().union(*weighted)
            none = np.zeros(0, np.int64)
            best = [(none, none)] * len(weighted)
            for batch in batches:
                for at in range(batch.num_rows):
                    opened = Shard(batch.slice(at, 1).to_pylist()[0], every, docs, words)
                    best = [opened.search(w, b, k) for w, b in zip(weighted, best)]
            number = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
            scores, ids = (np.concatenate([none, *(b[i] for b in best)]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["item", "doc_id", "score"])

        heaps = shards.mapInArrow(run, "item long, doc_id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = items.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.union(ranked)
    return found


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents for each item, by an index written for this search."""
    shards = Run(docs.sparkSession, "lexical_index").write(index(docs), "shards")
    return search(shards, items, k)
