"""Document fingerprints by winnowing, and the likeness of texts by them."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wasteflow.llm.corpus import per_text

#: Odd multiplier of the rolling hash.
BASE = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)


def winnow(text: str, k: int = 24, window: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) of the k-grams that winnowing selects.

    Of each `window` neighbouring k-grams the one with the smallest 32-bit
    hash is selected, the rightmost of equal ones, so texts that share
    k + window - 1 characters in a row share a selected k-gram.  A text
    shorter than k is one gram; a shorter row of grams is one window."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if not len(codes):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        # Hashes of spans double in length until k is put together from them.
        hashes, power, done, todo = None, BASE, 0, min(k, len(codes))
        span, length = codes, 1
        while True:
            if todo & length:
                hashes = span if hashes is None else hashes[: len(codes) - done - length + 1] * power + span[done:]
                done += length
            if done == todo:
                break
            span = span[:-length] * power + span[length:]
            power, length = power * power, length * 2
        hashes = (hashes ^ (hashes >> np.uint64(29))) * BASE >> np.uint64(32)
    # A later position makes a smaller key, so the minimum is the rightmost of equal hashes.
    keys = hashes << np.uint64(32) | (LOW - np.arange(len(hashes), dtype=np.uint64))
    size, wide = 1, min(window, len(keys))
    while size < wide:
        step = min(size, wide - size)
        keys = np.minimum(keys[:-step], keys[step:])
        size += step
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> np.uint64(32)).astype(np.uint32), (LOW - (keys & LOW)).astype(np.int64)


def digest(hashes: np.ndarray) -> str:
    """The selected hashes, in text order, as one hex string."""
    return hashlib.sha256(hashes.tobytes()).hexdigest()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two sets of selected hashes (Jaccard); 1 if both are empty."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) + len(b) else 1.0


def fingerprints(docs: DataFrame, k: int = 24, window: int = 32) -> DataFrame:
    """doc_id, and the hashes and positions (in characters, from 0) that
    winnowing selects from each text, in text order.

    Equal passages of k + window - 1 characters share a hash, so a join on
    hashes finds them and the positions tell where.  Null counts as an empty
    text, which has none; repeated rows give repeated results."""

    def compute(texts):
        found = [winnow(t or "", k, window) for t in texts]
        return [h.astype(np.int64) for h, _ in found], [p for _, p in found]

    return per_text(docs, lambda: compute, {"hashes": "array<long>", "positions": "array<long>"})


def compared(rows: DataFrame, texts: list[str], k: int = 24, window: int = 32) -> DataFrame:
    """Several texts of each row by their fingerprints.

    Each column of `texts` gives a column `<name>_fingerprint`, one hex string
    of its selected hashes, and all but the first `<name>_likeness`, the part
    of those hashes that it shares with the first text.  Null counts as an
    empty text.  The other columns stay."""
    kept = [f for f in rows.schema if f.name not in texts]
    made = [f"{name}_fingerprint" for name in texts] + [f"{name}_likeness" for name in texts[1:]]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                grams = [[winnow(t or "", k, window)[0] for t in part.column(name).to_pylist()] for name in texts]
                found = [[digest(g) for g in column] for column in grams]
                found += [[likeness(a, b) for a, b in zip(grams[0], column)] for column in grams[1:]]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *map(pa.array, found)], [*(f.name for f in kept), *made])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    columns += [f"{name} {'string' if name.endswith('_fingerprint') else 'double'}" for name in made]
    return rows.mapInArrow(run, ", ".join(columns))
