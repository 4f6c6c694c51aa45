"""Token counts by greedy longest match, without building the pieces.

A vocabulary trie gets a failure link per node and the number of pieces
that following the link completes, so one pass over a word counts its
pieces in linear time, however long the word is.
"""

from __future__ import annotations

import os
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

WORD_START = "▁"
#: Texts whose words are held at a time.
BATCH_ROWS = 4000


class PieceCounter:
    """Counts the pieces of a word split greedily into its longest known pieces.

    A character outside the vocabulary counts as its UTF-8 bytes."""

    def __init__(self, pieces):
        known = set(pieces)
        # Every character of a piece can stand alone, so matching never gets stuck.
        cost = {ch: len(ch.encode()) for piece in known for ch in piece} | dict.fromkeys(known, 1)
        self.next: list[dict[str, int]] = [{}]
        ends = {}
        for piece in cost:
            node = 0
            for ch in piece:
                if ch not in self.next[node]:
                    self.next[node][ch] = len(self.next)
                    self.next.append({})
                node = self.next[node][ch]
            ends[node] = cost[piece]
        self.link = [0] * len(self.next)
        self.popped = [0] * len(self.next)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for ch, node in self.next[parent].items():
                waiting.append(node)
                if node in ends:
                    self.popped[node] = ends[node]
                    continue
                at, count = self.link[parent], self.popped[parent]
                while ch not in self.next[at]:
                    at, count = self.link[at], count + self.popped[at]
                self.link[node], self.popped[node] = self.next[at][ch], count

    def count(self, word: str) -> int:
        following, link, popped = self.next, self.link, self.popped
        node = total = 0
        for ch in word:
            while (step := following[node].get(ch)) is None:
                if not node:
                    total += len(ch.encode())
                    step = 0
                    break
                total += popped[node]
                node = link[node]
            node = step
        while node:
            total += popped[node]
            node = link[node]
        return total


def sentencepiece_pieces(model_file: str) -> tuple[str, ...]:
    """The ordinary pieces of a SentencePiece model (no control or byte pieces)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return tuple(
        model.id_to_piece(i)
        for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    )


def default_pieces() -> tuple[str, ...]:
    return sentencepiece_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@lru_cache(maxsize=1)
def counter_of(pieces: tuple[str, ...]) -> PieceCounter:
    return PieceCounter(pieces)


def token_counts(docs: DataFrame, pieces: tuple[str, ...]) -> DataFrame:
    """doc_id, n_words and n_tokens of each document, in input order of rows.

    Words are runs of non-space characters, each counted with a leading
    word-start mark.  Null and blank texts have no words and no tokens;
    repeated rows give repeated results."""
    key = docs.select("doc_id").schema["doc_id"].dataType.simpleString()

    def run(batches):
        count = counter_of(pieces).count
        for batch in (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS)):
            words = pc.utf8_split_whitespace(pc.fill_null(batch.column(1), ""))
            flat = words.flatten().dictionary_encode()
            # Each different word of the batch is walked once.
            sizes = np.array([count(WORD_START + w) if w else 0 for w in flat.dictionary.to_pylist()] or [0], np.int64)
            at = flat.indices.to_numpy(zero_copy_only=False)
            tokens = np.concatenate([[0], np.cumsum(sizes[at])])
            real = np.concatenate([[0], np.cumsum(sizes[at] > 0)])
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(real[ends]), pa.int64()), pa.array(np.diff(tokens[ends]), pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_words long, n_tokens long")
