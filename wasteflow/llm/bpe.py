"""Byte-pair encoding and decoding with an index of where each pair stands."""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import regex
from pyspark.sql import DataFrame

from wasteflow.llm.corpus import per_text

#: Text that normalises to its plain lower case: no combining marks, no letters with special case rules.
SIMPLE = regex.compile(r"[\x00-\x1b\x20-ɏ‐-‧]*")


#: In place of a token: between two words, and where a token was merged into its left neighbour.
PART, GONE = -1, -2


class PairEncoder:
    """Encodes words in batches: each mergeable pair is mapped to all places
    where it stands in the batch, the active pair of lowest rank is merged
    everywhere at once, and the lists of the neighbouring pairs are updated.

    Equals merging word by word, because each merge makes a token that only
    merges of higher rank use."""

    def __init__(self, settings: dict):
        model = settings["model"]
        self.vocabulary = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.tokens = {i: t for t, i in self.vocabulary.items()}
        self.rules = np.array([(self.vocabulary[a], self.vocabulary[b], self.vocabulary[a + b]) for a, b in pairs])
        keys = self.rules[:, 0] << 32 | self.rules[:, 1]
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spare = iter(range(256, 512))
        # Bytes without a visible Latin-1 character are written as characters from 256 on.
        letters = [chr(b if b in shown else next(spare)) for b in range(256)]
        self.inner = [self.vocabulary[x] for x in letters]
        self.last = [self.vocabulary[x + self.end] for x in letters]

    def index(self, places: dict[int, list[np.ndarray]], active: list[int], at: np.ndarray, right: np.ndarray, tokens: np.ndarray):
        """File the places `at` under the rank of the pair that each begins."""
        pairs = tokens[at] << 32 | tokens[right]
        found = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        known = self.keys[found] == pairs
        at, ranks = at[known], self.rank_of[found[known]]
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(at)]):
            if rank not in places:
                places[rank] = []
                heapq.heappush(active, rank)
            places[rank].append(at[a:b])

    def encode(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word (of one letter or more)."""
        inner, last = self.inner, self.last
        listed = [PART]
        for word in words:
            data = word.encode()
            listed += [inner[b] for b in data[:-1]]
            listed += last[data[-1]], PART
        tokens = np.array(listed, np.int64)
        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []
        begins = np.flatnonzero(tokens[:-1] != PART)
        self.index(places, active, begins, begins + 1, tokens)
        while active:
            rank = heapq.heappop(active)
            first, second, merged = self.rules[rank]
            at = np.unique(np.concatenate(places.pop(rank)))
            at = at[(tokens[at] == first) & (tokens[after[at]] == second)]
            if first == second:  # in a run of one token, every other pair from the left
                run = np.cumsum(np.concatenate([[0], after[at[:-1]] != at[1:]]))
                at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            gone = after[at]
            tokens[at], tokens[gone] = merged, GONE
            after[at] = after[gone]
            before[after[at]] = at
            self.index(places, active, np.concatenate([at, before[at]]), np.concatenate([after[at], at]), tokens)
        tokens = tokens[tokens != GONE]
        ends = np.flatnonzero(tokens == PART).tolist()
        tokens = tokens.tolist()
        return [tokens[a + 1 : b] for a, b in zip(ends, ends[1:])]


class TextSplitter:
    """Normalises texts and cuts them into words and special tokens."""

    def __init__(self, definition: str):
        from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

        settings = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        splitter = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # White space is spelled out: \s differs between pattern libraries for four control characters.
        self.words = regex.compile(splitter.replace(r"\s", r"\t-\r \x85\xA0"))
        self.normalizer = Tokenizer.from_str(definition).normalizer or normalizers.Sequence([])
        self.splitter = pre_tokenizers.Split(Regex(splitter), "removed", invert=True)

    def pieces(self, text: str) -> list[str]:
        """Parts of the text that never share a word: between white space if its
        normal form is simple, else words; special tokens as they stand."""
        if any(token in text for token in self.special):
            return [w for part in self.parts.split(text) for w in ([part] if part in self.special else self.pieces(part))]
        if SIMPLE.fullmatch(text):
            return text.lower().split()
        return [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def words_of(self, piece: str) -> list[str]:
        return self.words.findall(piece) if SIMPLE.fullmatch(piece) else [piece]


def read_definition(path: str | None = None) -> str:
    """The tokenizer file's text; by default the word-level BPE in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class Codec:
    """Encodes and decodes texts, remembering the pieces seen in this process."""

    def __init__(self, definition: str, most: int):
        self.splitter, self.encoder, self.most = TextSplitter(definition), PairEncoder(json.loads(definition)), most
        self.forget()

    def forget(self):
        self.ids = {token: str(i) for token, i in self.splitter.special.items()}
        self.decoded = {token: token for token in self.ids}

    def learn(self, pieces: set[str]):
        """Encode the new pieces of a batch together, each different word once."""
        split = {piece: self.splitter.words_of(piece) for piece in pieces}
        words = list({word for words in split.values() for word in words})
        found = {
            word: (" ".join(map(str, ids)), " ".join([self.encoder.tokens[i] for i in ids]))
            for word, ids in zip(words, self.encoder.encode(words))
        }
        for piece, words in split.items():
            self.ids[piece] = " ".join([found[w][0] for w in words])
            self.decoded[piece] = " ".join([found[w][1] for w in words])

    def __call__(self, texts: list[str | None]) -> tuple[list[int], list[str], list[str]]:
        if len(self.ids) > self.most:
            self.forget()
        split = [self.splitter.pieces(t or "") for t in texts]
        self.learn({p for pieces in split for p in filterfalse(self.ids.__contains__, pieces)})
        ids = [" ".join(map(self.ids.__getitem__, pieces)) for pieces in split]
        decoded = [" ".join(map(self.decoded.__getitem__, pieces)) for pieces in split]
        return [x.count(" ") + 1 if x else 0 for x in ids], ids, decoded


@lru_cache(maxsize=1)
def codec_of(definition: str, most: int) -> Codec:
    return Codec(definition, most)


def encoded(docs: DataFrame, definition: str, known_pieces: int = 250_000) -> DataFrame:
    """doc_id, n_tokens, ids (decimal, space-joined) and decoded text of each document.

    `definition` is the text of a tokenizer file.  Each worker remembers the
    encoding of about `known_pieces` pieces of text.  Null counts as an empty
    text, which has no tokens and decodes to an empty text; repeated rows
    give repeated results."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    columns = {"n_tokens": "long", "ids": "string", "decoded": "string"}
    return per_text(docs, lambda: codec_of(shared.value, known_pieces), columns, rows=2000)
