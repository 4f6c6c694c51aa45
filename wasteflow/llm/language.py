"""Language of a text by cross-parsing it with labelled text of each language."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.llm.corpus import per_text

UNKNOWN = "und"
#: Texts are parsed in stretches of this many characters, many at a time.
STRETCH = 256
#: Symbol codes: after the end of a text, white space and punctuation, letters that no sample holds.
PAD, GAP, RARE = 0, 1, 2
#: The most common letters have a symbol each.  Any other one is two symbols: one of LEADS, then any.
SINGLE, LEADS = 180, 60


def automaton(codes: list[int], symbols: int) -> np.ndarray:
    """Suffix automaton of a sample as a table [state, symbol] -> state, or -1.

    Exactly the substrings of the sample lead from state 0 to another state."""
    steps, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in steps[at]:
            steps[at][c] = new
            at = link[at]
        if at >= 0:
            to = steps[at][c]
            if length[to] != length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and steps[at].get(c) == to:
                    steps[at][c] = copy
                    at = link[at]
                link[to] = copy
                to = copy
            link[new] = to
        last = new
    table = np.full((len(steps), symbols), -1, np.int32)
    for state, following in enumerate(steps):
        table[state, list(following)] = list(following.values())
    table[:, PAD] = 0
    return table


class CrossParser:
    """Counts, for each language, the phrases that a text falls into when each
    phrase is the longest one found in that language's sample."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        letters = Counter(ch for _, text in samples for ch in text.lower() if ch.isalpha())
        ranked = [ch for ch, _ in letters.most_common()]
        symbols = RARE + 1 + min(SINGLE, len(ranked))
        self.known = {ch: i for i, ch in enumerate(ranked[:SINGLE], start=RARE + 1)}
        pairs = [(lead << 8) + then for lead in range(symbols, symbols + LEADS) for then in range(RARE + 1, symbols)]
        self.known |= dict(zip(ranked[SINGLE:], pairs))
        self.symbols = symbols + (LEADS if len(ranked) > SINGLE else 0)
        self.codes = np.full(0x110000, GAP, np.uint16)
        self.coded = np.zeros(0x110000, bool)
        self.coded[:128] = True
        self.codes[[c for c in range(128) if chr(c).isalpha()]] = RARE
        for ch, code in self.known.items():
            for form in {ch, ch.upper()}:
                if len(form) == 1:
                    self.codes[ord(form)], self.coded[ord(form)] = code, True
        self.languages = [lang for lang, _ in samples]
        self.tables = [automaton(self.read(text).tolist(), self.symbols).ravel() for _, text in samples]

    def read(self, text: str) -> np.ndarray:
        """Symbols of the characters; a row of gaps counts as one."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        for point in np.unique(points[~self.coded[points]]).tolist():
            self.coded[point] = True
            self.codes[point] = RARE if chr(point).isalpha() else GAP
        codes = self.codes[points]
        codes = codes[np.concatenate([codes[:1] > 0, (codes[1:] != GAP) | (codes[:-1] != GAP)])]
        lead = codes >> 8
        if not lead.any():
            return codes.astype(np.uint8)
        both = np.stack([lead, codes & 0xFF], axis=1).ravel()
        return both[both != PAD].astype(np.uint8)

    def phrases(self, stretches: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Number of phrases in each row of codes."""
        state = np.zeros(len(stretches), np.int32)
        count = np.ones(len(stretches), np.int64)
        for symbol in np.ascontiguousarray(stretches.T):
            after = table[state * self.symbols + symbol]
            ended = np.flatnonzero(after < 0)
            count[ended] += 1
            after[ended] = np.maximum(table[symbol[ended]], 0)
            state = after
        return count

    def __call__(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language that needs the fewest phrases a character, and how far
        ahead it is of the next one (0 to 1), for each text."""
        read = [self.read(t or "") for t in texts]
        rows = np.array([-(-len(r) // STRETCH) for r in read])
        stretches = np.zeros((rows.sum(), STRETCH), np.uint8)
        flat, at = stretches.ravel(), 0
        for r, n in zip(read, rows.tolist()):
            flat[at : at + len(r)] = r
            at += n * STRETCH
        starts = np.concatenate([[0], np.cumsum(rows)])
        totals = np.array([np.diff(np.concatenate([[0], np.cumsum(self.phrases(stretches, t))])[starts]) for t in self.tables])
        lettered = np.array([bool((r >= RARE).any()) for r in read], bool)
        if not len(self.tables):
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        rates = totals / np.maximum([len(r) for r in read], 1)
        ranked = np.sort(rates, axis=0)
        ahead = 1 - ranked[0] / np.maximum(ranked[1], 1e-12) if len(rates) > 1 else np.ones(len(texts))
        best = rates.argmin(axis=0)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], np.where(lettered, ahead, 0.0)


@lru_cache(maxsize=1)
def parser_of(known: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(known)


def equal_shares(lengths: list[int], total: int) -> list[int]:
    """How much of each text to take for `total` characters: the same of all, or all of a shorter one."""
    taken = [0] * len(lengths)
    for done, i in enumerate(sorted(range(len(lengths)), key=lengths.__getitem__)):
        taken[i] = min(lengths[i], (total - sum(taken)) // (len(lengths) - done))
    return taken


def samples(labelled: DataFrame, chars: int = 30_000, texts: int = 50) -> tuple[tuple[str, str], ...]:
    """Up to `chars` characters of text for each language, in equal shares from
    the `texts` documents of the smallest hashes of doc_id; (lang, text) in order of lang."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # Each task passes on its first rows of a language only; the ids are `texts` for each language.
    ids = labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts).select("doc_id", "lang").distinct()
    rows = labelled.join(F.broadcast(ids), ["doc_id", "lang"]).select("lang", "doc_id", F.left("text", F.lit(chars)).alias("text"))
    chosen = defaultdict(list)
    for lang, _, text in sorted(tuple(r) for r in rows.collect()):
        chosen[lang].append(text)
    return tuple((lang, " ".join(t[:n] for t, n in zip(found, equal_shares([len(t) for t in found], chars)))) for lang, found in chosen.items())


def languages(docs: DataFrame, known: tuple[tuple[str, str], ...]) -> DataFrame:
    """doc_id, lang_pred and score of each document, from its text alone.

    lang_pred is `und` with score 0 where the text is null or has no letter.
    Equally good languages go to the first in order; repeated rows give
    repeated results."""
    shared = docs.sparkSession.sparkContext.broadcast(known)
    return per_text(docs, lambda: parser_of(shared.value), {"lang_pred": "string", "score": "double"})
