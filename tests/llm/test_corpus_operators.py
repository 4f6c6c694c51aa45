"""Each corpus operator against a brute-force version, on rows made up here."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import pytest

from wasteflow.llm import bpe, decontamination, language, licenses, line_runs, simhash, surrogates, token_counts, toxicity, winnowing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, first=0):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts, first)], SCHEMA)


def rows_by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def roots(nodes, close):
    """Smallest member of each node's component."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if close(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_piece_counts_equal_greedy_matching(spark):
    rng = random.Random(1)
    pieces = {"".join(rng.choice("abc▁") for _ in range(rng.randrange(1, 6))) for _ in range(40)} - set("c")
    texts = [" ".join("".join(rng.choice("abcé") for _ in range(rng.randrange(1, 15))) for _ in range(5)) for _ in range(50)]

    def greedy(word):
        n = 0
        while word:
            size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
            n += 1 if size else len(word[0].encode())
            word = word[max(size, 1):]
        return n

    found = rows_by_id(token_counts.token_counts(table(spark, texts), tuple(pieces)))
    assert [found[i]["n_tokens"] for i in range(50)] == [sum(greedy("▁" + w) for w in t.split()) for t in texts]


@pytest.mark.parametrize("crowd", [1, 1000])
def test_fingerprint_links_reach_every_close_fingerprint(spark, crowd):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(60):
        near = rng.choice(sorted(prints))
        for _ in range(rng.randrange(1, 4)):
            near ^= 1 << rng.randrange(64)
        prints.add(near)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    close = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2
    links = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), crowd)
    assert all(close(r["a"], r["b"]) for r in links.collect())
    found = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    assert {p: found.get(p, p) for p in signed} == roots(signed, close)


def test_near_duplicates_share_the_smallest_id(spark):
    long = " ".join(f"word{i}" for i in range(400))
    got = rows_by_id(simhash.near_duplicates(table(spark, [long, "other text of some words", long.upper(), None, "  ", long + " more"], 10)))
    assert [got[i]["component_id"] for i in (10, 11, 12, 13, 14)] == [10, 11, 10, 13, 13]
    assert got[13]["fingerprint"] == "0" * 16


def test_line_runs_lose_later_copies(spark):
    rng = random.Random(3)
    texts = ["\n".join(rng.choice(["a b", "c d e", "f", "", "g h", "i"]) for _ in range(rng.randrange(1, 14))) for _ in range(40)]
    texts += texts[:3] + ["x\nx\nx\nx\nx"]
    docs = table(spark, texts)
    got = {r["doc_id"]: {i for run in r["removed_runs"] or [] for i in range(run["first"], run["last"] + 1)}
           for r in line_runs.without_repeats(docs, min_words=4).collect()}
    first, expected = {}, defaultdict(set)
    for d, lines in enumerate(t.split("\n") for t in texts):
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(lines[i:j])
                if sum(len(x.split()) for x in run) >= 4 and first.setdefault(run, (d, i)) != (d, i):
                    expected[d] |= set(range(i, j))
    assert got == {d: expected[d] for d in range(len(texts))}


def test_line_runs_are_cut_in_rows_without_doc_id(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(None, f"a\n{passage}"), (None, f"b\n{passage}\n{passage}"), (3, f"c\n{passage}")], "doc_id long, text string")
    assert {r["text"] for r in line_runs.without_repeats(docs).collect()} == {"a", "b", f"c\n{passage}"}


def test_license_names_equal_a_search_word_by_word(spark):
    rng = random.Random(4)
    words = ["MIT", "license", "Apache", "cc", "by", "gnu", "general", "public", "é", "x"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(60)) for _ in range(60)]
    texts += ["", None, "(MIT License)", "Licensed under the new Apache License, Version 2.0."]
    got = rows_by_id(licenses.licenses(table(spark, texts)))
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = sorted((j, label) for phrase, label in licenses.PHRASES.items() for j in range(len(found))
                    if found[j : j + len(phrase.split())] == phrase.split())
        r = got[i]
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (len(found), len(at), ",".join(sorted({x for _, x in at})))
        assert (r["first_word"], r["last_word"]) == ((at[0][0], at[-1][0]) if at else (None, None))
    assert got[len(texts) - 1]["labels"] == "apache,apache-2.0"


def test_surrogates_keep_format_identity_and_difference(spark):
    # Invented persons, addresses and numbers.
    texts = [
        "Write to Ann.Lee7@mail.example.com or +1 (974) 555-3436. Mrs. Ann Lee and Mr. Lee agreed.",
        "ann.lee7@mail.example.com, 4245 1005 8116 9930 and 4245100581169930 at 10.20.30.40",
        "Г-жа Анна Петрова", "nothing here", None,
    ] + [f"Mr. {a}{b}o" for a in "BCDFGHJKLM" for b in "aeiou"]
    got = {i: r["text"] for i, r in rows_by_id(surrogates.pseudonymized(table(spark, texts), "k")).items()}
    mail = re.match(r"Write to (\w+\.\w+\d@\w+\.\w+\.com) or \+\d+ \(\d{3}\) \d{3}-\d{4}\. Mrs\. (\w+lia) (\w+rd) and Mr\. (\w+rd) agreed\.", got[0])
    assert mail and mail[3] == mail[4] and "Lee" not in got[0] and "3436" not in got[0]
    card = re.match(r"(\S+), (\d{4} \d{4} \d{4} \d{4}) and (\d{16}) at \d+\.\d+\.\d+\.\d+$", got[1])
    assert card[1] == mail[1].lower() and card[2].replace(" ", "") == card[3] != "4245100581169930"
    assert re.match(r"Г-жа [А-я]+лия [А-я]+ко$", got[2]) and got[2] != texts[2]
    assert got[3] == "nothing here" and got[4] is None
    assert len({got[i] for i in range(5, len(texts))}) == 50
    assert got[0] != rows_by_id(surrogates.pseudonymized(table(spark, texts), "other"))[0]["text"]


def test_surrogates_leave_no_part_of_tokens_and_neighbours(spark):
    # Invented tokens, addresses and numbers.
    token, phone = "0123456789abcdef" * 2, "+1 (826) 555-4081"
    after = ["190.137.223.204", "4245 1005 8116 9930", "123-45-6789", "19" + token, "77ann@mail.example.com"]
    texts = [f"{token} {token.upper()} {token.capitalize()[:-1]}F", *(f"{phone} {x}" for x in after), f"{phone}.5 times", "+7 495 123-45-6789"]
    got = rows_by_id(surrogates.pseudonymized(table(spark, texts), "k"))
    lower, upper, mixed = got[0]["text"].split(" ")
    assert re.fullmatch("[0-9a-f]{32}", lower) and lower != token and upper == lower.upper() and mixed.lower() == lower
    assert [got[i]["n_entities"] for i in range(len(texts))] == [3] + [2] * len(after) + [1, 1]
    for i, x in enumerate(after, 1):
        made = re.fullmatch(r"\+\d \(\d{3}\) \d{3}-\d{4} (.+)", got[i]["text"])
        assert made and made[1] != x and not made[1].endswith(x[-8:-4])
    assert re.fullmatch(r"\+\d \(\d{3}\) \d{3}-\d{4}\.5 times", got[6]["text"]) and "4081" not in got[6]["text"]


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang").collect()
    held = [r for r in docs if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    rest = spark.createDataFrame([r for r in docs if r not in held], "doc_id long, text string, lang string")
    known = language.samples(rest)
    got = rows_by_id(language.languages(spark.createDataFrame(held, "doc_id long, text string, lang string"), known))
    assert sum(got[r["doc_id"]]["lang_pred"] == r["lang"] for r in held) > 0.97 * len(held)
    odd = rows_by_id(language.languages(table(spark, [None, "", "12 !"]), known))
    assert {(r["lang_pred"], r["score"]) for r in odd.values()} == {("und", 0.0)}


def test_languages_with_thousands_of_letters_are_told_apart(spark):
    rng = random.Random(13)
    # Made-up languages of 3000 signs each, of which texts in one language share phrases.
    phrases = {lang: ["".join(chr(rng.randrange(first, first + 3000)) for _ in range(4)) for _ in range(1500)] for lang, first in (("aa", 0x4E00), ("bb", 0x6000), ("cc", 0x4E00))}
    write = lambda lang: "".join(rng.choices(phrases[lang], k=200))
    known = spark.createDataFrame([(i, write(lang), lang) for i, lang in enumerate(list(phrases) * 40)], "doc_id long, text string, lang string")
    asked = list(phrases) * 10
    got = rows_by_id(language.languages(table(spark, [write(lang) for lang in asked]), language.samples(known)))
    assert [got[i]["lang_pred"] for i in range(len(asked))] == asked and min(r["score"] for r in got.values()) > 0


def test_a_long_text_takes_no_others_share():
    assert language.equal_shares([10, 50_000, 400, 7_000, 0], 1_000) == [10, 330, 330, 330, 0]
    assert language.equal_shares([5, 6], 100) == [5, 6] and language.equal_shares([], 100) == []


def test_suffix_automaton_counts_longest_phrases():
    rng = random.Random(5)
    for _ in range(30):
        sample, text = ("".join(rng.choice("abc") for _ in range(n)) for n in (20, 50))
        count, at = 0, 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at : end + 1] in sample:
                end += 1
            count, at = count + 1, end
        parser = language.CrossParser((("l", sample),))
        codes = parser.read(text)[None, :]
        assert parser.phrases(codes, parser.tables[0])[0] == count


def test_winnowing_selects_rightmost_minimum_of_each_window():
    rng = random.Random(6)
    for _ in range(200):
        text = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 60)))
        k, window = rng.choice([1, 3, 5, 24]), rng.choice([1, 2, 5, 8])
        size = min(k, len(text))
        hashes = [int(winnowing.winnow(text[i : i + size], size, 1)[0][0]) for i in range(len(text) - size + 1)]
        wide = min(window, len(hashes))
        picked = {max(j for j in range(i, i + wide) if hashes[j] == min(hashes[i : i + wide])) for i in range(len(hashes) - wide + 1)}
        found, places = winnowing.winnow(text, k, window)
        assert dict(zip(places.tolist(), found.tolist())) == {j: hashes[j] for j in picked}


def test_fingerprints_tell_where_texts_share_a_passage(spark):
    rng = random.Random(7)
    write = lambda n: "".join(rng.choice("abcdé𝄞 ") for _ in range(n))
    passage = write(55)
    texts = [write(100) + passage + write(30), write(7) + passage, write(200), None, "", "ab"]
    got = rows_by_id(winnowing.fingerprints(table(spark, texts)))
    at = [dict(zip(got[i]["hashes"], got[i]["positions"])) for i in range(6)]
    assert {at[0][h] - at[1][h] for h in at[0].keys() & at[1].keys()} == {93}
    assert not at[0].keys() & at[2].keys() and [len(x) for x in at[3:]] == [0, 0, 1]
    pairs = spark.createDataFrame([(1, texts[0], texts[0], texts[1]), (2, None, "", "ab")], "n int, a string, b string, c string")
    found = {r["n"]: r for r in winnowing.compared(pairs, ["a", "b", "c"]).collect()}
    assert found[1]["a_fingerprint"] == found[1]["b_fingerprint"] != found[1]["c_fingerprint"]
    shared = len(at[0].keys() & at[1].keys())
    assert (found[1]["b_likeness"], found[1]["c_likeness"]) == (1.0, shared / (len(at[0]) + len(at[1]) - shared))
    assert (found[2]["b_likeness"], found[2]["c_likeness"]) == (1.0, 0.0)


def test_token_ids_equal_the_tokenizer_library(spark, sf0001):
    from tokenizers import Tokenizer

    rng = random.Random(8)
    texts = [r["text"] for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()]
    texts += ["", None, "I'll DON'T aaaaaaa <|endoftext|>x", "ΟΔΟΣ a\x85b\x1cc İı ﬁ é 日本 ẞ"]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(1, 0x3000)])) for _ in range(50)) for _ in range(200)]
    definition = bpe.read_definition()
    library = Tokenizer.from_str(definition)
    got = rows_by_id(bpe.encoded(table(spark, texts), definition, known_pieces=100))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i]["n_tokens"], got[i]["ids"]) == (len(ids), " ".join(map(str, ids)))
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("block_chars", [100, 8_000_000])
def test_benchmark_items_are_found_by_containment(spark, block_chars):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    items = [[word() for _ in range(rng.randrange(2, 60))] for _ in range(28)] + [[word()], [word(), word(), word()]]
    texts = []
    for _ in range(80):
        words = [word() for _ in range(300)]
        passage = list(rng.choice(items))
        for _ in range(rng.randrange(3)):
            passage[rng.randrange(len(passage))] = word()
        words[50:50] = passage
        texts.append(" ".join(words))
    shingles = lambda words, item: set(zip(*(words[i:] for i in range(min(5, len(item))))))
    expected = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items)
                if len(shingles(item, item) & shingles(t.split(), item)) >= 0.8 * len(shingles(item, item))}
    assert any(len(items[i]) < 5 for _, i in expected)
    asked = spark.createDataFrame([(i, " ".join(w).title() + ".") for i, w in enumerate(items)] + [(99, None)], "item_id long, text string")
    got = decontamination.benchmark_matches(table(spark, texts + [None]), asked, block_chars=block_chars)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == expected and len(expected) > 20


def test_severity_of_held_out_documents(spark):
    # Made-up texts: neutral words, with made-up insults in the toxic ones.
    rng = random.Random(10)
    plain, rude = [f"w{i}" for i in range(300)], ["grumbo", "snark", "blegh", "oaf"]
    texts, toxic = [], []
    for i in range(600):
        bad = rng.choice([1, 2, 4, 9]) if i % 4 == 0 else 0
        words = rng.choices(plain, k=80) + rng.choices(rude, k=bad)
        rng.shuffle(words)
        texts.append(" ".join(words))
        toxic.append(bad)
    texts[0] = "w1 " * 30_000 + texts[0]  # a word is learnt wherever it stands in a text
    docs = table(spark, texts)
    model = toxicity.train(docs.where("doc_id < 400"), spark.createDataFrame([(i, int(b > 0)) for i, b in enumerate(toxic)], "doc_id long, toxic int"))
    got = rows_by_id(toxicity.severities(docs.where("doc_id >= 400"), model))
    assert sum(r["toxic"] == (toxic[i] > 0) for i, r in got.items()) >= 196
    mean = lambda bad: sum(r["severity"] for i, r in got.items() if toxic[i] == bad) / toxic[400:].count(bad)
    assert mean(0) < mean(1) < mean(4) < mean(9) and list(model.thresholds) == sorted(model.thresholds)


def test_toxic_roots_are_found_in_new_words(spark):
    # Made-up insults with endings that no labelled text has.
    rng = random.Random(14)
    text = lambda ending: " ".join(rng.choices([f"w{i}" for i in range(300)], k=80) + ([f"grumbo{ending}"] * 3 if ending else []))
    known = table(spark, [text(rng.choice("abcdef") if i % 2 else "") for i in range(200)])
    model = toxicity.train(known, known.selectExpr("doc_id", "int(doc_id % 2) AS toxic"))
    assert model.severity(text("xyz")) > 0.5 > model.severity(text(""))


#: Entities of each kind, made up for the test, and what a surrogate of theirs looks like.
ENTITIES = {
    "account": (
        ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "FR1420041010050500013M02606", "NO93 8601 1117 947"],
        r"(?:DE|GB|FR|NO)\d\d[ A-Z0-9]+",
    ),
    "address": (["2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334", "fe80::1"], r"(?:[0-9A-Fa-f]{1,4}::?)+[0-9A-Fa-f]{1,4}"),
    "phone": (["(415) 555-0132", "415-555-0132", "415.555.0132", "030 12345678", "0171/1234567", "06 12 34 56 78"], r"[\d(). /-]+"),
    "person": (
        ["Dr. Paul Meyer", "Prof. Dr. Ada Bell", "Herr Dr. Emil Braun", "Name: Joan Ward", "my name is Tom Reed", "Меня зовут Анна Петрова"],
        r"(?:Dr\.|Prof\. Dr\.|Herr Dr\.|Name:|my name is|Меня зовут) \w+ \w+",
    ),
}


@pytest.mark.parametrize("kind", ENTITIES)
def test_surrogates_of_each_kind(spark, kind):
    real, form = ENTITIES[kind]
    texts = [f"It says {x}, and then {x}. +1 (826) 555-4081 {x}" for x in real]
    for i, r in rows_by_id(surrogates.pseudonymized(table(spark, texts), "k")).items():
        made = re.fullmatch(rf"It says ({form}), and then ({form})\. \+\d \(\d{{3}}\) \d{{3}}-\d{{4}} ({form})", r["text"])
        assert made and made[1] == made[2] == made[3] != real[i] and r["n_entities"] == 4, (real[i], r)
        assert kind == "person" or re.sub("[0-9A-Za-z]", "x", made[1]) == re.sub("[0-9A-Za-z]", "x", real[i])


def test_surrogates_leave_other_numbers_and_names(spark):
    texts = ["At 12:30:45 std::add of 3::x, part AB12 and ROOM 1234, in 2020-2024, 555-0132, 1.234.567, The Red House", "00:1a:2b:3c:4d:5e"]
    assert [r["text"] for r in surrogates.pseudonymized(table(spark, texts), "k").orderBy("doc_id").collect()] == texts


def test_surrogates_settle_where_real_entities_fill_their_format(spark):
    # All addresses of the form x@y.co, made up here.
    letters = "abcdefghijklmnopqrstuvwxyz"
    real = [f"{a}@{b}.co" for a in letters for b in letters]
    got = rows_by_id(surrogates.pseudonymized(table(spark, [" ".join(real), real[0]]), "k"))
    made = got[0]["text"].split(" ")
    assert len(set(made)) == len(real) and not set(made) & set(real) and got[1]["text"] == made[0]
    assert all(re.fullmatch(r"[a-z0-9]+@[a-z]\.co", m) for m in made)


def test_license_notices_need_their_words_together(spark):
    license_text = " ".join(f"clause{i} of the license" for i in range(300))
    notice = "subject to the terms of the mozilla public license"
    spread = " ".join(f"{a} {b} x y" for a, b in zip(notice.split(), notice.split()[1:]))
    reverse = "public license mozilla public the mozilla of the terms of the terms to the subject to"
    texts = [notice, notice.replace("terms", "new terms"), spread, reverse, "Preface. " + license_text.replace("clause7 ", "clause7 bis "), license_text[:2000]]
    spans = licenses.license_spans(table(spark, texts), {}, {notice: "mpl", license_text: "whole"})
    assert sorted((r["doc_id"], r["label"]) for r in spans.collect()) == [(0, "mpl"), (1, "mpl"), (4, "whole")]


def test_line_runs_are_cut_again_in_their_own_output(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    once = line_runs.without_repeats(table(spark, [f"a\n{passage}", f"b\n{passage}"]))
    twice = line_runs.without_repeats(once)
    assert twice.columns == once.columns and {r["text"] for r in twice.collect()} == {f"a\n{passage}", "b"}


OPERATORS = {
    "piece_counts": lambda s, d: token_counts.token_counts(d, ("▁a", "b")),
    "near_duplicates": lambda s, d: simhash.near_duplicates(d),
    "surrogates": lambda s, d: surrogates.pseudonymized(d, "k"),
    "line_runs": lambda s, d: line_runs.without_repeats(d),
    "languages": lambda s, d: language.languages(d, language.samples(d)),
    "licenses": lambda s, d: licenses.licenses(d),
    "fingerprints": lambda s, d: winnowing.fingerprints(d),
    "tokens": lambda s, d: bpe.encoded(d, bpe.read_definition()),
    "leaks": lambda s, d: decontamination.decontaminate(d, d.selectExpr("doc_id AS item_id", "text").limit(0)),
    "toxicity": lambda s, d: toxicity.severities(d, toxicity.train(d, d.selectExpr("doc_id", "1 AS toxic"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_get_one_result_each(spark, name):
    clash = "text string, doc_id long, lang string, version string, line int, part int, fingerprint string, key string, item_id int, rank int"
    words = "one two three four five six " * 20
    rows = [(t, i, lang, "v", 1, 2, "f", None, 3, 4) for t, i, lang in [
        (None, 1, None), ("", 2, "en"), ("\n\n \n", 3, "en"), (words, 4, "en"), (words, 4, "en"), (words, 5, None), ("x" * 300_000, 6, "de"), ("a@b.example.com", None, "en")]]
    got = OPERATORS[name](spark, spark.createDataFrame(rows, clash)).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(r[1]) for r in rows)
    assert OPERATORS[name](spark, spark.createDataFrame([], clash)).count() == 0
