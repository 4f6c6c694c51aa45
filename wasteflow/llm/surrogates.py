"""Personal data in texts, replaced by keyed surrogates of the same kind and format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wasteflow.plans.context import ensure_checkpoint_dir

#: Words that announce a person's name, by the person's gender (n: not told).
TITLES = {
    "m": ["Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Г-н", "Господин"],
    "f": ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "Г-жа", "Госпожа"],
    "n": [
        "Dr", "Prof", "Doctor", "Professor", "Docteur", "Doktor", "Dra", "Доктор", "Профессор",
        "Name:", "Nom:", "Nombre:", "Имя:", "[Mm]y name is", "[Mm]ein Name ist", "[Jj]e m'appelle", "[Mm]e llamo", "[Мм]еня зовут",
    ],
}
TITLE = r"(?:(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.? )+"
HEX = "[0-9A-Fa-f]{1,4}"
#: Network addresses of eight groups, or with a gap after a first group that holds a digit.
LONG_ADDRESS = (
    rf"(?:(?:{HEX}:){{7}}{HEX}|(?=[A-Fa-f]*\d)[0-9A-Fa-f]{{3,4}}(?::{HEX}){{0,5}}::(?:{HEX}(?::{HEX}){{0,5}})?)"
    r"(?![\p{L}\p{N}]|:[0-9A-Fa-f])"
)
#: Entities that can begin with a digit but are no part of a phone number, and numbers that look like one.
MIXED = (
    r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"  # mail address
    r"|[0-9A-Fa-f]{32,128}+(?![\p{L}\p{N}])"  # access token
    r"|\d{1,3}+(?:\.\d{1,3}+){3}(?![\p{L}\p{N}])"  # network address
    rf"|{LONG_ADDRESS}"
)
INSURANCE = r"\d{3}-\d{2}-\d{4}(?!\d)"
#: Bank account: country, check digits and groups of four, of which the last can be shorter.
ACCOUNT = (
    r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,27}+(?![\p{L}\p{N}])"
    r"| [A-Z0-9]{4}(?: (?=[A-Z ]{0,7}\d)[A-Z0-9]{4}){1,6}(?: (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?(?![\p{L}\p{N}]))"
)
#: Phone numbers without a country code: area code in brackets, 3-3-4 digits, or a leading zero.
LOCAL_PHONE = (
    r"(?:\(\d{2,5}\) ?\d{3,5}[ -]?\d{3,4}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}"
    r"|0\d{1,4}[ /-]\d{5,8}|0\d(?: \d{2}){4})(?!\d|[.-]\d)"
)
CARDS_AHEAD = r"(?:(?:[ -]\d{4}){4})+(?!\d|[ -]\d{4}(?!\d))"


def _phone(ahead: str) -> str:
    """A phone number that ends before `ahead`, whose first digits could else pass for its last ones."""
    return rf"\+\d{{1,3}}+[ -]?(?:\(\d{{1,4}}\)|\d{{1,4}})(?:(?!{ahead})[ -]?\d{{2,4}}){{2,4}}(?!\d)"


ENTITY = (
    rf"(?<![\p{{L}}\p{{N}}])(?:{MIXED}"
    r"|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}(?!\d)|\d{13,19}+(?![\p{L}\p{N}])"  # card number
    rf"|{INSURANCE}|{ACCOUNT}"
    # What is no phone number without digits that look like another number has them as its own.
    rf"|{_phone(rf'[ -](?:{MIXED}|{INSURANCE}|{LOCAL_PHONE})|{CARDS_AHEAD}')}|{_phone(rf'[ -](?:{MIXED})')}|{LOCAL_PHONE}"
    rf"|{TITLE}\p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?"  # person
    r")"
)
#: Syllables of made-up names, by script, and what given names (m, f, u: gender not told) and family names (n) end in.
SYLLABLES = {
    "latin": ["ba", "be", "do", "fa", "ga", "ha", "jo", "ka", "le", "li", "ma", "mi", "ne", "ro", "sa", "ve"],
    "cyrillic": ["ба", "ве", "га", "до", "жа", "зи", "ка", "ле", "ма", "ми", "не", "по", "ро", "са", "та", "фе"],
}
ENDINGS = {"latin": {"m": "n", "f": "lia", "u": "ris", "n": "rd"}, "cyrillic": {"m": "н", "f": "лия", "u": "ша", "n": "ко"}}


#: Draws of the same length for an entity, before they get longer.
PATIENCE = 8


def entities(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def kind_of(value: Column) -> Column:
    """mail, person, ip, address (a long network address), token, account or number."""
    return (
        F.when(value.contains("@"), "mail").when(value.rlike(rf"\A{TITLE}"), "person")
        .when(value.rlike(r"\A\d+\.\d+\.\d+\.\d+\z"), "ip").when(value.contains(":"), "address")
        .when(value.rlike(r"\A(?=.*[A-Fa-f])[0-9A-Fa-f]{32,}\z"), "token").when(value.rlike(r"\A[A-Z]"), "account").otherwise("number")
    )


def _names(value: Column) -> Column:
    return F.split(F.regexp_replace(value, rf"\A{TITLE}", ""), " ")


def _name_key(value: Column, name: Column, last: Column) -> Column:
    """A name's key tells its script, its gender if it is a given name, and the name."""
    told = lambda gender: value.rlike(r"\A(?:" + "|".join(TITLES[gender]) + r")\.? ")
    script = F.when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    return F.concat_ws(":", F.lit("person"), script, F.when(last, "n").when(told("f"), "f").when(told("m"), "m").otherwise("u"), F.lower(name))


def keys(value: Column) -> Column:
    """What an entity's spellings have in common: `kind:content`, one for each name of a person."""
    kind = kind_of(value)
    content = (
        F.when(kind.isin("number", "account"), F.lower(F.regexp_replace(value, "[^0-9A-Za-z]", "")))
        .when(kind == "address", F.translate(F.lower(value), ":", "-")).otherwise(F.lower(value))
    )
    names = _names(value)
    return F.when(kind == "person", F.transform(names, lambda n, i: _name_key(value, n, i == F.size(names) - 1))).otherwise(
        F.array(F.concat_ws(":", kind, content))
    )


def surrogate(key: Column, attempt: Column, secret: str) -> Column:
    """Made-up content for an entity key, drawn from a keyed hash."""
    stream = F.concat(*[F.sha2(F.concat_ws("|", F.lit(secret), F.lit(n), attempt, key), 256) for n in "0123"])
    kind, content = F.substring_index(key, ":", 1), F.regexp_replace(key, r"\A[^:]*:", "")
    draw = lambda i: F.conv(F.substr(stream, 2 * (i % 128) + 1, F.lit(2)), 16, 10).cast("int")
    letters = F.filter(F.split(content, ""), lambda c: c != "")
    # The last part of a mail domain stays, so the address still looks like one.
    fixed = F.when(kind == "mail", F.length(F.substring_index(content, ".", -1))).otherwise(0)
    like = lambda c, i: (
        F.when((i >= F.size(letters) - fixed) | ((kind == "account") & (i < 2)), c)  # an account keeps its country
        .when(kind.isin("token", "address") & (c != "-"), F.substr(stream, i % 256 + 1, F.lit(1)))
        .when(c.rlike(r"\d"), (draw(i) % 10).cast("string"))
        .when(c.rlike("[a-z]"), F.char(draw(i) % 26 + 97)).otherwise(c)
    )
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (draw(i) % 254 + 1).cast("string")), ".")
    script, gender = F.split_part(key, F.lit(":"), F.lit(2)), F.split_part(key, F.lit(":"), F.lit(3))
    pick = lambda table: reduce(lambda made, s: made.when(script == s, table(s)), SYLLABLES, F.when(F.lit(False), table("latin")))
    syllables = pick(lambda s: F.array(*map(F.lit, SYLLABLES[s])))
    ending = pick(lambda s: reduce(lambda made, g: made.when(gender == g, ENDINGS[s][g]), "mfun", F.when(F.lit(False), "")))
    # Names get longer with each attempt, so there are always enough of them.
    name = F.concat(F.array_join(F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: F.get(syllables, draw(i) % 16)), ""), ending)
    drawn = F.when(kind == "person", name).when(kind == "ip", octets).otherwise(F.array_join(F.transform(letters, like), ""))
    # Where the draws of a format are mostly taken, others get longer too: by digits, which any format can end or begin with.
    more = F.substr(F.regexp_replace(stream, r"\D", ""), F.lit(1), F.greatest(attempt - PATIENCE, F.lit(0)))
    return F.when(kind == "person", drawn).when(kind == "mail", F.concat(more, drawn)).otherwise(F.concat(drawn, more))


def surrogates(found: DataFrame, secret: str) -> DataFrame:
    """(key, content) for the distinct entity keys: no two keys of a kind share
    their content, and none has the content of a real entity.

    A key whose draw is taken draws again, until every one is settled.  Draws
    get longer in the end, so this ends even where the real entities take up
    all of a format."""
    group = F.regexp_replace("key", r"[^:]*\z", "")
    given = found.select("key").distinct().withColumn("attempt", F.lit(0)).checkpoint()
    while True:
        drawn = given.withColumn("content", surrogate(F.col("key"), F.col("attempt"), secret)).withColumn("as_key", F.concat(group, "content"))
        first = drawn.groupBy("as_key").agg(F.min(F.struct("attempt", "key")).alias("first"))
        real = given.select(F.col("key").alias("as_key"), F.lit(True).alias("real"))
        checked = drawn.join(first, "as_key").join(real, "as_key", "left").withColumn(
            "taken", F.col("real").isNotNull() | (F.col("first.key") != F.col("key"))
        ).select("key", "attempt", "content", "taken").checkpoint()
        if checked.where("taken").isEmpty():
            return checked.select("key", "content")
        given = checked.select("key", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"))


def render(value: Column, contents: Column) -> Column:
    """An entity's surrogate in the format of the original: its separators, capitals and title."""
    kind = kind_of(value)
    made = F.element_at(contents, keys(value)[0])
    digits = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i), "[^0-9A-Za-z]", "")) + 1
    letters = F.filter(F.split(value, ""), lambda c: c != "")
    number = F.array_join(F.transform(letters, lambda c, i: F.when(c.rlike("[0-9A-Za-z]"), F.substr(made, digits(i), F.lit(1))).otherwise(c)), "")
    cased = F.array_join(F.transform(letters, lambda c, i: F.when(c.rlike("[A-Z]"), F.upper(F.substr(made, i + 1, F.lit(1)))).otherwise(F.substr(made, i + 1, F.lit(1)))), "")
    names = F.array_join(F.transform(keys(value), lambda k: F.initcap(F.element_at(contents, k))), " ")
    title = F.regexp_extract(value, rf"\A{TITLE}", 0)
    rest = lambda length: F.substr(made, length + 1, F.length(made))  # of a draw that is longer than the original
    number = F.concat(number, rest(digits(F.length(value)) - 1))
    cased = F.concat(cased, rest(F.length(value)))
    return (
        F.when(kind == "person", F.concat(title, names)).when(kind == "number", number).when(kind == "account", F.upper(number))
        .when(kind == "address", F.translate(made, "-", ":"))
        # A token's digits can become letters, which are capitals where all of its letters are.
        .when((kind == "token") & (value == F.upper(value)), F.upper(made)).when(kind.isin("mail", "token"), cased).otherwise(made)
    )


def pseudonymized(docs: DataFrame, secret: str) -> DataFrame:
    """doc_id, text with all detected entities replaced, and their number.

    The same entity gets the same surrogate in every document, different ones
    get different surrogates, and another `secret` gives others.  Names are found
    after a title or an introduction; check digits of made-up accounts are random.  Null texts
    stay null, with no entities; repeated rows give repeated results."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    listed = docs.select("doc_id", "version", F.explode(F.array_distinct(F.flatten(F.transform(entities(F.col("text")), keys)))).alias("key"))
    listed = listed.distinct().checkpoint()
    contents = listed.join(surrogates(listed, secret), "key").groupBy(F.col("doc_id").alias("found_id"), F.col("version").alias("found_version")).agg(
        F.map_from_entries(F.collect_list(F.struct("key", "content"))).alias("contents")
    )
    joined = docs.join(contents, docs["doc_id"].eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version")), "left")
    found, between = entities(F.col("text")), F.split("text", ENTITY, -1)
    replaced = F.array_join(
        F.transform(F.arrays_zip(between.alias("before"), F.transform(found, lambda v: render(v, F.col("contents"))).alias("made")),
                    lambda p: F.concat(p["before"], F.coalesce(p["made"], F.lit("")))), "")
    some = F.col("contents").isNotNull()
    return joined.select("doc_id", F.when(some, replaced).otherwise(F.col("text")).alias("text"), F.when(some, F.size(found)).otherwise(0).cast("long").alias("n_entities"))
