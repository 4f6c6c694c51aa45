"""Column expressions shared by every job.

All of them are native Spark expressions (no Python UDFs), so they stay
inside whole-stage code generation wherever a job applies them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as trimmed by the manifest tooling: ASCII controls
# TAB..CR, space, NEL, NO-BREAK SPACE, OGHAM SPACE, EN QUAD..HAIR SPACE,
# LINE and PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATH SPACE, IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
TRIM_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# The same white space as a set of characters, for `btrim`.
WHITESPACE_CHARS = (
    "\t\n\x0b\f\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
NON_SPACE_PATTERN = WHITESPACE_CLASS.replace("[", "[^", 1)
INNER_SPACE_PATTERN = f"{WHITESPACE_CLASS}+"

# Latin letters with diacritics and their plain forms, position by position.
ACCENTED = "ÁÀÂÃÄÅáàâãäåÉÈÊËéèêëÍÌÎÏíìîïÓÒÔÕÖóòôõöÚÙÛÜúùûüÇçÑñÝýÿ"
UNACCENTED = "AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuCcNnYyy"

# Day-first and ISO layouts tried in order when reading manifest dates,
# then the month-first fallback.
DATE_FORMATS = (
    "dd/MM/yyyy",
    "d/M/yyyy",
    "dd/MM/yyyy HH:mm:ss",
    "d/M/yyyy HH:mm:ss",
    "dd/MM/yyyy HH:mm",
    "d/M/yyyy HH:mm",
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "dd-MM-yyyy",
    "d-M-yyyy",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "M/d/yyyy",
)

# A plain or exponent decimal number, after commas became dots.
NUMBER_PATTERN = f"^{WHITESPACE_CLASS}*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?{WHITESPACE_CLASS}*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str, blank_as_null: bool = False) -> Column:
    """Trim Unicode white space; NULL and blank become '' or NULL."""
    trimmed = F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(WHITESPACE_CHARS))
    return F.nullif(trimmed, F.lit("")) if blank_as_null else trimmed


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    return ~F.coalesce(_col(c).rlike(NON_SPACE_PATTERN), F.lit(False))


def blank_to_null(c: Column | str) -> Column:
    """NULL when blank, otherwise the text exactly as given."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def digits_only(c: Column | str) -> Column:
    """Keep ASCII digits only; NULL gives ''."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[^0-9]", "")


def strip_accents(c: Column | str) -> Column:
    return F.translate(_col(c), ACCENTED, UNACCENTED)


def normalize_name(c: Column | str) -> Column:
    """Trimmed, upper-cased, inner white space collapsed to one space."""
    return F.upper(F.regexp_replace(clean_text(c), INNER_SPACE_PATTERN, " "))


def name_key(c: Column | str) -> Column:
    """normalize_name without Latin accents: the key of a person's name."""
    return strip_accents(normalize_name(c))


def lookup_key(c: Column | str) -> Column:
    """Dimension lookup key: trimmed, upper-cased, Latin accents removed.

    Inner spaces are significant, as in the warehouse collation."""
    return F.upper(strip_accents(clean_text(c)))


def header_key(c: Column | str) -> Column:
    """Header matching key: no accents, letters and digits only, lower case."""
    return F.lower(F.regexp_replace(strip_accents(_col(c)), "[^\\p{L}\\p{Nd}]", ""))


def clip_text(c: Column | str, n: int) -> Column:
    return F.substring(_col(c), 1, n)


def waste_code(c: Column | str) -> Column:
    """Code of a waste description: the digits before the first '-'.

    Without digits it is that prefix as written (untrimmed); '' for blank."""
    c = _col(c)
    prefix = F.substring_index(c, "-", 1)
    digits = digits_only(prefix)
    return (
        F.when(is_blank(c), F.lit(""))
        .when(digits == "", prefix)
        .otherwise(digits)
    )


def is_hazardous(c: Column | str) -> Column:
    return F.coalesce(F.instr(_col(c), "(*)") > 0, F.lit(False))


def person_type(c: Column | str) -> Column:
    """'F' for an 11-digit person id, otherwise 'J' (company)."""
    return F.when(F.length(digits_only(c)) == 11, F.lit("F")).otherwise(F.lit("J"))


def name_similarity(a: Column | str, b: Column | str) -> Column:
    """1 - edit distance / longer length over normalised names."""
    na, nb = normalize_name(a), normalize_name(b)
    la, lb = F.length(na), F.length(nb)
    return (
        F.when((la == 0) & (lb == 0), F.lit(1.0))
        .when((la == 0) | (lb == 0), F.lit(0.0))
        .otherwise(F.lit(1.0) - F.levenshtein(na, nb) / F.greatest(la, lb))
    )


def parse_quantity(c: Column | str) -> Column:
    """Commas become dots; plain or exponent numbers parse, else NULL."""
    s = F.replace(_col(c), F.lit(","), F.lit("."))
    return F.when(s.rlike(NUMBER_PATTERN), clean_text(s).try_cast("double"))


def parse_date(c: Column | str) -> Column:
    """First matching layout of DATE_FORMATS, as a calendar date; else NULL."""
    s = clean_text(c, blank_as_null=True)
    return F.coalesce(*[F.try_to_timestamp(s, F.lit(fmt)).cast("date") for fmt in DATE_FORMATS])


def parse_url_date(c: Column | str) -> Column:
    """A dd-MM-yyyy date from a request url; invalid dates give NULL."""
    return F.try_to_timestamp(_col(c), F.lit("dd-MM-yyyy")).cast("date")


def join_values(arr: Column, sep: str) -> Column:
    """Join in order, keeping duplicates and writing NULL as ''."""
    return F.array_join(arr, sep, "")


def to_json_explicit(c: Column) -> Column:
    """JSON text with NULL fields written out explicitly."""
    return F.to_json(c, {"ignoreNullFields": "false"})


def json_is_valid(c: Column | str) -> Column:
    return F.try_parse_json(_col(c)).isNotNull()


def json_is_array(c: Column | str) -> Column:
    """True for valid JSON whose first character, after white space, opens an array."""
    return json_is_valid(c) & F.coalesce(F.ltrim(_col(c), F.lit(" \t\r\n")).startswith("["), F.lit(False))
