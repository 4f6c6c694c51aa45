"""Column expressions on small hand-made values, including awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wasteflow.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, code, hazardous",
    [
        ("130201(*)-Óleo", "130201", True),
        ("15 01 01 - Papel", "150101", False),
        ("Grupo A - x", "Grupo A ", False),
        ("Grupo A1 - x", "1", False),
        ("-x", "", False),
        ("   ", "", False),
        (None, "", False),
    ],
)
def test_waste_code_and_hazard(spark, text, code, hazardous):
    assert one(spark, C.waste_code, text) == code
    assert one(spark, C.is_hazardous, text) is hazardous


@pytest.mark.parametrize(
    "a, b, sim",
    [("MARIA", "MARIO", 0.8), ("ANA", "ANO", 2 / 3), ("joão  silva ", "JOAO SILVA", 0.9), ("", "", 1.0), ("", "X", 0.0)],
)
def test_name_similarity(spark, a, b, sim):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    got = df.select(C.name_similarity("a", "b").alias("s")).first()["s"]
    assert got == pytest.approx(sim, abs=1e-9)


@pytest.mark.parametrize(
    "text, value",
    [("1,5", 1.5), ("1.234", 1.234), ("1.234,56", None), ("", None), (" 2e3 ", 2000.0), ("1d", None), ("abc", None), ("-0,25", -0.25)],
)
def test_parse_quantity(spark, text, value):
    assert one(spark, C.parse_quantity, text) == value


@pytest.mark.parametrize(
    "text, value",
    [
        ("1/2/2024", dt.date(2024, 2, 1)),
        ("12/25/2024", dt.date(2024, 12, 25)),
        ("31/02/2024", None),
        ("01/01/1900", dt.date(1900, 1, 1)),
        ("2024-03-05", dt.date(2024, 3, 5)),
        ("05.03.2024", dt.date(2024, 3, 5)),
        ("05/03/2024 10:30", dt.date(2024, 3, 5)),
        ("", None),
        ("not a date", None),
    ],
)
def test_parse_date(spark, text, value):
    assert one(spark, C.parse_date, text) == value


@pytest.mark.parametrize("text, key", [("Nº MTR", "nºmtr"), ("N° MTR", "nmtr"), ("Situação", "situacao"), ("Gerador (CNPJ/CPF)", "geradorcnpjcpf")])
def test_header_key(spark, text, key):
    assert one(spark, C.header_key, text) == key


def test_clean_text_trims_unicode_space(spark):
    # Made-up value with a no-break space and an ideographic space around it.
    assert one(spark, C.clean_text, "  Recebido　") == "Recebido"
    assert one(spark, lambda c: C.clean_text(c, blank_as_null=True), " \t ") is None
    assert one(spark, C.is_blank, " ") is True
    assert one(spark, C.is_blank, " a ") is False


def test_digits_only_and_person_type(spark):
    assert one(spark, C.digits_only, "12.345.678/0001-90") == "12345678000190"
    assert one(spark, C.digits_only, None) == ""
    assert one(spark, C.person_type, "123.456.789-01") == "F"
    assert one(spark, C.person_type, "12345678000190") == "J"


def test_lookup_key_keeps_inner_spaces(spark):
    assert one(spark, C.lookup_key, " Incineração ") == "INCINERACAO"
    assert one(spark, C.lookup_key, "Aterro  Sanitário") == "ATERRO  SANITARIO"
