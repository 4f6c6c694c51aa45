"""Seed documents: labels, coded dimensions and municipalities from hand-made documents."""

from __future__ import annotations

import json

from wasteflow.sources import seeds as sd


def docs(spark, items):
    return spark.createDataFrame([(p, c if isinstance(c, str) else json.dumps(c)) for p, c in items], "path string, content string")


def test_labels_first_spelling_per_key_and_missing_document(spark):
    d = docs(spark, [
        ("seeds/situacao.json", ["Recebido", " recebido ", "", "Cancelado", "Cancelado Gerador"]),
        ("seeds/tratamento.json", ["Incineração", "INCINERACAO", "Aterro  Sanitário", "Aterro Sanitário"]),
    ])
    got = sorted((r.kind, r.descricao) for r in sd.load_labels(d).collect())
    assert got == [
        ("status", "Cancelado"), ("status", "Cancelado Gerador"), ("status", "Recebido"),
        ("treatment", "Aterro  Sanitário"), ("treatment", "Aterro Sanitário"), ("treatment", "Incineração"),
    ]
    again = sd.load_labels(d, sd.load_labels(d))
    assert again.count() == 6


def test_coded_dimension_first_code_wins(spark):
    d = docs(spark, [("seeds/unidade.json", [{"uniCodigo": 2, "uniDescricao": " Quilograma ", "uniSigla": "KG"}, {"uniCodigo": 2, "uniDescricao": "Outro", "uniSigla": "X"}])])
    assert [tuple(r) for r in sd.load_coded_dimension(d).collect()] == [("unit", 2, "Quilograma", "KG")]


def test_municipalities_reject_rows_without_state_or_immediate_region(spark):
    ok = {"id": 1, "nome": "A", "microrregiao": {"id": 10, "nome": "m", "mesorregiao": {"id": 100, "nome": "M", "UF": {"sigla": "SP"}}},
          "regiao-imediata": {"id": 20, "nome": "i", "regiao-intermediaria": {"id": 200, "nome": "I", "UF": {"sigla": "SP"}}}}
    no_micro = {"id": 2, "nome": "B", "microrregiao": None,
                "regiao-imediata": {"id": 21, "nome": "i", "regiao-intermediaria": {"id": 201, "nome": "I", "UF": {"sigla": "PR"}}}}
    no_regions = {"id": 3, "nome": "C", "microrregiao": None, "regiao-imediata": None}
    repeat = dict(ok, nome="A2")
    d = docs(spark, [("seeds/municipios/SP.json", [ok, no_micro, no_regions]), ("seeds/municipios/ZZ.json", [repeat])])
    accepted, rejected = sd.load_municipalities(d)
    got = {r.codigo_municipio_ibge: (r.nome, r.uf, r.mesorregiao_id) for r in accepted.collect()}
    assert got == {1: ("A2", "SP", 100), 2: ("B", "PR", None)}
    assert [r.codigo_municipio_ibge for r in rejected.collect()] == [3]


def test_insert_counts_name_every_seed_file(spark, sf0001):
    from wasteflow.plans import normalize as nz
    from wasteflow.sources import tables as tb

    dims = nz.build_dimensions(tb.seed_documents(spark, sf0001))
    first = {r["metric"]: r["value"] for r in nz.seed_insert_counts(dims).collect()}
    again = {r["metric"]: r["value"] for r in nz.seed_insert_counts(dims, dims).collect()}
    assert {"situacao.json", "unidade.json", "residuo.json", "AC.json"} <= set(first) and min(first.values()) > 0
    assert again == dict.fromkeys(first, 0)
