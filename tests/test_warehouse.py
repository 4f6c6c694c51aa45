"""Validation, label and unit resolution and the keyed merges on small rows."""

from __future__ import annotations

import datetime as dt
import json

from wasteflow.operators import entities as ent
from wasteflow.operators import warehouse as wh
from wasteflow.operators.merge import upsert
from wasteflow.plans import normalize as nz
from wasteflow.plans.context import ensure_checkpoint_dir
from wasteflow.sources import responses as rsp
from wasteflow.sources.tables import STAGING

RUN = dt.datetime(2026, 7, 1)


def party(site, tax, name, driver=None, plate=None):
    return json.dumps({"Unidade": site, "CpfCnpj": tax, "Nome": name, "Observacao": None, "Motorista": driver, "PlacaVeiculo": plate})


def staged(spark, rows):
    """rows: (numero, status, treatment, items, (gen, car, rec) parties)."""
    full = []
    for numero, status, treat, items, (g, c, r) in rows:
        ids = [json.loads(p)["CpfCnpj"] for p in (g, c, r)]
        full.append(
            (numero, "Normal", "Ana", None, None, "01/02/2024", "01/01/1900", status, None, None, treat, None,
             items, None, None, g, c, r, ids[0], ids[1], ids[2], "|".join(ids), "collector", RUN)
        )
    return spark.createDataFrame(full, STAGING)


GEN = party("1001", "11111111000111", "GERADORA")
CAR = party("2001", "22222222000122", "TRANSPORTES", "JOSE", "abc-1234")
REC = party("3001", "33333333000133", "ATERRO")
ITEMS = json.dumps([
    {"Descricao": "150101-Papel", "Classe": "classe ii a", "Unidade": "kg", "QuantidadeIndicada": 10.0, "QuantidadeRecebida": None},
    {"Descricao": "-sem codigo", "Classe": None, "Unidade": "TON", "QuantidadeIndicada": 1.0, "QuantidadeRecebida": 1.0},
])


def entities(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "cpf_cnpj string")


def sites(spark, pairs):
    return spark.createDataFrame(pairs, "cpf_cnpj string, unidade string")


def test_validation_reasons_in_order(spark):
    unknown_car = party("2001", "99999999000199", "X")
    big = json.dumps([{"Descricao": "150101-Papel", "QuantidadeIndicada": 1e12}])
    s = staged(spark, [
        ("000000000001", "Recebido", "Reciclagem", ITEMS, (GEN, CAR, REC)),
        ("000000000002", "Recebido", "Reciclagem", ITEMS, (GEN, unknown_car, REC)),
        ("000000000003", "Recebido", "Reciclagem", ITEMS, (GEN, party("9", "22222222000122", "T"), REC)),
        ("000000000004", "Recebido", "Reciclagem", big, (GEN, CAR, REC)),
        ("000000000005", "Recebido", "Reciclagem", '{"not": "an array"}', (GEN, CAR, REC)),
    ])
    e = entities(spark, ["11111111000111", "22222222000122", "33333333000133"])
    st = sites(spark, [("11111111000111", "1001"), ("22222222000122", "2001"), ("33333333000133", "3001")])
    got = {r.numero: r.reason for r in wh.validate_manifests(s, e, st).collect()}
    assert got == {
        "000000000001": None,
        "000000000002": "missing entity",
        "000000000003": "missing site",
        "000000000004": "value too large",
        "000000000005": "bad items",
    }


def test_eligibility_by_joined_id_length(spark):
    rows = [("1", "11111111111|22222222222|33333333333"), ("2", "11111111111111|22222222222222|"), ("3", "11.111.111/0001-11|22.222.222/0001-22|"), ("4", None)]
    df = spark.createDataFrame(rows, "numero string, cpfs_cnpjs string")
    assert {r.numero: r.held for r in wh.eligible_manifests(df).collect()} == {"1": False, "2": True, "3": False, "4": True}


def test_explode_items_codes_and_defaults(spark):
    s = staged(spark, [("1", "Recebido", None, ITEMS, (GEN, CAR, REC)), ("2", "Recebido", None, "[broken", (GEN, CAR, REC))])
    items = wh.explode_items(s).collect()
    assert [(r.numero, r.position, r.codigo_residuo) for r in items] == [("1", 0, "150101")]


def test_units_classes_and_labels(spark):
    units = spark.createDataFrame([(1, "Unidade", "UN"), (2, "Quilograma", "KG"), (3, "Tonelada", "TON"), (21, "Litro", "Lt")], "codigo_unidade int, descricao string, sigla string")
    classes = spark.createDataFrame([(43, "CLASSE II A", None)], "codigo_classe int, descricao string, resolucao string")
    catalog = spark.createDataFrame([("777", "x", False, 21)], "codigo_residuo string, descricao string, perigoso boolean, codigo_unidade_padrao int")
    items = spark.createDataFrame(
        [("1", 0, "150101", "kg", "classe ii a"), ("1", 1, "150101", "Tonelada", " Classe  II A"), ("1", 2, "777", "??", None), ("1", 3, "888", "??", "")],
        "numero string, position int, codigo_residuo string, unidade string, classe string",
    )
    out = {r.position: r for r in wh.resolve_unit(wh.resolve_class(items, classes), units, catalog).collect()}
    assert [out[i].codigo_unidade for i in range(4)] == [2, 3, 21, None]
    assert [out[i].codigo_classe for i in range(4)] == [43, None, None, None]


def test_labels_match_by_key_and_are_created_only_for_accepted(spark):
    labels = spark.createDataFrame([("treatment", "Incineração", "INCINERACAO"), ("status", "Recebido", "RECEBIDO")], "kind string, descricao string, label_key string")
    s = staged(spark, [
        ("1", " recebido ", " INCINERACAO ", ITEMS, (GEN, CAR, REC)),
        ("2", "Novo Status", "  ", ITEMS, (GEN, CAR, REC)),
        ("3", "Outro Status", "Compostagem", ITEMS, (GEN, CAR, REC)),
    ])
    accepted = spark.createDataFrame([("1",), ("2",)], "numero string")
    values, grown = wh.resolve_labels(s, accepted, labels)
    got = {r.numero: (r.situacao, r.tratamento) for r in values.collect()}
    assert got["1"] == ("Recebido", "Incineração")
    assert got["2"] == ("Novo Status", None)
    assert got["3"] == (None, None)
    assert {(r.kind, r.descricao) for r in grown.collect()} >= {("status", "Novo Status"), ("manifest_type", "Normal")}
    assert ("status", "Outro Status") not in {(r.kind, r.descricao) for r in grown.collect()}


def test_upsert_manifests_keeps_first_parties(spark):
    cols = "numero_mtr string, situacao string, transportador_unidade string, numero_cdf string"
    first = spark.createDataFrame([("1", "Salvo", "2001", "CDF-1")], cols)
    later = spark.createDataFrame([("1", "Recebido", "2999", None)], cols)
    out = upsert(first, later, ["numero_mtr"], update=["situacao", "numero_cdf"], keep=["transportador_unidade"]).first()
    assert (out.situacao, out.transportador_unidade, out.numero_cdf) == ("Recebido", "2001", None)


def test_replace_items_keeps_one_copy(spark):
    cols = "numero_mtr string, position int, codigo_residuo string, codigo_classe int, codigo_unidade int, quantidade_indicada decimal(14,4), quantidade_recebida decimal(14,4)"
    items = spark.createDataFrame([("1", 0, "150101", None, 2, None, None), ("1", 1, "150102", None, 2, None, None)], cols)
    numbers = spark.createDataFrame([("1",)], "numero string")
    twice = wh.replace_items(wh.replace_items(None, numbers, items), numbers, items)
    assert twice.count() == 2


def test_owner_driver_flag(spark):
    person_car = party("2001", "123.456.789-01", "MARIA", "MARIO")
    company_car = party("2002", "22222222000122", "TRANSPORTES", "JOSE")
    s = staged(spark, [("1", "R", None, ITEMS, (GEN, person_car, REC)), ("2", "R", None, ITEMS, (GEN, company_car, REC))])
    got = {r.numero: (round(r.similarity, 3), r.proprio) for r in wh.flag_owner_drivers(s).collect()}
    assert got["1"] == (0.8, True)
    assert got["2"][1] is None


def test_entities_defer_companies_without_registry(spark):
    st = spark.createDataFrame(
        [("1001", "11.111.111/0001-11", "Empresa "), ("1002", "123.456.789-01", " Pessoa"), ("1003", "00000000000", "Zero"), ("0999", "11111111000111", "Outra")],
        "unidade string, cpf_cnpj string, nome string",
    )
    registry = spark.createDataFrame([], "response_id long, cnpj string, fetched_at timestamp_ntz, http_status int, body string")
    cands = ent.entity_candidates(st)
    assert {r.cpf_cnpj: r.nome for r in cands.collect()} == {"11111111000111": "Outra", "12345678901": " Pessoa"}
    enriched = {r.cpf_cnpj: (r.status, r.tipo_pessoa, r.nome_razao_social) for r in ent.enrich_entities(cands, rsp.registry_records(registry)).collect()}
    assert enriched == {"11111111000111": ("deferred", "J", "Outra"), "12345678901": ("ready", "F", "Pessoa")}


def test_partner_first_entry_per_code_then_filter(spark):
    body = json.dumps({"Mensagem": "ok", "ERRO": False, "objetoResposta": [
        {"parCodigo": 1001, "parDescricao": "A", "jurCnpj": "11.111.111/0001-11", "paeEndereco": " "},
        {"parCodigo": 1001, "parDescricao": "A", "jurCnpj": "11111111000111", "paeEndereco": "Rua 1"},
        {"PARCODIGO": 1002, "pardescricao": " ", "JurCnpj": "22222222000122", "paeendereco": " Rua 2 "},
        {"parCodigo": None, "parDescricao": "B", "jurCnpj": "33333333000133", "paeEndereco": "Rua 3"},
    ]})
    failed = json.dumps({"erro": True, "objetoResposta": [{"parCodigo": 1, "jurCnpj": "44444444000144", "paeEndereco": "x"}]})
    r = spark.createDataFrame(
        [(1, "1", RUN, 200, body), (2, "2", RUN, 200, failed), (3, "3", RUN, 500, body), (4, "4", RUN, 200, "<html>")],
        "response_id long, cpf_cnpj string, fetched_at timestamp_ntz, http_status int, body string",
    )
    got = {tuple(x) for x in rsp.partner_addresses(r).collect()}
    assert got == {("1002", "22222222000122", "SEM NOME", "Rua 2")}


def test_history_and_quarantine_join_no_staged_rows_again(spark, capsys):
    ensure_checkpoint_dir(spark)
    table = lambda schema: spark.createDataFrame([], schema)
    dims = nz.Dimensions(
        table("kind string, descricao string, label_key string"), None,
        table("codigo_unidade int, sigla string, descricao string"), table("codigo_classe int, descricao string"),
        table("codigo_residuo string, descricao string, perigoso boolean, codigo_unidade_padrao int"), None, None,
    )
    rows = staged(spark, [(n, "Recebido", "Aterro", ITEMS, (GEN, CAR, REC)) for n in ("1", "2", "3")])
    verdict = spark.createDataFrame([("1", True, None), ("2", False, "bad items"), ("3", True, None)], "numero string, accepted boolean, reason string")
    m = nz.build_manifests(rows, dims, None, None, RUN, verdict=verdict, keep=lambda df: df.checkpoint())
    assert sorted(r.numero for r in m.history.collect()) == ["1", "3"]
    assert [(r.numero, r.error_description) for r in m.quarantine.collect()] == [("2", "bad items")]
    capsys.readouterr()
    m.history.explain()
    m.quarantine.explain()
    assert "Join" not in capsys.readouterr().out


def test_party_json_is_parsed_once(spark, capsys):
    rows = staged(spark, [("1", "Recebido", "Aterro", ITEMS, (GEN, CAR, REC))])
    capsys.readouterr()
    wh.party_keys(rows).explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("from_json(") == 3  # one for each party
