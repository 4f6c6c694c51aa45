"""Whole queries over a few made-up rows, with results worked out by hand.

Two companies and a person carrier trade under known sites; a third company
has no registry record.  Manifests 1 and 2 are valid, 3 names the company
without a record, 4 an unknown site, and 5 has ids too short to normalise.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest

from tests.test_ingest import xlsx
from wasteflow.plans import collection, continuation, ingest, normalize, reports
from wasteflow.plans.context import RUN_TS
from wasteflow.sources.tables import SCHEMAS

D = dt.date
GEN, CAR, REC, UNKNOWN = "11111111000111", "12345678901", "33333333000133", "44444444000144"
OLD = dt.datetime(2025, 1, 1)
URL = "https://example.invalid/api/mtr/report"


def party(site, tax, name, driver=None, plate=None):
    return json.dumps({"Unidade": site, "CpfCnpj": tax, "Nome": name, "Motorista": driver, "PlacaVeiculo": plate})


def item(text, unit, indicated, received=None):
    return {"Descricao": text, "Classe": "classe ii", "Unidade": unit, "QuantidadeIndicada": indicated, "QuantidadeRecebida": received}


def staged(numero, status, items, gen, car, rec, issuer="Ana Lima", recipient=None, issued="05/02/2024", received="10/02/2024", treatment="Reciclagem", cdf=None, ids=None):
    flat = [json.loads(p)["CpfCnpj"] for p in (gen, car, rec)]
    return (numero, "Normal", issuer, None, None, issued, received, status, recipient, None, treatment, cdf, json.dumps(items),
            None, None, gen, car, rec, *flat, ids or "|".join(flat), "collector", OLD)


def site(unidade, tax, name, address, verified, last):
    return (unidade, tax, name, address, verified, None, last, "seed", OLD, None, None)


def registered(n, tax, city):
    body = {"cnpj": tax, "razao_social": f"Empresa {n}", "uf": "SP", "codigo_municipio_ibge": city, "porte": "ME", "cnae_fiscal": 100}
    return (n, tax, OLD, 200, json.dumps(body))


def city(code):
    return {"id": code, "nome": f"Cidade {code}", "microrregiao": {"id": 10, "nome": "m", "mesorregiao": {"id": 100, "nome": "Centro", "UF": {"sigla": "SP"}}},
            "regiao-imediata": {"id": 20, "nome": "i", "regiao-intermediaria": {"id": 200, "nome": "I", "UF": {"sigla": "SP"}}}}


G = party("1001", "11.111.111/0001-11", "Geradora")
R = party("3001", REC, "Aterro")
C1 = party(" 2001 ", "123.456.789-01", "JOSE DA SILVA", " José da Silva", " abc-1234 ")
C2 = party("2001", CAR, "JOSE DA SILVA", "JOSE  DA SILVA", "ABC-1234")
PAPER = [item("150101-Papel", "KG", 1500.0), item("999999(*)-Lodo ", "TON", 2.0, 3.0)]
REPORT = "landing/2026/1001/1001_2026-06-01_2026-06-30_{}.xlsx"
HEADER = ["Nº MTR", "Situação", "MTR Provisório Nº", "Data de Emissão", "Tratamento", "Resíduo Cód/Descrição", "Classe", "Unidade", "Quantidade indicada",
          "Gerador (Unidade)", "Gerador (CNPJ/CPF)", "Gerador (Nome)", "Transportador (Unidade)", "Transportador (CNPJ/CPF)", "Transportador (Nome)",
          "Destinador (Unidade)", "Destinador (CNPJ/CPF)", "Destinador (Nome)"]


def line(numero, status, quantity, generator=("1001", GEN, "Geradora")):
    return [numero, status, "0", "05/02/2024", "Reciclagem", "150101-Papel", "CLASSE II", "KG", quantity, *generator,
            "2001", CAR, "JOSE DA SILVA", "3001", REC, "Aterro"]


NEW_SITE = ("7001", GEN, "Geradora Filial")
PROBE = "probes/{0}_2026-04-01_2026-04-30_{1}.xlsx"
TABLES = {
    "stakeholder_sites": [
        site("1001", GEN, "Geradora", "Rua G", True, D(2026, 5, 30)),
        site("2001", "123.456.789-01", "José", None, None, D(2026, 6, 30)),
        site("3001", REC, "Aterro", None, False, D(2026, 6, 30)),
        site("4001", UNKNOWN, "Sem Registro", None, None, D(2026, 6, 30)),
    ],
    "registry_responses": [registered(1, GEN, 1), registered(2, REC, 2)],
    "seed_documents": [
        ("seeds/situacao.json", json.dumps(["Recebido", "Salvo"])),
        ("seeds/tipoManifesto.json", json.dumps(["Normal"])),
        ("seeds/tratamento.json", json.dumps(["Reciclagem"])),
        ("seeds/unidade.json", json.dumps([{"uniCodigo": 2, "uniDescricao": "Quilograma", "uniSigla": "KG"}, {"uniCodigo": 3, "uniDescricao": "Tonelada", "uniSigla": "TON"}])),
        ("seeds/classe.json", json.dumps([{"claCodigo": 7, "claDescricao": "CLASSE II", "claResolucao": None}])),
        ("seeds/residuo.json", json.dumps([{"codigo_residuo": "150101", "descricao": "Papel", "perigoso": 0, "unidade_medida_sigla": "KG"}])),
        ("seeds/municipios/SP.json", json.dumps([city(1), city(2)])),
        ("seeds/unidades_possiveis.csv", "1500\n900\nx\n"),
    ],
    "manifest_staging": [
        staged("1", " recebido ", PAPER, G, C1, R, issuer="Ana  Lima", recipient="Bia", cdf=" C-1 "),
        staged("2", "Novo", [item("150101-Papelão", "KG", 900.0, 500.0)], G, C2, R, issuer="ANA LIMA", recipient=" ", issued="2024-03-01", received="01/01/1900", treatment=" "),
        staged("3", "Salvo", PAPER, G, C2, party("4001", UNKNOWN, "Sem Registro")),
        staged("4", "Salvo", PAPER, party("1999", GEN, "Geradora"), C2, R),
        staged("5", "Cancelado", PAPER, G, C2, R, received=None, ids="1|2|3"),
    ],
    "report_requests": [(f"{URL}/1001/18/8/01-03-2024/31-03-2024/5/0/9/0", "1001", "ERROR", "planner", OLD, "timeout")],
    "partner_responses": [
        (1, UNKNOWN, OLD, 200, json.dumps({"objetoResposta": [
            {"parCodigo": 4001, "parDescricao": "Xis", "jurCnpj": UNKNOWN, "paeEndereco": "Rua X"},
            {"parCodigo": 4002, "parDescricao": "Xis 2", "jurCnpj": UNKNOWN, "paeEndereco": "Rua Y"}]})),
        (2, GEN, OLD, 200, json.dumps({"objetoResposta": [{"parCodigo": 1001, "parDescricao": "No", "jurCnpj": GEN, "paeEndereco": "Rua N"}]})),
    ],
    "sheet_rows": [
        (REPORT.format(8), 1, 1, HEADER),
        (REPORT.format(8), 1, 2, line("1", "Cancelado", "700")),
        (REPORT.format(8), 1, 3, line("7", "Recebido", "1,5", NEW_SITE)),
        (REPORT.format(9), 1, 1, HEADER),
        (REPORT.format(9), 1, 2, line("7", "Salvo", "x", NEW_SITE)),
    ],
    "site_probes": [("1000", None, None, None, None, True, False, "old", OLD, None, None), ("900", "1", "Antes", None, None, False, False, "old", OLD, None, None)],
    "site_candidates": [(1, " 1600 "), (2, "1000")],
    "probe_files": [
        (PROBE.format(site_code, variant), OLD, 1, content)
        for site_code, variant, content in [
            ("1500", 8, xlsx([[HEADER, line("9", "Salvo", "1", ("1500", GEN, "Dona"))]])), ("1500", 5, b""), ("1500", 9, b"not a workbook"),
            ("900", 8, b""),
        ]
    ],
}


@pytest.fixture(scope="module")
def small(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


def test_parties_are_found_by_id_and_site(spark, small):
    roles = {"generator": GEN, "carrier": CAR, "receiver": REC}
    want = {(n, role): (tax, True) for n in "12345" for role, tax in roles.items()} | {("3", "receiver"): (UNKNOWN, False)}
    assert {(r.numero, r.role): (r.cpf_cnpj, r.found) for r in normalize.resolve_entities(spark, small).collect()} == want
    sites = {(r.numero, r.role) for r in normalize.resolve_sites(spark, small).filter("not found").collect()}
    assert sites == {("3", "receiver"), ("4", "generator")}


def test_accepted_manifests_become_facts(spark, small):
    assert rows(normalize.upsert_manifests(spark, small)) == [
        ("1", "Recebido", "Reciclagem", D(2024, 2, 5), D(2024, 2, 10), "C-1", "2001"),
        ("2", "Novo", None, D(2024, 3, 1), D(1900, 1, 1), None, "2001"),
    ]
    assert rows(normalize.learn_waste_codes(spark, small)) == [
        ("150101", "Papel", False, 2), ("999999", "999999(*)-Lodo", True, None),
    ]


def test_members_of_accepted_manifests(spark, small):
    assert rows(normalize.entity_roles(spark, small)) == [(GEN, "GERADOR"), (CAR, "TRANSPORTADOR"), (REC, "DESTINADOR")]
    assert rows(normalize.responsible_people(spark, small)) == [(GEN, "EMISSAO", "Ana  Lima"), (REC, "RECEBIMENTO", "Bia")]
    assert rows(normalize.carrier_vehicles(spark, small)) == [(CAR, "ABC-1234")]
    assert rows(normalize.carrier_drivers(spark, small)) == [(CAR, "José da Silva", True)]


def test_history_and_quarantine_snapshots(spark, small):
    joined = f"{GEN},{CAR},{REC}"
    assert rows(normalize.archive_processed(spark, small), "numero", "situacao", "gerador_cpf_cnpj", "cpfs_cnpjs", "history_dt") == [
        ("1", "recebido", GEN, joined, RUN_TS), ("2", "Novo", GEN, joined, RUN_TS),
    ]
    assert rows(normalize.quarantine_rejected(spark, small)) == [
        ("3", f"{GEN},{CAR},{UNKNOWN}", "missing entity", RUN_TS), ("4", joined, "missing site", RUN_TS),
    ]


def test_run_metrics_count_outcomes(spark, small):
    got = {}
    for stage, metric, value in rows(normalize.run_metrics(spark, small)):
        got.setdefault(stage, {})[metric] = value
    assert got == {
        "entities": {"processed": 4, "persons": 1, "companies": 3, "registry_hits": 2, "deferred": 1, "inserted": 3},
        "sites": {"inserted": 3, "skipped": 1},
        "manifests": {"processed": 5, "accepted": 2, "rejected": 2, "held": 1},
        "seeds": {"situacao.json": 2, "tipoManifesto.json": 1, "tratamento.json": 1, "unidade.json": 2, "classe.json": 1, "residuo.json": 1, "SP.json": 2},
    }


def test_seed_members(spark, small):
    assert rows(normalize.seed_load_job(spark, small)) == [
        ("class", "7", "CLASSE II"), ("manifest_type", "Normal", "Normal"), ("municipality", "1", "Cidade 1"), ("municipality", "2", "Cidade 2"),
        ("status", "Recebido", "Recebido"), ("status", "Salvo", "Salvo"), ("treatment", "Reciclagem", "Reciclagem"),
        ("unit", "2", "Quilograma"), ("unit", "3", "Tonelada"), ("waste", "150101", "Papel"),
    ]


def test_volume_reports(spark, small):
    # 1500 kg and 500 kg of paper, 3 t of sludge.
    assert rows(reports.size_region_market(spark, small)) == [("ME", 100, "Centro", 2024, "999999", Decimal("5.0000"), 1, None)]
    prices = spark.createDataFrame([("150101", 10), ("999999", 1)], "codigo_residuo string, preco_tonelada int")
    assert rows(reports.size_region_market(spark, small, prices), "valor_mercado") == [(Decimal("23.00"),)]
    assert rows(reports.municipality_waste_flows(spark, small)) == [(1, 2, "CLASSE II", 2024, Decimal("5.0000"), 2, CAR)]


def test_requests_are_planned_once(spark, small):
    got = rows(collection.collection_planning_job(spark, small), "url", "status")
    tails = {8: "5/0/9/0", 5: "8/0/9/0", 9: "8/0/5/0"}
    windows = ("31-05-2026/31-05-2026", "01-06-2026/30-06-2026")
    new = [(f"{URL}/1001/18/{v}/{w}/{t}", "PENDING") for v, t in tails.items() for w in windows]
    assert got == sorted([*new, (TABLES["report_requests"][0][0], "ERROR")], key=repr)
    # Only manifest 2 is neither received nor cancelled.
    again = rows(collection.open_manifest_recollection_job(spark, small))
    assert again == sorted(
        ((f"{URL}/1001/18/{v}/01-03-2024/31-03-2024/{t}", "1001", D(2024, 3, 1), D(2024, 3, 31), 1, v != 8) for v, t in tails.items()), key=repr
    )


def test_reports_update_staging_and_stakeholders(spark, small):
    got = {r.numero: (r.situacao, r.created_dt) for r in ingest.upsert_staging(spark, small).collect()}
    assert got == {"1": ("Cancelado", OLD), "2": ("Novo", OLD), "3": ("Salvo", OLD), "4": ("Salvo", OLD), "5": ("Cancelado", OLD), "7": ("Salvo", RUN_TS)}
    known = {(s[0], s[1], s[2], s[6]) for s in TABLES["stakeholder_sites"]}
    # The carrier's stored id is formatted, so its plain form is another pair.
    assert {tuple(r) for r in ingest.insert_stakeholders(spark, small).collect()} == known | {(*NEW_SITE, None), ("2001", CAR, "JOSE DA SILVA", None)}
    assert rows(ingest.manifest_version_conflicts(spark, small)) == [("7", 2, ["status"])]
    assert rows(ingest.project_report_lines_fixed(spark, small)) == [
        (REPORT.format(8), 2, "1", "Cancelado", None, 700.0),
        (REPORT.format(8), 3, "7", "Recebido", None, 1.5),
        (REPORT.format(9), 2, "7", "Salvo", None, 0.0),
    ]


def test_later_runs_continue_from_stored_tables(spark, small):
    got = rows(continuation.incremental_refresh_job(spark, small), "numero_mtr", "runs", "situacao", "item_count")
    assert got == [("1", "both", "Cancelado", 1), ("2", "first", "Novo", 1), ("7", "second", "Salvo", 1)]
    assert rows(continuation.quarantine_replay_job(spark, small)) == [
        ("3", "missing entity", False, "missing entity"), ("4", "missing site", True, None),
    ]
