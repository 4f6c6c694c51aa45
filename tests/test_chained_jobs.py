"""Jobs that build on earlier stages or editions, over made-up rows with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from tests.test_hand_worked import C2, CAR, D, GEN, PAPER, REC, G, R, party, rows, site, small, staged
from tests.test_store import files
from wasteflow.plans import continuation, normalize, reports
from wasteflow.plans.context import Run
from wasteflow.plans.store import Store
from wasteflow.sources.tables import SCHEMAS


def test_held_manifests_take_missing_ids_from_sites(spark, small, tmp_path):
    plain = party("1001", GEN, "Geradora")
    held = [
        staged("6", "Salvo", PAPER, G, party("2001", "", "JOSE"), R),
        staged("7", "Salvo", PAPER, party(" ", "", "?"), C2, R),
        staged("8", "Salvo", PAPER, plain, party("5001", "10", "?"), R),  # a site with two ids
    ]
    shared = [site("5001", GEN, "A", None, None, None), site("5001", REC, "B", None, None, None)]
    i = normalize.inputs(spark, small)
    i.staging = i.staging.unionByName(spark.createDataFrame(held, SCHEMAS["manifest_staging"]))
    i.stakeholders = i.stakeholders.unionByName(spark.createDataFrame(shared, SCHEMAS["stakeholder_sites"]))
    store = Store(spark, f"{tmp_path}/warehouse")
    continuation.refresh(store, Run(spark, "first"), i, 1)
    before = rows(store.backlog().filter("numero > '6'"))
    left = [("7", None, None, None, False, "missing entity"), ("8", None, None, None, False, "missing entity")]
    assert rows(continuation.repair_held(store, Run(spark, "repair"), i, 2)) == [
        ("5", None, None, None, True, None), ("6", None, CAR, None, True, None), *left,
    ]
    assert rows(store.facts(), "numero_mtr", "gerador_cpf_cnpj", "transportador_cpf_cnpj") == [(n, GEN, CAR) for n in "1256"]
    assert rows(store.read("history"), "numero") == [(n,) for n in "1256"]
    assert rows(store.backlog()) == before
    assert rows(continuation.repair_held(store, Run(spark, "repair"), i, 3)) == left


def test_the_stored_volume_report_follows_the_warehouse(spark, small, tmp_path):
    store = Store(spark, f"{tmp_path}/warehouse")
    # Manifest 1, of 4.5 t, is cancelled by the second run, which also brings one without a quantity.
    changed = continuation.volume_report_update_job(spark, small, store)
    assert rows(changed) == [(1, "SP", "CLASSE II", 2024, "changed", Decimal("5.0000"), Decimal("0.5000"), 1, "Reciclagem")]
    assert rows(continuation.volume_report(store)) == rows(continuation.current_volumes(store))
    stored = files(store, "volume_report")
    assert rows(continuation.update_volume_report(store, Run(spark, "same"), continuation.current_volumes(store))) == []
    assert files(store, "volume_report") == stored


def test_groups_come_and_go_between_editions(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/warehouse")
    schema = "codigo_municipio_ibge int, uf string, classe string, ano int, toneladas decimal(38,4), faixa string, geradores bigint, tratamento_principal string"

    def edition(*groups):
        full = [(*keys, Decimal(tonnes), "<1000", 1, None) for *keys, tonnes in groups]
        changes = rows(continuation.update_volume_report(store, Run(spark, "edition"), spark.createDataFrame(full, schema)))
        assert rows(continuation.volume_report(store)) == sorted(full, key=repr)
        return [(r[0], r[4], r[5] and int(r[5]), r[6] and int(r[6])) for r in changes]

    people, a, b = (None, None, None, 2024), (1, "SP", "X", 2024), (2, "SP", "X", None)
    assert edition((*people, 1), (*a, 2)) == [(1, "new", None, 2), (None, "new", None, 1)]
    assert edition((*people, 3), (*b, 2)) == [(1, "gone", 2, None), (2, "new", None, 2), (None, "changed", 1, 3)]
    assert edition((*people, 3), (*b, 2)) == []
    assert edition((*a, 5)) == [(1, "new", None, 5), (2, "gone", 2, None), (None, "gone", 3, None)]


def test_receivers_have_a_balance(spark, small):
    # Manifest 2 has not been received.
    assert rows(reports.facility_mass_balance(spark, small)) == [(REC, D(2024, 2, 1), Decimal("4.5000"), Decimal("0.0000"), Decimal("4.5000"))]
    assert rows(reports.market_report_release_job(spark, small)) == []
    assert rows(reports.market_report_release_job(spark, small, 1)) == [("municipio", "1", "CLASSE II", 2024, Decimal("5.0000"), "<1000", 1)]
