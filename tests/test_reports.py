"""Volume reports against a brute-force computation over the same warehouse tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from wasteflow.operators import reports as rp
from wasteflow.plans.context import RUN_TS
from wasteflow.plans.normalize import build_warehouse, inputs
from wasteflow.plans.reports import scoped_of

KEYS = ["codigo_municipio_ibge", "uf", "classe", "ano"]


def q4(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def brute_scoped(w) -> pd.DataFrame:
    facts = w.manifests.facts.toPandas()
    items = w.manifests.item_rows.toPandas()
    ents = w.entities.toPandas()
    classes = w.dims.classes.toPandas()
    units = w.dims.units.toPandas()
    factor = {int(r.codigo_unidade): {"TON": 1, "KG": 1000}.get(str(r.sigla).strip().upper()) for r in units.itertuples()}
    facts = facts[~facts["situacao"].fillna("").str.upper().str.startswith("CANCELADO")]
    df = items.merge(facts, on="numero_mtr")
    df["factor"] = df["codigo_unidade"].map(lambda u: factor.get(int(u)) if pd.notna(u) else None)
    df = df[df["factor"].notna()]
    qty = df["quantidade_recebida"].where(df["quantidade_recebida"].notna(), df["quantidade_indicada"])
    df["toneladas"] = [Decimal(q) / Decimal(int(f)) for q, f in zip(qty, df["factor"])]
    df = df.merge(ents[["cpf_cnpj", "codigo_municipio_ibge", "uf"]].rename(columns={"cpf_cnpj": "gerador_cpf_cnpj"}), on="gerador_cpf_cnpj", how="left")
    df = df.merge(classes[["codigo_classe", "descricao"]].rename(columns={"descricao": "classe"}), on="codigo_classe", how="left")
    df["ano"] = df["data_emissao"].map(lambda d: d.year if isinstance(d, dt.date) else None)
    return df


def test_bands_equal_brute_force(spark, sf001):
    w = build_warehouse(inputs(spark, sf001), RUN_TS)
    edges = (10, 50, 100, 500, 1000, 5000)
    got = {
        tuple(r[k] for k in KEYS): (r.toneladas, r.faixa, r.geradores, r.tratamento_principal)
        for r in rp.municipality_volume_bands(scoped_of(w), edges).collect()
    }
    df = brute_scoped(w)
    want = {}
    for key, g in df.groupby([df[k].astype(object).where(df[k].notna(), None) for k in KEYS], dropna=False):
        key = tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in key)
        total = sum(g["toneladas"], Decimal(0))
        by_treat = {}
        for t, q in zip(g["tratamento"], g["toneladas"]):
            if t is not None and not (isinstance(t, float) and pd.isna(t)):
                by_treat[t] = by_treat.get(t, Decimal(0)) + q
        lead = min(by_treat, key=lambda t: (-by_treat[t], t)) if by_treat else None
        t4 = q4(total)
        band = f"<{edges[0]}" if t4 < edges[0] else next(
            (f"{lo}-{hi}" for lo, hi in zip(edges, edges[1:]) if lo <= t4 < hi), f">={edges[-1]}"
        )
        want[tuple(int(v) if isinstance(v, float) else v for v in key)] = (
            q4(total), band, g["gerador_cpf_cnpj"].nunique(), lead,
        )
    norm = {tuple(int(v) if isinstance(v, float) else v for v in k): v for k, v in got.items()}
    assert norm == want
    assert len(got) > 0


def test_monthly_extract_divides_by_all_months(spark, sf001):
    w = build_warehouse(inputs(spark, sf001), RUN_TS)
    scoped = scoped_of(w)
    one = {(r.codigo_municipio_ibge, r.grupo): r.toneladas_mes for r in rp.monthly_volume_extract(scoped, dt.date(2026, 6, 1), 12).collect()}
    df = brute_scoped(w)
    df = df[df["data_emissao"].map(lambda d: isinstance(d, dt.date) and dt.date(2025, 7, 1) <= d <= dt.date(2026, 6, 30))]
    want = {}
    for (m, c), g in df.groupby([df["codigo_municipio_ibge"].astype(object), df["classe"].astype(object)], dropna=False):
        total = sum(g["toneladas"], Decimal(0))
        if total > 0:
            want[(None if pd.isna(m) else int(m), None if (isinstance(c, float) and pd.isna(c)) else c)] = q4(total / 12)
    assert one == want


def made_up_movements(spark, seed: int):
    """Random transports between made-up generators and facilities, as (rows, scoped items, facts)."""
    rng = random.Random(seed)
    home = {f"g{n}": rng.choice([None, 1, 2, 3, 4, 5, 6, 99]) for n in range(40)}
    dates = [None, dt.date(1900, 1, 1), *[dt.date(2024, m, d) for m in (1, 2, 5) for d in (1, 28)]]
    moves = []
    for n in range(300):
        giver, taker = rng.choice(list(home)), rng.choice(["g1", "g2", "g3", "f1"])
        moves.append((str(n), "Salvo", giver, taker, rng.choice(dates), home[giver], rng.choice([None, "A", "B", "C"]), rng.choice([None, 2023, 2024]),
                      Decimal(rng.randrange(1, 10**6)).scaleb(-5)))
    schema = ("numero_mtr string, situacao string, gerador_cpf_cnpj string, destinador_cpf_cnpj string, data_recebimento date, "
              "codigo_municipio_ibge int, classe string, ano int, toneladas decimal(38,8)")
    scoped = spark.createDataFrame(moves, schema)
    return moves, scoped, scoped.select("numero_mtr", "situacao", "destinador_cpf_cnpj", "data_recebimento")


def test_balances_equal_brute_force(spark):
    moves, scoped, facts = made_up_movements(spark, 1)
    arrived = [m for m in moves if m[4] and m[4].year > 1900]
    month = lambda m: m[4].replace(day=1)
    want = set()
    for facility in {m[3] for m in arrived}:
        taken, sent = [m for m in arrived if m[3] == facility], [m for m in arrived if m[2] == facility]
        for mes in {month(m) for m in taken + sent}:
            total = lambda side, keep: sum((m[8] for m in side if keep(month(m))), Decimal(0))
            balance = total(taken, lambda x: x <= mes) - total(sent, lambda x: x <= mes)
            want.add((facility, mes, q4(total(taken, mes.__eq__)), q4(total(sent, mes.__eq__)), q4(balance)))
    got = [tuple(r) for r in rp.facility_mass_balance(facts, scoped).collect()]
    assert set(got) == want and len(got) == len(want)


def test_small_places_are_pooled_upwards(spark):
    moves, scoped, _ = made_up_movements(spark, 2)
    # Municipality 5 has no mesoregion, 99 is not known.
    places = {1: (10, "SP"), 2: (10, "SP"), 3: (20, "SP"), 4: (30, "RJ"), 5: (None, "RJ"), 6: (30, "RJ")}
    municipalities = spark.createDataFrame([(c, *p) for c, p in places.items()], "codigo_municipio_ibge int, mesorregiao_id int, uf string")
    levels = {
        "municipio": lambda c: c if c in places else None,
        "mesorregiao": lambda c: places.get(c, (None,))[0],
        "uf": lambda c: places.get(c, (None, None))[1],
        "pais": lambda c: "BR",
    }
    seen = set()
    for least in (1, 3, 5, 30):
        want = set()
        for classe, ano in {(m[6], m[7]) for m in moves}:
            left = [m for m in moves if (m[6], m[7]) == (classe, ano)]
            for nivel, place in levels.items():
                for local in {place(m[5]) for m in left} - {None}:
                    pool = [m for m in left if place(m[5]) == local]
                    generators = len({m[2] for m in pool})
                    if generators >= least:
                        want.add((nivel, str(local), classe, ano, q4(sum(m[8] for m in pool)), "<1000", generators))
                        left = [m for m in left if m not in pool]
        got = [tuple(r) for r in rp.pooled_volumes(scoped, municipalities, least).collect()]
        assert set(got) == want and len(got) == len(want)
        seen |= {r[0] for r in got}
    assert seen == set(levels)
