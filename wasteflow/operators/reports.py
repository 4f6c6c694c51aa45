"""Volume reports over the normalised warehouse.

Every report starts from the same scoped, tonnage-converted item table
(`scoped_tonnes`): accepted items joined to their manifest, the generator
entity and the class and unit dimensions.  Reports then aggregate twice: a
fine grouping (group + candidate "main" value) that Spark combines
map-side, then a coarse pick of the main value per group with an ordered
`min` over a struct.  No step collects a group's rows, so a municipality or
company holding a large share of the volume is still reduced partially
before each shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.functions.columns import lookup_key, parse_date
from wasteflow.operators.warehouse import CANCELLED_PREFIX, NOT_RECEIVED

TONNES = "decimal(38,4)"
# Scale kept while summing, so that kilograms converted to tonnes are not
# rounded item by item; the group totals are rounded to TONNES at the end.
TONNES_EXACT = "decimal(38,8)"
MONEY = "decimal(38,2)"

# Unit abbreviations counted as tonnage, with their factor to tonnes.
TONNE_FACTORS = {"TON": 1, "KG": 1000}

# Lower edges (inclusive) of the tonnage bands.
BAND_EDGES = (1000, 2000, 5000, 10000, 20000, 50000)

PERIOD_MONTHS = (1, 3, 6, 12, 24)

# Places that small municipalities are pooled into, from the smallest up.
POOLS = ("mesorregiao", "uf", "pais")
COUNTRY = "BR"


def in_scope(facts: DataFrame) -> DataFrame:
    """Manifests that reports count: all but cancelled ones."""
    return facts.filter(~F.coalesce(F.upper("situacao").startswith(CANCELLED_PREFIX), F.lit(False)))


def scoped_tonnes(
    facts: DataFrame,
    items: DataFrame,
    entities: DataFrame,
    classes: DataFrame,
    units: DataFrame,
) -> DataFrame:
    """One row per counted item: tonnes plus the manifest's and generator's attributes.

    Quantity is the received one, else the indicated one.  Only TON and KG
    items count; cancelled manifests are out.  The generator's registered
    municipality, state, size and industry come from its entity; persons
    carry NULLs there and so form NULL groups."""
    factor = F.lit(None).cast("int")
    unit_key = lookup_key("sigla")
    for sigla, f in TONNE_FACTORS.items():
        factor = F.when(unit_key == sigla, F.lit(f)).otherwise(factor)
    unit_factors = units.select("codigo_unidade", factor.alias("_factor")).filter(
        F.col("_factor").isNotNull()
    )
    class_names = classes.select("codigo_classe", F.col("descricao").alias("classe"))
    scoped_facts = in_scope(facts).select(
        "numero_mtr",
        "situacao",
        "tratamento",
        "data_emissao",
        "data_recebimento",
        "gerador_cpf_cnpj",
        "transportador_cpf_cnpj",
        "destinador_cpf_cnpj",
    )
    quantity = F.coalesce("quantidade_recebida", "quantidade_indicada")
    counted = items.join(unit_factors, "codigo_unidade", "inner").select(
        "numero_mtr",
        "codigo_residuo",
        "codigo_classe",
        (quantity.cast(TONNES_EXACT) / F.col("_factor")).cast(TONNES_EXACT).alias("toneladas"),
    )
    generator = entities.select(
        F.col("cpf_cnpj").alias("gerador_cpf_cnpj"),
        "tipo_pessoa",
        "codigo_municipio_ibge",
        "uf",
        "porte",
        "cnae_principal",
    )
    return (
        counted.join(scoped_facts, "numero_mtr", "inner")
        .join(generator, "gerador_cpf_cnpj", "left")
        .join(class_names, "codigo_classe", "left")
        .withColumn("ano", F.year("data_emissao"))
        .withColumn("mes", F.trunc("data_emissao", "MM"))
    )


def _left_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left equi-join on group keys that may be NULL (a NULL group is a group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def summed(rows: DataFrame, keys: Sequence[str], candidate: str, *measures: str) -> DataFrame:
    """The measures (by default the tonnes) summed per group, candidate and generator.

    Totals and the leading candidate are both derived from this, so the
    counted items are joined and shuffled once."""
    return rows.groupBy(*keys, candidate, "gerador_cpf_cnpj").agg(*[F.sum(m).alias(m) for m in measures or ("toneladas",)])


def main_value(rows: DataFrame, keys: Sequence[str], candidate: str, weight: str = "toneladas") -> DataFrame:
    """Per group, the candidate with the largest summed weight; ties go to
    the smallest candidate.  NULL candidates never win."""
    fine = rows.groupBy(*keys, candidate).agg(F.sum(weight).alias("_w"))
    best = F.struct((-F.col("_w")).alias("_neg"), F.col(candidate).alias("_v"))
    return fine.groupBy(*keys).agg(F.min(F.when(F.col(candidate).isNotNull(), best)).alias("_best")).select(
        *keys, F.col("_best._v").alias(candidate)
    )


def band(total: Column, edges: Sequence[int] = BAND_EDGES) -> Column:
    """Band label of a total: '<e0', 'e0-e1', ..., '>=eN' (lower edge inclusive)."""
    edges = sorted(edges)
    label = F.lit(f">={edges[-1]}")
    for lo, hi in reversed(list(zip(edges[:-1], edges[1:]))):
        label = F.when(total < hi, F.lit(f"{lo}-{hi}")).otherwise(label)
    return F.when(total < edges[0], F.lit(f"<{edges[0]}")).otherwise(label)


def municipality_volume_bands(scoped: DataFrame, edges: Sequence[int] = BAND_EDGES) -> DataFrame:
    """Per municipality, state, class and year: tonnes, band, distinct
    generators and the treatment with most tonnes."""
    keys = ["codigo_municipio_ibge", "uf", "classe", "ano"]
    fine = summed(scoped, keys, "tratamento")
    totals = fine.groupBy(*keys).agg(
        F.sum("toneladas").alias("_t"),
        F.count_distinct("gerador_cpf_cnpj").alias("geradores"),
    )
    # Groups whose manifests all lack a treatment keep a NULL leading one.
    with_leading = _left_null_safe(totals, main_value(fine, keys, "tratamento"), keys)
    toneladas = F.col("_t").cast(TONNES)
    return with_leading.select(
        *keys,
        toneladas.alias("toneladas"),
        band(toneladas, edges).alias("faixa"),
        F.col("geradores").cast("bigint").alias("geradores"),
        F.col("tratamento").alias("tratamento_principal"),
    )


def municipality_waste_flows(scoped: DataFrame, entities: DataFrame) -> DataFrame:
    """Per generator municipality, receiver municipality, class and year:
    tonnes, manifests and the carrier with most tonnes.

    Persons and companies without a municipality form NULL groups.  A
    manifest has one carrier, so the carriers' counts add up to the group's."""
    keys = ["origem", "destino", "classe", "ano"]
    receiver = entities.select(F.col("cpf_cnpj").alias("destinador_cpf_cnpj"), F.col("codigo_municipio_ibge").alias("destino"))
    carrier = F.col("transportador_cpf_cnpj")
    return (
        scoped.withColumnRenamed("codigo_municipio_ibge", "origem")
        .join(receiver, "destinador_cpf_cnpj", "left")
        .groupBy(*keys, carrier)
        .agg(F.sum("toneladas").alias("_t"), F.count_distinct("numero_mtr").alias("_n"))
        .groupBy(*keys)
        .agg(
            F.sum("_t").cast(TONNES).alias("toneladas"),
            F.sum("_n").alias("manifestos"),
            F.min(F.when(carrier.isNotNull(), F.struct((-F.col("_t")).alias("_neg"), carrier.alias("_v"))))["_v"].alias("transportador_principal"),
        )
    )


def size_region_market(
    scoped: DataFrame,
    municipalities: DataFrame,
    prices: DataFrame | None = None,
) -> DataFrame:
    """Per company size, industry, mesoregion and year: main waste code,
    tonnes, distinct companies and market value.

    `prices` holds (codigo_residuo, preco_tonelada); without it the market
    value is NULL."""
    keys = ["porte", "cnae_principal", "mesorregiao", "ano"]
    regions = municipalities.select("codigo_municipio_ibge", "mesorregiao")
    rows = scoped.join(regions, "codigo_municipio_ibge", "left")
    if prices is not None:
        p = prices.select("codigo_residuo", F.col("preco_tonelada").cast("decimal(20,4)").alias("_price"))
        rows = rows.join(p, "codigo_residuo", "left").withColumn("_value", F.col("toneladas") * F.col("_price"))
    else:
        rows = rows.withColumn("_value", F.lit(None).cast(MONEY))
    rows = summed(rows, keys, "codigo_residuo", "toneladas", "_value")
    totals = rows.groupBy(*keys).agg(
        F.sum("toneladas").alias("_t"),
        F.count_distinct("gerador_cpf_cnpj").alias("empresas"),
        F.sum("_value").cast(MONEY).alias("valor_mercado"),
    )
    main = main_value(rows, keys, "codigo_residuo")
    return _left_null_safe(totals, main, keys).select(
        *keys,
        F.col("codigo_residuo").alias("residuo_principal"),
        F.col("_t").cast(TONNES).alias("toneladas"),
        F.col("empresas").cast("bigint").alias("empresas"),
        F.col("valor_mercado").cast(MONEY).alias("valor_mercado"),
    )


def monthly_volume_extract(
    scoped: DataFrame,
    as_of_month: dt.date,
    months: int = 12,
    by: str = "class",
    state: str | None = None,
    municipalities: Sequence[int] | DataFrame | None = None,
    class_or_code: str | None = None,
    treatment: str | None = None,
) -> DataFrame:
    """Mean monthly tonnes and main treatment per municipality and class
    (or waste code) over the `months` months ending with `as_of_month`.

    The mean divides by the number of months in the period, empty months
    included.  `class_or_code` filters the class by lookup key, or the
    waste code by prefix when grouping by code; `municipalities` is a list of
    codes or a DataFrame with `codigo_municipio_ibge`."""
    if months not in PERIOD_MONTHS:
        raise ValueError(f"months must be one of {PERIOD_MONTHS}")
    if by not in ("class", "code"):
        raise ValueError("by must be 'class' or 'code'")
    last = dt.date(as_of_month.year, as_of_month.month, 1)
    first = F.add_months(F.lit(last), -(months - 1))
    rows = scoped.filter((F.col("mes") >= first) & (F.col("mes") <= F.lit(last)))
    if state is not None:
        rows = rows.filter(lookup_key("uf") == lookup_key(F.lit(state)))
    if municipalities is not None:
        if isinstance(municipalities, DataFrame):
            rows = rows.join(municipalities.select("codigo_municipio_ibge").distinct(), "codigo_municipio_ibge", "left_semi")
        else:
            rows = rows.filter(F.col("codigo_municipio_ibge").isin(*list(municipalities)))
    group = F.col("classe") if by == "class" else F.col("codigo_residuo")
    if class_or_code is not None:
        if by == "class":
            rows = rows.filter(lookup_key("classe") == lookup_key(F.lit(class_or_code)))
        else:
            rows = rows.filter(F.col("codigo_residuo").startswith(class_or_code))
    if treatment is not None:
        rows = rows.filter(lookup_key("tratamento") == lookup_key(F.lit(treatment)))
    rows = rows.withColumn("grupo", group)
    keys = ["codigo_municipio_ibge", "grupo"]
    rows = summed(rows, keys, "tratamento")
    totals = rows.groupBy(*keys).agg(F.sum("toneladas").alias("_t")).filter(F.col("_t") > 0)
    main = main_value(rows, keys, "tratamento")
    return _left_null_safe(totals, main, keys).select(
        *keys,
        (F.col("_t") / F.lit(months)).cast(TONNES).alias("toneladas_mes"),
        F.col("tratamento").alias("tratamento_principal"),
    )


def pooled_volumes(
    scoped: DataFrame, municipalities: DataFrame, min_generators: int = 3, edges: Sequence[int] = BAND_EDGES
) -> DataFrame:
    """Tonnes per place, class and year, where no row covers fewer than
    `min_generators` generators.

    A municipality with enough generators is a place of its own.  Those left
    over are pooled per mesoregion, those of pools still too small per state,
    then for the country; what is too small even there is left out.  A
    generator is registered in one municipality, so the counts of a pool's
    municipalities add up, and pooling works on one row per municipality."""
    places = municipalities.select(
        "codigo_municipio_ibge",
        F.col("codigo_municipio_ibge").cast("string").alias("municipio"),
        F.col("mesorregiao_id").cast("string").alias("mesorregiao"),
        "uf",
    )
    rows = (
        scoped.groupBy("codigo_municipio_ibge", "classe", "ano")
        .agg(F.sum("toneladas").alias("_t"), F.count_distinct("gerador_cpf_cnpj").alias("_n"))
        .join(places, "codigo_municipio_ibge", "left")
        .withColumn("pais", F.lit(COUNTRY))
        .withColumn("nivel", F.when(F.col("municipio").isNotNull() & (F.col("_n") >= min_generators), F.lit("municipio")))
    )
    for pool in POOLS:
        left = F.col("nivel").isNull() & F.col(pool).isNotNull()
        generators = F.sum(F.when(left, F.col("_n"))).over(Window.partitionBy("classe", "ano", pool))
        rows = rows.withColumn("nivel", F.when(left & (generators >= min_generators), F.lit(pool)).otherwise(F.col("nivel")))
    local = F.coalesce(*[F.when(F.col("nivel") == level, F.col(level)) for level in ("municipio", *POOLS)])
    toneladas = F.sum("_t").cast(TONNES)
    return (
        rows.filter(F.col("nivel").isNotNull())
        .groupBy("nivel", local.alias("local"), "classe", "ano")
        .agg(toneladas.alias("toneladas"), band(toneladas, edges).alias("faixa"), F.sum("_n").alias("geradores"))
    )


def facility_mass_balance(facts: DataFrame, scoped: DataFrame) -> DataFrame:
    """Per receiving facility and month of receipt: tonnes taken in, tonnes
    sent on as generator, and the running balance of both.

    Only manifests with a receipt date count.  Tonnes are summed per month
    first, so the window of a facility holds one row per month."""
    arrived = F.col("data_recebimento") != parse_date(F.lit(NOT_RECEIVED))
    facilities = in_scope(facts).filter(arrived).select(F.col("destinador_cpf_cnpj").alias("cpf_cnpj")).distinct()
    none = F.lit(0).cast(TONNES_EXACT)

    def side(party: str, taken_in: Column, sent_on: Column) -> Column:
        return F.struct(F.col(party).alias("cpf_cnpj"), taken_in.alias("_in"), sent_on.alias("_out"))

    sides = F.array(side("destinador_cpf_cnpj", F.col("toneladas"), none), side("gerador_cpf_cnpj", none, F.col("toneladas")))
    monthly = (
        scoped.filter(arrived)
        .select(F.trunc("data_recebimento", "MM").alias("mes"), F.inline(sides))
        .groupBy("cpf_cnpj", "mes")
        .agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"))
        .join(facilities, "cpf_cnpj", "left_semi")
    )
    so_far = Window.partitionBy("cpf_cnpj").orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "cpf_cnpj",
        "mes",
        F.col("_in").cast(TONNES).alias("entrada"),
        F.col("_out").cast(TONNES).alias("saida"),
        F.sum(F.col("_in") - F.col("_out")).over(so_far).cast(TONNES).alias("saldo"),
    )


def report_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Groups whose values differ between two editions of a report.

    `change` is 'new', 'gone' or 'changed'; `before` and `after` hold the
    values as structs, NULL in the edition that lacks the group.  A NULL key
    is a key like any other."""
    value = F.struct(*values)
    none = F.lit(None).cast(after.select(value.alias("v")).schema["v"].dataType)
    both = before.select(*keys, value.alias("before"), none.alias("after")).unionByName(
        after.select(*keys, none.alias("before"), value.alias("after"))
    )
    change = F.when(F.col("before").isNull(), F.lit("new")).when(F.col("after").isNull(), F.lit("gone")).otherwise(F.lit("changed"))
    return (
        both.groupBy(*keys)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .select(*keys, change.alias("change"), "before", "after")
    )
