"""Report jobs: volume reports over a full refresh of the warehouse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wasteflow.operators import reports as rp
from wasteflow.plans.context import RUN_TS, Run
from wasteflow.plans.normalize import Warehouse, build_warehouse, inputs

# Last complete month of the default planning day.
AS_OF_MONTH = dt.date(2026, 6, 1)


def scoped_of(w: Warehouse) -> DataFrame:
    m = w.manifests
    return rp.scoped_tonnes(m.facts, m.item_rows, w.entities, w.dims.classes, w.dims.units)


def warehouse_of(spark: SparkSession, root: str) -> Warehouse:
    return build_warehouse(inputs(spark, root), RUN_TS)


def municipality_volume_bands(
    spark: SparkSession, root: str, edges: Sequence[int] = rp.BAND_EDGES
) -> DataFrame:
    """Tonnes, band, generators and leading treatment per municipality,
    state, class and year."""
    return rp.municipality_volume_bands(scoped_of(warehouse_of(spark, root)), edges)


def municipality_waste_flows(spark: SparkSession, root: str) -> DataFrame:
    """Tonnes moved between municipalities per class and year, with the leading carrier."""
    w = warehouse_of(spark, root)
    return rp.municipality_waste_flows(scoped_of(w), w.entities)


def size_region_market(spark: SparkSession, root: str, prices: DataFrame | None = None) -> DataFrame:
    """Main waste code, tonnes, companies and market value per company
    size, industry, mesoregion and year."""
    w = warehouse_of(spark, root)
    return rp.size_region_market(scoped_of(w), w.dims.municipalities, prices)


def monthly_volume_extract(
    spark: SparkSession,
    root: str,
    as_of_month: dt.date = AS_OF_MONTH,
    months: int = 12,
    by: str = "class",
    **filters,
) -> DataFrame:
    """Mean monthly tonnes and main treatment per municipality and class or code."""
    return rp.monthly_volume_extract(scoped_of(warehouse_of(spark, root)), as_of_month, months, by, **filters)


def market_report_release_job(spark: SparkSession, root: str, min_generators: int = 3, run: Run | None = None) -> DataFrame:
    """Publish tonnes per place, class and year, small places pooled so that
    no figure tells about fewer than `min_generators` generators."""
    w = warehouse_of(spark, root)
    run = run or Run(spark, "market_report_release_job")
    return run.write(rp.pooled_volumes(scoped_of(w), w.dims.municipalities, min_generators), "market_report")


def facility_mass_balance(spark: SparkSession, root: str) -> DataFrame:
    """Tonnes taken in and sent on by each receiving facility per month, with the running balance."""
    w = warehouse_of(spark, root)
    return rp.facility_mass_balance(w.manifests.facts, scoped_of(w))
