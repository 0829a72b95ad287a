"""Aggregate order lines into daily fact tables by supplier region and part type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.layout import Layout
from shelfcast.operators.facts import daily_totals, sparsify
from shelfcast.operators.joins import lookup_join

REGION_PART_TYPE = Layout(keys=("region", "part_type"))

# Quantities above this threshold are treated as data entry errors.
_MAX_QUANTITY = 1e9


def aggregate_shipped_units(
    lines: DataFrame, suppliers: DataFrame, nations: DataFrame, parts: DataFrame
) -> DataFrame:
    """Sum valid quantities into a sparse daily fact table, truncating each toward zero first."""
    valid_lines = lines.filter(F.abs("l_quantity") <= _MAX_QUANTITY)
    units = col("l_quantity").cast("long")
    return sparsify(
        _aggregate_daily(valid_lines, units, suppliers, nations, parts),
        REGION_PART_TYPE,
    )


def aggregate_shipped_quantities(
    lines: DataFrame, suppliers: DataFrame, nations: DataFrame, parts: DataFrame
) -> DataFrame:
    """Sum all finite quantities by day, preserving fractional and negative values."""
    finite_lines = lines.filter(F.abs("l_quantity") < float("inf"))
    return _aggregate_daily(finite_lines, col("l_quantity"), suppliers, nations, parts)


def _aggregate_daily(
    lines: DataFrame,
    quantity: Column,
    suppliers: DataFrame,
    nations: DataFrame,
    parts: DataFrame,
) -> DataFrame:
    """Sum `quantity` by day, excluding lines with no ship date, supplier nation or part type."""
    nations = nations.selectExpr("n_nationkey AS s_nationkey", "n_regionkey AS region")
    supplier_regions = lookup_join(suppliers, nations, ["s_nationkey"], "inner")
    supplier_regions = supplier_regions.selectExpr("s_suppkey AS l_suppkey", "region")
    part_types = parts.selectExpr(
        "p_partkey AS l_partkey", "p_type AS part_type"
    ).dropna()
    ship_date = col("l_shipdate").cast("date")
    lines = lines.select(
        "l_suppkey", "l_partkey", ship_date.alias("sale_date"), quantity.alias("sale")
    )
    lines = lookup_join(lines.dropna(), supplier_regions, ["l_suppkey"], "inner")
    return daily_totals(
        lookup_join(lines, part_types, ["l_partkey"], "inner"), REGION_PART_TYPE
    )
