"""Queries that build and profile the dense panel and its variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.jobs import panels
from shelfcast.operators import estimates
from shelfcast.plans.tables import load_history_panel, load_table, get_table_path
from shelfcast.sources.workspace import make_unique_path


def panel_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel's distinct dates, shops, items and populated cells."""
    sales_path = get_table_path(data_dir, "daily_sales")
    return panels.describe_panel(
        spark, sales_path, make_unique_path(spark, "domain")
    ).table


def densify_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with every missing (date, shop, item) combination zero-filled."""
    sales_path = get_table_path(data_dir, "daily_sales")
    return panels.densify(
        spark, sales_path, make_unique_path(spark, "panel"), store=False
    ).table


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing (date, shop, item) combinations that will be zero-filled."""
    return load_history_panel(spark, data_dir).missing_cells()


def densify_full_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense panel, also zero-filling days when the whole chain was closed."""
    return load_history_panel(spark, data_dir).every_day().dense()


def densify_observed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense panel for only the (shop, item) pairs observed in the history."""
    return load_history_panel(spark, data_dir).reporting_series().dense()


def densify_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the panel only on dates when a shop lists an item, and flag unlisted sales."""
    assortment_df = load_table(spark, data_dir, "assortment")
    return (
        load_history_panel(spark, data_dir)
        .while_listed(assortment_df)
        .dense_with_listing()
    )


def approx_panel_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of items, series and populated cells, by month and overall."""
    return estimates.estimate_monthly_cardinality(
        load_table(spark, data_dir, "daily_sales").dropna()
    )


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales quantiles per item, for setting outlier thresholds."""
    return estimates.estimate_quantiles(
        load_table(spark, data_dir, "daily_sales").dropna(), "item", col("sale")
    )
