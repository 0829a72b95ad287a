"""Queries that generate and evaluate sales using the stored seasonal parameters."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import seasonal
from shelfcast.plans.tables import get_table_path
from shelfcast.sources.workspace import make_unique_path

# Date range of the worked example in the README.
EXAMPLE_START = "2015-03-21"
EXAMPLE_DAYS = 1000


def seasonal_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write 1000 days of sparse sales from each series' seasonal curve."""
    settings_path = get_table_path(data_dir, "series_params")
    output_path = make_unique_path(spark, "seasonal_sales")
    return seasonal.build_sales(
        spark, settings_path, EXAMPLE_START, EXAMPLE_DAYS, output_path
    ).table


def seasonal_panel_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the next 56 days of seasonal sales for the shops and items in the history."""
    sales_path = get_table_path(data_dir, "daily_sales")
    settings_path = get_table_path(data_dir, "series_params")
    return seasonal.extend_sales(
        spark, sales_path, settings_path, make_unique_path(spark, "next_period")
    ).table


def seasonal_trial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the main model on 1000 days of each seasonal curve and score it on the next 56."""
    settings_path = get_table_path(data_dir, "series_params")
    output_dir = make_unique_path(spark, "trial")
    return seasonal.run_trial(
        spark, settings_path, EXAMPLE_START, EXAMPLE_DAYS, output_dir
    ).table


def seasonal_level_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the series' seasonal level and the residual to each sales row."""
    sales_path = get_table_path(data_dir, "daily_sales")
    settings_path = get_table_path(data_dir, "series_params")
    return seasonal.compare_with_curve(
        spark, sales_path, settings_path, make_unique_path(spark, "unmatched")
    ).table
