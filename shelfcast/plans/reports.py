"""Queries that validate, publish and report on forecast tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.jobs import forecasting, reporting
from shelfcast.operators import reports
from shelfcast.operators.quality import get_forecast_status
from shelfcast.plans.tables import load_history_panel, load_table, get_table_path
from shelfcast.sources.workspace import make_unique_path

EXAMPLE_SELECTIONS = {
    "shop_item": {"shop": 1, "item": 2},
    "shop": {"shop": 0},
    "item": {"item": 2},
}


def validate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every series has 28 valid forecast values and every forecast matches a series."""
    forecasts_df = load_table(spark, data_dir, "stored_forecasts")
    return get_forecast_status(forecasts_df, load_history_panel(spark, data_dir).series)


def publish_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest valid forecast for each series from the archived runs."""
    archive_path = get_table_path(data_dir, "forecast_archive")
    return forecasting.publish_runs(
        spark, archive_path, make_unique_path(spark, "current_forecasts")
    ).table


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of rounded daily units and weekly totals for each shop and item."""
    return reporting.weekly_report(
        spark, get_table_path(data_dir, "stored_forecasts")
    ).table


def weekly_report_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly report for three example filters: by shop and item, by shop and by item."""
    forecasts_df = load_table(spark, data_dir, "stored_forecasts")
    filtered_dfs = [
        reports.filter_forecasts(forecasts_df, **filters).select(
            lit(name).alias("selection"), "*"
        )
        for name, filters in EXAMPLE_SELECTIONS.items()
    ]
    return reports.build_weekly_report(reduce(DataFrame.unionByName, filtered_dfs))


def report_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the weekly report as text and return one row per line."""
    forecasts_path = get_table_path(data_dir, "stored_forecasts")
    report_df = reporting.text_report(
        spark, forecasts_path, make_unique_path(spark, "report")
    ).table
    return reports.explode_report_lines(report_df)


def dated_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series and forecast date, for joining with orders, stock or sales."""
    sales_df = load_table(spark, data_dir, "daily_sales").dropna()
    return reports.build_dated_forecasts(
        load_table(spark, data_dir, "stored_forecasts"), sales_df
    )


def forecast_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly forecast units by shop, by item and chain-wide for purchasing and staffing."""
    return reports.aggregate_weekly_totals(
        load_table(spark, data_dir, "stored_forecasts")
    )
