"""Jobs that generate synthetic sales from stored seasonal settings and evaluate the model on them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, lit

from shelfcast.functions.dates import date_literal, parse_date
from shelfcast.jobs.loading import scan_sales
from shelfcast.jobs.outcome import JobResult, finish_job
from shelfcast.jobs.reporting import forecast_and_score
from shelfcast.layout import HORIZON, SHOP_ITEM, Layout
from shelfcast.operators import seasonal
from shelfcast.operators.panel import Panel
from shelfcast.sources import schemas
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import validate_output_path, sibling_path
from shelfcast.sources.quarantine import quarantine


def build_sales(
    spark: SparkSession, settings_path: str, start: str, days: int, output_path: str
) -> JobResult:
    """Write sparse sales generated from the settings for `days` days from `start` (yyyy-MM-dd)."""
    start_date = date_literal(parse_date(start))
    validate_output_path(spark, output_path, settings_path)
    settings = read_table(spark, settings_path, schemas.SEASONAL_SETTINGS)
    n_series = settings.count()
    sales = write_table(
        seasonal.generate_seasonal_sales(settings, start_date, days, n_series),
        output_path,
    )
    return finish_job("build_sales", sales, series=n_series)


def extend_sales(
    spark: SparkSession,
    sales_path: str,
    settings_path: str,
    output_path: str,
    days: int = 2 * HORIZON,
    stored_as: Layout = SHOP_ITEM,
) -> JobResult:
    """Generate the next `days` days of sales for a history's shops and items as a separate table.

    Shop-item pairs without settings are written to `<output_path>_unmatched`.
    """
    validate_output_path(spark, output_path, sales_path, settings_path)
    panel = Panel.of(scan_sales(spark, sales_path, stored_as))
    settings = read_table(spark, settings_path, schemas.SEASONAL_SETTINGS)
    n_unmatched = _quarantine_unmatched(
        panel.series, settings, sibling_path(output_path, "unmatched")
    )
    start_date = date_add(panel.last_date, 1)
    matched_settings = settings.join(
        panel.series.hint("merge"), panel.keys, "left_semi"
    )
    future_sales = write_table(
        seasonal.generate_seasonal_sales(
            matched_settings, start_date, days, panel.n_series
        ),
        output_path,
    )
    return finish_job("extend_sales", future_sales, series_without_settings=n_unmatched)


def run_trial(
    spark: SparkSession,
    settings_path: str,
    start: str,
    days: int,
    output_dir: str,
    alignment: str = "shifted",
) -> JobResult:
    """Evaluate the model on synthetic sales: train on `days` days and score on the next 56.

    Writes `sales`, `actuals`, and the forecasts with their report and scores to `output_dir`.
    """
    sales_path = f"{output_dir}/sales"
    actuals_path = f"{output_dir}/actuals"
    holdout_start = parse_date(start) + timedelta(days)
    build_sales(spark, settings_path, start, days, sales_path)
    build_sales(
        spark, settings_path, holdout_start.isoformat(), 2 * HORIZON, actuals_path
    )
    return forecast_and_score(spark, sales_path, actuals_path, alignment=alignment)


def compare_with_curve(
    spark: SparkSession, sales_path: str, settings_path: str, unmatched_path: str
) -> JobResult:
    """Add the seasonal level to the sales, writing series without settings to `unmatched_path`."""
    validate_output_path(spark, unmatched_path, sales_path, settings_path)
    sales = read_table(spark, sales_path, schemas.SALES).dropna()
    settings = read_table(spark, settings_path, schemas.SEASONAL_SETTINGS)
    series = sales.select(*SHOP_ITEM.keys).distinct()
    n_unmatched = _quarantine_unmatched(series, settings, unmatched_path)
    sales_with_level = seasonal.with_seasonal_level(sales, settings)
    return finish_job(
        "compare_with_curve", sales_with_level, series_without_settings=n_unmatched
    )


def _quarantine_unmatched(series: DataFrame, settings: DataFrame, path: str) -> int:
    return quarantine(
        seasonal.find_series_without_settings(series, settings),
        lit("no settings"),
        path,
    )
