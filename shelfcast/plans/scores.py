"""Accuracy queries for current forecasts and archived forecast runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.jobs import reporting
from shelfcast.jobs.forecasting import prediction_path
from shelfcast.jobs.loading import ZeroFillScope
from shelfcast.models import comparison, regression
from shelfcast.operators import archive, estimates, reports, scoring
from shelfcast.operators.features import LONG_INTERVALS, FeatureSet
from shelfcast.plans.tables import (
    load_history_panel,
    load_holdout_panel,
    load_table,
    get_table_path,
)
from shelfcast.sources.workspace import make_unique_path


def score_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each forecast against holdout sales shifted by one forecast horizon of rows."""
    forecasts_path = get_table_path(data_dir, "stored_forecasts")
    actuals_path = get_table_path(data_dir, "holdout_sales")
    return reporting.score_forecasts(
        spark, forecasts_path, actuals_path, make_unique_path(spark, "scores")
    ).table


def score_forecasts_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each forecast against the actuals for its target dates."""
    forecasts_path = get_table_path(data_dir, "stored_forecasts")
    actuals_path = get_table_path(data_dir, "holdout_sales")
    output_path = make_unique_path(spark, "scores")
    return reporting.score_forecasts(
        spark, forecasts_path, actuals_path, output_path, "aligned"
    ).table


def score_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the score report as text and return its lines, including the final means."""
    forecasts_path = get_table_path(data_dir, "stored_forecasts")
    actuals_path = get_table_path(data_dir, "holdout_sales")
    output_path = make_unique_path(spark, "scores")
    text_path = make_unique_path(spark, "score_sheet")
    result = reporting.score_forecasts(
        spark, forecasts_path, actuals_path, output_path, text_path=text_path
    )
    return reports.format_score_lines(result.table)


def score_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall accuracy for both alignments, weighting all forecasts equally."""
    forecasts = load_table(spark, data_dir, "stored_forecasts")
    actuals = load_holdout_panel(spark, data_dir)

    def score_alignment(alignment: str) -> DataFrame:
        overall = scoring.compute_overall_score(
            scoring.score_series(forecasts, actuals, alignment)
        )
        return overall.select(lit(alignment).alias("alignment"), "*")

    return reduce(DataFrame.unionByName, map(score_alignment, scoring.ALIGNMENTS))


def forecast_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: train on the history, save, report and score against the holdout."""
    sales_path = get_table_path(data_dir, "daily_sales")
    actuals_path = get_table_path(data_dir, "holdout_sales")
    output_path = prediction_path(make_unique_path(spark, "daily_sales"))
    return reporting.forecast_and_score(
        spark, sales_path, actuals_path, output_path
    ).table


def assortment_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with zero fill on listed days only, 1 to 512-day intervals and mean fill."""
    result = reporting.forecast_and_score(
        spark,
        get_table_path(data_dir, "daily_sales"),
        get_table_path(data_dir, "holdout_sales"),
        prediction_path(make_unique_path(spark, "daily_sales")),
        features=FeatureSet(LONG_INTERVALS),
        scope=ZeroFillScope(assortment_path=get_table_path(data_dir, "assortment")),
        fill="mean",
        cutoff=regression.COARSE_CUTOFF,
    )
    return result.table.filter(col("n") > 0)


def compare_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout errors of all eleven models."""
    history = load_history_panel(spark, data_dir)
    actuals = load_holdout_panel(spark, data_dir)
    return comparison.compare(list(comparison.MODELS), history, actuals)


def score_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for each forecast step, from day 1 to day 28."""
    return scoring.score_by_step(_load_current_pairs(spark, data_dir))


def score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and bias at the shop, item and chain levels."""
    return scoring.score_by_group(_load_current_pairs(spark, data_dir))


def score_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the report's weekly totals, which planners use for ordering, against actual sales."""
    return scoring.score_by_week(_load_current_pairs(spark, data_dir))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skill scores against a naive baseline that repeats the last four weeks."""
    actuals = load_holdout_panel(spark, data_dir)
    history = load_history_panel(spark, data_dir)
    return scoring.compute_skill_scores(
        load_table(spark, data_dir, "stored_forecasts"), actuals, history
    )


def worst_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten items with the highest forecast error per shop, for planner review."""
    return scoring.get_worst_items(_load_current_pairs(spark, data_dir))


def archive_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by run and forecast week to monitor for degradation."""
    return archive.compute_run_accuracy(_load_archived_pairs(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each run revised a series' forecast for the same target dates."""
    return archive.compute_revisions(load_table(spark, data_dir, "forecast_archive"))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 80% prediction intervals to current forecasts, based on each series' past errors."""
    forecasts = load_table(spark, data_dir, "stored_forecasts")
    return archive.with_prediction_intervals(
        forecasts, _load_archived_pairs(spark, data_dir)
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate absolute error quantiles per forecast step across all archived runs."""
    return estimates.estimate_quantiles(
        _load_archived_pairs(spark, data_dir), "step", F.abs(scoring.forecast_error())
    )


def _load_current_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = load_table(spark, data_dir, "stored_forecasts")
    return scoring.join_actuals(forecasts, load_holdout_panel(spark, data_dir))


def _load_archived_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = load_table(spark, data_dir, "daily_sales").dropna()
    return archive.join_archived_actuals(
        load_table(spark, data_dir, "forecast_archive"), sales
    )
