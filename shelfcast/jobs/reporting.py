"""Jobs that report on stored forecasts and score them against actual sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.predictions import is_valid_prediction
from shelfcast.jobs.forecasting import forecast_sales, prediction_path
from shelfcast.jobs.loading import (
    FULL_GRID,
    ZeroFillScope,
    build_sales_panel,
    read_sales,
    scan_sales,
)
from shelfcast.jobs.outcome import JobResult, finish_job
from shelfcast.layout import SHOP_ITEM, Layout
from shelfcast.models.regression import CUTOFF
from shelfcast.operators import reports, scoring
from shelfcast.operators.features import STANDARD, FeatureSet
from shelfcast.sources import schemas
from shelfcast.sources.parquet import read_table, write_with_metrics, write_table
from shelfcast.sources.paths import validate_output_path, sibling_path


def report_sales_forecast(
    spark: SparkSession,
    sales_path: str,
    shop: int | None = None,
    item: int | None = None,
) -> JobResult:
    """Build the weekly report from the stored forecasts for a sales table."""
    return weekly_report(spark, prediction_path(sales_path), shop, item)


def weekly_report(
    spark: SparkSession,
    forecasts_path: str,
    shop: int | None = None,
    item: int | None = None,
) -> JobResult:
    """Report four weeks of each valid forecast in whole units, with optional shop and item filters."""
    forecasts, n_invalid = _select_forecasts(spark, forecasts_path, shop, item)
    return finish_job(
        "weekly_report", reports.build_weekly_report(forecasts), left_out=n_invalid
    )


def text_report(
    spark: SparkSession,
    forecasts_path: str,
    text_path: str | None = None,
    shop: int | None = None,
    item: int | None = None,
) -> JobResult:
    """Format the weekly report as one text block per forecast, writing it to `text_path` if given."""
    forecasts, n_invalid = _select_forecasts(spark, forecasts_path, shop, item)
    blocks = reports.format_report_blocks(forecasts)
    if text_path is not None:
        validate_output_path(spark, text_path, forecasts_path)
        reports.format_report_text(blocks).write.mode("overwrite").text(text_path)
    return finish_job("text_report", blocks, left_out=n_invalid)


def score_forecasts(
    spark: SparkSession,
    forecasts_path: str,
    actuals_path: str,
    output_path: str | None = None,
    alignment: str = "shifted",
    text_path: str | None = None,
    stored_as: Layout = SHOP_ITEM,
    assortment_path: str | None = None,
) -> JobResult:
    """Write each forecast's errors, by default to `<forecasts_path>_scores`.

    The metrics are the unweighted mean errors and the counts of scored and unscored forecasts.
    See `scoring.join_actuals` for the alignments. Set `text_path` to also write the scores as text.
    With an assortment, missing actuals count as zero sales only while the series was listed.
    """
    forecasts = read_table(spark, forecasts_path, schemas.FORECASTS)
    output_path = output_path or sibling_path(forecasts_path, "scores")
    validate_output_path(spark, output_path, forecasts_path)
    actuals, n_rejected = read_sales(spark, actuals_path, output_path, stored_as)
    panel = build_sales_panel(actuals, ZeroFillScope(assortment_path=assortment_path))
    scores = scoring.score_series(forecasts, panel, alignment)
    stored_scores, metrics = write_with_metrics(
        scores, output_path, **scoring.overall_metrics()
    )
    if text_path is not None:
        validate_output_path(
            spark, text_path, forecasts_path, actuals_path, output_path
        )
        reports.format_score_text(reports.format_score_lines(stored_scores)).write.mode(
            "overwrite"
        ).text(text_path)
    return finish_job(
        "score_forecasts", stored_scores, rejected_actuals=n_rejected, **metrics
    )


def forecast_and_score(
    spark: SparkSession,
    sales_path: str,
    actuals_path: str,
    output_path: str | None = None,
    alignment: str = "shifted",
    features: FeatureSet = STANDARD,
    stored_as: Layout = SHOP_ITEM,
    scope: ZeroFillScope = FULL_GRID,
    fill: str = "one",
    cutoff: float = CUTOFF,
) -> JobResult:
    """Forecast sales, then write the `_report` and `_scores` tables from the stored forecasts."""
    output_path = output_path or prediction_path(sales_path)
    # Fail fast on invalid actuals, before the expensive training step.
    scan_sales(spark, actuals_path, stored_as)
    validate_output_path(spark, output_path, actuals_path)
    forecast_result = forecast_sales(
        spark, sales_path, output_path, features, stored_as, scope, fill, cutoff
    )
    write_table(
        reports.build_weekly_report(forecast_result.table),
        sibling_path(output_path, "report"),
    )
    score_result = score_forecasts(
        spark,
        output_path,
        actuals_path,
        alignment=alignment,
        stored_as=stored_as,
        assortment_path=scope.assortment_path,
    )
    return finish_job(
        "forecast_and_score",
        score_result.table,
        **forecast_result.metrics,
        **score_result.metrics
    )


def _select_forecasts(
    spark: SparkSession, forecasts_path: str, shop: int | None, item: int | None
) -> tuple[DataFrame, int]:
    all_forecasts = read_table(spark, forecasts_path, schemas.FORECASTS)
    forecasts = reports.filter_forecasts(all_forecasts, shop, item)
    return forecasts, forecasts.filter(~is_valid_prediction()).count()
