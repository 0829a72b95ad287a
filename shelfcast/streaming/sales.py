"""Streaming jobs for sales data. Rows containing nulls are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, date_add, explode, least

from shelfcast.jobs.outcome import JobResult, finish_job
from shelfcast.layout import HORIZON, SHOP_ITEM
from shelfcast.models import regression
from shelfcast.operators.facts import daily_totals
from shelfcast.operators.features import STANDARD, FeatureSet
from shelfcast.operators.incremental import settle, whole_history_statistics
from shelfcast.operators.panel import Panel
from shelfcast.operators.scoring import score_by_shop_date
from shelfcast.sources import schemas
from shelfcast.sources.parquet import read_table
from shelfcast.sources.paths import sibling_path
from shelfcast.sources.versioned import AppendOnlyTable, MergeOnReadTable, SnapshotTable
from shelfcast.sources.workspace import cached
from shelfcast.streaming.runner import run_batches


def keep_statistics(sales: DataFrame, output_path: str) -> JobResult:
    """Maintain full-history statistics for each series, treating missing days as zero.

    The streaming state holds one summary and one set of days per series and year. A new date adds
    a zero to every series with no row on that date, so each batch overwrites the whole table.
    """
    stats_table = SnapshotTable(
        sales.sparkSession, output_path, schemas.SERIES_STATISTICS
    )

    def refresh_statistics(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            stats_table.replace(whole_history_statistics(batch_df), batch_id)

    state_df = settle(sales.dropna())
    num_batches = run_batches(
        state_df,
        sibling_path(output_path, "checkpoint"),
        refresh_statistics,
        "complete",
    )
    return finish_job("keep_statistics", stats_table.read(), batches=num_batches)


def keep_rolling_totals(
    sales: DataFrame, output_path: str, days: int = 11
) -> JobResult:
    """Maintain per-series row counts and units sold over rolling windows of `days` calendar days."""

    def sum_by_window(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_rows", "rolling_sum"))
        return df.groupBy(*SHOP_ITEM.keys, "window_end").agg(*sums)

    spark = sales.sparkSession
    totals = MergeOnReadTable(
        spark, output_path, schemas.ROLLING_TOTALS, "window_end", sum_by_window
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy(SHOP_ITEM.cell).agg(
            count("*").alias("n_rows"), F.sum("sale").alias("rolling_sum")
        )
        window_ends = array([date_add("sale_date", offset) for offset in range(days)])
        totals.merge(daily_df.withColumn("window_end", explode(window_ends)), batch_id)

    num_batches = run_batches(
        sales.dropna(), sibling_path(output_path, "checkpoint"), merge_batch
    )
    return finish_job("keep_rolling_totals", totals.read(), batches=num_batches)


def keep_scores(actuals: DataFrame, forecasts_path: str, output_path: str) -> JobResult:
    """Maintain each shop's daily forecast error as actual sales arrive.

    A late row for an earlier date shifts every forecast step, and a new item adds a zero to every
    shop, so each batch rescores all daily totals. The totals are stored in `<output_path>_state`.
    Do not use it as a sales table: all dates after the first 28 are collapsed into the 29th.
    """
    spark = actuals.sparkSession
    forecasts = read_table(spark, forecasts_path, schemas.FORECASTS)
    totals = SnapshotTable(
        spark, sibling_path(output_path, "state"), schemas.DAILY_TOTALS
    )
    scores = SnapshotTable(spark, output_path, schemas.DAILY_SHOP_SCORES)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.replace(
            _totals_within_horizon(totals.read().unionByName(batch_df)), batch_id
        )
        scores.replace(score_by_shop_date(forecasts, Panel.of(totals.read())), batch_id)

    num_batches = run_batches(
        actuals.dropna(), sibling_path(output_path, "checkpoint"), score_batch
    )
    return finish_job("keep_scores", scores.read(), batches=num_batches)


def keep_forecasts(
    sales: DataFrame,
    history_path: str,
    output_path: str,
    features: FeatureSet = STANDARD,
) -> JobResult:
    """Append each batch to the history table and overwrite the forecasts.

    The history table, `<output_path>_history`, is seeded from the table at `history_path`. A new
    date shifts the last 28 rows of every series, so all series are refitted.
    """
    spark = sales.sparkSession
    history = AppendOnlyTable(
        spark, sibling_path(output_path, "history"), schemas.SALES
    )
    history.append(read_table(spark, history_path, schemas.SALES).dropna(), version=0)
    forecasts = SnapshotTable(spark, output_path, schemas.FORECASTS)

    def refit_if_stale() -> None:
        version = history.versions()[-1]
        if version not in forecasts.versions():
            forecasts.replace(
                regression.forecast(Panel.of(history.read()), features), version
            )

    def append_and_refit(batch_df: DataFrame, batch_id: int) -> None:
        history.append(batch_df, batch_id + 1)
        refit_if_stale()

    num_batches = run_batches(
        sales.dropna(), sibling_path(output_path, "checkpoint"), append_and_refit
    )
    refit_if_stale()
    return finish_job("keep_forecasts", forecasts.read(), batches=num_batches)


def _totals_within_horizon(sales: DataFrame) -> DataFrame:
    """Compute daily totals, collapsing all dates after the first 28 into one.

    Those dates are never scored, but their rows still determine which shops and items exist.
    """
    first_dates = (
        sales.select("sale_date").distinct().orderBy("sale_date").limit(HORIZON + 1)
    )
    cutoff_date = first_dates.agg(F.max("sale_date")).scalar()
    return daily_totals(sales.withColumn("sale_date", least("sale_date", cutoff_date)))
