"""Queries that run the streaming jobs by replaying stored tables as micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.loading import initialize_fact_table
from shelfcast.operators.reports import explode_forecasts
from shelfcast.plans.tables import SCHEMAS, get_table_path
from shelfcast.sources.workspace import make_unique_path
from shelfcast.streaming import corrections, sales
from shelfcast.streaming.runner import replay_table


def stream_ingest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each correction message exactly once, marking it as accepted or rejected."""
    messages = _replay_as_stream(spark, data_dir, "sales_updates")
    output_path = make_unique_path(spark, "messages")
    return corrections.ingest_messages(messages, output_path, partition_days=14).table


def stream_upsert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of out-of-order corrections into the sparse fact table."""
    fact_path = make_unique_path(spark, "sales_fact")
    initialize_fact_table(spark, get_table_path(data_dir, "daily_sales"), fact_path)
    return corrections.merge_messages(
        _replay_as_stream(spark, data_dir, "sales_updates"), fact_path
    ).table


def stream_cumulative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales history and return cumulative statistics per series."""
    stream = _replay_as_stream(spark, data_dir, "daily_sales")
    return sales.keep_statistics(stream, make_unique_path(spark, "statistics")).table


def stream_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the holdout sales and return 11-day rolling totals per series."""
    stream = _replay_as_stream(spark, data_dir, "holdout_sales")
    return sales.keep_rolling_totals(
        stream, make_unique_path(spark, "rolling_totals")
    ).table


def stream_score_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the holdout sales and return daily forecast errors per shop."""
    stream = _replay_as_stream(spark, data_dir, "holdout_sales")
    forecasts_path = get_table_path(data_dir, "stored_forecasts")
    return sales.keep_scores(
        stream, forecasts_path, make_unique_path(spark, "shop_scores")
    ).table


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the forecasts as each micro-batch of holdout sales extends the history."""
    stream = _replay_as_stream(spark, data_dir, "holdout_sales", batches=2)
    history_path = get_table_path(data_dir, "daily_sales")
    output_path = make_unique_path(spark, "forecasts")
    return explode_forecasts(
        sales.keep_forecasts(stream, history_path, output_path).table
    )


def _replay_as_stream(
    spark: SparkSession, data_dir: str, table_name: str, batches: int = 3
) -> DataFrame:
    staging_path = make_unique_path(spark, table_name)
    return replay_table(
        spark,
        get_table_path(data_dir, table_name),
        SCHEMAS[table_name],
        batches,
        staging_path,
    )
