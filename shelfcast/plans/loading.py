"""Queries that validate, clean and load sales data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from shelfcast.jobs import loading
from shelfcast.operators import quality
from shelfcast.operators.order_lines import aggregate_shipped_units
from shelfcast.operators.outliers import find_outliers
from shelfcast.plans.tables import load_table, load_order_tables, get_table_path
from shelfcast.sources.parquet import write_table
from shelfcast.sources.workspace import make_unique_path, make_unique_table_name


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, non-positive sales and duplicate keys in the history and holdout tables."""
    table_paths = {
        name: get_table_path(data_dir, name)
        for name in ("daily_sales", "holdout_sales")
    }
    return loading.validate_sales(
        spark, table_paths, make_unique_path(spark, "quarantine")
    ).table


def duplicate_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (date, shop, item) keys, which shift a series' lags and targets."""
    return quality.find_duplicate_keys(load_table(spark, data_dir, "daily_sales"))


def shop_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each shop's reporting gaps, where zero-filling would hide a closure or an outage."""
    sales_df = load_table(spark, data_dir, "daily_sales")
    shops_df = load_table(spark, data_dir, "shops")
    return quality.find_reporting_gaps(sales_df, shops_df)


def sale_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales above ten times their series' geometric mean, for the shops to confirm."""
    return find_outliers(load_table(spark, data_dir, "daily_sales").dropna())


def load_sparse_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales history into a sparse fact table of positive daily totals."""
    sales_path = get_table_path(data_dir, "daily_sales")
    return loading.load_sparse_sales(
        spark, sales_path, make_unique_path(spark, "sparse_sales")
    ).table


def partitioned_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a bucketed catalog table and return control totals per shop and date."""
    sales_path = get_table_path(data_dir, "daily_sales")
    table_name = make_unique_table_name("sales")
    stored_df = loading.store_sales_table(
        spark, sales_path, table_name, make_unique_path(spark, "sales")
    ).table
    n_items = count_distinct("item").alias("n_items")
    return quality.compute_control_totals(stored_df, ["shop", "sale_date"], n_items)


def append_sales_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holdout period into the stored history and return control totals per date."""
    period_paths = [
        get_table_path(data_dir, "daily_sales"),
        get_table_path(data_dir, "holdout_sales"),
    ]
    stored_df = loading.load_periods(
        spark, period_paths, make_unique_path(spark, "sales_history")
    ).table
    n_series = count_distinct("shop", "item").alias("n_series")
    return quality.compute_control_totals(stored_df, ["sale_date"], n_series)


def upsert_sales_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the shops' corrections into the sparse fact table and return the updated table."""
    fact_path = make_unique_path(spark, "sales_fact")
    loading.initialize_fact_table(
        spark, get_table_path(data_dir, "daily_sales"), fact_path
    )
    return loading.merge_sales_updates(
        spark, get_table_path(data_dir, "sales_updates"), fact_path
    ).table


def daily_fact_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sparse fact table of units shipped per day, supplier region and part type."""
    fact_df = aggregate_shipped_units(*load_order_tables(spark, data_dir))
    return write_table(fact_df, make_unique_path(spark, "shipped_units"))
