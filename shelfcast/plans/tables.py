"""Loaders for the standard tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.panel import Panel
from shelfcast.sources import schemas
from shelfcast.sources.parquet import read_table

SCHEMAS = {
    "daily_sales": schemas.SALES,
    "holdout_sales": schemas.SALES,
    "stored_forecasts": schemas.FORECASTS,
    "forecast_archive": schemas.FORECAST_RUNS,
    "series_params": schemas.SEASONAL_SETTINGS,
    "sales_updates": schemas.SALES_UPDATES,
    "assortment": schemas.ASSORTMENT,
    "shops": schemas.SHOPS,
    "lineitem": schemas.ORDER_LINES,
    "supplier": schemas.SUPPLIERS,
    "nation": schemas.NATIONS,
    "part": schemas.PARTS,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table with its declared schema."""
    return read_table(spark, get_table_path(data_dir, table_name), SCHEMAS[table_name])


def load_history_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Load the sales history used for training as a dense panel."""
    return Panel.of(load_table(spark, data_dir, "daily_sales"))


def load_holdout_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Load the holdout sales, which follow the training period, as a dense panel."""
    return Panel.of(load_table(spark, data_dir, "holdout_sales"))


def load_order_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the order line, supplier, nation and part tables."""
    return [
        load_table(spark, data_dir, table_name)
        for table_name in ("lineitem", "supplier", "nation", "part")
    ]
