"""Data quality checks for sales and forecast tables, run before training, reporting or scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    row_number,
    size,
    when,
    zeroifnull,
)

from shelfcast.functions.dates import date_array
from shelfcast.functions.predictions import is_valid_prediction
from shelfcast.layout import HORIZON, SHOP_ITEM, Layout
from shelfcast.operators.facts import repartition_by_cell, daily_totals
from shelfcast.operators.panel import Panel
from shelfcast.sources.quarantine import has_null
from shelfcast.sources.workspace import materialize


def check_sales_quality(sales: DataFrame) -> DataFrame:
    """Return a single row with counts of nulls, non-positive sales and duplicate keys."""
    repartitioned_df = repartition_by_cell(sales, sales.count())
    key_counts = repartitioned_df.groupBy(SHOP_ITEM.cell).agg(
        F.count("*").alias("rows"),
        F.count("sale").alias("with_sale"),
        count_if(col("sale") <= 0).alias("not_positive"),
    )
    n_rows = col("rows")
    has_valid_key = ~has_null(SHOP_ITEM.cell)
    n_valid = when(has_valid_key, col("with_sale")).otherwise(0)
    metrics = {
        "n_rows": n_rows,
        "null_date": when(isnull("sale_date"), n_rows),
        "null_shop": when(isnull("shop"), n_rows),
        "null_item": when(isnull("item"), n_rows),
        "null_sale": n_rows - col("with_sale"),
        "rejected": n_rows - n_valid,
        "not_positive": when(has_valid_key, col("not_positive")),
        "repeated_keys": when(n_valid > 1, 1),
    }
    return key_counts.agg(
        *(zeroifnull(F.sum(count)).alias(name) for name, count in metrics.items())
    )


def find_duplicate_keys(sales: DataFrame) -> DataFrame:
    """Return duplicate (date, shop, item) keys with their row counts and range of sale values."""
    value_counts = (
        sales.dropna().groupBy(SHOP_ITEM.columns).agg(F.count("*").alias("copies"))
    )
    key_stats = value_counts.groupBy(SHOP_ITEM.cell).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_values"),
        F.min("sale").alias("min_sale"),
        F.max("sale").alias("max_sale"),
    )
    return key_stats.filter(col("n_rows") > 1)


def compute_control_totals(
    sales: DataFrame, group_cols: Sequence[str], distinct_count: Column
) -> DataFrame:
    """Compute row count, `distinct_count` and units per group for source-to-target reconciliation."""
    n_rows = F.count("*").alias("n_rows")
    units = F.sum("sale").alias("units")
    return sales.groupBy(*group_cols).agg(n_rows, distinct_count, units)


def get_forecast_status(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Return the first failed check, or 'ok', for every expected series and every forecast."""
    joined_df = series.withColumn("_expected", lit(True)).join(
        forecasts.select(
            *series.columns,
            size("prediction").alias("n_values"),
            is_valid_prediction().alias("_usable")
        ),
        series.columns,
        "full",
    )
    status = (
        when(isnull("_usable"), "missing")
        .when(isnull("_expected"), "unknown_series")
        .when(~col("_usable"), "bad_value")
        .when(col("n_values") != HORIZON, "wrong_length")
        .otherwise("ok")
    )
    return joined_df.select(*series.columns, "n_values", status.alias("status"))


def find_reporting_gaps(sales: DataFrame, shops: DataFrame) -> DataFrame:
    """Find ranges of consecutive panel dates on which a shop reported no data.

    `n_open` counts the dates in the gap when the shop was open; it is null for unknown shops.
    """
    shop_layout = Layout(keys=("shop",))
    panel = Panel.of(
        materialize(daily_totals(sales.dropna(), shop_layout)), shop_layout
    )
    sale_date = col("sale_date")
    date_index = array_position(date_array(panel.dates), sale_date)
    gap_id = date_index - row_number().over(
        Window.partitionBy("shop").orderBy(sale_date)
    )
    is_open = sale_date.between(
        coalesce("opened_on", sale_date), coalesce("closed_on", sale_date)
    )
    return (
        panel.missing_cells()
        .withColumn("_run", gap_id)
        .join(shops.withColumn("_known", lit(True)), "shop", "left")
        .groupBy("shop", "_run")
        .agg(
            F.min(sale_date).alias("gap_start"),
            F.max(sale_date).alias("gap_end"),
            F.count("*").alias("n_dates"),
            F.sum(when(col("_known"), is_open.cast("int"))).alias("n_open"),
        )
        .drop("_run")
    )
