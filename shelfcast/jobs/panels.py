"""Jobs that measure and build the dense panel."""

from pyspark.sql import SparkSession

from shelfcast.jobs.loading import (
    FULL_GRID,
    ZeroFillScope,
    build_sales_panel,
    read_sales,
)
from shelfcast.jobs.outcome import JobResult, finish_job
from shelfcast.layout import SHOP_ITEM, Layout
from shelfcast.operators.panel import Panel
from shelfcast.operators.profiles import compute_panel_size
from shelfcast.sources import schemas
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import validate_output_path


def describe_panel(spark: SparkSession, sales_path: str, output_path: str) -> JobResult:
    """Compute the dense panel's size and write `dates`, `shops` and `items` under `output_path`."""
    validate_output_path(spark, output_path, sales_path)
    panel = Panel.of(read_table(spark, sales_path, schemas.SALES))
    for name, column in (("dates", "sale_date"), ("shops", "shop"), ("items", "item")):
        write_table(panel.domain.axis(column), f"{output_path}/{name}")
    n_cells = panel.n_series * len(panel.dates)
    return finish_job("describe_panel", compute_panel_size(panel), grid_cells=n_cells)


def densify(
    spark: SparkSession,
    sales_path: str,
    output_path: str,
    ordered: bool = False,
    store: bool = True,
    stored_as: Layout = SHOP_ITEM,
    scope: ZeroFillScope = FULL_GRID,
) -> JobResult:
    """Write the dense panel of a sales table, sorted by date if `ordered`.

    If `store` is false, only rejected rows are written and the panel is returned unmaterialized.
    """
    sales, n_rejected = read_sales(spark, sales_path, output_path, stored_as)
    panel = build_sales_panel(sales, scope)
    dense_df = panel.dense()
    if ordered:
        # Including the keys lets the range partitioner split a heavily skewed date.
        dense_df = dense_df.orderBy(panel.layout.columns)
    if store:
        dense_df = write_table(dense_df, output_path)
    return finish_job("densify", dense_df, rejected_rows=n_rejected)
