"""Build the sparse daily fact table and apply corrections to it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import DateType, LongType, TimestampType

from shelfcast import limits
from shelfcast.layout import SHOP_ITEM, Layout
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.schemas import SERIES_KEY, make_schema

# A correctable fact table also records the message that set each total and keeps withdrawn days as
# tombstones, so that a stale, late-arriving message can be distinguished from a newer one.
CORRECTABLE_FACT = make_schema(
    sale_date=DateType(),
    **SERIES_KEY,
    sale=LongType(),
    message_id=LongType(),
    received_at=TimestampType(),
)


def repartition_by_cell(
    df: DataFrame, estimated_rows: int, layout: Layout = SHOP_ITEM
) -> DataFrame:
    """Repartition by date and series, deriving the partition count from `estimated_rows`.

    Nearly every row has a unique date and series. Map-side aggregation would not shrink the shuffle
    and would hold all rows of a highly compressed input split in memory.
    """
    return df.repartition(
        limits.estimate_num_partitions(df.sparkSession, estimated_rows), *layout.cell
    )


def daily_totals(df: DataFrame, layout: Layout = SHOP_ITEM) -> DataFrame:
    """Sum the values for each date and series, including returns and duplicate rows."""
    return df.groupBy(layout.cell).agg(F.sum(layout.value).alias(layout.value))


def sparsify(df: DataFrame, layout: Layout = SHOP_ITEM) -> DataFrame:
    """Keep only rows with a positive value, as required for a sparse fact table."""
    return df.filter(col(layout.value) > 0)


def to_change_records(df: DataFrame) -> DataFrame:
    """Conform daily totals or correction messages to the `CORRECTABLE_FACT` schema."""
    return df.select(
        [
            (df[f.name] if f.name in df.columns else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in CORRECTABLE_FACT
        ]
    )


def get_latest_records(statements: DataFrame) -> DataFrame:
    """Return the last received record per date and series, breaking ties by highest message id.

    Any message takes precedence over a total that did not come from a message.
    """
    latest = F.max(struct("received_at", "message_id", "sale")).alias("_latest")
    return (
        statements.groupBy(SHOP_ITEM.cell)
        .agg(latest)
        .select(*SHOP_ITEM.cell, "_latest.*")
    )


def get_current_sales(fact_df: DataFrame) -> DataFrame:
    """Return the sparse view of a correctable fact table, with each total's message id, if any."""
    return sparsify(fact_df).select(*SHOP_ITEM.columns, "message_id")


def get_corrected_series(sales_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Upsert corrections into the sales by date and series, returning only the affected series."""
    series_keys = SHOP_ITEM.keys
    cell_keys = SHOP_ITEM.cell
    affected_df = lookup_join(
        sales_df,
        corrections_df.select(*series_keys).distinct(),
        series_keys,
        "left_semi",
    )
    unchanged_df = lookup_join(
        affected_df, corrections_df.select(cell_keys), cell_keys, "left_anti"
    )
    return unchanged_df.unionByName(corrections_df.select(SHOP_ITEM.columns))
