"""Jobs that validate raw sales and keep the stored history up to date."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from shelfcast.jobs.outcome import JobResult, finish_job
from shelfcast.layout import SHOP_ITEM, Layout
from shelfcast.operators import facts
from shelfcast.operators.panel import Panel
from shelfcast.operators.quality import check_sales_quality
from shelfcast.sources import schemas
from shelfcast.sources.catalog import write_bucketed_table
from shelfcast.sources.parquet import (
    repartition_for_write,
    read_back,
    read_table,
    overwrite_partitions,
    write_table,
)
from shelfcast.sources.paths import validate_output_path, sibling_path
from shelfcast.sources.quarantine import quarantine_nulls
from shelfcast.sources.versioned import MergeOnReadTable

# The number of weeks in three years.
DATE_BUCKETS = 156


class NullRowsError(ValueError):
    """Raised when strict validation finds rows containing nulls."""


@dataclass(frozen=True)
class ZeroFillScope:
    """Controls which missing days are zero-filled. By default, all shop-item pairs are filled.

    For a large chain, most of those are items a shop never carried. `reported_only` limits filling
    to pairs present in the data, and `assortment_path` to the days on which a pair was listed.
    """

    reported_only: bool = False
    assortment_path: str | None = None


FULL_GRID = ZeroFillScope()


def scan_sales(
    spark: SparkSession, path: str | list[str], stored_as: Layout = SHOP_ITEM
) -> DataFrame:
    """Read sales tables unfiltered, renaming the `stored_as` columns to the standard names."""
    raw_sales = read_table(
        spark, path, schemas.rename_fields(schemas.SALES, stored_as.columns)
    )
    return raw_sales.toDF(*SHOP_ITEM.columns)


def read_sales(
    spark: SparkSession, path: str, output_path: str, stored_as: Layout = SHOP_ITEM
) -> tuple[DataFrame, int]:
    """Return the null-free rows of a sales table and the number of rejected rows.

    Rows with nulls are quarantined next to the calling job's output, in `<output_path>_rejected`.
    `stored_as` gives the source column names for the date, shop, item and sale.
    """
    quarantine_path = sibling_path(output_path, "rejected")
    for target_path in (output_path, quarantine_path):
        validate_output_path(spark, target_path, path)
    return quarantine_nulls(scan_sales(spark, path, stored_as), quarantine_path)


def build_sales_panel(sales: DataFrame, scope: ZeroFillScope = FULL_GRID) -> Panel:
    """Build a panel from null-free sales, zero-filled according to `scope`."""
    panel = Panel.of(sales)
    if scope.assortment_path is not None:
        assortment = read_table(
            sales.sparkSession, scope.assortment_path, schemas.ASSORTMENT
        )
        return panel.while_listed(assortment)
    return panel.reporting_series() if scope.reported_only else panel


def read_corrections(
    spark: SparkSession, path: str, quarantine_path: str
) -> tuple[DataFrame, int]:
    """Return the correction messages with a complete key and a total, and the quarantined count."""
    validate_output_path(spark, quarantine_path, path)
    messages = read_table(spark, path, schemas.SALES_UPDATES)
    return quarantine_nulls(messages, quarantine_path, SHOP_ITEM.columns)


def validate_sales(
    spark: SparkSession,
    table_paths: Mapping[str, str],
    quarantine_path: str,
    strict: bool = False,
    stored_as: Layout = SHOP_ITEM,
) -> JobResult:
    """Count the data quality issues in each of the named sales tables.

    Rows with nulls are written to `<quarantine_path>/<name>` with a rejection reason. In `strict`
    mode, the job then fails if any row was quarantined.
    """
    validate_output_path(spark, quarantine_path, *table_paths.values())
    reports, rejected_counts = [], {}
    for name, path in table_paths.items():
        sales = scan_sales(spark, path, stored_as)
        _, rejected_counts[name] = quarantine_nulls(sales, f"{quarantine_path}/{name}")
        reports.append(
            check_sales_quality(sales).select(lit(name).alias("source_table"), "*")
        )
    if strict and any(rejected_counts.values()):
        raise NullRowsError(
            f"rows with a null: {rejected_counts}; see {quarantine_path}"
        )
    report = reduce(DataFrame.unionByName, reports)
    return finish_job(
        "validate_sales", report, rejected_rows=sum(rejected_counts.values())
    )


def load_sparse_sales(
    spark: SparkSession,
    sales_path: str,
    output_path: str,
    stored_as: Layout = SHOP_ITEM,
) -> JobResult:
    """Write the cleaned sparse fact table: one row per date, shop and item with a positive total.

    The output uses the standard column names regardless of `stored_as`.
    """
    sales, n_rejected = read_sales(spark, sales_path, output_path, stored_as)
    fact_df = write_table(facts.sparsify(facts.daily_totals(sales)), output_path)
    return finish_job("load_sparse_sales", fact_df, rejected_rows=n_rejected)


def store_sales_table(
    spark: SparkSession,
    sales_path: str,
    table_name: str,
    location: str,
    buckets: int = DATE_BUCKETS,
) -> JobResult:
    """Overwrite a catalog table with the sales, partitioned by shop and bucketed by date."""
    sales, n_rejected = read_sales(spark, sales_path, location)
    bucketed_df = write_bucketed_table(
        sales, table_name, location, ["sale_date"], buckets, partition_by=["shop"]
    )
    return finish_job("store_sales_table", bucketed_df, rejected_rows=n_rejected)


def store_by_series(
    spark: SparkSession, sales_path: str, table_name: str, location: str, buckets: int
) -> JobResult:
    """Overwrite a catalog table with the sales, bucketed by shop and item.

    Shuffling once on write lets every forecast from the table run without a shuffle. Each bucket
    becomes one task, so use at least as many buckets as the cluster has cores.
    """
    sales, n_rejected = read_sales(spark, sales_path, location)
    bucketed_df = write_bucketed_table(
        sales, table_name, location, SHOP_ITEM.keys, buckets
    )
    return finish_job("store_by_series", bucketed_df, rejected_rows=n_rejected)


def load_periods(
    spark: SparkSession, period_paths: Sequence[str], history_path: str
) -> JobResult:
    """Load periods, in order, into a history table partitioned by date.

    The first load creates the table. Each period overwrites only the date partitions it contains,
    so reloading a period is idempotent. Rejected rows from the n-th period of a call are written
    to `<history_path>_rejected/period=n`.
    """
    if not period_paths:
        raise ValueError("no period to load")
    quarantine_path = sibling_path(history_path, "rejected")
    for target_path in (history_path, quarantine_path):
        validate_output_path(spark, target_path, *period_paths)
    periods = [read_table(spark, path, schemas.SALES) for path in period_paths]
    total_rejected = 0
    for index, period in enumerate(periods):
        valid_df, n_rejected = quarantine_nulls(
            period, f"{quarantine_path}/period={index}"
        )
        overwrite_partitions(
            repartition_for_write(valid_df, SHOP_ITEM.time),
            history_path,
            SHOP_ITEM.time,
        )
        total_rejected += n_rejected
    return finish_job(
        "load_periods",
        read_back(periods[0], history_path),
        rejected_rows=total_rejected,
    )


def open_fact_table(spark: SparkSession, fact_path: str) -> MergeOnReadTable:
    """Open the merge-on-read fact table that receives correction messages."""
    schema = facts.CORRECTABLE_FACT
    resolve_fn = facts.get_latest_records
    return MergeOnReadTable(
        spark, fact_path, schema, SHOP_ITEM.time, resolve_fn, key=SHOP_ITEM.cell
    )


def initialize_fact_table(
    spark: SparkSession, sales_path: str, fact_path: str
) -> JobResult:
    """Seed the fact table with historical daily totals, unless it has already been seeded.

    Corrections merged before initialization still take precedence over these totals.
    """
    sales, n_rejected = read_sales(spark, sales_path, fact_path)
    fact_table = open_fact_table(spark, fact_path)
    if fact_table.unresolved().filter(isnull("message_id")).isEmpty():
        n_rows = sales.count()
        totals = facts.daily_totals(facts.repartition_by_cell(sales, n_rows))
        fact_table.merge(facts.to_change_records(totals), count=n_rows)
    current_sales = facts.get_current_sales(fact_table.read())
    return finish_job("start_correctable_fact", current_sales, rejected_rows=n_rejected)


def merge_sales_updates(
    spark: SparkSession, updates_path: str, fact_path: str
) -> JobResult:
    """Upsert restated daily totals into the fact table without rewriting it."""
    messages, n_rejected = read_corrections(
        spark, updates_path, sibling_path(fact_path, "rejected_messages")
    )
    fact_table = open_fact_table(spark, fact_path)
    fact_table.merge(facts.to_change_records(messages))
    current_sales = facts.get_current_sales(fact_table.read())
    return finish_job(
        "merge_sales_updates", current_sales, rejected_messages=n_rejected
    )


def compact_fact(spark: SparkSession, fact_path: str) -> JobResult:
    """Compact all merged corrections into the fact table so that reads are plain scans."""
    fact_table = open_fact_table(spark, fact_path)
    months = fact_table.compact()
    return finish_job(
        "compact_fact", facts.get_current_sales(fact_table.read()), months=months
    )
