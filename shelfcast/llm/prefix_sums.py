"""Distributed prefix sums that avoid moving the whole table into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

from shelfcast import limits
from shelfcast.llm.columns import temp_column_name
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.staging import stage

# Ranges are hash-partitioned, so each task needs several to balance the load.
_RANGES_PER_TASK = 8
_RANGE_FANOUT = 32


def get_rows_per_range(spark: SparkSession, row_count: int) -> int:
    """Return the target number of rows per range for a table of `row_count` rows."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        1,
        min(
            row_count // (num_partitions * _RANGES_PER_TASK),
            limits.get_rows_per_task(spark),
        ),
    )


def with_prefix_sums(
    df: DataFrame,
    sums: Mapping[str, Column],
    order_by: Sequence[Column],
    range_id: Column,
    partition_by: Sequence[str] = (),
    levels: int = 1,
) -> DataFrame:
    """Add an exclusive prefix sum column for each name and expression in `sums`.

    `range_id` splits the rows into contiguous ranges and must be non-decreasing in `order_by`
    order. Only the range totals are accumulated sequentially; each range then sums its own rows.
    The sums restart for each group of the `partition_by` columns, which must not be null.

    With `levels` above 1, the range totals are accumulated recursively over coarser ranges, so that
    step also stays distributed when one `partition_by` group holds most of the ranges.
    """
    range_col = temp_column_name("range")
    keys = [*partition_by, range_col]
    offset_cols = {name: temp_column_name("carried") for name in sums}
    df = df.withColumn(range_col, range_id)

    def sum_preceding(
        value: Column, partition_cols: Sequence[str], sort_cols: Sequence[Column]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        total = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    totals = df.groupBy(keys).agg(
        *(F.sum(sums[name]).alias(offset_cols[name]) for name in sums)
    )
    range_sums = {name: col(name) for name in offset_cols.values()}
    range_order = [col(range_col)]
    if levels > 1:
        parent_range_id = floor(col(range_col) / _RANGE_FANOUT)
        totals = stage(totals, "range_totals")
        offsets = with_prefix_sums(
            totals, range_sums, range_order, parent_range_id, partition_by, levels - 1
        )
    else:
        offsets = totals.withColumns(
            {
                name: sum_preceding(range_sums[name], partition_by, range_order)
                for name in range_sums
            }
        )
    joined = lookup_join(df, stage(offsets, "range_starts"), keys)
    return joined.withColumns(
        {
            name: col(offset_cols[name]) + sum_preceding(value, keys, order_by)
            for name, value in sums.items()
        }
    ).drop(range_col, *offset_cols.values())
