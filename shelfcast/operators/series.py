"""Per-series panel operations: row numbering, lags, leads and model fitting.

A series is ordered by date and then by value. Most series (`ordinary`) fit in a single partition,
so window functions and model fitting need no further shuffle. Duplicate rows can make a series
arbitrarily long, though. These skewed series (`crowded`) are processed separately across many
tasks, and every operation has an equivalent implementation for them.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline_outer,
    lead,
    least,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    zip_with,
)

from shelfcast import limits
from shelfcast.functions.arrays import array_sum
from shelfcast.layout import Layout
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.workspace import materialize

# Builds a column expression from a panel row's date and value.
RowFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class _SplitPanel:
    """A panel split into non-skewed series, hash-partitioned by key, and any skewed series."""

    layout: Layout
    ordinary: DataFrame
    crowded: DataFrame | None
    partitions: int

    @property
    def keys(self) -> list[str]:
        return list(self.layout.keys)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a row-wise transformation to both skewed and non-skewed series."""
        skewed_df = None if self.crowded is None else func(self.crowded)
        return replace(self, ordinary=func(self.ordinary), crowded=skewed_df)

    def attach(self, lookup_df: DataFrame) -> Self:
        """Inner join a lookup table with one row per series, dropping unmatched series.

        Only the lookup table is shuffled. The panel is already partitioned and sorted by key.
        """
        copartitioned_df = lookup_df.repartition(self.partitions, *self.keys).hint(
            "merge"
        )
        skewed_df = (
            None
            if self.crowded is None
            else lookup_join(self.crowded, lookup_df, self.keys, "inner")
        )
        return replace(
            self,
            ordinary=self.ordinary.join(copartitioned_df, self.keys),
            crowded=skewed_df,
        )

    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(self.keys).orderBy(
            self.layout.time, self.layout.value
        )


class PackedSeries(_SplitPanel):
    """A panel with one row per non-skewed series, holding dates and values as unsorted arrays."""

    def unpack(self) -> "SeriesRows":
        """Explode the arrays into one row per observation, preserving the partitioning."""
        array_cols = (self.layout.time, self.layout.value)
        other_cols = [
            column for column in self.ordinary.columns if column not in array_cols
        ]
        exploded_df = self.ordinary.select(
            *other_cols, inline_outer(arrays_zip(*array_cols))
        )
        return SeriesRows(self.layout, exploded_df, self.crowded, self.partitions)

    def with_sums(self, **terms: RowFunction) -> "PackedSeries":
        """Add the sum of each term over all rows of the series."""
        time_col = self.layout.time
        value_col = self.layout.value
        skewed_df = self.crowded
        non_skewed_df = self.ordinary.withColumns(
            {
                name: array_sum(zip_with(time_col, value_col, term))
                for name, term in terms.items()
            }
        )
        if skewed_df is not None:
            sums = (
                F.sum(term(col(time_col), col(value_col))).alias(name)
                for name, term in terms.items()
            )
            skewed_df = lookup_join(
                skewed_df,
                materialize(skewed_df.groupBy(self.keys).agg(*sums)),
                self.keys,
            )
        return replace(self, ordinary=non_skewed_df, crowded=skewed_df)

    def map_values(self, func: RowFunction) -> "PackedSeries":
        """Replace the value of every panel row with `func(date, value)`."""
        time_col = self.layout.time
        value_col = self.layout.value
        skewed_df = self.crowded
        non_skewed_df = self.ordinary.withColumn(
            value_col, zip_with(time_col, value_col, func)
        )
        if skewed_df is not None:
            skewed_df = skewed_df.withColumn(
                value_col, func(col(time_col), col(value_col))
            )
        return replace(self, ordinary=non_skewed_df, crowded=skewed_df)

    def first_values(self, num_rows: int) -> DataFrame:
        """Return one row per series, with its first `num_rows` values as an array.

        Spark applies the limit in each task before shuffling a skewed series to one partition.
        """
        time_col = self.layout.time
        value_col = self.layout.value
        series_df = self.ordinary.select(
            *self.keys, arrays_zip(time_col, value_col).alias("_rows")
        )
        if self.crowded is not None:
            row_no = row_number().over(self._in_order())
            head_df = self.crowded.withColumn("_place", row_no).filter(
                col("_place") <= num_rows
            )
            rows_agg = collect_list(struct(time_col, value_col)).alias("_rows")
            series_df = series_df.unionByName(head_df.groupBy(self.keys).agg(rows_agg))
        values = F.slice(sort_array("_rows").getField(value_col), 1, num_rows)
        return series_df.select(*self.keys, values.alias(value_col))

    def covering(self, day: Column) -> "PackedSeries":
        """Filter to the series that have a row on `day`."""
        time_col = self.layout.time
        skewed_df = self.crowded
        non_skewed_df = self.ordinary.filter(array_contains(time_col, day))
        if skewed_df is not None:
            matching_keys_df = (
                skewed_df.filter(col(time_col) == day).select(self.keys).distinct()
            )
            skewed_df = lookup_join(
                skewed_df, materialize(matching_keys_df), self.keys, "left_semi"
            )
        return replace(self, ordinary=non_skewed_df, crowded=skewed_df)


class SeriesRows(_SplitPanel):
    """A panel with one row per observation, for per-series window functions."""

    def to_frame(self) -> DataFrame:
        """Union the skewed and non-skewed series into one DataFrame."""
        return (
            self.ordinary
            if self.crowded is None
            else self.ordinary.unionByName(self.crowded)
        )

    def numbered(self, offsets: Mapping[str, int] | None = None) -> "SeriesRows":
        """Add a 1-based `row_no` and `rows_after`, which is 0 on the last row of a series.

        `offsets` maps additional column names to row offsets of the value: positive for a lead,
        negative for a lag. These columns are null where the offset falls outside the series.
        """
        offsets = offsets or {}
        row_no = row_number().over(self._in_order())
        non_skewed_df = self.ordinary.select(
            "*",
            row_no.cast("long").alias("row_no"),
            (count("*").over(self._entire_series()) - row_no).alias("rows_after"),
            *self._shifted(offsets, self._in_order()),
        )
        skewed_df = None if self.crowded is None else self._numbered_in_blocks(offsets)
        return replace(self, ordinary=non_skewed_df, crowded=skewed_df)

    def _entire_series(self) -> WindowSpec:
        return self._in_order().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def _shifted(self, offsets: Mapping[str, int], window: WindowSpec) -> list[Column]:
        value_col = self.layout.value
        return [
            lead(value_col, offset).over(window).alias(name)
            for name, offset in offsets.items()
        ]

    def _numbered_in_blocks(self, offsets: Mapping[str, int]) -> DataFrame:
        """Number skewed series in fixed-size blocks that overlap enough to cover lags and leads."""
        block_size = limits.group_rows(self.crowded.sparkSession)
        max_lag = -min([0, *offsets.values()])
        max_lead = max([0, *offsets.values()])
        block_ids = sequence(
            expr(f"(_first - 1 - {max_lead}) DIV {block_size}"),
            expr(f"(_last - 1 + {max_lag}) DIV {block_size}"),
        )
        start = col("_block") * block_size
        row_numbers = sequence(
            greatest("_first", start + 1 - max_lag),
            least("_last", start + block_size + max_lead),
        )
        block_window = Window.partitionBy(*self.keys, "_block").orderBy("row_no")
        return (
            self._placed_runs()
            .withColumn("_block", explode(block_ids))
            .repartition(self.partitions, *self.keys, "_block")
            .withColumn("row_no", explode(row_numbers))
            .withColumn("rows_after", col("_length") - col("row_no"))
            .select("*", *self._shifted(offsets, block_window))
            .filter(col("row_no").between(start + 1, start + block_size))
            .select(*self.crowded.columns, "row_no", "rows_after", *offsets)
        )

    def _placed_runs(self) -> DataFrame:
        """Run-length encode the skewed rows, with the `_first` and `_last` row number of each run.

        The runs are range-partitioned, and each partition's running count is offset by the row
        counts of the preceding partitions. Range bounds are sampled, so the runs are materialized
        to keep the partition IDs stable.
        """
        sort_cols = (self.layout.time, self.layout.value)
        runs_df = materialize(
            self.crowded.groupBy(self.crowded.columns)
            .agg(count("*").alias("_copies"))
            .repartitionByRange(self.partitions, *self.keys, *sort_cols)
            .withColumn("_slice", spark_partition_id())
        )
        partition_keys = [*self.keys, "_slice"]
        series_window = Window.partitionBy(self.keys)
        partition_offsets_df = (
            runs_df.groupBy(partition_keys)
            .agg(F.sum("_copies").alias("_size"))
            .withColumn(
                "_before",
                F.sum("_size").over(series_window.orderBy("_slice")) - col("_size"),
            )
            .withColumn("_length", F.sum("_size").over(series_window))
        )
        partition_window = Window.partitionBy(partition_keys).orderBy(*sort_cols)
        running_count = F.sum("_copies").over(
            partition_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            runs_df.join(partition_offsets_df, partition_keys)
            .withColumn("_last", col("_before") + running_count)
            .withColumn("_first", col("_last") - col("_copies") + 1)
        )
