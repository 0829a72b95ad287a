"""The domain of a sparse fact table: its distinct dates, key values and series sizes."""

import math
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    sort_array,
    when,
)

from shelfcast import limits
from shelfcast.layout import SHOP_ITEM, Layout
from shelfcast.operators.joins import build_key_grid
from shelfcast.sources.workspace import materialize


@dataclass(frozen=True)
class Domain:
    """Row counts of a fact table by date, by each key and by series, computed in a single scan.

    The counts stay distributed. The driver holds only the distinct dates, which are bounded by the
    date range, and a few totals used to size downstream stages.
    """

    layout: Layout
    counts: DataFrame
    dates: tuple[date, ...]
    axis_lengths: dict[str, int]
    n_rows: int
    n_series: int
    longest_series: int

    @classmethod
    def of(cls, df: DataFrame, layout: Layout = SHOP_ITEM) -> "Domain":
        """Compute the domain of a fact table that contains no nulls."""
        by_date = (layout.time,)
        by_series = layout.keys
        by_key = [(key,) for key in layout.keys]
        # Roll up per-key counts from the series counts, which are far fewer than the input rows.
        counts_df = _count_grouping_sets(df, layout, count("*"), by_date, by_series)
        counts_df = _count_grouping_sets(
            counts_df, layout, F.sum("_rows"), by_date, by_series, *by_key
        )
        series_row_count = when(_is_grouping_set(layout, *layout.keys), col("_rows"))
        dates = sort_array(collect_set(layout.time)).cast("array<string>")
        observation = Observation()
        counts_df = counts_df.observe(
            observation,
            array_join(dates, " ").alias("_dates"),
            F.sum(series_row_count).alias("_n_rows"),
            count(series_row_count).alias("_n_series"),
            F.max(series_row_count).alias("_longest"),
            *(
                count_if(_is_grouping_set(layout, key)).alias(key)
                for key in layout.keys
            ),
        )
        counts_df = materialize(counts_df)
        metrics = observation.get
        return cls(
            layout,
            counts_df,
            dates=tuple(map(date.fromisoformat, metrics["_dates"].split())),
            axis_lengths={key: metrics[key] for key in layout.keys},
            n_rows=metrics["_n_rows"] or 0,
            n_series=metrics["_n_series"],
            longest_series=metrics["_longest"] or 0,
        )

    @property
    def grid_size(self) -> int:
        return math.prod(self.axis_lengths.values())

    @property
    def is_crowded(self) -> bool:
        """Whether any series is too large for a single task."""
        return self.longest_series > limits.group_rows(self.counts.sparkSession)

    def axis(self, column: str) -> DataFrame:
        """Return the distinct values of the date column or of one key column."""
        return self.counts.filter(_is_grouping_set(self.layout, column)).select(column)

    def series(self, longer_than: int = 0) -> DataFrame:
        """Return the keys of the series with more than `longer_than` rows."""
        keys = self.layout.keys
        condition = _is_grouping_set(self.layout, *keys) & (col("_rows") > longer_than)
        return self.counts.filter(condition).select(*keys)

    def crowded_series(self) -> DataFrame:
        """Return the keys of the series that are too large for a single task."""
        return self.series(longer_than=limits.group_rows(self.counts.sparkSession))

    @cached_property
    def grid(self) -> DataFrame:
        """The Cartesian product of the key values, including combinations with no rows."""
        return build_key_grid(
            [(self.axis(key), length) for key, length in self.axis_lengths.items()]
        )


def _count_grouping_sets(
    df: DataFrame, layout: Layout, count_expr: Column, *levels: tuple[str, ...]
) -> DataFrame:
    grouping_sets = [list(level) for level in dict.fromkeys(levels)]
    return df.groupingSets(grouping_sets, *layout.cell).agg(count_expr.alias("_rows"))


def _is_grouping_set(layout: Layout, *columns: str) -> Column:
    """Match the rows of one grouping set: exactly the given grouping `columns` are non-null."""
    return reduce(
        and_, (isnotnull(c) if c in columns else isnull(c) for c in layout.cell)
    )
