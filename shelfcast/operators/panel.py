"""Build a dense panel from a sparse fact table by zero-filling missing dates.

Only reported rows are shuffled. Zero rows are generated after the shuffle, within each series'
partition, from the set difference between the calendar and the series' reported dates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)

from shelfcast import limits
from shelfcast.functions.dates import Calendar, in_date_range, date_array, date_literal
from shelfcast.layout import SHOP_ITEM, Layout
from shelfcast.operators.assortment import PERIODS, is_listed, get_listing_periods
from shelfcast.operators.domain import Domain
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.series import PackedSeries, SeriesRows
from shelfcast.sources.workspace import materialize


@dataclass(frozen=True)
class Panel:
    """A set of time series, the dates they must cover and their reported rows.

    Duplicate rows, zeros and negative values are preserved as reported.
    """

    domain: Domain
    reported: DataFrame
    series: DataFrame
    dates: Sequence[date]
    n_series: int
    buckets: int | None = None
    # `replace` resets this cache, so a panel with different rows, series or dates recomputes results.
    _stored: dict[str, Callable] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def of(
        cls, fact_df: DataFrame, layout: Layout = SHOP_ITEM, buckets: int | None = None
    ) -> "Panel":
        """Build a panel of all date and key combinations in `fact_df`, dropping rows with nulls.

        If the table is bucketed by series, pass its bucket count as `buckets` to avoid a shuffle.
        """
        reported = fact_df.select(layout.columns).dropna()
        domain = Domain.of(reported, layout)
        return cls(
            domain, reported, domain.grid, domain.dates, domain.grid_size, buckets
        )

    @property
    def layout(self) -> Layout:
        return self.domain.layout

    @property
    def keys(self) -> list[str]:
        return list(self.layout.keys)

    @property
    def first_date(self) -> Column:
        return date_literal(self.dates[0] if self.dates else None)

    @property
    def last_date(self) -> Column:
        return date_literal(self.dates[-1] if self.dates else None)

    @property
    def is_gapless(self) -> bool:
        """Whether every series covers every date. Series may have gaps outside listing periods."""
        return PERIODS not in self.series.columns

    @property
    def partitions(self) -> int:
        """The number of partitions to use for the dense panel."""
        n_rows = max(self.n_series * len(self.dates), self.domain.n_rows)
        return self.buckets or limits.estimate_num_partitions(
            self.reported.sparkSession, n_rows
        )

    def reporting_series(self) -> "Panel":
        """Restrict the panel to key combinations present in the fact table."""
        return replace(self, series=self.domain.series(), n_series=self.domain.n_series)

    def every_day(self) -> "Panel":
        """Extend the panel to every calendar day in its date range, including days with no data."""
        return replace(self, dates=Calendar.spanning(self.dates))

    def with_dates_of(self, fact_df: DataFrame) -> "Panel":
        """Add the dates from `fact_df`, a null-free superset of this panel's fact table."""
        fact_dates = (
            fact_df.select(col(self.layout.time)).distinct().toArrow()[0].to_pylist()
        )
        return replace(self, dates=tuple(sorted({*self.dates, *fact_dates})))

    def on_dates(self, dates: Sequence[date]) -> "Panel":
        """Restrict the panel to a contiguous range of its dates."""
        reported = self.reported.filter(in_date_range(self.layout.time, dates))
        return replace(self, reported=reported, dates=tuple(dates))

    def while_listed(self, assortment: DataFrame) -> "Panel":
        """Zero-fill only within listing periods, including for listed series with no sales."""
        periods = get_listing_periods(assortment, self.keys, self.dates)
        series = materialize(self.domain.series().join(periods, self.keys, "full"))
        return replace(self, series=series, n_series=series.count())

    def shared(self) -> "Panel":
        """Return a copy that materializes `totals` and `packed` on first use and reuses them."""

        def materialize_packed() -> PackedSeries:
            series = self.packed()
            return replace(series, ordinary=materialize(series.ordinary))

        panel = replace(self)
        panel._stored.update(
            totals=cache(lambda: materialize(self.totals())),
            packed=cache(materialize_packed),
        )
        return panel

    def missing_cells(self) -> DataFrame:
        """Return the panel's date and key combinations that have no reported row."""
        reported_dates = collect_set(self.layout.time).alias("_seen")
        dates_by_series = self._groupable_rows().groupBy(self.keys).agg(reported_dates)
        missing_dates = array_except(self._calendar(), coalesce("_seen", array()))
        return self._per_series(dates_by_series).select(
            explode(missing_dates).alias(self.layout.time), *self.keys
        )

    def dense(self) -> DataFrame:
        """Return all panel rows, unordered. Reported rows pass through without a shuffle."""
        return self.reported.unionByName(self.zero_rows())

    def zero_rows(self) -> DataFrame:
        """Return a zero-valued row for each missing date and key combination."""
        return self.missing_cells().withColumn(
            self.layout.value, self._zero(self.reported)
        )

    def dense_with_listing(self) -> DataFrame:
        """Return all rows with a `listed` flag. Requires a panel created by `while_listed`."""
        flagged_df = lookup_join(self.reported, self.series, self.keys).select(
            *self.layout.columns, is_listed(col(self.layout.time)).alias("listed")
        )
        return flagged_df.unionByName(self.zero_rows().withColumn("listed", lit(True)))

    def totals(self) -> DataFrame:
        """Return one row per series with `totals`, an array of sums per panel date in date order."""
        if self._stored:
            return self._stored["totals"]()
        value_col = self.layout.value
        daily_df = (
            self._groupable_rows()
            .groupBy(self.layout.cell)
            .agg(F.sum(value_col).alias(value_col))
        )
        totals = sort_array(arrays_zip(self.layout.time, value_col)).getField(value_col)
        gapless_panel = replace(self, series=self.series.drop(PERIODS))
        return gapless_panel._filled(daily_df).select(
            *self.keys, totals.alias("totals")
        )

    def packed(self) -> PackedSeries:
        """Return all panel rows for model fitting, packing each non-skewed series into arrays."""
        if self._stored:
            return self._stored["packed"]()
        regular_panel, skewed_df = self, None
        if self.domain.is_crowded:
            skewed_panel, regular_panel = self._split(self.domain.crowded_series())
            skewed_df = skewed_panel.dense()
        packed_df = regular_panel._filled(self._by_series(regular_panel.reported))
        return PackedSeries(self.layout, packed_df, skewed_df, self.partitions)

    def series_rows(self) -> SeriesRows:
        """Return all panel rows, prepared for per-series window functions."""
        return self.packed().unpack()

    def _groupable_rows(self) -> DataFrame:
        """Prepare the reported rows for aggregation to at most one entry per series and date.

        If no skewed series were detected, one shuffle by series key serves all downstream steps.
        Otherwise repartitioning is skipped, so rows are aggregated before being shuffled by series.
        """
        return (
            self.reported if self.domain.is_crowded else self._by_series(self.reported)
        )

    def _split(self, series_keys: DataFrame) -> tuple["Panel", "Panel"]:
        """Split the panel into the series matching the distinct `series_keys` and the rest."""
        flags_df = series_keys.withColumn("_marked", lit(True))
        rows_df = lookup_join(self.reported, flags_df, self.keys)
        series_df = self.series.join(flags_df, self.keys, "left")

        def filter_panel(condition: Column) -> Panel:
            reported = rows_df.filter(condition).select(self.layout.columns)
            return replace(
                self,
                reported=reported,
                series=series_df.filter(condition).drop("_marked"),
            )

        return filter_panel(isnotnull("_marked")), filter_panel(isnull("_marked"))

    def _calendar(self) -> Column:
        """Return the array of dates that each row of `series` must cover."""
        dates = date_array(self.dates)
        return dates if self.is_gapless else F.filter(dates, is_listed)

    def _zero(self, df: DataFrame) -> Column:
        return lit(0).cast(df.schema[self.layout.value].dataType)

    def _by_series(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.partitions, *self.keys)

    def _per_series(self, df: DataFrame) -> DataFrame:
        """Left join `series` to `df`, which must have at most one row per series."""
        df = self._by_series(df).hint("merge")
        return self._by_series(self.series).join(df, self.keys, "left")

    def _filled(self, df: DataFrame) -> DataFrame:
        """Collect `df` into date and value arrays per series, zero-filling missing dates."""
        time_col = self.layout.time
        value_col = self.layout.value
        collected_df = df.groupBy(self.keys).agg(
            collect_list(struct(time_col, value_col)).alias("_given")
        )
        dates = col("_given").getField(time_col)
        values = col("_given").getField(value_col)
        zeros = array_repeat(self._zero(df), size("_silent"))
        return (
            self._per_series(collected_df)
            .withColumn("_given", coalesce("_given", array()))
            .withColumn("_silent", array_except(self._calendar(), dates))
            .select(
                *self.keys,
                concat(dates, "_silent").alias(time_col),
                concat(values, zeros).alias(value_col),
            )
        )
