"""Cumulative and rolling calendar-day summary statistics for each series.

Spark recomputes a sliding frame for every row, so its cost grows with the window width. This module
aggregates each day once and builds each rolling window by merging at most four sub-windows: 11 days
are 4 + 4 + 3, and 513 days are 256 + 256 + 1. The cost is logarithmic in the width, and all merge
steps share one sort order.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, unix_date, when

from shelfcast.functions.moments import Summary, merge, merge_window_moments, quoted
from shelfcast.layout import Layout
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.series import SeriesRows
from shelfcast.sources.workspace import materialize

HISTORY = "_history"

_PARTS_PER_SPAN = 4


def span(days: int) -> str:
    """Return the summary name for the window of `days` calendar days ending on a row's date."""
    return f"_span{days}"


def with_window_summaries(rows: SeriesRows, widths: Sequence[int]) -> SeriesRows:
    """Add the cumulative `HISTORY` summary and a rolling `span` summary for each of the `widths`.

    Windows include every row of the current date, so those rows all get the same summaries. Skewed
    series are pre-aggregated to one row per date, and the results are joined back to their rows.
    """
    layout = rows.layout
    value_col = quoted(rows.layout.value)
    summary_cols = [
        column
        for name in (HISTORY, *map(span, widths))
        for column in Summary.named(name)
    ]
    non_skewed_df = _summarise(
        rows.ordinary, layout, layout.value, Summary.of_value(value_col), widths
    )
    non_skewed_df = non_skewed_df.selectExpr(
        *map(quoted, rows.ordinary.columns), *summary_cols
    )
    if rows.crowded is None:
        return replace(rows, ordinary=non_skewed_df)
    daily_summary = expr(Summary.of_group(value_col).as_struct()).alias("_own")
    daily_df = rows.crowded.groupBy(layout.cell).agg(daily_summary)
    daily_df = _summarise(daily_df, layout, "_own", Summary.in_struct("_own"), widths)
    daily_df = materialize(
        daily_df.selectExpr(*map(quoted, layout.cell), *summary_cols)
    )
    return replace(
        rows,
        ordinary=non_skewed_df,
        crowded=lookup_join(rows.crowded, daily_df, layout.cell),
    )


def _summarise(
    df: DataFrame,
    layout: Layout,
    measure_col: str,
    row_summary: Summary,
    widths: Sequence[int],
) -> DataFrame:
    """Add cumulative and rolling aggregates of `row_summary`, which is read from `measure_col`."""
    time_col = quoted(layout.time)
    df = df.selectExpr(
        "*",
        f"first({row_summary.mean}) {_over_clause(layout, time_col)} AS _first",
        f"first({row_summary.mean}) {_over_clause(layout, f'{time_col} RANGE CURRENT ROW')} AS _first_of_day",
        f"datediff(lead({time_col}) {_over_clause(layout, time_col)}, {time_col}) AS _pause",
    )
    df = _fill_date_gaps(df, layout, measure_col, max(widths, default=1))
    history_steps = merge_window_moments(
        row_summary,
        "_first",
        _over_clause(layout, "_day RANGE UNBOUNDED PRECEDING"),
        HISTORY,
    )
    daily_steps = merge_window_moments(
        row_summary,
        "_first_of_day",
        _over_clause(layout, "_day RANGE CURRENT ROW"),
        span(1),
    )
    for history_exprs, daily_exprs in zip(history_steps, daily_steps):
        df = df.selectExpr("*", *history_exprs, *daily_exprs)
    return _with_spans(df, layout, widths).filter("_gap = 0")


def _fill_date_gaps(
    df: DataFrame, layout: Layout, measure_col: str, max_width: int
) -> DataFrame:
    """Add a day index and a placeholder row for each missing date, so a sub-window can end there.

    `_gap` is 0 on the original rows. Gaps are only filled up to `max_width`, because every
    sub-window is empty beyond that point.
    """
    gap_offsets = explode(
        expr(f"sequence(0, least(greatest(_pause, 1), {max_width}) - 1)")
    )
    return df.withColumn("_gap", gap_offsets if max_width > 1 else lit(0)).withColumns(
        {
            "_day": unix_date(layout.time) + col("_gap"),
            measure_col: when(col("_gap") == 0, col(measure_col)),
        }
    )


def _with_spans(df: DataFrame, layout: Layout, widths: Sequence[int]) -> DataFrame:
    """Build rolling summaries from the daily summary, with one window step per sub-window size."""
    merge_plan = _plan_spans(widths)
    for base_width in sorted({parts[0] for parts in merge_plan.values()}):
        lag_exprs, merge_exprs = {}, []
        for width, (latest_width, *earlier_widths) in merge_plan.items():
            if latest_width != base_width:
                continue
            parts = [Summary.named(span(base_width))]
            for days, lag_days in zip(
                earlier_widths, range(base_width, width, base_width)
            ):
                column = f"{span(days)}_back{lag_days}"
                lag_exprs[column] = (
                    f"{_lagged_summary_sql(layout, span(days), lag_days)} AS {column}"
                )
                parts.append(Summary.in_struct(column))
            merge_exprs += merge(parts, span(width))
        df = df.selectExpr("*", *lag_exprs.values()).selectExpr("*", *merge_exprs)
    return df


def _plan_spans(widths: Sequence[int]) -> dict[int, list[int]]:
    """Map each required window width to its sub-window widths, ordered from newest to oldest."""
    merge_plan: dict[int, list[int]] = {}
    pending = list(widths)
    while pending:
        width = pending.pop()
        if width == 1 or width in merge_plan:
            continue
        base_width = 1
        while base_width * _PARTS_PER_SPAN < width:
            base_width *= _PARTS_PER_SPAN
        num_full_parts, remainder = divmod(width, base_width)
        merge_plan[width] = [base_width] * num_full_parts + (
            [remainder] if remainder else []
        )
        pending += merge_plan[width]
    return merge_plan


def _lagged_summary_sql(layout: Layout, name: str, days: int) -> str:
    """Return SQL for a summary lagged by `days` days. The expanding frame reads each row once."""
    over = _over_clause(
        layout, f"_day RANGE BETWEEN UNBOUNDED PRECEDING AND {days} PRECEDING"
    )
    return f"last({Summary.named(name).as_struct()}) {over}"


def _over_clause(layout: Layout, order_by: str) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(map(quoted, layout.keys))} ORDER BY {order_by})"
    )
