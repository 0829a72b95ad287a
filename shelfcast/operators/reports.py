"""Build and format forecast reports for planning and ordering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    avg,
    col,
    concat,
    count,
    date_add,
    format_string,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
)

from shelfcast.functions.arrays import array_sum
from shelfcast.functions.predictions import is_valid_prediction, round_to_units
from shelfcast.functions.rounding import round_to_hundredths
from shelfcast.layout import WEEK, WEEKS

# Format strings for the text report and the score sheet.
REPORT_HEADING = "shop: %d item: %d   sales prediction for next 4 weeks:"
REPORT_WEEK = "week%d: %s    week sum: %d"
REPORT_DAY = "%3d "
SCORE_LINE = "shop %d  item %d     MAE: %6.2f    MSE:  %6.2f"
SCORE_SEPARATOR = "-" * 46
SCORE_MEANS = "                  mean:  %5.2f   mean:  %6.2f"


def filter_forecasts(
    forecasts: DataFrame, shop: int | None = None, item: int | None = None
) -> DataFrame:
    """Filter forecasts by shop, item or both. Only None disables a filter; 0 is a valid ID."""
    for column, value in (("shop", shop), ("item", item)):
        if value is not None:
            forecasts = forecasts.filter(col(column) == value)
    return forecasts


def explode_forecasts(forecasts: DataFrame) -> DataFrame:
    """Explode predictions into rows of one-based `step` and `forecast`, keeping other columns."""
    passthrough_cols = [
        column for column in forecasts.columns if column != "prediction"
    ]
    exploded_df = forecasts.select(
        *passthrough_cols, posexplode("prediction").alias("step", "forecast")
    )
    return exploded_df.withColumn("step", col("step") + 1)


def build_dated_forecasts(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per valid forecast and day, dated from the last date of null-free `sales`."""
    last_sale_date = sales.agg(F.max("sale_date")).scalar()
    return explode_forecasts(forecasts.filter(is_valid_prediction())).select(
        "shop",
        "item",
        "step",
        date_add(last_sale_date, "step").alias("forecast_date"),
        "forecast",
        round_to_units("forecast").alias("units"),
    )


def build_weekly_report(forecasts: DataFrame) -> DataFrame:
    """Return four rows per valid forecast with `week`, `days` in whole units and `week_sum`."""
    return (
        forecasts.filter(is_valid_prediction())
        .select("*", inline(_split_into_weeks()))
        .drop("prediction")
    )


def aggregate_weekly_totals(forecasts: DataFrame) -> DataFrame:
    """Aggregate the weekly report at shop, item and chain level."""
    weekly_df = build_weekly_report(forecasts).filter(size("days") > 0)
    return (
        explode_group_levels(weekly_df)
        .groupBy("group_level", "group_id", "week")
        .agg(count("*").alias("n_series"), F.sum("week_sum").alias("units"))
    )


def explode_group_levels(df: DataFrame) -> DataFrame:
    """Replicate each row at shop, item and chain level, adding `group_level` and `group_id`."""
    stack_expr = (
        "stack(3, 'shop', shop, 'item', item, 'chain', 0L) AS (group_level, group_id)"
    )
    return df.selectExpr("*", stack_expr)


def format_report_blocks(forecasts: DataFrame) -> DataFrame:
    """Return one row per valid forecast with the `lines` of its block in the text report."""

    def format_week(week: Column) -> Column:
        days = transform(week["days"], lambda day: format_string(REPORT_DAY, day))
        return format_string(
            REPORT_WEEK, week["week"], array_join(days, ""), week["week_sum"]
        )

    heading = format_string(REPORT_HEADING, "shop", "item")
    lines = array_prepend(transform(_split_into_weeks(), format_week), heading)
    return forecasts.filter(is_valid_prediction()).select(
        "shop", "item", lines.alias("lines")
    )


def explode_report_lines(blocks: DataFrame) -> DataFrame:
    """Explode report blocks into one row per `line`, with its `line_no` within the block."""
    return blocks.select(
        "shop", "item", posexplode_outer("lines").alias("line_no", "line")
    )


def format_report_text(blocks: DataFrame) -> DataFrame:
    """Render the report sorted by shop and item, with one record per block so it is never split."""
    text = concat(array_join("lines", "\n"), lit("\n"))
    return blocks.orderBy("shop", "item").select(text.alias("text"))


def format_score_lines(scores: DataFrame) -> DataFrame:
    """Format score sheet lines, tagged by `part`: 0 (scored series), 1 (separator), 2 (means)."""
    scored_df = scores.filter(col("n") > 0)
    metrics = round_to_hundredths(col("mae")), round_to_hundredths(col("mse"))
    line = format_string(SCORE_LINE, "shop", "item", *metrics)
    body = scored_df.select(lit(0).alias("part"), "shop", "item", line.alias("line"))
    means = scored_df.agg(avg("mae").alias("mae"), avg("mse").alias("mse")).dropna()
    footer_lines = array(lit(SCORE_SEPARATOR), format_string(SCORE_MEANS, *metrics))
    footer = means.select(posexplode(footer_lines).alias("part", "line"))
    return body.unionByName(
        footer.withColumn("part", col("part") + 1), allowMissingColumns=True
    )


def format_score_text(lines: DataFrame) -> DataFrame:
    """Sort the output of `format_score_lines` into display order as a single `text` column."""
    return lines.orderBy("part", "shop", "item").select(col("line").alias("text"))


def _split_into_weeks() -> Column:
    def build_week(week_index: Column) -> Column:
        days = transform(
            F.slice("prediction", week_index * WEEK + 1, WEEK), round_to_units
        )
        total = array_sum(days, "long")
        return struct(
            week_index.alias("week"), days.alias("days"), total.alias("week_sum")
        )

    return transform(sequence(lit(0), lit(WEEKS - 1)), build_week)
