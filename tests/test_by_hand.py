"""Small test cases with hand-calculated expected results."""

import pytest
from pyspark.sql.functions import col, format_string

from shelfcast.functions.rounding import round_to_hundredths
from shelfcast.plans import forecasts, loading, scores
from tests.helpers import assert_same_rows, day, to_rows
from tests.sample_tables import write

FORECASTS = [(0, 0, [3.0, 1.0]), (1, 0, [2.125])]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Shop 0 sells 4, 0, 2 and 6 units of item 0 on days 1, 2, 3 and 5; day 4 has no records."""
    history = [(1, 0, 0, 4), (2, 1, 0, 1), (3, 0, 0, 2), (5, 0, 0, 5), (5, 0, 0, 1)]
    holdout = [(6, 0, 0, 2), (7, 0, 0, 4), (6, 1, 0, 1)]
    runs = [(day(0), 0, 0, [3.0, 1.0, 5.0, 9.0])] * 2 + [
        (day(2), 0, 0, [4.0, 10.0, 1.0])
    ]
    return write(
        tmp_path_factory.mktemp("by_hand"),
        daily_sales=[(day(offset), *rest) for offset, *rest in history],
        holdout_sales=[(day(offset), *rest) for offset, *rest in holdout],
        stored_forecasts=FORECASTS,
        forecast_archive=runs,
        shops=[(1, day(2), day(3))],
    )


def test_score_rollup_by_shop_item_and_chain(spark, folder):
    # The errors are +1 and -3 in shop 0, and +1.125 in shop 1.
    overall_metrics = 2, (2 + 1.125) / 2, (5 + 1.265625) / 2, -0.875 / 3, 5.125 / 7
    assert_same_rows(
        scores.score_rollup(spark, folder),
        [
            ("shop", 0, 1, 2.0, 5.0, -1.0, 4 / 6),
            ("shop", 1, 1, 1.125, 1.265625, 1.125, 1.125),
            ("item", 0, *overall_metrics),
            ("chain", 0, *overall_metrics),
        ],
    )


def test_accuracy_of_archived_runs(spark, folder):
    # The errors are -1, +1 and +3 for the first run, and +2 and -5 for the second.
    expected = [
        (day(0), 0, 1, 3, 5 / 3, 11 / 3, 1.0),
        (day(2), 0, 1, 2, 3.5, 14.5, -1.5),
    ]
    assert_same_rows(scores.archive_accuracy(spark, folder), expected)


def test_prediction_intervals_from_historical_residuals(spark, folder):
    # Residuals (actual - forecast) are -3, -2, -1, +1 and +5; the bounds use the first and fifth.
    expected = [(0, 0, 1, 3.0, 0.0, 8.0, 5), (0, 0, 2, 1.0, -2.0, 6.0, 5)]
    no_interval_row = (1, 0, 1, 2.125, None, None, 0)
    assert_same_rows(
        scores.forecast_intervals(spark, folder), [*expected, no_interval_row]
    )


def test_forecast_revisions(spark, folder):
    # The forecast changed from 5 to 4 for day 3, and from 9 to 10 for day 4.
    expected = [(0, 0, day(2), day(0), 2, 0.0, 1.0)]
    assert_same_rows(scores.forecast_revisions(spark, folder), expected)


def test_reporting_gaps(spark, folder):
    expected = [
        (0, day(2), day(2), 1, None),
        (1, day(1), day(1), 1, 0),
        (1, day(3), day(5), 2, 1),
    ]
    assert_same_rows(loading.shop_reporting_gaps(spark, folder), expected)


def test_intermittent_demand(spark, folder):
    # Demand sizes 4, 2, 6 smooth to 3.8 and 4.02; demand intervals 1, 2, 1 to 1.1 and 1.09.
    expected = [(0, 0, 3, 4.02, 1.09, 4.02 / 1.09), (1, 0, 1, 1.0, 2.0, 0.5)]
    assert_same_rows(forecasts.forecast_intermittent(spark, folder), expected)


def test_score_text_export_rounds_half_to_even(spark, tmp_path):
    actuals = [(day(n), 0, 0, 2 + 2 * (n % 2)) for n in range(30)] + [
        (day(28), 1, 0, 1)
    ]
    input_dir = write(tmp_path, holdout_sales=actuals, stored_forecasts=FORECASTS)
    lines_df = (
        scores.score_text_export(spark, input_dir)
        .orderBy("part", "shop")
        .select("line")
    )
    assert [line for (line,) in to_rows(lines_df)] == [
        "shop 0  item 0     MAE:   2.00    MSE:    5.00",
        "shop 1  item 0     MAE:   1.12    MSE:    1.27",
        "-" * 46,
        "                  mean:   1.56   mean:    3.13",
    ]


def test_round_to_hundredths_uses_exact_double_value(spark):
    values_df = spark.range(-500, 20_000).select((col("id") / 200).alias("value"))
    formatted_col = format_string("%.2f", round_to_hundredths(col("value")))
    formatted = dict(to_rows(values_df.select("value", formatted_col)))
    assert (formatted[1.125], formatted[2.675], formatted[5.625]) == (
        "1.12",
        "2.67",
        "5.62",
    )
    assert formatted == {value: f"{value:.2f}" for value in formatted}
