"""Test that stored vectors are fitted per partition and that partitioning does not affect results."""

from pyspark.sql.functions import col

from shelfcast.layout import SHOP_ITEM
from shelfcast.models import regression
from shelfcast.models.condensing import solve_or_condense_examples
from shelfcast.models.linear import fit_least_squares
from shelfcast.operators.features import build_vector_table
from shelfcast.operators.panel import Panel
from tests.helpers import assert_same_rows, make_sales_df


def test_only_colocated_series_are_solved_within_partition(spark):
    panel = Panel.of(
        make_sales_df(spark, [(n, 0, 0, n**3 % 211 % 9) for n in range(200)])
    )
    vectors_df = build_vector_table(panel.packed())
    reduced_df = solve_or_condense_examples(
        vectors_df, SHOP_ITEM, col("features"), lambda e: fit_least_squares(e, 1e-8)
    )
    assert reduced_df.count() == 28 + 1
    forecasts_df = regression.forecast_from_vectors(
        vectors_df.repartition(2), by_series=True
    )
    assert_same_rows(forecasts_df, regression.forecast(panel), 1e-6)
