"""Tests that distributed prefix sums match sequential running totals."""

import pytest
from pyspark.sql.functions import col, floor

from shelfcast.llm.prefix_sums import with_prefix_sums
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("levels", [1, 2])
def test_prefix_sums_reset_per_group_regardless_of_level_count(spark, levels):
    input_df = spark.range(2000).selectExpr(
        "id", "least(id % 5, 2) AS source", "id % 7 AS size"
    )
    sum_cols = {"offset": col("size")}
    range_bucket = floor(col("id") / 10)
    result_df = with_prefix_sums(
        input_df, sum_cols, [col("id")], range_bucket, ["source"], levels
    )
    expected, running_totals = [], [0, 0, 0]
    for n in range(2000):
        source = min(n % 5, 2)
        expected.append((n, running_totals[source]))
        running_totals[source] += n % 7
    assert_same_rows(result_df.select("id", "offset"), expected)
