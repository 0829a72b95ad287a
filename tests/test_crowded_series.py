"""Test that results are unchanged when low limits split series and disable broadcast joins."""

from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shelfcast.operators.features import with_lags_and_target
from shelfcast.operators.joins import build_key_grid, lookup_join
from shelfcast.operators.panel import Panel
from shelfcast.plans import forecasts, scores, series
from shelfcast.plans.tables import load_history_panel
from tests.expected_models import EXPECTED_RESULTS
from tests.helpers import assert_same_rows, to_rows, make_sales_df, override_spark_conf

pytestmark = pytest.mark.usefixtures("tight_limits")


def test_sample_contains_regular_and_oversized_series(spark, sample_dir):
    panel = load_history_panel(spark, sample_dir)
    assert 0 < panel.domain.crowded_series().count() < panel.domain.n_series


@pytest.mark.parametrize(
    "query",
    [
        forecasts.forecast_listed_series,
        forecasts.forecast_detrended,
        forecasts.forecast_ridge_tuned,
        forecasts.backtest_rolling_origin,
        scores.assortment_workflow,
    ],
)
def test_query_matches_brute_force(spark, sample_dir, query):
    reference_fn, tolerance = EXPECTED_RESULTS[query]
    assert_same_rows(query(spark, sample_dir), reference_fn(sample_dir), tolerance)


@pytest.mark.parametrize(
    "values", [[3] * 4000, range(4000)], ids=["copies", "distinct"]
)
def test_row_numbering_splits_skewed_date_across_partitions(spark, values):
    sales_df = make_sales_df(spark, [(0, 0, 0, value) for value in values])
    lagged_df = with_lags_and_target(Panel.of(sales_df).series_rows()).to_frame()
    rows = sorted(
        to_rows(lagged_df.select("row_no", "lag_10", "target", spark_partition_id()))
    )
    row_numbers, lags, targets, partition_ids = zip(*rows)
    assert row_numbers == tuple(range(1, 4001))
    assert lags == (*[None] * 10, *values[:-10])
    assert targets == (*values[28:], *[None] * 28)
    assert max(map(partition_ids.count, set(partition_ids))) < len(values) / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_hot_key_matches_plain_join(spark, how):
    fact_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 5)) AS key", "id"
    )
    dim_df = spark.range(0, 6000, 2).selectExpr("id AS key", "string(id) AS name")
    assert_same_rows(
        lookup_join(fact_df, dim_df, ["key"], how), fact_df.join(dim_df, "key", how)
    )


def test_lookup_join_splits_hot_key_despite_downstream_group_by(spark):
    columns = "if(id % 2 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    fact_df = spark.range(60_000, numPartitions=12).selectExpr(*columns)
    joined_df = lookup_join(
        fact_df, spark.range(60_000).selectExpr("int(id) AS key", "1 AS one"), ["key"]
    )
    by_partition = joined_df.withColumn("task", spark_partition_id()).groupBy(
        "key", "task"
    )
    by_partition = by_partition.agg(F.sum("one"), F.max("payload"))
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    with override_spark_conf(spark, skew_join_conf):
        hot_key_counts = [
            n_rows for key, _, n_rows, _ in to_rows(by_partition) if key == 0
        ]
    assert sum(hot_key_counts) == 30_000 and max(hot_key_counts) <= 30_000 / 4


def test_key_grid_of_two_large_dimensions_is_full_cross_product(spark):
    shops_df = spark.range(45).toDF("shop")
    items_df = spark.range(70).toDF("item")
    assert_same_rows(
        build_key_grid([(shops_df, 45), (items_df, 70)]),
        list(product(range(45), range(70))),
    )
