"""Test that the number of rows per task stays bounded as tables grow."""

import re

from shelfcast import limits
from shelfcast.plans import loading
from shelfcast.streaming.runner import replay_table, run_batches
from tests.helpers import (
    get_executed_plan,
    to_rows,
    make_sales_df,
    override_spark_conf,
    read_table_rows,
)


def test_replay_splits_single_file_in_order_without_partitioned_write(spark, tmp_path):
    sales_df = make_sales_df(spark, [(offset, 0, 0, 1) for offset in range(10)])
    batches = []
    sales_df.coalesce(1).write.parquet(f"{tmp_path}/table")
    stream = replay_table(
        spark, f"{tmp_path}/table", sales_df.schema, 2, f"{tmp_path}/staging"
    )
    run_batches(stream, f"{tmp_path}/state", lambda df, _: batches.append(to_rows(df)))
    assert sorted(batches) == [to_rows(sales_df)[:5], to_rows(sales_df)[5:]]
    assert len(list(tmp_path.glob("staging/*.parquet"))) == 2


def get_cell_partition_count(plan: str) -> int:
    counts = re.findall(
        r"hashpartitioning\(sale_date\S+ shop\S+ item\S+ (\d+)\), REPARTITION", plan
    )
    return max(map(int, counts), default=0)


def test_validation_partition_count_scales_with_row_count(spark, sample_dir):
    with override_spark_conf(spark, {limits.TASK_ROWS: 50}):
        plan = get_executed_plan(loading.validate_sales(spark, sample_dir))
    assert (
        get_cell_partition_count(plan)
        >= len(read_table_rows(sample_dir, "daily_sales")) / 50
    )


def test_upsert_writes_and_reads_with_bounded_partition_size(
    spark, sample_dir, stored_plans
):
    with override_spark_conf(spark, {limits.TASK_ROWS: 50}):
        read_plan = get_executed_plan(loading.upsert_sales_updates(spark, sample_dir))
    initial_load_plan, _ = (plan for plan in stored_plans if " AS piece" in plan)
    assert (
        get_cell_partition_count(initial_load_plan) > 1
        and get_cell_partition_count(read_plan) > 1
    )
