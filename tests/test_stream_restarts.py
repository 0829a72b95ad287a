"""A stream that fails after writing a batch, but before checkpointing, must not count it twice."""

import random
import re
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.jobs.loading import initialize_fact_table
from shelfcast.operators.reports import explode_forecasts
from shelfcast.plans import loading_sql, streams_sql
from shelfcast.plans.tables import SCHEMAS, get_table_path
from shelfcast.streaming import corrections, runner, sales
from tests.expected_models import rolled_forward_steps
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    day,
    to_rows,
    make_sales_df,
)
from tests.sample_tables import TABLES, write_parquet_file


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    """Run a job on half of a table's shuffled rows, inject a failure, and restart with the rest."""

    def run_with_failure(stream, checkpoint, batch_handler, *mode):
        def process_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return runner.run_batches(stream, checkpoint, process_then_fail, *mode)

    def run(table: str, job, *inputs: str):
        rows = random.Random(3).sample(TABLES[table], len(TABLES[table]))
        write_parquet_file(tmp_path / "inbox/first.parquet", table, rows[::2])
        stream = runner.read_stream(spark, f"{tmp_path}/inbox", SCHEMAS[table])
        with monkeypatch.context() as patch:
            for module in (corrections, sales):
                patch.setattr(module, "run_batches", run_with_failure)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job(stream, *inputs, f"{tmp_path}/out")
        write_parquet_file(tmp_path / "inbox/second.parquet", table, rows[1::2])
        result = job(stream, *inputs, f"{tmp_path}/out")
        assert result.metrics == {"batches": 2}
        return result.table

    return run


def test_replays_all_partitions_in_multiple_batches(spark, tmp_path):
    df = make_sales_df(spark, [(offset, 0, 0, 1) for offset in (0, 1, 2, None)])
    batches = []
    df.write.parquet(f"{tmp_path}/table", partitionBy="sale_date")
    stream = runner.replay_table(
        spark, f"{tmp_path}/table", df.schema, 2, f"{tmp_path}/staging"
    )
    runner.run_batches(
        stream, f"{tmp_path}/state", lambda batch, _: batches.append(to_rows(batch))
    )
    first_batch, second_batch = batches
    assert_same_rows(first_batch + second_batch, df)


def test_ingests_messages_exactly_once_after_restart(interrupted, sample_dir):
    ingested_df = interrupted("sales_updates", corrections.ingest_messages)
    assert_matches_sql(ingested_df, sample_dir, streams_sql.INGESTED_MESSAGES)


def test_merge_keeps_latest_correction_after_restart(
    spark, interrupted, sample_dir, tmp_path
):
    initialize_fact_table(
        spark, get_table_path(sample_dir, "daily_sales"), f"{tmp_path}/out"
    )
    fact_df = interrupted("sales_updates", corrections.merge_messages)
    assert_matches_sql(fact_df, sample_dir, loading_sql.CORRECTED_FACT)


def test_late_batch_reads_and_writes_incrementally(
    spark, sample_dir, tmp_path, stored_plans
):
    def ingest_and_merge(batch_name: str, days: range) -> None:
        noon = datetime(2021, 10, 4, 12, tzinfo=UTC)
        rows = [(n, noon + timedelta(n), day(n), 0, 0, 5, None) for n in days]
        write_parquet_file(
            tmp_path / f"inbox/{batch_name}.parquet", "sales_updates", rows
        )
        stream = runner.read_stream(
            spark, f"{tmp_path}/inbox", SCHEMAS["sales_updates"]
        )
        stored_plans.clear()
        corrections.ingest_messages(stream, f"{tmp_path}/landed")
        corrections.merge_messages(stream, f"{tmp_path}/fact")

    initialize_fact_table(
        spark, get_table_path(sample_dir, "daily_sales"), f"{tmp_path}/fact"
    )
    ingest_and_merge("first", range(20))
    ingest_and_merge("late", range(19, 21))
    scanned_paths = re.findall(
        r"\((\d+) paths\)\[\S*/(\w+/version=[^],]*)", str(stored_plans)
    )
    assert scanned_paths == [("1", f"landed/version=0/day={day(19)}")]
    assert pq.read_table(tmp_path / "landed/version=1").num_rows == 1
    assert pq.read_table(tmp_path / "fact/version=2").num_rows == 2


def test_statistics_match_sql_after_restart(interrupted, sample_dir):
    statistics_df = interrupted("daily_sales", sales.keep_statistics)
    assert_matches_sql(statistics_df, sample_dir, streams_sql.CUMULATIVE_STATISTICS)


def test_rolling_totals_match_sql_after_restart(interrupted, sample_dir):
    totals_df = interrupted("holdout_sales", sales.keep_rolling_totals)
    assert_matches_sql(totals_df, sample_dir, streams_sql.ROLLING_TOTALS)


def test_scores_match_sql_after_restart(interrupted, sample_dir):
    forecasts_path = get_table_path(sample_dir, "stored_forecasts")
    scores_df = interrupted("holdout_sales", sales.keep_scores, forecasts_path)
    assert_matches_sql(scores_df, sample_dir, streams_sql.DAILY_SHOP_SCORES)


def test_forecasts_match_reference_after_restart(interrupted, sample_dir):
    history_path = get_table_path(sample_dir, "daily_sales")
    forecasts_df = interrupted("holdout_sales", sales.keep_forecasts, history_path)
    assert_same_rows(
        explode_forecasts(forecasts_df), rolled_forward_steps(sample_dir), 1e-4
    )
