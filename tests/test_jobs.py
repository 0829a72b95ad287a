"""Test batch job outputs, metrics and input validation, including reruns after a failure."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, datediff, lit

from shelfcast.jobs import loading, panels, reporting, seasonal
from shelfcast.layout import Layout
from shelfcast.operators.panel import Panel
from shelfcast.plans import loading_sql
from shelfcast.plans.tables import get_table_path
from shelfcast.sources import schemas
from shelfcast.sources.versioned import MergeOnReadTable
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    day,
    get_executed_plan,
    to_rows,
    make_sales_df,
)
from tests.sample_tables import TABLES, write_parquet_file


@pytest.fixture
def sales_file(tmp_path):
    """Return a function that writes (day offset, shop, item, sale) rows as a sales table."""

    def write_sales(name: str, rows: list[tuple]) -> str:
        dated_rows = [(day(offset), *rest) for offset, *rest in rows]
        return write_parquet_file(tmp_path / name, "daily_sales", dated_rows)

    return write_sales


def read_parquet_rows(path: Path | str, *columns: str) -> list[tuple]:
    return to_rows(pq.read_table(path, columns=list(columns) or None))


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"sale_date": [day(0)], "shop": ["a"], "item": [1]}), tmp_path / "bad"
    )
    with pytest.raises(
        schemas.SchemaError, match="shop is string, expected bigint.*sale is miss"
    ):
        loading.validate_sales(
            spark, {"bad": f"{tmp_path}/bad"}, f"{tmp_path}/quarantine"
        )


def test_strict_validation_writes_quarantine_reasons_before_raising(
    spark, sales_file, tmp_path
):
    sales_path = sales_file("sales", [(0, 0, 0, 1), (0, None, 0, None)])
    with pytest.raises(loading.NullRowsError):
        loading.validate_sales(
            spark, {"new": sales_path}, f"{tmp_path}/quarantine", strict=True
        )
    assert read_parquet_rows(tmp_path / "quarantine/new", "reason") == [
        ("null shop, null sale",)
    ]


@pytest.mark.parametrize(
    "output", ["{folder}/sales", "file:{folder}/sales/", "{folder}"]
)
def test_job_rejects_output_path_that_overwrites_input(
    spark, sales_file, tmp_path, output
):
    sales_path = sales_file("sales", [(0, 0, 0, 1)])
    with pytest.raises(ValueError, match="would replace the input"):
        loading.load_sparse_sales(spark, sales_path, output.format(folder=tmp_path))
    assert len(read_parquet_rows(sales_path)) == 1


def test_load_overwrites_output_and_accepts_custom_column_names(spark, tmp_path):
    raw_path = f"{tmp_path}/raw"
    layout = Layout(("store", "sku"), "date", "units")
    make_sales_df(spark, [(0, 1, 2, 5), (0, 1, 2, -1)]).toDF(
        *layout.columns
    ).write.parquet(raw_path)
    for _ in range(2):
        result = loading.load_sparse_sales(spark, raw_path, f"{tmp_path}/fact", layout)
    assert result.table.columns == schemas.SALES.names
    assert to_rows(result.table) == [(day(0), 1, 2, 4)]


def test_catalog_write_is_partitioned_bucketed_and_idempotent(
    spark, sales_file, tmp_path
):
    sales_path = sales_file(
        "sales", [(0, 0, 0, 1), (0, 0, 0, 1), (1, 4, 0, -2), (1, 4, None, 2)]
    )
    for _ in range(2):
        result = loading.store_sales_table(
            spark, sales_path, "bucketed", f"{tmp_path}/table"
        )
    assert (result.table.count(), result.metrics) == (3, {"rejected_rows": 1})
    columns = spark.catalog.listColumns("bucketed")
    assert [column.name for column in columns if column.isPartition] == ["shop"]
    assert [column.name for column in columns if column.isBucket] == ["sale_date"]
    assert ("Num Buckets", "156", "") in to_rows(
        spark.sql("DESCRIBE EXTENDED bucketed")
    )


def test_load_periods_overwrites_only_matching_date_partitions(
    spark, sales_file, tmp_path
):
    first_path = sales_file("first", [(0, 0, 0, 1), (1, 0, 0, 2), (1, 0, 1, 3)])
    second_path = sales_file("second", [(1, 0, 0, 7), (2, 0, 0, 8)])
    history_dir = tmp_path / "history"
    loading.load_periods(spark, [first_path], str(history_dir))
    original_files = sorted((history_dir / f"sale_date={day(0)}").iterdir())
    result = loading.load_periods(spark, [second_path, second_path], str(history_dir))
    assert_same_rows(
        result.table, [(day(0), 0, 0, 1), (day(1), 0, 0, 7), (day(2), 0, 0, 8)]
    )
    assert sorted((history_dir / f"sale_date={day(0)}").iterdir()) == original_files


def test_merge_sales_updates_is_idempotent(spark, sample_dir, tmp_path):
    fact_path = f"{tmp_path}/fact"
    for _ in range(2):
        loading.initialize_fact_table(
            spark, get_table_path(sample_dir, "daily_sales"), fact_path
        )
        result = loading.merge_sales_updates(
            spark, get_table_path(sample_dir, "sales_updates"), fact_path
        )
    assert_matches_sql(result.table, sample_dir, loading_sql.CORRECTED_FACT)
    assert result.metrics == {"rejected_messages": 5}


def test_merge_before_initial_load_preserves_history(spark, sample_dir, tmp_path):
    fact_path = f"{tmp_path}/fact"
    loading.merge_sales_updates(
        spark, get_table_path(sample_dir, "sales_updates"), fact_path
    )
    loading.initialize_fact_table(
        spark, get_table_path(sample_dir, "daily_sales"), fact_path
    )
    compacted_df = loading.compact_fact(spark, fact_path).table
    assert_matches_sql(compacted_df, sample_dir, loading_sql.CORRECTED_FACT)
    assert "Exchange" not in get_executed_plan(compacted_df)


def test_merge_is_atomic_and_leaves_other_month_partitions_untouched(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), schemas.SALES, "sale_date", lambda df: df, 2
    )
    table.merge(make_sales_df(spark, [(0, 0, 0, 1), (40, 0, 0, 2)]))
    updates_df = make_sales_df(spark, [(41, 0, 0, 3)])
    with pytest.raises(SparkRuntimeException):
        table.merge(updates_df.filter(assert_true(col("sale") < 3).isNull()))
    assert_same_rows(table.read().select("sale"), [(1,), (2,)])
    table.merge(updates_df)
    assert table.superseded() == []
    table.merge(make_sales_df(spark, [(42, 0, 0, 4)]))
    assert_same_rows(table.read().select("sale"), [(1,), (2,), (3,), (4,)])
    november_deltas = [
        f"file:{tmp_path}/version={n}/month=2021-11-01/piece=delta" for n in (0, 1)
    ]
    assert table.superseded() == november_deltas


def test_panel_jobs_write_dimensions_and_sort_when_requested(
    spark, sales_file, tmp_path
):
    sales_path = sales_file(
        "sales", [(3, 1, 5, 1), (0, 2, 6, 1), (1, 1, 5, 2), (2, 1, 5, None)]
    )
    panels.describe_panel(spark, sales_path, f"{tmp_path}/domain")
    assert sorted(read_parquet_rows(tmp_path / "domain/dates")) == [
        (day(0),),
        (day(1),),
        (day(3),),
    ]
    assert sorted(read_parquet_rows(tmp_path / "domain/items")) == [(5,), (6,)]
    result = panels.densify(spark, sales_path, f"{tmp_path}/dense", ordered=True)
    assert read_parquet_rows(tmp_path / "dense", "sale_date") == sorted(
        [(day(n),) for n in (0, 1, 3)] * 4
    )
    assert result.metrics == {"rejected_rows": 1}


def test_scoring_requires_both_inputs_and_counts_excluded_rows(
    spark, sample_dir, tmp_path
):
    forecasts_path = get_table_path(sample_dir, "stored_forecasts")
    output_path = f"{tmp_path}/scores"
    with pytest.raises(ValueError, match="path"):
        reporting.score_forecasts(spark, forecasts_path, "", output_path)
    actuals_path = get_table_path(sample_dir, "holdout_sales")
    metrics = reporting.score_forecasts(
        spark, forecasts_path, actuals_path, output_path
    ).metrics
    assert (
        metrics["n_scored"],
        metrics["n_unscored"],
        metrics["rejected_actuals"],
    ) == (7, 6, 2)
    assert reporting.weekly_report(spark, forecasts_path).metrics == {"left_out": 4}


def test_extend_sales_reports_series_without_params(spark, sales_file, tmp_path):
    sales_path = sales_file("sales", [(0, 0, 0, 1), (0, 1, 1, 1)])
    params_path = write_parquet_file(
        tmp_path / "settings", "series_params", [(0, 1, 9.0, 1.0)]
    )
    seasonal.extend_sales(spark, sales_path, params_path, f"{tmp_path}/next")
    assert sorted(read_parquet_rows(tmp_path / "next_unmatched", "shop", "item")) == [
        (0, 0),
        (1, 0),
        (1, 1),
    ]


def test_max_date_does_not_overflow(spark, tmp_path):
    sales_path = write_parquet_file(
        tmp_path / "sales", "daily_sales", [(day(0), 0, 0, 1), (date.max, 0, 0, 1)]
    )
    params_path = write_parquet_file(
        tmp_path / "settings", "series_params", [(0, 0, 1e6, 1.0)]
    )
    next_period_df = seasonal.extend_sales(
        spark, sales_path, params_path, f"{tmp_path}/next"
    ).table
    offsets_df = next_period_df.select(
        datediff("sale_date", lit("9999-12-31").cast("date"))
    )
    assert sorted(to_rows(offsets_df)) == [(offset,) for offset in range(1, 57)]
    daily_panel = Panel.of(spark.read.parquet(sales_path)).every_day()
    assert daily_panel.dense().count() == (date.max - day(0)).days + 1
