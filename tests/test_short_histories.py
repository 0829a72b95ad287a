"""Test that empty tables and single-row histories return empty or trivial results without error."""

import pytest

from shelfcast.plans import forecasts, panels, scores, series
from tests import sample_tables
from tests.helpers import day, to_rows


@pytest.fixture(scope="module")
def no_sales_dir(tmp_path_factory) -> str:
    """Write forecast and configuration tables, plus a sales table whose only row has a null."""
    table_names = (
        "stored_forecasts",
        "forecast_archive",
        "series_params",
        "assortment",
    )
    tables = {name: sample_tables.TABLES[name] for name in table_names}
    input_dir = tmp_path_factory.mktemp("no_sales")
    return sample_tables.write(input_dir, daily_sales=[(day(0), 0, 0, None)], **tables)


@pytest.fixture(scope="module")
def one_row_dir(tmp_path_factory) -> str:
    return sample_tables.write(
        tmp_path_factory.mktemp("one_row"), daily_sales=[(day(0), 0, 0, 3)]
    )


@pytest.mark.parametrize(
    "query",
    [
        scores.forecast_and_score,
        scores.assortment_workflow,
        forecasts.forecast_pooled,
        forecasts.forecast_recurrent,
        series.cluster_series,
    ],
)
def test_models_return_no_rows_without_sales(spark, no_sales_dir, query):
    assert to_rows(query(spark, no_sales_dir)) == []


def test_approx_panel_size_is_zero_without_sales(spark, no_sales_dir):
    assert to_rows(panels.approx_panel_size(spark, no_sales_dir)) == [
        ("all", 0, 0, 0, 0)
    ]
