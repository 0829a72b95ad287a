"""Test that approximate quantiles and distinct counts stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from shelfcast.plans import panels, scores, scores_sql
from tests import sample_tables
from tests.helpers import day, to_rows, run_sql, read_table_rows


@pytest.fixture(scope="module")
def larger_dir(tmp_path_factory) -> str:
    """Write the edge-case sample with enough extra rows that the sketches are no longer exact."""
    randrange = random.Random(1).randrange
    rows = [
        (
            day(randrange(90)),
            randrange(9),
            randrange(2) * randrange(30_000),
            randrange(10**6),
        )
        for _ in range(60_000)
    ]
    rows += sample_tables.TABLES["daily_sales"]
    return sample_tables.write(tmp_path_factory.mktemp("larger"), daily_sales=rows)


def read_non_null_sales(data_dir: str) -> list[tuple]:
    return [row for row in read_table_rows(data_dir, "daily_sales") if None not in row]


def assert_quantiles(estimates: list[tuple], group_value_pairs: list[tuple]) -> None:
    values_by_group = defaultdict(list)
    for group, value in sorted(group_value_pairs):
        values_by_group[group].append(value)
    assert sorted(row[0] for row in estimates) == list(values_by_group)
    for group, n, *quantiles in estimates:
        values = values_by_group[group]
        assert n == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.002 * n + 1)
                <= probability * n
                <= max_rank + (0.002 * n + 1)
            )


def test_approx_sale_quantiles(spark, larger_dir):
    sales = [row[2:] for row in read_non_null_sales(larger_dir)]
    assert_quantiles(to_rows(panels.approx_sale_quantiles(spark, larger_dir)), sales)


def test_approx_error_quantiles(spark, sample_dir):
    errors = to_rows(run_sql(sample_dir, scores_sql.ARCHIVED_ABSOLUTE_ERRORS))
    assert_quantiles(to_rows(scores.approx_error_quantiles(spark, sample_dir)), errors)


def test_approx_panel_size(spark, larger_dir):
    rows_by_period = defaultdict(list)
    for row in read_non_null_sales(larger_dir):
        rows_by_period["all"].append(row)
        rows_by_period[f"{row[0]:%Y-%m}"].append(row)
    sizes = to_rows(panels.approx_panel_size(spark, larger_dir))
    assert sorted(row[0] for row in sizes) == sorted(rows_by_period)
    for period, n_rows, *estimates in sizes:
        exact_counts = [
            len({row[start:3] for row in rows_by_period[period]}) for start in (2, 1, 0)
        ]
        assert n_rows == len(rows_by_period[period])
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
