"""Test argument forwarding for CLI commands that the worked example does not cover."""

import pytest

from tests.helpers import day, make_sales_df
from tests.sample_tables import TABLES, write_parquet_file


@pytest.fixture
def paths(tmp_path) -> dict[str, str]:
    sales = [(day(offset), 0, 0, offset % 3) for offset in range(30)] + [
        (None, 0, 0, 1)
    ]
    write_parquet_file(tmp_path / "sales/part.parquet", "daily_sales", sales)
    write_parquet_file(
        tmp_path / "updates/part.parquet", "sales_updates", TABLES["sales_updates"]
    )
    return {name: f"{tmp_path}/{name}" for name in ("sales", "updates", "out", "more")}


@pytest.mark.parametrize(
    ("commands", "expected"),
    [
        ("validate {sales} {out}", {"n_rows": 31, "null_date": 1, "not_positive": 10}),
        ("load {sales} {out} --columns sale_date,item,shop,sale", {"rejected_rows": 1}),
        ("append {sales} {sales} {out}", {"rejected_rows": 2}),
        (
            "forecast-with {sales} {out} --model smoothing",
            {"series": 1, "too_short": 0},
        ),
        (
            "train {sales} {out} --intervals 1,7; apply {out} {sales} {more} --intervals 1,7",
            {"series": 1, "series_without_model": 0},
        ),
        (
            "start-fact {sales} {out}; stream-corrections {updates} {out}",
            {"batches": 1},
        ),
        ("stream-totals {sales} {out}; stream-totals {sales} {out}", {"batches": 0}),
    ],
)
def test_command_reports_expected_metrics(run, paths, commands, expected):
    for command in commands.format(**paths).split("; "):
        _, metrics = run(*command.split())
    assert expected.items() <= metrics.items()


def test_workflow_accepts_custom_columns_intervals_and_assortment(spark, run, tmp_path):
    def write_sales(name: str, day_offsets: range) -> str:
        rows = [(offset, shop, shop, 3) for offset in day_offsets for shop in (0, 1)]
        sales_df = make_sales_df(spark, rows).toDF("date", "store", "sku", "units")
        sales_df.write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    sales_path = write_sales("sales", range(40))
    actuals_path = write_sales("actuals", range(40, 68))
    assortment_path = write_parquet_file(
        tmp_path / "listed", "assortment", [(0, 1, day(5), None)]
    )
    columns_arg = "--columns=date,store,sku,units"
    options = (
        columns_arg,
        "--intervals=1,7",
        f"--assortment={assortment_path}",
        "--alignment=aligned",
    )
    _, metrics = run("workflow", sales_path, actuals_path, *options)
    assert (metrics["series"], metrics["n_scored"], metrics["mean_mae"]) == (3, 3, 0)
    assert run("validate", sales_path, tmp_path / "bad", columns_arg)[1]["n_rows"] == 80
    run("densify", sales_path, tmp_path / "dense", columns_arg, "--reported-only")
    assert spark.read.parquet(f"{tmp_path}/dense").count() == 80
