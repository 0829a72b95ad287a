"""End-to-end CLI tests that check the README example against its expected results."""

from pathlib import Path

import pytest

from shelfcast import cli
from shelfcast.plans.seasonal import seasonal_trial_scores
from tests import sample_tables
from tests.helpers import to_rows

# (shop, item, amplitude, phase) for each of the example's twelve series.
SETTINGS = [
    (0, 0, 3.778, 36.00),
    (0, 1, 17.76, 20.07),
    (0, 2, 17.36, 2.840),
    (0, 3, 10.25, 35.65),
    (1, 0, 15.36, 1.160),
    (1, 1, 0.189, 35.79),
    (1, 2, 17.35, 32.29),
    (1, 3, 1.904, 34.64),
    (2, 0, 2.008, 33.55),
    (2, 1, 4.186, 19.75),
    (2, 2, 19.36, 7.907),
    (2, 3, 17.10, 33.62),
]

# Maps (shop, item) to its four weekly forecast totals and its MAE and MSE with shifted alignment.
EXPECTED_RESULTS = {
    (0, 0): ([20, 21, 22, 20], 1.95, 5.22),
    (0, 1): ([102, 112, 97, 107], 8.90, 105.28),
    (0, 2): ([116, 98, 93, 107], 9.37, 111.57),
    (0, 3): ([49, 58, 58, 52], 5.01, 33.36),
    (1, 0): ([88, 98, 89, 94], 7.60, 78.29),
    (1, 1): ([0, 0, 0, 0], 0.00, 0.00),
    (1, 2): ([97, 103, 97, 111], 8.80, 105.32),
    (1, 3): ([12, 8, 9, 11], 1.09, 1.60),
    (2, 0): ([14, 11, 12, 14], 1.14, 1.69),
    (2, 1): ([25, 27, 26, 28], 2.18, 6.29),
    (2, 2): ([119, 118, 104, 130], 11.02, 151.59),
    (2, 3): ([96, 95, 88, 96], 9.74, 122.64),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    """Create a directory with the example's series parameters, sales, actuals and forecasts."""
    example_dir = tmp_path_factory.mktemp("example")
    params_path = sample_tables.write_parquet_file(
        example_dir / "series_params.parquet", "series_params", SETTINGS
    )
    cli.main(
        [
            "generate",
            params_path,
            f"{example_dir}/sales",
            "--start=2015-03-21",
            "--days=1000",
        ]
    )
    cli.main(["extend", f"{example_dir}/sales", params_path, f"{example_dir}/actuals"])
    cli.main(["forecast", f"{example_dir}/sales"])
    return example_dir


def read_output_lines(output_dir: Path) -> list[str]:
    return "".join(
        part_file.read_text() for part_file in sorted(output_dir.glob("part-*"))
    ).splitlines()


def test_report_has_expected_weekly_totals(folder, run):
    lines, metrics = run("report", folder / "sales", "--file", folder / "report")
    weekly_totals = [
        int(line.rpartition(" ")[2]) for line in lines if line.startswith("week")
    ]
    assert weekly_totals == [
        total for totals, _, _ in EXPECTED_RESULTS.values() for total in totals
    ]
    assert read_output_lines(folder / "report") == lines
    assert metrics == {"left_out": 0}


def test_report_filters_by_shop_and_item(folder, run):
    lines, _ = run("report", folder / "sales", "--shop=1", "--item=0")
    assert lines == [
        "shop: 1 item: 0   sales prediction for next 4 weeks:",
        "week0:  14  11  13   9   9  16  16     week sum: 88",
        "week1:  15  17  14  13  13  13  13     week sum: 98",
        "week2:  15  14  12  12  13  12  11     week sum: 89",
        "week3:  11  12  14  13  13  17  14     week sum: 94",
        "",
    ]


def test_report_applies_filter_when_shop_is_zero(folder, run):
    lines, _ = run("report", folder / "sales", "--shop=0")
    assert [line[:15] for line in lines[::6]] == [
        f"shop: 0 item: {item}" for item in range(4)
    ]


def test_score_report_has_expected_mean_errors(folder, run):
    input_paths = folder / "sales_prediction", folder / "actuals"
    lines, metrics = run("score", *input_paths, "--file", folder / "sheet")
    assert lines[1] == "shop 0  item 1     MAE:   8.90    MSE:  105.28"
    assert lines[-2:] == ["-" * 46, "                  mean:   5.57   mean:   60.24"]
    assert read_output_lines(folder / "sheet") == lines
    assert (metrics["n_scored"], metrics["n_unscored"]) == (12, 0)


def test_aligned_scoring_has_lower_mean_errors(folder, run):
    _, metrics = run(
        "score", folder / "sales_prediction", folder / "actuals", "--alignment=aligned"
    )
    assert (round(metrics["mean_mae"], 2), round(metrics["mean_mse"], 2)) == (
        5.13,
        49.86,
    )


def test_seasonal_trial_returns_expected_errors_per_series(spark, folder):
    scores = to_rows(seasonal_trial_scores(spark, str(folder)))
    errors = {
        (shop, item): (n, round(mae, 2), round(mse, 2))
        for shop, item, n, mae, mse in scores
    }
    assert errors == {
        key: (28, mae, mse) for key, (_, mae, mse) in EXPECTED_RESULTS.items()
    }


@pytest.mark.parametrize("start", ["2015-02-30", "20150321", "soon"])
def test_generate_rejects_invalid_start_date(folder, capsys, start):
    params_path = folder / "series_params.parquet"
    output_path = folder / "never"
    with pytest.raises(SystemExit):
        cli.main(
            [
                "generate",
                str(params_path),
                str(output_path),
                f"--start={start}",
                "--days=3",
            ]
        )
    assert "is not a date" in capsys.readouterr().err
    assert not output_path.exists()
