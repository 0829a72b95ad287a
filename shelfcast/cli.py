"""Command-line interface with one subcommand per job. Arguments map to the job's parameters."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.jobs import features, forecasting, loading, panels, reporting, seasonal
from shelfcast.jobs.outcome import JobResult
from shelfcast.layout import Layout
from shelfcast.models.comparison import MODELS
from shelfcast.operators import reports
from shelfcast.operators.features import FILL_STRATEGIES, FeatureSet
from shelfcast.operators.scoring import ALIGNMENTS
from shelfcast.session import session_builder
from shelfcast.sources.schemas import SALES, SALES_UPDATES
from shelfcast.streaming import corrections, sales
from shelfcast.streaming.runner import read_stream

# Terminal output is truncated after this many lines; `--file` writes the full text.
_MAX_DISPLAY_LINES = 1000


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the job's metrics as JSON on the last line."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    try:
        result = job(session_builder().getOrCreate(), **arguments)
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    print(json.dumps(result.metrics))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Omitted options fall back to the job's own defaults."""
    parser = argparse.ArgumentParser(
        "shelfcast", description="Demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[..., JobResult], *path_args: str
    ) -> argparse.ArgumentParser:
        summary = job.__doc__.partition("\n")[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(
                path_arg, nargs="+" if path_arg.endswith("_paths") else None
            )
        return subparser

    generate = add_command(
        "generate", seasonal.build_sales, "settings_path", "output_path"
    )
    generate.add_argument(
        "--start", required=True, help="the first date, as yyyy-MM-dd"
    )
    generate.add_argument("--days", type=int, required=True)
    extend = add_command(
        "extend", seasonal.extend_sales, "sales_path", "settings_path", "output_path"
    )
    extend.add_argument("--days", type=int)

    validate = add_command("validate", _validate, "sales_path", "quarantine_path")
    validate.add_argument("--strict", action="store_true", help="fail on any null")
    load = add_command("load", loading.load_sparse_sales, "sales_path", "output_path")
    add_command("append", loading.load_periods, "period_paths", "history_path")
    add_command("start-fact", loading.initialize_fact_table, "sales_path", "fact_path")
    add_command("correct", loading.merge_sales_updates, "updates_path", "fact_path")
    add_command("compact-fact", loading.compact_fact, "fact_path")
    densify = add_command("densify", panels.densify, "sales_path", "output_path")
    densify.add_argument("--ordered", action="store_true", help="sort by date")

    feature_table = add_command(
        "features", features.write_feature_table, "sales_path", "output_path"
    )
    vectors = add_command(
        "vectors", features.write_training_sets, "sales_path", "output_path"
    )
    forecast = add_command("forecast", forecasting.forecast_sales, "sales_path")
    forecast_with = add_command(
        "forecast-with", forecasting.forecast_with_model, "sales_path", "output_path"
    )
    forecast_with.add_argument("--model", choices=MODELS, required=True)
    add_command(
        "forecast-vectors",
        forecasting.forecast_training_sets,
        "sets_path",
        "output_path",
    )
    train = add_command("train", forecasting.train_models, "sales_path", "models_path")
    apply = add_command(
        "apply", forecasting.apply_models, "models_path", "sales_paths", "output_path"
    )
    add_command("publish", forecasting.publish_runs, "runs_path", "current_path")

    report = add_command("report", _report, "sales_path")
    report.add_argument("--shop", type=int)
    report.add_argument("--item", type=int)
    score = add_command("score", _score, "forecasts_path", "actuals_path")
    workflow = add_command(
        "workflow", reporting.forecast_and_score, "sales_path", "actuals_path"
    )

    for name, job, schema, *path_args in (
        ("messages", corrections.ingest_messages, SALES_UPDATES, "output_path"),
        ("corrections", corrections.merge_messages, SALES_UPDATES, "fact_path"),
        ("statistics", sales.keep_statistics, SALES, "output_path"),
        ("totals", sales.keep_rolling_totals, SALES, "output_path"),
        ("scores", sales.keep_scores, SALES, "forecasts_path", "output_path"),
        ("forecasts", sales.keep_forecasts, SALES, "history_path", "output_path"),
    ):
        add_command(
            f"stream-{name}",
            _make_incremental_command(job, schema),
            "inbox_path",
            *path_args,
        )

    feature_parsers = (feature_table, vectors, forecast, train, apply, workflow)
    for subparser in (
        *feature_parsers,
        extend,
        validate,
        load,
        densify,
        forecast_with,
        score,
    ):
        subparser.add_argument(
            "--columns",
            dest="stored_as",
            type=_parse_layout,
            metavar="DATE,SHOP,ITEM,SALE",
        )
    for subparser in (*feature_parsers, densify):
        _add_scope_options(subparser)
    score.add_argument("--assortment", dest="assortment_path", metavar="PATH")
    for subparser in (forecast, workflow):
        subparser.add_argument(
            "--cutoff", type=float, help="the weakest direction that a fit still uses"
        )
    for subparser in (feature_table, vectors, forecast, workflow):
        subparser.add_argument(
            "--fill", choices=FILL_STRATEGIES, help="what an undefined feature becomes"
        )
    for subparser in feature_parsers:
        subparser.add_argument(
            "--intervals", dest="features", type=_parse_feature_set, metavar="1,2,10"
        )
    for subparser in (forecast, score, workflow):
        subparser.add_argument("--output", dest="output_path")
    for subparser in (score, workflow):
        subparser.add_argument("--alignment", choices=ALIGNMENTS)
    for subparser in (report, score):
        subparser.add_argument(
            "--file", dest="text_path", help="a folder to write the whole text to"
        )
    return parser


def _add_scope_options(subparser: argparse.ArgumentParser) -> None:
    scope_group = subparser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--reported-only",
        dest="scope",
        action="store_const",
        const=loading.ZeroFillScope(reported_only=True),
        help="fill in zeros only for the shops and items that ever reported together",
    )
    scope_group.add_argument(
        "--assortment",
        dest="scope",
        type=lambda path: loading.ZeroFillScope(assortment_path=path),
        metavar="PATH",
        help="fill in zeros only for the days on which this table lists an item in a shop",
    )


def _validate(spark: SparkSession, sales_path: str, **arguments) -> JobResult:
    """Count nulls, duplicate keys and non-positive sales in a sales table."""
    checks = loading.validate_sales(spark, {"sales": sales_path}, **arguments).table
    return JobResult(checks, checks.drop("source_table").first().asDict())


def _report(
    spark: SparkSession, sales_path: str, text_path: str | None = None, **selection: int
) -> JobResult:
    """Print a four-week report of the stored forecasts for a sales table."""
    forecasts_path = forecasting.prediction_path(sales_path)
    result = reporting.text_report(spark, forecasts_path, text_path, **selection)
    _show(reports.format_report_text(result.table), lines_per_row=6)
    return result


def _score(spark: SparkSession, **arguments) -> JobResult:
    """Score a forecast table against actual sales and print the scores."""
    result = reporting.score_forecasts(spark, **arguments)
    _show(reports.format_score_text(reports.format_score_lines(result.table)))
    return result


def _make_incremental_command(
    job: Callable[..., JobResult], schema: StructType
) -> Callable[..., JobResult]:
    """Wrap a streaming job as a command that processes the files added since its last run."""

    def run(spark: SparkSession, inbox_path: str, **paths: str) -> JobResult:
        return job(read_stream(spark, inbox_path, schema), **paths)

    run.__doc__ = job.__doc__
    return run


def _show(text: DataFrame, lines_per_row: int = 1) -> None:
    max_rows = _MAX_DISPLAY_LINES // lines_per_row
    rows = text.take(max_rows + 1)
    for row in rows[:max_rows]:
        print(row.text)
    if len(rows) > max_rows:
        print("(and more: use --file to get all of it)")


def _parse_layout(text: str) -> Layout:
    date_col, shop_col, item_col, value_col = text.split(",")
    return Layout((shop_col, item_col), date_col, value_col)


def _parse_feature_set(text: str) -> FeatureSet:
    return FeatureSet(tuple(map(int, text.split(","))))
