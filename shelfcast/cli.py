"""Run the batch jobs, or any ready-made query, from a shell or a scheduler."""

import argparse
import datetime
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast import queries
from shelfcast.operators.feature_spec import FeatureSpec
from shelfcast.operators.publishing import Publication
from shelfcast.operators.tuning import SearchSpace
from shelfcast.plans.forecast_job import ForecastSettings, run_forecast
from shelfcast.plans.forecast_refresh import refresh_forecast
from shelfcast.plans.scheduled_chain import run_chain
from shelfcast.plans.seasonal_job import CorrectionSettings, run_seasonal_correction
from shelfcast.session import build_session
from shelfcast.sources.csv_files import CsvStyle
from shelfcast.sources.database import Database, DatabaseTable
from shelfcast.sources.tables import Table

_INPUT_HELP = "An input is headed CSV, a path ending in .parquet, or table:<name>."


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description=__doc__, epilog=_INPUT_HELP
    )
    subparsers = parser.add_subparsers(required=True)

    forecast = subparsers.add_parser(
        "forecast", help="turn order lines into a published forecast"
    )
    forecast.set_defaults(run=_forecast)
    correct = subparsers.add_parser(
        "correct", help="give a forecast its market's weekly pattern"
    )
    correct.set_defaults(run=_correct)
    chain = subparsers.add_parser(
        "chain", help="forecast, correct, and store the result in a table"
    )
    chain.set_defaults(run=_chain)
    refresh = subparsers.add_parser(
        "refresh", help="renew a stored forecast with a saved model"
    )
    refresh.set_defaults(run=_refresh)

    for job in (forecast, chain, refresh):
        _add_demand_options(job)
    for job in (forecast, chain):
        _add_training_options(job)
    for job in (correct, chain):
        job.add_argument(
            "--history", required=True, help="market sales by category and day"
        )
        job.add_argument(
            "--reference-year", type=int, default=CorrectionSettings.reference_year
        )
        job.add_argument(
            "--period", type=int, default=CorrectionSettings.period, help="in days"
        )
    correct.add_argument("--forecast", required=True, help="the forecast to correct")
    refresh.add_argument("--model", required=True, help="folder of a saved model")
    refresh.add_argument(
        "--feed", required=True, help="order lines that came after the export"
    )
    for job in (forecast, correct):
        job.add_argument("--output", required=True, help="folder to overwrite with CSV")
    for job in (chain, refresh):
        job.add_argument("--table", required=True, nargs=2, metavar=("SCHEMA", "NAME"))
        job.add_argument(
            "--database", help="JDBC URL; without it, the table is in Spark's catalog"
        )
    for job in (forecast, correct, chain, refresh):
        _add_input_options(job)
        job.add_argument(
            "--work-dir", help="new shared folder; give it again to resume the run"
        )

    summaries = [
        f"{name}\n    {func.__doc__.splitlines()[0]}"
        for name, func in _discover_queries().items()
    ]
    query = subparsers.add_parser(
        "query",
        help="run a ready-made query; its --help lists them",
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.set_defaults(run=_query)
    query.add_argument(
        "name",
        choices=_discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    query.add_argument("--data", required=True, help="folder of Parquet datasets")
    query.add_argument(
        "--output", help="new folder for Parquet; without it, some rows are shown"
    )
    return parser


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--day-formats",
        nargs="+",
        default=CsvStyle.day_formats,
        help="such as dd.MM.yyyy",
    )
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no CSV field holds a line break, so large files may be split among tasks",
    )


def _add_options_with_defaults(
    parser: argparse.ArgumentParser, *options: tuple[str, float, str]
) -> None:
    for flag, default, help_text in options:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"{help_text} ({default})"
        )


def _add_demand_options(parser: argparse.ArgumentParser) -> None:
    defaults = ForecastSettings()
    parser.add_argument("--orders", required=True, help="raw order lines")
    parser.add_argument(
        "--holidays", help="holiday dates; without them, the fixed public holidays"
    )
    _add_options_with_defaults(
        parser,
        (
            "--spike-threshold",
            defaults.spike_threshold,
            "daily orders above this are smoothed",
        ),
        (
            "--frame-gap",
            defaults.features.gap,
            "how many rows back the rolling frames end",
        ),
        ("--blocks", defaults.blocks, "how many 31-day blocks to predict"),
    )


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    search = ForecastSettings.search
    publication = ForecastSettings.publication
    parser.add_argument(
        "--end-date", type=datetime.date.fromisoformat, help="last day to publish"
    )
    _add_options_with_defaults(
        parser,
        ("--trials", search.trials, "how many model sizes to try"),
        ("--uplift", publication.uplift, "factor on the published quantities"),
        ("--days-earlier", publication.days_earlier, "lead of the published dates"),
    )
    for flag, bounds, help_text in [
        ("--trees", search.trees, "number of trees"),
        ("--depth", search.depth, "depth of a tree"),
        ("--learning-rate", search.learning_rate, "weight of each further tree"),
        ("--min-leaf-rows", search.min_leaf_rows, "fewest rows in a leaf"),
        (
            "--input-share",
            search.input_share_per_split,
            "share of the inputs tried at a split",
        ),
    ]:
        kwargs = {"nargs": 2, "metavar": ("LOW", "HIGH"), "type": type(bounds[0])}
        parser.add_argument(
            flag, default=bounds, help=f"range of the {help_text} {bounds}", **kwargs
        )


def _build_csv_style(options: argparse.Namespace) -> CsvStyle:
    return CsvStyle(tuple(options.day_formats), multiline=not options.single_line)


def _get_target_table(
    spark: SparkSession, options: argparse.Namespace
) -> Table | DatabaseTable:
    if options.database:
        return Database(spark, options.database).table(*options.table)
    return Table(spark, *options.table)


def _build_correction_settings(
    options: argparse.Namespace, forecast_csv: CsvStyle
) -> CorrectionSettings:
    return CorrectionSettings(
        options.reference_year, options.period, _build_csv_style(options), forecast_csv
    )


def _build_demand_settings(options: argparse.Namespace) -> ForecastSettings:
    return ForecastSettings(
        spike_threshold=options.spike_threshold,
        features=FeatureSpec(gap=options.frame_gap),
        blocks=options.blocks,
        csv=_build_csv_style(options),
    )


def _build_forecast_settings(options: argparse.Namespace) -> ForecastSettings:
    search = SearchSpace(
        trees=tuple(options.trees),
        depth=tuple(options.depth),
        learning_rate=tuple(options.learning_rate),
        trials=options.trials,
        min_leaf_rows=tuple(options.min_leaf_rows),
        input_share_per_split=tuple(options.input_share),
    )
    publication = Publication(options.uplift, options.days_earlier, options.end_date)
    return replace(
        _build_demand_settings(options), search=search, publication=publication
    )


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Map ``<topic>.<name>`` to public ``shelfcast.queries`` functions that return a DataFrame."""
    registry = {}
    for topic in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{topic.name}")
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_public = func.__module__ == module.__name__ and not name.startswith("_")
            if is_public and inspect.signature(func).return_annotation is DataFrame:
                registry[f"{topic.name}.{name}"] = func
    return registry


def _forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    run_forecast(
        spark,
        options.orders,
        options.output,
        options.holidays,
        _build_forecast_settings(options),
        options.work_dir,
    )


def _correct(spark: SparkSession, options: argparse.Namespace) -> None:
    run_seasonal_correction(
        spark,
        options.history,
        options.forecast,
        options.output,
        _build_correction_settings(options, _build_csv_style(options)),
        options.work_dir,
    )


def _chain(spark: SparkSession, options: argparse.Namespace) -> None:
    run_chain(
        spark,
        options.orders,
        options.history,
        _get_target_table(spark, options),
        options.holidays,
        _build_forecast_settings(options),
        _build_correction_settings(options, forecast_csv=CsvStyle()),
        options.work_dir,
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    refresh_forecast(
        spark,
        options.model,
        options.orders,
        options.feed,
        _get_target_table(spark, options),
        options.holidays,
        _build_demand_settings(options),
        options.work_dir,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = _discover_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
