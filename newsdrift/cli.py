"""Command-line interface: `python -m newsdrift JOB ...` and `python -m newsdrift query NAME ...`.

Each command's options are generated from its function's signature, and its help text from the docstring.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from newsdrift.plans import (
    analysis,
    daily,
    datasets,
    dictionary_changes,
    ingest,
    maintenance,
    predictions,
    price_loads,
    quarantine,
    refresh,
    repairs,
    sql_access,
    tagging,
    url_index,
)
from newsdrift.queries.catalog import all_queries
from newsdrift.session import build_session
from newsdrift.streaming import jobs as streams

JOBS = (
    refresh.refresh,
    refresh.refresh_from_files,
    daily.start_by_month,
    daily.refresh_day,
    daily.update_datasets,
    maintenance.create_store,
    url_index.index_urls,
    url_index.find_articles,
    ingest.ingest_documents,
    ingest.ingest_folders,
    ingest.ingest_dialects,
    ingest.ingest_entries,
    ingest.merge_revised_entries,
    tagging.tag_untagged,
    tagging.retag_archive,
    dictionary_changes.index_words,
    dictionary_changes.preview_retagging,
    dictionary_changes.retag_affected,
    price_loads.load_downloads,
    price_loads.load_csv_files,
    price_loads.load_frames,
    price_loads.load_vendor_files,
    price_loads.merge_restated_downloads,
    quarantine.screen_price_files,
    datasets.build_returns,
    datasets.update_returns,
    datasets.build_sentiment,
    datasets.update_sentiment,
    datasets.build_model,
    datasets.update_model,
    analysis.analyze,
    analysis.train_baseline,
    predictions.train_model,
    predictions.predict_entries,
    predictions.grade_predictions,
    sql_access.run_sql,
    sql_access.publish_store,
    repairs.backdate_latest,
    repairs.backdate_and_audit,
    repairs.set_publication_time,
    repairs.fix_dates,
    repairs.standardize_tags,
    maintenance.compact_store,
    maintenance.list_unused,
    maintenance.show_table,
    streams.stream_entries,
    streams.stream_downloads,
    streams.stream_signals,
    streams.stream_windows,
    streams.stream_correlation,
    streams.stream_returns,
    streams.stream_pairs,
    streams.watch_folders,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. Counts are printed as JSON; DataFrames are shown, or written to Parquet with `--save`."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    n_rows = options.pop("show", None)
    output_path = options.pop("save", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("newsdrift").setLevel(logging.INFO)
    result = function(spark or build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(n_rows, truncate=60)
    elif result is not None:
        print(json.dumps(result, default=str))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job and one per query under `query`."""
    parser = argparse.ArgumentParser(
        prog="newsdrift", description="News sentiment against forward returns."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a data folder, leaving it unchanged."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in all_queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    signature = inspect.signature(function)
    command = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    command.set_defaults(function=function)
    for parameter in list(signature.parameters.values())[1:]:
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_argparse_options(parameter)
        )
    if signature.return_annotation is DataFrame:
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write all rows to this new folder as Parquet",
        )


def _argparse_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        option = {"action": argparse.BooleanOptionalAction}
    elif parameter.annotation == Sequence[str]:
        option = {"nargs": "*"}
    else:
        option = {
            "type": (
                parameter.annotation if parameter.annotation in (int, float) else str
            )
        }
    if parameter.default is parameter.empty:
        return option | {"required": True}
    return option | {"default": parameter.default, "help": "default: %(default)s"}
