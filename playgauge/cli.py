"""Command-line interface for running jobs on raw dump files and queries on a directory of tables."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playgauge.catalog import find_queries, writes_output
from playgauge.functions.buckets import SAMPLE_PERCENT
from playgauge.functions.fields import LAST_OLD_YEAR
from playgauge.jobs.all_reports import run_all
from playgauge.jobs.census import profile_fields
from playgauge.jobs.classification import run_classification
from playgauge.jobs.conversion import convert_files
from playgauge.jobs.estimation import run_estimation
from playgauge.jobs.ingestion import ingest, load_dump_strict, load_valid_files
from playgauge.jobs.prepared_json import check_schema, json_ratings
from playgauge.jobs.recommendation import run_recommendation
from playgauge.jobs.scoring import run_scoring
from playgauge.jobs.serving import answer_requests, list_top_products
from playgauge.models.factors import load_factor_model
from playgauge.models.linear import load_models
from playgauge.session import build_session
from playgauge.sources.dump import InputError, list_files, read_lines
from playgauge.sources.outputs import publish, publish_report

MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "strict": dict(
        action="store_true",
        help="stop at a line that is no record instead of quarantining it",
    ),
    "model": dict(
        required=True,
        help="the folder of a saved model, such as <output>/model of a training job",
    ),
    "last_old_year": dict(
        type=int,
        metavar="YEAR",
        default=LAST_OLD_YEAR,
        help="reviews up to this year form the old cohort (default: %(default)s)",
    ),
    "sample_percent": dict(
        type=int,
        choices=range(1, 101),
        metavar="1..100",
        default=SAMPLE_PERCENT,
        help="share of the ratings that the recommender uses (default: %(default)s)",
    ),
}


class _FileCommand(NamedTuple):
    """A file-based subcommand.

    ``job`` is called with the session, input path and output directory, plus ``options`` as keyword arguments.
    """

    job: Callable[..., DataFrame]
    summary: str
    options: Sequence[str] = ()
    takes: str = "gzip or plain text files: a file, folder or pattern"


def _estimate(spark: SparkSession, path: str, out_dir: str, strict: bool) -> DataFrame:
    return run_estimation(read_lines(spark, path), out_dir, strict)


def _classify(
    spark: SparkSession, path: str, out_dir: str, strict: bool, last_old_year: int
) -> DataFrame:
    return run_classification(read_lines(spark, path), out_dir, strict, last_old_year)


def _recommend(
    spark: SparkSession, path: str, out_dir: str, sample_percent: int
) -> DataFrame:
    return run_recommendation(
        convert_files(spark, path, f"{out_dir}/json"), out_dir, sample_percent
    )


def _run_all(
    spark: SparkSession, path: str, out_dir: str, strict: bool, sample_percent: int
) -> DataFrame:
    return run_all(
        spark, lambda: read_lines(spark, path), out_dir, strict, sample_percent
    )


def _score(
    spark: SparkSession, path: str, out_dir: str, model: str, strict: bool
) -> DataFrame:
    models = load_models(spark, model)
    if models.isEmpty():
        raise InputError(f"{model} holds no fitted regression or classifier")
    return run_scoring(read_lines(spark, path), out_dir, models, strict)


def _score_pairs(spark: SparkSession, path: str, out_dir: str, model: str) -> DataFrame:
    return answer_requests(
        load_factor_model(spark, model), spark.read.parquet(path), out_dir
    )


def _top_products(
    spark: SparkSession, path: str, out_dir: str, model: str
) -> DataFrame:
    return list_top_products(
        load_factor_model(spark, model), spark.read.parquet(path), out_dir
    )


def _load(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    return (
        load_dump_strict(spark, list_files(spark, path), out_dir)
        .groupBy("file_name")
        .count()
        .orderBy("file_name")
    )


def _ingest(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    return ingest(read_lines(spark, path), out_dir).lines.groupBy("status").count()


def _load_strict(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    report = load_valid_files(spark, list_files(spark, path), f"{out_dir}/reviews")
    return publish(report, f"{out_dir}/files").orderBy("loaded", "file_name")


def _profile_fields(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    return publish(profile_fields(read_lines(spark, path)), out_dir).orderBy(
        "field", "kind"
    )


def _convert(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    return convert_files(spark, path, out_dir).finished_files.orderBy("file_name")


def _check_json(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    return publish_report(check_schema(read_lines(spark, path)), out_dir)


def _load_json(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    return json_ratings(read_lines(spark, path), out_dir)


_FILE_COMMANDS = {
    "estimate": _FileCommand(
        _estimate, "fit and compare four regressions of hours", ["strict"]
    ),
    "classify": _FileCommand(
        _classify, "fit and test the high-hours classifier", ["strict", "last_old_year"]
    ),
    "recommend": _FileCommand(
        _recommend, "fit and test the factor model", ["sample_percent"]
    ),
    "run-all": _FileCommand(
        _run_all, "do all three, resuming an earlier run", ["strict", "sample_percent"]
    ),
    "score": _FileCommand(
        _score, "apply a saved regression or classifier", ["model", "strict"]
    ),
    "score-pairs": _FileCommand(
        _score_pairs,
        "predict hours for pairs of user and game with a saved factor model",
        ["model"],
        "a Parquet table of request_no, username and product_id",
    ),
    "top-products": _FileCommand(
        _top_products,
        "list each user's ten best games with a saved factor model",
        ["model"],
        "a Parquet table of the username and product_id pairs to leave out, such as the reviews",
    ),
    "load": _FileCommand(
        _load, "load every line, or stop at the first bad one and load nothing"
    ),
    "ingest": _FileCommand(_ingest, "decode into a typed table and a quarantine"),
    "load-strict": _FileCommand(
        _load_strict, "load only the files that have no bad line"
    ),
    "census": _FileCommand(
        _profile_fields, "count the fields and kinds of value that the dump holds"
    ),
    "convert": _FileCommand(
        _convert, "convert to JSON lines, skipping files that are done"
    ),
    "check-json": _FileCommand(
        _check_json, "compare files of JSON reviews with the declared schema"
    ),
    "load-json": _FileCommand(
        _load_json, "read files of JSON reviews as typed ratings"
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per file-based job, plus ``query`` and ``list``."""
    parser = argparse.ArgumentParser(
        prog="playgauge", description="Play-time analytics for crawled game reviews."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (_, summary, options, input_help) in _FILE_COMMANDS.items():
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.add_argument("--input", required=True, help=input_help)
        command_parser.add_argument(
            "--output", required=True, help="folder for tables, models and reports"
        )
        for option in options:
            command_parser.add_argument(
                f"--{option.replace('_', '-')}", **_OPTIONS[option]
            )

    query_parser = subparsers.add_parser(
        "query", help="run one query on a folder of Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=find_queries(), metavar="NAME", help="as shown by 'list'"
    )
    query_parser.add_argument(
        "--tables",
        required=True,
        help="folder that holds reviews.parquet and the other tables",
    )
    query_parser.add_argument(
        "--output",
        required=True,
        help="folder for the result and whatever else the query saves",
    )
    subparsers.add_parser("list", help="show the queries and what they return")
    return parser


def _run_on_files(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    command = _FILE_COMMANDS[arguments.command]
    options = {option: getattr(arguments, option) for option in command.options}
    return command.job(spark, arguments.input, arguments.output, **options)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    query = find_queries()[arguments.name]
    result = query(
        spark, arguments.tables, *([arguments.output] if writes_output(query) else [])
    )
    return publish(result, f"{arguments.output}/results/{arguments.name}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result. Exit with status 1 on invalid or missing input."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, query in sorted(find_queries().items()):
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playgauge").setLevel(logging.INFO)
    handler = _run_query if arguments.command == "query" else _run_on_files
    try:
        handler(build_session(), arguments).show(MAX_DISPLAY_ROWS, truncate=60)
    except (InputError, FileNotFoundError) as error:
        parser.exit(1, f"{error}\n")
