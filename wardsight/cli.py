"""The ``wardsight`` command-line interface."""

import json
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

import wardsight
from wardsight.commands import COMMANDS
from wardsight.jobs.checks import CheckFailedError
from wardsight.lake import Lake
from wardsight.plans.index import discover_queries
from wardsight.session import build_session
from wardsight.settings import DEFAULTS, KpiSettings
from wardsight.sources.catalog import Layers
from wardsight.sources.raw_layer import RawFormat, RawLayer
from wardsight.sources.versioned_table import RollbackRefused


def _parse_setting(assignment: str) -> tuple[str, object]:
    """Parse ``name=value`` into a setting name and typed value. Admission labels are given as a JSON object."""
    name, _, raw_value = assignment.partition("=")
    defaults = asdict(DEFAULTS)
    if name not in defaults:
        raise ArgumentTypeError(f"{name} is none of {', '.join(defaults)}")
    if name == "admission_labels":
        return name, {int(code): label for code, label in json.loads(raw_value).items()}
    return name, type(defaults[name])(raw_value)


def _build_result_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="rows of a table to show (default: %(default)s)",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="new Parquet folder to store the whole table in instead",
    )
    return parser


def _build_lake_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--lake", metavar="FOLDER", required=True, help="root folder of the lake"
    )
    for layer in ("raw", "cleaned", "curated"):
        parser.add_argument(
            f"--{layer}",
            metavar="FOLDER",
            help=f"the {layer} layer (default: <lake>/{layer})",
        )
    parser.add_argument(
        "--raw-format",
        type=RawFormat,
        choices=list(RawFormat),
        default=RawFormat.EXPORT,
        help="how the raw layer is stored (default: %(default)s)",
    )
    parser.add_argument(
        "--cleaned-table",
        metavar="TABLE",
        help="catalog table to read instead of the cleaned layer",
    )
    parser.add_argument(
        "--prefix",
        default="",
        help="text to put before the namespaces cleaned and curated",
    )
    parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        type=_parse_setting,
        action="append",
        default=[],
        help=f"change one of {', '.join(asdict(DEFAULTS))}",
    )
    return parser


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="wardsight", description=wardsight.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    parent_parsers = [_build_lake_parser(), _build_result_parser()]
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parent_parsers,
        )
        for argument, kwargs in arguments.items():
            subparser.add_argument(argument, **kwargs)

    subparsers.add_parser("queries", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query",
        help="Run a named query on a folder of tables.",
        parents=[_build_result_parser()],
    )
    query_parser.add_argument(
        "name",
        metavar="name",
        choices=list(discover_queries()),
        help="one of the named queries",
    )
    query_parser.add_argument(
        "data_dir", help="folder that holds each input table as <table>.parquet"
    )
    return parser


def _create_lake(spark: SparkSession, options: Namespace) -> Lake:
    root = options.lake.rstrip("/")
    layers = Layers(
        options.cleaned or f"{root}/cleaned",
        options.curated or f"{root}/curated",
        f"{options.prefix}cleaned",
        f"{options.prefix}curated",
    )
    raw = RawLayer(options.raw or f"{root}/raw", options.raw_format)
    return Lake(
        spark,
        root,
        raw,
        layers,
        KpiSettings(**dict(options.set)),
        options.cleaned_table,
    )


def _run_command(options: Namespace) -> object:
    if options.command == "queries":
        return {name: query.purpose for name, query in discover_queries().items()}
    spark = SparkSession.getActiveSession() or build_session(
        f"wardsight {options.command}"
    )
    if options.command == "query":
        return discover_queries()[options.name].run(spark, options.data_dir)
    handler, arguments = COMMANDS[options.command]
    return handler(
        _create_lake(spark, options),
        **{name: getattr(options, name) for name in arguments},
    )


def _output_result(result: object, options: Namespace) -> None:
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(options.rows, truncate=40)
    elif result is not None:
        print(json.dumps(result, indent=2, default=str))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a check failed or a rollback was refused, so a scheduler can stop."""
    options = build_parser().parse_args(argv)
    try:
        _output_result(_run_command(options), options)
    except (CheckFailedError, RollbackRefused) as error:
        if isinstance(error, CheckFailedError):
            _output_result(error.report, options)
        print(error, file=sys.stderr)
        return 1
    return 0
