"""Command-line interface with one command per job, each taking its input and output locations.

Each command is a function whose docstring provides the help text and whose parameters define the
options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from axlewatch.cli import batch, streams
from axlewatch.cli.options import add_option, resolve_option
from axlewatch.plans.catalog import discover_queries
from axlewatch.runtime import build_session


def query(spark: SparkSession, name: str, data: str, output: str) -> None:
    """Run a named query on a data directory and write the result as Parquet to a new directory."""
    discover_queries()[name](spark, data).write.parquet(output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="axlewatch", description=__doc__.splitlines()[0]
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*streams.COMMANDS, *batch.COMMANDS):
        subparser = _add_parser(subparsers, command.__name__.replace("_", "-"), command)
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            if parameter.name != "spark":
                add_option(subparser, parameter.name, parameter.default)

    query_parser = _add_parser(subparsers, "query", query)
    query_parser.set_defaults(command=query)
    query_subparsers = query_parser.add_subparsers(
        required=True, dest="name", metavar="name"
    )
    for name, named_query in discover_queries().items():
        subparser = _add_parser(query_subparsers, name, named_query)
        add_option(subparser, "data")
        add_option(subparser, "output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or build_session("axlewatch", spark_conf)
    arg_values = {**vars(args), "spark": spark}
    parameters = inspect.signature(args.command).parameters
    args.command(
        **{name: resolve_option(spark, name, arg_values[name]) for name in parameters}
    )


def _add_parser(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    return subparsers.add_parser(name, help=summary, description=description)
