"""Apply one corpus operator to a data folder and write its result as Parquet to a new folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from axlewatch.llm import queries
from axlewatch.llm.frames import materialize_parquet_at
from axlewatch.runtime import build_session

REPORTS = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.toxic_passages,
        queries.predicted_languages,
        queries.context_tree_scores,
        queries.exact_duplicates,
        queries.simhash_components,
        queries.repeated_passages,
        queries.source_mix,
        queries.length_bucket_batches,
        queries.stored_token_ids,
    )
}


def build_corpus_parser(program: str, description: str) -> argparse.ArgumentParser:
    """Build an argument parser with the options shared by all corpus commands."""
    parser = argparse.ArgumentParser(
        program,
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--data", required=True, help="folder with the documents and their labels"
    )
    parser.add_argument("--output", required=True, help="folder to write to")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    return parser


def get_or_create_session(args: argparse.Namespace) -> SparkSession:
    settings = dict(setting.split("=", 1) for setting in args.conf)
    return SparkSession.getActiveSession() or build_session(
        "axlewatch-corpus", settings
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_corpus_parser("python -m axlewatch.llm", __doc__)
    parser.add_argument(
        "report", choices=REPORTS, metavar="report", help="one of those below"
    )
    parser.epilog = "\n".join(
        f"{name}\n  {inspect.getdoc(query)}" for name, query in REPORTS.items()
    )
    args = parser.parse_args(argv)
    materialize_parquet_at(
        REPORTS[args.report](get_or_create_session(args), args.data), args.output
    )
