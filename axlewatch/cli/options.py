"""Shared CLI options. Each option has the same meaning in every command."""

import argparse
from datetime import date
from functools import partial
from inspect import Parameter

from pyspark.sql import SparkSession

from axlewatch.cli.choices import SCORERS, WATCH_JOBS, MESSAGE_SCHEMAS
from axlewatch.jobs.serving import ANSWER
from axlewatch.models.registry import ModelRegistry
from axlewatch.schemas import ALERT, DAILY, FEATURES, REQUEST, SHIPMENT
from axlewatch.sources.lake import RawLake
from axlewatch.sources.locations import open_documents, open_table, open_topic
from axlewatch.sources.tables import FeatureSnapshot, FileTable
from axlewatch.sources.topics import EARLIEST, LATEST
from axlewatch.streaming.monitor import ProgressLog

_TABLE_HELP = "a Parquet folder or jdbc:<database>#<table>"

# Paths and URIs that are resolved to resource objects before being passed to a command.
_RESOURCE_OPTIONS = {
    "topic": (open_topic, "a folder of captured messages or kafka://<brokers>/<topic>"),
    "lake": (RawLake, "folder of the raw lake"),
    "documents": (
        open_documents,
        "a folder or mongodb://<hosts>/<database>.<collection>",
    ),
    "daily": (partial(open_table, schema=DAILY), f"the daily table: {_TABLE_HELP}"),
    "features": (
        partial(open_table, schema=FEATURES),
        f"the feature table: {_TABLE_HELP}",
    ),
    "held_out": (
        partial(open_table, schema=FEATURES),
        f"labelled rows to evaluate on: {_TABLE_HELP}",
    ),
    "alerts": (partial(open_table, schema=ALERT), f"the alert table: {_TABLE_HELP}"),
    "requests": (
        partial(open_table, schema=REQUEST),
        f"the prediction requests: {_TABLE_HELP}",
    ),
    "answers": (
        partial(open_table, schema=ANSWER),
        f"the table to append answers to: {_TABLE_HELP}",
    ),
    "shipments": (
        partial(open_table, schema=SHIPMENT),
        f"the shipment history: {_TABLE_HELP}",
    ),
    "inbox": (
        partial(FileTable, schema=REQUEST),
        "folder in which files of requests arrive",
    ),
    "snapshot": (FeatureSnapshot, "folder of a CSV feature snapshot"),
    "registry": (ModelRegistry, "the model's folder in the registry: <root>/<name>"),
    "progress": (ProgressLog, "folder of the streams' progress log"),
}
_ARGUMENT_SPECS = {
    "source": {"help": f"the rows to publish: {_TABLE_HELP}"},
    "folder": {"help": "folder in which Parquet files of rows to publish arrive"},
    "data": {"help": "data folder with the fleet's tables"},
    "models": {"help": "folder of the shipment models"},
    "output": {"help": "folder to write to"},
    "checkpoint": {"help": "shared folder from which the stream resumes"},
    "starting": {"choices": [LATEST, EARLIEST], "help": "where a new stream starts"},
    "every": {"help": "trigger interval"},
    "archive_every": {"help": "trigger interval of the archive"},
    "score_every": {"help": "trigger interval of the scoring"},
    "once": {"action": "store_true", "help": "take what has arrived, then stop"},
    "follow": {
        "action": "store_true",
        "help": "switch to each newly promoted model while running",
    },
    "any_number": {
        "action": "store_true",
        "help": "also take NaN, infinities and exponents",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "first date to work on, as YYYY-MM-DD",
    },
    "before": {"type": date.fromisoformat, "help": "first date to keep, as YYYY-MM-DD"},
    "table": {"help": "folder of the table"},
    "watcher": {"choices": list(WATCH_JOBS), "help": "the table to keep"},
    "subject": {"choices": list(SCORERS), "help": "what the forest judges"},
    "kind": {"choices": list(MESSAGE_SCHEMAS), "help": "wire format"},
    "version": {
        "type": int,
        "help": "model version; else the promoted one, else the highest",
    },
    "contamination": {"type": float, "help": "share of training rows to flag"},
    "seed": {"type": int, "help": "seed of the forest"},
    "load_no": {"type": int, "help": "number to mark this load's rows with"},
    "retry_delay": {"type": float, "help": "seconds before a failed stage is retried"},
}


def add_option(
    parser: argparse.ArgumentParser, name: str, default=Parameter.empty
) -> None:
    """Add the `--name` option, which is required unless it has a default."""
    kwargs = (
        {"help": _RESOURCE_OPTIONS[name][1]}
        if name in _RESOURCE_OPTIONS
        else dict(_ARGUMENT_SPECS[name])
    )
    if default is Parameter.empty:
        kwargs["required"] = True
    elif default:
        kwargs.update(default=default, help=f"{kwargs['help']} (default: {default})")
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def resolve_option(spark: SparkSession, name: str, value):
    if name in _RESOURCE_OPTIONS and value is not None:
        return _RESOURCE_OPTIONS[name][0](spark, value)
    return value
