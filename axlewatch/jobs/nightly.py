"""Nightly refresh, packaged as a single Spark application that any scheduler can launch."""

import logging
import time
from collections.abc import Callable

from axlewatch.jobs.training import retrain
from axlewatch.jobs.warehouse import load_daily_table
from axlewatch.models.errors import InsufficientDataError
from axlewatch.models.forest import IsolationForest
from axlewatch.models.registry import ModelRegistry
from axlewatch.sources.lake import RawLake
from axlewatch.sources.tables import Table

RETRY_DELAY_SECONDS = 300

log = logging.getLogger(__name__)


def run_nightly_refresh(
    lake: RawLake,
    daily_table: Table,
    feature_table: Table,
    snapshot: Table,
    registry: ModelRegistry,
    estimator: IsolationForest | None = None,
    version: int | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> int:
    """Rebuild the daily table, retrain only if that succeeds, and return the new model version.

    A failed stage is retried once. The version is chosen up front, so a retry cannot register a
    duplicate model.
    """
    if version is None:
        version = registry.next_version()

    def retrain_if_unregistered() -> None:
        if not registry.has_version(version):
            retrain(feature_table, snapshot, registry, estimator, version)

    _run_stage(
        "daily table", lambda: load_daily_table(lake, daily_table), retry_delay_seconds
    )
    _run_stage("retraining", retrain_if_unregistered, retry_delay_seconds)
    return version


def _run_stage(
    name: str, stage: Callable[[], None], retry_delay_seconds: float
) -> None:
    try:
        stage()
    except InsufficientDataError:
        raise
    except Exception:
        log.exception(
            "stage %r failed; retrying in %s seconds", name, retry_delay_seconds
        )
        time.sleep(retry_delay_seconds)
        stage()
