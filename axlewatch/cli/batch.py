"""CLI commands for batch jobs."""

from datetime import date

from pyspark.sql import SparkSession

from axlewatch.cli.choices import MESSAGE_SCHEMAS
from axlewatch.jobs import serving, training, warehouse
from axlewatch.jobs.lake import compact_lake, apply_retention
from axlewatch.jobs.nightly import RETRY_DELAY_SECONDS, run_nightly_refresh
from axlewatch.models.forest import CONTAMINATION, SEED, IsolationForest
from axlewatch.models.per_vehicle import VehicleModels, fit_per_vehicle
from axlewatch.models.registry import ModelRegistry
from axlewatch.models.shipments import ShipmentForecaster
from axlewatch.operators.codec import decode_measures, encode, filter_valid_event_time
from axlewatch.sources.documents import DocumentStore
from axlewatch.sources.lake import RawLake
from axlewatch.sources.locations import open_table
from axlewatch.sources.segments import list_obsolete_dirs
from axlewatch.sources.tables import FeatureSnapshot, Table
from axlewatch.sources.topics import Topic
from axlewatch.streaming.monitor import ProgressLog, consumer_lag


def publish(
    spark: SparkSession, source: str, topic: Topic, kind: str = "readings"
) -> None:
    """Publish a table of readings or shipment events to a topic."""
    schema = MESSAGE_SCHEMAS[kind]
    topic.publish(encode(open_table(spark, source, schema).read(), schema))


def lag(topic: Topic, progress: ProgressLog) -> None:
    """Show the consumer lag of the streams recorded in a progress log."""
    consumer_lag(topic.read(), progress).show(truncate=False)


def load_daily(lake: RawLake, daily: Table) -> None:
    """Overwrite the daily table with daily means computed from the entire lake."""
    warehouse.load_daily_table(lake, daily)


def load_alerts(
    documents: DocumentStore, alerts: Table, load_no: int, since: date | None = None
) -> None:
    """Load new alerts from the document store into the warehouse."""
    warehouse.load_alerts(documents.read(since), alerts, load_no)


def repair(topic: Topic, documents: DocumentStore, since: date | None = None) -> None:
    """Recompute stored windows that are missing late-arriving readings."""
    repaired_df = warehouse.repair_windows(
        filter_valid_event_time(decode_measures(topic.read())), documents, since=since
    )
    print(f"repaired {repaired_df.count()} windows")


def compact(
    lake: RawLake, output: str | None = None, since: date | None = None
) -> None:
    """Compact small lake segments or, with --output, write a compacted copy partitioned by date."""
    if output:
        compact_lake(lake, output, since=since)
    else:
        lake.compact()


def expire(lake: RawLake, daily: Table, before: date) -> None:
    """Expire old readings from the lake and reload the daily table, retaining their aggregates."""
    apply_retention(lake, daily, before)


def retired(spark: SparkSession, table: str) -> None:
    """List the obsolete directories of a lake, document store or keyed table."""
    for directory in list_obsolete_dirs(spark, table):
        print(directory)


def append_features(
    snapshot: FeatureSnapshot, features: Table, any_number: bool = False
) -> None:
    """Append valid CSV rows to the feature table, creating it if it does not exist."""
    warehouse.append_delivered_features(features, snapshot.read_lines(), any_number)


def train(
    features: Table,
    registry: ModelRegistry,
    held_out: Table | None = None,
    contamination: float = CONTAMINATION,
    seed: int = SEED,
) -> None:
    """Train an isolation forest on the feature table, then evaluate and register it."""
    estimator = IsolationForest(idCols=["id"], contamination=contamination, seed=seed)
    _print_registered_version(
        training.train_and_register(features, registry, estimator, held_out)
    )


def train_windows(lake: RawLake, registry: ModelRegistry) -> None:
    """Train an isolation forest on the lake's window means and register it for window scoring."""
    _print_registered_version(training.train_on_window_means(lake, registry))


def train_vehicles(lake: RawLake, output: str) -> None:
    """Train an isolation forest on each vehicle's readings and overwrite the model table."""
    VehicleModels(lake.spark, output).replace(fit_per_vehicle(lake.read()))


def train_shipments(shipments: Table, models: str) -> None:
    """Train the delay and temperature models on the shipment history and save them."""
    ShipmentForecaster.fit(shipments.read()).save(models)


def retrain(
    features: Table,
    snapshot: Table,
    registry: ModelRegistry,
    contamination: float = CONTAMINATION,
    seed: int = SEED,
) -> None:
    """Snapshot the feature table, train an isolation forest on the snapshot and register it."""
    estimator = IsolationForest(contamination=contamination, seed=seed)
    _print_registered_version(training.retrain(features, snapshot, registry, estimator))


def challenge(
    snapshot: FeatureSnapshot,
    features: Table,
    registry: ModelRegistry,
    contamination: float = CONTAMINATION,
    seed: int = SEED,
) -> None:
    """Train a candidate on a CSV snapshot and promote it if it outperforms the serving model."""
    estimator = IsolationForest(contamination=contamination, seed=seed)
    training.retrain_with_gate(snapshot, features, registry, estimator).show()


def nightly(
    lake: RawLake,
    daily: Table,
    features: Table,
    snapshot: Table,
    registry: ModelRegistry,
    contamination: float = CONTAMINATION,
    seed: int = SEED,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Rebuild the daily table, then retrain if the rebuild succeeded."""
    estimator = IsolationForest(contamination=contamination, seed=seed)
    tables = (lake, daily, features, snapshot)
    _print_registered_version(
        run_nightly_refresh(
            *tables, registry, estimator, retry_delay_seconds=retry_delay
        )
    )


def promote(features: Table, registry: ModelRegistry) -> None:
    """Promote the model version with the best F1 score on the feature table."""
    training.promote_best_model(features, registry).orderBy("model_rank").show()


def roll_back(registry: ModelRegistry) -> None:
    """Roll back the last promotion by re-promoting the previously promoted version."""
    print(f"version {registry.roll_back()} serves again")


def score(
    requests: Table, answers: Table, registry: ModelRegistry, version: int | None = None
) -> None:
    """Score the prediction requests in a table that have no response yet."""
    serving.answer_new_requests(requests.read(), answers, registry, version)


def _print_registered_version(version: int) -> None:
    print(f"registered version {version}")


COMMANDS = (
    publish,
    lag,
    load_daily,
    load_alerts,
    repair,
    compact,
    expire,
    retired,
    append_features,
    train,
    train_windows,
    train_vehicles,
    train_shipments,
    retrain,
    challenge,
    nightly,
    promote,
    roll_back,
    score,
)
