"""Per-vehicle Isolation Forests, stored in a table because their number grows with the fleet."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from axlewatch.functions.measures import has_finite_inputs
from axlewatch.models import sampling
from axlewatch.models.forest import MAX_SAMPLES, IsolationForest, IsolationForestModel
from axlewatch.models.sampling import to_matrix, sample_indices, seeded_rng
from axlewatch.models.trees import (
    ForestScorer,
    build_trees,
    serialize_forest,
    deserialize_forest,
)
from axlewatch.operators.quantiles import (
    interpolated_quantile,
    lower_rank,
    rank_values,
    upper_quantile_level,
)
from axlewatch.operators.relational import BROADCAST_ROWS, broadcast_if_small
from axlewatch.operators.running import with_running_aggregates
from axlewatch.runtime import materialize
from axlewatch.schemas import MEASURES, NODE, fields_of, record
from axlewatch.sources.tables import FileTable

# Approximate maximum number of rows per vehicle that a task holds in memory at once.
TASK_ROWS = 65_536
_FORESTS_PER_TASK = 250
_RANK_PAGES = 65_536

_FOREST = record(
    vehicle_id="string",
    sample_size="integer",
    trees=ArrayType(ArrayType(NODE)),
    threshold="double",
)
VEHICLE_MODEL = record(
    **fields_of(_FOREST), training_rows="long", mean_score="double", flagged_rows="long"
)


class VehicleModels(FileTable):
    """Table of fitted forests, with one row per vehicle."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, VEHICLE_MODEL)

    def load(self, vehicle_id: str) -> IsolationForestModel:
        model_df = self.read().where(col("vehicle_id") == vehicle_id)
        trees = model_df.select(
            posexplode("trees").alias("tree_no", "nodes"), "sample_size", "threshold"
        ).toArrow()
        if not len(trees):
            raise LookupError(f"no model for vehicle {vehicle_id!r}")
        sample_size = trees["sample_size"][0].as_py()
        threshold = trees["threshold"][0].as_py()
        return IsolationForestModel(trees, sampleSize=sample_size, threshold=threshold)


def fit_per_vehicle(
    readings: DataFrame,
    estimator: IsolationForest | None = None,
    min_rows: int = MAX_SAMPLES,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Fit and calibrate a forest for each vehicle with at least `min_rows` valid readings.

    Each tree samples ranks from the vehicle's sorted rows using only the seed, vehicle ID and row
    count, so `task_rows` affects how work is distributed but never the fitted forest. Vehicles with
    up to `task_rows` readings are each fitted in one task after a single shuffle. Larger ones are
    ranked and calibrated with distributed sorts, and scored in shards of that size.
    """
    estimator = estimator or IsolationForest()
    estimator.check_params()
    if not 2 <= min_rows <= task_rows:
        raise ValueError("min_rows must lie between 2 and task_rows")
    valid_df = readings.where(
        col("vehicle_id").isNotNull() & has_finite_inputs()
    ).select("vehicle_id", *MEASURES)
    row_counts = valid_df.groupBy("vehicle_id").agg(count("*").alias("size"))
    row_counts = materialize(row_counts.where(col("size") >= min_rows))
    is_high_volume = col("size") > task_rows
    vehicle_count, high_volume_count = row_counts.agg(
        count("*"), count_if(is_high_volume)
    ).first()
    num_partitions = _task_count(readings.sparkSession, vehicle_count)
    if not high_volume_count:
        return _fit_low_volume_vehicles(
            valid_df.repartition(num_partitions, "vehicle_id"), estimator, min_rows
        )
    high_volume_vehicles = broadcast_if_small(
        row_counts.where(is_high_volume), high_volume_count
    )
    low_volume_df = valid_df.join(
        high_volume_vehicles, "vehicle_id", "left_anti"
    ).repartition(num_partitions, "vehicle_id")
    low_volume_models = _fit_low_volume_vehicles(low_volume_df, estimator, min_rows)
    return low_volume_models.unionByName(
        _fit_high_volume_vehicles(valid_df, high_volume_vehicles, estimator, task_rows)
    )


def score_per_vehicle(
    readings: DataFrame,
    models: DataFrame,
    id_cols: Sequence[str],
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add `isolation_score` and `anomaly` to each reading using its vehicle's forest.

    Both are null if the reading is invalid or its vehicle has no forest. Forests are co-partitioned
    with their readings. `id_cols` identify a reading and are hashed to shard high-volume vehicles.
    """
    df = materialize(readings)
    is_valid = col("vehicle_id").isNotNull() & has_finite_inputs()
    row_counts = materialize(
        df.where(is_valid).groupBy("vehicle_id").agg(count("*").alias("size"))
    )
    high_volume_vehicles = row_counts.where(col("size") > task_rows)
    shard = coalesce(pmod(xxhash64(*id_cols), _shard_count(task_rows)), lit(0))
    sharded_df = (
        df.where(is_valid)
        .join(
            broadcast_if_small(high_volume_vehicles, high_volume_vehicles.count()),
            "vehicle_id",
            "left",
        )
        .select(*readings.columns, shard.alias("shard"))
    )
    scored_df = _score_in_shards(sharded_df, models, row_counts, task_rows)
    return scored_df.drop("shard").unionByName(
        df.where(~is_valid), allowMissingColumns=True
    )


def _shard_count(task_rows: int) -> Column:
    return ceil(col("size") / task_rows)


def _task_count(spark: SparkSession, forest_count: int) -> int:
    """Derive the task count from the forest count, as a forest's cost is independent of rows."""
    return max(spark.sparkContext.defaultParallelism, forest_count // _FORESTS_PER_TASK)


def _serialize_models(models: DataFrame) -> DataFrame:
    """Serialize the `trees` column to binary."""

    def serialize_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            serialized = pa.array(
                [serialize_forest(trees.values) for trees in batch["trees"]],
                pa.binary(),
            )
            yield batch.drop_columns("trees").append_column("trees", serialized)

    schema = record(**fields_of(models.drop("trees").schema), trees="binary")
    return models.mapInArrow(serialize_trees, schema)


def _score_in_shards(
    df: DataFrame, models: DataFrame, row_counts: DataFrame, task_rows: int
) -> DataFrame:
    """Score and flag valid rows, replicating each vehicle's forest to all of its shards.

    A forest is usually larger than the readings it scores, so it is serialized before any shuffle.
    """
    schema = record(**fields_of(df.schema), isolation_score="double", anomaly="boolean")

    def score_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
        scores = pa.nulls(len(shard), pa.float64())
        flags = pa.nulls(len(shard), pa.bool_())
        if len(shard) and len(model):
            scorer = ForestScorer(
                deserialize_forest(model["trees"][0].as_py()),
                model["sample_size"][0].as_py(),
            )
            scores = pa.array(scorer(to_matrix(shard.select(MEASURES).columns)))
            flags = pc.greater(scores, model["threshold"][0])
        return shard.append_column("isolation_score", scores).append_column(
            "anomaly", flags
        )

    vehicle_count, shard_count = row_counts.agg(
        count("*"), F.sum(_shard_count(task_rows))
    ).first()
    forests = models.select(_FOREST.names)
    if vehicle_count <= BROADCAST_ROWS:
        serialized_models = _serialize_models(
            forests.join(broadcast(row_counts), "vehicle_id")
        )
    else:
        serialized_models = _serialize_models(forests).join(
            row_counts.hint("shuffle_hash"), "vehicle_id"
        )
    shard_ids = explode(sequence(lit(0).cast("long"), _shard_count(task_rows) - 1))
    keys = ("vehicle_id", "shard")
    num_partitions = _task_count(df.sparkSession, shard_count or 0)
    grouped_readings, grouped_models = (
        side.repartition(num_partitions, *keys).groupBy(*keys)
        for side in (df, serialized_models.withColumn("shard", shard_ids))
    )
    return grouped_readings.cogroup(grouped_models).applyInArrow(score_shard, schema)


def _make_rank_sampler(estimator: IsolationForest) -> Callable[[str, int], tuple]:
    """Create a sampler returning a vehicle's ranks (one row per tree) and the tree-building RNG."""
    seed = estimator.getSeed()
    tree_count = estimator.getNumTrees()
    max_samples = estimator.getMaxSamples()

    def sample_ranks(
        vehicle_id: str, size: int
    ) -> tuple[np.ndarray, np.random.Generator]:
        rng = seeded_rng(seed, *vehicle_id.encode())
        return sample_indices(size, tree_count, min(size, max_samples), rng), rng

    return sample_ranks


def _make_row_builder(schema) -> Callable[..., pa.Table]:
    arrow_schema = to_arrow_schema(schema)

    def build_row(trees: pa.ListArray, **values) -> pa.Table:
        columns = {name: [value] for name, value in values.items()}
        columns["trees"] = pa.ListArray.from_arrays([0, len(trees)], trees)
        return pa.table(columns, arrow_schema)

    return build_row


def _fit_low_volume_vehicles(
    df: DataFrame, estimator: IsolationForest, min_rows: int
) -> DataFrame:
    sample_ranks = _make_rank_sampler(estimator)
    level = upper_quantile_level(estimator.getContamination())
    build_row = _make_row_builder(VEHICLE_MODEL)
    empty_result = to_arrow_schema(VEHICLE_MODEL).empty_table()

    def fit_vehicle(key: tuple, readings: pa.Table) -> pa.Table:
        vehicle_id = key[0].as_py()
        row_count = len(readings)
        if row_count < min_rows:
            return empty_result
        # Add zero to normalize -0.0 to 0.0, matching Spark's semantics.
        features = to_matrix(readings.select(MEASURES).columns) + 0.0
        features = features[np.lexsort(features.T)]
        ranks, rng = sample_ranks(vehicle_id, row_count)
        trees = build_trees(features, ranks, rng)[0]
        sample_size = ranks.shape[1]
        scores = np.sort(ForestScorer(trees, sample_size)(features))
        rank, fraction = divmod(level * (row_count - 1), 1)
        threshold = scores[rank] + float(fraction) * (scores[rank + 1] - scores[rank])
        return build_row(
            trees,
            vehicle_id=vehicle_id,
            sample_size=sample_size,
            training_rows=row_count,
            threshold=threshold,
            mean_score=scores.mean(),
            flagged_rows=np.count_nonzero(scores > threshold),
        )

    return df.groupBy("vehicle_id").applyInArrow(fit_vehicle, VEHICLE_MODEL)


def _fit_high_volume_vehicles(
    df: DataFrame, row_counts: DataFrame, estimator: IsolationForest, task_rows: int
) -> DataFrame:
    sample_ranks = _make_rank_sampler(estimator)
    level = upper_quantile_level(estimator.getContamination())
    build_row = _make_row_builder(_FOREST)

    def get_target_ranks(vehicle: pa.Table) -> pa.Table:
        ranks = np.unique(sample_ranks(**vehicle.to_pylist()[0])[0])
        return vehicle.take(np.zeros(len(ranks), int)).append_column("rank", [ranks])

    def fit_forest(key: tuple, sampled: pa.Table) -> pa.Table:
        vehicle_id = key[0].as_py()
        sampled = sampled.sort_by("rank")
        ranks, rng = sample_ranks(vehicle_id, sampled["size"][0].as_py())
        row_indices = np.searchsorted(sampled["rank"].to_numpy(), ranks)
        trees, _ = build_trees(
            to_matrix(sampled.select(MEASURES).columns), row_indices, rng
        )
        return build_row(
            trees, vehicle_id=vehicle_id, sample_size=ranks.shape[1], threshold=None
        )

    high_volume_df = df.join(row_counts, "vehicle_id")
    columns = ["vehicle_id", "size", *MEASURES]
    points = materialize(
        sampling.to_points(high_volume_df, columns, estimator.getSeed())
    )
    target_ranks = row_counts.groupBy("vehicle_id").applyInArrow(
        get_target_ranks, "vehicle_id string, size long, rank long"
    )
    sampled_df = _select_points_at_ranks(points, target_ranks)
    models = materialize(
        sampled_df.groupBy("vehicle_id").applyInArrow(fit_forest, _FOREST)
    )

    shard = pmod("fingerprint", _shard_count(task_rows)).alias("shard")
    sharded_df = points.select("vehicle_id", shard, *MEASURES, "copies")
    score_counts = (
        _score_in_shards(sharded_df, models, row_counts, task_rows)
        .groupBy("vehicle_id", col("isolation_score").alias("score"))
        .agg(F.sum("copies").alias("copies"))
    )
    is_above_threshold = col("copies_before") > lower_rank(level)
    calibration = (
        rank_values(score_counts, ["vehicle_id"], "score")
        .groupBy("vehicle_id")
        .agg(
            F.sum("copies").alias("training_rows"),
            interpolated_quantile("score", level).alias("threshold"),
            (F.sum(col("score") * col("copies")) / F.sum("copies")).alias("mean_score"),
            F.sum(when(is_above_threshold, col("copies")).otherwise(0)).alias(
                "flagged_rows"
            ),
        )
    )
    return models.drop("threshold").join(calibration.hint("merge"), "vehicle_id")


def _select_points_at_ranks(points: DataFrame, target_ranks: DataFrame) -> DataFrame:
    """Select the measures at each target `rank`, using a range join with a fixed number of bins."""

    def assign_bin(rank: Column) -> Column:
        return floor(rank / ceil(col("size") / _RANK_PAGES))

    target_ranks = target_ranks.withColumn("page", assign_bin(col("rank")))
    first_rank = col("copies_before")
    last_rank = first_rank + col("copies") - 1
    return (
        with_running_aggregates(points, ["vehicle_id"], MEASURES[::-1], sums=["copies"])
        .withColumn(
            "page", explode(sequence(assign_bin(first_rank), assign_bin(last_rank)))
        )
        .join(target_ranks.hint("merge"), ["vehicle_id", "size", "page"])
        .where(col("rank").between(first_rank, last_rank))
        .select("vehicle_id", "size", "rank", *MEASURES)
    )
