"""Model registry that stores versions, training runs and promotions as shared Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, size
from pyspark.sql.types import ArrayType, StringType

from axlewatch.models import forest
from axlewatch.models.forest import IsolationForestModel, check_node_limit
from axlewatch.runtime import dataframe_from_arrow, dataframe_from_rows
from axlewatch.schemas import MEASURES, TREE, fields_of, record
from axlewatch.sources.tables import FileTable

MODEL_NAME = "anomaly_detector"
GROUP_VERSIONS = 32

VERSION = record(
    model_version="long",
    registered_at="timestamp",
    contamination="double",
    sample_size="integer",
    threshold="double",
    input_columns=ArrayType(StringType()),
)
VERSIONED_TREE = record(**fields_of(TREE), model_version="long")
RUN_METRICS = record(
    contamination="double",
    training_rows="long",
    threshold="double",
    flagged_rows="long",
    positives="long",
    true_positives="long",
    false_positives="long",
    precision="double",
    recall="double",
    f1="double",
)
RUN = record(model_version="long", recorded_at="timestamp", **fields_of(RUN_METRICS))
PROMOTION = record(model_version="long", promoted_at="timestamp")

Models = dict[int, IsolationForestModel]


class ModelRegistry:
    """Append-only registry of one model's versions. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._versions = FileTable(spark, f"{folder}/model_versions.parquet", VERSION)
        self._trees = FileTable(
            spark,
            f"{folder}/model_trees.parquet",
            VERSIONED_TREE,
            partition_by="model_version",
        )
        self._runs = FileTable(spark, f"{folder}/training_runs.parquet", RUN)
        self._promotions = FileTable(spark, f"{folder}/promotions.parquet", PROMOTION)

    @classmethod
    def named(
        cls, spark: SparkSession, root: str, name: str = MODEL_NAME
    ) -> ModelRegistry:
        return cls(spark, f"{root}/{name}")

    def versions(self) -> DataFrame:
        return self._versions.read_or_empty()

    def latest_version(self) -> int | None:
        latest = (
            self.versions()
            .select("model_version")
            .orderBy(desc("model_version"))
            .first()
        )
        return latest and latest.model_version

    def next_version(self) -> int:
        return (self.latest_version() or 0) + 1

    def has_version(self, *versions: int) -> bool:
        return not self.versions().where(col("model_version").isin(*versions)).isEmpty()

    def register(self, model: IsolationForestModel, version: int | None = None) -> int:
        """Register a model and return its version, which defaults to the next version number."""
        version = self.next_version() if version is None else version
        self.register_all({version: model})
        return version

    def register_all(self, models: Mapping[int, IsolationForestModel]) -> None:
        """Register models under unused version numbers.

        Version metadata is written only after all trees, so a failed write is safe to retry.
        """
        if self.has_version(*models):
            raise ValueError(f"a version among {sorted(models)} is already registered")
        trees, entries = [], []
        for version, model in models.items():
            version_col = pa.array([version] * len(model.trees), pa.int64())
            trees.append(
                model.trees.select(TREE.names).append_column(
                    "model_version", version_col
                )
            )
            entries.append(
                {
                    "model_version": version,
                    "contamination": model.getContamination(),
                    "sample_size": model.getSampleSize(),
                    "threshold": model.getThreshold(),
                    "input_columns": model.getInputCols(),
                }
            )
        trees_df = dataframe_from_arrow(
            self.spark, VERSIONED_TREE, pa.concat_tables(trees)
        )
        self._trees.replace_partitions(trees_df)
        self._add(
            self._versions, *[{**entry, "registered_at": _now()} for entry in entries]
        )

    def load(self, version: int | None = None) -> IsolationForestModel:
        """Load the given model version, defaulting to the latest."""
        if version is None:
            models = self._load(self.versions().orderBy(desc("model_version")).limit(1))
        else:
            models = self.load_all([version])
        if not models:
            raise LookupError(
                f"no model (version {version or 'any'}) in {self._versions.path}"
            )
        return models.popitem()[1]

    def load_all(self, versions: Iterable[int] | None = None) -> Models:
        """Load the registered models in `versions` (default: all) in ascending version order.

        Their total node count must be within the limit for distributing models to executors.
        Use `load_groups` for larger sets.
        """
        if versions is None:
            return self._load(self.versions())
        return self._load(self.versions().where(col("model_version").isin(*versions)))

    def groups(self, versions: Iterable[int] | None = None) -> list[list[int]]:
        """Split sorted versions into groups of either one forest or at most half the node limit."""
        versions_df = self.versions().select("model_version")
        if versions is not None:
            versions_df = versions_df.where(col("model_version").isin(*versions))
        version_filter = col("model_version").isin(
            [row.model_version for row in versions_df.collect()]
        )
        trees_df = self._trees.read_or_empty().where(version_filter)
        groups, node_budget = [], 0
        for version, node_count in sorted(
            trees_df.groupBy("model_version").agg(_total_node_count()).collect()
        ):
            if node_count > node_budget or len(groups[-1]) == GROUP_VERSIONS:
                groups.append([])
                node_budget = forest.MAX_SHIPPED_NODES // 2
            groups[-1].append(version)
            node_budget -= node_count
        return groups

    def load_groups(self, versions: Iterable[int] | None = None) -> Iterator[Models]:
        """Lazily load the registered models in `versions` (default: all), one group at a time."""
        return map(self.load_all, self.groups(versions))

    def copy_to(self, target: ModelRegistry) -> ModelRegistry:
        """Copy all model versions to the `target` registry and return it."""
        for models in self.load_groups():
            target.register_all(models)
        return target

    def record_run(self, version: int, metrics: Mapping[str, float]) -> None:
        self._add(
            self._runs, {"model_version": version, "recorded_at": _now(), **metrics}
        )

    def runs(self) -> DataFrame:
        return self._runs.read_or_empty()

    def promote(self, version: int) -> None:
        if not self.has_version(version):
            raise LookupError(f"version {version} is not registered")
        self._add(self._promotions, {"model_version": version, "promoted_at": _now()})

    def promoted_version(self) -> int | None:
        if not self._promotions.exists():
            return None
        latest = self._promotions.read().orderBy(desc("promoted_at")).first()
        return latest and latest.model_version

    def roll_back(self) -> int:
        """Undo the latest promotion by re-promoting the previous one, and return its version."""
        promotions = (
            self._promotions.read_or_empty().orderBy(desc("promoted_at")).take(2)
        )
        if len(promotions) < 2:
            raise LookupError("there is no earlier promotion to return to")
        self.promote(promotions[1].model_version)
        return promotions[1].model_version

    def serving_version(self) -> int | None:
        """Return the most recently promoted version, falling back to the latest version."""
        promoted = self.promoted_version()
        return self.latest_version() if promoted is None else promoted

    def serving_model(self, version: int | None = None) -> IsolationForestModel:
        """Load `version`, defaulting to the promoted version, or the latest if none is promoted."""
        return self.load(self.promoted_version() if version is None else version)

    def _load(self, versions_df: DataFrame) -> Models:
        entries = sorted(versions_df.collect(), key=lambda entry: entry.model_version)
        if not entries:
            return {}
        version_filter = col("model_version").isin(
            [entry.model_version for entry in entries]
        )
        trees_df = self._trees.read().where(version_filter)
        # Each forest passed the node limit check at fit time, but several together may exceed it.
        if len(entries) > 1:
            check_node_limit(trees_df.agg(_total_node_count()).first()[0])
        trees = trees_df.toArrow()
        return {
            entry.model_version: IsolationForestModel(
                trees.filter(pc.field("model_version") == entry.model_version),
                inputCols=entry.input_columns or MEASURES,
                contamination=entry.contamination,
                sampleSize=entry.sample_size,
                threshold=entry.threshold,
            )
            for entry in entries
        }

    def _add(self, table: FileTable, *entries: Mapping) -> None:
        table.append(dataframe_from_rows(self.spark, table.schema, entries))


def _total_node_count() -> Column:
    return F.sum(size("nodes.node_no"))


def _now() -> datetime:
    return datetime.now(timezone.utc)
