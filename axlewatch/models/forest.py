"""A distributed Isolation Forest, implemented as a Spark ML estimator and model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, inline, lit, sort_array
from pyspark.sql.types import ArrayType

from axlewatch.functions.measures import has_finite_inputs
from axlewatch.models import sampling
from axlewatch.models.errors import InsufficientDataError
from axlewatch.models.sampling import to_matrix, draw_samples, seeded_rng
from axlewatch.models.trees import ForestScorer, build_trees
from axlewatch.operators.quantiles import (
    stack_as_series,
    exact_quantiles,
    upper_quantile_level,
)
from axlewatch.operators.relational import lookup
from axlewatch.runtime import dataframe_from_arrow, materialize
from axlewatch.schemas import MEASURES, TREE, fields_of, record

CONTAMINATION = 0.05
SEED = 42
TREES = 100
MAX_SAMPLES = 256

# Trees are collected and sent to every scoring task. This limits them to about 100 MB; a forest
# with default parameters has at most 51,100 nodes, regardless of the training set size.
MAX_SHIPPED_NODES = 5_000_000


def check_node_limit(nodes: int) -> None:
    if nodes > MAX_SHIPPED_NODES:
        raise ValueError(
            f"{nodes} tree nodes exceed the {MAX_SHIPPED_NODES} that a task is sent"
        )


def _first_model(models: Mapping[int, IsolationForestModel]) -> IsolationForestModel:
    if not models:
        raise InsufficientDataError(
            "an Isolation Forest needs at least two usable rows"
        )
    return models[0]


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _ForestParams(HasInputCols):
    contamination = _param(
        "contamination", "share of rows to flag", TypeConverters.toFloat
    )

    def __init__(self):
        super().__init__()
        self._setDefault(inputCols=list(MEASURES), contamination=CONTAMINATION)

    def getContamination(self) -> float:
        return self.getOrDefault(self.contamination)


class IsolationForest(
    Estimator, _ForestParams, HasSeed, DefaultParamsReadable, DefaultParamsWritable
):
    """Isolation Forest estimator, fitted on the rows whose inputs are all finite.

    Trees are built in parallel, each from its own uniform sample of the dataset. The threshold is
    the exact quantile of all training scores. Results do not depend on row order or partitioning.
    """

    numTrees = _param("numTrees", "number of trees", TypeConverters.toInt)
    maxSamples = _param("maxSamples", "rows per tree", TypeConverters.toInt)
    idCols = _param(
        "idCols",
        "columns that identify a row; they save a shuffle",
        TypeConverters.toListString,
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCols: Sequence[str] = MEASURES,
        idCols: Sequence[str] = (),
        contamination: float = CONTAMINATION,
        numTrees: int = TREES,
        maxSamples: int = MAX_SAMPLES,
        seed: int = SEED,
    ):
        super().__init__()
        self._setDefault(idCols=[], numTrees=TREES, maxSamples=MAX_SAMPLES, seed=SEED)
        self._set(**self._input_kwargs)

    def getNumTrees(self) -> int:
        return self.getOrDefault(self.numTrees)

    def getMaxSamples(self) -> int:
        return self.getOrDefault(self.maxSamples)

    def getIdCols(self) -> list[str]:
        return self.getOrDefault(self.idCols)

    def check_params(self) -> None:
        if not 0 < self.getContamination() <= 0.5:
            raise ValueError("contamination must lie in (0, 0.5]")
        if self.getNumTrees() < 1 or self.getMaxSamples() < 2:
            raise ValueError("a forest needs at least one tree and two rows per tree")

    def _fit(self, dataset: DataFrame) -> IsolationForestModel:
        return _first_model(self.fit_each(dataset, lit(0)))

    def fit_transform(
        self, df: DataFrame, *kept: str
    ) -> tuple[IsolationForestModel, DataFrame]:
        """Return the fitted model and its training rows' `kept` columns, scores and predictions.

        Reuses the scores computed for the threshold, avoiding a second pass through `transform`.
        """
        model = _first_model(self._grow_models(self._points(df, lit(0))))
        valid_df = df.where(has_finite_inputs(self.getInputCols()))
        scored_df = materialize(
            valid_df.select(*kept, model.score().alias("isolation_score"))
        )
        self._calibrate({0: model}, stack_as_series(scored_df, ["isolation_score"]))
        return model, model.judge(scored_df)

    def fit_each(
        self, df: DataFrame, forest_no: Column
    ) -> dict[int, IsolationForestModel]:
        """Fit one forest per `forest_no` group, sharing every pass over the data.

        Intended for a small number of groups. Groups with fewer than two valid rows are skipped.
        """
        points = self._points(df, forest_no)
        models = self._grow_models(points)
        if models:
            score = score_by_model(models, col("forest_no")).alias("value")
            scores = points.select(col("forest_no").alias("series"), score, "copies")
            self._calibrate(models, materialize(scores))
        return models

    def trace(self, df: DataFrame) -> DataFrame:
        """Return each node that `fit` builds and the `row_ids` (first of `idCols`) reaching it."""
        points = self._points(df, lit(0))
        trees = self._grow(points, self._sizes(points), traced=self.getIdCols()[0])
        nodes = trees.select("tree_no", inline(arrays_zip("nodes", "row_ids")))
        return nodes.select(
            "tree_no", "nodes.*", sort_array("row_ids").alias("row_ids")
        )

    def _points(self, df: DataFrame, forest_no: Column) -> DataFrame:
        self.check_params()
        input_cols = self.getInputCols()
        id_cols = self.getIdCols()
        valid_df = df.where(has_finite_inputs(input_cols)).withColumn(
            "forest_no", forest_no
        )
        points = sampling.to_points(
            valid_df, ["forest_no", *input_cols], self.getSeed(), id_cols
        )
        return points if id_cols else materialize(points)

    @staticmethod
    def _sizes(points: DataFrame) -> dict[int, int]:
        row_counts = points.groupBy("forest_no").agg(F.sum("copies").alias("size"))
        return dict(row_counts.where(col("size") >= 2).collect())

    def _grow_models(self, points: DataFrame) -> dict[int, IsolationForestModel]:
        row_counts = self._sizes(points)
        if not row_counts:
            return {}
        sample_sizes = {
            forest_no: min(n, self.getMaxSamples())
            for forest_no, n in row_counts.items()
        }
        check_node_limit(2 * self.getNumTrees() * sum(sample_sizes.values()))
        trees = self._grow(points, row_counts).toArrow()
        return {
            forest_no: IsolationForestModel(
                trees.filter(pc.field("forest_no") == forest_no),
                inputCols=self.getInputCols(),
                contamination=self.getContamination(),
                sampleSize=sample_size,
            )
            for forest_no, sample_size in sample_sizes.items()
        }

    def _calibrate(
        self, models: Mapping[int, IsolationForestModel], scores: DataFrame
    ) -> None:
        levels = dict.fromkeys(models, [upper_quantile_level(self.getContamination())])
        for forest_no, quantiles in exact_quantiles(scores, levels).items():
            models[forest_no].setThreshold(quantiles.values[0])

    def _grow(
        self, points: DataFrame, row_counts: Mapping[int, int], traced: str = ""
    ) -> DataFrame:
        input_cols = self.getInputCols()
        seed = self.getSeed()
        max_samples = self.getMaxSamples()
        schema = record(forest_no="long", **fields_of(TREE))
        if traced:
            schema.add("row_ids", ArrayType(ArrayType(points.schema[traced].dataType)))

        def fit_tree(key: tuple, pool: pa.Table) -> pa.Table:
            forest_no, tree_no = (part.as_py() for part in key)
            rng = seeded_rng(seed, forest_no, tree_no)
            pool = pool.sort_by(
                [(name, "ascending") for name in ("fingerprint", *input_cols)]
            )
            sample = draw_samples(pool, 1, min(row_counts[forest_no], max_samples), rng)
            nodes, node_rows = build_trees(
                to_matrix(pool.select(input_cols).columns), sample, rng
            )
            tree = {"forest_no": [forest_no], "tree_no": [tree_no], "nodes": nodes}
            if traced:
                row_ids = pool[traced].combine_chunks().take(node_rows.values)
                ids_by_node = pa.ListArray.from_arrays(node_rows.offsets, row_ids)
                tree["row_ids"] = pa.ListArray.from_arrays(
                    [0, len(ids_by_node)], ids_by_node
                )
            return pa.table(tree)

        sampling_rate = sampling.required_pool_size(max_samples) / lookup(
            row_counts, "forest_no"
        )
        candidates = points.withColumn("rate", sampling_rate).where(
            col("rate").isNotNull()
        )
        # Sample pools are small but slow to process, so partition by count rather than data size.
        num_partitions = min(
            self.getNumTrees(), points.sparkSession.sparkContext.defaultParallelism
        )
        return (
            sampling.sample_pools(candidates, self.getNumTrees())
            .repartition(num_partitions, "forest_no", "pool_no")
            .groupBy("forest_no", "pool_no")
            .applyInArrow(fit_tree, schema)
        )


class IsolationForestModel(Model, _ForestParams, MLReadable, MLWritable):
    """A fitted Isolation Forest. `transform` adds three columns to a batch or streaming DataFrame.

    `isolation_score` is in (0, 1]; higher is more anomalous. `anomaly` is true when the score is
    strictly above the threshold. `prediction` is -1 for anomalies and 1 otherwise. All three are
    null for rows with a non-finite input.
    """

    threshold = _param(
        "threshold", "highest score that is normal", TypeConverters.toFloat
    )
    sampleSize = _param(
        "sampleSize", "rows that each tree was grown on", TypeConverters.toInt
    )

    def __init__(self, trees: pa.Table | None = None, **params):
        super().__init__()
        self.trees = trees
        self._set(**params)

    def getThreshold(self) -> float:
        return self.getOrDefault(self.threshold)

    def setThreshold(self, value: float) -> IsolationForestModel:
        return self._set(threshold=value)

    def getSampleSize(self) -> int:
        return self.getOrDefault(self.sampleSize)

    @property
    def node_count(self) -> int:
        return len(pc.list_flatten(self.trees["nodes"]))

    def scorer(self) -> ForestScorer:
        return ForestScorer(
            pa.concat_arrays(self.trees["nodes"].chunks), self.getSampleSize()
        )

    def score(self, *input_cols: Column | str) -> Column:
        """Return the isolation score of `input_cols`, which default to the training columns."""
        check_node_limit(self.node_count)
        scorer = self.scorer()

        @arrow_udf("double")
        def isolation_score(*columns: pa.Array) -> pa.Array:
            features = to_matrix(columns)
            return pa.array(scorer(features), mask=~np.isfinite(features).all(axis=1))

        return isolation_score(*(input_cols or self.getInputCols()))

    def judge(self, df: DataFrame) -> DataFrame:
        """Add `anomaly` and `prediction` columns based on the existing `isolation_score`."""
        is_anomaly = col("isolation_score") > self.getThreshold()
        return df.withColumns(
            {"anomaly": is_anomaly, "prediction": 1 - 2 * is_anomaly.cast("int")}
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.judge(dataset.withColumn("isolation_score", self.score()))

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        trees = self.instance.trees.select(TREE.names)
        dataframe_from_arrow(self.sparkSession, TREE, trees).write.parquet(
            f"{path}/trees"
        )


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> IsolationForestModel:
        model = super().load(path)
        model.trees = (
            self.sparkSession.read.schema(TREE).parquet(f"{path}/trees").toArrow()
        )
        return model


def score_by_model(
    models: Mapping[int, IsolationForestModel], model_id_col: Column
) -> Column:
    """Score each row with the model selected by `model_id_col`, or return null if none matches.

    All models must have the same input columns.
    """
    if not models:
        return lit(None).cast("double")
    (input_cols,) = {tuple(model.getInputCols()) for model in models.values()}
    check_node_limit(sum(model.node_count for model in models.values()))
    scorers = {model_id: model.scorer() for model_id, model in models.items()}

    @arrow_udf("double")
    def isolation_score(model_ids: pa.Array, *columns: pa.Array) -> pa.Array:
        features = to_matrix(columns)
        scores = np.full(len(model_ids), np.nan)
        is_valid = np.isfinite(features).all(axis=1)
        model_ids = model_ids.to_numpy(zero_copy_only=False)
        for model_id, scorer in scorers.items():
            mask = is_valid & (model_ids == model_id)
            if mask.any():
                scores[mask] = scorer(features[mask])
        return pa.array(scores, mask=np.isnan(scores))

    return isolation_score(model_id_col, *input_cols)


def version_scores(models: Mapping[int, IsolationForestModel]) -> list[Column]:
    """Return a `v<version>` score column per model. Spark computes them in one Arrow step."""
    return [model.score().alias(f"v{version}") for version, model in models.items()]
