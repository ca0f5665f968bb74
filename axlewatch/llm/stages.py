"""Run corpus processing stages sequentially, with checkpoints for resuming a failed run.

Spark recovers from lost executors within a stage. This module handles the loss of the whole
application: each stage attempt writes to a new directory, and a commit marker records the attempt
that succeeded. Nothing is overwritten or deleted, so a failed attempt only leaves an orphaned
directory that is never read.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from axlewatch.llm.frames import materialize_parquet_at
from axlewatch.llm.queries import documents
from axlewatch.paths import to_uri, create_once, path_exists, read_text

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class StageOutput(NamedTuple):
    name: str
    path: str
    rows: DataFrame


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, run_dir: str
) -> Iterator[StageOutput]:
    """Run the stages in order on the documents in `data_dir`, yielding each stage's output.

    Stages already committed in `run_dir` are loaded instead of recomputed, so the input data must
    not change between runs. Raises ValueError if `run_dir` was initialized with a different data
    directory or list of stages.
    """
    docs = documents(spark, data_dir)
    run_spec = "\n".join([to_uri(spark, data_dir), *(name for name, _ in stages)])
    if not path_exists(spark, f"{run_dir}/recipe"):
        create_once(spark, f"{run_dir}/recipe", run_spec)
    if read_text(spark, f"{run_dir}/recipe") != run_spec:
        raise ValueError(
            f"{run_dir} holds a run over another data folder or with other stages"
        )

    for stage_number, (name, transform) in enumerate(stages, 1):
        stage_dir = f"{run_dir}/{stage_number}-{name}"
        marker_path = f"{stage_dir}/finished"
        if not path_exists(spark, marker_path):
            attempt_id = uuid.uuid4().hex
            materialize_parquet_at(
                transform(spark, docs, data_dir), f"{stage_dir}/{attempt_id}"
            )
            create_once(spark, marker_path, attempt_id)
        output_path = f"{stage_dir}/{read_text(spark, marker_path)}"
        docs = spark.read.parquet(output_path)
        yield StageOutput(name, output_path, docs)
