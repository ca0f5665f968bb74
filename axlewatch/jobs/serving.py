"""Batch inference over a table of prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import ArrayType

from axlewatch.models.registry import ModelRegistry
from axlewatch.operators.relational import null_safe_anti_join
from axlewatch.operators.validation import validate_requests
from axlewatch.runtime import dataframe_from_rows, materialize
from axlewatch.schemas import MEASURES, READING, REQUEST, fields_of, record
from axlewatch.sources.tables import Table

ACCEPTED_REQUEST = record(
    **fields_of(REQUEST, "request_id", "received_at"), **fields_of(READING, *MEASURES)
)
REJECTED_REQUEST = record(
    **fields_of(REQUEST), faults=ArrayType(record(field="string", reason="string"))
)
ANSWER = record(
    request_id="long", accepted="boolean", anomaly="boolean", score="double"
)


def answer_requests(
    requests_df: DataFrame, registry: ModelRegistry, version: int | None = None
) -> DataFrame:
    """Score batch or streaming requests and return one `ANSWER` row per request.

    Uses the given model version, defaulting to the serving model. `score` is -1.0 for an anomaly
    and 1.0 otherwise. Both `score` and `anomaly` are null for rejected requests.
    """
    predictions_df = registry.serving_model(version).transform(
        validate_requests(requests_df)
    )
    return predictions_df.withColumn("score", col("prediction").cast("double")).select(
        ANSWER.names
    )


def answer_new_requests(
    requests_df: DataFrame,
    response_table: Table,
    registry: ModelRegistry,
    version: int | None = None,
) -> None:
    """Append responses only for unprocessed requests, so reruns are idempotent."""
    response_table.create_if_absent(
        dataframe_from_rows(requests_df.sparkSession, ANSWER)
    )
    min_id, max_id = requests_df.agg(F.min("request_id"), F.max("request_id")).first()
    processed_df = response_table.read().where(
        col("request_id").between(min_id, max_id)
    )
    pending_df = null_safe_anti_join(requests_df, processed_df, ["request_id"])
    response_table.append(answer_requests(pending_df, registry, version))


def split_requests(
    requests_df: DataFrame, accepted_table: Table, rejected_table: Table
) -> None:
    """Overwrite the tables with parsed valid requests and invalid requests with their errors."""
    validated_df = validate_requests(requests_df)
    validated_df = materialize(
        validated_df.withColumn("body", when(~col("accepted"), col("body")))
    )
    accepted_table.replace(
        validated_df.where("accepted").select(ACCEPTED_REQUEST.names)
    )
    rejected_table.replace(
        validated_df.where(~col("accepted")).select(REJECTED_REQUEST.names)
    )
