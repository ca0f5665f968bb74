"""Batch sequences of similar length, using length buckets that minimize padding."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from axlewatch.llm.batches import lengths_to_offsets
from axlewatch.llm.frames import replicate_rows
from axlewatch.llm.text import doc_id, index_array
from axlewatch.operators.running import with_running_aggregates
from axlewatch.runtime import dataframe_from_rows, materialize

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536


def pack_by_length(
    lengths: DataFrame,
    max_length: int = MAX_LENGTH,
    n_buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 42,
) -> DataFrame:
    """Assign every token of `lengths` (`doc_id`, `n_tokens`) to a padded row of a batch.

    Documents longer than `max_length` are split into chunks; a zero or null token count produces
    no chunks. Returns one row per chunk: `doc_id`, `copy` (index among duplicate input rows),
    `token_start`, `n_tokens`, `bucket_length`, `padding`, `batch_id` and `slot`. Each batch holds
    as many padded chunks from one bucket as fit in `batch_tokens`, ordered by a seeded hash. Only
    a bucket's last batch can be partial. Batch ids start at 0 and increase in bucket order.
    """
    if n_buckets < 1 or not 0 < max_length <= batch_tokens:
        raise ValueError(
            "need at least one bucket, and room in a batch for the longest piece"
        )
    doc_counts = lengths.groupBy(
        doc_id(), col("n_tokens").cast("long").alias("total")
    ).count()
    start = col("piece") * max_length
    chunks = materialize(
        replicate_rows(doc_counts, "count")
        .withColumn("piece", explode(index_array(ceil(col("total") / max_length))))
        .select(
            "doc_id",
            "copy",
            start.alias("token_start"),
            least(col("total") - start, lit(max_length)).alias("n_tokens"),
        )
    )
    ranked = with_running_aggregates(
        chunks.join(
            broadcast(_bucket_table(chunks, n_buckets, batch_tokens)), "n_tokens"
        )
        .withColumn("rank", xxhash64(lit(seed), *chunks.columns))
        .withColumn("one", lit(1)),
        ["bucket_length"],
        ["rank", *chunks.columns],
        sums=["one"],
    )
    return ranked.select(
        *chunks.columns,
        "bucket_length",
        (col("bucket_length") - col("n_tokens")).alias("padding"),
        expr("first_batch + one_before DIV slots").alias("batch_id"),
        (col("one_before") % col("slots")).alias("slot"),
    )


def build_padded_batches(
    chunks: DataFrame, encoded: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Build the planned batches: padded `rows` of token ids and their `lengths` per `batch_id`.

    `encoded` holds the `ids` for each `doc_id`. Each `doc_id` must identify a single text.
    """
    join_key = struct(doc_id()).alias("document")
    doc_tokens = encoded.select(join_key, "ids").dropDuplicates(["document"])
    ids = F.slice(
        "ids", (col("token_start") + 1).cast("int"), col("n_tokens").cast("int")
    )
    row = concat(ids, array_repeat(lit(pad_id), col("padding").cast("int"))).alias(
        "row"
    )
    slots = sort_array(collect_list(struct("slot", "n_tokens", row))).alias("slots")
    return (
        chunks.select("*", join_key)
        .join(doc_tokens.hint("merge"), "document")
        .groupBy("batch_id")
        .agg(slots)
        .selectExpr("batch_id", "slots.row AS rows", "slots.n_tokens AS lengths")
    )


def optimal_bucket_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Choose up to `n_buckets` boundaries from the ascending `lengths` to minimize padding.

    Uses dynamic programming: `cost[b, end]` is the minimum token count, including padding, for the
    first `end` lengths in `b` buckets.
    """
    prefix_sums = lengths_to_offsets(counts)
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.inf)
    cost[:, 0] = 0
    best_start = np.zeros(cost.shape, int)
    for end, length in enumerate(lengths, 1):
        candidates = cost[:-1, :end] + (prefix_sums[end] - prefix_sums[:end]) * length
        best_start[1:, end], cost[1:, end] = candidates.argmin(axis=1), candidates.min(
            axis=1
        )
    ends, end = [], len(lengths)
    while end:
        ends.append(end - 1)
        end = best_start[n_buckets + 1 - len(ends), end]
    return lengths[ends[::-1]]


def _bucket_table(chunks: DataFrame, n_buckets: int, batch_tokens: int) -> DataFrame:
    """Map each distinct chunk length to its bucket's length, first batch id and batch size."""
    histogram = sorted(chunks.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    boundaries = optimal_bucket_boundaries(lengths, counts, n_buckets)
    bucket = np.searchsorted(boundaries, lengths)
    slots = batch_tokens // boundaries
    first_batch = lengths_to_offsets(
        -(-np.bincount(bucket, counts).astype(np.int64) // slots)
    )
    schema = StructType.fromDDL(
        "n_tokens long, bucket_length long, first_batch long, slots long"
    )
    rows = np.column_stack(
        (lengths, boundaries[bucket], first_batch[bucket], slots[bucket])
    )
    records = [dict(zip(schema.names, row)) for row in rows.tolist()]
    return dataframe_from_rows(chunks.sparkSession, schema, records)
