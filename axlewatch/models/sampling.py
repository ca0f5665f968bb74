"""Single-pass uniform sampling for tree training, independent of row order.

Training data is represented as *points*: distinct rows with an occurrence count (`copies`) and a
content hash (`fingerprint`). Every copy is Bernoulli-sampled into a candidate *pool* at the same
low rate. Sampling is hash-based, so it is deterministic across task retries. Each pool is small
enough for one task to draw fixed-size samples from it. The scan draws a geometric skip to the first
selected copy instead of running a trial per copy, so a row's cost does not depend on its count.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    floor,
    lit,
    log,
    log1p,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)


def to_points(
    df: DataFrame, columns: Sequence[str], seed: int, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Convert rows to points over `columns`. Pass a unique key as `id_columns` to avoid a shuffle."""
    if id_columns:
        points = df.select(*columns, *id_columns, lit(1).cast("long").alias("copies"))
    else:
        points = df.groupBy(*columns).agg(count("*").alias("copies"))
    return points.withColumn(
        "fingerprint", xxhash64(lit(seed), *(id_columns or columns))
    )


def required_pool_size(sample_size: int) -> float:
    """Return an expected pool size for which P(actual size < `sample_size`) is below 1e-20."""
    return sample_size + 10 * math.sqrt(sample_size) + 64


def sample_pools(points: DataFrame, num_pools: int) -> DataFrame:
    """Sample every copy of every point into each of `num_pools` pools with probability `rate`.

    Returns one row per selected point and `pool_no`. `undecided` counts the copies after the first
    selected one, which have yet to be sampled.
    """
    copies = col("copies")
    first_pool = call_function("div", col("_skipped"), copies)
    skipped_in_pool = when(
        col("pool_no") == first_pool, col("_skipped") % copies
    ).otherwise(_draw_geometric_skip("fingerprint", "pool_no"))
    return (
        # A single hash filters out most rows for all pools at once, before the explode.
        points.withColumn("_skipped", _draw_geometric_skip("fingerprint"))
        .where(col("_skipped") < copies * num_pools)
        .withColumn(
            "pool_no", explode(sequence(first_pool, lit(num_pools - 1).cast("long")))
        )
        .withColumn("undecided", copies - 1 - skipped_in_pool)
        .where(col("undecided") >= 0)
        .drop("_skipped", "copies")
    )


def _draw_geometric_skip(*hash_columns: str) -> Column:
    """Draw the number of failures before the first success, with success probability `rate`."""
    uniform = (shiftrightunsigned(xxhash64(*hash_columns), 11) + 1) / 2.0**53
    return when(col("rate") < 1, floor(log(uniform) / log1p(-col("rate")))).otherwise(0)


def draw_samples(
    pool: pa.Table, num_samples: int, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw `num_samples` samples of row indices from a pool, each without replacement."""
    rate = min(1.0, pool["rate"][0].as_py())
    sampled_counts = 1 + rng.binomial(pool["undecided"].to_numpy(), rate)
    return sample_indices(
        np.arange(len(pool)).repeat(sampled_counts), num_samples, size, rng
    )


def sample_indices(
    population: np.ndarray | int, num_samples: int, size: int, rng: np.random.Generator
) -> np.ndarray:
    return np.stack(
        [rng.choice(population, size, replace=False) for _ in range(num_samples)]
    )


def seeded_rng(*seeds: int) -> np.random.Generator:
    return np.random.default_rng([seed % 2**64 for seed in seeds])


def to_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack numeric Arrow columns into a float64 matrix, converting nulls to NaN."""
    arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
    return np.stack(arrays, axis=1, dtype=np.float64)
