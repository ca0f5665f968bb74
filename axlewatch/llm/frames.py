"""Join, sampling and lineage truncation helpers with bounded resource use under key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from axlewatch.llm.text import doc_id, index_array, text_or_empty
from axlewatch.runtime import default_settings, materialize, new_scratch_dir

HOT_KEYS = 10_000
FILTER_WORDS = 1 << 21
_COPIES_AT_ONCE = 1 << 16
# Each text batch sent to a Python worker is copied several times, all in off-heap memory.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def materialize_parquet(df: DataFrame, label: str) -> DataFrame:
    """Like `materialize`, but uses Parquet, which is smaller for wide rows and supports pruning."""
    return materialize_parquet_at(df, new_scratch_dir(df.sparkSession, label))


def materialize_parquet_at(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new directory and read it back."""
    with default_settings(df.sparkSession, _SMALL_BATCHES):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_aware_join(
    df: DataFrame, groups: DataFrame, key: str, total_rows: int
) -> DataFrame:
    """Left-join `df` to `groups` without sending all rows of a hot key to one task.

    `groups` has one row per key, and its `n_rows` column sums to at most `total_rows`. Groups
    larger than `total_rows / HOT_KEYS` are broadcast; there are always fewer than `HOT_KEYS` of
    them. Rows with a hot or null key need no match in the shuffle join, so they are salted to
    spread them across partitions.
    """
    value_cols = [name for name in groups.columns if name != key]
    is_hot = col("n_rows") * HOT_KEYS > total_rows
    hot_groups = groups.where(is_hot).select(key, struct(*value_cols).alias("_hot"))
    cold_groups = groups.where(~is_hot).select(
        key, xxhash64(key).alias("_route"), struct(*value_cols).alias("_cold")
    )
    is_hot_or_null = isnotnull("_hot") | isnull(key)
    salt = when(is_hot_or_null, spark_partition_id()).otherwise(xxhash64(key))
    return (
        df.join(broadcast(hot_groups), key, "left")
        .withColumn("_route", salt)
        .join(cold_groups.hint("merge"), [key, "_route"], "left")
        .select(
            *df.columns,
            *[coalesce("_hot", "_cold")[name].alias(name) for name in value_cols],
        )
    )


def with_membership(
    df: DataFrame, name: str, key: Column, members: DataFrame
) -> DataFrame:
    """Set column `name` to whether the 64-bit hash `key` may be in the single-column `members`.

    Members are aggregated into a bitmap of at most `FILTER_WORDS` rows, which is broadcast to avoid
    shuffling wide rows. There are no false negatives, but matches must be verified: the false
    positive rate grows as the bitmap fills.
    """

    def word_index(value: Column) -> Column:
        return pmod(shiftright(value, 6), FILTER_WORDS)

    def bit_index(value: Column) -> Column:
        return pmod(value, 64).cast("int")

    member = col(members.columns[0])
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index(member))
    bitmap = members.groupBy(word_index(member).alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return (
        df.withColumn("_key", key)
        .join(
            broadcast(materialize(bitmap)),
            word_index(col("_key")) == col("_word"),
            "left",
        )
        .withColumn(name, bit_get("_bits", bit_index(col("_key"))).eqNullSafe(1))
        .drop("_key", "_word", "_bits")
    )


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in `count_col`, adding a zero-based `copy` index."""
    chunks = index_array(ceil(col(count_col) / _COPIES_AT_ONCE))
    start = col("_chunk") * _COPIES_AT_ONCE
    copy_indices = sequence(start, least(start + _COPIES_AT_ONCE, col(count_col)) - 1)
    chunked = df.withColumn("_chunk", explode(chunks))
    return chunked.withColumn("copy", explode(copy_indices)).drop("_chunk", count_col)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to `limit` rows of `doc_id`, `text` and a 0/1 `label` by hashing the id.

    Ids with no 0/1 label in `labels[label_col]`, or with conflicting labels, are excluded. If an id
    has multiple texts, the lexicographically greatest is used.
    """
    valid_labels = materialize(
        labels.where(col(label_col).isin(0, 1) & isnotnull("doc_id"))
        .groupBy(doc_id())
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .where("label = highest")
        .select("doc_id", "label", pmod(xxhash64("doc_id"), 1 << 53).alias("draw"))
    )
    # Downsample first so the top-k does not collect `limit` rows from every partition.
    fraction = (2 * limit + 100) / max(valid_labels.count(), 1)
    sampled = (
        valid_labels.where(col("draw") < fraction * 2.0**53)
        .orderBy("draw", "doc_id")
        .limit(limit)
    )
    return (
        docs.select(doc_id(), text_or_empty().alias("text"))
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
