"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Texts are duplicates if they are identical after ASCII lowercasing. Each stage considers only rows
that are still duplicate candidates, and only key counts are shuffled to find them. The full text
is normalised and hashed (SHA-256) only if it passes both the length and prefix filters.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from axlewatch.llm.frames import skew_aware_join, with_membership
from axlewatch.llm.text import ascii_lower, doc_id, text_or_empty, wrap_documents
from axlewatch.runtime import materialize

PREFIX_CHARS = 64


def exact_groups(
    docs: DataFrame,
    carry: Mapping[str, Column] | None = None,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `carry` columns for each document.

    The row with the largest id in each duplicate group is kept. If that id is repeated, or all ids
    are null, exactly one of the tied rows is kept. Null and empty texts form one group.
    """
    carry = carry or {}
    passthrough_cols = [column.alias(name) for name, column in carry.items()]
    flagged = _with_survivor_flag(
        docs.select(doc_id(), "text", *passthrough_cols), text_or_empty(), prefix_chars
    )
    full_hash = when(col("survives"), _full_hash(text_or_empty())).alias("full_hash")
    # Materialize immediately to keep `serial` stable; it only breaks ties between duplicate ids.
    rank = struct("doc_id", monotonically_increasing_id().alias("serial")).alias("rank")
    hashed = materialize(flagged.select("doc_id", full_hash, rank, *carry))
    groups = (
        hashed.where(isnotnull("full_hash"))
        .groupBy("full_hash")
        .agg(count("*").alias("n_rows"), F.max("rank").alias("best"))
    )
    best_rank = coalesce("best", "rank")
    return skew_aware_join(hashed, groups, "full_hash", hashed.count()).select(
        "doc_id",
        best_rank["doc_id"].alias("keep_id"),
        coalesce("n_rows", lit(1)).alias("group_size"),
        (best_rank["serial"] == col("rank.serial")).alias("kept"),
        *carry,
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the documents that `exact_groups` keeps, with all their columns.

    Only duplicate candidates are shuffled, after map-side aggregation to one row per group.
    """
    text = text_or_empty("row.text")
    flagged = _with_survivor_flag(wrap_documents(docs), text, prefix_chars)
    canonical_row = max_by("row", "identity").alias("row")
    deduplicated = (
        flagged.where("survives").groupBy(_full_hash(text)).agg(canonical_row)
    )
    return (
        flagged.where("NOT survives")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _with_survivor_flag(df: DataFrame, text: Column, prefix_chars: int) -> DataFrame:
    """Flag duplicate candidates in `survives`, which is false only for rows known to be unique."""
    length = octet_length(text)
    prefix = ascii_lower(substring(text, 1, prefix_chars))
    df = df.withColumn("survives", lit(True))
    for key in (xxhash64(length), xxhash64(length, prefix)):
        key_counts = df.where("survives").groupBy(key.alias("key")).count()
        duplicate_keys = key_counts.where("count > 1").select("key")
        df = with_membership(df, "survives", when(col("survives"), key), duplicate_keys)
    return df


def _full_hash(text: Column) -> Column:
    return unhex(sha2(ascii_lower(text), 256))
