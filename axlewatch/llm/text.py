"""Column expressions for text processing, word splitting and document keys."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    crc32,
    greatest,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def utf8(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, aliased to `text`."""
    return text_or_empty(text).cast("binary").alias("text")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def index_array(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def shingle_hashes(tokens: Column, width: int) -> Column:
    """Hash each shingle of `width` consecutive tokens, joined by spaces, with XXH64 (seed 42).

    Fewer than `width` tokens produce one shingle, and an empty array produces none. `tokens` must
    be a precomputed column, since an expression would be re-evaluated for each shingle.
    """
    n_shingles = greatest(size(tokens) - width + 1, least(size(tokens), lit(1)))
    return transform(
        index_array(n_shingles),
        lambda i: xxhash64(concat_ws(" ", F.slice(tokens, i + 1, width))),
    )


def text_key() -> Column:
    """Return a hash that, together with `doc_id`, distinguishes texts that share an id."""
    return xxhash64(doc_id(), text_or_empty()).alias("text_key")


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Wrap each document as an `identity` key and a `row` struct holding all its columns.

    Nesting prevents name collisions with intermediate columns; unwrap with `select("row.*")`. The
    key consists of the id and a hash of the row, so it is deterministic across task retries.
    """
    metadata_columns = [name for name in docs.columns if name.lower() != "text"]
    metadata = to_json(
        struct(*[f"`{name.replace('`', '``')}`" for name in metadata_columns])
    )
    identity = struct(
        doc_id(), xxhash64(metadata, "text", isnull("text")).alias("row_key")
    )
    return docs.select(identity.alias("identity"), struct("*").alias("row"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the id string modulo `n_folds` is `fold`. Null ids match no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
