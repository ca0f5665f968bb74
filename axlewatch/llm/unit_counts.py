"""Count the units of a corpus, such as words or byte n-grams, and sum their values per document.

The unit table grows with the corpus and stays distributed. To avoid join skew from hot keys, a
bounded number of the most frequent units are broadcast; the rest use a sort-merge join.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, floor, lit, log2

from axlewatch.llm.batches import (
    ASCII_LOWER,
    binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    list_array,
    find_marked_runs,
    sum_per_document,
    split_text_batches,
)
from axlewatch.llm.frames import materialize_parquet
from axlewatch.llm.text import doc_id, text_key, utf8

FREQUENT_UNITS = 600_000
_MAX_BUFFERED_COUNTS = 1_000_000


@dataclass(frozen=True)
class UnitSplitter:
    """A tokenizer whose `split` returns units of Spark type `kind` and their per-text bounds."""

    kind: str
    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and lowercase A-Z, returning the words and per-text bounds."""
    data, bounds = flatten_binary_array(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = find_marked_runs(in_word, bounds)
    words = binary_array(
        ASCII_LOWER.take(data[in_word]), lengths_to_offsets(ends - starts)
    )
    return words, np.searchsorted(starts, bounds)


def count_units(
    docs: DataFrame, splitter: UnitSplitter, train_filter: Column
) -> DataFrame:
    """Count each `unit` in all documents (`n_all`) and those matching `train_filter` (`n_train`)."""

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(partial_counts)
        encoded = pc.dictionary_encode(table["unit"].combine_chunks())
        sums = {
            name: np.zeros(len(encoded.dictionary), np.int64)
            for name in ("n_all", "n_train")
        }
        for name, total in sums.items():
            np.add.at(total, encoded.indices.to_numpy(), table[name].to_numpy())
        return pa.table({"unit": encoded.dictionary, **sums})

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_text_batches(batches):
            units, bounds = splitter.split(batch["text"])
            encoded = pc.dictionary_encode(units)
            codes = encoded.indices.to_numpy()
            is_train = np.repeat(
                batch["learn"].to_numpy(zero_copy_only=False), np.diff(bounds)
            )
            n_all = np.bincount(codes)
            n_train = n_all - np.bincount(codes[~is_train], minlength=len(n_all))
            buffer.append(
                pa.table(
                    {"unit": encoded.dictionary, "n_all": n_all, "n_train": n_train}
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > 0.7 * _MAX_BUFFERED_COUNTS:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    return materialize_parquet(
        docs.select(utf8(), coalesce(train_filter, lit(False)).alias("learn"))
        .mapInArrow(count_partition, f"unit {splitter.kind}, n_all long, n_train long")
        .groupBy("unit")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")),
        "unit-counts",
    )


def sum_over_units(
    docs: DataFrame,
    splitter: UnitSplitter,
    unit_table: DataFrame,
    broadcast_limit: int = FREQUENT_UNITS,
) -> DataFrame:
    """Sum the values of each document's units.

    `unit_table` has `unit`, `n_all` and double value columns for every unit in `docs`. Returns one
    row per `doc_id` and `text_key`, with its input row count (`copies`), `n_units` and the sums.
    """
    value_cols = [name for name in unit_table.columns if name not in ("unit", "n_all")]
    is_frequent = _frequent_unit_filter(unit_table, broadcast_limit)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        unit_table.where(is_frequent).select("unit", *value_cols).toArrow()
    )

    def sum_frequent_units(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_index = pd.Index(broadcast_table.value["unit"].to_numpy())
        columns = {
            name: np.append(broadcast_table.value[name].to_numpy(), 0.0)
            for name in value_cols
        }
        for batch in split_text_batches(batches):
            units, bounds = splitter.split(batch["text"])
            indices = frequent_index.get_indexer(units.to_numpy(zero_copy_only=False))
            unmatched = np.flatnonzero(indices < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "n_units": np.diff(bounds),
                    "rare": list_array(
                        units.take(unmatched), np.searchsorted(unmatched, bounds)
                    ),
                    **{
                        name: sum_per_document(column[indices], bounds)
                        for name, column in columns.items()
                    },
                }
            )

    schema = f"doc_id long, text_key long, n_units long, rare array<{splitter.kind}>"
    schema += "".join(f", {name} double" for name in value_cols)
    texts = docs.select(doc_id(), text_key(), utf8())
    partial_sums = materialize_parquet(
        texts.mapInArrow(sum_frequent_units, schema), "unit-sums"
    )
    broadcast_table.destroy()

    rare_values = (
        partial_sums.select("doc_id", "text_key", explode("rare").alias("unit"))
        .join(unit_table.where(~is_frequent).hint("merge"), "unit")
        .select("doc_id", "text_key", *value_cols)
    )
    copies = F.count("n_units")
    return (
        partial_sums.drop("rare")
        .unionByName(rare_values, allowMissingColumns=True)
        .groupBy("doc_id", "text_key")
        .agg(
            copies.alias("copies"),
            F.max("n_units").alias("n_units"),
            *[(F.sum(name) / copies).alias(name) for name in value_cols],
        )
    )


def _frequent_unit_filter(unit_table: DataFrame, limit: int) -> Column:
    """Build a predicate selecting the highest frequency buckets that fit within `limit` rows."""
    frequency_bucket = floor(8 * log2("n_all"))
    cumulative_count = 0
    for bucket, count in sorted(
        unit_table.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count > limit:
            return frequency_bucket > bucket
    return lit(True)
