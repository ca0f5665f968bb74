"""Mix sources to target weights and shard the result with a multivariate hypergeometric tree.

Each source's documents are ordered by a seeded hash and repeated until they reach its target word
count. That stream is split into an integer number of blocks, the source's quota; a document belongs
to the block in which it starts and is never split. The `splitting_tree` partitions the quotas among
the output shards. Each shard takes a disjoint, contiguous range of each source's block permutation
and shuffles its contents locally.

The source table stays distributed, so it scales to as many sources as there are hosts in a web
crawl.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from axlewatch.llm.frames import skew_aware_join, replicate_rows, shuffle_partitions
from axlewatch.llm.splitting_tree import SplittingTree
from axlewatch.llm.text import index_array, text_or_empty, word_count, wrap_documents
from axlewatch.operators.relational import broadcast_if_small
from axlewatch.operators.running import with_running_aggregates, with_serial_id
from axlewatch.runtime import dataframe_from_rows, materialize

BLOCK_WORDS = 1024
SHARD_WORDS = 1 << 20
BAND_SOURCES = 4096
BROADCAST_SOURCES = 100_000

# NumPy's exact sampler requires fewer than a billion items. Leave headroom, because each source
# rounds its quota up.
_MAX_BLOCKS = 500_000_000

Weights = Mapping[str | None, float] | Sequence[float]
SourceJoin = Callable[[DataFrame, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class Mix:
    """A mixing plan. `placements` has one row for each time a document is sampled."""

    docs: DataFrame
    sized: DataFrame
    placements: DataFrame

    def report(self) -> DataFrame:
        """Return `doc_id`, `size`, source size and target, `taken` and `shards` per document."""
        doc_shards = self.placements.groupBy("identity", "copy").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        shards = coalesce("shards", array())
        return self.sized.join(
            doc_shards.hint("merge"), ["identity", "copy"], "left"
        ).select(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * F.size(shards)).alias("taken"),
            shards.alias("shards"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed rows with the input schema. Partitions hold whole shards, in order."""
        unique_docs = wrap_documents(self.docs).dropDuplicates(["identity"])
        return (
            unique_docs.join(self.placements.hint("merge"), "identity")
            .repartitionById(shuffle_partitions(unique_docs), col("shard").cast("int"))
            .sortWithinPartitions("shard", "position", "identity")
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 42,
    broadcast_sources: int = BROADCAST_SOURCES,
) -> Mix:
    """Allocate `volume` times the word count of `docs` across `source` values by weight.

    `weights` is either a mapping from source to weight (0 if missing) or a sequence cycled over the
    sources in code point order. Null counts as a source and sorts last. Documents are sampled at
    most `max_epochs` times, and never if they have no words. A source deviates from its target by
    at most half its longest document. The result is deterministic for the same rows and seed. The
    source table is broadcast up to `broadcast_sources` rows and uses a skew-aware join above that;
    this does not affect the result.
    """
    size = word_count(text_or_empty("row.text")).alias("size")
    source = _null_safe_source_key(col("row.source"))
    doc_counts = materialize(
        wrap_documents(docs).groupBy("identity", source, size).count()
    )
    sources = materialize(_weighted_sources(doc_counts, weights))
    cap = max_epochs * col("source_size")
    total_cap = F.sum(when(col("weight") > 0, cap))
    totals = sources.agg(
        count("*"), F.sum("n_rows"), F.sum("source_size"), total_cap
    ).first()
    n_sources, n_docs, n_words, usable_words = (total or 0 for total in totals)

    def join_sources(df: DataFrame, source_df: DataFrame, join_key: str) -> DataFrame:
        if n_sources <= broadcast_sources:
            return df.join(broadcast(source_df), join_key, "left").drop("n_rows")
        return skew_aware_join(df, source_df, join_key, n_docs).drop("n_rows")

    mixed_words = min(volume * n_words, usable_words)
    block_words = max(block_words, mixed_words / _MAX_BLOCKS)
    sources = (
        sources.withColumn(
            "target", capped_share(sources, volume * n_words, col("weight"), cap)
        )
        .withColumn("quota", ceil(col("target") / block_words))
        .withColumn("source_rows", col("n_rows"))
    )
    sized = join_sources(replicate_rows(doc_counts, "count"), sources, "source")
    blocks = _assign_blocks_to_shards(
        sources, max(1, math.ceil(mixed_words / shard_words)), seed
    )
    position = xxhash64(lit(seed), "identity", "copy", "epoch").alias("position")
    sampled = _assign_documents_to_blocks(sized, seed, join_sources)
    placements = sampled.join(blocks.hint("merge"), ["source_no", "block"])
    return Mix(docs, sized, placements.select("identity", "copy", "shard", position))


def capped_share(df: DataFrame, total: float, weight: Column, cap: Column) -> Column:
    """Allocate `total` across rows by weight, redistributing any excess over a row's cap.

    Uses water-filling: each share is a common level times the row's weight, up to its cap. Each
    iteration raises the level to absorb the excess from capped rows, until no more rows are capped.
    """
    level, weighted_df = 0.0, df.where(weight > 0)
    while True:
        is_capped = cap <= level * weight
        # Sum as decimals so that the result does not depend on row order.
        uncapped_sum = F.sum(when(~is_capped, weight.cast("decimal(38, 18)")))
        capped_total, uncapped_weight = weighted_df.agg(
            F.sum(when(is_capped, cap)), uncapped_sum
        ).first()
        next_level = (
            (total - (capped_total or 0)) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return when(weight > 0, least(cap, level * weight)).otherwise(0.0)
        level = next_level


def _null_safe_source_key(name: Column) -> Column:
    """Wrap the source name in a struct so that null join keys match each other."""
    return struct(name.cast("string").alias("name")).alias("source")


def _weighted_sources(doc_counts: DataFrame, weights: Weights) -> DataFrame:
    """Return each `source` with its rank (`source_no`), `n_rows`, `source_size` and `weight`."""
    totals = doc_counts.groupBy("source").agg(
        F.sum("count").alias("n_rows"),
        F.sum(col("size") * col("count")).alias("source_size"),
    )
    totals = totals.withColumn("nameless", isnull("source.name"))
    ranked = with_serial_id(totals, ["nameless", "source"], 0).withColumnRenamed(
        "id", "source_no"
    )
    if not isinstance(weights, Mapping):
        weight_idx = (col("source_no") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", get(lit(list(map(float, weights))), weight_idx)
        )
    schema = StructType.fromDDL("name string, weight double")
    records = [
        {"name": name, "weight": float(weight)} for name, weight in weights.items()
    ]
    weights_df = dataframe_from_rows(doc_counts.sparkSession, schema, records)
    weights_df = broadcast_if_small(
        weights_df.select(_null_safe_source_key(col("name")), "weight"), len(weights)
    )
    return ranked.join(weights_df, "source", "left").fillna({"weight": 0.0})


def _assign_blocks_to_shards(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign each (`source_no`, `block`) a `shard`, parallelized by band and shard range."""
    sorted_quotas = sort_array(collect_list(struct("source_no", "quota")))
    bands = sources.groupBy(expr(f"source_no DIV {BAND_SOURCES} AS band")).agg(
        sorted_quotas["quota"].alias("quotas"), F.sum("quota").alias("total")
    )
    totals = [total for _, total in sorted(bands.select("band", "total").collect())]
    n_tasks = shuffle_partitions(sources)
    # Allocate tasks in proportion to each band's block count, so a hot source spans many tasks.
    n_splits = least(ceil(col("total") * n_tasks / max(sum(totals), 1)), lit(n_shards))
    tree = SplittingTree(np.array(totals, np.int64), n_shards, seed)
    return (
        bands.select(
            "band",
            "quotas",
            n_splits.alias("runs"),
            explode(index_array(n_splits)).alias("run"),
        )
        .repartitionById(
            max(1, min(n_tasks, n_shards * len(totals))),
            (col("band") + col("run")).cast("int"),
        )
        .mapInArrow(
            partial(_generate_block_assignments, tree),
            "shard long, source_no long, block long",
        )
    )


def _generate_block_assignments(
    tree: SplittingTree, work: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in work:
        for quotas, row in zip(
            batch["quotas"], batch.drop_columns("quotas").to_pylist()
        ):
            band = row["band"]
            n_splits = row["runs"]
            split = row["run"]
            shard_range = range(
                tree.shards * split // n_splits, tree.shards * (split + 1) // n_splits
            )
            for shard, source, block in tree.blocks(
                (band, quotas.values.to_numpy()), shard_range
            ):
                columns = [
                    np.full(len(block), shard),
                    band * BAND_SOURCES + source,
                    block,
                ]
                yield pa.record_batch(columns, ["shard", "source_no", "block"])


def _assign_documents_to_blocks(
    sized: DataFrame, seed: int, join_sources: SourceJoin
) -> DataFrame:
    """Return one row for each `epoch` in which a document is sampled, with its `block`.

    The final, partial epoch takes documents in order while they fit, then the one remaining
    document that comes closest to filling the gap.
    """
    rank = xxhash64(lit(seed), "identity", "copy").alias("rank")
    source_cols = "source_no", "source_rows", "source_size", "target", "quota"
    ordered = with_running_aggregates(
        sized.where("size > 0 AND quota > 0").select(
            "identity", "copy", "size", *source_cols, rank
        ),
        ["source_no"],
        ["rank", "identity", "copy"],
        sums=["size"],
    )
    size = col("size")
    offset = col("size_before")
    source_size = col("source_size")
    full_epochs = floor(col("target") / source_size)
    remaining_words = col("target") - full_epochs * source_size - offset
    ordered = materialize(ordered.withColumn("room", remaining_words))
    fits = size <= col("room")

    group_cols = "source_no", col("source_rows").alias("n_rows")
    gaps = ordered.where(~fits & (col("room") > 0)).select(
        *group_cols, col("room").alias("gap")
    )
    best_fits = (
        join_sources(ordered.where(~fits), gaps, "source_no")
        .where(size < 2 * col("gap"))
        .groupBy(*group_cols)
        .agg(min_by(offset, struct(F.abs(size - col("gap")), offset)).alias("closer"))
    )
    epochs = full_epochs + (fits | offset.eqNullSafe(col("closer"))).cast("long")
    block = floor((col("epoch") * source_size + offset) / col("target") * col("quota"))
    return (
        join_sources(ordered, best_fits, "source_no")
        .withColumn("epoch", explode(index_array(epochs)))
        .withColumn("block", least(block, col("quota") - 1))
    )
