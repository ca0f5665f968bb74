from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from axlewatch.llm.mixing import BROADCAST_SOURCES, capped_share, plan_mix
from axlewatch.llm.queries import source_mix
from axlewatch.llm.splitting_tree import SplittingTree
from tests.llm.corpus import (
    make_document,
    create_df,
    generate_text,
    read_table,
    split_words,
)
from tests.support import collect_records


def compute_reference_targets(sizes: dict) -> dict:
    """Compute source targets by bisecting a scale factor until capped shares total 1.5x the corpus."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    low, high = 0, 2 * sum(sizes.values())
    for _ in range(100):
        scale = (low + high) / 2
        shares = {
            s: min(2 * sizes[s], scale * (5, 2, 1)[n % 3])
            for n, s in enumerate(sources)
        }
        is_below_target = sum(shares.values()) < 1.5 * sum(sizes.values())
        low, high = (scale, high) if is_below_target else (low, scale)
    return shares


def test_sampled_size_is_close_to_target_for_each_source(spark, any_corpus):
    docs = [
        (r["doc_id"], len(split_words(r["text"])), r["source"])
        for r in read_table(any_corpus)
    ]
    sizes = Counter()
    for _, size, source in docs:
        sizes[source] += size
    targets = compute_reference_targets(sizes)

    report = collect_records(source_mix(spark, any_corpus))
    actual = Counter(
        (r["doc_id"], r["size"], r["source_size"], round(r["target"], 3))
        for r in report
    )
    assert actual == Counter(
        (doc_id, size, sizes[s], round(targets[s], 3)) for doc_id, size, s in docs
    )
    by_source = defaultdict(list)
    for row in report:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        by_source[row["source_size"], row["target"]].append(row)
    for (_, target), rows in by_source.items():
        assert (
            abs(sum(r["taken"] for r in rows) - target)
            <= max(r["size"] for r in rows) / 2
        )


def test_mix_is_deterministic_with_balanced_shards_of_whole_documents(spark):
    sources = ["hot", "hot", "hot", "rare", None, "unwanted"]
    rows = [
        make_document(n, generate_text(n, 5 + n % 11), source=sources[n % 6])
        for n in range(3000)
    ]
    settings = {"volume": 0.9, "max_epochs": 3, "block_words": 20, "shard_words": 4000}
    weights = {"hot": 1, "rare": 1, None: 1}
    mix, repartitioned_mix = (
        plan_mix(create_df(spark, rows, partitions=n), weights, **settings)
        for n in (2, 7)
    )
    report = collect_records(mix.report(), "doc_id")
    assert report == collect_records(repartitioned_mix.report(), "doc_id")

    word_counts = Counter()
    for row, plan in zip(rows, report):
        word_counts.update(
            Counter((shard, row["source"]) for shard in plan["shards"] * plan["size"])
        )
    assert {source for _, source in word_counts} == set(weights)
    expected_count = pytest.approx(word_counts.total() / len(word_counts), rel=0.3)
    assert all(count == expected_count for count in word_counts.values())

    sampled_rows = collect_records(mix.documents())
    assert all(row == rows[row["doc_id"]] for row in sampled_rows)
    planned_counts = Counter({plan["doc_id"]: len(plan["shards"]) for plan in report})
    assert Counter(row["doc_id"] for row in sampled_rows) == planned_counts
    source_changes = sum(
        prev["source"] != curr["source"]
        for prev, curr in zip(sampled_rows, sampled_rows[1:])
    )
    assert source_changes > 0.6 * len(sampled_rows)


def test_mix_is_unchanged_when_sources_exceed_broadcast_threshold(spark):
    sources = [f"host-{n}" for n in range(BROADCAST_SOURCES + 1)] + [
        "hot",
        None,
    ] * 30_000
    rows = [
        make_document(n, "word " * (1 + n % 5), source=source)
        for n, source in enumerate(sources)
    ]
    docs = create_df(spark, rows)
    settings = {"volume": 1.5, "block_words": 16, "shard_words": 50_000}
    join_report, broadcast_report = (
        collect_records(
            plan_mix(docs, (5, 2, 1), broadcast_sources=limit, **settings).report(),
            "doc_id",
        )
        for limit in (BROADCAST_SOURCES, len(sources))
    )
    assert join_report == broadcast_report

    sizes, sampled_sizes = Counter(), Counter()
    for source, plan in zip(sources, join_report, strict=True):
        sizes[source] += plan["size"]
        sampled_sizes[source] += plan["taken"]
    targets = compute_reference_targets(sizes)
    assert np.allclose(
        [plan["target"] for plan in join_report],
        [targets[source] for source in sources],
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 2.5 for source, target in targets.items()
    )


@pytest.mark.parametrize(
    ("weights", "caps", "expected"),
    [([8, 1, 1, 0], [10, 20, 500, 9], [10, 20, 70, 0]), ([1, 1], [0, 30], [0, 30])],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(
    spark, weights, caps, expected
):
    df = spark.createDataFrame(list(zip(weights, caps)), "weight long, cap long")
    share = capped_share(df, 100, col("weight"), col("cap"))
    assert [row[0] for row in df.select(share).collect()] == expected


def compute_shard_draws(
    quotas: list[int], num_bands: int, num_shards: int, shard: int, seed: int
) -> np.ndarray:
    """Return each source's first draw index and draw count, as computed by one shard's tasks."""
    band_quotas = np.array_split(quotas, num_bands)
    tree = SplittingTree(
        np.array([band.sum() for band in band_quotas]), num_shards, seed
    )
    draws_by_band = [np.zeros((2, len(band)), int) for band in band_quotas]
    for band in enumerate(band_quotas):
        for _, (sources, *draws) in tree.draws(band, range(shard, shard + 1)):
            draws_by_band[band[0]][:, sources] = draws
    return np.hstack(draws_by_band)


QUOTAS = st.lists(st.integers(0, 500), min_size=1, max_size=6)


@given(QUOTAS, st.integers(1, 3), st.integers(1, 20))
def test_shard_ranges_are_balanced_disjoint_and_cover_quotas(
    quotas, num_bands, num_shards
):
    cumulative_counts = np.zeros(len(quotas), int)
    for shard in range(num_shards):
        starts, counts = compute_shard_draws(
            quotas, num_bands, num_shards, shard, seed=1
        )
        assert (starts == cumulative_counts)[counts > 0].all() and abs(
            counts.sum() - sum(quotas) / num_shards
        ) < 1
        cumulative_counts += counts
    assert cumulative_counts.tolist() == quotas


@given(QUOTAS, st.integers(0, 9))
def test_assigns_each_block_to_one_shard_regardless_of_task_split(quotas, split_index):
    tree = SplittingTree(np.array([sum(quotas)]), 9, seed=1)
    band = (0, np.array(quotas))

    def get_assignments(shard_range: range) -> list[tuple]:
        shard_blocks = tree.blocks(band, shard_range)
        return [
            (*block, shard) for shard, *blocks in shard_blocks for block in zip(*blocks)
        ]

    assert get_assignments(range(split_index)) + get_assignments(
        range(split_index, 9)
    ) == get_assignments(range(9))
    expected_blocks = [
        (source, block) for source, n in enumerate(quotas) for block in range(n)
    ]
    assert sorted(entry[:2] for entry in get_assignments(range(9))) == expected_blocks


@pytest.mark.parametrize("bands", [1, 2])
def test_shard_counts_match_hypergeometric_mean_and_variance(bands):
    counts = [
        compute_shard_draws([300, 200, 500], bands, 5, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(60, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)
