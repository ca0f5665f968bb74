import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from axlewatch.llm import substring_dedup, suffix_layout
from axlewatch.llm.batches import flatten_binary_array
from axlewatch.llm.queries import repeated_passages
from axlewatch.llm.substring_dedup import remove_repeats
from axlewatch.llm.suffix_runs import decode_run, encode_run, merge_runs
from axlewatch.llm.text import text_key, utf8
from tests.llm import plain
from tests.llm.corpus import create_df, make_documents, generate_text, read_table
from tests.support import assert_same_rows, collect_records


def assert_equals_brute_force(spark, texts, min_bytes: int, **settings) -> None:
    deduplicated_rows = collect_records(
        remove_repeats(create_df(spark, make_documents(texts)), min_bytes, **settings),
        "doc_id",
    )
    actual = [
        ([tuple(span.values()) for span in row["spans"]], row["kept"])
        for row in deduplicated_rows
    ]
    assert actual == plain.remove_duplicate_substrings(texts, min_bytes)


def test_digests_match_brute_force_reference(spark, any_corpus):
    rows = read_table(any_corpus)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len((row["text"] or "").encode()),
            "n_removed": sum(end - start for start, end in spans),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(retained_bytes).hexdigest(),
        }
        for row, (spans, retained_bytes) in zip(
            rows, plain.remove_duplicate_substrings([r["text"] for r in rows], 200)
        )
    ]
    actual = repeated_passages(spark, any_corpus).toArrow()
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def test_duplicate_substring_must_reach_min_length_within_one_document(spark):
    exact_text, short_text, split_text, repeated_text = (
        generate_text(seed, 90)[:200] for seed in range(4)
    )
    texts = [
        f"<{exact_text}>",
        f"[{exact_text}]",
        f"<{short_text[1:]}>",
        f"[{short_text[1:]}]",
        f"{repeated_text}-{repeated_text}",
    ]
    texts += [split_text, split_text[:100], split_text[100:], "x" * 200, "y" * 201]
    assert_equals_brute_force(spark, texts, 200)


@pytest.mark.parametrize("min_bytes", [8, 13, 20])
def test_small_alphabet_matches_brute_force_across_many_runs_and_ranges(
    spark, monkeypatch, min_bytes
):
    monkeypatch.setattr(substring_dedup, "_RUN_SUFFIXES", 150)
    monkeypatch.setattr(suffix_layout, "_SCAN_BYTES", 101)
    monkeypatch.setattr(suffix_layout, "_HOT_SAMPLES", 4)
    rng = random.Random(min_bytes)
    alphabet = "ab" if min_bytes > 8 else "ab\x00é"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(150))) for _ in range(120)]
    assert_equals_brute_force(spark, texts, min_bytes, range_bytes=700)


def test_boilerplate_line_does_not_skew_range_partitions(spark):
    boilerplate = generate_text("line", 60)[:190]
    texts = [
        f"{generate_text(n, 8)}{boilerplate}{generate_text(f'end {n}', 8)}"
        for n in range(1500)
    ]
    assert_equals_brute_force(spark, texts, 200, range_bytes=20_000)

    df = create_df(spark, make_documents(texts)).select(text_key(), utf8())
    layout = suffix_layout.plan_layout(df, 200, 20_000)
    anchors = layout.anchors(*flatten_binary_array(pa.array(texts, pa.binary())))
    keys = [
        layout.key_of(half) for _, anchor in anchors for half in layout.split(anchor)
    ]
    partition_sizes = Counter(map(layout.part_of, keys))
    assert max(partition_sizes.values()) < 2.5 * partition_sizes.total() / len(
        partition_sizes
    )


def test_frequent_text_skips_sorting_but_its_substrings_still_match(spark):
    frequent_text = generate_text("copied", 150)
    partial_copies = [
        f"{generate_text(n, 9)}{frequent_text[40 * n :][: 195 + n]}{generate_text(-n, 9)}"
        for n in range(1, 15)
    ]
    texts = [frequent_text] * 300 + partial_copies + ["z" * 900] * 9 + ["a" + "z" * 200]
    assert_equals_brute_force(spark, texts, 200)

    df = create_df(spark, make_documents([frequent_text] * 300)).select(
        "doc_id", text_key(), utf8()
    )
    df = df.withColumnRenamed("doc_id", "owner")
    runs = substring_dedup._build_sorted_runs(
        df, suffix_layout.plan_layout(df, 200, 20_000)
    )
    assert {run["places"] for run in collect_records(runs)} == {b""}


@given(
    st.lists(
        st.lists(st.text("ab\x00", max_size=6).map(str.encode), min_size=1), max_size=9
    )
)
def test_loser_tree_merge_returns_sorted_suffixes_with_lcp_lengths(runs):
    encoded = [encode_run(sorted(run), sorted(run)) for run in runs]
    merged = [
        entry[:3] for entry in merge_runs([decode_run(run, 0) for run in encoded])
    ]
    sorted_suffixes = sorted(suffix for run in runs for suffix in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert merged == [
        (lcp, suffix, suffix[::-1]) for lcp, suffix in zip(lcp_lengths, sorted_suffixes)
    ]
