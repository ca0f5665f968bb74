import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from axlewatch.llm import tokenizer as encoding
from axlewatch.llm.packing import (
    optimal_bucket_boundaries,
    build_padded_batches,
    pack_by_length,
)
from axlewatch.llm.queries import (
    VOCABULARY,
    length_bucket_batches,
    text_encoder,
    token_batches,
)
from axlewatch.llm.tokenizer import vocabulary_file
from tests.llm.corpus import create_df, make_documents, generate_text, read_table
from tests.support import collect_records, collect_tuples

DOCUMENT_LENGTH = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
HISTOGRAMS = st.dictionaries(
    st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9
)


def assert_full_batches(chunks: list[dict], batch_tokens: int) -> None:
    batches = defaultdict(list)
    for chunk in chunks:
        assert 0 < chunk["n_tokens"] == chunk["bucket_length"] - chunk["padding"]
        assert chunk["padding"] >= 0
        batches[chunk["batch_id"], chunk["bucket_length"]].append(chunk["slot"])
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for (_, length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * length <= batch_tokens
        )
        partial_batch_counts[length] += len(slots) < batch_tokens // length
    assert all(count <= 1 for count in partial_batch_counts.values())


@given(HISTOGRAMS, st.integers(1, 5))
def test_bucket_boundaries_minimize_padding(histogram, max_buckets):
    def compute_padded_size(boundaries) -> int:
        return sum(
            n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
        )

    lengths, counts = np.array(sorted(histogram.items())).T
    actual = optimal_bucket_boundaries(lengths, counts, max_buckets)
    candidates = [
        (*subset, lengths[-1])
        for n in range(max_buckets)
        for subset in combinations(lengths, n)
    ]
    assert len(actual) <= max_buckets and compute_padded_size(actual) == min(
        map(compute_padded_size, candidates)
    )


def test_packing_preserves_token_counts(spark, any_corpus):
    tokenizer = Tokenizer.from_file(str(vocabulary_file(VOCABULARY)))
    expected, actual = Counter(), Counter()
    for row in read_table(any_corpus):
        expected[row["doc_id"]] += len(tokenizer.encode(row["text"] or "")) + 1
    chunks = collect_records(length_bucket_batches(spark, any_corpus))
    for chunk in chunks:
        actual[chunk["doc_id"]] += chunk["n_tokens"]
    assert actual == expected
    assert_full_batches(chunks, 65_536)


def test_handles_oversized_duplicate_and_invalid_lengths_regardless_of_partitioning(
    spark,
):
    lengths = [(0, 25), (0, 25), (1, None), (2, 0), (3, -4), (None, 10)]
    lengths += [(n, 3) for n in range(10, 200)]
    rows = [dict(zip(DOCUMENT_LENGTH.names, row)) for row in lengths]
    chunks, repartitioned_chunks = (
        collect_records(
            pack_by_length(create_df(spark, rows, DOCUMENT_LENGTH, n), 10, 2, 30),
            "batch_id",
            "slot",
        )
        for n in (1, 7)
    )
    assert chunks == repartitioned_chunks
    assert_full_batches(chunks, 30)
    assert {chunk["bucket_length"] for chunk in chunks} == {3, 10}
    assert {chunk["doc_id"] for chunk in chunks} == {0, None, *range(10, 200)}
    long_doc_chunks = sorted(
        (c["copy"], c["token_start"], c["n_tokens"]) for c in chunks if c["doc_id"] == 0
    )
    assert long_doc_chunks == [
        (copy, *chunk) for copy in (0, 1) for chunk in ((0, 10), (10, 10), (20, 5))
    ]


def test_batches_contain_all_chunks_padded_to_bucket_length(spark):
    rows = [
        (1, [1, 2, 3, 4, 5, 6]),
        (None, [7, 8, 9]),
        (2, [10, 11]),
        (2, [10, 11]),
        (3, [12]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<long>")
    chunks_df = pack_by_length(
        encoded_df.selectExpr("doc_id", "size(ids) AS n_tokens"), 4, 2, 8
    )
    batches = [
        sorted(zip(rows, sizes))
        for _, rows, sizes in collect_tuples(
            build_padded_batches(chunks_df, encoded_df)
        )
    ]
    assert batches == [
        [([5, 6], 2), ([10, 11], 2), ([10, 11], 2), ([12, 0], 1)],
        [([1, 2, 3, 4], 4), ([7, 8, 9, 0], 3)],
    ]


def test_count_tokens_has_bounded_peak_memory(spark, monkeypatch):
    docs = create_df(spark, [])
    monkeypatch.setattr(type(docs), "mapInArrow", lambda _, function, schema: function)
    count_tokens = text_encoder(spark).count_tokens(docs)
    texts = ["", *(generate_text(n, 500) for n in range(20))]
    batch = pa.record_batch(
        {"doc_id": range(2100), "text": pa.array(texts * 100, pa.binary())}
    )
    tracemalloc.start()
    try:
        token_counts = pa.Table.from_batches(count_tokens([batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    tokenizer = Tokenizer.from_file(str(vocabulary_file(VOCABULARY)))
    assert (
        token_counts["n_tokens"].to_pylist()
        == [len(tokenizer.encode(t)) + 1 for t in texts] * 100
    )
    assert peak_bytes < 3 * batch.nbytes


def test_tokenizer_input_batch_size_is_bounded(spark, monkeypatch):
    original_fn = encoding._gathered

    def check_batch_size(batch):
        assert batch.nbytes < 3 << 20
        return batch

    monkeypatch.setattr(
        encoding,
        "_gathered",
        lambda batches: original_fn(map(check_batch_size, batches)),
    )
    docs = create_df(
        spark, make_documents([generate_text(0, 2000)] * 500), partitions=1
    )
    assert token_batches(docs).select("doc_id").distinct().count() == 500
