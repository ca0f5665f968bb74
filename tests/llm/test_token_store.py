import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from axlewatch.llm import dac, tokenizer
from axlewatch.llm.queries import VOCABULARY, stored_token_ids
from axlewatch.llm.token_store import TokenStore
from axlewatch.llm.tokenizer import PieceEncoder, TextEncoder, vocabulary_file
from tests.llm.corpus import create_df, make_documents, generate_text, read_table
from tests.support import collect_records, collect_tuples


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_file(VOCABULARY)))


def encode_token_ids(reference_tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def make_code_reader(
    encoded: bytes, read_sizes: list[int] | None = None
) -> dac.CodeReader:
    def read_at(size: int, offset: int) -> bytes:
        if read_sizes is not None:
            read_sizes.append(size)
        return encoded[offset : offset + size]

    return dac.CodeReader(read_at)


def test_store_round_trips_all_documents_in_order(spark, any_corpus, library):
    encoded = [
        (row["doc_id"], encode_token_ids(library, row["text"]))
        for row in read_table(any_corpus)
    ]
    actual = collect_records(stored_token_ids(spark, any_corpus), "start")
    assert Counter(
        (row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in actual
    ) == Counter(
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))) for doc_id, ids in encoded
    )
    offsets = [0, *accumulate(row["n_tokens"] for row in actual)]
    assert [row["start"] for row in actual] == offsets[:-1]
    sort_keys = [(row["doc_id"] is not None, row["doc_id"]) for row in actual]
    assert sort_keys == sorted(sort_keys)


def test_piece_encoder_matches_full_text_tokenization(library):
    piece_encoder = PieceEncoder.for_vocabulary(library.to_str())
    fragments = [*" \n\ta's7.,|é\xa0\u2003", " ", "the", "'s", "<|endoftext|>"]
    text_strategy = st.lists(st.sampled_from(fragments) | st.text(max_size=2)).map(
        "".join
    )

    @settings(max_examples=300, deadline=None)
    @given(st.lists(text_strategy, min_size=1, max_size=4))
    def assert_matches_reference(batch):
        ids, offsets = piece_encoder.encode(library, pa.array(batch, pa.binary()))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [encode_token_ids(library, text)[:-1] for text in batch]

    assert_matches_reference()


def test_supports_random_access_after_write_retries(spark, tmp_path, monkeypatch):
    class FailOnceEncoder(TextEncoder):
        def encode(self, batches):
            for block in super().encode(batches):
                yield block
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("a failure made up for the test")

    monkeypatch.setattr(tokenizer, "_BLOCK_BYTES", 2000)
    vocab_path = vocabulary_file("word_bpe_49k.json")
    texts = [generate_text(n, 10 * n) for n in range(30)]
    reference_tokenizer = Tokenizer.from_file(str(vocab_path))
    expected = [encode_token_ids(reference_tokenizer, text) for text in texts]
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(
        create_df(spark, make_documents(texts)), FailOnceEncoder(spark, vocab_path, 2)
    )

    assert len(list(Path(store.folder, "ids").iterdir())) > store.manifest().count() > 4
    assert [row["ids"] for row in collect_records(store.read(), "start")] == expected
    token_stream = [token for ids in expected for token in ids]
    positions_df = spark.range(-37, len(token_stream) + 99, 37).toDF("position")
    assert (
        collect_tuples(store.tokens_at(positions_df))
        == list(enumerate(token_stream))[::37]
    )
    with pytest.raises(FileExistsError):
        store.write(create_df(spark, []), TextEncoder(spark, vocab_path, 2))


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1)),
    st.integers(1, 40),
    st.data(),
)
def test_dac_decodes_arbitrary_slices(values, repeats, data):
    values = values * repeats
    reader = make_code_reader(dac.encode(np.array(values, np.uint32)))
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert reader.read(0, len(reader)).tolist() == values
    assert reader.read(start, stop).tolist() == values[start:stop]


def test_dac_is_compact_and_point_lookup_reads_few_bytes():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 300_000), 60_000)
    encoded, read_sizes = dac.encode(values), []
    position = int(np.flatnonzero(values == 60_000)[-1])
    assert make_code_reader(encoded, read_sizes)[position] == 60_000
    assert sum(read_sizes) < 600 and len(encoded) < 1.1 * len(values)
    with pytest.raises(IndexError):
        make_code_reader(encoded)[len(values)]
