"""Text tokenization using a Hugging Face `tokenizers` vocabulary file."""

import json
import os
import string
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from axlewatch.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    flatten_list_array,
    list_array,
    sum_per_document,
    split_text_batches,
)
from axlewatch.llm.text import doc_id, utf8

_BLOCK_BYTES = 12 << 20
_SLICE_BYTES = 1 << 18
_PIECES_PER_CALL = 500
_AT_SPACE, _AT_PUNCTUATION = 1, 2


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder` (default: the TOKENIZER_DIR environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class TextEncoder:
    """Encodes full texts without adding special tokens, then appends `end_id` to each.

    The vocabulary file is read on the driver and broadcast, so executors do not need access to it.
    """

    def __init__(self, spark: SparkSession, file: str | Path, end_id: int):
        tokenizer_json = Path(file).read_text(encoding="utf-8")
        self.end_id = end_id
        self._shipped = spark.sparkContext.broadcast(tokenizer_json)
        self._by_piece = PieceEncoder.for_vocabulary(tokenizer_json)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize `text` inside a Spark task, yielding (batch, token ids, document offsets)."""
        encode = self._by_piece.encode if self._by_piece else _encode_full_texts
        for tokenizer, batch in self._blocks(batches):
            ids, offsets = encode(tokenizer, batch["text"])
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )

    def count_tokens(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `n_tokens` per document, counting the end-of-document token."""
        count_ids = (
            self._by_piece.count_ids if self._by_piece else _count_full_text_tokens
        )

        def count_per_doc(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tokenizer, batch in self._blocks(batches):
                n_tokens = count_ids(tokenizer, batch["text"]) + 1
                yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": n_tokens})

        return docs.select(doc_id(), utf8()).mapInArrow(
            count_per_doc, "doc_id long, n_tokens long"
        )

    def _blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[Tokenizer, pa.RecordBatch]]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = None
        for batch in _gathered(batches):
            tokenizer = tokenizer or Tokenizer.from_str(self._shipped.value)
            yield tokenizer, batch
            pa.default_memory_pool().release_unused()


class PieceEncoder(NamedTuple):
    """Splits texts into pieces and encodes each distinct piece once, for a severalfold speedup.

    The pre-tokenizer regex of a byte-level BPE always ends a match where whitespace follows a
    visible character and where punctuation follows a letter. Texts can be split, and pieces
    concatenated, at these boundaries without changing the token ids. `token_bytes` maps each token
    id to its length in bytes. `after` and `before` map byte values to bit flags; a boundary lies
    between two bytes if the first one's `after` flags overlap the second one's `before` flags.
    """

    token_bytes: np.ndarray
    after: bytes
    before: bytes

    @classmethod
    def for_vocabulary(cls, tokenizer_json: str) -> Self | None:
        """Return an encoder for a plain byte-level BPE (no bytes added or dropped), else None."""
        config = json.loads(tokenizer_json)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        if not (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(map(config.get, ("normalizer", "truncation", "padding")))
            and model.get("type") == "BPE"
            and not any(map(model.get, unsupported_options))
            and model["vocab"].keys() >= set(ByteLevel.alphabet())
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
            )
        ):
            return None
        sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
        sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
        token_bytes = np.array(
            [sizes.get(n, 0) for n in range(max(sizes) + 1)], np.uint16
        )

        after, before = np.zeros((2, 256), np.uint8)
        after[0x21:0x7F] = before[list(string.whitespace.encode())] = _AT_SPACE
        after[list(string.ascii_letters.encode())] |= _AT_PUNCTUATION
        before[list(string.punctuation.encode())] = _AT_PUNCTUATION
        # Added tokens are matched before the pre-tokenizer regex runs and must not be split.
        before[list("".join(token["content"] for token in added_tokens).encode())] = 0
        return cls(token_bytes, after.tobytes(), before.tobytes())

    def encode(
        self, tokenizer: Tokenizer, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        encodings, piece_indices, doc_offsets = self._spell(tokenizer, texts)
        ids, piece_offsets = flatten_list_array(encodings.take(piece_indices))
        return ids, piece_offsets[doc_offsets]

    def count_ids(self, tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
        """Count the tokens `encode` would produce per text, without materializing all the ids."""
        encodings, piece_indices, doc_offsets = self._spell(tokenizer, texts)
        lengths = encodings.value_lengths().take(piece_indices).to_numpy()
        return sum_per_document(lengths, doc_offsets, lengths.dtype).astype(np.int64)

    def _spell(
        self, tokenizer: Tokenizer, texts: pa.Array
    ) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return (token ids per distinct piece, dictionary index per piece, document offsets)."""
        pieces, counts = zip(*map(self._split, _slices(texts)))
        pieces = pc.dictionary_encode(pa.chunked_array(pieces)).combine_chunks()
        pa.default_memory_pool().release_unused()
        encodings = [
            self._ids_of(tokenizer, chunk) for chunk in _slices(pieces.dictionary)
        ]
        return (
            pa.concat_arrays(encodings),
            pieces.indices,
            lengths_to_offsets(np.concatenate(counts)),
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces, returning all pieces and the piece count per text."""
        data, offsets = flatten_binary_array(texts)
        is_boundary = self._cuts(data)
        is_boundary[offsets] = True
        split_points = np.flatnonzero(is_boundary)
        return binary_array(data, split_points), np.diff(
            np.searchsorted(split_points, offsets)
        )

    def _ids_of(self, tokenizer: Tokenizer, pieces: pa.Array) -> pa.Array:
        """Tokenize pieces in concatenated runs, which is faster than one call per piece."""
        data, offsets = flatten_binary_array(pieces)
        is_run_boundary = ~self._cuts(data)[offsets]
        is_run_boundary[::_PIECES_PER_CALL] = True
        runs = (
            binary_array(data, offsets[is_run_boundary]).cast(pa.string()).to_pylist()
        )
        encodings = (
            tokenizer.encode_batch_fast([run], add_special_tokens=False) for run in runs
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encodings), np.uint32
        )
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        after = np.frombuffer(raw.translate(self.after), np.uint8)
        before = np.frombuffer(raw.translate(self.before), np.uint8)
        boundary_flags = np.zeros(len(data) + 1, np.uint8)
        boundary_flags[1:-1] = after[:-1] & before[1:]
        # A two-byte UTF-8 character can only be whitespace if its lead byte is 0xC2.
        boundary_flags[2:-1] |= ((data[:-2] > 0xC2) & (data[:-2] < 0xE0)) & before[2:]
        return boundary_flags > 0


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to at least `_BLOCK_BYTES` each, except possibly the last.

    Larger batches contain more duplicate pieces, which only need to be encoded once.
    """
    buffer, buffered_bytes = [], 0
    for batch in split_text_batches(batches, _BLOCK_BYTES // 8):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        combined, buffer = pa.concat_batches(buffer), []
        yield combined


def _slices(texts: pa.Array) -> list[pa.Array]:
    """Slice `texts` to limit memory use, as boundary detection needs many times the input size."""
    batches = split_text_batches([pa.record_batch({"text": texts})], _SLICE_BYTES)
    return [batch["text"] for batch in batches] or [texts]


def _count_full_text_tokens(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [np.diff(_encode_full_texts(tokenizer, chunk)[1]) for chunk in _slices(texts)]
    )


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encodings = [
        np.array(
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids, np.uint32
        )
        for text in texts.cast(pa.string())
    ]
    return np.concatenate(encodings), lengths_to_offsets(list(map(len, encodings)))
