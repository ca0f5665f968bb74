"""Token id storage using directly addressable codes (DAC) for random access to any token.

A store is a directory. `ids/` holds the data files, and the Parquet table `manifest/` lists them in
order, each with the corpus offset of its first token. A file consists of `MAGIC`, the document
count, one `_DOCUMENT_DTYPE` record per document, and the encoded token ids (see `dac`).

Each task attempt writes uniquely named files, and the manifest, which Spark commits last, lists
only the files from successful attempts. Executor loss can therefore leave orphaned files, but
cannot corrupt the store.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, sequence, spark_partition_id

from axlewatch.llm import dac
from axlewatch.llm.batches import binary_array, list_array
from axlewatch.llm.frames import shuffle_partitions
from axlewatch.llm.text import doc_id, text_key, utf8
from axlewatch.llm.tokenizer import TextEncoder
from axlewatch.operators.running import with_running_aggregates
from axlewatch.paths import to_uri, path_exists
from axlewatch.runtime import materialize

MAGIC = b"AXDAC\x00\x00\x01"

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("end", "<u4")])
_MANIFEST_SCHEMA = (
    "part int, number int, file string, n_docs long, n_tokens long, n_bytes long"
)
_TOKEN_BATCH_SIZE = 1 << 18


class TokenStore:
    """A token store rooted at `folder`, which must be accessible to both Spark and PyArrow."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files_uri = to_uri(spark, f"{folder}/ids").replace("s3a://", "s3://", 1)

    def write(self, docs: DataFrame, encoder: TextEncoder) -> None:
        """Tokenize all documents into a new directory, sorted by ascending id, then text hash.

        An empty text is encoded as just the end-of-document token.
        """
        if path_exists(self.spark, self.folder):
            raise FileExistsError(self.folder)
        files = materialize(
            docs.select(doc_id(), text_key(), utf8())
            .repartitionByRange("doc_id", "text_key")
            .sortWithinPartitions("doc_id", "text_key")
            .withColumn("part", spark_partition_id())
            .mapInArrow(
                partial(_write_files, self._files_uri, encoder), _MANIFEST_SCHEMA
            )
        )
        file_offsets = with_running_aggregates(
            files, [], ["part", "number"], sums=["n_tokens"]
        )
        manifest = file_offsets.select(
            *files.columns, col("n_tokens_before").alias("start")
        )
        manifest.write.parquet(f"{self.folder}/manifest")

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
            f"{self.folder}/manifest"
        )

    def read(self, as_bytes: bool = False) -> DataFrame:
        """Return one row per document with `doc_id`, `start` (its corpus token offset) and `ids`.

        If `as_bytes` is set, `ids` holds packed little-endian uint32 values instead of an array.
        """
        files = self.manifest()
        return files.repartition(shuffle_partitions(files), "start").mapInArrow(
            partial(_read_files, self._files_uri, as_bytes),
            f"doc_id long, start long, ids {'binary' if as_bytes else 'array<long>'}",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the `token_id` at each distinct, in-range `position` using random access."""
        end = col("start") + col("n_tokens")
        pages = sequence(
            *[floor(pos / _TOKEN_BATCH_SIZE) for pos in (col("start"), end - 1)]
        )
        position = col("position").cast("long")
        return (
            positions.select(
                position, floor(position / _TOKEN_BATCH_SIZE).alias("page")
            )
            .distinct()
            .join(
                self.manifest().withColumn("page", explode(pages)).hint("merge"), "page"
            )
            .where((position >= col("start")) & (position < end))
            .groupBy("file", "start")
            .applyInArrow(
                _make_token_lookup(self._files_uri), "position long, token_id long"
            )
        )


@contextmanager
def open_ids(uri: str) -> Iterator[tuple[np.ndarray, dac.CodeReader]]:
    """Open a token file and yield its document records and a token id reader.

    Does not require Spark, so it can be used directly in a training loop.
    """
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{uri} is not a file of token ids")
        n_docs = int.from_bytes(file.read(8), "little")
        documents = np.frombuffer(
            file.read(n_docs * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE, n_docs
        )
        yield documents, dac.CodeReader(file.read_at, file.tell())


def _write_files(
    uri: str, encoder: TextEncoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    file_system.create_dir(folder)
    for file_index, (batch, ids, offsets) in enumerate(encoder.encode(batches)):
        documents = np.empty(len(batch), _DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0)
        documents["id_is_null"] = batch["doc_id"].is_null()
        documents["end"] = offsets[1:]
        file_name = (
            f"{batch['part'][0].as_py():06d}-{file_index:04d}-{uuid.uuid4().hex}.dac"
        )
        with file_system.open_output_stream(f"{folder}/{file_name}") as file:
            file.write(MAGIC + len(batch).to_bytes(8, "little") + documents.tobytes())
            file.write(dac.encode(ids))
            file_size = file.tell()
        yield pa.record_batch(
            {
                "part": batch["part"][:1],
                "number": pa.array([file_index], pa.int32()),
                "file": [file_name],
                "n_docs": [len(batch)],
                "n_tokens": [len(ids)],
                "n_bytes": [file_size],
            }
        )


def _read_files(
    uri: str, as_bytes: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        with open_ids(f"{uri}/{manifest_entry['file']}") as (documents, reader):
            doc_ids = pa.array(
                documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
            )
            offsets = np.insert(documents["end"].astype(np.int64), 0, 0)
            split_points = (
                np.flatnonzero(np.diff(offsets[:-1] // _TOKEN_BATCH_SIZE)) + 1
            )
            for first, end in pairwise([0, *split_points, len(documents)]):
                ids = reader.read(int(offsets[first]), int(offsets[end]))
                relative_offsets = offsets[first : end + 1] - offsets[first]
                if as_bytes:
                    ids_column = binary_array(
                        ids.astype("<u4", copy=False), 4 * relative_offsets
                    )
                else:
                    ids_column = list_array(ids.astype(np.int64), relative_offsets)
                starts = manifest_entry["start"] + offsets[first:end]
                yield pa.record_batch(
                    {"doc_id": doc_ids[first:end], "start": starts, "ids": ids_column}
                )


def _make_token_lookup(uri: str):
    def lookup_tokens(
        group_key: tuple[pa.Scalar, ...], positions: pa.Table
    ) -> pa.Table:
        file_name, start = (value.as_py() for value in group_key)
        with open_ids(f"{uri}/{file_name}") as (_, reader):
            ids = [
                reader[position - start]
                for position in positions["position"].to_pylist()
            ]
        return pa.table({"position": positions["position"], "token_id": ids})

    return lookup_tokens
