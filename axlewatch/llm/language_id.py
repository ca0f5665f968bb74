"""Language identification using error-correcting output codes.

Each language has a codeword of +1 and -1. Every bit splits the languages in two, and a naive Bayes
classifier over hashed byte n-grams predicts it. Decoding is loss-weighted (Escalera, Pujol and
Radeva, 2010): the distance to a codeword is the exponential loss of each predicted bit, weighted
by that bit's accuracy for the language. This makes predictions robust to a few bit errors.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    log,
    posexplode,
)
from pyspark.sql.types import StructType

from axlewatch.llm.batches import (
    ASCII_LOWER,
    lengths_to_offsets,
    sliding_uint64,
    flatten_binary_array,
    flatten_list_array,
    list_array,
    fibonacci_hash,
    sum_per_document,
    split_text_batches,
)
from axlewatch.llm.text import doc_id, text_or_empty, utf8
from axlewatch.operators.relational import lookup
from axlewatch.runtime import dataframe_from_rows, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
AMBIGUITY = 0.2

_ORDERS = (2, 3, 5)
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_MAX_CODE_BITS = 63
_MAX_BUFFERED_LANGUAGES = 32
_POSITION_BATCH_SIZE = 1 << 15
# Probability mass spread uniformly over all buckets for each class of a binary split.
_SMOOTHING = 0.1
# Neutral pseudo-count added when averaging n-gram margins, so short texts get low confidence.
_PRIOR_NGRAM_COUNT = 16
_SHARPNESS = 5.0

_LETTERS_ONLY = np.where(
    (ASCII_LOWER >= 0x80) | (ASCII_LOWER >= ord("a")) & (ASCII_LOWER <= ord("z")),
    ASCII_LOWER,
    0x20,
).astype(np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `codes` and `trust` have one row per language and `weights` has one per hash bucket. All three
    have one column per code bit.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    usual_margins: np.ndarray
    trust: np.ndarray

    def predict(self, docs: DataFrame, ambiguity: float = AMBIGUITY) -> DataFrame:
        """Return `doc_id`, `lang_pred`, a 0-1 confidence `score` and `ambiguous` per document.

        A text is ambiguous if the relative loss gap between the two nearest codewords is below
        `ambiguity`; ties go to the first language in code point order. If a text has no letters,
        or the model has no languages, the result is `und` with score 0 and is marked ambiguous.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(self))

        def predict_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = LanguageModel(**broadcast_model.value)
            labels = pa.array([*model.languages, UNDETERMINED])
            for block in split_text_batches(batches):
                can_predict = block["has_letter"].to_numpy(zero_copy_only=False) & bool(
                    model.languages
                )
                losses = model.losses(_margins(model.weights, block["text"]))
                # Pad with two large losses so the top two exist even with fewer than two languages.
                losses = np.column_stack((losses, np.full((len(block), 2), 100.0)))
                best_loss, second_loss = np.partition(losses, 1, axis=1)[:, :2].T
                score = 1 / np.exp(_SHARPNESS * (best_loss[:, None] - losses)).sum(
                    axis=1
                )
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "lang_pred": labels.take(
                            np.where(can_predict, losses.argmin(1), len(labels) - 1)
                        ),
                        "score": score * can_predict,
                        "ambiguous": ~can_predict
                        | (best_loss > (1 - ambiguity) * second_loss),
                    }
                )

        return docs.select(
            doc_id(), utf8(), _has_letter().alias("has_letter")
        ).mapInArrow(
            predict_batches,
            "doc_id long, lang_pred string, score double, ambiguous boolean",
        )

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the weighted loss of each row of margins against each codeword."""
        soft_bits = np.tanh(2 * margins / self.usual_margins)
        pos_weights = self.trust * (self.codes > 0)
        neg_weights = self.trust * (self.codes < 0)
        return np.exp(-soft_bits) @ pos_weights.T + np.exp(soft_bits) @ neg_weights.T


def fit_language_model(docs: DataFrame, label_col: str = "lang") -> LanguageModel:
    """Fit a model on all documents that contain a letter and have a language in `label_col`.

    Languages are weighted equally regardless of document count. Model size is fixed by the hash
    width and code length. Raises ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = docs.select(col(label_col).cast("string").alias("name"), "text")
    labelled = labelled.where(isnotnull("name") & _has_letter())
    language_rows = (
        labelled.select("name").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"column {label_col} has more than {MAX_LANGUAGES} languages")
    languages = sorted(row.name for row in language_rows)
    codes = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, codes, np.zeros((_BUCKETS, 0)), np.ones(0), codes
        )

    language_idx = lookup({name: idx for idx, name in enumerate(languages)}, "name")
    texts = labelled.select(language_idx.alias("language"), utf8())
    weights = _fit_bit_classifiers(texts, codes)
    return LanguageModel(
        languages, codes, weights, *_evaluate_bit_classifiers(texts, codes, weights)
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code if it fits, otherwise pick the best-separated random code."""
    n_splits = 2 ** max(n_languages - 1, 0) - 1
    if n_splits <= _MAX_CODE_BITS:
        return 1 - 2 * (
            (np.arange(1, n_splits + 1) >> np.arange(n_languages)[:, None]) & 1
        )
    n_bits = min(_MAX_CODE_BITS, math.ceil(10 * math.log2(n_languages)))
    balanced_code = np.tile(1 - 2 * (np.arange(n_languages)[:, None] % 2), n_bits)
    rng = np.random.default_rng(0)

    def max_similarity(code: np.ndarray) -> float:
        return (code.astype(float) @ code.T - 2 * n_bits * np.eye(n_languages)).max()

    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(100)), key=max_similarity
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _iter_ngram_buckets(
    texts: pa.Array,
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield chunks of n-gram hash buckets, one array per order, with per-chunk document offsets.

    Non-letter ASCII bytes are treated as spaces, and n-grams starting with two spaces are skipped.
    """
    data, offsets = flatten_binary_array(
        pc.binary_join_element_wise(b" ", texts, b" " * max(_ORDERS), b"")
    )
    data = _LETTERS_ONLY.take(data)
    is_start = np.append((data[:-1] != 0x20) | (data[1:] != 0x20), False)
    windows = sliding_uint64(data)[is_start]
    offsets = lengths_to_offsets(sum_per_document(is_start, offsets, np.int64))
    for start in range(0, len(windows), _POSITION_BATCH_SIZE):
        chunk = windows[start : start + _POSITION_BATCH_SIZE]
        hashes = [
            fibonacci_hash(chunk & np.uint64(256**order - 1)) for order in _ORDERS
        ]
        buckets = [
            (hashed >> np.uint64(64 - _BUCKET_BITS)).view(np.int64) for hashed in hashes
        ]
        yield buckets, np.clip(offsets - start, 0, len(chunk))


def _margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), weights.shape[1]))
    ngram_counts = np.zeros(len(texts))
    for buckets, offsets in _iter_ngram_buckets(texts):
        sums += sum_per_document(
            sum(weights.take(idx, axis=0) for idx in buckets), offsets
        )
        ngram_counts += len(buckets) * np.diff(offsets)
    return sums / (ngram_counts[:, None] + _PRIOR_NGRAM_COUNT)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))

    def flush(language: int) -> pa.RecordBatch:
        counts = buffered_counts.pop(language)
        nonzero_idx = np.flatnonzero(counts)
        columns = [
            np.full(len(nonzero_idx), language),
            nonzero_idx,
            counts[nonzero_idx],
        ]
        return pa.record_batch(columns, ["language", "bucket", "n"])

    for block in split_text_batches(batches):
        languages = block["language"].to_numpy()
        for language in np.unique(languages).tolist():
            for buckets, _ in _iter_ngram_buckets(
                block["text"].filter(languages == language)
            ):
                np.add.at(buffered_counts[language], np.concatenate(buckets), 1)
            if len(buffered_counts) > _MAX_BUFFERED_LANGUAGES:
                yield flush(language)
    yield from map(flush, list(buffered_counts))


def _fit_bit_classifiers(texts: DataFrame, codes: np.ndarray) -> np.ndarray:
    """Compute the log-odds of the +1 languages against the -1 languages for each bucket and bit."""
    counts = materialize(
        texts.mapInArrow(_count_ngrams, "language long, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    class_mask = np.hstack((codes > 0, codes < 0))
    language_weights = [
        {
            "language": language,
            "votes": (class_mask[language] / class_mask.sum(axis=0) / total).tolist(),
        }
        for language, total in counts.groupBy("language").sum("n").collect()
    ]
    schema = StructType.fromDDL("language long, votes array<double>")
    likelihoods = [
        F.sum(col("n") * col("votes")[idx]) for idx in range(class_mask.shape[1])
    ]
    smoothing = _SMOOTHING / _BUCKETS
    n_bits = codes.shape[1]
    log_odds = [
        log((pos + smoothing) / (neg + smoothing))
        for pos, neg in zip(likelihoods, likelihoods[n_bits:])
    ]
    table = (
        counts.join(
            broadcast(
                dataframe_from_rows(texts.sparkSession, schema, language_weights)
            ),
            "language",
        )
        .groupBy("bucket")
        .agg(array(*log_odds).cast("array<float>").alias("odds"))
        .toArrow()
    )
    weights = np.zeros((_BUCKETS, n_bits), np.float32)
    values, _ = flatten_list_array(table["odds"].combine_chunks())
    weights[table["bucket"].to_numpy()] = values.reshape(-1, n_bits)
    return weights


def _evaluate_bit_classifiers(
    texts: DataFrame, codes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bit's mean absolute margin, and accuracy weights that sum to 1 per language."""
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(weights)

    def compute_signed_margins(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches):
            signed = (
                _margins(broadcast_weights.value, block["text"])
                * codes[block["language"].to_numpy()]
            )
            margins = list_array(
                signed.ravel(), np.arange(len(block) + 1) * codes.shape[1]
            )
            yield pa.record_batch({"language": block["language"], "margins": margins})

    summary = (
        texts.mapInArrow(compute_signed_margins, "language int, margins array<double>")
        .select("language", posexplode("margins").alias("bit", "margin"))
        .groupBy("language", "bit")
        .agg(avg(F.abs("margin")), (count_if(col("margin") > 0) + 1) / (count("*") + 2))
        .collect()
    )
    broadcast_weights.destroy()
    _, _, margins, accuracy = np.array(sorted(summary)).T.reshape(4, *codes.shape)
    return np.maximum(margins.mean(axis=0), 1e-9), accuracy / accuracy.sum(
        axis=1, keepdims=True
    )
