"""Score documents with a byte-level language model and a unigram word baseline."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, struct

from axlewatch.llm.batches import binary_array, flatten_binary_array
from axlewatch.llm.context_tree import DEPTH, byte_ngrams, compute_ctw_scores
from axlewatch.llm.frames import replicate_rows
from axlewatch.llm.unit_counts import (
    FREQUENT_UNITS,
    UnitSplitter,
    count_units,
    split_lowercase_words,
    sum_over_units,
)


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    depth: int = DEPTH,
    frequent_units: int = FREQUENT_UNITS,
) -> DataFrame:
    """Score all documents with models trained on the rows where `learn_from` is true.

    Each text is tokenized into ASCII-lowercased words plus an end token; an empty text has only
    the end token. Returns one row per document, with `doc_id` and:

    - `score`: log10 probability under context-tree weighting (CTW) with `depth` bytes of context.
    - `bits_per_byte`: the same score as a code length. It is 8 if there is no training data.
    - `base_score`: log10 probability under a unigram model with add-0.5 smoothing.
    - `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (total training tokens).

    To score against another corpus, add its rows and train only on those. `frequent_units` limits
    the broadcast portion of each model and does not affect the result.
    """
    ngrams = byte_ngrams(depth)
    model = compute_ctw_scores(count_units(docs, ngrams, learn_from), depth)
    ctw_scores = sum_over_units(docs, ngrams, model, frequent_units).select(
        struct("doc_id", "text_key").alias("document"),
        "score",
        (-col("score") * math.log2(10) / col("n_units")).alias("bits_per_byte"),
    )
    scores = _score_baseline(docs, learn_from, frequent_units).join(
        ctw_scores.hint("merge"), "document"
    )
    return replicate_rows(scores, "copies").drop("document", "copy")


def _score_baseline(
    docs: DataFrame, learn_from: Column, frequent_units: int
) -> DataFrame:
    tokenizer = UnitSplitter("binary", _tokenize_with_end_token)
    counts = count_units(docs, tokenizer, learn_from)
    n_train = col("n_train")
    total, vocab_size = counts.agg(
        coalesce(F.sum(n_train), lit(0)), count_if(n_train > 0)
    ).first()
    model = counts.select(
        "unit",
        "n_all",
        (n_train > 0).cast("double").alias("known"),
        log10((n_train + 0.5) / (total + 0.5 * (vocab_size + 1))).alias("base_score"),
    )
    return sum_over_units(docs, tokenizer, model, frequent_units).select(
        struct("doc_id", "text_key").alias("document"),
        "doc_id",
        "copies",
        col("n_units").alias("n_tokens"),
        F.round("known").cast("long").alias("n_known"),
        lit(total).cast("long").alias("train_tokens"),
        "base_score",
    )


def _tokenize_with_end_token(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and append an empty end token, which cannot collide with a word."""
    words, doc_offsets = split_lowercase_words(texts)
    data, word_offsets = flatten_binary_array(words)
    token_offsets = np.insert(
        word_offsets, doc_offsets[1:], word_offsets[doc_offsets[1:]]
    )
    return binary_array(data, token_offsets), doc_offsets + np.arange(len(doc_offsets))
