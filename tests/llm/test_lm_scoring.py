import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from axlewatch.llm.lm_scoring import score_documents
from axlewatch.llm.queries import context_tree_scores
from tests.llm import plain
from tests.llm.corpus import (
    assign_fold,
    create_df,
    lower,
    make_documents,
    generate_text,
    read_table,
    split_words,
)
from tests.support import assert_same_rows, collect_records


def test_baseline_matches_reference_unigram_model(spark, any_corpus):
    rows = read_table(any_corpus)
    docs = [(row["doc_id"], [*split_words(lower(row["text"])), None]) for row in rows]
    counts = Counter(
        token
        for doc_id, tokens in docs
        if assign_fold(doc_id, 5) != 1
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        {
            "doc_id": doc_id,
            "held_out": assign_fold(doc_id, 5) == 1,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        }
        for doc_id, tokens in docs
    ]
    scored = context_tree_scores(spark, any_corpus).toArrow()
    baseline = scored.drop_columns(["score", "bits_per_byte"])
    assert_same_rows(baseline, pa.Table.from_pylist(expected, baseline.schema))
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())
    held_out_bpb = sorted(
        scored.filter(scored["held_out"])["bits_per_byte"].to_pylist()
    )
    assert not docs or held_out_bpb[len(held_out_bpb) // 2] < 3


@pytest.mark.parametrize(("depth", "frequent_units"), [(3, 10**6), (5, 40)])
def test_scores_match_recursive_reference(spark, depth, frequent_units):
    train_texts = [generate_text(n, 40) for n in range(6)] + ["Aa  Éé\n\nab", ""]
    held_out_texts = [generate_text("new", 15), "ZZZ qqq 日本", None, " ta\t"]
    docs = create_df(spark, make_documents(train_texts + held_out_texts))
    scored_df = score_documents(
        docs, col("doc_id") < len(train_texts), depth, frequent_units
    )
    reference_model = plain.ContextTree(train_texts, depth)
    assert [
        row["score"] for row in collect_records(scored_df, "doc_id")
    ] == pytest.approx(
        [reference_model.score(text) for text in train_texts + held_out_texts], rel=1e-8
    )


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    scored_df = score_documents(
        create_df(spark, make_documents(["some words", None])), lit(None)
    )
    assert [
        row["bits_per_byte"] for row in collect_records(scored_df)
    ] == pytest.approx([8, 8])
