import random

import numpy as np
import pytest

from axlewatch.llm.decision_list import DecisionList, Threshold, learn_decision_list
from axlewatch.llm.expected import QUALITY_COUNTS_SQL
from axlewatch.llm.quality import drop_low_quality, fit_quality_rules, classify_quality
from axlewatch.llm.queries import documents, labels, quality_verdicts
from axlewatch.llm.text import in_fold
from tests.llm.corpus import create_df, make_documents, generate_text, write_data_dir
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    run_sql,
    collect_tuples,
)


def test_counts_match_reference_sql(spark, any_corpus):
    results = quality_verdicts(spark, any_corpus).toArrow()
    assert_same_rows(
        results.drop_columns(["kept", "rule"]), run_sql(any_corpus, QUALITY_COUNTS_SQL)
    )
    assert all(
        r["kept"] == (not r["base_failed"] and not r["rule"])
        for r in results.to_pylist()
    )


def test_counts_match_reference_sql_for_highly_repetitive_texts(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a ", "A ", "b\t", "#\n", "\n"], k=n)) for n in range(90)
    ]
    corpus_dir = write_data_dir(tmp_path, make_documents(texts), [])
    counts_df = quality_verdicts(spark, corpus_dir).drop("kept", "rule")
    assert_same_rows(counts_df, run_sql(corpus_dir, QUALITY_COUNTS_SQL))


def test_fitted_rules_classify_held_out_documents(spark, data_root):
    docs, labels_df = (
        load_table(spark, str(data_root / "sf0.1"))
        for load_table in (documents, labels)
    )
    rules = fit_quality_rules(docs, labels_df.where(~in_fold(0, 4)), sample_rows=1500)
    classified_df = classify_quality(docs.where(in_fold(0, 4)), rules).where(
        "NOT base_failed"
    )
    retention_rates = (
        classified_df.join(labels_df, "doc_id")
        .toPandas()
        .groupby("quality")["kept"]
        .mean()
    )
    assert retention_rates[1] > 0.998 and retention_rates[0] < 0.05


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 4000))))
    true_labels = (features["a"] > 0.8) | (features["b"] <= 0.3) & (features["c"] > 0.6)
    model = learn_decision_list(features, true_labels ^ (rng.random(4000) < 0.03))
    rule_masks = [
        np.all(
            [condition.holds(features[condition.statistic]) for condition in rule],
            axis=0,
        )
        for rule in model.rules
    ]
    assert (np.any(rule_masks, axis=0) == true_labels).mean() > 0.99
    assert model.rules[0] == (Threshold("a", True, pytest.approx(0.8, abs=0.01)),)


@pytest.mark.parametrize("target", [[], [True] * 9, [False] * 9])
def test_empty_or_single_class_target_produces_no_rules(target):
    features = {"a": np.arange(len(target), dtype=float)}
    assert learn_decision_list(features, np.array(target, bool)) == DecisionList()


def test_applies_first_matching_rule_without_shuffle_or_python_udf(spark, data_dir):
    mostly_uppercase = Threshold("upper_share", True, 0.5)
    high_word_count = Threshold("n_words", True, 70)
    rules = DecisionList(((mostly_uppercase, high_word_count), (mostly_uppercase,)))
    texts = [
        generate_text(1, 80).upper(),
        generate_text(1, 60).upper(),
        generate_text(1, 50),
        generate_text(1, 49),
    ]
    docs = create_df(spark, make_documents(texts))
    assert [
        row["rule"] for row in collect_records(classify_quality(docs, rules), "doc_id")
    ] == [
        "upper_share > 0.5 AND n_words > 70",
        "upper_share > 0.5",
        None,
        None,
    ]
    assert collect_tuples(drop_low_quality(docs, rules), "doc_id") == [(2,)]
    plan = get_physical_plan(drop_low_quality(documents(spark, data_dir), rules))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
