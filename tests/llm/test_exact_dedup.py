from pyspark.sql.functions import raise_error, when

from axlewatch.llm import exact_dedup, frames
from axlewatch.llm.exact_dedup import drop_exact_duplicates, exact_groups
from axlewatch.llm.expected import EXACT_DUPLICATES_SQL
from axlewatch.llm.queries import documents, exact_duplicates
from tests.llm.corpus import create_df, make_documents, read_table
from tests.support import assert_same_rows, collect_records, run_sql, collect_tuples


def test_duplicate_groups_match_reference_sql(spark, any_corpus):
    assert_same_rows(
        exact_duplicates(spark, any_corpus), run_sql(any_corpus, EXACT_DUPLICATES_SQL)
    )


def test_deduplication_leaves_retained_rows_unchanged(spark, odd_corpus):
    docs = documents(spark, odd_corpus)
    deduplicated = drop_exact_duplicates(docs)
    expected_ids = run_sql(
        odd_corpus, f"SELECT doc_id FROM ({EXACT_DUPLICATES_SQL}) WHERE kept"
    )
    assert_same_rows(deduplicated.select("doc_id"), expected_ids)
    input_rows = read_table(odd_corpus)
    assert all(row in input_rows for row in collect_records(deduplicated))


def test_computes_full_hash_only_when_length_and_prefix_match(spark, monkeypatch):
    full_hash = exact_dedup._full_hash

    def hash_or_raise(text):
        return when(text.contains("alone"), raise_error(text)).otherwise(
            full_hash(text)
        )

    monkeypatch.setattr(exact_dedup, "_full_hash", hash_or_raise)
    texts = ["alone in length", "x alone", "y alone", "start a", "START A", "start b"]
    groups = exact_groups(create_df(spark, make_documents(texts)), prefix_chars=4)
    assert [keep_id for _, keep_id in collect_tuples(groups, "doc_id", "keep_id")] == [
        0,
        1,
        2,
        4,
        4,
        5,
    ]


def test_results_unchanged_with_saturated_bitmap_and_no_hot_keys(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(frames, "FILTER_WORDS", 1)
    monkeypatch.setattr(frames, "HOT_KEYS", 1)
    assert_same_rows(
        exact_duplicates(spark, data_dir), run_sql(data_dir, EXACT_DUPLICATES_SQL)
    )
