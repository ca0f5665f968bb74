from pyspark.sql.functions import col, count, expr, spark_partition_id

from axlewatch.llm import frames
from axlewatch.llm.frames import skew_aware_join, labelled_sample, replicate_rows
from axlewatch.llm.queries import documents, labels
from tests.support import collect_tuples


def test_join_avoids_partition_skew_from_hot_and_null_keys(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "16")
    monkeypatch.setattr(frames, "HOT_KEYS", 10)
    join_key = expr("CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key")
    df = spark.range(0, 9000, numPartitions=32).select(join_key)
    key_counts = df.dropna().groupBy("key").agg(count("*").alias("n_rows"))
    joined = skew_aware_join(df, key_counts, "key", 9000).withColumn(
        "task", spark_partition_id()
    )
    result = joined.toPandas().fillna(0)
    assert result["n_rows"].value_counts().to_dict() == {0: 3000, 1: 3000, 3000: 3000}
    assert result["task"].value_counts().max() < 1500


def test_replicates_and_numbers_rows_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(frames, "_COPIES_AT_ONCE", 2)
    replicated = replicate_rows(spark.range(6).withColumn("times", col("id")), "times")
    assert collect_tuples(replicated) == [
        (n, copy_no) for n in range(6) for copy_no in range(n)
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark, data_dir):
    docs = documents(spark, data_dir)
    labels_df = labels(spark, data_dir)
    first, second = (
        collect_tuples(labelled_sample(docs, labels_df.repartition(n), "toxic", 25))
        for n in (1, 5)
    )
    assert len(first) == 25 and first == second


def test_sample_excludes_missing_and_conflicting_labels(spark, odd_corpus):
    sample = labelled_sample(
        documents(spark, odd_corpus), labels(spark, odd_corpus), "toxic", 99
    )
    assert collect_tuples(sample, "doc_id") == [
        (n,) for n in (*range(20), 100) if n != 4
    ]
