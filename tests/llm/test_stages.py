import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

import corpus_pipeline
from axlewatch.llm import commands
from axlewatch.llm.expected import EXACT_DUPLICATES_SQL
from axlewatch.llm.stages import run_stages
from tests.llm.corpus import read_table
from tests.support import assert_same_rows, run_sql, collect_tuples


def test_resumes_from_stage_that_failed_during_write(spark, folder, odd_corpus):
    calls = []

    def filter_positive_ids(spark, docs, data_dir):
        calls.append("positive")
        return docs.where("doc_id > 0").select("doc_id")

    def negate_ids(spark, docs, data_dir):
        calls.append("negated")
        # Inject a failure on the first attempt.
        should_fail = (col("doc_id") == 112) & lit(calls.count("negated") == 1)
        negated_id = when(should_fail, raise_error(lit("out of disk"))).otherwise(
            -col("doc_id")
        )
        return docs.select(negated_id.alias("doc_id"))

    stages = [("positive", filter_positive_ids), ("negated", negate_ids)]
    with pytest.raises(PySparkException, match="out of disk"):
        list(run_stages(spark, stages, odd_corpus, folder))
    ids = [row["doc_id"] or 0 for row in read_table(odd_corpus)]
    for _ in range(2):
        *_, final_output = run_stages(spark, stages, odd_corpus, folder)
        assert collect_tuples(final_output.rows) == sorted((-n,) for n in ids if n > 0)
    assert calls == ["positive", "negated", "negated"]


def test_resume_rejects_different_input_or_stages(
    spark, folder, odd_corpus, empty_corpus
):
    stages = [("copy", lambda spark, docs, data_dir: docs)]
    list(run_stages(spark, stages, empty_corpus, folder))
    for mismatched_args in ((stages, odd_corpus), (stages * 2, empty_corpus)):
        with pytest.raises(
            ValueError, match="another data folder or with other stages"
        ):
            list(run_stages(spark, *mismatched_args, folder))


def test_pipeline_command_prints_row_count_and_path_per_stage(
    spark, folder, odd_corpus, capsys
):
    outputs = []
    for _ in range(2):
        corpus_pipeline.main(["--data", odd_corpus, "--output", folder])
        outputs.append(
            [line.split("\t") for line in capsys.readouterr().out.splitlines()]
        )
    assert outputs[0] == outputs[1]
    assert [line[0] for line in outputs[0]] == [
        name for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        spark.read.parquet(path).count() == int(row_count) > 0
        for _, row_count, path in outputs[0]
    )


def test_report_command_does_not_overwrite_existing_output(spark, folder, data_dir):
    command = ["exact_duplicates", "--data", data_dir, "--output", f"{folder}/report"]
    commands.main(command)
    with pytest.raises(PySparkException, match="already exists"):
        commands.main(command)
    assert_same_rows(
        spark.read.parquet(f"{folder}/report"), run_sql(data_dir, EXACT_DUPLICATES_SQL)
    )
