from collections import Counter

import corpus_pipeline
from axlewatch.llm.frames import materialize_parquet
from axlewatch.llm.queries import documents
from tests.llm.corpus import make_document, create_df, generate_text
from tests.support import collect_records


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    clean_rows = [
        make_document(n, generate_text(n, 400), source=f"s{n % 3}") for n in range(30)
    ]
    long_text = generate_text("long", 6000)
    # Synthetic low-quality and duplicate documents.
    injected_rows = [
        make_document(40, "too short"),
        make_document(41, "again and again " * 60),
        make_document(42, generate_text(42, 200).replace(" ", "### ")),
        make_document(43, clean_rows[0]["text"].capitalize(), source="s0"),
        make_document(44, long_text, source="s0"),
        make_document(45, f"{long_text} more", source="s0"),
    ]
    docs = create_df(spark, clean_rows + injected_rows)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_parquet(stage(spark, docs, data_dir), name)
        stage_outputs[name] = collect_records(docs)
    ids = {
        name: sorted(row["doc_id"] for row in rows)
        for name, rows in stage_outputs.items()
    }

    assert ids["quality_rules"] == [*range(30), 43, 44, 45]
    assert ids["exact_dedup"] == [*range(1, 30), 43, 44, 45]
    assert ids["simhash_near_dedup"] == [*range(1, 30), 43, 44]
    assert all(
        row in stage_outputs["simhash_near_dedup"]
        for row in stage_outputs["source_mixing"]
    )
    assert set(Counter(ids["source_mixing"]).values()) == {1, 2}
    first_chunk_doc_ids = [
        chunk["doc_id"]
        for chunk in stage_outputs["packing"]
        if chunk["token_start"] == 0
    ]
    assert sorted(first_chunk_doc_ids) == ids["source_mixing"]


def test_stages_preserve_schema_and_values_of_edge_case_documents(spark, odd_corpus):
    docs = documents(spark, odd_corpus)
    input_rows = collect_records(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs, odd_corpus)
        assert output_df.dtypes == docs.dtypes
        assert (rows := collect_records(output_df)) and all(
            row in input_rows for row in rows
        )


def test_empty_corpus_produces_no_batches(spark, empty_corpus):
    batches = corpus_pipeline.run(spark, empty_corpus)
    assert "batch_id" in batches.columns and batches.isEmpty()
