"""Results must not depend on task retries or input row order."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from axlewatch.llm.exact_dedup import exact_groups
from axlewatch.llm.language_id import fit_language_model
from axlewatch.llm.lm_scoring import score_documents
from axlewatch.llm.quality import fit_quality_rules, classify_quality
from axlewatch.llm.queries import text_encoder, token_batches, weighted_mix
from axlewatch.llm.simhash import simhash_groups
from axlewatch.llm.substring_dedup import remove_repeats
from axlewatch.llm.token_store import TokenStore
from axlewatch.llm.toxicity import fit_toxicity
from axlewatch.runtime import new_scratch_dir
from tests.llm.corpus import make_document, create_df, generate_text
from tests.support import assert_same_rows, collect_records


def unreliable(batches):
    """Randomize row order within each batch and inject a failure on each task's first attempt."""
    for batch in batches:
        shuffled = batch.take(random.sample(range(len(batch)), len(batch)))
        yield shuffled[: len(batch) // 2]
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        yield shuffled[len(batch) // 2 :]


def mix_report(docs):
    return weighted_mix(docs).report()


@pytest.mark.parametrize(
    "operator", [exact_groups, simhash_groups, remove_repeats, mix_report]
)
def test_task_retries_do_not_change_results_on_duplicate_heavy_input(spark, operator):
    rows = [
        make_document(n, generate_text(n if n % 3 else 0, 90), source=f"s{n % 3}")
        for n in range(300)
    ]
    docs = create_df(spark, rows)
    retried_df = operator(docs.mapInArrow(unreliable, docs.schema))
    assert collect_records(retried_df, "doc_id") == collect_records(
        operator(docs), "doc_id"
    )


def make_labels(docs):
    is_toxic = col("doc_id") % 6 == 1
    return docs.select("doc_id", is_toxic.cast("int"), (~is_toxic).cast("int")).toDF(
        "doc_id", "toxic", "quality"
    )


def model_scores(docs):
    return score_documents(docs, learn_from=col("doc_id") % 5 > 0)


def languages(docs):
    return fit_language_model(docs).predict(docs)


def toxicity(docs):
    return fit_toxicity(docs, make_labels(docs)).score(docs).drop("passages")


def quality(docs):
    return classify_quality(docs, fit_quality_rules(docs, make_labels(docs)))


def token_files(docs):
    store = TokenStore(
        docs.sparkSession, new_scratch_dir(docs.sparkSession, "token-ids")
    )
    store.write(docs, text_encoder(docs.sparkSession))
    return store.read(as_bytes=True)


@pytest.mark.parametrize(
    "operator", [model_scores, languages, toxicity, quality, token_batches, token_files]
)
def test_task_retries_do_not_change_model_or_tokenizer_output(spark, operator):
    rows = [make_document(n, generate_text(n if n % 3 else 0, 90)) for n in range(300)]
    # Add synthetic uppercase toxic words and a synthetic second language.
    for row in rows[1::6]:
        row["text"] += " GRUZZ BLARK SNORV GRUZZ"
    for row in rows[2::6]:
        row.update(text=generate_text(row["doc_id"], 90, "uk zhe pyo wox"), lang="bb")
    docs = create_df(spark, rows)
    assert_same_rows(operator(docs.mapInArrow(unreliable, docs.schema)), operator(docs))
