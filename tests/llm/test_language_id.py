import random
import string

import numpy as np
import pytest

from axlewatch.llm.language_id import LanguageModel, build_codewords, fit_language_model
from axlewatch.llm.queries import documents, predicted_languages
from tests.llm.corpus import (
    make_document,
    create_df,
    make_documents,
    generate_text,
    read_table,
)
from tests.support import collect_records, collect_tuples


def generate_syllables(language: int) -> str:
    rng = random.Random(language)
    return " ".join(
        rng.choice(string.ascii_lowercase) + rng.choice("aeiouéя") for _ in range(14)
    )


def test_predicts_languages_of_held_out_documents(spark, data_dir):
    held_out_df = predicted_languages(spark, data_dir).where("held_out")
    results_pdf = held_out_df.join(documents(spark, data_dir), "doc_id").toPandas()
    assert (results_pdf["lang"] == results_pdf["lang_pred"]).mean() > 0.98
    assert results_pdf["ambiguous"].mean() < 0.05


def test_only_texts_without_letters_are_undetermined(spark, any_corpus):
    rows = read_table(any_corpus)
    predictions = collect_records(predicted_languages(spark, any_corpus))
    ids_without_letters = {
        row["doc_id"] for row in rows if not any(map(str.isalpha, row["text"] or ""))
    }
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert {
        row["doc_id"] for row in predictions if row["lang_pred"] == "und"
    } == ids_without_letters


def test_handles_imbalanced_classes_and_flags_unknown_language(spark):
    rows = [
        make_document(
            n, generate_text(n, 150, generate_syllables(language)), f"l{language:02d}"
        )
        for language in range(12)
        for n in range(60 if language == 0 else 4)
    ]
    texts = [
        generate_text("new", 40, generate_syllables(language)) for language in range(12)
    ]
    model = fit_language_model(create_df(spark, rows))
    *known_rows, unknown_row = collect_records(
        model.predict(create_df(spark, make_documents([*texts, "ωψ ψω"]))), "doc_id"
    )
    assert [row["lang_pred"] for row in known_rows] == model.languages
    assert not any(row["ambiguous"] for row in known_rows)
    assert unknown_row["ambiguous"] and unknown_row["score"] < min(
        row["score"] for row in known_rows
    )


@pytest.mark.parametrize("languages", [4, 7, 30])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages)
    num_bits = codewords.shape[1]
    min_distance = min(
        (left != right).sum()
        for n, left in enumerate(codewords)
        for right in codewords[:n]
    )
    assert min_distance >= 4
    model = LanguageModel(
        [], codewords, None, np.ones(num_bits), np.full(codewords.shape, 1 / num_bits)
    )
    bit_flips = np.where(np.arange(num_bits) < (min_distance - 1) // 2, -1, 1)
    assert model.losses(codewords * bit_flips).argmin(axis=1).tolist() == list(
        range(languages)
    )


@pytest.mark.parametrize(
    ("learnt", "answer"), [("aa", ("aa", 1.0)), (None, ("und", 0.0))]
)
def test_handles_single_language_or_unlabelled_training_data(spark, learnt, answer):
    docs = create_df(spark, [make_document(1, "some words", learnt)])
    assert collect_tuples(
        fit_language_model(docs).predict(docs), "lang_pred", "score"
    ) == [answer]
