import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from axlewatch.llm.queries import labels, toxic_passages
from axlewatch.llm.segments import maximal_segments
from axlewatch.llm.toxicity import fit_toxicity
from tests.llm.corpus import LABEL, create_df, make_documents, generate_text, read_table
from tests.support import collect_records

# Nonsense words used as placeholders for toxic terms.
TOXIC_TEXT = "zorgle ta ne blixt so zorgly ri ka blixen"


def find_max_scoring_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides of it."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    best_segment = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *find_max_scoring_segments(scores[:start], offset),
        best_segment,
        *find_max_scoring_segments(scores[end:], offset + end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == find_max_scoring_segments(
        scores
    )


@pytest.fixture(scope="module")
def model(spark):
    clean_texts = [generate_text(n, 120) for n in range(150)]
    toxic_texts = [
        f"{generate_text(-n, 50)} {TOXIC_TEXT} {generate_text(f'end {n}', 50)}"
        for n in range(200, 225)
    ]
    near_duplicates = [
        f"{generate_text('copied', 300)} harmless {TOXIC_TEXT} {n}" for n in range(40)
    ]
    rows = make_documents(clean_texts + toxic_texts + near_duplicates)
    label_rows = [
        {"doc_id": n, "toxic": int(n >= len(clean_texts))} for n in range(len(rows))
    ]
    return fit_toxicity(create_df(spark, rows), create_df(spark, label_rows, LABEL))


def test_locates_all_toxic_passages_in_long_text(spark, model):
    uppercase_passage = "ZORGLED… ta “Blixting"
    text = f"é {generate_text(1, 20_000)} {TOXIC_TEXT} {generate_text(2, 20_000)} {uppercase_passage}"
    toxic_row, clean_row = collect_records(
        model.score(create_df(spark, make_documents([text, generate_text(1, 40_000)]))),
        "doc_id",
    )
    actual = [
        text.encode()[p["start"] : p["end"]].decode() for p in toxic_row["passages"]
    ]
    assert actual == [TOXIC_TEXT, uppercase_passage]
    assert all(0 <= passage["p_value"] < 0.4 for passage in toxic_row["passages"])
    assert (
        toxic_row["score"] > 0.7
        and clean_row["score"] < 0.1
        and not clean_row["passages"]
    )


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark, model):
    scored = collect_records(
        model.score(create_df(spark, make_documents(["harmless " * 20, "", None])))
    )
    assert [row["evidence"] for row in scored] == [0, 0, 0]


def test_precision_and_recall_are_high_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = toxic_passages(spark, data_dir).where("held_out")
    results_pdf = (
        held_out_df.join(labels(spark, data_dir), "doc_id").drop("passages").toPandas()
    )
    # Measure recall on high-quality texts: some low-quality ones are labelled toxic but have no toxic words left.
    assert results_pdf.query("toxic == 1 and quality == 1")["predicted"].mean() > 0.98
    assert results_pdf.query("predicted == 1")["toxic"].mean() > 0.98


def test_returns_valid_probability_for_every_document(spark, any_corpus):
    scored = collect_records(toxic_passages(spark, any_corpus))
    assert len(scored) == len(read_table(any_corpus))
    assert all(0 <= row["score"] <= 1 for row in scored)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scored)
    assert sum(row["predicted"] for row in scored) <= 0.2 * len(scored)
