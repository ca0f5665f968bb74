"""Quality filtering with two fixed rules and a decision list trained on labelled documents.

Statistics and rules are row-level Spark expressions, so classifying a corpus takes one scan with no
shuffle or Python UDF. A null or empty text has no words and fails the minimum word count rule.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from axlewatch.llm.decision_list import DecisionList, learn_decision_list
from axlewatch.llm.frames import labelled_sample
from axlewatch.llm.text import (
    WORD_PATTERN,
    doc_id,
    index_array,
    text_or_empty,
    words,
    wrap_documents,
)
from axlewatch.operators.relational import with_computed_columns

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 20_000

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_COLUMNS = (
    "symbol_share",
    "upper_share",
    "digit_share",
    "non_letter_share",
    "repeat_share",
    "dup_line_share",
    "distinct_share",
    "mean_word_length",
    "words_per_line",
)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> DecisionList:
    """Fit rules that reject documents similar to those labelled 0 in `labels[label_col]`.

    The fixed rules apply first, so training uses only documents that pass them. Statistics for at
    most `sample_rows` labelled documents are collected to the driver. Unless both classes are
    present, only the fixed rules reject documents.
    """
    feature_cols = (*RATIO_COLUMNS, "n_words")
    sample = with_statistics(
        labelled_sample(docs, labels, label_col, sample_rows), text_or_empty()
    )
    sample = sample.where(~_fails_fixed_rules())
    rows = sorted(sample.select(xxhash64("doc_id"), "label", *feature_cols).collect())
    matrix = np.array([row[1:] for row in rows], float).reshape(
        -1, len(feature_cols) + 1
    )
    return learn_decision_list(
        dict(zip(feature_cols, matrix[:, 1:].T)), matrix[:, 0] == 0
    )


def classify_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept` and `rule` for each document.

    `base_failed` means fewer than 50 words, or more than half of the words in repeated trigrams.
    `rule` is the first learned rule that matched, if any.
    """
    classified = _apply_quality_rules(
        docs.select(doc_id(), "text"), text_or_empty(), rules
    )
    return classified.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rule")


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the documents that pass `classify_quality`, preserving all input columns."""
    wrapped_docs = wrap_documents(docs).select("row")
    return (
        _apply_quality_rules(wrapped_docs, text_or_empty("row.text"), rules)
        .where("kept")
        .select("row.*")
    )


def with_statistics(df: DataFrame, text: Column) -> DataFrame:
    """Add `COUNT_COLUMNS` and `RATIO_COLUMNS` for a non-null text. Division by zero yields 0.

    `word_chars` counts code points in words, and `n_symbols` counts those in `#*$%&|<>`.
    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts words covered by a word trigram that occurs more than once.
    """

    def count_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))

    def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    tokens, lines = col("_words"), col("_lines")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    df = _with_repeated_windows(
        with_computed_columns(df, _words=words(text), _lines=non_blank_lines)
    )
    repeated_positions = flatten(
        transform("_repeated", lambda i: array(i, i + 1, i + 2))
    )
    counts = {
        "n_words": size(tokens),
        "word_chars": length(array_join(tokens, "")),
        "n_symbols": count_chars("[#*$%&|<>]+"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": size(array_distinct(repeated_positions)),
    }
    counts_df = with_computed_columns(
        df, **{name: count.cast("long") for name, count in counts.items()}
    )
    ratios = {
        "symbol_share": safe_divide("n_symbols", "word_chars"),
        "upper_share": safe_divide(count_chars(r"\p{Lu}+"), "word_chars"),
        "digit_share": safe_divide(count_chars("[0-9]+"), "word_chars"),
        "non_letter_share": safe_divide(
            count_chars(r"[^\p{L}\x20\x09-\x0D]+"), "word_chars"
        ),
        "repeat_share": safe_divide("n_repeat_words", "n_words"),
        "dup_line_share": safe_divide("n_dup_lines", size(lines)),
        "distinct_share": safe_divide(size(array_distinct(tokens)), "n_words"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "words_per_line": safe_divide("n_words", size(lines)),
    }
    return counts_df.withColumns(ratios).drop("_words", "_lines", "_repeated")


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add `_repeated`, the start indices of trigrams that occur more than once in `_words`.

    Sorting integers is much cheaper than sorting strings, so each trigram is packed into a long
    with its hash in the high 32 bits and its start index in the low 32. Only trigrams with
    duplicate hashes are then compared as strings.
    """
    tokens = col("_words")

    def get_trigram(start: Column) -> list[Column]:
        return [get(tokens, start + offset) for offset in range(3)]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def unpack_trigram(entry: Column) -> Column:
        start = entry.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    def find_duplicates(sorted_col: str, key) -> Column:
        def matches_neighbour(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(get(sorted_col, i - 1)), key(get(sorted_col, i + 1))
            )

        return F.filter(sorted_col, matches_neighbour)

    starts = index_array(size(tokens) - 2)
    df = with_computed_columns(df, _hashed=sort_array(transform(starts, pack_trigram)))
    candidates = find_duplicates("_hashed", lambda entry: shiftright(entry, 32))
    df = with_computed_columns(
        df, _suspects=sort_array(transform(candidates, unpack_trigram))
    )
    duplicates = find_duplicates("_suspects", lambda entry: entry["words"])
    return df.withColumn("_repeated", duplicates["start"]).drop("_hashed", "_suspects")


def _fails_fixed_rules() -> Column:
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | too_repetitive


def _apply_quality_rules(df: DataFrame, text: Column, rules: DecisionList) -> DataFrame:
    return (
        with_statistics(df, text)
        .withColumn("base_failed", _fails_fixed_rules())
        .withColumn("rule", rules.first_match())
        .withColumn("kept", ~col("base_failed") & isnull("rule"))
    )
