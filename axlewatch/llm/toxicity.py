"""Detect toxic passages as the maximal-scoring segments of a text's token log-odds.

Tokens are runs of letters. A token's score is the toxic-to-clean log-odds of its spelling, falling
back to its longest known stem, under a Dirichlet prior pooled from both classes (Monroe, Colaresi
and Quinn, 2008). Tokens without significant log-odds get a slightly negative default score, so a
segment ends where toxic words become sparse, and a short passage is detected even in a long text.

In clean text of n tokens, about K n exp(-decay s) segments reach a score s (Karlin and Altschul,
1990). This extreme-value law determines which segments are significant. Their significance scores
sum to the document's evidence, which logistic calibration maps to a probability. The law and the
calibration are both fitted on out-of-fold scores to avoid leakage from the lexicon's training data.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    coalesce,
    desc,
    exp,
    explode,
    expm1,
    greatest,
    inline,
    lit,
    log,
    log1p,
    lower,
    min_by,
    pmod,
    transform,
    try_divide,
    when,
)

from axlewatch.llm.batches import (
    ASCII_LOWER,
    sliding_uint64,
    flatten_binary_array,
    find_marked_runs,
    fibonacci_hash,
    split_text_batches,
)
from axlewatch.llm.frames import labelled_sample, materialize_parquet
from axlewatch.llm.segments import maximal_segments
from axlewatch.llm.text import doc_id, shingle_hashes, utf8, words
from axlewatch.operators.relational import make_struct, with_computed_columns
from axlewatch.runtime import materialize

SAMPLE_ROWS = 30_000
LEXICON_ROWS = 200_000

_FOLDS = 5
_STEM_MASKS = (256**6 - 1, 256**4 - 1)
_DEDUP_SHINGLE_WORDS = 5
# A feature's prior pseudocount is 0.5 plus this fraction of its count across both classes.
_PRIOR_SHARE = 0.01
# Minimum log-likelihood ratio and log-odds for a feature to be included in the lexicon.
_MIN_LIKELIHOOD = 7.0
_MIN_LOG_ODDS = 2.0
_MIN_PENALTY = 1e-3
# E-value cutoff: a segment is significant if its E-value in equally long clean text is below this.
_MAX_EXPECTED = 0.5
# Prior (intercept, slope) of the calibration curve: probability 0.5 at an evidence of about 6.
_CALIBRATION_PRIOR = (-4.0, 2.0)
_CALIBRATION_RIDGE = 0.25
_PRIOR_FLOOR = 0.02

_SEGMENT = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds by feature, and the default score for out-of-vocabulary tokens."""

    log_odds: dict[int, float]
    other: float


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    log_rate: float
    decay: float
    curve: tuple[float, float] = _CALIBRATION_PRIOR
    floor: float = _PRIOR_FLOOR

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, probability `score`, `evidence` and toxic `passages`.

        A passage has UTF-8 offsets `start` and `end`, a `score` and a `p_value` relative to clean
        text. Texts without passages, including empty ones, get the minimum score: the toxic rate
        among labelled documents without passages.
        """
        texts = docs.select(doc_id(), lit(0).alias("fold"), utf8())
        evidence_df = self._with_evidence(
            _find_segments(texts, [self.lexicon], "doc_id")
        )
        log_odds = self.curve[0] + self.curve[1] * log1p("evidence")
        calibrated = when(F.col("evidence") > 0, 1 / (1 + exp(-log_odds)))
        score = greatest(calibrated, lit(self.floor))
        return evidence_df.select(
            "doc_id", score.alias("score"), "evidence", "passages"
        )

    def _with_evidence(self, segments_df: DataFrame) -> DataFrame:
        def significance(segment: Column) -> Column:
            log_expected = (
                self.log_rate + log("n_tokens") - self.decay * segment["score"]
            )
            return math.log(_MAX_EXPECTED) - log_expected

        def with_p_value(segment: Column) -> Column:
            expected = _MAX_EXPECTED * exp(-significance(segment))
            return segment.withField("p_value", -expm1(-expected))

        significant = F.filter("segments", lambda segment: significance(segment) > 0)
        return segments_df.withColumns(
            {
                "evidence": aggregate(
                    significant, lit(0.0), lambda acc, s: acc + significance(s)
                ),
                "passages": transform(significant, with_p_value),
            }
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    lexicon_rows: int = LEXICON_ROWS,
) -> ToxicityModel:
    """Fit a model on at most `sample_rows` documents labelled 1 (toxic) or 0 in `labels[column]`.

    Exact and near duplicates are removed, since otherwise every word of a heavily duplicated toxic
    text would look toxic. The `lexicon_rows` most significant features across all folds are
    collected to the driver. Without examples of both classes, the model finds no passages.
    """
    sample = _deduplicate_sample(labelled_sample(docs, labels, column, sample_rows))
    *fold_lexicons, lexicon = _fit_lexicons(sample, lexicon_rows)
    segments_df = materialize(_find_segments(sample, fold_lexicons, "label"))

    tail_scores = F.filter("segments.score", lambda score: score >= _MIN_LOG_ODDS)
    excess = aggregate(
        tail_scores, lit(0.0), lambda acc, score: acc + score - _MIN_LOG_ODDS
    )
    sums = [
        F.sum(col)
        for col in ("n_tokens", F.size(tail_scores), excess.cast("decimal(20, 6)"))
    ]
    # Add-one smoothing keeps the decay at its theoretical value of 1 if no segment is observed.
    clean_totals = segments_df.where("label = 0").agg(*sums).first()
    n_tokens, n_segments, total_excess = (
        1 + float(total or 0) for total in clean_totals
    )
    decay = n_segments / total_excess
    model = ToxicityModel(
        lexicon, math.log(n_segments / n_tokens) + decay * _MIN_LOG_ODDS, decay
    )

    examples = sorted(
        model._with_evidence(segments_df).select("evidence", "label").collect()
    )
    evidence, toxic = np.array(examples, float).reshape(-1, 2).T
    has_evidence = evidence > 0
    floor = float(toxic[~has_evidence].sum() + _PRIOR_FLOOR) / float(
        (~has_evidence).sum() + 1
    )
    return replace(
        model,
        curve=_fit_calibration_curve(evidence[has_evidence], toxic[has_evidence]),
        floor=floor,
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Deduplicate within each label and assign folds by MinHash, which most near duplicates share."""
    min_hash = array_min(shingle_hashes(F.col("words"), _DEDUP_SHINGLE_WORDS)).alias(
        "family"
    )
    return materialize_parquet(
        with_computed_columns(sample, words=words(lower("text")))
        .groupBy(min_hash, "label")
        .agg(min_by("text", "doc_id").alias("text"))
        .withColumn("fold", pmod(F.hash("family"), _FOLDS))
        .select(F.col("label").cast("long"), "fold", utf8()),
        "toxicity-sample",
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features (spelling, stems), (start, end) offsets and per-text bounds of tokens."""
    data, text_bounds = flatten_binary_array(texts)
    data = ASCII_LOWER.take(data)
    window = sliding_uint64(data)
    is_letter = (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)
    # UTF-8 lead bytes C2 and E2 start symbols and punctuation; treat other non-ASCII as letters.
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        is_letter.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(size),
            False,
            mode="clip",
        )
    starts, ends = find_marked_runs(is_letter, text_bounds)
    sizes = (ends - starts).astype(np.uint64)
    unused_bits = 64 - 8 * np.minimum(sizes, 8)
    prefix = window[starts] << unused_bits >> unused_bits
    suffix = window[np.maximum(ends - 8, starts)] << unused_bits >> unused_bits
    spelling_hash = fibonacci_hash(fibonacci_hash(prefix + sizes).byteswap() + suffix)
    stems = [
        prefix & np.uint64(mask) | np.uint64(n << 56)
        for n, mask in enumerate(_STEM_MASKS)
    ]
    bounds = np.searchsorted(starts, text_bounds)
    offsets = np.stack((starts, ends)) - np.repeat(text_bounds[:-1], np.diff(bounds))
    return np.stack((spelling_hash, *stems)).view(np.int64), offsets, bounds


def _count_spellings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each spelling's document frequency by fold and class, so repeats count only once."""
    for batch in split_text_batches(batches):
        (spellings, stems, *_), _, bounds = _tokenize(batch["text"])
        row_indices = np.repeat(np.arange(len(batch)), np.diff(bounds))
        tokens = pa.table({"feature": spellings, "stem": stems, "row": row_indices})
        deduplicated = tokens.group_by(
            tokens.column_names, use_threads=False
        ).aggregate([])
        for name in ("fold", "label"):
            deduplicated = deduplicated.append_column(
                name, batch[name].take(deduplicated["row"])
            )
        grouped = deduplicated.group_by(
            ["feature", "stem", "fold", "label"], use_threads=False
        )
        yield from grouped.aggregate([([], "count_all")]).to_batches()


def _feature_counts(sample: DataFrame) -> DataFrame:
    """Compute out-of-fold `toxic` and `clean` counts per feature, with totals for each `fold`.

    A stem's toxic count excludes its most toxic spelling, as stems must generalize to unseen ones.
    """

    def out_of_fold_counts(fold: int) -> Column:
        def count_label(label: int) -> Column:
            is_included = (F.col("fold") != fold) & (F.col("label") == label)
            return F.sum(when(is_included, F.col("count_all")).otherwise(0))

        return make_struct(fold=fold, toxic=count_label(1), clean=count_label(0))

    schema = "feature long, stem long, fold int, label long, count_all long"
    spellings = materialize_parquet(
        sample.mapInArrow(_count_spellings, schema)
        .groupBy("feature", "stem")
        .agg(array(*map(out_of_fold_counts, range(_FOLDS + 1))).alias("counts")),
        "spelling-counts",
    ).select("feature", "stem", inline("counts"))
    stem_keys = [
        F.col("stem").bitwiseAND(mask) + (n << 56) for n, mask in enumerate(_STEM_MASKS)
    ]
    stems = (
        spellings.withColumn("feature", explode(array(*stem_keys)))
        .groupBy("feature", "fold")
        .agg(
            (F.sum("toxic") - F.max("toxic")).alias("toxic"),
            F.sum("clean").alias("clean"),
        )
    )
    sums = F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean")
    totals = materialize(spellings.groupBy("fold").agg(*sums))
    return spellings.drop("stem").unionByName(stems).join(broadcast(totals), "fold")


def _fit_lexicons(sample: DataFrame, limit: int) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all folds."""
    toxic, clean, all_toxic, all_clean = map(
        F.col, ("toxic", "clean", "all_toxic", "all_clean")
    )
    feature_total = toxic + clean
    grand_total = all_toxic + all_clean

    def smoothed_log_prob(count: Column, total: Column) -> Column:
        return log(
            (count + 0.5 + _PRIOR_SHARE * feature_total)
            / (total + 1 + _PRIOR_SHARE * grand_total)
        )

    def llr_term(count: Column, total: Column) -> Column:
        expected = try_divide(feature_total * total.cast("double"), grand_total)
        return coalesce(count * log(try_divide(count, expected)), lit(0.0))

    top_features = (
        _feature_counts(sample)
        .withColumn(
            "log_odds",
            smoothed_log_prob(toxic, all_toxic) - smoothed_log_prob(clean, all_clean),
        )
        .withColumn(
            "likelihood", llr_term(toxic, all_toxic) + llr_term(clean, all_clean)
        )
        .where(
            (F.col("likelihood") >= _MIN_LIKELIHOOD)
            & (F.col("log_odds") >= _MIN_LOG_ODDS)
        )
        .orderBy(desc("likelihood"), "feature", "fold")
        .limit(limit)
        .select("fold", "feature", "log_odds", toxic / all_toxic, clean / all_clean)
        .collect()
    )

    def build_lexicon(rows: list) -> Lexicon:
        toxic_oov_mass, clean_oov_mass = (
            max(1 - sum(row[i] for row in rows), 0.5) for i in (3, 4)
        )
        oov_score = min(math.log(toxic_oov_mass / clean_oov_mass), -_MIN_PENALTY)
        return Lexicon({row.feature: row.log_odds for row in rows}, oov_score)

    return [
        build_lexicon([row for row in top_features if row.fold == fold])
        for fold in range(_FOLDS + 1)
    ]


def _find_segments(
    texts: DataFrame, lexicons: Sequence[Lexicon], carried: str
) -> DataFrame:
    """Return each text's `n_tokens` and maximal `segments`, using the lexicon for its `fold`."""
    segment_type = "struct<start:long,end:long,score:double>"
    schema = f"{carried} long, n_tokens long, segments array<{segment_type}>"
    return texts.mapInArrow(partial(_scan, lexicons, carried), schema)


def _scan(
    lexicons: Sequence[Lexicon], carried: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabularies = [pd.Index(lexicon.log_odds, dtype="int64") for lexicon in lexicons]
    log_odds = [
        np.array([*lexicon.log_odds.values(), lexicon.other]) for lexicon in lexicons
    ]
    for batch in split_text_batches(batches):
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            fold_batch = batch.filter(folds == fold)
            features, (starts, ends), bounds = _tokenize(fold_batch["text"])
            indices = map(vocabularies[fold].get_indexer, features)
            scores = log_odds[fold][
                reduce(lambda acc, x: np.where(acc >= 0, acc, x), indices)
            ]
            segments = [[] for _ in range(len(fold_batch))]
            for row in np.unique(
                np.searchsorted(bounds, np.flatnonzero(scores > 0), "right") - 1
            ):
                offset = bounds[row]
                segments[row] = [
                    (starts[offset + start], ends[offset + end - 1], score)
                    for start, end, score in maximal_segments(
                        scores[offset : bounds[row + 1]]
                    )
                ]
            segment_array = pa.array(segments, pa.list_(_SEGMENT))
            yield pa.record_batch(
                {
                    carried: fold_batch[carried],
                    "n_tokens": np.diff(bounds),
                    "segments": segment_array,
                }
            )


def _fit_calibration_curve(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit logistic regression on log(1 + evidence) with a Gaussian prior by damped Newton steps."""
    inputs = np.column_stack((np.ones(len(evidence)), np.log1p(evidence)))
    coefs = np.array(_CALIBRATION_PRIOR)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-inputs @ coefs))
        gradient = inputs.T @ (probs - labels) + _CALIBRATION_RIDGE * (
            coefs - _CALIBRATION_PRIOR
        )
        hessian = inputs.T * (
            probs * (1 - probs)
        ) @ inputs + _CALIBRATION_RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, 2 * np.abs(step).max())
    return float(coefs[0]), max(float(coefs[1]), 0.0)
