"""Classification metrics as aggregate and scalar expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

LABEL = "is_anomaly"


def is_labelled() -> Column:
    return col(LABEL).isin(0, 1)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def confusion_counts(prediction: Column) -> list[Column]:
    """Return confusion matrix aggregates over labelled rows, excluding null predictions."""
    is_positive = col(LABEL) == 1
    is_negative = col(LABEL) == 0
    return [
        count_if(prediction & is_positive).alias("true_positives"),
        count_if(prediction & is_negative).alias("false_positives"),
        count_if(~prediction & is_positive).alias("false_negatives"),
        count_if(~prediction & is_negative).alias("true_negatives"),
    ]


def classification_metrics(
    tp_col: str = "true_positives",
    fp_col: str = "false_positives",
    fn_col: str = "false_negatives",
) -> dict[str, Column]:
    """Compute precision, recall and F1 for one class from its confusion matrix counts.

    F1 uses a single division of integer counts, so equally good classifiers tie exactly.
    """
    tp = col(tp_col)
    fp = col(fp_col)
    fn = col(fn_col)
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
