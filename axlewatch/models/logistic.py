"""A supervised baseline: ridge logistic regression of the label on the standardized measures.

With four coefficients the Hessian is as cheap to aggregate as the gradient. Newton's method then
converges to full precision in under ten scans, whereas L-BFGS needs dozens.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from axlewatch.functions.measures import has_finite_inputs
from axlewatch.functions.metrics import LABEL, is_labelled
from axlewatch.runtime import dataframe_from_rows
from axlewatch.schemas import MEASURES, record

TERMS = ("intercept", *MEASURES)

_COEFFICIENT = record(term="string", coefficient="double", training_rows="long")
_MAX_SCANS = 100
# Newton's method converges quadratically, so iterating past a step this small gains no precision.
_FINAL_STEP = 1e-6


class _ObjectiveResult(NamedTuple):
    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_logistic(df: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Fit coefficients that minimize mean log loss plus `l2_penalty` times the squared weights.

    The intercept is not penalized. The result is empty unless both classes are present.
    """
    training_df = df.where(is_labelled() & has_finite_inputs())
    row_count, base_rate, means, stddevs = training_df.agg(
        count("*"),
        avg(LABEL),
        array(*map(avg, MEASURES)),
        array(*map(stddev_pop, MEASURES)),
    ).first()
    if not row_count or base_rate in (0, 1):
        return dataframe_from_rows(df.sparkSession, _COEFFICIENT)

    standardized_cols = [
        ((col(measure) - mean) / stddev if stddev else lit(0.0)).alias(measure)
        for measure, mean, stddev in zip(MEASURES, means, stddevs)
    ]
    features_df = training_df.select(
        LABEL, lit(1.0).alias("intercept"), *standardized_cols
    )
    initial_weights = np.zeros(len(TERMS))
    initial_weights[0] = math.log(base_rate / (1 - base_rate))
    coefficient_rows = [
        {"term": term, "coefficient": coefficient, "training_rows": row_count}
        for term, coefficient in zip(
            TERMS, _minimize(features_df, initial_weights, l2_penalty)
        )
    ]
    return dataframe_from_rows(df.sparkSession, _COEFFICIENT, coefficient_rows)


def _minimize(df: DataFrame, weights: np.ndarray, l2_penalty: float) -> np.ndarray:
    best_loss, step = math.inf, np.zeros_like(weights)
    for _ in range(_MAX_SCANS):
        objective = _evaluate_objective(df, weights - step, l2_penalty)
        if objective.loss <= best_loss:
            weights = weights - step
            best_loss = objective.loss
            step = np.linalg.solve(objective.hessian, objective.gradient)
        else:
            step = step / 2
        if np.abs(step).max() < _FINAL_STEP:
            return weights - step
    raise ArithmeticError(f"logistic regression did not converge in {_MAX_SCANS} scans")


def _evaluate_objective(
    df: DataFrame, weights: np.ndarray, l2_penalty: float
) -> _ObjectiveResult:
    margin = " + ".join(
        f"{weight!r}D * {term}" for weight, term in zip(weights.tolist(), TERMS)
    )
    gradient_exprs = [f"avg((chance - {LABEL}) * {term})" for term in TERMS]
    upper_idx = np.triu_indices(len(TERMS))
    hessian_exprs = [
        f"avg(chance * (1 - chance) * {TERMS[i]} * {TERMS[j]})"
        for i, j in zip(*upper_idx)
    ]
    loss, gradient, upper_triangle = (
        df.selectExpr("*", f"{margin} AS margin")
        .selectExpr("*", "1 / (1 + exp(-margin)) AS chance")
        .selectExpr(
            f"avg(greatest(margin, 0D) + log1p(exp(-abs(margin))) - {LABEL} * margin)",
            f"array({', '.join(gradient_exprs)})",
            f"array({', '.join(hessian_exprs)})",
        )
        .first()
    )
    hessian = np.zeros((len(TERMS), len(TERMS)))
    hessian[upper_idx] = hessian.T[upper_idx] = upper_triangle
    ridge = l2_penalty * np.array([term != "intercept" for term in TERMS])
    return _ObjectiveResult(
        loss + ridge @ weights**2,
        gradient + 2 * ridge * weights,
        hessian + np.diag(2 * ridge),
    )
