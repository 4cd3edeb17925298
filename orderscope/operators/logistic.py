"""Maximum-likelihood logistic regression for analyses that report the coefficients.

MLlib returns coefficients even when the likelihood has no unique maximum, as with collinear
features or separated outcomes. Newton's method detects both. Each iteration runs one aggregation
over the distinct feature combinations.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from orderscope.operators.reshape import aggregate

STEP_TOLERANCE = 1e-8
MAX_CONDITION_NUMBER = 1e11

# Relative differences below this are treated as floating-point error.
_NOISE_TOLERANCE = 1e-10


class _LikelihoodState(NamedTuple):
    """The log-likelihood, gradient and information matrix (negative Hessian) at given coefficients."""

    likelihood: float
    gradient: np.ndarray
    information: np.ndarray


def outcome_counts(df: DataFrame, features: Sequence[str], outcome: str) -> DataFrame:
    """Count the `trials` and `events` for each combination of features."""
    return aggregate(df, *features, trials=count("*"), events=count_if(outcome))


def fit_logistic(counts_df: DataFrame, features: Sequence[str]) -> list[float] | None:
    """Return the intercept and feature coefficients, or None if no unique finite maximum exists.

    `counts_df` is the materialized result of `outcome_counts`. There is no iteration limit: the fit
    stops when it converges or detects that it cannot converge.
    """
    coefficients = np.zeros(len(features) + 1)
    step = np.zeros(len(features) + 1)
    best_likelihood, previous_gain = -np.inf, np.inf
    while state := _evaluate_likelihood(counts_df, features, coefficients, step):
        if state.likelihood < best_likelihood - _NOISE_TOLERANCE * abs(best_likelihood):
            step /= 2
            if _is_negligible_step(step, coefficients):
                return coefficients.tolist()
            continue
        if not _is_well_conditioned(state.information):
            break
        coefficients = coefficients + step
        best_likelihood = state.likelihood
        step = np.linalg.solve(state.information, state.gradient)
        # Near the maximum, the predicted gain keeps shrinking until rounding error dominates.
        gain = state.gradient @ step
        if _is_negligible_step(
            step, coefficients
        ) or previous_gain <= gain < _NOISE_TOLERANCE * abs(best_likelihood):
            return (coefficients + step).tolist()
        previous_gain = gain
    return None


def _is_negligible_step(step: np.ndarray, coefficients: np.ndarray) -> bool:
    return np.all(np.abs(step) < STEP_TOLERANCE * (1 + np.abs(coefficients)))


def _has_separation(direction: Column) -> Column:
    """Build an aggregate that is true if adding `direction` to the log-odds worsens no row's fit.

    The outcomes are then separated, and the likelihood keeps increasing along that direction.
    """
    has_outcome = col("events") > 0, col("events") < col("trials")
    violation = greatest(
        when(has_outcome[0], -direction), when(has_outcome[1], direction)
    )
    return F.max(violation) < _NOISE_TOLERANCE * F.max(F.abs(direction))


def _evaluate_likelihood(
    counts_df: DataFrame,
    features: Sequence[str],
    coefficients: np.ndarray,
    step: np.ndarray,
) -> _LikelihoodState | None:
    """Return the state at `coefficients + step`, or None for empty input or separated outcomes."""
    terms = [lit(1.0), *(col(name).cast("double") for name in features)]
    log_odds, log_odds_delta = (
        sum(float(weight) * term for weight, term in zip(weights, terms))
        for weights in (coefficients + step, step)
    )
    p_event, p_non_event = col("_yes"), col("_no")
    events = col("events")
    non_events = col("trials") - col("events")
    # Compute both probabilities directly, as subtracting from 1 loses precision in the smaller one.
    probabilities = {"_yes": 1 / (1 + exp(-log_odds)), "_no": 1 / (1 + exp(log_odds))}
    residual = events * p_non_event - non_events * p_event
    variance = col("trials") * p_event * p_non_event
    log_likelihood = events * _log_probability(
        log_odds
    ) + non_events * _log_probability(-log_odds)
    upper_indices = np.triu_indices(len(terms))
    sums = aggregate(
        counts_df.withColumns(probabilities),
        likelihood=F.sum(log_likelihood),
        gradient=array(*(F.sum(residual * term) for term in terms)),
        information=array(
            *(F.sum(variance * terms[i] * terms[j]) for i, j in zip(*upper_indices))
        ),
        separated=_has_separation(log_odds) | _has_separation(log_odds_delta),
    ).first()
    if sums.likelihood is None or sums.separated:
        return None
    information = np.zeros((len(terms), len(terms)))
    information[upper_indices] = information.T[upper_indices] = sums.information
    return _LikelihoodState(sums.likelihood, np.array(sums.gradient), information)


def _log_probability(log_odds: Column) -> Column:
    """Compute the log-sigmoid, staying accurate even when the probability rounds to 0 or 1."""
    return least(log_odds, lit(0.0)) - log1p(exp(-F.abs(log_odds)))


def _is_well_conditioned(information: np.ndarray) -> bool:
    scale = np.sqrt(np.diag(information))
    if not np.all(scale > 0):
        return False
    return np.linalg.cond(information / np.outer(scale, scale)) < MAX_CONDITION_NUMBER
