"""A stratified Cox proportional-hazards model using the Breslow method for ties.

Each Newton-Raphson iteration is one Spark job over the distinct (stratum, day, covariates)
patterns. Only the log-likelihood, gradient and information matrix are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, zip_longest
from operator import mul
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, log

from trialframe.errors import ConvergenceError
from trialframe.operators.reshape import create_literal_df
from trialframe.plans.models.retention import count_at_risk
from trialframe.workspace import checkpoint

MAX_ITERATIONS = 500
STEP_TOLERANCE = 1e-9
# Covariates are scaled to a range of 1, so larger coefficients would overflow exp().
_MAX_COEFFICIENT_SUM = 500.0
# The information matrix is treated as singular if an eigenvalue per event is below this.
_MIN_INFORMATION = 1e-11
# Halve the step if it lowers the log-likelihood by more than this relative tolerance.
_LIKELIHOOD_TOLERANCE = 1e-10


@dataclass(frozen=True)
class CoxFit:
    """A fitted Cox model. Estimates are empty if the likelihood has no unique finite maximum."""

    covariates: Sequence[str]
    n_subjects: int
    n_events: int
    iterations: int = 0
    hazard_ratios: Sequence[float] = ()
    std_errors: Sequence[float] = ()
    """Standard errors of the coefficients (log hazard ratios)."""

    @property
    def converged(self) -> bool:
        """Whether a unique finite maximum was found."""
        return bool(self.hazard_ratios)

    def estimates(self, spark: SparkSession) -> DataFrame:
        """Return the hazard ratios and standard errors, one row per covariate."""
        rows = zip_longest(self.covariates, self.hazard_ratios, self.std_errors)
        return create_literal_df(
            spark,
            [(*row, self.n_subjects, self.n_events) for row in rows],
            "covariate string, hazard_ratio double, std_error double,"
            " n_subjects long, n_dropouts long",
        )

    def convergence(self, spark: SparkSession) -> DataFrame:
        """Return a single row with the convergence status and iteration count."""
        rows = [(self.converged, self.iterations)]
        return create_literal_df(spark, rows, "converged boolean, iterations int")


class _Likelihood(NamedTuple):
    value: float
    gradient: np.ndarray
    information: np.ndarray


def fit_cox(
    follow_up_df: DataFrame,
    covariates: Sequence[str],
    stratum: str,
    max_iterations: int = MAX_ITERATIONS,
) -> CoxFit:
    """Fit the hazard of ``dropout`` over ``day_no``, with risk sets formed within each stratum.

    Returns estimates on convergence, or a fit without estimates if the information matrix is
    singular. Raises ``ConvergenceError`` if neither happens within ``max_iterations``.
    """
    patterns_df = checkpoint(
        follow_up_df.groupBy(col(stratum).alias("stratum"), "day_no", *covariates).agg(
            count("*").alias("n"), count_if("dropout").alias("events")
        )
    )
    n_subjects, n_events, min_values, max_values = patterns_df.agg(
        F.sum("n"),
        F.sum("events"),
        array(*map(F.min, covariates)),
        array(*map(F.max, covariates)),
    ).first()
    if not n_events or any(low == high for low, high in zip(min_values, max_values)):
        return CoxFit(covariates, n_subjects or 0, n_events or 0)

    ranges = np.subtract(max_values, min_values)
    scaled_covariates = {
        name: (col(name) - (low + high) / 2) / (high - low)
        for name, low, high in zip(covariates, min_values, max_values)
    }
    patterns_df = patterns_df.withColumns(scaled_covariates)

    beta = np.zeros(len(covariates))
    step = np.zeros(len(covariates))
    best_loglik = -np.inf
    for iteration in range(1, max_iterations + 1):
        while np.abs(beta + step).sum() > _MAX_COEFFICIENT_SUM:
            step /= 2
        likelihood = _evaluate_likelihood(patterns_df, covariates, beta + step)
        if likelihood.value < best_loglik - _LIKELIHOOD_TOLERANCE * abs(best_loglik):
            step /= 2
            continue
        beta, best_loglik = beta + step, likelihood.value
        if (
            np.linalg.eigvalsh(likelihood.information).min()
            < _MIN_INFORMATION * n_events
        ):
            return CoxFit(covariates, n_subjects, n_events, iteration)
        covariance = np.linalg.inv(likelihood.information)
        step = covariance @ likelihood.gradient
        if np.abs(step).max() < STEP_TOLERANCE:
            hazard_ratios = np.exp((beta + step) / ranges).tolist()
            std_errors = (np.sqrt(np.diag(covariance)) / ranges).tolist()
            return CoxFit(
                covariates, n_subjects, n_events, iteration, hazard_ratios, std_errors
            )
    raise ConvergenceError(
        f"the Cox model has not settled after {max_iterations} iterations"
    )


def _evaluate_likelihood(
    patterns_df: DataFrame, covariates: Sequence[str], beta: np.ndarray
) -> _Likelihood:
    x = [col(name) for name in covariates]
    indices = range(len(x))
    index_pairs = list(combinations_with_replacement(indices, 2))
    events, weight = col("events"), col("weight")

    moments = {"s": weight}
    moments |= {f"s{i}": weight * x[i] for i in indices}
    moments |= {f"s{i}_{j}": weight * x[i] * x[j] for i, j in index_pairs}
    risk_sets_df = (
        patterns_df.withColumn(
            "weight", col("n") * exp(sum(map(mul, x, beta.tolist())))
        )
        .groupBy("stratum", "day_no")
        .agg(
            F.sum(events).alias("events"),
            *[F.sum(events * x[i]).alias(f"observed{i}") for i in indices],
            *[F.sum(value).alias(name) for name, value in moments.items()],
        )
        .withColumns({name: count_at_risk(name, ["stratum"]) for name in moments})
        .where(events > 0)
    )

    def mean(suffix: int | str) -> Column:
        return col(f"s{suffix}") / col("s")

    log_normaliser, observed, expected, upper_triangle = risk_sets_df.agg(
        F.sum(events * log("s")),
        array(*[F.sum(f"observed{i}") for i in indices]),
        array(*[F.sum(events * mean(i)) for i in indices]),
        array(
            *[
                F.sum(events * (mean(f"{i}_{j}") - mean(i) * mean(j)))
                for i, j in index_pairs
            ]
        ),
    ).first()
    information = np.zeros((len(x), len(x)))
    for (i, j), value in zip(index_pairs, upper_triangle):
        information[i, j] = information[j, i] = value
    return _Likelihood(
        beta @ observed - log_normaliser, np.subtract(observed, expected), information
    )
