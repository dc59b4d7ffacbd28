"""Empirical Bayes estimates of the bad-outcome rate in hierarchical groups.

A group's outcomes are binomial, and its rate is drawn from a beta distribution around its parent's rate. The
overdispersion among siblings is estimated per level from all groups. Counts are first pooled bottom-up, weighted
so that no child, however large, counts for more than one draw from that distribution. Priors are then propagated
top-down, leaving out each child's own counts to avoid double counting.
"""

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.llm.spreading import attach, settle
from trailmill.plans.frames import aggregate

# Bounds on the overdispersion `rho` (intraclass correlation). A prior's effective sample size is `1 / rho - 1`.
MIN_SCATTER, MAX_SCATTER = 0.001, 0.9
# Fallback when there are too few siblings or repeated outcomes to estimate it.
DEFAULT_OVERDISPERSION = 0.1

_QUANTILE_BITS = 32


def with_posterior(groups: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the posterior `alpha, beta` of each group's bad-outcome rate to a staged table of counts `n` and `n_bad`.

    `levels` lists non-null columns: the group's unique key, then its ancestors' keys, nearest first. The top
    level uses the Jeffreys prior. A group with no outcomes gets the prior inferred from the rest of its hierarchy.
    """
    group_key, *ancestors = levels
    if not ancestors:
        return groups.selectExpr(
            "*", "n_bad + 0.5D AS alpha", "n - n_bad + 0.5D AS beta"
        )
    rho = estimate_overdispersion(groups, ancestors[0])
    weight = f"(1 / (1 + (n - 1) * {rho}D))"
    pooled = aggregate(
        groups,
        ancestors,
        "count(*) AS n_rows",
        f"sum(n * {weight}) n",
        f"sum(n_bad * {weight}) n_bad",
    )
    parents = settle(
        with_posterior(settle(pooled), ancestors).select(
            ancestors[0], "n_rows", "alpha", "beta"
        )
    )
    leave_one_out = attach(groups, parents, ancestors[0], group_key).selectExpr(
        *groups.columns,
        f"greatest(alpha - n_bad * {weight}, 1e-9) AS other_bad",
        f"greatest(beta - (n - n_bad) * {weight}, 1e-9) AS other_good",
    )
    # The prior's variance combines the overdispersion with the uncertainty in the parent's rate.
    discount = f"({1 - rho}D / (1 + {rho}D * (other_bad + other_good)))"
    return leave_one_out.selectExpr(
        *groups.columns,
        f"other_bad * {discount} + n_bad AS alpha",
        f"other_good * {discount} + (n - n_bad) AS beta",
    )


def estimate_overdispersion(groups: DataFrame, parent_key: str) -> float:
    """Estimate the overdispersion among sibling groups with the ANOVA estimator (Ridout et al., 1999)."""
    parent_stats = aggregate(
        groups.where("n > 0"),
        [parent_key],
        "count(*) AS n_groups",
        "sum(n) AS n",
        "sum(n_bad) AS n_bad",
        "sum(pow(n, 2)) AS squares",
        "sum(pow(n_bad, 2) / n) AS explained",
    )
    terms = (
        "n_groups - 1",
        "n - n_groups",
        "explained - pow(n_bad, 2) / n",
        "n_bad - explained",
        "n - squares / n",
    )
    totals = (
        parent_stats.where("n_groups > 1")
        .selectExpr(*(f"coalesce(sum({term}), 0)" for term in terms))
        .first()
    )
    dof_between, dof_within, between, within, size = totals
    if dof_within < 1 or between + within < 1e-9:
        return DEFAULT_OVERDISPERSION
    between = between / dof_between
    within = within / dof_within
    size = size / dof_between
    return min(
        max((between - within) / (between + (size - 1) * within), MIN_SCATTER),
        MAX_SCATTER,
    )


def posterior_lower_bound(confidence: float) -> Column:
    """Return the one-sided lower credible bound of the `alpha, beta` posterior at the given confidence level."""
    if not 0 < confidence < 1:
        raise ValueError("The confidence must lie between 0 and 1")

    def compute_lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        unique_params, inverse = np.unique(
            np.column_stack([alpha, beta]), axis=0, return_inverse=True
        )
        return pa.array(
            beta_quantile(*unique_params.T, 1 - confidence)[inverse.ravel()]
        )

    return F.arrow_udf(compute_lower_bound, "DOUBLE")("alpha", "beta")


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Compute the quantile of each beta distribution at `probability` by bisection."""
    log_gamma = np.vectorize(math.lgamma, [float])
    log_norm = log_gamma(alpha) + log_gamma(beta) - log_gamma(alpha + beta)
    x = np.full(len(alpha), 0.5)
    for bit in range(2, _QUANTILE_BITS + 1):
        # The continued fraction converges quickly only in the lower tail, so use symmetry for the upper tail.
        is_upper = x > (alpha + 1) / (alpha + beta + 2)
        a, b, y = np.where(is_upper, [beta, alpha, 1 - x], [alpha, beta, x])
        tail = np.exp(a * np.log(y) + b * np.log1p(-y) - log_norm) / (
            a * _continued_fraction(a, b, y)
        )
        x += np.where(np.where(is_upper, 1 - tail, tail) < probability, 1, -1) / 2**bit
    return x


def _continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the denominator of the incomplete beta function (DLMF 8.17.22) with Lentz's method."""
    value, rows = np.ones(len(x)), np.arange(len(x))
    numerators, denominators = np.ones(len(x)), np.full(len(x), np.inf)
    for n in count(1):
        m = n // 2
        term = (
            x
            * (-(a + m) * (a + b + m) if n % 2 else m * (b - m))
            / ((a + (n - 1)) * (a + n))
        )
        numerators, denominators = 1 + term / numerators, 1 + term / denominators
        value[rows] *= numerators / denominators
        if n % 2:
            active = np.abs(numerators / denominators - 1) > 1e-12
            rows, a, b, x, numerators, denominators = (
                v[active] for v in (rows, a, b, x, numerators, denominators)
            )
        if not len(rows):
            return value
