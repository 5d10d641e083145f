"""Huber regression with one aggregation per iteration.

The loss is quadratic for residuals within a threshold and linear beyond it. Iteratively
reweighted least squares (IRLS) always reduces the loss but converges slowly. Newton's method
is exact once the inliers are identified, but may overshoot until then. Each iteration
evaluates both steps and intermediate damped steps in one pass, and keeps the best.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdeal.functions.arrays import array_literal
from afterdeal.operators.least_squares import RegressionSpec, NormalEquations
from afterdeal.operators.tallies import COPIES

# Weight of the outliers in the Hessian approximation: 0 gives a Newton step, 1 an IRLS step.
_DAMPING = (0.0, 0.01, 0.2, 1.0)


@dataclass(frozen=True)
class HuberFit:
    coefficients: np.ndarray
    iterations: int
    converged: bool


def fit_huber(
    rows: DataFrame,
    model: RegressionSpec,
    start: np.ndarray,
    threshold: float,
    tolerance: float = 1e-8,
    max_iterations: int = 200,
) -> HuberFit:
    """Minimize the Huber loss of a single-target ``model`` on materialized, count-weighted rows."""
    if threshold == 0:
        return HuberFit(start, 0, True)
    candidates = np.array([start])
    for iteration in range(1, max_iterations + 1):
        inlier_sums, outlier_sums = _weighted_sums(rows, model, candidates, threshold)
        # Huber loss up to a constant offset of half the squared threshold per row.
        losses = (
            inlier_sums[:, -1, -1] + threshold**2 * inlier_sums[:, 0, 0]
        ) / 2 + outlier_sums[:, -1, -1]
        best = losses.argmin()
        coefficients = candidates[best]
        steps = np.array(
            [
                _solve_step(inlier_sums[best], outlier_sums[best], damping)
                for damping in _DAMPING
            ]
        )
        if np.abs(steps).max() < tolerance:
            return HuberFit(coefficients, iteration, True)
        candidates = coefficients + steps
    return HuberFit(coefficients, max_iterations, False)


def _weighted_sums(
    rows: DataFrame, model: RegressionSpec, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Sum weighted cross-products of terms and residual per candidate, for inliers and outliers."""
    (target,) = model.targets
    prediction_sql = " + ".join(
        f"beta[{i}] * {name}" for i, name in enumerate(["1D", *model.features])
    )
    abs_residual = F.abs("residual")
    scored_df = (
        rows.select(
            "*", F.posexplode(array_literal(candidates)).alias("candidate", "beta")
        )
        .withColumn("residual", F.col(target) - F.expr(prediction_sql))
        .withColumn("beyond", (abs_residual > threshold).cast("int"))
        .withColumn(
            "weight",
            F.col(COPIES) * (threshold / F.greatest(abs_residual, F.lit(threshold))),
        )
    )
    residual_model = RegressionSpec(model.features, ["residual"])
    n_cols = len(model.terms) + 1
    sums = np.zeros((2, len(candidates), n_cols, n_cols))
    for row in residual_model.sum_products(
        scored_df, ["beyond", "candidate"], "weight"
    ).collect():
        sums[row["beyond"], row["candidate"]] = residual_model.unpack(
            row["sums"]
        ).products
    return sums


def _solve_step(
    inlier_sums: np.ndarray, outlier_sums: np.ndarray, damping: float
) -> np.ndarray:
    products = inlier_sums + outlier_sums
    products[:-1, :-1] = (inlier_sums + damping * outlier_sums)[:-1, :-1]
    return NormalEquations(products, len(products) - 1).solve()[:, 0]
