"""Sensitivity of the growth regressions to outliers, sampling variation and missing data."""

import logging
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import COHORT_BEFORE, FEATURES, TARGETS
from afterdeal.functions.distributions import NORMAL_MAD
from afterdeal.operators.bootstrap import fit_resamples
from afterdeal.operators.huber import fit_huber
from afterdeal.operators.imputation import impute
from afterdeal.operators.least_squares import RegressionSpec
from afterdeal.operators.ranks import exact_median
from afterdeal.operators.scaling import standardize
from afterdeal.operators.tallies import COPIES
from afterdeal.plans.growth import materialize_drivers
from afterdeal.plans.regression import (
    COEFFICIENTS_SCHEMA,
    GROWTH_MODEL,
    read_model_matrix,
    t_test,
)
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_export
from afterdeal.workspace import run_concurrently, materialize, create_small_dataframe

log = logging.getLogger(__name__)

# A threshold of this many standard deviations gives 95% efficiency under normal errors.
HUBER_TUNING = 1.345

# Not regression terms, but strong predictors of the missing values to impute.
AUXILIARY_COLUMNS = ("total_consideration", "revenue_3y", "margin_3y")


def robust_driver_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort_before: date = COHORT_BEFORE,
) -> DataFrame:
    """Refit the growth regressions with Huber loss to limit the influence of outliers.

    ``threshold`` is derived from the median absolute least-squares residual. The
    ``robust_convergence`` export records each fit's iteration count and whether it converged.
    """
    schema = f"{COEFFICIENTS_SCHEMA}, threshold double"
    matrix = read_model_matrix(spark, data_dir, cohort_before)
    matrix = materialize(matrix.select(*FEATURES, *TARGETS, COPIES))
    equations = GROWTH_MODEL.equations(matrix)
    fits, thresholds = {}, {}
    if equations and equations.supports_inference:
        initial_coefs = dict(zip(TARGETS, equations.solve().T))
        thresholds = _huber_thresholds(matrix, initial_coefs)
        fit_tasks = (
            partial(
                fit_huber,
                matrix,
                RegressionSpec(FEATURES, [name]),
                initial_coefs[name],
                thresholds[name],
            )
            for name in TARGETS
        )
        fits = dict(zip(TARGETS, run_concurrently(spark, fit_tasks)))

    convergence = [
        (target, fit.iterations, fit.converged) for target, fit in fits.items()
    ]
    for target, iterations, converged in convergence:
        level = logging.INFO if converged else logging.WARNING
        log.log(
            level,
            "Fit of %s: %d iterations, converged: %s",
            target,
            iterations,
            converged,
        )
    report = create_small_dataframe(
        spark, convergence, "target string, iterations int, converged boolean"
    )
    write_export(report, output_dir, "robust_convergence")
    rows = [
        (target, term, coefficient, thresholds[target])
        for target, fit in fits.items()
        for term, coefficient in zip(GROWTH_MODEL.terms, fit.coefficients)
    ]
    return create_small_dataframe(spark, rows, schema)


def _huber_thresholds(
    matrix: DataFrame, fits: dict[str, np.ndarray]
) -> dict[str, float]:
    abs_residuals = {
        name: F.abs(F.col(name) - GROWTH_MODEL.combine(fit))
        for name, fit in fits.items()
    }
    residuals = matrix.withColumns(abs_residuals).unpivot(
        COPIES, list(fits), "target", "size"
    )
    medians = exact_median(residuals, ["target"], "size", "median").collect()
    return {target: HUBER_TUNING / NORMAL_MAD * median for target, median in medians}


def bootstrap_driver_intervals(
    spark: SparkSession,
    data_dir: str,
    cohort_before: date = COHORT_BEFORE,
    resamples: int = 1000,
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the regression coefficients.

    Resampling is clustered by deal, since rows within a deal are not independent.
    """
    matrix = read_model_matrix(spark, data_dir, cohort_before)
    rows = []
    if equations := GROWTH_MODEL.equations(matrix):
        fits = fit_resamples(matrix, GROWTH_MODEL, "deal_id", resamples)
        rows = GROWTH_MODEL.labelled(
            equations.solve(), *np.percentile(fits, [2.5, 97.5], axis=0)
        )
    return create_small_dataframe(
        spark, rows, f"{COEFFICIENTS_SCHEMA}, ci_low double, ci_high double"
    )


def imputed_driver_importance(
    spark: SparkSession,
    data_dir: str,
    cohort_before: date = COHORT_BEFORE,
    imputations: int = 20,
) -> DataFrame:
    """Refit the growth regressions with multiple imputation instead of dropping incomplete deals.

    Uses every row with non-null growth targets, standardized as in ``model_matrix``. Estimates
    are pooled across imputations using Rubin's rules. ``missing_share`` is the fraction of a
    coefficient's variance that is due to missing values.
    """
    if imputations < 2:
        raise ValueError("Pooling takes at least two imputations.")
    columns = [*FEATURES, *TARGETS, *AUXILIARY_COLUMNS]
    drivers = materialize_drivers(Portfolio.read(spark, data_dir), cohort_before)
    # Seed from the raw values, because the low-order bits of a z-score vary with partitioning.
    seeded = drivers.withColumn("seed", F.xxhash64(*drivers.columns))
    with_targets = standardize(seeded, columns).dropna(subset=list(TARGETS))
    imputed = impute(with_targets, columns, "deal_id", imputations)
    product_sums = sorted(GROWTH_MODEL.sum_products(imputed, ["imputation"]).collect())
    normal_equations = [GROWTH_MODEL.unpack(row["sums"]) for row in product_sums]

    rows = []
    if normal_equations and all(
        system.supports_inference for system in normal_equations
    ):
        estimates = np.array([system.solve() for system in normal_equations])
        between_var = (1 + 1 / imputations) * estimates.var(axis=0, ddof=1)
        within_var = np.mean(
            [system.standard_errors() ** 2 for system in normal_equations], axis=0
        )
        total_var = between_var + within_var
        missing_share = np.divide(
            between_var, total_var, out=np.zeros_like(between_var), where=total_var > 0
        )
        pooled_dof = _pooled_dof(
            missing_share, imputations, normal_equations[0].degrees_of_freedom
        )
        pooled = GROWTH_MODEL.labelled(
            estimates.mean(axis=0), np.sqrt(total_var), pooled_dof, missing_share
        )
        rows = [
            (
                target,
                term,
                coef,
                std_error,
                *t_test(coef, std_error, dof),
                share,
                normal_equations[0].n_rows,
            )
            for target, term, coef, std_error, dof, share in pooled
        ]
    stats_schema = (
        "std_error double, t_value double, p_value double, missing_share double"
    )
    return create_small_dataframe(
        spark, rows, f"{COEFFICIENTS_SCHEMA}, {stats_schema}, n_rows bigint"
    )


def _pooled_dof(
    missing_share: np.ndarray, imputations: int, complete_dof: int
) -> np.ndarray:
    """Return the pooled degrees of freedom (Barnard and Rubin, 1999), with a minimum of one."""
    observed_dof = (
        (1 - missing_share) * complete_dof * (complete_dof + 1) / (complete_dof + 3)
    )
    return np.maximum(
        observed_dof / (1 + observed_dof * missing_share**2 / (imputations - 1)), 1
    )
