"""Least squares regressions of EBITDA growth on the deal attributes in the model matrix.

Each job reduces the matrix to sums of cross products in a single aggregation, weighting
duplicate rows by their frequency.
"""

import logging
import operator
from datetime import date
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import COHORT_BEFORE, FEATURES, SHOCK_START, TARGETS, YEAR_PAIR
from afterdeal.functions.distributions import student_t_two_sided
from afterdeal.operators.least_squares import RegressionSpec
from afterdeal.operators.skew import skew_join
from afterdeal.operators.tallies import COPIES, expand
from afterdeal.plans.deals import unique_deals
from afterdeal.plans.growth import (
    cohort_entries,
    materialize_drivers,
    to_drivers,
    to_standardized_matrix,
)
from afterdeal.sources.layout import SHEET_YEARS, STANDARD_LAYOUT, Layout
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_exports
from afterdeal.workspace import run_concurrently, materialize, create_small_dataframe

log = logging.getLogger(__name__)

GROWTH_MODEL = RegressionSpec(FEATURES, TARGETS)
COEFFICIENTS_SCHEMA = "target string, term string, coefficient double"
RESIDUALS_SCHEMA = (
    "deal_id bigint, target string, actual double, fitted double, residual double, "
    "leverage double, cooks_distance double"
)

PENALTIES = (0.0, 0.01, 0.1, 1.0, 10.0)
MIN_P_VALUE = 1e-8

# A row with leverage this close to 1 fully determines its own fitted value.
_FULL_LEVERAGE = 1 - 1e-9


def read_model_matrix(
    spark: SparkSession, data_dir: str, cohort_before: date
) -> DataFrame:
    """Build the frequency-weighted model matrix from the stored portfolio."""
    return to_standardized_matrix(
        materialize_drivers(Portfolio.read(spark, data_dir), cohort_before)
    )


def fit_growth_model(
    matrix: DataFrame, model: RegressionSpec = GROWTH_MODEL
) -> DataFrame:
    """Fit the model and return a coefficient per target and term, with the matrix's ``n_rows``."""
    equations = model.equations(matrix)
    if equations:
        rows = [(*row, equations.n_rows) for row in model.labelled(equations.solve())]
    else:
        rows = []
        log.warning(
            "The model matrix is empty, so nothing is fitted: either no deal of the cohort has "
            "all growth drivers, or one of them is constant. See cohort_attrition."
        )
    return create_small_dataframe(
        matrix.sparkSession, rows, f"{COEFFICIENTS_SCHEMA}, n_rows bigint"
    )


def build_importance_exports(
    fit: DataFrame, targets: tuple[str, ...]
) -> dict[str, DataFrame]:
    """Return the coefficients for each target, keyed by export name."""
    coefficients = fit.drop("n_rows")
    return {
        f"importance_{name}": coefficients.where(F.col("target") == name)
        for name in targets
    }


def driver_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort_before: date = COHORT_BEFORE,
    features: tuple[str, ...] = FEATURES,
    targets: tuple[str, ...] = TARGETS,
    year_pair: tuple[int, int] = YEAR_PAIR,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Regress EBITDA growth on standardized deal attributes, and export the coefficients.

    ``features`` and ``targets`` can be any ``model_matrix`` columns. Collinear terms get the
    minimum-norm solution. An empty matrix logs a warning and produces empty exports.
    """
    drivers = materialize_drivers(
        Portfolio.read(spark, data_dir, layout), cohort_before, year_pair
    )
    fit = fit_growth_model(
        to_standardized_matrix(drivers), RegressionSpec(features, targets)
    )
    write_exports(build_importance_exports(fit, targets), output_dir)
    return fit.drop("n_rows")


def driver_significance(
    spark: SparkSession, data_dir: str, cohort_before: date = COHORT_BEFORE
) -> DataFrame:
    """Fit the growth regressions and report standard errors, t-tests and R-squared.

    The result is empty unless the matrix has more rows than terms and no collinear terms.
    """
    equations = GROWTH_MODEL.equations(
        read_model_matrix(spark, data_dir, cohort_before)
    )
    rows = []
    if equations and equations.supports_inference:
        r_squared = dict(zip(TARGETS, equations.r_squared()))
        estimates = GROWTH_MODEL.labelled(
            equations.solve(), equations.standard_errors()
        )
        for target, term, coefficient, std_error in estimates:
            test_result = t_test(coefficient, std_error, equations.degrees_of_freedom)
            rows.append(
                (
                    target,
                    term,
                    coefficient,
                    std_error,
                    *test_result,
                    r_squared[target],
                    equations.n_rows,
                )
            )
    stats_schema = "std_error double, t_value double, p_value double, r_squared double"
    return create_small_dataframe(
        spark, rows, f"{COEFFICIENTS_SCHEMA}, {stats_schema}, n_rows bigint"
    )


def t_test(
    coefficient: float, std_error: float, dof: float
) -> tuple[float | None, float | None]:
    """Return the t-statistic and two-sided p-value; both are None if ``std_error`` is zero."""
    if std_error == 0:
        return None, None
    p_value = student_t_two_sided(coefficient / std_error, dof)
    return coefficient / std_error, p_value if p_value >= MIN_P_VALUE else 0.0


def driver_residuals(
    spark: SparkSession, data_dir: str, cohort_before: date = COHORT_BEFORE
) -> DataFrame:
    """Compute per-deal residuals and influence diagnostics for the growth regressions.

    Values are in standardized units. ``leverage`` measures how unusual a deal's attributes are,
    and ``cooks_distance`` measures how much the fit would change if the deal were removed.
    """
    matrix = read_model_matrix(spark, data_dir, cohort_before)
    equations = GROWTH_MODEL.equations(matrix)
    if not (equations and equations.supports_inference):
        return create_small_dataframe(spark, [], RESIDUALS_SCHEMA)

    def build_diagnostics(
        target: str, coefficients: np.ndarray, variance: float
    ) -> Column:
        fitted = GROWTH_MODEL.combine(coefficients)
        leverage = F.col("leverage")
        residual = F.col(target) - fitted
        cooks_distance = F.try_divide(
            residual**2 * leverage,
            equations.n_terms * float(variance) * (1 - leverage) ** 2,
        )
        return F.struct(
            F.lit(target).alias("target"),
            F.col(target).alias("actual"),
            fitted.alias("fitted"),
            residual.alias("residual"),
            leverage,
            F.when(leverage < _FULL_LEVERAGE, cooks_distance).alias("cooks_distance"),
        )

    # Whitening makes the terms orthonormal, so leverage is the transformed row's squared norm.
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(equations.xx))
    with_leverage = matrix.withColumn(
        "leverage", sum(GROWTH_MODEL.combine(axis) ** 2 for axis in whitening_matrix)
    )
    diagnostics = map(
        build_diagnostics, TARGETS, equations.solve().T, equations.error_variances()
    )
    return expand(
        with_leverage.select("deal_id", F.inline(F.array(*diagnostics)), COPIES)
    )


def driver_importance_by_vintage(
    spark: SparkSession, data_dir: str, cohort_before: date = COHORT_BEFORE
) -> DataFrame:
    """Fit the growth regressions per acquisition year to check coefficient stability.

    Z-scores are computed over the whole cohort, not per vintage.
    """
    portfolio = Portfolio.read(spark, data_dir)
    matrix = to_standardized_matrix(materialize_drivers(portfolio, cohort_before))
    vintages = unique_deals(portfolio).select("deal_id", "vintage").dropna()
    vintage_sums = GROWTH_MODEL.sum_products(
        skew_join(matrix, vintages, ["deal_id"]), ["vintage"]
    )
    return GROWTH_MODEL.solve_groups(vintage_sums)


def driver_importance_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the growth regressions for each horizon from year two to year five.

    Each horizon has its own z-scores and its own cohort: deals with at least that many years
    of history before the shock. The tables are joined only once, for the largest cohort.
    """
    cutoffs = {
        horizon: SHOCK_START.replace(year=SHOCK_START.year - horizon)
        for horizon in range(2, SHEET_YEARS + 1)
    }
    entries = materialize(
        cohort_entries(Portfolio.read(spark, data_dir), max(cutoffs.values()))
    )

    def fit_horizon(horizon: int) -> DataFrame:
        drivers = to_drivers(
            entries.where(F.col("first_date") < cutoffs[horizon]), (1, horizon)
        )
        return fit_growth_model(to_standardized_matrix(drivers)).select(
            F.lit(horizon).alias("horizon"), "*"
        )

    fits = run_concurrently(
        spark, (partial(fit_horizon, horizon) for horizon in cutoffs)
    )
    return reduce(DataFrame.unionByName, fits)


def driver_cross_validation(
    spark: SparkSession,
    data_dir: str,
    cohort_before: date = COHORT_BEFORE,
    folds: int = 5,
) -> DataFrame:
    """Run k-fold cross-validation on the growth regressions and report RMSE per ridge penalty.

    Folds are assigned by deal ID. Each fold is predicted from a ridge fit on the other folds;
    both the fits and their held-out errors are derived from per-fold sums of cross products.
    """
    matrix = read_model_matrix(spark, data_dir, cohort_before)
    with_fold = matrix.withColumn("fold", F.pmod("deal_id", F.lit(folds)))
    fold_sums = sorted(GROWTH_MODEL.sum_products(with_fold, ["fold"]).collect())
    fold_equations = [GROWTH_MODEL.unpack(row["sums"]) for row in fold_sums]
    n_rows = sum(equations.n_rows for equations in fold_equations)

    def evaluate_fold(penalty: float, fold: int) -> np.ndarray:
        train_equations = reduce(
            operator.add, fold_equations[:fold] + fold_equations[fold + 1 :]
        )
        return fold_equations[fold].squared_errors(train_equations.solve(penalty))

    rows = []
    if len(fold_equations) > 1:
        squared_errors = [
            sum(evaluate_fold(p, fold) for fold in range(len(fold_equations)))
            for p in PENALTIES
        ]
        for target, rmse in zip(TARGETS, np.sqrt(np.array(squared_errors) / n_rows).T):
            best_index = int(np.isclose(rmse, rmse.min(), rtol=1e-12, atol=0).argmax())
            rows += [
                (target, p, n_rows, rmse[i], i == best_index)
                for i, p in enumerate(PENALTIES)
            ]
    schema = (
        "target string, penalty double, n_rows bigint, rmse double, is_best boolean"
    )
    return create_small_dataframe(spark, rows, schema)
