import logging
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from afterdeal.domain import DEAL_ATTRIBUTES, TARGETS
from afterdeal.operators.least_squares import RegressionSpec
from afterdeal.plans import regression
from tests.fits import (
    TERMS,
    index_by_term,
    coefficients,
    build_design_matrix,
    fit_least_squares,
    load_model_matrix,
)
from tests.support import assert_same_rows, run_reference_sql, to_pandas


def build_normal_equations(spark, rows):
    weighted_df = spark.createDataFrame(rows, "x1 long, x2 long, y long, copies long")
    return RegressionSpec(["x1", "x2"], ["y"]).equations(weighted_df)


def test_perfect_fit_has_zero_standard_errors(spark):
    equations = build_normal_equations(
        spark, [(0, 0, 1, 1), (1, 0, 3, 5), (0, 1, -2, 1), (1, 1, 0, 1)]
    )
    assert equations.solve()[:, 0] == pytest.approx([1, 2, -3])
    assert equations.n_rows == 8 and equations.supports_inference
    assert not equations.standard_errors().any()
    assert regression.t_test(2.0, 0.0, 5) == (None, None)


def test_collinear_terms_yield_minimum_norm_solution(spark):
    equations = build_normal_equations(
        spark, [(-1, -2, -2, 3), (0, 0, 0, 3), (1, 2, 2, 3)]
    )
    assert equations.solve()[:, 0] == pytest.approx([0, 0.4, 0.8])
    assert not equations.supports_inference


def test_driver_importance_matches_reference(spark, awkward_dir, tmp_path):
    result = regression.driver_importance(spark, awkward_dir, str(tmp_path))
    assert_same_rows(result, coefficients(load_model_matrix(awkward_dir)))
    assert {path.name for path in tmp_path.iterdir()} == {
        f"importance_{name}" for name in TARGETS
    }


def test_empty_model_matrix_logs_warning(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING):
        result = regression.driver_importance(
            spark, awkward_dir, cohort_before=date(2000, 1, 1)
        )
    assert result.isEmpty() and "model matrix is empty" in caplog.text


def test_driver_significance_matches_reference(spark, awkward_dir):
    matrix = load_model_matrix(awkward_dir)
    x = build_design_matrix(matrix)
    dof = len(matrix) - len(TERMS)
    result = to_pandas(regression.driver_significance(spark, awkward_dir))
    for target in TARGETS:
        actual, beta = index_by_term(result, target), fit_least_squares(matrix, target)
        rss = ((matrix[target] - x @ beta) ** 2).sum()
        std_errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / dof)
        assert list(actual["std_error"]) == pytest.approx(std_errors)
        assert list(actual["t_value"]) == pytest.approx(beta / std_errors)
        assert list(actual["p_value"]) == pytest.approx(
            [_integrated_tail(t, dof) for t in beta / std_errors], abs=1e-8
        )
        r_squared = 1 - rss / (len(matrix) * matrix[target].var(ddof=0))
        assert list(actual["r_squared"]) == pytest.approx([r_squared] * len(TERMS))
        assert set(actual["n_rows"]) == {len(matrix)}


def _integrated_tail(t: float, dof: int) -> float:
    grid = np.linspace(0, abs(t), 200_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    return 1 - 2 * np.trapezoid(scale * (1 + grid**2 / dof) ** (-(dof + 1) / 2), grid)


def test_residuals_and_influence_match_leave_one_out_reference(spark, awkward_dir):
    matrix = load_model_matrix(awkward_dir)
    x, expected = build_design_matrix(matrix), []
    for target in TARGETS:
        fitted = x @ fit_least_squares(matrix, target)
        variance = ((matrix[target] - fitted) ** 2).sum() / (len(matrix) - len(TERMS))
        fitted_deltas = [
            fitted - x @ fit_least_squares(matrix.drop(row), target)
            for row in matrix.index
        ]
        diagnostics = {
            "target": target,
            "actual": matrix[target],
            "fitted": fitted,
            "residual": matrix[target] - fitted,
            "leverage": np.diag(x @ np.linalg.pinv(x)),
            "cooks_distance": np.square(fitted_deltas).sum(axis=1)
            / (len(TERMS) * variance),
        }
        expected.append(matrix[["deal_id"]].assign(**diagnostics))
    result = regression.driver_residuals(spark, awkward_dir)
    assert_same_rows(result, pd.concat(expected, ignore_index=True))


def group_by_vintage(data_dir: str):
    vintages = run_reference_sql("deal_dimension", data_dir).to_pandas()[
        ["deal_id", "vintage"]
    ]
    return (
        load_model_matrix(data_dir)
        .merge(vintages.dropna().astype("int64"))
        .groupby("vintage")
    )


def test_fixture_includes_vintage_with_fewer_rows_than_terms(awkward_dir):
    assert group_by_vintage(awkward_dir).size().min() < len(TERMS)


def test_fits_separate_model_per_vintage(spark, awkward_dir):
    groups = group_by_vintage(awkward_dir)
    fits = [
        coefficients(rows).assign(vintage=year, n_rows=len(rows))
        for year, rows in groups
    ]
    result = regression.driver_importance_by_vintage(spark, awkward_dir)
    assert_same_rows(
        result, pd.concat(fits, ignore_index=True)[result.columns], tolerance=1e-7
    )


def test_selects_and_standardizes_cohort_per_horizon(spark, awkward_dir):
    master, audit, sheets = (
        run_reference_sql(name, awkward_dir).to_pandas(integer_object_nulls=True)
        for name in ("clean_deal_master", "acquisition_date_audit", "sheet_metrics")
    )
    master = master.dropna(subset="deal_id").astype({"deal_id": "int64"})
    sheets = sheets.replace({"ebitda": 0.0, "revenue": 0.0}, np.nan)
    sheets = sheets.assign(margin=sheets.ebitda / sheets.revenue).drop(
        columns="expected_ebitda"
    )
    fits = []
    for horizon in range(2, 6):
        start_metrics, end_metrics = (
            sheets[sheets.rel_year == y].drop(columns="rel_year")
            for y in (0, horizon - 1)
        )
        pairs = start_metrics.merge(
            end_metrics, on=["workbook", "sheet", "deal_id"], suffixes=("_1y", "_later")
        )
        pairs = pairs.merge(master[["deal_id"]])
        ratio = pairs.ebitda_later / pairs.ebitda_1y
        pairs = pairs.drop(columns=["workbook", "sheet"]).assign(
            diff_ebitda=pairs.ebitda_later - pairs.ebitda_1y,
            cagr_ebitda=np.real((ratio + 0j) ** (1 / (horizon - 1))) - 1,
        )
        mature_ids = audit[
            pd.to_datetime(audit.deal_date) < f"{2020 - horizon}-03-01"
        ].deal_id
        cohort = master.loc[
            master.deal_id.isin(mature_ids), ["deal_id", *DEAL_ATTRIBUTES]
        ]
        table = cohort.merge(pairs, how="left").drop(columns="deal_id")
        matrix = ((table - table.mean()) / table.std(ddof=0)).dropna()
        fits.append(coefficients(matrix).assign(horizon=horizon, n_rows=len(matrix)))
    result = regression.driver_importance_by_horizon(spark, awkward_dir)
    assert_same_rows(result, pd.concat(fits, ignore_index=True)[result.columns])


def test_ridge_cross_validation_matches_reference(spark, awkward_dir):
    matrix = load_model_matrix(awkward_dir)
    x = build_design_matrix(matrix)
    fold_ids = matrix["deal_id"].to_numpy() % 5
    expected = []
    for target in TARGETS:
        y, rmse_by_penalty = matrix[target].to_numpy(), {}
        for penalty in regression.PENALTIES:
            predicted = np.zeros(len(y))
            for held_out in (fold_ids == fold_id for fold_id in set(fold_ids)):
                shrinkage = (
                    np.sqrt(penalty * (~held_out).sum()) * np.eye(len(TERMS))[1:]
                )
                augmented = np.vstack([x[~held_out], shrinkage]), np.pad(
                    y[~held_out], (0, 6)
                )
                predicted[held_out] = x[held_out] @ np.linalg.lstsq(*augmented)[0]
            rmse_by_penalty[penalty] = np.sqrt(np.mean((y - predicted) ** 2))
        best_penalty = min(rmse_by_penalty, key=rmse_by_penalty.get)
        expected += [
            (target, penalty, len(y), rmse, penalty == best_penalty)
            for penalty, rmse in rmse_by_penalty.items()
        ]
    result = regression.driver_cross_validation(spark, awkward_dir)
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))
