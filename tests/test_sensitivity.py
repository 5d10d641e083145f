import numpy as np
import pandas as pd
import pytest

from afterdeal.domain import TARGETS
from afterdeal.operators.huber import fit_huber
from afterdeal.operators.imputation import impute
from afterdeal.operators.least_squares import RegressionSpec
from afterdeal.plans import sensitivity
from tests.fits import (
    index_by_term,
    build_design_matrix,
    fit_least_squares,
    load_model_matrix,
)
from tests.support import as_if_large, assert_same_rows, run_reference_sql, to_pandas


def huber_gradient(x, y, beta, threshold):
    """Return the negative Huber loss gradient. The loss is convex, so zero implies a minimum."""
    return x.T @ np.clip(y - x @ beta, -threshold, threshold)


def test_robust_fit_minimizes_huber_loss(spark, awkward_dir, tmp_path):
    matrix = load_model_matrix(awkward_dir)
    x = build_design_matrix(matrix)
    result = to_pandas(
        sensitivity.robust_driver_importance(spark, awkward_dir, str(tmp_path))
    )
    for target in TARGETS:
        actual = index_by_term(result, target)
        y = matrix[target].to_numpy()
        threshold = (
            1.345
            / 0.6745
            * np.median(np.abs(y - x @ fit_least_squares(matrix, target)))
        )
        assert list(actual["threshold"]) == pytest.approx([threshold] * 7)
        gradient = huber_gradient(x, y, actual["coefficient"].to_numpy(), threshold)
        assert gradient == pytest.approx(np.zeros(7), abs=1e-6)
    report = spark.read.csv(str(tmp_path / "robust_convergence"), header=True)
    assert [row["converged"] for row in report.collect()] == ["true", "true"]


def test_huber_fit_converges_when_all_initial_residuals_exceed_threshold(spark):
    rng = np.random.default_rng(0)
    rows = pd.DataFrame(
        {"a": rng.normal(size=15), "b": rng.normal(size=15), "copies": 1}
    )
    rows["y"] = rows.a - rows.b + rng.standard_cauchy(15)
    fit = fit_huber(
        spark.createDataFrame(rows),
        RegressionSpec(["a", "b"], ["y"]),
        np.full(3, 50.0),
        0.1,
    )
    x = np.column_stack([np.ones(15), rows.a, rows.b])
    assert fit.converged
    assert huber_gradient(x, rows.y, fit.coefficients, 0.1) == pytest.approx(
        np.zeros(3), abs=1e-6
    )


def test_bootstrap_matches_deal_level_resampling_and_is_deterministic(
    spark, sample_dir
):
    matrix = load_model_matrix(sample_dir)
    deals, deal_indices = np.unique(matrix["deal_id"], return_inverse=True)
    draws = np.random.default_rng(0).multinomial(
        len(deals), [1 / len(deals)] * len(deals), 4000
    )
    x = build_design_matrix(matrix)
    weights = np.sqrt(draws[:, deal_indices])

    result = to_pandas(sensitivity.bootstrap_driver_intervals(spark, sample_dir))
    for target in TARGETS:
        actual, y = index_by_term(result, target), matrix[target].to_numpy()
        fits = [
            np.linalg.lstsq(x * weight[:, None], y * weight)[0] for weight in weights
        ]
        bounds = np.percentile(fits, [0.5, 6, 94, 99.5], axis=0)
        assert list(actual["coefficient"]) == pytest.approx(
            fit_least_squares(matrix, target)
        )
        assert actual["ci_low"].between(bounds[0], bounds[1]).all()
        assert actual["ci_high"].between(bounds[2], bounds[3]).all()
    with as_if_large(spark):
        assert_same_rows(
            sensitivity.bootstrap_driver_intervals(spark, sample_dir), result
        )


def test_imputation_corrects_complete_case_bias(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=4000)
    y = 0.8 * x + 0.6 * rng.normal(size=4000)
    is_missing = (y > 0) & (rng.random(4000) < 0.8)
    rows = [
        (i, None if is_missing[i] else float(x[i]), float(y[i]), 1) for i in range(4000)
    ]
    weighted_df = spark.createDataFrame(
        rows, "seed long, x double, y double, copies long"
    )
    imputed = to_pandas(impute(weighted_df, ["x", "y"], "seed", times=5))

    assert list(imputed.groupby("imputation").size()) == [4000] * 5
    assert np.polyfit(x[~is_missing], y[~is_missing], 1)[0] < 0.72
    assert np.polyfit(imputed.x, imputed.y, 1)[0] == pytest.approx(0.8, abs=0.03)
    assert imputed.x.std() == pytest.approx(1, abs=0.04)
    assert_same_rows(
        impute(weighted_df.repartition(3), ["x", "y"], "seed", times=5), imputed, 1e-7
    )


def test_imputed_fit_keeps_all_rows_with_non_null_targets(spark, sample_dir):
    result = to_pandas(sensitivity.imputed_driver_importance(spark, sample_dir))
    labeled_rows = (
        run_reference_sql("driver_table", sample_dir).to_pandas().dropna(subset=TARGETS)
    )
    matrix = load_model_matrix(sample_dir)
    assert set(result["n_rows"]) == {len(labeled_rows)} and len(labeled_rows) > len(
        matrix
    )
    assert result["missing_share"].between(0, 0.5, inclusive="neither").all()
    for target in TARGETS:
        actual = index_by_term(result, target)
        abs_diff = np.abs(actual["coefficient"] - fit_least_squares(matrix, target))
        assert (abs_diff < 2 * actual["std_error"]).all()
    with as_if_large(spark):
        assert_same_rows(
            sensitivity.imputed_driver_importance(spark, sample_dir), result, 1e-6
        )
