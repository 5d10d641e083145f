"""Test ledger analyses that have no reference SQL against directly computed results."""

from datetime import date
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from afterdeal.plans import market, performance, returns, trajectories
from tests.portfolios import MONTHS, make_deal, make_ledger_line, write_portfolio
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    settings,
    to_pandas,
    collect_sorted_rows,
)


def load_revenue_ledger(data_dir: str) -> pd.DataFrame:
    return (
        run_reference_sql("monthly_ledger", data_dir)
        .to_pandas()
        .query("measure == 'revenue'")
    )


def exact_present_value(cash_flows: pd.Series, growth_factor: Fraction) -> Fraction:
    """Compute present value with fractions to avoid floating-point cancellation on large flows."""
    return sum(
        Fraction(f"{flow:.2f}") / growth_factor ** (year + 1)
        for year, flow in cash_flows.items()
    )


def test_irr_discounts_cash_flows_to_purchase_price(spark, awkward_dir):
    ledger = (
        run_reference_sql("deal_monthly_ledger", awkward_dir)
        .to_pandas()
        .dropna(subset="ebitda")
    )
    cash_flows = (
        ledger[ledger.rel_year >= 0].groupby(["deal_id", "rel_year"]).ebitda.sum()
    )
    deals = (
        run_reference_sql("deal_dimension", awkward_dir)
        .to_pandas()
        .set_index("deal_id")
    )
    result = collect_sorted_rows(returns.deal_irr(spark, awkward_dir))
    assert [row[:2] for row in result] == list(
        cash_flows.groupby("deal_id").size().items()
    )
    assert {rate is None for _, _, rate in result} == {True, False}
    for deal_id, _, rate in result:
        deal_flows = cash_flows[deal_id]
        price = deals.total_consideration[deal_id]
        has_unique_irr = (
            price > 0
            and deal_flows.max() > 0
            and deal_flows.loc[(deal_flows > 0).idxmax() :].min() >= 0
        )
        assert (rate is not None) == has_unique_irr
        if has_unique_irr:
            growth_factor = 1 + Fraction(rate)
            rel_tol = Fraction(1, 10**12)
            assert (
                exact_present_value(deal_flows, growth_factor * (1 + rel_tol))
                < price
                < exact_present_value(deal_flows, growth_factor * (1 - rel_tol))
            )


def test_irr_handles_extreme_rates_and_skipped_years(spark, tmp_path):
    start = date(2013, 1, 1)
    cases = {1: (1e9, [0.01]), 2: (0.01, [1e9]), 3: (100.0, [None] * 24 + [800.0])}
    data_dir = write_portfolio(
        tmp_path,
        deals=[make_deal(i, start, price) for i, (price, _) in cases.items()],
        name_map=[(str(i), i) for i in cases],
        ebitda_wide=[
            make_ledger_line(str(i), start, amounts)
            for i, (_, amounts) in cases.items()
        ],
    )
    rates = [
        rate for _, _, rate in collect_sorted_rows(returns.deal_irr(spark, data_dir))
    ]
    assert rates == pytest.approx([1e-11 - 1, 1e11 - 1, 1.0], rel=1e-13)


def test_month_effects_match_dummy_variable_regression(scattered, awkward_dir):
    ledger = load_revenue_ledger(awkward_dir).query("amount > 0")
    month_dummies, practice_dummies = (
        pd.get_dummies(ledger[column], dtype=float)
        for column in ("month_start", "practice")
    )
    coefficients = np.linalg.lstsq(
        np.hstack([month_dummies, practice_dummies]), np.log(ledger.amount)
    )[0]
    effects = coefficients[: month_dummies.shape[1]]
    expected = {
        "month_start": month_dummies.columns,
        "n_practices": month_dummies.sum().to_numpy(int),
        "month_index": np.exp(effects - effects.mean()),
    }
    assert_same_rows(
        market.calendar_month_effects(scattered, awkward_dir), pd.DataFrame(expected)
    )


def test_month_effects_are_centred_per_connected_component(spark, tmp_path):
    lines = [
        make_ledger_line("a", MONTHS[0], [1.0, 4.0]),
        make_ledger_line("b", MONTHS[2], [90.0, 10.0]),
    ]
    data_dir = write_portfolio(
        tmp_path, revenue_wide=[*lines, make_ledger_line("c", MONTHS[9], [7.0, 0.0])]
    )
    month_indices = [
        row[2]
        for row in collect_sorted_rows(market.calendar_month_effects(spark, data_dir))
    ]
    assert month_indices == pytest.approx([1 / 2, 2, 3, 1 / 3, 1])


def test_acquisition_effect_controls_for_seasonality_and_market_growth(
    scattered, tmp_path
):
    # Synthetic practices track the market and grow an extra 10% per year of ownership.
    market_index = np.cumprod(np.random.default_rng(0).uniform(0.8, 1.3, len(MONTHS)))
    acquisition_offsets = {deal_id: 6 * deal_id for deal_id in range(1, 9)} | {9: 0}

    def generate_revenue(deal_id: int) -> list:
        years_owned = np.maximum(
            (np.arange(len(MONTHS)) - acquisition_offsets[deal_id]) // 12 + 1, 0
        )
        return [0.0, None, *(deal_id * market_index * 1.1**years_owned)[2:]]

    data_dir = write_portfolio(
        tmp_path,
        deals=[
            make_deal(deal_id, MONTHS[offset].replace(day=20))
            for deal_id, offset in acquisition_offsets.items()
        ],
        name_map=[(str(deal_id), deal_id) for deal_id in acquisition_offsets]
        + [("no history", 1)],
        revenue_wide=[
            make_ledger_line(str(deal_id), MONTHS[0], generate_revenue(deal_id))
            for deal_id in acquisition_offsets
        ]
        + [make_ledger_line("no history", MONTHS[acquisition_offsets[1]], [50.0] * 40)],
    )
    result = collect_sorted_rows(performance.acquisition_effect(scattered, data_dir))
    expected = [(year, 7 - 2 * year, 1.1 ** (year + 1) - 1, 1) for year in range(4)]
    assert np.delete(result[:4], 2, axis=1) == pytest.approx(np.array(expected))
    assert [row[1:3] for row in result[:5]] == [(7, 3), (5, 5), (3, 7), (1, 9), (0, 9)]


def test_approx_margin_quantiles_are_within_rank_tolerance(scattered, awkward_dir):
    ledger = (
        run_reference_sql("deal_monthly_ledger", awkward_dir)
        .to_pandas()
        .query("revenue > 0")
    )
    margins = (ledger.ebitda / ledger.revenue).dropna().groupby(ledger.rel_year)
    result = collect_sorted_rows(
        performance.approx_margin_quantiles(scattered, awkward_dir)
    )
    assert [row[:2] for row in result] == list(margins.size().items())
    for rel_year, n, *quantiles in result:
        sorted_margins = np.sort(margins.get_group(rel_year))
        for probability, quantile in zip([0.1, 0.25, 0.5, 0.75, 0.9], quantiles):
            ranks = np.flatnonzero(sorted_margins == quantile) + 1
            assert np.abs(ranks - probability * n).min() <= 0.01 * n + 1


def test_approx_distinct_practice_counts_are_within_tolerance(spark, sample_dir):
    figures = run_reference_sql("monthly_figures", sample_dir).to_pandas(
        date_as_object=False
    )
    positive_revenue = figures.query("measure == 'revenue' and amount > 0").dropna(
        subset="practice"
    )
    quarters = positive_revenue.month_start.dt.to_period("Q").dt
    exact_counts = {
        (grain, label): (names.nunique(), len(names))
        for grain, pattern in {"quarter": "%Y-Q%q", "year": "%Y", "all": "all"}.items()
        for label, names in positive_revenue.practice.groupby(
            quarters.strftime(pattern)
        )
    }
    result = collect_sorted_rows(market.approx_reporting_practices(spark, sample_dir))
    assert [row[:2] for row in result] == sorted(exact_counts)
    for grain, label, n_practices, n_values in result:
        assert n_practices == pytest.approx(
            exact_counts[grain, label][0], rel=0.05, abs=2
        )
        assert n_values == exact_counts[grain, label][1]


def test_clusters_are_compact_converged_and_deterministic(spark, sample_dir, tmp_path):
    ledger = run_reference_sql("deal_monthly_ledger", sample_dir).to_pandas(
        date_as_object=False
    )
    ledger = ledger.query(
        "0 <= rel_month < 36 and revenue > 0 and month_start < '2020-03-01'"
    )
    revenue = ledger.pivot(
        index="deal_id", columns="rel_month", values="revenue"
    ).dropna()
    quarterly_medians = np.median(revenue.to_numpy().reshape(-1, 12, 3), axis=2)
    features = quarterly_medians / quarterly_medians.mean(axis=1, keepdims=True)

    result = to_pandas(
        trajectories.trajectory_clusters(spark, sample_dir, str(tmp_path))
    )
    assignments = result.sort_values("deal_id")
    labels = assignments["cluster_no"].to_numpy() - 1
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert list(assignments["deal_id"]) == list(revenue.index)
    assert list(assignments["cluster_no"].unique()) == [1, 2, 3, 4]
    assert list(assignments["mean_level"]) == pytest.approx(
        quarterly_medians.mean(axis=1)
    )
    assert list(assignments["distance"]) == pytest.approx(
        distances[np.arange(len(features)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (assignments["distance"] ** 2).mean() <= 0.7 * features.var(axis=0).sum()

    profiles = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "cluster_shapes.parquet"))
    )
    assert [size for _, size, _ in profiles] == list(np.bincount(labels))
    assert np.array([centroid for _, _, centroid in profiles]) == pytest.approx(
        centroids
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(trajectories.trajectory_clusters(spark, sample_dir), result)


def test_cluster_count_is_capped_by_distinct_normalised_trajectories(spark, tmp_path):
    eligible_start = date(2017, 3, 1)
    late_start = date(2017, 4, 1)
    flat = [5.0] * 36
    rising = [float(month + 1) for month in range(36)]
    cases = {
        1: (eligible_start, rising),
        2: (eligible_start, flat),
        3: (eligible_start, [7.0] * 36),
        4: (late_start, flat),
    }
    cases |= {5: (eligible_start, flat[:35]), 6: (eligible_start, [0.0, *flat])}
    data_dir = write_portfolio(
        tmp_path,
        deals=[make_deal(i, start) for i, (start, _) in cases.items()],
        name_map=[(str(i), i) for i in cases],
        revenue_wide=[
            make_ledger_line(str(i), start, amounts)
            for i, (start, amounts) in cases.items()
        ],
    )
    result = trajectories.trajectory_clusters(spark, data_dir)
    assert collect_sorted_rows(result) == [
        (1, 18.5, 1, 0.0),
        (2, 5.0, 2, 0.0),
        (3, 7.0, 2, 0.0),
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir, tmp_path):
    result = to_pandas(trajectories.revenue_forecast(spark, sample_dir, str(tmp_path)))
    backtest = result[result["origin"] == date(2019, 3, 1)].dropna(subset="actual")
    mean_abs_errors = [
        (backtest[column] - backtest["actual"]).abs().mean()
        for column in ("forecast", "last_year")
    ]
    report = spark.read.csv(str(tmp_path / "forecast_backtest"), header=True).first()
    assert mean_abs_errors[0] <= 0.9 * mean_abs_errors[1]
    assert [float(value) for value in report] == pytest.approx(
        [len(backtest), *mean_abs_errors]
    )


def test_forecast_covers_every_practice_with_full_year_of_history(spark, awkward_dir):
    ledger = load_revenue_ledger(awkward_dir).pivot(
        index="practice", columns="month_start", values="amount"
    )
    expected = [
        (
            MONTHS[origin_idx],
            practice,
            MONTHS[month_idx],
            amounts[MONTHS[month_idx]],
            amounts[MONTHS[month_idx - 12]],
        )
        for origin_idx in (
            MONTHS.index(date(2019, 3, 1)),
            MONTHS.index(date(2020, 3, 1)),
        )
        for practice, amounts in ledger.dropna(
            subset=MONTHS[origin_idx - 12 : origin_idx]
        ).iterrows()
        for month_idx in range(origin_idx, origin_idx + 12)
    ]
    result = to_pandas(trajectories.revenue_forecast(spark, awkward_dir))
    assert np.isfinite(result.pop("forecast")).all()
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    def run_backtest(scenario: str, future_revenue: float):
        histories = {"busy": [100.0 + month for month in range(24)], "idle": [0.0] * 24}
        lines = [
            make_ledger_line(p, date(2017, 3, 1), amounts + [future_revenue] * 12)
            for p, amounts in histories.items()
        ]
        result = trajectories.revenue_forecast(
            spark, write_portfolio(tmp_path / scenario, revenue_wide=lines)
        )
        return to_pandas(result.where("origin = '2019-03-01'").drop("actual"))

    baseline = run_backtest("calm", 120.0)
    assert len(baseline) == 24 and np.isfinite(baseline["forecast"]).all()
    assert_same_rows(run_backtest("boom", 190.0), baseline)
