"""Tests for the standard reports, using hand-calculated cases, and their file exports."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from afterdeal.plans import alignment, growth, intake, regression, reports, variance
from afterdeal.plans.ledger import monthly_ledger
from afterdeal.plans.scenarios import SENSITIVITY_SCENARIOS, Scenario
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_export
from tests.deliveries import PlainDelivery, build_xlsx
from tests.fits import coefficients, load_model_matrix
from tests.portfolios import (
    EDGE_CASE_NAMES,
    make_deal,
    make_ledger_line,
    make_workbook_tables,
    write_portfolio,
)
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    get_final_plan,
    to_pandas,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def two_deals(tmp_path_factory):
    """Write two identical practices, acquired on the cohort's last day and on the day after."""
    years = [(200.0, 20.0, 25.0), (0.0, 30.0, 0.0), (250.0, 45.0, 36.0)]
    lines = [
        make_ledger_line(name, date(2017, 1, 1), [1.0] * 40) for name in ("Elm", "Ash")
    ]
    return write_portfolio(
        tmp_path_factory.mktemp("two_deals"),
        deals=[
            make_deal(1, date(2017, 2, 28), multiple_paid=6.0),
            make_deal(2, date(2017, 3, 1)),
        ],
        name_map=[("Elm", 1), ("Ash", 2)],
        revenue_wide=lines,
        ebitda_wide=lines,
        sheet_map=[("book", "Elm sheet", 1), ("book", "Ash sheet", 2)],
        **make_workbook_tables("book", {"Elm sheet": years, "Ash sheet": years}),
    )


def test_relative_years_start_at_acquisition_month(spark, two_deals):
    totals = alignment.annual_rollup(spark, two_deals).where(
        "deal_id = 1 AND measure = 'revenue'"
    )
    expected = [(-1, 1.0), (0, 12.0), (1, 12.0), (2, 12.0), (3, 3.0)]
    assert collect_sorted_rows(totals.select("rel_year", "amount")) == expected


def test_variance_reports_sheet_metrics_for_years_ending_strictly_before_cutoff(
    spark, two_deals
):
    assert collect_sorted_rows(variance.ebitda_variance(spark, two_deals)) == [
        ("Ash", 2, 1, 20.0, 25.0, 5.0, 0.2),
        ("Ash", 2, 2, 30.0, 0.0, -30.0, None),
        ("Elm", 1, 1, 20.0, 25.0, 5.0, 0.2),
        ("Elm", 1, 2, 30.0, 0.0, -30.0, None),
        ("Elm", 1, 3, 45.0, 36.0, -9.0, -0.25),
    ]


def test_growth_compares_year_three_with_year_one(spark, two_deals):
    (row,) = collect_sorted_rows(growth.growth_metrics(spark, two_deals))
    assert row == pytest.approx(
        ("book", "Elm sheet", 1, 20, 200, 45, 250, 0.1, 0.18, 50, 0.08, 0.5, 25, 6)
    )


def test_export_round_trip_preserves_values(spark, tmp_path):
    numbers = [None, 0.1 + 0.2, -1e-300, 1.7e308]
    rows = [
        (name, number, None)
        for name in [*EDGE_CASE_NAMES, None, '""', "\t"]
        for number in numbers
    ]
    df = spark.createDataFrame(
        [*rows, ("x", 1.0, date(1500, 2, 28))], "a string, b double, c date"
    )
    assert collect_sorted_rows(
        write_export(df, str(tmp_path), "hard")
    ) == collect_sorted_rows(df)


def test_all_exports_match_reference_and_overwrite_previous_output(
    scattered, awkward_dir, tmp_path
):
    # Simulate stale output from an interrupted run with different cutoffs.
    for stale_file in (
        "ebitda_variance/_temporary/0/part-1.csv",
        "growth_metrics/part-9.csv",
    ):
        (tmp_path / stale_file).parent.mkdir(parents=True)
        (tmp_path / stale_file).write_text("deal_id\n1\n")
    portfolio = Portfolio.read(scattered, awkward_dir)
    exports = reports.write_reports(portfolio, str(tmp_path)).exports

    wide_metrics = run_reference_sql("sheet_metrics_wide", awkward_dir).to_pandas()
    fit = coefficients(load_model_matrix(awkward_dir))
    expected = {
        "acquisition_dates": run_reference_sql("acquisition_date_audit", awkward_dir),
        **{
            f"sheet_{measure}": rows
            for measure, rows in wide_metrics.groupby("measure")
        },
        **{
            n: run_reference_sql(n, awkward_dir)
            for n in ("ebitda_variance", "growth_metrics", "correlation_extract")
        },
        **{f"importance_{target}": rows for target, rows in fit.groupby("target")},
    }
    assert {path.name for path in tmp_path.iterdir()} == set(expected)
    for name, rows in expected.items():
        assert_same_rows(exports[name], rows)
    files = sorted((tmp_path / "ebitda_variance").glob("part-*"))
    exported_rows = pd.concat(map(pd.read_csv, files)).set_index(["deal_id", "year_no"])
    assert len(files) > 1 and exported_rows.index.is_monotonic_increasing


def test_exports_apply_cohort_and_year_cutoffs(spark, two_deals):
    counts_df = reports.export_reports(
        spark, two_deals, cohort_before=date(2017, 3, 2), years_before=date(2018, 3, 1)
    )
    row_counts = {name: n_rows for name, n_rows, _ in counts_df.collect()}
    assert (row_counts["growth_metrics"], row_counts["ebitda_variance"]) == (2, 1)


def test_analysis_from_files_matches_analysis_of_reference_tables(
    spark, sample_dir, tmp_path
):
    delivery = PlainDelivery.of(sample_dir)
    wide_tables = {}
    for path, _, measure, practice, reported_date, amounts in delivery.lines():
        months = {f"m_{month:%Y_%m}": amount for _, month, amount in amounts}
        row = {
            "practice": practice,
            "workbook": path,
            "reported_date": reported_date,
            **months,
        }
        wide_tables.setdefault(f"{measure}_wide", []).append(row)
    reference_dir = write_portfolio(
        tmp_path / "plain",
        deals=[
            (deal_id, path, row, *rest)
            for path, row, deal_id, *rest in delivery.deals()
        ],
        name_map=[row[2:] for row in delivery.names()],
        sheets=delivery.sheets,
        cells=delivery.cells(),
        sheet_map=delivery.crosswalk(),
        **wide_tables,
    )
    out_dir = tmp_path / "out"
    (out_dir / "tables" / "cells.parquet").mkdir(parents=True)
    (out_dir / "tables" / "cells.parquet" / "part-0.parquet").write_text("half written")

    fit = reports.analysis_from_files(spark, sample_dir, str(out_dir))
    matrix = load_model_matrix(reference_dir)
    assert_same_rows(fit, coefficients(matrix).assign(n_rows=len(matrix)))
    for name, n_rows, _ in (
        run_reference_sql("export_reports", reference_dir)
        .to_pandas()
        .itertuples(index=False)
    ):
        part_files = (out_dir / "reports" / name).glob("part-*")
        assert sum(len(pd.read_csv(part_file)) for part_file in part_files) == n_rows
    assert_same_rows(
        monthly_ledger(spark, str(out_dir / "tables")),
        run_reference_sql("monthly_ledger", reference_dir),
    )


def test_ingest_adds_workbook_to_analysis_tables_and_rerun_rebuilds_them(
    spark, sample_dir, tmp_path
):
    out_dir = str(tmp_path / "out")
    extra_dir = tmp_path / "extra"
    extra_dir.mkdir()
    (extra_dir / "one.xlsx").write_bytes(build_xlsx({"S": {(0, 0): 1}}))
    fit = to_pandas(reports.analysis_from_files(spark, sample_dir, out_dir))
    n_cells = Portfolio.read(spark, f"{out_dir}/tables").cells.count()
    cells = intake.ingest_workbook_cells(spark, "", f"{out_dir}/tables", str(extra_dir))
    assert cells.count() == n_cells + 1
    assert_same_rows(reports.analysis_from_files(spark, sample_dir, out_dir), fit)
    assert (
        len(fit) == 14
        and Portfolio.read(spark, f"{out_dir}/tables").cells.count() == n_cells
    )


def test_scenarios_match_standalone_jobs_with_same_settings(
    spark, sample_dir, tmp_path
):
    fits = to_pandas(reports.analysis_scenarios(spark, sample_dir, str(tmp_path)))
    (tables_dir,) = map(str, (tmp_path / "tables").iterdir())
    for scenario in SENSITIVITY_SCENARIOS:
        scenario_dir, layout = tmp_path / "scenarios" / scenario.name, scenario.layout
        assert (
            Scenario.from_json((scenario_dir / "settings.json").read_text()) == scenario
        )
        assert all(
            (scenario_dir / f"importance_{target}").is_dir()
            for target in scenario.targets
        )
        period_args = (scenario.cohort_before, scenario.year_pair)
        matrix = to_pandas(
            growth.model_matrix(spark, tables_dir, *period_args, layout)
        ).assign(const=1.0)
        terms = ["const", *scenario.features]
        targets = list(scenario.targets)
        scenario_fit = fits[fits.scenario == scenario.name]
        actual = scenario_fit.pivot(
            index="term", columns="target", values="coefficient"
        ).loc[terms, targets]
        assert actual.values == pytest.approx(
            np.linalg.lstsq(matrix[terms], matrix[targets])[0]
        )
        assert set(scenario_fit.n_rows) == {len(matrix)}
    row_counts = fits.groupby("scenario").n_variance_rows.max()
    assert (
        row_counts["years"]
        == variance.ebitda_variance(spark, tables_dir, year_range=(2, 4)).count()
    )
    assert row_counts["years"] < row_counts["base"] == row_counts["terms"]
    standalone_fit = regression.driver_importance(
        spark, tables_dir, features=terms[1:], targets=targets
    )
    assert_same_rows(standalone_fit, scenario_fit[standalone_fit.columns])


def test_joining_wide_ledger_to_small_lookup_avoids_shuffle(spark, two_deals):
    assert "Exchange hash" not in get_final_plan(
        alignment.align_to_acquisition(spark, two_deals)
    )
