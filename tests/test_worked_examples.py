"""Test job outputs against hand-calculated results for a small synthetic portfolio."""

from datetime import date, datetime

import pytest

from afterdeal.jobs import JOBS
from afterdeal.sources.layout import Layout
from tests.portfolios import (
    make_deal,
    make_ledger_line,
    make_workbook_tables,
    write_portfolio,
)
from tests.support import collect_sorted_rows

START_DATE = date(2015, 1, 1)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Write the test portfolio and return a function that runs a named job against it.

    Elm has three years of ledger data and a worksheet; Ash has six months of ledger data.
    Oak and Fir are not mapped to a deal.
    """
    yearly_figures = [
        (1200.0, 120.0, 100.0),
        (2400.0, 300.0, 0.0),
        (2400.0, 480.0, 900.0),
    ]
    tables = make_workbook_tables("book", {"Elm": yearly_figures})
    tables["cells"].append(("book", "Elm", 4, 5, 450.0))
    feed_amounts = [5.0, 5.0, 7.0, None]
    data_dir = write_portfolio(
        tmp_path_factory.mktemp("worked"),
        deals=[
            make_deal(1, date(2015, 1, 20), 150.0),
            make_deal(2, date(2015, 1, 5), 999.0),
            make_deal(3, None),
        ],
        name_map=[("Elm", 1), ("Ash", 2), ("Ash", 3)],
        sheet_map=[("book", "Elm", 1)],
        revenue_wide=[
            make_ledger_line("Elm", START_DATE, [100.0] * 12 + [200.0] * 12),
            make_ledger_line(
                "Oak", date(2019, 3, 1), [10.0] * 12 + [5.0, 2.0, 2.0, 10.0]
            ),
        ],
        gross_profit_wide=[
            make_ledger_line("Elm", START_DATE, [50.0] * 12 + [80.0] * 12),
            make_ledger_line(
                "Fir", START_DATE, [9.0, 11.0] * 6 + [10.0, None, None, 100.0]
            ),
        ],
        ebitda_wide=[
            make_ledger_line(
                "Elm", START_DATE, [10.0] * 12 + [20.0] * 12 + [40.0] * 12
            ),
            make_ledger_line("Ash", START_DATE, [1.0] * 6),
        ],
        ledger_feed=[
            (i, datetime(2020, 1, 1 + i), "Elm", START_DATE, "ebitda", x)
            for i, x in enumerate(feed_amounts)
        ],
        **tables,
    )

    def run_job(name: str, where: str = "true", **options) -> list[tuple]:
        rows = collect_sorted_rows(JOBS[name](spark, data_dir, **options).where(where))
        return [
            tuple(round(x, 6) if isinstance(x, float) else x for x in row)
            for row in rows
        ]

    return run_job


def test_extracts_worksheet_metrics(run):
    actuals = [120, 300, 480, None, None]
    assert run("modeled_ebitda") == [(1, year, x) for year, x in enumerate(actuals)]
    assert run("flatten_series") == [
        (1, position, x, 5) for position, x in enumerate(actuals)
    ]
    assert [row[-1] for row in run("implied_multiple")] == [4.5, None, 0.5, None, None]


def test_layout_controls_sheet_selection_and_cell_ranges(run):
    assert run("modeled_ebitda", layout=Layout(overviews=13)) == []
    shifted_rows = run("modeled_ebitda", layout=Layout(year_figures="D10:F14"))
    assert [row[2] for row in shifted_rows] == [0, 900, None, None, None]


def test_change_metrics_support_custom_years(run):
    assert run("ebitda_change") == [(1, 480, 120, 360)]
    assert run("ebitda_change", year_pair=(2, 3)) == [(1, 480, 300, 180)]
    assert run("growth_metrics", year_pair=(2, 3))[0][-3:-1] == (0.6, 180)
    assert run("ebitda_variance", year_range=(3, 9)) == [
        ("Elm", 1, 3, 480, 900, 420, 0.466667)
    ]
    # Ash has no revenue line, so it is excluded from the standard reports.
    assert run("group_cagr") == [("Elm", 1, 120, 480, 1)]


def test_gaps_and_outliers(run):
    series_key = ("Fir", "gross_profit")
    assert run("ledger_gaps") == [(*series_key, date(2016, 2, 1), date(2016, 3, 1), 2)]
    filled_rows = run("fill_ledger_gaps", "gap_months > 0")
    assert filled_rows == [
        (*series_key, date(2016, 2, 1), 40, 2),
        (*series_key, date(2016, 3, 1), 70, 2),
    ]
    # The median is 10.5. Seven values deviate by 0.5 and six by 1.5, so the
    # median absolute deviation (MAD) is 1.
    assert run("ledger_outliers") == [
        (*series_key, date(2016, 4, 1), 100, 10.5, 1, 60.36775)
    ]


def test_ebitda_bridge_and_trailing_twelve_months(run):
    # Revenue doubles at a margin of 50%, the margin falls to 40%, and overhead grows by 240.
    assert run("ebitda_bridge") == [(1, 1, 120, 600, -240, -240)]
    ttm_rows = run("trailing_twelve_months", "month(month_start) = 3")
    assert [row[2:] for row in ttm_rows] == [
        (3, 300, 30, 0.1, None),
        (12, 1500, 150, 0.1, 1),
    ]


def test_shock_recovery_and_like_for_like_growth(run):
    assert run("shock_recovery") == [
        ("Oak", 120, date(2020, 4, 1), 0.2, date(2020, 6, 1))
    ]
    january_rows = run(
        "like_for_like_growth", "month(month_start) = 1 AND year(month_start) < 2018"
    )
    assert [row[1:] for row in january_rows] == [
        (0, 0, 0, None, 1, 100, 0, 0),
        (1, 200, 100, 1, 0, 0, 0, 0),
        (0, 0, 0, None, 0, 0, 1, 200),
    ]


def test_censored_deal_does_not_lower_payback_curve(run):
    assert run("payback_curve") == [(2015, 13, 1, 1, 1)]


def test_reconciles_worksheets_with_ledger(run):
    assert run("ledger_sheet_reconciliation") == [
        (1, 0, "ebitda", 120, 120, 12, 0, "agrees"),
        (1, 0, "revenue", 1200, 1200, 12, 0, "agrees"),
        (1, 1, "ebitda", 240, 300, 12, 60, "differs"),
        (1, 1, "revenue", 2400, 2400, 12, 0, "agrees"),
        (1, 2, "ebitda", 480, 480, 12, 0, "agrees"),
        (1, 2, "revenue", None, 2400, 0, None, "sheet_only"),
        (2, 0, "ebitda", 6, None, 6, None, "ledger_only"),
    ]


def test_unchanged_amount_does_not_create_new_version(run):
    jan_1, jan_3, jan_4 = (datetime(2020, 1, day) for day in (1, 3, 4))
    versions = [row[3:] for row in run("restatement_history")]
    assert versions == [
        (1, 0, 5, jan_1, jan_3),
        (2, 2, 7, jan_3, jan_4),
        (3, 3, None, jan_4, None),
    ]


def test_scorecard_includes_every_deal(run):
    paid_back_deal, short_history_deal, undated_deal = run("deal_scorecard")
    irr = paid_back_deal[8]
    assert sum(
        x / (1 + irr) ** n for n, x in enumerate([120, 240, 480], 1)
    ) == pytest.approx(150)
    assert paid_back_deal == (1, 2015, 150, 3, 0.9, 1, 13, 5.6, irr, False, 1, 0)
    assert short_history_deal == (
        2,
        2015,
        999,
        0,
        None,
        None,
        None,
        0.006006,
        -0.993994,
        False,
        0,
        1,
    )
    assert undated_deal == (3, None, 1000, 0, None, None, None, None, None, False, 0, 1)
