import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from afterdeal.functions import arrays, dates, finance, text
from afterdeal.functions.distributions import student_t_two_sided
from afterdeal.functions.draws import normal_draws, poisson_draws

A, B = "a", "b"


def evaluate(spark, expression, rows, schema):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_calendar_months_between_ignores_day_of_month(spark):
    cases = {
        (date(2016, 1, 31), date(2016, 2, 1)): 1,
        (date(2016, 1, 1), date(2016, 1, 31)): 0,
        (date(2016, 3, 15), date(2015, 2, 1)): -13,
        (None, date(2015, 2, 1)): None,
    }
    assert evaluate(
        spark, dates.calendar_months_between(A, B), cases, "a date, b date"
    ) == [*cases.values()]


def test_relative_years_and_dates(spark):
    relative_years = evaluate(
        spark, dates.relative_year(F.col(A)), [-13, -12, -1, 0, 11, 12], "a int"
    )
    assert relative_years == [-2, -1, -1, 0, 0, 1]
    relative_dates = evaluate(
        spark, dates.relative_date(F.col(A)), [-1, 0, 50], "a int"
    )
    assert relative_dates == [date(1999, 12, 1), date(2000, 1, 1), date(2004, 3, 1)]


def test_anniversary_handles_leap_day(spark):
    anniversary = dates.anniversary(F.lit(date(2016, 2, 29)), F.col(A))
    assert evaluate(spark, anniversary, [1, 4], "a int") == [
        date(2017, 2, 28),
        date(2020, 2, 29),
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.dates(date(1900, 1, 1), date(2200, 1, 1)), min_size=1, max_size=30))
def test_month_number_round_trips_to_month_start(spark, input_dates):
    month_starts = evaluate(
        spark, dates.month_start(dates.month_number(A)), input_dates, "a date"
    )
    assert month_starts == [input_date.replace(day=1) for input_date in input_dates]


def test_cagr_handles_sign_changes(spark):
    def compute_rates(years, on_sign_change):
        start_end_pairs = [
            (100.0, 121.0),
            (-100.0, -400.0),
            (100.0, -800.0),
            (0.0, 5.0),
            (5.0, 0.0),
            (None, 5.0),
        ]
        rate = finance.cagr(F.col(A), F.col(B), years, on_sign_change)
        return evaluate(spark, rate, start_end_pairs, "a double, b double")

    assert compute_rates(2, "null") == pytest.approx([0.1, 1.0, None, None, -1.0, None])
    assert compute_rates(2, "real_part")[2] == -1.0
    assert compute_rates(1, "real_part")[2] == -9.0
    assert compute_rates(3, "real_part")[2] == pytest.approx(((-8) ** (1 / 3)).real - 1)
    with pytest.raises(ValueError):
        compute_rates(0, "null")


def test_plan_variance_is_positive_for_shortfall_and_percentage_is_null_for_zero_plan(
    spark,
):
    variance = F.array(*finance.plan_variance(to_cents=True).values())
    rows = [(100.0, 80.0), (100.0, 125.0), (0.0, 5.0), (1.0, 1.125)]
    actual = evaluate(spark, variance, rows, "expected_ebitda double, ebitda double")
    assert actual == [[20.0, 0.2], [-25.0, -0.25], [-5.0, None], [-0.13, -0.13]]


def test_parse_number_accepts_only_plain_numbers(spark):
    valid_cases = {
        " 12.5 ": 12.5,
        "+.5": 0.5,
        "7.": 7.0,
        "-1E+2": -100.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "1,234",
        "(560)",
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        "0x10",
        ".",
        "",
        "\t1",
        "1\n",
        "1e",
    ]
    parsed = evaluate(
        spark, text.parse_number(F.col(A)), [*valid_cases, *invalid_inputs], "a string"
    )
    assert parsed == [*valid_cases.values()] + [None] * len(invalid_inputs)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-99, 99).map(float), min_size=1), min_size=1))
def test_array_aggregates(spark, input_arrays):
    null_padded = F.array_append(A, F.lit(None).cast("double"))
    aggregates = F.array(
        arrays.array_sum(null_padded),
        arrays.array_count(null_padded),
        arrays.array_median(F.col(A)),
    )
    expected = [
        [sum(values), len(values), np.median(values)] for values in input_arrays
    ]
    assert evaluate(spark, aggregates, input_arrays, "a array<double>") == expected


@pytest.mark.parametrize("t", [0.0, 0.3, -1.7, 5.0, 40.0])
def test_student_t_matches_closed_forms(t):
    assert student_t_two_sided(t, 1) == pytest.approx(
        1 - 2 * math.atan(abs(t)) / math.pi
    )
    assert student_t_two_sided(t, 2) == pytest.approx(1 - abs(t) / math.sqrt(2 + t * t))
    assert student_t_two_sided(t, 1e7) == pytest.approx(
        student_t_two_sided(t, 1e7 + 1), abs=1e-13
    )
    assert student_t_two_sided(t, 1e13) == pytest.approx(
        math.erfc(abs(t) / math.sqrt(2))
    )


@pytest.mark.parametrize("draw, mean", [(poisson_draws, 1), (normal_draws, 0)])
def test_draws_are_deterministic_per_key_and_uncorrelated(draw, mean):
    keys = np.arange(-500, 500)
    values = draw(keys, 401)
    assert (values.mean(), values.var()) == pytest.approx((mean, 1), abs=0.01)
    assert abs(np.corrcoef(values[1:].ravel(), values[:-1].ravel())[0, 1]) < 0.01
    assert np.array_equal(draw(keys[::-7], 401), values[::-7])
