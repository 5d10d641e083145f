"""Financial ratios and growth rates. Division by zero returns null, never an error or infinity."""

import math
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# IRR bisection starts with a step of 2**8 in log space and halves it down to rounding error.
_INITIAL_STEP = 256.0
_BISECTION_ITERATIONS = 62


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimals, with ties rounded away from zero."""
    return F.round(amount, 2)


def zero_to_null(amount: Column) -> Column:
    """Replace zero with null, since sheets use zero as a placeholder for future years."""
    return F.when(amount != 0, amount)


def margin(ebitda: Column | str, revenue: Column | str) -> Column:
    """Return EBITDA as a fraction of revenue."""
    return F.try_divide(ebitda, revenue)


def plan_variance(*, to_cents: bool) -> dict[str, Column]:
    """Return ``delta`` and ``delta_pct`` columns comparing ``ebitda`` to ``expected_ebitda``.

    Positive values are shortfalls.
    """
    delta = F.col("expected_ebitda") - F.col("ebitda")
    if to_cents:
        delta = round_to_cents(delta)
    return {"delta": delta, "delta_pct": F.try_divide(delta, "expected_ebitda")}


def cagr(
    start: Column,
    end: Column,
    years: int,
    on_sign_change: Literal["null", "real_part"] = "null",
) -> Column:
    """Compute the compound annual growth rate from ``start`` to ``end`` over ``years`` years.

    The rate is undefined when the sign changes. Depending on ``on_sign_change``, it is then null
    or uses the real part of the principal complex root, giving exactly -1 over two years.
    """
    if years < 1:
        raise ValueError(f"Growth needs at least one year, not {years}.")
    ratio = F.try_divide(end, start)
    root = F.pow(F.abs(ratio), 1 / years)
    rate = F.when(ratio >= 0, root - 1)
    if on_sign_change == "null":
        return rate
    # Equivalent to cos(pi / years), but exactly zero when years is 2.
    return rate.otherwise(root * math.sin(math.pi / 2 - math.pi / years) - 1)


def internal_rate_of_return(price: Column, cash_flows: Column) -> Column:
    """Compute the annual rate at which the present value of ``cash_flows`` equals ``price``.

    Cash flows are paid at the end of years 1, 2, and so on. The caller must ensure that exactly
    one such rate exists. Uses bisection on the log of the growth factor, which is as precise
    near -100% as near zero.
    """

    def present_value(log_growth: Column) -> Column:
        return F.aggregate(
            F.reverse(cash_flows),
            F.lit(0.0),
            lambda acc, flow: (acc + flow) / F.exp(log_growth),
        )

    def apply_bisection_step(log_growth: Column, step: Column) -> Column:
        return log_growth + step * F.signum(present_value(log_growth) - price)

    steps = F.lit([_INITIAL_STEP / 2**i for i in range(_BISECTION_ITERATIONS)])
    return F.expm1(F.aggregate(steps, F.lit(0.0), apply_bisection_step))
