"""Measures, attributes and cutoff dates shared by all analyses."""

from datetime import date

# Trading collapsed in March 2020, so performance is evaluated on the period before it.
SHOCK_START = date(2020, 3, 1)

# Deals closed before this date have three full years of ownership before the shock.
COHORT_BEFORE = date(2017, 3, 1)

# Ownership years are 1-based. Growth is measured between the two years of YEAR_PAIR, and plans
# are checked over YEAR_RANGE, inclusive.
YEAR_PAIR = (1, 3)
YEAR_RANGE = (1, 5)

# Measures that practices report monthly.
MEASURES = ("revenue", "gross_profit", "ebitda")

# Numeric deal terms, in report order.
DEAL_ATTRIBUTES = (
    "total_consideration",
    "multiple_paid",
    "chairs",
    "revenue_split",
    "multiple_5y",
    "sites",
    "earn_out_period",
    "deferred_payment",
)

# Target and feature columns of the growth models.
TARGETS = ("diff_ebitda", "cagr_ebitda")
FEATURES = (
    "chairs",
    "margin_1y",
    "revenue_1y",
    "revenue_split",
    "deferred_payment",
    "earn_out_period",
)
