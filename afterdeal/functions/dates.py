"""Month-level date arithmetic and time offsets relative to a deal."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative dates map every acquisition month to January 2000.
RELATIVE_EPOCH = date(2000, 1, 1)


def month_number(date_col: Column | str) -> Column:
    """Return the months since January of year 0, for month subtraction and comparison."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_number_of(day: date) -> int:
    """Return the ``month_number`` of a Python date."""
    return day.year * 12 + day.month - 1


def first_month_on_or_after(day: date) -> int:
    """Return the ``month_number`` of the first month that starts on or after ``day``."""
    return month_number_of(day) + (day.day > 1)


def month_start(month_num: Column) -> Column:
    """Convert a ``month_number`` to the first day of that month."""
    return F.make_date(
        F.floor(month_num / 12).cast("int"), month_num % 12 + 1, F.lit(1)
    )


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``; 31 January to 1 February is 1."""
    return month_number(end) - month_number(start)


def relative_year(rel_month: Column) -> Column:
    """Convert a month offset to a year offset: 0 to 11 is year 0, and -12 to -1 is year -1."""
    return F.floor(rel_month / 12).cast("int")


def relative_date(rel_month: Column) -> Column:
    """Convert a month offset to a date, so charts can overlay deals from different years."""
    return F.add_months(F.lit(RELATIVE_EPOCH), rel_month)


def anniversary(date_col: Column | str, years: Column) -> Column:
    """Add ``years`` to a date; 29 February becomes the 28th in non-leap years."""
    return F.add_months(date_col, years * 12)
