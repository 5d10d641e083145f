"""Aggregations over short array columns, such as the monthly values of one series."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def array_sum(values: Column | str) -> Column:
    """Return the sum of the non-null elements, or null if there are none."""
    null_double = F.lit(None).cast("double")
    return F.aggregate(values, null_double, lambda acc, x: F.coalesce(acc + x, acc, x))


def array_count(values: Column | str) -> Column:
    """Count the non-null elements."""
    return F.array_size(F.array_compact(values))


def array_median(values: Column) -> Column:
    """Return the exact median of a non-empty array without nulls."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.array_size(sorted_values)
        return (
            sorted_values[F.shiftright(size - 1, 1)]
            + sorted_values[F.shiftright(size, 1)]
        ) / 2

    return F.transform(F.array(F.sort_array(values)), compute_median)[0]


def array_literal(values: np.ndarray) -> Column:
    """Build a literal array of doubles with the same nesting as ``values``."""

    def to_sql(item: np.ndarray) -> str:
        return (
            f"array({', '.join(map(to_sql, item))})"
            if item.ndim
            else f"{float(item)!r}D"
        )

    return F.expr(to_sql(values))


def with_evaluated(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    Spark may inline a regular column's expression into a downstream filter, or into a lambda
    that runs for every array element. Generator output is never inlined this way.
    """
    values = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
