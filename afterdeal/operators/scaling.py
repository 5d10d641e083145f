"""Weighted means, standard deviations and z-scores for the columns of a tally."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdeal.operators.tallies import COPIES


@dataclass(frozen=True)
class ColumnMoments:
    """A column's counts, and the mean and population standard deviation of its non-null values."""

    n_values: int
    n_nulls: int
    mean: float | None
    deviation: float | None


def column_moments(
    tally_df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnMoments]:
    """Compute the counts, mean and standard deviation of each column.

    This takes two passes, so ``tally_df`` should be materialized. The second pass sums squared
    deviations from the mean. Unlike a raw sum of squares, this is numerically stable when
    values are large and close together.
    """

    def collect_aggregates(expressions: Sequence[str]) -> list:
        return tally_df.agg(F.expr(f"array({', '.join(expressions)})")).first()[0]

    profiles = collect_aggregates([f"""struct(
                coalesce(sum(nvl2({name}, {COPIES}, 0)), 0) AS n_values,
                coalesce(sum({COPIES}), 0) AS n_rows,
                if(min({name}) = max({name}), min({name}),
                   try_divide(sum({name} * {COPIES}), sum(nvl2({name}, {COPIES}, 0)))) AS mean
            )""" for name in columns])
    sums_of_squares = collect_aggregates(
        [
            f"sum({COPIES} * pow({name} - {profile.mean or 0.0!r}D, 2))"
            for name, profile in zip(columns, profiles)
        ]
    )
    return {
        name: ColumnMoments(n, n_rows - n, mean, math.sqrt(sum_sq / n) if n else None)
        for name, (n, n_rows, mean), sum_sq in zip(columns, profiles, sums_of_squares)
    }


def standardize(tally_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` with their z-scores. Constant or all-null columns become null."""
    z_scores = {
        name: (
            (F.col(name) - moments.mean) / moments.deviation
            if moments.deviation
            else F.lit(None).cast("double")
        )
        for name, moments in column_moments(tally_df, columns).items()
    }
    return tally_df.withColumns(z_scores)
