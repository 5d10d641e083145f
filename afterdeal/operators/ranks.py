"""Exact ranks and medians for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdeal.operators.split_window import SLICE, SplitWindow, group_sum, sum_before
from afterdeal.operators.tallies import COPIES, tally

# The relative rank error of percentile_approx is at most 1 / _ACCURACY.
_ACCURACY = 1000


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return rank counts for each distinct non-null value of ``value_col`` in each group.

    ``n_below``, ``n_equal`` and ``n_total`` count the group's rows with a smaller value,
    an equal value and any non-null value, respectively. ``df`` may be a tally.
    """
    if not keys:
        # Use a constant key, since Spark warns about unpartitioned windows even on small inputs.
        return value_ranks(df.withColumn("_all", F.lit(0)), ["_all"], value_col).drop(
            "_all"
        )
    window = SplitWindow(keys, [value_col])
    counts_df = tally(df.where(F.col(value_col).isNotNull()), *keys, value_col)
    copies = F.col(COPIES)
    ranked_df = window.apply(
        window.cut(counts_df), n_below=sum_before(copies), n_total=group_sum(copies)
    )
    return ranked_df.withColumnRenamed(COPIES, "n_equal").drop(SLICE)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median, averaging the two middle values for even counts."""
    n_below = F.col("n_below")
    n_total = F.col("n_total")
    is_middle = (2 * n_below <= n_total) & (2 * (n_below + F.col("n_equal")) >= n_total)
    middle_df = value_ranks(df, keys, value_col).where(is_middle)
    return middle_df.groupBy(*keys).agg(F.avg(value_col).alias(output_col))


def median_bounds(value_col: str) -> Column:
    """Build an aggregate of lower and upper bounds guaranteed to contain a group's middle values.

    Clamping the group to these bounds preserves its exact median and reduces cardinality,
    so computing the median shuffles only about 1% of the rows.
    """
    tolerance = 5 / _ACCURACY
    return F.percentile_approx(value_col, [0.5 - tolerance, 0.5 + tolerance], _ACCURACY)


def clamp(value: Column, bounds: Column) -> Column:
    """Clamp ``value`` to the ``[lower, upper]`` range given by ``bounds``."""
    return (
        F.when(value < bounds[0], bounds[0])
        .when(value > bounds[1], bounds[1])
        .otherwise(value)
    )
