"""Ordered window functions over groups of any size.

A standard window sorts an entire group in one task. This module range-partitions the rows
into *slices*, so only the first and last group of a slice can span multiple slices. Each
boundary group is aggregated to one row per slice, a window over these partial aggregates
computes the values carried between slices, and a window within each slice gives the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from afterdeal.workspace import materialize

SLICE = "_slice"

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SplitFunction:
    """A window function evaluated in three phases.

    ``summarize`` computes a slice's partial aggregate, given the sort key. ``carry`` runs over
    a group's partial aggregates. ``finish`` runs over the rows of a slice, given the carried
    value, which is null for groups that are not on a slice boundary.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned by ``group`` and sorted by ``order``.

    Group keys must be non-null, and ``order`` must uniquely identify rows within a group.
    """

    group: Sequence[str]
    order: Sequence[str]

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition ``df``, add slice IDs, and materialize to keep sampled bounds stable."""
        partitioned_df = df.repartitionByRange(*self.group, *self.order)
        return materialize(partitioned_df.withColumn(SLICE, F.spark_partition_id()))

    def apply(self, df: DataFrame, **functions: SplitFunction) -> DataFrame:
        """Add one column per function. ``df`` must be the output of ``cut`` or a subset of it."""
        keys = [*self.group, SLICE]
        group_window = Window.partitionBy(*self.group).orderBy(SLICE)
        slice_window = Window.partitionBy(*keys).orderBy(*self.order)
        named_fns = functions.items()

        # Each shuffle partition has at most two boundary groups, so at most two carry rows.
        key_struct = F.struct(*keys)
        bounds_df = df.groupBy(SLICE).agg(
            F.array(F.min(key_struct), F.max(key_struct)).alias("edges")
        )
        boundary_rows_df = df.join(
            F.broadcast(bounds_df.select(F.inline("edges"))), keys, "left_semi"
        )
        partial_agg_df = boundary_rows_df.groupBy(*keys).agg(
            *(fn.summarize(F.struct(*self.order)).alias(name) for name, fn in named_fns)
        )
        carry_df = partial_agg_df.select(
            *keys,
            *(fn.carry(F.col(name), group_window).alias(name) for name, fn in named_fns)
        )
        # Use one partition per slice, since hash partitioning could colocate a group's slices.
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        joined_df = df.join(F.broadcast(carry_df), keys, "left").repartitionById(
            n_partitions, SLICE
        )
        return joined_df.withColumns(
            {name: fn.finish(F.col(name), slice_window) for name, fn in named_fns}
        )

    def apply_uncut(self, df: DataFrame, **functions: SplitFunction) -> DataFrame:
        """Apply ``functions`` to groups that each fit in one task. Chained calls share a shuffle."""
        window = Window.partitionBy(*self.group).orderBy(*self.order)
        return df.withColumns(
            {name: fn.finish(F.lit(None), window) for name, fn in functions.items()}
        )


def sum_before(value: Column) -> SplitFunction:
    """Sum ``value`` over the group's preceding rows, giving 0 for the first row."""

    def sum_preceding(column: Column, window: WindowSpec) -> Column:
        return F.zeroifnull(F.sum(column).over(window.rowsBetween(*_PRECEDING_ROWS)))

    return SplitFunction(
        summarize=lambda _: F.sum(value),
        carry=sum_preceding,
        finish=lambda offset, window: F.zeroifnull(offset)
        + sum_preceding(value, window),
    )


def group_sum(value: Column) -> SplitFunction:
    """Sum ``value`` over the entire group."""

    def sum_all(column: Column, window: WindowSpec) -> Column:
        return F.sum(column).over(window.rowsBetween(*_ALL_ROWS))

    return SplitFunction(
        summarize=lambda _: F.sum(value),
        carry=sum_all,
        finish=lambda total, window: F.coalesce(total, sum_all(value, window)),
    )


def lag_value(value: Column) -> SplitFunction:
    """Lag ``value`` by one row, giving null for a group's first row. The input must be non-null."""
    return _offset_function(value, F.max_by, F.lag)


def lead_value(value: Column) -> SplitFunction:
    """Lead ``value`` by one row, giving null for a group's last row. The input must be non-null."""
    return _offset_function(value, F.min_by, F.lead)


def _offset_function(
    value: Column, boundary_agg: Callable, offset_fn: Callable
) -> SplitFunction:
    return SplitFunction(
        summarize=lambda sort_key: boundary_agg(value, sort_key),
        carry=lambda boundary_value, window: offset_fn(boundary_value).over(window),
        finish=lambda carried, window: F.coalesce(
            offset_fn(value).over(window), carried
        ),
    )
