"""Skew-aware aggregations and joins: one shuffle for regular keys, a separate path for hot keys.

Partitioning by a key once lets a chain of aggregations, joins and windows on that key run
without further shuffles, but it also sends all rows for a key to one task. Hot keys are
therefore detected first, using only the key column, and handled separately.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdeal.operators.skew import (
    broadcast_if_small,
    disable_broadcast,
    repartition_across_cores,
)
from afterdeal.operators.tallies import expand, tally

# A key is hot if it has at least HOT_FROM_ROWS rows and is among the MAX_HOT_KEYS largest.
# Any other key therefore has either few rows or less than 0.1% of the total.
HOT_FROM_ROWS = 200
MAX_HOT_KEYS = 1000

# Salt buckets per hot key in a join. Adaptive query execution (AQE) can split them further.
_PARTS = 128

# An aggregation keeps all its groups in memory, where a row of monthly figures takes 20 times
# its shuffle size. AQE sizes tasks by shuffle size, so they are sized by row count here instead.
ROWS_PER_TASK = 20_000


def required_task_count(n_rows: int) -> int:
    """Return the number of tasks needed for at most about ``ROWS_PER_TASK`` rows each."""
    return max(1, math.ceil(n_rows / ROWS_PER_TASK))


@dataclass(frozen=True)
class HotKeys:
    """Hot values of ``column`` on the left (``in_rows``) and right (``in_partners``) of a join.

    Results never depend on which keys are marked hot, or on ``n_rows``, which only sizes tasks.
    """

    column: str
    in_rows: tuple
    in_partners: tuple
    n_rows: int = 0

    @classmethod
    def find(
        cls, column: str, rows: DataFrame, right_df: DataFrame | None = None
    ) -> "HotKeys":
        """Detect hot keys from per-key and total row counts of both tables, in one aggregation."""
        keys_df = rows.select(column, F.lit(False).alias("is_partner"))
        if right_df is not None:
            keys_df = keys_df.union(right_df.select(column, F.lit(True)))
        group_cols = [column, "is_partner"]
        counts_df = (
            keys_df.dropna()
            .groupingSets([group_cols, ["is_partner"]], *group_cols)
            .count()
        )
        is_total = F.col(column).isNull()
        candidates_df = counts_df.where(is_total | (F.col("count") >= HOT_FROM_ROWS))
        top_counts = candidates_df.orderBy(is_total.desc(), F.desc("count")).take(
            MAX_HOT_KEYS + 2
        )
        totals = {
            row["is_partner"]: row["count"] for row in top_counts if row[column] is None
        }
        hot_counts = top_counts[len(totals) :][:MAX_HOT_KEYS]
        return cls(
            column,
            in_rows=tuple(row[column] for row in hot_counts if not row["is_partner"]),
            in_partners=tuple(row[column] for row in hot_counts if row["is_partner"]),
            n_rows=totals.get(False, 0),
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with regular keys and those with hot keys."""
        is_hot = self._is_among(self.in_rows)
        return rows.where(~is_hot), rows.where(is_hot)

    def reduce(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate`` and partition by the key, which every grouping must include.

        Regular keys are shuffled first and aggregated within their partitions. Hot keys are
        aggregated across the cluster first, and only the result is repartitioned by key.
        """
        if not self.in_rows:
            return aggregate(self._partition(rows))
        is_hot = self._is_among(self.in_rows)
        regular_df = aggregate(self._partition(rows.where(~is_hot)))
        return regular_df.union(self._partition(aggregate(rows.where(is_hot))))

    def reduce_and_join(
        self,
        rows: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        right_df: DataFrame,
    ) -> DataFrame:
        """Apply ``reduce``, then ``join``. Only the right side's hot keys still need salting."""
        return replace(self, in_rows=()).join(self.reduce(rows, aggregate), right_df)

    def join_repeats(self, rows: DataFrame, right_df: DataFrame) -> DataFrame:
        """Join ``rows`` that may contain duplicates. A stored ``right_df`` is broadcast if small.

        Duplicate rows of hot keys are counted and numbered first so they can get different salts.
        """
        if not self.in_rows and not self.in_partners:
            return rows.join(broadcast_if_small(right_df), self.column)
        is_hot = self._is_among(self.in_rows + self.in_partners)
        regular_df = rows.join(broadcast_if_small(right_df.where(~is_hot)), self.column)
        numbered_df = expand(
            tally(rows.where(is_hot), *rows.columns), number_as="_repeat"
        )
        return regular_df.union(
            self.join(numbered_df, right_df.where(is_hot)).drop("_repeat")
        )

    def join_in_place(self, rows: DataFrame, right_df: DataFrame) -> DataFrame:
        """Join to a ``right_df`` that is already partitioned by the key and has few rows per key.

        Only its hot keys are reshuffled. Their join outputs far more rows than it reads, so it is
        repartitioned explicitly rather than left to AQE, which only considers input size.
        """
        if not self.in_rows:
            return self.join(rows, right_df)
        is_hot = self._is_among(self.in_rows)
        join_keys = [self.column, "_part"]
        regular_df = rows.where(~is_hot).join(
            disable_broadcast(right_df.where(~is_hot)), self.column
        )
        salted_df = rows.where(is_hot).withColumn(
            "_part", self._own_part(rows, self.in_rows)
        )
        replicated_df = right_df.where(is_hot).withColumn(
            "_part", self._every_part(self.in_rows)
        )
        hot_df = repartition_across_cores(salted_df, *join_keys).join(
            disable_broadcast(replicated_df), join_keys
        )
        return regular_df.union(hot_df.drop("_part"))

    def join(self, rows: DataFrame, right_df: DataFrame) -> DataFrame:
        """Run an inner join, salting each side's hot keys and replicating them on the other side.

        The salt is a hash of the row, so rows should be distinct. Neither side is broadcast:
        Spark estimates every array at one element and would far exceed its broadcast threshold.
        """
        join_keys = [self.column]
        if self.in_rows or self.in_partners:
            join_keys += ["_row_part", "_partner_part"]
            rows = rows.select(
                "*",
                self._own_part(rows, self.in_rows).alias("_row_part"),
                self._every_part(self.in_partners).alias("_partner_part"),
            )
            right_df = right_df.select(
                "*",
                self._every_part(self.in_rows).alias("_row_part"),
                self._own_part(right_df, self.in_partners).alias("_partner_part"),
            )
        return rows.join(disable_broadcast(right_df), join_keys).drop(*join_keys[1:])

    def _partition(self, rows: DataFrame) -> DataFrame:
        if (n_tasks := required_task_count(self.n_rows)) == 1:
            return rows.repartition(self.column)
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartition(max(n_tasks, n_cores), self.column)

    def _is_among(self, hot_keys: tuple) -> Column:
        key = F.col(self.column)
        return key.isNotNull() & key.isin(list(hot_keys))

    def _parts(self, hot_keys: tuple) -> Column:
        return F.when(self._is_among(hot_keys), _PARTS).otherwise(1)

    def _own_part(self, rows: DataFrame, hot_keys: tuple) -> Column:
        return F.pmod(F.hash(*rows.columns), self._parts(hot_keys))

    def _every_part(self, hot_keys: tuple) -> Column:
        return F.explode(F.sequence(F.lit(0), self._parts(hot_keys) - 1))
