"""Skew-resistant joins and group aggregates that spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterdeal.workspace import is_local

MAX_BROADCAST_BYTES = 32 * 2**20

# Each group's salts are tracked in a 64-bit bitmask.
_NUM_SALTS = 64


def repartition_across_cores(
    rows: DataFrame, *keys: str, at_least: int = 1
) -> DataFrame:
    """Repartition across all cores, for data that is expensive to process relative to its size."""
    spark = rows.sparkSession
    n_partitions = max(spark.sparkContext.defaultParallelism, at_least)
    if not is_local(spark):
        # On a cluster, executors may not have been allocated yet.
        n_partitions = max(
            n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return rows.repartition(n_partitions, *keys)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting an input whose size Spark underestimates.

    Spark assumes that arrays have one element, that generators produce one row, and that
    repetitive text is as small as it is in Parquet.
    """
    return rows.hint("merge")


def is_broadcastable(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether its estimated size is within ``MAX_BROADCAST_BYTES``."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * len(rows.columns)
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure ``rows`` and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    return F.broadcast(rows) if is_broadcastable(rows) else disable_broadcast(rows)


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    AQE only handles skew when both sides come directly from a shuffle, which is not the case
    after an aggregation or join on the same keys. Passing the join keys through a generator
    forces a new shuffle. This adds no cost if one side is broadcast instead.
    """

    def reset_partitioning(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        return df.select(F.inline(F.array(F.struct(*keys))), *value_cols)

    return reset_partitioning(rows).join(reset_partitioning(other), list(keys), how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row using a salted join instead of a window.

    The salt is a hash of the ``spread_by`` columns, which should vary within a group. Aggregates
    are replicated only to the salts present in their group, which avoids inflating small groups.
    Rows with a null key are dropped.
    """
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(_NUM_SALTS)))
    agg_df = salted_df.groupBy(*keys).agg(
        F.expr("bit_or(shiftleft(1L, _salt))").alias("_used"),
        F.min("_salt").alias("_first"),
        F.max("_salt").alias("_last"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    used_salts = F.filter(
        F.sequence("_first", "_last"), lambda salt: F.getbit("_used", salt) == 1
    )
    salted_agg_df = agg_df.select(
        *keys, *aggregates, F.explode(used_salts).alias("_salt")
    )
    return salted_df.join(salted_agg_df, [*keys, "_salt"]).drop("_salt")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so a large group
    contributes at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= limit)
