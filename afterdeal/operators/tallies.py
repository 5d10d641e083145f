"""Frequency tables that represent duplicate rows as one row and a count.

Manually maintained tables contain duplicate keys, which fan out in every join. A *tally* is
a DataFrame whose ``copies`` column holds each row's frequency. Joins multiply the counts
instead of duplicating rows, statistics use them as weights, and only row-level reports
expand them, as a final step.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdeal.operators.skew import skew_join, repartition_across_cores

log = logging.getLogger(__name__)

COPIES = "copies"

# Rows with more copies than this are split into chunks so that multiple tasks can expand them.
_COPIES_PER_CHUNK = 10_000
ROWS_PER_TASK = 10_000_000


def tally(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Count rows grouped by ``columns``, summing existing counts if ``df`` is already a tally."""
    copies = F.sum(COPIES) if COPIES in df.columns else F.count("*")
    return df.groupBy(*columns).agg(copies.alias(COPIES))


def join_tallies(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join two tallies, multiplying the counts of matching rows."""
    joined_df = skew_join(
        left_df, right_df.withColumnRenamed(COPIES, "_matches"), on, how
    )
    copies = F.col(COPIES) * F.coalesce("_matches", F.lit(1))
    return joined_df.withColumn(COPIES, copies).drop("_matches")


def measure_expansion(tally_df: DataFrame, key: str, name: str) -> int:
    """Return a materialized tally's expanded row count and log it with the most frequent keys."""
    rollup_df = tally_df.rollup(key).agg(
        F.sum(COPIES).alias(COPIES), F.grouping(key).alias("is_total")
    )
    top_rows = rollup_df.orderBy(F.desc("is_total"), F.desc(COPIES), key).take(4)
    n_rows = top_rows[0][COPIES] if top_rows else 0
    top_keys = dict(row[:2] for row in top_rows[1:])
    log.info("%s has %d rows. The most by %s: %s", name, n_rows, key, top_keys)
    return n_rows


def expand(
    tally_df: DataFrame,
    order_by: Sequence[str] = (),
    number_as: str | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Replicate each row by its count, with the output evenly partitioned or sorted by ``order_by``.

    ``number_as`` names an optional column holding each copy's 0-based index. Pass the expected
    output size as ``n_rows`` to allocate enough partitions regardless of the tally's size.
    """
    last_index = F.col(COPIES) - 1
    chunk_size = F.lit(_COPIES_PER_CHUNK).cast("bigint")
    chunks_df = tally_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, chunk_size))
    )
    n_partitions = n_rows // ROWS_PER_TASK
    if order_by:
        # Sort on every column so that range partitioning can split rows with the same key.
        sort_key = [
            *map(F.asc_nulls_last, dict.fromkeys([*order_by, *chunks_df.columns]))
        ]
        sorted_df = chunks_df.repartitionByRange(
            n_partitions + 1, *sort_key
        ).sortWithinPartitions(*sort_key)
        chunks_df = sorted_df if n_partitions else chunks_df.orderBy(*sort_key)
    else:
        chunks_df = repartition_across_cores(chunks_df, at_least=n_partitions)
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + chunk_size - 1, last_index)
    )
    result_df = chunks_df.withColumn("_copy", F.explode(copy_indices)).drop(
        COPIES, "_first"
    )
    return (
        result_df.withColumnRenamed("_copy", number_as)
        if number_as
        else result_df.drop("_copy")
    )
