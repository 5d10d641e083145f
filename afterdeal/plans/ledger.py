"""The monthly ledger: one amount per practice or deal, measure and month.

Unlike the standard reports, the ledger deduplicates repeated lines and repeated
name mappings.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import MEASURES
from afterdeal.functions.arrays import array_count, array_sum
from afterdeal.functions.dates import (
    month_label,
    calendar_months_between,
    relative_year,
)
from afterdeal.operators.hot_keys import HotKeys, required_task_count
from afterdeal.operators.year_blocks import (
    aggregate_by_month,
    split_at_anniversary,
    sum_blocks,
    to_blocks,
    to_months,
)
from afterdeal.plans.deals import owned_practices
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_table
from afterdeal.workspace import run_concurrently

LEDGER_KEY = ["practice", "measure", "month_start"]

# Carry the deal date and price along with the id to avoid joining them back later.
DEAL_COLUMNS = ["deal_id", "deal_date", "total_consideration"]

# Write tasks per hash group of practices. Each group writes one file per measure and year.
_TASKS_PER_GROUP = 8


def build_practice_blocks(
    portfolio: Portfolio, measures: Sequence[str] = MEASURES, task_factor: int = 1
) -> DataFrame:
    """Build one block of ``amounts`` per practice, measure and year, partitioned by practice.

    ``task_factor`` scales the task count, for callers whose next step also needs task memory.
    """

    def deduplicate_and_sum(lines: DataFrame) -> DataFrame:
        return sum_blocks(
            to_blocks(lines.distinct()), ["practice", "measure"], ["amounts"]
        )

    lines = portfolio.named_lines(*measures)
    hot_keys = HotKeys.find("practice", lines)
    return replace(hot_keys, n_rows=hot_keys.n_rows * task_factor).reduce(
        lines, deduplicate_and_sum
    )


def explode_practice_blocks(blocks: DataFrame) -> DataFrame:
    """Explode practice blocks into one ``amount`` per practice, measure and month."""
    return to_months(blocks, ["amounts"]).select(
        *LEDGER_KEY, F.col("amounts").alias("amount")
    )


def prepare_months_for_write(portfolio: Portfolio) -> DataFrame:
    """Return all monthly practice rows, distributed for a write partitioned by measure and year.

    Blocks are shuffled before they are exploded. Each table partition gets few files, and is
    split so that the number of rows a write task must sort does not grow with the ledger.
    """
    n_groups = math.ceil(
        required_task_count(portfolio.named_lines(*MEASURES).count()) / _TASKS_PER_GROUP
    )
    group_id = F.pmod(F.xxhash64("practice"), F.lit(n_groups))
    file_idx = F.col("year") * len(MEASURES) + F.array_position(
        F.lit(list(MEASURES)), F.col("measure")
    )
    partition_id = (group_id * _TASKS_PER_GROUP + file_idx % _TASKS_PER_GROUP).cast(
        "int"
    )
    blocks = build_practice_blocks(portfolio).repartitionById(
        n_groups * _TASKS_PER_GROUP, partition_id
    )
    return explode_practice_blocks(blocks)


def owned_blocks(portfolio: Portfolio, measures: Sequence[str]) -> DataFrame:
    """Return one block per dated deal, practice and year, with an array column per measure.

    A practice is counted in full in each of its deals. Its lines are aggregated before the
    join to avoid a many-to-many fan-out between lines and deals.
    """

    def deduplicate_and_sum(lines: DataFrame) -> DataFrame:
        blocks = _pivot_measures(to_blocks(lines.distinct()), measures)
        return sum_blocks(blocks, ["practice"], measures)

    lines = portfolio.named_lines(*measures)
    hot_keys = HotKeys.find("practice", lines, portfolio.name_map)
    return hot_keys.reduce_and_join(
        lines, deduplicate_and_sum, owned_practices(portfolio)
    )


def build_deal_blocks(
    portfolio: Portfolio, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum ``owned_blocks`` over each deal's practices. The result is partitioned by deal."""
    find_hot_keys = partial(HotKeys.find, "deal_id", portfolio.name_map)
    deal_practice_blocks, hot_keys = run_concurrently(
        portfolio.name_map.sparkSession,
        [partial(owned_blocks, portfolio, measures), find_hot_keys],
    )
    return hot_keys.reduce(
        deal_practice_blocks, lambda blocks: sum_blocks(blocks, DEAL_COLUMNS, measures)
    )


def explode_deal_blocks(
    blocks: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Explode deal blocks into one row per deal and month, with ``rel_month`` and ``rel_year``."""
    return (
        to_months(blocks, measures)
        .withColumn("rel_month", calendar_months_between("deal_date", "month_start"))
        .withColumn("rel_year", relative_year(F.col("rel_month")))
    )


def aggregate_deal_years(
    blocks: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Sum deal blocks by deal and ``rel_year``; ``<measure>_months`` counts non-null months."""
    split_blocks = split_at_anniversary(blocks, measures)
    yearly_totals = split_blocks.groupBy(*DEAL_COLUMNS, "rel_year").agg(
        *(F.sum(array_sum(name)).alias(name) for name in measures),
        *(
            F.sum(array_count(name)).cast("int").alias(f"{name}_months")
            for name in measures
        ),
    )
    return yearly_totals.dropna(how="all", subset=list(measures))


def _pivot_measures(blocks: DataFrame, measures: Sequence[str]) -> DataFrame:
    return blocks.withColumns(
        {name: F.when(F.col("measure") == name, F.col("amounts")) for name in measures}
    )


def monthly_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly tables as one long-format ledger, partitioned by measure and year.

    A series that spans several lines is merged, even across workbooks. Practice names are
    matched exactly, without normalization.
    """
    monthly_amounts = prepare_months_for_write(Portfolio.read(spark, data_dir))
    ledger = monthly_amounts.withColumn("year", F.year("month_start"))
    return write_table(ledger, output_dir, "monthly_ledger", ["measure", "year"]).drop(
        "year"
    )


def deal_monthly_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate practices into one monthly series per deal, relative to the acquisition date."""
    months = explode_deal_blocks(build_deal_blocks(Portfolio.read(spark, data_dir)))
    return months.select("deal_id", "month_start", "rel_month", "rel_year", *MEASURES)


def calendar_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all raw lines by workbook and month, as control totals for the source files."""
    blocks = to_blocks(Portfolio.read(spark, data_dir).monthly_lines(*MEASURES))
    totals = (
        _pivot_measures(blocks, MEASURES)
        .groupBy("workbook", "year")
        .agg(
            *(
                aggregate_by_month(f"sum({name}[{{month}}])").alias(name)
                for name in MEASURES
            ),
            aggregate_by_month("nullif(count(amounts[{month}]), 0)").alias("n_values"),
        )
    )
    return to_months(totals, [*MEASURES, "n_values"]).select(
        "workbook",
        month_label("month_start").alias("month_label"),
        *MEASURES,
        "n_values",
    )
