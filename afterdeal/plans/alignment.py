"""Monthly financials aligned to each practice's acquisition date, and their annual totals.

Alignment always uses the date in the deal master, never the date reported by the practice.
As in all standard reports, duplicate source rows, name mappings and deals are each counted.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import MEASURES
from afterdeal.functions.arrays import array_sum
from afterdeal.functions.dates import calendar_months_between, relative_date
from afterdeal.functions.finance import cagr
from afterdeal.operators.hot_keys import HotKeys
from afterdeal.operators.tallies import COPIES, expand
from afterdeal.operators.year_blocks import (
    split_at_anniversary,
    sum_blocks,
    to_blocks,
    to_months,
)
from afterdeal.plans.deals import practice_links
from afterdeal.sources.portfolio import Portfolio
from afterdeal.workspace import run_concurrently, materialize


def year_parts(
    portfolio: Portfolio, links_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return partial sums to be aggregated by practice, deal_id, measure and rel_year."""

    def sum_by_practice(df: DataFrame) -> DataFrame:
        return sum_blocks(to_blocks(df), ["practice", "measure"], ["amounts"])

    financials_df = portfolio.named_lines(*measures)
    hot_keys = HotKeys.find("practice", financials_df, portfolio.name_map)
    joined_df = hot_keys.reduce_and_join(
        financials_df, sum_by_practice, _filter_dated(links_df)
    )
    split_df = split_at_anniversary(joined_df, ["amounts"])
    return split_df.where(F.array_max("amounts").isNotNull()).select(
        "practice",
        "deal_id",
        "measure",
        "rel_year",
        (array_sum("amounts") * F.col(COPIES)).alias("amount"),
    )


def _filter_dated(links_df: DataFrame) -> DataFrame:
    return links_df.where(F.col("deal_date").isNotNull())


def align_to_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the monthly tables into a long-format panel aligned to each practice's acquisition.

    The deal month is ``rel_month`` 0. Zero amounts and pre-acquisition months are retained.
    Practices with no revenue row or no dated deal are excluded.
    """
    portfolio = Portfolio.read(spark, data_dir)
    financials_df = portfolio.named_lines(*MEASURES)
    links_df = _filter_dated(practice_links(portfolio))
    # Expand the narrow link table before the join to avoid shuffling the joined rows again.
    materialize_links = partial(materialize, expand(links_df, number_as="link_no"))
    find_hot_keys = partial(HotKeys.find, "practice", financials_df, portfolio.name_map)
    links_df, hot_keys = run_concurrently(spark, [materialize_links, find_hot_keys])
    joined_df = hot_keys.join_repeats(financials_df, links_df)
    rel_month = calendar_months_between("deal_date", "month_start")
    return to_months(to_blocks(joined_df), ["amounts"]).select(
        "practice",
        "deal_id",
        "deal_date",
        "measure",
        "month_start",
        F.col("amounts").alias("amount"),
        rel_month.alias("rel_month"),
        relative_date(rel_month).alias("rel_date"),
    )


def annual_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each practice's revenue, gross profit and EBITDA by year since acquisition.

    Partial years are not annualized, and years without data are omitted.
    """
    portfolio = Portfolio.read(spark, data_dir)
    subtotals_df = year_parts(portfolio, practice_links(portfolio), MEASURES)
    return subtotals_df.groupBy("practice", "deal_id", "measure", "rel_year").agg(
        F.sum("amount").alias("amount")
    )


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot annual totals into one column per measure, keeping years that have all three."""
    portfolio = Portfolio.read(spark, data_dir)
    subtotals_df = year_parts(portfolio, practice_links(portfolio), MEASURES)
    sums = (
        F.sum(F.when(F.col("measure") == m, F.col("amount"))).alias(m) for m in MEASURES
    )
    return (
        subtotals_df.groupBy("practice", "deal_id", "rel_year")
        .agg(*sums)
        .dropna(subset=MEASURES)
    )


def group_cagr(
    spark: SparkSession, data_dir: str, start_year: int = 0, end_year: int = 2
) -> DataFrame:
    """Compute each practice's EBITDA CAGR between two years relative to its acquisition.

    The rate is null if either year is missing, the starting value is zero or the sign changes.
    """
    portfolio = Portfolio.read(spark, data_dir)
    subtotals_df = year_parts(portfolio, practice_links(portfolio), ["ebitda"])
    ebitda_df = subtotals_df.groupBy("practice", "deal_id").agg(
        F.sum(F.when(F.col("rel_year") == start_year, F.col("amount"))).alias(
            "start_ebitda"
        ),
        F.sum(F.when(F.col("rel_year") == end_year, F.col("amount"))).alias(
            "end_ebitda"
        ),
    )
    growth_rate = cagr(
        F.col("start_ebitda"), F.col("end_ebitda"), end_year - start_year
    )
    return ebitda_df.withColumn("cagr", growth_rate)
