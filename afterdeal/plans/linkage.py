"""Integrity checks on the names, ids and dates that link the tables.

They show where the standard reports silently drop or double-count practices.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import COHORT_BEFORE, MEASURES
from afterdeal.functions.arrays import array_count, array_sum
from afterdeal.functions.dates import calendar_months_between
from afterdeal.operators.components import connected_components
from afterdeal.operators.grids import SHEET_KEY
from afterdeal.operators.near_names import fuzzy_match_names
from afterdeal.operators.skew import skew_join, with_group_aggregates
from afterdeal.operators.tallies import COPIES, tally
from afterdeal.plans.deals import (
    audited_dates,
    listed_deals,
    practice_links,
    priced_deals,
)
from afterdeal.plans.growth import cohort_entries, to_drivers, to_standardized_matrix
from afterdeal.sources.portfolio import Portfolio
from afterdeal.workspace import materialize


def date_mismatch_summary(
    spark: SparkSession, data_dir: str, cohort_before: date = COHORT_BEFORE
) -> DataFrame:
    """Summarize the difference in months between reported and master acquisition dates.

    ``n_cohort_flips`` counts the rows whose cohort membership depends on which date is used.
    """
    reported_date = F.col("reported_date")
    master_date = F.col("deal_date")
    is_cohort_flip = (reported_date < cohort_before) != (master_date < cohort_before)
    return (
        audited_dates(Portfolio.read(spark, data_dir))
        .where(reported_date.isNotNull() & master_date.isNotNull())
        .groupBy(calendar_months_between(master_date, reported_date).alias("month_gap"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("deal_id").alias("n_deals"),
            F.count_if(reported_date != master_date).alias("n_differing"),
            F.count_if(is_cohort_flip).alias("n_cohort_flips"),
        )
    )


def key_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals whose duplicate join keys cause fan-out in the variance and growth reports."""
    portfolio = Portfolio.read(spark, data_dir)

    def count_by_deal(
        df: DataFrame, key_cols: list[str], n_rows_col: str, n_keys_col: str
    ) -> DataFrame:
        grouped = tally(df.dropna(subset=key_cols), "deal_id", *key_cols).groupBy(
            "deal_id"
        )
        return grouped.agg(
            F.sum(COPIES).alias(n_rows_col), F.count("*").alias(n_keys_col)
        )

    name_counts = count_by_deal(
        portfolio.name_map, ["practice"], "n_name_rows", "n_practices"
    )
    sheet_counts = count_by_deal(
        portfolio.sheet_map, SHEET_KEY, "n_sheet_rows", "n_sheets"
    )
    return (
        priced_deals(portfolio)
        .where(F.col("deal_id").isNotNull())
        .groupBy("deal_id")
        .agg(F.count("*").alias("n_master_rows"))
        .join(name_counts, "deal_id", "left")
        .join(sheet_counts, "deal_id", "left")
        .fillna(0)
        .where(F.greatest("n_master_rows", "n_name_rows", "n_sheet_rows") > 1)
    )


def unmatched_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the practices excluded from the analysis, with the reason and the lost revenue."""
    portfolio = Portfolio.read(spark, data_dir)
    is_revenue = F.col("measure") == "revenue"
    amounts = F.flatten("years.amounts")
    revenue = F.coalesce(F.when(is_revenue, array_sum(amounts)), F.lit(0.0))
    practices = (
        portfolio.monthly_lines(*MEASURES)
        .where(F.col("practice").isNotNull())
        .groupBy("practice")
        .agg(
            F.bool_or(is_revenue).alias("in_revenue"),
            F.sum(array_count(amounts)).alias("n_values"),
            F.sum(revenue).alias("lost_revenue"),
        )
    )
    deals = (
        priced_deals(portfolio)
        .groupBy("deal_id")
        .agg(F.count("deal_date").alias("n_dates"))
    )
    match_counts = (
        skew_join(portfolio.name_map, deals, ["deal_id"], "left")
        .groupBy("practice")
        .agg(F.count("deal_id").alias("n_ids"), F.max("n_dates").alias("n_dates"))
    )
    reason = (
        F.when(~F.col("in_revenue"), "not_in_revenue")
        .when(F.col("n_ids").isNull(), "not_in_name_map")
        .when(F.col("n_ids") == 0, "no_deal_id")
        .when(F.col("n_dates").isNull(), "no_priced_deal")
        .when(F.col("n_dates") == 0, "no_deal_date")
    )
    return (
        practices.join(match_counts, "practice", "left")
        .select("practice", reason.alias("reason"), "n_values", "lost_revenue")
        .where(F.col("reason").isNotNull())
    )


def suggest_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmapped, probably misspelled practice names against the name map.

    A suggestion differs by at most one character, ignoring case and whitespace.
    """
    portfolio = Portfolio.read(spark, data_dir)

    def get_distinct_names(df: DataFrame) -> DataFrame:
        return (
            df.select(F.col("practice").alias("name"))
            .where("name IS NOT NULL")
            .distinct()
        )

    known_names = get_distinct_names(portfolio.name_map)
    unmapped = get_distinct_names(portfolio.monthly_lines(*MEASURES)).join(
        known_names, "name", "left_anti"
    )
    unmapped = materialize(unmapped)
    suggestions = unmapped.join(
        fuzzy_match_names(unmapped, known_names), "name", "left"
    )
    return suggestions.fillna(0, subset=["n_tied"]).withColumnRenamed(
        "name", "practice"
    )


def linked_deal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group deals that share a practice or a sheet, and therefore double-count earnings.

    Groups are connected components, each identified by its smallest deal id.
    """
    portfolio = Portfolio.read(spark, data_dir)
    mappings = portfolio.name_map.unionByName(
        portfolio.sheet_map, allowMissingColumns=True
    )
    mappings = mappings.where(F.col("deal_id").isNotNull())
    deal_items = mappings.where(F.coalesce("practice", "sheet").isNotNull()).select(
        F.struct("practice", *SHEET_KEY).alias("item"), F.col("deal_id").alias("node")
    )
    # Link each deal to the item's smallest deal id, which connects them without a pairwise join.
    edges = with_group_aggregates(
        deal_items, ["item"], spread_by=["node"], other=F.min("node")
    )
    components = connected_components(edges).withColumnRenamed("node", "deal_id")
    members = (
        mappings.select("deal_id")
        .distinct()
        .join(components, "deal_id", "left")
        .select("deal_id", F.coalesce("root", "deal_id").alias("group_id"))
    )
    members_with_size = with_group_aggregates(
        members, ["group_id"], ["deal_id"], group_size=F.count("*")
    )
    return members_with_size.select("deal_id", "group_id", "group_size")


def cohort_attrition(
    spark: SparkSession, data_dir: str, cohort_before: date = COHORT_BEFORE
) -> DataFrame:
    """Count the deals dropped at each stage between the registers and the regression."""
    portfolio = Portfolio.read(spark, data_dir)
    entries = materialize(cohort_entries(portfolio, cohort_before))
    unit_weight, row_weight = F.lit(1), F.col(COPIES)
    stages = {
        "listed": (listed_deals(portfolio), unit_weight),
        "priced": (priced_deals(portfolio), unit_weight),
        "linked": (practice_links(portfolio), row_weight * F.col("n_revenue_lines")),
        "mature": (entries.select("deal_id").distinct(), unit_weight),
        "with_sheet": (
            entries.where(F.col("sheet").isNotNull()),
            row_weight / F.col("n_entries"),
        ),
        "modeled": (to_standardized_matrix(to_drivers(entries)), row_weight),
    }
    stage_dfs = (
        df.select(
            "deal_id", F.lit(stage).alias("stage"), weight.cast("bigint").alias(COPIES)
        )
        for stage, (df, weight) in stages.items()
    )
    deal_counts = tally(reduce(DataFrame.union, stage_dfs), "stage", "deal_id")

    summaries, prev_n_deals = [], F.lit(None)
    for stage_no, stage in enumerate(stages, start=1):
        in_stage = F.col("stage") == stage
        n_deals = F.count(F.when(in_stage, F.col("deal_id")))
        summaries.append(
            F.struct(
                F.lit(stage_no).alias("stage_no"),
                F.lit(stage).alias("stage"),
                F.coalesce(F.sum(F.when(in_stage, row_weight)), F.lit(0)).alias(
                    "n_rows"
                ),
                n_deals.alias("n_deals"),
                (prev_n_deals - n_deals).alias("deals_lost"),
            )
        )
        prev_n_deals = n_deals
    return deal_counts.agg(F.array(*summaries).alias("stages")).select(
        F.inline("stages")
    )
