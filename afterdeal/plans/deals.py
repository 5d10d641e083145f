"""Deal master transformations and deal-to-practice mappings.

The deal master, name map and monthly tables all contain duplicate keys. Standard reports keep
the duplicates, so joins fan out (``practice_links``). Deal-level analyses deduplicate deals
and practices (``unique_deals`` and ``owned_practices``).
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import COHORT_BEFORE, DEAL_ATTRIBUTES
from afterdeal.operators.skew import skew_join
from afterdeal.operators.tallies import expand, join_tallies, tally
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_export


def listed_deals(portfolio: Portfolio) -> DataFrame:
    """Return the rows of all deal registers, excluding each register's example row (row 0)."""
    return portfolio.deals.where(F.col("row_pos") > 0)


def priced_deals(portfolio: Portfolio) -> DataFrame:
    """Return listed deals with a non-null price, including a price of zero."""
    return listed_deals(portfolio).where(F.col("total_consideration").isNotNull())


def unique_deals(portfolio: Portfolio) -> DataFrame:
    """Deduplicate deals by ID, keeping the terms of the first priced entry."""
    terms = F.struct("deal_date", *DEAL_ATTRIBUTES)
    entries_df = priced_deals(portfolio).where(F.col("deal_id").isNotNull())
    deals_df = entries_df.groupBy("deal_id").agg(
        F.min_by(terms, F.struct("register_book", "row_pos")).alias("terms"),
        F.count("*").alias("n_rows"),
        (F.min(terms) != F.max(terms)).alias("has_conflict"),
    )
    return deals_df.select(
        "deal_id",
        "terms.deal_date",
        F.year("terms.deal_date").alias("vintage"),
        *(f"terms.{name}" for name in DEAL_ATTRIBUTES),
        "n_rows",
        "has_conflict",
    )


def dated_deals(portfolio: Portfolio) -> DataFrame:
    """Return the ID, date and price of each deduplicated deal with a non-null date."""
    deals_df = unique_deals(portfolio).select(
        "deal_id", "deal_date", "total_consideration"
    )
    return deals_df.where(F.col("deal_date").isNotNull())


def owned_practices(portfolio: Portfolio) -> DataFrame:
    """Join each dated deal to its distinct practices."""
    mapping_df = portfolio.name_map.where(F.col("practice").isNotNull()).distinct()
    return skew_join(mapping_df, dated_deals(portfolio), ["deal_id"])


def practice_links(portfolio: Portfolio) -> DataFrame:
    """Return a tally of practice, deal_id and deal_date for practices in the revenue table.

    ``n_revenue_lines`` is the practice's row count in that table.
    """
    counts_df = portfolio.reported_dates.groupBy("practice").agg(
        F.count("*").alias("n_revenue_lines")
    )
    return skew_join(_mapped_dates(portfolio), counts_df, ["practice"])


def audited_dates(portfolio: Portfolio) -> DataFrame:
    """Return a tally of deal_id, practice, reported_date and deal_date."""
    reported_df = tally(portfolio.reported_dates, "practice", "reported_date")
    audit_df = join_tallies(reported_df, _mapped_dates(portfolio), ["practice"])
    return audit_df.select(
        "deal_id", "practice", "reported_date", "deal_date", "copies"
    )


def cohort_deals(portfolio: Portfolio, cutoff_date: date) -> DataFrame:
    """Return deals that closed before ``cutoff_date`` and have a practice in the revenue table.

    ``n_entries`` counts a deal's priced entries, and ``first_date`` is their earliest date.
    """
    deals_df = (
        priced_deals(portfolio)
        .groupBy("deal_id")
        .agg(F.min("deal_date").alias("first_date"), F.count("*").alias("n_entries"))
    )
    practices_df = portfolio.reported_dates.select("practice").distinct()
    matched_df = skew_join(portfolio.name_map, practices_df, ["practice"], "left_semi")
    return deals_df.where(F.col("first_date") < cutoff_date).join(
        matched_df.select("deal_id").distinct(), "deal_id", "left_semi"
    )


def _mapped_dates(portfolio: Portfolio) -> DataFrame:
    mapping_df = tally(portfolio.name_map, "practice", "deal_id")
    dates_df = tally(priced_deals(portfolio), "deal_id", "deal_date")
    return join_tallies(mapping_df, dates_df, ["deal_id"])


def clean_deal_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the registers to priced deals and select the attributes used in the analysis.

    No deduplication or imputation is applied, so null and duplicate IDs are retained.
    """
    deals_df = priced_deals(Portfolio.read(spark, data_dir))
    return deals_df.select("deal_id", "deal_name", "deal_date", *DEAL_ATTRIBUTES)


def deal_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the deal master to one row per deal and flag conflicting entries.

    All terms come from the first priced entry, ordered by register and row position.
    ``vintage`` is the year of that entry's date.
    """
    return unique_deals(Portfolio.read(spark, data_dir))


def acquisition_date_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each practice's reported acquisition date alongside the deal master date.

    The output has one row per matching combination of revenue row, name map entry and
    priced deal, whether or not the dates differ.
    """
    audit_df = expand(audited_dates(Portfolio.read(spark, data_dir)))
    return write_export(audit_df, output_dir, "acquisition_dates")


def mature_cohort(
    spark: SparkSession, data_dir: str, cohort_before: date = COHORT_BEFORE
) -> DataFrame:
    """List the deals that closed at least three years before the shock.

    Maturity is based only on the deal master date, not on whether the practices have financials.
    """
    return cohort_deals(Portfolio.read(spark, data_dir), cohort_before).select(
        "deal_id"
    )
