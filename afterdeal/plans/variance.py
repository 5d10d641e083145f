"""Actual versus expected EBITDA for the years that ended before the shock.

``year_no`` is the 1-based year of ownership, and a positive ``delta`` is a shortfall.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterdeal.domain import SHOCK_START, YEAR_PAIR, YEAR_RANGE
from afterdeal.functions.dates import anniversary
from afterdeal.functions.finance import round_to_cents, plan_variance
from afterdeal.operators.ranks import exact_median
from afterdeal.operators.skew import top_n_per_group, skew_join
from afterdeal.operators.tallies import (
    COPIES,
    expand,
    join_tallies,
    measure_expansion,
    tally,
)
from afterdeal.operators.year_blocks import reported_months, to_blocks
from afterdeal.plans.deals import dated_deals, practice_links
from afterdeal.plans.growth import validate_year_pair
from afterdeal.plans.sheets import explode_figures_by_year, map_sheets_to_deals
from afterdeal.sources.layout import STANDARD_LAYOUT, Layout
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_export
from afterdeal.workspace import materialize

DEAL_YEAR_KEY = ["deal_id", "year_no"]


def build_variance_report(
    portfolio: Portfolio,
    links: DataFrame,
    mapped_sheets: DataFrame,
    years_before: date,
    year_range: tuple[int, int],
) -> DataFrame:
    """Build the ``ebitda_variance`` rows in report order, logging the row count first."""
    years = range(year_range[0], year_range[1] + 1)
    output_columns = ["practice", "ebitda", "expected_ebitda"]
    weighted = materialize(
        _build_weighted_variance_rows(
            portfolio, links, mapped_sheets, years_before, years, output_columns
        )
    )
    n_rows = measure_expansion(weighted, "deal_id", "ebitda_variance")
    expanded = expand(weighted, DEAL_YEAR_KEY, n_rows=n_rows)
    report = expanded.select("practice", *DEAL_YEAR_KEY, "ebitda", "expected_ebitda")
    return report.withColumns(plan_variance(to_cents=False))


def _build_weighted_variance_rows(
    portfolio: Portfolio,
    links: DataFrame,
    mapped_sheets: DataFrame,
    years_before: date,
    years: Sequence[int],
    output_columns: Sequence[str],
) -> DataFrame:
    """Build the variance report as row counts by deal_id, year_no and ``output_columns``.

    Within a deal and year, the report is the Cartesian product of practices, audit rows,
    expected EBITDA and actual EBITDA. Each input is pre-aggregated separately, so one that is
    not in ``output_columns`` only multiplies the row count.
    """

    def count_by_deal_year(df: DataFrame, column: str) -> DataFrame:
        return tally(
            df, "deal_id", _year_no(), *([column] if column in output_columns else [])
        )

    ledger_years = _get_reported_years(portfolio, links).where(
        (F.col("rel_year") + 1).isin(*years)
    )
    completed_years = (
        links.withColumn("year_no", F.explode(F.lit(list(years))))
        .where(_ended_before(years_before))
        .groupBy(DEAL_YEAR_KEY)
        .agg(F.sum(F.col(COPIES) * F.col("n_revenue_lines")).alias("n_audit_rows"))
    )
    report = (
        skew_join(
            count_by_deal_year(ledger_years, "practice"), completed_years, DEAL_YEAR_KEY
        )
        .withColumn(COPIES, F.col(COPIES) * F.col("n_audit_rows"))
        .drop("n_audit_rows")
    )
    for column in ("expected_ebitda", "ebitda"):
        report = join_tallies(
            report,
            count_by_deal_year(explode_figures_by_year(mapped_sheets), column),
            DEAL_YEAR_KEY,
            "left",
        )
    return report


def _get_reported_years(portfolio: Portfolio, links: DataFrame) -> DataFrame:
    """Return each distinct (practice, deal_id, rel_year) that has any monthly EBITDA.

    The amounts themselves are dropped at the scan stage.
    """
    reported = reported_months(to_blocks(portfolio.named_lines("ebitda")), ["practice"])
    rel_year = F.col("year") - F.year("deal_date")
    deal_month_bit = F.expr("1 << (month(deal_date) - 1)")
    pre_anniversary_year = F.when(F.col("months") % deal_month_bit > 0, rel_year - 1)
    post_anniversary_year = F.when(F.col("months") >= deal_month_bit, rel_year)
    years = F.explode(F.array(pre_anniversary_year, post_anniversary_year)).alias(
        "rel_year"
    )
    return (
        skew_join(reported, links, ["practice"])
        .select("practice", "deal_id", years)
        .distinct()
    )


def compute_deal_shortfalls(
    portfolio: Portfolio, years_before: date = SHOCK_START
) -> DataFrame:
    """Compute the shortfall per deal and completed year, summed over the deal's distinct sheets."""
    deal_years = (
        explode_figures_by_year(map_sheets_to_deals(portfolio))
        .dropna(subset=["ebitda", "expected_ebitda"])
        .groupBy("deal_id", _year_no())
        .agg(
            F.count("*").alias("n_sheets"),
            F.sum("ebitda").alias("ebitda"),
            F.sum("expected_ebitda").alias("expected_ebitda"),
        )
    )
    completed_years = deal_years.join(dated_deals(portfolio), "deal_id").where(
        _ended_before(years_before)
    )
    return completed_years.select(
        *DEAL_YEAR_KEY,
        F.year("deal_date").alias("vintage"),
        "n_sheets",
        "ebitda",
        "expected_ebitda"
    ).withColumns(plan_variance(to_cents=True))


def _year_no() -> Column:
    return (F.col("rel_year") + 1).alias("year_no")


def _ended_before(cutoff: date) -> Column:
    return anniversary("deal_date", F.col("year_no")) < cutoff


def ebitda_variance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years_before: date = SHOCK_START,
    year_range: tuple[int, int] = YEAR_RANGE,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Export actual versus expected EBITDA per practice for the completed years in a range.

    Monthly EBITDA only determines which years are included for a practice; both figures come
    from the deal's sheets. A deal with multiple practices, sheets or entries has one row per
    combination. Use ``deal_variance`` for exactly one row per deal and year.
    """
    portfolio = Portfolio.read(spark, data_dir, layout)
    links = practice_links(portfolio)
    mapped_sheets = map_sheets_to_deals(portfolio)
    report = build_variance_report(
        portfolio, links, mapped_sheets, years_before, year_range
    )
    return write_export(report, output_dir, "ebitda_variance")


def ebitda_change(
    spark: SparkSession,
    data_dir: str,
    years_before: date = SHOCK_START,
    year_pair: tuple[int, int] = YEAR_PAIR,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Compare each year-three row of the variance report with its deal's year-one rows.

    With a custom ``year_pair``, the ``_1y`` and ``_3y`` columns hold its first and second year.
    """
    validate_year_pair(year_pair)
    portfolio = Portfolio.read(spark, data_dir, layout)
    links = practice_links(portfolio)
    mapped_sheets = map_sheets_to_deals(portfolio)
    report = _build_weighted_variance_rows(
        portfolio, links, mapped_sheets, years_before, year_pair, ["ebitda"]
    )
    report = materialize(report)

    def select_year(year_no: int, alias: str) -> DataFrame:
        year_rows = report.where(F.col("year_no") == year_no)
        return year_rows.select("deal_id", F.col("ebitda").alias(alias), COPIES)

    later = select_year(year_pair[1], "ebitda_3y")
    earlier = select_year(year_pair[0], "ebitda_1y")
    weighted = join_tallies(later, earlier, ["deal_id"])
    pairs = expand(
        weighted, n_rows=measure_expansion(weighted, "deal_id", "ebitda_change")
    )
    return pairs.withColumn("diff_ebitda", F.col("ebitda_3y") - F.col("ebitda_1y"))


def deal_variance(
    spark: SparkSession, data_dir: str, years_before: date = SHOCK_START
) -> DataFrame:
    """Report the yearly and cumulative shortfall, with one row per deal and completed year."""
    deal_years = compute_deal_shortfalls(Portfolio.read(spark, data_dir), years_before)
    cumulative_window = Window.partitionBy("deal_id").orderBy("year_no")
    return deal_years.withColumn("cum_delta", F.sum("delta").over(cumulative_window))


def variance_by_vintage(
    spark: SparkSession, data_dir: str, years_before: date = SHOCK_START
) -> DataFrame:
    """Summarize plan attainment by acquisition year and year of ownership.

    The label ``all`` marks subtotals and the grand total.
    """
    labels = {"vintage_label": "vintage", "year_label": "year_no"}
    deal_years = materialize(
        compute_deal_shortfalls(Portfolio.read(spark, data_dir), years_before)
    )
    for label, column in labels.items():
        grouping_values = F.array(F.col(column).cast("string"), F.lit("all"))
        deal_years = deal_years.withColumn(label, F.explode(grouping_values))
    totals = deal_years.groupBy(*labels).agg(
        F.count_distinct("deal_id").alias("n_deals"),
        F.count("*").alias("n_deal_years"),
        F.count_if(F.col("delta") > 0).alias("n_short"),
        F.sum("ebitda").alias("ebitda"),
        F.sum("expected_ebitda").alias("expected_ebitda"),
        F.try_divide(F.sum("delta"), F.sum("expected_ebitda")).alias("delta_pct"),
    )
    medians = exact_median(deal_years, list(labels), "delta_pct", "median_delta_pct")
    return totals.join(medians, list(labels), "left")


def worst_shortfalls(
    spark: SparkSession,
    data_dir: str,
    years_before: date = SHOCK_START,
    places: int = 10,
) -> DataFrame:
    """Rank the deals with the largest shortfalls within each acquisition year.

    ``vintage_share`` is a deal's fraction of its vintage's total shortfall, including
    deals outside the top ``places``.
    """
    deals = (
        compute_deal_shortfalls(Portfolio.read(spark, data_dir), years_before)
        .groupBy("vintage", "deal_id")
        .agg(
            F.count("*").cast("int").alias("n_years"),
            round_to_cents(F.sum("delta")).alias("shortfall"),
        )
    )
    below_plan = materialize(deals.where(F.col("shortfall") > 0))
    top_shortfalls = top_n_per_group(
        below_plan, ["vintage"], [F.desc("shortfall"), "deal_id"], places
    )
    totals = below_plan.groupBy("vintage").agg(F.sum("shortfall").alias("total"))
    share = (F.col("shortfall") / F.col("total")).alias("vintage_share")
    return top_shortfalls.join(totals, "vintage").select(
        "vintage", "place", "deal_id", "n_years", "shortfall", share
    )
