"""Growth metrics from year one to year three for the mature cohort, and the growth driver table."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import COHORT_BEFORE, DEAL_ATTRIBUTES, YEAR_PAIR
from afterdeal.functions.finance import cagr, margin, zero_to_null
from afterdeal.operators.grids import SHEET_KEY
from afterdeal.operators.scaling import column_moments, standardize
from afterdeal.operators.skew import skew_join
from afterdeal.operators.tallies import COPIES, expand, join_tallies, tally
from afterdeal.plans.deals import cohort_deals, priced_deals
from afterdeal.plans.sheets import get_figure, map_sheets_to_deals
from afterdeal.sources.layout import SHEET_YEARS, STANDARD_LAYOUT, Layout
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_export
from afterdeal.workspace import materialize, create_small_dataframe

GROWTH_METRICS = (
    "ebitda_1y",
    "revenue_1y",
    "ebitda_3y",
    "revenue_3y",
    "margin_1y",
    "margin_3y",
    "abs_revenue_growth",
    "margin_expansion",
    "cagr_ebitda",
    "diff_ebitda",
)
DRIVER_COLUMNS = (*DEAL_ATTRIBUTES, *GROWTH_METRICS)
EXTRACT_COLUMNS = ("multiple_paid", "cagr_ebitda", "ebitda_3y", "diff_ebitda")


def validate_year_pair(year_pair: tuple[int, int]) -> None:
    """Raise ValueError unless ``year_pair`` is two increasing years from 1 to ``SHEET_YEARS``."""
    if len(year_pair) != 2 or not 1 <= year_pair[0] < year_pair[1] <= SHEET_YEARS:
        raise ValueError(
            f"{year_pair} is no ascending pair of years from 1 to {SHEET_YEARS}."
        )


def growth_columns(year_pair: tuple[int, int] = YEAR_PAIR) -> list[Column]:
    """Build the ``GROWTH_METRICS`` columns from a sheet's figures, treating zeros as missing.

    The ``_1y`` and ``_3y`` suffixes refer to the first and second year of ``year_pair``.
    """
    validate_year_pair(year_pair)
    start_year, end_year = year_pair
    ebitda_1y, revenue_1y, ebitda_3y, revenue_3y = (
        zero_to_null(get_figure(measure, rel_year))
        for rel_year in (start_year - 1, end_year - 1)
        for measure in ("ebitda", "revenue")
    )
    margin_1y = margin(ebitda_1y, revenue_1y)
    margin_3y = margin(ebitda_3y, revenue_3y)
    return [
        ebitda_1y.alias("ebitda_1y"),
        revenue_1y.alias("revenue_1y"),
        ebitda_3y.alias("ebitda_3y"),
        revenue_3y.alias("revenue_3y"),
        margin_1y.alias("margin_1y"),
        margin_3y.alias("margin_3y"),
        (revenue_3y - revenue_1y).alias("abs_revenue_growth"),
        (margin_3y - margin_1y).alias("margin_expansion"),
        cagr(ebitda_1y, ebitda_3y, end_year - start_year, "real_part").alias(
            "cagr_ebitda"
        ),
        (ebitda_3y - ebitda_1y).alias("diff_ebitda"),
    ]


def growth_report(
    portfolio: Portfolio,
    cohort_df: DataFrame,
    sheets_df: DataFrame,
    year_pair: tuple[int, int],
) -> DataFrame:
    """Build the report exported by ``growth_metrics``."""
    multiples_df = _cohort_terms(portfolio, cohort_df, ["multiple_paid"])
    expanded_df = expand(
        join_tallies(_year_pairs(sheets_df), multiples_df, ["deal_id"])
    )
    return expanded_df.select(
        *SHEET_KEY, "deal_id", *growth_columns(year_pair), "multiple_paid"
    )


def entries_with_figures(
    portfolio: Portfolio, cohort_df: DataFrame, sheets_df: DataFrame
) -> DataFrame:
    """Return a tally of the cohort's priced entries joined to each growth report row's figures."""
    # A left join cannot split skew on the sheets side, so add placeholders for deals with no sheet.
    priced_ids_df, mapped_ids_df = (
        df.select("deal_id").distinct() for df in (priced_deals(portfolio), sheets_df)
    )
    unmatched_df = priced_ids_df.join(mapped_ids_df, "deal_id", "left_anti").withColumn(
        COPIES, F.lit(1)
    )
    figures_df = _year_pairs(sheets_df).select("deal_id", "sheet", "figures", COPIES)
    entries_df = join_tallies(
        _cohort_terms(portfolio, cohort_df, DEAL_ATTRIBUTES),
        figures_df.unionByName(unmatched_df, allowMissingColumns=True),
        ["deal_id"],
    )
    # Match the fan-out of the growth report, which repeats a sheet for every entry of its deal.
    fanout = F.nvl2("sheet", "n_entries", F.lit(1))
    return entries_df.withColumn(COPIES, F.col(COPIES) * fanout)


def _cohort_terms(
    portfolio: Portfolio, cohort_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return skew_join(
        tally(priced_deals(portfolio), "deal_id", *columns), cohort_df, ["deal_id"]
    )


def _year_pairs(sheets_df: DataFrame) -> DataFrame:
    """Square the counts to model a self-join of start and end years across a sheet's duplicates."""
    return sheets_df.withColumn(COPIES, F.col(COPIES) * F.col(COPIES))


def to_drivers(
    entries_df: DataFrame, year_pair: tuple[int, int] = YEAR_PAIR
) -> DataFrame:
    """Convert ``entries_with_figures`` output to a tally of deal_id and ``DRIVER_COLUMNS``."""
    return entries_df.select(
        "deal_id", *DEAL_ATTRIBUTES, *growth_columns(year_pair), COPIES
    )


def cohort_entries(
    portfolio: Portfolio, cohort_before: date = COHORT_BEFORE
) -> DataFrame:
    """Return ``entries_with_figures`` for deals that closed before ``cohort_before``."""
    cohort_df = cohort_deals(portfolio, cohort_before)
    return entries_with_figures(portfolio, cohort_df, map_sheets_to_deals(portfolio))


def materialize_drivers(
    portfolio: Portfolio,
    cohort_before: date = COHORT_BEFORE,
    year_pair: tuple[int, int] = YEAR_PAIR,
) -> DataFrame:
    """Materialize the growth driver tally for jobs that scan it multiple times."""
    return materialize(to_drivers(cohort_entries(portfolio, cohort_before), year_pair))


def to_standardized_matrix(drivers_df: DataFrame) -> DataFrame:
    """Standardize the materialized drivers over all rows, then drop rows with a null driver."""
    return standardize(drivers_df, DRIVER_COLUMNS).dropna(subset=DRIVER_COLUMNS)


def extract_report(drivers_df: DataFrame) -> DataFrame:
    """Build the report exported by ``correlation_extract``."""
    return expand(drivers_df.select("deal_id", *EXTRACT_COLUMNS, COPIES))


def growth_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort_before: date = COHORT_BEFORE,
    year_pair: tuple[int, int] = YEAR_PAIR,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Export margins and growth from year one to year three for the cohort's sheets.

    ``cagr_ebitda`` is -1 when EBITDA changes sign. Duplicate join keys fan out into extra rows.
    """
    portfolio = Portfolio.read(spark, data_dir, layout)
    cohort_df = cohort_deals(portfolio, cohort_before)
    report_df = growth_report(
        portfolio, cohort_df, map_sheets_to_deals(portfolio), year_pair
    )
    return write_export(report_df, output_dir, "growth_metrics")


def driver_table(
    spark: SparkSession,
    data_dir: str,
    cohort_before: date = COHORT_BEFORE,
    year_pair: tuple[int, int] = YEAR_PAIR,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Join the cohort's deal terms to its growth metrics, without scaling.

    Deals without a sheet are retained with null metrics.
    """
    entries_df = cohort_entries(Portfolio.read(spark, data_dir, layout), cohort_before)
    return expand(to_drivers(entries_df, year_pair))


def correlation_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort_before: date = COHORT_BEFORE,
    year_pair: tuple[int, int] = YEAR_PAIR,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Export the multiple paid and the EBITDA outcomes for the mature cohort."""
    entries_df = cohort_entries(Portfolio.read(spark, data_dir, layout), cohort_before)
    drivers_df = to_drivers(entries_df, year_pair)
    return write_export(extract_report(drivers_df), output_dir, "correlation_extract")


def driver_moments(
    spark: SparkSession, data_dir: str, cohort_before: date = COHORT_BEFORE
) -> DataFrame:
    """Compute each growth driver's counts, and the mean and standard deviation used to scale it."""
    drivers_df = materialize_drivers(Portfolio.read(spark, data_dir), cohort_before)
    moments_by_column = column_moments(drivers_df, DRIVER_COLUMNS)
    return create_small_dataframe(
        spark,
        [(name, *astuple(moments)) for name, moments in moments_by_column.items()],
        "column_name string, n_values bigint, n_nulls bigint, mean_value double, std_value double",
    )


def model_matrix(
    spark: SparkSession,
    data_dir: str,
    cohort_before: date = COHORT_BEFORE,
    year_pair: tuple[int, int] = YEAR_PAIR,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Standardize the growth drivers and drop rows where any driver is null.

    A constant column has null z-scores, which makes the result empty.
    """
    drivers_df = materialize_drivers(
        Portfolio.read(spark, data_dir, layout), cohort_before, year_pair
    )
    return expand(to_standardized_matrix(drivers_df))
