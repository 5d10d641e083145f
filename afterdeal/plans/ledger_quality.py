"""Data quality checks on the monthly ledger: gaps, outliers and sheet reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.functions.arrays import array_median, with_evaluated
from afterdeal.functions.dates import month_start
from afterdeal.functions.distributions import NORMAL_MAD
from afterdeal.functions.finance import round_to_cents
from afterdeal.operators.year_blocks import amount_in, to_series
from afterdeal.plans.deals import dated_deals
from afterdeal.plans.ledger import (
    build_deal_blocks,
    aggregate_deal_years,
    build_practice_blocks,
)
from afterdeal.plans.sheets import explode_figures_by_year, map_sheets_to_deals
from afterdeal.sources.layout import SHEET_YEARS
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_table

SERIES_KEY = ["practice", "measure"]


def ledger_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing months within each series, which understate its yearly totals.

    Zero is a reported value. Months before the first or after the last value are not gaps.
    """
    series = to_series(
        build_practice_blocks(Portfolio.read(spark, data_dir)), SERIES_KEY, "amounts"
    )
    month = F.col("month")
    first_month = F.col("first_month")
    last_month = first_month + F.array_size("series") - 1
    is_gap_start = amount_in(month).isNull() & amount_in(month - 1).isNotNull()
    later_reported_months = F.filter(
        F.sequence(month, last_month), lambda m: amount_in(m).isNotNull()
    )
    return (
        series.withColumn("month", F.explode(F.sequence(first_month, last_month)))
        .where(is_gap_start)
        .withColumn("resumed", F.explode(F.slice(later_reported_months, 1, 1)))
        .select(
            *SERIES_KEY,
            month_start(month).alias("gap_start"),
            month_start(F.col("resumed") - 1).alias("gap_end"),
            (F.col("resumed") - month).alias("n_months"),
        )
    )


def fill_ledger_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger with the gaps within each series filled by linear interpolation.

    ``gap_months`` is the gap length for an interpolated month, and 0 for a reported value.
    The output table ``completed_ledger`` is separate from the reported ledger.
    """
    series = to_series(
        build_practice_blocks(Portfolio.read(spark, data_dir)), SERIES_KEY, "amounts"
    )
    start = F.col("start")
    end = F.col("end")
    month = F.col("month")
    reported_months = F.transform(
        "series", lambda x, i: F.when(x.isNotNull(), F.col("first_month") + i)
    )
    interpolated = F.col("low") + (F.col("high") - F.col("low")) * (month - start) / (
        end - start
    )
    filled_ledger = (
        series.transform(with_evaluated, reported=F.array_compact(reported_months))
        .select("*", F.posexplode("reported").alias("place", "start"))
        .withColumn("end", F.coalesce(F.get("reported", F.col("place") + 1), start + 1))
        .withColumns({"low": amount_in(start), "high": amount_in(end)})
        .withColumn("month", F.explode(F.sequence(start, end - 1)))
        .select(
            *SERIES_KEY,
            month_start(month).alias("month_start"),
            F.when(month == start, F.col("low"))
            .otherwise(interpolated)
            .alias("amount"),
            F.when(month == start, 0).otherwise(end - start - 1).alias("gap_months"),
        )
    )
    return write_table(filled_ledger, output_dir, "completed_ledger")


def ledger_outliers(
    spark: SparkSession, data_dir: str, max_score: float = 3.5, min_months: int = 12
) -> DataFrame:
    """Flag outliers within each series, such as sign errors and order-of-magnitude typos.

    ``score`` is a modified z-score based on the median and the median absolute deviation
    (MAD), so it is robust to the outliers themselves. Series with a MAD of zero are skipped.
    """
    series = to_series(
        build_practice_blocks(Portfolio.read(spark, data_dir)), SERIES_KEY, "amounts"
    )
    median = F.col("median_amount")
    abs_deviations = F.transform("amounts", lambda amount: F.abs(amount - median))
    monthly_amounts = (
        series.transform(with_evaluated, amounts=F.array_compact("series"))
        .where(F.array_size("amounts") >= min_months)
        .transform(with_evaluated, median_amount=array_median(F.col("amounts")))
        .transform(with_evaluated, mad=array_median(abs_deviations))
        .select("*", F.posexplode("series").alias("offset", "amount"))
    )
    score = F.try_divide(NORMAL_MAD * (F.col("amount") - median), "mad")
    return monthly_amounts.where(F.abs(score) > max_score).select(
        *SERIES_KEY,
        month_start(F.col("first_month") + F.col("offset")).alias("month_start"),
        "amount",
        "median_amount",
        "mad",
        score.alias("score"),
    )


def ledger_sheet_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile the yearly actuals entered on practice sheets against the ledger totals.

    A full year ``agrees`` if the difference, relative to the ledger, is within ``tolerance``.
    """
    portfolio = Portfolio.read(spark, data_dir)
    measures = ["revenue", "ebitda"]
    ledger_totals = aggregate_deal_years(
        build_deal_blocks(portfolio, measures), measures
    ).where(F.col("rel_year").between(0, SHEET_YEARS - 1))
    sheet_totals = (
        explode_figures_by_year(map_sheets_to_deals(portfolio))
        .groupBy("deal_id", "rel_year")
        .agg(*(F.sum(name).alias(f"{name}_typed") for name in measures))
        .join(dated_deals(portfolio).select("deal_id"), "deal_id")
    )

    def build_comparison(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.col(measure).alias("ledger_amount"),
            F.col(f"{measure}_typed").alias("sheet_amount"),
            F.coalesce(f"{measure}_months", F.lit(0)).alias("n_months"),
        )

    ledger_amount = F.col("ledger_amount")
    sheet_amount = F.col("sheet_amount")
    status = (
        F.when(sheet_amount.isNull(), "ledger_only")
        .when(ledger_amount.isNull(), "sheet_only")
        .when(F.col("n_months") < 12, "partial_year")
        .when(F.abs("gap") <= tolerance * F.abs(ledger_amount), "agrees")
        .otherwise("differs")
    )
    return (
        ledger_totals.join(sheet_totals, ["deal_id", "rel_year"], "full")
        .select(
            "deal_id", "rel_year", F.inline(F.array(*map(build_comparison, measures)))
        )
        .where(ledger_amount.isNotNull() | sheet_amount.isNotNull())
        .withColumn("gap", round_to_cents(sheet_amount - ledger_amount))
        .withColumn("status", status)
    )
