"""Payback and return metrics, comparing each deal's EBITDA to date with its purchase price."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterdeal.functions.finance import round_to_cents, internal_rate_of_return
from afterdeal.plans.ledger import (
    DEAL_COLUMNS,
    build_deal_blocks,
    explode_deal_blocks,
    aggregate_deal_years,
)
from afterdeal.sources.portfolio import Portfolio


def _compute_payback(portfolio: Portfolio) -> DataFrame:
    """Aggregate each deal's monthly EBITDA since acquisition and find its payback month."""
    cumulative_window = Window.partitionBy("deal_id").orderBy("rel_month")
    is_paid_back = round_to_cents("earned") >= F.col("total_consideration")
    return (
        explode_deal_blocks(build_deal_blocks(portfolio, ["ebitda"]), ["ebitda"])
        .where(F.col("rel_month") >= 0)
        .withColumn("earned", F.sum("ebitda").over(cumulative_window))
        .groupBy(DEAL_COLUMNS)
        .agg(
            F.count("*").cast("int").alias("n_months"),
            F.max("rel_month").alias("last_month"),
            F.min(F.when(is_paid_back, F.col("rel_month"))).alias("payback_month"),
            round_to_cents(F.max_by("earned", "rel_month")).alias("total_ebitda"),
        )
    )


def deal_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first month in which each deal's cumulative EBITDA reached its purchase price.

    Cumulative EBITDA includes losses and is not discounted.
    """
    deals = _compute_payback(Portfolio.read(spark, data_dir))
    recovered_share = F.try_divide("total_ebitda", "total_consideration").alias(
        "recovered_share"
    )
    return deals.select(
        "deal_id", "n_months", "payback_month", "total_ebitda", recovered_share
    )


def payback_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each vintage's deals that have paid back by each month.

    Uses the Kaplan-Meier estimator. Deals whose data ends before payback are right-censored
    at their last observed month, which makes recent and older vintages comparable. Returns
    one row per vintage and month in which at least one deal paid back.
    """
    exit_month = F.coalesce("payback_month", "last_month").alias("rel_month")
    exit_counts = (
        _compute_payback(Portfolio.read(spark, data_dir))
        .groupBy(F.year("deal_date").alias("vintage"), exit_month)
        .agg(
            F.count("*").alias("n_leaving"),
            F.count("payback_month").alias("n_paid_back"),
        )
    )
    vintage_window = Window.partitionBy("vintage").orderBy("rel_month")
    n_at_risk = F.sum("n_leaving").over(
        vintage_window.rowsBetween(0, Window.unboundedFollowing)
    )
    share = 1 - F.product(1 - F.col("n_paid_back") / F.col("n_open")).over(
        vintage_window
    )
    return (
        exit_counts.withColumn("n_open", n_at_risk)
        .where(F.col("n_paid_back") > 0)
        .select(
            "vintage",
            "rel_month",
            "n_open",
            "n_paid_back",
            share.alias("paid_back_share"),
        )
    )


def deal_irr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deal's internal rate of return from its purchase price and yearly EBITDA.

    No terminal value is included, so recent deals have negative rates. The IRR is null unless
    it is unique, which requires a positive price, a profitable year and no loss after a profit.
    """
    deal_years = aggregate_deal_years(
        build_deal_blocks(Portfolio.read(spark, data_dir), ["ebitda"]), ["ebitda"]
    )
    rel_year = F.col("rel_year")
    cash_flow = F.col("flow")
    price = F.col("total_consideration")
    deals = (
        deal_years.where(rel_year >= 0)
        .withColumn("flow", round_to_cents("ebitda"))
        .groupBy("deal_id", price)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(rel_year, cash_flow))).alias(
                "flows"
            ),
            F.min(F.when(cash_flow > 0, rel_year)).alias("first_profit"),
            F.max(F.when(cash_flow < 0, rel_year).otherwise(-1)).alias("last_loss"),
            F.max(rel_year).alias("last_year"),
        )
    )
    yearly_cash_flows = F.transform(
        F.sequence(F.lit(0), "last_year"),
        lambda year: F.coalesce(F.try_element_at("flows", year), F.lit(0.0)),
    )
    has_unique_irr = (price > 0) & (F.col("last_loss") < F.col("first_profit"))
    return deals.select(
        "deal_id",
        F.size("flows").alias("n_years"),
        F.when(has_unique_irr, internal_rate_of_return(price, yearly_cash_flows)).alias(
            "irr"
        ),
    )
