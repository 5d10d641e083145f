"""The portfolio scorecard, which joins the per-deal results of several analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.operators.ranks import value_ranks
from afterdeal.operators.skew import skew_join
from afterdeal.plans.deals import deal_dimension
from afterdeal.plans.ledger_quality import ledger_sheet_reconciliation
from afterdeal.plans.linkage import linked_deal_groups
from afterdeal.plans.returns import deal_irr, deal_payback
from afterdeal.plans.variance import compute_deal_shortfalls
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_table
from afterdeal.workspace import materialize


def deal_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per deal with its plan attainment, rank, returns and data quality warnings.

    ``attainment`` is the ratio of actual to expected EBITDA over all completed years, and
    ``vintage_place`` ranks it within the acquisition year, with ties sharing a rank. The last three
    columns flag conflicting entries, years that differ from the ledger, and deals with shared
    earnings. The table is partitioned by vintage.
    """
    reconciled = ledger_sheet_reconciliation(spark, data_dir)
    metric_dfs = [
        _compute_plan_attainment(Portfolio.read(spark, data_dir)),
        deal_payback(spark, data_dir).select(
            "deal_id", "payback_month", "recovered_share"
        ),
        deal_irr(spark, data_dir).select("deal_id", "irr"),
        reconciled.where("status = 'differs'").groupBy("deal_id").count(),
        linked_deal_groups(spark, data_dir).select("deal_id", "group_size"),
    ]
    deals = deal_dimension(spark, data_dir)
    for metric_df in metric_dfs:
        deals = deals.join(metric_df, "deal_id", "left")
    scorecard = deals.select(
        "deal_id",
        "vintage",
        "total_consideration",
        F.zeroifnull("n_plan_years").cast("int").alias("n_plan_years"),
        "attainment",
        "vintage_place",
        "payback_month",
        "recovered_share",
        "irr",
        "has_conflict",
        F.zeroifnull("count").cast("int").alias("n_differences"),
        F.zeroifnull(F.col("group_size") - 1).alias("n_linked_deals"),
    )
    rebalanced = scorecard.hint("rebalance", "vintage")
    return write_table(
        rebalanced, output_dir, "deal_scorecard", partition_by=["vintage"]
    )


def _compute_plan_attainment(portfolio: Portfolio) -> DataFrame:
    actual = F.sum("ebitda")
    expected = F.sum("expected_ebitda")
    deals = (
        compute_deal_shortfalls(portfolio)
        .groupBy("deal_id", "vintage")
        .agg(
            F.count("*").alias("n_plan_years"),
            F.when(expected > 0, F.round(actual / expected, 6)).alias("attainment"),
        )
    )
    deals = materialize(deals)
    ranks = value_ranks(deals, ["vintage"], "attainment")
    vintage_rank = 1 + F.col("n_total") - F.col("n_below") - F.col("n_equal")
    return skew_join(deals, ranks, ["vintage", "attainment"], "left").select(
        "deal_id", "n_plan_years", "attainment", vintage_rank.alias("vintage_place")
    )
