"""Revenue trajectories: post-acquisition clustering and a counterfactual no-shock forecast."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import SHOCK_START
from afterdeal.functions.arrays import (
    array_count,
    array_median,
    array_sum,
    with_evaluated,
)
from afterdeal.functions.dates import first_month_on_or_after, month_number
from afterdeal.operators.kmeans import cluster_points
from afterdeal.operators.year_blocks import amounts_from, aggregate_by_month, to_series
from afterdeal.plans.ledger import build_deal_blocks, build_practice_blocks
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_export, write_table
from afterdeal.workspace import materialize, create_small_dataframe

log = logging.getLogger(__name__)

SHAPE_QUARTERS = 12

# Exponential decay for a practice's smoothed level: each month's weight relative to the next.
_LEVEL_DECAY = 0.8
# Before smoothing, monthly values are clipped to within this fraction of the practice's median.
_LEVEL_BAND = 0.2
# A month below half or above double its benchmark is an outlier, not seasonality or trend.
_PLAUSIBLE_RANGE_SQL = "BETWEEN 0.5 AND 2"


def trajectory_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months_before: date = SHOCK_START,
    clusters: int = 4,
) -> DataFrame:
    """Cluster deals by the shape of their revenue over the first three years of ownership.

    A shape is the twelve quarterly medians divided by their mean, which makes it independent of
    deal size and robust to a single outlier. Each cluster's centroid and size are written to the
    ``cluster_shapes`` table.
    """
    n_months = 3 * SHAPE_QUARTERS
    deal_month = month_number("deal_date")
    blocks = build_deal_blocks(Portfolio.read(spark, data_dir), ["revenue"])
    blocks = blocks.where(
        deal_month + n_months - 1 < first_month_on_or_after(months_before)
    )
    quarter_starts = F.lit(list(range(1, n_months, 3)))
    medians = F.transform(
        quarter_starts, lambda start: array_median(F.slice("span", start, 3))
    )
    shapes = (
        to_series(blocks, ["deal_id", "deal_date"], "revenue")
        .transform(with_evaluated, span=amounts_from(deal_month, n_months))
        .where(F.forall("span", lambda revenue: revenue > 0))
        .transform(with_evaluated, levels=medians)
        .transform(with_evaluated, mean_level=array_sum("levels") / SHAPE_QUARTERS)
        .withColumn(
            "point", F.transform("levels", lambda level: level / F.col("mean_level"))
        )
    )
    points = materialize(shapes.select("deal_id", "mean_level", "point"))
    clustered = cluster_points(points, SHAPE_QUARTERS, clusters)

    cluster_stats = clustered.groupBy("cluster", "centre").agg(
        F.min("deal_id").alias("first_deal"), F.count("*").alias("n_deals")
    )
    profile_rows = [
        (row["cluster"], cluster_no, row["n_deals"], row["centre"])
        for cluster_no, row in enumerate(
            cluster_stats.orderBy("first_deal").take(clusters), start=1
        )
    ]
    cluster_profiles = create_small_dataframe(
        spark,
        profile_rows,
        "cluster int, cluster_no int, n_deals bigint, mean_shape array<double>",
    )
    write_table(cluster_profiles.drop("cluster"), output_dir, "cluster_shapes")
    deals = clustered.join(F.broadcast(cluster_profiles), "cluster")
    return deals.select("deal_id", "mean_level", "cluster_no", "distance")


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shock_start: date = SHOCK_START,
) -> DataFrame:
    """Forecast each practice's revenue for 12 months from the shock, and backtest a year earlier.

    A forecast is the practice's recent level times portfolio-wide seasonal and yearly growth
    factors, all estimated only from data before the forecast origin. The ``forecast_backtest``
    export compares the mean absolute error at the earlier origin with a seasonal naive baseline.
    """
    shock_month = shock_start.replace(day=1)
    origins = [shock_month.replace(year=shock_month.year - 1), shock_month]
    blocks = build_practice_blocks(Portfolio.read(spark, data_dir), ["revenue"])
    offsets = {"earlier": -24, "recent": -12, "actuals": 0}
    year_slices = {
        name: amounts_from(month_number("origin") + offset, 12)
        for name, offset in offsets.items()
    }
    histories = materialize(
        to_series(blocks, ["practice"], "amounts")
        .withColumn("origin", F.explode(F.lit(origins)))
        .transform(with_evaluated, **year_slices)
        .where(array_count("recent") == 12)
        .select("origin", "practice", *year_slices)
    )

    month = F.col("month")
    forecasts = (
        _with_smoothed_level(
            histories.join(F.broadcast(_estimate_market_factors(histories)), "origin")
        )
        .withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .select(
            "origin",
            "practice",
            F.add_months("origin", month).alias("month_start"),
            (F.col("level") * F.col("seasons")[month] * F.col("growth")).alias(
                "forecast"
            ),
            F.col("actuals")[month].alias("actual"),
            F.col("recent")[month].alias("last_year"),
        )
    )
    holdout = forecasts.where(
        (F.col("origin") == origins[0]) & F.col("actual").isNotNull()
    )
    backtest = holdout.agg(
        F.count("*").alias("n_months"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("last_year") - F.col("actual"))).alias("last_year_error"),
    )
    backtest = write_export(backtest, output_dir, "forecast_backtest")
    log.info("Mean absolute errors: %s", backtest.first())
    return forecasts


def _estimate_market_factors(histories: DataFrame) -> DataFrame:
    """Estimate twelve seasonal factors (``seasons``) and a yearly ``growth`` factor per origin."""

    def average_by_month(ratio: str) -> Column:
        return aggregate_by_month(
            f"coalesce(avg({ratio}) FILTER (WHERE {ratio} {_PLAUSIBLE_RANGE_SQL}), 1D)"
        )

    return (
        with_evaluated(histories, usual=array_median(F.col("recent")))
        .groupBy("origin")
        .agg(
            average_by_month("try_divide(recent[{month}], usual)").alias("seasons"),
            average_by_month("try_divide(recent[{month}], earlier[{month}])").alias(
                "growth"
            ),
        )
        .withColumn("growth", array_sum("growth") / 12)
    )


def _with_smoothed_level(histories: DataFrame) -> DataFrame:
    """Add ``level``: last year's revenue, deseasonalized, clipped and exponentially smoothed."""
    weights = [_LEVEL_DECAY**lag for lag in reversed(range(12))]
    median = F.col("usual")
    band = F.abs("usual") * _LEVEL_BAND

    def clip_and_weight(amount: Column, weight: Column) -> Column:
        return (
            F.greatest(median - band, F.least(median + band, amount))
            * weight
            / sum(weights)
        )

    return (
        with_evaluated(
            histories, adjusted=F.zip_with("recent", "seasons", lambda a, b: a / b)
        )
        .transform(with_evaluated, usual=array_median(F.col("adjusted")))
        .withColumn(
            "level", array_sum(F.zip_with("adjusted", F.lit(weights), clip_and_weight))
        )
    )
