"""Revenue trends by calendar period for all practices, whether or not they belong to a deal."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import SHOCK_START
from afterdeal.functions.arrays import array_sum, with_evaluated
from afterdeal.functions.dates import month_number_of, month_start
from afterdeal.operators.fixed_effects import period_effects
from afterdeal.operators.year_blocks import (
    amount_in,
    amounts_from,
    sum_blocks,
    to_blocks,
    to_months,
    to_series,
)
from afterdeal.plans.ledger import build_practice_blocks
from afterdeal.sources.portfolio import Portfolio
from afterdeal.workspace import create_small_dataframe

# HyperLogLog sketches with 2**14 registers give distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def build_revenue_series(portfolio: Portfolio) -> DataFrame:
    """Return one row per practice with its ledger revenue as a ``series`` array."""
    return to_series(
        build_practice_blocks(portfolio, ["revenue"]), ["practice"], "amounts"
    )


def like_for_like_growth(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2010, 1, 1),
    last_month: date = date(2021, 7, 1),
) -> DataFrame:
    """Break down each month's year-on-year revenue change by retained, added and lost practices.

    The date range should start at least a year after the ledger begins and not extend past
    its end. Outside that range, every practice would appear to be added or lost.
    """
    blocks = build_practice_blocks(Portfolio.read(spark, data_dir), ["revenue"])
    # Emit each block twice: as current values for its own year and prior values for the next.
    yoy_blocks = blocks.withColumn("age", F.explode(F.lit([0, 1]))).select(
        "practice",
        (F.col("year") + F.col("age")).alias("year"),
        F.when(F.col("age") == 0, F.col("amounts")).alias("now"),
        F.when(F.col("age") == 1, F.col("amounts")).alias("prior"),
    )
    months = to_months(
        sum_blocks(yoy_blocks, ["practice"], ["now", "prior"]), ["now", "prior"]
    )

    current, prior = F.col("now"), F.col("prior")
    is_retained = current.isNotNull() & prior.isNotNull()
    is_added = prior.isNull()
    is_lost = current.isNull()

    def sum_if(amount: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0.0))

    months_in_range = months.where(
        F.col("month_start").between(first_month, last_month)
    )
    return months_in_range.groupBy("month_start").agg(
        F.count_if(is_retained).alias("n_both"),
        sum_if(current, is_retained).alias("current_revenue"),
        sum_if(prior, is_retained).alias("prior_revenue"),
        (
            F.try_divide(sum_if(current, is_retained), sum_if(prior, is_retained)) - 1
        ).alias("growth_pct"),
        F.count_if(is_added).alias("n_added"),
        sum_if(current, is_added).alias("added_revenue"),
        F.count_if(is_lost).alias("n_lost"),
        sum_if(prior, is_lost).alias("lost_revenue"),
    )


def shock_recovery(
    spark: SparkSession, data_dir: str, shock_start: date = SHOCK_START
) -> DataFrame:
    """Measure how far each practice's revenue fell during the shock, and when it recovered.

    Each month is compared with the same calendar month of the year before the shock, so a
    practice must have positive revenue in all twelve baseline months.
    """
    shock_month = month_number_of(shock_start)

    def compare_to_baseline(month: Column) -> Column:
        ratio = amount_in(month) / F.col("base")[(month - shock_month) % 12]
        return F.when(
            ratio.isNotNull(), F.struct(ratio.alias("ratio"), month.alias("month"))
        )

    def is_recovered(entry: Column) -> Column:
        return (entry["month"] > F.col("trough.month")) & (entry["ratio"] >= 1)

    last_month = F.col("first_month") + F.array_size("series") - 1
    post_shock_months = F.sequence(
        F.lit(shock_month), F.greatest(last_month, F.lit(shock_month))
    )
    return (
        build_revenue_series(Portfolio.read(spark, data_dir))
        .transform(with_evaluated, base=amounts_from(F.lit(shock_month - 12), 12))
        .where(F.forall("base", lambda amount: amount > 0))
        .transform(
            with_evaluated, ratios=F.transform(post_shock_months, compare_to_baseline)
        )
        .transform(with_evaluated, trough=F.array_min("ratios"))
        .where(F.col("trough").isNotNull())
        .select(
            "practice",
            array_sum("base").alias("base_revenue"),
            month_start(F.col("trough.month")).alias("trough_month"),
            F.col("trough.ratio").alias("trough_ratio"),
            month_start(F.get(F.filter("ratios", is_recovered), 0)["month"]).alias(
                "recovery_month"
            ),
        )
    )


def calendar_month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a monthly revenue index that controls for practices entering and leaving.

    Log revenue is modeled with practice and month fixed effects. The index has a
    geometric mean of 1.
    """
    log_revenue = F.transform("series", lambda amount: F.when(amount > 0, F.ln(amount)))
    series = build_revenue_series(Portfolio.read(spark, data_dir))
    panel = series.select(
        F.col("first_month").alias("first_period"), log_revenue.alias("values")
    )
    rows = [
        (fit.period, fit.n_entities, math.exp(fit.effect))
        for fit in period_effects(panel)
    ]
    index = create_small_dataframe(
        spark, rows, "month int, n_practices bigint, month_index double"
    )
    first_day = month_start(F.col("month")).alias("month_start")
    return index.select(first_day, "n_practices", "month_index")


def approx_reporting_practices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of practices with positive revenue by quarter, year and overall.

    Only the quarterly HyperLogLog sketches are built from the data. The yearly and overall
    counts come from unions of those sketches.
    """
    lines = Portfolio.read(spark, data_dir).monthly_lines("revenue")
    n_active_months = sum(
        F.when(F.col("amounts")[F.col("quarter") * 3 - offset] > 0, 1).otherwise(0)
        for offset in (1, 2, 3)
    )
    sketches = (
        to_blocks(lines.where(F.col("practice").isNotNull()))
        .withColumn("quarter", F.explode(F.lit([1, 2, 3, 4])))
        .where(n_active_months > 0)
        .groupBy("year", "quarter")
        .agg(
            F.hll_sketch_agg(F.xxhash64("practice"), _SKETCH_BITS).alias("sketch"),
            F.sum(n_active_months).alias("n_values"),
        )
    )
    labels = {
        "quarter": F.format_string("%d-Q%d", "year", "quarter"),
        "year": F.col("year").cast("string"),
        "all": F.lit("all"),
    }
    periods = F.map_from_arrays(F.lit(list(labels)), F.array(*labels.values()))
    return (
        sketches.select(
            F.explode(periods).alias("grain", "period_label"), "sketch", "n_values"
        )
        .groupBy("grain", "period_label")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_practices"),
            F.sum("n_values").alias("n_values"),
        )
    )
