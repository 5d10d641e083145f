"""Deal performance metrics over time, computed from each deal's monthly ledger."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterdeal.domain import MEASURES, SHOCK_START
from afterdeal.functions.dates import first_month_on_or_after, month_number
from afterdeal.functions.finance import round_to_cents, margin
from afterdeal.operators.fixed_effects import period_effects
from afterdeal.operators.ranks import clamp, exact_median, median_bounds
from afterdeal.operators.year_blocks import to_series
from afterdeal.plans.ledger import (
    build_deal_blocks,
    explode_deal_blocks,
    aggregate_deal_years,
    owned_blocks,
)
from afterdeal.sources.portfolio import Portfolio
from afterdeal.workspace import materialize, create_small_dataframe

MARGIN_MEASURES = ["revenue", "ebitda"]
MARGIN_PERCENTILES = (10, 25, 50, 75, 90)

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def event_time_curve(
    spark: SparkSession, data_dir: str, months_before: date = SHOCK_START
) -> DataFrame:
    """Aggregate revenue, EBITDA and margin across deals by month relative to acquisition."""
    blocks = materialize(
        build_deal_blocks(Portfolio.read(spark, data_dir), MARGIN_MEASURES)
    )
    months = explode_deal_blocks(blocks, MARGIN_MEASURES).dropna(subset=MARGIN_MEASURES)
    months = months.where(F.col("month_start") < months_before)
    means = months.groupBy("rel_month").agg(
        F.count("*").alias("n_deals"),
        F.avg("revenue").alias("mean_revenue"),
        F.avg("ebitda").alias("mean_ebitda"),
        margin(F.sum("ebitda"), F.sum("revenue")).alias("margin"),
        median_bounds("revenue").alias("bounds"),
    )
    # The number of month offsets is bounded, so this aggregate is small enough to broadcast.
    means = materialize(means)
    clamped = months.join(F.broadcast(means), "rel_month").withColumn(
        "revenue", clamp(F.col("revenue"), F.col("bounds"))
    )
    medians = exact_median(clamped, ["rel_month"], "revenue", "median_revenue")
    return means.join(medians, "rel_month").select(
        "rel_month",
        "n_deals",
        "mean_revenue",
        "median_revenue",
        "mean_ebitda",
        "margin",
    )


def pre_post_uplift(
    spark: SparkSession, data_dir: str, months_before: date = SHOCK_START
) -> DataFrame:
    """Compare each deal's monthly averages in the year after acquisition with the year before.

    Averages include zeros and exclude missing months.
    """

    def aggregate_pre_post(measure: str) -> Column:
        pre, post = (
            F.when(F.col("rel_year") == year, F.col(measure)) for year in (-1, 0)
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(pre).cast("int").alias("pre_months"),
            F.avg(pre).alias("pre_mean"),
            F.count(post).cast("int").alias("post_months"),
            F.avg(post).alias("post_mean"),
        )

    blocks = build_deal_blocks(Portfolio.read(spark, data_dir))
    pre_post_blocks = blocks.where(F.abs(F.col("year") - F.year("deal_date")) <= 1)
    uplift = F.try_divide(F.col("post_mean") - F.col("pre_mean"), F.abs("pre_mean"))
    return (
        explode_deal_blocks(pre_post_blocks)
        .where(
            F.col("rel_year").between(-1, 0) & (F.col("month_start") < months_before)
        )
        .groupBy("deal_id")
        .agg(F.array(*map(aggregate_pre_post, MEASURES)).alias("measures"))
        .select("deal_id", F.inline("measures"))
        .dropna(subset=["pre_mean", "post_mean"])
        .withColumn("uplift_pct", uplift)
    )


def acquisition_effect(
    spark: SparkSession, data_dir: str, months_before: date = SHOCK_START
) -> DataFrame:
    """Estimate the effect of acquisition on revenue relative to a market counterfactual.

    Unlike ``pre_post_uplift``, this controls for seasonality and market growth. Pre-acquisition
    log revenue is fitted with practice and calendar-month fixed effects, so practices not yet
    acquired serve as controls (Borusyak, Jaravel and Spiess, 2024).
    ``effect_pct`` is the geometric mean uplift over the counterfactual per year of ownership.
    ``n_excluded`` counts the practices that have revenue in that year but no counterfactual,
    because they lack pre-acquisition months or control practices.
    """
    blocks = materialize(owned_blocks(Portfolio.read(spark, data_dir), ["revenue"]))
    acquisition_key = ["practice", "deal_id", "deal_date"]
    month = F.col("month")

    def to_pre_deal_log_revenue(amount: Column, i: Column) -> Column:
        cutoff = F.least(
            month_number("deal_date"), F.lit(first_month_on_or_after(months_before))
        )
        return F.when((amount > 0) & (F.col("first_month") + i < cutoff), F.ln(amount))

    panel = to_series(blocks, acquisition_key, "revenue").select(
        F.col("first_month").alias("first_period"),
        F.transform("series", to_pre_deal_log_revenue).alias("values"),
    )
    effect_rows = [
        (fit.period, fit.effect, fit.linked_from) for fit in period_effects(panel)
    ]
    market_effects = create_small_dataframe(
        spark, effect_rows, "month int, market double, linked_from int"
    )

    # Months are only comparable within a connected component of the practice-month graph.
    component_window = Window.partitionBy(*acquisition_key, "linked_from")
    market_adjusted = F.ln("revenue") - F.col("market")
    excess = market_adjusted - F.avg(
        F.when(F.col("rel_month") < 0, market_adjusted)
    ).over(component_window)
    return (
        explode_deal_blocks(blocks.repartition(*acquisition_key), ["revenue"])
        .join(F.broadcast(market_effects), month == month_number("month_start"), "left")
        .withColumn("excess", excess)
        .where(F.col("rel_month") >= 0)
        .groupBy(*acquisition_key, "rel_year")
        .agg(F.avg("excess").alias("excess"))
        .groupBy("rel_year")
        .agg(
            F.count("excess").alias("n_practices"),
            F.count_if(F.isnull("excess")).alias("n_excluded"),
            F.expm1(F.avg("excess")).alias("effect_pct"),
            F.avg((F.col("excess") > 0).cast("int")).alias("share_ahead"),
        )
    )


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deal's rolling 12-month revenue, EBITDA, margin and price multiple.

    Missing months shrink the window. The multiple requires all 12 months and positive EBITDA.
    """
    blocks = build_deal_blocks(Portfolio.read(spark, data_dir), MARGIN_MEASURES)
    ttm_window = Window.partitionBy("deal_id").orderBy("rel_month").rangeBetween(-11, 0)
    ttm_columns = {
        "n_months": F.count("*").over(ttm_window).cast("int"),
        "ttm_revenue": round_to_cents(F.sum("revenue").over(ttm_window)),
        "ttm_ebitda": round_to_cents(F.sum("ebitda").over(ttm_window)),
    }
    months = (
        explode_deal_blocks(blocks, MARGIN_MEASURES)
        .dropna(subset=MARGIN_MEASURES)
        .withColumns(ttm_columns)
    )
    has_multiple = (F.col("n_months") == 12) & (F.col("ttm_ebitda") > 0)
    multiple = F.when(has_multiple, F.try_divide("total_consideration", "ttm_ebitda"))
    return months.select(
        "deal_id",
        "month_start",
        *ttm_columns,
        margin("ttm_ebitda", "ttm_revenue").alias("ttm_margin"),
        multiple.alias("effective_multiple"),
    )


def ebitda_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each deal's yearly EBITDA change into revenue, gross margin and overhead effects.

    Both years must have all three measures for all 12 months, and positive revenue.
    The three effects sum to the total change.
    """
    years = aggregate_deal_years(build_deal_blocks(Portfolio.read(spark, data_dir)))
    is_complete_year = F.least(*(f"{measure}_months" for measure in MEASURES)) == 12
    deal_window = Window.partitionBy("deal_id").orderBy("rel_year")
    consecutive_years = (
        years.where(is_complete_year & (F.col("revenue") > 0))
        .withColumn("prior", F.lag(F.struct("rel_year", *MEASURES)).over(deal_window))
        .where(F.col("prior.rel_year") == F.col("rel_year") - 1)
    )
    revenue, profit, ebitda = map(F.col, MEASURES)
    prior_revenue, prior_profit, prior_ebitda = (
        F.col(f"prior.{name}") for name in MEASURES
    )
    return consecutive_years.select(
        "deal_id",
        "rel_year",
        (ebitda - prior_ebitda).alias("ebitda_change"),
        ((revenue - prior_revenue) * prior_profit / prior_revenue).alias(
            "revenue_effect"
        ),
        ((profit / revenue - prior_profit / prior_revenue) * revenue).alias(
            "margin_effect"
        ),
        ((prior_profit - prior_ebitda) - (profit - ebitda)).alias("overhead_effect"),
    )


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of monthly EBITDA margin per year since acquisition."""
    blocks = build_deal_blocks(Portfolio.read(spark, data_dir), MARGIN_MEASURES)
    probabilities = [percent / 100 for percent in MARGIN_PERCENTILES]
    quantiles = F.percentile_approx(
        margin("ebitda", "revenue"), probabilities, _QUANTILE_ACCURACY
    )
    return (
        explode_deal_blocks(blocks, MARGIN_MEASURES)
        .where(F.col("ebitda").isNotNull() & (F.col("revenue") > 0))
        .groupBy("rel_year")
        .agg(
            F.count("*").alias("n_margins"),
            *(
                quantiles[i].alias(f"p{percent}")
                for i, percent in enumerate(MARGIN_PERCENTILES)
            ),
        )
    )
