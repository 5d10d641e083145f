"""Pricing analysis: the multiple paid versus subsequent growth and comparable deals."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import COHORT_BEFORE
from afterdeal.operators.neighbours import nearest_neighbours
from afterdeal.operators.ranks import exact_median, value_ranks
from afterdeal.operators.scaling import standardize
from afterdeal.operators.skew import skew_join
from afterdeal.operators.tallies import COPIES
from afterdeal.plans.deals import unique_deals
from afterdeal.plans.growth import EXTRACT_COLUMNS, materialize_drivers
from afterdeal.sources.portfolio import Portfolio
from afterdeal.workspace import materialize, create_small_dataframe

# Deal terms used as similarity features. The multiple is excluded as it is being benchmarked.
COMPARED_TERMS = [
    "total_consideration",
    "chairs",
    "revenue_split",
    "earn_out_period",
    "deferred_payment",
]


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col(COPIES)) / F.sum(COPIES)


def _weighted_correlation(x: Column, y: Column) -> Column:
    """Compute the frequency-weighted Pearson correlation of two approximately centred columns.

    Returns null if either column is constant.
    """

    def covariance(a: Column, b: Column) -> Column:
        return _weighted_mean(a * b) - _weighted_mean(a) * _weighted_mean(b)

    both_nonconstant = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    stddev_product = F.sqrt(covariance(x, x) * covariance(y, y))
    return F.when(both_nonconstant, F.try_divide(covariance(x, y), stddev_product))


def driver_correlations(
    spark: SparkSession, data_dir: str, cohort_before: date = COHORT_BEFORE
) -> DataFrame:
    """Compute Pearson and Spearman correlations among the multiple paid and EBITDA outcomes.

    Nulls are dropped pairwise. Ties are assigned their average rank.
    """
    drivers = materialize_drivers(Portfolio.read(spark, data_dir), cohort_before)
    means = drivers.agg(*(F.avg(name).alias(name) for name in EXTRACT_COLUMNS)).first()
    pair_key = ["column_a", "column_b"]
    column_pairs = list(combinations(sorted(EXTRACT_COLUMNS), 2))

    def build_pair_struct(a: str, b: str) -> Column:
        return F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.array(a, b).alias("values"),
            F.array(F.col(a) - means[a], F.col(b) - means[b]).alias("centred"),
        )

    observations = drivers.select(
        COPIES, F.inline(F.array(*(build_pair_struct(a, b) for a, b in column_pairs)))
    )
    observations = observations.where(
        F.col("values")[0].isNotNull() & F.col("values")[1].isNotNull()
    )
    exploded = observations.select(
        *pair_key, COPIES, F.posexplode("values").alias("side", "value")
    )
    centred_rank = F.col("n_below") + (F.col("n_equal") - F.col("n_total")) / 2
    ranks = materialize(value_ranks(exploded, [*pair_key, "side"], "value"))
    for side in (0, 1):
        side_ranks = ranks.where(F.col("side") == side)
        observations = observations.withColumn("value", F.col("values")[side]).join(
            side_ranks.select(*pair_key, "value", centred_rank.alias(f"rank_{side}")),
            [*pair_key, "value"],
        )
    correlations = observations.groupBy(pair_key).agg(
        F.sum(COPIES).alias("n_rows"),
        _weighted_correlation(F.col("centred")[0], F.col("centred")[1]).alias(
            "pearson"
        ),
        _weighted_correlation(F.col("rank_0"), F.col("rank_1")).alias("spearman"),
    )
    all_pairs = create_small_dataframe(
        spark, column_pairs, "column_a string, column_b string"
    )
    return all_pairs.join(correlations, pair_key, "left").fillna(0, subset=["n_rows"])


def growth_by_multiple_band(
    spark: SparkSession,
    data_dir: str,
    cohort_before: date = COHORT_BEFORE,
    bands: int = 4,
) -> DataFrame:
    """Summarize EBITDA growth by quantile band of the multiple paid (quartiles by default).

    Tied multiples fall in the same band, so bands may differ in size or be empty.
    """
    drivers = materialize_drivers(Portfolio.read(spark, data_dir), cohort_before)
    valid_rows = drivers.select(*EXTRACT_COLUMNS, COPIES).dropna(
        subset=["multiple_paid", "cagr_ebitda"]
    )
    band = F.expr(f"int(1 + {bands:d} * n_below DIV n_total)").alias("band")
    band_lookup = value_ranks(valid_rows, [], "multiple_paid").select(
        "multiple_paid", band
    )
    banded = materialize(valid_rows.join(band_lookup, "multiple_paid"))
    summary = banded.groupBy("band").agg(
        F.sum(COPIES).alias("n_rows"),
        F.min("multiple_paid").alias("min_multiple"),
        F.max("multiple_paid").alias("max_multiple"),
        _weighted_mean(F.col("diff_ebitda")).alias("mean_diff_ebitda"),
        _weighted_mean((F.col("diff_ebitda") > 0).cast("int")).alias("share_growing"),
    )
    medians = exact_median(banded, ["band"], "cagr_ebitda", "median_cagr")
    columns = [*summary.columns[:-1], "median_cagr", "share_growing"]
    return summary.join(medians, "band").select(columns)


def comparable_deals(spark: SparkSession, data_dir: str, peers: int = 5) -> DataFrame:
    """Find each deal's nearest neighbours by deal terms, to benchmark the multiple paid.

    The search is exact and uses Euclidean distance over the z-scores of five deal terms.
    """
    deals = unique_deals(Portfolio.read(spark, data_dir)).dropna(subset=COMPARED_TERMS)
    deals = materialize(deals.select("deal_id", "multiple_paid", *COMPARED_TERMS))
    z_scores = standardize(deals.withColumn(COPIES, F.lit(1)), COMPARED_TERMS).fillna(
        0.0
    )
    points = z_scores.select(
        F.col("deal_id").alias("id"), F.array(COMPARED_TERMS).alias("point")
    )
    peer_multiples = deals.select(
        F.col("deal_id").alias("peer_id"), F.col("multiple_paid").alias("peer_multiple")
    )
    return skew_join(
        nearest_neighbours(points, peers), peer_multiples, ["peer_id"]
    ).select(
        F.col("id").alias("deal_id"), "place", "peer_id", "distance", "peer_multiple"
    )
