"""Machine learning models that predict plan shortfalls and rank growth drivers."""

import logging
from datetime import date
from functools import partial

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdeal.domain import COHORT_BEFORE, DEAL_ATTRIBUTES, SHOCK_START, TARGETS
from afterdeal.functions.arrays import array_literal
from afterdeal.operators.ranks import value_ranks
from afterdeal.operators.scaling import ColumnMoments, column_moments
from afterdeal.operators.skew import repartition_across_cores
from afterdeal.operators.tallies import COPIES
from afterdeal.plans.deals import unique_deals
from afterdeal.plans.growth import cohort_entries, to_drivers
from afterdeal.plans.variance import compute_deal_shortfalls
from afterdeal.sources.portfolio import Portfolio
from afterdeal.sources.sinks import write_export
from afterdeal.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

# Deals whose id is divisible by this value are held out as the test set.
TEST_SPLIT_MODULUS = 5

# Features available by the end of a deal's first year.
FOREST_FEATURES = [*DEAL_ATTRIBUTES, "revenue_1y", "margin_1y"]

# Features are clipped to this many standard deviations from the mean.
_MAX_Z_SCORE = 4


def train_shortfall_model(labeled_deals: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``missed`` on the deal attributes, mean-imputing nulls."""
    spark = labeled_deals.sparkSession
    stats = column_moments(labeled_deals.withColumn(COPIES, F.lit(1)), DEAL_ATTRIBUTES)
    z_scores = {
        f"{name}_score": _clipped_z_score_sql(name, moments)
        for name, moments in stats.items()
    }
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in z_scores.items())
    pipeline = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(z_scores), outputCol="features"),
            LogisticRegression(regParam=0.01, tol=1e-8),
        ]
    )
    # Laplace smoothing: adding one average deal per class keeps the odds defined for any input.
    prior = create_small_dataframe(spark, [(0.0,), (1.0,)], "label double")
    examples = labeled_deals.select(
        *DEAL_ATTRIBUTES, F.col("missed").cast("double").alias("label")
    )
    return pipeline.fit(examples.unionByName(prior, allowMissingColumns=True))


def _clipped_z_score_sql(col_name: str, moments: ColumnMoments) -> str:
    """Return a column's clipped z-score as a SQL expression, which is saved with the model."""
    if not moments.deviation:
        return "0D"
    z_score = f"coalesce(({col_name} - {moments.mean!r}D) / {moments.deviation!r}D, 0D)"
    return f"greatest(-{_MAX_Z_SCORE}, least({_MAX_Z_SCORE}, {z_score}))"


def score_deals(model: PipelineModel, deals: DataFrame) -> DataFrame:
    """Add ``miss_probability`` to any DataFrame that has the deal attribute columns."""
    probability = vector_to_array("probability")[1].alias("miss_probability")
    return model.transform(deals).select(*deals.columns, probability)


def evaluate_classifier(scored: DataFrame) -> DataFrame:
    """Return one row with the class counts, exact ROC AUC and Brier score of the scored deals."""
    ranked = scored.join(
        value_ranks(scored, [], "miss_probability"), "miss_probability"
    )
    missed = F.col("missed")
    n_missed = F.count_if(missed)
    n_met = F.count_if(~missed)
    mean_rank = F.avg(F.when(missed, F.col("n_below") + F.col("n_equal") / 2))
    return ranked.agg(
        n_missed.alias("n_missed"),
        n_met.alias("n_met"),
        F.try_divide(mean_rank - n_missed / 2, n_met).alias("area_under_roc"),
        F.avg((F.col("miss_probability") - missed.cast("double")) ** 2).alias(
            "brier_score"
        ),
    )


def shortfall_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years_before: date = SHOCK_START,
) -> DataFrame:
    """Train a classifier on deal terms to predict first-year plan misses, and score all deals.

    The model is saved as ``shortfall_model``, for ``PipelineModel.load`` and ``score_deals``.
    Its test set metrics are exported as ``shortfall_quality``.
    """
    portfolio = Portfolio.read(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    first_years = compute_deal_shortfalls(portfolio, years_before).where(
        F.col("year_no") == 1
    )
    labels = first_years.select("deal_id", (F.col("delta") > 0).alias("missed"))
    subset = (
        F.when(F.col("missed").isNull(), "unlabeled")
        .when(F.col("deal_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    deals = unique_deals(portfolio).join(labels, "deal_id", "left")
    deals = materialize(
        deals.select("deal_id", subset.alias("subset"), "missed", *DEAL_ATTRIBUTES)
    )

    model = train_shortfall_model(deals.where(F.col("subset") == "train"))
    scored = materialize(score_deals(model, deals).drop(*DEAL_ATTRIBUTES))

    def export_metrics() -> None:
        metrics = evaluate_classifier(scored.where(F.col("subset") == "test"))
        log.info(
            "On test deals: %s",
            write_export(metrics, folder, "shortfall_quality").first(),
        )

    save_model = partial(model.write().overwrite().save, f"{folder}/shortfall_model")
    run_concurrently(spark, [save_model, export_metrics])
    return scored


def nonlinear_driver_importance(
    spark: SparkSession,
    data_dir: str,
    cohort_before: date = COHORT_BEFORE,
    trees: int = 40,
) -> DataFrame:
    """Rank the drivers of EBITDA growth using one random forest per target.

    ``importance`` is the permutation importance: the relative increase in test set squared
    error when a feature is replaced by unrelated values. ``place`` ranks by it. ``split_share``
    is the forest's impurity-based importance. Neither is reliable unless ``test_r_squared``
    shows predictive power. The result is empty if the training or test set is empty.

    All ``n_rows`` rows with non-null targets are used. In ``n_filled`` of them, missing features
    are imputed with the training set mean.
    """
    drivers = to_drivers(cohort_entries(Portfolio.read(spark, data_dir), cohort_before))
    df = drivers.select("deal_id", *FOREST_FEATURES, *TARGETS, COPIES).dropna(
        subset=TARGETS
    )
    # A deterministic row order makes the forest's bootstrap sampling reproducible.
    df = materialize(
        repartition_across_cores(df, "deal_id").sortWithinPartitions(df.columns)
    )
    is_test = F.col("deal_id") % TEST_SPLIT_MODULUS == 0
    has_nulls = F.array_contains(F.array(*map(F.isnull, FOREST_FEATURES)), True)
    weights = (
        F.when(condition, F.col(COPIES)) for condition in (is_test, ~is_test, has_nulls)
    )
    n_test, n_train, n_filled = df.agg(
        *(F.zeroifnull(F.sum(w)) for w in weights)
    ).first()
    results = []
    if n_test and n_train:
        stats = column_moments(df.where(~is_test), FOREST_FEATURES)
        df = df.fillna({name: moments.mean or 0.0 for name, moments in stats.items()})
        train = df.where(~is_test)
        trials = _with_permuted_features(df.where(is_test))
        rankings = run_concurrently(
            spark, (partial(_rank, train, trials, t, trees) for t in TARGETS)
        )
        results = [
            (*row, n_test + n_train, n_filled)
            for ranking in rankings
            for row in ranking
        ]
    schema = (
        "target string, feature string, place int, importance double, split_share double, "
        "test_r_squared double, n_rows bigint, n_filled bigint"
    )
    return create_small_dataframe(spark, results, schema)


def _with_permuted_features(test: DataFrame) -> DataFrame:
    """Explode each row into an unchanged baseline (``scrambled`` = -1) and one copy per feature.

    Each copy has that feature replaced by a random percentile of its distribution.
    """
    probabilities = [(percent + 0.5) / 100 for percent in range(100)]
    percentiles = array_literal(
        np.array(test.approxQuantile(FOREST_FEATURES, probabilities, 0.001))
    )
    feature_idx = F.col("scrambled")
    sampled_value = F.get(percentiles, feature_idx)[
        F.pmod(F.hash("deal_id", feature_idx), F.lit(len(probabilities)))
    ]
    feature_values = (
        F.when(feature_idx == i, F.col("drawn")).otherwise(F.col(name))
        for i, name in enumerate(FOREST_FEATURES)
    )
    return (
        test.withColumn(
            "scrambled", F.explode(F.lit(list(range(-1, len(FOREST_FEATURES)))))
        )
        .withColumn("drawn", sampled_value)
        .withColumn("features", array_to_vector(F.array(*feature_values)))
    )


def _rank(train: DataFrame, trials: DataFrame, target: str, trees: int) -> list[tuple]:
    forest = RandomForestRegressor(
        labelCol=target,
        weightCol=COPIES,
        numTrees=trees,
        maxDepth=5,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=0,
    ).fit(train.withColumn("features", array_to_vector(F.array(FOREST_FEATURES))))

    actual, weight = F.col(target), F.col(COPIES)
    total_sum_of_squares = F.sum(weight * actual**2) - F.sum(
        weight * actual
    ) ** 2 / F.sum(weight)
    metrics = (
        forest.transform(trials)
        .groupBy("scrambled")
        .agg(
            F.sum(weight * (actual - F.col("prediction")) ** 2).alias("error"),
            total_sum_of_squares.alias("variation"),
            (F.min(actual) < F.max(actual)).alias("varies"),
        )
    )
    baseline, *permuted = sorted(metrics.collect())
    baseline_error = baseline["error"]
    r_squared = (
        1 - baseline_error / baseline["variation"] if baseline["varies"] else None
    )
    importances = [
        row["error"] / baseline_error - 1 if baseline_error else 0.0 for row in permuted
    ]
    ranked = sorted(
        zip(importances, forest.featureImportances.toArray(), FOREST_FEATURES),
        reverse=True,
    )
    return [
        (target, feature, rank, importance, split_share, r_squared)
        for rank, (importance, split_share, feature) in enumerate(ranked, start=1)
    ]
