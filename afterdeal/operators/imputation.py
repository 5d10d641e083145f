"""Multiple imputation under a multivariate normal model (Honaker and King, 2010).

One aggregation sums cross-products per missingness pattern and bootstrap replicate. These are
sufficient statistics for expectation maximization (EM), so its iterations never rescan the data.
A second pass then samples the missing values from each fitted model.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdeal.functions.draws import normal_draws
from afterdeal.operators.least_squares import RegressionSpec
from afterdeal.operators.tallies import COPIES

_TOLERANCE = 1e-8


def impute(
    df: DataFrame, columns: Sequence[str], cluster_col: str, times: int
) -> DataFrame:
    """Generate ``times`` imputations of the standardized ``columns`` of count-weighted rows.

    The ``imputation`` column identifies each imputed dataset. Each uses a model fitted with its
    own random weights per ``cluster_col`` value, so the draws also reflect parameter
    uncertainty. A row's draws are determined by its 64-bit ``seed`` column.
    """
    models = _fit_models(df, columns, cluster_col, times)

    def impute_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pattern, group in batch.groupby("pattern"):
                observed = np.column_stack(
                    [np.ones(len(group)), group[list(columns)].fillna(0.0)]
                )
                draws = normal_draws(
                    group["seed"].to_numpy(), times * observed.shape[1]
                )
                imputations = []
                for moments, noise in zip(models, np.hsplit(draws, times)):
                    coefficients, covariance = _conditional_distribution(
                        moments, pattern
                    )
                    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
                    covariance_sqrt = (
                        eigenvectors * np.sqrt(eigenvalues.clip(0)) @ eigenvectors.T
                    )
                    imputations.append(
                        observed @ coefficients.T + noise @ covariance_sqrt
                    )
                yield pd.DataFrame(
                    np.vstack(imputations)[:, 1:], columns=columns
                ).assign(
                    imputation=np.repeat(np.arange(times), len(group)),
                    copies=np.tile(group[COPIES], times),
                )

    pattern_df = df.withColumn("pattern", _missingness_mask(columns))
    complete_df = _replicate_rows(pattern_df.where("pattern = 0"), times).select(
        *columns, "imputation", COPIES
    )
    incomplete_df = pattern_df.where("pattern > 0").select(
        *columns, COPIES, "pattern", "seed"
    )
    return complete_df.union(
        incomplete_df.mapInPandas(impute_batches, complete_df.schema)
    )


def _replicate_rows(df: DataFrame, times: int) -> DataFrame:
    return df.withColumn(
        "imputation", F.explode(F.sequence(F.lit(0), F.lit(times - 1)))
    )


def _missingness_mask(columns: Sequence[str]) -> Column:
    """Build a bitmask with bit ``i`` set if column ``i`` is null. Bit 0 is the intercept."""
    return sum(
        F.isnull(name).cast("int") * 2**i for i, name in enumerate(columns, start=1)
    )


def _fit_models(
    df: DataFrame, columns: Sequence[str], cluster_col: str, times: int
) -> list:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(cluster_col, "imputation"), 12) + 0.5
    ) / 2**52
    weighted_df = (
        _replicate_rows(df, times)
        .withColumns(
            {
                "pattern": _missingness_mask(columns),
                "weight": -F.ln(uniform) * F.col(COPIES),
            }
        )
        .fillna(0.0, list(columns))
    )
    spec = RegressionSpec(columns, [])
    sums: list[dict] = [{} for _ in range(times)]
    for row in sorted(
        spec.sum_products(weighted_df, ["imputation", "pattern"], "weight").collect()
    ):
        sums[row["imputation"]][row["pattern"]] = spec.unpack(row["sums"]).products
    return [
        _expected_moments(sums_by_pattern, len(columns) + 1) for sums_by_pattern in sums
    ]


def _expected_moments(
    sums_by_pattern: Mapping[int, np.ndarray], n_terms: int
) -> np.ndarray:
    """Estimate the second-moment matrix of the intercept and columns by maximum likelihood (EM)."""
    moments, max_change = np.eye(n_terms), np.inf
    while max_change >= _TOLERANCE:
        # One unit-variance pseudo-observation keeps the matrix nonsingular on very small samples.
        total = np.eye(n_terms)
        for pattern, products in sums_by_pattern.items():
            coefficients, covariance = _conditional_distribution(moments, pattern)
            total += (
                coefficients @ products @ coefficients.T + products[0, 0] * covariance
            )
        moments, prev_moments = total / total[0, 0], moments
        max_change = np.abs(moments - prev_moments).max()
    return moments


def _conditional_distribution(
    moments: np.ndarray, pattern: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the conditional mean coefficients and covariance, given a row's observed values."""
    missing = (pattern >> np.arange(len(moments))) % 2 == 1
    observed = ~missing
    coefficients = np.diag(observed.astype(float))
    coefficients[np.ix_(missing, observed)] = np.linalg.solve(
        moments[np.ix_(observed, observed)], moments[np.ix_(observed, missing)]
    ).T
    return coefficients, (moments - coefficients @ moments) * np.outer(missing, missing)
