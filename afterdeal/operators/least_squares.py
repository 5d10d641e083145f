"""Least-squares regression from cross-product (Gram) matrices.

Spark reduces the rows to one small symmetric matrix per group, in a single aggregation for
all targets. Coefficients, errors, ridge fits and holdout errors are all derived from that
matrix, whose size depends only on the number of columns.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdeal.operators.tallies import COPIES

INTERCEPT = "const"

# Eigenvalues below this fraction of the largest are rounding noise and indicate collinear terms.
_RANK_TOLERANCE = 1e-12
# A residual sum of squares below this fraction of the target's sum of squares is a perfect fit.
_PERFECT_FIT = 1e-13


@dataclass(frozen=True)
class RegressionSpec:
    """Feature and target columns for a set of regressions that share the same features."""

    features: Sequence[str]
    targets: Sequence[str]

    @property
    def terms(self) -> tuple[str, ...]:
        return (INTERCEPT, *self.features)

    def sum_products(
        self, df: DataFrame, group_cols: Sequence[str] = (), weight_col: str = COPIES
    ) -> DataFrame:
        """Sum the weighted cross-products of all column pairs into a ``sums`` array per group."""
        pairs = combinations_with_replacement(["1D", *self.features, *self.targets], 2)
        sums_sql = ", ".join(f"sum({weight_col} * {a} * {b})" for a, b in pairs)
        sums_df = df.groupBy(*group_cols).agg(
            F.expr(f"array({sums_sql})").alias("sums")
        )
        return sums_df.where(F.col("sums")[0].isNotNull())

    def equations(self, df: DataFrame) -> "NormalEquations | None":
        """Return the normal equations for all count-weighted rows, or None if ``df`` is empty."""
        row = self.sum_products(df).first()
        return self.unpack(row["sums"]) if row else None

    def unpack(self, sums: Sequence[float]) -> "NormalEquations":
        """Build the normal equations from ``sums``, a packed upper-triangular matrix."""
        n_cols = len(self.terms) + len(self.targets)
        upper = np.zeros((n_cols, n_cols))
        upper[np.triu_indices(n_cols)] = sums
        return NormalEquations(upper + np.triu(upper, 1).T, len(self.terms))

    def labelled(self, *matrices: np.ndarray) -> list[tuple]:
        """Convert arrays of shape (terms, targets) to ``(target, term, value, ...)`` rows."""
        return [
            (target, term, *(float(matrix[i, j]) for matrix in matrices))
            for j, target in enumerate(self.targets)
            for i, term in enumerate(self.terms)
        ]

    def combine(self, weights: np.ndarray) -> Column:
        """Return the dot product of terms and ``weights``. Coefficients give the prediction."""
        products = (
            f"{float(w)!r}D * {name}"
            for w, name in zip(weights, ["1D", *self.features])
        )
        return F.expr(" + ".join(products))

    def solve_groups(self, sums_df: DataFrame) -> DataFrame:
        """Solve each row of ``sum_products`` on the executors, scaling to any number of groups."""
        group_schema = sums_df.drop("sums").schema
        schema = (
            group_schema[:]
            .add("target", "string")
            .add("term", "string")
            .add("coefficient", "double")
        ).add("n_rows", "long")

        def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                results = []
                for *group_key, sums in batch.itertuples(index=False):
                    equations = self.unpack(sums)
                    coefficient_rows = self.labelled(equations.solve())
                    results += [
                        (*group_key, *row, equations.n_rows) for row in coefficient_rows
                    ]
                yield pd.DataFrame(results, columns=schema.names)

        return sums_df.select(*group_schema.names, "sums").mapInPandas(
            solve_batches, schema
        )


@dataclass(frozen=True)
class NormalEquations:
    """A cross-product matrix ordered as intercept, features, then targets."""

    products: np.ndarray
    n_terms: int

    def __add__(self, other: "NormalEquations") -> "NormalEquations":
        return NormalEquations(self.products + other.products, self.n_terms)

    @property
    def n_rows(self) -> int:
        return round(self.products[0, 0])

    @property
    def xx(self) -> np.ndarray:
        return self.products[: self.n_terms, : self.n_terms]

    @property
    def xy(self) -> np.ndarray:
        return self.products[: self.n_terms, self.n_terms :]

    @property
    def yy(self) -> np.ndarray:
        return np.diag(self.products)[self.n_terms :]

    @property
    def degrees_of_freedom(self) -> int:
        return self.n_rows - self.n_terms

    @property
    def supports_inference(self) -> bool:
        """Whether there are more rows than terms and the design matrix has full column rank."""
        eigenvalues = np.linalg.eigvalsh(self.xx)
        return (
            self.degrees_of_freedom > 0
            and eigenvalues[0] > _RANK_TOLERANCE * eigenvalues[-1]
        )

    def solve(self, penalty: float = 0.0) -> np.ndarray:
        """Return coefficients of shape (terms, targets), choosing the minimum-norm solution.

        Minimizes the mean squared error plus ``penalty`` times the sum of squared slopes.
        """
        ridge = np.diag([0.0] + [penalty * self.products[0, 0]] * (self.n_terms - 1))
        return (
            np.linalg.pinv(self.xx + ridge, _RANK_TOLERANCE, hermitian=True) @ self.xy
        )

    def squared_errors(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the residual sum of squares per target for the given ``coefficients``."""
        rss = self.yy - np.sum(
            coefficients * (2 * self.xy - self.xx @ coefficients), axis=0
        )
        return np.where(rss > _PERFECT_FIT * self.yy, rss, 0.0)

    def error_variances(self) -> np.ndarray:
        """Return the unbiased error variance estimate of the least-squares fit per target."""
        return self.squared_errors(self.solve()) / self.degrees_of_freedom

    def standard_errors(self) -> np.ndarray:
        """Return the classical standard errors of the coefficients, with shape (terms, targets)."""
        return np.sqrt(
            np.outer(np.diag(np.linalg.inv(self.xx)), self.error_variances())
        )

    def r_squared(self) -> list[float | None]:
        """Return R-squared per target, or None for a target with zero variance."""
        tss_by_target = self.yy - self.xy[0] ** 2 / self.products[0, 0]
        return [
            float(1 - rss / tss) if tss > _PERFECT_FIT * yy else None
            for rss, tss, yy in zip(
                self.squared_errors(self.solve()), tss_by_target, self.yy
            )
        ]
