"""A single-pass cluster bootstrap of least-squares coefficients.

Instead of sampling clusters one by one, each resample gives every cluster a Poisson-distributed
weight (Hanley and MacGibbon, 2006), so tasks need no coordination.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdeal.functions.draws import poisson_draws
from afterdeal.operators.least_squares import RegressionSpec
from afterdeal.operators.tallies import COPIES


def fit_resamples(
    df: DataFrame, spec: RegressionSpec, cluster_col: str, n_resamples: int
) -> np.ndarray:
    """Fit each bootstrap resample and return coefficients indexed by resample, term and target.

    ``df`` must be non-empty and have row counts in its ``COPIES`` column. Rows with the same
    64-bit id in ``cluster_col`` are sampled together.
    """
    columns = [*spec.features, *spec.targets]
    i, j = np.triu_indices(len(columns) + 1)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_resamples, len(i)))
        for batch in batches:
            values = np.column_stack(
                [np.ones(len(batch)), *(batch[name] for name in columns)]
            )
            products = values[:, i] * values[:, j] * batch[COPIES].to_numpy()[:, None]
            sums += (
                poisson_draws(batch[cluster_col].to_numpy(), n_resamples).T @ products
            )
        yield pa.record_batch({"resample": np.arange(n_resamples), "sums": list(sums)})

    sum_exprs = ", ".join(f"sum(sums[{k}])" for k in range(len(i)))
    sums_df = (
        df.select(cluster_col, COPIES, *columns)
        .mapInArrow(sum_products, "resample bigint, sums array<double>")
        .groupBy("resample")
        .agg(F.expr(f"array({sum_exprs})").alias("sums"))
        .where(F.col("sums")[0] > 0)
    )
    return np.array([spec.unpack(row["sums"]).solve() for row in sums_df.collect()])
