"""Period fixed effects for an unbalanced panel, with entity fixed effects absorbed.

Demeaning by entity removes the entity effects exactly (Frisch-Waugh-Lovell). The remaining
system has one equation per period. It is aggregated in a single pass, and its size does not
depend on the number of entities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Intermediate arrays use about 100 bytes per value, so batches are split to limit memory use.
_VALUES_PER_BATCH = 2**17


@dataclass(frozen=True)
class PeriodEffect:
    """A period's fixed effect. ``linked_from`` is the first period in its connected component."""

    period: int
    n_entities: int
    effect: float
    linked_from: int


def period_effects(panel_df: DataFrame) -> list[PeriodEffect]:
    """Fit ``value = entity effect + period effect`` by least squares.

    ``panel_df`` has one row per entity, with a ``values`` array that starts at ``first_period``
    and has nulls for missing observations. Effects have mean 0 within each connected component
    (a set of periods linked by shared entities).
    """
    schema = "period bigint, other bigint, overlap double, deviation double, n_entities bigint"
    terms = (
        panel_df.select("first_period", "values")
        .mapInArrow(_equation_terms, schema)
        .groupBy("period", "other")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("overlap", "deviation", "n_entities")
            )
        )
        .toArrow()
    )
    periods = np.unique(terms["period"])
    indices = tuple(
        np.searchsorted(periods, terms[name]) for name in ("period", "other")
    )

    def build_symmetric_matrix(name: str) -> np.ndarray:
        upper = np.zeros((len(periods), len(periods)))
        upper[indices] = terms[name]
        return upper + np.triu(upper, 1).T

    counts = build_symmetric_matrix("n_entities")
    overlap = build_symmetric_matrix("overlap")
    # Effects are identified only up to a constant per connected component. Adding the component's
    # sum to each of its equations makes the system nonsingular and constrains that sum to zero.
    connected = _transitive_closure(overlap > 0)
    effects = np.linalg.solve(
        counts - overlap + connected, np.diag(build_symmetric_matrix("deviation"))
    )
    return [
        PeriodEffect(
            int(period), int(count), float(effect), int(periods[component].min())
        )
        for period, count, effect, component in zip(
            periods, np.diag(counts), effects, connected
        )
    ]


def _equation_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's normal equation terms for every pair of periods that share an entity."""
    for batch in _split_batches(batches):
        series = batch["values"]
        row_idx = series.value_parent_indices().to_numpy()
        values = series.flatten().to_numpy(zero_copy_only=False)
        offset = np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
        period = batch["first_period"].to_numpy()[row_idx] + offset
        observed = ~np.isnan(values)
        _, entity = np.unique(row_idx[observed], return_inverse=True)
        periods, period_idx = np.unique(period[observed], return_inverse=True)
        obs_counts = np.bincount(entity)
        deviations = (
            values[observed]
            - (np.bincount(entity, values[observed]) / obs_counts)[entity]
        )

        incidence = np.zeros((len(obs_counts), len(periods)))
        incidence[entity, period_idx] = 1
        overlap = incidence.T @ (incidence / obs_counts[:, None])
        i, j = np.nonzero(np.triu(overlap))
        yield pa.record_batch(
            {
                "period": periods[i],
                "other": periods[j],
                "overlap": overlap[i, j],
                "deviation": np.where(
                    i == j, np.bincount(period_idx, deviations)[i], 0.0
                ),
                "n_entities": np.where(i == j, np.bincount(period_idx)[i], 0),
            }
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``_VALUES_PER_BATCH`` values each, keeping every series intact."""
    for batch in batches:
        sizes = batch["values"].value_lengths().fill_null(0).to_numpy()
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // _VALUES_PER_BATCH, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def _transitive_closure(adjacency: np.ndarray) -> np.ndarray:
    """Compute the reachability matrix of the periods from their adjacency matrix."""
    while not np.array_equal(reachable := adjacency @ adjacency, adjacency):
        adjacency = reachable
    return adjacency
