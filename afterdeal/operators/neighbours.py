"""An exact k-nearest-neighbour self-join for low-dimensional points.

A k-d tree partitions the space into boxes with similar point counts, like range partitioning
in one dimension. The neighbours in a point's own box give an upper bound on its search radius,
and the point is sent only to boxes within that radius. Duplicate points are searched once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdeal.operators.skew import top_n_per_group, with_group_aggregates
from afterdeal.workspace import materialize

_POINTS_PER_BOX = 50_000
_MAX_BOXES = 2**15
_SAMPLES_PER_BOX = 32
# Each task builds a local k-d tree and uses brute-force search only within leaves of this size.
_POINTS_PER_LEAF = 256


def nearest_neighbours(points_df: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest other points to each (``id``, ``point``) row by Euclidean distance.

    Returns id, place (1-based rank), peer_id and distance. Ties are broken by the smaller id.
    """
    points_df = points_df.select("id", "point")
    # A point counts as its own neighbour during the search. Among duplicate points, only those
    # with the smallest ids can be selected as neighbours.
    search_k = k + 1
    candidates_df = materialize(top_n_per_group(points_df, ["point"], ["id"], search_k))
    tree = _partition_space(candidates_df, search_k)

    def assign_boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("box", pa.array(tree.locate(_coordinates(batch))))

    def route_queries(candidates: pa.Table) -> pa.Table:
        queries = candidates.filter(candidates["place"].to_numpy() == 1)
        if not len(queries):
            return queries.select(["box", "point"])
        distances, _ = _search_knn(queries, candidates, search_k)
        boxes, rows = zip(*tree.within(_coordinates(queries), distances[:, -1]))
        target_boxes = np.repeat(boxes, [len(query_rows) for query_rows in rows])
        return pa.table(
            {"box": target_boxes, "point": queries["point"].take(np.concatenate(rows))}
        )

    def search_box(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        distances, ids = _search_knn(queries, candidates, search_k)
        rows, ranks = np.nonzero(np.isfinite(distances))
        matches = {"distance": distances[rows, ranks], "peer_id": ids[rows, ranks]}
        return pa.table({"point": queries["point"].take(rows), **matches})

    def locate_candidates() -> DataFrame:
        return candidates_df.mapInArrow(
            assign_boxes, f"{candidates_df.schema.toDDL()}, box bigint"
        )

    queries_df = (
        locate_candidates()
        .groupBy("box")
        .applyInArrow(route_queries, "box bigint, point array<double>")
    )
    nearest_df = (
        queries_df.groupBy("box")
        .cogroup(locate_candidates().groupBy("box"))
        .applyInArrow(
            search_box, "point array<double>, distance double, peer_id bigint"
        )
        .groupBy("point")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "peer_id"))).alias("found")
        )
        .withColumn("found", F.slice("found", 1, search_k))
    )
    with_peers_df = with_group_aggregates(
        points_df.unionByName(nearest_df, allowMissingColumns=True),
        keys=["point"],
        spread_by=["id"],
        peers=F.max("found"),
    )
    neighbours = F.slice(
        F.filter("peers", lambda peer: peer["peer_id"] != F.col("id")), 1, k
    )
    return (
        with_peers_df.where(F.col("id").isNotNull())
        .select("id", F.posexplode(neighbours).alias("i", "peer"))
        .select("id", (F.col("i") + 1).alias("place"), "peer.peer_id", "peer.distance")
    )


@dataclass(frozen=True)
class _Box:
    """A k-d tree node: a numbered box that is either a leaf or split in two along one axis."""

    number: int
    axis: int = 0
    cut: float = 0.0
    halves: tuple["_Box", ...] = ()

    @classmethod
    def around(
        cls, points: np.ndarray, max_size: int, min_size: int, box_id: int = 1
    ) -> "_Box":
        """Build a tree, splitting boxes over ``max_size`` if both children reach ``min_size``."""
        if len(points) <= max_size:
            return cls(box_id)
        for axis in np.argsort(-points.var(axis=0)):
            values, n_below = np.unique(np.sort(points[:, axis]), return_index=True)
            split_idx = np.abs(n_below - len(points) / 2).argmin()
            if min_size <= n_below[split_idx] <= len(points) - min_size:
                is_left = points[:, axis] < values[split_idx]
                # Offset the right child's id by the left child's size to keep leaf ids unique.
                children = (
                    cls.around(points[is_left], max_size, min_size, box_id),
                    cls.around(
                        points[~is_left],
                        max_size,
                        min_size,
                        box_id + int(is_left.sum()),
                    ),
                )
                return cls(
                    box_id,
                    axis,
                    (values[split_idx - 1] + values[split_idx]) / 2,
                    children,
                )
        return cls(box_id)

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf id with the indices of the points whose search radius reaches it."""
        max_sq_distances = radii**2 * (1 + 1e-9)
        stack = [(self, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            box, rows, offsets = stack.pop()
            if not box.halves:
                yield box.number, rows
            for child, sign in zip(box.halves, (1, -1)):
                child_offsets = offsets.copy()
                split_offset = sign * (points[rows, box.axis] - box.cut)
                child_offsets[:, box.axis] = np.maximum(
                    offsets[:, box.axis], split_offset
                )
                in_range = (child_offsets**2).sum(axis=1) <= max_sq_distances[rows]
                if in_range.any():
                    stack.append((child, rows[in_range], child_offsets[in_range]))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return, for each point, the id of one leaf that contains it."""
        box_ids = np.zeros(len(points), dtype=np.int64)
        for box_id, rows in self.within(points, np.zeros(len(points))):
            box_ids[rows] = box_id
        return box_ids


def _partition_space(candidates_df: DataFrame, min_size: int) -> _Box:
    """Build a k-d tree from a bounded sample. Sampling affects partition balance, not results."""
    count = candidates_df.count()
    n_cores = candidates_df.sparkSession.sparkContext.defaultParallelism
    n_samples = (
        min(max(n_cores, count // _POINTS_PER_BOX), _MAX_BOXES) * _SAMPLES_PER_BOX
    )
    sample = (
        candidates_df.sample(n_samples / max(count, n_samples), seed=0)
        .select("point")
        .toArrow()
    )
    return _Box.around(_coordinates(sample), _SAMPLES_PER_BOX, min_size)


def _coordinates(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    flat = np.asarray(pc.list_flatten(table["point"]))
    return flat.reshape(len(table), len(flat) // max(len(table), 1))


def _search_knn(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distances (inf-padded if too few) and ids of each query's ``k`` nearest candidates."""
    distances = np.full((len(queries), k), np.inf)
    ids = np.zeros((len(queries), k), dtype=np.int64)
    if not len(queries) or not len(candidates):
        return distances, ids
    candidates = candidates.sort_by("id")
    query_points = _coordinates(queries)
    points = _coordinates(candidates)
    point_ids = candidates["id"].to_numpy()
    tree = _Box.around(points, _POINTS_PER_LEAF, k)
    point_leaves = tree.locate(points)
    query_leaves = tree.locate(query_points)
    order = np.argsort(point_leaves, kind="stable")
    leaves, starts = np.unique(point_leaves[order], return_index=True)
    rows_by_leaf = dict(zip(leaves, np.split(order, starts[1:])))

    def search_leaf(leaf: int, rows: np.ndarray) -> None:
        leaf_rows = rows_by_leaf.get(leaf, order[:0])
        diffs = (
            query_points[rows, axis, None] - points[leaf_rows, axis]
            for axis in range(points.shape[1])
        )
        leaf_distances = np.sqrt(sum(diff * diff for diff in diffs))
        leaf_top_k = np.argsort(leaf_distances, axis=1, kind="stable")[:, :k]
        merged_distances = np.hstack(
            [distances[rows], np.take_along_axis(leaf_distances, leaf_top_k, axis=1)]
        )
        merged_ids = np.hstack([ids[rows], point_ids[leaf_rows][leaf_top_k]])
        top_k = np.lexsort((merged_ids, merged_distances))[:, :k]
        distances[rows] = np.take_along_axis(merged_distances, top_k, axis=1)
        ids[rows] = np.take_along_axis(merged_ids, top_k, axis=1)

    for leaf, rows in tree.within(query_points, np.zeros(len(query_points))):
        search_leaf(leaf, rows[query_leaves[rows] == leaf])
    for leaf, rows in tree.within(query_points, distances[:, -1].copy()):
        search_leaf(leaf, rows[query_leaves[rows] != leaf])
    return distances, ids
