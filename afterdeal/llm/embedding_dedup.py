"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are deduplicated, then hash-partitioned into shards of bounded size. Each shard is
indexed once. One task per shard pair searches in both directions, with a beam width checked for
recall. Tasks emit link counts and spanning edges instead of every matching pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdeal.llm.forest import UnionFind
from afterdeal.llm.frames import ROW_KEY, with_row_key
from afterdeal.llm.groups import label_groups
from afterdeal.llm.hnsw import Hnsw
from afterdeal.llm.ragged import Ragged, sizes_to_offsets
from afterdeal.llm.range_search import RangeSearch
from afterdeal.operators.components import connected_components
from afterdeal.operators.skew import (
    broadcast_if_small,
    skew_join,
    with_group_aggregates,
)
from afterdeal.workspace import materialize, materialize_all

_SEARCH_RESULT_SCHEMA = (
    "node bigint, other bigint, links bigint, "
    "query_shard int, index_shard int, beam int, recall double"
)


@dataclass(frozen=True)
class SearchSettings:
    """Sharding and HNSW search parameters.

    Shards are capped at roughly ``shard_size`` vectors and ``shard_components`` vector components.
    Each task holds two shards in memory, plus one bit for each pair of their vectors.
    """

    threshold: float = 0.9
    target_recall: float = 0.98
    shard_size: int = 32_768
    shard_components: int = 2**23
    min_shards: int = 3
    degree: int = 16
    build_beam: int = 48


@dataclass(frozen=True)
class NearDuplicates:
    """Results of a near-duplicate search.

    ``rows`` has each vector's id, ``n_links``, ``component_id`` and ``kept``.
    ``audits`` has the ``beam`` and measured ``recall`` per ``query_shard`` and ``index_shard``.
    """

    rows: DataFrame
    audits: DataFrame


def find_near_duplicates(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: SearchSettings = SearchSettings(),
) -> NearDuplicates:
    """Link and group vectors whose double-precision cosine similarity is at least the threshold.

    Null, empty and zero vectors are never linked, nor are those with null or non-finite components.
    Vectors of different dimensions never match. Duplicate rows and rows with null ids are included.
    Each connected component is labelled with its smallest id and has exactly one ``kept`` row.
    Other columns are ignored, and empty input produces empty output.
    """
    vector = _valid_vector_or_null(F.col(vector_col))
    rows = with_row_key(
        embeddings.select(F.col(id_col).alias("id"), vector.alias("vector")), "id"
    )
    node = F.min(ROW_KEY).alias("node")
    copies = F.count("*").alias("copies")
    distinct, hashed_rows = materialize_all(
        rows.where("vector IS NOT NULL").groupBy("vector").agg(node, copies),
        rows.select("id", ROW_KEY, _hash_vector(F.col("vector")).alias("digest")),
    )
    row_nodes = with_group_aggregates(
        hashed_rows, ["digest"], [ROW_KEY], node=node, copies=copies
    )
    search_results = materialize(
        _search_index(_build_index(distinct, settings), settings)
    )

    edges = search_results.where("node IS NOT NULL")
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = link_counts.join(connected_components(edges), "node", "left")
    valid_rows = skew_join(row_nodes, node_stats, ["node"], "left").select(
        "id",
        ROW_KEY,
        F.coalesce("root", "node").alias("root"),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )
    invalid_rows = hashed_rows.where("digest IS NULL").select(
        "id", ROW_KEY, ROW_KEY, F.lit(0)
    )
    labelled = label_groups(valid_rows.union(invalid_rows))
    return NearDuplicates(
        rows=labelled.select(
            F.col("id").alias(id_col), "n_links", "component_id", "kept"
        ),
        audits=search_results.where("node IS NULL").drop("node", "other", "links"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    """Return the vector, or null if it is empty, zero, or has a null or non-finite component.

    Spark orders NaN above infinity, so the range check also rejects NaN.
    """
    low = F.array_min(vector)
    high = F.array_max(vector)
    # With no match, array_contains returns null rather than false if any element is null.
    has_no_nulls = F.array_contains(vector, math.inf).isNotNull()
    is_finite = (low > -math.inf) & (high < math.inf)
    return F.when(has_no_nulls & is_finite & ((low != 0) | (high != 0)), vector)


def _hash_vector(vector: Column) -> Column:
    """Compute a 128-bit hash for grouping identical vectors without shuffling them."""
    halves = (
        F.xxhash64(F.lit(seed), vector).alias(f"half_{seed}") for seed in range(2)
    )
    return F.when(vector.isNotNull(), F.struct(*halves))


def _normalize_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_index(distinct_vectors: DataFrame, settings: SearchSettings) -> DataFrame:
    """Index each shard, adding ``shard``, ``n_shards``, ``place`` (sort key) and ``neighbours``."""
    sized = distinct_vectors.withColumn("length", F.size("vector"))
    shard_size = F.least(
        F.lit(settings.shard_size), settings.shard_components / F.col("length")
    )
    n_shards = F.greatest(F.ceil(F.count("*") / shard_size), F.lit(settings.min_shards))
    shard_counts = materialize(
        sized.groupBy("length").agg(n_shards.cast("int").alias("n_shards"))
    )
    sharded = sized.join(broadcast_if_small(shard_counts), "length").withColumns(
        {"shard": F.pmod(F.hash("node"), "n_shards"), "place": F.xxhash64("node")}
    )

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("place")
        vectors = _normalize_vectors(shard["vector"]).astype(np.float32)
        layers = Hnsw.build(vectors, settings.degree, settings.build_beam).layers
        return shard.append_column("neighbours", _pack_layers(layers))

    n_partitions = shard_counts.agg(F.max("n_shards")).first()[0] or 1
    schema = sharded.schema.toNullable().add("neighbours", "binary")
    shards = sharded.repartitionById(n_partitions, "shard").groupBy("length", "shard")
    return materialize(shards.applyInArrow(build_shard, schema))


def _pack_layers(layers: list[np.ndarray]) -> pa.Array:
    """Serialize each node's adjacency lists across all its layers into one binary value."""
    nodes = np.concatenate(
        [np.arange(len(layer)).repeat(layer.shape[1]) for layer in layers]
    )
    neighbours = np.concatenate(layers, axis=None)[np.argsort(nodes, kind="stable")]
    return Ragged(neighbours, sizes_to_offsets(np.bincount(nodes))).to_binary("<i4")


def _unpack_layers(packed: pa.ChunkedArray, degree: int) -> list[np.ndarray]:
    rows = Ragged.of_binary(packed.combine_chunks(), "<i4")
    layers, offset, width = [], 0, 2 * degree + 1
    while len(starts := rows.starts[rows.sizes > offset]):
        layers.append(rows.values[starts[:, None] + np.arange(offset, offset + width)])
        offset, width = offset + width, degree
    return layers


def _search_index(indexed: DataFrame, settings: SearchSettings) -> DataFrame:
    """Search all shard pairs and return edge rows and recall audit rows.

    An edge row has a ``node``, its ``links`` count and an ``other`` node in the same component.
    """
    replicas = indexed.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    )
    low = F.least("shard", "partner")
    high = F.greatest("shard", "partner").cast("bigint")
    paired = replicas.withColumn(
        "meeting", (F.shiftright(high * (high + 1), 1) + low).cast("int")
    )
    n_shards = indexed.agg(F.max("n_shards")).first()[0] or 1
    schema = pa.schema(
        [(name, pa.int64()) for name in ("node", "other", "links")]
        + [(name, pa.int32()) for name in ("query_shard", "index_shard", "beam")]
        + [("recall", pa.float64())]
    )

    def search_pair(shard_pair: pa.Table) -> pa.Table:
        tables = [schema.empty_table(), *_search_shard_pair(shard_pair, settings)]
        return pa.concat_tables(tables, promote_options="permissive").cast(schema)

    partitioned = paired.repartitionById(n_shards * (n_shards + 1) // 2, "meeting")
    return partitioned.groupBy("length", "meeting").applyInArrow(
        search_pair, _SEARCH_RESULT_SCHEMA
    )


def _search_shard_pair(
    shard_pair: pa.Table, settings: SearchSettings
) -> Iterator[pa.Table]:
    """Search two shards against each other, or one against itself, counting each link once."""
    shard_pair = shard_pair.sort_by([("shard", "ascending"), ("place", "ascending")])
    nodes = shard_pair["node"].to_numpy()
    copies = shard_pair["copies"].to_numpy()
    vectors = _normalize_vectors(shard_pair["vector"])
    shards, starts = np.unique(shard_pair["shard"].to_numpy(), return_index=True)
    slices = list(map(slice, starts, [*starts[1:], len(nodes)]))
    low, high = slices[0], slices[-1]
    seen_pairs = np.zeros((low.stop, (high.stop - high.start + 7) // 8), np.uint8)
    links = np.zeros(len(nodes), np.int64)
    forest = UnionFind(len(nodes))

    for query_side, index_side in zip(
        range(len(slices)), reversed(range(len(slices))), strict=True
    ):
        queries = vectors[slices[query_side]]
        indexed = vectors[slices[index_side]]
        layers = _unpack_layers(
            shard_pair["neighbours"][slices[index_side]], settings.degree
        )
        search = RangeSearch(
            Hnsw(indexed.astype(np.float32), layers), indexed, settings.threshold
        )
        beam, recall = search.audited_beam(queries, settings.target_recall)
        audit = {"query_shard": shards[query_side], "index_shard": shards[index_side]}
        yield pa.Table.from_pylist([{**audit, "beam": beam, "recall": recall}])

        for query, node in search.links(queries, beam):
            query = query + starts[query_side]
            node = node + starts[index_side]
            a = np.minimum(query, node)
            b = np.maximum(query, node)
            byte = (b - high.start) >> 3
            bit = (1 << ((b - high.start) & 7)).astype(np.uint8)
            is_new = (a != b) & (seen_pairs[a, byte] & bit == 0)
            if low == high:
                is_new &= _first_occurrence_indices(a << 32 | b)
            np.bitwise_or.at(seen_pairs, (a[is_new], byte[is_new]), bit[is_new])
            np.add.at(links, a[is_new], copies[b[is_new]])
            np.add.at(links, b[is_new], copies[a[is_new]])
            forest.join(a[is_new], b[is_new])
    yield pa.table({"node": nodes, "other": nodes[forest.root], "links": links}).filter(
        links > 0
    )


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(keys), bool)
    is_first[np.unique(keys, return_index=True)[1]] = True
    return is_first
