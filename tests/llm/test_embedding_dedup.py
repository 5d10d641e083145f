import numpy as np
from pyspark.sql import functions as F

from afterdeal.llm.embedding_dedup import SearchSettings, find_near_duplicates
from afterdeal.llm.hnsw import Hnsw
from afterdeal.llm.range_search import RangeSearch
from tests.llm.corpora import create_partitioned_df
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_edges_and_components_match_brute_force_on_skewed_data(scattered):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(900, 32))
    near_threshold = base_vectors[:300] + rng.normal(0, 0.45, (300, 32))
    dense_cluster = base_vectors[0] + rng.normal(0, 0.3, (500, 32))
    vectors = np.vstack(
        [
            base_vectors,
            near_threshold,
            dense_cluster,
            np.tile(base_vectors[1], (100, 1)),
        ]
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    expected_components = np.arange(len(vectors))
    for _ in range(10):
        expected_components = np.where(
            adjacency, expected_components, len(vectors)
        ).min(axis=1)

    vectors_df = create_partitioned_df(
        scattered, enumerate(vectors.tolist()), VECTORS_SCHEMA
    )
    result = find_near_duplicates(vectors_df, settings=SearchSettings(shard_size=500))
    ids, degrees, components, is_kept = np.array(collect_sorted_rows(result.rows)).T
    expected_degrees = adjacency.sum(axis=1) - 1
    assert (degrees <= expected_degrees).all() and (
        components >= expected_components
    ).all()
    assert (degrees == expected_degrees).mean() > 0.99 and (
        components == expected_components
    ).mean() > 0.99
    assert (is_kept == (ids == components)).all()
    audits = result.audits.collect()
    assert len(audits) == 4 * 4 and min(audit.recall for audit in audits) >= 0.98


def test_audit_increases_beam_width_to_reach_target_recall_on_sparse_graph():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(2000, 48)))
    queries = l2_normalize(vectors[:500] + rng.normal(0, 0.05, (500, 48)))
    graph = Hnsw.build(vectors.astype(np.float32), degree=4, beam=8)
    assert [len(layer) for layer in graph.layers] == [2000, 500, 125, 31, 7]
    search = RangeSearch(graph, vectors, 0.9)
    beam_width, recall = search.audited_beam(queries, 0.97)
    assert beam_width > 16 and recall >= 0.97
    actual_pairs = {
        pair for block in search.links(queries, beam_width) for pair in zip(*block)
    }
    expected_pairs = set(zip(*np.nonzero(queries @ vectors.T >= 0.9)))
    assert actual_pairs <= expected_pairs and len(actual_pairs) >= 0.95 * len(
        expected_pairs
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (2, [1e-300, 0.0]),
    ]
    rows += [(3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [2.0]), (6, [3.0])]
    rows += [
        (7, [0.9 + 1e-12, (1 - 0.81) ** 0.5, 0.0]),
        (8, [0.9 - 1e-9, 0.0, (1 - 0.81) ** 0.5]),
    ]
    vectors_df = create_partitioned_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"node": F.lit(0), "kept": F.lit("x")}
    )
    assert collect_sorted_rows(find_near_duplicates(vectors_df).rows) == [
        (None, 3, 1, False),
        (1, 3, 1, False),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        (7, 1, 4, False),
        *((i, 0, i, True) for i in [8, *range(10, 22)]),
    ]


def test_signed_zeros_are_equal_and_non_finite_vectors_never_match(spark):
    vectors = [[-1.0, 0.0], [-1.0, -0.0], [-2.0, 0.1]]
    vectors += [[float("-inf"), 0.0], [float("inf"), None], [-1.0, None]] * 2
    vectors_df = create_partitioned_df(
        spark, enumerate(vectors), "vec_id bigint, embedding array<float>"
    )
    assert collect_sorted_rows(find_near_duplicates(vectors_df).rows) == [
        *((i, 2, 0, i == 0) for i in range(3)),
        *((i, 0, i, True) for i in range(3, 9)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            find_near_duplicates(create_partitioned_df(spark, [], VECTORS_SCHEMA)).rows
        )
        == []
    )
