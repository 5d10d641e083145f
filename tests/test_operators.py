"""Tests comparing the generic operators with brute-force implementations on skewed data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from afterdeal.operators import skew, tallies
from afterdeal.operators.components import connected_components
from afterdeal.operators.hot_keys import HotKeys
from afterdeal.operators.kmeans import cluster_points
from afterdeal.operators.near_names import filter_by_prefix_or_suffix
from afterdeal.operators.neighbours import nearest_neighbours
from afterdeal.operators.ranks import clamp, exact_median, median_bounds
from afterdeal.operators.scaling import ColumnMoments, column_moments, standardize
from afterdeal.operators.skew import top_n_per_group, skew_join, with_group_aggregates
from afterdeal.operators.split_window import (
    SLICE,
    SplitWindow,
    lead_value,
    group_sum,
    lag_value,
    sum_before,
)
from afterdeal.operators.tallies import expand, join_tallies, tally
from afterdeal.plans.linkage import suggest_name_matches
from afterdeal.plans.pricing import COMPARED_TERMS, comparable_deals
from tests.portfolios import write_portfolio
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    get_final_plan,
    largest_task_share,
    settings,
    to_pandas,
    collect_sorted_rows,
)


@pytest.fixture
def lopsided(scattered):
    """Return 2,000 rows with sequential IDs, skewed so that about 75% have key 0."""
    row_id = F.col("id")
    key = F.when(row_id % 4 == 0, row_id % 97).otherwise(0)
    return scattered.range(2000).select(
        "id", key.alias("key"), (row_id * 7919 % 101).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_tallies_matches_row_level_join(scattered, how):
    left = scattered.createDataFrame(
        [(1, "a")] * 3 + [(1, "b"), (2, "c"), (None, "d")], "k int, x string"
    )
    right = scattered.createDataFrame(
        [(1, "y")] * 2 + [(1, None), (None, "z")], "k int, y string"
    )
    joined = join_tallies(tally(left, "k", "x"), tally(right, "k", "y"), ["k"], how)
    assert collect_sorted_rows(expand(joined)) == collect_sorted_rows(
        left.join(right, "k", how)
    )


def test_expand_distributes_high_count_row_across_tasks(scattered):
    tallied = scattered.createDataFrame(
        [("b", 200_001), ("a", 1)], "x string, copies long"
    )
    copy_indices = to_pandas(expand(tallied, number_as="n").where("x = 'b'"))["n"]
    assert sorted(copy_indices) == list(range(200_001))
    assert largest_task_share(expand(tallied)) < 0.4
    assert largest_task_share(expand(tallied, order_by=["x"])) < 0.4


def test_with_group_aggregates_avoids_partition_skew(lopsided):
    result = with_group_aggregates(lopsided, ["key"], ["id"], total=F.sum("value"))
    expected = lopsided.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(result.select(expected.columns), expected)
    assert largest_task_share(result) < 0.4


def test_hot_key_preaggregation_matches_direct_aggregation(lopsided):
    def sum_ids(df):
        return df.groupBy("key", "value").agg(F.sum("id"))

    df = lopsided.replace(4, None, "key")
    skewed_keys = HotKeys.find("key", df.where("key = 0 OR id < 100"))
    assert skewed_keys.in_rows == (0,)
    assert_same_rows(skewed_keys.reduce(df, sum_ids), sum_ids(df))


def test_reduce_and_join_without_hot_keys_shuffles_each_side_once(lopsided):
    right = lopsided.sparkSession.range(97).toDF("key")
    joined = HotKeys("key", (), ()).reduce_and_join(
        lopsided, lambda df: df.distinct().groupBy("key", "value").count(), right
    )
    assert get_final_plan(joined).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("hot_side", ["rows", "partners", "both"])
def test_hot_key_join_is_distributed_across_tasks(lopsided, hot_side):
    large_df = lopsided.where("id < 200").drop("value")
    small_df = lopsided.where("id IN (1, 4, 8)")
    left = small_df if hot_side == "partners" else large_df
    right = (small_df if hot_side == "rows" else large_df).select(
        "key", F.col("id").alias("partner")
    )
    joined = HotKeys.find("key", left, right).join(left, right)
    assert_same_rows(joined, left.join(right, "key"))
    assert largest_task_share(joined) < 0.4


def test_join_in_place_splits_only_hot_keys(lopsided):
    left = lopsided.where("id < 200").drop("value")
    right = lopsided.groupBy("key").count()
    joined = HotKeys("key", (0,), ()).join_in_place(left, right)
    with settings(
        left.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        assert_same_rows(joined, left.join(right, "key"))
        assert largest_task_share(joined) < 0.4
        assert get_final_plan(joined).count("SortMergeJoin") == 2


def test_duplicate_hot_key_rows_are_distributed_across_tasks(lopsided):
    left = lopsided.select("key")
    right = lopsided.where("id IN (1, 4, 8)").drop("value")
    joined = HotKeys.find("key", left, right).join_repeats(left, right)
    assert_same_rows(joined, left.join(right, "key"))
    assert largest_task_share(joined) < 0.4


def test_expansion_row_count_is_logged_and_used_for_partitioning(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(tallies, "ROWS_PER_TASK", 10_000)
    tallied = spark.createDataFrame(
        [(1, 90_000), (2, 5), (None, 1)], "key int, copies long"
    )
    with caplog.at_level("INFO", "afterdeal"):
        n_rows = tallies.measure_expansion(tallied, "key", "report")
    assert (
        "report has 90006 rows. The most by key: {1: 90000, 2: 5, None: 1}"
        in caplog.text
    )
    assert largest_task_share(expand(tallied, ["key"], n_rows=n_rows)) < 0.25


def test_clustering_stays_in_the_jvm(spark):
    points = spark.range(40).select(
        F.array(F.col("id") % 2 * 9.0, F.col("id") / 99).alias("point")
    )
    clustered = cluster_points(points, dimensions=2, k=2)
    sizes = clustered.groupBy("cluster", F.col("point")[0]).count()
    assert collect_sorted_rows(sizes) == [(0, 0, 20), (1, 9, 20)]
    assert "Arrow" not in get_final_plan(clustered)


def test_prefix_suffix_filter_prunes_long_name_without_fuzzy_match(spark):
    query_names = spark.createDataFrame(
        [("ab" * 50_000,), ("elm street",), ("x",)], "name string"
    )
    known_names = spark.createDataFrame(
        [("ba" * 50_000,), ("Elms  Street",), ("",)], "name string"
    )
    assert collect_sorted_rows(
        filter_by_prefix_or_suffix(query_names, known_names)
    ) == [("elm street",), ("x",)]


def test_only_small_tables_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    for width, is_broadcast in {1: True, 500: False}.items():
        lookup_df = spark.range(5).withColumn("text", F.repeat(F.lit("x"), width))
        joined = spark.range(9).join(skew.broadcast_if_small(lookup_df), "id")
        assert ("Broadcast" in get_final_plan(joined)) == is_broadcast


def test_skew_join_lets_aqe_split_skewed_partitions(scattered, lopsided):
    aqe_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(scattered, aqe_conf):
        joined = skew_join(lopsided, lopsided.groupBy("key").count(), ["key"])
        joined = skew_join(
            joined, lopsided.groupBy("key").agg(F.max("id").alias("last")), ["key"]
        )
        assert get_final_plan(joined).count("skew=true") == 2


def test_top_n_per_group_applies_limit_before_shuffle(lopsided):
    top_rows = top_n_per_group(lopsided, ["key"], [F.desc("id")], 2)
    assert collect_sorted_rows(top_rows.where("key = 0").select("place", "id")) == [
        (1, 1999),
        (2, 1998),
    ]
    assert "row_number(), 2, Partial" in get_final_plan(top_rows)


def test_split_window_matches_native_window(lopsided):
    split_window = SplitWindow(["key"], ["id"])
    value = F.col("value")
    sliced = split_window.cut(lopsided)
    assert sliced.where("key = 0").select(SLICE).distinct().count() >= 3
    result = split_window.apply(
        sliced,
        a=sum_before(value),
        b=group_sum(value),
        c=lag_value(value),
        d=lead_value(value),
    )
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("id")
    expected = lopsided.withColumns(
        {
            "a": F.sum(value).over(ordered_window) - value,
            "b": F.sum(value).over(group_window),
            "c": F.lag(value).over(ordered_window),
            "d": F.lead(value).over(ordered_window),
        }
    )
    assert_same_rows(result.select(expected.columns), expected)


def test_exact_median_weights_by_copies_and_ignores_nulls(scattered):
    rng = random.Random(0)
    rows = [
        (min(rng.randrange(90), 60), rng.randrange(40) / 2, rng.randint(1, 3))
        for _ in range(300)
    ]
    null_rows = [(60, None, 500), (99, None, 1)]
    tallied = scattered.createDataFrame(
        rows + null_rows, "key int, value double, copies long"
    )
    expanded_pdf = pd.DataFrame(
        [row[:2] for row in rows for _ in range(row[2])], columns=["key", "median"]
    )
    expected = expanded_pdf.groupby("key", as_index=False).median()
    assert_same_rows(exact_median(tallied, ["key"], "value", "median"), expected)


def test_clamping_preserves_median_for_any_group_size(scattered):
    sizes = [1, 2, 3, 4, 198, 200, 202, 500, 1000, 1001, 2000, 100_000]
    df = scattered.range(100_000).select(
        "id",
        F.explode(F.lit(sizes)).alias("size"),
        F.hash("id").cast("double").alias("value"),
    )
    df = df.where("id < size")
    bounds = df.groupBy("size").agg(median_bounds("value").alias("bounds"))
    clamped = df.join(bounds, "size").withColumn(
        "value", clamp(F.col("value"), F.col("bounds"))
    )
    expected = to_pandas(df).groupby("size", as_index=False)["value"].median()
    assert clamped.select("size", "value").distinct().count() < 2000
    assert_same_rows(exact_median(clamped, ["size"], "value", "value"), expected)


def test_z_scores_use_population_stddev_and_are_numerically_stable(spark):
    counts = {2.0: 1, 4.0: 3, 5.0: 2, 7.0: 1, 9.0: 1, None: 2}
    tallied = spark.createDataFrame(
        list(counts.items()), "x double, copies long"
    ).withColumns(
        {
            "far": F.col("x") + 1e12,
            "flat": F.lit(0.1),
            "empty": F.lit(None).cast("double"),
        }
    )
    assert column_moments(tallied, ["x", "far", "flat", "empty"]) == {
        "x": ColumnMoments(8, 2, 5.0, 2.0),
        "far": ColumnMoments(8, 2, 1e12 + 5, 2.0),
        "flat": ColumnMoments(10, 0, 0.1, 0.0),
        "empty": ColumnMoments(0, 10, None, None),
    }
    z_scores = standardize(tallied, ["x", "flat"]).select("x", "flat")
    assert collect_sorted_rows(z_scores) == [
        (x, None) for x in (None, -1.5, -0.5, 0.0, 1.0, 2.0)
    ]


def test_connected_components_on_chain_star_and_pair_graphs(scattered):
    chain = random.Random(0).sample(range(-150, 150), 300)
    edges = list(zip(chain, chain[1:])) + [(5000, node) for node in range(1000, 1200)]
    edges += [(9001, 9000), (9000, 9001), (9500, 9500)]
    roots = connected_components(
        scattered.createDataFrame(edges, "node long, other long")
    )
    expected = dict.fromkeys(range(-149, 150), -150) | dict.fromkeys(
        [*range(1001, 1200), 5000], 1000
    )
    assert collect_sorted_rows(roots) == [*expected.items(), (9001, 9000)]


def brute_force_nearest_neighbours(
    ids: np.ndarray, points: np.ndarray, k: int
) -> pd.DataFrame:
    rows = []
    for query_id, point in zip(ids, points):
        distances = np.sqrt(sum((points - point).T ** 2))
        nearest_indices = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[i], distances[i])
            for rank, i in enumerate(nearest_indices, start=1)
        ]
    return pd.DataFrame(rows, columns=["id", "place", "peer_id", "distance"])


@pytest.mark.parametrize("size", [2, 4, 4000])
def test_nearest_neighbours_are_exact_with_ties_and_duplicate_points(scattered, size):
    rng = np.random.default_rng(size)
    points = np.column_stack(
        [rng.integers(0, 30, (size, 2)), np.round(rng.lognormal(size=size), 1)]
    )
    points[: size // 3] = points[-1]
    ids = rng.permutation(size) - 5
    df = scattered.createDataFrame(
        zip(ids.tolist(), points.tolist()), "id long, point array<double>"
    )
    assert_same_rows(
        nearest_neighbours(df, 5), brute_force_nearest_neighbours(ids, points, 5)
    )


def test_comparable_deals(spark, sample_dir):
    deals = (
        run_reference_sql("deal_dimension", sample_dir)
        .to_pandas()
        .dropna(subset=COMPARED_TERMS)
    )
    terms = deals[COMPARED_TERMS]
    z_scores = ((terms - terms.mean()) / terms.std(ddof=0)).to_numpy()
    expected = brute_force_nearest_neighbours(deals["deal_id"].to_numpy(), z_scores, 5)
    expected["peer_multiple"] = expected["peer_id"].map(
        deals.set_index("deal_id")["multiple_paid"]
    )
    assert_same_rows(
        comparable_deals(spark, sample_dir), expected.rename(columns={"id": "deal_id"})
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_name_suggestions_match_brute_force(scattered, tmp_path):
    rng = random.Random(0)
    alphabet = (
        "aaAbb \t\N{NO-BREAK SPACE}\N{LATIN CAPITAL LETTER E WITH ACUTE}\N{TOOTH}"
    )
    known_names, query_names = (
        {"".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(250)}
        for _ in range(2)
    )
    expected = []
    for name in sorted(query_names - known_names):
        normalized = " ".join(name.lower().split())
        distances = {
            candidate: edit_distance(normalized, " ".join(candidate.lower().split()))
            for candidate in known_names
        }
        min_distance = min(distances.values())
        best_matches = [
            candidate
            for candidate, distance in distances.items()
            if distance == min_distance
        ]
        expected.append(
            (name, min(best_matches), min_distance, len(best_matches))
            if min_distance <= 1
            else (name, None, None, 0)
        )
    data_dir = write_portfolio(
        tmp_path,
        name_map=[(name, 1) for name in [*known_names, *known_names, None]],
        ebitda_wide=[(name, "book") for name in [*query_names, None]],
    )
    assert {row[2] for row in expected} == {0, 1, None}
    assert collect_sorted_rows(suggest_name_matches(scattered, data_dir)) == expected


def test_name_matching_tolerates_one_edit_in_very_long_name(spark, tmp_path):
    # Synthetic name simulating an entire note pasted into the cell.
    name = "".join(random.Random(0).choices("abcdefgh", k=10_000))
    one_edit_name = name[:9000] + name[9001:]
    two_edit_name = f"x{name}x"
    lines = [(one_edit_name, "book"), (two_edit_name, "book")]
    data_dir = write_portfolio(tmp_path, name_map=[(name, 1)], revenue_wide=lines)
    assert collect_sorted_rows(suggest_name_matches(spark, data_dir)) == [
        (one_edit_name, name, 1, 1),
        (two_edit_name, None, None, 0),
    ]
