"""An exact Jaccard similarity join on word n-gram sets, using bounded-size prefix tries.

Two similar sets must share a token in their *prefixes*, the rarest few tokens of each. Every set is
indexed in one home trie, co-located with its most likely matches, and each trie is self-joined.
Each set then probes the other tries where one of its prefix tokens could still link it to a
different component. This finds every link between components, while large duplicate groups are
partitioned across many tries and never need an all-pairs comparison.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdeal.llm.forest import UnionFind
from afterdeal.llm.frames import ROW_KEY, sanitize_text, with_row_key
from afterdeal.llm.groups import label_groups
from afterdeal.llm.ragged import Ragged, sizes_to_offsets
from afterdeal.llm.set_trie import SetTrie, WeightedSets
from afterdeal.llm.shingles import ShingleSets
from afterdeal.operators.components import connected_components
from afterdeal.operators.skew import (
    broadcast_if_small,
    skew_join,
    disable_broadcast,
    repartition_across_cores,
    with_group_aggregates,
)
from afterdeal.workspace import materialize

# Trie capacity is one task's share of all tokens, clamped to these bounds. Probe batches have the
# same capacity. Each set adds a fixed token overhead, which also bounds the number of sets.
MIN_TRIE_TOKENS = 25_000
MAX_TRIE_TOKENS = 1_000_000
_TOKENS_PER_SET = 250

# When a home partition is split, one in this many sets also probes a sibling trie to connect them.
_REPRESENTATIVE_STRIDE = 8


@dataclass(frozen=True)
class SimilarTexts:
    """Near-duplicate groups, defined as connected components of the text similarity graph."""

    _docs: DataFrame
    _labelled: DataFrame
    _id_col: str

    @classmethod
    def find(
        cls,
        docs: DataFrame,
        threshold: float = 0.75,
        n_words: int = 5,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "SimilarTexts":
        """Group texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

        Texts are compared in full, and the threshold is inclusive. A text shorter than ``n_words``
        is one shingle; null texts and texts with no words have no shingles and match nothing.
        Duplicate rows and rows with null ids are included. Other columns are ignored, and empty
        input yields empty results.
        """
        ratio = Fraction(threshold).limit_denominator(10_000)
        if not 0 < ratio <= 1 or n_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word."
            )
        projected = docs.select(
            F.col(id_col).alias("id"),
            sanitize_text(text_col).alias("text"),
            F.struct("*").alias("document"),
        )
        keyed = with_row_key(projected, "id")
        shingles = ShingleSets.of(
            keyed.select(F.col(ROW_KEY).alias("node"), "text"), n_words
        )
        roots = _find_components(
            materialize(_build_ordered_sets(shingles, ratio)), ratio
        )
        nodes = shingles.sizes.join(roots, "node", "left").select(
            F.col("node").alias(ROW_KEY),
            "size",
            F.coalesce("root", "node").alias("root"),
        )
        labelled = label_groups(keyed.select("id", ROW_KEY).join(nodes, ROW_KEY))
        return cls(keyed, labelled, id_col)

    def components(self) -> DataFrame:
        """Return each row's id, ``n_shingles``, ``component_id`` (min id in group) and ``kept``."""
        df = self._labelled.select("id", "size", "component_id", "kept")
        return df.withColumnsRenamed({"size": "n_shingles", "id": self._id_col})

    def survivors(self) -> DataFrame:
        """Return one row per group, the one with the smallest id, with all source columns."""
        duplicate_keys = materialize(self._labelled.where("NOT kept").select(ROW_KEY))
        retained = self._docs.join(
            broadcast_if_small(duplicate_keys), ROW_KEY, "left_anti"
        )
        return retained.select("document.*")


def _build_ordered_sets(shingles: ShingleSets, threshold: Fraction) -> DataFrame:
    """Return ``node, size, tokens, weights, reaches, load`` for sets with enough shared tokens."""
    by_node_token = shingles.shared.repartition("node").groupBy("node", "token")
    entries = by_node_token.agg(F.sum("weight").alias("weight"))
    sets = entries.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("token", "weight"))).alias("entries"),
        F.sum("weight").alias("shared"),
    )
    eligible = disable_broadcast(sets).join(shingles.sizes, "node")
    eligible = eligible.where(
        F.col("shared") * threshold.denominator >= F.col("size") * threshold.numerator
    )

    @F.arrow_udf("array<bigint>")
    def compute_size_bounds(weights: pa.Array, sizes: pa.Array) -> pa.Array:
        """Return the largest matchable set size per prefix token, if it is the first shared."""
        rows = Ragged.of_lists(weights)
        size = sizes.to_numpy()[rows.owners]
        cum_weights = sizes_to_offsets(rows.values)
        remaining = cum_weights[rows.offsets[1:]][rows.owners] - cum_weights[:-1]
        max_size = (
            remaining * threshold.denominator // threshold.numerator + remaining - size
        )
        return Ragged(max_size, rows.offsets).where(max_size >= remaining).to_lists()

    return eligible.select(
        "node",
        "size",
        F.col("entries.token").alias("tokens"),
        F.col("entries.weight").alias("weights"),
        compute_size_bounds("entries.weight", "size").alias("reaches"),
        (F.size("entries") + _TOKENS_PER_SET).alias("load"),
    )


def _find_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(node, root)`` for each set connected to a smaller node id."""
    prefixes = sets.select("*", F.posexplode("reaches").alias("at", "reach")).select(
        "node", "size", "load", "reach", F.col("tokens")[F.col("at")].alias("token")
    )
    n_tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    load_per_task = (sets.agg(F.sum("load")).first()[0] or 0) // n_tasks
    capacity = min(max(load_per_task, MIN_TRIE_TOKENS), MAX_TRIE_TOKENS)
    assignments = materialize(_assign_home_tries(prefixes, capacity))
    sets = disable_broadcast(sets.drop("reaches", "load"))

    indexed = assignments.select("node", "trie", *_role_flags(stored=True, probes=True))
    representatives = assignments.where("second_trie <> trie").select(
        "node", "second_trie", *_role_flags(stored=False, probes=True)
    )
    local = indexed.union(representatives).withColumns(
        {"root": F.col("node"), "turn": F.lit(0)}
    )
    roots = materialize(
        connected_components(_join_tries(local.join(sets, "node"), threshold))
    )

    nodes = assignments.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    probes = materialize(_route_probes(prefixes, nodes))
    if probes.isEmpty():
        return roots
    cross_edges = _join_tries(
        skew_join(_partition_probes(probes, nodes, capacity), sets, ["node"]), threshold
    )
    return connected_components(cross_edges.union(roots))


def _role_flags(stored: bool, probes: bool) -> tuple[Column, Column]:
    return F.lit(stored).alias("stored"), F.lit(probes).alias("probes")


def _assign_home_tries(prefixes: DataFrame, capacity: int) -> DataFrame:
    """Partition sets by the smallest node sharing a prefix token, salting oversized partitions."""
    by_token = with_group_aggregates(
        prefixes.drop("size", "reach"), ["token"], ["node"], home=F.min("node")
    )
    by_node = by_token.groupBy("node", "load").agg(F.min("home").alias("home"))
    sized = with_group_aggregates(
        by_node, ["home"], ["node"], tries=F.ceil(F.sum("load") / capacity)
    )

    def build_trie_key(salt: Column) -> Column:
        return F.struct("home", F.pmod(salt, "tries").alias("part"))

    is_representative = F.pmod(F.hash("node"), F.lit(_REPRESENTATIVE_STRIDE)) == 0
    return sized.select(
        "node",
        build_trie_key(F.xxhash64("node")).alias("trie"),
        F.when(is_representative, build_trie_key(F.xxhash64("node", "home"))).alias(
            "second_trie"
        ),
    )


def _route_probes(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node, root, load, trie`` for each additional trie that a set must probe.

    For any two components, the smaller probes the larger. Routes are computed per component and
    token, so members of the same component are never paired here.
    """
    ranked = with_group_aggregates(nodes, ["root"], ["node"], members=F.count("*"))
    ranked = ranked.select("node", "trie", F.struct("members", "root").alias("rank"))
    entries = materialize(prefixes.join(ranked, "node"))
    sources = entries.groupBy("token", "rank").agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.when(F.min("trie") == F.max("trie"), F.min("trie")).alias("trie"),
    )
    targets = entries.groupBy("token", F.col("trie").alias("host")).agg(
        F.max("rank").alias("host_rank"),
        F.min("size").alias("host_size"),
        F.max("reach").alias("host_reach"),
    )
    is_candidate = "size <= host_reach AND host_size <= reach AND NOT trie <=> host"
    routes = skew_join(sources, targets, ["token"]).where(
        f"rank < host_rank AND {is_candidate}"
    )
    routed = skew_join(entries, routes.drop("size", "reach", "trie"), ["token", "rank"])
    probes = routed.where(is_candidate).selectExpr(
        "node", "rank.root", "load", "host AS trie"
    )
    return probes.distinct()


def _partition_probes(probes: DataFrame, nodes: DataFrame, capacity: int) -> DataFrame:
    """Split each trie's probes into bounded-size batches and replicate its stored sets to each."""
    sized = with_group_aggregates(
        probes, ["trie"], ["node"], turns=F.ceil(F.sum("load") / capacity)
    )
    probe_side = sized.select(
        "trie", F.pmod(F.hash("node"), "turns").alias("turn"), "node", "root"
    )
    build_side = skew_join(
        probe_side.select("trie", "turn").distinct(), nodes, ["trie"]
    )
    return probe_side.select("*", *_role_flags(stored=False, probes=True)).union(
        build_side.select(*probe_side.columns, *_role_flags(stored=True, probes=False))
    )


def _join_tries(assigned_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return spanning edges ``(node, other)`` between ``root`` values for each trie's matches."""

    def join_trie(table: pa.Table) -> pa.Table:
        tokens = Ragged.of_lists(table["tokens"].combine_chunks())
        weights = Ragged.of_lists(table["weights"].combine_chunks())
        stored, probes = (
            np.flatnonzero(table[c].to_numpy()) for c in ("stored", "probes")
        )
        roots, first_idx, inverse = np.unique(
            table["root"], return_index=True, return_inverse=True
        )
        union_find = UnionFind(len(table))
        if len(stored) and len(roots) > 1:
            union_find.join(np.arange(len(table)), first_idx[inverse])
            sets = WeightedSets(tokens, weights.values, table["size"].to_numpy())
            SetTrie(sets, stored, threshold).link(probes, union_find)
        return pa.table(
            {"node": roots, "other": roots[inverse[union_find.root[first_idx]]]}
        )

    tries = repartition_across_cores(assigned_sets, "trie", "turn").groupBy(
        "trie", "turn"
    )
    return tries.applyInArrow(join_trie, "node bigint, other bigint")
