"""An exact similarity join for names within edit distance 1.

Two names are one edit apart if deleting a character from one gives the other, or if
deleting the same position from both gives equal strings. Each name is expanded into these
deletion variants. Equal variants are true matches, so no pairwise comparison is needed.
One edit leaves half of a name unchanged, so names sharing no prefix or suffix are not expanded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdeal.functions.arrays import with_evaluated
from afterdeal.functions.text import normalize_name
from afterdeal.operators.skew import (
    broadcast_if_small,
    skew_join,
    disable_broadcast,
    repartition_across_cores,
)
from afterdeal.workspace import materialize, materialize_all

# Edit type codes for matching variants. A substitution is encoded as its 1-based position.
_EQUAL = 0
_KNOWN_IS_LONGER = -1
_KNOWN_IS_SHORTER = -2


def fuzzy_match_names(query_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Match two tables of distinct ``name`` values, ignoring case and spacing.

    For each matched query name, returns the minimum ``edit_distance`` (0 or 1), the number of
    known names at that distance as ``n_tied``, and the first in sort order as ``suggestion``.
    """
    join_keys = ["digest", "edit", "variant"]
    query_df, known_df = materialize_all(
        filter_by_prefix_or_suffix(query_df, known_df),
        filter_by_prefix_or_suffix(known_df, query_df),
    )
    query_variants_df = _generate_variants(
        query_df, whole=_KNOWN_IS_LONGER, shortened=_KNOWN_IS_SHORTER
    )
    known_variants_df = _generate_variants(
        known_df, whole=_KNOWN_IS_SHORTER, shortened=_KNOWN_IS_LONGER
    )
    # Pre-aggregate known names per variant to avoid join fan-out when many names are similar.
    suggestions_df = materialize(
        _filter_by_digest(known_variants_df, query_variants_df)
        .groupBy(join_keys)
        .agg(F.min("name").alias("suggestion"), F.count("*").alias("n_known"))
    )
    is_exact = F.col("edit") == _EQUAL
    distance = (~is_exact).cast("int")
    matches_df = skew_join(
        disable_broadcast(_filter_by_digest(query_variants_df, suggestions_df)),
        suggestions_df,
        join_keys,
    )
    return matches_df.groupBy("name").agg(
        F.min(F.struct(distance, "suggestion"))["suggestion"].alias("suggestion"),
        F.min(distance).alias("edit_distance"),
        F.coalesce(F.sum(F.when(is_exact, F.col("n_known"))), F.sum("n_known")).alias(
            "n_tied"
        ),
    )


def filter_by_prefix_or_suffix(names_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Keep names that share a prefix or suffix with a name of similar length in ``other_df``."""
    digests_df = _prefix_suffix_digests(other_df).select("digest").distinct()
    return (
        skew_join(_prefix_suffix_digests(names_df), digests_df, ["digest"], "left_semi")
        .select("name")
        .distinct()
    )


def _prefix_suffix_digests(names_df: DataFrame) -> DataFrame:
    """Hash each name's prefix and suffix, both as the shorter and as the longer name of a pair."""
    normalized_df = with_evaluated(names_df, tidy=normalize_name("name"))
    digests = (
        F.xxhash64(
            F.lit(affix_fn.__name__),
            min_len,
            affix_fn("tidy", F.shiftright(min_len, 1)),
        )
        for affix_fn in (F.left, F.right)
        for min_len in (F.length("tidy"), F.length("tidy") - 1)
    )
    return normalized_df.select("name", F.explode(F.array(*digests)).alias("digest"))


def _filter_by_digest(variants_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Prune the many variants that cannot match, before their strings are shuffled if possible."""
    digests_df = broadcast_if_small(materialize(other_df.select("digest").distinct()))
    return variants_df.join(digests_df, "digest", "left_semi")


def _generate_variants(names_df: DataFrame, whole: int, shortened: int) -> DataFrame:
    """Return (name, edit, variant, digest) rows. Names one edit apart share exactly one variant."""
    normalized, pos = F.col("tidy"), F.col("at")
    # Deleting any of a run of repeated characters gives the same string, so use only the last.
    is_run_end = normalized.substr(pos, F.lit(1)) != normalized.substr(
        pos + 1, F.lit(1)
    )
    edits = (
        F.when(pos == 0, F.lit([_EQUAL, whole]))
        .when(is_run_end, F.array(pos, F.lit(shortened)))
        .otherwise(F.array(pos))
    )
    variant = F.when(pos == 0, normalized).otherwise(
        F.overlay(normalized, F.lit(""), pos, 1)
    )
    return (
        repartition_across_cores(names_df)
        .withColumn("tidy", normalize_name("name"))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(normalized))))
        .withColumn("variant", variant)
        .select("name", F.explode(edits).alias("edit"), "variant")
        .withColumn("digest", F.xxhash64("edit", "variant"))
    )
