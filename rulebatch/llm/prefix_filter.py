"""Exact prefix filtering to generate candidate pairs among mostly dissimilar sets.

Two sets that meet the similarity threshold differ in a bounded number of shingles. With shingles
sorted rarest first, their prefixes must therefore overlap (Bayardo, Ma and Srikant, "Scaling Up All
Pairs Similarity Search", 2007). Sets are grouped by each token that could be their first shared
token, and oversized groups are split by the second, the third and so on.

A token represents shingles that occur in nearly the same sets, such as those of one phrase. There
are no false negatives, regardless of how shingles are grouped into tokens or ordered.
"""

from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.llm import ragged
from rulebatch.llm.components import Comparison, link_within_groups
from rulebatch.llm.expressions import evaluate_once, prefix_scan
from rulebatch.llm.tasks import materialize_for_join
from rulebatch.operators.joins import lookup
from rulebatch.operators.keyed import union_all
from rulebatch.sources.scratch import materialize

# Maximum number of groups a set can be replicated to in one step.
MAX_BRANCHES = 32
_HOLDER_HASHES = 4
_TOKENS_PER_TASK = 2**15

Threshold = tuple[int, int]


def build_token_profiles(sets_df: DataFrame, threshold: Threshold) -> DataFrame:
    """Build ``tokens``, rarest first, for materialized sets with ``row``, ``size`` and ``shingles``.

    ``counts`` holds a set's shingle count per token, and ``before`` its exclusive prefix sum.
    ``slack`` is how many of those shingles a similar set may be missing. ``cost`` is the number of
    candidates in the first step, or null if the set exceeds ``MAX_BRANCHES``. Other columns pass
    through.
    """
    shingles_df = sets_df.select("row", F.explode("shingles").alias("shingle"))
    # Shingles in the same sets have the same MinHash values, which tend to be larger for rare ones.
    hashes = (
        F.shiftrightunsigned(F.xxhash64("row", F.lit(i)), 4)
        for i in range(_HOLDER_HASHES)
    )
    token = (-sum(map(F.min, hashes))).alias("token")
    frequency = F.count("*").alias("holders")
    shared_shingles_df = materialize(
        shingles_df.groupBy("shingle").agg(token, frequency).where("holders > 1")
    )
    token_lists_df = (
        lookup(shingles_df, shared_shingles_df, ["shingle"], spread_by="row")
        .groupBy("row", "token")
        .agg(F.count("*").alias("count"), F.max("holders").alias("holders"))
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("token", "count", "holders"))).alias(
                "listed"
            )
        )
    )
    (numerator, denominator), size, prefix_counts = (
        threshold,
        F.col("size"),
        F.col("before"),
    )
    max_missing = F.call_function(
        "div", size * (denominator - numerator), F.lit(denominator)
    )
    prefix_frequencies = F.filter(
        "listed.holders", lambda _, i: prefix_counts[i] <= F.col("slack")
    )
    zero = F.lit(0).cast("long")
    return materialize(
        sets_df.drop("shingles")
        .join(token_lists_df, "row", "left")
        .withColumn("listed", F.coalesce("listed", F.array()))
        .withColumns({"tokens": F.col("listed.token"), "counts": F.col("listed.count")})
        .withColumn(
            "before", evaluate_once(prefix_scan(F.array_prepend("counts", zero), add))
        )
        .withColumn("slack", max_missing - size + F.element_at(prefix_counts, -1))
        .withColumn(
            "cost",
            F.when(
                F.size(prefix_frequencies) <= MAX_BRANCHES,
                F.aggregate(prefix_frequencies, zero, add),
            ),
        )
        .drop("listed")
    )


def find_candidate_links(
    profiles_df: DataFrame, threshold: Threshold, max_group_size: int
) -> DataFrame:
    """Return candidate links in the format of ``link_within_groups``.

    Expects ``build_token_profiles`` output with an ``id``, a ``weight`` and a non-null ``cost``.
    """
    initial_df = profiles_df.withColumns(
        {"group": F.lit(0).cast("long"), "next": F.lit(0)}
    )
    members_df = materialize(_expand_branches(initial_df))
    finished_dfs = []
    while split_result := _split(members_df, profiles_df, max_group_size):
        unsplit_df, members_df = split_result
        finished_dfs.append(unsplit_df)
    load = F.greatest(F.size("tokens") / _TOKENS_PER_TASK, F.lit(1 / max_group_size))
    grouped_df = (
        union_all([*finished_dfs, members_df])
        .join(profiles_df, "row")
        .select("group", "id", "weight", "size", "tokens", "counts")
        .withColumn("load", F.least(load, F.lit(0.5)))
    )
    return link_within_groups(
        materialize(grouped_df),
        lambda rows: _make_upper_bound_comparison(rows, threshold),
    )


def _split(
    members_df: DataFrame, profiles_df: DataFrame, max_group_size: int
) -> list[DataFrame]:
    """Split oversized groups where doing so more than halves their pair count.

    Returns the members of the unsplit groups and of the new subgroups, or ``[]`` if none is split.
    """
    group, count = F.col("group"), F.col("count")
    large_groups_df, n_large = materialize_for_join(
        members_df.groupBy(group).count().where(count > max_group_size)
    )
    if not n_large:
        return []
    large_members_df = members_df.join(large_groups_df, "group").join(
        profiles_df.select("row", "tokens", "before"), "row"
    )
    exceeds_max_branches = F.bool_or(
        _is_within_prefix(F.col("next") + MAX_BRANCHES)
    ).alias("overflows")
    splittable_df, _ = materialize_for_join(
        large_members_df.groupBy(group)
        .agg(exceeds_max_branches)
        .where("overflows IS NOT TRUE")
    )
    branches_df = materialize(
        _expand_branches(large_members_df.join(splittable_df, "group", "left_semi"))
    )
    n_pairs = count * (count - 1.0)
    remaining_pairs_df = (
        branches_df.groupBy("parent", group)
        .count()
        .groupBy("parent")
        .agg(F.sum(n_pairs))
    )
    reduced_groups_df = (
        remaining_pairs_df.toDF("group", "left")
        .join(large_groups_df, "group")
        .where(2 * F.col("left") < n_pairs)
    )
    split_groups_df, n_split = materialize_for_join(reduced_groups_df.select(group))
    subgroups_df = branches_df.join(
        split_groups_df.toDF("parent"), "parent", "left_semi"
    )
    return (
        [members_df.join(split_groups_df, "group", "left_anti"), subgroups_df]
        if n_split
        else []
    )


def _is_within_prefix(place: Column) -> Column:
    """Check whether a similar set could be missing all tokens in the range ``[next, place)``."""
    return F.get("before", place) - F.get("before", F.col("next")) <= F.col("slack")


def _expand_branches(members_df: DataFrame) -> DataFrame:
    """Explode each member by the tokens it could share next. A null token means none remain."""
    position, start = F.col("place"), F.col("next")
    positions = F.filter(
        F.sequence(start, start + (MAX_BRANCHES - 1)), _is_within_prefix
    )
    return members_df.withColumn("place", F.explode(positions)).select(
        F.col("group").alias("parent"),
        F.xxhash64("group", F.get("tokens", position)).alias("group"),
        "row",
        (position + 1).alias("next"),
        (F.col("slack") - F.get("before", position) + F.get("before", start)).alias(
            "slack"
        ),
    )


def _make_upper_bound_comparison(
    rows: pa.RecordBatch, threshold: Threshold
) -> Comparison:
    """Build a threshold test on the Jaccard upper bound, assuming maximum overlap in each token."""
    (tokens, offsets), (counts, _) = map(
        ragged.from_lists, (rows["tokens"], rows["counts"])
    )
    unique_tokens, token_indices = np.unique(tokens, return_inverse=True)
    count_matrix = np.zeros((len(unique_tokens), len(rows)), np.int32)
    sizes = rows["size"].to_numpy()
    count_matrix[token_indices, ragged.parent_indices(offsets)] = counts

    def may_be_similar(row, candidates):
        token_counts = count_matrix[token_indices[offsets[row] : offsets[row + 1]]]
        max_overlap = np.minimum(token_counts, token_counts[:, row, None]).sum(axis=0)[
            candidates
        ]
        return threshold[1] * max_overlap >= threshold[0] * (
            sizes[row] + sizes[candidates] - max_overlap
        )

    return may_be_similar
