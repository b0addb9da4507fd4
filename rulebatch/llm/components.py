"""Connected components by pairwise similarity within groups of any size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.llm.tasks import map_groups, materialize_for_join
from rulebatch.operators.graph import connected_components
from rulebatch.sources.scratch import materialize

# Takes a row index and candidate row indices within one task, and returns a similarity mask.
Comparison = Callable[[int, np.ndarray], np.ndarray]
# Maps members with ``id`` and ``family`` to ``id`` and ``remoteness``. For two similar members of
# different families, the ``remoteness`` values must sum to at most 1.
CandidateFilter = Callable[[DataFrame], DataFrame]


def with_components(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id reachable through ``edges``, and the ``kept`` flag."""
    a = F.col("a")
    b = F.col("b")
    row_id = F.col(id_column)
    directed_edges = (
        edges.toDF("a", "b").where(a != b).select(F.greatest(a, b), F.least(a, b))
    )
    components = connected_components(directed_edges.toDF("high", "low"))
    component = F.coalesce("low", row_id)
    return df.join(components, row_id == F.col("high"), "left").select(
        *df.columns,
        component.alias("component_id"),
        component.eqNullSafe(row_id).alias("kept")
    )


def link_within_groups(
    members: DataFrame,
    comparison: Callable[[pa.RecordBatch], Comparison],
    screen: CandidateFilter | None = None,
) -> DataFrame:
    """Return ``id``, ``weight`` and ``root`` such that similar members of a group share a root.

    Members with the same root are connected by similarity. Members with no match are omitted.
    ``members`` is a materialized table with ``group``, ``id``, ``weight``, ``load`` and the columns
    that ``comparison`` reads. A higher weight means a member is more likely to match the others.
    ``load`` is the fraction of a task's capacity that the member uses. If a ``searched`` column is
    present, pairs with the flag set on both sides were compared elsewhere and are skipped.

    A group with a total load above 1 is split into slices, and its highest-weight member (the hub)
    is replicated to each. Members connected to the hub need no comparison with each other. Only the
    rest are replicated to the other slices as probe rows, in bounded batches. No similar pair is
    missed, and a large group of near-duplicates takes linear time. If the probe rows need several
    batches, ``screen`` first prunes comparisons that cannot match, which does the same for a large
    group of dissimilar texts. For pruning, members already connected in any group form a partial
    component (``family``) and need no comparison with each other.
    """
    hub = F.min_by("id", F.struct(-F.col("weight"), "id"))
    sizes = members.groupBy("group").agg(
        F.ceil(F.sum("load")).alias("slices"), hub.alias("hub")
    )
    large_groups, n_large_groups = materialize_for_join(
        sizes.where(F.col("slices") > 1)
    )
    is_hub = F.col("id") == F.col("hub")
    sliced = members.join(large_groups, "group", "left").fillna(1, ["slices"])
    local_links = _find_links(
        sliced.withColumn("task", _assign_or_replicate("slices", to_all=is_hub)),
        comparison,
    )
    if not n_large_groups:
        return local_links.drop("group")

    local_links = materialize(local_links)
    links = local_links.drop("group")
    local_roots = local_links.select(
        "group", "id", F.col("root").alias("hub")
    ).distinct()
    candidates = (
        members.join(large_groups, "group")
        .join(
            local_roots.withColumn("travels", F.lit(False)),
            ["group", "id", "hub"],
            "left",
        )
        .fillna(True, ["travels"])
    )
    if "searched" in members.columns:
        candidates = candidates.withColumn(
            "travels", F.col("travels") & ~F.col("searched")
        )
    splits, n_split_groups = _plan_group_splits(candidates)
    multi_batch_groups = splits.where(F.col("parties") > 1)
    if screen and n_split_groups and not multi_batch_groups.isEmpty():
        to_screen = members.join(multi_batch_groups, "group", "left_semi")
        components, _ = materialize_for_join(
            _assign_partial_components(to_screen, links)
        )
        candidates = _prune_candidates(
            candidates,
            multi_batch_groups,
            screen(to_screen.join(components, ["id", "weight"])),
        )
        splits, n_split_groups = _plan_group_splits(candidates)
        links = links.union(links.select("id").distinct().join(components, "id"))
    if not n_split_groups:
        return links

    probe_flags = F.when(F.col("travels"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    cross_slice_tasks = (
        candidates.join(splits, "group")
        .withColumn("visits", F.explode(probe_flags))
        .withColumn("slice", _assign_or_replicate("slices", to_all=F.col("visits")))
        .withColumn("party", _assign_or_replicate("parties", to_all=~F.col("visits")))
        .withColumn("task", F.col("slice") * F.col("parties") + F.col("party"))
    )
    return links.union(_find_links(cross_slice_tasks, comparison).drop("group"))


def _assign_partial_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``id``, ``weight`` and ``family``, the smallest id reachable through known links."""
    distinct_members = members.select("id", "weight").distinct()
    edges = links.select("id", "root")
    component = F.col("component_id").alias("family")
    return with_components(distinct_members, "id", edges).select(
        "id", "weight", component
    )


def _plan_group_splits(candidates: DataFrame) -> tuple[DataFrame, int]:
    probes_by_group = candidates.where("travels").groupBy("group")
    return materialize_for_join(
        probes_by_group.agg(F.ceil(F.sum("load")).alias("parties"))
    )


def _prune_candidates(
    candidates: DataFrame, multi_batch_groups: DataFrame, remoteness: DataFrame
) -> DataFrame:
    """Drop members whose ``remoteness`` rules out any match, and choose the smaller probe set.

    Every similar pair still to be compared has a member that isn't connected to the hub, and also a
    member with ``remoteness`` of at most 0.5, so replicating the smaller of these sets is enough.
    ``remoteness`` is only valid within ``multi_batch_groups``, since a member may match elsewhere.
    """
    scores, _ = materialize_for_join(remoteness)
    scored = (
        candidates.join(scores, "id", "left")
        .join(multi_batch_groups, "group", "left")
        .withColumn(
            "remoteness", F.when(F.col("parties").isNotNull(), F.col("remoteness"))
        )
        .fillna(0.0, ["remoteness"])
    )
    eligible = scored.where(F.col("remoteness") <= 1)
    is_close = F.col("remoteness") <= 0.5
    is_close_set_smaller = (F.count_if(is_close) < F.count_if("travels")).alias(
        "few_are_close"
    )
    strategies, _ = materialize_for_join(
        eligible.groupBy("group").agg(is_close_set_smaller)
    )
    is_probe = F.when(F.col("few_are_close"), is_close).otherwise(F.col("travels"))
    return (
        eligible.join(strategies, "group")
        .withColumn("travels", is_probe)
        .select(*candidates.columns)
    )


def _assign_or_replicate(count_column: str, to_all: Column) -> Column:
    all_buckets = F.sequence(F.lit(0), F.col(count_column) - 1)
    hash_bucket = F.array(F.pmod(F.xxhash64("id"), count_column))
    return F.explode(F.when(to_all, all_buckets).otherwise(hash_bucket))


def _find_links(
    tasks: DataFrame, comparison: Callable[[pa.RecordBatch], Comparison]
) -> DataFrame:
    def get_flags(rows, name):
        return np.array(rows[name]) if name in rows.column_names else None

    def link_groups(batch, groups):
        roots = np.arange(len(batch))
        for group in groups:
            rows = batch[group]
            flags = get_flags(rows, "visits"), get_flags(rows, "searched")
            roots[group] = group.start + _flood_fill(
                len(rows), comparison(rows), *flags
            )
        is_linked = np.bincount(roots)[roots] > 1
        columns = batch["group"], batch["id"], batch["weight"], batch["id"].take(roots)
        return [column.filter(is_linked) for column in columns]

    schema = "group long, id long, weight long, root long"
    return map_groups(
        tasks, ["group", "task"], [F.desc("weight"), "id"], link_groups, schema
    )


def _flood_fill(
    n_rows: int,
    is_similar: Comparison,
    is_probe: np.ndarray | None,
    searched: np.ndarray | None,
) -> np.ndarray:
    """Return the first row index of each row's component. Visited rows aren't compared again.

    If ``is_probe`` is given, only pairs of one probe row and one non-probe row are compared.
    """
    roots = np.arange(n_rows)
    unvisited = np.ones(n_rows, bool)
    for seed in range(n_rows):
        frontier = [seed] if unvisited[seed] else []
        unvisited[seed] = False
        while frontier and unvisited.any():
            row = frontier.pop()
            should_compare = True if is_probe is None else is_probe != is_probe[row]
            if searched is not None and searched[row]:
                should_compare = should_compare & ~searched
            candidates = np.flatnonzero(unvisited & should_compare)
            matches = candidates[is_similar(row, candidates)]
            roots[matches], unvisited[matches] = seed, False
            frontier += matches.tolist()
    return roots
