"""Exact top-1 set overlap: for each member, find the other member who shares the most items.

A self-join on item is quadratic as soon as one item belongs to nearly every member. So only rare
items generate candidate pairs, and common items are just added to those pairs' overlap counts.

That leaves partners who share only common items. Members with the same common items form an
equivalence class, and classes are partitioned into blocks. A class is compared with a block only if
the block contains enough of its items to match the best partner so far, and each comparison emits
only its top two candidates. No task ever receives all the members that have a common item.

The few heavy members, whose common items don't fit in one array, belong to no class. Their overlap
with each other member is counted item by item, across as many tasks as needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebatch.operators.joins import lookup, shuffle_partitions
from rulebatch.operators.keyed import top_n_per_key
from rulebatch.sources.scratch import materialize, materialize_with_measure

MAX_RARE_ITEM_MEMBERS = 64
CLASSES_PER_BLOCK = 256
MAX_LISTED_ITEMS = 4096


def find_best_partners(
    df: DataFrame, max_rare_holders: int = MAX_RARE_ITEM_MEMBERS
) -> DataFrame:
    """Return each ``member`` with its best ``partner`` and their ``shared`` item count.

    Expects distinct ``member``, ``item`` rows. Ties go to the lowest partner, and members with no
    shared items are omitted.
    """
    item_counts = df.groupBy("item").count().where(F.col("count") > 1)
    is_common = F.col("count") > max_rare_holders
    item_index, common_item_count = materialize_with_measure(
        item_counts.withColumn("number", F.monotonically_increasing_id()),
        F.count_if(is_common),
    )
    member_items = materialize(
        lookup(df, item_index, ["item"], spread_by="member").drop("item")
    )
    rare_df = member_items.where(~is_common).select("member", "number")
    pairs = (
        rare_df.join(rare_df.withColumnRenamed("member", "partner"), "number")
        .where(F.col("member") != F.col("partner"))
        .groupBy("member", "partner")
        .agg(F.count("*").alias("shared"))
    )
    if not common_item_count:
        return _top_partner_per_member(pairs)
    # Use each member's most frequent item as its blocking key.
    blocking_key = F.max_by("number", F.struct("count", "number")).alias("anchor")
    items = F.sort_array(F.collect_list("number")).alias("items")
    light_df, pairs = _split_off_heavy_members(member_items.where(is_common), pairs)
    item_sets = materialize(light_df.groupBy("member").agg(items, blocking_key))
    best_pairs = materialize(
        _top_partner_per_member(
            _add_common_item_counts(materialize(pairs), item_sets.drop("anchor"))
        )
    )
    return _top_partner_per_member(
        best_pairs.unionByName(_match_by_common_items(item_sets, best_pairs))
    )


def _split_off_heavy_members(
    common_df: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of non-heavy members, and ``pairs`` with heavy members' overlaps added."""
    item_counts = (
        common_df.groupBy("member").count().where(F.col("count") > MAX_LISTED_ITEMS)
    )
    heavy_members, num_heavy = materialize_with_measure(
        item_counts.select("member"), F.count("*")
    )
    if not num_heavy:
        return common_df, pairs
    heavy_df, light_df = (
        lookup(common_df, heavy_members, ["member"], how, spread_by="number")
        for how in ("left_semi", "left_anti")
    )
    partner_items = heavy_df.select(F.col("member").alias("partner"), "number")
    overlaps = materialize(
        lookup(common_df, partner_items, ["number"], spread_by="member")
        .where(F.col("member") != F.col("partner"))
        .groupBy("member", "partner")
        .agg(F.count("*").alias("shared"))
    )
    symmetric_overlaps = overlaps.union(
        overlaps.select("partner", "member", "shared")
    ).distinct()
    by_pair = pairs.union(symmetric_overlaps).groupBy("member", "partner")
    return light_df, by_pair.agg(F.sum("shared").alias("shared"))


def _add_common_item_counts(pairs: DataFrame, item_sets: DataFrame) -> DataFrame:
    with_items = lookup(pairs, item_sets, ["member"], "left", spread_by="partner")
    partners = item_sets.toDF("partner", "their_items")
    joined = lookup(
        with_items, partners, ["partner"], "left", spread_by="member", keys_from=pairs
    )
    common_overlap = F.coalesce(
        F.array_size(F.array_intersect("items", "their_items")), F.lit(0)
    )
    return joined.select(
        "member", "partner", (F.col("shared") + common_overlap).alias("shared")
    )


def _match_by_common_items(item_sets: DataFrame, best_pairs: DataFrame) -> DataFrame:
    """Find the best partners by common items alone, where they could tie or beat ``best_pairs``."""
    # Keep two representatives per class, since one of them may be a self-match.
    classes = top_n_per_key(item_sets, "items", 2, "member").drop("place")
    sizes = classes.groupBy("anchor").agg(
        F.ceil(F.count("*") / CLASSES_PER_BLOCK).alias("blocks")
    )
    block_id = F.struct("anchor", F.pmod(F.hash("items"), "blocks").alias("number"))
    blocks = materialize(
        lookup(classes, sizes, ["anchor"], spread_by="member", keys_from=item_sets)
        .groupBy(block_id.alias("block"))
        .agg(F.collect_list(F.struct("member", "items")).alias("others"))
    )
    candidate_classes = materialize(
        item_sets.join(best_pairs, "member", "left")
        .groupBy("items")
        .agg(
            F.min(F.coalesce("shared", F.lit(1))).alias("needed"),
            F.min("member").alias("class"),
        )
        .where(F.col("needed") <= F.size("items"))
    )
    top_partners = _compare(
        _prune_blocks(candidate_classes, blocks), candidate_classes, blocks
    )
    matches = lookup(item_sets, top_partners, ["items"], spread_by="member")
    return matches.where(F.col("member") != F.col("partner")).select(
        "member", "partner", "shared"
    )


def _prune_blocks(classes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the (class, block) pairs that could reach the required overlap.

    A member's overlap with a class is bounded by its block's overlap and by its own item count.
    """
    block_items = blocks.select(
        "block",
        F.array_max(F.transform("others.items", lambda items: F.size(items))).alias(
            "largest"
        ),
        F.explode(F.array_distinct(F.flatten("others.items"))).alias("number"),
    )
    class_items = classes.select("class", "needed", F.explode("items").alias("number"))
    return materialize(
        lookup(class_items, block_items, ["number"], spread_by="class")
        .where(F.col("largest") >= F.col("needed"))
        .groupBy("class", "needed", "block")
        .count()
        .where(F.col("count") >= F.col("needed"))
        .select("class", "block")
    )


def _compare(meetings: DataFrame, classes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the top two partners per class, given the (class, block) pairs in ``meetings``."""

    def score_candidate(candidate):
        overlap = F.size(F.array_intersect("items", candidate["items"])).cast("bigint")
        return F.struct((-overlap).alias("order"), candidate.member.alias("partner"))

    top_two = F.slice(F.sort_array(F.transform("others", score_candidate)), 1, 2)
    # Each row triggers a whole block of comparisons, so keep parallelism high despite the small input.
    candidates = meetings.join(classes, "class").repartition(
        shuffle_partitions(meetings), "class"
    )
    scored = (
        lookup(candidates, blocks, ["block"], spread_by="class", keys_from=meetings)
        .select("items", F.inline(top_two))
        .where(F.col("order") < 0)
    )
    top_partners = top_n_per_key(scored, "items", 2, "order", "partner")
    return top_partners.select("items", "partner", (-F.col("order")).alias("shared"))


def _top_partner_per_member(pairs: DataFrame) -> DataFrame:
    return top_n_per_key(pairs, "member", 1, F.desc("shared"), "partner").drop("place")
