import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rulebatch.operators import bloom, graph, overlap
from rulebatch.operators.checks import check_constraints, max_widths, not_null
from rulebatch.operators.graph import connected_components
from rulebatch.operators.joins import (
    HotKeys,
    join_sparse,
    lookup,
    semi_join,
    prefilter_by_keys,
)
from rulebatch.operators.keyed import update_by_key, upsert
from rulebatch.operators.ordered import OrderedGroups, add_sequential_id
from rulebatch.operators.similarity import find_similar_pairs
from tests.brute_force import components, edit_distance
from tests.support import (
    collect_by_key,
    create_df,
    physical_plan,
    rows,
    count_shuffled_rows,
)


def largest_task_share(df) -> float:
    partition_sizes = Counter(rows(df.select(F.spark_partition_id()))).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_and_limits_skew(spread_spark, how):
    keys = [*[1] * 900, *[None] * 900, *range(100)]
    fact_df = create_df(spread_spark, "id bigint, key bigint", enumerate(keys))
    dim_df = create_df(
        spread_spark, "key int, name string", [(k, str(k)) for k in range(50)]
    )
    joined_df = lookup(fact_df, dim_df, ["key"], how, spread_by="id")
    assert rows(joined_df) == rows(fact_df.join(dim_df, "key", how))
    assert largest_task_share(joined_df) < 0.45


def test_salt_count_is_proportional_to_key_frequency(spread_spark):
    keys = [*[1] * 2000, *[2] * 500, *[3] * 30, *range(10, 1480)]
    hot_keys = HotKeys.of(
        create_df(spread_spark, "id bigint, key bigint", enumerate(keys)), ["key"]
    )
    replicated_df = hot_keys.repeat(
        create_df(spread_spark, "key bigint", [[1], [2], [3], [10]])
    )
    assert collect_by_key(replicated_df.groupBy("key").count(), "key", "count") == {
        1: 16,
        2: 4,
        3: 1,
        10: 1,
    }


def test_lookup_on_small_tables_is_not_salted(spark):
    df = create_df(spark, "id bigint, key bigint", enumerate([1] * 5000))
    assert "_salt" not in physical_plan(
        lookup(df, df.select("key"), ["key"], spread_by="id")
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_ordered_groups_match_window_functions(spread_spark, keys):
    rng = random.Random(1)
    # The skewed groups span several slices, some of which contain only null values.
    data = [
        (i, rng.choice([None, 5, 5, 5, i % 9]), i if i % 170 < 4 else None)
        for i in range(600)
    ]
    df = create_df(spread_spark, "id int, key int, value int", data)
    value = F.col("value")
    predicate = (F.col("id") % 7 != 0) & ~F.col("id").between(200, 420)
    actual = (
        OrderedGroups.of(df, keys, [F.desc("id")])
        .totals(size=F.lit(1))
        .where(predicate)
        .running_sums(place=F.lit(1), so_far=value)
        .previous(before=value)
        .following(after=value)
    )
    window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    expected = (
        df.withColumn("size", F.count("*").over(Window.partitionBy(*keys)))
        .where(predicate)
        .withColumn("place", F.row_number().over(window))
        .withColumn("so_far", F.coalesce(F.sum(value).over(window), F.lit(0)))
        .withColumn("before", F.last(value, True).over(window.rowsBetween(-1000, -1)))
        .withColumn("after", F.first(value, True).over(window.rowsBetween(1, 1000)))
    )
    assert rows(actual.rows()) == rows(expected)


def test_update_by_key_sets_nulls_and_inserts_no_rows(spark):
    target_df = create_df(
        spark, "key int, value int, other int", [(1, 10, 0), (2, 20, 0)]
    )
    updates_df = create_df(spark, "key int, value int", [(1, None), (3, 30)])
    assert rows(update_by_key(target_df, updates_df, ["key"])) == [
        (1, None, 0),
        (2, 20, 0),
    ]


def test_upsert_matches_null_keys(spark):
    target_df = create_df(spark, "key int, value int", [(None, 1), (1, 1)])
    updates_df = create_df(spark, "key int, value int", [(None, 2), (2, 2)])
    assert rows(upsert(target_df, updates_df, ["key"])) == [(None, 2), (1, 1), (2, 2)]


def test_check_constraints_counts_violations_per_rule(spark):
    data = [(1, "ñññ"), (1, None), (None, "four"), (None, "")]
    df = create_df(spark, "key int, name string", data)
    audit = check_constraints(df, not_null(["key"]) | max_widths({"name": 3}), ["key"])
    assert rows(audit) == [
        ("key_missing", 4, 2),
        ("key_repeated", 4, 1),
        ("name_too_long", 4, 1),
    ]


def test_connected_components_on_path_star_and_random_graphs(spread_spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(100), range(1, 101)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2100, leaf) for leaf in range(2000, 2200) if leaf != 2100),
        *(rng.sample(range(3000, 3300), 2) for _ in range(160)),
    ]
    edges_df = create_df(
        spread_spark, "high bigint, low bigint", [(max(e), min(e)) for e in edges]
    )
    expected = {
        node: min_node
        for node, min_node in components(edges).items()
        if node != min_node
    }
    assert collect_by_key(connected_components(edges_df), "high", "low") == expected


@pytest.mark.parametrize("max_distance", [1, 2])
def test_similar_pairs_match_brute_force_when_every_cell_is_split(spark, max_distance):
    rng = random.Random(3)

    def apply_random_edits(word):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            inserted = rng.choice(["", "a", "b", "\U00020b9f"])
            delete_count = rng.randrange(2)
            word = word[:pos] + inserted + word[pos + delete_count :]
        return word

    base_texts = ["", "ab", "abba", "aaaaaaa", "abaabbaabab", "maria de la vega"]
    texts = [(i, i % 2, apply_random_edits(rng.choice(base_texts))) for i in range(300)]
    expected = [
        (id_a, id_b, block_a, distance)
        for (id_a, block_a, text_a), (id_b, block_b, text_b) in combinations(texts, 2)
        if block_a == block_b
        and (distance := edit_distance(text_a, text_b)) <= max_distance
    ]
    df = create_df(spark, "id bigint, block int, text string", texts)
    assert rows(find_similar_pairs(df, max_distance, max_cell_pairs=1)) == expected


@pytest.mark.parametrize(
    "sizes",
    [[238, 180, 30, 12, 9, *[3] * 15, *[2] * 25, 1, 1], [*[80] * 20, *[2] * 200]],
    ids=["held by nearly all", "twenty held by a third"],
)
def test_find_best_partners_with_frequent_items(spark, monkeypatch, sizes):
    monkeypatch.setattr(overlap, "CLASSES_PER_BLOCK", 12)
    monkeypatch.setattr(overlap, "MAX_LISTED_ITEMS", 9)
    rng = random.Random(4)
    data = [
        (m, item)
        for item, size in enumerate(sizes)
        for m in rng.sample(range(240), size)
    ]
    items = defaultdict(set)
    for member, item in data:
        items[member].add(item)
    expected = {}
    for member in items:
        n_shared, partner = max(
            (len(items[member] & items[m]), -m) for m in items if m != member
        )
        if n_shared:
            expected[member] = (-partner, n_shared)
    df = create_df(spark, "member int, item int", data)
    with patch.object(overlap, "_compare", wraps=overlap._compare) as compare_spy:
        actual = overlap.find_best_partners(df, max_rare_holders=3)
    assert collect_by_key(actual, "member", "partner", "shared") == expected
    candidate_pairs, classes, blocks = compare_spy.call_args.args
    assert max(len(members) for (members,) in rows(blocks.select("others.member"))) < 30
    assert max(len(class_items) for (class_items,) in rows(classes, "items")) <= 9
    assert candidate_pairs.count() < classes.count() * blocks.count()


def test_sequential_ids_span_slices_without_reshuffling_rows(spread_spark):
    numbered_df = add_sequential_id(spread_spark.range(500), "number", [F.desc("id")])
    assert rows(numbered_df) == [(i, 500 - i) for i in range(500)]
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput.*", physical_plan(numbered_df), re.MULTILINE
    )
    assert exchanges and not any("id#" in exchange for exchange in exchanges)


def test_running_sums_are_returned_in_order(spread_spark):
    summed = OrderedGroups.of(spread_spark.range(500), [], [F.desc("id")]).running_sums(
        n=F.lit(1)
    )
    assert [row.n for row in summed.rows_in_order().collect()] == list(range(1, 501))


def test_batch_too_large_to_broadcast_still_prefilters_before_shuffle(spread_spark):
    df = spread_spark.range(60_000).selectExpr(
        "nullif(id, 7) AS a", "string(id % 2) AS b", "id"
    )
    # The batch's join keys have a different type and include duplicates and a null.
    batch = spread_spark.range(12_000).selectExpr(
        "int(nullif(id % 6000 * 10, 0)) AS a", "'0' AS b"
    )
    candidates_df = prefilter_by_keys(df, batch, ["a", "b"])
    expected = [(i,) for i in range(10, 60_000, 10)]
    candidates = rows(candidates_df, "id")
    assert (
        set(candidates) >= set(expected)
        and len(candidates) < len(expected) + 54_000 // 100
    )
    assert re.search(
        r"BroadcastHashJoin LeftSemi.*\n +:- Project", physical_plan(candidates_df)
    )
    assert rows(semi_join(df, batch, ["a", "b"], spread_by="id"), "id") == expected
    assert rows(prefilter_by_keys(df, batch.where("a < 0"), ["a", "b"])) == []


def test_bloom_filter_is_skipped_when_keys_would_saturate_it(spark, monkeypatch):
    df = spark.range(50_000)
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", bloom.PAGE_BYTES)
    assert bloom.apply_bloom_filter(df, df, ["id"]) is df


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    ("filter_bytes", "moved"), [(2**20, range(100, 150)), (1, [4999, 5000])]
)
def test_sparse_join_shuffles_only_candidates(
    spread_spark, monkeypatch, how, filter_bytes, moved
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    left_df = spread_spark.range(5000).selectExpr(
        "string(id) AS body", "nullif(id, 1) AS key"
    )
    right_df = spread_spark.range(0, 6000, 50).selectExpr(
        "array(id) extra", "nullif(id, 5500) key"
    )
    joined_df = join_sparse(left_df, right_df, ["key"], how)
    assert rows(joined_df) == rows(left_df.join(right_df, "key", how))
    assert count_shuffled_rows(joined_df, "body") in moved


def test_large_star_graph_edges_are_salted(spread_spark):
    star_df = spread_spark.range(1, 3000).selectExpr("id AS high", "id DIV 3000 AS low")
    with patch.object(graph, "lookup", wraps=lookup) as lookup_spy:
        graph._contracted(star_df)
    (hub_join_call,) = (
        call for call in lookup_spy.call_args_list if call.args[0] is star_df
    )
    assert largest_task_share(lookup(*hub_join_call.args, **hub_join_call.kwargs)) < 0.5
