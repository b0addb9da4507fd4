from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from rulebatch.llm import queries
from rulebatch.llm.anchor_tree import AnchorTree, IntegerVectors, minimum_spanning_tree
from rulebatch.llm.hard_negatives import MiningConfig, mine_hard_negatives
from rulebatch.specs import sql_for
from tests.llm.corpora import embeddings, with_clashing_columns
from tests.support import assert_matches_sql, physical_plan, rows


def brute_force_triplets(records, anchor_ids):
    vectors = {
        i: [floor(256 * Fraction(x)) for x in vector] for i, vector, _ in records
    }
    labels = {i: label for i, _, label in records}
    triplets = []
    for anchor in anchor_ids:
        scores = {
            i: sum(map(int.__mul__, vectors[anchor], v)) for i, v in vectors.items()
        }
        ranked = sorted(scores.keys() - {anchor}, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if labels[i] == labels[anchor]][:5]:
            low, high = 50 * scores[positive], 95 * scores[positive]
            in_window = [i for i in ranked if low <= 100 * scores[i] <= high]
            hard_negatives = [i for i in in_window if labels[i] != labels[anchor]]
            for rank, negative in enumerate(hard_negatives[:3], 1):
                output_scores = (
                    scores[i] if scores[i] < 2**63 else None
                    for i in (positive, negative)
                )
                triplets.append((anchor, positive, rank, negative, *output_scores))
    return sorted(triplets)


def make_clustered_vectors(count, spread, width=6):
    rng = np.random.default_rng(1)
    centroids = rng.normal(0, spread, (20, width))
    return rng.normal(centroids[np.arange(count) % 20], spread / 30)


@pytest.mark.parametrize(
    "spread", [0.005, 0.4, 3e5], ids=["many ties", "usual", "beyond doubles"]
)
def test_multi_block_mining_with_skewed_labels_matches_brute_force(
    spread_spark, spread
):
    records = [
        (i, v, i % 3 and i % 7)
        for i, v in enumerate(make_clustered_vectors(400, spread).tolist(), -50)
    ]
    config = MiningConfig(block_components=6 * 45, candidates_per_walk=16)
    result = mine_hard_negatives(
        embeddings(spread_spark, records), F.col("vec_id") % 4 == 0, config
    )
    assert rows(result) == brute_force_triplets(records, range(-48, 350, 4))
    assert "Partial" in physical_plan(result) and "Cartesian" not in physical_plan(
        result
    )


def test_score_window_bounds_are_inclusive(spark):
    # Each row's ID equals its score against the first row.
    records = [(i, [i / 256], int(i in (1, 100))) for i in (1, 49, 50, 95, 96, 100)]
    string_label_df = embeddings(spark, records).withColumn(
        "label", F.col("label").cast("string")
    )
    result = mine_hard_negatives(string_label_df, F.col("vec_id") == 1)
    assert rows(result) == [(1, 100, 1, 95, 100, 95), (1, 100, 2, 50, 100, 50)]


def test_handles_edge_case_and_large_magnitude_vectors(spark):
    rng = np.random.default_rng(2)
    small_vectors = [
        [0.0, 0.0],
        [],
        [-1.0],
        [0.5, 0.5, 2.0],
        *rng.random((12, 2)).tolist(),
    ]
    large_vectors = [
        (scale * (1 + rng.random(2))).tolist() for scale in [1e7, 1e17, 1e40, 8e307] * 5
    ]
    valid_rows = [
        (i, vector, i % 3) for i, vector in enumerate(small_vectors + large_vectors)
    ]
    invalid_rows = [
        (i, v, 0)
        for i, v in enumerate([None, [1.0, None], [nan, 1.0], [-inf, 1.0]], 100)
    ]
    duplicate_and_null_rows = [
        valid_rows[5],
        (3, [0.25], 1),
        (None, [0.7, 0.7], 1),
        (200, [0.7, 0.7], None),
    ]
    input_df = with_clashing_columns(
        embeddings(spark, valid_rows + invalid_rows + duplicate_and_null_rows)
    )
    result = mine_hard_negatives(
        input_df, F.lit(True), MiningConfig(block_components=30)
    )
    assert rows(result) == brute_force_triplets(valid_rows, range(len(valid_rows)))


@pytest.mark.parametrize(
    "table", [[], [(0, [1.0], 0), (1, [0.7], 1)]], ids=["empty", "apart"]
)
def test_returns_no_rows_without_positives(spark, table):
    assert rows(mine_hard_negatives(embeddings(spark, table), F.lit(True))) == []


def test_minimum_spanning_tree_weight_matches_kruskal():
    points = np.random.default_rng(3).integers(-9, 9, (60, 3))
    sq_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    component_ids, mst_weight = np.arange(60), 0
    for a, b in zip(
        *np.unravel_index(sq_distances.argsort(axis=None), sq_distances.shape)
    ):
        if component_ids[a] != component_ids[b]:
            component_ids[component_ids == component_ids[a]], mst_weight = (
                component_ids[b],
                mst_weight + sq_distances[a, b],
            )
    parents = minimum_spanning_tree(IntegerVectors(points))
    assert (
        parents[0] == -1
        and sq_distances[np.arange(1, 60), parents[1:]].sum() == mst_weight
    )


def test_anchor_tree_prunes_most_candidates_without_losing_recall():
    points = np.floor(256 * make_clustered_vectors(3000, 0.125, width=64)).astype(
        np.int64
    )
    anchors = IntegerVectors(points[:400])
    exact_scores = points[:400] @ points.T
    windows = [
        [MiningConfig().window(int(self_score))]
        for self_score in exact_scores.diagonal()
    ]
    tree = AnchorTree(anchors, minimum_spanning_tree(anchors))
    is_scored = np.zeros(exact_scores.shape, bool)
    for anchor, candidates, scores in tree.walk(
        IntegerVectors(points), windows, lambda _: True
    ):
        assert (scores == exact_scores[anchor, candidates]).all()
        is_scored[anchor, candidates] = True
    lower_bounds, upper_bounds = np.array(windows).transpose(2, 0, 1)
    assert (
        is_scored[(exact_scores >= lower_bounds) & (exact_scores <= upper_bounds)].all()
        and is_scored.mean() < 0.15
    )


def test_sample_corpus_matches_sql(spark, large_source):
    result = queries.hard_negative_triples(spark, large_source)
    assert_matches_sql(result, large_source, sql_for("hard_negative_triples"))
