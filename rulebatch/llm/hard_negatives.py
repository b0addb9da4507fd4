"""Mine hard negatives: rows with a different label that score close to an anchor's positives.

A negative that outscores the positive is often a mislabelled match, and one far below gives no
training signal. Each positive therefore defines a score window, from which the top-k rows are
selected. Each anchor block traverses its spanning tree against each candidate block, scoring only
the candidates that may fall in a window.
"""

from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulebatch.llm.anchor_tree import (
    AnchorTree,
    ScoreWindow,
    IntegerVectors,
    minimum_spanning_tree,
)
from rulebatch.llm.integer_vectors import (
    SCORE_SCHEMA,
    filter_finite_vectors,
    descending_score_order,
    pad_embeddings,
    quantise,
    encode_scores,
    decode_score,
)
from rulebatch.llm.tasks import map_batches, map_groups
from rulebatch.llm.tiles import (
    iter_tiles,
    cross_join_blocks,
    collect_blocks,
    tiles,
    assign_blocks,
)
from rulebatch.sources.scratch import materialize, materialize_with_measure

# Anchors are grouped into blocks by the signs of this many leading elements.
_DIRECTION_SIGN_BITS = 24


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. ``percent`` gives the window bounds as percentages of the positive's score.

    A block holds about ``block_components`` vector elements. Each tree traversal covers
    ``candidates_per_walk`` rows, after which windows that already have k results are narrowed to
    the scores that would improve them. Neither setting affects the result.
    """

    positives: int = 5
    negatives: int = 3
    percent: tuple[int, int] = (50, 95)
    scale: float = 256
    block_components: int = 2**20
    candidates_per_walk: int = 4096

    def window(self, positive_score: int | None) -> ScoreWindow:
        """Return the score range for a positive's negatives, unbounded if there is no positive."""
        if positive_score is None:
            return -inf, inf
        return (
            -(-self.percent[0] * positive_score // 100),
            self.percent[1] * positive_score // 100,
        )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with ``rank`` and scores.

    Elements are quantised to ``floor(scale * x)``, and a score is the exact inner product with the
    anchor. An anchor's positives are the top-scoring other rows with the same ``label``. Their
    negatives are the top-scoring rows with a different label in the window. Ties are broken by the
    smaller id. If fewer rows qualify than requested, all are returned. A positive with a negative
    score has an empty window and produces no rows.

    Rows are ignored if the id, label, embedding or any element is null, or if an element isn't
    finite. Rows are deduplicated by id, keeping the greatest embedding. Shorter vectors are
    zero-padded. A score that overflows 64 bits is returned as null, but is still exact for ranking
    and window bounds. Other columns are dropped, and empty input returns no rows.

    Anchors and candidates are both split into bounded blocks, so a skewed label spans many tasks.
    Each task emits only the top-k rows per window.
    """
    anchor_flag = F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    flagged = embeddings.select("vec_id", "embedding", "label", anchor_flag)
    vectors, max_dim = materialize_with_measure(
        filter_finite_vectors(flagged, "label", "is_anchor"), F.max(F.size("embedding"))
    )
    block_size = max(1, config.block_components // (max_dim or 1))
    candidates = assign_blocks(vectors, block_size, "label", "vec_id")
    anchors = _build_anchor_trees(vectors.where("is_anchor"), block_size, config.scale)

    anchor_blocks, candidate_blocks = (
        df.select("label", "block").distinct() for df in (anchors, candidates)
    )
    same_label_pairs = (
        anchor_blocks.join(candidate_blocks.toDF("label", "other"), "label")
        .drop("label")
        .distinct()
    )
    unbounded = F.from_json(
        F.lit("[{}]"), f"array<struct<vec_id long, {SCORE_SCHEMA}>>"
    )
    queries = anchors.withColumn("positives", unbounded)
    positives = materialize(
        _find_top_k_in_windows(
            queries, candidates, same_label_pairs, config, same_label=True
        )
        .groupBy("anchor_id")
        .agg(F.collect_list(F.struct("vec_id", "score", "wide")))
        .toDF("vec_id", "positives")
    )
    queries = anchors.join(positives, "vec_id", "left")
    block_pairs = cross_join_blocks(anchors, candidates)
    return _find_top_k_in_windows(
        queries, candidates, block_pairs, config, same_label=False
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _build_anchor_trees(anchors: DataFrame, block_size: int, scale: float) -> DataFrame:
    """Group nearby anchors into blocks and add ``parent``, the tree parent's index in the block."""
    direction = F.transform(
        F.slice("embedding", 1, _DIRECTION_SIGN_BITS), lambda x: x > 0
    )
    with_blocks = assign_blocks(anchors, block_size, "label", direction, "vec_id")

    def build_trees(batch, blocks):
        block_vectors = (
            IntegerVectors(quantise(pad_embeddings(batch["embedding"][b]), scale))
            for b in blocks
        )
        return *batch.columns, np.concatenate(
            [minimum_spanning_tree(vectors) for vectors in block_vectors]
        )

    schema = f"{with_blocks.schema.toNullable().toDDL()}, parent int"
    return materialize(
        map_groups(with_blocks, ["block"], ["place"], build_trees, schema)
    )


def _find_top_k_in_windows(
    anchors: DataFrame,
    candidates: DataFrame,
    block_pairs: DataFrame,
    config: MiningConfig,
    same_label: bool,
) -> DataFrame:
    k = config.positives if same_label else config.negatives

    def search_tiles(batches):
        for left, right in iter_tiles(batches):
            sorted_blocks = left.sort_by("place"), right.sort_by("vec_id")
            if matches := _search(*sorted_blocks, config, same_label, k):
                *metadata, scores = zip(*matches)
                yield *metadata, *encode_scores(scores)

    columns = ("vec_id", "label", "embedding")
    trees = collect_blocks(anchors, *columns, "place", "parent", "positives")
    schema = f"anchor_id long, positive_id long, positive_score long, vec_id long, {SCORE_SCHEMA}"
    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        *descending_score_order(), "vec_id"
    )
    matches = map_batches(
        tiles(trees, collect_blocks(candidates, *columns), block_pairs),
        search_tiles,
        schema,
    )
    return matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _search(
    anchors: pa.RecordBatch,
    candidates: pa.RecordBatch,
    config: MiningConfig,
    same_label: bool,
    k: int,
) -> list[tuple]:
    """Return the top ``k`` candidates per window of an anchor tree. Candidates must be sorted by id."""
    embeddings = pa.concat_arrays([anchors["embedding"], candidates["embedding"]])
    anchor_vectors, candidate_vectors = np.split(
        quantise(pad_embeddings(embeddings), config.scale), [len(anchors)]
    )
    anchor_labels, candidate_labels = (
        pc.index_in(rows["label"], candidates["label"]).fill_null(-1).to_numpy()
        for rows in (anchors, candidates)
    )
    positives = [
        anchor_positives or [] for anchor_positives in anchors["positives"].to_pylist()
    ]
    windows = [
        [config.window(decode_score(p["score"], p["wide"])) for p in anchor_positives]
        for anchor_positives in positives
    ]
    tree = AnchorTree(IntegerVectors(anchor_vectors), anchors["parent"].to_numpy())
    anchor_ids = anchors["vec_id"].to_pylist()
    candidate_ids = candidates["vec_id"].to_numpy()
    top_k_by_anchor = [[[] for _ in anchor_positives] for anchor_positives in positives]

    for start in range(0, len(candidate_ids), config.candidates_per_walk):
        chunk = slice(start, start + config.candidates_per_walk)

        def is_eligible(anchor):
            label_matches = candidate_labels[chunk] == anchor_labels[anchor]
            return (
                label_matches & (candidate_ids[chunk] != anchor_ids[anchor])
                if same_label
                else ~label_matches
            )

        for anchor, rows, scores in tree.walk(
            IntegerVectors(candidate_vectors[chunk]), windows, is_eligible
        ):
            for window_index, (low, high) in enumerate(windows[anchor]):
                in_window, top_k = (scores >= low) & (scores <= high), top_k_by_anchor[
                    anchor
                ][window_index]
                top_k[:] = sorted(
                    top_k
                    + _select_top_k(
                        scores[in_window], candidate_ids[start + rows[in_window]], k
                    )
                )[:k]
                if len(top_k) == k:
                    # Later candidates have higher ids and lose ties, so they need a higher score.
                    windows[anchor][window_index] = 1 - top_k[-1][0], high
    return [
        (anchor_id, positive["vec_id"], positive["score"], vec_id, -negated_score)
        for anchor_id, anchor_positives, top_k_by_window in zip(
            anchor_ids, positives, top_k_by_anchor
        )
        for positive, top_k in zip(anchor_positives, top_k_by_window)
        for negated_score, vec_id in top_k
    ]


def _select_top_k(scores: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    """Return ``(-score, id)`` pairs for the ``k`` highest scores."""
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return list(zip((-scores[top_indices]).tolist(), ids[top_indices].tolist()))
