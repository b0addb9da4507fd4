"""Partition large groups of vectors into blocks by direction and find candidate block pairs.

Each vector is assigned to the cell of its nearest pivot. By the triangle inequality for angles, two
cells contain no similar pair if the angle between their pivots exceeds the sum of both radii and
the threshold angle. Pivots are sampled, which affects performance but never the result.
"""

from math import acos, pi, radians

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebatch.llm.integer_vectors import pad_embeddings
from rulebatch.llm.tasks import map_batches, map_groups
from rulebatch.llm.tiles import iter_tiles, collect_blocks, tiles
from rulebatch.operators.keyed import top_n_per_key
from rulebatch.operators.ordered import add_sequential_id
from rulebatch.sources.scratch import materialize

PIVOTS_PER_BLOCK, MAX_PIVOTS = 16, 4096
# Vectors further than this from every pivot go to an outlier cell, to keep the other radii small.
_MAX_RADIUS, _OUTSKIRTS = radians(35), -1
_ANGLE_TOLERANCE = 1e-5
_ROWS_PER_BATCH = 512


def partition_by_direction(
    vectors: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the ``block`` of each ``node``, and the pairs of distinct blocks that may match.

    ``vectors`` also has ``embedding``, a numeric ``group``, and that group's row ``count`` and
    number of ``blocks``. Blocks are evenly sized, so unclustered data needs no extra blocks.
    """
    node_hash = F.xxhash64("node")
    n_blocks = F.col("blocks")
    pivot_candidates = vectors.where(
        (F.pmod(node_hash, "count") < PIVOTS_PER_BLOCK * n_blocks)
        | (F.col("node") == F.col("group"))
    )
    sample = top_n_per_key(pivot_candidates, "group", MAX_PIVOTS, node_hash)
    schema = "block long, cell int, embedding array<double>"
    pivots = collect_blocks(
        materialize(
            map_groups(sample, ["group"], ["node"], _order_pivots_by_proximity, schema)
        ),
        "*",
    )

    def assign_cells(batches):
        for rows, cells in iter_tiles(batches):
            unit_vectors = _l2_normalize(rows["embedding"])
            centres = _l2_normalize(cells["embedding"])
            for start in range(0, len(rows), _ROWS_PER_BATCH):
                cosines = unit_vectors[start : start + _ROWS_PER_BATCH] @ centres.T
                angles = np.arccos(cosines.max(axis=1).clip(-1, 1))
                nearest = cells["cell"].to_numpy()[cosines.argmax(axis=1)]
                metadata = (
                    rows.slice(start, _ROWS_PER_BATCH).drop_columns("embedding").columns
                )
                yield *metadata, np.where(
                    angles <= _MAX_RADIUS, nearest, _OUTSKIRTS
                ), angles

    bucketed = vectors.withColumn(
        "block", F.struct("group", F.pmod(node_hash, n_blocks))
    )
    bucketed = bucketed.withColumn("size", F.ceil(F.col("count") / n_blocks))
    hash_blocks = collect_blocks(bucketed, "group", "node", "size", "embedding")
    pivot_tiles = tiles(
        hash_blocks, pivots, bucketed.select("block", "group").distinct()
    )
    schema = "group long, node long, size long, cell int, angle double"
    with_cells = materialize(map_batches(pivot_tiles, assign_cells, schema))
    block_number = F.call_function("div", F.col("place") - 1, F.col("size"))
    assignments = add_sequential_id(with_cells, "place", ["cell", "node"], ["group"])
    assignments = materialize(assignments.withColumn("number", block_number))
    pairs = materialize(
        _find_candidate_block_pairs(
            assignments, pivots, acos(threshold) + _ANGLE_TOLERANCE
        )
    )
    return assignments.select("node", F.struct("group", "number").alias("block")), pairs


def _find_candidate_block_pairs(
    assignments: DataFrame, pivots: DataFrame, max_angle: float
) -> DataFrame:
    def compare_cells(batches):
        for cells, centres in iter_tiles(batches):
            cell_ids, group = cells["cell"].to_numpy(), cells["block"][0].as_py()
            unit_vectors = _l2_normalize(centres.sort_by("cell")["embedding"])[cell_ids]
            radii = np.where(cell_ids == _OUTSKIRTS, pi, cells["radius"])
            block_ranges = np.column_stack([cells["first"], cells["last"]])
            for block_range, unit_vector, radius in zip(
                block_ranges.tolist(), unit_vectors, radii
            ):
                is_near = (
                    np.arccos((unit_vectors @ unit_vector).clip(-1, 1))
                    <= radius + radii + max_angle
                )
                nearby_ranges = np.unique(block_ranges[is_near], axis=0)
                yield *(
                    [value] * len(nearby_ranges) for value in (group, *block_range)
                ), *nearby_ranges.T

    extents = assignments.groupBy("group", "cell").agg(
        F.max("angle"), F.min("number"), F.max("number")
    )
    cells = materialize(extents.toDF("block", "cell", "radius", "first", "last"))
    cell_tiles = tiles(
        collect_blocks(cells, "*"), pivots, cells.select("block", "block").distinct()
    )
    range_pairs = map_batches(
        cell_tiles, compare_cells, "group long, a long, b long, c long, d long"
    ).distinct()
    return (
        range_pairs.withColumn("i", F.explode(F.sequence("a", "b")))
        .repartition("group", "i")
        .withColumn("j", F.explode(F.sequence("c", "d")))
        .where("i < j")
        .dropDuplicates(["group", "i", "j"])
        .select(
            *(
                F.struct("group", F.col(side).alias("number")).alias(side)
                for side in "ij"
            )
        )
    )


def _order_pivots_by_proximity(batch: pa.RecordBatch, groups: list[slice]) -> list:
    """Number each group's pivots in greedy nearest-neighbour order."""
    cells = np.zeros(len(batch), np.int32)
    centres = []
    for group in groups:
        unit_vectors = _l2_normalize(batch["embedding"][group])
        current = 0
        unvisited = np.arange(len(unit_vectors)) > 0
        for cell in range(1, len(unit_vectors)):
            current = np.where(
                unvisited, unit_vectors @ unit_vectors[current], -2
            ).argmax()
            cells[group.start + current], unvisited[current] = cell, False
        centres += list(unit_vectors)
    return [batch["group"], cells, centres]


def _l2_normalize(embeddings: pa.ListArray) -> np.ndarray:
    vectors = pad_embeddings(embeddings)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
