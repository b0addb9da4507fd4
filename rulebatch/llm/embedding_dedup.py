"""Near-duplicate detection by exact cosine similarity, prefiltered with tiled int8 products."""

from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebatch.llm.components import with_components
from rulebatch.llm.directions import partition_by_direction
from rulebatch.llm.expressions import fingerprint
from rulebatch.llm.tasks import map_batches, spread
from rulebatch.llm.tiles import collect_blocks, tiles
from rulebatch.operators.joins import lookup
from rulebatch.sources.scratch import materialize, materialize_with_measure

# Allows for rounding error in the prefilter, which runs in single precision.
_ROUNDING_TOLERANCE = 1e-5
# Vector elements gathered per batch when recomputing pairs in double precision.
_RECOMPUTE_BATCH_SIZE = 2**18


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    block_components: int = 2**21,
    tile_rows: int = 1024,
) -> DataFrame:
    """Link exactly the vectors whose double-precision cosine similarity is at least ``threshold``.

    If ``within`` is set, only rows with equal values in that column are compared. For each row,
    returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest reachable id) and ``kept`` (whether that is the row's own id).

    A row has no links if its id, ``within`` value, embedding or any element is null, if an element
    isn't finite, or if all are zero. A row with a null id gets a null ``component_id`` and is kept.
    Vectors of different lengths never link. Duplicate rows link with each other, and rows with the
    same id share a component. Other columns are dropped, and empty input returns no rows.

    Identical vectors are deduplicated first. The distinct vectors are partitioned by direction into
    blocks of about ``block_components`` elements. Two blocks are compared unless their angles rule
    out a link. Each task works tile by tile and returns counts and a spanning forest, never the
    pairs. For unclustered data, the cost is still quadratic in the number of vectors.
    """
    vector = F.col("embedding")
    label = F.col(within) if within else F.lit(0)
    is_valid = (
        F.col("vec_id").isNotNull()
        & label.isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < float("inf"))
        & F.exists(vector, lambda x: x != 0)
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        vector,
        F.when(is_valid, fingerprint(label, vector)).alias("content"),
        F.struct(label.alias("label"), F.size(vector).alias("size")).alias("group"),
    )
    distinct_df = materialize(
        rows.where(F.col("content").isNotNull())
        .groupBy("group", "content")
        .agg(F.min("vec_id"), F.count("*"), F.first(vector))
        .toDF("group", "content", "head", "copies", "embedding")
        .withColumn("node", F.monotonically_increasing_id())
    )
    block_pairs = _build_block_pairs(distinct_df, block_components, threshold)
    matches = materialize(_compare(block_pairs, threshold, tile_rows))
    neighbour_counts = matches.groupBy("node").agg(
        F.sum("neighbours").alias("neighbours")
    )
    n_links = F.col("copies") - 1 + F.coalesce("neighbours", F.lit(0))
    totals = distinct_df.join(neighbour_counts, "node", "left").select(
        "content", "head", n_links.alias("n")
    )
    link_counts = materialize(
        lookup(
            rows.select("vec_id", "content"),
            totals,
            ["content"],
            "left",
            spread_by="vec_id",
        ).select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), "head")
    )
    edges = matches.select("head", "root").union(link_counts.select("vec_id", "head"))
    return with_components(link_counts.drop("head"), "vec_id", edges)


def _build_block_pairs(
    distinct_df: DataFrame, block_components: int, threshold: float
) -> DataFrame:
    """Return candidate ``left``/``right`` block pairs, plus each block with a null ``right``."""
    n_blocks = F.ceil(F.count("*") * F.col("group.size") / block_components)
    aggregates = (
        F.min("node").alias("first"),
        F.count("*").alias("count"),
        n_blocks.alias("blocks"),
    )
    sizes, max_blocks = materialize_with_measure(
        distinct_df.groupBy("group").agg(*aggregates), F.max("blocks")
    )
    with_sizes = lookup(distinct_df, sizes, ["group"], spread_by="node").withColumn(
        "group", F.col("first")
    )
    columns = ("node", "head", "copies", "embedding")
    is_small = F.col("blocks") == 1

    def to_self_pairs(blocks: DataFrame) -> DataFrame:
        null_block = F.lit(None).cast(blocks.schema["rows"].dataType)
        return blocks.select("rows", null_block).toDF("left", "right")

    small_groups = with_sizes.where(is_small).withColumn("block", F.col("group"))
    small_pairs = to_self_pairs(collect_blocks(spread(small_groups, "block"), *columns))
    if (max_blocks or 1) == 1:
        return small_pairs
    assignments, pairs = partition_by_direction(with_sizes.where(~is_small), threshold)
    split_blocks = collect_blocks(
        spread(distinct_df.join(assignments, "node"), "block"), *columns
    )
    return small_pairs.union(to_self_pairs(split_blocks)).union(
        tiles(split_blocks, split_blocks, pairs).select("left", "right")
    )


def _compare(block_pairs: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    def compare_blocks(batches):
        for batch in batches:
            for left, right in zip(*batch.columns):
                yield _link_similar_vectors(
                    left.values, right.values, threshold, tile_rows
                )

    schema = "node long, neighbours long, head long, root long"
    return map_batches(block_pairs.select("left", "right"), compare_blocks, schema)


@dataclass(frozen=True)
class Quantised:
    """Full-precision vectors and their int8 quantisation.

    ``scales * codes`` approximates the unit vectors, with residual norms in ``errors``.
    """

    nodes: np.ndarray
    heads: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> "Quantised":
        *metadata, vectors = rows.flatten()
        vectors = vectors.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
        # Scaling by a power of two preserves cosines and keeps squared values in range.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(
            *(column.to_numpy() for column in metadata), vectors, codes, scales, errors
        )

    def upper_bounds(self, rows: slice, other_rows: slice) -> np.ndarray:
        """Return an upper bound on the cosine similarity of each pair in a tile.

        For unit vectors a and b with residuals r and s, a.b = (a - r).(b - s) + r.b + a.s - r.s.
        By the Cauchy-Schwarz inequality the last three terms are at most |r| + |s| + |r| |s|.
        """
        # BLAS has no integer matmul, but floats represent these sums exactly below 2^24 or 2^53.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        bounds = dtype(self.codes[rows]) @ dtype(self.codes[other_rows]).T
        bounds *= dtype(self.scales[rows, None])
        bounds *= dtype(self.scales[other_rows])
        bounds += np.outer(
            dtype(1 + self.errors[rows]), dtype(1 + self.errors[other_rows])
        )
        bounds += _ROUNDING_TOLERANCE - 1
        return bounds

    def cosines(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute the double-precision cosine similarity of each row pair ``(a[i], b[i])``."""
        cosines = np.empty(len(a))
        step = max(1, _RECOMPUTE_BATCH_SIZE // self.vectors.shape[1])
        for chunk in _slices(0, len(a), step):
            x = self.vectors[a[chunk]]
            y = self.vectors[b[chunk]]
            cosines[chunk] = np.vecdot(x, y) / np.sqrt(
                np.vecdot(x, x) * np.vecdot(y, y)
            )
        return cosines


def _link_similar_vectors(
    left: pa.StructArray, right: pa.StructArray | None, threshold: float, tile_rows: int
) -> list[np.ndarray]:
    """Return each linked vector's node, neighbour row count, id and local component's root id."""
    quantised = Quantised.of(left if right is None else pa.concat_arrays([left, right]))
    n_rows = len(quantised.nodes)
    left_slices = _slices(0, len(left), tile_rows)
    cross_tiles = product(left_slices, _slices(len(left), n_rows, tile_rows))
    neighbour_counts, roots = np.zeros(n_rows, np.int64), np.arange(n_rows)
    for rows, other_rows in (
        combinations_with_replacement(left_slices, 2) if right is None else cross_tiles
    ):
        is_candidate = quantised.upper_bounds(rows, other_rows) >= threshold
        a, b = np.nonzero(
            np.triu(is_candidate, 1) if rows == other_rows else is_candidate
        )
        a, b = a + rows.start, b + other_rows.start
        is_match = quantised.cosines(a, b) >= threshold
        a, b = a[is_match], b[is_match]
        np.add.at(neighbour_counts, a, quantised.copies[b])
        np.add.at(neighbour_counts, b, quantised.copies[a])
        roots = _merge_components(roots, a, b)
    min_ids = quantised.heads.copy()
    np.minimum.at(min_ids, roots, quantised.heads)
    return [
        column[neighbour_counts > 0]
        for column in (
            quantised.nodes,
            neighbour_counts,
            quantised.heads,
            min_ids[roots],
        )
    ]


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair ``(a[i], b[i])`` and return the first row index of each row's component."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _slices(start: int, stop: int, size: int) -> list[slice]:
    return [
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    ]
