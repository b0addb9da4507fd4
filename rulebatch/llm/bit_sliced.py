"""Exact top-k search by integer inner product, using a bit-sliced index.

Each index block stores one bitmap over its rows for every bit of every component. Query scores are
accumulated as bit slices, 64 rows per machine word, and the top rows are selected by scanning from
the most significant slice down (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001).
In every bit-sliced array, the first axis is the slice, least significant first.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulebatch.llm.integer_vectors import (
    SCORE_SCHEMA,
    descending_score_order,
    pad_embeddings,
    quantise,
    encode_scores,
)
from rulebatch.llm.tasks import map_batches, map_groups, spread
from rulebatch.operators.joins import shuffle_partitions
from rulebatch.sources.scratch import materialize, materialize_with_measure

# Queries are scored in batches whose addends have about this many words per slice.
_WORDS_PER_BATCH = 2**17
# Components at least this large need many slices, so their vectors go in separate, smaller blocks.
_HUGE, _HUGE_BLOCK_SHARE = 2**24, 1 / 64
_MIN_QUERIES_PER_TASK = 64


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index of all vectors in a table, quantised and stored as one row per block."""

    blocks: DataFrame
    n_blocks: int
    scale: float

    @classmethod
    def build(
        cls, vectors: DataFrame, scale: float = 64, block_components: int = 2**21
    ) -> "BitSlicedIndex":
        """Build an index from the output of ``filter_finite_vectors``.

        Each component is quantised to ``floor(scale * x)``, with no limit on magnitude.
        """
        is_large = F.exists("embedding", lambda x: F.abs(x) >= _HUGE / scale)
        materialized, (n_regular, n_large, dim) = materialize_with_measure(
            vectors,
            F.array(F.count_if(~is_large), F.count_if(is_large), _max_dimension()),
        )
        n_regular_blocks = max(1, ceil(n_regular * dim / block_components))
        n_large_blocks = ceil(n_large * dim / (block_components * _HUGE_BLOCK_SHARE))
        block_id = F.when(
            is_large, n_regular_blocks + _hash_bucket(max(1, n_large_blocks))
        ).otherwise(_hash_bucket(n_regular_blocks))

        def encode_blocks(batch, groups):
            return list(
                map(list, zip(*(_encode_block(batch[g], scale) for g in groups)))
            )

        schema = "block long, ids array<long>, minima array<double>, bitmaps binary"
        bucketed = materialized.withColumn("block", block_id)
        blocks = map_groups(bucketed, ["block"], ["vec_id"], encode_blocks, schema)
        return cls(materialize(blocks), n_regular_blocks + n_large_blocks, scale)

    def search(
        self, queries: DataFrame, k: int, block_components: int = 2**20
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` rows.

        Queries must also come from ``filter_finite_vectors``. Ties are broken by ascending id, and
        the row with the query's own id is excluded. A query with fewer than ``k`` candidates
        returns all of them, or no rows if it has none. Shorter vectors are zero-padded, and other
        columns are dropped. A score that overflows 64 bits is null, but its rank is still exact.

        Query blocks are cross-joined with index blocks, and each pair is scored in a task that
        emits only its top ``k`` rows per query. Both kinds of block are a few megabytes to minimize
        data copying, unless smaller query blocks are needed to fill the shuffle partitions.
        """
        materialized, (n_queries, dim) = materialize_with_measure(
            queries, F.array(F.count("*"), _max_dimension())
        )
        min_batches = min(
            shuffle_partitions(materialized) // self.n_blocks,
            n_queries // _MIN_QUERIES_PER_TASK,
        )
        n_batches = max(1, min_batches, ceil(n_queries * dim / block_components))
        scale = self.scale
        batches = materialized.groupBy(_hash_bucket(n_batches).alias("batch")).agg(
            F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
        )
        join_keys = ["block", "batch"]
        tiles = spread(
            self.blocks.withColumn("batch", _explode_range(n_batches)), *join_keys
        ).join(
            spread(
                batches.withColumn("block", _explode_range(self.n_blocks)), *join_keys
            ).hint("merge"),
            join_keys,
        )

        def search_tiles(batches):
            for batch in batches:
                for tile in batch.to_struct_array():
                    yield from _search_tile(tile, scale, k)

        matches = map_batches(
            tiles, search_tiles, f"query_id long, vec_id long, {SCORE_SCHEMA}"
        )
        window = Window.partitionBy("query_id").orderBy(
            *descending_score_order(), "vec_id"
        )
        ranked = matches.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def _max_dimension() -> Column:
    return F.greatest(F.max(F.size("embedding")), F.lit(1))


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _encode_block(rows: pa.RecordBatch, scale: float) -> tuple:
    """Bit-slice each component after subtracting its minimum, so no sign slice is needed."""
    matrix = pad_embeddings(rows["embedding"])
    minima, values = matrix.min(axis=0), quantise(matrix, scale)
    values = (values - values.min(axis=0)).T
    slices = [
        _to_bitmaps(values >> bit & 1)
        for bit in range(int(values.max()).bit_length() or 1)
    ]
    return (
        rows["block"][0].as_py(),
        rows["vec_id"].to_numpy(),
        minima,
        np.array(slices).tobytes(),
    )


def _search_tile(tile: pa.StructScalar, scale: float, k: int):
    ids = tile["ids"].values.to_numpy()
    minima = tile["minima"].values.to_numpy()
    (minima,), n_words = quantise(minima[None], scale), ceil(len(ids) / 64)
    slices = np.frombuffer(tile["bitmaps"].as_py(), np.uint64).reshape(
        -1, len(minima), n_words
    )
    # A negative weight adds the complement, as -x = ~x - (2^bits - 1). The last operand is zero.
    operands = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    all_ids, vectors = tile["queries"].values.flatten()
    all_ids = all_ids.to_numpy()
    vectors = pad_embeddings(vectors, len(minima))[:, : len(minima)]
    step = max(1, _WORDS_PER_BATCH // max(slices[0].size, slices.size // 8))
    for start in range(0, len(all_ids), step):
        query_ids = all_ids[start : start + step]
        weights = quantise(vectors[start:][:step], scale)
        scores = _weighted_sum(operands, np.hstack([weights, -weights]).clip(min=0))
        # Decode the few selected scores as Python integers to avoid overflow.
        py_weights = weights.astype(object)
        bias = py_weights @ minima + py_weights.clip(max=0).sum(axis=1) * (
            2 ** len(slices) - 1
        )
        query_idx, row_idx = _select_top_k(
            scores, _to_bitmaps(ids != query_ids[:, None]), k
        )
        bits = scores[:, query_idx, row_idx // 64].view(np.int64) >> row_idx % 64 & 1
        exact_scores = (
            2 ** np.arange(len(scores), dtype=object) @ bits + bias[query_idx]
        )
        yield query_ids[query_idx], ids[row_idx], *encode_scores(exact_scores)


def _weighted_sum(operands: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each query's bit-sliced weighted sum of operands using shift-and-add."""
    total = np.zeros((1, len(weights), operands.shape[-1]), np.uint64)
    for bit in reversed(range(int(weights.max()).bit_length())):
        total = np.concatenate([np.zeros_like(total[:1]), total])
        is_set = weights >> bit & 1 == 1
        if count := is_set.sum(axis=1).max():
            indices = np.sort(np.where(is_set, np.arange(is_set.shape[1]), -1))[
                :, -count:
            ]
            total = _ripple_carry_add(
                total, _tree_sum(operands.take(indices.T, axis=1))
            )
    return total


def _tree_sum(addends: np.ndarray) -> np.ndarray:
    """Sum along the second axis using a pairwise tree reduction."""
    half, is_odd = divmod(addends.shape[1], 2)
    if not half:
        return addends[:, 0]
    total = _tree_sum(_ripple_carry_add(addends[:, :half], addends[:, half : 2 * half]))
    return _ripple_carry_add(total, addends[:, -1]) if is_odd else total


def _ripple_carry_add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays with a ripple-carry adder."""
    wider, narrower = (a, b) if len(a) >= len(b) else (b, a)
    total = np.empty((len(wider) + 1, *wider.shape[1:]), np.uint64)
    carry = total[-1]
    carry[:] = 0
    for i, bit_slice in enumerate(wider):
        partial_sum = bit_slice ^ narrower[i] if i < len(narrower) else bit_slice
        np.bitwise_xor(partial_sum, carry, out=total[i])
        carry &= partial_sum
        if i < len(narrower):
            carry |= bit_slice & narrower[i]
    return total if carry.any() else total[:-1]


def _select_top_k(
    scores: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's top ``k`` candidates."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in scores[::-1]:
        tentative = selected | (tied & bit_slice)
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
    # Tied rows are equal in every slice, so fill the remaining slots in row order (ascending id).
    selected = _from_bitmaps(selected)
    tied = _from_bitmaps(tied)
    n_remaining = k - selected.sum(axis=1, keepdims=True)
    return np.nonzero(
        selected | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining))
    )


def _to_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(flags), ceil(flags.shape[1] / 64) * 64), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _from_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
