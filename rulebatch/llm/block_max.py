"""An inverted index of sparse vectors with block-max pruning for nearest-neighbour search."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from rulebatch.llm import ragged
from rulebatch.llm.tasks import slices_by_size

# Scores that differ by less than this are treated as equal, to allow for rounding error.
_ROUNDING_TOLERANCE = 1e-12
# These only affect performance. A posting list covering this fraction of rows is stored densely.
_FREQUENT_SHARE, _MAX_FREQUENT_TERMS = 0.06, 768
_INITIAL_BLOCKS = 4
_VALUES_AT_ONCE = 2**20

Neighbours = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class BlockMaxIndex:
    """Postings sorted by term and row, with each term's maximum weight in each block of rows.

    A cell holds the postings of one term in one block, and only non-empty cells are stored (Ding
    and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011).

    Nearly every query contains the frequent terms. Their postings are converted to a dense array at
    search time, so one matrix multiplication scores a block for all the queries that need it.
    """

    n_blocks: int
    block: int
    rows: np.ndarray
    weights: np.ndarray
    first_cells: np.ndarray
    first_postings: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(
        cls,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block: int = 64,
    ) -> "BlockMaxIndex":
        """Index postings with positive weights. Similar rows should have nearby row indices."""
        order = np.lexsort((rows, terms))
        rows = rows[order]
        terms = terms[order]
        weights = weights[order]
        starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(rows // block, prepend=-1)
        )
        return cls(
            int(rows.max(initial=0)) // block + 1,
            block,
            rows.astype(np.int32),
            weights,
            terms[starts].searchsorted(np.arange(n_terms + 1)),
            np.append(starts, len(rows)),
            (rows[starts] // block).astype(np.int32),
            np.maximum.reduceat(weights, starts),
        )

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> Neighbours:
        """Return the rows and scores of the top ``k`` positive inner products, including ties."""
        return self.nearest_each(terms, weights, np.array([0, len(terms)]), k)[0]

    def nearest_each(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, k: int
    ) -> list[Neighbours]:
        """Run ``nearest`` for a batch of queries. Each result is independent of the other queries.

        Each query first scores the blocks with the highest upper bounds. The remaining blocks are
        scored only if their bound reaches the k-th best score found so far.
        """
        posting_counts = np.where(
            self._columns[terms] < 0, self._list_lengths[terms], 0
        )
        sizes = ragged.sums(posting_counts, offsets) + self.n_blocks * self.block
        results = []
        for batch in slices_by_size(sizes, _VALUES_AT_ONCE):
            batch_offsets = offsets[batch.start : batch.stop + 1]
            span = slice(batch_offsets[0], batch_offsets[-1])
            results += self._search(
                terms[span], weights[span], batch_offsets - batch_offsets[0], k
            )
        return results

    def _search(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, k: int
    ) -> Iterator[Neighbours]:
        (tiles, tile_maxima), n_queries = self._unpacked, len(offsets) - 1
        queries, columns = ragged.parent_indices(offsets), self._columns[terms]
        is_rare = columns < 0
        dense_queries = np.zeros((n_queries, tiles.shape[2]))
        dense_queries[queries[~is_rare], columns[~is_rare]] = weights[~is_rare]
        cells, counts = _gather_list_indices(self.first_cells, terms[is_rare])
        queries, weights = queries[is_rare].repeat(counts), weights[is_rare].repeat(
            counts
        )

        query_block_indices = queries * self.n_blocks + self.blocks[cells]
        bounds = dense_queries @ tile_maxima.T
        _scatter_add(bounds, query_block_indices, weights * self.maxima[cells])
        rare_scores, scores = np.zeros((2, n_queries, self.n_blocks, self.block))

        def score_blocks(block_mask):
            selected = np.flatnonzero(block_mask.ravel()[query_block_indices])
            postings, lengths = _gather_list_indices(
                self.first_postings, cells[selected]
            )
            flat_indices = (queries[selected] * rare_scores[0].size).repeat(lengths)
            flat_indices += self.rows.take(postings)
            _scatter_add(
                rare_scores,
                flat_indices,
                weights[selected].repeat(lengths) * self.weights.take(postings),
            )
            for block in np.flatnonzero(block_mask.any(axis=0)):
                query_idx = np.flatnonzero(block_mask[:, block])
                scores[query_idx, block] = rare_scores[query_idx, block] + self._score(
                    block, dense_queries[query_idx]
                )

        top_blocks = (
            np.arange(n_queries)[:, None],
            np.argsort(-bounds)[:, :_INITIAL_BLOCKS],
        )
        is_top_block = np.zeros(bounds.shape, bool)
        is_top_block[top_blocks] = True
        score_blocks(is_top_block)
        thresholds = _top_k_threshold(scores[top_blocks].reshape(n_queries, -1), k)
        score_blocks(~is_top_block & (bounds > thresholds[:, None]))

        dense_rows = tiles.reshape(self.n_blocks * self.block, tiles.shape[2])
        for query, query_scores in enumerate(scores.reshape(n_queries, -1)):
            rows = np.flatnonzero(query_scores > thresholds[query])
            rows = rows[query_scores[rows] > _top_k_threshold(query_scores[rows], k)]
            # Rounding in a matrix product depends on its shape, so recompute the top-k scores.
            final_scores = rare_scores[query].ravel()[rows] + (
                dense_rows[rows] * dense_queries[query]
            ).sum(axis=1)
            order = np.argsort(-final_scores, kind="stable")
            yield rows[order], final_scores[order]

    def _score(self, block: int, dense_queries: np.ndarray) -> np.ndarray:
        tiles, _ = self._unpacked
        return dense_queries @ tiles[block].T

    @cached_property
    def _list_lengths(self) -> np.ndarray:
        return np.diff(self.first_postings[self.first_cells])

    @cached_property
    def _columns(self) -> np.ndarray:
        """Each term's column index in the dense array of frequent terms, or -1 for rare terms."""
        top_terms = np.argsort(-self._list_lengths, kind="stable")[:_MAX_FREQUENT_TERMS]
        is_frequent = (
            self._list_lengths[top_terms]
            >= _FREQUENT_SHARE * self.n_blocks * self.block
        )
        columns = np.full(len(self._list_lengths), -1)
        columns[top_terms[is_frequent]] = np.arange(is_frequent.sum())
        return columns

    @cached_property
    def _unpacked(self) -> tuple[np.ndarray, np.ndarray]:
        """Dense frequent-term weights indexed by (block, row, column), and per-block maxima."""
        terms = np.flatnonzero(self._columns >= 0)
        postings, lengths = _gather_list_indices(
            self.first_postings[self.first_cells], terms
        )
        tiles = np.zeros((self.n_blocks, self.block, len(terms)))
        blocks, rows = np.divmod(self.rows[postings], self.block)
        tiles[blocks, rows, self._columns[terms].repeat(lengths)] = self.weights[
            postings
        ]
        return tiles, tiles.max(axis=1)


def _gather_list_indices(
    offsets: np.ndarray, list_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element indices and lengths of the selected lists, given all list offsets."""
    starts = offsets[list_ids]
    counts = offsets[list_ids + 1] - starts
    return ragged.concat_ranges(starts, counts), counts


def _scatter_add(
    totals: np.ndarray, flat_indices: np.ndarray, values: np.ndarray
) -> None:
    totals += np.bincount(flat_indices, values, totals.size).reshape(totals.shape)


def _top_k_threshold(values: np.ndarray, k: int) -> np.ndarray:
    """Return the value a score must exceed to tie with the k-th largest along the last axis.

    The threshold is never negative, and is 0 if there are fewer than ``k`` values.
    """
    if values.shape[-1] < k:
        return np.zeros(values.shape[:-1])
    return np.maximum(np.partition(values, -k)[..., -k] - _ROUNDING_TOLERANCE, 0.0)
