"""Best-path search over a tokenization lattice, where each matching piece is a scored edge."""

from collections.abc import Iterator, Mapping, Sequence
from heapq import nsmallest
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rulebatch.llm import ragged

# Out-of-vocabulary characters get the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_CODE_POINTS = 0x110000
# Chunks longer than this many bytes are split further where possible.
_LONG_CHUNK = 48
# Chunks still longer than this many characters are too rare to benefit from vectorized scoring.
_MAX_SCORED_CHUNK = 256


class Lattice:
    """Finds the n-best paths for one text, or scores a batch of short texts.

    An out-of-vocabulary character gets an edge whose id is the bitwise NOT of its code point.
    """

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        self.scores = scores
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._ids = ids
        self._suffixes = {
            piece[start:] for piece in scores for start in range(len(piece))
        }
        # Sorted-array trie: the transition into node i has key parent * _CODE_POINTS + code point.
        prefixes = {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate(["", *prefixes], -1)}
        self._steps = np.array(
            [nodes[p[:-1]] * _CODE_POINTS + ord(p[-1]) for p in prefixes]
        )
        # An extra leaf node represents characters that do not start any piece.
        self._node_ids = np.array(
            [*(ids.get(prefix, -1) for prefix in prefixes), -1], np.int32
        )
        self._node_scores = np.array(
            [
                scores.get(p, self.unknown_score if len(p) < 2 else -inf)
                for p in [*prefixes, ""]
            ]
        )

    def n_best(
        self, chunks: Sequence[str], n: int
    ) -> list[tuple[float, list[list[int]]]]:
        """Return the score and per-chunk token ids of the n-best paths through consecutive chunks.

        A forward Viterbi pass computes the best score up to each position. A backward A* search
        then uses that score as an exact heuristic, so paths are completed best first.
        """
        text = "".join(chunks)
        chunk_ids = [chunk_id for chunk_id, chunk in enumerate(chunks) for _ in chunk]
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(
                max(best[i] + score for i, score in self._edges(text, chunk_ids, end))
            )

        # Entries are (loss relative to the best path, position, tiebreaker, suffix as linked list).
        paths, counter = [], count()
        agenda = [(0.0, len(text), next(counter), None)]
        while agenda:
            (loss, end, _, tail), *agenda = agenda
            if end:
                agenda += [
                    (
                        loss + (best[end] - (best[start] + score)),
                        start,
                        next(counter),
                        (end, tail),
                    )
                    for start, score in self._edges(text, chunk_ids, end)
                ]
            else:
                tokens = [[] for _ in chunks]
                while tail:
                    start, (end, tail) = end, tail
                    tokens[chunk_ids[start]].append(
                        self._ids.get(text[start:end], ~ord(text[start]))
                    )
                paths.append((best[-1] - loss, tokens))
            # Every partial path can be completed at its current loss, so prune to the number needed.
            agenda = nsmallest(n - len(paths), agenda)
        return paths

    def cut_long(
        self, chunks: pa.StringArray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Split long chunks at boundaries no piece spans, e.g. between most Chinese characters.

        Every path passes through these boundaries. ``offsets`` maps each text to its chunks.
        """
        data, bounds = ragged.from_strings(chunks)
        long_idx = np.flatnonzero(np.diff(bounds) > _LONG_CHUNK)
        if not len(long_idx):
            return chunks, offsets
        byte_idx = ragged.concat_ranges(
            bounds[long_idx], bounds[long_idx + 1] - bounds[long_idx]
        )
        code_points = _decode_code_points(data[byte_idx])
        start = pos = np.arange(len(code_points))
        max_end = start.copy()
        node = np.full(len(code_points), -1)
        while len(pos):
            node, is_found = self._step(node, code_points[pos])
            is_piece = is_found & (self._node_ids[node] >= 0)
            max_end[start[is_piece]] = pos[is_piece]
            active = is_found & (pos + 1 < len(code_points))
            start = start[active]
            pos = pos[active] + 1
            node = node[active]
        can_split = np.maximum.accumulate(max_end)[:-1] < np.arange(1, len(code_points))
        is_bound = np.zeros(len(data) + 1, bool)
        # UTF-8 continuation bytes start with the bits 10.
        is_bound[bounds] = is_bound[
            byte_idx[data[byte_idx] >> 6 != 0b10][1:][can_split]
        ] = True
        new_bounds = np.flatnonzero(is_bound)
        return ragged.to_strings(data, new_bounds), new_bounds.searchsorted(
            bounds[offsets]
        )

    def best_of_each(self, chunks: pa.StringArray) -> pa.StructArray:
        """Return each chunk's best-path ``ids`` and ``score``, and its second-best path's ``loss``.

        The loss is -1 for chunks that are too long to score here and must use ``n_best``.
        """
        code_points = _decode_code_points(ragged.from_strings(chunks)[0])
        lengths = pc.utf8_length(chunks).to_numpy()
        offsets = ragged.lengths_to_offsets(lengths)
        nodes, is_found = self._step(np.int64(-1), code_points)
        nodes[~is_found] = len(self._steps)
        scored = np.flatnonzero(lengths <= _MAX_SCORED_CHUNK)
        first_pos = offsets[scored]
        last_pos = offsets[scored + 1] - 1
        best, second, piece_id, piece_start = self._viterbi(
            code_points, nodes, first_pos, last_pos
        )

        is_piece_end = np.zeros(len(code_points), bool)
        pos = last_pos
        while len(pos):
            is_piece_end[pos] = True
            active = piece_start[pos] > first_pos
            first_pos = first_pos[active]
            pos = piece_start[pos][active] - 1
        id_offsets = np.flatnonzero(is_piece_end).searchsorted(offsets)
        scores = np.zeros(len(chunks))
        losses = np.full(len(chunks), -1.0)
        scores[scored], losses[scored] = (
            best[last_pos],
            best[last_pos] - second[last_pos],
        )
        ids = np.where(piece_id < 0, ~code_points, piece_id)[is_piece_end]
        ids = ragged.to_lists(ids, id_offsets)
        return pa.StructArray.from_arrays(
            [ids, scores, losses], ["ids", "score", "loss"]
        )

    def _edges(
        self, text: str, chunk_ids: list[int], end: int
    ) -> Iterator[tuple[int, float]]:
        """Yield the start and score of each edge that ends at ``end`` and lies within one chunk."""
        start = end - 1
        yield start, self.scores.get(text[start], self.unknown_score)
        while start and chunk_ids[start - 1] == chunk_ids[start]:
            start -= 1
            if (piece := text[start:end]) in self.scores:
                yield start, self.scores[piece]
            elif piece not in self._suffixes:
                return

    def _viterbi(
        self,
        code_points: np.ndarray,
        nodes: np.ndarray,
        first_pos: np.ndarray,
        last_pos: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the top two path scores and the best path's last piece for each end position.

        Vectorized across chunks. Edges are found by traversing the trie from each start position.
        """
        best, second = np.full((2, len(code_points)), -inf)
        piece_id, piece_start = np.zeros((2, len(code_points)), np.int32)
        for offset in range((last_pos - first_pos).max(initial=-1) + 1):
            in_bounds = first_pos + offset <= last_pos
            start = first_pos[in_bounds] + offset
            last = last_pos[in_bounds]
            pos, node = start, nodes[start]
            while len(pos):
                score = self._node_scores[node]
                prev_best = best[pos]
                candidate = best[start - 1] + score if offset else score
                runner_up = (
                    np.maximum(second[pos], second[start - 1] + score)
                    if offset
                    else -inf
                )
                second[pos] = np.maximum(runner_up, np.minimum(prev_best, candidate))
                improved = np.flatnonzero(candidate > prev_best)
                improved_pos = pos[improved]
                best[improved_pos], piece_start[improved_pos] = (
                    candidate[improved],
                    start[improved],
                )
                piece_id[improved_pos] = self._node_ids[node[improved]]
                node, is_found = self._step(
                    node, code_points.take(pos + 1, mode="clip")
                )
                active = np.flatnonzero(is_found & (pos < last))
                start = start[active]
                last = last[active]
                pos = pos[active] + 1
                node = node[active]
        return best, second, piece_id, piece_start

    def _step(
        self, nodes: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transitions = nodes * _CODE_POINTS + code_points
        children = self._steps.searchsorted(transitions).clip(max=len(self._steps) - 1)
        return children, self._steps[children] == transitions


def _decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
