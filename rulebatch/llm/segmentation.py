"""SentencePiece n-best encoding and decoding.

A text's lattice has one edge per matching piece, and a segmentation's score is the sum of its
piece scores from the model file. For a unigram model, the top segmentation is the standard encoding.
For a BPE model the scores are merge ranks, so the results are valid alternative segmentations but
rarely include the standard BPE encoding unless the text is short.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rulebatch.llm import ragged
from rulebatch.llm.chunks import (
    ChunkCache,
    UnsupportedTokenizer,
    read_tokenizer,
    split_chunks,
)
from rulebatch.llm.lattice import Lattice
from rulebatch.llm.tasks import BLOCK_BYTES, map_texts, prepare_tasks

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"
_SEARCH_CACHE_SIZE = 4096


def encode_n_best(documents: DataFrame, model_path: str, n: int = 3) -> DataFrame:
    """Return up to ``n`` top-scoring segmentations of each full text, without a shuffle.

    Output columns are ``doc_id``, ``rank`` (1-based), ``score``, ``ids`` and ``round_trip``, which
    is true if decoding reproduces the text. That holds unless the model normalizes the text or it
    contains the whitespace marker U+2581. The order of tied segmentations depends only on the text.

    A null or empty text yields one segmentation with no token ids and a score of 0. Duplicate rows
    and rows with a null id are encoded normally, and empty input gives empty output. Other columns
    are dropped. Time and memory are linear in text length, but a span of hundreds of characters in
    which every position is crossed by some piece takes ten times as long as ordinary prose.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(read_tokenizer(model_path))

    def encode_block(doc_ids, texts):
        model = _load_model(model_bc.value)
        row_indices, ranks, scores, ids = model.encode(texts, n)
        round_trip = pc.equal(
            model.decode(ids), texts.take(row_indices).view(pa.binary())
        )
        return doc_ids.take(row_indices), ranks, scores, ids, round_trip

    schema = "doc_id long, rank int, score double, ids array<int>, round_trip boolean"
    # Each block is held in memory once as text and once per segmentation.
    return map_texts(
        documents, encode_block, schema, block_bytes=2 * BLOCK_BYTES // (n + 1)
    )


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into ``text``, replacing that column if it exists.

    Null or empty arrays decode to an empty string. Control ids are skipped, and null or
    out-of-vocabulary ids map to the unknown piece. Invalid UTF-8 from byte pieces becomes U+FFFD.
    """
    prepare_tasks(encoded_df.sparkSession)
    model_bc = encoded_df.sparkSession.sparkContext.broadcast(
        read_tokenizer(model_path)
    )

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _load_model(model_bc.value).decode(ids)

    filled_ids = F.transform(
        F.coalesce("ids", F.array()), lambda piece_id: F.coalesce(piece_id, F.lit(-1))
    )
    return encoded_df.withColumn(
        "text", F.make_valid_utf8(decode_ids(filled_ids).cast("string"))
    )


class PieceModel:
    """N-best encoder and decoder. Uses ``sentencepiece`` only for model loading and normalization."""

    def __init__(self, content: bytes):
        model = self._library = SentencePieceProcessor(model_proto=content)
        ids = list(range(model.vocab_size()))
        pieces = [piece.replace(_SPACE_MARK, " ") for piece in model.id_to_piece(ids)]
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_to_id = {
            pieces[i]: i for i in ids if not any(check(i) for check in reserved_checks)
        }
        if any(" " in piece.lstrip(" ") for piece in piece_to_id):
            raise UnsupportedTokenizer(
                "pieces that reach across a space are not supported"
            )
        self._byte_ids = {int(pieces[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        self._unknown_id = model.unk_id()
        self.lattice = Lattice(
            piece_to_id, {piece: model.get_score(i) for piece, i in piece_to_id.items()}
        )
        self._cache = ChunkCache(self.lattice.best_of_each)

        piece_bytes = [b"" if model.is_control(i) else pieces[i].encode() for i in ids]
        piece_bytes[self._unknown_id] = model.decode([self._unknown_id]).encode()
        for byte, i in self._byte_ids.items():
            piece_bytes[i] = bytes([byte])
        self._spellings = pa.array(piece_bytes, pa.binary())
        adds_dummy_prefix = model.normalize("a").startswith(_SPACE_MARK)
        self._opens_with_added_space = np.array(
            [adds_dummy_prefix and p[0] == " " for p in pieces]
        )

    def encode(
        self, texts: pa.StringArray, n: int
    ) -> tuple[list, list, list, pa.ListArray]:
        """Return the row indices, ranks, scores and token ids of each text's n-best segmentations.

        Every path passes through all chunk boundaries, so the n best paths can differ from the
        best one only in the n - 1 chunks with the smallest score gap between their top two paths.
        Only those chunks are searched.
        """
        normalized = pa.array(self._library.normalize(texts.to_pylist()), pa.string())
        words = split_chunks(pc.replace_substring(normalized, _SPACE_MARK, " "))
        chunks, offsets = self.lattice.cut_long(*words)
        best_paths = self._cache.lookup(chunks)
        ids, id_offsets = ragged.from_lists(best_paths.field("ids"))
        scores = best_paths.field("score").to_numpy()
        score_gaps = best_paths.field("loss").to_numpy()
        cached_n_best = lru_cache(_SEARCH_CACHE_SIZE)(self.lattice.n_best)
        results = []
        for row, (first, end) in enumerate(pairwise(offsets.tolist())):
            n_candidates = min(
                n - 1 + np.count_nonzero(score_gaps[first:end] < 0), end - first
            )
            candidates = first + np.sort(
                score_gaps[first:end].argpartition(n_candidates - 1)[:n_candidates]
            )
            fixed_score = scores[first:end].sum() - scores[candidates].sum()
            starts, stops = (
                id_offsets[[first, *candidates + 1]],
                id_offsets[[*candidates, end]],
            )
            fixed_segments = [ids[start:stop] for start, stop in zip(starts, stops)]
            paths = cached_n_best(tuple(chunks[i].as_py() for i in candidates), n)
            for rank, (score, chunk_paths) in enumerate(paths, 1):
                parts = [
                    part for pair in zip(fixed_segments, chunk_paths) for part in pair
                ]
                path = np.concatenate([*parts, fixed_segments[-1]], dtype=np.int32)
                results.append((row, rank, fixed_score + score, path))
        *metadata_columns, paths = map(list, zip(*results))
        return *metadata_columns, self._with_fallback(paths)

    def decode(self, sequences: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to UTF-8 bytes."""
        ids, offsets = ragged.from_lists(sequences)
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        data, piece_offsets = ragged.from_strings(self._spellings.take(ids))
        text_offsets = piece_offsets[offsets]
        decoded = ragged.to_strings(data, text_offsets, pa.binary())
        has_dummy_prefix = np.diff(text_offsets) > 0
        first_nonempty = (
            piece_offsets.searchsorted(text_offsets[:-1][has_dummy_prefix], "right") - 1
        )
        has_dummy_prefix[has_dummy_prefix] = self._opens_with_added_space[
            ids[first_nonempty]
        ]
        return pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(decoded, 0, 1, b""), decoded
        )

    def _with_fallback(self, paths: list[np.ndarray]) -> pa.ListArray:
        """Encode out-of-vocabulary characters with byte fallback if available, else the unknown id."""
        ids, offsets = np.concatenate(paths), ragged.lengths_to_offsets(
            [len(path) for path in paths]
        )
        oov_indices = np.flatnonzero(ids < 0)
        oov_bytes = [
            chr(code_point).encode() for code_point in (~ids[oov_indices]).tolist()
        ]
        ids[oov_indices] = [
            self._byte_ids.get(first_byte, self._unknown_id)
            for first_byte, *_ in oov_bytes
        ]
        if self._byte_ids:
            insert_at = np.repeat(
                oov_indices + 1, np.array([len(utf8) - 1 for utf8 in oov_bytes], int)
            )
            ids = np.insert(
                ids,
                insert_at,
                [self._byte_ids[b] for utf8 in oov_bytes for b in utf8[1:]],
            )
            offsets += insert_at.searchsorted(offsets, "right")
        return ragged.to_lists(ids, offsets)


@lru_cache(maxsize=1)
def _load_model(content: bytes) -> PieceModel:
    """Load the model once per worker so its chunk cache is reused across tasks."""
    return PieceModel(content)
