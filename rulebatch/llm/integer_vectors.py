"""Integer-quantised embeddings, whose inner products are exact at any magnitude."""

from collections.abc import Sequence
from fractions import Fraction
from math import floor, inf, isfinite

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.llm import ragged

# If a score overflows a long, ``score`` is null and ``wide`` holds a sortable binary encoding.
SCORE_SCHEMA = "score long, wide binary"
# Large enough for sums of products of two scaled doubles.
_WIDE_BYTES = 520
_WIDE_BIAS = 2 ** (8 * _WIDE_BYTES - 1)


def filter_finite_vectors(embeddings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``extra_columns`` for valid rows.

    Rows with a null in any of these columns, or with a null or non-finite element, are dropped.
    The rest are deduplicated by id, keeping the greatest embedding.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < inf)
    return (
        embeddings.dropna(subset=["vec_id", *extra_columns])
        .where(is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.struct("embedding", *extra_columns)).alias("row"))
        .select("vec_id", "row.*")
    )


def pad_embeddings(embeddings: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Convert embeddings to a double-precision matrix, zero-padding the shorter ones."""
    values, offsets = ragged.from_lists(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(embeddings), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def quantise(matrix: np.ndarray, scale: float) -> np.ndarray:
    """Return ``floor(scale * x)`` as int64 if all are safely below 2^62, else as Python ints."""
    if np.abs(matrix).max(initial=0) < 2.0**61 / scale:
        return np.floor(matrix * scale).astype(np.int64)

    def quantise_value(x: float) -> int:
        return floor(
            x * scale if isfinite(x * scale) else Fraction(x) * Fraction(scale)
        )

    return np.array([list(map(quantise_value, row)) for row in matrix.tolist()], object)


def encode_scores(scores: Sequence[int]) -> tuple[list, list]:
    """Encode Python integers as the columns of ``SCORE_SCHEMA``."""
    long_scores = [score if -(2**63) <= score < 2**63 else None for score in scores]
    return long_scores, [
        (
            (_WIDE_BIAS + score).to_bytes(_WIDE_BYTES, "big")
            if long_score is None
            else None
        )
        for score, long_score in zip(scores, long_scores)
    ]


def decode_score(score: int | None, wide: bytes | None) -> int:
    """Decode a single score produced by ``encode_scores``."""
    return score if wide is None else int.from_bytes(wide, "big") - _WIDE_BIAS


def descending_score_order() -> list[Column]:
    """Return sort expressions for the exact descending order of ``SCORE_SCHEMA`` scores.

    The single-byte placeholder sorts between negative and positive ``wide`` values.
    """
    return [F.coalesce("wide", F.lit(b"\x80")).desc(), F.desc("score")]
