"""Vectorized tokenization and word hashing for a batch of texts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from rulebatch.llm import ragged

# Byte class lookup tables. A word is a maximal run of bytes with the same nonzero class.
NON_BLANK = np.array([not bytes([byte]).isspace() for byte in range(256)], np.uint8)
ALPHANUMERIC = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)], np.uint8
)
ALPHANUMERIC_OR_SYMBOLS = NON_BLANK + ALPHANUMERIC


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, byte_classes: np.ndarray) -> "Words":
        data, text_offsets = ragged.from_strings(texts)
        classes = np.frombuffer(
            data.tobytes().translate(byte_classes.tobytes()), np.uint8
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(classes[boundaries[:-1]])
        words = (
            ragged.to_strings(data, boundaries).take(word_indices).dictionary_encode()
        )
        offsets = boundaries[word_indices].searchsorted(text_offsets)
        return cls(words.dictionary, words.indices.to_numpy(), offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, deterministic across processes."""
        word_bytes = self.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def wide_hashes(self) -> np.ndarray:
        """Return the 128-bit hash of each word as a ``(2, n_words)`` array of 64-bit halves."""
        word_bytes = self.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
        digests = np.frombuffer(b"".join(map(xxh3_128_digest, word_bytes)), "<u8")
        return digests.reshape(-1, 2).T.take(self.codes, axis=1)

    def ngrams(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``width`` words and their per-text offsets.

        With ``keep_short``, a text with 1 to ``width - 1`` words yields one n-gram of all its words.
        """
        lengths = np.diff(self.offsets)
        counts = np.maximum(lengths - width + 1, keep_short & (lengths > 0))
        starts = ragged.concat_ranges(self.offsets[:-1], counts)
        words_in_text = np.repeat(lengths, counts)
        ngrams = self.hashes[starts]
        for step in range(1, width):
            extended = chain(ngrams, self.hashes.take(starts + step, mode="clip"))
            np.copyto(ngrams, extended, where=step < words_in_text)
        return ngrams, ragged.lengths_to_offsets(counts)


def word_bounds(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of a batch's words, split on ASCII whitespace."""
    in_word = np.frombuffer(data.tobytes().translate(NON_BLANK.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    return (
        np.flatnonzero(in_word > continues_word[:-1]),
        np.flatnonzero(in_word > continues_word[1:]) + 1,
    )


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in log(width) passes.

    Each pass combines two subwindows, which may overlap.
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return splitmix64(first) + second


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective bit-mixing function on 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed
