"""Count BPE tokens using a heap and a linked list, without producing token ids."""

import json
import re
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rulebatch.llm import ragged
from rulebatch.llm.chunks import (
    ChunkCache,
    read_byte_pair_tokenizer,
    split_chunks,
    get_word_boundary_punctuation,
)
from rulebatch.llm.tasks import map_texts

# Counts are also cached per word, since chunks that differ in case or punctuation share words.
_WORD_CACHE_SIZE = 2**18


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per full text, in one pass without a shuffle.

    The tokenizer must be a byte-level BPE file from the ``tokenizers`` library. Counts match that
    library's with ``add_special_tokens=False``. A special token within a text counts as one token.

    Returns one row per input row, including duplicates and rows with a null id, so empty input
    gives empty output. A null or empty text has 0 bytes and 0 tokens. Other columns are dropped.
    A word of n bytes takes O(n log n) time, and the cost of a text is the sum over its words.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        read_byte_pair_tokenizer(tokenizer_path)
    )

    def count_block(doc_ids, texts):
        return (
            doc_ids,
            pc.binary_length(texts),
            _load_counter(tokenizer_bc.value).count(texts),
        )

    return map_texts(documents, count_block, "doc_id long, n_bytes long, n_tokens long")


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges, always merging the adjacent pair of lowest rank (leftmost on ties)."""
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # The empty string is a sentinel for both ends of the list, since index -1 wraps around.
    symbols = [*symbols, ""]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        # An entry is stale once either of its symbols has been merged.
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        preceding = prev_index[left]
        following = next_index[right]
        next_index[left], prev_index[following] = following, left
        n_merges += 1
        if (rank := ranks.get((symbols[preceding], merged))) is not None:
            heappush(heap, (rank, preceding))
        if (rank := ranks.get((merged, symbols[following]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens by applying BPE merges after the tokenizer's own normalizer and pre-tokenizer."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        tokenizer = Tokenizer.from_buffer(content)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(config["model"]["merges"])
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._tokens_in_word = lru_cache(_WORD_CACHE_SIZE)(self._count_word)
        self._cache = ChunkCache(self._count_chunks)
        self._signs = get_word_boundary_punctuation(tokenizer)

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, offsets = split_chunks(texts, self._signs)
        return ragged.sums(self._cache.lookup(chunks).to_numpy(), offsets)

    def _count_chunks(self, chunks: pa.StringArray) -> pa.Array:
        return pa.array(
            map(self._count_chunk, chunks.to_numpy(zero_copy_only=False)), pa.int32()
        )

    def _count_chunk(self, chunk: str) -> int:
        segments = self._special.split(chunk)
        n_tokens = len(segments) - 1
        for segment in segments:
            for word, _ in self._split(self._normalize(segment)):
                n_tokens += self._tokens_in_word(word)
        return n_tokens

    def _count_word(self, word: str) -> int:
        symbols = [*word[:-1], word[-1] + self._word_end]
        return len(symbols) - count_merges(symbols, self._ranks)


@lru_cache(maxsize=1)
def _load_counter(content: bytes) -> TokenCounter:
    """Load the counter once per worker so its caches are reused across tasks."""
    return TokenCounter(content)
