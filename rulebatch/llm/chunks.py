"""Text chunking and caching, so that each distinct chunk is tokenized once.

Text is split at each space that follows a visible character. The supported tokenizers never produce
a token across such a boundary, so a text's tokens are the concatenated tokens of its chunks.
Caching is effective because a corpus has far fewer distinct chunks than total chunks.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rulebatch.llm import ragged

# Per-worker cache limits. Exceeding either evicts the newer half, which holds the rarer chunks.
MAX_REMEMBERED_CHUNKS = 500_000
MAX_CACHE_BYTES = 64 * 2**20

_IS_LETTER = np.array([chr(byte) in ascii_letters for byte in range(256)])


class UnsupportedTokenizer(ValueError):
    """Raised when a tokenizer's settings would make these operators produce incorrect tokens."""


class ChunkCache:
    """Caches the results of ``compute``, a function that returns one value per chunk."""

    def __init__(self, compute: Callable[[pa.StringArray], pa.Array]):
        self._compute = compute
        self._chunks = pa.array([], pa.string())
        self._values = compute(self._chunks)

    def lookup(self, chunks: pa.StringArray) -> pa.Array:
        """Return the value for each chunk, computing it on a cache miss."""
        n_cached = len(self._chunks)
        # Dictionary encoding orders values by first occurrence, so cached chunks keep their index.
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        values = pa.concat_arrays(
            [self._values, self._compute(encoded.dictionary[n_cached:])]
        )
        size_bytes = values.nbytes + encoded.dictionary.nbytes
        is_full = len(values) > MAX_REMEMBERED_CHUNKS or size_bytes > MAX_CACHE_BYTES
        retained = slice(len(values) // 2 if is_full else None)
        self._chunks, self._values = encoded.dictionary[retained], values[retained]
        return values.take(encoded.indices[n_cached:])


def split_chunks(
    texts: pa.StringArray, delimiters: bytes = b""
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into chunks, returning all chunks in order and each text's offset into them.

    Also split between an ASCII letter and any of ``delimiters``, which gives fewer distinct chunks.
    """
    data, text_offsets = ragged.from_strings(texts)
    is_delimiter = bytes(byte in b" " + delimiters for byte in range(256))
    positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(is_delimiter), bool)
    )
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace has a leading byte of C2 or E1 to E3.
    after_visible = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    can_split = np.where(data[positions] == ord(" "), after_visible, _IS_LETTER[prev1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions[can_split]] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged.to_strings(data, boundaries), boundaries.searchsorted(text_offsets)


def get_word_boundary_punctuation(tokenizer: Tokenizer) -> bytes:
    """Return the punctuation that the tokenizer splits from a preceding letter.

    Characters that appear in a special token are excluded.
    """
    special = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    delimiters = (
        char for char in punctuation if len(pre_tokenize(f"a{char}a")[0][0]) == 1
    )
    return bytes(ord(char) for char in delimiters if char not in special)


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, resolving a relative path against ``$TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def read_byte_pair_tokenizer(path: str) -> bytes:
    """Read a ``tokenizers`` JSON file and validate that it is byte-level BPE split at spaces."""
    content = read_tokenizer(path)
    config = json.loads(content)
    model = config["model"]
    splitters = _steps(config["pre_tokenizer"], "pretokenizers")
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and any(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in splitters
        )
        and any(map(_splits_at_spaces, splitters))
        and all(map(_is_chunk_safe, _steps(config["normalizer"], "normalizers")))
        and all(map(_is_plain_string, config["added_tokens"]))
    )
    if not is_supported:
        raise UnsupportedTokenizer(
            f"{path} is not plain byte-level BPE that splits at spaces"
        )
    return content


def _steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _splits_at_spaces(step: dict) -> bool:
    return step.get("use_regex", False) or step.get("behavior") == "Removed"


def _is_chunk_safe(step: dict) -> bool:
    is_per_char = step["type"] in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")
    return is_per_char or step == {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }


def _is_plain_string(token: dict) -> bool:
    options = ("normalized", "lstrip", "rstrip", "single_word")
    return " " not in token["content"] and not any(map(token.get, options))
