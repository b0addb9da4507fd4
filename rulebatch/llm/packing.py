"""Pack tokenized documents into training sequences using best-two-fit bin packing.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed
from a length histogram, whose size depends only on the capacity. Each piece is then assigned a slot
by its rank among pieces of the same length.
"""

import os
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rulebatch.llm import ragged
from rulebatch.llm.chunks import (
    ChunkCache,
    read_byte_pair_tokenizer,
    split_chunks,
    get_word_boundary_punctuation,
)
from rulebatch.llm.tasks import map_texts, materialize_for_join, worker_model
from rulebatch.operators.ordered import ROW_BITS
from rulebatch.sources.scratch import materialize

# The tokenizer returns a large object per chunk, so keep batches small.
_CHUNKS_PER_CALL = 512
# Each worker holds the tokenizer and chunk cache, leaving less memory for a block's arrays.
_BLOCK_BYTES = 2 * 2**20
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Each piece has ``doc_id``, ``piece`` (its index), ``start`` (its token offset in the document),
    ``length`` and ``ids`` (token ids as little-endian uint32). Only a document's first piece can be
    shorter than the capacity. Token ids match the output of the ``tokenizers`` library with
    ``add_special_tokens=False``.

    A null or empty text produces one piece containing only ``eos_id``. Duplicate rows and rows with
    a null id are processed normally. Empty input returns an empty DataFrame.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(
        read_byte_pair_tokenizer(tokenizer_path)
    )

    def tokenize_block(doc_ids, texts):
        ids, offsets = worker_model(_CachedEncoder, model_bc.value).encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece_idx = ragged.concat_ranges(np.zeros_like(n_pieces), n_pieces)
        end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        length = np.minimum(end, capacity)
        id_bytes = ragged.to_strings(
            ids, ids.itemsize * ragged.lengths_to_offsets(length), pa.binary()
        )
        return doc_ids.take(doc_idx), piece_idx, end - length, length, id_bytes

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(documents, tokenize_block, schema, _BLOCK_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and ``offset``, leaving no gaps between pieces.

    Both columns are added or replaced, and all others pass through. ``length`` must be between 1
    and ``capacity``. Every row gets its own slot, including duplicates; pieces of equal length are
    assigned in storage order.
    """
    by_length = pieces.select(
        "length", F.struct("*").alias("row")
    ).sortWithinPartitions("length")
    indexed = materialize(
        by_length.withColumn("number", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("part", F.shiftright("number", ROW_BITS))
    # Equal-length pieces are contiguous in each partition, so one shift maps their ids to ranks.
    n_before = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("pieces")
    runs, _ = materialize_for_join(
        indexed.groupBy("part", "length")
        .agg(F.count("*").alias("pieces"), F.min("number").alias("first"))
        .withColumn("shift", n_before - F.col("first"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(runs.groupBy(valid_length).sum("pieces").collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = pieces.sparkSession.createDataFrame(_plan_slots(histogram, capacity))

    rank = F.col("number") + F.col("shift")
    index = rank - F.col("first_rank")
    per_bin = F.col("copies")
    packed_row = (
        F.col("row")
        .withField(
            "sequence_id",
            F.col("first_sequence") + F.call_function("div", index, per_bin),
        )
        .withField("offset", F.col("first_offset") + index % per_bin * F.col("length"))
    )
    return (
        indexed.join(runs, ["part", "length"])
        .join(F.broadcast(slots), "length")
        .where((index >= 0) & (rank < F.col("end_rank")))
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of bins that use it.

    A bin is filled greedily with the longest pieces that fit. If it holds several, the shortest is
    swapped for the unpacked pair that best fills the freed space, as long as this reduces waste
    (Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm", 1991). A pattern repeats
    until one of its lengths is nearly exhausted, so the number of patterns scales with the capacity
    rather than the number of pieces.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        bin_items, free_space = [], capacity
        while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
            length = int(candidates[-1])
            count = min(int(remaining[length]), free_space // length)
            bin_items += [length] * count
            remaining[length] -= count
            free_space -= length * count
        min_remaining = remaining.copy()
        while free_space and len(bin_items) > 1:
            shortest = min(bin_items)
            pair = _find_best_pair(remaining, free_space + shortest)
            if sum(pair) <= shortest:
                break
            np.subtract.at(remaining, pair, 1)
            min_remaining = np.minimum(min_remaining, remaining)
            remaining[shortest] += 1
            bin_items.remove(shortest)
            bin_items += pair
            free_space = capacity - sum(bin_items)
        pattern = Counter(bin_items)
        repeats = min(
            int(min_remaining[length]) // count for length, count in pattern.items()
        )
        np.subtract.at(remaining, bin_items, repeats)
        yield pattern, 1 + repeats


def _find_best_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the best-fitting pair of unpacked lengths, if any. Ties go to the most even pair."""
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[lengths <= free_space // 2][::-1]
    longer = lengths[lengths.searchsorted(free_space - shorter, "right") - 1]
    totals = (shorter + longer) * ((shorter < longer) | (remaining[shorter] > 1))
    return (
        [int(shorter[totals.argmax()]), int(longer[totals.argmax()])]
        if totals.any()
        else []
    )


def _plan_slots(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Assign a range of piece ranks to each length in each packing pattern."""
    slots, assigned, sequence_id = [], Counter(), 0
    for pattern, n_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, per_bin in pattern.items():
            first_rank = assigned[length]
            assigned[length] += per_bin * n_bins
            slots.append(
                (length, first_rank, assigned[length], per_bin, sequence_id, offset)
            )
            offset += length * per_bin
        sequence_id += n_bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


class _CachedEncoder:
    """Tokenizer wrapper that encodes only the chunks missing from this worker's cache."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._cache, self._signs = ChunkCache(
            self._encode_chunks
        ), get_word_boundary_punctuation(self._library)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and per-text offsets."""
        chunks, chunk_offsets = split_chunks(texts, self._signs)
        ids, id_offsets = ragged.from_lists(self._cache.lookup(chunks))
        return ids, id_offsets[chunk_offsets]

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        ids, offsets = [], [0]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = (
                chunks[start : start + _CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._library.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        return ragged.to_lists(np.array(ids, np.uint32), offsets)
