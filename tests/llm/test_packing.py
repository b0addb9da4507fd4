import random
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from rulebatch.llm import queries
from rulebatch.llm.chunks import read_tokenizer
from rulebatch.llm.packing import (
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
    assemble_sequences,
)
from tests.llm.corpora import (
    EDGE_CASE_FRAGMENTS,
    documents,
    edge_case_documents,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import collect_by_key, create_df, sort_rows, rows


def reference_pieces(corpus, capacity):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(queries.PACKING_TOKENIZER))
    pieces = []
    for doc_id, text in corpus:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            token_bytes = np.array(ids[start:end], "<u4").tobytes()
            pieces.append((doc_id, piece_index, start, end - start, token_bytes))
    return sort_rows(pieces)


def reference_bin_packing(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        while len(current_bin) > 1:
            available = capacity - sum(current_bin) + min(current_bin)
            pairs = [
                pair
                for pair in combinations(remaining, 2)
                if min(current_bin) < sum(pair) <= available
            ]
            if not pairs:
                break
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, min(current_bin)]) - Counter(pair)).elements(),
                reverse=True,
            )
            current_bin = [*sorted(current_bin)[1:], *pair]
        bins.append(sorted(current_bin))
    return bins


def sequence_lengths(placements):
    """Return each sequence's token count, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


def test_best_two_fit_uses_fewer_bins_than_greedy_packing():
    # Without the swap step, greedy packing needs three bins: 5 + 4, 3 + 3 + 3 and 2.
    bins = [
        sorted(pattern.elements())
        for pattern, _ in best_two_fit(Counter([5, 4, 3, 3, 3, 2]), 10)
    ]
    assert bins == [[2, 3, 5], [3, 3, 4]]


def test_histogram_packing_matches_reference():
    rng = random.Random(1)
    for _ in range(400):
        capacity = rng.randrange(1, 40)
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=7), k=rng.randrange(40)
        )
        patterns = best_two_fit(Counter(lengths), capacity)
        bins = [
            sorted(pattern.elements())
            for pattern, count in patterns
            for _ in range(count)
        ]
        assert bins == reference_bin_packing(lengths, capacity)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**9 + 7919 * length**2 for length in range(1, 513)}
    patterns = list(best_two_fit(histogram, 512))
    packed_counts = Counter()
    for pattern, count in patterns:
        packed_counts.update(
            {length: copies * count for length, copies in pattern.items()}
        )
    assert packed_counts == histogram
    assert len(patterns) < 512 * 9


def test_packed_pieces_on_sample_corpus(spark, sample_source):
    result = queries.packed_pieces(spark, sample_source)
    pieces = reference_pieces(
        read_sample_table(sample_source, "documents", "doc_id", "text"), 2048
    )
    assert [dtype for _, dtype in result.dtypes] == ["bigint", "int", *["bigint"] * 5]
    assert rows(result, *result.columns[:5]) == [
        (*row[:4], crc32(row[4])) for row in pieces
    ]
    lengths = sequence_lengths(rows(result, "sequence_id", "offset", "length"))
    assert max(lengths) == 2048
    assert len(lengths) <= ceil(sum(lengths) / 2048) + 1


@pytest.mark.parametrize("is_empty", [False, True])
def test_sequences_contain_all_pieces_for_edge_case_and_empty_input(
    spread_spark, is_empty
):
    rng = random.Random(2)
    fuzzed_docs = [
        (i, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=20))) for i in range(100, 600)
    ]
    corpus = (
        []
        if is_empty
        else [*edge_case_documents(), *fuzzed_docs, (20, " a" * 63), (21, " a" * 64)]
    )
    docs_df = with_clashing_columns(documents(spread_spark, corpus))
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, queries.PACKING_TOKENIZER, 64), 64
    )
    assert rows(packed_df, *packed_df.columns[:5]) == reference_pieces(corpus, 64)
    assert all(
        n <= 64
        for n in sequence_lengths(rows(packed_df, "sequence_id", "offset", "length"))
    )
    sequence_bytes = collect_by_key(assemble_sequences(packed_df), "sequence_id", "ids")
    for sequence_id, offset, ids in rows(packed_df, "sequence_id", "offset", "ids"):
        assert sequence_bytes[sequence_id][4 * offset :].startswith(ids)


def test_preserves_extra_columns_and_assigns_distinct_positions_to_equal_lengths(spark):
    packed_df = pack_pieces(
        create_df(spark, "length int, number string, offset int", [(3, "x", -1)] * 7),
        10,
    )
    assert sequence_lengths(rows(packed_df, "sequence_id", "offset", "length")) == [
        9,
        9,
        3,
    ]
    assert rows(packed_df, "number") == [("x",)] * 7


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_df(spark, "length int", [[5], [length]]), 10)
