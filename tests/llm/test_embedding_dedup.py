from math import comb, inf, nan
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from rulebatch.llm import embedding_dedup, queries
from rulebatch.llm.embedding_dedup import Quantised, find_embedding_duplicates
from tests.brute_force import components
from tests.llm.corpora import embeddings, read_sample_table, with_clashing_columns
from tests.support import sort_rows, rows


def cosines(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def brute_force_dedup(records, threshold):
    ids, vectors, labels = map(np.array, zip(*records))
    adjacency = (
        (cosines(vectors) >= threshold)
        & (labels == labels[:, None])
        & (ids != ids[:, None])
    )
    component_ids = components(ids[np.argwhere(adjacency)].tolist())
    return sort_rows(
        (i, degree, component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    )


@pytest.mark.parametrize("size", [2, 64, 1500])
def test_cosine_upper_bounds_are_valid_and_tight(size):
    rng = np.random.default_rng(size)
    vectors = np.vstack(
        [rng.normal(size=(100, size)), rng.standard_cauchy((100, size))]
    )
    indices = pa.array(range(len(vectors)))
    columns = dict(node=indices, head=indices, copies=indices, embedding=list(vectors))
    quantised = Quantised.of(pa.record_batch(columns).to_struct_array())
    slack = quantised.upper_bounds(slice(None), slice(None)) - cosines(vectors)
    assert quantised.codes.dtype == np.int8
    assert slack.min() >= 0 and slack[:100, :100].max() < 0.03


@pytest.mark.parametrize("within", ["label", None])
def test_near_threshold_clusters_match_brute_force_across_tiles(spread_spark, within):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 32))[np.minimum(rng.integers(18, size=300), 11)]
    # This noise level puts about half of each cluster's pairs just below the threshold.
    vectors = [
        *(centroids + rng.normal(0, 0.15, centroids.shape)),
        *[centroids[0]] * 40,
    ]
    angles = np.arange(30) * 0.19
    vectors += list(
        np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    )
    ids = rng.permutation(len(vectors)).tolist()
    records = [
        (i, v.tolist(), int(within is not None and i % 4 == 0))
        for i, v in zip(ids, vectors)
    ]
    size_options = dict(block_components=70 * 32, tile_rows=16)
    result = find_embedding_duplicates(
        embeddings(spread_spark, records), 0.98, within, **size_options
    )
    assert rows(result) == brute_force_dedup(records, 0.98)


def test_prunes_most_block_pairs_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    clustered = rng.normal(rng.normal(size=(20, 32))[rng.integers(20, size=1900)], 0.15)
    vectors = np.vstack([clustered, rng.normal(size=(100, 32))]).tolist()
    records = [(i, vector, 0) for i, vector in enumerate(vectors)]
    with patch.object(
        embedding_dedup, "tiles", wraps=embedding_dedup.tiles
    ) as tiles_spy:
        result = find_embedding_duplicates(
            embeddings(spark, records), 0.98, block_components=50 * 32
        )
    assert rows(result) == brute_force_dedup(records, 0.98)
    assert tiles_spy.call_args.args[2].count() < comb(40, 2) / 4


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    singletons = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2, 100)]
    singletons += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    singletons += [(23, [1.0, 1.0, 0.0], 1), (24, [-1.0, -1.0], 1)]
    duplicates = [
        *[(3, [1.0, 1.0], 1)] * 2,
        (2, [1e300, 1e300], 1),
        (4, [1e-300, 1e-300], 1),
    ]
    # The cosine similarity of this pair is 49 / 50, exactly the threshold.
    at_threshold = [(7, [7.0, 1.0, 0.0], 5), (8, [7.0, 0.0, 1.0], 5)]
    input_df = embeddings(
        spark, [*singletons, *duplicates, *at_threshold, (None, [1.0, 1.0], 1)]
    )
    assert rows(
        find_embedding_duplicates(with_clashing_columns(input_df), 0.98, "label")
    ) == [
        (None, 0, None, True),
        *[(2, 3, 2, True), (3, 3, 2, False), (3, 3, 2, False), (4, 3, 2, False)],
        *[(7, 1, 7, True), (8, 1, 7, False)],
        *sorted((i, 0, i, True) for i, *_ in singletons),
    ]


def test_returns_no_rows_for_empty_input(spark):
    assert rows(find_embedding_duplicates(embeddings(spark, []), 0.98, "label")) == []


def test_sample_corpus_matches_brute_force(spark, sample_source):
    result = queries.vector_duplicates(spark, sample_source)
    records = read_sample_table(
        sample_source, "embeddings", "vec_id", "embedding", "label"
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert rows(result) == brute_force_dedup(records, 0.98)
