from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pytest

from rulebatch.llm import queries
from rulebatch.llm.bit_sliced import BitSlicedIndex
from rulebatch.llm.integer_vectors import filter_finite_vectors
from rulebatch.specs import sql_for
from tests.llm.corpora import embeddings, with_clashing_columns
from tests.support import assert_matches_sql, physical_plan, rows


def brute_force_top_k(vectors, query_ids, k):
    quantised = {
        i: [floor(64 * Fraction(x)) for x in vector] for i, vector in vectors.items()
    }
    results = []
    for query_id in sorted(query_ids):
        dot_products = {
            i: sum(map(int.__mul__, quantised[query_id], v))
            for i, v in quantised.items()
        }
        top_k_ids = sorted(
            dot_products.keys() - {query_id}, key=lambda i: (-dot_products[i], i)
        )[:k]
        results += [
            (query_id, rank, i, dot_products[i]) for rank, i in enumerate(top_k_ids, 1)
        ]
    return results


@pytest.mark.parametrize("spread", [0.01, 0.3, 1e6], ids=["many ties", "usual", "huge"])
def test_multi_block_search_matches_brute_force(spread_spark, spread):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(0, spread, 7).tolist() for i in range(-50, 250)}
    finite_df = filter_finite_vectors(
        embeddings(spread_spark, [(i, v, 0) for i, v in vectors.items()])
    )
    index = BitSlicedIndex.build(finite_df, block_components=70 * 7)
    result = index.search(
        finite_df.where("vec_id % 10 = 0"), k=9, block_components=8 * 7
    )
    assert rows(result) == brute_force_top_k(vectors, range(-50, 250, 10), 9)
    assert "Partial" in physical_plan(result) and "Cartesian" not in physical_plan(
        result
    )


def test_handles_edge_case_vectors(spark):
    valid_vectors = dict(
        enumerate([[1.0, -0.01], [0.0, 0.0], [], [-1.0], [0.5, 0.5, 2.0], [1.0, -0.01]])
    )
    invalid_vectors = [None, [1.0, None], [nan, 1.0], [-inf, 1.0]]
    records = [
        *(
            (i, vector, None)
            for i, vector in [*valid_vectors.items(), *enumerate(invalid_vectors, 10)]
        ),
        *[(5, valid_vectors[5], None), (4, [0.25], None), (None, [9.0, 9.0], None)],
    ]
    finite_df = filter_finite_vectors(with_clashing_columns(embeddings(spark, records)))
    result = BitSlicedIndex.build(finite_df, block_components=6).search(finite_df, k=20)
    assert rows(result) == brute_force_top_k(valid_vectors, valid_vectors, 20)


def test_ranking_is_exact_when_scores_overflow_int64(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(0, 10.0 ** (i % 17), 3).tolist() for i in range(50)}
    # Against the last vector, the other three score 2^63, -2^63 and 2^63 - 1.
    boundary_vectors = [[2.0**25], [-(2.0**25)], [2.0**25, 1 / 64], [2.0**26, -1 / 64]]
    overflow_vectors = [
        [1 / 64, 0.0],
        [1e17, 0.0],
        [1e30, -1.0],
        [1e30, 1.0],
        [-1.7e308, 3e38, 1.0],
    ]
    vectors |= dict(enumerate(boundary_vectors + overflow_vectors, 50))
    finite_df = filter_finite_vectors(
        embeddings(spark, [(i, v, 0) for i, v in vectors.items()])
    )
    index = BitSlicedIndex.build(finite_df, block_components=1500)
    for k in 3, 60:
        assert rows(index.search(finite_df, k)) == [
            (*fields, score if -(2**63) <= score < 2**63 else None)
            for *fields, score in brute_force_top_k(vectors, vectors, k)
        ]


@pytest.mark.parametrize("table", [[], [(0, [1.0], 0)]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, table):
    finite_df = filter_finite_vectors(embeddings(spark, table))
    assert rows(BitSlicedIndex.build(finite_df).search(finite_df, k=3)) == []


def test_sample_corpus_matches_sql(spark, sample_source):
    result = queries.nearest_vectors(spark, sample_source)
    assert_matches_sql(result, sample_source, sql_for("nearest_vectors"))
