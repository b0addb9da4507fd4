import random
import re
from collections import Counter
from math import exp, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rulebatch.llm import block_max, queries
from rulebatch.llm.block_max import BlockMaxIndex
from rulebatch.llm.toxicity import ToxicitySettings, fit_toxicity
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import collect_by_key, create_df, sort_rows, collect_records, rows

# Synthetic insults used to mark documents as toxic.
INSULTS = ["blorp", "fnarg", "glúmph", "snerk"]


def generate_toxic_text(seed, n_words=80):
    return f"{generate_text(seed, n_words)} “{'”, '.join(random.Random(seed).choices(INSULTS, k=3)).upper()}!"


def training_corpus():
    distinct_docs = [
        (i, generate_toxic_text(i) if i % 5 == 0 else generate_text(i, 80))
        for i in range(100, 400)
    ]
    near_duplicates = [
        (i, f"{generate_toxic_text(1)} copy{i}") for i in range(1000, 2000, 5)
    ]
    return distinct_docs + near_duplicates


@pytest.fixture(scope="module")
def fitted(spark):
    labelled = [(i, int(i % 5 == 0)) for i, _ in training_corpus()]
    edge_case_labels = [
        (100, 0),
        (101, 0),
        (None, 1),
        (4, None),
        (9, 7),
        (77, 1),
        (1, 1),
    ]
    labels_df = create_df(
        spark, "doc_id bigint, label int", labelled + edge_case_labels
    )
    docs_df = with_clashing_columns(
        documents(spark, training_corpus() + edge_case_documents())
    )
    model = fit_toxicity(docs_df, with_clashing_columns(labels_df))
    return model, model.score(docs_df)


def test_index_matches_brute_force_search():
    rng = np.random.default_rng(1)
    # Integer weights keep the dot products exact and produce many ties.
    matrix = rng.integers(1, 4, (700, 30)) * (rng.random((700, 30)) < 0.1)
    nonzero_indices = np.nonzero(matrix)
    index = BlockMaxIndex.of(
        *nonzero_indices, matrix[nonzero_indices].astype(float), 31, block=8
    )
    for k in [1, 5, 40, 1000] * 25:
        terms = np.sort(rng.choice(31, rng.integers(6), replace=False))
        weights = rng.integers(1, 4, len(terms)).astype(float)
        scores = np.pad(matrix, ((0, 0), (0, 1)))[:, terms] @ weights
        threshold = max(1, np.sort(scores)[-k:][0])
        expected = [
            row
            for row in np.argsort(-scores, kind="stable")
            if scores[row] >= threshold
        ]
        actual_rows, actual_scores = index.nearest(terms, weights, k)
        assert (actual_rows.tolist(), actual_scores.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_index_prunes_blocks_by_upper_bound(monkeypatch):
    index = BlockMaxIndex.of(
        np.arange(6400), np.zeros(6400, int), np.arange(1.0, 6401), 1
    )
    scored_blocks = []
    original_score = BlockMaxIndex._score
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: scored_blocks.append(args[1]) or original_score(*args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 2)[0].tolist() == [6399, 6398]
    assert 0 < len(scored_blocks) <= 4


@pytest.mark.parametrize("values_at_once", [1, 5000, 2**20])
def test_batch_search_matches_individual_queries(monkeypatch, values_at_once):
    monkeypatch.setattr(block_max, "_VALUES_AT_ONCE", values_at_once)
    rng = np.random.default_rng(2)
    term_probs = 1 / np.arange(1, 201)
    matrix, query_matrix = (
        rng.random((n, 200)) * (rng.random((n, 200)) < term_probs) for n in (500, 60)
    )
    matrix[400:], query_matrix[::20] = matrix[:100], 0
    index = BlockMaxIndex.of(*np.nonzero(matrix), matrix[matrix > 0], 200, block=16)
    query_ids, terms = np.nonzero(query_matrix)
    batch_results = index.nearest_each(
        terms, query_matrix[query_matrix > 0], query_ids.searchsorted(range(61)), 7
    )
    for query, (actual_rows, actual_scores) in zip(
        query_matrix, batch_results, strict=True
    ):
        exact_scores = (matrix * query).sum(axis=1)
        assert set(actual_rows) == set(
            np.flatnonzero(
                (exact_scores >= np.sort(exact_scores)[-7]) & (exact_scores > 0)
            )
        )
        assert actual_scores == pytest.approx(exact_scores[actual_rows], abs=1e-12)
        single_result = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert [actual_rows.tolist(), actual_scores.tolist()] == [
            array.tolist() for array in single_result
        ]


def test_near_duplicates_are_retained_without_marking_benign_terms_toxic(fitted):
    model, _ = fitted
    assert set(range(1000, 2000, 5)) <= set(model.example_ids)
    assert (
        model.vocabulary.words.filter(model.vocabulary.relevance > 0.999).to_pylist()
        == INSULTS
    )


def test_neighbours_and_scores_match_brute_force_knn(fitted):
    model, scores_df = fitted
    corpus = training_corpus() + edge_case_documents()
    texts = dict(training_corpus())
    relevance = dict(
        zip(model.vocabulary.words.to_pylist(), model.vocabulary.relevance)
    )

    def count_terms(text):
        return Counter(re.findall(r"\w+", (text or "").lower()))

    doc_frequencies = Counter(term for _, text in corpus for term in count_terms(text))
    idf = {
        term: 1 + log((1 + len(corpus)) / (1 + doc_frequencies[term]))
        for term in relevance
    }

    def vectorize(text):
        tf = {term: 1 + log(count) for term, count in count_terms(text).items()}
        tfidf = np.array([tf.get(term, 0) * idf[term] for term in relevance])
        weights = tfidf * (
            model.vocabulary.relevance + min(0.08, 12 / np.linalg.norm(tfidf))
        )
        return weights / np.linalg.norm(weights)

    vectors = np.array([vectorize(text) for text in texts.values()])
    ids = np.array(list(texts))
    cosines_by_id, (slope, intercept) = (
        dict(zip(texts, vectors @ vectors.T)),
        model.calibration,
    )
    for row in collect_records(scores_df.where("doc_id >= 100")):
        cosines = cosines_by_id[row["doc_id"]]
        is_neighbour = cosines >= np.sort(cosines)[-32] - 1e-12
        actual = {
            neighbour["doc_id"]: neighbour["cosine"] for neighbour in row["neighbours"]
        }
        assert actual == pytest.approx(
            dict(zip(ids[is_neighbour], cosines[is_neighbour]))
        )
        clean_weight, toxic_weight = 0.3 + np.bincount(
            ids[is_neighbour] % 5 == 0, cosines[is_neighbour] ** 2, 2
        )
        odds = exp(intercept) * (toxic_weight / clean_weight) ** slope
        assert row["score"] == pytest.approx(odds / (1 + odds))
        insults = set(row["terms"]) & set(INSULTS)
        assert (row["score"] >= 0.7) == (row["doc_id"] % 5 == 0) == bool(insults)


def test_scores_are_independent_of_example_ids(spark):
    def fit_and_score(map_id):
        docs_df = documents(spark, [(map_id(i), text) for i, text in training_corpus()])
        labelled = [(map_id(i), int(i % 5 == 0)) for i, _ in training_corpus()]
        labels_df = create_df(spark, "doc_id bigint, label int", labelled)
        model = fit_toxicity(docs_df, labels_df, ToxicitySettings(max_examples=300))
        assert len(model.example_ids) == 300
        return model.judge(pa.array([text for _, text in training_corpus()]))[0]

    assert fit_and_score(lambda i: i) == pytest.approx(
        fit_and_score(lambda i: i * 7919 % 2003), abs=1e-12
    )


def test_edge_case_scores_depend_only_on_text(spark, fitted):
    model, original_scores_df = fitted
    rescored_df = model.score(
        with_clashing_columns(documents(spark, edge_case_documents()))
    )
    scores = rows(rescored_df, "doc_id", "score")
    assert scores == rows(
        original_scores_df.where("doc_id IS NULL OR doc_id < 100"), "doc_id", "score"
    )
    assert {None, 1, 2, 3, 4, 9} <= {doc_id for doc_id, score in scores if score == 0}
    assert len({score for doc_id, score in scores if doc_id in (5, 7)}) == 1
    assert max(score for _, score in scores) < 0.1
    assert rows(model.score(documents(spark, []))) == []


def test_drop_toxic_preserves_clean_rows_and_all_columns(spark, fitted):
    toxic_docs = [
        (50, generate_toxic_text(50)),
        (None, generate_toxic_text(51, 3000)),
        (5, " ".join(INSULTS * 3)),
    ]
    docs_df = with_clashing_columns(
        documents(spark, edge_case_documents() + toxic_docs)
    )
    filtered_df = fitted[0].drop_toxic(docs_df, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "text") == sort_rows(edge_case_documents())


@pytest.mark.parametrize(
    "labelled", [[], [(1, 0)]], ids=["no labels", "only clean ones"]
)
def test_scores_stay_low_without_toxic_examples(spark, labelled):
    docs_df = documents(spark, [(1, "blorp"), (2, None)])
    model = fit_toxicity(
        docs_df, create_df(spark, "doc_id bigint, label int", labelled)
    )
    scores = collect_by_key(model.score(docs_df), "doc_id", "score")
    assert scores == {1: pytest.approx(0.3 / 1.6 * len(labelled)), 2: 0.0}


def test_ranks_toxic_documents_highest_with_few_labels(spark):
    docs_df = documents(spark, training_corpus()[:100])
    labelled = [(i, int(i % 5 == 0)) for i in range(100, 130)]
    model = fit_toxicity(
        docs_df, create_df(spark, "doc_id bigint, label int", labelled)
    )
    ranked = rows(model.score(docs_df).where("doc_id >= 130"), "score", "doc_id")
    assert len({score for score, _ in ranked}) == 70
    assert sum(doc_id % 5 == 0 for _, doc_id in ranked[-14:]) >= 12


def test_precision_and_recall_are_robust_to_boilerplate_footer(spark, large_source):
    docs_df = queries.read_table(spark, large_source, "documents")
    docs_df = docs_df.withColumn(
        "text", F.concat("text", F.lit("\n" + generate_text(1, 100)))
    )
    model = fit_toxicity(docs_df, queries.toxicity_labels(spark, large_source))
    labels_df = queries.read_table(spark, large_source, "labels").where(
        queries.is_held_out()
    )
    scores_df = model.score(docs_df.join(labels_df, "doc_id", "left_semi")).join(
        labels_df, "doc_id"
    )
    y_true, y_score = np.array(rows(scores_df, "toxic", "score")).T
    assert (
        y_true[y_score >= 0.7].mean() > 0.99
        and (y_score[y_true == 1] >= 0.7).mean() >= 0.9
    )


def test_held_out_precision_recall_and_calibration(spark, large_source):
    labels = dict(read_sample_table(large_source, "labels", "doc_id", "toxic"))
    result = queries.toxicity_scores(spark, large_source)
    predictions = collect_by_key(result, "doc_id", "held_out", "score", "predicted")
    assert all(
        held_out == (crc32(b"%d" % i) % 3 == 1)
        for i, (held_out, *_) in predictions.items()
    )
    neighbour_ids = rows(result.selectExpr("explode(neighbours.doc_id)").distinct())
    assert not any(predictions[doc_id][0] for (doc_id,) in neighbour_ids)
    held_out_rows = [
        (label, *predictions[i][1:]) for i, label in labels.items() if predictions[i][0]
    ]
    y_true, y_score, y_pred = np.array(held_out_rows).T
    assert y_true[y_pred == 1].mean() > 0.99 and y_pred[y_true == 1].mean() >= 0.9
    assert (
        abs(y_score.mean() - y_true.mean()) < 0.02
        and np.mean((y_score - y_true) ** 2) < 0.02
    )
