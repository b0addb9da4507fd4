"""Check that each text operator processes a multi-megabyte document without truncation."""

import pytest
from pyspark.sql import functions as F

from rulebatch.llm import packing, pii, quality, queries
from rulebatch.llm.fill_in_middle import FillInMiddleConfig
from rulebatch.llm.line_dedup import remove_repeated_lines
from rulebatch.llm.minhash import find_near_duplicates
from rulebatch.llm.segmentation import encode_n_best
from rulebatch.llm.substring_dedup import remove_repeated_passages
from rulebatch.llm.token_counts import count_tokens
from rulebatch.llm.toxicity import fit_toxicity
from rulebatch.sources.scratch import materialize
from tests.llm.corpora import documents, generate_text
from tests.support import collect_by_key, create_df, rows

WORD_COUNT = 820_000
# The toxic term and the email address are synthetic.
BODY = generate_text(1, WORD_COUNT)
ENDING = f"{generate_text(2, 48)} blorp jo@example.com"


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a short document and a long one that has it as a suffix."""
    assert len(BODY) > 4 * 2**20
    return materialize(documents(spark, [(1, ENDING), (2, f"{BODY}\n{ENDING}")]))


def test_counts_and_packs_all_tokens(spark, corpus):
    counts_df = count_tokens(
        corpus.union(documents(spark, [(3, BODY)])), queries.COUNTING_TOKENIZER
    )
    ending_tokens, total_tokens, body_tokens = collect_by_key(
        counts_df, "doc_id", "n_tokens"
    ).values()
    assert total_tokens == body_tokens + ending_tokens > WORD_COUNT
    chunks_df = packing.tokenize_and_split(corpus, queries.PACKING_TOKENIZER)
    (_, _, ending_ids), *_, (_, last_chunk_index, last_chunk_ids) = rows(
        chunks_df, "doc_id", "piece", "ids"
    )
    assert last_chunk_ids.endswith(ending_ids) and last_chunk_index > WORD_COUNT // 2048


def test_removes_duplicates_at_end_of_document(corpus):
    assert rows(remove_repeated_lines(corpus).select("n_removed_lines")) == [(0,), (4,)]
    word_counts_df = remove_repeated_passages(corpus).select("n_words", "n_removed")
    assert rows(word_counts_df) == [(50, 50), (WORD_COUNT + 50, 50)]


def test_finds_near_duplicate(spark, corpus):
    result = find_near_duplicates(corpus.union(documents(spark, [(3, BODY)])))
    assert collect_by_key(result, "doc_id", "component_id") == {1: 1, 2: 2, 3: 2}


def test_classifiers_score_entire_document(spark, corpus):
    weights_df = quality.compute_importance_weights(
        corpus, quality.fit_log_ratios(corpus, corpus)
    )
    ending_ngrams, total_ngrams = collect_by_key(
        weights_df, "doc_id", "n_ngrams"
    ).values()
    assert total_ngrams == ending_ngrams + 2 * WORD_COUNT
    examples = [(i, generate_text(i, 60) + " blorp" * (i % 2)) for i in range(10, 40)]
    labels_df = create_df(
        spark, "doc_id bigint, label int", [(i, i % 2) for i, _ in examples]
    )
    scores_df = fit_toxicity(documents(spark, examples), labels_df).score(corpus)
    assert "blorp" in collect_by_key(scores_df, "doc_id", "terms")[2]


def test_masks_pii_at_end_of_document(corpus):
    masked_df = pii.mask_personal_data(
        corpus, pii.fit_span_classifier(corpus.where("doc_id = 1"))
    )
    assert (
        rows(masked_df.select(F.right("text", F.lit(13)))) == [("blorp <EMAIL>",)] * 2
    )


def test_encodings_round_trip(corpus):
    encoded_df = encode_n_best(corpus, queries.PIECE_MODEL, n=2)
    assert rows(encoded_df.select("round_trip")) == [(True,)] * 4
    fim_config = FillInMiddleConfig(percent=100)
    restored_col = fim_config.restored(F.col("output"), F.col("form")).alias("text")
    assert rows(fim_config.transform(corpus).select("doc_id", restored_col)) == rows(
        corpus
    )
