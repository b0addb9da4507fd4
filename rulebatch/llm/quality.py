"""Importance resampling to select documents that resemble a target corpus.

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
weight is its likelihood ratio under the two models (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023). Case is preserved and runs of symbols count as words, since both
help identify low-quality text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebatch.llm import ragged
from rulebatch.llm.tasks import (
    select_ids_and_texts,
    map_batches,
    map_texts,
    iter_text_blocks,
)
from rulebatch.llm.words import ALPHANUMERIC_OR_SYMBOLS, Words
from rulebatch.operators.ordered import add_sequential_id
from rulebatch.sources.scratch import materialize


def fit_log_ratios(
    target_df: DataFrame, raw_df: DataFrame, n_buckets: int = 10_000
) -> np.ndarray:
    """Return the log ratio of target to raw corpus probability for each hash bucket.

    Both models count every input text. The target is smoothed towards the raw corpus, so an empty
    target gives uniform weights. Every ratio is also 1 if both inputs are empty.
    """
    raw_counts = _count_ngrams(raw_df, n_buckets)
    target_counts = _count_ngrams(target_df, n_buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    target_probs = (target_counts + n_buckets * raw_probs) / (
        target_counts.sum() + n_buckets
    )
    return np.log(target_probs / raw_probs)


def compute_importance_weights(
    documents: DataFrame, log_ratios: np.ndarray
) -> DataFrame:
    """Return ``doc_id``, ``n_ngrams`` and ``log_weight`` for each full text, without a shuffle.

    Returns one row per input row, including duplicates and null ids. A null or empty text has no
    n-grams and a log weight of 0. Other columns are dropped, and empty input gives empty output.
    Time and memory are linear in text length, even for very long texts.
    """

    def compute_log_weights(doc_ids, texts):
        ngrams_by_order = _hash_ngrams(texts, len(log_ratios))
        counts = sum(np.diff(offsets) for _, offsets in ngrams_by_order)
        log_weights = sum(
            ragged.sums(log_ratios[bucket_ids], offsets, float)
            for bucket_ids, offsets in ngrams_by_order
        )
        return doc_ids, counts, log_weights

    return map_texts(
        documents, compute_log_weights, "doc_id long, n_ngrams long, log_weight double"
    )


def gumbel_top_k(weights_df: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Flag a weighted sample of ``k`` rows without replacement, or all rows if there are fewer.

    Adds or replaces ``gumbel_key``, the log weight plus Gumbel noise; ``draw``, the 1-based rank by
    that key; and ``kept``, true for the top ``k`` rows. The noise is a hash of the seed, id and
    weight, so the sample is deterministic across reruns and retries. Duplicate rows tie, and each
    gets its own rank. Empty input gives empty output.
    """
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "log_weight")
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    gumbel_key = F.col("log_weight") - F.log(-F.log(uniform))
    # Materialize first: the sort samples its input and would otherwise compute each weight twice.
    keyed_df = materialize(
        weights_df.select(gumbel_key.alias("key"), F.struct("*").alias("row"))
    )
    output_row = (
        F.col("row")
        .withField("gumbel_key", F.col("key"))
        .withField("draw", F.col("draw"))
        .withField("kept", F.col("draw") <= k)
    )
    ranked_df = add_sequential_id(keyed_df, "draw", [F.desc("key"), "row.doc_id"])
    return ranked_df.select(output_row.alias("row")).select("row.*")


def _count_ngrams(documents: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches):
        totals = np.zeros(n_buckets, np.int64)
        for _, texts in iter_text_blocks(batches):
            for bucket_ids, _ in _hash_ngrams(texts, n_buckets):
                totals += np.bincount(bucket_ids, minlength=n_buckets)
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts_df = map_batches(
        select_ids_and_texts(documents), count_partition, "bucket long, n long"
    )
    bucket_counts = (
        partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    return np.bincount(
        bucket_counts["bucket"].to_numpy(), bucket_counts["n"].to_numpy(), n_buckets
    )


def _hash_ngrams(
    texts: pa.StringArray, n_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return bucket ids and per-text offsets, first for unigrams and then for bigrams."""
    words = Words.of(texts, ALPHANUMERIC_OR_SYMBOLS)
    ngrams_by_order = words.ngrams(1), words.ngrams(2)
    return [
        ((hashes % np.uint64(n_buckets)).view(np.int64), offsets)
        for hashes, offsets in ngrams_by_order
    ]
