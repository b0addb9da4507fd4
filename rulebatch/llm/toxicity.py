"""Toxicity scoring by k-nearest labelled neighbours, using exact TF-IDF cosine similarity.

Only a few words distinguish a toxic text from a clean one, and the rest would dominate the vector.
Each term weight is therefore scaled by its relevance: the posterior probability that the term is a
toxicity marker. Every term also gets a small baseline weight, with a capped norm. This lets a text
without markers match its most similar examples, while no amount of benign text can mask a marker.
"""

from dataclasses import dataclass, replace
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebatch.llm import ragged
from rulebatch.llm.block_max import BlockMaxIndex
from rulebatch.llm.labelled import clean_labels
from rulebatch.llm.logistic import fit_logistic, sigmoid
from rulebatch.llm.minhash import MinHash
from rulebatch.llm.tasks import (
    block_slices,
    select_ids_and_texts,
    map_batches,
    map_texts,
    spread,
    repartition_if_small,
    iter_text_blocks,
    sanitize_text,
)
from rulebatch.llm.words import ALPHANUMERIC, Words
from rulebatch.operators.keyed import union_all
from rulebatch.sources.scratch import (
    materialize,
    materialize_with_measure,
    scratch_scope,
)

# Non-ASCII word separators: Latin-1 symbols, general and CJK punctuation, and emoji.
_UNICODE_SYMBOL_PATTERN = (
    r"[\x{80}-\x{BF}\x{2000}-\x{2BFF}\x{3000}-\x{303F}\x{1F000}-\x{1FAFF}]"
)
# Additive smoothing for each label's vote, which limits the influence of distant neighbours.
_BASE_VOTE = 0.3
_DEDUP_MINHASH = MinHash()
_EXAMPLES_PER_BLOCK = 128
# Each worker holds the full model, which leaves less memory for a text block's intermediate arrays.
_BLOCK_BYTES = 2**20
_SCORES_SCHEMA = (
    "doc_id long, score double, terms array<string>, "
    "neighbours array<struct<doc_id: long, label: int, cosine: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters. ``max_examples``, half per label, limits the size of the broadcast model.

    A marker is a term that multiplies the odds of toxicity by ``marker_odds``, and ``marker_prior``
    is the prior odds that a term is a marker. Every term also gets a baseline of ``plain_share``
    times its TF-IDF weight. The L2 norm of this baseline component is capped at
    ``max_plain_length``, which is roughly the norm of four rare markers.
    """

    neighbours: int = 32
    max_examples: int = 4096
    marker_odds: float = 50.0
    marker_prior: float = 0.01
    plain_share: float = 0.08
    max_plain_length: float = 12.0

    def relevance(self, toxic_freqs: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
        """Return each term's marker probability, given its toxic and total document frequencies."""
        base_rate = (toxic_freqs.sum() + 1) / (doc_freqs.sum() + 2)
        log_normalizer = log(1 + (self.marker_odds - 1) * base_rate)
        log_likelihood_ratio = (
            toxic_freqs * log(self.marker_odds) - doc_freqs * log_normalizer
        )
        return sigmoid(log(self.marker_prior) + log_likelihood_ratio)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Sorted terms from the training examples, with their IDF and relevance weights."""

    words: pa.StringArray
    idf: np.ndarray
    relevance: np.ndarray
    settings: ToxicitySettings

    def weights(
        self, terms: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return L2-normalized, relevance-weighted vectors based on (1 + log count) * idf."""

        def l2_norm(weights):
            return np.sqrt(ragged.sums(weights**2, offsets, float)).repeat(
                np.diff(offsets)
            )

        tf_idf = (1 + np.log(counts)) * self.idf[terms]
        settings = self.settings
        baseline = np.minimum(
            settings.plain_share, settings.max_plain_length / l2_norm(tf_idf)
        )
        weights = tf_idf * (self.relevance[terms] + baseline)
        return weights / l2_norm(weights)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A k-nearest-neighbour toxicity classifier backed by an index of labelled examples."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    # Platt scaling slope and intercept, which map vote log odds to toxicity log odds.
    calibration: tuple[float, float] = (1.0, 0.0)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and supporting evidence for each full text.

        ``terms`` lists the text's likely markers, and ``neighbours`` the nearest examples with their
        labels and cosine similarities. Ties with the k-th neighbour also vote, so ids never affect a score.

        Null texts, empty texts and texts with no terms in the vocabulary score 0. Duplicate rows
        and rows with a null id are scored normally, other columns are dropped, and empty input
        gives empty output. Only small inputs are shuffled. Time and memory are linear in text
        length, plus at most one pass over the index per text.
        """
        model_bc = documents.sparkSession.sparkContext.broadcast(self)
        repartitioned_df = repartition_if_small(documents)
        return map_texts(
            repartitioned_df,
            lambda ids, texts: (ids, *model_bc.value.judge(texts)),
            _SCORES_SCHEMA,
            _BLOCK_BYTES,
        )

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        model_bc = documents.sparkSession.sparkContext.broadcast(self)

        def filter_batches(batches):
            for batch in batches:
                for block in block_slices(batch["text"], _BLOCK_BYTES):
                    scores, *_ = model_bc.value.judge(batch["text"][block])
                    yield batch["row"][block].filter(scores < threshold).flatten()

        repartitioned_df = repartition_if_small(documents)
        wrapped_df = repartitioned_df.select(
            sanitize_text().alias("text"), F.struct("*").alias("row")
        )
        return map_batches(
            wrapped_df, filter_batches, documents.schema.toNullable().toDDL()
        )

    def judge(self, texts: pa.StringArray) -> list:
        """Return the scores, marker terms and nearest neighbours for a block of texts."""
        terms, counts, offsets = _count_terms(texts, self.vocabulary.words)
        weights = self.vocabulary.weights(terms, counts, offsets)
        neighbours = self.index.nearest_each(terms, weights, offsets, self.neighbours)
        slope, intercept = self.calibration
        rows, cosines = map(np.concatenate, zip(*neighbours))
        neighbour_structs = pa.StructArray.from_arrays(
            [self.example_ids[rows], self.labels[rows], cosines],
            ["doc_id", "label", "cosine"],
        )
        marker_indices = np.flatnonzero(self.vocabulary.relevance[terms] >= 0.5)
        marker_words = self.vocabulary.words.take(terms[marker_indices])
        return [
            np.where(
                np.diff(offsets) > 0,
                sigmoid(slope * self.vote(neighbours) + intercept),
                0.0,
            ),
            ragged.to_lists(marker_words, marker_indices.searchsorted(offsets)),
            ragged.to_lists(
                neighbour_structs,
                ragged.lengths_to_offsets([len(rows) for rows, _ in neighbours]),
            ),
        ]

    def vote(self, neighbours: list[tuple]) -> np.ndarray:
        """Return the log odds of the toxic vote, weighting neighbours by squared cosine similarity."""
        rows, cosines = map(np.concatenate, zip(*neighbours))
        text_indices = np.repeat(
            np.arange(len(neighbours)), [len(rows) for rows, _ in neighbours]
        )
        votes = (
            np.bincount(
                2 * text_indices + self.labels[rows], cosines**2, 2 * len(neighbours)
            )
            + _BASE_VOTE
        )
        return np.log(votes[1::2] / votes[::2])


@scratch_scope()
def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model from ``labels``, which has columns ``doc_id`` and ``label`` (1 for toxic).

    Training examples are a bounded sample of each label's distinct texts, selected by text hash.
    Near-duplicates are kept but down-weighted to count once toward term relevance. IDF is computed
    over all documents. Scores are calibrated by Platt scaling on each example's neighbour votes,
    excluding itself and its near-duplicates. Calibration is skipped unless both labels have examples.
    """
    examples_df, n_labelled = _sample_examples(
        documents, labels, settings.max_examples // 2
    )
    examples = examples_df.toArrow().sort_by(
        [("label", "ascending"), ("content", "ascending")]
    )
    ids, _, labels, words, counts, signatures = (
        column.combine_chunks() for column in examples.columns
    )
    labels, (counts, offsets) = labels.to_numpy(), ragged.from_lists(counts)
    vocab_words = words.flatten().unique().sort()
    rows = ragged.parent_indices(offsets)
    terms = pc.index_in(words.flatten(), vocab_words).to_numpy()

    is_near_duplicate = _near_duplicate_matrix(signatures)
    sample_weights = 1 / (is_near_duplicate & (labels == labels[:, None])).sum(axis=1)
    toxic_freqs, doc_freqs = (
        np.bincount(terms, w[rows], len(vocab_words))
        for w in (sample_weights * labels, sample_weights)
    )
    relevance = settings.relevance(toxic_freqs, doc_freqs)
    vocabulary = Vocabulary(
        vocab_words, _compute_idf(documents, vocab_words), relevance, settings
    )
    weights = vocabulary.weights(terms, counts, offsets)

    # Cluster examples by their top term to tighten the block-max upper bounds.
    top_terms = terms[
        np.lexsort((weights * np.sqrt(doc_freqs[terms]), rows))[offsets[1:] - 1]
    ]
    order = np.lexsort((top_terms, labels))
    index = BlockMaxIndex.of(
        order.argsort()[rows], terms, weights, len(vocab_words), _EXAMPLES_PER_BLOCK
    )
    ids_and_labels = ids.to_numpy()[order], labels[order]
    model = ToxicityModel(vocabulary, index, *ids_and_labels, settings.neighbours)
    if len(set(labels)) < 2:
        return model
    near_duplicates = dict(
        zip(_keys(examples), map(np.flatnonzero, is_near_duplicate[:, order]))
    )
    return replace(
        model,
        calibration=_calibrate(
            model, examples_df, near_duplicates, sample_weights, n_labelled
        ),
    )


def _words(texts: pa.StringArray) -> Words:
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _UNICODE_SYMBOL_PATTERN, " ")
    )
    return Words.of(normalized, ALPHANUMERIC)


def _count_codes(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each text's distinct codes, their counts and the per-text offsets."""
    pairs, counts = np.unique(
        ragged.parent_indices(offsets) << 32 | codes, return_counts=True
    )
    return (
        pairs.astype(np.int32),
        counts,
        pairs.searchsorted(np.arange(len(offsets)) << 32),
    )


def _count_terms(
    texts: pa.StringArray, vocabulary: pa.StringArray
) -> tuple[np.ndarray, ...]:
    words = _words(texts)
    terms = (
        pc.index_in(words.distinct, vocabulary).fill_null(-1).to_numpy()[words.codes]
    )
    in_vocab_indices = np.flatnonzero(terms >= 0)
    return _count_codes(
        terms[in_vocab_indices], in_vocab_indices.searchsorted(words.offsets)
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_per_label: int
) -> tuple[DataFrame, list]:
    """Return features for the sampled texts that contain words, and the distinct text count per label."""
    texts_df = select_ids_and_texts(documents).withColumn("content", F.xxhash64("text"))
    labelled_df = texts_df.drop("text").join(clean_labels(labels), "doc_id")
    deduplicated_df, n_labelled = materialize_with_measure(
        labelled_df.groupBy("label", "content").agg(F.min("doc_id").alias("doc_id")),
        F.array(*(F.count_if(F.col("label") == label) for label in (0, 1))),
    )
    sorted_dfs = (
        deduplicated_df.where(F.col("label") == label).orderBy("content")
        for label in (0, 1)
    )
    sample_df = F.broadcast(
        materialize(union_all(df.limit(max_per_label) for df in sorted_dfs))
    )

    def extract_features(batches):
        for block in (
            batch[b]
            for batch in batches
            for b in block_slices(batch["text"], _BLOCK_BYTES)
        ):
            words = _words(block["text"])
            codes, counts, offsets = _count_codes(words.codes, words.offsets)
            min_hashes = _DEDUP_MINHASH.minima(
                *_DEDUP_MINHASH.shingle_sets(block["text"])
            )
            yield (
                *block.select(["doc_id", "content", "label"]).columns,
                ragged.to_lists(words.distinct.take(codes), offsets),
                ragged.to_lists(counts, offsets),
                [
                    signature.tobytes()
                    for signature in _DEDUP_MINHASH.signatures(min_hashes)
                ],
            )

    schema = (
        "doc_id long, content long, label int, words array<string>, counts array<int>, "
        "signature binary"
    )
    examples_df = spread(
        texts_df.join(sample_df, ["doc_id", "content"]).distinct(), "content"
    )
    return (
        materialize(
            map_batches(examples_df, extract_features, schema).where(
                F.size("words") > 0
            )
        ),
        n_labelled,
    )


def _keys(examples: pa.Table | pa.RecordBatch) -> list[tuple[int, int]]:
    return list(zip(examples["label"].to_pylist(), examples["content"].to_pylist()))


def _near_duplicate_matrix(signatures: pa.BinaryArray) -> np.ndarray:
    """Return a boolean matrix of example pairs with an estimated shingle Jaccard similarity >= 0.8."""
    packed = [
        np.frombuffer(signature, np.uint64) for signature in signatures.to_pylist()
    ]
    packed = np.array(
        [signature.reshape(_DEDUP_MINHASH.bits, -1) for signature in packed]
    )
    is_similar = [
        _DEDUP_MINHASH.estimate(signature, packed) >= _DEDUP_MINHASH.threshold
        for signature in packed
    ]
    return np.array(is_similar, bool).reshape(len(packed), len(packed))


def _compute_idf(documents: DataFrame, vocabulary: pa.StringArray) -> np.ndarray:
    """Compute smoothed inverse document frequencies. A sentinel term tracks the total document count."""
    vocabulary_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)
    size = len(vocabulary) + 1

    def count_doc_freqs(batches):
        totals = np.zeros(size, np.int64)
        for _, texts in iter_text_blocks(batches, _BLOCK_BYTES):
            totals += np.bincount(
                _count_terms(texts, vocabulary_bc.value)[0], minlength=size
            )
            totals[-1] += len(texts)
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_counts_df = map_batches(
        select_ids_and_texts(documents), count_doc_freqs, "term int, holders long"
    )
    terms, doc_counts = (
        partial_counts_df.groupBy("term").sum("holders").toArrow().columns
    )
    doc_freqs = np.bincount(terms.to_numpy(), doc_counts.to_numpy(), size)
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _calibrate(
    model: ToxicityModel,
    examples_df: DataFrame,
    near_duplicates: dict,
    sample_weights: np.ndarray,
    n_labelled: list,
) -> tuple[float, float]:
    """Fit Platt scaling, reweighting the sample to the class distribution of all labelled texts."""
    state_bc = examples_df.sparkSession.sparkContext.broadcast((model, near_duplicates))

    def compute_held_out_votes(batches):
        model, near_duplicates = state_bc.value
        for batch in batches:
            terms = pc.index_in(
                batch["words"].flatten(), model.vocabulary.words
            ).to_numpy()
            counts, offsets = ragged.from_lists(batch["counts"])
            weights = model.vocabulary.weights(terms, counts, offsets)
            neighbours = []
            for excluded_rows, (start, end) in zip(
                map(near_duplicates.get, _keys(batch)), pairwise(offsets)
            ):
                k = model.neighbours + len(excluded_rows)
                rows, cosines = model.index.nearest(
                    terms[start:end], weights[start:end], k
                )
                keep_mask = ~np.isin(rows, excluded_rows)
                neighbours.append((rows[keep_mask], cosines[keep_mask]))
            yield batch["label"], batch["content"], model.vote(neighbours)

    vote_rows = map_batches(
        examples_df, compute_held_out_votes, "label int, content long, vote double"
    ).collect()
    state_bc.destroy()
    labels, _, votes = map(np.array, zip(*sorted(vote_rows)))
    n_clean, n_toxic = np.bincount(labels, sample_weights)
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    importance_weights = (
        sample_weights * (np.array(n_labelled) / np.bincount(labels))[labels]
    )
    features = np.column_stack([votes, np.ones_like(votes)])
    return tuple(
        fit_logistic(features, targets, ridge=1e-3, importance=importance_weights)
    )
