"""PII detection and masking using weak supervision.

Labelers vote on candidate spans. Expectation-maximisation estimates each labeler's reliability from
vote agreement across the corpus (Dawid and Skene, 1979), and the resulting labels train a span
classifier (Ratner et al., "Data Programming", 2016). Text is processed with built-in Spark
functions only. The models are fitted to a table of vote patterns and a sample, both of bounded size.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.functions.rows import let
from rulebatch.llm.expressions import evaluate_once, prefix_scan
from rulebatch.llm.logistic import fit_logistic, sigmoid
from rulebatch.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    PiiKind,
    lookup_by_kind,
)
from rulebatch.sources.scratch import materialize

# Prior for each labeler: a pseudo-count of votes and the fraction of them that are correct.
_PRIOR_VOTES, _PRIOR_RELIABILITY = 10, 0.8
# Clip reliabilities: labelers are correlated, so agreement and disagreement are not conclusive.
_RELIABILITY_RANGE = (0.65, 0.95)
_CONTEXT_CHARACTERS = 40
_HASHED_FEATURES = 256
_N_FEATURES = len(LABELERS) + _HASHED_FEATURES


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression model with one weight per labeler and per hashed span feature."""

    reliabilities: Mapping[str, float]
    weights: Sequence[float]

    def spans(self, text: Column, threshold: float = 0.6) -> Column:
        """Return PII spans as structs of ``kind``, ``start``, ``end`` and ``probability``.

        Offsets are in code points with an exclusive end, and spans are sorted by kind, then start.
        Valid spans of the base kinds are always included and may overlap. Other spans are included
        if their probability meets the threshold and no other span covers them. A null text has no
        spans.
        """
        weights = F.from_json(F.lit(json.dumps(list(self.weights))), "array<double>")

        def classify_span(span):
            log_odds = F.aggregate(
                span.features, F.lit(0.0), lambda acc, i: acc + weights[i]
            )
            probability = 1 / (1 + F.exp(-log_odds))
            is_accepted = F.when(_is_base_kind(span), span.valid).otherwise(
                probability >= threshold
            )
            scored_span = _named_struct(
                kind=span.kind, start=span.start, end=span.end, probability=probability
            )
            return F.when(is_accepted, scored_span)

        def resolve_kind_name(span):
            return span.withField(
                "kind", F.lit([kind.name for kind in KINDS])[span.kind]
            )

        accepted_spans = F.array_compact(
            F.transform(find_candidate_spans(text), classify_span)
        )
        filtered_spans = F.filter(
            _sort_spans(accepted_spans),
            lambda s: _is_base_kind(s) | (s.end > s.covered),
        )
        return F.transform(
            F.sort_array(filtered_spans),
            lambda span: resolve_kind_name(span).dropFields("covered"),
        )


def fit_span_classifier(
    documents: DataFrame, max_examples: int = 10_000
) -> SpanClassifier:
    """Fit a span classifier on unlabeled text. With no candidates, labelers keep their prior.

    Reliabilities are estimated from the votes on all candidates in all documents. The classifier is
    trained on at most ``max_examples`` distinct candidates, sampled by hash.
    """
    candidates_df = documents.select(F.inline(find_candidate_spans(F.col("text"))))
    feature_counts_df = materialize(candidates_df.groupBy("features").count())
    active_labelers = F.filter("features", lambda feature: feature < len(LABELERS))
    vote_patterns = sorted(
        feature_counts_df.groupBy(active_labelers).sum("count").collect()
    )
    reliabilities = estimate_reliabilities(
        _build_vote_matrix(
            _build_indicator_matrix([indices for indices, _ in vote_patterns])
        ),
        np.array([n for _, n in vote_patterns]),
    )
    sample = feature_counts_df.orderBy(F.xxhash64("features"), "features").take(
        max_examples
    )
    # Add one synthetic example per labeler so that labelers too rare to be sampled get a weight.
    features = _build_indicator_matrix(
        [row.features for row in sample] + [[i] for i in range(len(LABELERS))]
    )
    weights = fit_logistic(
        features, _posterior(_build_vote_matrix(features), reliabilities), ridge=0.01
    )
    names = (labeler.name for labeler in LABELERS)
    return SpanClassifier(dict(zip(names, reliabilities.tolist())), weights.tolist())


def find_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add or replace the ``spans`` column using ``SpanClassifier.spans``, without a shuffle.

    Returns one row per input row, including duplicates and rows with nulls, so empty input gives
    empty output. Time and memory are roughly linear in text length, even for very long texts.
    """
    return documents.withColumn("spans", evaluate_once(classifier.spans(F.col("text"))))


def mask_personal_data(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``<EMAIL>``, keeping all other columns.

    Overlapping spans share a single mask, taken from the first span. Null texts and texts without
    spans are unchanged.
    """
    text = F.col("text")

    def mask_spans(spans):
        # UTF-32 is fixed-width, so the cost of a slice depends on its length, not its offset.
        def build_masked_text(utf32_bytes):
            def slice_text(start, end):
                chunk = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
                # The decoder strips a leading BOM, so prepend one to preserve any BOM in the text.
                return F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), chunk), "UTF-32")

            def build_masked_segment(span):
                tag = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
                masked = F.concat(slice_text(span.covered, span.start), tag)
                return F.when(span.start >= span.covered, masked)

            tail = slice_text(F.array_max(spans.end), F.length(text))
            return F.concat(
                F.array_join(F.transform(spans, build_masked_segment), ""), tail
            )

        return F.when(
            F.size(spans) > 0, let(F.encode(text, "UTF-32"), build_masked_text)
        ).otherwise(text)

    return documents.withColumn(
        "text", evaluate_once(let(_sort_spans(classifier.spans(text)), mask_spans))
    )


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    bounds: tuple[float, float] = _RELIABILITY_RANGE,
) -> np.ndarray:
    """Estimate each labeler's accuracy from rows of votes (1, -1 or 0) and their counts.

    ``bounds`` is needed for labelers that only vote one way. Without it, the maximum-likelihood
    solution is degenerate: every candidate is PII and every negative vote is wrong.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(200):
        pii_probs = _posterior(votes, reliabilities)
        correct_votes = counts * pii_probs @ (votes > 0) + counts * (1 - pii_probs) @ (
            votes < 0
        )
        correct_votes += _PRIOR_VOTES * _PRIOR_RELIABILITY
        reliabilities = np.clip(correct_votes / total_votes, *bounds)
    return reliabilities


def find_candidate_spans(text: Column) -> Column:
    """Return all candidates: ``kind`` index, ``start``, ``end``, ``valid`` and active ``features``."""

    def find_matches(text):
        matches_by_trigger = defaultdict(list)
        for kind_index, kind in enumerate(KINDS):
            matches_by_trigger[kind.trigger].append(
                _extract_matches(kind, kind_index, text)
            )
        guarded_matches = (
            F.when(text.rlike(trigger), F.array(*matches))
            for trigger, matches in matches_by_trigger.items()
        )
        return F.array_compact(F.flatten(F.array_compact(F.array(*guarded_matches))))

    spans_by_kind = F.transform(
        let(F.make_valid_utf8(text), find_matches), _locate_matches
    )
    return F.transform(F.flatten(spans_by_kind), _extract_span_features)


def _extract_matches(kind: PiiKind, kind_index: int, text: Column) -> Column:
    """Return the matched ``values`` of a ``kind`` and the surrounding ``gaps``, or null if none."""

    def build_match_struct(values):
        matches = _named_struct(
            kind=F.lit(kind_index), values=values, gaps=F.split(text, kind.pattern)
        )
        return F.when(F.size(values) > 0, matches)

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), 0), build_match_struct)


def _locate_matches(found: Column) -> Column:
    """Return each match with its context and offsets, using cumulative gap and match lengths."""
    values, gaps = found["values"], found["gaps"]

    def build_span(end, i):
        return _named_struct(
            kind=found.kind,
            start=end - F.length(values[i]),
            end=end,
            value=values[i],
            valid=lookup_by_kind(found.kind, lambda kind: kind.check(values[i])),
            before=F.right(gaps[i], F.lit(_CONTEXT_CHARACTERS)),
            after=F.substring(gaps[i + 1], 1, 1),
        )

    segment_lengths = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return F.transform(prefix_scan(segment_lengths, add), build_span)


def _extract_span_features(span: Column) -> Column:
    labeler_features = (
        F.when(labeler.fires(span), i) for i, labeler in enumerate(LABELERS)
    )
    shape = F.regexp_replace(
        F.regexp_replace(span.value, r"\p{L}++", "a"), "[0-9]++", "9"
    )
    previous_word = F.lower(F.regexp_extract(span.before, r"(\p{L}++)\P{L}*+$", 1))
    raw_features = (
        F.lit(""),
        shape,
        F.substring(span.value, 1, 2),
        previous_word,
        span.after,
    )
    hashed_features = (
        len(LABELERS) + F.pmod(F.hash(span.kind, F.lit(i), feature), _HASHED_FEATURES)
        for i, feature in enumerate(raw_features)
    )
    features = F.array_compact(F.array(*labeler_features, *hashed_features))
    is_valid = ~span.valid.eqNullSafe(False)
    return _named_struct(
        kind=span.kind,
        start=span.start,
        end=span.end,
        valid=is_valid,
        features=features,
    )


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start, longest first, and add ``covered``, the maximum end of earlier spans."""

    def add_covered_offset(sorted_spans):
        covered_offsets = F.slice(
            F.array_prepend(prefix_scan(sorted_spans.end, F.greatest), 0),
            1,
            F.size(sorted_spans),
        )
        return F.zip_with(
            sorted_spans,
            covered_offsets,
            lambda span, end: span.withField("covered", end),
        )

    keyed_spans = F.transform(
        spans, lambda span: _named_struct(start=span.start, longer=-span.end, span=span)
    )
    return let(F.sort_array(keyed_spans).span, add_covered_offset)


def _is_base_kind(span: Column) -> Column:
    return span.kind < len(BASE_KINDS)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _build_indicator_matrix(active_features: Sequence[Sequence[int]]) -> np.ndarray:
    rows = [
        np.bincount(np.array(features, int), minlength=_N_FEATURES)
        for features in active_features
    ]
    return np.array(rows, float).reshape(-1, _N_FEATURES)


def _build_vote_matrix(indicators: np.ndarray) -> np.ndarray:
    return indicators[:, : len(LABELERS)] * [labeler.vote for labeler in LABELERS]


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
