"""Exact substring deduplication: remove every passage that occurs more than once in the corpus.

The first pass counts all sliding word windows in a count-min sketch, which can only overestimate.
The second pass groups the candidate duplicates by fingerprint to eliminate false positives.

The sketch is keyed by each window's anchor, the shorter n-gram within it that has the minimum hash
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Identical windows have identical anchors at
different positions, so there are no false negatives. Adjacent windows usually share an anchor, so
a whole run of them is counted and looked up at once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.llm import ragged
from rulebatch.llm.count_min import CountMin, SketchShape
from rulebatch.llm.tasks import block_slices, map_batches, sanitize_text
from rulebatch.llm.words import (
    NON_BLANK,
    Words,
    chain,
    splitmix64,
    sliding_reduce,
    word_bounds,
)
from rulebatch.operators.joins import join_sparse
from rulebatch.sources.scratch import (
    materialize,
    materialize_with_measure,
    scratch_scope,
)

# Ids may be null or duplicated, so rows are keyed by id plus a hash of the text.
_DOCUMENT_KEYS = ["id", "version"]
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class WindowSettings:
    """``words`` is the minimum duplicate length. Anchor and sketch settings affect only performance.

    Shorter anchors give longer runs and a smaller sketch, but more false positives.
    """

    words: int = 35
    anchor_words: int = 12
    sketch: SketchShape = SketchShape()

    def anchored_runs(self, texts: pa.StringArray) -> pa.ListArray:
        """Group each text's windows into runs that share an anchor, as (``key``, ``start``, ``end``)."""
        words = Words.of(texts, NON_BLANK)
        width = min(self.anchor_words, self.words)
        keys = splitmix64(sliding_reduce(words.hashes, width, chain))
        # Pack the position into the low 32 bits so that hash ties resolve to the leftmost n-gram.
        packed = keys >> 32 << 32 | np.arange(len(keys), dtype=np.uint64)
        window_counts = (np.diff(words.offsets) - self.words + 1).clip(min=0)
        windows = ragged.concat_ranges(words.offsets[:-1], window_counts)
        anchors = sliding_reduce(packed, self.words - width + 1, np.minimum)[
            windows
        ].astype(np.uint32)
        run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
        offsets = run_starts.searchsorted(ragged.lengths_to_offsets(window_counts))
        starts = windows[run_starts] - words.offsets[ragged.parent_indices(offsets)]
        ends = starts + np.diff(run_starts, append=len(windows))
        fields = keys[anchors[run_starts]].view(np.int64), starts, ends
        return ragged.to_lists(
            pa.StructArray.from_arrays(fields, ["key", "start", "end"]), offsets
        )

    def fingerprints(
        self, texts: pa.StringArray, spans: pa.ListArray
    ) -> tuple[np.ndarray, ...]:
        """Return the row, start and 128-bit hash (as two halves) of each window starting in a span."""
        words = Words.of(texts, NON_BLANK)
        windows = np.flatnonzero(_span_mask(spans, words.offsets))
        rows = words.offsets.searchsorted(windows, "right") - 1
        hash_halves = (
            sliding_reduce(half, self.words, chain)[windows]
            for half in words.wide_hashes()
        )
        return (
            rows,
            windows - words.offsets[rows],
            *(half.view(np.int64) for half in hash_halves),
        )

    def cut(
        self, texts: pa.StringArray, spans: pa.ListArray, false_positives: pa.ListArray
    ) -> pa.Array:
        """Remove the windows that start in a span, unless the start is in ``false_positives``."""
        data, text_offsets = ragged.from_strings(texts)
        word_starts, _ = word_bounds(data, text_offsets)
        offsets = word_starts.searchsorted(text_offsets)
        is_duplicate = _span_mask(spans, offsets)
        unique_starts, row_offsets = ragged.from_lists(false_positives)
        is_duplicate[unique_starts + offsets[ragged.parent_indices(row_offsets)]] = (
            False
        )

        windows = np.flatnonzero(is_duplicate)
        rows = offsets.searchsorted(windows, "right") - 1
        is_start = (np.diff(windows, prepend=0) > self.words) | (
            np.diff(rows, prepend=-1) > 0
        )
        rows, starts, ends = (
            rows[is_start],
            windows[is_start],
            windows[np.roll(is_start, -1)] + self.words,
        )
        byte_ends = np.minimum(
            np.append(word_starts, len(data))[ends], text_offsets[rows + 1]
        )
        boundaries = np.concatenate(
            [[0], np.ravel([word_starts[starts], byte_ends], "F"), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        row_offsets = rows.searchsorted(np.arange(len(offsets)))
        removed_bytes = ragged.lengths_to_offsets(byte_ends - word_starts[starts])[
            row_offsets
        ]
        relative_bounds = [
            np.int32(position - offsets[rows]) for position in (starts, ends)
        ]
        removed_spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        columns = {
            "text": ragged.to_strings(data[keep_mask], text_offsets - removed_bytes),
            "n_words": np.diff(offsets),
            "n_removed": ragged.sums(ends - starts, row_offsets),
            "removed": ragged.to_lists(removed_spans, row_offsets),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def remove_repeated_passages(
    documents: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs more than once.

    Duplicates within a document count too, and all occurrences are removed. Words are split on
    ASCII whitespace and compared without normalization, using a 128-bit hash of the window. A word
    is removed with its trailing whitespace. Adds or replaces ``n_words``, ``n_removed`` and
    ``removed`` (the removed word index ranges). All other columns pass through.

    A null text stays null and has no words. Texts shorter than a window are unchanged. Rows with a
    null id are processed normally, every window of a duplicate row counts as a duplicate, and empty
    input gives empty output. Time and memory are linear in text length.

    The exact pass joins only unique windows back to their documents, so a very frequent window is
    aggregated before each shuffle and is never a join key. A text is shuffled once if it has a
    candidate window, and a second time only if it has words to remove.
    """
    keyed_df = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64("text").alias("version"),
        F.struct("*").alias("row"),
    )
    texts_df = keyed_df.select(*_DOCUMENT_KEYS, sanitize_text("row.text").alias("text"))
    with scratch_scope() as scope:
        candidates_df = _find_candidate_spans(texts_df, settings)
        scope.clear(candidates_df)
        false_positives_df = _find_false_positives(
            join_sparse(texts_df, candidates_df, _DOCUMENT_KEYS, "inner"), settings
        )
        duplicates_df = scope.keep(
            candidates_df.join(false_positives_df, _DOCUMENT_KEYS, "left").where(
                _has_repeats()
            )
        )

    @F.arrow_udf(_RESULT_SCHEMA)
    def remove_spans(
        texts: pa.Array, spans: pa.Array, false_positives: pa.Array
    ) -> pa.Array:
        blocks = block_slices(texts)
        return pa.concat_arrays(
            [settings.cut(texts[b], spans[b], false_positives[b]) for b in blocks]
        )

    array_columns = (F.coalesce(name, F.array()) for name in ("spans", "cleared"))
    result = remove_spans(sanitize_text("row.text"), *array_columns).alias("cut")
    row = F.col("row").withField(
        "text", F.when(F.isnotnull("row.text"), F.col("cut.text"))
    )
    for name in ("n_words", "n_removed", "removed"):
        row = row.withField(name, F.col("cut")[name])
    joined_df = join_sparse(keyed_df, duplicates_df, _DOCUMENT_KEYS)
    return joined_df.select("row", result).select(row.alias("row")).select("row.*")


def _find_candidate_spans(texts_df: DataFrame, settings: WindowSettings) -> DataFrame:
    """Return each document's ``spans`` of window starts that the sketch flags as possible duplicates."""

    def compute_anchor_runs(batches):
        for block in _iter_blocks(batches):
            yield block["id"], block["version"], settings.anchored_runs(block["text"])

    schema = (
        "id long, version long, runs array<struct<key: long, start: int, end: int>>"
    )
    anchored_df, n_runs = materialize_with_measure(
        map_batches(texts_df, compute_anchor_runs, schema), F.sum(F.size("runs"))
    )
    runs_df = anchored_df.select(*_DOCUMENT_KEYS, F.inline("runs"))
    candidates_df = CountMin.of(runs_df, n_runs or 0, settings.sketch).maybe_repeated(
        runs_df, spread_by="id"
    )
    bounds = (F.collect_set(name).alias(name) for name in ("start", "end"))
    return materialize(
        candidates_df.groupBy(*_DOCUMENT_KEYS)
        .agg(*bounds)
        .select(*_DOCUMENT_KEYS, _merge_adjacent_runs())
    )


def _merge_adjacent_runs() -> Column:
    """Merge runs into spans. Runs never overlap, so it suffices to match one's end to another's start."""
    starts = F.sort_array(F.array_except("start", "end")).alias("start")
    ends = F.sort_array(F.array_except("end", "start")).alias("end")
    return F.arrays_zip(starts, ends).alias("spans")


def _has_repeats() -> Column:
    n_candidates = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return n_candidates > F.size(F.coalesce("cleared", F.array()))


def _find_false_positives(
    candidates_df: DataFrame, settings: WindowSettings
) -> DataFrame:
    """Collect the starts of each document's candidate windows that occur only once, as ``cleared``."""

    def compute_fingerprints(batches):
        for block in _iter_blocks(batches):
            rows, *window_columns = settings.fingerprints(block["text"], block["spans"])
            yield block["id"].take(rows), block["version"].take(rows), *window_columns

    location_columns = [*_DOCUMENT_KEYS, "start"]
    return (
        map_batches(
            candidates_df,
            compute_fingerprints,
            "id long, version long, start int, a long, b long",
        )
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("count"),
            *(F.max(name).alias(name) for name in location_columns),
        )
        .where(F.col("count") == 1)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.collect_list("start").alias("cleared"))
    )


def _iter_blocks(batches):
    return (batch[block] for batch in batches for block in block_slices(batch["text"]))


def _span_mask(spans: pa.ListArray, word_offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words in a block that fall within one of their text's spans."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    absolute_starts = (
        starts + word_offsets[ragged.parent_indices(spans.offsets.to_numpy())]
    )
    mask = np.zeros(word_offsets[-1], bool)
    mask[ragged.concat_ranges(absolute_starts, ends - starts)] = True
    return mask
