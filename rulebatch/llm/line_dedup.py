"""Corpus-wide line deduplication using sliding windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.functions.rows import let
from rulebatch.llm.expressions import fingerprint, evaluate_once, positions
from rulebatch.operators.joins import join_sparse
from rulebatch.sources.scratch import materialize


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove from ``text`` every window of ``window_size`` lines that duplicates an earlier one.

    Lines are split on line feeds and compared exactly. Windows overlap, and the first occurrence is
    determined by document id, then line number. ``n_lines`` and ``n_removed_lines`` are added or
    replaced, and all other columns pass through.

    Null text stays null and, like empty text, has zero lines. Texts shorter than one window and
    all-blank windows are not deduplicated. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort last, and different texts with the same id are
    ordered by hash. Empty input returns an empty DataFrame. Time and memory are linear in text
    length.

    Only first occurrences are joined back to their documents, and all other windows are treated as
    duplicates. A very frequent window is therefore aggregated before the shuffle and never used as
    a join key. Texts with no removed lines are not shuffled.
    """
    doc_id = F.col("doc_id")
    doc_key = F.struct(
        doc_id.isNull().alias("is_anonymous"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64("text").alias("version"),
    )
    keyed_docs = documents.select(doc_key.alias("document"), F.struct("*").alias("row"))
    docs_with_duplicates = (
        _build_line_windows(keyed_docs, window_size)
        .groupBy("window")
        .agg(F.min(F.struct("document", "start")).alias("first"))
        .groupBy("first.document")
        .agg(F.collect_list("first.start").alias("firsts"))
        .where(F.size("firsts") <= F.array_max("firsts"))
    )
    deduped_row = let(
        _split_lines(), lambda lines: _remove_duplicate_windows(lines, window_size)
    )
    joined = join_sparse(keyed_docs, materialize(docs_with_duplicates), ["document"])
    return joined.select(evaluate_once(deduped_row).alias("row")).select("row.*")


def _split_lines() -> Column:
    text = F.col("row.text")
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _build_line_windows(keyed_docs: DataFrame, size: int) -> DataFrame:
    """Hash each text's windows, appending a blank sentinel so every duplicate leaves an index gap."""
    n_windows = F.greatest(F.size("lines") - (size - 1), F.lit(0))
    sentinel = F.array_repeat(F.lit(""), F.least(n_windows, F.lit(1)))
    shifted = [
        F.concat(F.slice("lines", i + 1, n_windows), sentinel).alias(f"line_{i}")
        for i in range(size)
    ]
    windows = keyed_docs.select("document", _split_lines().alias("lines")).select(
        "document", F.posexplode(F.arrays_zip(*shifted)).alias("start", "lines")
    )
    lines = [F.col(f"lines.line_{i}") for i in range(size)]
    # Salt blank windows with their document and position so they never count as duplicates.
    salt = F.when(~F.concat(*lines).rlike(r"\S"), F.struct("document", "start"))
    return windows.select(
        "document", "start", fingerprint(*lines, salt).alias("window")
    )


def _remove_duplicate_windows(lines: Column, size: int) -> Column:
    n_lines = F.size(lines)
    dup_starts = F.coalesce(
        F.array_except(positions(n_lines - (size - 1)), "firsts"), F.array()
    )
    dup_indices = F.flatten(
        F.transform(dup_starts, lambda i: F.sequence(i, i + (size - 1)))
    )

    def rebuild_row(retained_indices):
        text = F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")
        return (
            F.col("row")
            .withField("text", F.when(F.col("row.text").isNotNull(), text))
            .withField("n_lines", n_lines)
            .withField("n_removed_lines", n_lines - F.size(retained_indices))
        )

    return let(F.array_except(positions(n_lines), dup_indices), rebuild_row)
