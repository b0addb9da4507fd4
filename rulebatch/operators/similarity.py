"""Edit-distance similarity join that avoids comparing every pair of texts in a block.

If two texts are within ``d`` edits and the shorter is split into ``d + 1`` segments, the longer
contains one of them unchanged, near the same position (Li et al., "Pass-Join", 2011). Removing that
segment from both leaves texts that are still within ``d`` edits, so the filter applies recursively.

Texts are bucketed into cells, initially by block and length. Cells with few pairs are compared
directly, while oversized cells are repeatedly split on a further segment. No matches are missed,
and neither a huge block nor a very common substring makes the work quadratic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebatch.functions.rows import explode_rows
from rulebatch.operators.joins import lookup
from rulebatch.operators.keyed import union_all
from rulebatch.sources.scratch import materialize_with_measure

MAX_CELL_PAIRS = 2048


def find_similar_pairs(
    texts: DataFrame, max_distance: int, max_cell_pairs: int = MAX_CELL_PAIRS
) -> DataFrame:
    """Find all pairs of texts in the same block within ``max_distance`` edits.

    Expects ``id``, ``block`` and ``text``. Returns ``id_a < id_b``, ``block`` and ``distance``.
    """
    entries = _explode_by_length(texts, max_distance)
    candidate_dfs = []
    while True:
        cells = _find_candidate_cells(entries, max_distance, max_cell_pairs)
        cell_entries, oversized_row_count = materialize_with_measure(
            lookup(entries, cells, ["cell"], spread_by="id"), F.count_if("crowded")
        )
        candidate_dfs.append(cell_entries.where(~F.col("crowded")))
        if not oversized_row_count:
            return _compare(union_all(candidate_dfs), max_distance)
        entries = _explode_by_segment(cell_entries.where("crowded"), max_distance)


def _explode_by_length(texts: DataFrame, max_distance: int) -> DataFrame:
    """Emit each text once as a pair's shorter side, and once per length difference as the longer.

    ``rest`` is the part still to be matched, and ``width`` is its length in the shorter text.
    """
    roles = [(False, 0), *((True, excess) for excess in range(max_distance + 1))]
    role = explode_rows(
        *((F.lit(is_longer), F.lit(excess)) for is_longer, excess in roles)
    )
    width = F.length("text") - F.col("excess")
    return texts.select("*", role.alias("is_longer", "excess")).select(
        F.xxhash64("block", width).alias("cell"),
        width.alias("width"),
        F.col("text").alias("rest"),
        *("id", "block", "text", "is_longer", "excess"),
    )


def _find_candidate_cells(
    entries: DataFrame, max_distance: int, max_cell_pairs: int
) -> DataFrame:
    """Return cells with candidate pairs, flagging oversized, splittable ones as ``crowded``."""
    is_longer = F.col("is_longer")
    pair_count = F.col("pairs")
    cells = entries.groupBy("cell").agg(
        (F.count_if(is_longer).cast("double") * F.count_if(~is_longer)).alias("pairs"),
        (F.min("id") < F.max("id")).alias("mixed"),
        F.min("width").alias("width"),
    )
    needs_split = (pair_count > max_cell_pairs) & (F.col("width") > max_distance)
    return cells.where((pair_count > 0) & F.col("mixed")).select(
        "cell", needs_split.alias("crowded")
    )


def _explode_by_segment(entries: DataFrame, max_distance: int) -> DataFrame:
    """Assign each text to one cell for every segment it could share with a matching text."""
    segment, width, excess, rest = map(F.col, ("segment", "width", "excess", "rest"))
    # Bound the shift: some unchanged segment has no more edits than segments on each side of it.
    after = max_distance - segment
    shifts = F.sequence(
        F.greatest(-segment, excess - after), F.least(segment, excess + after)
    )
    begin, end = (
        (width * idx / (max_distance + 1)).cast("int") for idx in (segment, segment + 1)
    )
    start, size = F.col("start"), F.col("size")
    segments_df = (
        entries.withColumn("segment", F.explode(F.lit(list(range(max_distance + 1)))))
        .withColumn(
            "shift", F.explode(F.when(F.col("is_longer"), shifts).otherwise(F.lit([0])))
        )
        .withColumns({"start": begin + F.col("shift"), "size": end - begin})
        .where((start >= 0) & (start + size <= width + excess))
    )
    return segments_df.select(
        F.xxhash64("cell", segment, F.substr(rest, start + 1, size)).alias("cell"),
        (width - size).alias("width"),
        F.concat(F.left(rest, start), F.substr(rest, start + size + 1)).alias("rest"),
        *("id", "block", "text", "is_longer", "excess"),
    )


def _compare(entries: DataFrame, max_distance: int) -> DataFrame:
    shorter, longer = (
        entries.where(condition).select(
            "cell", "block", F.struct("id", "text").alias(name)
        )
        for name, condition in (
            ("shorter", ~F.col("is_longer")),
            ("longer", F.col("is_longer")),
        )
    )
    pairs = shorter.join(longer, ["cell", "block"]).select(
        F.least("shorter.id", "longer.id").alias("id_a"),
        F.greatest("shorter.id", "longer.id").alias("id_b"),
        "block",
        F.levenshtein("shorter.text", "longer.text", max_distance).alias("distance"),
    )
    return pairs.where(
        (F.col("id_a") < F.col("id_b")) & (F.col("distance") >= 0)
    ).distinct()
