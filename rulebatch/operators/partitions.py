"""Shuffle partition sizing that bounds the rows per task, regardless of input size.

Spark sizes tasks by compressed bytes. Ids and dates compress so well that a task can get millions
of rows, and each of its hash tables and sorts then needs many times that size in memory.
"""

import re
from collections.abc import Mapping, Sequence
from math import ceil
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.operators.joins import SALT, HotKeys, Profile, is_small
from rulebatch.operators.measures import recalled, cache_measure

ROWS_PER_TASK = 500_000

_expected_keys: WeakKeyDictionary[DataFrame, set[str]] = WeakKeyDictionary()
_profiles: WeakKeyDictionary[DataFrame, Profile] = WeakKeyDictionary()


def task_count_for(row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows."""
    return ceil(row_count / ROWS_PER_TASK)


def register_key_for_sampling(key: str, *tables: DataFrame) -> None:
    """Register a key of stored tables to be sampled during their row count scan, if one runs."""
    for rows in tables:
        _expected_keys.setdefault(rows, set()).add(key)


def profile_subsets(
    table: DataFrame, keys: Sequence[str], subsets: Mapping[DataFrame, Column]
) -> None:
    """Profile a table and its subsets in one scan, to size tasks within ``shared_measures``.

    ``subsets`` maps each subset to its filter condition. A subset is still sampled separately for
    any key that is skewed in the table. Small and bucketed tables need no count and are skipped.
    """
    if (
        is_small(table)
        or recalled(table)
        or any(_is_partitioned(table, key) for key in keys)
    ):
        return
    profile = Profile.of(table, keys, [*subsets.values()])
    cache_measure(table, profile)
    unskewed_shares = {key: {} for key in keys if not profile.shares[key]}
    for subset, row_count in zip(subsets, profile.part_counts, strict=True):
        cache_measure(subset, Profile(row_count, unskewed_shares))


def get_hot_keys(
    rows: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> HotKeys:
    """Call ``HotKeys.of``, skipping its scan if the key was already sampled during a row count."""
    shares = _profiles[rows].shares if rows in _profiles and len(keys) == 1 else {}
    return HotKeys.of(rows, keys, partitions, shares.get(keys[0]))


def partitions_for(*tables: DataFrame) -> int | None:
    """Return the partition count for the largest stored table, or None if one task is enough."""
    tasks = max(
        (task_count_for(_cached_count(rows)) for rows in tables if not is_small(rows)),
        default=0,
    )
    return (
        max(tasks, tables[0].sparkSession.sparkContext.defaultParallelism)
        if tasks > 1
        else None
    )


def is_empty_after_filter(rows: DataFrame) -> bool:
    """Return whether a large table is empty after filtering, which Spark's estimate can't show."""
    return not is_small(rows) and not _cached_count(rows)


def partitions_unless_bucketed(key: str, *tables: DataFrame) -> int | None:
    """Like ``partitions_for``, but return None if any large table is bucketed by ``key``."""
    large = [rows for rows in tables if not is_small(rows)]
    return (
        None
        if any(_is_partitioned(rows, key) for rows in large)
        else partitions_for(*large)
    )


def partitions_for_key(key: str, *tables: DataFrame) -> int | None:
    """Return the partition count for shuffling tables by ``key``.

    The tables are counted, so they should be materialized. Returns None where Spark's own plan is
    better: the rows fit in one task, are bucketed by the key, or have a hot key, which partial
    aggregation reduces before the shuffle.
    """
    register_key_for_sampling(key, *tables)
    partitions = partitions_unless_bucketed(key, *tables)
    if not partitions or any(get_hot_keys(rows, [key]).salts for rows in tables):
        return None
    return partitions


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], partitions: int | None
) -> DataFrame:
    """Repartition if ``partitions`` is set. Joins and aggregates on ``keys`` reuse the layout."""
    return rows.repartition(partitions, *keys) if partitions else rows


def repartition_deduplicating_hot_keys(
    rows: DataFrame, keys: Sequence[str], partitions: int
) -> DataFrame:
    """Deduplicate stored rows on hot keys only, then apply ``repartition_by_keys``.

    Rows with equal keys must be duplicates. A hot key's duplicates would all land in one task, so
    they are dropped map-side. This costs a second scan, whose tasks hold only one row per hot key.
    """
    hot = get_hot_keys(rows, keys, None if is_small(rows) else partitions)
    if hot.salts:
        rows = rows.where(~hot.is_hot).union(
            rows.where(hot.is_hot).dropDuplicates([*keys])
        )
    return repartition_by_keys(rows, keys, partitions)


def repartition_for_grouping(rows: DataFrame, key: str) -> DataFrame:
    """Repartition stored rows, if needed, for grouping by ``key`` or columns that include it."""
    return repartition_by_keys(rows, [key], partitions_for_key(key, rows))


def sum_by_keys(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **values: Column
) -> DataFrame:
    """Sum ``values`` of stored rows by ``keys``, in bounded tasks partitioned by the first key.

    If that key is skewed, rows are first salted by the ``spread_by`` column and pre-aggregated.
    """
    partitions = partitions_for(rows)
    sums = [F.sum(name).alias(name) for name in values]
    values_df = rows.withColumns(values)
    if partitions and (hot := HotKeys.of(rows, keys[:1], partitions)).salts:
        salted = repartition_by_keys(
            hot.spread(values_df, spread_by), [keys[0], SALT], partitions
        )
        values_df = salted.groupBy(*keys, SALT).agg(*sums)
    return (
        repartition_by_keys(values_df, keys[:1], partitions).groupBy(*keys).agg(*sums)
    )


def hint_merge_join_if_large(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if the table is large and exceeds the per-task row limit.

    Spark would otherwise broadcast a narrow projection based on its compressed size, regardless
    of row count.
    """
    return rows.hint("merge") if partitions_for(rows) else rows


def _cached_count(rows: DataFrame) -> int:
    """Return the row count, cached because several steps size tasks from the same DataFrame."""
    if rows not in _profiles:
        _profiles[rows] = recalled(rows) or Profile.of(
            rows, sorted(_expected_keys.get(rows, ()))
        )
    return _profiles[rows].row_count


def _is_partitioned(rows: DataFrame, key: str) -> bool:
    partitioning = (
        rows._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
    )
    return bool(
        re.fullmatch(rf"hashpartitioning\({re.escape(key)}#\w+, \d+\)", partitioning)
    )
