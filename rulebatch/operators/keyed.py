"""Key-based DataFrame operations: deduplication, updates, upserts, joins and aggregation."""

from collections.abc import Iterable, Sequence
from enum import Enum, auto
from functools import reduce
from operator import eq, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class NullKeys(Enum):
    """Strategy for matching null join keys. Spark can't use bucketing for null-safe joins."""

    # A single null-safe join, which shuffles all rows.
    MIXED = auto()
    # An equi-join, plus a separate null-safe join for rows with a null in their key.
    APART = auto()
    # An equi-join only, since one side is known to have no null keys.
    ABSENT = auto()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. ``order_by`` must be non-null and break all ties.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before
    the shuffle.
    """
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    agg_exprs = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def top_n_per_key(
    df: DataFrame, key: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based row number in ``place``.

    Filtering directly on the row number lets each task shuffle only its local top ``n``.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def aggregate_id_blocks(df: DataFrame, key: str, *measures: Column) -> DataFrame:
    """Aggregate rows by blocks of 64 integer ids, with each block's distinct ids in ``id_count``.

    Summing ``id_count`` gives the exact distinct count, excluding nulls. Each block is a bitmap,
    so dense ids are held and shuffled as a single row, while sparse ids take one row each.
    """
    id_col = F.col(key).cast("bigint")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), id_col.bitwiseAND(63).cast("int")
    )
    blocks = df.groupBy(F.shiftright(id_col, 6).alias("block"))
    return blocks.agg(F.bit_count(F.bit_or(bit)).alias("id_count"), *measures)


def update_by_key(df: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matching rows with the non-key columns of ``updates``, including null values."""
    columns = [name for name in updates.columns if name not in keys]
    change = F.col("_change")
    joined = df.join(
        updates.select(*keys, F.struct(*columns).alias("_change")), [*keys], "left"
    )
    updated_cols = {
        name: F.when(change.isNull(), F.col(name)).otherwise(change[name])
        for name in columns
    }
    return joined.withColumns(updated_cols).select(*df.columns)


def upsert(df: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace rows whose key is in ``updates`` and insert new ones. Key matching is null-safe."""
    return join_null_safe(df, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )


def drop_superseded(
    df: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    null_keys: NullKeys = NullKeys.MIXED,
) -> DataFrame:
    """Drop rows whose key is in ``updates``. With ``order_by``, the update must sort higher."""
    updates = updates.select(
        *(F.col(name).alias(f"_rival_{name}") for name in [*keys, *order_by])
    )
    update_sort_key = F.struct(
        *(F.col(f"_rival_{name}").alias(name) for name in order_by)
    )
    is_newer = [update_sort_key > F.struct(*order_by)] if order_by else []

    def anti_join(left, right, equals):
        keys_match = [equals(F.col(key), F.col(f"_rival_{key}")) for key in keys]
        return left.join(right, keys_match + is_newer, "left_anti")

    def has_null(prefix=""):
        return reduce(or_, (F.isnull(f"{prefix}{key}") for key in keys))

    if null_keys is not NullKeys.APART:
        return anti_join(
            df, updates, eq if null_keys is NullKeys.ABSENT else F.equal_null
        )
    null_key_df = anti_join(
        df.where(has_null()), updates.where(has_null("_rival_")), F.equal_null
    )
    return anti_join(df.where(~has_null()), updates, eq).union(null_key_df)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def merge_action(existed: Column, before: Column, after: Column) -> Column:
    """Classify a merged row as ``inserted``, ``updated`` or ``unchanged``."""
    return (
        F.when(~existed, "inserted")
        .when(before.eqNullSafe(after), "unchanged")
        .otherwise("updated")
    )


def collect_sorted(*columns: str) -> Column:
    """Collect a group into an array of structs sorted by ``columns``, preserving null fields."""
    return F.sort_array(F.collect_list(F.struct(*columns)))
