"""Streaming state: keys seen in earlier batches, for deduplication, and running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.operators.joins import prefilter_by_keys
from rulebatch.operators.keyed import join_null_safe
from rulebatch.sources.scratch import materialize, materialize_with_measure
from rulebatch.sources.tables import IdempotencyKey, Table, TableSpec
from rulebatch.streaming.runner import append_idempotent


def filter_unseen(
    spark: SparkSession, batch_df: DataFrame, seen_df: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return one materialized row per batch key not in ``seen_df``, or None if no key is new.

    Duplicates are dropped map-side before the shuffle, whereas streaming ``dropDuplicates`` sends
    them all to one task. A duplicate may arrive at any time, so seen keys never expire.
    """
    unseen_df = batch_df.dropDuplicates([*keys]).join(
        prefilter_by_keys(seen_df, batch_df, keys), [*keys], "left_anti"
    )
    materialized_df, row_count = materialize_with_measure(
        unseen_df, F.count("*"), spark
    )
    return materialized_df if row_count else None


def seen_keys_spec(name: str, **key_types: str) -> TableSpec:
    """Define the table where ``deduplicate_across_batches`` records each key's first batch."""
    key_ddl = "".join(f"{key} {data_type}, " for key, data_type in key_types.items())
    return TableSpec(
        f"_seen/{name}", f"{key_ddl}batch bigint", sort_by=tuple(key_types)
    )


def deduplicate_across_batches(
    batch_df: DataFrame, seen_table: Table, idempotency_key: IdempotencyKey
) -> DataFrame | None:
    """Apply ``filter_unseen`` against earlier batches and record new keys. Idempotent on replay."""
    seen_df = seen_table.read().where(F.col("batch") < idempotency_key.batch)
    unseen_df = filter_unseen(
        seen_table.spark, batch_df, seen_df, seen_table.spec.sort_by
    )
    if unseen_df is not None:
        append_idempotent(
            seen_table,
            unseen_df.withColumn("batch", F.lit(idempotency_key.batch)),
            idempotency_key,
        )
    return unseen_df


def accumulate_totals(table: Table, increments_df: DataFrame) -> DataFrame:
    """Return the stored totals plus the increments for each key in ``increments_df``.

    ``increments_df`` holds the table's keys and the columns to sum. The first key must be non-null.
    """
    if not table.exists():
        return increments_df
    increments_df = materialize(increments_df)
    keys = table.spec.keys
    stored_df = prefilter_by_keys(table.read(), increments_df, keys[:1]).select(
        *increments_df.columns
    )
    current_totals_df = join_null_safe(
        stored_df, increments_df.select(*keys), keys, "left_semi"
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in increments_df.columns if name not in keys
    ]
    return current_totals_df.unionByName(increments_df).groupBy(*keys).agg(*sum_exprs)
