"""Join blocks of rows into tiles, one block pair per row, without a Cartesian product of tables."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.llm.tasks import spread
from rulebatch.operators.ordered import add_sequential_id


def assign_blocks(df: DataFrame, block_size: int, *order_by: Column | str) -> DataFrame:
    """Sort by a unique key and add each row's zero-based ``block`` and ``place`` within that block."""
    row_index = F.col("place") - 1
    block = F.call_function("div", row_index, F.lit(block_size))
    return add_sequential_id(df, "place", order_by).withColumns(
        {"block": block, "place": row_index % block_size}
    )


def collect_blocks(df: DataFrame, *columns: str) -> DataFrame:
    """Group by ``block`` and collect the given columns into an unordered ``rows`` array."""
    return df.groupBy("block").agg(F.collect_list(F.struct(*columns)).alias("rows"))


def cross_join_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs of left and right block ids. Right blocks must be numbered from 0."""
    (max_block_id,) = right.agg(F.coalesce(F.max("block"), F.lit(0))).first()
    right_block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max_block_id)))
    return left.select("block").distinct().select("block", right_block_ids)


def tiles(left: DataFrame, right: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each pair of block ids to the two blocks' ``rows``, as ``left`` and ``right``."""
    join_keys = ["left_block", "right_block"]
    left, right = (
        spread(
            blocks_df.select("block", "rows")
            .toDF(key, side)
            .join(pairs.toDF(*join_keys), key),
            *join_keys
        )
        for blocks_df, key, side in zip((left, right), join_keys, ("left", "right"))
    )
    return left.join(right.hint("merge"), join_keys)


def iter_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, ...]]:
    """Yield the left and right blocks of each ``tiles`` row as record batches."""
    for batch in batches:
        for block_pair in zip(batch["left"], batch["right"]):
            yield tuple(
                pa.RecordBatch.from_struct_array(block.values) for block in block_pair
            )
