"""A distributed count-min sketch that scales with its input and is never collected on one node.

The sketch has ``depth`` rows of counters and is split into shards. A key has one counter per row,
all in the same shard, and their minimum never underestimates its true count (Cormode and
Muthukrishnan, 2005). Counters saturate at two, which is enough to detect duplicate keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebatch.llm import ragged
from rulebatch.llm.tasks import slices_by_key, map_batches, spread
from rulebatch.llm.words import chain, splitmix64
from rulebatch.operators.joins import SALT, HotKeys
from rulebatch.operators.keyed import union_all
from rulebatch.sources.scratch import materialize

# A partition with more keys than this emits multiple partial sketches.
_KEYS_PER_BATCH = 2**20
_CELL_BITS = 31


@dataclass(frozen=True)
class SketchShape:
    """Counter dimensions and key capacity of one shard.

    The defaults give a false positive rate of about 1% for keys that occur once.
    """

    depth: int = 3
    width: int = 2**21
    keys_per_shard: int = 2**19

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's counter in each row, as a flat index into the shard."""
        rows = np.arange(self.depth, dtype=np.uint64)
        hashes = splitmix64(chain(keys.view(np.uint64)[:, None], rows))
        return (rows * self.width + hashes % self.width).astype(np.int64)


@dataclass(frozen=True)
class CountMin:
    """The merged sketch, stored as one bitmap of saturated counters per shard."""

    shards: DataFrame
    n_shards: int
    shape: SketchShape

    @classmethod
    def of(
        cls, df: DataFrame, n_keys: int, shape: SketchShape = SketchShape()
    ) -> "CountMin":
        """Build a sketch of the ``key`` column, which holds about ``n_keys`` non-null 64-bit hashes.

        Each partition builds a partial sketch and shuffles only its non-zero counters, so a hot key
        costs no more than one that occurs twice per partition.
        """
        n_shards = max(1, ceil(n_keys / shape.keys_per_shard))

        def build_partials(batches):
            return (
                _build_sparse_sketch(keys, n_shards, shape)
                for keys in _coalesce_batches(batches)
            )

        def merge_partials(batches):
            rows = (row for batch in batches for row in zip(*batch.columns))
            for shard, shard_rows in groupby(rows, lambda row: row[0].as_py()):
                yield [shard], [
                    _merge_sketches(
                        (cells.values.to_numpy() for _, cells in shard_rows), shape
                    )
                ]

        partials = map_batches(
            df.select("key"), build_partials, "shard long, cells array<int>"
        )
        sorted_partials = spread(partials, "shard").sortWithinPartitions("shard")
        merged = map_batches(
            sorted_partials, merge_partials, "_shard long, _bitmap binary"
        )
        return cls(materialize(merged), n_shards, shape)

    def maybe_repeated(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Return the rows whose ``key`` has an estimated count of two or more, dropping ``key``.

        The rows must have been counted in this sketch. They are partitioned by shard and streamed
        against its bitmap. Skewed shards are salted by ``spread_by``, and their bitmaps are
        replicated to every salt bucket.
        """
        queries = df.withColumn("_shard", F.pmod("key", F.lit(self.n_shards)))
        hot_keys = HotKeys.of(queries, ["_shard"])
        payload = df.drop("key")
        shape = self.shape
        combined = union_all(
            [hot_keys.spread(queries, spread_by), hot_keys.repeat(self.shards)]
        )
        sorted_df = spread(combined, "_shard", SALT).sortWithinPartitions(
            "_shard", F.isnull("_bitmap")
        )
        output_columns = payload.columns

        def filter_repeated(batches):
            bitmap = None
            for batch in batches:
                is_bitmap = np.array(batch["_bitmap"].is_valid())
                for run in slices_by_key(batch["_shard"].to_numpy(), is_bitmap):
                    if is_bitmap[run.start]:
                        bitmap = np.frombuffer(
                            batch["_bitmap"][run.start].as_py(), np.uint8
                        )
                        continue
                    cells = shape.cells(batch["key"][run].to_numpy())
                    is_repeated = (bitmap[cells >> 3] >> (cells & 7) & 1).all(axis=1)
                    yield batch[run].select(output_columns).filter(is_repeated).columns

        return map_batches(
            sorted_df, filter_repeated, payload.schema.toNullable().toDDL()
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch["key"].to_numpy())
        count += len(batch)
        if count >= _KEYS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _build_sparse_sketch(keys: np.ndarray, n_shards: int, shape: SketchShape) -> tuple:
    """Return each shard's sorted non-zero counter indices. Saturated counters are listed twice."""
    cells = np.sort(
        (keys % n_shards)[:, None] << _CELL_BITS | shape.cells(keys), axis=None
    )
    cells = np.delete(cells, np.flatnonzero(cells[2:] == cells[:-2]))
    shards = cells >> _CELL_BITS
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    local_cells = (cells % 2**_CELL_BITS).astype(np.int32)
    return shards[starts], ragged.to_lists(local_cells, np.append(starts, len(cells)))


def _merge_sketches(partials: Iterable[np.ndarray], shape: SketchShape) -> bytes:
    counters = np.zeros(shape.depth * shape.width, np.uint8)
    for cells in partials:
        np.add.at(counters, cells, np.uint8(1))
        counters[cells] = np.minimum(counters[cells], 2)
    return np.packbits(counters == 2, bitorder="little").tobytes()
