"""Helpers for running NumPy and Arrow code on executors in blocks of bounded size."""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rulebatch.operators.joins import estimated_bytes, shuffle_partitions
from rulebatch.sources.files import HadoopFileSystem
from rulebatch.sources.scratch import materialize_with_measure, scratch_folder

# Bytes of text a task processes at once. Intermediate arrays use about 20x as much memory.
BLOCK_BYTES = 4 * 2**20
MAX_BROADCAST_ROWS = 500_000
_MAX_REPARTITION_MEGABYTES = 24
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]

_shipped_to = WeakSet()
_ship_lock = Lock()
# glibc retains freed memory until it is trimmed, which counts toward the executor's memory limit.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    prepare_tasks(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    step = uuid4().hex

    def process_partition(batches):
        _switch_to(step)
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array, pa.Array], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Call ``func(doc_ids, texts)`` on blocks of whole documents, without a shuffle."""
    return map_batches(
        select_ids_and_texts(documents),
        lambda batches: (
            func(*block) for block in iter_text_blocks(batches, block_bytes)
        ),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[pa.RecordBatch, list[slice]], Columns],
    schema: str,
) -> DataFrame:
    """Call ``func(batch, groups)`` on batches of complete, sorted groups of bounded size.

    Avoids the per-group overhead of ``applyInArrow``. Keys must be non-null integers.
    """

    def get_group_slices(batch):
        return slices_by_key(*(batch[key].to_numpy() for key in keys))

    def process_partition(batches):
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            *complete_groups, last_group = get_group_slices(batch)
            pending = [batch[last_group]]
            if complete_groups:
                yield func(batch[: last_group.start], complete_groups)
        yield from (func(batch, get_group_slices(batch)) for batch in pending)

    return map_batches(
        spread(rows, *keys).sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema,
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so Spark does not coalesce small but compute-heavy partitions."""
    return rows.repartition(shuffle_partitions(rows), *keys)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table that a single task would read, to parallelize compute-heavy work."""
    megabytes = estimated_bytes(rows) // 2**20
    if not 1 < megabytes <= _MAX_REPARTITION_MEGABYTES:
        return rows
    return rows.repartition(min(megabytes, shuffle_partitions(rows)))


def materialize_for_join(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count a narrow table. Broadcast it if small, to avoid shuffling the other side."""
    materialized_df, n_rows = materialize_with_measure(rows, F.count("*"))
    return (
        F.broadcast(materialized_df)
        if n_rows <= MAX_BROADCAST_ROWS
        else materialized_df
    ), n_rows


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_ids_and_texts(documents: DataFrame) -> DataFrame:
    """Select the operator input columns, ``doc_id`` and sanitized ``text``."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Split the batches into blocks and yield ``(ids, texts)`` for each."""
    for batch in batches:
        ids, texts = batch.columns
        yield from (
            (ids[block], texts[block]) for block in block_slices(texts, block_bytes)
        )


def block_slices(texts: pa.StringArray, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return slices of about ``block_bytes`` each, without splitting any text."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), block_bytes)


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total size exceeds ``limit`` by at most one item."""
    return slices_by_key((np.cumsum(sizes) - sizes) // limit)


def slices_by_key(*keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive rows with equal keys."""
    if not len(keys[0]):
        return []
    change_indices = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    return [
        slice(*bounds)
        for bounds in pairwise([0, *change_indices.tolist(), len(keys[0])])
    ]


@lru_cache(maxsize=1)
def worker_model(build: Callable[[bytes], object], content: bytes):
    """Return ``build(content)``, cached across tasks until the worker starts a different step."""
    return build(content)


@lru_cache(maxsize=1)
def _switch_to(step: str) -> None:
    if worker_model.cache_info().currsize:
        worker_model.cache_clear()
        gc.collect()
    _release_memory()


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(0)


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this library to the executors and default the Arrow batch size to ``BLOCK_BYTES``."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library through the shared scratch folder so executors need not install it."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # A package that isn't a directory was imported from an archive, which Spark already distributes.
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        zip_buffer = BytesIO()
        with ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        # Keep the archive until exit, since executors added later also fetch it.
        path = f"{scratch_folder(spark, until_exit=True)}/{package_dir.name}-{uuid4().hex}.zip"
        fs = HadoopFileSystem(spark, path)
        fs.create(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(fs.qualified(path))
        _shipped_to.add(spark.sparkContext)
