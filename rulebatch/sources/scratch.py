"""Temporary storage for intermediate results that must survive executor loss.

Each directory allocated by this module is owned by the innermost ``scratch_scope``, or by the
process if there is none, and is deleted when its owner exits. No other path is ever deleted.
"""

import atexit
import logging
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulebatch.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)


class Scope:
    """Tracks the scratch directories created during a unit of work."""

    def __init__(self, parent: "Scope | None" = None):
        self._outer = parent
        self._folders: dict[str, SparkSession] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` if needed and transfer ownership of its files to the parent scope."""
        materialized_df = (
            df if _materialized_paths.get(df) in self._folders else materialize(df)
        )
        path = _materialized_paths[materialized_df]
        self._outer._folders[path] = self._folders.pop(path)
        return materialized_df

    def clear(self, *retained_dfs: DataFrame) -> None:
        """Delete this scope's directories, except those of the given materialized DataFrames."""
        for path in self._folders.keys() - {
            _materialized_paths.get(df) for df in retained_dfs
        }:
            try:
                HadoopFileSystem(self._folders.pop(path), path).remove(path)
            except (Py4JError, OSError) as error:
                log.warning("%s could not be removed: %s", path, error)


_process_scope = Scope()
atexit.register(_process_scope.clear)
_current_scope: ContextVar[Scope] = ContextVar("scratch_scope", default=_process_scope)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete scratch data created in a block or decorated function when it exits, even on error.

    DataFrames that depend on that data cannot be read afterwards, so write the result to a table
    before exiting, or pass it to ``Scope.keep``. Each thread has its own scopes.
    """
    scope = Scope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        scope.clear()


def scratch_folder(spark: SparkSession, until_exit: bool = False) -> str:
    """The path of a new folder inside the shared one that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out, and then gets a temporary folder. The new folder
    lasts as long as the current scope or, with ``until_exit``, as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="rulebatch-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        checkpoint_dir = sc.getCheckpointDir()
    path = f"{checkpoint_dir.rstrip('/')}/rulebatch-{uuid4().hex}"
    (_process_scope if until_exit else _current_scope.get())._folders[path] = spark
    return path


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Evaluate ``df`` once by writing it to a scratch directory and reading it back.

    This truncates the lineage and gives downstream steps column pruning and accurate size
    statistics. ``read_session`` reads the result and defaults to the DataFrame's own session.
    """
    spark = read_session or df.sparkSession
    path = scratch_folder(spark)
    df.write.parquet(path, compression="zstd")
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_with_measure(
    df: DataFrame, metric: Column, read_session: SparkSession | None = None
) -> tuple[DataFrame, object]:
    """Materialize ``df`` and compute one aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("measure")), read_session
    )
    return materialized_df, observation.get["measure"]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, such as run totals, without using Python workers."""
    fields = StructType.fromDDL(schema).fields
    row_structs = [
        F.struct(
            *(
                F.lit(value).cast(field.dataType).alias(field.name)
                for field, value in zip(fields, row, strict=True)
            )
        )
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*row_structs)))
