"""Run streaming queries that write to output tables with exactly-once semantics.

On restart, Spark replays the uncommitted batch from its checkpoint. Each table commits the batch's
idempotency key atomically with its rows, so a batch that was already written can be skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rulebatch.session import state_on_disk
from rulebatch.sources.files import HadoopFileSystem
from rulebatch.sources.scratch import scratch_scope
from rulebatch.sources.tables import Load, IdempotencyKey, Store, Table


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings. By default, process all available files and then stop.

    Set ``every`` to an interval such as ``"1 minute"`` to poll for new files until stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


def run_stream(
    stream_name: str,
    stream_df: DataFrame,
    store: Store,
    batch_handler: Callable[[DataFrame, IdempotencyKey], None],
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch to ``batch_handler``, resuming from the checkpoint for ``stream_name``.

    Scratch data written during a batch is deleted when the batch ends.
    """
    batch_handler = scratch_scope()(batch_handler)
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", _checkpoint_path(store, stream_name))
        .foreachBatch(
            lambda batch_df, batch_id: batch_handler(
                batch_df, IdempotencyKey(stream_name, batch_id)
            )
        )
        .trigger(**trigger)
    )
    with state_on_disk(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def will_replay(stream_name: str, store: Store) -> bool:
    """Return whether the checkpoint has an uncommitted batch that will be replayed on restart."""
    fs = HadoopFileSystem(store.spark, store.folder)
    checkpoint_dir = _checkpoint_path(store, stream_name)
    started_ids, committed_ids = (
        fs.find(f"{checkpoint_dir}/{log}", "[0-9]*") for log in ("offsets", "commits")
    )
    return max(map(int, started_ids), default=-1) > max(
        map(int, committed_ids), default=-1
    )


def append_idempotent(
    table: Table, rows: DataFrame | Load, batch_key: IdempotencyKey
) -> None:
    """Append a batch's rows unless the table has already committed its idempotency key."""
    if not table.has(batch_key):
        table.add(rows, batch_key)


def _checkpoint_path(store: Store, stream_name: str) -> str:
    return f"{store.folder}/_checkpoints/{stream_name}"
