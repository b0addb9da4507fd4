"""Fault injection helpers that interrupt a job just before or after it publishes a table."""

from collections.abc import Callable, Iterable
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from rulebatch.sources.tables import Table

_INTERRUPTION_MESSAGE = "stopped by the test"


@contextmanager
def stop_at(output: str, moment: int):
    """Raise ``InterruptedError`` at the interruption point numbered ``moment``.

    Point 1 is before the first publish under ``output``, 2 is after it, 3 is before the second.
    """
    original_publish = Table.publish
    point_counter = count(1)

    def maybe_interrupt(table):
        if table.path.startswith(output) and next(point_counter) == moment:
            raise InterruptedError(_INTERRUPTION_MESSAGE)

    def publish_with_interruption(table, *args, **kwargs):
        maybe_interrupt(table)
        original_publish(table, *args, **kwargs)
        maybe_interrupt(table)

    with patch.object(Table, "publish", publish_with_interruption):
        yield


def run_with_interruptions(
    job: Callable[..., DataFrame], output: str, interruption_points: Iterable[int]
) -> tuple[DataFrame, int]:
    """Run the job once per interruption point, then rerun it to completion.

    Return the final result and the number of runs that were interrupted.
    """
    interruption_count = 0
    for moment in interruption_points:
        try:
            with stop_at(output, moment):
                job(output=output)
        except (InterruptedError, StreamingQueryException) as error:
            assert _INTERRUPTION_MESSAGE in str(error)
            interruption_count += 1
    return job(output=output), interruption_count
