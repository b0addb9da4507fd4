"""Numbered, resumable runs whose process date and job list are fixed until completion."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from rulebatch.process_date import process_date
from rulebatch.sources.scratch import scratch_scope
from rulebatch.sources.tables import IdempotencyKey, Store, TableSpec

log = logging.getLogger(__name__)

# Metadata-only table that tracks the latest run for each run name.
RUNS = TableSpec("_runs", "run string")


class Run(NamedTuple):
    """One logical run of a set of jobs, which may span several attempts."""

    name: str
    number: int
    as_of: date
    jobs: tuple[str, ...]

    def stamp(self, stage: str) -> IdempotencyKey:
        """Return the idempotency key a table records when this stage of the run commits to it."""
        return IdempotencyKey(f"{self.name} {stage}", self.number)


def start_run(
    store: Store, name: str, as_of: date | None, jobs: Sequence[str] = ()
) -> Run:
    """Resume the named run if it was interrupted, or start a new one, even for the same date."""
    state = store[RUNS].notes().get(name, {"number": 0})
    if "as_of" in state:
        log.warning(
            "%s was stopped, and is finished under its own date, %s",
            name,
            state["as_of"],
        )
    else:
        run_date = process_date(as_of).isoformat()
        state = {"number": state["number"] + 1, "as_of": run_date, "jobs": [*jobs]}
        store[RUNS].note({name: state})
    return Run(
        name, state["number"], date.fromisoformat(state["as_of"]), tuple(state["jobs"])
    )


@contextmanager
def open_run(
    store: Store, name: str, as_of: date | None, jobs: Sequence[str] = ()
) -> Iterator[Run]:
    """Start or resume a run, clean up its scratch data on exit, and mark it complete on success."""
    run = start_run(store, name, as_of, jobs)
    with scratch_scope():
        yield run
    store[RUNS].note({name: {"number": run.number}})
