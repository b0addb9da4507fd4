"""Scratch storage for intermediate results does not grow across runs."""

import os
from contextlib import suppress
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from rulebatch.cli import main
from rulebatch.clinic.roster import community_service_roster
from rulebatch.operators import graph
from rulebatch.session import run_concurrently
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize, scratch_scope
from rulebatch.sources.tables import Store
from rulebatch.streaming.bank import stream_loyalty_points
from rulebatch.streaming.runner import Pace, run_stream
from tests.support import append_extract_file, rows
from tests.test_roster import clinic


@pytest.fixture
def shared(tmp_path):
    (tmp_path / "shared").mkdir()
    return tmp_path / "shared"


@pytest.fixture
def session(spark, shared):
    """Return a session with its own checkpoint directory, normally only settable at startup."""
    new_session = spark.newSession()
    new_session._jconf.setConfString("spark.checkpoint.dir", str(shared))
    return new_session


def test_scope_removes_only_its_own_directories_even_on_error(session, shared):
    (shared / "rulebatch-of-another-process").mkdir()
    with scratch_scope():
        outer_df = materialize(session.range(3))
        with suppress(InterruptedError), scratch_scope() as scope:
            run_concurrently(session, lambda: materialize(outer_df))
            retained_df = scope.keep(materialize(outer_df).where("id > 0"))
            assert len(os.listdir(shared)) == 5
            raise InterruptedError
        assert (len(os.listdir(shared)), outer_df.count(), retained_df.count()) == (
            3,
            3,
            2,
        )
    assert os.listdir(shared) == ["rulebatch-of-another-process"]


def test_jobs_reports_and_streams_clean_up_scratch(session, shared, source, output):
    loans = [dict(loan_id=1, client_id=1, requested_on=date(2024, 5, 5))]
    source_dir = source(**clinic((200, 1), (200, 5)), loans=loans)
    roster = community_service_roster(session, source_dir, output)
    main(["run", "roster_ids", "--source", source_dir, "--output", output], session)
    stream_loyalty_points(session, source_dir, output)
    assert os.listdir(shared) == []
    assert (
        roster.count() == Store(session, output).read("reports/roster_ids").count() == 1
    )


def test_scratch_usage_is_constant_across_micro_batches(
    session, shared, source, output
):
    source_dir, dir_counts = source(), []
    for loan_id in range(49):
        append_extract_file(source_dir, "loans", [dict(loan_id=loan_id)])

    def process_batch(batch_df, idempotency_key):
        materialize(batch_df)
        dir_counts.append(len(os.listdir(shared)))

    loans = Extracts(session, source_dir).stream("loans", files_per_batch=1)
    run_stream("loans", loans, Store(session, output), process_batch, Pace())
    assert dir_counts == [1] * 50 and Path(output, "_checkpoints").is_dir()


def test_connected_components_retains_only_latest_iteration(session, shared):
    chain_edges = session.range(1, 40).select(
        F.col("id").alias("high"), (F.col("id") - 1).alias("low")
    )
    dir_counts = []
    original_contract = graph._contracted

    def contract_spy(edges):
        dir_counts.append(len(os.listdir(shared)))
        return original_contract(edges)

    with patch.object(graph, "_contracted", contract_spy):
        assert rows(graph.connected_components(chain_edges)) == [
            (i, 0) for i in range(1, 40)
        ]
    assert len(dir_counts) > 3 and set(dir_counts) == {len(os.listdir(shared))} == {1}
