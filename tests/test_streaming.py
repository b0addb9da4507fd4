"""Streaming results are independent of micro-batch boundaries, restarts and file arrival times."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from operator import itemgetter
from pathlib import Path
from unittest.mock import patch

import pytest

from rulebatch.bank.loan_files import LINE_TABLES
from rulebatch.bank.postings import UNMATCHED_POSTINGS
from rulebatch.operators.joins import HotKeys
from rulebatch.operators.keyed import union_all
from rulebatch.sources.tables import Store
from rulebatch.specs import sql_for
from rulebatch.streaming import bank, clinic
from rulebatch.streaming.runner import Pace
from tests.brute_force import defer_sequentially
from tests.odd_extracts import generate_edge_case_tables
from tests.stops import run_with_interruptions
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    append_extract_file,
    connect_duckdb,
    sort_rows,
    rows,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def split_into_thirds(records):
    return [
        records[len(records) * i // 3 : len(records) * (i + 1) // 3] for i in range(3)
    ]


def make_shuffled_batches(table_name):
    records = generate_edge_case_tables()[table_name]
    return split_into_thirds(random.Random(5).sample(records, len(records)))


@pytest.fixture
def interrupted(spark, source, output):
    """Return a runner that streams two files with three interruptions, then resumes on a third."""

    def run(stream, **feeds):
        source_dir = source(
            **{
                **generate_edge_case_tables(),
                **{name: batches[0] for name, batches in feeds.items()},
            }
        )
        for name, batches in feeds.items():
            append_extract_file(source_dir, name, batches[1])
        job = partial(stream, spark, source_dir, pace=ONE_FILE_PER_BATCH)
        _, num_interruptions = run_with_interruptions(job, output, [1, 2, 1])
        assert num_interruptions == 3
        for name, batches in feeds.items():
            append_extract_file(source_dir, name, batches[2])
        return job(output=output)

    return run


@pytest.mark.parametrize(
    ("stream", "feed"),
    [
        (bank.stream_loyalty_points, "loans"),
        (clinic.stream_late_payment_fines, "payments"),
        (clinic.stream_unit_daily_visits, "visits"),
    ],
)
def test_result_is_independent_of_arrival_order(interrupted, odd_source, stream, feed):
    result = interrupted(stream, **{feed: make_shuffled_batches(feed)})
    assert_matches_sql(result, odd_source, sql_for(stream.__name__))


@pytest.mark.parametrize(
    ("stream", "feed"),
    [
        (bank.stream_loyalty_points, "loans"),
        (clinic.stream_late_payment_fines, "payments"),
        (clinic.stream_unit_daily_visits, "visits"),
    ],
)
def test_deduplicates_after_clock_moves_backward(spark, source, output, stream, feed):
    source_dir = source(**generate_edge_case_tables())
    initial_rows = rows(stream(spark, source_dir, output))
    (offset_file,) = Path(output).glob("_checkpoints/*/offsets/0")
    future_timestamp = f'"batchTimestampMs":{round(1000 * time.time()) + 86_400_000}'
    offset_file.write_text(
        re.sub(r'"batchTimestampMs":\d+', future_timestamp, offset_file.read_text())
    )
    offset_file.with_name(".0.crc").unlink()
    append_extract_file(source_dir, feed, generate_edge_case_tables()[feed])
    assert rows(stream(spark, source_dir, output)) == initial_rows


def test_detects_hot_keys_once_and_skips_join_for_duplicate_fines(
    spread_spark, source, output
):
    first_batch, *later_batches = make_shuffled_batches("payments")
    source_dir = source(**{**generate_edge_case_tables(), "payments": first_batch})
    with connect_duckdb(source_dir) as connection:
        fined_visit_ids = {
            row[0]
            for row in connection.sql(sql_for("stream_late_payment_fines")).fetchall()
        }
    for payments in [
        *later_batches,
        [payment for payment in first_batch if payment["visit_id"] in fined_visit_ids],
    ]:
        assert payments
        append_extract_file(source_dir, "payments", payments)
    with (
        patch.object(HotKeys, "of", wraps=HotKeys.of) as hot_keys_spy,
        patch.object(clinic, "patient_bills", wraps=clinic.patient_bills) as join_spy,
    ):
        clinic.stream_late_payment_fines(
            spread_spark, source_dir, output, pace=ONE_FILE_PER_BATCH
        )

    def count_calls_on_source(calls, arg_index):
        return sum(
            f"{source_dir}/" in str(call.args[arg_index].inputFiles()) for call in calls
        )

    assert count_calls_on_source(hot_keys_spy.call_args_list, 0) == 1
    assert count_calls_on_source(join_spy.call_args_list, 1) == 3


def test_quarantines_payment_arriving_after_visit_state_eviction(
    spark, source, output, caplog
):
    start = datetime(2024, 1, 1)
    end = datetime(2025, 1, 1)
    event_times = {1: start, 2: start, 3: end}
    payments = {
        i: dict(visit_id=i, paid_on=ts.date(), recorded_at=ts)
        for i, ts in event_times.items()
    }
    visits = [dict(visit_id=i, recorded_at=ts) for i, ts in event_times.items()]
    source_dir = source(visits=visits, payments=[payments[2], payments[3]])
    clinic.stream_visit_payment_match(spark, source_dir, output)
    append_extract_file(source_dir, "payments", [payments[1], payments[1], payments[2]])
    append_extract_file(
        source_dir, "visits", [visits[0], dict(visit_id=4, recorded_at=start)]
    )
    result = clinic.stream_visit_payment_match(spark, source_dir, output)
    statuses = collect_by_key(result, "visit_id", "status")
    assert statuses == {1: "no_payment", 2: "on_time", 3: "on_time", 4: "no_payment"}
    late_arrivals = Store(spark, output)[clinic.LATE_ARRIVALS].read()
    assert rows(late_arrivals) == [
        ("payments", 1, start, None, start.date(), "out_of_order"),
        ("visits", 4, start, None, None, "out_of_order"),
    ]
    assert "too far out of order" in caplog.text


def test_postings_are_applied_or_quarantined_exactly_once(
    spark, interrupted, odd_source, output
):
    batches = make_shuffled_batches("installment_postings")
    schedule = interrupted(
        bank.stream_installment_postings, installment_postings=batches
    )
    quarantine = Store(spark, output)[UNMATCHED_POSTINGS].read()
    assert_matches_sql(schedule, odd_source, sql_for("stream_installment_postings"))
    assert_matches_sql(quarantine, odd_source, sql_for("unmatched_postings"))


def test_loan_file_lines_are_routed_and_counted_exactly_once(
    spark, interrupted, odd_source, output
):
    totals = interrupted(
        bank.stream_loan_file_intake,
        loan_file_lines=make_shuffled_batches("loan_file_lines"),
    )
    lines = union_all(
        Store(spark, output)[spec].read() for spec in LINE_TABLES.values()
    )
    assert_matches_sql(totals, odd_source, sql_for("stream_loan_file_intake"))
    assert_matches_sql(lines.drop("line_text"), odd_source, sql_for("loan_file_ingest"))


def test_deferral_decisions_match_sequential_processing(interrupted):
    tables = generate_edge_case_tables()
    batches = split_into_thirds(tables["deferral_requests"])
    _, expected = defer_sequentially(tables, itemgetter("request_id"))
    decisions = interrupted(bank.stream_deferral_requests, deferral_requests=batches)
    assert rows(decisions) == sort_rows(expected)


def test_visits_and_payments_match_in_either_arrival_order(
    interrupted, odd_source, caplog
):
    tables = generate_edge_case_tables()
    visits, payments = (
        split_into_thirds(sorted(tables[name], key=itemgetter("recorded_at")))
        for name in ("visits", "payments")
    )
    # Replay the first visits in the last batch, long after their payments were evicted from state.
    visits[2] += visits[0]
    result = interrupted(
        clinic.stream_visit_payment_match, visits=visits, payments=payments
    )
    assert_matches_sql(result, odd_source, sql_for("stream_visit_payment_match"))
    assert "too far out of order" not in caplog.text


def test_evicts_visit_state_after_payment_window_expires(spark, source, output):
    event_times = [datetime(2024, 1, 1) + timedelta(days) for days in (0, 70, 140, 200)]
    source_dir = source(
        visits=[dict(visit_id=i, recorded_at=ts) for i, ts in enumerate(event_times)],
        payments=[
            dict(
                visit_id=3, paid_on=event_times[-1].date(), recorded_at=event_times[-1]
            )
        ],
    )
    clinic.stream_visit_payment_match(spark, source_dir, output)
    state = spark.read.format("statestore").load(
        f"{output}/_checkpoints/visit_payment_match"
    )
    assert set(rows(state.select("key.visit_id"))) == {(2,), (3,)}


@pytest.mark.parametrize("year", [1900, 2024])
def test_retains_visit_state_while_payment_stream_lags(spark, source, output, year):
    start = datetime(year, 1, 1)
    visits = [
        dict(visit_id=i, recorded_at=start + timedelta(400 * i)) for i in range(2)
    ]
    source_dir = source(visits=visits, payments=[dict(visit_id=9, recorded_at=start)])
    before = clinic.stream_visit_payment_match(spark, source_dir, output)
    payment = dict(visit_id=0, paid_on=start.date(), recorded_at=start + timedelta(60))
    append_extract_file(source_dir, "payments", [payment])
    after = clinic.stream_visit_payment_match(spark, source_dir, output)
    assert rows(before, "visit_id", "status") == [(0, "no_payment"), (1, "no_payment")]
    assert rows(after, "visit_id", "status") == [(0, "on_time"), (1, "no_payment")]


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, source, output):
    session, source_dir = spark.newSession(), source()
    totals = Store(spark, output)[bank.FILE_TOTALS]
    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(every="1 second")
        future = pool.submit(
            bank.stream_loan_file_intake, session, source_dir, output, trigger
        )
        try:
            for count in (1, 2):
                append_extract_file(
                    source_dir, "loan_file_lines", [dict(line_id=count, file_name="a")]
                )
                deadline = time.monotonic() + 120
                while rows(totals.read(), "line_count") != [(count,)]:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.3)
        finally:
            for query in session.streams.active:
                query.stop()
    assert rows(future.result(), "file_name", "skipped") == [("a", 2)]
