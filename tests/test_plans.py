"""Batch runs interrupted at critical points still produce the correct tables after a restart."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import count
from unittest.mock import patch

import pytest

from rulebatch.clinic.fines import LATE_PAYMENTS
from rulebatch.operators.loads import LoadRejectedError
from rulebatch.plans import bank_run
from rulebatch.plans.backfill import YEARLY_FINES, backfill_fines, reload_fine_years
from rulebatch.plans.bank_run import bank_books_close, run_bank
from rulebatch.plans.clinic_run import CLINIC_RUNS, clinic_batch_run
from rulebatch.plans.drills import clinic_guarded_reload
from rulebatch.plans.ledger import load_ledger
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.tables import Store
from rulebatch.specs import sql_for
from rulebatch.steps.loads import load_totals
from tests.stops import run_with_interruptions, stop_at
from tests.support import (
    AS_OF,
    assert_declared_columns,
    assert_matches_sql,
    collect_by_key,
    codes,
    append_extract_file,
    connect_duckdb,
    rows,
)
from tests.test_roster import clinic


def with_advancing_run_date(job, *args):
    run_dates = (AS_OF + timedelta(offset) for offset in count())
    return lambda output: job(*args, output, next(run_dates))


def test_bank_run_applies_each_job_exactly_once_across_restarts(
    spark, odd_source, output
):
    job = with_advancing_run_date(run_bank, spark, odd_source)
    stops = [2, 1, 2, 3, 2, 1, 2, 1]
    summary, interruption_count = run_with_interruptions(job, output, stops)
    assert interruption_count == len(stops)
    assert_matches_sql(summary, odd_source, sql_for("bank_batch_run"))
    rerun_summary = job(output)
    assert rows(rerun_summary, "job", "rows_before", "rows_after") == rows(
        summary, "job", "rows_after", "rows_after"
    )


def test_incremental_bank_run_applies_only_new_requests(spark, source, output):
    source_dir = source(
        bank_clients=[dict(client_id=1)],
        loans=[dict(loan_id=1, client_id=1, requested_on=date(2024, 5, 5))],
        installments=[dict(loan_id=1, installment_no=1)],
    )
    job = with_advancing_run_date(run_bank, spark, source_dir)
    for request_id in (7, 8):
        append_extract_file(
            source_dir,
            "deferral_requests",
            [dict(request_id=request_id, loan_id=1, n=1)],
        )
        job(output)
    schedule = Store(spark, output).read("schedule")
    assert rows(schedule, "installment_no", "added_by") == [(1, None), (2, 7), (3, 8)]


def test_resumed_ledger_keeps_run_date_and_skips_completed_loads(
    spark, odd_source, output
):
    job = with_advancing_run_date(load_ledger, spark, odd_source)
    stops = [6, 4, 2, 6, 2]
    ledger_df, interruption_count = run_with_interruptions(job, output, stops)
    assert interruption_count == len(stops)
    assert_matches_sql(ledger_df, odd_source, sql_for("load_ledger"))
    store = Store(spark, output)
    assert store[LATE_PAYMENTS].unused_folders() == []
    rejection_reasons = collect_by_key(store.read("load_ledger"), "job", "refusal")
    assert rejection_reasons["community_service_roster"] == "violations"
    with pytest.raises(LoadRejectedError, match="violations"):
        load_ledger(spark, odd_source, output, AS_OF, strict=True)


@pytest.mark.parametrize(
    "stops", [[], [2, 9, 6, 2, 2, 3, 2, 2]], ids=["at the end", "often"]
)
def test_each_books_close_stage_reads_previous_stage_output(
    spark, source, output, stops
):
    def make_installment(number, due_on):
        return dict(
            loan_id=1, installment_no=number, due_on=due_on, amount=Decimal(100)
        )

    posting = dict(
        loan_id=1, paid_on=date(2024, 12, 1), posted_at=datetime(2024, 12, 1)
    )
    source_dir = source(
        code_lists=codes("client_type", {1: "Employed"}),
        bank_clients=[dict(client_id=i, type_code=1) for i in (1, 2)],
        loans=[
            dict(loan_id=1, client_id=2, requested_on=date(2023, 5, 5), product_code=3)
        ]
        * 2,
        # The upsert reassigns the loan to client 1, dates it last year and changes its product.
        loan_file_lines=[
            dict(line_id=i, file_name="a", line_text=text)
            for i, text in enumerate(["1;1;05/05/2024;250000;2", "2;9;;;", "broken"])
        ],
        installments=[
            make_installment(1, date(2025, 1, 10)),
            make_installment(2, date(2025, 2, 10)),
        ],
        installment_postings=[
            dict(posting_id=i, installment_no=i, **posting) for i in (1, 3)
        ],
        deferral_requests=[
            dict(request_id=1, loan_id=1, n=2),
            dict(request_id=2, loan_id=2, n=1),
        ],
    )
    job = with_advancing_run_date(bank_books_close, spark, source_dir)
    if not stops:
        with patch.object(bank_run, "client_positions", side_effect=InterruptedError):
            pytest.raises(InterruptedError, job, output)
    positions, interruption_count = run_with_interruptions(job, output, stops)
    assert interruption_count == len(stops)
    assert_declared_columns(positions, "bank_books_close")
    assert rows(positions) == [(1, 1, 2, 302, 201, 33, 2400), (2, 0, 0, 0, 0, 0, None)]
    # The next day's close reads the same feed, where a posting references a deferred installment.
    store = Store(spark, output)
    schedule = rows(store.read("schedule"))
    assert rows(job(output), "open_amount", "points") == [(0, None), (302, 2400)]
    assert rows(store.read("schedule")) == schedule
    assert rows(store.read("quarantined_loan_lines"), "line_text") == [("broken",)]
    assert rows(store.read("unmatched_postings"), "posting_id") == [(3,)]
    outcomes = collect_by_key(store.read("deferral_decisions"), "request_id", "outcome")
    assert outcomes == {1: "extended", 2: "no_installments"}


def test_books_close_matches_chained_sql_stages(spark, odd_source):
    stages = [
        ("loans", "loan_book_upsert"),
        ("installments", "installment_payment_merge"),
        ("added", "new_installments"),
        ("installments", "installment_deferral"),
        ("awards", "loyalty_points"),
        ("arrears", "loan_arrears_aging"),
    ]
    with connect_duckdb(odd_source) as connection:
        for view, name in stages:
            connection.execute(f"CREATE TABLE after_{name} AS {sql_for(name)}")
            connection.execute(f"CREATE OR REPLACE VIEW {view} AS FROM after_{name}")
        expected = connection.sql("""
            SELECT c.client_id, count(loan_id), coalesce(sum(n), 0), coalesce(sum(open_amount), 0),
                coalesce(sum(overdue_amount), 0), coalesce(max(days_past_due), 0), max(points)
            FROM bank_clients c
            LEFT JOIN awards USING (client_id)
            LEFT JOIN loans USING (client_id)
            LEFT JOIN arrears USING (loan_id)
            LEFT JOIN (SELECT loan_id, count(*) AS n FROM added GROUP BY loan_id) USING (loan_id)
            GROUP BY c.client_id
            ORDER BY c.client_id
        """).fetchall()
    assert rows(bank_books_close(spark, odd_source)) == expected


def test_clinic_run_can_be_interrupted_and_rerun(spark, odd_source, output):
    # The edge-case roster is rejected, so the run publishes twice: the fines and the summary.
    job = partial(clinic_batch_run, spark, odd_source)
    _, interruption_count = run_with_interruptions(job, output, [1, 2, 3, 4])
    assert interruption_count == 4
    stored_df = Store(spark, output)[CLINIC_RUNS].read()
    assert_matches_sql(stored_df, odd_source, sql_for("clinic_batch_run"))


def test_backfill_reprocesses_only_incomplete_years(spark, odd_source, source, output):
    store = Store(spark, output)
    table = store[YEARLY_FINES]
    with stop_at(output, 2), pytest.raises(InterruptedError):
        backfill_fines(spark, odd_source, output)
    assert table.parts() == ["2022"]
    original_files = table.read("2022").inputFiles()

    result = backfill_fines(spark, odd_source, output)
    assert_matches_sql(result, odd_source, sql_for("fines_backfill"))
    assert table.read("2022").inputFiles() == original_files

    other_years = rows(table.read("2022", "2024"))
    reload_fine_years(Extracts(spark, source()), store, [2023], AS_OF)
    assert rows(table.read()) == other_years


def test_backfill_includes_mistyped_year(spark, source):
    source_dir = source(
        code_lists=codes("specialty", {100: "Bones"}),
        patients=[dict(national_id=1)],
        visits=[dict(visit_id=1, patient_id=1, specialty_code=100)],
        payments=[dict(visit_id=1, due_on=date(24, 5, 1), paid_on=date(24, 5, 3))],
    )
    assert rows(backfill_fines(spark, source_dir)) == [(1, 24, 1, 2, None)]


def make_clinic_tables():
    """Build synthetic extracts: two doctors below each year's max visits, and three late bills."""
    tables = clinic((200, 1), (600, 0), (200, 5))
    tables["code_lists"] = [
        *tables["code_lists"],
        *codes("specialty", {100: "Bones", 999: "New"}),
    ]
    # (visit ID, specialty code, payment year). No rate is defined for the new specialty.
    bills = [(1, 100, 2023), (2, 100, 2024), (3, 999, 2024)]
    visit = dict(patient_id=1, doctor_id=7654321, visited_on=date(2023, 5, 1))
    tables["visits"] += [
        dict(visit_id=i, specialty_code=code, **visit) for i, code, _ in bills
    ]
    late = [
        dict(visit_id=i, due_on=date(y, 6, 1), paid_on=date(y, 6, 2))
        for i, _, y in bills
    ]
    patient = dict(national_id=1, born_on=date(1990, 1, 1))
    return tables | dict(patients=[patient], payments=late * 2)


def test_same_day_rerun_recovers_rejected_or_incomplete_load(spark, source, output):
    source_dir = source(
        code_lists=codes("client_type", {1: "Employed"}),
        bank_clients=[dict(client_id=i, type_code=i) for i in (1, 2)],
        loans=[
            dict(loan_id=i, client_id=i, requested_on=date(2024, 5, 5)) for i in (1, 2)
        ],
        installments=[dict(loan_id=1, installment_no=1)],
        deferral_requests=[dict(request_id=1, loan_id=1, n=2)],
        employees=[dict(employee_id=10, status_code=10)],
    )
    jobs = ["employee_credentials", "installment_deferral", "loyalty_points"]
    load_ledger(spark, source_dir, output, jobs=jobs)
    missing_codes = codes("client_type", {2: "Retired"}) + codes(
        "marital_status", {10: "Married"}
    )
    append_extract_file(source_dir, "code_lists", missing_codes)
    load_ledger(spark, source_dir, output, jobs=jobs, strict=True)
    store = Store(spark, output)
    assert rows(
        store.read("load_ledger"), "job", "run_no", "loaded_rows", "refusal"
    ) == [
        *[(jobs[0], 1, 0, "counts_differ"), (jobs[0], 2, 1, None)],
        *[(jobs[1], 1, 2, None), (jobs[1], 2, 0, None)],
        *[(jobs[2], 1, 1, None), (jobs[2], 2, 1, None)],
    ]
    assert (store.read("client_points").count(), store.read("schedule").count()) == (
        2,
        3,
    )


def test_load_totals_for_small_clinic(spark, source):
    source_dir = source(**make_clinic_tables(), employees=[dict(employee_id=10)])
    assert rows(load_totals(spark, source_dir)) == [(AS_OF, 1, 0, 3, 2, 1, 3, 2, 0, 5)]


def test_rejected_reloads_preserve_clinic_tables(spark, source):
    assert rows(clinic_guarded_reload(spark, source(**make_clinic_tables()))) == [
        (1, "late_payments", 1, 0, "published", 1),
        (1, "service_roster", 2, 0, "published", 2),
        (2, "late_payments", 0, 0, "empty", 1),
        (2, "service_roster", 0, 0, "empty", 2),
        (3, "late_payments", 2, 0, "published", 2),
        (3, "service_roster", 2, 2, "violations", 2),
    ]
