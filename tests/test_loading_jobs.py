"""Tests for the tables written by the load jobs, including after reruns."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rulebatch.bank import loan_files, postings
from rulebatch.bank.loyalty import loyalty_points
from rulebatch.clinic.visits import VISIT_TABLES, visits_validated_load
from rulebatch.sources.extracts import SchemaMismatchError
from rulebatch.sources.tables import Store
from rulebatch.specs import sql_for
from rulebatch.streaming.bank import stream_loyalty_points
from tests.odd_extracts import generate_edge_case_tables
from tests.support import assert_matches_sql, collect_by_key, physical_plan, rows

# Expected status for each loan file line. Most lines are deliberately malformed.
EXPECTED_STATUS_BY_LINE = {
    " 007\t;;29/02/2024;-5;1\r": "ok",
    " loan_id ;anything": "skipped",
    " \r": "skipped",
    None: "skipped",
    ";": "field_count",
    "1;2;01/01/2024;3;4;": "field_count",
    ";x;x;x;x": "missing_key",
    "1;2;99/99/9999;1.000;4": "bad_number",
    "1;2;;3;1234567890": "bad_number",
    "1;2;;3;4\n": "bad_number",
    "1;2;29/02/2023;3;4": "bad_date",
    "1;2;31/12/1899;3;4": "bad_date",
    "1;2;1/1/2024;3;4": "bad_date",
}


def test_loan_file_lines_are_staged_or_quarantined(spark, source, output):
    lines = [
        dict(line_id=i, file_name="a", line_text=text)
        for i, text in enumerate(EXPECTED_STATUS_BY_LINE)
    ]
    result = loan_files.loan_file_ingest(spark, source(loan_file_lines=lines), output)
    store = Store(spark, output)
    stored = {name: store[spec].read() for name, spec in loan_files.LINE_TABLES.items()}
    assert collect_by_key(result, "line_id", "status") == dict(
        enumerate(EXPECTED_STATUS_BY_LINE.values())
    )
    assert rows(stored["accepted"], *loan_files.FIELDS) == [
        (7, None, date(2024, 2, 29), -5, 1)
    ]
    assert collect_by_key(stored["rejected"], "line_text", "status") == {
        text: status
        for text, status in EXPECTED_STATUS_BY_LINE.items()
        if status not in ("ok", "skipped")
    }


def test_loan_book_upsert_is_idempotent(spark, odd_source, output):
    first_run = loan_files.loan_book_upsert(spark, odd_source, output)
    second_run = loan_files.loan_book_upsert(spark, odd_source, output)
    assert rows(second_run, *loan_files.FIELDS) == rows(first_run, *loan_files.FIELDS)
    assert set(rows(second_run, "action")) == {("unchanged",)}


def test_overlapping_posting_batches_match_full_load(spark, source, odd_source, output):
    tables = generate_edge_case_tables()
    posting_rows = tables["installment_postings"]
    for batch in (posting_rows[150:], posting_rows[40:200], posting_rows[:45]):
        source_dir = source(
            installments=tables["installments"], installment_postings=batch
        )
        schedule = postings.installment_payment_merge(spark, source_dir, output)
        history = postings.installment_payment_history(spark, source_dir, output)
    assert_matches_sql(schedule, odd_source, sql_for("installment_payment_merge"))
    assert_matches_sql(history, odd_source, sql_for("installment_payment_history"))
    assert_matches_sql(
        Store(spark, output)[postings.UNMATCHED_POSTINGS].read(),
        odd_source,
        sql_for("unmatched_postings"),
    )


def test_unmatched_postings_are_quarantined_until_loans_arrive(
    spark, source, odd_source, output
):
    tables = generate_edge_case_tables()
    tables["installments"] = [
        row for row in tables["installments"] if row["loan_id"] > 110
    ]
    postings.installment_payment_merge(spark, source(**tables), output)
    schedule = postings.admit_new_loans(spark, odd_source, output)
    quarantine = Store(spark, output)[postings.UNMATCHED_POSTINGS].read()
    assert_matches_sql(schedule, odd_source, sql_for("installment_payment_merge"))
    assert_matches_sql(quarantine, odd_source, sql_for("unmatched_postings"))


def test_late_posting_turns_no_op_posting_into_new_version(spark, source, output):
    def load_postings(*payments):
        posting_rows = [
            dict(
                posting_id=day,
                loan_id=1,
                installment_no=1,
                paid_amount=Decimal(amount),
                posted_at=datetime(2024, 1, day),
            )
            for day, amount in payments
        ]
        source_dir = source(installment_postings=posting_rows)
        return postings.installment_payment_history(spark, source_dir, output)

    assert rows(load_postings((1, 10), (5, 10)), "version_no", "posting_id") == [(1, 1)]
    history = load_postings((3, 99))
    assert rows(history, "version_no", "posting_id") == [(1, 1), (2, 3), (3, 5)]
    as_of_ts = F.lit("2024-01-03").cast("timestamp_ntz")
    assert rows(history.where(postings.valid_at(as_of_ts)), "paid_amount") == [(99,)]


def test_validated_visits_are_deduplicated_and_partitioned_by_year(
    spark, odd_source, output
):
    for _ in range(2):
        visits_validated_load(spark, odd_source, output)
    accepted, quarantine = (
        Store(spark, output)[spec].read() for spec in VISIT_TABLES.values()
    )
    distinct_ids = {
        (visit["visit_id"],) for visit in generate_edge_case_tables()["visits"]
    }
    assert rows(accepted.union(quarantine), "visit_id") == sorted(distinct_ids)
    assert set(rows(accepted, "status")) == {("accepted",)}
    assert ("accepted",) not in rows(quarantine, "status")
    filtered = accepted.where("visit_year = 2024")
    assert "PartitionFilters: [isnotnull(visit_year" in physical_plan(filtered)


def test_visits_load_rejects_schema_mismatch(spark, source, output):
    source_dir = source()
    pq.write_table(
        pa.table({"visit_id": [1]}),
        Path(source_dir) / "visits.parquet" / "0000.parquet",
    )
    with pytest.raises(SchemaMismatchError, match="visits"):
        visits_validated_load(spark, source_dir, output)
    assert not Path(output).exists()


@pytest.mark.parametrize("job", [loyalty_points, stream_loyalty_points])
def test_renamed_column_is_rejected_instead_of_read_as_null(spark, source, output, job):
    source_dir = source(loans=[dict(loan_id=1)])
    path = Path(source_dir) / "loans.parquet" / "0000.parquet"
    pq.write_table(
        pq.read_table(path).rename_columns({"requested_amount": "amount"}), path
    )
    with pytest.raises(SchemaMismatchError, match="requested_amount"):
        job(spark, source_dir, output)
    assert not Path(output).exists()
