"""Test audits against hand-computed results on a few deliberately invalid synthetic rows."""

from datetime import date, datetime

import pytest

from rulebatch.audits import extracts
from rulebatch.audits.rule_gaps import rule_gap_report
from tests.support import codes, rows


@pytest.fixture
def folder(source):
    defaults = dict(
        requested_on=date(2024, 1, 1), recorded_at=datetime(2024, 1, 3), product_code=5
    )
    person = dict(national_id=5, check_digit="K", paternal_surname=" ")
    return source(
        code_lists=[
            *codes("client_type", {1: "Employed"}),
            *codes("unit", {2: "Surgery"}),
        ],
        bank_clients=[
            dict(client_id=i, type_code=i, first_name="ñ" * (45 + i), **person)
            for i in (1, 2)
        ],
        loans=[
            *[dict(loan_id=9, client_id=1, **defaults)] * 2,
            dict(loan_id=10, client_id=3, **defaults)
            | dict(recorded_at=datetime(2023, 1, 1)),
            dict(loan_id=-1, recorded_at=datetime(2024, 1, 1)),
        ],
        installments=[dict(loan_id=9, installment_no=1, due_on=date(2025, 1, 1))],
        installment_postings=[dict(posting_id=i, loan_id=77) for i in (1, 1, 2)],
        deferral_requests=[dict(request_id=1, loan_id=9, n=3)],
    )


def test_constraint_audit_counts_rows_before_deduplication(spark, folder):
    audit = rows(extracts.source_constraint_audit(spark, folder))
    assert len(audit) == 24
    assert [row for row in audit if row[-1]] == [
        ("bank_clients", "key_repeated", 2, 1),
        ("bank_clients", "name_too_long", 2, 1),
        ("loans", "date_missing", 4, 1),
        ("loans", "key_repeated", 4, 1),
    ]


def test_column_profile_uses_numeric_ordering_for_min_and_max(spark, folder):
    profile = rows(extracts.source_column_profile(spark, folder))
    assert ("loans", "loan_id", 4, 4, 3, "-1", "10") in profile
    assert ("loans", "requested_on", 4, 3, 1, "2024-01-01", "2024-01-01") in profile
    assert ("visits", "visit_id", 0, 0, 0, None, None) in profile


def test_code_from_another_list_is_a_broken_reference(spark, folder):
    audit = rows(extracts.broken_reference_audit(spark, folder))
    assert len(audit) == 11
    assert [row for row in audit if row[-1]] == [
        ("bank_clients.type_code", 2, 0, 1, 1),
        ("installment_postings.loan_id", 2, 0, 2, 1),
        ("loans.client_id", 3, 1, 1, 1),
    ]


def test_negative_recording_lag_is_clamped_to_zero(spark, folder):
    lags_df = extracts.recording_lag_profile(spark, folder)
    assert rows(lags_df) == [("loans", 0, 1, 0.5), ("loans", 2, 1, 1.0)]


def test_rule_gap_report_flags_product_without_deferral_factor(spark, folder):
    assert rows(rule_gap_report(spark, folder)) == [("deferral_factor", 5, 1)]
