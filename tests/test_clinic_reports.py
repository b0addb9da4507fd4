"""Hand-calculated boundary cases for the clinic reports. All personal data is synthetic."""

from datetime import date, timedelta

import pytest
from pytest import approx

from rulebatch.clinic import (
    fine_reports,
    overdue,
    patients,
    roster_reports,
    visits,
    workload,
)
from tests.support import AS_OF, codes, rows

day = date.fromisoformat


def make_visit(visit_id, visited_on, doctor_id=None, patient_id=1):
    person_ids = dict(doctor_id=doctor_id, patient_id=patient_id)
    return dict(
        visit_id=visit_id, visited_on=day(visited_on), specialty_code=100, **person_ids
    )


def make_billed_visits(*periods):
    """Build one patient's extracts with a duplicated visit and payment per (due, paid) pair."""
    return dict(
        code_lists=codes("specialty", {100: "Bones"}),
        patients=[dict(national_id=1, born_on=date(1960, 3, 15))],
        visits=[make_visit(i, "2023-01-01") for i in range(len(periods))] * 2,
        payments=[
            dict(visit_id=i, due_on=due and day(due), paid_on=paid and day(paid))
            for i, (due, paid) in [*enumerate(periods)] * 2
        ],
    )


def test_backlog_counts_bills_strictly_between_due_and_payment_dates(spark, source):
    periods = [
        ("2023-12-30", "2024-01-03"),
        ("2024-12-30", None),
        ("2024-01-01", "2024-01-02"),
    ]
    actual = rows(
        overdue.daily_overdue_backlog(
            spark, source(**make_billed_visits(*periods, (None, None)))
        )
    )
    backlog = {
        day("2024-01-01"): (1, 2),
        day("2024-01-02"): (1, 3),
        day("2024-12-31"): (1, 1),
    }
    report_dates = [date(2024, 1, 1) + timedelta(days) for days in range(366)]
    assert actual == [(100, d, *backlog.get(d, (0, 0))) for d in report_dates]


def test_recovery_curve_censors_open_bills_at_process_date(spark, source):
    settled = [("2024-01-01", "2024-01-02"), *[("2025-03-12", "2025-03-15")] * 2]
    still_open = [("2025-03-12", None), ("2025-03-13", "2025-03-16")]
    never_overdue = [("2024-01-01", "2024-01-01"), ("2025-03-15", None)]
    source_dir = source(**make_billed_visits(*settled, *still_open, *never_overdue))
    curve = overdue.overdue_recovery_curve(spark, source_dir)
    assert rows(curve) == [(100, 1, 5, 1, approx(0.8)), (100, 3, 3, 2, approx(0.8 / 3))]


def test_fines_accrue_up_to_process_date(spark, source):
    periods = [
        ("2025-03-14", None),
        ("2025-03-13", "2025-03-16"),
        ("2025-03-01", str(AS_OF)),
    ]
    result = overdue.unpaid_fine_accrual(
        spark, source(**make_billed_visits(*periods, (str(AS_OF), None)))
    )
    # Three days at 1,200, less 2% for a patient who turns 65 on the process date.
    assert rows(result) == [(1, 2, day("2025-03-13"), 0, 3528)]


@pytest.fixture
def staffed(source):
    """Write extracts with one unit whose doctors had 0, 1, 2 and 7 visits in 2024.

    Three other units have one doctor each; one of these units is missing from the code list.
    """
    workloads = dict(
        enumerate(
            [(100, 0), (100, 1), (100, 2), (100, 7), (200, 0), (300, 3), (9, 1)], 1
        )
    )
    visit_doctor_ids = [
        doctor for doctor, (_, count) in workloads.items() for _ in range(count)
    ]
    prior_year_visits = [
        make_visit(i, "2024-12-31", doctor) for i, doctor in enumerate(visit_doctor_ids)
    ]
    return source(
        code_lists=codes("unit", {100: "a", 200: "b", 300: "c", 400: "d"}),
        doctors=[
            dict(national_id=doctor, unit_code=unit)
            for doctor, (unit, _) in workloads.items()
        ],
        visits=[
            *prior_year_visits * 2,
            make_visit(98, "2025-01-01", 1),
            make_visit(99, "2023-02-01", 1),
        ],
    )


def test_workload_spread_per_unit(spark, staffed):
    assert rows(workload.unit_workload_spread(spark, staffed)) == [
        (100, 4, 1, 10, 7, 1, 7, approx(22 / 40)),
        (200, 1, 1, 0, 0, 0, 0, None),
        (300, 1, 0, 3, 3, 3, 3, 0.0),
    ]


def test_rebalancing_assigns_remainder_to_busiest_doctors(spark, staffed):
    transfers = rows(workload.workload_rebalancing(spark, staffed))
    assert transfers == [(4, 1, 100, 2), (4, 2, 100, 1), (4, 3, 100, 1)]


def test_trailing_window_spans_twelve_months_and_ties_share_rank(spark, staffed):
    result = workload.doctor_monthly_workload(spark, staffed)
    filtered = result.where("doctor_id <= 2 AND month(month_start) IN (1, 2, 12)").drop(
        "unit_code"
    )
    assert rows(filtered) == [
        (1, day("2024-01-01"), 0, 1, 1),
        (1, day("2024-02-01"), 0, 0, 1),
        (1, day("2024-12-01"), 0, 0, 4),
        (2, day("2024-01-01"), 0, 0, 2),
        (2, day("2024-02-01"), 0, 0, 1),
        (2, day("2024-12-01"), 1, 1, 3),
    ]


def test_new_episode_starts_only_when_gap_exceeds_thirty_days(spark, source):
    visit_args = [
        ("2024-01-01", 1),
        ("2024-01-31", 2),
        ("2024-01-31", 1),
        ("2024-03-02", None),
    ]
    bills = make_billed_visits(
        ("2024-02-01", "2024-02-02"), ("2024-02-01", "2024-02-01")
    )["payments"]
    source_dir = source(
        visits=[make_visit(i, *args) for i, args in enumerate(visit_args)] * 2,
        payments=bills,
    )
    assert rows(visits.care_episodes(spark, source_dir)) == [
        (1, day("2024-01-01"), day("2024-01-31"), 3, 2, 1),
        (1, day("2024-03-02"), day("2024-03-02"), 1, 0, 0),
    ]


def test_doctors_with_mutual_handoffs_outrank_idle_doctor(spark, source):
    source_dir = source(
        doctors=[dict(national_id=doctor) for doctor in (1, 2, 3)],
        visits=[
            make_visit(i, "2024-01-01", doctor)
            for i, doctor in enumerate([1, 1, 99, 2, 1])
        ],
    )
    # The idle doctor's PageRank score converges to the solution of s = 0.15 / 3 + 0.85 * s / 3.
    expected = [
        (1, 1, 1, approx(20 / 43)),
        (2, 1, 1, approx(20 / 43)),
        (3, 0, 0, approx(3 / 43)),
    ]
    assert rows(visits.doctor_handoff_rank(spark, source_dir)) == expected


def test_aggregates_fines_by_age_band_and_by_person(spark, source):
    tables = make_billed_visits(*[("2024-01-01", "2024-01-02")] * 3)
    name_fields = dict(first_name="Ana", middle_name="Luz", paternal_surname="Rojas")
    tables["patients"] = [
        dict(national_id=i, born_on=date(1960, 3, 15), **name_fields) for i in (1, 2)
    ]
    tables["patients"].append(dict(national_id=3, **name_fields))
    tables["visits"] = [make_visit(i, "2023-01-01", patient_id=i + 1) for i in range(3)]
    source_dir = source(**tables)
    bands = [
        ("65-70", 2, 2, 0, 2352, 48),
        ("all", 3, 3, 1, 2352, 48),
        ("unknown", 1, 1, 1, 0, 0),
    ]
    totals = fine_reports.fines_by_specialty_and_age(spark, source_dir)
    assert rows(totals) == [
        (specialty, *band) for specialty in ("100", "all") for band in bands
    ]
    assert rows(patients.fines_per_person(spark, source_dir)) == [
        (1, 2, 2, 2352),
        (3, 1, 1, None),
    ]


@pytest.fixture
def colleagues(source):
    """Write four doctors with colliding e-mail addresses. 1001 is busiest in 2023, 3001 in 2024."""
    doctor_patient_pairs = [
        (1001, 7),
        (1001, 8),
        (2001, 7),
        (3001, 8),
        (3001, 9),
        (3001, None),
        (4001, 6),
    ]
    surnames = {1001: "Rojas", 2001: "ROJAS", 3001: "Rojas", 4001: "Lejas"}
    prior_year_visits = [
        make_visit(i, "2024-01-01", *pair)
        for i, pair in enumerate(doctor_patient_pairs)
    ]
    return source(
        code_lists=codes("unit", {600: "Psychiatry"}),
        doctors=[
            dict(national_id=i, paternal_surname=surnames[i], unit_code=600)
            for i in surnames
        ],
        visits=[*prior_year_visits, make_visit(99, "2023-12-31", 1001, 6)],
    )


def test_cover_doctor_breaks_shared_patient_ties_by_lowest_id(spark, colleagues):
    cover_doctors = roster_reports.roster_cover_doctors(spark, colleagues)
    assert rows(cover_doctors) == [
        (1001, 2, 2001, 1),
        (2001, 1, 1001, 1),
        (4001, 1, None, 0),
    ]


def test_roster_changes_when_busiest_doctor_differs_between_years(spark, colleagues):
    centres = "Centros de Salud Familiar (CESFAM)"
    assert rows(roster_reports.roster_year_changes(spark, colleagues)) == [
        (1001, "added", 1, 2, None, centres),
        (3001, "removed", 0, 3, centres, None),
    ]


def test_email_collisions_are_case_insensitive(spark, colleagues):
    collisions = roster_reports.roster_email_collisions(spark, colleagues)
    assert rows(collisions) == [("psja001@medicocktk.cl", 3, 1, [1001, 2001, 4001])]
    unique_emails = rows(
        roster_reports.unique_doctor_emails(spark, colleagues), "doctor_id", "address"
    )
    local_parts = [address.partition("@")[0] for _, address in unique_emails]
    assert local_parts == ["psja001", "psja001.2", "psja001.3", "psja001.4"]
