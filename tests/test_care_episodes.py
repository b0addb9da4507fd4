"""Test that ``care_episodes`` shuffles each visit at most twice. All people are synthetic."""

from datetime import date, timedelta

import pytest

from rulebatch.clinic.visits import care_episodes
from rulebatch.operators import partitions
from rulebatch.specs import sql_for
from tests.support import (
    assert_declared_columns,
    assert_matches_sql,
    rows,
    count_shuffled_rows,
    shuffle_partition_counts,
)

VISITS, PATIENTS, ROWS_PER_TASK = 1200, 200, 100
DAY = date(2024, 1, 1)


@pytest.fixture(autouse=True)
def short_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def episodes(spread_spark, source):
    """Provide a function that computes care episodes and checks them against the reference SQL.

    Most visits get a payment record, and every payment record is duplicated.
    """

    def compute_episodes(visits):
        dates = None, DAY, DAY + timedelta(1)
        payments = [
            dict(visit_id=i, due_on=dates[i % 3], paid_on=dates[i // 3 % 3])
            for i in range(-VISITS, VISITS)
            if i % 7
        ]
        folder = source(visits=visits, payments=2 * payments)
        result = care_episodes(spread_spark, folder)
        assert_declared_columns(result, "care_episodes")
        assert_matches_sql(result, folder, sql_for("care_episodes"))
        return result

    return compute_episodes


def make_visit(visit_id, patient_id, day_offset, doctor_id=None):
    day = None if day_offset is None else DAY + timedelta(day_offset)
    return dict(
        visit_id=visit_id, patient_id=patient_id, doctor_id=doctor_id, visited_on=day
    )


def make_recurring_visits():
    return [make_visit(i, i % PATIENTS, i * i % 211, i % 3) for i in range(VISITS)]


def make_gap_boundary_visits():
    """Generate visits for one hot-key patient, including gaps of 30 and 31 days."""
    return [
        make_visit(-i, -1, (0, 30, 61, 62, 200)[i % 5], i % 11 or None)
        for i in range(100, 700)
    ]


def test_visits_are_shuffled_once_by_id_and_once_by_patient(episodes):
    result = episodes(make_recurring_visits())
    assert count_shuffled_rows(result) <= 2 * VISITS + 2 * VISITS // 9
    assert (
        min(shuffle_partition_counts(result, "patient_id"))
        >= 2 * VISITS // ROWS_PER_TASK
    )


def test_hot_key_is_salted_without_reshuffling_other_patients(episodes):
    result = episodes(make_recurring_visits() + make_gap_boundary_visits())
    assert count_shuffled_rows(result, "_salt", "late") == len(
        make_gap_boundary_visits()
    )
    assert count_shuffled_rows(result, "patient_id", "late") == VISITS + len(
        make_gap_boundary_visits()
    )


@pytest.mark.parametrize(
    "others",
    [[], make_recurring_visits() + make_gap_boundary_visits()],
    ids=["alone", "among_many"],
)
def test_handles_nulls_duplicates_and_same_day_visits(episodes, others):
    visit_args = [
        (0, None),
        (0, 1),
        (0, 1),
        (30, None),
        (61, 2),
        (61, 1),
        (92, None),
        (None, 1),
    ]
    edge_cases = [make_visit(-i, -2, *args) for i, args in enumerate(visit_args, 1)]
    episodes(
        others
        + 2 * [*edge_cases, make_visit(-20, None, 0, 1), make_visit(None, -2, 93, 1)]
    )


@pytest.mark.parametrize(("max_gap_days", "count"), [(0, 5), (29, 4), (31, 2)])
def test_custom_max_gap_applies_to_hot_and_regular_keys(
    spread_spark, source, max_gap_days, count
):
    regular_visits = [
        visit | dict(visit_id=-i, patient_id=-2)
        for i, visit in enumerate(make_gap_boundary_visits()[:5], 1)
    ]
    folder = source(
        visits=make_recurring_visits() + make_gap_boundary_visits() + regular_visits
    )
    result = care_episodes(spread_spark, folder, max_gap_days).where("patient_id < 0")
    assert rows(result.groupBy("patient_id").count()) == [(-2, count), (-1, count)]


def test_empty_input_returns_no_episodes(episodes):
    assert episodes([]).isEmpty()
