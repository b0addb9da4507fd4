"""Check rosters against hand-computed results. All doctors and addresses are synthetic."""

from datetime import date

import pytest

from rulebatch.clinic import roster
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.tables import Store
from tests.support import AS_OF, codes, rows

UNITS = codes("unit", {200: "Emergency", 600: "Psychiatry", 1100: "Admissions"})


def clinic(*doctors):
    """Build clinic extracts from one (unit code, prior-year visit count) tuple per doctor."""
    tables = dict(code_lists=UNITS, doctors=[], visits=[])
    for national_id, (unit_code, visit_count) in enumerate(doctors, 7654321):
        person = dict(first_name="Ana", paternal_surname="Rojas", check_digit="K")
        tables["doctors"].append(
            dict(national_id=national_id, unit_code=unit_code, **person)
        )
        for i, day in enumerate(
            [date(2023, 12, 31), *[date(2024, 1, 1)] * visit_count]
        ):
            visit = dict(
                visit_id=national_id * 10 + i, doctor_id=national_id, visited_on=day
            )
            tables["visits"] += [visit, visit]
    return tables


def test_roster_includes_all_doctors_below_max_visit_count(spark, source, output):
    source_dir = source(**clinic((200, 4), (600, 0), (200, 3), (200, 5), (200, 5)))
    roster_df = roster.community_service_roster(spark, source_dir, output)
    assert rows(
        roster_df, "roster_id", "id_label", "email", "visit_count", "destination"
    ) == [
        (1, " 07.654.321-K", "Emja321@medicocktk.cl", 4, roster.HOSPITALS),
        (2, " 07.654.323-K", "Emja323@medicocktk.cl", 3, roster.EMERGENCY_CARE),
        (3, " 07.654.322-K", "Psja322@medicocktk.cl", 0, roster.FAMILY_HEALTH),
    ]
    assert rows(Store(spark, output)[roster.SERVICE_ROSTER].read()) == rows(roster_df)


@pytest.mark.parametrize(
    ("doctors", "domain", "outcome", "measures"),
    [
        ([(200, 1), (None, 2)], "a.example", "published", dict(rows=1, max_visits=2)),
        ([(200, 2), (600, 2)], "a.example", "empty", dict(rows=0, max_visits=2)),
        ([(200, 2), (1100, 1)], "a.example", "violations", dict(destination_missing=1)),
        (
            [(200, 2), (200, 1)],
            "staff.clinic.example",
            "violations",
            dict(email_too_long=1),
        ),
    ],
)
def test_reload_reports_outcome_and_metrics(
    spark, source, doctors, domain, outcome, measures
):
    store = Store(spark)
    rules = roster.RosterRules(email_domain=domain)
    report = roster.reload_roster(
        Extracts(spark, source(**clinic(*doctors))), store, AS_OF, rules
    )
    assert report.outcome == outcome
    assert measures.items() <= report.measures.items()
    assert store[roster.SERVICE_ROSTER].exists() == (outcome == "published")
