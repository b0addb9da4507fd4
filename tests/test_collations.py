"""Tests for sorting names with the Spanish collation. All personal data is synthetic."""

from datetime import date

from rulebatch.clinic.fines import late_payment_fines
from rulebatch.clinic.listings import SPANISH_COLLATION, clinic_alphabetical_lists
from rulebatch.clinic.roster import community_service_roster
from tests.support import codes, collect_records, rows

# In Spanish collation order. The three spellings of Núñez compare equal, so id breaks the tie.
SURNAMES = [
    *[
        "",
        " Zúñiga",
        "Álvarez",
        "bravo",
        "Cea",
        "Chávez",
        "Cid",
        "De la Paz",
        "De-Luca",
        "De'Val",
    ],
    *["Deas", "Llanos", "López", "Nunez", "núñez", "NUÑEZ", "Núñez", "Nuñeza", "Nuo"],
    *["Nzuri", "Ñanco", "Oda", "Zapata", "王", None],
]
IDS = [i if i in (14, 15, 16) else 99 - i for i in range(len(SURNAMES))]


def make_surname_tables():
    """For each surname, build a patient with one fine and an idle doctor with the same id."""
    people = [
        dict(national_id=i, paternal_surname=name) for i, name in zip(IDS, SURNAMES)
    ]
    visit_fields = dict(doctor_id=1, specialty_code=100, visited_on=date(2024, 5, 1))
    return dict(
        code_lists=codes("unit", {100: "Adults"}) + codes("specialty", {100: "Bones"}),
        patients=people,
        doctors=[
            dict(national_id=1),
            *(person | {"unit_code": 100} for person in people),
        ],
        visits=[dict(visit_id=i, patient_id=i, **visit_fields) for i in IDS],
        payments=[
            dict(visit_id=i, due_on=date(2024, 5, 1), paid_on=date(2024, 6, 1))
            for i in IDS
        ],
    )


def test_both_lists_are_sorted_alphabetically_across_partitions(spread_spark, source):
    result = clinic_alphabetical_lists(spread_spark, source(**make_surname_tables()))
    assert rows(result, "target", "entry_no", "row_id", "paternal_surname") == [
        (target, entry_no, *entry)
        for target in ("late_payments", "service_roster")
        for entry_no, entry in enumerate(zip(IDS, SURNAMES), 1)
    ]


def test_jobs_sort_by_code_point_unless_collation_is_set(spark, source):
    source_dir = source(**make_surname_tables())
    names = SURNAMES[:-1]
    for collation, expected in (None, sorted(names)), (SPANISH_COLLATION, names):
        fines = late_payment_fines(spark, source_dir, collation=collation)
        roster = community_service_roster(
            spark, source_dir, collation=collation
        ).orderBy("roster_id")
        for result in fines, roster:
            assert [row["full_name"][2:-1] for row in collect_records(result)] == [
                *expected,
                "",
            ]
