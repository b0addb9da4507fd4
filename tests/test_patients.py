"""Check patient matching against brute-force pairwise comparison. All patients are synthetic."""

import re
from collections import Counter
from itertools import combinations

from rulebatch.clinic.patients import duplicate_patient_pairs, patient_identity_clusters
from rulebatch.functions.text import NAME_COLUMNS
from tests.brute_force import components, edit_distance
from tests.odd_extracts import generate_edge_case_tables
from tests.support import rows

# The edge-case patients, plus 30 duplicate registrations based on one of them, in varying case.
PATIENTS = sorted(
    generate_edge_case_tables()["patients"], key=lambda patient: patient["national_id"]
)
PATIENTS += [
    {**PATIENTS[0], **dict.fromkeys(NAME_COLUMNS, name), "national_id": 10**14 + i}
    for i, name in enumerate(["Ana", "ANA", " ana"] * 10)
]
SAME_BIRTHDAY_PAIRS = [
    (a, b)
    for a, b in combinations(PATIENTS, 2)
    if a["born_on"] and a["born_on"] == b["born_on"]
]


def test_duplicate_pairs_match_brute_force(spread_spark, source, monkeypatch):
    monkeypatch.setattr("rulebatch.clinic.patients.NAMESAKES_PER_PAGE", 8)

    def full_name(patient):
        joined = " ".join(patient[column] or "" for column in NAME_COLUMNS)
        return re.sub(" +", " ", joined.lower()).strip(" ")

    expected = [
        (a["national_id"], b["national_id"], a["born_on"], distance)
        for a, b in SAME_BIRTHDAY_PAIRS
        if full_name(a)
        and full_name(b)
        and abs(len(full_name(a)) - len(full_name(b))) <= 2
        if (distance := edit_distance(full_name(a), full_name(b))) <= 2
    ]
    assert {pair[-1] for pair in expected} == {0, 1, 2}
    assert (
        rows(duplicate_patient_pairs(spread_spark, source(patients=PATIENTS)))
        == expected
    )


def test_identity_clusters_match_brute_force_connected_components(spread_spark, source):
    def normalize_names(patient):
        return [(patient[column] or "").lower().strip(" ") for column in NAME_COLUMNS]

    min_ids = components(
        [
            (a["national_id"], b["national_id"])
            for a, b in SAME_BIRTHDAY_PAIRS
            if sum(x == y != "" for x, y in zip(normalize_names(a), normalize_names(b)))
            >= 3
        ]
    )
    clusters = {
        p["national_id"]: min_ids.get(p["national_id"], p["national_id"])
        for p in PATIENTS
    }
    sizes = Counter(clusters.values())
    expected = [
        (national_id, cluster, sizes[cluster])
        for national_id, cluster in clusters.items()
    ]
    assert (
        rows(patient_identity_clusters(spread_spark, source(patients=PATIENTS)))
        == expected
    )
