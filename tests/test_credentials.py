"""Hand-calculated credential cases. All employees, usernames and passwords are synthetic."""

import logging
from datetime import date

import pytest

from rulebatch.sources.tables import Store
from rulebatch.staff.credentials import CREDENTIALS, employee_credentials
from tests.support import collect_by_key, codes, rows, write_extracts

STATUSES = codes(
    "marital_status",
    {10: "Married", 30: "Single", 40: "Widowed", 50: "Separated", 70: "Other"},
)
MARCELA = dict(
    employee_id=100,
    national_id=12345678,
    check_digit="5",
    first_name="Marcela",
    paternal_surname="Rojas",
    status_code=10,
    born_on=date(1980, 7, 4),
    hired_on=date(2015, 3, 15),
    salary=350_000,
)
NULL_FIELDS = dict.fromkeys(MARCELA.keys() - {"status_code"})

# (overrides for MARCELA, expected username, expected password prefix before the employee id)
CASES = [
    ({}, "mMar7*0510", "31982999ro"),
    (dict(hired_on=date(2015, 3, 16)), "mMar7*059X", "31982999ro"),
    (dict(hired_on=date(2026, 3, 15)), "mMar7*05-1X", "31982999ro"),
    (dict(salary=350_001), "mMar7*1510", "31982000ro"),
    (dict(salary=-13), "mMar7*-3510", "31982014ro"),
    (dict(status_code=30), "sMar7*0510", "31982999rs"),
    (dict(status_code=30, paternal_surname="Ñ"), "sMar7*0510", "31982999ññ"),
    (dict(status_code=40), "wMar7*0510", "31982999ja"),
    (
        dict(status_code=40, first_name="Li", paternal_surname="Wu"),
        "wLi2*0510",
        "31982999w",
    ),
    (dict(status_code=50), "sMar7*0510", "31982999s"),
    (dict(status_code=70), "oMar7*0510", "31982999"),
    (dict(first_name="", national_id=41), "m*0510", "1982999ro"),
    (NULL_FIELDS, "m*", ""),
]


@pytest.fixture(scope="module")
def derived(spark, tmp_path_factory):
    employees = [
        {**MARCELA, **case[0], "employee_id": i} for i, case in enumerate(CASES)
    ]
    source_dir = write_extracts(
        tmp_path_factory.mktemp("in"), code_lists=STATUSES, employees=employees
    )
    result = employee_credentials(spark, source_dir)
    return collect_by_key(result, "employee_id", "username", "initial_password")


@pytest.mark.parametrize("employee_id", range(len(CASES)))
def test_derives_expected_credentials(derived, employee_id):
    _, username, password_prefix = CASES[employee_id]
    assert derived[employee_id] == (username, f"{password_prefix}{employee_id}32025")


def test_incomplete_load_preserves_existing_table(spark, source, output, caplog):
    caplog.set_level(logging.DEBUG, "rulebatch")
    complete_source = source(code_lists=STATUSES, employees=[MARCELA])
    employee_credentials(spark, complete_source, output, date(2024, 11, 15))
    unmatched_employee = {**MARCELA, "employee_id": 110, "status_code": 99}
    incomplete_source = source(
        code_lists=STATUSES, employees=[MARCELA, unmatched_employee]
    )
    rejected_load = employee_credentials(spark, incomplete_source, output)

    table = Store(spark, output)[CREDENTIALS]
    assert rows(rejected_load, "initial_password") == [("31982999ro10032025",)]
    assert rows(table.read(), "initial_password") == [("31982999ro100112024",)]
    assert table.notes() == {"as_of": "2024-11-15"}
    assert "'source_rows': 2" in caplog.text and "31982999" not in caplog.text
