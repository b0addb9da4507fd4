"""Tests for the username reports against hand-computed results. All employee data is synthetic."""

from datetime import date

from rulebatch.staff.usernames import unique_usernames, username_changes
from tests.support import codes, rows


def staff(*employees):
    common_fields = dict(status_code=10, salary=1007, check_digit="5")
    return dict(
        code_lists=codes("marital_status", {10: "Single"}),
        employees=[
            dict(employee_id=i, first_name=name, hired_on=hired_on, **common_fields)
            for i, (name, hired_on) in enumerate(employees, 1)
        ],
    )


def test_username_collisions_are_case_insensitive_and_accent_sensitive(spark, source):
    source_dir = source(
        **staff(*((name, date(2013, 1, 1)) for name in ("Úrsula", "Ursula", "úRSULA")))
    )
    assert rows(unique_usernames(spark, source_dir)) == [
        (1, "sÚrs6*7512", 2, "súrs6*7512"),
        (2, "sUrs6*7512", 1, "surs6*7512"),
        (3, "súRS6*7512", 2, "súrs6*7512.2"),
    ]


def test_hire_anniversary_within_past_month_changes_username(spark, source):
    hire_dates = [
        date(2015, 2, 15),
        date(2015, 2, 16),
        date(2020, 3, 15),
        date(2020, 3, 16),
        None,
    ]
    assert rows(
        username_changes(
            spark, source(**staff(*(("Ana", hired_on) for hired_on in hire_dates)))
        )
    ) == [
        (2, "sAna3*759X", "sAna3*7510", 10),
        (3, "sAna3*754X", "sAna3*755X", 5),
    ]
