"""Test bank report boundary cases against hand-computed results. All clients are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import exp, log

import pytest
from pytest import approx

from rulebatch.bank import (
    allocation,
    arrears,
    balances,
    deferral_reports,
    loyalty_reports,
    master,
    postings,
    rates,
    sequences,
)
from rulebatch.sources.tables import Store
from tests.support import (
    AS_OF,
    assert_declared_columns,
    collect_by_key,
    codes,
    connect_duckdb,
    rows,
)

day = date.fromisoformat


def schedule(loan_id, *entries):
    """Build installments numbered from 1 from (due_on, paid_on, amount, paid_amount) tuples."""
    parsers = {"due_on": day, "paid_on": day, "amount": Decimal, "paid_amount": Decimal}
    return [
        dict(loan_id=loan_id, installment_no=number)
        | {
            name: parsers[name](str(v))
            for name, v in zip(parsers, entry)
            if v is not None
        }
        for number, entry in enumerate(entries, 1)
    ]


def loan(loan_id, client_id, requested_on, **fields):
    return dict(
        loan_id=loan_id, client_id=client_id, requested_on=day(requested_on), **fields
    )


def test_aging_bucket_upper_bounds_are_inclusive(spark, source):
    buckets = {
        0: "current",
        1: "1-30",
        30: "1-30",
        31: "31-60",
        90: "61-90",
        91: "over_90",
    }
    tomorrow = AS_OF + timedelta(1)
    installments = schedule(99, ("2020-01-01", AS_OF, 1))
    for days in buckets:
        installments += schedule(
            days, (AS_OF - timedelta(days), tomorrow, 5), (None, None, 2)
        )
    result = arrears.loan_arrears_aging(spark, source(installments=installments))
    assert rows(result) == [
        (days, None, None, 7, 5 if days else 0, 1 if days else 0, days, bucket)
        for days, bucket in buckets.items()
    ]


def test_roll_rates_include_month_end_payments(spark, source):
    installments = [
        *schedule(1, ("2023-12-31", "2024-01-31"), ("2024-01-31", "2024-03-01")),
        {**schedule(1, ("2024-02-29", "2024-03-31"))[0], "installment_no": 3},
        *schedule(
            2, ("2024-01-01", "2024-01-01"), ("2024-04-15", "2024-04-30"), (None, None)
        ),
        *schedule(3, ("2023-12-01", "2024-01-02")),
    ]
    assert rows(
        arrears.arrears_roll_rates(spark, source(installments=installments))
    ) == [
        (day("2024-01-31"), "behind_1", "behind_1", 1, 0.5),
        (day("2024-01-31"), "behind_1", "closed", 1, 0.5),
        (day("2024-02-29"), "behind_1", "behind_2", 1, 1.0),
        (day("2024-02-29"), "current", "current", 1, 1.0),
        (day("2024-03-31"), "behind_2", "closed", 1, 1.0),
        (day("2024-03-31"), "current", "current", 1, 1.0),
        (day("2024-04-30"), "current", "closed", 1, 1.0),
    ]


def test_arrears_projection_applies_transition_rates_each_month(spark, source):
    installments = [
        *schedule(1, ("2024-11-30", None)),
        *schedule(2, ("2024-11-30", "2024-12-31")),
        *schedule(3, ("2024-12-31", "2024-12-31"), ("2025-01-31", None)),
        *schedule(4, ("2025-01-01", None)),
    ]
    assert rows(
        arrears.arrears_projection(spark, source(installments=installments))
    ) == [
        (months, state, approx(loan_count))
        for months in range(13)
        for state, loan_count in [
            *[("behind_1", 0.5**months), ("behind_2", 0), ("behind_3", 0)],
            *[("closed", 2 - 0.5**months), ("current", 1)],
        ]
    ]


def test_loan_defaults_at_90_days_past_due(spark, source):
    folder = source(
        loans=[
            *(loan(i, 1, "2024-11-01") for i in (1, 1, 2, 3, 4)),
            loan(5, 1, "2025-03-01"),
        ],
        installments=[
            *schedule(1, ("2024-11-02", "2025-02-01")),
            *schedule(2, ("2024-11-02", "2025-01-31")),
            *schedule(3, ("2024-11-03", None)),
        ],
    )
    assert rows(arrears.loan_vintage_curves(spark, folder)) == [
        (day("2024-11-01"), age, 4, count, count / 4)
        for age, count in enumerate([0, 0, 1, 2])
    ]


def test_debt_at_request_uses_only_earlier_dates(spark, source):
    request_dates = {1: "2023-03-01", 2: "2024-02-29", 3: "2024-02-29", 4: "2024-03-01"}
    entries = [
        (None, "2024-02-28", 100),
        (None, "2024-02-29", 20),
        (None, None, 3),
        (None, None),
    ]
    folder = source(
        loans=[loan(i, 1, requested_on) for i, requested_on in request_dates.items()]
        * 2,
        installments=[*schedule(1, *entries), *schedule(2, (None, None, 4000))],
    )
    assert rows(balances.client_debt_at_request(spark, folder)) == [
        (1, 1, 0, 0, 0),
        (2, 1, 1, 1, 23),
        (3, 1, 1, 1, 23),
        (4, 1, 3, 2, 4003),
    ]


def test_running_balance_is_negative_after_prepayment(spark, source):
    items = (
        ("2025-03-01", "2025-03-01", 10, 4),
        ("2025-03-16", AS_OF, 10, 10),
        ("2025-03-02",),
    )
    assert rows(
        balances.loan_running_balance(spark, source(installments=schedule(1, *items)))
    ) == [
        (1, day("2025-03-01"), 10, 4, 6),
        (1, day("2025-03-02"), 0, 0, 6),
        (1, AS_OF, 0, 10, -4),
    ]


def test_late_streak_ends_at_on_time_payment_or_sequence_gap(spark, source):
    late = ("2025-01-01", "2025-01-02", 1)
    unpaid = ("2025-03-14", None, None)
    installments = schedule(
        1, late, unpaid, late, ("2025-01-01",) * 2, *[late] * 5, (AS_OF, None)
    )
    folder = source(
        installments=[row for row in installments if row["installment_no"] != 7]
    )
    assert rows(sequences.late_installment_streaks(spark, folder)) == [(1, 1, 3, 1, 2)]


def test_integrity_audit_counts_each_violation_type(spark, source):
    due_dates = ["2024-05-01", "2024-01-01", "2024-05-01", None, "2024-02-01"]
    invalid_rows = schedule(1, *((due_on, None, 1) for due_on in due_dates))
    valid_rows = schedule(2, ("2024-01-01", None, 1), ("2024-01-02", None, 1))
    folder = source(installments=[invalid_rows[0], *invalid_rows[2:], *valid_rows])
    assert rows(sequences.schedule_integrity_audit(spark, folder)) == [
        (1, 4, 5, 1, 1, 1, False)
    ]


def test_reconciliation_uses_latest_posting(spark, source):
    jan_1 = day("2024-01-01")
    paid = (None, "2024-01-01", None, 5)
    posting_values = [
        (3, jan_1, 1),
        (4, None, 2),
        (4, jan_1, 1),
        (5, jan_1, 1),
        (6, jan_1, 1),
    ]
    folder = source(
        installments=schedule(1, (None, "2023-12-31"), paid, (), paid, paid),
        installment_postings=[
            dict(
                posting_id=i,
                loan_id=1,
                installment_no=number,
                posted_at=datetime(2024, 2, d),
            )
            | dict(paid_on=paid_on, paid_amount=paid_on and Decimal(5))
            for i, (number, paid_on, d) in enumerate(posting_values, 1)
        ],
    )
    assert rows(postings.posting_reconciliation(spark, folder)) == [
        (1, 2, "no_posting", jan_1, 5, None, None, None),
        (1, 3, "not_booked", None, None, 1, jan_1, 5),
        (1, 4, "differs", jan_1, 5, 2, None, None),
        (1, 6, "no_installment", None, None, 5, jan_1, 5),
    ]


def test_underpayments_and_overpayments_carry_over(spread_spark, source):
    installments = [
        *schedule(
            1,
            ("2025-01-10", "2025-01-12", 100, 60),
            ("2025-03-10", "2025-02-01", 100, 140),
            ("2025-02-10", "2025-03-16", 100, 100),
        ),
        *schedule(
            2, ("2025-01-10", "2025-01-10", 100, 130), (None, "2025-01-11", 50, 0)
        ),
    ]
    assert rows(
        allocation.payment_allocation(spread_spark, source(installments=installments))
    ) == [
        (1, None, 2, 100, 5),
        (1, 1, 1, 60, 2),
        (1, 2, 1, 40, 22),
        (1, 2, 3, 100, 0),
        (2, 1, None, 30, None),
        (2, 1, 1, 100, 0),
    ]


@pytest.fixture
def deferring(source):
    """Write extracts with deferral requests for loans 1 and 2.

    Both are extended. Loan 2 also gets a write-off because its client has a second loan.
    """
    terms = dict(requested_amount=100, product_code=2)
    return source(
        bank_clients=[dict(client_id=1), dict(client_id=2)],
        loans=[loan(i, min(i, 2), "2024-03-01", **terms) for i in (1, 2, 3)],
        installments=[
            row for i in (1, 2) for row in schedule(i, ("2025-03-01", None, 200))
        ],
        deferral_requests=[dict(request_id=i, loan_id=i, n=1) for i in (1, 2)],
    )


def test_deferral_revenue_write_offs_and_cash_flow_shift(spark, deferring):
    costs_df = deferral_reports.deferral_costs_by_product(spark, deferring)
    assert rows(costs_df) == [(2, 2, 2, 0, 4, 200, 0)]
    assert rows(deferral_reports.deferral_cash_flow_shift(spark, deferring)) == [
        (2, day("2025-03-01"), 2, 1, 400, 200, 0),
        (2, day("2025-04-01"), 0, 2, 0, 404, 0),
    ]


def test_deferral_changes_effective_rate(spark, deferring):
    result = rates.loan_effective_rates(spark, deferring)
    assert_declared_columns(result, "loan_effective_rates")
    (_, rate_before, rate_after), written_off_row = rows(result)
    assert rate_before == approx(log(2), rel=1e-9)
    assert 200 * exp(-rate_after) + 202 * exp(-rate_after * 396 / 365) == approx(
        100, rel=1e-9
    )
    assert written_off_row == (2, rate_before, approx(log(2.02) * 365 / 396, rel=1e-9))


def test_effective_rates_for_extreme_and_invalid_schedules(spark, source):
    valid = ("2024-01-01", None, 1000)
    cases = [
        ([valid], 0.0),
        ([("2023-01-02", None, "1e14"), ("2053-01-01", None, 1)], 365 * log(1e11)),
        ([("2023-01-02", None, "0.001"), ("9000-01-01", None, 0)], 365 * log(1e-6)),
        ([("2024-01-01", None, 0)], None),
        *(
            ([valid, invalid], None)
            for invalid in [("2023-01-01", None, 0), (None, None, 1)]
        ),
        *(([valid, ("2024-01-01", None, amount)], None) for amount in (None, -1)),
    ]
    folder = source(
        loans=[
            loan(i, 1, "2023-01-01", requested_amount=1000)
            for i in range(len(cases) + 1)
        ],
        installments=[
            row for i, (entries, _) in enumerate(cases) for row in schedule(i, *entries)
        ],
    )
    expected = [(i, approx(rate), approx(rate)) for i, (_, rate) in enumerate(cases)]
    assert rows(rates.loan_effective_rates(spark, folder)) == expected


def test_sample_rates_discount_installments_to_principal(spark, sample_source):
    actual = rates.loan_effective_rates(spark, sample_source).toArrow()
    with connect_duckdb(sample_source) as connection:
        connection.register("found", actual)
        ratios = connection.sql("""
            SELECT sum(amount * exp(-rate_before * (due_on - requested_on) / 365))
                / min(requested_amount)
            FROM found
            JOIN (SELECT DISTINCT * FROM loans) USING (loan_id)
            JOIN installments USING (loan_id)
            WHERE rate_before IS NOT NULL
            GROUP BY loan_id
        """).fetchall()
    assert (
        len(ratios) > 0.8 * len(actual)
        and max(abs(ratio - 1) for (ratio,) in ratios) < 1e-10
    )


def test_client_merge_reassigns_loans_and_keeps_valid_fields(spark, source, output):
    clients = [
        (1, 10, "  ", 9),
        (2, 10, None, 1),
        (3, 10, "Ana ", 1),
        (4, None, "", 1),
        (5, None),
    ]
    fields = ("client_id", "national_id", "first_name", "type_code")
    loan_owners = list(enumerate([1, 2, 3, 77, None]))
    folder = source(
        code_lists=codes("client_type", {1: "Employed"}),
        bank_clients=[dict(zip(fields, client)) for client in clients],
        loans=[
            loan(i, c, "2024-06-01", requested_amount=150_000) for i, c in loan_owners
        ]
        * 2,
    )
    result = master.client_master_merge(spark, folder, output)
    assert rows(result, *fields, *result.columns[-4:]) == [
        (1, 10, "Ana ", 1, 3, 2, 2400, 4800),
        (4, None, "", 1, 1, 0, None, None),
        (5, None, None, None, 1, 0, None, None),
    ]
    store = Store(spark, output)
    assert rows(master.read_master(store, "removed")) == [(2, 1), (3, 1)]
    client_by_loan = collect_by_key(
        master.read_master(store, "loans"), "loan_id", "client_id"
    )
    assert list(client_by_loan.values()) == [1, 1, 1, 77, None]


def test_deferral_outcomes_and_quotes(spark, deferring):
    factor = Decimal("1.01")
    april = day("2025-04-01")
    may = day("2025-05-01")
    assert rows(deferral_reports.deferral_outcomes(spark, deferring)) == [
        (1, 1, "extended", 1, 1, factor, 1, 2),
        (2, 2, "settled_and_extended", 2, 2, factor, 1, 2),
    ]
    quotes_df = deferral_reports.deferral_quotes(spark, deferring).where("loan_id = 1")
    assert rows(quotes_df) == [(1, 1, 1, april, 202, 2), (1, 2, 1, may, 202, 4)]


def test_loyalty_tier_migration_top_earners_and_lookup_audit(spark, source):
    data = [
        (1, "2023-12-31", 999_999),
        (1, "2024-01-01", 3_000_000),
        (2, "2024-12-31", 3_000_001),
    ]
    folder = source(
        code_lists=codes("client_type", {1: "Employed"}),
        bank_clients=[
            dict(client_id=i, national_id=10 + i // 3, type_code=1) for i in (1, 2, 3)
        ],
        loans=[
            loan(i, c, dt, requested_amount=amount)
            for i, (c, dt, amount) in enumerate(data)
        ],
    )
    assert rows(loyalty_reports.loyalty_tier_migration(spark, folder)) == [
        (1, "low", "middle", 1, 999_999, 3_000_000),
        (1, "none", "high", 1, 0, 3_000_001),
        (1, "none", "none", 1, 0, 0),
    ]
    top_earners_df = loyalty_reports.top_point_earners(spark, folder)
    assert rows(top_earners_df) == [(1, 1, 1, 36_000, 0.5), (1, 2, 2, 36_000, 0.5)]
    lookups_df = loyalty_reports.client_lookup_audit(spark, folder)
    assert rows(lookups_df) == [
        (10, "several_matches", 2, [1, 2]),
        (11, "no_match", 0, [3]),
    ]
