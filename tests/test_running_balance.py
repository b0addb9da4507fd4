"""Loan statements shuffle each installment at most once. All loan data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from rulebatch.bank.balances import loan_running_balance
from rulebatch.operators import partitions
from rulebatch.specs import sql_for
from tests.support import (
    AS_OF,
    assert_declared_columns,
    assert_matches_sql,
    count_shuffled_rows,
    shuffle_partition_counts,
)

LOANS, MONTHS, ROWS_PER_TASK = 200, 6, 100


@pytest.fixture
def statements(spread_spark, source, monkeypatch):
    """Return a function that builds loan statements and checks them against the reference SQL."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)

    def run(installments):
        source_dir = source(installments=installments)
        result = loan_running_balance(spread_spark, source_dir)
        assert_declared_columns(result, "loan_running_balance")
        assert_matches_sql(result, source_dir, sql_for("loan_running_balance"))
        return result

    return run


def make_paid_installments(loan_id, count=MONTHS):
    return [
        dict(
            loan_id=loan_id,
            installment_no=i,
            due_on=date(2024, 1 + i % MONTHS, 1),
            amount=100,
        )
        | dict(paid_on=date(2024, 1 + i % MONTHS, 9), paid_amount=90 + i)
        for i in range(count)
    ]


def make_loan_portfolio():
    return [row for loan_id in range(LOANS) for row in make_paid_installments(loan_id)]


def test_shuffles_installments_once_and_skips_future_installments(statements):
    future_rows = [
        dict(loan_id=i, installment_no=99, due_on=AS_OF + timedelta(1))
        for i in range(LOANS)
    ]
    result = statements(make_loan_portfolio() + future_rows)
    assert (
        min(shuffle_partition_counts(result, "loan_id"))
        >= len(make_loan_portfolio()) // ROWS_PER_TASK
    )
    assert count_shuffled_rows(result, "loan_id") == len(make_loan_portfolio())


@pytest.mark.parametrize("loan_id", [-1, None])
def test_skewed_loan_is_aggregated_by_day_before_shuffle(statements, loan_id):
    result = statements(make_loan_portfolio() + make_paid_installments(loan_id, 600))
    num_days = 2 * MONTHS
    assert (
        count_shuffled_rows(result, "loan_id")
        == len(make_loan_portfolio()) + 2 * num_days
    )


@pytest.mark.parametrize(
    "others", [[], make_loan_portfolio()], ids=["alone", "among_many"]
)
def test_nulls_duplicates_and_max_amounts_match_sql(statements, others):
    dates = None, date(1, 1, 1), AS_OF, AS_OF + timedelta(1)
    max_amount = Decimal("999999999999999.999")
    amounts_by_loan = {
        None: (3, 1),
        -1: (None, None),
        -2: (max_amount, -max_amount),
        -3: (None, 5),
    }
    edge_cases = [
        dict(loan_id=loan_id, installment_no=1, due_on=due_on, paid_on=paid_on)
        | dict(amount=amount, paid_amount=paid_amount)
        for loan_id, (amount, paid_amount) in amounts_by_loan.items()
        for due_on in dates
        for paid_on in dates
    ]
    statements(others + edge_cases + edge_cases[::7])


def test_empty_input_returns_no_rows(statements):
    assert statements([]).isEmpty()
