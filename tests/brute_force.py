"""Brute-force reference implementations of computations that are hard to express in SQL."""

import calendar
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal


def next_month(day: date) -> date:
    year, month = divmod(day.year * 12 + day.month, 12)
    days_in_month = calendar.monthrange(year, month + 1)[1]
    is_month_end = (day + timedelta(1)).day == 1
    return date(
        year, month + 1, days_in_month if is_month_end else min(day.day, days_in_month)
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


def components(edges) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def defer_sequentially(tables: dict, sort_key) -> tuple[list[tuple], list[tuple]]:
    """Apply deferral requests one by one, as of 2025. Return changed installments and outcomes."""
    loans = {loan["loan_id"]: loan for loan in tables["loans"]}
    client_ids = {client["client_id"] for client in tables["bank_clients"]}
    sorted_installments = sorted(
        tables["installments"], key=lambda row: row["installment_no"]
    )
    last_by_loan = {
        row["loan_id"]: {**row, "added_by": None} for row in sorted_installments
    }
    requests = {
        request["request_id"]: request for request in tables["deferral_requests"]
    }
    upserts, outcomes = {}, []
    for request in sorted(requests.values(), key=sort_key):
        request_id = request["request_id"]
        loan_id = request["loan_id"]
        n = request["n"]
        if loan_id is None or n is None:
            outcomes.append((request_id, loan_id, "invalid", None, None, None))
            continue
        if (
            loan_id not in last_by_loan
            or loans.get(loan_id, {}).get("client_id") not in client_ids
        ):
            outcomes.append((request_id, loan_id, "no_installments", None, None, None))
            continue
        loan, last = loans[loan_id], last_by_loan[loan_id]
        loan_dates = [
            x["requested_on"]
            for x in loans.values()
            if x["client_id"] == loan["client_id"]
        ]
        prior_year_loan_count = sum(
            day is not None and day.year == 2024 for day in loan_dates
        )
        if prior_year_loan_count > 1:
            last.update(paid_on=last["due_on"], paid_amount=last["amount"])
            upserts[loan_id, last["installment_no"]] = last
        factor = {1: {1: "1", 2: "1.005"}.get(n), 2: "1.01", 3: "1.02"}.get(
            loan["product_code"]
        )
        amount = None
        if factor and last["amount"] is not None:
            amount = (last["amount"] * Decimal(factor)).quantize(
                Decimal("0.001"), ROUND_HALF_UP
            )
        for _ in range(n if prior_year_loan_count else 0):
            last = last_by_loan[loan_id] = dict(
                loan_id=loan_id,
                installment_no=last["installment_no"] + 1,
                due_on=last["due_on"] and next_month(last["due_on"]),
                amount=amount,
                paid_on=None,
                paid_amount=None,
                added_by=request_id,
            )
            upserts[loan_id, last["installment_no"]] = last
        outcome = ["unchanged", "extended", "settled_and_extended"][
            min(prior_year_loan_count, 2)
        ]
        installment_fields = last["installment_no"], last["due_on"], last["amount"]
        outcomes.append((request_id, loan_id, outcome, *installment_fields))
    return [tuple(row.values()) for row in upserts.values()], outcomes
