"""Test that jobs scale partition counts with row counts without changing their results."""

import re
from datetime import date

import pytest

from rulebatch.catalog import get_all_queries
from rulebatch.operators import partitions
from rulebatch.operators.joins import estimated_bytes
from rulebatch.sources.extracts import Extracts
from rulebatch.specs import sql_for
from tests.odd_extracts import generate_edge_case_tables
from tests.support import assert_matches_sql, physical_plan

TASKS = 12


@pytest.fixture
def spread(spread_spark, monkeypatch):
    """Provide a function that checks a query against its reference SQL using small partitions.

    It lowers ``ROWS_PER_TASK`` so that ``row_count`` rows need at least ``TASKS`` tasks, and
    returns the largest partition count the query used when repartitioning by ``key``.
    """
    df_class = type(spread_spark.range(0))
    repartition_calls = []

    def record_calls(original_method):
        def wrapper(df, num_partitions, *keys):
            if df.sparkSession is spread_spark and isinstance(num_partitions, int):
                repartition_calls.append((num_partitions, [*map(str, keys)]))
            return original_method(df, num_partitions, *keys)

        return wrapper

    def run_query(name, folder, row_count, key):
        monkeypatch.setattr(partitions, "ROWS_PER_TASK", row_count // TASKS)
        assert_matches_sql(
            get_all_queries()[name](spread_spark, folder), folder, sql_for(name)
        )
        return max(
            (count for count, keys in repartition_calls if keys == [key]), default=0
        )

    for method in ("repartition", "repartitionById"):
        monkeypatch.setattr(df_class, method, record_calls(getattr(df_class, method)))
    return run_query


@pytest.mark.parametrize(
    "name",
    [
        "broken_reference_audit",
        "stream_late_payment_fines",
        "bill_details",
        "visits_validated_load",
        "fines_by_specialty_and_age",
        "fine_workings",
        "patient_fine_lists",
        "statement_pages",
        "totals_from_yearly_copy",
        "catalog_publication",
        "fines_backfill",
        "rule_gap_report",
    ],
)
def test_visit_partitions_scale_with_row_count(spread, odd_source, name):
    assert (
        spread(name, odd_source, len(generate_edge_case_tables()["visits"]), "visit_id")
        >= TASKS
    )


def test_unpaid_bill_partitions_scale_with_row_count_without_duplicate_skew(
    spread, source
):
    tables = generate_edge_case_tables()
    payments_by_visit = {payment["visit_id"]: payment for payment in tables["payments"]}
    folder = source(**{**tables, "payments": 2 * [*payments_by_visit.values()]})
    assert (
        spread("unpaid_fine_accrual", folder, len(tables["visits"]), "visit_id")
        >= TASKS
    )


def test_large_patient_table_is_not_broadcast_after_column_pruning(
    spark, odd_source, monkeypatch
):
    session = spark.newSession()
    size_bytes = estimated_bytes(Extracts(session, odd_source)["patients"])
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", size_bytes // 2)
    monkeypatch.setattr(
        partitions, "ROWS_PER_TASK", len(generate_edge_case_tables()["patients"]) - 1
    )
    plan = physical_plan(get_all_queries()["bill_details"](session, odd_source))
    assert re.findall(r"(\w+Join)\nLeft keys .*national_id", plan) == ["SortMergeJoin"]


def test_payment_allocation_partitions_long_schedules_by_slice(spread, source):
    installments = [
        dict(
            loan_id=i // 150,
            installment_no=i,
            due_on=date(2024, 1 + i % 12, 1),
            amount=100,
        )
        | dict(paid_on=date(2024, 1 + i % 7, 9), paid_amount=40 + i % 90)
        for i in range(360)
    ]
    folder = source(installments=installments)
    assert (
        spread("payment_allocation", folder, 2 * len(installments), "_slice") >= TASKS
    )
