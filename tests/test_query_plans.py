"""Check the physical plan properties that determine job performance at scale."""

import re

import pytest

from rulebatch.bank.deferral import (
    REQUEST_SCHEMA,
    deferral_decisions,
    pending_decisions,
)
from rulebatch.bank.loyalty import prior_year_points
from rulebatch.bank.loyalty_reports import top_point_earners
from rulebatch.clinic.fines import join_bills_to_visits, prior_year_fines
from rulebatch.clinic.roster import prior_year_postings
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import create_literal_df
from rulebatch.steps.bank import request_loan_counts
from tests.support import AS_OF, physical_plan


@pytest.fixture
def extracts(spread_spark, odd_source):
    return Extracts(spread_spark, odd_source)


@pytest.mark.parametrize(
    "job", [prior_year_points, pending_decisions, prior_year_fines, prior_year_postings]
)
def test_jobs_avoid_python_udfs_and_cartesian_joins(extracts, job):
    assert not re.search(
        "Python|Cartesian|NestedLoop", physical_plan(job(extracts, AS_OF))
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (prior_year_points, "requested_on"),
        (prior_year_fines, "paid_on"),
        (prior_year_postings, "visited_on"),
    ],
)
def test_year_filter_is_pushed_down(extracts, job, column):
    plan = physical_plan(job(extracts, AS_OF))
    assert f"GreaterThanOrEqual({column},2024-01-01)" in plan
    assert f"LessThan({column},2025-01-01)" in plan


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (prior_year_points, "product_code|recorded_at"),
        (pending_decisions, "reason|first_name|requested_amount"),
        (prior_year_postings, "patient_id|specialty_code|recorded_at"),
    ],
)
def test_unused_columns_are_pruned(extracts, job, unread):
    assert not re.search(
        f"ReadSchema: .*({unread})", physical_plan(job(extracts, AS_OF))
    )


def test_bills_and_visits_are_shuffled_once_each(extracts):
    plan = physical_plan(join_bills_to_visits(extracts["payments"], extracts["visits"]))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


def test_top_earners_limit_is_applied_before_shuffle(spread_spark, odd_source):
    assert "row_number(), 20, Partial" in physical_plan(
        top_point_earners(spread_spark, odd_source)
    )


def test_requests_are_never_partitioned_by_unsalted_hot_key(spread_spark, source):
    requests = [dict(request_id=i, loan_id=i if i % 3 else 0) for i in range(900)]
    loans = [dict(loan_id=i, client_id=i) for i in range(900)]
    plan = physical_plan(
        request_loan_counts(
            spread_spark, source(deferral_requests=requests, loans=loans)
        )
    )
    shuffle_keys = re.findall(
        r"Exchange\nInput.*request_id.*\nArguments: hashpartitioning(.*)", plan
    )
    assert shuffle_keys and all(
        "request_id" in key or "_salt" in key for key in shuffle_keys
    )


def test_single_deferral_pushes_down_loan_and_client_filters(spark, source):
    session, ids = spark.newSession(), range(3000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "3000")
    extracts = Extracts(
        session,
        source(
            bank_clients=[dict(client_id=-i) for i in ids],
            loans=[dict(loan_id=i, client_id=-i) for i in ids],
            installments=[dict(loan_id=i, installment_no=1) for i in ids],
        ),
    )
    tables = (extracts[name] for name in ("installments", "loans", "bank_clients"))
    request = create_literal_df(session, [(1, 7, 1)], REQUEST_SCHEMA)
    pushed = re.findall(
        "PushedFilters.*", physical_plan(deferral_decisions(*tables, request, AS_OF))
    )
    assert sum("EqualTo(client_id,-7)" in filters for filters in pushed) >= 3
    assert any("EqualTo(loan_id,7)" in filters for filters in pushed)
