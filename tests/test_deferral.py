import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from operator import itemgetter

import pytest

from rulebatch.bank.deferral import (
    DECISIONS,
    ProductTerms,
    defer_new_requests,
    deferral_notices,
    installment_deferral,
)
from rulebatch.bank.replay import deferral_replay
from rulebatch.bank.schedule import SCHEDULE
from rulebatch.sources.tables import Store
from rulebatch.streaming.bank import stream_deferral_requests
from rulebatch.streaming.runner import Pace
from tests.brute_force import defer_sequentially
from tests.odd_extracts import generate_edge_case_tables
from tests.stops import stop_at
from tests.support import (
    AS_OF,
    collect_by_key,
    append_extract_file,
    sort_rows,
    rows,
    write_extracts,
)

AMOUNT, DUE = Decimal(105_555), date(2028, 12, 1)
JANUARY, FEBRUARY, MARCH = (date(2029, month, 1) for month in (1, 2, 3))
UNPAID = (36, DUE, AMOUNT, None, None)
PAID = (36, DUE, AMOUNT, DUE, AMOUNT)


def added(amount, *due_dates):
    return [
        (37 + i, day, amount and Decimal(amount), None, None)
        for i, day in enumerate(due_dates)
    ]


# Case name -> (product, n, client's prior-year loan count, expected schedule from installment 36).
CASES = {
    "interest_free": (1, 1, 1, [UNPAID, *added("105555", JANUARY)]),
    "not_compounded": (1, 2, 1, [UNPAID, *added("106082.775", JANUARY, FEBRUARY)]),
    "settled": (2, 1, 2, [PAID, *added("106610.55", JANUARY)]),
    "third_product": (3, 1, 1, [UNPAID, *added("107666.1", JANUARY)]),
    "length_not_offered": (1, 3, 1, [UNPAID, *added(None, JANUARY, FEBRUARY, MARCH)]),
    "unknown_product": (4, 1, 1, [UNPAID, *added(None, JANUARY)]),
    "no_loan_last_year": (2, 1, 0, [UNPAID]),
    "settled_only": (2, 0, 2, [PAID]),
    "negative_length": (2, -1, 1, [UNPAID]),
    "no_length": (2, None, 2, [UNPAID]),
}


@pytest.fixture(scope="module")
def deferred(spark, tmp_path_factory):
    tables = dict(bank_clients=[], loans=[], installments=[], deferral_requests=[])
    for i, (product, n, loan_count, _) in enumerate(CASES.values()):
        tables["bank_clients"].append(dict(client_id=i))
        tables["loans"].append(dict(loan_id=i, client_id=i, product_code=product))
        tables["loans"] += [
            dict(loan_id=100 * (k + 1) + i, client_id=i, requested_on=date(2024, 5, 5))
            for k in range(loan_count)
        ]
        tables["installments"] += [
            dict(
                loan_id=i, installment_no=35, due_on=date(2030, 1, 1), amount=Decimal(1)
            ),
            dict(loan_id=i, installment_no=36, due_on=DUE, amount=AMOUNT),
        ]
        tables["deferral_requests"] += [dict(request_id=i, loan_id=i, n=n)] * 2
    source_dir = write_extracts(tmp_path_factory.mktemp("in"), **tables)
    return rows(installment_deferral(spark, source_dir))


@pytest.mark.parametrize(("loan_id", "case"), list(enumerate(CASES)))
def test_deferral_produces_expected_schedule(deferred, loan_id, case):
    first, *rest = (row[1:] for row in deferred if row[0] == loan_id)
    assert first == (35, date(2030, 1, 1), 1, None, None)
    assert rest == CASES[case][-1]


def test_skipped_requests_are_stored_with_reason(spark, source, output):
    request_args = [(None, 1), (1, None), (1, 1), (2, 1)]
    requests = [
        dict(request_id=i, loan_id=loan_id, n=n, requested_at=datetime(2025, 1, 1))
        for i, (loan_id, n) in enumerate(request_args)
    ]
    installment_deferral(spark, source(deferral_requests=requests), output)
    assert collect_by_key(
        Store(spark, output)[DECISIONS].read(), "request_id", "outcome"
    ) == {
        0: "invalid",
        1: "invalid",
        2: "duplicate_request",
        3: "no_installments",
    }


@pytest.mark.parametrize("factor", ["0.99", "1.0005"])
def test_product_terms_reject_unsupported_factors(factor):
    with pytest.raises(ValueError):
        ProductTerms(1, Decimal(factor))


def test_replay_matches_sequential_processing(spread_spark, odd_source):
    expected, _ = defer_sequentially(
        generate_edge_case_tables(), itemgetter("requested_at", "request_id")
    )
    assert rows(deferral_replay(spread_spark, odd_source)) == sort_rows(expected)


def make_bank_tables(loan_ids, amount=AMOUNT):
    """Build synthetic clients with one prior-year loan each, at 2% interest per deferral."""
    return dict(
        bank_clients=[dict(client_id=i, paternal_surname=" Rojas") for i in loan_ids],
        loans=[
            dict(loan_id=i, client_id=i, product_code=3, requested_on=date(2024, 5, 5))
            for i in loan_ids
        ],
        installments=[
            dict(loan_id=i, installment_no=36, due_on=DUE, amount=amount)
            for i in loan_ids
        ],
    )


def make_request(request_id, loan_id, n):
    return dict(
        request_id=request_id, loan_id=loan_id, n=n, requested_at=datetime(2025, 1, 1)
    )


def test_generates_notice_for_single_deferral(spark, source, output):
    notice = deferral_notices(
        spark, source(**make_bank_tables([4, 5])), output, requests=(5, 2)
    )
    assert rows(notice) == [
        (-1, 5, 5, "  Rojas", 1, 3, AMOUNT, Decimal("1.02"), FEBRUARY, 38)
    ]
    assert Store(spark, output).read("schedule").count() == 4


def test_out_of_range_length_does_not_block_other_requests(spark, source, output):
    requests = [
        make_request(1, 1, 2**31 - 1),
        make_request(2, 2, 10**8),
        make_request(3, 3, 25_001),
    ]
    source_dir = source(**make_bank_tables([1, 2, 3]), deferral_requests=requests)
    expected = [(3, installment_no) for installment_no in range(37, 25_038)]
    for job, table_prefix in (installment_deferral, "deferral"), (
        deferral_replay,
        "replay",
    ):
        new_installments = job(spark, source_dir, output).where("installment_no > 36")
        assert rows(new_installments, "loan_id", "installment_no") == expected
        outcomes = collect_by_key(
            Store(spark, output).read(f"{table_prefix}_decisions"),
            "request_id",
            "outcome",
        )
        assert outcomes == {1: "out_of_range", 2: "out_of_range", 3: "extended"}


def test_reports_amount_overflow(spark, source, output, caplog):
    # Adding 2% to this amount fits the decimal type once, but overflows the second time.
    source_dir = source(
        **make_bank_tables([1], Decimal("970e12")),
        deferral_requests=[make_request(1, 1, 1)],
    )
    for request_id in (2, 3):
        append_extract_file(
            source_dir, "deferral_requests", [make_request(request_id, 1, 1)]
        )
    replayed = deferral_replay(spark, source_dir, output)
    stream_deferral_requests(spark, source_dir, output, pace=Pace(files_per_batch=1))
    assert rows(replayed, "added_by", "amount") == [
        (1, Decimal("989.4e12")),
        (2, None),
        (3, None),
    ]
    for table in ("replay_decisions", "deferral_answers"):
        problems = collect_by_key(
            Store(spark, output).read(table), "request_id", "problem"
        )
        assert problems == {1: None, 2: "amount_overflow", 3: "amount_overflow"}
    assert "'amount_overflow': 2" in caplog.text


# Months from the last due date in make_bank_tables to Spark's maximum date, 11 July 5881580.
MAX_DEFERRAL_MONTHS = (5_881_580 - DUE.year) * 12 + 7 - DUE.month


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_out_of_range_request_does_not_count_toward_month_limit(
    spark, source, output, files_per_batch
):
    rng = random.Random(1)
    request_args = [
        (1, 40_000_000),
        (1, 40_000_000),
        (1, 1),
        (2, MAX_DEFERRAL_MONTHS),
        (2, 1),
        (2, 0),
    ]
    request_args += [
        (3, rng.randrange(MAX_DEFERRAL_MONTHS // rng.choice([1, 5, 20])))
        for _ in range(25)
    ]
    requests = [make_request(i, *args) for i, args in enumerate(request_args)]
    source_dir = source(**make_bank_tables([1, 2, 3]), deferral_requests=requests[:2])
    append_extract_file(source_dir, "deferral_requests", requests[2:4])
    append_extract_file(source_dir, "deferral_requests", requests[4:])
    deferred_months = dict.fromkeys([1, 2, 3], 0)
    expected = []
    for i, (loan_id, n) in enumerate(request_args):
        in_range = deferred_months[loan_id] + n <= MAX_DEFERRAL_MONTHS
        deferred_months[loan_id] += n * in_range
        expected.append(
            (
                i,
                "extended" if in_range else "out_of_range",
                36 + deferred_months[loan_id],
            )
        )
    decisions = stream_deferral_requests(
        spark, source_dir, output, pace=Pace(files_per_batch)
    )
    assert (
        rows(decisions.select("request_id", "outcome", "last_installment_no"))
        == expected
    )
    last_due_dates = decisions.where("loan_id = 2").selectExpr("string(last_due_on)")
    assert rows(last_due_dates) == [("+5881580-07-01",)] * 3


def test_journal_retains_all_runs_and_overwritten_payments(spark, source, output):
    tables = make_bank_tables([1])
    payment = dict(paid_on=date(2025, 1, 2), paid_amount=Decimal(5))
    tables["loans"].append(dict(loan_id=2, client_id=1, requested_on=date(2024, 6, 6)))
    tables["installments"][0] |= payment
    source_dir = source(**tables)
    run_dates = [AS_OF + timedelta(offset) for offset in range(3)]
    for run_date, batch in zip(
        run_dates, [[(1, 1, 1)], [(2, 1, 1), (3, 1, 1)], [(1, 1, 1), (4, 1, 1)]]
    ):
        append_extract_file(
            source_dir, "deferral_requests", [make_request(*args) for args in batch]
        )
        journal = defer_new_requests(spark, source_dir, output, run_date)
    columns = (
        "run_on",
        "outcome",
        "installment_amount",
        "replaced_paid_on",
        "replaced_paid_amount",
    )
    assert collect_by_key(journal, "request_id", *columns) == {
        1: (run_dates[0], "settled_and_extended", AMOUNT, *payment.values()),
        2: (run_dates[1], "duplicate_request", None, None, None),
        3: (run_dates[1], "duplicate_request", None, None, None),
        4: (run_dates[2], "settled_and_extended", Decimal("107666.1"), None, None),
    }


@pytest.mark.parametrize("moment", [3, 4, 6])
def test_journal_is_never_committed_before_schedule(spark, source, output, moment):
    source_dir = source(
        **make_bank_tables([1]), deferral_requests=[make_request(7, 1, 2)]
    )
    store = Store(spark, output)
    with stop_at(output, moment), pytest.raises(InterruptedError):
        defer_new_requests(spark, source_dir, output)
    assert store[DECISIONS].read().count() <= store[SCHEDULE].read().count() // 3
    journal = defer_new_requests(spark, source_dir, output, AS_OF + timedelta(1))
    assert rows(journal, "request_id", "rows_added") == [(7, 2)]
    assert rows(store[SCHEDULE].read(), "added_by") == [(None,), (7,), (7,)]
