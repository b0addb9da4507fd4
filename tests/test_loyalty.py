"""Hand-calculated cases for loyalty points. All client data is synthetic."""

from datetime import date, datetime

from rulebatch.bank import loyalty
from rulebatch.sources.tables import Store
from tests.support import (
    collect_by_key,
    codes,
    append_extract_file,
    create_df,
    physical_plan,
    rows,
)

EMPLOYED, INDEPENDENT = 1, 2
JUNE = datetime(2024, 6, 1)
CLIENT_TYPES = codes(
    "client_type", {EMPLOYED: "Employed", INDEPENDENT: "Trabajadores independientes"}
)


def make_client(client_id, type_code=INDEPENDENT, **columns):
    return dict(client_id=client_id, type_code=type_code, **columns)


def loan(loan_id, client_id, amount, requested_on=JUNE.date(), recorded_at=JUNE):
    return dict(
        loan_id=loan_id,
        client_id=client_id,
        requested_amount=amount,
        requested_on=requested_on,
        recorded_at=recorded_at,
    )


def test_single_rate_applies_to_entire_total(spark, source):
    expected = {
        99_999: 0,
        999_999: 11_700,
        1_000_000: 15_000,
        3_000_000: 45_000,
        3_000_001: 52_500,
        -199_999: -1300,
        None: None,
    }
    source_dir = source(
        code_lists=CLIENT_TYPES,
        bank_clients=[make_client(i) for i in range(len(expected))],
        loans=[loan(i, i, total) for i, total in enumerate(expected)],
    )
    assert (
        collect_by_key(
            loyalty.loyalty_points(spark, source_dir), "total_requested", "points"
        )
        == expected
    )


def test_counts_only_distinct_prior_year_loans(spark, source):
    name_fields = dict(
        first_name="Ana", paternal_surname="Rojas", maternal_surname="Mora"
    )
    source_dir = source(
        code_lists=CLIENT_TYPES,
        bank_clients=[
            make_client(
                1, EMPLOYED, national_id=12345678, check_digit="5", **name_fields
            ),
            make_client(2),
        ],
        loans=[
            *[loan(1, 1, 150_000, date(2024, 1, 1))] * 2,
            loan(2, 1, 150_000, date(2024, 12, 31)),
            loan(3, 2, 150_000, date(2023, 12, 31)),
            loan(4, 2, 150_000, date(2025, 1, 1)),
        ],
    )
    assert rows(loyalty.loyalty_points(spark, source_dir)) == [
        (1, "  12.345.678-5", "Ana  Rojas Mora", "Employed", 300_000, 3600)
    ]
    next_year_points = loyalty.loyalty_points(spark, source_dir, as_of=date(2026, 1, 1))
    assert rows(next_year_points, "client_id") == [(2,)]


def test_runs_for_selected_ids_append_to_table(spark, source, output):
    source_dir = source(
        code_lists=CLIENT_TYPES,
        bank_clients=[
            make_client(i, national_id=number) for i, number in enumerate([10, 20, 20])
        ],
        loans=[loan(i, i, 100_000) for i in range(3)],
    )
    requested_ids = create_df(
        spark, "national_id bigint", [[10], [10], [20], [30], [None]]
    )
    shared_or_unknown_ids = requested_ids.where("national_id > 10")
    first_run = loyalty.loyalty_points(
        spark, source_dir, output, national_ids=shared_or_unknown_ids
    )
    outcomes = loyalty.award_on_request(spark, source_dir, requested_ids, output)
    assert rows(first_run, "client_id") == [(1,), (2,)]
    assert rows(outcomes) == [
        (10, "awarded", 1, 0, 100_000, 1300),
        (20, "several_matches", 2, None, None, None),
        (30, "no_match", 0, None, None, None),
    ]
    stored = Store(spark, output)[loyalty.CLIENT_POINTS].read()
    assert collect_by_key(stored, "client_id", "points") == {0: 1300, 1: 1300, 2: 1300}


def test_late_merge_raises_rate_for_earlier_loans_and_is_idempotent(
    spark, source, output
):
    late_arrival = dict(recorded_at=datetime(2025, 1, 1))
    source_dir = source(
        code_lists=CLIENT_TYPES,
        bank_clients=[make_client(1), make_client(2), make_client(3)],
        loans=[
            loan(1, 1, 900_000),
            loan(2, 1, 100_000, **late_arrival),
            loan(3, 2, 100_000, **late_arrival),
            loan(4, 3, 100_000),
        ],
    )
    assert rows(loyalty.client_points_late_merge(spark, source_dir, output)) == [
        (1, 1_000_000, 15_000, 11_700, "updated"),
        (2, 100_000, 1300, None, "inserted"),
        (3, 100_000, 1300, 1300, "unchanged"),
    ]
    second_run = loyalty.client_points_late_merge(spark, source_dir, output)
    assert rows(second_run, "points", "action") == [
        *[(1300, "unchanged")] * 2,
        (15_000, "unchanged"),
    ]


def test_late_merge_updates_previously_awarded_points(spark, source, output):
    loans = [
        loan(1, 1, 500_000),
        loan(2, 2, 100_000),
        loan(3, 1, 200_000, date(2023, 6, 1)),
    ]
    clients = [make_client(1, EMPLOYED), make_client(2, EMPLOYED)]
    source_dir = source(code_lists=CLIENT_TYPES, bank_clients=clients, loans=loans)
    for year in (2024, 2025, 2025):
        loyalty.loyalty_points(spark, source_dir, output, date(year, 1, 1))
    append_extract_file(
        source_dir, "loans", [loan(4, 1, 500_000, recorded_at=datetime(2025, 2, 1))]
    )
    table = Store(spark, output)[loyalty.CLIENT_POINTS]
    earlier_year_part = table.parts()[0]
    merged = loyalty.client_points_late_merge(spark, source_dir, output)
    assert table.parts()[:-1] == [earlier_year_part]
    assert rows(merged, "points", "points_before") == [(1200, 1200), (12_000, 6000)]
    stored = Store(spark, output).read("client_points")
    expected = [(1, 2023, 2400), (1, 2024, 12_000), (2, 2024, 1200)]
    assert rows(stored, "client_id", "loan_year", "points") == expected


def test_backfill_is_idempotent_and_partitioned_by_year(spark, odd_source, output):
    first_run = rows(loyalty.loyalty_points_backfill(spark, odd_source, output))
    loyalty.loyalty_points_backfill(spark, odd_source, output)
    stored = Store(spark, output)[loyalty.YEARLY_POINTS].read()
    assert rows(stored) == first_run
    filtered = stored.where("loan_year = 2023")
    assert "PartitionFilters: [isnotnull(loan_year" in physical_plan(filtered)
