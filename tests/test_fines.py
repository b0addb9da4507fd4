"""Hand-calculated cases for late payment fines. All patient data is synthetic."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from rulebatch.clinic.fine_reports import late_payment_register
from rulebatch.clinic.fines import LATE_PAYMENTS, late_payment_fines
from rulebatch.sources.tables import Store
from rulebatch.specs import sql_for
from rulebatch.steps.clinic import fines_in_load_order
from tests.support import collect_by_key, codes, connect_duckdb, collect_records, rows


def bills(*cases):
    """Build extracts with one patient, visit and payment per case, ten days late by default."""
    tables = dict(patients=[], visits=[], payments=[])
    for i, case in enumerate(cases):
        age = case.get("age", 40)
        tables["patients"].append(
            dict(national_id=i, born_on=age and date(2025 - age, 3, 15))
        )
        code = case.get("code", 100)
        tables["visits"].append(dict(visit_id=i, patient_id=i, specialty_code=code))
        due_on, paid_on = case.get("days", (date(2024, 5, 1), date(2024, 5, 11)))
        tables["payments"].append(dict(visit_id=i, due_on=due_on, paid_on=paid_on))
    return dict(
        tables, code_lists=codes("specialty", dict.fromkeys(range(100, 1900, 100)))
    )


def compute_fines(spark, source, cases):
    fines = collect_by_key(
        late_payment_fines(spark, source(**bills(*cases))), "visit_id", "fine"
    )
    return [fines.get(i, "no row") for i in range(len(cases))]


def list_register_files(output):
    return sorted(Path(output).glob("late_payment_register/loads/*/*.csv"))


def read_register_entries(output):
    """Read the register CSV files without Spark, as an external consumer would."""
    entries = []
    for path in list_register_files(output):
        with path.open(newline="", encoding="utf-8") as file:
            entries += csv.DictReader(file)
    return entries


def test_senior_discount_at_age_band_boundaries(spark, source):
    expected = {
        **{
            -3: 12_000,
            64: 12_000,
            65: 11_760,
            70: 11_760,
            71: 11_400,
            75: 11_400,
            76: 11_040,
        },
        **{
            80: 11_040,
            81: 10_800,
            85: 10_800,
            86: 9600,
            120: 9600,
            121: None,
            None: None,
        },
    }
    assert compute_fines(spark, source, [dict(age=age) for age in expected]) == list(
        expected.values()
    )


def test_daily_rate_per_specialty(spark, source):
    expected = {
        **{
            100: 12_000,
            200: 13_000,
            300: 12_000,
            400: 17_000,
            500: 19_000,
            600: 19_000,
        },
        **{
            700: 11_000,
            800: None,
            900: 17_000,
            1100: 20_000,
            1400: 23_000,
            1800: 23_000,
        },
        **{9900: "no row", None: "no row"},
    }
    assert compute_fines(spark, source, [dict(code=code) for code in expected]) == [
        *expected.values()
    ]


def test_payment_date_determines_fine_year(spark, source):
    expected = {
        (date(2023, 12, 30), date(2024, 1, 2)): 3600,
        (date(2024, 12, 30), date(2025, 1, 1)): "no row",
        (date(2024, 5, 1), date(2024, 5, 1)): "no row",
        (date(2024, 5, 1), None): "no row",
        (None, date(2024, 5, 1)): "no row",
    }
    assert compute_fines(spark, source, [dict(days=dates) for dates in expected]) == [
        *expected.values()
    ]


def test_empty_run_preserves_existing_table_and_logs_reason(
    spark, source, output, caplog
):
    source_dir = source(**bills({}))
    late_payment_fines(spark, source_dir, output)
    assert rows(late_payment_fines(spark, source_dir, output, date(2005, 3, 15))) == []
    assert rows(Store(spark, output)[LATE_PAYMENTS].read(), "fine") == [(12_000,)]
    assert "late_payments kept as it was (empty)" in caplog.text


def test_table_and_register_files_preserve_sort_order(spread_spark, odd_source, output):
    expected = [
        row[2]
        for row in connect_duckdb(odd_source)
        .sql(sql_for("fines_in_load_order"))
        .fetchall()
    ]
    late_payment_fines(spread_spark, odd_source, output)
    late_payment_register(spread_spark, odd_source, output)

    table_files = sorted(Path(output).glob("late_payments/loads/*/*.parquet"))
    entries = read_register_entries(output)
    assert len(table_files) > 1 and len(list_register_files(output)) > 1
    assert pq.read_table(table_files)["visit_id"].to_pylist() == expected
    assert [(int(e["entry_no"]), int(e["visit_id"])) for e in entries] == [
        *enumerate(expected, 1)
    ]
    ordered_fines = collect_records(fines_in_load_order(spread_spark, odd_source))
    assert [fine["visit_id"] for fine in ordered_fines] == expected


def test_special_characters_round_trip_through_register_csv(spark, source, output):
    # Deliberately malformed names.
    names = [
        "\r",
        "a\rb",
        "\n",
        "\r\n",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "\t",
        "\0",
        "#",
        "\ufeff",
    ]
    tables = bills(*[{}] * len(names))
    for patient, name in zip(tables["patients"], names):
        patient.update(first_name=name, maternal_surname=name)
    expected = {i: f"{name}   {name}" for i, name in enumerate(names)}
    register = late_payment_register(spark, source(**tables), output)
    assert collect_by_key(register, "visit_id", "full_name") == expected
    assert {
        int(e["visit_id"]): e["full_name"] for e in read_register_entries(output)
    } == expected
