"""Rows sorted or grouped per task are bounded, regardless of the session's shuffle partitions."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from rulebatch.catalog import get_all_queries
from rulebatch.clinic.fines import prior_year_fines
from rulebatch.models.late_payment import build_bill_examples
from rulebatch.operators import partitions
from rulebatch.operators.joins import estimated_bytes
from rulebatch.operators.keyed import aggregate_id_blocks
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.yearly import partition_extracts_by_year
from rulebatch.specs import sql_for
from tests.support import (
    assert_matches_sql,
    codes,
    create_df,
    physical_plan,
    rows,
    count_shuffled_rows,
    shuffle_partition_counts,
    write_extracts,
)

BILLS, PATIENTS, ROWS_PER_TASK = 2400, 1200, 100
TASKS = BILLS // ROWS_PER_TASK


@pytest.fixture(autouse=True)
def short_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", ROWS_PER_TASK)


def make_clinic_tables(
    get_patient_id=lambda visit: visit % PATIENTS, paid_on=date(2024, 9, 1)
):
    visit_ids = range(BILLS)
    visit_date = date(2024, 2, 1)
    return dict(
        code_lists=codes("specialty", {100: "a", 200: "b", 999: "c"})
        + codes("unit", {1: "d"}),
        doctors=[dict(national_id=i, unit_code=1) for i in range(7)],
        patients=[
            dict(national_id=i, born_on=date(1890 + i % 99, 1, 1))
            for i in range(PATIENTS)
        ],
        visits=[
            dict(
                visit_id=i,
                patient_id=get_patient_id(i),
                doctor_id=i % 7,
                visited_on=visit_date,
            )
            | dict(specialty_code=(100, 200, 999)[i % 7 % 3])
            for i in [*visit_ids, *visit_ids[:30]]
        ],
        payments=[
            dict(visit_id=i, due_on=visit_date + timedelta(i % 50), paid_on=paid_on)
            for i in [*visit_ids, *visit_ids[20:40]]
        ],
    )


def with_walk_ins(visit):
    """Return a skewed patient ID, assigning a third of the visits to one patient."""
    return visit % PATIENTS if visit % 3 else 60


def make_tables_with_duplicates(table_name, visit_id=7):
    """Build the clinic tables with BILLS duplicates of one row appended to the given table."""
    tables = make_clinic_tables()
    return tables | {
        table_name: tables[table_name]
        + BILLS * [tables[table_name][7] | dict(visit_id=visit_id)]
    }


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("clinic"), **make_clinic_tables())


@pytest.fixture
def checked(spread_spark):
    """Return a function that runs a query and checks it against its reference SQL."""

    def run(query_name, source_dir):
        result = get_all_queries()[query_name](spread_spark, source_dir)
        assert_matches_sql(result, source_dir, sql_for(query_name))
        return result

    return run


def sizes(df, group_col):
    return [
        row_count
        for _, row_count in df.select(group_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]


def test_unpaid_bills_are_joined_to_patients_in_bounded_tasks(checked, source):
    accruals = checked(
        "unpaid_fine_accrual", source(**make_clinic_tables(paid_on=None))
    )
    assert min(shuffle_partition_counts(accruals, "national_id")) >= TASKS


def test_hot_patient_key_spans_more_partitions_as_partition_count_grows(
    checked, source
):
    source_dir = source(
        **make_clinic_tables(lambda visit: visit % PATIENTS if visit % 36 else 60)
    )
    bills = checked("bill_details", source_dir)
    partition_id = F.spark_partition_id()
    assert max(sizes(bills, partition_id)) <= 2 * ROWS_PER_TASK
    hot_key_df = bills.withColumn("task", partition_id).where("national_id = 60")
    assert len(sizes(hot_key_df, F.col("task"))) >= 4


def test_subtotal_patient_counts_are_computed_in_bounded_tasks(checked, source):
    totals = checked(
        "fines_by_specialty_and_age", source(**make_clinic_tables(with_walk_ins))
    )
    assert min(shuffle_partition_counts(totals, "national_id")) >= TASKS
    assert shuffle_partition_counts(totals, "_salt")


def test_fines_are_computed_in_bounded_tasks(checked, clinic):
    fines = checked("fine_workings", clinic)
    assert max(sizes(fines, F.spark_partition_id())) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("visit_id", [7, None])
@pytest.mark.parametrize(
    "name, column", [("visits", "specialty_code"), ("payments", "due_on")]
)
def test_tasks_stay_bounded_with_heavily_duplicated_key(
    checked, source, name, column, visit_id
):
    fines = checked(
        "fine_workings", source(**make_tables_with_duplicates(name, visit_id))
    )
    assert max(shuffle_partition_counts(fines, "visit_id")) >= TASKS
    # Rows are shuffled once by visit and once by patient, excluding the injected duplicates.
    assert (
        2 * BILLS
        <= count_shuffled_rows(fines, "visit_id", column)
        <= 2 * BILLS + ROWS_PER_TASK
    )


def test_lists_are_collected_in_bounded_tasks_without_splitting_large_lists(
    checked, source
):
    fine_lists = checked(
        "patient_fine_lists", source(**make_clinic_tables(with_walk_ins))
    )
    assert min(shuffle_partition_counts(fine_lists, "national_id")) >= TASKS


def test_sampling_is_deterministic_in_bounded_tasks(spark, spread_spark, clinic):
    sample_query = get_all_queries()["late_payment_audit_sample"]
    sample = sample_query(spread_spark, clinic)
    assert min(shuffle_partition_counts(sample, "visit_id"), default=0) >= TASKS
    assert rows(sample) == rows(sample_query(spark, clinic))


def test_pages_are_numbered_and_collected_in_bounded_tasks(checked, source):
    pages = checked("statement_pages", source(**make_clinic_tables(with_walk_ins)))
    assert min(shuffle_partition_counts(pages, "page_no"), default=0) >= TASKS
    # Each sort task writes one file.
    assert len(pages.inputFiles()) >= TASKS


def test_large_year_partition_is_copied_in_bounded_tasks(spread_spark, clinic, output):
    partition_extracts_by_year(Extracts(spread_spark, clinic), output)
    for name in ("visits", "payments"):
        partitioned_df = Extracts(spread_spark, output)[name]
        assert max(sizes(partitioned_df, F.input_file_name())) <= 2 * ROWS_PER_TASK
        assert rows(partitioned_df) == rows(Extracts(spread_spark, clinic)[name])


def test_year_without_late_payments_skips_shuffle(spread_spark, clinic):
    fines = prior_year_fines(Extracts(spread_spark, clinic), date(2005, 3, 15))
    assert "Exchange" not in physical_plan(fines)
    assert rows(fines) == []


def test_distinct_ids_are_counted_exactly_per_block(spark):
    ids = [*range(-128, 128), -(2**63), 2**63 - 1, 10**12]
    blocks = aggregate_id_blocks(
        create_df(spark, "id bigint", [[i] for i in [*ids, *ids, None]]), "id"
    )
    assert rows(blocks, "id_count") == [(None,), *3 * [(1,)], *4 * [(64,)]]


def test_backfill_is_sorted_and_written_in_bounded_tasks(checked, clinic):
    backfill_df = checked("fines_backfill", clinic)
    assert max(sizes(backfill_df, F.input_file_name())) <= 2 * ROWS_PER_TASK


def test_backfill_with_heavily_duplicated_key_is_written_in_bounded_tasks(
    spark, spread_spark, source
):
    tables = make_tables_with_duplicates("visits")
    source_dir = source(**tables | dict(patients=tables["patients"][:90]))
    session = spark.newSession()
    # With the patients table broadcast, the tasks that join bills and visits also write the files.
    patients_bytes = estimated_bytes(Extracts(session, source_dir)["patients"])
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", patients_bytes)
    backfill_df = get_all_queries()["fines_backfill"](session, source_dir)
    assert_matches_sql(backfill_df, source_dir, sql_for("fines_backfill"))
    assert len(backfill_df.inputFiles()) >= TASKS


def test_single_year_backfill_skips_sort(spark, checked, clinic, monkeypatch):
    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls, "sortWithinPartitions", lambda *_: pytest.fail("rows sorted")
    )
    assert checked("fines_backfill", clinic).count() == BILLS


def test_features_are_deterministic_in_bounded_tasks(spark, spread_spark, source):
    source_dir = source(
        **make_clinic_tables(lambda visit: with_walk_ins(visit) if visit % 10 else None)
    )
    dates = date(2024, 3, 1), date(2024, 4, 1)
    examples = build_bill_examples(Extracts(spread_spark, source_dir), *dates)
    assert min(shuffle_partition_counts(examples, "national_id")) >= TASKS
    assert rows(examples) == rows(
        build_bill_examples(Extracts(spark, source_dir), *dates)
    )


def test_gap_report_deduplicates_visits_in_bounded_tasks(checked, clinic):
    assert (
        min(shuffle_partition_counts(checked("rule_gap_report", clinic), "visit_id"))
        >= TASKS
    )
