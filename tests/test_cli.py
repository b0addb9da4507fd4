import re
from datetime import date

import pytest

from rulebatch.catalog import get_all_queries
from rulebatch.cli import main
from rulebatch.clinic.fines import LATE_PAYMENTS
from rulebatch.sources.tables import Store
from rulebatch.specs import sql_for
from tests.support import assert_matches_sql, codes, rows


def run(spark, name, source, output, *options, as_of="2025-03-15"):
    path_args = ["--source", source, "--output", output]
    return main(["run", name, *path_args, "--as-of", as_of, *options], spark)


def test_list_command_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, *description in lines if description] == list(
        get_all_queries()
    )


def test_job_writes_table_and_rejected_run_exits_nonzero(spark, odd_source, output):
    assert run(spark, "late_payment_fines", odd_source, output) == 0
    assert run(spark, "late_payment_fines", odd_source, output, as_of="2005-03-15") == 1
    stored_df = Store(spark, output)[LATE_PAYMENTS].read()
    assert_matches_sql(stored_df, odd_source, sql_for("late_payment_fines"))


def test_rejected_roster_fails_clinic_run_but_fines_are_published(
    spark, odd_source, output
):
    assert run(spark, "clinic_batch_run", odd_source, output) == 1
    summary_df = Store(spark, output).read("clinic_runs")
    assert rows(summary_df, "fines_published", "roster_published") == [(True, False)]


def test_report_is_stored_under_query_name(spark, odd_source, output):
    assert run(spark, "patient_fine_lists", odd_source, output) == 0
    stored_df = Store(spark, output).read("reports/patient_fine_lists")
    assert_matches_sql(stored_df, odd_source, sql_for("patient_fine_lists"))


def test_bank_jobs_run_for_single_client_or_loan(spark, source, output, capsys):
    folder = source(
        code_lists=codes("client_type", {1: "Employed"}),
        bank_clients=[
            dict(client_id=i, national_id=10 * i, type_code=1) for i in (1, 2)
        ],
        loans=[
            dict(loan_id=i, client_id=i, requested_on=date(2024, 5, 5)) for i in (1, 2)
        ],
        installments=[dict(loan_id=i, installment_no=1) for i in (1, 2)],
    )
    assert run(spark, "loyalty_points", folder, output, "--national-id", "20") == 0
    assert run(spark, "installment_deferral", folder, output, "--defer", "2", "1") == 0
    stdout = capsys.readouterr().out
    assert re.search(
        r"prior_year_loans +\| 1.*last_installment_no +\| 2", stdout, re.DOTALL
    )
    store = Store(spark, output)
    assert rows(store.read("client_points"), "client_id") == [(2,)]
    assert rows(store.read("schedule"), "loan_id", "installment_no") == [
        (1, 1),
        (2, 1),
        (2, 2),
    ]


def test_rejects_option_unsupported_by_job(spark, odd_source, output, capsys):
    with pytest.raises(SystemExit):
        run(spark, "run_bank", odd_source, output, "--national-id", "20")
    assert "run_bank takes no --national-id" in capsys.readouterr().err
