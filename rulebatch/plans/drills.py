"""Recovery drills on real extracts, showing that tables survive interrupted or misconfigured runs."""

from datetime import date, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.deferral import defer_new_requests
from rulebatch.clinic.fines import LATE_PAYMENTS
from rulebatch.clinic.roster import SERVICE_ROSTER, RosterRules
from rulebatch.functions.dates import month_start, shift_months
from rulebatch.functions.money import INSTALLMENT_TOTAL_TYPE, sum_or_zero
from rulebatch.functions.sealing import KEY_BYTES, Key
from rulebatch.operators.keyed import aggregate_id_blocks
from rulebatch.operators.measures import collect_measures, shared_measures
from rulebatch.plans.backfill import backfill_fines, backfill_in_passes
from rulebatch.plans.bank_run import BankRun, run_bank
from rulebatch.plans.clinic_run import reload_clinic
from rulebatch.plans.ledger import JOBS
from rulebatch.plans.publication import publish_results
from rulebatch.plans.runs import start_run
from rulebatch.plans.sizing import count_late_payments, count_visits
from rulebatch.process_date import dated
from rulebatch.session import run_concurrently
from rulebatch.sources.external import ensure_namespace
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import create_literal_df, scratch_folder, scratch_scope
from rulebatch.sources.tables import Store, TableSpec
from rulebatch.staff.credentials import (
    ENCRYPTED_CREDENTIALS,
    change_key,
    reload_credentials,
)

OVERLONG_DOMAIN = "staff.clinic.example"
# These keys are not secret, so use them only for drills on scratch tables.
DRILL_KEYS = Key(1, b"\x01" * KEY_BYTES), Key(2, b"\x02" * KEY_BYTES)
REJECTED_CREDENTIALS = TableSpec("refused_credentials", ENCRYPTED_CREDENTIALS.schema)

# Maps each published table to its distinct-count column and its sum column.
_MEASURE_COLUMNS = {
    "client_points": ("client_id", "points"),
    "schedule": ("loan_id", "amount"),
    "credentials": ("employee_id", None),
    "late_payments": ("visit_id", "fine"),
    "service_roster": ("roster_id", "visit_count"),
}


@dated
def bank_batch_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Interrupt the bank run after its first job, resume it, rerun it, and summarise its tables."""
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    BankRun(extracts, store, start_run(store, "run_bank", as_of)).award_points()
    run_bank(spark, source, store.folder, as_of)
    return run_bank(spark, source, store.folder, as_of)


@dated
def fines_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Interrupt the fines backfill after the earliest year, resume it, and return all years."""
    store = Store(spark, output)
    next(backfill_in_passes(Extracts(spark, source), store, as_of), None)
    return backfill_fines(spark, source, store.folder, as_of)


@dated
def clinic_guarded_reload(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Run the clinic jobs for last year, then with a wrong date, then with overlong email addresses.

    Uses scratch tables and reports each load's outcome and the resulting table row count.
    """
    extracts = Extracts(spark, source)
    store = Store(spark)
    scenarios = (
        (shift_months(as_of, -12), RosterRules()),
        (shift_months(as_of, -20 * 12), RosterRules()),
        (as_of, RosterRules(email_domain=OVERLONG_DOMAIN)),
    )
    results = []
    for run_no, (run_date, rules) in enumerate(scenarios, 1):
        reports = reload_clinic(extracts, store, run_date, roster_rules=rules)
        for target, report in zip(
            (LATE_PAYMENTS, SERVICE_ROSTER), reports, strict=True
        ):
            counts = report.measures["rows"], report.measures["bad_rows"]
            target_row_count = store[target].read().count()
            results.append(
                (run_no, target.name, *counts, report.outcome, target_row_count)
            )
    return create_literal_df(
        spark,
        results,
        "run_no int, target string, produced_rows bigint, bad_rows bigint, outcome string, "
        "target_rows bigint",
    )


@dated
def catalog_publication(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Publish runs for last year, this year and a wrong date, querying the catalog after each.

    The first run skips the deferral job and the last includes only the clinic jobs. Uses a
    temporary namespace and reports each table's metrics as a catalog reader sees them. All three
    runs read the same extracts, so they share cached counts.
    """
    scenarios = (
        (
            shift_months(as_of, -12),
            [job for job in JOBS if job != "installment_deferral"],
        ),
        (as_of, JOBS),
        (
            shift_months(as_of, -20 * 12),
            ["late_payment_fines", "community_service_roster"],
        ),
    )
    namespace = f"rehearsal_{uuid4().hex}"
    results = []
    with scratch_scope(), shared_measures():
        extracts = Extracts(spark, source)
        run_dates = [run_date for run_date, _ in scenarios]
        count_visits(extracts, *run_dates)
        count_late_payments(extracts, *run_dates)
        ensure_namespace(spark, namespace, scratch_folder(spark))
        try:
            for run_no, (run_date, jobs) in enumerate(scenarios, 1):
                publish_results(
                    spark, source, as_of=run_date, namespace=namespace, jobs=jobs
                )
                readers = (
                    partial(_read_by_name, spark, namespace, table)
                    for table in _MEASURE_COLUMNS
                )
                results += [
                    (run_no, *metrics) for metrics in run_concurrently(spark, *readers)
                ]
        finally:
            spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
    metrics_schema = (
        f"row_count bigint, key_count bigint, total_value {INSTALLMENT_TOTAL_TYPE}"
    )
    return create_literal_df(
        spark, results, f"run_no int, table_name string, {metrics_schema}"
    )


@dated
def deferral_journal(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run the deferral job four times and return the journal.

    The runs at the start of the previous and current month see only requests made before their
    process date. The runs on ``as_of`` and the following day see all requests.
    """
    store = Store(spark, output)
    requests = Extracts(spark, source)["deferral_requests"]
    for run_date in (month_start(as_of, -1), month_start(as_of)):
        prior_requests = requests.where(
            F.col("requested_at") < F.lit(run_date).cast("timestamp_ntz")
        )
        defer_new_requests(spark, source, store.folder, run_date, prior_requests)
    defer_new_requests(spark, source, store.folder, as_of)
    return defer_new_requests(spark, source, store.folder, as_of + timedelta(days=1))


@dated
def sealed_credentials(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Encrypt the credentials with one drill key, rotate to the other, and return them encrypted.

    Uses scratch tables. If the load is rejected, the key rotation runs on the rejected rows.
    """
    extracts, store, (old_key, new_key) = (
        Extracts(spark, source),
        Store(spark),
        DRILL_KEYS,
    )
    employees = extracts["employees"]
    statuses = extracts.codes("marital_status")
    report = reload_credentials(store, employees, statuses, as_of, key=old_key)
    table = store[ENCRYPTED_CREDENTIALS if report.published else REJECTED_CREDENTIALS]
    if not report.published:
        table.replace(report.rows, {"key_version": old_key.version})
    change_key(table, old_key, new_key).require_published()
    return table.read().select(
        "employee_id", "username", "key_version", "sealed_password"
    )


def _read_by_name(spark: SparkSession, namespace: str, table: str) -> tuple:
    """Return a catalog table's name, row count, distinct key count and total value.

    The name is resolved on every call. The scan is skipped if the metrics for the underlying
    loads are already cached.
    """
    qualified_name, (key_column, value_column) = (
        f"{namespace}.{table}",
        _MEASURE_COLUMNS[table],
    )
    if not spark.catalog.tableExists(qualified_name):
        return table, 0, 0, 0
    amount = (
        F.col(value_column).cast(INSTALLMENT_TOTAL_TYPE) if value_column else F.lit(0)
    )
    agg_exprs = F.count("*").alias("rows"), F.sum(amount).alias("value")
    id_blocks = aggregate_id_blocks(spark.table(qualified_name), key_column, *agg_exprs)
    count_exprs = sum_or_zero("rows", "bigint"), sum_or_zero("id_count", "bigint")
    return (
        table,
        *collect_measures(
            id_blocks.agg(*count_exprs, sum_or_zero("value", INSTALLMENT_TOTAL_TYPE))
        )[0],
    )
