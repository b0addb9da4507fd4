"""Run all five jobs for a single process date and record their row counts in an audit ledger."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.schedule import open_schedule
from rulebatch.clinic.fines import LATE_PAYMENTS, reload_fines
from rulebatch.clinic.roster import SERVICE_ROSTER, reload_roster
from rulebatch.functions.money import sum_or_zero
from rulebatch.functions.sealing import Key
from rulebatch.operators.keyed import aggregate_id_blocks, union_all
from rulebatch.operators.loads import LoadRejectedError, LoadReport
from rulebatch.operators.measures import collect_measures, shared_measures
from rulebatch.plans.bank_run import TARGETS, BankRun
from rulebatch.plans.runs import open_run
from rulebatch.plans.sizing import count_visits
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.schemas import DEDUP_KEYS, SCHEMAS
from rulebatch.sources.scratch import create_literal_df
from rulebatch.sources.tables import IdempotencyKey, Store, TableSpec
from rulebatch.staff.credentials import CREDENTIALS, reload_credentials

LEDGER = TableSpec(
    "load_ledger",
    "run_no int, job string, as_of date, source_rows bigint, produced_rows bigint, "
    "null_values bigint, published boolean, loaded_rows bigint, max_visits bigint, refusal string",
)
_UNUSED_EXTRACTS = ("installment_postings", "loan_file_lines")


class JobTotals(NamedTuple):
    """One job's metrics, in ledger column order. ``refusal`` holds the rejection reason, if any."""

    source_rows: int
    produced_rows: int
    null_values: int
    published: bool
    loaded_rows: int
    max_visits: int | None = None
    refusal: str | None = None


class RefreshJob(NamedTuple):
    """A full-refresh job that overwrites its table if the new rows pass validation."""

    reload: Callable[..., LoadReport]
    target: TableSpec
    source: str
    value_column: str | None

    def run(
        self,
        extracts: Extracts,
        store: Store,
        as_of: date,
        stamp: IdempotencyKey | None,
        **options: object,
    ) -> JobTotals:
        """Reload the table unless ``stamp`` is already committed, and count the written rows."""
        table = store[self.target]
        if table.has(stamp):
            report = LoadReport("published", table.read(), table.notes())
        else:
            report = self.reload(extracts, store, as_of, stamp=stamp, **options)
        is_null = F.isnull(self.value_column) if self.value_column else F.lit(False)
        row_count, null_count = report.rows.agg(
            F.count("*"), F.count_if(is_null)
        ).first()
        return JobTotals(
            source_rows=_count_distinct_rows(extracts, self.source),
            produced_rows=row_count,
            null_values=null_count,
            published=report.published,
            loaded_rows=row_count if report.published else 0,
            max_visits=report.measures.get("max_visits"),
            refusal=None if report.published else report.outcome,
        )


def _reload_credentials(
    extracts: Extracts,
    store: Store,
    as_of: date,
    stamp: IdempotencyKey | None,
    key: Key | None = None,
) -> LoadReport:
    employees = extracts["employees"]
    statuses = extracts.codes("marital_status")
    return reload_credentials(store, employees, statuses, as_of, stamp=stamp, key=key)


REFRESH_JOBS = {
    "employee_credentials": RefreshJob(
        _reload_credentials, CREDENTIALS, "employees", None
    ),
    "late_payment_fines": RefreshJob(reload_fines, LATE_PAYMENTS, "payments", "fine"),
    "community_service_roster": RefreshJob(
        reload_roster, SERVICE_ROSTER, "doctors", "destination"
    ),
}
# Maps each append job to its BankRun method and source extract.
_APPEND_JOBS = {
    "loyalty_points": (BankRun.award_points, "loans"),
    "installment_deferral": (BankRun.defer, "deferral_requests"),
}
# Maps each job to its target table, in execution order.
JOB_TABLES = {job: spec for job, (spec, _) in TARGETS.items()} | {
    job: refresh_job.target for job, refresh_job in REFRESH_JOBS.items()
}
JOBS = tuple(JOB_TABLES)


def run_jobs(
    extracts: Extracts,
    store: Store,
    as_of: date | None = None,
    jobs: Sequence[str] = JOBS,
    key: Key | None = None,
) -> DataFrame:
    """Run the jobs, append their totals to ``load_ledger``, and return this run's entries.

    An interrupted run resumes with its original date and jobs, without duplicating loads or ledger
    entries. Otherwise a new run starts, even on the same date, and recovers rows missed because of
    bad input: it reloads the full-refresh tables and appends only missing awards and deferrals.
    A rejected load is recorded and does not block other jobs. ``key`` encrypts the credentials.
    """
    if unknown_jobs := set(jobs) - set(JOBS):
        raise ValueError(f"there are no jobs {sorted(unknown_jobs)}, only {JOBS}")
    extracts.verify(*(name for name in SCHEMAS if name not in _UNUSED_EXTRACTS))
    ledger = store[LEDGER]
    job_options = {"employee_credentials": {"key": key}}
    with open_run(store, "load_ledger", as_of, jobs) as run, shared_measures():
        open_schedule(extracts, store)
        for job in run.jobs:
            if ledger.has(idempotency_key := run.stamp(job)):
                continue
            if job == "late_payment_fines" and "community_service_roster" in run.jobs:
                count_visits(extracts, run.as_of)
            if refresh_job := REFRESH_JOBS.get(job):
                totals = refresh_job.run(
                    extracts,
                    store,
                    run.as_of,
                    idempotency_key,
                    **job_options.get(job, {}),
                )
            else:
                totals = _run_append_job(BankRun(extracts, store, run), job)
            entry = run.number, job, run.as_of, *totals
            ledger.add(
                create_literal_df(store.spark, [entry], LEDGER.schema), idempotency_key
            )
    return ledger.read().where(F.col("run_no") == run.number)


def load_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    strict: bool = False,
    jobs: Sequence[str] = JOBS,
    key: Key | None = None,
) -> DataFrame:
    """Run the selected jobs (all by default) and return source, produced and loaded row counts.

    See ``run_jobs``. If ``strict`` is set, a rejected load raises an error after the run completes.
    """
    ledger_entries = run_jobs(
        Extracts(spark, source), Store(spark, output), as_of, jobs, key
    )
    if strict:
        require_published(ledger_entries)
    return ledger_entries.drop("run_no", "refusal")


def require_published(ledger_entries: DataFrame) -> None:
    """Raise ``LoadRejectedError`` if any load was rejected, so the scheduler sees a failure."""
    if rejections := dict(ledger_entries.select("job", "refusal").dropna().collect()):
        raise LoadRejectedError(str(rejections))


def table_sizes(store: Store) -> DataFrame:
    """Return a snapshot of each job's target table row count, unaffected by later loads."""
    return union_all(
        store[spec]
        .read()
        .agg(F.lit(job).alias("job"), F.count("*").alias("target_rows"))
        for job, spec in JOB_TABLES.items()
    )


def _run_append_job(bank_run: BankRun, job: str) -> JobTotals:
    append_fn, source = _APPEND_JOBS[job]
    (row_count, null_count), source_row_count = append_fn(
        bank_run
    ), _count_distinct_rows(bank_run.extracts, source)
    return JobTotals(
        source_row_count, row_count, null_count, published=True, loaded_rows=row_count
    )


def _count_distinct_rows(extracts: Extracts, name: str) -> int:
    if name not in DEDUP_KEYS:
        return collect_measures(extracts[name].groupBy().count())[0]["count"]
    # All rows with a null ID count as a single distinct row.
    id_blocks = aggregate_id_blocks(extracts[name], DEDUP_KEYS[name]).fillna(
        {"id_count": 1}
    )
    return collect_measures(
        id_blocks.agg(sum_or_zero("id_count", "bigint").alias("count"))
    )[0]["count"]
