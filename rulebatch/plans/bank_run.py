"""Run the bank jobs for a single process date with exactly-once writes."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.arrears import compute_arrears_by_loan
from rulebatch.bank.deferral import (
    DeferralRules,
    open_journal,
    publish_deferrals,
    stage_new_deferrals,
)
from rulebatch.bank.loan_files import LOAN_BOOK, merge_loan_files
from rulebatch.bank.loyalty import CLIENT_POINTS, LoyaltyRules, client_points
from rulebatch.bank.postings import apply_postings
from rulebatch.bank.schedule import SCHEDULE, open_schedule
from rulebatch.functions.money import INSTALLMENT_TOTAL_TYPE, sum_or_zero
from rulebatch.operators.keyed import union_all
from rulebatch.plans.runs import Run, open_run
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.tables import TableMetadata, Store, TableSpec

POSITIONS = TableSpec(
    "client_positions",
    "client_id bigint, loan_count bigint, added_installments bigint, "
    f"open_amount {INSTALLMENT_TOTAL_TYPE}, overdue_amount {INSTALLMENT_TOTAL_TYPE}, days_past_due int, "
    "points bigint",
)

# Maps each job to its target table and result column.
TARGETS = {
    "loyalty_points": (CLIENT_POINTS, "points"),
    "installment_deferral": (SCHEDULE, "amount"),
}


class AppendCounts(NamedTuple):
    """Number of rows a run appended to a job's table, and how many have a null result."""

    rows: int = 0
    null_values: int = 0


@dataclass(frozen=True)
class BankRun:
    """The loyalty and deferral jobs of one run. Each is idempotent within that run.

    A job's rows and its completion marker are committed atomically, so an interrupted job is
    either fully applied or leaves its table unchanged.
    """

    extracts: Extracts
    store: Store
    run: Run
    loyalty_rules: LoyaltyRules = LoyaltyRules()
    deferral_rules: DeferralRules = DeferralRules()

    def award_points(self) -> AppendCounts:
        """Award prior-year points to clients who have no award for that year yet."""
        job = "loyalty_points"
        table = self.store[CLIENT_POINTS]
        as_of = self.run.as_of
        if not table.has(idempotency_key := self.run.stamp(job)):
            existing_awards = table.read().where(F.col("loan_year") == as_of.year - 1)
            clients = self.extracts["bank_clients"].join(
                existing_awards, "client_id", "left_anti"
            )
            client_types = self.extracts.codes("client_type")
            loans = self.extracts.past_years("loans", as_of)
            staged = table.stage(
                client_points(clients, client_types, loans, as_of, self.loyalty_rules)
            )
            table.add(staged, idempotency_key, self._notes(job, staged.stored))
        return self._added(job)

    def defer(self) -> AppendCounts:
        """Apply the deferral requests that are not yet in the journal."""
        job = "installment_deferral"
        extracts = self.extracts
        store = self.store
        if not open_schedule(extracts, store).has(
            idempotency_key := self.run.stamp(job)
        ):
            requests = extracts["deferral_requests"]
            rules = self.deferral_rules
            if staged := stage_new_deferrals(
                extracts, store, requests, self.run.as_of, rules
            ):
                publish_deferrals(
                    store, staged, idempotency_key, self._notes(job, staged.added())
                )
        open_journal(store)
        return self._added(job)

    def added_that_day(self, job: str) -> int:
        """Return how many rows all runs with this name and date appended to the job's table."""
        metadata = self._latest(job)
        return (
            metadata["that_day"]
            if metadata.get("as_of") == self.run.as_of.isoformat()
            else 0
        )

    def _notes(self, job: str, appended_df: DataFrame) -> TableMetadata:
        counts = AppendCounts(
            *appended_df.agg(
                F.count("*"), F.count_if(F.isnull(TARGETS[job][1]))
            ).first()
        )
        as_of = self.run.as_of.isoformat()
        daily_total = self.added_that_day(job) + counts.rows
        return {
            self.run.name: {"as_of": as_of, "added": counts, "that_day": daily_total}
        }

    def _added(self, job: str) -> AppendCounts:
        is_committed = self.store[TARGETS[job][0]].has(self.run.stamp(job))
        return (
            AppendCounts(*self._latest(job)["added"])
            if is_committed
            else AppendCounts()
        )

    def _latest(self, job: str) -> TableMetadata:
        return self.store[TARGETS[job][0]].notes().get(self.run.name, {})


def run_bank(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    loyalty_rules: LoyaltyRules = LoyaltyRules(),
    deferral_rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Run or resume the loyalty and deferral jobs, and summarise their target tables.

    An interrupted run resumes with its original process date. Each client is awarded points once
    a year and each request is applied once, regardless of when or how often the run is started.
    """
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    with open_run(store, "run_bank", as_of) as run:
        bank_run = BankRun(extracts, store, run, loyalty_rules, deferral_rules)
        bank_run.award_points()
        bank_run.defer()
    return union_all(
        store[target]
        .read()
        .agg(
            F.lit(job).alias("job"),
            (F.count("*") - bank_run.added_that_day(job)).alias("rows_before"),
            F.count("*").alias("rows_after"),
            sum_or_zero(column, INSTALLMENT_TOTAL_TYPE).alias("total_value"),
            F.count_if(F.isnull(column)).alias("null_values"),
        )
        for job, (target, column) in TARGETS.items()
    )


def bank_books_close(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    loyalty_rules: LoyaltyRules = LoyaltyRules(),
    deferral_rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Close the books from the raw feeds and return each client's position.

    Merges loan files into the loan book and postings into the schedule, then runs the deferral and
    loyalty jobs on those tables. An interrupted close resumes with its original process date and
    skips completed stages. The close is complete once ``client_positions`` is written. Later
    closes process only new postings and requests.
    """
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    with open_run(store, "bank_books_close", as_of) as run:
        loan_book = store[LOAN_BOOK]
        positions = store[POSITIONS]
        if not loan_book.has(idempotency_key := run.stamp("loan_files")):
            merge_loan_files(extracts, store, idempotency_key)
        open_schedule(extracts, store)
        apply_postings(store, extracts["installment_postings"], run.stamp("postings"))
        overrides = {"loans": loan_book.read().withColumn("recorded_at", F.lit(None))}
        bank_run = BankRun(
            Extracts(spark, source, overrides),
            store,
            run,
            loyalty_rules,
            deferral_rules,
        )
        bank_run.defer()
        bank_run.award_points()
        if not positions.has(idempotency_key := run.stamp("positions")):
            clients = extracts["bank_clients"]
            positions.replace(
                client_positions(clients, store, run.as_of), stamp=idempotency_key
            )
    return positions.read()


def client_positions(clients: DataFrame, store: Store, as_of: date) -> DataFrame:
    """Aggregate the stored loans, deferred installments, arrears and points by client."""
    schedule = store[SCHEDULE].read()
    deferred_counts = schedule.dropna(subset="added_by").groupBy("loan_id").count()
    loans = (
        store[LOAN_BOOK]
        .read()
        .join(compute_arrears_by_loan(schedule, as_of), "loan_id", "left")
        .join(deferred_counts, "loan_id", "left")
    )
    awards = store[CLIENT_POINTS].read().where(F.col("loan_year") == as_of.year - 1)
    known_clients = clients.select("client_id", F.lit(True).alias("is_known"))
    return (
        union_all([known_clients, loans, awards])
        .groupBy("client_id")
        .agg(
            F.count("loan_id").alias("loan_count"),
            sum_or_zero("count", "bigint").alias("added_installments"),
            sum_or_zero("open_amount", INSTALLMENT_TOTAL_TYPE).alias("open_amount"),
            sum_or_zero("overdue_amount", INSTALLMENT_TOTAL_TYPE).alias(
                "overdue_amount"
            ),
            F.coalesce(F.max("days_past_due"), F.lit(0)).alias("days_past_due"),
            F.max("points").alias("points"),
            F.bool_or("is_known").alias("is_known"),
        )
        .where("is_known")
        .drop("is_known")
    )
