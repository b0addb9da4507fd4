"""Installment deferrals: extend a loan with additional monthly installments, plus interest.

Only clients who requested a loan in the prior year are eligible. For clients who requested more
than one, the original last installment is also written off and marked as paid.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.loyalty import compute_prior_year_totals
from rulebatch.bank.schedule import (
    INSTALLMENT_COLUMNS,
    INSTALLMENT_KEY,
    SCHEDULE,
    read_current_schedule,
    get_last_installments,
    open_schedule,
)
from rulebatch.functions.dates import months_until_overflow, step_months
from rulebatch.functions.money import INSTALLMENT_TYPE, with_interest
from rulebatch.functions.text import concat_as_text
from rulebatch.operators.joins import (
    is_small,
    lookup,
    semi_join,
    prefilter_by_keys,
    shuffle_partitions,
)
from rulebatch.operators.keyed import update_by_key, union_all
from rulebatch.process_date import dated
from rulebatch.session import run_concurrently
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import (
    create_literal_df,
    materialize,
    materialize_with_measure,
    scratch_scope,
)
from rulebatch.sources.tables import (
    Load,
    TableMetadata,
    IdempotencyKey,
    Store,
    Table,
    TableSpec,
)

log = logging.getLogger(__name__)

FACTOR_TYPE = "decimal(5,3)"
REQUEST_SCHEMA = "request_id bigint, loan_id bigint, n int"
SKIP_REASONS = ("invalid", "duplicate_request", "no_installments", "out_of_range")
# Requests for more installments than this are split into blocks and exploded in parallel.
ROWS_PER_BLOCK = 10_000
_MAX_INSTALLMENT_NO = 2**31 - 1

# One decision per request. ``last`` is the loan's last installment before the deferral, including
# any overwritten payment. The ``last_*`` columns describe the last installment after the deferral.
DECISION_SCHEMA = (
    "request_id bigint, loan_id bigint, n int, outcome string, client_id bigint, "
    f"prior_year_loans bigint, product_code int, factor {FACTOR_TYPE}, rows_added int, "
    f"last struct<{SCHEDULE.schema}>, last_installment_no int, last_due_on date, "
    f"last_amount {INSTALLMENT_TYPE}, problem string"
)
# Append-only journal of the decisions made by each run.
DECISIONS = TableSpec(
    "deferral_decisions",
    f"{DECISION_SCHEMA}, client_name string, run_on date",
    sort_by=("request_id",),
)


class StagedDeferrals(NamedTuple):
    """Journal entries and schedule changes that are staged but not yet published."""

    decisions: Load
    changes: Load

    def added(self) -> DataFrame:
        """Return the staged new installments, excluding the settled ones."""
        request_ids = self.decisions.stored.select(
            F.col("request_id").alias("added_by")
        )
        return semi_join(
            self.changes.stored, request_ids, ["added_by"], spread_by="installment_no"
        )


@dataclass(frozen=True)
class ProductTerms:
    """Pricing for deferring ``n`` installments: ``factor``, or 1 if ``n`` is interest-free.

    If ``offered`` is set, any ``n`` not listed in it is unpriced.
    """

    product_code: int
    factor: Decimal
    offered: tuple[int, ...] | None = None
    interest_free: tuple[int, ...] = ()

    def __post_init__(self):
        if self.factor < 1 or self.factor != round(self.factor, 3):
            raise ValueError(
                f"a factor is at least 1 and has three decimals, not {self.factor}"
            )


@dataclass(frozen=True)
class DeferralRules:
    """Deferral terms per loan product. Unpriced deferrals add rows with a null amount."""

    terms: tuple[ProductTerms, ...] = (
        ProductTerms(1, Decimal("1.005"), offered=(1, 2), interest_free=(1,)),
        ProductTerms(2, Decimal("1.01")),
        ProductTerms(3, Decimal("1.02")),
    )

    def product_factor(self, product_code: Column) -> Column:
        """Return the product's factor for interest-bearing deferrals."""
        factors = (F.when(product_code == t.product_code, t.factor) for t in self.terms)
        return F.coalesce(*factors).cast(FACTOR_TYPE)

    def factor(self, product_code: Column, n: Column) -> Column:
        """Return the multiplier applied to the last installment's amount to price the new ones."""

        def build_factor_expr(terms: ProductTerms) -> Column:
            is_offered = (
                F.lit(True) if terms.offered is None else n.isin(*terms.offered)
            )
            factor = F.when(n.isin(*terms.interest_free), 1).otherwise(terms.factor)
            return F.when((product_code == terms.product_code) & is_offered, factor)

        return F.coalesce(*map(build_factor_expr, self.terms)).cast(FACTOR_TYPE)


def get_deferrable_loans(
    installments: DataFrame, loans: DataFrame, clients: DataFrame, as_of: date
) -> DataFrame:
    """Return the decision inputs for each loan that has installments and a known client.

    These are ``client_id``, ``product_code``, ``client_name``, the client's ``prior_year_loans``
    and ``last``, a struct of the highest-numbered installment.
    """
    client_details = clients.join(
        compute_prior_year_totals(loans, as_of), "client_id", "left"
    ).select(
        "client_id",
        concat_as_text(
            F.col("first_name"), F.lit(" "), F.col("paternal_surname")
        ).alias("client_name"),
        F.coalesce("loan_count", F.lit(0)).alias("prior_year_loans"),
    )
    last_installments = get_last_installments(installments).select(
        "loan_id", F.struct("*").alias("last")
    )
    deduped_loans = loans.select("loan_id", "client_id", "product_code").dropDuplicates(
        ["loan_id"]
    )
    scheduled_loans = deduped_loans.join(last_installments, "loan_id")
    return lookup(
        scheduled_loans,
        client_details,
        ["client_id"],
        spread_by="loan_id",
        keys_from=loans,
    )


def get_requested_loans(
    installments: DataFrame,
    loans: DataFrame,
    clients: DataFrame,
    requests: DataFrame,
    as_of: date,
) -> DataFrame:
    """Run ``get_deferrable_loans``, prefiltering inputs to a small batch's loans and clients."""
    if is_small(requests.select("loan_id")) and not is_small(loans):
        client_ids = materialize(
            prefilter_by_keys(loans, requests, ["loan_id"])
            .select("client_id")
            .distinct()
        )
        loans, clients = (
            prefilter_by_keys(df, client_ids, ["client_id"]) for df in (loans, clients)
        )
    return get_deferrable_loans(
        prefilter_by_keys(installments, requests, ["loan_id"]), loans, clients, as_of
    )


def remaining_installment_capacity() -> Column:
    """Return how many installments can follow ``last`` before the number or due date overflows."""
    remaining_numbers = _MAX_INSTALLMENT_NO - F.col("last.installment_no").cast(
        "bigint"
    )
    return F.least(remaining_numbers, months_until_overflow(F.col("last.due_on")))


def evaluate_requests(
    requests: DataFrame, is_duplicate: Column, rules: DeferralRules
) -> DataFrame:
    """Add the ``outcome``, ``factor`` and ``rows_added`` columns.

    ``requests`` must already be joined to the output of ``get_deferrable_loans``.
    """
    n = F.col("n")
    loan_count = F.col("prior_year_loans")
    outcome = (
        F.when(F.isnull("loan_id") | n.isNull(), "invalid")
        .when(is_duplicate, "duplicate_request")
        .when(loan_count.isNull(), "no_installments")
        .when(loan_count == 0, "unchanged")
        .when(n > remaining_installment_capacity(), "out_of_range")
        .when(loan_count == 1, "extended")
        .otherwise("settled_and_extended")
    )
    return requests.withColumn("outcome", outcome).withColumns(
        {
            "factor": rules.factor(F.col("product_code"), n),
            "rows_added": F.when(is_granted() & (n > 0), n).otherwise(0),
        }
    )


def is_skipped() -> Column:
    """Return whether a request's outcome is one of ``SKIP_REASONS``."""
    return F.col("outcome").isin(*SKIP_REASONS)


def is_granted() -> Column:
    """Return whether a request is granted, even if it adds no installments."""
    return F.col("outcome").isin("extended", "settled_and_extended")


def settles_last_installment() -> Column:
    """Return whether a request writes off the original last installment."""
    return F.col("outcome") == "settled_and_extended"


def deferral_decisions(
    installments: DataFrame,
    loans: DataFrame,
    clients: DataFrame,
    requests: DataFrame,
    as_of: date,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Evaluate a batch of requests. If several target the same loan, all of them are skipped."""
    deduped_requests = requests.select("request_id", "loan_id", "n").dropDuplicates(
        ["request_id"]
    )
    loan_details = (
        deduped_requests.groupBy("loan_id")
        .agg(F.count("*").alias("requests_for_loan"))
        .join(
            get_requested_loans(installments, loans, clients, requests, as_of),
            "loan_id",
            "left",
        )
    )
    enriched_requests = lookup(
        deduped_requests,
        loan_details,
        ["loan_id"],
        "left",
        spread_by="request_id",
        keys_from=requests,
    )
    decisions = evaluate_requests(
        enriched_requests, F.col("requests_for_loan") > 1, rules
    )
    factor = F.when(F.col("rows_added") > 0, F.col("factor")).otherwise(
        F.lit(1).cast(FACTOR_TYPE)
    )
    amount = with_interest(F.col("last.amount"), factor)
    return with_new_last_installment(
        decisions, F.col("rows_added"), amount, factor.isNotNull()
    )


def with_new_last_installment(
    decisions: DataFrame, months: Column, amount: Column, is_priced: Column
) -> DataFrame:
    """Add the ``last_*`` columns for the new last installment, due ``months`` after ``last``.

    The amount is null if the deferral is unpriced or the amount overflows its type. Overflows are
    flagged in ``problem``.
    """
    new_last_cols = {
        "last_installment_no": (F.col("last.installment_no") + months).cast("int"),
        "last_due_on": step_months(F.col("last.due_on"), months.try_cast("int")),
        "last_amount": F.when(is_priced, amount),
    }
    is_overflow = (
        is_granted() & is_priced & F.isnotnull("last.amount") & F.isnull("last_amount")
    )
    has_loan = ~is_skipped() | (F.col("outcome") == "out_of_range")
    return decisions.withColumns(
        {name: F.when(has_loan, value) for name, value in new_last_cols.items()}
    ).withColumn("problem", F.when(is_overflow, "amount_overflow"))


def stage_decisions(table: Table, decisions: DataFrame) -> Load:
    """Stage decisions for a table and log the counts of skipped requests and amount overflows."""
    skip_counts = {
        reason: F.count_if(F.col("outcome") == reason) for reason in SKIP_REASONS
    }
    measures = dict(amount_overflow=F.count("problem"), most_rows=F.max("rows_added"))
    load = table.stage(decisions, **skip_counts, **measures)
    should_warn = load.measures["out_of_range"] or load.measures["amount_overflow"]
    log.log(
        logging.WARNING if should_warn else logging.INFO,
        "%s: %s",
        table.spec.name,
        load.measures,
    )
    return load


def pending_decisions(
    extracts: Extracts, as_of: date, rules: DeferralRules = DeferralRules()
) -> DataFrame:
    """Evaluate the requests in the extracts against the installments extract."""
    extract_names = ("installments", "loans", "bank_clients", "deferral_requests")
    return deferral_decisions(
        *(extracts[name] for name in extract_names), as_of, rules
    ).drop("client_name")


def get_settled_installments(decisions: DataFrame) -> DataFrame:
    """Return the written-off installments, marked as paid in full on their due date."""
    last_installments = decisions.where(settles_last_installment()).select("last.*")
    return last_installments.withColumns(
        {"paid_on": F.col("due_on"), "paid_amount": F.col("amount")}
    )


def explode_added_installments(
    decisions: DataFrame, max_rows_added: int | None = None
) -> DataFrame:
    """Explode each stored decision into one row per added installment, with a 1-based ``step``.

    ``max_rows_added`` is the largest ``rows_added`` of any request. If it is known and at most
    ``ROWS_PER_BLOCK``, the shuffle that distributes large requests across tasks is skipped.
    """
    rows_added = F.col("rows_added")
    first_step = F.col("first_step")
    blocks = decisions.where(rows_added.between(1, ROWS_PER_BLOCK)).withColumn(
        "first_step", F.lit(1)
    )
    if max_rows_added is None or max_rows_added > ROWS_PER_BLOCK:
        blocks = blocks.union(
            decisions.where(rows_added > ROWS_PER_BLOCK)
            .withColumn(
                "first_step",
                F.explode(F.sequence(F.lit(1), rows_added, F.lit(ROWS_PER_BLOCK))),
            )
            .repartition(shuffle_partitions(decisions), "request_id", first_step)
        )
    steps = F.sequence(
        first_step,
        first_step + F.least(rows_added - first_step, F.lit(ROWS_PER_BLOCK - 1)),
    )
    return blocks.withColumn("step", F.explode(steps))


def added_installments(
    decisions: DataFrame, max_rows_added: int | None = None
) -> DataFrame:
    """Return the new, unpaid installments, with the request id in ``added_by``.

    All installments added by a request have the same amount.
    """
    return explode_added_installments(decisions, max_rows_added).select(
        "loan_id",
        (F.col("last.installment_no") + F.col("step")).alias("installment_no"),
        step_months(F.col("last.due_on"), F.col("step")).alias("due_on"),
        F.col("last_amount").alias("amount"),
        F.col("request_id").alias("added_by"),
    )


def build_schedule_upserts(
    decisions: DataFrame, max_rows_added: int | None = None
) -> DataFrame:
    """Return the settled and new installments to upsert into the schedule."""
    return union_all(
        [
            get_settled_installments(decisions),
            added_installments(decisions, max_rows_added),
        ]
    )


def preview_deferred_schedule(
    installments: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return the full schedule with the decisions applied, without persisting it."""
    updated_installments = update_by_key(
        installments, get_settled_installments(decisions), INSTALLMENT_KEY
    )
    return union_all(
        [updated_installments, added_installments(decisions).drop("added_by")]
    )


def stage_deferrals(
    extracts: Extracts,
    store: Store,
    requests: DataFrame,
    as_of: date,
    rules: DeferralRules,
) -> StagedDeferrals:
    """Evaluate requests against the stored ``schedule``; stage the decisions and changed rows."""
    input_dfs = (
        read_current_schedule(extracts, store),
        extracts["loans"],
        extracts["bank_clients"],
    )

    @scratch_scope()
    def evaluate_and_stage() -> Load:
        decisions = deferral_decisions(*input_dfs, requests, as_of, rules)
        return stage_decisions(
            store[DECISIONS], decisions.withColumn("run_on", F.lit(as_of))
        )

    _, decisions_load = run_concurrently(
        store.spark, lambda: open_schedule(extracts, store), evaluate_and_stage
    )
    upserts = build_schedule_upserts(
        decisions_load.stored, decisions_load.measures["most_rows"]
    )
    return StagedDeferrals(decisions_load, store[SCHEDULE].stage(upserts))


@scratch_scope()
def stage_new_deferrals(
    extracts: Extracts,
    store: Store,
    requests: DataFrame,
    as_of: date,
    rules: DeferralRules,
) -> StagedDeferrals | None:
    """Run ``stage_deferrals`` on requests not yet in the journal. Return None if there are none."""
    deduped_requests = requests.select("request_id", "loan_id", "n").dropDuplicates(
        ["request_id"]
    )
    processed = prefilter_by_keys(open_journal(store).read(), requests, ["request_id"])
    new_requests, count = materialize_with_measure(
        deduped_requests.join(processed, "request_id", "left_anti"), F.count("*")
    )
    return (
        stage_deferrals(extracts, store, new_requests, as_of, rules) if count else None
    )


def publish_deferrals(
    store: Store,
    staged: StagedDeferrals,
    idempotency_key: IdempotencyKey | None = None,
    metadata: TableMetadata | None = None,
) -> None:
    """Publish the schedule changes first, then the journal entries.

    The schedule commit also records the location of the staged entries in the table metadata. A
    failure before that commit publishes nothing; after it, ``open_journal`` can recover the entries.
    """
    open_journal(store)
    schedule = store[SCHEDULE]
    decisions_load = staged.decisions
    sequence_no = schedule.notes().get("journal", {"number": 0})["number"] + 1
    journal_metadata = {
        "number": sequence_no,
        "folder": decisions_load.folder,
        "rows": decisions_load.measures["rows"],
    }
    schedule.add(
        staged.changes,
        idempotency_key,
        {**(metadata or {}), "journal": journal_metadata},
    )
    open_journal(store)
    log.info("%s installments added or settled", staged.changes.measures["rows"])


def open_journal(store: Store) -> Table:
    """Return the ``deferral_decisions`` table after syncing it with the published schedule."""
    journal = store[DECISIONS]
    journal_metadata = store[SCHEDULE].notes().get("journal")
    if journal_metadata and not journal.has(
        idempotency_key := IdempotencyKey("deferrals", journal_metadata["number"])
    ):
        journal.add(
            journal.staged(journal_metadata["folder"], journal_metadata),
            idempotency_key,
        )
    return journal


@dated
def installment_deferral(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    requests: DataFrame | tuple[int, int] | None = None,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Apply deferral requests to the stored ``schedule`` and return the updated schedule.

    ``requests`` is a DataFrame or a single ``(loan_id, n)`` tuple, and defaults to the requests in
    the extracts. Not idempotent: every call applies the requests again and appends their outcomes
    to ``deferral_decisions``.
    """
    store = Store(spark, output)
    _apply_deferrals(Extracts(spark, source), store, requests, as_of, rules)
    return store[SCHEDULE].read().select(*INSTALLMENT_COLUMNS)


@dated
def deferral_notices(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    requests: DataFrame | tuple[int, int] | None = None,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Apply deferrals as in ``installment_deferral`` and return the client notices.

    Each notice has the terms and the new last installment. Skipped requests get no notice.
    """
    decisions = _apply_deferrals(
        Extracts(spark, source), Store(spark, output), requests, as_of, rules
    )
    return decisions.where(~is_skipped()).select(
        "request_id",
        "loan_id",
        "client_id",
        "client_name",
        "prior_year_loans",
        "product_code",
        F.col("last.amount").alias("installment_amount"),
        "factor",
        "last_due_on",
        "last_installment_no",
    )


@dated
def defer_new_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    requests: DataFrame | None = None,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Apply the requests that no earlier run has processed and return the full journal.

    Requests only count as duplicates within a single run, and skipped requests are not retried. If
    a run is interrupted at any point, the next one still applies and records each request exactly
    once. The ``replaced_*`` columns hold any payment overwritten by a write-off.
    """
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    requests = extracts["deferral_requests"] if requests is None else requests
    if staged := stage_new_deferrals(extracts, store, requests, as_of, rules):
        publish_deferrals(store, staged)

    def null_if_skipped(*col_names: str) -> list[Column]:
        return [F.when(~is_skipped(), F.col(name)).alias(name) for name in col_names]

    journal = (
        store[DECISIONS].read().withColumn("installment_amount", F.col("last.amount"))
    )
    return journal.select(
        *("request_id", "run_on", "loan_id", "outcome"),
        *null_if_skipped(
            "client_id", "client_name", "prior_year_loans", "product_code"
        ),
        *null_if_skipped("installment_amount", "factor", "rows_added"),
        *null_if_skipped("last_installment_no", "last_due_on"),
        F.when(settles_last_installment(), F.col("last.paid_on")).alias(
            "replaced_paid_on"
        ),
        F.when(settles_last_installment(), F.col("last.paid_amount")).alias(
            "replaced_paid_amount"
        ),
    )


def build_manual_requests(
    store: Store, requests: Sequence[tuple[int, int]]
) -> DataFrame:
    """Build a requests DataFrame from ``(loan_id, n)`` pairs.

    Ids count down from -1, continuing from the lowest id in the journal, to avoid collisions with
    upstream request ids.
    """
    (min_request_id,) = (
        open_journal(store).read().agg(F.least(F.min("request_id"), F.lit(0))).first()
    )
    rows = [
        (min_request_id - offset, *request)
        for offset, request in enumerate(requests, 1)
    ]
    return create_literal_df(store.spark, rows, REQUEST_SCHEMA)


def _apply_deferrals(
    extracts: Extracts,
    store: Store,
    requests: DataFrame | tuple[int, int] | None,
    as_of: date,
    rules: DeferralRules,
) -> DataFrame:
    if requests is None:
        requests = extracts["deferral_requests"]
    elif isinstance(requests, tuple):
        requests = build_manual_requests(store, [requests])
    staged = stage_deferrals(extracts, store, requests, as_of, rules)
    publish_deferrals(store, staged)
    return staged.decisions.stored
