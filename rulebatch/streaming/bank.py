"""Bank streaming jobs. Each returns its output table after the query terminates."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.deferral import (
    DeferralRules,
    get_deferrable_loans,
    is_granted,
    stage_decisions,
)
from rulebatch.bank.loan_files import LINE_TABLES, stage_lines
from rulebatch.bank.loyalty import LoyaltyRules, with_points, compute_yearly_totals
from rulebatch.bank.postings import apply_postings
from rulebatch.bank.replay import evaluate_requests_in_order, with_loan_position
from rulebatch.bank.schedule import INSTALLMENT_COLUMNS, open_schedule
from rulebatch.functions.money import sum_or_zero
from rulebatch.operators.joins import prefilter_by_keys
from rulebatch.operators.keyed import union_all
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize, scratch_scope
from rulebatch.sources.tables import IdempotencyKey, Store, TableSpec
from rulebatch.streaming.runner import Pace, append_idempotent, run_stream
from rulebatch.streaming.state import (
    accumulate_totals,
    deduplicate_across_batches,
    seen_keys_spec,
    filter_unseen,
)

RUNNING_POINTS = TableSpec(
    "running_points",
    "client_id bigint, loan_year int, loan_count bigint, total_requested bigint, points bigint",
    keys=("client_id", "loan_year"),
    sort_by=("client_id",),
)
SEEN_LOANS = seen_keys_spec("loans", loan_id="bigint")
DEFERRAL_DECISIONS = TableSpec(
    "deferral_answers",
    "request_id bigint, loan_id bigint, outcome string, last_installment_no int, "
    "last_due_on date, last_amount decimal(18,3), rows_added int, problem string",
    sort_by=("loan_id",),
)
FILE_TOTALS = TableSpec(
    "loan_file_totals",
    "file_name string, line_count bigint, accepted bigint, skipped bigint, rejected bigint, "
    "accepted_amount decimal(38,0)",
    keys=("file_name",),
)


def stream_loyalty_points(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Incrementally upsert each client's yearly loan total and points into ``running_points``."""
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    table = store[RUNNING_POINTS]

    def upsert_points(batch_df: DataFrame, batch_key: IdempotencyKey) -> None:
        if (
            new_loans := deduplicate_across_batches(
                batch_df, store[SEEN_LOANS], batch_key
            )
        ) is None:
            return
        clients = prefilter_by_keys(extracts["bank_clients"], new_loans, ["client_id"])
        totals = accumulate_totals(table, compute_yearly_totals(new_loans))
        append_idempotent(
            table,
            with_points(totals, clients, extracts.codes("client_type"), rules),
            batch_key,
        )

    loans = extracts.stream("loans", pace.files_per_batch).drop(
        "product_code", "recorded_at"
    )
    run_stream("loyalty_points", loans, store, upsert_points, pace)
    return table.read()


def stream_installment_postings(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Apply incoming postings to ``schedule``. Late postings never overwrite newer ones."""
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    schedule = open_schedule(extracts, store)
    postings = extracts.stream("installment_postings", pace.files_per_batch)
    run_stream(
        "installment_postings", postings, store, partial(apply_postings, store), pace
    )
    return schedule.read().select(*INSTALLMENT_COLUMNS, "posting_id")


def process_deferral_requests(
    requests: DataFrame,
    prior_decisions: DataFrame,
    loans: DataFrame,
    rules: DeferralRules,
) -> DataFrame:
    """Evaluate new requests, starting from each loan's latest granted deferral.

    ``loans`` comes from ``get_deferrable_loans`` and holds each loan's state before any request.
    """
    fields = ("installment_no", "due_on", "amount")
    latest_installment = F.max(
        F.struct(*(F.col(f"last_{name}").alias(name) for name in fields))
    )
    original_installment = F.struct(
        *(F.col("last")[name].alias(name) for name in fields)
    )
    latest_granted = (
        prior_decisions.where(is_granted())
        .groupBy("loan_id")
        .agg(
            latest_installment.alias("answer"),
            F.max("problem").alias("earlier_problem"),
        )
    )
    last_installment = F.coalesce("answer", original_installment)
    loan_state = loans.join(latest_granted, "loan_id", "left").withColumn(
        "last", last_installment
    )
    decisions = evaluate_requests_in_order(
        requests, loan_state.drop("answer"), ["request_id"], rules
    )
    problem = F.coalesce("problem", F.when(is_granted(), F.col("earlier_problem")))
    return with_loan_position(decisions, rules).withColumn("problem", problem)


@dated
def stream_deferral_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    pace: Pace = Pace(),
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Evaluate deferral requests as they arrive, accounting for each loan's earlier deferrals.

    ``deferral_answers`` also holds the stream's state, so output and state stay consistent. Its
    ``problem`` column flags decisions whose amount is null because of decimal overflow.
    """
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    table = store[DEFERRAL_DECISIONS]
    extract_names = ("installments", "loans", "bank_clients")
    deferrable_loans = get_deferrable_loans(
        *(extracts[name] for name in extract_names), as_of
    ).drop("client_name")

    def append_decisions(
        loans: DataFrame, requests: DataFrame, batch_key: IdempotencyKey
    ) -> None:
        if (
            new_requests := filter_unseen(spark, requests, table.read(), ["request_id"])
        ) is None:
            return
        prior_decisions, batch_loans = (
            prefilter_by_keys(df, new_requests, ["loan_id"])
            for df in (table.read(), loans)
        )
        table.add(
            stage_decisions(
                table,
                process_deferral_requests(
                    new_requests, prior_decisions, batch_loans, rules
                ),
            ),
            batch_key,
        )

    requests = extracts.stream("deferral_requests", pace.files_per_batch).drop("reason")
    with scratch_scope():
        batch_handler = partial(append_decisions, materialize(deferrable_loans))
        run_stream("deferral_requests", requests, store, batch_handler, pace)
    return table.read().drop("rows_added", "problem")


def stream_loan_file_intake(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Route incoming loan file lines to staging or quarantine and update ``loan_file_totals``."""
    store = Store(spark, output)
    totals_table = store[FILE_TOTALS]

    def ingest_lines(lines: DataFrame, batch_key: IdempotencyKey) -> None:
        loads = stage_lines(store, lines)
        for route, load in loads.items():
            append_idempotent(store[LINE_TABLES[route]], load, batch_key)
        routed_lines = union_all(
            load.stored.withColumn("route", F.lit(route))
            for route, load in loads.items()
        )
        amount = F.col("requested_amount").cast("decimal(38,0)")
        batch_totals = routed_lines.groupBy("file_name").agg(
            F.count("*").alias("line_count"),
            *(F.count_if(F.col("route") == route).alias(route) for route in loads),
            sum_or_zero(amount, "decimal(38,0)").alias("accepted_amount"),
        )
        append_idempotent(
            totals_table, accumulate_totals(totals_table, batch_totals), batch_key
        )

    lines = Extracts(spark, source).stream("loan_file_lines", pace.files_per_batch)
    run_stream("loan_file_intake", lines, store, ingest_lines, pace)
    return totals_table.read()
