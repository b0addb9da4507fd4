"""Replay multiple deferrals per loan, each applied to the schedule produced by the earlier ones.

Although the logic is sequential, it needs no loop over a loan's requests. A loan's state after a
request is derived from three running sums: months added, interest-bearing deferrals and unpriced
deferrals.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.deferral import (
    DECISION_SCHEMA,
    DeferralRules,
    evaluate_requests,
    is_granted,
    explode_added_installments,
    get_requested_loans,
    remaining_installment_capacity,
    get_settled_installments,
    settles_last_installment,
    stage_decisions,
    with_new_last_installment,
)
from rulebatch.bank.schedule import INSTALLMENT_COLUMNS
from rulebatch.functions.dates import step_months
from rulebatch.functions.money import apply_compound_interest
from rulebatch.operators.joins import lookup, semi_join
from rulebatch.operators.keyed import update_by_key, union_all
from rulebatch.operators.ordered import OrderedGroups
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize_with_measure, scratch_scope
from rulebatch.sources.tables import Store, TableSpec

REPLAY_DECISIONS = TableSpec(
    "replay_decisions", f"{DECISION_SCHEMA}, next_request bigint"
)


def evaluate_requests_in_order(
    requests: DataFrame, loans: DataFrame, order_by: Sequence[str], rules: DeferralRules
) -> OrderedGroups:
    """Evaluate all requests, ordered within each loan. ``loans`` is from ``get_deferrable_loans``.

    A request that exceeds the installment capacity left by earlier requests is ``out_of_range``
    and consumes no capacity.
    """
    deduplicated = requests.select(
        "request_id", "loan_id", "n", "requested_at"
    ).distinct()
    joined = lookup(
        deduplicated,
        loans,
        ["loan_id"],
        "left",
        spread_by="request_id",
        keys_from=requests,
    )
    decisions = evaluate_requests(joined.drop("client_name"), F.lit(False), rules)
    ordered = OrderedGroups.of(decisions, ["loan_id"], order_by)
    extensions = ordered.rows().where(F.col("rows_added") > 0)
    extensions = extensions.select(
        *deduplicated.columns, remaining_installment_capacity().alias("room")
    )
    requested_totals = extensions.groupBy("loan_id", "room").agg(
        F.sum("n").alias("asked")
    )
    over_capacity = requested_totals.where(F.col("asked") > F.col("room"))
    if over_capacity.isEmpty():
        return ordered
    rejected_ids = _find_requests_over_capacity(
        semi_join(extensions, over_capacity, ["loan_id"], "request_id"), order_by
    )
    rejections = rejected_ids.withColumns(
        {"outcome": F.lit("out_of_range"), "rows_added": F.lit(0)}
    )
    corrected = update_by_key(ordered.rows(), rejections, ["request_id"])
    return OrderedGroups.of(corrected, ["loan_id"], order_by)


def _find_requests_over_capacity(
    pending: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Allocate each loan's capacity (``room``) in order and return the request ids that don't fit.

    Each pass predicts that requests for up to half the capacity fit and that larger ones don't.
    This resolves requests through the first misprediction, after which less than half the capacity
    remains. The capacity's bit length therefore bounds the passes, regardless of request count.
    """
    n = F.col("n")
    rejected_dfs = []
    has_pending = True
    is_small = n <= F.col("room") / 2
    remaining = F.col("room") - F.col("modest_so_far")
    is_mispredicted = F.when(is_small, remaining < 0).otherwise(n <= remaining)
    remaining_after = F.when(is_small, remaining + n).otherwise(remaining - n)
    while has_pending:
        allocation = (
            OrderedGroups.of(pending, ["loan_id"], order_by)
            .running_sums(modest_so_far=F.when(is_small, n))
            .running_sums(surprises_so_far=is_mispredicted.cast("int"))
            .previous(
                new_room=F.when(
                    is_mispredicted & (F.col("surprises_so_far") == 1), remaining_after
                )
            )
        )
        materialized, has_pending = materialize_with_measure(
            allocation.rows(), F.count("new_room")
        )
        rejected_dfs.append(
            materialized.where(F.isnull("new_room") & (is_small == is_mispredicted))
        )
        unresolved = materialized.dropna(subset="new_room").withColumn(
            "room", F.col("new_room")
        )
        pending = unresolved.select(*pending.columns)
    return union_all(rejected_dfs).select("request_id")


def with_loan_position(decisions: OrderedGroups, rules: DeferralRules) -> DataFrame:
    """Add the loan's last installment after each request. See ``with_new_last_installment``."""
    adds_installments = F.col("rows_added") > 0
    factor = F.col("factor")
    running_totals = decisions.running_sums(
        months_so_far=F.col("rows_added"),
        charged_so_far=(adds_installments & (factor > 1)).cast("int"),
        unpriced_so_far=(adds_installments & factor.isNull()).cast("int"),
    ).rows()
    interest_factor = rules.product_factor(F.col("product_code"))
    amount = apply_compound_interest(
        F.col("last.amount"), interest_factor, F.col("charged_so_far")
    )
    return with_new_last_installment(
        running_totals, F.col("months_so_far"), amount, F.col("unpriced_so_far") == 0
    )


@dated
def deferral_replay(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Replay all deferral requests chronologically, as if the job ran once per request.

    Returns the installments that were marked paid or added, the latter with their request id. The
    schedule is not modified. ``replay_decisions`` records each request's outcome, and its
    ``problem`` column flags requests whose installment amount is null due to overflow.
    """
    extracts = Extracts(spark, source)
    table = Store(spark, output)[REPLAY_DECISIONS]
    requests = extracts["deferral_requests"]
    loan_extracts = (
        extracts[name] for name in ("installments", "loans", "bank_clients")
    )
    with scratch_scope():
        ordered = evaluate_requests_in_order(
            requests,
            get_requested_loans(*loan_extracts, requests, as_of),
            ["requested_at", "request_id"],
            rules,
        ).following(next_request=F.when(is_granted(), F.col("request_id")))
        decision_load = table.replace(
            stage_decisions(table, with_loan_position(ordered, rules))
        )

    installment_no = F.col("last_installment_no") - F.col("rows_added") + F.col("step")
    due_on = step_months(
        F.col("last.due_on"), installment_no - F.col("last.installment_no")
    )
    # The final row added by a request is the loan's last installment for the next request.
    is_settled = (
        settles_last_installment()
        & (F.col("step") == F.col("rows_added"))
        & F.isnotnull("next_request")
    )
    exploded = explode_added_installments(
        decision_load.stored, decision_load.measures["most_rows"]
    )
    added = exploded.withColumn("due_on", due_on).select(
        "loan_id",
        installment_no.alias("installment_no"),
        "due_on",
        F.col("last_amount").alias("amount"),
        F.when(is_settled, F.col("due_on")).alias("paid_on"),
        F.when(is_settled, F.col("last_amount")).alias("paid_amount"),
        F.col("request_id").alias("added_by"),
    )
    return union_all(
        [
            added,
            get_settled_installments(decision_load.stored)
            .select(*INSTALLMENT_COLUMNS)
            .distinct(),
        ]
    )
