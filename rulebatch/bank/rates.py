"""Compute the annual interest rate implied by a repayment schedule."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.deferral import (
    DeferralRules,
    added_installments,
    is_granted,
    pending_decisions,
    settles_last_installment,
)
from rulebatch.functions.rows import let
from rulebatch.operators.keyed import union_all
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize

DAYS_PER_YEAR = 365
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-12


def implied_rate(cash_flows: Column, principal: Column) -> Column:
    """Solve for the continuously compounded rate at which ``cash_flows`` repay ``principal``.

    ``cash_flows`` is a sorted array of ``years`` and ``amount`` structs, with all values positive.
    The log of their present value is convex and nearly linear in the rate, so Newton's method
    converges from 0 in a few iterations.
    """

    def iterate(state, _):
        rate = state.rate
        # Measure time from the least discounted cash flow so that exp() cannot overflow.
        origin = F.element_at(cash_flows, F.when(rate >= 0, 1).otherwise(-1)).years

        def accumulate(acc, flow):
            discounted = flow.amount * F.exp(-rate * (flow.years - origin))
            return F.array(acc[0] + discounted, acc[1] + discounted * flow.years)

        def apply_newton_step(acc):
            step = (F.log(acc[0] / principal) - rate * origin) * acc[0] / acc[1]
            return _solver_state(
                rate + step, F.abs(step) <= _CONVERGENCE_TOLERANCE * (1 + F.abs(rate))
            )

        next_state = F.aggregate(
            cash_flows, F.lit([0.0, 0.0]), accumulate, apply_newton_step
        )
        return F.when(state.done, state).otherwise(next_state)

    initial_state = _solver_state(F.lit(0.0), F.lit(False))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_ITERATIONS)), initial_state, iterate
    ).rate


@dated
def loan_effective_rates(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Compute each loan's annual interest rate before and after the pending deferrals.

    Installments written off by a deferral are excluded from the latter. The rate is null if any
    amount is null or negative, all amounts are 0, or a due date is null or not after the request.
    """
    extracts = Extracts(spark, source)
    granted = materialize(pending_decisions(extracts, as_of, rules).where(is_granted()))
    written_off = granted.where(
        settles_last_installment() & F.isnull("last.paid_on")
    ).select("last.*")
    amount = F.col("amount")
    is_invalid = amount.isNull() | (amount < 0) | F.isnull("due_on")
    entries = union_all(
        df.select(
            "loan_id",
            "due_on",
            is_invalid.alias("is_bad"),
            signed_amount.alias("amount"),
        ).withColumn("is_change", F.lit(is_change))
        for df, signed_amount, is_change in (
            (extracts["installments"], amount, False),
            (written_off, -amount, True),
            (added_installments(granted), amount, True),
        )
    )
    # Pre-aggregate by day so that a loan's array size is bounded by distinct dates, not row count.
    is_original = ~F.col("is_change")
    schedules = (
        entries.groupBy("loan_id", "due_on")
        .agg(
            F.sum(F.when(is_original, amount)).alias("before"),
            F.sum(amount).alias("after"),
            F.bool_or(is_original & F.col("is_bad")).alias("bad_before"),
            F.bool_or("is_bad").alias("bad_after"),
        )
        .groupBy("loan_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("due_on", "before", "after"))).alias(
                "days"
            ),
            *(F.bool_or(name).alias(name) for name in ("bad_before", "bad_after")),
        )
    )
    loans = extracts["loans"].where(
        F.isnotnull("requested_on") & (F.col("requested_amount") > 0)
    )
    return (
        loans.dropDuplicates(["loan_id"])
        .join(schedules, "loan_id")
        .select("loan_id", _solve_rate("before"), _solve_rate("after"))
    )


def _solve_rate(scenario: str) -> Column:
    def to_cash_flow(day):
        years = F.datediff(day.due_on, "requested_on") / DAYS_PER_YEAR
        return F.struct(
            years.alias("years"), day[scenario].cast("double").alias("amount")
        )

    def solve(flows):
        return F.when(F.size(flows) > 0, implied_rate(flows, F.col("requested_amount")))

    cash_flows = F.transform(
        F.filter("days", lambda day: day[scenario] > 0), to_cash_flow
    )
    is_valid = ~F.col(f"bad_{scenario}") & (
        F.col("days")[0].due_on > F.col("requested_on")
    )
    return F.when(is_valid, let(cash_flows, solve)).alias(f"rate_{scenario}")


def _solver_state(rate: Column, converged: Column) -> Column:
    return F.struct(rate.alias("rate"), converged.alias("done"))
