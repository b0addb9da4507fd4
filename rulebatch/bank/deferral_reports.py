"""Reports on the outcomes and projected impact of deferrals. None modifies the schedule."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.deferral import (
    DeferralRules,
    is_granted,
    is_skipped,
    pending_decisions,
    build_schedule_upserts,
    settles_last_installment,
)
from rulebatch.bank.schedule import get_last_installments
from rulebatch.functions.dates import step_months
from rulebatch.functions.money import (
    INSTALLMENT_TYPE,
    INSTALLMENT_TOTAL_TYPE,
    sum_or_zero,
    with_interest,
)
from rulebatch.operators.joins import lookup
from rulebatch.operators.keyed import union_all
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize


@dated
def deferral_outcomes(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Report the outcome or skip reason for each deferral request."""
    detail_cols = (
        "client_id",
        "prior_year_loans",
        "factor",
        "rows_added",
        "last_installment_no",
    )
    return pending_decisions(Extracts(spark, source), as_of, rules).select(
        "request_id",
        "loan_id",
        "outcome",
        *(F.when(~is_skipped(), F.col(name)).alias(name) for name in detail_cols),
    )


def deferral_quotes(
    spark: SparkSession,
    source: str,
    lengths: tuple[int, ...] = (1, 2),
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Quote the new end date and the cost of a deferral for every loan still being repaid."""
    extracts = Extracts(spark, source)
    loan_products = (
        extracts["loans"].select("loan_id", "product_code").dropDuplicates(["loan_id"])
    )
    unpaid_last_installments = get_last_installments(extracts["installments"]).where(
        F.isnull("paid_on")
    )
    n, amount = F.col("n"), F.col("amount")
    new_amount = with_interest(amount, rules.factor(F.col("product_code"), n))
    quotes = unpaid_last_installments.join(loan_products, "loan_id").withColumn(
        "n", F.explode(F.lit(list(lengths)))
    )
    return quotes.select(
        "loan_id",
        "n",
        F.col("installment_no").alias("last_no"),
        step_months(F.col("due_on"), n).alias("new_end_on"),
        new_amount.alias("new_amount"),
        (n * (new_amount - amount)).cast(INSTALLMENT_TYPE).alias("extra_interest"),
    )


@dated
def deferral_cash_flow_shift(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Show how the pending deferrals change the unpaid amounts due per product and month.

    To avoid building the deferred schedule, each row gets a signed weight for the ``before`` and
    ``after`` totals, so that after = existing rows - replaced rows + upserted rows.
    """
    extracts = Extracts(spark, source)
    installments = extracts["installments"]
    granted_decisions = materialize(
        pending_decisions(extracts, as_of, rules).where(is_granted())
    )
    weighted_installments = union_all(
        df.withColumns({"before": F.lit(before_weight), "after": F.lit(after_weight)})
        for df, before_weight, after_weight in (
            (installments, 1, 1),
            (
                granted_decisions.where(settles_last_installment()).select("last.*"),
                0,
                -1,
            ),
            (build_schedule_upserts(granted_decisions), 0, 1),
        )
    )
    loan_products = (
        extracts["loans"].select("loan_id", "product_code").dropDuplicates(["loan_id"])
    )
    unpaid_installments = lookup(
        weighted_installments.where(F.isnull("paid_on")),
        loan_products,
        ["loan_id"],
        "left",
        spread_by="installment_no",
        keys_from=installments,
    )
    amount = F.col("amount")
    after_weight = F.col("after")
    return unpaid_installments.groupBy(
        "product_code", F.trunc("due_on", "month").alias("due_month")
    ).agg(
        F.sum("before").alias("open_before"),
        F.sum(after_weight).alias("open_after"),
        sum_or_zero(amount * F.col("before"), INSTALLMENT_TOTAL_TYPE).alias(
            "amount_before"
        ),
        sum_or_zero(amount * after_weight, INSTALLMENT_TOTAL_TYPE).alias(
            "amount_after"
        ),
        sum_or_zero(F.when(amount.isNull(), after_weight), "bigint").alias(
            "unpriced_after"
        ),
    )


@dated
def deferral_costs_by_product(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    rules: DeferralRules = DeferralRules(),
) -> DataFrame:
    """Report the interest earned and the amount written off by pending deferrals, per product.

    Also counts the actual payments that a write-off would overwrite, which need manual review.
    """
    amount = F.col("last.amount")
    rows_added = F.col("rows_added")
    interest = with_interest(amount, F.col("factor")) - amount
    was_paid = F.isnotnull("last.paid_on")
    granted_decisions = pending_decisions(Extracts(spark, source), as_of, rules).where(
        is_granted()
    )
    return granted_decisions.groupBy("product_code").agg(
        F.count("*").alias("requests"),
        F.sum(rows_added).alias("installments_added"),
        sum_or_zero(F.when(interest.isNull(), rows_added), "bigint").alias(
            "unpriced_installments"
        ),
        sum_or_zero(interest * rows_added, INSTALLMENT_TOTAL_TYPE).alias(
            "interest_earned"
        ),
        sum_or_zero(
            F.when(settles_last_installment() & ~was_paid, amount),
            INSTALLMENT_TOTAL_TYPE,
        ).alias("written_off"),
        F.count_if(settles_last_installment() & was_paid).alias("payments_overwritten"),
    )
