"""Intermediate steps of the loyalty and deferral jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.deferral import (
    DeferralRules,
    added_installments,
    preview_deferred_schedule,
    pending_decisions,
    get_settled_installments,
)
from rulebatch.bank.loyalty import (
    LoyaltyRules,
    prior_year_points,
    compute_prior_year_totals,
)
from rulebatch.bank.schedule import INSTALLMENT_KEY, get_last_installments
from rulebatch.functions.dates import step_months
from rulebatch.functions.money import whole_units, with_interest
from rulebatch.functions.text import blank_padded_id, zero_padded_id
from rulebatch.operators.checks import lookup_error
from rulebatch.operators.joins import lookup, semi_join
from rulebatch.operators.keyed import update_by_key
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize


@dated
def prior_year_loans(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return the distinct prior-year loans used for this year's points and deferrals."""
    return Extracts(spark, source).past_years("loans", as_of).distinct()


@dated
def requested_per_client(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return the total loan amount each client requested in the prior year."""
    loans = Extracts(spark, source).past_years("loans", as_of)
    return compute_prior_year_totals(loans, as_of).drop("loan_count")


@dated
def loans_per_client(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Count the distinct loans each client requested in the prior year."""
    loans = Extracts(spark, source).past_years("loans", as_of)
    return compute_prior_year_totals(loans, as_of).drop("total_requested")


@dated
def earning_units(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compute the number of whole point-earning units in each client's requested total."""
    units = whole_units(F.col("total_requested"), LoyaltyRules.unit)
    return requested_per_client(spark, source, as_of).withColumn("units", units)


@dated
def point_rates(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return each client's point rate, based on type and tier, and the resulting points."""
    rate = LoyaltyRules().rate(F.col("total_requested"), F.col("type_name"))
    return prior_year_points(Extracts(spark, source), as_of).select(
        "client_id", "type_name", "total_requested", rate.alias("rate"), "points"
    )


def client_id_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return each client's national ID in blank-padded and zero-padded formats."""
    return Extracts(spark, source)["bank_clients"].select(
        "client_id",
        blank_padded_id().alias("blank_padded"),
        zero_padded_id().alias("zero_padded"),
    )


def requested_schedules(spark: SparkSession, source: str) -> DataFrame:
    """Return the installments of loans that have a deferral request."""
    extracts = Extracts(spark, source)
    requests = extracts["deferral_requests"]
    return semi_join(
        extracts["installments"], requests, ["loan_id"], spread_by="installment_no"
    )


def final_installments(spark: SparkSession, source: str) -> DataFrame:
    """Return each loan's last installment, which is the starting point for a deferral."""
    return get_last_installments(Extracts(spark, source)["installments"])


def highest_installment(spark: SparkSession, source: str) -> DataFrame:
    """Return the highest-numbered installment of any loan, identifying the longest schedule."""
    installments = Extracts(spark, source)["installments"]
    return installments.orderBy(F.desc("installment_no"), "loan_id").limit(1)


def stepped_due_dates(spark: SparkSession, source: str, months: int = 3) -> DataFrame:
    """Return each installment's due date before and after advancing it by ``months``."""
    shifted_due_date = step_months(F.col("due_on"), F.lit(months))
    return Extracts(spark, source)["installments"].select(
        *INSTALLMENT_KEY, "due_on", shifted_due_date.alias("stepped")
    )


def request_lookup_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find requested loan IDs that are missing or duplicated in the raw loans extract."""
    extracts = Extracts(spark, source)
    match_counts = (
        extracts["loans"].groupBy("loan_id").agg(F.count("*").alias("match_count"))
    )
    requested_ids = extracts["deferral_requests"].select("loan_id").dropna().distinct()
    ids_with_counts = requested_ids.join(match_counts, "loan_id", "left").fillna(0)
    return ids_with_counts.withColumn(
        "problem", lookup_error(F.col("match_count"))
    ).dropna()


@dated
def request_loan_counts(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return the client's prior-year loan count for each request with a matching loan."""
    extracts = Extracts(spark, source)
    loans = extracts["loans"]
    unique_loans = loans.dropDuplicates(["loan_id"])
    totals = compute_prior_year_totals(loans, as_of)
    # Join the counts to the loans first. Joining requests first would carry loan_id skew into client_id.
    loans_with_counts = lookup(
        unique_loans,
        totals,
        ["client_id"],
        "left",
        spread_by="loan_id",
        keys_from=loans,
    )
    requests = _join_requests_to_loans(loans_with_counts, extracts)
    return requests.select("request_id", "client_id", "loan_count").fillna(
        {"loan_count": 0}
    )


def request_factors(spark: SparkSession, source: str) -> DataFrame:
    """Return the interest factor for each request with a matching loan."""
    factor = DeferralRules().factor(F.col("product_code"), F.col("n"))
    extracts = Extracts(spark, source)
    requests = _join_requests_to_loans(
        extracts["loans"].dropDuplicates(["loan_id"]), extracts
    )
    return requests.select("request_id", "product_code", "n", factor.alias("factor"))


@dated
def request_actions(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return the outcome of each deferral request."""
    decisions = pending_decisions(Extracts(spark, source), as_of)
    return decisions.select("request_id", "loan_id", "n", "outcome")


@dated
def deferred_amounts(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return the last installment amount before and after interest for requests that add rows."""
    extensions = pending_decisions(Extracts(spark, source), as_of).where(
        F.col("rows_added") > 0
    )
    new_amount = with_interest(F.col("last.amount"), F.col("factor"))
    return extensions.select(
        "request_id", "last.amount", "factor", new_amount.alias("new_amount")
    )


@dated
def new_installments(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return the installments added by pending deferrals."""
    decisions = materialize(pending_decisions(Extracts(spark, source), as_of))
    return added_installments(decisions).drop("added_by")


@dated
def settled_schedule(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return existing installments, marking those written off by pending deferrals as paid."""
    extracts = Extracts(spark, source)
    settled = get_settled_installments(pending_decisions(extracts, as_of))
    return update_by_key(
        extracts["installments"], settled.drop("due_on", "amount"), INSTALLMENT_KEY
    )


@dated
def schedule_preview(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Preview the deferral job's output (existing and new installments) without changing tables."""
    extracts = Extracts(spark, source)
    decisions = materialize(pending_decisions(extracts, as_of))
    return preview_deferred_schedule(extracts["installments"], decisions)


def _join_requests_to_loans(loans: DataFrame, extracts: Extracts) -> DataFrame:
    requests = extracts["deferral_requests"]
    unique_requests = requests.select("request_id", "loan_id", "n").distinct()
    return lookup(
        unique_requests, loans, ["loan_id"], spread_by="request_id", keys_from=requests
    )
