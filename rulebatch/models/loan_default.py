"""Predict early loan defaults from point-in-time features as of the request date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.balances import (
    get_dated_loans,
    with_client_history_at_request,
    sum_before,
)
from rulebatch.bank.schedule import defaulted_on
from rulebatch.functions.dates import month_start, is_unpaid_on
from rulebatch.models.risk import RiskModel
from rulebatch.operators.joins import lookup
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.tables import Store

# An early default is a default on any of the first EARLY_INSTALLMENTS installments. Allowing for
# the last one's grace period, the label is known MONTHS_TO_OUTCOME months after the request.
EARLY_INSTALLMENTS = 6
MONTHS_TO_OUTCOME = 9

LOAN_DEFAULT_RISK = RiskModel(
    "loan_default_risk",
    key="loan_id",
    outcome="defaulted",
    categories=("product_code", "type_code"),
    numbers=("log_amount", "log_term", "late_share"),
)


def build_loan_examples(
    extracts: Extracts, train_cutoff: date, score_cutoff: date, label_cutoff: date
) -> DataFrame:
    """Build features and labels for loans requested before ``score_cutoff``.

    An installment enters the client's history on its due date, as late or on time at the end of
    that day. The history therefore leaks no events from the request date or later.
    """
    loans = extracts["loans"]
    installments = extracts["installments"]
    is_early = F.col("installment_no") <= EARLY_INSTALLMENTS
    outcomes = installments.groupBy("loan_id").agg(
        (F.count_if(is_early & (defaulted_on() < label_cutoff)) > 0).alias("defaulted"),
        F.log(F.count("*")).alias("log_term"),
    )
    due_installments = installments.where(F.col("due_on") < score_cutoff)
    late_flag = is_unpaid_on(F.col("due_on")).cast("int")
    client_installments = lookup(
        due_installments,
        get_dated_loans(loans),
        ["loan_id"],
        spread_by="installment_no",
    )
    movements = client_installments.select(
        "client_id",
        F.col("due_on").alias("moved_on"),
        late_flag.alias("late"),
        F.lit(1).alias("due"),
    )
    # Use a ratio, since counts grow as the portfolio ages and would make later loans look safer.
    prior_late_count = sum_before("late")
    prior_due_count = sum_before("due")
    features = {"late_share": (prior_late_count + 1) / (prior_due_count + 3)}
    client_history = with_client_history_at_request(loans, movements, features).select(
        "loan_id", *features
    )
    examples = (
        loans.where(F.col("requested_on") < score_cutoff)
        .dropDuplicates(["loan_id"])
        .join(outcomes, "loan_id")
        .join(client_history, "loan_id", "left")
        .withColumn("log_amount", F.log1p(F.greatest("requested_amount", F.lit(0))))
        .withColumn("is_training", F.col("requested_on") < train_cutoff)
    )
    client_types = extracts["bank_clients"].select("client_id", "type_code")
    return lookup(
        examples,
        client_types,
        ["client_id"],
        "left",
        spread_by="loan_id",
        keys_from=loans,
    )


@dated
def loan_default_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    held_out_months: int = 11,
) -> DataFrame:
    """Train the early default model and score the latest loans with a known outcome."""
    score_cutoff = month_start(as_of, -MONTHS_TO_OUTCOME)
    train_cutoff = month_start(score_cutoff, -held_out_months)
    extracts = Extracts(spark, source)
    examples = build_loan_examples(
        extracts, train_cutoff, score_cutoff, month_start(as_of)
    )
    return LOAN_DEFAULT_RISK.train_and_score(examples, Store(spark, output))
