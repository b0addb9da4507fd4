"""Predict late payment of clinic bills so patients can be reminded before incurring a fine."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.clinic.fines import join_bills_to_visits
from rulebatch.functions.dates import month_start, is_unpaid_on, whole_years
from rulebatch.models.risk import RiskModel
from rulebatch.operators.joins import lookup
from rulebatch.operators.partitions import (
    hint_merge_join_if_large,
    partitions_for,
    sum_by_keys,
)
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize
from rulebatch.sources.tables import Store, TableSpec

LATE_PAYMENT_RISK = RiskModel(
    "late_payment_risk",
    key="visit_id",
    outcome="was_late",
    categories=("specialty_code", "age_decade", "weeks_to_pay"),
    numbers=("other_late_bills", "other_punctual_bills"),
)
REMINDERS = TableSpec(
    "payment_reminders",
    "visit_id bigint, national_id bigint, due_on date, risk double, remind boolean",
)


def build_bill_examples(
    extracts: Extracts, train_cutoff: date, score_cutoff: date
) -> DataFrame:
    """Build features and labels for bills due before ``score_cutoff``.

    To avoid target leakage, a patient's payment history uses only training bills and excludes the
    current bill.
    """
    due_on = F.col("due_on")
    bills = materialize(
        join_bills_to_visits(
            extracts["payments"].where(due_on < score_cutoff), extracts["visits"]
        ).select(
            "visit_id",
            F.col("patient_id").alias("national_id"),
            "specialty_code",
            due_on,
            "paid_on",
            F.floor(F.datediff(due_on, "visited_on") / 7).alias("weeks_to_pay"),
            is_unpaid_on(due_on).alias("was_late"),
            (due_on < train_cutoff).alias("is_training"),
        )
    )
    is_training = F.col("is_training")
    was_late = F.col("was_late")
    conditions = {
        "other_late_bills": is_training & was_late,
        "other_punctual_bills": is_training & ~was_late,
    }
    birth_dates = hint_merge_join_if_large(extracts["patients"]).select(
        "national_id", "born_on"
    )
    keys = ["national_id"]
    indicators = {name: condition.cast("int") for name, condition in conditions.items()}
    patient_history = sum_by_keys(bills, keys, "visit_id", **indicators).join(
        birth_dates, keys, "left"
    )
    features = {
        name: F.log1p(F.col(name) - indicator) for name, indicator in indicators.items()
    }
    features["age_decade"] = F.floor(whole_years("born_on", due_on) / 10)
    partitions = partitions_for(bills)
    enriched = lookup(
        bills,
        patient_history,
        keys,
        "left",
        spread_by="visit_id",
        partitions=partitions,
    )
    return enriched.withColumns(features)


@dated
def late_payment_risk_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    held_out_months: int = 8,
) -> DataFrame:
    """Train the late payment model and score bills due in the latest complete months."""
    train_cutoff = month_start(as_of, -held_out_months)
    score_cutoff = month_start(as_of)
    examples = build_bill_examples(Extracts(spark, source), train_cutoff, score_cutoff)
    return LATE_PAYMENT_RISK.train_and_score(examples, Store(spark, output))


@dated
def payment_reminders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    days_ahead: int = 14,
    min_risk: float = 0.4,
) -> DataFrame:
    """Score unpaid bills that are due soon and flag the high-risk ones for a reminder.

    Overwrites ``payment_reminders``. Uses the saved model, training one first if none exists.
    """
    store = Store(spark, output)
    scores_table = store[LATE_PAYMENT_RISK.scores]
    if not scores_table.exists():
        late_payment_risk_model(spark, source, store.folder, as_of)
    bills = build_bill_examples(
        Extracts(spark, source), as_of, as_of + timedelta(days_ahead)
    )
    upcoming_bills = bills.where(~F.col("is_training") & is_unpaid_on(as_of))
    scored = LATE_PAYMENT_RISK.score(scores_table.notes()["model_path"], upcoming_bills)
    return (
        store[REMINDERS]
        .replace(scored.withColumn("remind", F.col("risk") >= min_risk))
        .stored
    )
