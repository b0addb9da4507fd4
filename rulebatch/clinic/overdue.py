"""Reports on overdue bills: accrued fines, daily backlog and recovery curves."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.clinic.fines import (
    FineRules,
    join_bills_to_visits,
    get_patient_bills_for_payments,
    with_fine,
)
from rulebatch.functions.dates import explode_date_range, is_unpaid_on, year_start
from rulebatch.functions.money import FINE_TOTAL_TYPE
from rulebatch.functions.rows import explode_rows
from rulebatch.operators.joins import join_codes
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts


@dated
def unpaid_fine_accrual(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    rules: FineRules = FineRules(),
) -> DataFrame:
    """Sum each patient's accrued fines on overdue bills that are still unpaid."""
    extracts = Extracts(spark, source)
    overdue = extracts["payments"].where(
        (F.col("due_on") < as_of) & is_unpaid_on(as_of)
    )
    accrued = with_fine(
        get_patient_bills_for_payments(extracts, overdue), as_of, as_of, rules
    )
    return accrued.groupBy("national_id").agg(
        F.count("*").alias("overdue_bills"),
        F.min("due_on").alias("oldest_due_on"),
        F.count_if(F.isnull("fine")).alias("unpriced_bills"),
        F.sum("fine").cast(FINE_TOTAL_TYPE).alias("accrued_fines"),
    )


@dated
def daily_overdue_backlog(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Reconstruct the backlog of overdue bills per specialty for each day of last year.

    Each bill emits two deltas, +1 when it enters the backlog and -1 when it is paid, instead of one
    row per day. Total days overdue are derived from the running sum of the backlog's due dates.
    """
    extracts = Extracts(spark, source)
    first_day = year_start(as_of, -1)
    last_day = year_start(as_of) - timedelta(days=1)
    specialties = extracts.codes("specialty").select("specialty_code")
    entry_date = F.greatest(F.date_add("due_on", 1), F.lit(first_day))
    overdue = extracts["payments"].where(
        (F.col("due_on") < last_day) & is_unpaid_on(entry_date)
    )
    delta_rows = explode_rows((entry_date, F.lit(1)), ("paid_on", F.lit(-1)))
    deltas = (
        join_codes(join_bills_to_visits(overdue, extracts["visits"]), specialties)
        .select("specialty_code", "due_on", delta_rows.alias("backlog_on", "bills"))
        .where(F.col("backlog_on") <= last_day)
    )
    date_spine = specialties.withColumn(
        "backlog_on", explode_date_range(first_day, last_day)
    )
    daily_deltas = (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("specialty_code", "backlog_on")
        .agg(
            F.sum("bills").alias("bills"),
            F.sum(F.col("bills") * F.unix_date("due_on")).alias("due_days"),
        )
        .fillna(0)
    )
    running_window = Window.partitionBy("specialty_code").orderBy("backlog_on")
    backlog_size = F.sum("bills").over(running_window)
    overdue_days = backlog_size * F.unix_date("backlog_on") - F.sum("due_days").over(
        running_window
    )
    return daily_deltas.select(
        "specialty_code",
        "backlog_on",
        backlog_size.alias("overdue_bills"),
        overdue_days.alias("overdue_days"),
    )


@dated
def overdue_recovery_curve(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Estimate the fraction of overdue bills still unpaid, by specialty and days late.

    Uses the Kaplan-Meier estimator. Bills that are still unpaid are right-censored at ``as_of``.
    """
    extracts = Extracts(spark, source)
    overdue = extracts["payments"].where(
        (F.col("due_on") < as_of) & is_unpaid_on(F.col("due_on"))
    )
    days_late = F.datediff(F.least("paid_on", F.lit(as_of)), "due_on")
    durations = (
        join_bills_to_visits(
            overdue, extracts["visits"].dropna(subset="specialty_code")
        )
        .groupBy("specialty_code", days_late.alias("days_late"))
        .agg(
            F.count("*").alias("bills"),
            F.count_if(~is_unpaid_on(as_of)).alias("settled"),
        )
    )
    window = Window.partitionBy("specialty_code")
    at_risk = F.sum("bills").over(window.orderBy(F.desc("days_late")))
    survival_rate = (F.col("at_risk") - F.col("settled")) / F.col("at_risk")
    return (
        durations.select(
            "specialty_code", "days_late", at_risk.alias("at_risk"), "settled"
        )
        .where(F.col("settled") > 0)
        .withColumn(
            "still_unpaid", F.product(survival_rate).over(window.orderBy("days_late"))
        )
    )
