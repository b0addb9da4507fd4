"""Intermediate steps of the fines and roster jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.clinic.fines import (
    FineRules,
    get_patient_bills_for_payments,
    load_order,
    is_paid_late,
    prior_year_fines,
)
from rulebatch.clinic.roster import (
    RosterRules,
    is_below_max_workload,
    compute_prior_year_workloads,
    build_prior_year_roster,
    roster_constraints,
    max_workload,
    get_visits_in_period,
)
from rulebatch.functions.dates import in_prior_year, whole_years
from rulebatch.operators.checks import check_constraints
from rulebatch.operators.joins import join_codes, lookup
from rulebatch.operators.keyed import collect_sorted, union_all
from rulebatch.operators.ordered import add_sequential_id
from rulebatch.operators.partitions import repartition_by_keys, partitions_for
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize


def late_bills(spark: SparkSession, source: str) -> DataFrame:
    """Return the bills paid after their due date, across all years."""
    return (
        Extracts(spark, source)["payments"]
        .where(is_paid_late())
        .drop("recorded_at")
        .distinct()
    )


def payment_delays(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of days between the due date and payment of each late bill."""
    days_late = F.datediff("paid_on", "due_on")
    return late_bills(spark, source).select("visit_id", days_late.alias("days_late"))


def bill_details(spark: SparkSession, source: str) -> DataFrame:
    """Return each bill eligible for a fine, joined to its visit, patient and specialty."""
    extracts = Extracts(spark, source)
    return get_patient_bills_for_payments(extracts, extracts["payments"]).select(
        "visit_id",
        "due_on",
        "paid_on",
        "visited_on",
        "national_id",
        "born_on",
        "specialty_name",
    )


@dated
def patient_discounts(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return each patient's age factor, the fraction of a fine that they pay."""
    age = whole_years("born_on", as_of)
    ages = Extracts(spark, source)["patients"].select("national_id", age.alias("age"))
    return ages.withColumn("age_factor", FineRules().age_factor(F.col("age")))


def visit_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return the daily fine rate for each visit."""
    visits = (
        Extracts(spark, source)["visits"]
        .select("visit_id", "specialty_code")
        .distinct()
    )
    return visits.withColumn(
        "daily_rate", FineRules().daily_rate(F.col("specialty_code"))
    )


@dated
def fine_workings(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return each prior-year fine with the inputs used to calculate it."""
    return prior_year_fines(Extracts(spark, source), as_of).select(
        "visit_id",
        "national_id",
        "days_late",
        "daily_rate",
        "age",
        "age_factor",
        "fine",
    )


@dated
def fines_in_load_order(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return prior-year fines sorted by due date and surname."""
    fines = prior_year_fines(Extracts(spark, source), as_of)
    return fines.select("due_on", "paternal_surname", "visit_id", "fine").orderBy(
        *load_order()
    )


@dated
def statement_pages(
    spark: SparkSession, source: str, as_of: date | None = None, page_size: int = 100
) -> DataFrame:
    """Collect each patient's fines into ordered arrays, paginated to limit row size."""
    fines = prior_year_fines(Extracts(spark, source), as_of)
    fines = materialize(fines.select("national_id", "due_on", "visit_id", "fine"))
    page_keys = ["national_id", "page_no"]
    num_partitions = partitions_for(fines)
    lines = add_sequential_id(
        fines, "line_no", ["due_on", "visit_id"], ["national_id"], num_partitions
    )
    paged = repartition_by_keys(
        lines.withColumn("page_no", F.ceil(lines.line_no / page_size)),
        page_keys,
        num_partitions,
    )
    return paged.groupBy(*page_keys).agg(
        collect_sorted("line_no", "fine")["fine"].alias("fines"),
        F.count("*").alias("fine_count"),
    )


@dated
def doctor_visits(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return each doctor's prior-year visits, or one row with null visit columns if they had none.

    A left join from doctors can't be salted, so doctors without visits are unioned in separately.
    """
    extracts = Extracts(spark, source)
    doctors = extracts["doctors"].select("national_id", "unit_code")
    in_period = in_prior_year("visited_on", as_of)
    active_doctor_ids = (
        extracts["visits"]
        .where(in_period)
        .select(F.col("doctor_id").alias("national_id"))
    )
    columns = ("national_id", "visit_id", "visited_on")
    visits = get_visits_in_period(extracts["visits"], in_period).select(*columns)
    matched = lookup(
        visits,
        doctors,
        ["national_id"],
        spread_by="visit_id",
        keys_from=active_doctor_ids,
    )
    return union_all(
        [
            matched,
            doctors.join(active_doctor_ids.distinct(), "national_id", "left_anti"),
        ]
    )


@dated
def visits_per_doctor(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Count prior-year visits per doctor, including doctors with no visits."""
    return compute_prior_year_workloads(Extracts(spark, source), as_of).select(
        "national_id", "visit_count"
    )


@dated
def top_visit_count(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return the maximum visit count, which exempts a doctor from community service."""
    return visits_per_doctor(spark, source, as_of).agg(
        max_workload().alias("max_visits")
    )


@dated
def less_busy_doctors(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return the doctors whose prior-year visit count is below the maximum."""
    workloads = visits_per_doctor(spark, source, as_of)
    return workloads.where(is_below_max_workload(workloads))


@dated
def doctor_destinations(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return the destination each doctor would be assigned, ignoring exemptions."""
    destination = RosterRules().destination(F.col("visit_count"))
    return compute_prior_year_workloads(Extracts(spark, source), as_of).select(
        "national_id", "unit_code", "visit_count", destination.alias("destination")
    )


def doctor_emails(spark: SparkSession, source: str) -> DataFrame:
    """Return the email address of each doctor with a known unit code."""
    extracts = Extracts(spark, source)
    doctors = join_codes(extracts["doctors"], extracts.codes("unit"))
    return doctors.select("national_id", RosterRules().email().alias("email"))


@dated
def roster_ids(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Map each roster ID to its doctor."""
    roster = build_prior_year_roster(Extracts(spark, source), as_of).rows
    return roster.select("roster_id", "unit_name", "paternal_surname", "national_id")


@dated
def roster_violations(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Count the roster rows violating each table constraint, to diagnose a rejected load."""
    roster = build_prior_year_roster(Extracts(spark, source), as_of).rows
    return check_constraints(roster, roster_constraints(), ["roster_id"])
