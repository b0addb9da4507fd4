"""Reports on the community-service roster, whether or not it was published."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.clinic.roster import (
    RosterRules,
    is_below_max_workload,
    prior_year_postings,
    build_prior_year_roster,
    get_visits_in_period,
)
from rulebatch.functions.dates import in_prior_year, in_years
from rulebatch.functions.text import numbered_name
from rulebatch.operators.joins import join_codes, lookup
from rulebatch.operators.keyed import collect_sorted
from rulebatch.operators.ordered import add_sequential_id
from rulebatch.operators.overlap import find_best_partners
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize


@dated
def unit_destination_lists(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    rules: RosterRules = RosterRules(),
) -> DataFrame:
    """Collect each unit's destinations into an array, in roster order."""
    roster = build_prior_year_roster(Extracts(spark, source), as_of, rules).rows
    units = roster.groupBy("unit_code", "unit_name").agg(
        collect_sorted("roster_id", "destination").alias("lines"),
        F.count("*").alias("doctor_count"),
    )
    return units.select(
        "unit_code",
        "unit_name",
        F.col("lines.roster_id").alias("roster_ids"),
        F.col("lines.destination").alias("destinations"),
        "doctor_count",
    )


@dated
def roster_email_collisions(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    rules: RosterRules = RosterRules(),
) -> DataFrame:
    """Find email addresses shared by multiple doctors on the roster, ignoring case."""
    addresses = (
        prior_year_postings(Extracts(spark, source), as_of, rules)
        .groupBy(F.lower("email").alias("address"))
        .agg(
            F.count("*").alias("doctor_count"),
            F.size(F.collect_set("unit_code")).cast("bigint").alias("unit_count"),
            F.sort_array(F.collect_list("national_id")).alias("doctor_ids"),
        )
    )
    return addresses.where(F.col("doctor_count") > 1)


def unique_doctor_emails(
    spark: SparkSession, source: str, rules: RosterRules = RosterRules()
) -> DataFrame:
    """Generate a unique email address for each doctor in a known unit, numbering any collisions.

    Doctors who aren't on the roster are included, so addresses stay stable when the roster changes.
    """
    extracts = Extracts(spark, source)
    base_emails = join_codes(extracts["doctors"], extracts.codes("unit")).select(
        F.col("national_id").alias("doctor_id"),
        rules.email().alias("email"),
        F.lower(rules.mailbox()).alias("mailbox"),
    )
    mailbox = numbered_name(F.col("mailbox"), F.col("number"))
    return add_sequential_id(base_emails, "number", ["doctor_id"], ["mailbox"]).select(
        "doctor_id",
        "email",
        F.concat(mailbox, F.lit(f"@{rules.email_domain}")).alias("address"),
    )


@dated
def roster_year_changes(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    rules: RosterRules = RosterRules(),
) -> DataFrame:
    """List the doctors whose assignment differs from the previous year's roster."""
    extracts = Extracts(spark, source)
    period_filter = in_years("visited_on", as_of.year - 2, as_of.year - 1)
    is_last_year = in_prior_year("visited_on", as_of)
    counts = (
        get_visits_in_period(extracts.past_years("visits", as_of, 2), period_filter)
        .groupBy("national_id")
        .agg(
            F.count_if(~is_last_year).alias("old_visits"),
            F.count_if(is_last_year).alias("new_visits"),
        )
    )
    workloads = (
        extracts["doctors"]
        .join(counts, "national_id", "left")
        .fillna(0, counts.columns)
    )
    was_posted = F.col("was_posted")
    is_posted = F.col("is_posted")
    old_destination = F.when(was_posted, rules.destination(F.col("old_visits")))
    new_destination = F.when(is_posted, rules.destination(F.col("new_visits")))
    change_kind = (
        F.when(is_posted & ~was_posted, "added")
        .when(was_posted & ~is_posted, "removed")
        .when(~old_destination.eqNullSafe(new_destination), "moved")
    )
    return (
        join_codes(workloads, extracts.codes("unit"))
        .withColumn("was_posted", is_below_max_workload(workloads, "old_visits"))
        .withColumn("is_posted", is_below_max_workload(workloads, "new_visits"))
        .select(
            F.col("national_id").alias("doctor_id"),
            change_kind.alias("change_kind"),
            "old_visits",
            "new_visits",
            old_destination.alias("old_destination"),
            new_destination.alias("new_destination"),
        )
        .dropna(subset="change_kind")
    )


@dated
def roster_cover_doctors(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """For each assigned doctor, find the same-unit colleague with the largest patient overlap."""
    extracts = Extracts(spark, source)
    visits = (
        extracts.past_years("visits", as_of)
        .select(F.col("doctor_id").alias("member"), "patient_id")
        .dropna()
    )
    doctors = join_codes(extracts["doctors"], extracts.codes("unit"))
    doctor_units = doctors.select(F.col("national_id").alias("member"), "unit_code")
    # Key items by unit and patient, so overlap is only counted between doctors in the same unit.
    doctor_patients = materialize(
        lookup(
            visits.distinct(),
            doctor_units,
            ["member"],
            spread_by="patient_id",
            keys_from=visits,
        ).select("member", F.struct("unit_code", "patient_id").alias("item"))
    )
    return (
        prior_year_postings(extracts, as_of)
        .select(F.col("national_id").alias("member"))
        .join(doctor_patients.groupBy("member").count(), "member", "left")
        .join(find_best_partners(doctor_patients), "member", "left")
        .fillna({"count": 0, "shared": 0})
        .toDF("doctor_id", "patient_count", "cover_doctor_id", "shared_patients")
    )
