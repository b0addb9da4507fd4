"""The community-service roster: assignments for all doctors except last year's busiest."""

from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.dates import in_prior_year
from rulebatch.functions.text import (
    alphabetical_order,
    full_name,
    concat_as_text,
    chars_at,
    text_slice,
    zero_padded_id,
)
from rulebatch.operators.checks import max_widths, not_null
from rulebatch.operators.joins import join_codes
from rulebatch.operators.loads import LoadReport, validate_and_load
from rulebatch.operators.ordered import OrderedGroups
from rulebatch.operators.partitions import repartition_for_grouping
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import scratch_scope
from rulebatch.sources.tables import IdempotencyKey, Store, TableSpec

SERVICE_ROSTER = TableSpec(
    "service_roster",
    "roster_id bigint, unit_name string, id_label string, full_name string, email string, "
    "visit_count bigint, destination string",
)
# Maximum length, in characters, of each string column in the roster table.
COLUMN_WIDTHS = {
    "unit_name": 50,
    "id_label": 15,
    "full_name": 50,
    "email": 25,
    "destination": 50,
}

# Destinations that doctors can be assigned to.
EMERGENCY_CARE = "Servicio de Atención Primaria de Urgencia (SAPU)"
HOSPITALS = "Hospitales del área de la Salud Pública"
FAMILY_HEALTH = "Centros de Salud Familiar (CESFAM)"


@dataclass(frozen=True)
class RosterRules:
    """Rules for assigning doctors to destinations and generating their email addresses."""

    # (unit codes, destination for up to ``few_visits`` visits, destination for more visits)
    postings: tuple[tuple[tuple[int, ...], str, str], ...] = (
        ((100, 400), EMERGENCY_CARE, EMERGENCY_CARE),
        ((300, 500, 900), HOSPITALS, HOSPITALS),
        ((600,), FAMILY_HEALTH, FAMILY_HEALTH),
        ((200, 700, 800, 1000), EMERGENCY_CARE, HOSPITALS),
    )
    few_visits: int = 3
    email_domain: str = "medicocktk.cl"
    # Collation for sorting names, such as ``es_CI_AI``. None sorts by code point.
    collation: str | None = None

    def destination(self, visit_count: Column) -> Column:
        """Return the destination for the unit and visit count, or null for an unmapped unit."""
        has_few_visits = visit_count <= self.few_visits
        return F.coalesce(
            *(
                F.when(
                    F.col("unit_code").isin(*units),
                    F.when(has_few_visits, low_dest).otherwise(high_dest),
                )
                for units, low_dest, high_dest in self.postings
            )
        )

    def mailbox(self) -> Column:
        """Build the email local part from unit name, surname and national id, e.g. ``Emja321``."""
        return concat_as_text(
            text_slice("unit_name", 1, 2),
            chars_at("paternal_surname", -3, -2),
            text_slice(F.col("national_id").cast("string"), -3, 3),
        )

    def email(self) -> Column:
        """Build the full email address, which is not guaranteed to be unique across doctors."""
        return F.concat(self.mailbox(), F.lit(f"@{self.email_domain}"))


class Roster(NamedTuple):
    """The assigned doctors and the maximum visit count, at which a doctor is exempt."""

    rows: DataFrame
    max_visits: int


def get_visits_in_period(visits: DataFrame, period_filter: Column) -> DataFrame:
    """Return a period's distinct visits that have a ``doctor_id``, renamed to ``national_id``."""
    period_visits = repartition_for_grouping(
        visits.where(period_filter & F.isnotnull("doctor_id")), "visit_id"
    )
    return period_visits.dropDuplicates(["visit_id"]).withColumnRenamed(
        "doctor_id", "national_id"
    )


def compute_doctor_workloads(
    doctors: DataFrame, visits: DataFrame, as_of: date
) -> DataFrame:
    """Add last year's ``visit_count``, defaulting to 0. Visits are aggregated before the join."""
    visit_counts = (
        get_visits_in_period(visits, in_prior_year("visited_on", as_of))
        .groupBy("national_id")
        .agg(F.count("*").alias("visit_count"))
    )
    return doctors.join(visit_counts, "national_id", "left").fillna({"visit_count": 0})


def compute_prior_year_workloads(extracts: Extracts, as_of: date) -> DataFrame:
    """Run ``compute_doctor_workloads`` on the extracts."""
    return compute_doctor_workloads(
        extracts["doctors"], extracts.past_years("visits", as_of), as_of
    )


def max_workload(workload_col: str = "visit_count") -> Column:
    """Return an aggregate expression for the maximum workload, or 0 if there are no doctors."""
    return F.coalesce(F.max(workload_col), F.lit(0))


def is_below_max_workload(
    workloads: DataFrame, workload_col: str = "visit_count"
) -> Column:
    """Return whether a workload is below the maximum of all doctors, even in unknown units."""
    return F.col(workload_col) < workloads.agg(max_workload(workload_col)).scalar()


def with_roster_assignment(doctors: DataFrame, rules: RosterRules) -> DataFrame:
    """Add the roster columns except ``roster_id`` to doctors with a visit count and unit name."""
    return doctors.withColumns(
        {
            "id_label": zero_padded_id(),
            "full_name": full_name(),
            "email": rules.email(),
            "destination": rules.destination(F.col("visit_count")),
        }
    )


def prior_year_postings(
    extracts: Extracts, as_of: date, rules: RosterRules = RosterRules()
) -> DataFrame:
    """Return the roster without ``roster_id``, so reports can skip the cost of numbering rows."""
    workloads = compute_prior_year_workloads(extracts, as_of)
    return with_roster_assignment(
        join_codes(
            workloads.where(is_below_max_workload(workloads)), extracts.codes("unit")
        ),
        rules,
    )


def service_roster(
    doctors: DataFrame,
    units: DataFrame,
    visits: DataFrame,
    as_of: date,
    rules: RosterRules = RosterRules(),
) -> Roster:
    """Assign doctors below the maximum workload, with consecutive ids by unit name and surname."""
    known_units = units.withColumn("listed", F.lit(True))
    workloads = join_codes(
        compute_doctor_workloads(doctors, visits, as_of), known_units, "left"
    )
    sort_keys = (
        alphabetical_order(name, rules.collation)
        for name in ("unit_name", "paternal_surname")
    )
    # Sort before filtering, so the maximum can be read from the same materialized slices.
    sorted_doctors = OrderedGroups.of(workloads, [], [*sort_keys, "national_id"])
    (max_visits,) = sorted_doctors.rows().agg(max_workload()).first()
    eligible_doctors = sorted_doctors.where(
        F.col("listed") & (F.col("visit_count") < max_visits)
    )
    numbered_doctors = (
        eligible_doctors.running_sums(roster_id=F.lit(1)).rows().drop("listed")
    )
    return Roster(with_roster_assignment(numbered_doctors, rules), max_visits)


def build_prior_year_roster(
    extracts: Extracts, as_of: date, rules: RosterRules = RosterRules()
) -> Roster:
    """Run ``service_roster`` on the extracts."""
    units = extracts.codes("unit")
    visits = extracts.past_years("visits", as_of)
    return service_roster(extracts["doctors"], units, visits, as_of, rules)


def roster_constraints() -> dict[str, Column]:
    """Return predicates that flag not-null and maximum-length violations in the roster."""
    return not_null(["roster_id", "visit_count", *COLUMN_WIDTHS]) | max_widths(
        COLUMN_WIDTHS
    )


@scratch_scope()
def reload_roster(
    extracts: Extracts,
    store: Store,
    as_of: date,
    rules: RosterRules = RosterRules(),
    stamp: IdempotencyKey | None = None,
) -> LoadReport:
    """Overwrite ``service_roster`` if the roster is valid and non-empty. Reports ``max_visits``."""
    roster = build_prior_year_roster(extracts, as_of, rules)
    return validate_and_load(
        store[SERVICE_ROSTER],
        roster.rows,
        rules=roster_constraints(),
        unique=["roster_id"],
        measures={"max_visits": F.lit(roster.max_visits)},
        notes={"max_visits": roster.max_visits},
        stamp=stamp,
    )


@dated
def community_service_roster(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    email_domain: str | None = None,
    rules: RosterRules = RosterRules(),
    strict: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """Assign every doctor below last year's maximum visit count, and refresh ``service_roster``.

    Ids are ordered by unit name and surname, using ``collation`` if given. If validation fails, the
    existing table is left unchanged, but the new roster is still returned unless ``strict`` is set.
    """
    email_domain = email_domain or rules.email_domain
    collation = collation or rules.collation
    rules = replace(rules, email_domain=email_domain, collation=collation)
    return reload_roster(
        Extracts(spark, source), Store(spark, output), as_of, rules
    ).result(strict)
