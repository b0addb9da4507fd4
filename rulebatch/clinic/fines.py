"""Fines for late payments: days late, times the specialty's daily rate, less a senior discount."""

from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.dates import whole_years
from rulebatch.functions.money import FINE_TYPE, FINE_TOTAL_TYPE, sum_or_zero
from rulebatch.functions.text import alphabetical_order, full_name
from rulebatch.operators.joins import HotKeys, is_small, join_codes, lookup
from rulebatch.operators.loads import LoadReport, validate_and_load
from rulebatch.operators.partitions import (
    repartition_deduplicating_hot_keys,
    register_key_for_sampling,
    get_hot_keys,
    is_empty_after_filter,
    hint_merge_join_if_large,
    partitions_for,
    partitions_unless_bucketed,
)
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.tables import IdempotencyKey, Store, TableSpec

LATE_PAYMENTS = TableSpec(
    "late_payments",
    "national_id bigint, check_digit string, full_name string, visit_id bigint, due_on date, "
    "paid_on date, days_late int, specialty_name string, fine decimal(18,2)",
)


class AgeBand(NamedTuple):
    """Ages above the previous band, up to and including ``max_age``."""

    label: str
    max_age: int
    factor: Decimal


@dataclass(frozen=True)
class FineRules:
    """Daily rates and age discounts. An unmapped specialty or age results in a null fine."""

    # (specialty codes, fine in pesos per day late)
    daily_rates: tuple[tuple[tuple[int, ...], int], ...] = (
        ((100, 300), 1200),
        ((200,), 1300),
        ((400, 900), 1700),
        ((500, 600), 1900),
        ((700,), 1100),
        ((1100,), 2000),
        ((1400, 1800), 2300),
    )
    # Fraction of the fine that a patient pays, by age in completed years.
    age_bands: tuple[AgeBand, ...] = (
        AgeBand("under_65", 64, Decimal("1.00")),
        AgeBand("65-70", 70, Decimal("0.98")),
        AgeBand("71-75", 75, Decimal("0.95")),
        AgeBand("76-80", 80, Decimal("0.92")),
        AgeBand("81-85", 85, Decimal("0.90")),
        AgeBand("86-120", 120, Decimal("0.80")),
    )
    # Collation for sorting surnames, such as ``es_CI_AI``. None sorts by code point.
    collation: str | None = None

    def daily_rate(self, specialty_code: Column) -> Column:
        """Return the specialty's rate in pesos per day late."""
        rates = (
            F.when(specialty_code.isin(*codes), rate)
            for codes, rate in self.daily_rates
        )
        return F.coalesce(*rates)

    def age_factor(self, age: Column) -> Column:
        """Return the fraction of the fine that is payable at the given age."""
        return F.coalesce(
            *(F.when(age <= band.max_age, band.factor) for band in self.age_bands)
        )

    def age_band(self, age: Column) -> Column:
        """Return the age band label, or ``unknown`` if no band matches."""
        labels = (F.when(age <= band.max_age, band.label) for band in self.age_bands)
        return F.coalesce(*labels, F.lit("unknown"))


def is_paid_late() -> Column:
    """Return whether a bill was paid after its due date, or null if either date is missing."""
    return F.col("paid_on") > F.col("due_on")


def load_order(collation: str | None = None) -> list[Column]:
    """Return the sort keys used to write and number the fines."""
    return [
        F.asc("due_on"),
        alphabetical_order("paternal_surname", collation),
        F.asc("visit_id"),
    ]


def join_bills_to_visits(payments: DataFrame, visits: DataFrame) -> DataFrame:
    """Join bills to their visits, deduplicating on ``visit_id``.

    A small set of bills, such as a micro-batch, is broadcast to avoid shuffling the visits.
    Otherwise deduplication and the join share one shuffle per side. Large, unbucketed tables use a
    shuffle hash join: each task hashes a bounded number of bills and streams the visits unsorted.
    """
    join_keys = ["visit_id"]
    bills = payments.drop("recorded_at").dropDuplicates(join_keys)
    if is_small(bills):
        return F.broadcast(bills).join(visits, join_keys).dropDuplicates(join_keys)
    register_key_for_sampling("visit_id", payments, visits)
    if is_empty_after_filter(payments):
        # limit(0) tells the optimizer there are no bills, so it skips shuffling the joined tables.
        return bills.limit(0).join(visits, join_keys)
    if num_partitions := partitions_unless_bucketed("visit_id", payments, visits):
        partitioned_payments = repartition_deduplicating_hot_keys(
            payments, join_keys, num_partitions
        )
        bills = partitioned_payments.drop("recorded_at").dropDuplicates(join_keys)
        visits = repartition_deduplicating_hot_keys(visits, join_keys, num_partitions)
        return (
            bills.hint("shuffle_hash").join(visits, join_keys).dropDuplicates(join_keys)
        )
    return bills.join(visits.dropDuplicates(join_keys), join_keys)


def patient_bills(
    payments: DataFrame,
    visits: DataFrame,
    patients: DataFrame,
    specialties: DataFrame,
    hot_patients: HotKeys | None = None,
) -> DataFrame:
    """Return the bills eligible for a fine: those with a matching visit, patient and specialty.

    Unless the patients are broadcast, each task sorts a bounded number of patients and bills.
    """
    visits = visits.withColumnRenamed("patient_id", "national_id")
    if should_detect_skew := not (hot_patients or is_small(patients)):
        register_key_for_sampling("national_id", visits)
    bills = join_codes(join_bills_to_visits(payments, visits), specialties)
    num_partitions = partitions_for(payments, patients)
    if should_detect_skew:
        # Avoid scanning the visits for hot keys when there are no bills.
        hot_key_source = bills if is_empty_after_filter(payments) else visits
        hot_patients = get_hot_keys(hot_key_source, ["national_id"], num_partitions)
    return lookup(
        bills,
        hint_merge_join_if_large(patients),
        ["national_id"],
        spread_by="visit_id",
        keys_from=hot_patients or visits,
        partitions=num_partitions,
    )


def get_patient_bills_for_payments(
    extracts: Extracts, payments: DataFrame
) -> DataFrame:
    """Run ``patient_bills`` on the given payments, reading the other tables from the extracts."""
    specialties = extracts.codes("specialty")
    return patient_bills(
        payments, extracts["visits"], extracts["patients"], specialties
    )


def with_fine(
    bills: DataFrame,
    late_until: Column | date,
    age_as_of: Column | date,
    rules: FineRules,
) -> DataFrame:
    """Add ``days_late``, ``age``, ``daily_rate``, ``age_factor`` and ``fine`` to patient bills."""
    rated_bills = bills.withColumns(
        {
            "days_late": F.datediff(F.lit(late_until), "due_on"),
            "age": whole_years("born_on", age_as_of),
            "daily_rate": rules.daily_rate(F.col("specialty_code")),
        }
    )
    fine_inputs = rated_bills.withColumn("age_factor", rules.age_factor(F.col("age")))
    return fine_inputs.withColumn(
        "fine", (full_fine() * F.col("age_factor")).cast(FINE_TYPE)
    )


def full_fine() -> Column:
    """Return the fine before the senior discount."""
    return F.col("days_late").cast("bigint") * F.col("daily_rate")


def get_prior_year_late_payments(extracts: Extracts, as_of: date) -> DataFrame:
    """Return last year's raw late payments. Useful for estimating the fine count without a join."""
    return extracts.past_years("payments", as_of).where(is_paid_late())


def prior_year_fines(
    extracts: Extracts, as_of: date, rules: FineRules = FineRules()
) -> DataFrame:
    """Return bills paid late last year with patient details and fines, using ages at ``as_of``."""
    late_payments = get_prior_year_late_payments(extracts, as_of)
    return with_fine(
        get_patient_bills_for_payments(extracts, late_payments),
        F.col("paid_on"),
        as_of,
        rules,
    )


def reload_fines(
    extracts: Extracts,
    store: Store,
    as_of: date,
    rules: FineRules = FineRules(),
    stamp: IdempotencyKey | None = None,
) -> LoadReport:
    """Overwrite ``late_payments`` if there are fines, and report their null count and total."""
    fines = prior_year_fines(extracts, as_of, rules).withColumn(
        "full_name", full_name()
    )
    measures = {
        "null_fines": F.count_if(F.isnull("fine")),
        "total_fines": sum_or_zero("fine", FINE_TOTAL_TYPE),
    }
    sorted_fines = fines.orderBy(*load_order(rules.collation))
    return validate_and_load(
        store[LATE_PAYMENTS], sorted_fines, measures=measures, stamp=stamp
    )


@dated
def late_payment_fines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    rules: FineRules = FineRules(),
    strict: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """Compute fines for last year's late payments and refresh ``late_payments``.

    Rows are sorted by due date and surname, using ``collation`` for surnames if given. A run with
    no fines leaves the existing table unchanged, and fails if ``strict`` is set.
    """
    rules = replace(rules, collation=collation or rules.collation)
    return reload_fines(
        Extracts(spark, source), Store(spark, output), as_of, rules
    ).result(strict)
