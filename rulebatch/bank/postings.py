"""Process the postings feed. A posting overwrites, never increments, an installment's payment."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.schedule import (
    INSTALLMENT_COLUMNS,
    INSTALLMENT_KEY,
    SCHEDULE,
    read_current_schedule,
    open_schedule,
)
from rulebatch.functions.dates import year_start
from rulebatch.operators.joins import lookup, semi_join, prefilter_by_keys
from rulebatch.operators.keyed import latest_per_key
from rulebatch.operators.ordered import OrderedGroups
from rulebatch.process_date import dated
from rulebatch.session import run_concurrently
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.schemas import SCHEMAS
from rulebatch.sources.scratch import scratch_scope
from rulebatch.sources.tables import Load, IdempotencyKey, Store, TableSpec

log = logging.getLogger(__name__)

# Postings are applied in this order, regardless of arrival order.
POSTING_ORDER = ("posted_at", "posting_id")

UNMATCHED_POSTINGS = TableSpec(
    "unmatched_postings", SCHEMAS["installment_postings"], keys=("posting_id",)
)
POSTING_LOG = TableSpec("posting_log", SCHEMAS["installment_postings"])
PAYMENT_HISTORY = TableSpec(
    "payment_history",
    "loan_id bigint, installment_no int, version_no int, posting_id bigint, paid_on date, "
    "paid_amount decimal(18,3), valid_from timestamp_ntz, valid_to timestamp_ntz",
    keys=(*INSTALLMENT_KEY, "version_no"),
)


def get_latest_postings(postings: DataFrame) -> DataFrame:
    """Return each installment's key and its latest posting as a ``posting`` struct."""
    latest = latest_per_key(
        postings.dropna(subset=INSTALLMENT_KEY), INSTALLMENT_KEY, POSTING_ORDER
    )
    return latest.select(
        *INSTALLMENT_KEY,
        F.struct(*POSTING_ORDER, "paid_on", "paid_amount").alias("posting"),
    )


def stage_postings(
    store: Store, schedule: DataFrame, postings: DataFrame
) -> dict[str, Load]:
    """Stage installments with a newer posting as ``posted`` and orphan postings as ``unmatched``.

    Both loads come from a single join with the schedule.
    """
    stored = F.struct(
        "due_on", "amount", "added_by", F.struct(*POSTING_ORDER).alias("order")
    )
    candidates = prefilter_by_keys(schedule, postings, INSTALLMENT_KEY).select(
        *INSTALLMENT_KEY, stored.alias("stored")
    )
    joined = lookup(
        postings, candidates, INSTALLMENT_KEY, "left", spread_by="posting_id"
    )
    is_unmatched = F.isnull("stored")
    is_newer = F.isnull("stored.order.posting_id") | (
        F.struct(*POSTING_ORDER) > F.col("stored.order")
    )
    # Deduplicate to the latest posting per installment. unmatched_id keeps each unmatched posting.
    new_postings = joined.where(is_newer).select(
        *postings.columns,
        *("stored.due_on", "stored.amount", "stored.added_by"),
        F.when(is_unmatched, F.col("posting_id")).alias("unmatched_id"),
    )
    return store.stage_routed(
        latest_per_key(new_postings, [*INSTALLMENT_KEY, "unmatched_id"], POSTING_ORDER),
        F.when(F.isnull("unmatched_id"), "posted").otherwise("unmatched"),
        {"posted": SCHEDULE, "unmatched": UNMATCHED_POSTINGS},
    )


def exclude_quarantined(store: Store, postings: DataFrame) -> DataFrame:
    """Filter out quarantined postings, which only ``admit_new_loans`` retries.

    Otherwise a redelivered posting could pay an installment that a deferral has since added.
    """
    quarantine = store[UNMATCHED_POSTINGS]
    if not quarantine.exists():
        return postings
    quarantined = prefilter_by_keys(quarantine.read(), postings, ["posting_id"])
    return postings.dropDuplicates(["posting_id"]).join(
        quarantined, "posting_id", "left_anti"
    )


def apply_postings(
    store: Store, postings: DataFrame, stamp: IdempotencyKey | None = None
) -> None:
    """Update the stored schedule and quarantine the postings that match no installment.

    Idempotent and order-independent: replayed or reordered postings give the same rows in both.
    """
    schedule = store[SCHEDULE]
    if not schedule.has(stamp):
        loads = stage_postings(
            store, schedule.read(), exclude_quarantined(store, postings)
        )
        publish_postings(store, loads, stamp)


def publish_postings(
    store: Store, loads: dict[str, Load], stamp: IdempotencyKey | None = None
) -> None:
    """Publish the staged loads. The schedule commits last, so its idempotency key covers both."""
    schedule = store[SCHEDULE]
    quarantine = store[UNMATCHED_POSTINGS]
    if not quarantine.has(stamp):
        quarantine.add(loads["unmatched"], stamp)
    schedule.add(loads["posted"], stamp)
    log.info(
        "postings: %s", {route: load.measures["rows"] for route, load in loads.items()}
    )


def installment_payment_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the feed's payments, including corrections and reversals, into the stored schedule."""
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    current_schedule = read_current_schedule(extracts, store)
    postings = extracts["installment_postings"]
    schedule, loads = run_concurrently(
        spark,
        lambda: open_schedule(extracts, store),
        lambda: stage_postings(
            store, current_schedule, exclude_quarantined(store, postings)
        ),
    )
    publish_postings(store, loads)
    return schedule.read().select(*INSTALLMENT_COLUMNS, "posting_id")


def admit_new_loans(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert new loans into the stored schedule and retry the quarantined postings.

    Existing loans are not reloaded, so no deferral or posting is overwritten.
    """
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    schedule = open_schedule(extracts, store)
    quarantine = store[UNMATCHED_POSTINGS]
    installments = extracts["installments"]
    existing_ids = schedule.read().select("loan_id").distinct()
    schedule.add(
        lookup(
            installments,
            existing_ids,
            ["loan_id"],
            "left_anti",
            spread_by="installment_no",
        )
    )
    loads = stage_postings(store, schedule.read(), quarantine.read())
    schedule.add(loads["posted"])
    quarantine.replace(loads["unmatched"])
    return schedule.read().select(*INSTALLMENT_COLUMNS, "posting_id")


def build_payment_versions(postings: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per change to an installment's payment, from distinct postings."""
    payment = F.struct("paid_on", "paid_amount")
    versions = (
        OrderedGroups.of(postings, INSTALLMENT_KEY, POSTING_ORDER)
        .previous(payment_before=payment)
        .where(~payment.eqNullSafe(F.col("payment_before")))
        .pinned()
        .running_sums(version_no=F.lit(1))
        .following(valid_to=F.col("posted_at"))
    )
    return (
        versions.rows()
        .drop("payment_before")
        .withColumnRenamed("posted_at", "valid_from")
    )


def installment_payment_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the feed into ``payment_history``, an SCD Type 2 table for point-in-time queries.

    A late-arriving posting can turn a no-op posting into a version, so every posting is kept in
    ``posting_log``. Incremental loads rebuild only the affected installments from that log.
    """
    store = Store(spark, output)
    history = store[PAYMENT_HISTORY]
    posting_log = store[POSTING_LOG]
    postings = Extracts(spark, source)["installment_postings"].dropna(
        subset=INSTALLMENT_KEY
    )
    deduplicated = postings.dropDuplicates(["posting_id"])
    logged = prefilter_by_keys(posting_log.read(), postings, ["posting_id"])
    posting_log.add(deduplicated.join(logged, "posting_id", "left_anti"))
    affected = posting_log.read()
    if history.exists():
        affected = semi_join(
            affected, postings, INSTALLMENT_KEY, spread_by="posting_id"
        )
    # A new posting never reduces an installment's version count, so the upsert needs no deletes.
    with scratch_scope():
        history.add(build_payment_versions(affected))
    return history.read()


def valid_at(timestamp: Column) -> Column:
    """Return a predicate for the ``payment_history`` versions valid at ``timestamp``."""
    return (F.col("valid_from") <= timestamp) & (
        F.isnull("valid_to") | (F.col("valid_to") > timestamp)
    )


@dated
def posting_reconciliation(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """List all discrepancies between the schedule and the feed, which covers last year onward."""
    extracts = Extracts(spark, source)
    booked = extracts["installments"].select(
        *INSTALLMENT_KEY, F.struct("paid_on", "paid_amount").alias("booked")
    )
    booked_on = F.col("booked.paid_on")
    posted_on = F.col("posting.paid_on")
    finding = (
        F.when(F.isnull("booked"), "no_installment")
        .when(
            F.isnull("posting"),
            F.when(booked_on >= year_start(as_of, -1), "no_posting"),
        )
        .when(booked_on.isNull() & posted_on.isNotNull(), "not_booked")
        .when(F.col("booked") != F.struct(posted_on, "posting.paid_amount"), "differs")
    )
    joined = booked.join(
        get_latest_postings(extracts["installment_postings"]),
        [*INSTALLMENT_KEY],
        "full",
    )
    return joined.where(finding.isNotNull()).select(
        *INSTALLMENT_KEY,
        finding.alias("finding"),
        booked_on.alias("booked_on"),
        F.col("booked.paid_amount").alias("booked_amount"),
        "posting.posting_id",
        posted_on.alias("posted_on"),
        F.col("posting.paid_amount").alias("posted_amount"),
    )
