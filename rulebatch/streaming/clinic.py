"""Clinic streaming jobs. Each returns its output table after the query terminates."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.clinic.fines import FineRules, is_paid_late, patient_bills, with_fine
from rulebatch.clinic.visits import recorded_late
from rulebatch.operators.joins import HotKeys, is_small, prefilter_by_keys
from rulebatch.operators.keyed import union_all
from rulebatch.operators.partitions import repartition_for_grouping
from rulebatch.process_date import dated
from rulebatch.sources.extracts import CATALOG_PREFIX, Extracts
from rulebatch.sources.scratch import materialize, materialize_with_measure
from rulebatch.sources.tables import TableMetadata, IdempotencyKey, Store, TableSpec
from rulebatch.streaming.runner import Pace, append_idempotent, run_stream, will_replay
from rulebatch.streaming.state import (
    accumulate_totals,
    deduplicate_across_batches,
    seen_keys_spec,
    filter_unseen,
)

log = logging.getLogger(__name__)

RUNNING_FINES = TableSpec(
    "running_fines",
    "visit_id bigint, national_id bigint, paid_on date, days_late int, fine decimal(18,2)",
    sort_by=("visit_id",),
)
UNIT_DAYS = TableSpec(
    "unit_daily_visits",
    "unit_code int, visited_on date, visit_count bigint, active_doctors bigint, "
    "recorded_late bigint",
    keys=("visited_on", "unit_code"),
)
SEEN_VISITS = seen_keys_spec("visits", visit_id="bigint")
SEEN_WORKDAYS = seen_keys_spec("workdays", visited_on="date", doctor_id="bigint")
VISIT_MATCH_RESULTS = TableSpec(
    "visit_payment_verdicts",
    "visit_id bigint, patient_id bigint, status string, paid_on date, matched boolean",
    keys=("visit_id",),
    precedence="matched",
    sort_by=("visit_id",),
)
LATE_ARRIVALS = TableSpec(
    "unmatched_late_arrivals",
    "feed string, visit_id bigint, recorded_at timestamp_ntz, due_on date, paid_on date, "
    "reason string",
    keys=("feed", "visit_id"),
)
_FEEDS = ("visits", "payments")
_MATCH_STREAM_NAME = "visit_payment_match"


@dated
def stream_late_payment_fines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    pace: Pace = Pace(),
    rules: FineRules = FineRules(),
) -> DataFrame:
    """Compute fines for incoming late payments and append each exactly once to ``running_fines``.

    The table also serves as deduplication state: a payment is new if its visit has no fine yet.
    """
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    table = store[RUNNING_FINES]
    patient_ids = extracts["visits"].select(F.col("patient_id").alias("national_id"))
    hot_patient_keys = HotKeys.of(patient_ids, ["national_id"])

    def append_fines(payments: DataFrame, stamp: IdempotencyKey) -> None:
        if (
            new_payments := filter_unseen(spark, payments, table.read(), ["visit_id"])
        ) is None:
            return
        visits = extracts["visits"]
        patients = extracts["patients"]
        if is_small(new_payments) and not is_small(visits):
            visits = materialize(prefilter_by_keys(visits, new_payments, ["visit_id"]))
            patient_keys = visits.withColumnRenamed("patient_id", "national_id")
            patients = prefilter_by_keys(patients, patient_keys, ["national_id"])
        bills = patient_bills(
            new_payments,
            visits,
            patients,
            extracts.codes("specialty"),
            hot_patient_keys,
        )
        append_idempotent(
            table, with_fine(bills, F.col("paid_on"), as_of, rules), stamp
        )

    late_payments = (
        extracts.stream("payments", pace.files_per_batch)
        .where(is_paid_late())
        .drop("recorded_at")
    )
    run_stream("late_payment_fines", late_payments, store, append_fines, pace)
    return table.read()


def stream_unit_daily_visits(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert visit counts per unit and day into ``unit_daily_visits``, with no late-data cutoff.

    Distinct counts are not additive across batches, so each (doctor, day) pair is counted only in
    the first batch that contains it.
    """
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    table = store[UNIT_DAYS]

    def upsert_daily_counts(batch_df: DataFrame, stamp: IdempotencyKey) -> None:
        if (
            visits := deduplicate_across_batches(batch_df, store[SEEN_VISITS], stamp)
        ) is None:
            return
        workdays = visits.select("visited_on", "doctor_id").dropna()
        new_workdays = deduplicate_across_batches(workdays, store[SEEN_WORKDAYS], stamp)
        facts = visits if new_workdays is None else union_all([visits, new_workdays])
        per_doctor = facts.groupBy("doctor_id", "visited_on").agg(
            F.count("visit_id").alias("visit_count"),
            F.count_if(F.isnull("visit_id")).alias("active_doctors"),
            F.count_if("late").alias("recorded_late"),
        )
        units = extracts["doctors"].select(
            F.col("national_id").alias("doctor_id"), "unit_code"
        )
        per_unit = (
            per_doctor.join(
                prefilter_by_keys(units, visits, ["doctor_id"]), "doctor_id", "left"
            )
            .groupBy(*UNIT_DAYS.keys)
            .agg(*(F.sum(name).alias(name) for name in per_doctor.columns[2:]))
        )
        append_idempotent(table, accumulate_totals(table, per_unit), stamp)

    visits = extracts.stream("visits", pace.files_per_batch).dropna(subset="visited_on")
    visits = visits.select(
        "visit_id", "doctor_id", "visited_on", recorded_late().alias("late")
    )
    run_stream("unit_daily_visits", visits, store, upsert_daily_counts, pace)
    return table.read()


def stream_visit_payment_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: Pace = Pace(),
    match_days: int = 60,
    disorder_days: int = 1,
) -> DataFrame:
    """Match visits to payments recorded within ``match_days``, writing ``visit_payment_verdicts``.

    A visit is written as ``no_payment`` on arrival and updated when it matches. Recent visits thus
    have a status immediately, whereas an outer join would withhold them until the watermark passes.

    Matching uses sliding windows that overlap by more than ``match_days``, which need far less
    state than a stream-stream join. Only the start and end of a long backlog enter these windows.
    The remaining rows cannot match across batches, so they are matched by grouping their own batch
    by visit.

    Both streams must arrive in ``recorded_at`` order, within a watermark delay of
    ``disorder_days``. A window's state is evicted once both streams have passed its end. Rows that
    arrive later may have missed their match and are quarantined in ``unmatched_late_arrivals`` for
    review, unless the visit is already matched or the row duplicates an earlier visit.
    """
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    table = store[VISIT_MATCH_RESULTS]
    overlap_days = match_days + 1
    watermark_delay = timedelta(days=disorder_days)
    in_match_range = F.abs(F.col("payment_at") - F.col("visit_at")) <= timedelta(
        days=match_days
    )
    # A replayed batch excludes files that arrived later, so it must reuse its saved stateless range.
    if not will_replay(_MATCH_STREAM_NAME, store):
        reads_all_files = not (
            pace.files_per_batch or source.startswith(CATALOG_PREFIX)
        )
        stateless_range = (
            _stateless_time_range(
                extracts, store, timedelta(overlap_days), watermark_delay
            )
            if reads_all_files
            else None
        )
        if stateless_range != table.notes().get("inner_span"):
            table.note({"inner_span": stateless_range})
    stateless_range = table.notes().get("inner_span")

    def in_stateless_range(time_col: str) -> Column:
        start, end = (
            _event_time_origin() + timedelta(seconds=seconds)
            for seconds in stateless_range or (0, 0)
        )
        return (F.col(time_col) >= start) & (F.col(time_col) < end)

    def to_watermarked_events(df: DataFrame, time_col: str) -> DataFrame:
        df = df.where(~in_stateless_range("recorded_at"))
        events = df.withColumn("instant", _to_event_time(F.col("recorded_at")))
        events = events.withColumnRenamed("recorded_at", time_col)
        return events.withWatermark("instant", f"{disorder_days} days")

    def upsert_match_results(batch_df: DataFrame, stamp: IdempotencyKey) -> None:
        # Spark only commits state when the batch is consumed, so materialize it even on replay.
        updates, batch_progress = materialize_with_measure(
            batch_df, F.struct(*_feed_progress_aggs()), spark
        )
        if table.has(stamp):
            return
        matches_in_batch = in_match_range & (
            in_stateless_range("visit_at") | in_stateless_range("payment_at")
        )
        staged_results = table.stage(_build_match_results(updates, matches_in_batch))
        _quarantine_late(
            store,
            updates,
            staged_results.stored,
            batch_progress.asDict(),
            watermark_delay,
            stamp,
        )
        table.add(staged_results, stamp)

    visits, paid_bills = _prepare_join_inputs(
        *(extracts.stream(feed, pace.files_per_batch) for feed in _FEEDS)
    )
    events = union_all(
        [
            to_watermarked_events(visits, "visit_at"),
            to_watermarked_events(paid_bills, "payment_at"),
        ]
    )
    window = F.window("instant", f"{2 * overlap_days} days", f"{overlap_days} days")
    matches = (
        events.groupBy("visit_id", window)
        .agg(
            *(
                F.max(name).alias(name)
                for name in events.drop("visit_id", "instant").columns
            )
        )
        .where(in_match_range)
        .select("visit_id", "patient_id", "due_on", "paid_on")
    )
    updates = union_all([matches, _union_feeds(visits, paid_bills)])
    run_stream(_MATCH_STREAM_NAME, updates, store, upsert_match_results, pace, "update")
    return table.read().drop("matched")


def _prepare_join_inputs(
    visits: DataFrame, payments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    paid_bills = payments.dropna(subset="paid_on").select(
        "visit_id", "recorded_at", "due_on", "paid_on"
    )
    return visits.select("visit_id", "recorded_at", "patient_id"), paid_bills


def _union_feeds(*feeds: DataFrame) -> DataFrame:
    return union_all(
        df.withColumn("feed", F.lit(feed)) for df, feed in zip(feeds, _FEEDS)
    )


def _max_recorded_at(feed: str) -> Column:
    return F.max(F.when(F.col("feed") == feed, F.col("recorded_at")))


def _feed_progress_aggs() -> list[Column]:
    """Return aggregate expressions for each feed's maximum event time, in seconds."""
    return [
        F.unix_seconds(_to_event_time(_max_recorded_at(feed))).alias(feed)
        for feed in _FEEDS
    ]


def _stateless_time_range(
    extracts: Extracts, store: Store, overlap: timedelta, watermark_delay: timedelta
) -> list[int] | None:
    """Return the event-time range, in seconds, that needs no streaming state, if there is one.

    Assumes the next batch reads all pending files. The range starts beyond the match range of all
    earlier batches and ends at the start of the first window still open after the next batch.
    """
    if not {*_FEEDS} <= {*extracts.delivered()}:
        return None
    max_event_times = (
        _union_feeds(*_prepare_join_inputs(*(extracts[f] for f in _FEEDS)))
        .agg(*_feed_progress_aggs())
        .first()
    )
    if None in tuple(max_event_times):
        return None
    slide_seconds = int(overlap.total_seconds())
    watermark = min(max_event_times) - int(watermark_delay.total_seconds())
    start = max(store[LATE_ARRIVALS].notes().values(), default=0) + slide_seconds
    end = (watermark // slide_seconds - 1) * slide_seconds
    return [start, end] if start < end else None


def _build_match_results(updates: DataFrame, matches_in_batch: Column) -> DataFrame:
    """Return one row per visit received or matched in a batch. Window matches have a null ``feed``."""
    feed, matched = F.col("feed"), F.col("matched")
    status = (
        F.when(~matched, "no_payment").when(is_paid_late(), "late").otherwise("on_time")
    )
    return (
        repartition_for_grouping(updates, "visit_id")
        .groupBy("visit_id")
        .agg(
            *(F.max(name).alias(name) for name in ("patient_id", "due_on", "paid_on")),
            _max_recorded_at("visits").alias("visit_at"),
            _max_recorded_at("payments").alias("payment_at"),
            F.bool_or(feed.isNull()).alias("matched"),
            F.bool_and(feed.eqNullSafe("payments")).alias("lacks_visit"),
        )
        .where(~F.col("lacks_visit"))
        .withColumn("matched", matched | matches_in_batch.eqNullSafe(True))
        .withColumns({"status": status, "paid_on": F.when(matched, F.col("paid_on"))})
    )


def _quarantine_late(
    store: Store,
    updates: DataFrame,
    match_results: DataFrame,
    batch_progress: TableMetadata,
    watermark_delay: timedelta,
    stamp: IdempotencyKey,
) -> None:
    """Quarantine unmatched late rows and record each feed's maximum event time in table metadata.

    Must run before the batch's match results are committed, so that a visit with an existing
    result can be treated as a duplicate.
    """
    table = store[LATE_ARRIVALS]
    if table.has(stamp):
        return
    prior_progress = table.notes()
    updated_progress = {
        feed: max(prior_progress.get(feed, 0), batch_progress[feed] or 0)
        for feed in _FEEDS
    }
    if not (prior_progress and any(batch_progress.values())):
        table.publish({}, stamp=stamp, notes=updated_progress)
        return
    max_event_time = F.coalesce(
        *(F.when(F.col("feed") == feed, prior_progress[feed]) for feed in _FEEDS)
    )
    lag = max_event_time - F.unix_seconds(_to_event_time(F.col("recorded_at")))
    late_rows = updates.where(lag > watermark_delay.total_seconds()).dropDuplicates(
        [*LATE_ARRIVALS.keys]
    )
    prior_results = prefilter_by_keys(
        store[VISIT_MATCH_RESULTS].read(), late_rows, ["visit_id"]
    )
    unmatched = (
        late_rows.join(
            match_results.where("matched").select("visit_id"), "visit_id", "left_anti"
        )
        .join(prior_results.select("visit_id", "matched"), "visit_id", "left")
        .where(
            F.isnull("matched") | (~F.col("matched") & (F.col("feed") == "payments"))
        )
    )
    load = table.add(
        unmatched.withColumn("reason", F.lit("out_of_order")), stamp, updated_progress
    )
    if load.measures["rows"]:
        log.warning(
            "%s rows were too far out of order to be matched", load.measures["rows"]
        )


def _to_event_time(local_timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a watermark-compatible timestamp, unaffected by DST.

    Time is measured from year 1 because a new stream treats all events before 1970 as late.
    """
    return F.timestamp_seconds((local_timestamp - _event_time_origin()).cast("bigint"))


def _event_time_origin() -> Column:
    return F.lit("0001-01-01").cast("timestamp_ntz")
