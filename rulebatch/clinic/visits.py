"""Visit validation, sessionization into care episodes, and doctor handoff analysis."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.clinic.fines import is_paid_late
from rulebatch.operators.graph import page_rank
from rulebatch.operators.joins import HotKeys, lookup, shuffle_partitions
from rulebatch.operators.keyed import union_all
from rulebatch.operators.ordered import OrderedGroups
from rulebatch.operators.partitions import (
    repartition_by_keys,
    register_key_for_sampling,
    get_hot_keys,
    repartition_for_grouping,
    partitions_for,
)
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.schemas import SCHEMAS
from rulebatch.sources.scratch import materialize
from rulebatch.sources.tables import Store, TableSpec

_VALIDATED_SCHEMA = (
    f"{SCHEMAS['visits']}, status string, repeats bigint, visit_year int"
)
VISIT_TABLES = {
    "clean": TableSpec("clean_visits", _VALIDATED_SCHEMA, partition_by=("visit_year",)),
    "quarantine": TableSpec(
        "quarantined_visits", _VALIDATED_SCHEMA, partition_by=("visit_year",)
    ),
}
_EPISODE_KEY = ("patient_id", "started_on")


def recorded_late() -> Column:
    """Return whether a visit was recorded after its visit date."""
    return F.col("recorded_at").cast("date") > F.col("visited_on")


def get_validated_visits(extracts: Extracts) -> DataFrame:
    """Deduplicate visits and add ``status``, ``repeats`` (duplicate count) and ``visit_year``."""
    raw_visits = extracts["visits"]
    grouped_visits = repartition_for_grouping(raw_visits, "visit_id").groupBy(
        *raw_visits.columns
    )
    visits = grouped_visits.agg((F.count("*") - 1).alias("repeats"))
    status = F.when(F.isnull("visited_on"), "no_date")
    for foreign_key, valid_keys, reject_reason in (
        ("patient_id", extracts["patients"].select("national_id"), "unknown_patient"),
        ("doctor_id", extracts["doctors"].select("national_id"), "unknown_doctor"),
        (
            "specialty_code",
            extracts.codes("specialty").drop("specialty_name"),
            "unknown_specialty",
        ),
    ):
        lookup_df = valid_keys.toDF(foreign_key).withColumn(
            f"{foreign_key}_found", F.lit(True)
        )
        visits = lookup(
            visits,
            lookup_df,
            [foreign_key],
            "left",
            spread_by="visit_id",
            keys_from=raw_visits,
        )
        status = status.when(F.isnull(f"{foreign_key}_found"), reject_reason)
    return visits.select(
        *raw_visits.columns,
        status.otherwise("accepted").alias("status"),
        "repeats",
        F.year("visited_on").alias("visit_year"),
    )


def visits_validated_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split the raw visits into ``clean_visits`` and ``quarantined_visits``, partitioned by year.

    Each run overwrites both tables. Returns reconciliation counts, read from the written data, that
    account for every input row.
    """
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    extracts.verify("visits")
    route = F.when(F.col("status") == "accepted", "clean").otherwise("quarantine")
    staged_loads = store.stage_routed(
        get_validated_visits(extracts), route, VISIT_TABLES
    )
    for name, load in staged_loads.items():
        store[VISIT_TABLES[name]].replace(load)
    stored_visits = union_all(load.stored for load in staged_loads.values())
    return stored_visits.groupBy("visit_year", "status").agg(
        F.count("*").alias("visit_count"),
        F.sum("repeats").alias("repeats_dropped"),
        F.count_if(recorded_late()).alias("recorded_late"),
    )


def care_episodes(
    spark: SparkSession, source: str, max_gap_days: int = 30
) -> DataFrame:
    """Sessionize each patient's visits into episodes of care, and count the late bills in each.

    Visits are shuffled twice: by id, to deduplicate and join to bills, and then by patient. Hot
    patient keys would skew the second shuffle, so they are processed separately across many tasks.
    """
    extracts = Extracts(spark, source)
    visits = extracts["visits"].dropna(subset=["patient_id", "visited_on"])
    late_bills = (
        extracts["payments"].where(is_paid_late()).select("visit_id").distinct()
    )
    register_key_for_sampling("patient_id", visits)
    if num_partitions := partitions_for(visits):
        # Each task buffers its rows in two sorts at once, so halve the partition size.
        num_partitions *= 2
    hot_keys = get_hot_keys(visits, ["patient_id"], num_partitions)
    flagged_visits = _with_late_flag(
        visits.where(~hot_keys.is_hot).dropDuplicates(["visit_id"]), late_bills
    )
    episodes = _sessionize_by_sorting(
        repartition_by_keys(flagged_visits, ["patient_id"], num_partitions),
        max_gap_days,
    )
    return episodes.unionByName(
        _sessionize_hot_keys(visits, late_bills, hot_keys, max_gap_days)
    )


def count_handoffs(visits: DataFrame, doctors: DataFrame) -> DataFrame:
    """Count handoffs from doctor ``source`` to ``target`` in each patient's consecutive visits."""
    non_null_visits = visits.select(
        "visit_id", "patient_id", "visited_on", "doctor_id"
    ).dropna()
    doctor_ids = doctors.select(F.col("national_id").alias("doctor_id"))
    valid_visits = lookup(
        non_null_visits.distinct(),
        doctor_ids,
        ["doctor_id"],
        "left_semi",
        spread_by="visit_id",
        keys_from=non_null_visits,
    )
    return (
        OrderedGroups.of(valid_visits, ["patient_id"], ["visited_on", "visit_id"])
        .previous(source=F.col("doctor_id"))
        .rows()
        .where(F.col("source") != F.col("doctor_id"))
        .groupBy("source", F.col("doctor_id").alias("target"))
        .count()
    )


def doctor_handoff_rank(
    spark: SparkSession, source: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank doctors by PageRank centrality in the patient handoff graph."""
    extracts = Extracts(spark, source)
    handoffs = materialize(count_handoffs(extracts["visits"], extracts["doctors"]))
    doctors = extracts["doctors"].select(F.col("national_id").alias("id"))
    for endpoint, total_col in (("target", "handoffs_in"), ("source", "handoffs_out")):
        totals = handoffs.groupBy(F.col(endpoint).alias("id")).agg(
            F.sum("count").alias(total_col)
        )
        doctors = doctors.join(totals, "id", "left")
    doctors = materialize(doctors.fillna(0))
    source_doctors = doctors.withColumnRenamed("id", "source")
    handoffs_with_totals = lookup(
        handoffs, source_doctors, ["source"], spread_by="target"
    )
    edge_weight = F.col("count") / F.col("handoffs_out")
    edges = materialize(
        handoffs_with_totals.select("source", "target", edge_weight.alias("share"))
    )
    return page_rank(doctors, edges, iterations, damping).withColumnRenamed(
        "id", "doctor_id"
    )


def _with_late_flag(visits: DataFrame, late_bills: DataFrame) -> DataFrame:
    return visits.join(late_bills.withColumn("late", F.lit(True)), "visit_id", "left")


def _sessionize_by_sorting(flagged_visits: DataFrame, max_gap_days: int) -> DataFrame:
    """Build episodes, counting distinct doctors by sorting to avoid hash-aggregating all visits."""
    episode_visits = _with_episode_start(
        flagged_visits, "visited_on", "visited_on", max_gap_days
    )
    window = Window.partitionBy(*_EPISODE_KEY).orderBy("doctor_id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_doctor = F.nullif("doctor_id", F.lag("doctor_id").over(window))
    aggregations = _episode_aggregations(F.count("new_doctor"))
    return (
        episode_visits.withColumns(
            {"new_doctor": new_doctor, "place": F.row_number().over(window)}
        )
        .withColumns(
            {name: expr.over(unbounded_window) for name, expr in aggregations.items()}
        )
        .where(F.col("place") == 1)
        .select(*_EPISODE_KEY, *aggregations)
    )


def _sessionize_hot_keys(
    visits: DataFrame, late_bills: DataFrame, hot_keys: HotKeys, max_gap_days: int
) -> DataFrame:
    """Build episodes for hot patient keys without shuffling a patient's visits into one task.

    Dates are bucketed into spans too short to contain a gap over ``max_gap_days``. Sessionization
    runs on each patient's spans, whose count is bounded by the date range rather than the number of
    visits. Each visit is then joined to its span's episode.
    """
    span = F.floor(F.unix_date("visited_on") / (max_gap_days + 1)).alias("span")
    hot_visits = visits.where(hot_keys.is_hot).select(
        "visit_id", "patient_id", "doctor_id", "visited_on", span
    )
    hot_visits = hot_visits.dropDuplicates(["visit_id"])
    if hot_keys.salts:
        # These rows are read twice, so materialize them to avoid a second full scan of the visits.
        hot_visits = materialize(hot_visits)
    span_keys = ["patient_id", "span"]
    spans = hot_visits.groupBy(*span_keys).agg(
        F.min("visited_on").alias("first_day"), F.max("visited_on").alias("last_day")
    )
    sessionized_spans = _with_episode_start(
        spans, "first_day", "last_day", max_gap_days
    )
    episodes = sessionized_spans.select(*span_keys, "started_on")
    # Set the partition count, or Spark would coalesce the late bills into a few tasks by byte size.
    flagged_visits = _with_late_flag(
        repartition_by_keys(hot_visits, ["visit_id"], shuffle_partitions(hot_visits)),
        late_bills,
    )
    episode_visits = lookup(
        flagged_visits, episodes, span_keys, spread_by="visit_id", keys_from=hot_keys
    )
    aggregations = _episode_aggregations(F.count_distinct("doctor_id"))
    return episode_visits.groupBy(*_EPISODE_KEY).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )


def _with_episode_start(
    periods: DataFrame, start_col: str, end_col: str, max_gap_days: int
) -> DataFrame:
    """Add the episode's ``started_on`` to visits, or to spans with no gap over ``max_gap_days``."""
    window = Window.partitionBy("patient_id").orderBy(start_col)
    is_same_episode = F.datediff(start_col, F.lag(end_col).over(window)) <= max_gap_days
    marked_periods = periods.withColumn(
        "start", F.when(is_same_episode, None).otherwise(F.col(start_col))
    )
    return marked_periods.withColumn("started_on", F.max("start").over(window))


def _episode_aggregations(doctor_count: Column) -> dict[str, Column]:
    return {
        "ended_on": F.max("visited_on"),
        "visit_count": F.count("*"),
        "doctor_count": doctor_count,
        "late_bills": F.count("late"),
    }
