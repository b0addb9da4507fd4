"""Loyalty points, awarded annually on each client's total requested loan amount."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.functions.dates import in_prior_year, year_start
from rulebatch.functions.money import whole_units
from rulebatch.functions.text import blank_padded_id, full_name
from rulebatch.operators.checks import lookup_error
from rulebatch.operators.joins import join_codes, semi_join
from rulebatch.operators.keyed import latest_per_key, merge_action, upsert
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize
from rulebatch.sources.tables import Store, TableSpec

log = logging.getLogger(__name__)

CLIENT_POINTS = TableSpec(
    "client_points",
    "client_id bigint, id_label string, full_name string, type_name string, "
    "total_requested bigint, points bigint, loan_year int",
)
YEARLY_POINTS = TableSpec(
    "yearly_points",
    "client_id bigint, loan_year int, total_requested bigint, points bigint, points_to_date bigint",
    partition_by=("loan_year",),
)


@dataclass(frozen=True)
class LoyaltyRules:
    """Points earned per whole ``unit`` of pesos, with a tiered bonus for one client type."""

    unit: int = 100_000
    base_rate: int = 1200
    bonus_type: str = "Trabajadores independientes"
    middle_tier: tuple[int, int] = (1_000_000, 3_000_000)
    bonuses: tuple[int, int, int] = (100, 300, 550)

    def by_tier(
        self, total: Column, low: object, middle: object, high: object
    ) -> Column:
        """Return the value for the tier of a yearly total, or null if the total is null."""
        lower_bound, upper_bound = self.middle_tier
        return (
            F.when(total < lower_bound, low)
            .when(total <= upper_bound, middle)
            .when(total > upper_bound, high)
        )

    def rate(self, total: Column, type_name: Column) -> Column:
        """Return the points per unit. The type name match is case- and whitespace-sensitive."""
        bonus = F.when(type_name == self.bonus_type, self.by_tier(total, *self.bonuses))
        return self.base_rate + bonus.otherwise(0)

    def points(self, total: Column, type_name: Column) -> Column:
        """Compute points. One rate applies to the whole total, so they aren't additive per loan."""
        return whole_units(total, self.unit) * self.rate(total, type_name)


def compute_yearly_totals(loans: DataFrame) -> DataFrame:
    """Aggregate ``loan_count`` and ``total_requested`` by client and ``loan_year``."""
    return (
        loans.dropna(subset=["client_id", "requested_on"])
        .select("loan_id", "client_id", "requested_on", "requested_amount")
        .dropDuplicates(["loan_id"])
        .groupBy("client_id", F.year("requested_on").alias("loan_year"))
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("requested_amount").alias("total_requested"),
        )
    )


def compute_prior_year_totals(loans: DataFrame, as_of: date) -> DataFrame:
    """Aggregate ``loan_count`` and ``total_requested`` by client for prior-year loan requests."""
    return (
        loans.where(in_prior_year("requested_on", as_of) & F.isnotnull("client_id"))
        .dropDuplicates(["loan_id"])
        .groupBy("client_id")
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("requested_amount").alias("total_requested"),
        )
    )


def with_points(
    totals: DataFrame,
    clients: DataFrame,
    client_types: DataFrame,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Add the client columns and ``points`` to the totals, keeping clients with a known type."""
    points = rules.points(F.col("total_requested"), F.col("type_name"))
    clients_with_type = join_codes(clients, client_types)
    return totals.join(clients_with_type, "client_id").withColumn("points", points)


def prior_year_points(
    extracts: Extracts, as_of: date, rules: LoyaltyRules = LoyaltyRules()
) -> DataFrame:
    """Return prior-year totals, points and client columns for all clients in the extracts."""
    totals = compute_prior_year_totals(extracts.past_years("loans", as_of), as_of)
    return with_points(
        totals, extracts["bank_clients"], extracts.codes("client_type"), rules
    )


def client_points(
    clients: DataFrame,
    client_types: DataFrame,
    loans: DataFrame,
    as_of: date,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Build the points table rows for prior-year loans, with a trailing ``national_id`` column."""
    return with_points(
        compute_prior_year_totals(loans, as_of), clients, client_types, rules
    ).select(
        "client_id",
        blank_padded_id().alias("id_label"),
        full_name().alias("full_name"),
        "type_name",
        "total_requested",
        "points",
        F.lit(as_of.year - 1).alias("loan_year"),
        "national_id",
    )


@dated
def loyalty_points(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    national_ids: DataFrame | None = None,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Award points on prior-year loan requests and append them to ``client_points``.

    ``national_ids`` restricts the run to the matching clients. Not idempotent: every run appends.
    Returns the rows written by this run, without ``loan_year``.
    """
    extracts = Extracts(spark, source)
    awards = _compute_points_for_clients(extracts, national_ids, as_of, rules)
    load = Store(spark, output)[CLIENT_POINTS].add(awards)
    log.info("%s clients awarded points for %s", load.measures["rows"], as_of.year - 1)
    return load.stored.drop("loan_year")


@dated
def award_on_request(
    spark: SparkSession,
    source: str,
    national_ids: DataFrame,
    output: str | None = None,
    as_of: date | None = None,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Award points for each given national id that matches exactly one client with points.

    Returns one row per id. Unmatched and ambiguous ids are reported without failing the job.
    """
    requested_ids = materialize(national_ids.select("national_id").dropna().distinct())
    points = _compute_points_for_clients(
        Extracts(spark, source), requested_ids, as_of, rules
    )
    matches = points.groupBy("national_id").agg(
        F.count("*").alias("match_count"),
        F.min_by(F.struct("*"), "client_id").alias("match"),
    )
    match_count = F.coalesce("match_count", F.lit(0))
    results = materialize(
        requested_ids.join(matches, "national_id", "left").select(
            "national_id",
            F.coalesce(lookup_error(match_count), F.lit("awarded")).alias("outcome"),
            match_count.alias("match_count"),
            F.when(match_count == 1, F.col("match")).alias("award"),
        )
    )
    Store(spark, output)[CLIENT_POINTS].add(
        results.dropna(subset="award").select("award.*")
    )
    return results.select(
        "national_id",
        "outcome",
        "match_count",
        "award.client_id",
        "award.total_requested",
        "award.points",
    )


@dated
def client_points_late_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Correct prior-year ``client_points`` rows for late-arriving loans recorded after year end.

    Clients without an award first get the one they were due at year end. A late loan can change a
    client's tier, so only clients with late loans are recomputed, from all their loans. The year is
    deduplicated to one row per client, keeping the highest award. Files for other years are not
    rewritten. Returns each client's points before and after the merge.
    """
    extracts = Extracts(spark, source)
    table = Store(spark, output)[CLIENT_POINTS]
    clients = extracts["bank_clients"]
    loans = extracts.past_years("loans", as_of)
    client_types = extracts.codes("client_type")
    is_prior_year = F.col("loan_year") == as_of.year - 1
    is_late = F.col("recorded_at") >= F.lit(year_start(as_of)).cast("timestamp_ntz")
    unawarded_clients = clients.join(
        table.read().where(is_prior_year), "client_id", "left_anti"
    )
    table.add(
        client_points(
            unawarded_clients, client_types, loans.where(~is_late), as_of, rules
        )
    )

    stored_awards = table.read().where(is_prior_year)
    deduped_awards = latest_per_key(
        stored_awards, ["client_id"], ["total_requested", "points"]
    )
    affected_clients = clients.join(
        compute_prior_year_totals(loans.where(is_late), as_of), "client_id", "left_semi"
    )
    corrected_awards = client_points(
        affected_clients, client_types, loans, as_of, rules
    ).drop("national_id")
    merged_awards = table.replace_where(
        is_prior_year, upsert(deduped_awards, corrected_awards, ["client_id"])
    ).stored

    previous_values = deduped_awards.select(
        "client_id", F.struct("total_requested", "points").alias("old")
    )
    totals = F.col("old.total_requested"), F.col("total_requested")
    action = merge_action(F.isnotnull("old"), *totals)
    return merged_awards.join(previous_values, "client_id", "left").select(
        "client_id",
        "total_requested",
        "points",
        F.col("old.points").alias("points_before"),
        action.alias("action"),
    )


@dated
def loyalty_points_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Rebuild ``yearly_points`` for every completed year, with each client's running balance."""
    extracts = Extracts(spark, source)
    totals = compute_yearly_totals(
        extracts["loans"].where(F.col("requested_on") < year_start(as_of))
    )
    points = with_points(
        totals, extracts["bank_clients"], extracts.codes("client_type"), rules
    )
    running_total = F.sum("points").over(
        Window.partitionBy("client_id").orderBy("loan_year")
    )
    yearly_points = points.withColumn(
        "points_to_date", F.coalesce(running_total, F.lit(0))
    )
    return Store(spark, output)[YEARLY_POINTS].replace(yearly_points).stored


def _compute_points_for_clients(
    extracts: Extracts, national_ids: DataFrame | None, as_of: date, rules: LoyaltyRules
) -> DataFrame:
    clients = extracts["bank_clients"]
    loans = extracts.past_years("loans", as_of)
    if national_ids is not None:
        clients = semi_join(
            clients, national_ids, ["national_id"], spread_by="client_id"
        )
    return client_points(clients, extracts.codes("client_type"), loans, as_of, rules)
