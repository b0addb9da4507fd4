"""Reports on the loyalty programme."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.loyalty import (
    LoyaltyRules,
    prior_year_points,
    compute_prior_year_totals,
    compute_yearly_totals,
)
from rulebatch.functions.money import sum_or_zero
from rulebatch.operators.checks import lookup_error
from rulebatch.operators.joins import join_codes
from rulebatch.operators.keyed import top_n_per_key
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts


@dated
def client_lookup_audit(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """List the national ids that would match zero or multiple clients in the points lookup."""
    extracts = Extracts(spark, source)
    known_types = extracts.codes("client_type").select(
        "type_code", F.lit(True).alias("listed")
    )
    matches_per_id = (
        join_codes(extracts["bank_clients"], known_types, "left")
        .dropna(subset="national_id")
        .join(compute_prior_year_totals(extracts["loans"], as_of), "client_id", "left")
        .groupBy("national_id")
        .agg(
            F.count_if(F.col("listed") & F.isnotnull("loan_count")).alias(
                "match_count"
            ),
            F.sort_array(F.collect_list("client_id")).alias("client_ids"),
        )
    )
    error = lookup_error(F.col("match_count"))
    return matches_per_id.where(error.isNotNull()).select(
        "national_id", error.alias("problem"), "match_count", "client_ids"
    )


@dated
def loyalty_tier_migration(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Count clients by type and amount tier transition over the last two completed years."""
    extracts = Extracts(spark, source)
    year_by_col = {
        f"requested_{year}": year for year in (as_of.year - 2, as_of.year - 1)
    }

    def get_requested_amount(year: int) -> Column:
        return F.when(
            F.col("loan_year") == year, F.coalesce("total_requested", F.lit(0))
        )

    totals = (
        compute_yearly_totals(extracts.past_years("loans", as_of, 2))
        .groupBy("client_id")
        .agg(
            *(
                F.sum(get_requested_amount(year)).alias(name)
                for name, year in year_by_col.items()
            )
        )
    )
    from_tier, to_tier = (
        F.coalesce(rules.by_tier(F.col(name), "low", "middle", "high"), F.lit("none"))
        for name in year_by_col
    )
    return (
        extracts["bank_clients"]
        .join(totals, "client_id", "left")
        .groupBy("type_code", from_tier.alias("from_tier"), to_tier.alias("to_tier"))
        .agg(
            F.count("*").alias("client_count"),
            *(sum_or_zero(name, "bigint").alias(name) for name in year_by_col),
        )
    )


@dated
def top_point_earners(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    places: int = 20,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Rank the top earners per client type, with their share of the type's total points."""
    earners = prior_year_points(Extracts(spark, source), as_of, rules).where(
        F.col("points") > 0
    )
    type_totals = earners.groupBy("type_code").agg(F.sum("points").alias("type_points"))
    top_earners = top_n_per_key(
        earners, "type_code", places, F.desc("points"), "client_id"
    )
    share = F.col("points") / F.col("type_points")
    return top_earners.join(type_totals, "type_code").select(
        "type_code", "place", "client_id", "points", share.alias("share")
    )
