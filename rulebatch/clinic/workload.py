"""Doctor workload distribution and rebalancing within each unit.

The data may be skewed toward one unit, so ranks and quantiles are computed from a histogram of
visit counts. The histogram stays small: ``k`` distinct counts require at least ``k * (k - 1) / 2``
visits.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.clinic.roster import compute_prior_year_workloads, get_visits_in_period
from rulebatch.functions.dates import in_years, month_index, year_start
from rulebatch.functions.money import whole_units
from rulebatch.operators.joins import join_codes, lookup
from rulebatch.operators.ordered import OrderedGroups
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize


@dated
def doctor_monthly_workload(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return each doctor's prior-year monthly visits, trailing 12-month totals and unit ranks."""
    extracts = Extracts(spark, source)
    prior_year_start = F.lit(year_start(as_of, -1))
    in_prior_two_years = in_years("visited_on", as_of.year - 2, as_of.year - 1)
    visit_counts = (
        get_visits_in_period(
            extracts.past_years("visits", as_of, 2), in_prior_two_years
        )
        .withColumn("month", month_index("visited_on") - month_index(prior_year_start))
        .groupBy("national_id")
        .agg(
            F.array(*(F.count_if(F.col("month") == m) for m in range(-11, 12))).alias(
                "counts"
            )
        )
    )
    trailing_counts = [F.col("counts")[F.col("month") + i] for i in range(12)]
    monthly_workloads = materialize(
        extracts["doctors"]
        .join(visit_counts, "national_id", "left")
        .withColumn("month", F.explode(F.lit(list(range(12)))))
        .select(
            F.col("national_id").alias("doctor_id"),
            F.add_months(prior_year_start, "month").alias("month_start"),
            "unit_code",
            F.coalesce(trailing_counts[-1], F.lit(0)).alias("visit_count"),
            F.coalesce(sum(trailing_counts), F.lit(0)).alias("trailing_visits"),
        )
    )
    rank_keys = ["unit_code", "month_start", "trailing_visits"]
    rank_window = Window.partitionBy(*rank_keys[:2]).orderBy(F.desc("trailing_visits"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    histogram = monthly_workloads.dropna(subset="unit_code").groupBy(*rank_keys).count()
    ranks = histogram.select(*rank_keys, rank.alias("unit_rank"))
    ranked = lookup(monthly_workloads, ranks, rank_keys, "left", spread_by="doctor_id")
    return ranked.select(*monthly_workloads.columns, "unit_rank")


@dated
def unit_workload_spread(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return per-unit totals, percentiles and Gini coefficient of doctors' prior-year visits."""
    load, n_doctors, cum_count, unit_size = map(
        F.col, ("visit_count", "count", "up_to", "size")
    )
    unit_window = Window.partitionBy("unit_code")
    histogram = (
        _get_listed_unit_workloads(Extracts(spark, source), as_of)
        .groupBy("unit_code", load)
        .count()
        .withColumn("up_to", F.sum(n_doctors).over(unit_window.orderBy(load)))
        .withColumn("size", F.sum(n_doctors).over(unit_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(cum_count * 100 >= unit_size * percent, load))

    # Over all pairs, a load is added once for each smaller load and subtracted for each larger.
    gini_weight = (cum_count - n_doctors) - (unit_size - cum_count)
    pairwise_diff_sum = F.sum((load * n_doctors).cast("decimal(19,0)") * gini_weight)
    n_visits = F.sum(load * n_doctors)
    return histogram.groupBy("unit_code").agg(
        F.sum(n_doctors).alias("doctor_count"),
        F.sum(F.when(load == 0, n_doctors).otherwise(0)).alias("idle_doctors"),
        n_visits.alias("total_visits"),
        F.max(load).alias("max_visits"),
        percentile(50).alias("median_visits"),
        percentile(90).alias("p90_visits"),
        F.try_divide(
            pairwise_diff_sum, F.sum(n_doctors).cast("double") * n_visits
        ).alias("gini"),
    )


@dated
def workload_rebalancing(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Plan visit transfers between doctors that balance the workload within each unit.

    Running sums of surpluses and deficits assign each doctor an interval on a shared axis. Each
    interval endpoint ends one transfer, which avoids processing individual visits.
    """
    load, unit_size, unit_load = map(F.col, ("visit_count", "size", "unit_load"))
    extra_visit = (F.col("place") <= unit_load % unit_size).cast("int")
    excess = load - whole_units(unit_load, unit_size) - extra_visit
    workloads = _get_listed_unit_workloads(Extracts(spark, source), as_of)
    intervals = (
        OrderedGroups.of(workloads, ["unit_code"], [load.desc(), "national_id"])
        .totals(size=F.lit(1), unit_load=load)
        .running_sums(place=F.lit(1))
        .running_sums(
            given=F.when(excess > 0, excess), taken=F.when(excess < 0, -excess)
        )
        .rows()
        .where(excess != 0)
    )
    interval_end = F.when(excess > 0, F.col("given")).otherwise(F.col("taken"))
    endpoints = intervals.groupBy("unit_code", interval_end.alias("end")).agg(
        F.max(F.when(excess > 0, F.col("national_id"))).alias("giver"),
        F.max(F.when(excess < 0, F.col("national_id"))).alias("taker"),
    )
    transfers = (
        OrderedGroups.of(endpoints, ["unit_code"], ["end"])
        .previous(start=F.col("end"))
        .following(next_giver=F.col("giver"), next_taker=F.col("taker"))
    )
    return transfers.rows().select(
        F.coalesce("giver", "next_giver").alias("from_doctor"),
        F.coalesce("taker", "next_taker").alias("to_doctor"),
        "unit_code",
        (F.col("end") - F.coalesce("start", F.lit(0))).alias("visits_moved"),
    )


def _get_listed_unit_workloads(extracts: Extracts, as_of: date) -> DataFrame:
    workloads = join_codes(
        compute_prior_year_workloads(extracts, as_of), extracts.codes("unit")
    )
    return workloads.select("unit_code", "national_id", "visit_count")
