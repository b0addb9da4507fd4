"""Fast approximate aggregations using mergeable sketches, whose size doesn't grow with the data."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.clinic.fines import join_bills_to_visits, is_paid_late
from rulebatch.functions.rows import explode_rows
from rulebatch.sources.extracts import Extracts

# 2**13 registers give a distinct count with a standard error of about 1.1%.
SKETCH_BITS = 13
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_patients(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct patient count per specialty by month, by year and overall.

    Each visit is added to one HyperLogLog sketch. Subtotals are unions of those sketches.
    """
    month = F.col("month")
    sketches = (
        Extracts(spark, source)["visits"]
        .dropna(subset=["patient_id", "specialty_code", "visited_on"])
        .groupBy("specialty_code", F.trunc("visited_on", "month").alias("month"))
        .agg(F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"))
    )
    specialties = F.array(F.col("specialty_code").cast("string"), F.lit("all"))
    periods = F.array(
        F.date_format(month, "yyyy-MM"), F.date_format(month, "yyyy"), F.lit("all")
    )
    return (
        sketches.withColumn("specialty", F.explode(specialties))
        .withColumn("span", F.explode(periods))
        .groupBy("specialty", "span")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patient_estimate")
        )
    )


def approx_days_late_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and the upper quantiles of payment delays per specialty and year."""
    extracts = Extracts(spark, source)
    late_payments = join_bills_to_visits(
        extracts["payments"].where(is_paid_late()),
        extracts["visits"].dropna(subset="specialty_code"),
    )
    delay_quantiles = F.percentile_approx(
        F.datediff("paid_on", "due_on"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return late_payments.groupBy(
        "specialty_code", F.year("paid_on").alias("paid_year")
    ).agg(
        F.count("*").alias("payment_count"),
        *(delay_quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_heavy_visit_keys(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: doctor and patient ids with at least ``min_share`` of the raw visits.

    A heavy hitter occupies a contiguous range of the sorted ids, so it appears among quantiles
    spaced less than ``min_share`` apart. Tree-aggregated quantile sketches yield a few hundred
    candidates. A second scan counts only those, so the many other ids are never shuffled.
    """
    ids = Extracts(spark, source)["visits"].select("doctor_id", "patient_id")
    num_quantiles = ceil(2 / min_share)
    candidates = ids.approxQuantile(
        ids.columns, [i / num_quantiles for i in range(num_quantiles)], min_share / 5
    )
    # All non-candidate ids are counted together under a null key.
    keys = []
    for name, candidate_ids in zip(ids.columns, candidates, strict=True):
        value = F.col(name)
        is_candidate = value.cast("double").isin(set(candidate_ids))
        keys.append((F.when(value.isNotNull(), name), F.when(is_candidate, value)))
    counts = (
        ids.select(explode_rows(*keys).alias("key_column", "key_value"))
        .groupBy("key_column", "key_value")
        .agg(F.count("*").alias("row_estimate"))
    )
    share = F.col("row_estimate") / F.sum("row_estimate").over(
        Window.partitionBy("key_column")
    )
    heavy_hitters = counts.withColumn("share", share).where(F.col("share") >= min_share)
    return heavy_hitters.drop("share").dropna()
