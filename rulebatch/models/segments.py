"""Segment bank clients by borrowing frequency, loan amount and late payment rate."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.dates import month_start, is_unpaid_on
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import create_literal_df, materialize
from rulebatch.sources.tables import Store, TableSpec

# Clients are assigned to the nearest centroid after scaling with (feature - mean) / deviation.
SEGMENT_CENTRES = TableSpec(
    "client_segment_centres",
    "segment int, feature string, mean double, deviation double, centre double",
)
FEATURES = ("ln(1 + loan_count)", "ln(1 + mean_amount)", "late_share")


def borrower_profiles(extracts: Extracts, due_before: date) -> DataFrame:
    """Compute ``loan_count``, ``mean_amount`` and ``late_share`` for each borrower."""
    repayment_counts = (
        extracts["installments"]
        .where(F.col("due_on") < due_before)
        .groupBy("loan_id")
        .agg(
            F.count("*").alias("due"),
            F.count_if(is_unpaid_on(F.col("due_on"))).alias("late"),
        )
    )
    # Sum as decimal so that identical clients get identical features regardless of partitioning.
    total_borrowed = F.sum(F.col("requested_amount").cast("decimal(19,0)")).cast(
        "double"
    )
    return (
        extracts["loans"]
        .where(F.col("requested_amount") > 0)
        .dropDuplicates(["loan_id"])
        .join(repayment_counts, "loan_id", "left")
        .groupBy("client_id")
        .agg(
            F.count("*").alias("loan_count"),
            (total_borrowed / F.count("*")).alias("mean_amount"),
            F.coalesce(F.sum("late") / F.sum("due"), F.lit(0.0)).alias("late_share"),
        )
        .join(extracts["bank_clients"], "client_id", "left_semi")
    )


@dated
def client_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster borrowers with k-means on standardized features, saving the scaling and centroids."""
    profiles = materialize(
        borrower_profiles(Extracts(spark, source), month_start(as_of))
    )
    features = [F.expr(feature) for feature in FEATURES]
    moments = profiles.agg(
        *(F.array(F.avg(f), F.stddev_pop(f)) for f in features)
    ).first()
    if moments[0][0] is None:
        return profiles.withColumn("segment", F.lit(0))
    scaling = [(mean, stddev if stddev > 1e-12 else 1.0) for mean, stddev in moments]
    scaled = (
        (f - mean) / stddev for f, (mean, stddev) in zip(features, scaling, strict=True)
    )
    features_df = profiles.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    centroid_rows = [
        (segment, feature, *scale, float(value))
        for segment, centroid in enumerate(model.clusterCenters())
        for feature, scale, value in zip(FEATURES, scaling, centroid, strict=True)
    ]
    table = Store(spark, output)[SEGMENT_CENTRES]
    table.replace(create_literal_df(spark, centroid_rows, SEGMENT_CENTRES.schema))
    return model.transform(features_df).drop("features")
