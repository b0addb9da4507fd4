"""Anomaly detection for payment postings within each loan product.

Each feature is coarsely binned, and the model is the per-product histogram of those bins. A
posting's surprisal for a feature is the negative log of its empirical tail probability, and its
score is the sum over all features (Li et al., "ECOD", 2022). Scoring needs no labels or thresholds.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.bank.schedule import INSTALLMENT_KEY
from rulebatch.operators.joins import lookup
from rulebatch.operators.ordered import add_sequential_id
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize

# Minimum surprisal for a feature to be reported as the reason (a tail probability of about 5%).
MIN_SURPRISAL = 3.0


def build_posting_features(extracts: Extracts) -> DataFrame:
    """Return deduplicated postings with their product code and anomaly features."""
    raw = extracts["installment_postings"]
    postings = raw.dropDuplicates(["posting_id"])
    is_reversal = F.isnull("paid_on") & F.isnull("paid_amount")
    reversals = (
        raw.where(is_reversal)
        .groupBy(*INSTALLMENT_KEY)
        .agg(F.count_distinct("posting_id").alias("n"))
    )
    products = (
        extracts["loans"].select("loan_id", "product_code").dropDuplicates(["loan_id"])
    )
    installments = extracts["installments"].select(
        *INSTALLMENT_KEY, "amount", F.lit(True).alias("matched")
    )
    for dimension, keys in (
        (installments, INSTALLMENT_KEY),
        (reversals, INSTALLMENT_KEY),
        (products, ["loan_id"]),
    ):
        postings = lookup(
            postings, dimension, keys, "left", spread_by="posting_id", keys_from=raw
        )
    return postings.select(
        "posting_id",
        *INSTALLMENT_KEY,
        "product_code",
        F.isnotnull("matched").alias("matched"),
        F.try_divide(F.col("paid_amount").cast("double"), "amount").alias(
            "amount_ratio"
        ),
        F.datediff("posted_at", "paid_on").alias("days_backdated"),
        F.coalesce("n", F.lit(0)).alias("reversals"),
    )


def posting_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank all postings for review, prioritizing unusual amounts, backdating and repeated reversals."""
    bins = {
        "odd_amount": _log_bin((F.col("amount_ratio") - 1) * 100),
        "odd_date": _log_bin(F.col("days_backdated")),
        "repeated_reversals": F.ceil(F.log2(1 + F.col("reversals")) * 2),
        "no_installment": (~F.col("matched")).cast("bigint"),
    }
    pattern = F.struct(
        "product_code", *(value.alias(name) for name, value in bins.items())
    )
    features = materialize(
        build_posting_features(Extracts(spark, source)).withColumn("pattern", pattern)
    )
    histogram = features.groupBy("pattern").count().select("*", "pattern.*")
    surprisals = histogram.select(
        "pattern", *(_tail_surprisal(name).alias(name) for name in bins)
    )
    max_surprisal = F.greatest(*bins, F.lit(MIN_SURPRISAL))
    model = surprisals.select(
        "pattern",
        F.round(sum(map(F.col, bins)), 6).alias("score"),
        F.coalesce(
            *(F.when(F.col(name) == max_surprisal, name) for name in bins)
        ).alias("reason"),
    )
    scored = lookup(features, model, ["pattern"], spread_by="posting_id").drop(
        "pattern"
    )
    return add_sequential_id(scored, "review_rank", [F.desc("score"), "posting_id"])


def _log_bin(value: Column) -> Column:
    """Bin values on a signed log scale, with two bins per doubling."""
    return F.ceil(F.log2(1 + F.abs(value)) * 2) * F.signum(value).cast("bigint")


def _tail_surprisal(feature: str) -> Column:
    """Return the negative log of the smaller tail probability, or 0 if the feature is null."""
    window = Window.partitionBy("product_code", F.isnull(feature))
    lower_tail = F.sum("count").over(window.orderBy(F.asc(feature)))
    upper_tail = F.sum("count").over(window.orderBy(F.desc(feature)))
    return F.log(F.sum("count").over(window) / F.least(lower_tail, upper_tail))
