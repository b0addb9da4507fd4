"""Duplicate detection and entity resolution for patient records."""

from datetime import date
from itertools import combinations
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.clinic.fines import FineRules, prior_year_fines
from rulebatch.functions.money import FINE_TOTAL_TYPE
from rulebatch.functions.rows import explode_rows
from rulebatch.functions.text import NAME_COLUMNS, full_name
from rulebatch.operators.graph import connected_components
from rulebatch.operators.joins import lookup
from rulebatch.operators.similarity import find_similar_pairs
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize, materialize_with_measure

# Patients with the same name and birth date are paired in hash buckets (pages) of about this size.
NAMESAKES_PER_PAGE = 1000
PAIRS_PER_TASK = 5_000_000


def duplicate_patient_pairs(
    spark: SparkSession, source: str, max_distance: int = 2
) -> DataFrame:
    """Find every pair of patients with the same birth date and an identical or similar name.

    Fuzzy matching runs once per distinct name and birth date, represented by its lowest patient id.
    """
    normalized_name = F.trim(F.regexp_replace(F.lower(full_name()), " +", " "))
    patients = materialize(
        Extracts(spark, source)["patients"]
        .select(
            "national_id",
            F.col("born_on").alias("block"),
            normalized_name.alias("text"),
        )
        .where(F.isnotnull("block") & (F.col("text") != ""))
    )
    distinct_names, estimated_exact_pairs = materialize_with_measure(
        patients.groupBy("block", "text").agg(
            F.min("national_id").alias("id"), F.count("*").alias("holders")
        ),
        F.sum(F.pow("holders", 2) / 2),
    )
    duplicate_names = distinct_names.where(F.col("holders") > 1)
    exact_pairs = duplicate_names.selectExpr(
        "id AS id_a", "id AS id_b", "block", "0 AS distance"
    )
    pairs = find_similar_pairs(distinct_names, max_distance).unionByName(exact_pairs)

    page = F.pmod(F.hash("national_id"), F.ceil(F.col("holders") / NAMESAKES_PER_PAGE))
    pages = (
        lookup(patients, duplicate_names, ["block", "text"], spread_by="national_id")
        .groupBy("id", page)
        .agg(F.sort_array(F.collect_list("national_id")))
    )
    # One row can explode into many, so size the partitions by the estimated output pair count.
    num_partitions = ceil((estimated_exact_pairs or 1) / PAIRS_PER_TASK)
    for side in "ab":
        pairs = pairs.join(
            pages.toDF(f"id_{side}", f"page_{side}", side), f"id_{side}", "left"
        )
        pairs = pairs.withColumn(side, F.coalesce(side, F.array(f"id_{side}")))
        pairs = pairs.repartition(num_partitions, *pairs.drop("a", "b").columns)
    is_fuzzy = F.col("distance") > 0
    later_ids = F.slice("b", F.col("place") + 2, F.size("b"))
    match_ids = F.when(
        is_fuzzy | (F.col("page_a") < F.col("page_b")), F.col("b")
    ).otherwise(later_ids)
    return (
        pairs.where(is_fuzzy | (F.col("page_a") <= F.col("page_b")))
        .select("*", F.posexplode("a").alias("place", "one"))
        .withColumn("other", F.explode(match_ids))
        .select(
            F.least("one", "other").alias("id_a"),
            F.greatest("one", "other").alias("id_b"),
            F.col("block").alias("born_on"),
            "distance",
        )
    )


def patient_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster transitively linked patient records, using the lowest national id as ``person_id``.

    Two records are linked if they share a birth date and three of the four name parts. Each record
    gets one match key per omitted part and is linked only to the lowest id with that key, which
    produces the same connected components as linking every pair.
    """
    patients = Extracts(spark, source)["patients"]
    normalized_patients = patients.dropna(subset="born_on").withColumns(
        {name: F.trim(F.lower(name)) for name in NAME_COLUMNS}
    )
    match_key_cols = ["born_on", "choice", "name_1", "name_2", "name_3"]
    match_keys = (
        ("born_on", F.lit(index), *name_cols)
        for index, name_cols in enumerate(combinations(NAME_COLUMNS, 3))
    )
    keyed_patients = normalized_patients.select(
        F.col("national_id").alias("high"),
        explode_rows(*match_keys).alias(*match_key_cols),
    ).where("name_1 != '' AND name_2 != '' AND name_3 != ''")
    min_ids = (
        keyed_patients.groupBy(*match_key_cols)
        .agg(F.min("high").alias("low"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    edges = lookup(keyed_patients, min_ids, match_key_cols, spread_by="high").where(
        "high > low"
    )

    components = connected_components(edges).toDF("national_id", "person_id")
    cluster_sizes = components.groupBy("person_id").agg(
        (F.count("*") + 1).alias("record_count")
    )
    members = lookup(
        components, cluster_sizes, ["person_id"], spread_by="national_id"
    ).unionByName(cluster_sizes.withColumn("national_id", F.col("person_id")))
    return patients.join(members, "national_id", "left").select(
        "national_id",
        F.coalesce("person_id", "national_id").alias("person_id"),
        F.coalesce("record_count", F.lit(1)).alias("record_count"),
    )


@dated
def fines_per_person(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    rules: FineRules = FineRules(),
) -> DataFrame:
    """Sum last year's fines across each person's patient records, so they are billed only once."""
    patient_totals = (
        prior_year_fines(Extracts(spark, source), as_of, rules)
        .groupBy("national_id")
        .agg(F.count("*").alias("fines"), F.sum("fine").alias("amount"))
    )
    resolved_totals = patient_totals.join(
        patient_identity_clusters(spark, source), "national_id"
    )
    return resolved_totals.groupBy("person_id").agg(
        F.count("*").alias("fined_records"),
        F.sum("fines").alias("fine_count"),
        F.sum("amount").cast(FINE_TOTAL_TYPE).alias("total_fine"),
    )
