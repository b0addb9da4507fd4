"""Reports on last year's fines: a register, patient statements, totals and an audit sample."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.clinic.fines import (
    FineRules,
    full_fine,
    load_order,
    prior_year_fines,
    get_prior_year_late_payments,
)
from rulebatch.functions.money import FINE_TOTAL_TYPE, sum_or_zero
from rulebatch.functions.text import full_name
from rulebatch.operators.keyed import top_n_per_key, collect_sorted
from rulebatch.operators.ordered import OrderedGroups
from rulebatch.operators.partitions import (
    repartition_by_keys,
    partitions_for,
    sum_by_keys,
)
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize, scratch_scope
from rulebatch.sources.tables import Store, TableSpec

REGISTER = TableSpec(
    "late_payment_register",
    "entry_no bigint, visit_id bigint, due_on date, full_name string, fine decimal(18,2), "
    "running_total decimal(38,2)",
    file_format="csv",
    # Names may contain padding, quotes, delimiters and line breaks, and must round-trip unchanged.
    options={
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
)


@dated
def late_payment_register(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    rules: FineRules = FineRules(),
) -> DataFrame:
    """Export last year's fines with gapless entry numbers and a running total.

    Entries are globally sorted across the CSV files in filename order. Returns the rows read back.
    """
    fines = prior_year_fines(Extracts(spark, source), as_of, rules).select(
        "visit_id", "due_on", "paternal_surname", full_name().alias("full_name"), "fine"
    )
    register = Store(spark, output)[REGISTER]
    with scratch_scope():
        entries = OrderedGroups.of(fines, [], load_order(rules.collation)).running_sums(
            entry_no=F.lit(1), running_total=F.col("fine")
        )
        return register.replace(entries.rows_in_order()).stored


@dated
def patient_fine_lists(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    rules: FineRules = FineRules(),
) -> DataFrame:
    """Collect each patient's fines into an array sorted by due date, for a statement."""
    extracts = Extracts(spark, source)
    num_partitions = partitions_for(get_prior_year_late_payments(extracts, as_of))
    statements = (
        repartition_by_keys(
            prior_year_fines(extracts, as_of, rules), ["national_id"], num_partitions
        )
        .groupBy("national_id")
        .agg(
            collect_sorted("due_on", "visit_id", "fine").alias("lines"),
            F.count("*").alias("fine_count"),
            F.sum("fine").cast(FINE_TOTAL_TYPE).alias("total_fine"),
        )
    )
    return statements.select(
        "national_id",
        F.col("lines.visit_id").alias("visit_ids"),
        F.col("lines.fine").alias("fines"),
        "fine_count",
        "total_fine",
    )


@dated
def fines_by_specialty_and_age(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    rules: FineRules = FineRules(),
) -> DataFrame:
    """Total the fines and the senior discount by specialty and age band, with all subtotals.

    Fines are pre-aggregated per patient. Each subtotal gets its distinct patient count by counting
    only each patient's first row in that group.
    """
    fines = prior_year_fines(Extracts(spark, source), as_of, rules).select(
        "visit_id",
        "national_id",
        F.col("specialty_code").cast("string").alias("specialty"),
        rules.age_band(F.col("age")).alias("age_band"),
        full_fine().alias("full_fine"),
        "fine",
    )
    dimensions = ["specialty", "age_band"]
    measures = {
        "payments": F.lit(1),
        "unpriced": F.isnull("fine").cast("int"),
        "fined": F.col("fine"),
        "discount": F.col("full_fine") - F.col("fine"),
    }
    patient_totals = sum_by_keys(
        materialize(fines), ["national_id", *dimensions], "visit_id", **measures
    )
    grouping_sets = {
        "overall": [],
        "in_specialty": ["specialty"],
        "in_band": ["age_band"],
    }
    for name, group_columns in grouping_sets.items():
        order_columns = [column for column in dimensions if column not in group_columns]
        patient_window = Window.partitionBy("national_id", *group_columns).orderBy(
            *order_columns
        )
        patient_totals = patient_totals.withColumn(
            name, F.row_number().over(patient_window) == 1
        )
    all_specialties, all_bands = (F.grouping(name) == 1 for name in dimensions)
    patient_count = (
        F.when(all_specialties & all_bands, F.count_if("overall"))
        .when(all_specialties, F.count_if("in_band"))
        .when(all_bands, F.count_if("in_specialty"))
        .otherwise(F.count("*"))
    )
    cube = patient_totals.cube(*dimensions).agg(
        F.sum("payments").alias("payment_count"),
        patient_count.alias("patient_count"),
        F.sum("unpriced").alias("null_fines"),
        sum_or_zero("fined", FINE_TOTAL_TYPE).alias("total_fine"),
        sum_or_zero("discount", FINE_TOTAL_TYPE).alias("total_discount"),
    )
    return cube.fillna("all")


@dated
def late_payment_audit_sample(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    size: int = 50,
    seed: int = 0,
    rules: FineRules = FineRules(),
) -> DataFrame:
    """Draw a stratified sample of ``size`` fines per specialty, with weights, for manual review.

    Selects the lowest hashes of seed and visit id, so the sample is independent of partitioning.
    """
    fines = prior_year_fines(Extracts(spark, source), as_of, rules)
    fines = materialize(fines.select("visit_id", "specialty_code", "fine"))
    sample_hash = F.xxhash64(F.lit(seed), "visit_id")
    # Repartition first: each task sorts all its rows for the top N, and a scan task has millions.
    repartitioned = repartition_by_keys(fines, ["visit_id"], partitions_for(fines))
    sample = top_n_per_key(
        repartitioned, "specialty_code", size, sample_hash, "visit_id"
    )
    strata = fines.groupBy("specialty_code").agg(F.count("*").alias("population"))
    weight = F.col("population") / F.least("population", F.lit(size))
    return sample.join(strata, "specialty_code").select(
        *fines.columns, "population", weight.alias("weight")
    )
