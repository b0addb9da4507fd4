"""Load patterns used by the jobs. Each step returns the resulting table or a summary of it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.bank.loyalty import prior_year_points
from rulebatch.clinic.fines import LATE_PAYMENTS, prior_year_fines, reload_fines
from rulebatch.clinic.roster import prior_year_postings, build_prior_year_roster
from rulebatch.functions.money import FINE_TOTAL_TYPE, sum_or_zero
from rulebatch.operators.keyed import union_all
from rulebatch.plans.ledger import REFRESH_JOBS
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.schemas import SCHEMAS
from rulebatch.sources.scratch import create_literal_df, scratch_folder
from rulebatch.sources.tables import Store, TableSpec
from rulebatch.sources.yearly import partition_extracts_by_year
from rulebatch.staff.credentials import reload_credentials
from rulebatch.steps.bank import new_installments
from rulebatch.steps.staff import derived_usernames

EXTENDED_SCHEDULE = TableSpec("extended_schedule", SCHEMAS["installments"])
ACCOUNTS = TableSpec("accounts", "employee_id bigint, username string")
DRAFT_ROSTER = TableSpec(
    "draft_roster",
    "roster_id bigint, full_name string, visit_count int, destination string",
)
LOAD_TOTALS = TableSpec(
    "load_totals",
    "as_of date, employees bigint, loaded_credentials bigint, "
    "payments bigint, loaded_fines bigint, null_fines bigint, "
    "doctors bigint, loaded_postings bigint, null_destinations bigint, max_visits bigint",
)


@dated
def append_new_installments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Append the pending installments to a copy of the schedule, with null payment fields."""
    table = Store(spark, output)[EXTENDED_SCHEDULE]
    if not table.exists():
        table.add(Extracts(spark, source)["installments"])
    table.add(new_installments(spark, source, as_of))
    return table.read()


@dated
def refresh_accounts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Overwrite ``accounts`` with the usernames for the process date, without validation."""
    table = Store(spark, output)[ACCOUNTS]
    return table.replace(derived_usernames(spark, source, as_of)).stored


@dated
def recreate_draft_roster(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Recreate ``draft_roster`` with its declared schema, overwriting any existing table."""
    roster = build_prior_year_roster(Extracts(spark, source), as_of).rows
    return Store(spark, output)[DRAFT_ROSTER].replace(roster).stored


@dated
def credentials_load_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Reload the credentials and return the three row counts reconciled before publishing."""
    extracts = Extracts(spark, source)
    employees = extracts["employees"]
    statuses = extracts.codes("marital_status")
    report = reload_credentials(Store(spark, output), employees, statuses, as_of)
    counts = (report.measures[name] for name in ("source_rows", "rows", "written_rows"))
    schema = "source_rows bigint, produced_rows bigint, written_rows bigint, published boolean"
    return create_literal_df(spark, [(*counts, report.published)], schema)


@dated
def fines_load_outcome(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Reload the fines and return the load outcome with the produced and target row counts."""
    store = Store(spark, output)
    report = reload_fines(Extracts(spark, source), store, as_of)
    stored_fines = store[LATE_PAYMENTS].read()
    return stored_fines.agg(
        F.lit(report.measures["rows"]).cast("bigint").alias("produced_rows"),
        F.lit(report.outcome).alias("outcome"),
        F.count("*").alias("target_rows"),
    )


@dated
def load_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Reload the credentials, fines and roster, and append the load metrics to ``load_totals``."""
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    staff, fines, roster = (
        job.run(extracts, store, as_of, None) for job in REFRESH_JOBS.values()
    )
    totals_row = (
        as_of,
        *(staff.source_rows, staff.loaded_rows),
        *(fines.source_rows, fines.loaded_rows, fines.null_values),
        *(
            roster.source_rows,
            roster.loaded_rows,
            roster.null_values,
            roster.max_visits,
        ),
    )
    return (
        store[LOAD_TOTALS]
        .add(create_literal_df(spark, [totals_row], LOAD_TOTALS.schema))
        .stored
    )


@dated
def totals_from_yearly_copy(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Partition the extracts by year and total the three yearly jobs from prior-year partitions only.

    Compare these control totals before switching the jobs to a partitioned copy.
    """
    partitioned_extracts = Extracts(
        spark,
        partition_extracts_by_year(Extracts(spark, source), scratch_folder(spark)),
    )
    jobs = {
        "loyalty_points": (prior_year_points, "points"),
        "late_payment_fines": (prior_year_fines, "fine"),
        "community_service_roster": (prior_year_postings, "visit_count"),
    }
    return union_all(
        transform(partitioned_extracts, as_of)
        .agg(F.lit(job_name), F.count("*"), sum_or_zero(value_col, FINE_TOTAL_TYPE))
        .toDF("job", "row_count", "total_value")
        for job_name, (transform, value_col) in jobs.items()
    )
