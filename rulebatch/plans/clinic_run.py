"""Run the clinic's fines and roster jobs for a single process date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.clinic.fines import FineRules, reload_fines
from rulebatch.clinic.roster import RosterRules, reload_roster
from rulebatch.operators.loads import LoadReport
from rulebatch.process_date import dated
from rulebatch.session import run_concurrently
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import create_literal_df
from rulebatch.sources.tables import Store, TableSpec

CLINIC_RUNS = TableSpec(
    "clinic_runs",
    "as_of date, fine_rows bigint, null_fines bigint, total_fines decimal(38,2), "
    "fines_published boolean, max_visits bigint, roster_rows bigint, roster_published boolean",
    keys=("as_of",),
)


def reload_clinic(
    extracts: Extracts,
    store: Store,
    as_of: date,
    fine_rules: FineRules = FineRules(),
    roster_rules: RosterRules = RosterRules(),
) -> tuple[LoadReport, LoadReport]:
    """Reload the fines and the roster concurrently. A failure in one does not block the other."""
    return run_concurrently(
        extracts.spark,
        lambda: reload_fines(extracts, store, as_of, rules=fine_rules),
        lambda: reload_roster(extracts, store, as_of, rules=roster_rules),
    )


@dated
def clinic_batch_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    fine_rules: FineRules = FineRules(),
    roster_rules: RosterRules = RosterRules(),
    strict: bool = False,
) -> DataFrame:
    """Reload the fines and the roster, validating each separately, and record the run's totals.

    Both jobs overwrite their tables atomically, so an interrupted run can simply be rerun.
    If ``strict`` is set, a rejected load raises an error after everything else has been written.
    """
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    fines_report, roster_report = reload_clinic(
        extracts, store, as_of, fine_rules, roster_rules
    )
    totals = (
        as_of,
        fines_report.measures["rows"],
        fines_report.measures["null_fines"],
        fines_report.measures["total_fines"],
        fines_report.published,
        roster_report.measures["max_visits"],
        roster_report.measures["rows"],
        roster_report.published,
    )
    runs_table = store[CLINIC_RUNS]
    runs_table.add(create_literal_df(spark, [totals], CLINIC_RUNS.schema))
    if strict:
        fines_report.require_published()
        roster_report.require_published()
    return runs_table.read().where(F.col("as_of") == as_of)
