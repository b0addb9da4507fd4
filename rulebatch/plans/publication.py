"""Publish the five jobs' output tables to the catalog so they can be queried by name."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rulebatch.functions.sealing import Key
from rulebatch.plans.ledger import JOBS, JOB_TABLES, require_published, run_jobs
from rulebatch.sources.external import ensure_namespace
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.tables import Store

# Bookkeeping columns needed only for incremental processing in later runs.
INTERNAL_COLUMNS = ("loan_year", "posting_id", "posted_at", "added_by")


def publish_results(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    namespace: str = "results",
    jobs: Sequence[str] = JOBS,
    key: Key | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the jobs and register their tables in the catalog as ``<namespace>.<table>``.

    A catalog entry is created on the first accepted load and then stays in sync with its table,
    whichever job updates it. Files are written to ``output``, which defaults to a subdirectory of
    the namespace location. Returns the run's ledger entries, where ``refusal`` gives the reason
    a load was rejected and its table left unchanged.
    """
    store = Store(spark, output or f"{ensure_namespace(spark, namespace)}/rulebatch")
    for spec in JOB_TABLES.values():
        store[spec].list_as(f"{namespace}.{spec.name}", hiding=INTERNAL_COLUMNS)
    ledger_entries = run_jobs(Extracts(spark, source), store, as_of, jobs, key)
    if strict:
        require_published(ledger_entries)
    return ledger_entries
