"""Backfill fines for past years, reproducing what each year's own run would have computed."""

import logging
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.clinic.fines import (
    FineRules,
    get_patient_bills_for_payments,
    is_paid_late,
    with_fine,
)
from rulebatch.functions.dates import in_years, year_start
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.tables import Store, TableSpec

log = logging.getLogger(__name__)

# Partitioned by year, so ``table.read("2023")`` reads only that year.
YEARLY_FINES = TableSpec(
    "yearly_fines",
    "visit_id bigint, paid_year int, national_id bigint, days_late int, fine decimal(18,2)",
)


def reload_fine_years(
    extracts: Extracts,
    store: Store,
    years: Sequence[int],
    as_of: date,
    rules: FineRules = FineRules(),
) -> None:
    """Overwrite the given years of ``yearly_fines`` in one pass, leaving other years untouched.

    Each year's run date is the month and day of ``as_of`` in the following year.
    """
    paid_year = F.year("paid_on")
    in_period = in_years("paid_on", min(years), max(years))
    late_df = extracts["payments"].where(
        is_paid_late() & in_period & paid_year.isin(*years)
    )
    run_date = F.add_months(F.lit(as_of), (paid_year + 1 - as_of.year) * 12)
    fines = with_fine(
        get_patient_bills_for_payments(extracts, late_df),
        F.col("paid_on"),
        run_date,
        rules,
    )
    table = store[YEARLY_FINES]
    loads = store.stage_routed(
        fines.withColumn("paid_year", paid_year).to(table.schema),
        F.col("paid_year").cast("string"),
        {str(year): YEARLY_FINES for year in years},
    )
    table.publish(loads)
    log.info(
        "fines stored by year: %s",
        {y: load.measures["rows"] for y, load in loads.items()},
    )


def backfill_in_passes(
    extracts: Extracts, store: Store, as_of: date, rules: FineRules = FineRules()
) -> Iterator[list[int]]:
    """Load missing completed years in batches, oldest first, yielding the years in each batch.

    Every batch scans the visits, so the batch size quadruples each time. Failures surface early,
    and a long history still needs only a few scans.
    """
    late_df = extracts["payments"].where(
        is_paid_late() & (F.col("paid_on") < year_start(as_of))
    )
    years = late_df.agg(F.collect_set(F.year("paid_on"))).first()[0]
    loaded_years = store[YEARLY_FINES].parts()
    pending_years = sorted(year for year in years if str(year) not in loaded_years)
    batch_size = 1
    while pending_years:
        reload_fine_years(extracts, store, pending_years[:batch_size], as_of, rules)
        yield pending_years[:batch_size]
        pending_years = pending_years[batch_size:]
        batch_size = 4 * batch_size


@dated
def backfill_fines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    rules: FineRules = FineRules(),
) -> DataFrame:
    """Run or resume the backfill of ``yearly_fines``, and return the table."""
    store = Store(spark, output)
    list(backfill_in_passes(Extracts(spark, source), store, as_of, rules))
    return store[YEARLY_FINES].read()
