"""Alphabetical listings of the fines and the roster, using locale-aware collation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.clinic.fines import LATE_PAYMENTS, load_order, prior_year_fines
from rulebatch.clinic.roster import SERVICE_ROSTER, RosterRules, build_prior_year_roster
from rulebatch.operators.ordered import add_sequential_id
from rulebatch.process_date import dated
from rulebatch.session import run_concurrently
from rulebatch.sources.extracts import Extracts

# Ignores case, accents and Unicode normalization form, but sorts ñ as a separate letter after n.
SPANISH_COLLATION = "es_CI_AI"


@dated
def clinic_alphabetical_lists(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    collation: str = SPANISH_COLLATION,
) -> DataFrame:
    """Number the fines and the roster in alphabetical order, using Spanish collation by default.

    Sorting by code point would put ``Álvarez`` and ``bravo`` after ``Zapata``. Ties are broken by
    ``row_id``: the visit id or the doctor's national id. Names are returned unmodified.
    """
    extracts = Extracts(spark, source)
    rules = RosterRules(collation=collation)
    late_bills = prior_year_fines(extracts, as_of).select(
        "visit_id", "due_on", "paternal_surname"
    )
    fines, roster = run_concurrently(
        spark,
        lambda: add_sequential_id(late_bills, "entry_no", load_order(collation)),
        lambda: build_prior_year_roster(extracts, as_of, rules).rows,
    )
    surname_col = "paternal_surname"
    return (
        fines.select(F.lit(LATE_PAYMENTS.name), "visit_id", "entry_no", surname_col)
        .union(
            roster.select(
                F.lit(SERVICE_ROSTER.name), "national_id", "roster_id", surname_col
            )
        )
        .toDF("target", "row_id", "entry_no", surname_col)
    )
