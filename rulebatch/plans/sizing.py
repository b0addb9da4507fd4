"""Precompute row counts of the large clinic extracts for reuse across jobs and process dates.

By default, the fines and roster jobs each scan a year of rows just to size their partitions.
Inside ``shared_measures`` they reuse these cached counts, provided they select the same rows.
"""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import functions as F

from rulebatch.clinic.fines import is_paid_late, get_prior_year_late_payments
from rulebatch.functions.dates import in_prior_year
from rulebatch.operators.partitions import profile_subsets
from rulebatch.sources.extracts import Extracts


def count_visits(extracts: Extracts, *run_dates: date) -> None:
    """Count all visits for the fines job and each date's subset for the roster job in one scan."""
    predicates = {
        as_of: in_prior_year("visited_on", as_of) & F.isnotnull("doctor_id")
        for as_of in run_dates
    }
    subsets = {
        extracts.past_years("visits", as_of).where(predicates[as_of]): predicates[as_of]
        for as_of in run_dates
    }
    visits = extracts["visits"].withColumnRenamed("patient_id", "national_id")
    profile_subsets(visits, ["national_id", "visit_id"], subsets)


def count_late_payments(extracts: Extracts, *run_dates: date) -> None:
    """Count the late payments subject to a fine for each process date."""
    subsets = {
        get_prior_year_late_payments(extracts, as_of): in_prior_year("paid_on", as_of)
        for as_of in run_dates
    }
    late_payments = extracts["payments"].where(
        is_paid_late() & reduce(or_, subsets.values())
    )
    profile_subsets(late_payments, ["visit_id"], subsets)
