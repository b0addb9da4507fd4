"""Date helpers for reporting periods, completed years and month arithmetic."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The maximum representable date, 2^31 - 1 days after the Unix epoch.
_LAST_YEAR = 5_881_580
_LAST_MONTH = 7
_LAST_DAY = 11
_DAYS_IN_400_YEARS = 146_097


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month ``month_offset`` months after ``day``."""
    return month_start(day, month_offset + 1) - timedelta(days=1)


def shift_months(day: date, months: int) -> date:
    """Shift a date by ``months``, clamping to the last day of the target month."""
    end = month_end(day, months)
    return end.replace(day=min(day.day, end.day))


def year_start(day: date, year_offset: int = 0) -> date:
    """Return 1 January of the year ``year_offset`` years after ``day``."""
    return date(day.year + year_offset, 1, 1)


def in_period(column: str, start: Column | date, end: Column | date) -> Column:
    """Check whether a date is between ``start`` (inclusive) and ``end`` (exclusive)."""
    day = F.col(column)
    return (day >= F.lit(start)) & (day < F.lit(end))


def in_years(column: str, first_year: int, last_year: int) -> Column:
    """Test a date against an inclusive year range. Unlike ``year(...)``, allows filter pushdown."""
    start, end = (
        F.lit(f"{year:04d}-01-01").cast("date") for year in (first_year, last_year + 1)
    )
    return in_period(column, start, end)


def in_prior_year(column: str, as_of: date) -> Column:
    """Check whether a date is in the calendar year before ``as_of``."""
    return in_years(column, as_of.year - 1, as_of.year - 1)


def is_unpaid_on(day: Column | date) -> Column:
    """Check whether an installment or bill was still unpaid at the end of ``day``."""
    return F.isnull("paid_on") | (F.col("paid_on") > F.lit(day))


def explode_date_range(start: date, end: date) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(F.lit(start), F.lit(end)))


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(day) * 12 + F.month(day)


def format_month_year(day: Column | str) -> Column:
    """Format a date as unpadded month and year, e.g. ``32025`` for March 2025."""
    return F.concat(F.month(day).cast("string"), F.year(day).cast("string"))


def whole_years(start: Column | str, end: Column | date) -> Column:
    """Return completed years, truncated toward zero. Two month ends count as the same day."""
    return (F.months_between(F.lit(end), start) / 12).cast("int")


def step_months(day: Column, months: Column) -> Column:
    """Advance a due date by one month, ``months`` times, applying the end-of-month rule.

    30 January advances to 28 February and then to 31 March, whereas ``add_months`` gives 30 March.
    A date stays at month end from the first month whose length is at most its day of month. That
    can only be one of the first three months or the next two Februaries, so no loop is needed.
    """
    # The calendar repeats every 400 years. Look ahead from an early cycle to avoid overflow.
    base_date = F.date_from_unix_date(F.unix_date(day) % _DAYS_IN_400_YEARS)
    day_of_month = F.dayofmonth(base_date)
    months_to_feb = (14 - F.month(base_date)) % 12
    first_month_end_offset = F.least(
        *(
            F.when(
                day_of_month >= F.dayofmonth(F.last_day(F.add_months(base_date, n))), n
            )
            for n in (F.lit(0), F.lit(1), F.lit(2), months_to_feb, months_to_feb + 12)
        )
    )
    shifted = F.add_months(day, months)
    return F.when(first_month_end_offset <= months, F.last_day(shifted)).otherwise(
        shifted
    )


def months_until_overflow(day: Column) -> Column:
    """Return how many months can be added to a date before it overflows 32 bits."""
    overflows_last_month = (F.dayofmonth(day) > _LAST_DAY).cast("int")
    return _LAST_YEAR * 12 + _LAST_MONTH - overflows_last_month - month_index(day)
