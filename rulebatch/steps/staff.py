"""Intermediate steps of the credentials job."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.dates import format_month_year, whole_years
from rulebatch.functions.text import full_name, last_digits, text_slice
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.staff.credentials import CredentialRules, get_eligible_employees

_RULES = CredentialRules()


def employment_records(spark: SparkSession, source: str) -> DataFrame:
    """Return employee IDs, dates and salaries without reading the name columns."""
    employees = Extracts(spark, source)["employees"]
    return employees.select(
        "employee_id", "national_id", "hired_on", "born_on", "salary"
    )


def employee_count(spark: SparkSession, source: str) -> DataFrame:
    """Return the employee count used to reconcile a credentials load."""
    return Extracts(spark, source)["employees"].agg(
        F.count("employee_id").alias("employees")
    )


def first_employee(spark: SparkSession, source: str) -> DataFrame:
    """Return the employee with the lowest ID."""
    return Extracts(spark, source)["employees"].orderBy("employee_id").limit(1)


def employee_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Return each eligible employee's marital status code and name."""
    employees = get_eligible_employees(Extracts(spark, source))
    return employees.select("employee_id", "status_code", "status_name")


def employee_names(spark: SparkSession, source: str) -> DataFrame:
    """Concatenate each employee's four name fields into a full name."""
    return _derive_employee_columns(spark, source, full_name=full_name())


def name_slices(spark: SparkSession, source: str) -> DataFrame:
    """Extract each employee's first name prefix and paternal surname suffix."""
    return _derive_employee_columns(
        spark,
        source,
        name_start=text_slice("first_name", 1, 3),
        surname_end=text_slice("paternal_surname", -3, 3),
    )


def password_letters(spark: SparkSession, source: str) -> DataFrame:
    """Extract the surname letters for each employee's password, based on marital status."""
    return _derive_employee_columns(spark, source, letters=_RULES.surname_letters())


def credential_digits(spark: SparkSession, source: str) -> DataFrame:
    """Extract the credential digits from each employee's national ID and salary."""
    return _derive_employee_columns(
        spark,
        source,
        third_id_digit=text_slice(F.col("national_id").cast("string"), 3, 1),
        salary_remainder=F.col("salary") % 10,
        salary_digits=last_digits(F.col("salary"), 3),
    )


def hiring_months(spark: SparkSession, source: str) -> DataFrame:
    """Return each employee's hire year and month, separately and as a formatted string."""
    hired_on = F.col("hired_on")
    return _derive_employee_columns(
        spark,
        source,
        hired_year=F.year(hired_on),
        hired_month=F.month(hired_on),
        stamp=format_month_year(hired_on),
    )


@dated
def started_by_process_date(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return the run's shared process date and whether each employee was hired on or before it."""
    return _derive_employee_columns(
        spark, source, as_of=F.lit(as_of), started=F.col("hired_on") <= as_of
    )


@dated
def employee_years(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return each employee's age and tenure in completed years."""
    age, tenure = (whole_years(date_col, as_of) for date_col in ("born_on", "hired_on"))
    return _derive_employee_columns(spark, source, age=age, years_employed=tenure)


@dated
def tenure_tags(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Return each employee's tenure-based username suffix."""
    return _derive_employee_columns(spark, source, tenure_tag=_RULES.tenure_tag(as_of))


@dated
def derived_usernames(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Derive each eligible employee's username."""
    employees = get_eligible_employees(Extracts(spark, source))
    return employees.select("employee_id", _RULES.username(as_of).alias("username"))


@dated
def derived_passwords(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Derive each eligible employee's initial password. Not secure for real authentication."""
    password = _RULES.initial_password(as_of).alias("initial_password")
    return get_eligible_employees(Extracts(spark, source)).select(
        "employee_id", password
    )


def _derive_employee_columns(
    spark: SparkSession, source: str, **columns: Column
) -> DataFrame:
    return (
        Extracts(spark, source)["employees"]
        .withColumns(columns)
        .select("employee_id", *columns)
    )
