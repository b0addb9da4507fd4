"""Resolve collisions between generated usernames and detect usernames that change with tenure."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.dates import shift_months, whole_years
from rulebatch.functions.text import numbered_name
from rulebatch.operators.ordered import OrderedGroups
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.staff.credentials import CredentialRules, get_eligible_employees


@dated
def unique_usernames(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    rules: CredentialRules = CredentialRules(),
) -> DataFrame:
    """Assign each employee a unique login. On a collision, the lowest ID gets no suffix."""
    accounts_df = (
        get_eligible_employees(Extracts(spark, source))
        .select("employee_id", rules.username(as_of).alias("username"))
        .withColumn("folded", F.lower("username"))
    )
    ranked_df = (
        OrderedGroups.of(accounts_df, ["folded"], ["employee_id"])
        .running_sums(number=F.lit(1))
        .totals(sharers=F.lit(1))
        .rows()
    )
    login = numbered_name(F.col("folded"), F.col("number"))
    return ranked_df.select("employee_id", "username", "sharers", login.alias("login"))


@dated
def username_changes(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    rules: CredentialRules = CredentialRules(),
) -> DataFrame:
    """Return accounts whose generated username differs between ``as_of`` and a month earlier."""
    usernames_df = get_eligible_employees(Extracts(spark, source)).select(
        "employee_id",
        rules.username(shift_months(as_of, -1)).alias("old_username"),
        rules.username(as_of).alias("new_username"),
        whole_years("hired_on", as_of).alias("years_employed"),
    )
    return usernames_df.where(F.col("old_username") != F.col("new_username"))
