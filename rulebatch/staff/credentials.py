"""Usernames and initial passwords, derived from each employee's record.

Anyone who knows an employee's details can derive the password, so it is unsafe for real
authentication. Treat it as a placeholder to be changed at first login. This package never logs it.
Given a key, it is encrypted in the step that derives it, so plaintext is never written or shuffled.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.functions.dates import format_month_year, whole_years
from rulebatch.functions.sealing import Key
from rulebatch.functions.text import (
    full_name,
    concat_as_text,
    last_digits,
    chars_at,
    text_slice,
)
from rulebatch.operators.joins import join_codes
from rulebatch.operators.loads import LoadReport, reconcile_and_load
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.tables import IdempotencyKey, Store, Table, TableSpec

log = logging.getLogger(__name__)

_ACCOUNT_SCHEMA = "employee_id bigint, national_id bigint, check_digit string, full_name string, username string"
# Plaintext and encrypted specs for the same table. Once encrypted, it rejects plaintext loads.
CREDENTIALS = TableSpec("credentials", f"{_ACCOUNT_SCHEMA}, initial_password string")
ENCRYPTED_CREDENTIALS = TableSpec(
    "credentials", f"{_ACCOUNT_SCHEMA}, key_version int, sealed_password string"
)


@dataclass(frozen=True)
class CredentialRules:
    """Rules for generating usernames and initial passwords."""

    # Pairs of (marital status codes, surname character positions to use in the password).
    # Negative positions count from the end.
    surname_positions: tuple[tuple[tuple[int, ...], tuple[int, ...]], ...] = (
        ((10, 60), (1, 2)),
        ((20, 30), (1, -1)),
        ((40,), (-3, -2)),
        ((50,), (-1,)),
    )
    senior_years: int = 10

    def surname_letters(self) -> Column:
        """Select lowercase paternal surname letters by status. Empty for an unmapped status."""
        cases = (
            F.when(
                F.col("status_code").isin(*codes),
                chars_at("paternal_surname", *positions),
            )
            for codes, positions in self.surname_positions
        )
        return F.lower(concat_as_text(*cases))

    def tenure_tag(self, as_of: date) -> Column:
        """Return completed years of service, with an ``X`` suffix for junior staff."""
        tenure_years = whole_years("hired_on", as_of)
        return concat_as_text(
            tenure_years, F.when(tenure_years < self.senior_years, "X")
        )

    def username(self, as_of: date) -> Column:
        """Build a username from status, first name, salary, check digit and tenure: ``mMar7*0510``."""
        return concat_as_text(
            F.lower(text_slice("status_name", 1, 1)),
            text_slice("first_name", 1, 3),
            F.nullif(F.length("first_name"), F.lit(0)),
            F.lit("*"),
            F.col("salary") % 10,
            F.col("check_digit"),
            self.tenure_tag(as_of),
        )

    def initial_password(self, as_of: date) -> Column:
        """Build a password from national ID, birth year, salary, surname, employee ID and month."""
        return concat_as_text(
            text_slice(F.col("national_id").cast("string"), 3, 1),
            F.year("born_on") + 2,
            last_digits(F.col("salary").cast("decimal(20,0)") - 1, 3),
            self.surname_letters(),
            F.col("employee_id"),
            format_month_year(F.lit(as_of)),
        )


def get_eligible_employees(extracts: Extracts) -> DataFrame:
    """Return employees eligible for credentials: those with a known marital status code."""
    return join_codes(extracts["employees"], extracts.codes("marital_status"))


def credentials(
    employees_df: DataFrame,
    statuses_df: DataFrame,
    as_of: date,
    rules: CredentialRules = CredentialRules(),
) -> DataFrame:
    """Build the credentials rows, excluding employees with an unknown marital status code."""
    return join_codes(employees_df, statuses_df).select(
        "employee_id",
        "national_id",
        "check_digit",
        full_name().alias("full_name"),
        rules.username(as_of).alias("username"),
        rules.initial_password(as_of).alias("initial_password"),
    )


def reload_credentials(
    store: Store,
    employees_df: DataFrame,
    statuses_df: DataFrame,
    as_of: date,
    rules: CredentialRules = CredentialRules(),
    stamp: IdempotencyKey | None = None,
    key: Key | None = None,
) -> LoadReport:
    """Overwrite ``credentials`` and record ``as_of``, provided each employee gets exactly one row.

    With a ``key``, passwords are encrypted even in a load that is later rejected. If the table is
    already encrypted and the key is missing or older, return ``needs_key`` without writing.
    """
    table = store[ENCRYPTED_CREDENTIALS if key else CREDENTIALS]
    df = credentials(employees_df, statuses_df, as_of, rules)
    active_key_version = table.notes().get("key_version")
    if active_key_version is not None and (not key or key.version < active_key_version):
        log.warning(
            "credentials kept as it was: it is sealed under key %s", active_key_version
        )
        return LoadReport(
            "needs_key", table.read().limit(0), {"key_version": active_key_version}
        )
    metadata = {"as_of": as_of.isoformat()}
    if key:
        df, metadata["key_version"] = _encrypt_credentials(df, key), key.version
    return reconcile_and_load(
        table, df, employees_df, metadata, stamp, keys=["employee_id"]
    )


def change_key(table: Table, old_key: Key, new_key: Key) -> LoadReport:
    """Rotate the key by atomically re-encrypting all stored passwords. No extract is read.

    The outcome is ``wrong_key`` if any password cannot be decrypted with the old key. After
    rotation, files encrypted with the old key remain in the table's ``unused_folders``.
    """
    if new_key.version <= old_key.version or new_key.secret == old_key.secret:
        raise ValueError("the new key needs a higher version and another secret")
    current_df = table.read()
    active_key_version = table.notes().get("key_version")
    if active_key_version != old_key.version:
        return LoadReport(
            "wrong_key", current_df.limit(0), {"key_version": active_key_version}
        )
    df = _encrypt_credentials(decrypt_credentials(current_df, old_key), new_key)
    rules = {"wrong_key": F.isnull("sealed_password")}
    metadata = {"key_version": new_key.version}
    return reconcile_and_load(
        table, df, current_df, metadata, keys=["employee_id"], rules=rules
    )


def decrypt_credentials(df: DataFrame, key: Key) -> DataFrame:
    """Add a decrypted ``initial_password`` column, which is null where the key does not match."""
    password = key.unseal(
        df.sparkSession, F.col("sealed_password"), F.col("employee_id")
    )
    return df.withColumn("initial_password", password)


@dated
def employee_credentials(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    rules: CredentialRules = CredentialRules(),
    strict: bool = False,
    key: Key | None = None,
) -> DataFrame:
    """Generate usernames and initial passwords, and refresh ``credentials`` if row counts match.

    With a ``key``, passwords are stored and returned encrypted. Unless ``strict`` is set, the
    generated rows are returned even if the load is rejected.
    """
    extracts = Extracts(spark, source)
    employees_df = extracts["employees"]
    statuses_df = extracts.codes("marital_status")
    report = reload_credentials(
        Store(spark, output), employees_df, statuses_df, as_of, rules, key=key
    )
    return report.result(strict)


def _encrypt_credentials(df: DataFrame, key: Key) -> DataFrame:
    ciphertext = key.seal(
        df.sparkSession, F.col("initial_password"), F.col("employee_id")
    )
    encrypted_df = df.withColumns(
        {"key_version": F.lit(key.version), "sealed_password": ciphertext}
    )
    return encrypted_df.drop("initial_password")
