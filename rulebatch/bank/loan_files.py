"""Ingest raw loan files with unquoted ``loan_id;client_id;DD/MM/YYYY;amount;product`` lines."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulebatch.operators.checks import violates_any
from rulebatch.operators.keyed import latest_per_key, merge_action, union_all
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize
from rulebatch.sources.tables import Load, IdempotencyKey, Store, TableSpec

log = logging.getLogger(__name__)

# Field names and types in file order, followed by the maximum digits for each numeric type.
FIELDS = {
    "loan_id": "bigint",
    "client_id": "bigint",
    "requested_on": "date",
    "requested_amount": "bigint",
    "product_code": "int",
}
_MAX_DIGITS = {"bigint": 18, "int": 9}
_FIRST_YEAR = 1900
_PADDING = " \t\r"

_LINE_SCHEMA = "line_id bigint, file_name string, status string"
_LOAN_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in FIELDS.items())

LINE_TABLES = {
    "accepted": TableSpec("staged_loans", f"{_LINE_SCHEMA}, {_LOAN_SCHEMA}"),
    "rejected": TableSpec(
        "quarantined_loan_lines", f"{_LINE_SCHEMA}, line_text string"
    ),
    "skipped": TableSpec("skipped_loan_lines", _LINE_SCHEMA),
}
LOAN_BOOK = TableSpec("loan_book", _LOAN_SCHEMA, keys=("loan_id",))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to each line, plus its typed fields if ``ok``. Malformed lines never raise."""
    split_lines = lines.withColumn("fields", F.split("line_text", ";"))
    raw_fields = split_lines.withColumns(
        {
            name: F.nullif(F.btrim(F.get("fields", index), F.lit(_PADDING)), F.lit(""))
            for index, name in enumerate(FIELDS)
        }
    )
    typed_fields = raw_fields.withColumns(
        {f"typed_{name}": _parse_field(name) for name in FIELDS}
    )
    parse_failures = {
        name: F.isnotnull(name) & F.isnull(f"typed_{name}") for name in FIELDS
    }
    is_bad_date = parse_failures.pop("requested_on")
    is_blank = F.isnull("line_text") | ((F.size("fields") == 1) & F.isnull("loan_id"))
    status = (
        F.when(is_blank | (F.col("loan_id") == "loan_id"), "skipped")
        .when(F.size("fields") != len(FIELDS), "field_count")
        .when(F.isnull("loan_id"), "missing_key")
        .when(violates_any(parse_failures), "bad_number")
        .when(is_bad_date, "bad_date")
        .otherwise("ok")
    )
    return typed_fields.withColumn("status", status).select(
        *lines.columns,
        "status",
        *(
            F.when(F.col("status") == "ok", F.col(f"typed_{name}")).alias(name)
            for name in FIELDS
        ),
    )


def stage_lines(store: Store, lines: DataFrame) -> dict[str, Load]:
    """Parse the lines once, stage them for ``LINE_TABLES`` and reconcile the row counts."""
    status = F.col("status")
    route = F.when(status == "ok", "accepted").when(status == "skipped", status)
    loads = store.stage_routed(
        parse_lines(lines), route.otherwise("rejected"), LINE_TABLES
    )
    row_counts = {name: load.measures["rows"] for name, load in loads.items()}
    lines_read = lines.count()
    if sum(row_counts.values()) != lines_read:
        raise RuntimeError(f"read {lines_read} loan file lines but wrote {row_counts}")
    log.info("%s loan file lines: %s", lines_read, row_counts)
    return loads


def loan_file_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load valid loan file lines into ``staged_loans`` and quarantine the invalid ones.

    Each run overwrites the previous run's rows. Returns every stored line with its status.
    """
    store = Store(spark, output)
    loads = stage_lines(store, Extracts(spark, source)["loan_file_lines"])
    for name, load in loads.items():
        store[LINE_TABLES[name]].replace(load)
    return union_all(load.stored for load in loads.values()).drop("line_text")


def merge_loan_files(
    extracts: Extracts, store: Store, idempotency_key: IdempotencyKey | None = None
) -> DataFrame:
    """Ingest the files and upsert their loans. Return each loan's latest line id and merge action."""
    loan_book = store[LOAN_BOOK]
    if not loan_book.exists():
        loan_book.replace(extracts["loans"].dropDuplicates(["loan_id"]))
    loan_file_ingest(extracts.spark, extracts.source, store.folder)
    staged_loans = store[LINE_TABLES["accepted"]].read().select(*FIELDS, "line_id")
    existing_loans = loan_book.read().select(
        "loan_id", F.struct(*FIELDS).alias("booked")
    )
    action = merge_action(F.isnotnull("booked"), F.col("booked"), F.struct(*FIELDS))
    changes = materialize(
        latest_per_key(staged_loans, ["loan_id"], ["line_id"])
        .join(existing_loans, "loan_id", "left")
        .select(*FIELDS, action.alias("action"), "line_id")
    )
    loan_book.add(changes.where(F.col("action") != "unchanged"), idempotency_key)
    return changes.select("loan_id", "action", "line_id")


def loan_book_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert new and restated loans into ``loan_book``, using the latest file line for each loan.

    The table is initialized from the loans extract. Returns the stored table with this run's merge
    action for each loan.
    """
    store = Store(spark, output)
    changes = merge_loan_files(Extracts(spark, source), store)
    return (
        store[LOAN_BOOK]
        .read()
        .join(changes, "loan_id", "left")
        .fillna({"action": "unchanged"})
    )


def _parse_field(name: str) -> Column:
    """Parse a field to its declared type, returning null if it is empty or invalid."""
    raw_value, data_type = F.col(name), FIELDS[name]
    if data_type != "date":
        is_number = raw_value.rlike(rf"\A-?[0-9]{{1,{_MAX_DIGITS[data_type]}}}\z")
        return F.when(is_number, raw_value.try_cast(data_type))
    date_parts = (
        F.substring(raw_value, 7, 4),
        F.substring(raw_value, 4, 2),
        F.substring(raw_value, 1, 2),
    )
    parsed_date = F.concat_ws("-", *date_parts).try_cast("date")
    return F.when(
        raw_value.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
        & (F.year(parsed_date) >= _FIRST_YEAR),
        parsed_date,
    )
