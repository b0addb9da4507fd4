"""Data quality audits of the extracts: constraints, control totals and referential integrity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.functions.money import sum_or_zero
from rulebatch.functions.rows import explode_rows
from rulebatch.functions.text import full_name
from rulebatch.operators.checks import check_constraints
from rulebatch.operators.keyed import union_all
from rulebatch.operators.partitions import (
    repartition_by_keys,
    repartition_for_grouping,
    partitions_for_key,
)
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.schemas import DEDUP_KEYS
from rulebatch.sources.scratch import create_literal_df

MAX_NAME_LENGTH = 50
PERSON_TABLES = ("bank_clients", "employees", "patients", "doctors")
# Other audited tables: table -> (required date column, key columns).
DATED_TABLES = {
    "loans": ("requested_on", ["loan_id"]),
    "installments": ("due_on", ["loan_id", "installment_no"]),
    "visits": ("visited_on", ["visit_id"]),
    "payments": ("due_on", ["visit_id"]),
}
PROFILED_TABLES = ("loans", "installments", "employees", "visits", "payments")

# Table -> foreign key column -> referenced table or code list.
FOREIGN_KEYS = {
    "bank_clients": {"type_code": "client_type"},
    "loans": {"client_id": "bank_clients"},
    "installments": {"loan_id": "loans"},
    "installment_postings": {"loan_id": "loans"},
    "deferral_requests": {"loan_id": "loans"},
    "employees": {"status_code": "marital_status"},
    "doctors": {"unit_code": "unit"},
    "visits": {
        "patient_id": "patients",
        "doctor_id": "doctors",
        "specialty_code": "specialty",
    },
    "payments": {"visit_id": "visits"},
}
PRIMARY_KEYS = {
    "bank_clients": "client_id",
    "loans": "loan_id",
    "patients": "national_id",
    "doctors": "national_id",
    "visits": "visit_id",
}
# Feed -> (event date column, recording timestamp column).
FEED_TIMES = {
    "loans": ("requested_on", "recorded_at"),
    "installment_postings": ("paid_on", "posted_at"),
    "visits": ("visited_on", "recorded_at"),
    "payments": ("paid_on", "recorded_at"),
}


def source_constraint_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the extract rows that violate each not-null, length and key constraint."""
    extracts = Extracts(spark, source)
    person_rules = {
        "name_missing": _is_empty("first_name") | _is_empty("paternal_surname"),
        "id_missing": F.isnull("national_id") | F.isnull("check_digit"),
        "name_too_long": F.length(full_name()) > MAX_NAME_LENGTH,
    }
    audits = {table: (person_rules, ["national_id"]) for table in PERSON_TABLES} | {
        table: ({"date_missing": F.isnull(date_col)}, key)
        for table, (date_col, key) in DATED_TABLES.items()
    }
    return union_all(
        check_constraints(extracts[table], rules, key).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, (rules, key) in audits.items()
    )


def source_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute control totals (counts, min and max) for each key, code and date column.

    Dates are encoded as epoch days so that one aggregation covers every column of every table.
    """
    extracts = Extracts(spark, source)
    column_metadata, unpivoted_dfs = [], []
    for table in PROFILED_TABLES:
        df, numeric_cols = extracts[table], {}
        for name, data_type in df.dtypes:
            if data_type in ("bigint", "int", "date"):
                numeric_cols[len(column_metadata)] = (
                    F.unix_date(name) if data_type == "date" else F.col(name)
                )
                column_metadata.append(
                    (len(column_metadata), table, name, data_type == "date")
                )
        unpivoted_dfs.append(_unpivot_values(df, numeric_cols))
    totals = (
        union_all(unpivoted_dfs)
        .groupBy("slot", "value")
        .count()
        .groupBy("slot")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnotnull("value"), F.col("count"))).alias("filled"),
            F.count("value").alias("distinct_values"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )

    def format_value(name: str) -> Column:
        date_string = F.date_from_unix_date(F.col(name).try_cast("int")).cast("string")
        return (
            F.when(F.col("is_date"), date_string)
            .otherwise(F.col(name).cast("string"))
            .alias(name)
        )

    count_cols = ["row_count", "filled", "distinct_values"]
    schema = "slot int, table_name string, column_name string, is_date boolean"
    profile = (
        create_literal_df(spark, column_metadata, schema)
        .join(totals, "slot", "left")
        .fillna(0, count_cols)
    )
    min_max_cols = format_value("lowest"), format_value("highest")
    return profile.select("table_name", "column_name", *count_cols, *min_max_cols)


def broken_reference_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows that jobs silently drop because of an unmatched foreign key or code.

    Rows are aggregated by value before the lookup, which reduces a hot key to a single row. That
    would not shrink a column that is also its table's key, so it is matched in bounded partitions.
    """
    extracts = Extracts(spark, source)
    reference_names = []
    foreign_key_dfs = []
    target_key_dfs = []
    shared_key_dfs = []
    for table, targets in FOREIGN_KEYS.items():
        df = extracts[table]
        dedup_key = DEDUP_KEYS.get(table)
        foreign_key_cols = {}
        for column, target in targets.items():
            slot = len(reference_names)
            reference_names.append((slot, f"{table}.{column}"))
            target_df = (
                extracts[target] if target in PRIMARY_KEYS else extracts.codes(target)
            )
            target_key = PRIMARY_KEYS.get(target, target_df.columns[0])
            if column == dedup_key == target_key:
                shared_key_dfs.append(
                    _match_key_values(df, target_df, target_key).withColumn(
                        "slot", F.lit(slot)
                    )
                )
            else:
                foreign_key_cols[slot] = F.col(column)
                target_key_dfs.append(
                    _unpivot_values(target_df, {slot: F.col(target_key)})
                )
        if foreign_key_cols:
            deduplicated = (
                repartition_for_grouping(df, dedup_key).dropDuplicates([dedup_key])
                if dedup_key
                else df
            )
            foreign_key_dfs.append(_unpivot_values(deduplicated, foreign_key_cols))
    value_counts = (
        union_all(
            [
                union_all(foreign_key_dfs).withColumn("is_use", F.lit(True)),
                *target_key_dfs,
            ]
        )
        .groupBy("slot", "value")
        .agg(
            F.count("is_use").alias("uses"),
            F.bool_or(F.isnull("is_use")).alias("is_known"),
        )
    )
    all_value_counts = union_all([value_counts, *shared_key_dfs])
    reference_count = F.col("uses")
    is_null = F.isnull("value")
    is_unmatched = ~is_null & ~F.col("is_known")
    totals = all_value_counts.groupBy("slot").agg(
        F.sum(reference_count).alias("checked_rows"),
        sum_or_zero(F.when(is_null, reference_count), "bigint").alias("null_rows"),
        sum_or_zero(F.when(is_unmatched, reference_count), "bigint").alias(
            "unmatched_rows"
        ),
        F.count_if(is_unmatched).alias("unmatched_values"),
    )
    references = create_literal_df(spark, reference_names, "slot int, reference string")
    return references.join(totals, "slot", "left").drop("slot").fillna(0)


def recording_lag_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report each feed's cumulative completeness by days of lag, to help schedule year-end runs."""
    extracts = Extracts(spark, source)
    lags = union_all(
        extracts[table]
        .dropna(subset=event_date_col)
        .dropDuplicates([DEDUP_KEYS[table]])
        .select(
            F.lit(table).alias("table_name"),
            F.greatest(F.datediff(recorded_at_col, event_date_col), F.lit(0)).alias(
                "lag_days"
            ),
        )
        for table, (event_date_col, recorded_at_col) in FEED_TIMES.items()
    )
    feed_window = Window.partitionBy("table_name")
    total_rows = F.sum("row_count")
    completeness = total_rows.over(feed_window.orderBy("lag_days")) / total_rows.over(
        feed_window
    )
    counts = lags.groupBy("table_name", "lag_days").agg(F.count("*").alias("row_count"))
    return counts.withColumn("share_recorded", completeness)


def _is_empty(name: str) -> Column:
    return F.isnull(name) | (F.col(name) == "")


def _match_key_values(
    source_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return each key ``value`` in either table, with ``uses`` (1 or 0) and ``is_known``."""
    all_keys = union_all(
        [source_df.select(key, F.lit(1).alias("use")), target_df.select(key)]
    )
    return (
        repartition_by_keys(
            all_keys, [key], partitions_for_key(key, source_df, target_df)
        )
        .groupBy(key)
        .agg(
            F.least(F.count("use"), F.lit(1)).alias("uses"),
            F.bool_or(F.isnull("use")).alias("is_known"),
        )
        .withColumnRenamed(key, "value")
    )


def _unpivot_values(df: DataFrame, cols_by_slot: dict[int, Column]) -> DataFrame:
    """Unpivot the given columns into one (``slot``, ``value``) row per input row and column."""
    slot_values = (
        (F.lit(slot), value.cast("bigint")) for slot, value in cols_by_slot.items()
    )
    return df.select(explode_rows(*slot_values).alias("slot", "value"))
