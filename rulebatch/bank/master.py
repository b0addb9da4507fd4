"""Deduplicate bank clients by national id, so that each id resolves to a single client."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulebatch.bank.loyalty import LoyaltyRules, client_points
from rulebatch.functions.text import NAME_COLUMNS
from rulebatch.operators.joins import join_codes, lookup
from rulebatch.operators.keyed import union_all
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.schemas import SCHEMAS
from rulebatch.sources.scratch import materialize
from rulebatch.sources.tables import Store, TableSpec

# The outputs are stored as parts of one table because they must be published atomically.
_PART_SCHEMAS = {
    "clients": f"{SCHEMAS['bank_clients']}, record_count bigint",
    "loans": f"{SCHEMAS['loans']}, former_client_id bigint",
    "removed": "client_id bigint, survivor_id bigint",
}
CLIENT_MASTER = TableSpec(
    "client_master",
    ", ".join(dict.fromkeys(", ".join(_PART_SCHEMAS.values()).split(", "))),
)


def read_master(store: Store, part: str) -> DataFrame:
    """Read the merged ``clients``, their ``loans``, or the ``removed`` client-to-survivor mapping."""
    return (
        store[CLIENT_MASTER]
        .read(part)
        .select(*StructType.fromDDL(_PART_SCHEMAS[part]).names)
    )


def deduplicate_clients(clients: DataFrame, client_types: DataFrame) -> DataFrame:
    """Merge clients into one record per national id, keeping the lowest client id.

    Clients with a null national id are not merged. Each field comes from the lowest client id that
    has a valid value, falling back to the surviving record.
    """

    def pick_first_valid(col_name: str, is_valid: Column) -> Column:
        return F.min_by(
            col_name, F.struct(~is_valid.eqNullSafe(True), "client_id")
        ).alias(col_name)

    known_types = client_types.select("type_code", F.lit(True).alias("is_listed"))
    fallback_key = F.when(F.isnull("national_id"), F.col("client_id"))
    return (
        join_codes(clients, known_types, "left")
        .groupBy("national_id", fallback_key.alias("alone"))
        .agg(
            F.min("client_id").alias("client_id"),
            *(
                pick_first_valid(name, F.trim(name) != "")
                for name in ("check_digit", *NAME_COLUMNS)
            ),
            pick_first_valid("type_code", F.col("is_listed")),
            F.count("*").alias("record_count"),
        )
        .drop("alone")
    )


@dated
def client_master_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date | None = None,
    rules: LoyaltyRules = LoyaltyRules(),
) -> DataFrame:
    """Merge clients who share a national id into ``client_master`` and reassign their loans.

    Loans with a null or unknown client id are left unchanged. Returns each merged client with the
    number of reassigned loans and the prior-year points before and after the merge.
    """
    extracts = Extracts(spark, source)
    store = Store(spark, output)
    clients = extracts["bank_clients"]
    loans = extracts["loans"]
    client_types = extracts.codes("client_type")
    survivors = materialize(deduplicate_clients(clients, client_types))
    survivor_ids = survivors.where(F.col("record_count") > 1).select(
        "national_id", "client_id"
    )
    survivor_ids = survivor_ids.withColumnRenamed("client_id", "survivor_id")
    id_mapping = materialize(
        lookup(clients, survivor_ids, ["national_id"], spread_by="client_id")
        .where(F.col("client_id") != F.col("survivor_id"))
        .select("client_id", "survivor_id")
    )
    deduped_loans = loans.dropDuplicates(["loan_id"])
    remapped_loans = lookup(
        deduped_loans,
        id_mapping,
        ["client_id"],
        "left",
        spread_by="loan_id",
        keys_from=loans,
    )
    remapped_loans = remapped_loans.withColumns(
        {
            "former_client_id": F.when(F.isnotnull("survivor_id"), F.col("client_id")),
            "client_id": F.coalesce("survivor_id", "client_id"),
        }
    )
    parts = zip(
        _PART_SCHEMAS,
        (survivors, remapped_loans.drop("survivor_id"), id_mapping),
        strict=True,
    )
    master_rows = union_all(df.withColumn("route", F.lit(name)) for name, df in parts)
    loads = store.stage_routed(
        master_rows, F.col("route"), dict.fromkeys(_PART_SCHEMAS, CLIENT_MASTER)
    )
    store[CLIENT_MASTER].publish(loads)

    merged_clients = read_master(store, "clients")
    merged_loans = read_master(store, "loans")
    points_before = (
        client_points(clients, client_types, loans, as_of, rules)
        .join(id_mapping, "client_id", "left")
        .groupBy(F.coalesce("survivor_id", "client_id").alias("client_id"))
        .agg(F.sum("points").alias("points_before"))
    )
    points_after = client_points(
        merged_clients, client_types, merged_loans, as_of, rules
    )
    reassigned_counts = (
        merged_loans.dropna(subset="former_client_id").groupBy("client_id").count()
    )
    return (
        merged_clients.join(
            reassigned_counts.toDF("client_id", "moved_loans"), "client_id", "left"
        )
        .fillna({"moved_loans": 0})
        .join(points_before, "client_id", "left")
        .join(
            points_after.select("client_id", F.col("points").alias("points_after")),
            "client_id",
            "left",
        )
    )
