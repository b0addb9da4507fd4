"""Register Parquet directories as external tables in the session catalog.

The catalog stores Spark's bucketing metadata and resolves table names for readers.
Dropping an external table does not delete its files.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rulebatch.operators.keyed import NullKeys

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ParquetFolder:
    """A directory of Parquet files, bucketed by ``keys`` unless ``buckets`` is 0."""

    path: str
    schema: StructType
    keys: Sequence[str] = ()
    buckets: int = 0
    null_keys: NullKeys = NullKeys.MIXED

    def write(self, df: DataFrame, sort_by: Sequence[str]) -> None:
        """Write bucketed files, one per bucket if ``df`` is already partitioned to match."""
        with _temp_table_name(df.sparkSession) as name:
            writer = df.write.bucketBy(self.buckets, *self.keys).sortBy(*sort_by)
            writer.saveAsTable(name, format="parquet", path=self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files through the catalog so that Spark can use their bucketing."""
        with _temp_table_name(spark) as name:
            self.register(spark, name)
            return spark.table(name)

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the directory as an external table, unless ``name`` already exists."""
        bucket_clause = (
            f"CLUSTERED BY ({_column_list_sql(self.keys)}) INTO {self.buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}) USING parquet "
            f"{bucket_clause if self.buckets else ''} LOCATION {_quote_literal(self.path)}"
        )


def ensure_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> str:
    """Create the namespace if it is missing, at ``location`` if given, and return its location."""
    location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_name(namespace)} {location_clause}")
    return spark.catalog.getDatabase(namespace).locationUri


def show_as(
    spark: SparkSession,
    name: str,
    parts: Sequence[ParquetFolder],
    columns: Sequence[str],
    precedence: str | None = None,
) -> None:
    """Publish ``parts`` as the view ``namespace.table``, with later parts upserted by key.

    If ``precedence`` is set, a row supersedes only rows with an equal or lower value in that column.

    The view reads one external table per part. View updates are atomic and parts are immutable,
    so no session can hold a stale file listing. An existing table with the same name is renamed,
    because dropping it might delete its data.
    """
    namespace, table = name.rsplit(".", 1)
    ensure_namespace(spark, namespace)
    parts_by_table = {
        f"{table}_part_{uuid5(NAMESPACE_URL, part.path).hex}": part for part in parts
    }
    for part_table, part in parts_by_table.items():
        part.register(spark, _name(f"{namespace}.{part_table}"))
    existing_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    if existing_type not in (None, "VIEW"):
        backup_name = f"{name}_replaced_{uuid4().hex}"
        spark.sql(f"ALTER TABLE {_name(name)} RENAME TO {_name(backup_name)}")
        log.warning("%s was another table, which is now called %s", name, backup_name)
    tables = [_name(f"{namespace}.{part_table}") for part_table in parts_by_table]
    query = _build_merge_query(tables, parts[0], columns, precedence)
    spark.sql(
        f"{'ALTER' if existing_type == 'VIEW' else 'CREATE'} VIEW {_name(name)} AS {query}"
    )
    for existing_table in spark.catalog.listTables(
        namespace, f"{table}_part_{'[0-9a-f]' * 32}"
    ):
        if (
            existing_table.name not in parts_by_table
            and existing_table.tableType == "EXTERNAL"
        ):
            spark.sql(f"DROP TABLE {_name(f'{namespace}.{existing_table.name}')}")


def _build_merge_query(
    tables: Sequence[str],
    base: ParquetFolder,
    columns: Sequence[str],
    precedence: str | None,
) -> str:
    if not base.keys or len(tables) == 1:
        return " UNION ALL ".join(
            f"SELECT {_column_list_sql(columns)} FROM {table}" for table in tables
        )
    delta_selects = (
        f"SELECT *, {i} AS _part FROM {table}" for i, table in enumerate(tables[1:])
    )
    # Use subqueries: with a CTE, Spark would not recognise two reads as the same plan.
    base_sql = f"(SELECT *, -1 AS _part FROM {tables[0]})"
    deltas_sql = f"({' UNION ALL '.join(delta_selects)})"
    order_expr = f"struct({_name(precedence)}, _part)" if precedence else "_part"
    latest_values_sql = ", ".join(
        f"max_by({column}, {order_expr}) AS {column}" for column in map(_name, columns)
    )
    filtered_deltas_sql = _drop_superseded_sql(
        deltas_sql, base_sql, base, [*base.schema.names, "_part"], precedence
    )
    return f"""
        {_drop_superseded_sql(base_sql, deltas_sql, base, columns, precedence)}
        UNION ALL
        SELECT {latest_values_sql} FROM {f"({filtered_deltas_sql})" if precedence else deltas_sql}
        GROUP BY {_column_list_sql(base.keys)}
    """


def _drop_superseded_sql(
    left_sql: str,
    right_sql: str,
    base: ParquetFolder,
    columns: Sequence[str],
    precedence: str | None,
) -> str:
    """Build the SQL equivalent of ``keyed.drop_superseded`` for use in a view definition."""
    keys, precedence_conditions = [*map(_name, base.keys)], []
    if precedence:
        order_column = _name(precedence)
        precedence_conditions = [
            f"struct(rival.{order_column}, rival._part) > struct(own.{order_column}, own._part)"
        ]

    def build_anti_join(predicate, equality_op):
        key_conditions = [f"own.{key} {equality_op} rival.{key}" for key in keys]
        return f"""
            SELECT {_column_list_sql(columns)} FROM (SELECT * FROM {left_sql} WHERE {predicate}) AS own
            ANTI JOIN (SELECT * FROM {right_sql} WHERE {predicate}) AS rival
            ON {" AND ".join(key_conditions + precedence_conditions)}
        """

    if base.null_keys is not NullKeys.APART:
        return build_anti_join(
            "true", "=" if base.null_keys is NullKeys.ABSENT else "<=>"
        )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    return f"{build_anti_join(f'NOT ({has_null_key})', '=')} UNION ALL {build_anti_join(has_null_key, '<=>')}"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    is_session_catalog = spark.catalog.currentCatalog() == "spark_catalog"
    name = f"{'' if is_session_catalog else 'spark_catalog.default.'}rulebatch_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _name(dotted: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in dotted.split("."))


def _column_list_sql(columns: Sequence[str]) -> str:
    return ", ".join(map(_name, columns))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
