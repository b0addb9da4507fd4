"""Test helpers for building small extracts, comparing results and inspecting query plans."""

import math
import os
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rulebatch.sources.schemas import SCHEMAS

# Default process date for tests: the day after the sample extracts end.
AS_OF = date(2025, 3, 15)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,3)": pa.decimal128(5, 3),
    "decimal(18,3)": pa.decimal128(18, 3),
}


# Output columns that downstream consumers depend on, keyed by query name.
_RESULT_COLUMN_LINES = (
    Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
RESULT_COLUMNS = dict(line.split(": ") for line in _RESULT_COLUMN_LINES)


def create_df(
    spark: SparkSession, schema: str, values: Iterable[Sequence]
) -> DataFrame:
    arrow_schema = _arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in values]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def append_extract_file(folder, name: str, records: Sequence[dict]) -> None:
    """Append a Parquet file with the latest mtime to an extract. Missing columns are null."""
    schema = _arrow_schema(SCHEMAS[name])
    assert all(record.keys() <= set(schema.names) for record in records)
    directory = Path(folder) / f"{name}.parquet"
    directory.mkdir(exist_ok=True)
    file_index = len(list(directory.iterdir()))
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = directory / ".draft"
    pq.write_table(pa.Table.from_pylist(list(records), schema), temp_path)
    os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
    temp_path.rename(directory / f"{file_index:04d}.parquet")


def write_extracts(folder, **tables: Sequence[dict]) -> str:
    for name in SCHEMAS:
        append_extract_file(folder, name, tables.pop(name, []))
    assert not tables
    return str(folder)


def codes(list_name: str, names: dict[int, str | None]) -> list[dict]:
    return [
        dict(list_name=list_name, code=code, code_name=name)
        for code, name in names.items()
    ]


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sort_rows(
        tuple(row[c] for c in columns or df.columns) for row in collect_records(df)
    )


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect rows into a dict by a unique key. Values are tuples, or scalars for one column."""
    collected = rows(df, key, *columns)
    assert len({row[0] for row in collected}) == len(collected)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in collected}


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    return sorted(tuples, key=_null_safe_sort_key)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's extracts registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    with connect_duckdb(folder) as connection:
        relation = connection.sql(statement)
        assert df.columns == relation.columns, (df.columns, relation.columns)
        expected = sort_rows(relation.fetchall())
    actual = rows(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_declared_columns(df: DataFrame, query_name: str) -> None:
    actual = ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
    assert actual == RESULT_COLUMNS.get(query_name, actual)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def shuffle_partition_counts(df: DataFrame, key: str) -> list[int]:
    """Return the partition count of each shuffle whose partitioning keys include ``key``."""
    shuffle_pattern = rf"Arguments: hashpartitioning\(.*\b{key}#.*, (\d+)\), [A-Z]"
    return [*map(int, re.findall(shuffle_pattern, physical_plan(df)))]


def shuffled_scan_paths(df: DataFrame) -> str:
    """Return the space-separated paths of the Parquet scans that feed a shuffle."""

    def collect_paths(node, is_shuffled: bool) -> list[str]:
        if node.nodeName().startswith("Scan parquet"):
            return (
                [node.relation().location().rootPaths().toString()]
                if is_shuffled
                else []
            )
        children = (node.children().apply(i) for i in range(node.children().size()))
        is_shuffled = is_shuffled or node.nodeName() == "Exchange"
        return [
            path for child in children for path in collect_paths(child, is_shuffled)
        ]

    return " ".join(
        collect_paths(df._jdf.queryExecution().executedPlan().initialPlan(), False)
    )


def count_shuffled_rows(df: DataFrame, *columns: str) -> int:
    """Execute the query and count the rows written by shuffles containing all given columns."""

    def count_rows(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_rows(node.plan())
        children = (node.children().apply(i) for i in range(node.children().size()))
        is_match = node.nodeName() == "Exchange" and {*columns} <= {
            *node.schema().fieldNames()
        }
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_match else 0
        )
        return rows_written + sum(map(count_rows, children))

    df.collect()
    return count_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def _arrow_schema(schema: str) -> pa.Schema:
    columns = (column.split() for column in schema.split(", "))
    return pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return type(a) is type(b) and a == b


def _null_safe_sort_key(value):
    if isinstance(value, (tuple, list)):
        return True, [_null_safe_sort_key(item) for item in value]
    return value is not None, value
