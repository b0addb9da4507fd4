"""Batch and streaming readers for the raw extracts, using the declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulebatch.functions.dates import in_years
from rulebatch.sources.files import HadoopFileSystem
from rulebatch.sources.schemas import SCHEMAS, YEAR_COLUMNS

CATALOG_PREFIX = "catalog:"

# Column name prefix used for each code list in the extracts that reference it.
_CODE_PREFIXES = {
    "client_type": "type",
    "marital_status": "status",
    "specialty": "specialty",
    "unit": "unit",
}

# Validation cache: maps each extract path to the last revision that had all required columns.
_complete_revisions: dict[str, object] = {}


class SchemaMismatchError(ValueError):
    """Raised when an extract's columns or types do not match the declared schema."""


@dataclass(frozen=True, eq=False)
class Extracts:
    """Reader for the raw extracts in a source location.

    ``source`` is either a directory with one ``<name>.parquet`` file or directory per extract, or
    ``catalog:<database>`` for tables and views with those names in any of the session's catalogs.
    ``given`` holds DataFrame overrides for batch reads, such as a manually corrected extract.
    """

    spark: SparkSession
    source: str
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        """Read an extract without deduplicating it. All declared columns must be present."""
        return _conform_to_schema(self._read(name), name)

    def past_years(self, name: str, as_of: date, years: int = 1) -> DataFrame:
        """Read loans, visits or payments for the calendar years preceding the ``as_of`` year.

        If the extract is partitioned according to ``YEAR_COLUMNS``, other years are pruned.
        """
        (date_col, year_col), year_range = YEAR_COLUMNS[name], (
            as_of.year - years,
            as_of.year - 1,
        )
        df = self._read(name)
        if year_col in df.columns:
            df = df.where(F.col(year_col).between(*year_range))
        return _conform_to_schema(df, name).where(in_years(date_col, *year_range))

    def codes(self, list_name: str) -> DataFrame:
        """Return a code list as a lookup table, e.g. ``unit`` as ``unit_code``, ``unit_name``."""
        prefix = _CODE_PREFIXES[list_name]
        codes_df = self["code_lists"].where(F.col("list_name") == list_name)
        return codes_df.select("code", "code_name").toDF(
            f"{prefix}_code", f"{prefix}_name"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an extract as a stream, processing the oldest files first."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._database:
            return _conform_to_schema(reader.table(self._table(name)), name)
        self._check_files(name)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        path = self._path("{" + name + "}")
        return reader.schema(SCHEMAS[name]).parquet(path, recursiveFileLookup=True)

    def delivered(self) -> list[str]:
        """List the extracts available in the source. A job requires only the ones it reads."""
        if self._database:
            return [
                name
                for name in SCHEMAS
                if self.spark.catalog.tableExists(self._table(name))
            ]
        fs = HadoopFileSystem(self.spark, self.source)
        return [name for name in SCHEMAS if fs.exists(self._path(name))]

    def verify(self, *names: str) -> None:
        """Raise if the columns or types of any named extract differ from its declared schema."""
        for name in names:
            expected = StructType.fromDDL(SCHEMAS[name])
            actual = self._as_stored(name).drop(*YEAR_COLUMNS.get(name, ())[1:]).schema
            if _column_types(actual) != _column_types(expected):
                raise SchemaMismatchError(
                    f"{name} is stored as {actual.simpleString()}, not {expected.simpleString()}"
                )

    @property
    def _database(self) -> str | None:
        return (
            self.source.removeprefix(CATALOG_PREFIX)
            if self.source.startswith(CATALOG_PREFIX)
            else None
        )

    def _read(self, name: str) -> DataFrame:
        if self._database or name in self.given:
            return self._as_stored(name)
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        self._check_files(name)
        return df

    def _check_files(self, name: str) -> None:
        """Check once per revision for missing columns, which Spark would read as null."""
        path = self._path(name)
        fs = HadoopFileSystem(self.spark, self.source)
        if not fs.exists(path):
            return
        # If the file system cannot report changes, validate once per Extracts instance.
        revision = fs.revision(path) or self
        if _complete_revisions.get(path) == revision:
            return
        try:
            raw_df = self._as_stored(name)
        except AnalysisException as error:
            # A streaming source directory may still be empty.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        else:
            _require_columns(raw_df, name)
            _complete_revisions[path] = revision

    def _as_stored(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        if self._database:
            return self.spark.table(self._table(name))
        return self.spark.read.parquet(self._path(name))

    def _table(self, name: str) -> str:
        return f"{self._database}.{name}"

    def _path(self, name: str) -> str:
        return f"{self.source}/{name}.parquet"


def _require_columns(df: DataFrame, name: str) -> None:
    if missing := set(StructType.fromDDL(SCHEMAS[name]).names) - set(
        map(str.lower, df.columns)
    ):
        raise SchemaMismatchError(f"{name} lacks the columns {sorted(missing)}")


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    if df.schema == expected_schema:
        return df
    _require_columns(df, name)
    return df.select(*expected_schema.names).to(expected_schema)


def _column_types(schema: StructType) -> dict:
    return {field.name: field.dataType for field in schema}
