"""Versioned output tables that follow the write-audit-publish pattern.

Overwriting a Parquet directory deletes the old data before the new data is validated. Instead, each
load is a regular Spark write to its own directory, and a versioned JSON manifest lists the
directories that make up the table::

    late_payments/loads/<id>/part-*.parquet
    late_payments/versions/0000000002.json

Creating the manifest is the only step visible to readers, so a rejected or interrupted load leaves
the table unchanged. A table supports one writer at a time, and its files are never deleted.

Upserts write only the changed rows, which are merged on read. The base data is bucketed, so reads
shuffle the changes into matching buckets without shuffling the base.
"""

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from math import ceil
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rulebatch.operators.checks import violates_any, not_null
from rulebatch.operators.joins import estimated_bytes, is_small, shuffle_partitions
from rulebatch.operators.keyed import (
    NullKeys,
    latest_per_key,
    drop_superseded,
    union_all,
)
from rulebatch.sources.external import ParquetFolder, show_as
from rulebatch.sources.files import HadoopFileSystem
from rulebatch.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

# Merge appended parts once this many of the same generation accumulate. This keeps both the part
# count and the write amplification logarithmic in the number of loads.
PARTS_PER_MERGE = 8
# Target bucket size for the base. The bucket count is capped at the shuffle partition count.
BUCKET_BYTES = 8 * 2**20
# Compact into a new base once the changed rows exceed both the base row count and this threshold.
MIN_FOLDED_ROWS = 1_000_000

_ROUTED = "_routed"

TableMetadata = Mapping[str, object]


@dataclass(frozen=True)
class TableSpec:
    """Schema, keys and storage layout of an output table.

    With ``keys``, the table has one row per key: the most recently added or, with ``precedence``,
    the one with the highest value in that column (nulls rank lowest, and the later row wins ties).
    Files are sorted by ``sort_by`` to enable data skipping for selective filters.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    precedence: str | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def has_base(self) -> bool:
        """Whether the first part is a base that can be bucketed, with later parts as upserts."""
        is_plain_parquet = self.file_format == "parquet" and not (
            self.partition_by or self.options
        )
        return bool(self.keys) and is_plain_parquet


class IdempotencyKey(NamedTuple):
    """Identifies a run or streaming micro-batch so that a table can detect duplicate writes."""

    writer: str
    batch: int = 0


@dataclass(frozen=True)
class Load:
    """Data staged for a table. ``measures`` holds the write metrics, including a ``rows`` count.

    ``buckets`` is set for a large base, whose metrics also include a ``null_keys`` row count.
    """

    folder: str
    stored: DataFrame
    measures: Mapping[str, object]
    buckets: int | None = None


@dataclass
class _Version:
    number: int = 0
    spec: dict[str, object] = field(default_factory=dict)
    parts: dict[str, str] = field(default_factory=dict)
    stamps: dict[str, int] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)
    generations: dict[str, int] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    buckets: dict[str, int | None] = field(default_factory=dict)
    null_keys: dict[str, int] = field(default_factory=dict)
    listing: dict[str, object] | None = None

    @staticmethod
    def file(path: str, number: int) -> str:
        return f"{path}/versions/{number:010d}.json"

    @classmethod
    def latest(cls, fs: HadoopFileSystem, path: str, last_seen: int = 0) -> "_Version":
        """Load the latest version. Numbers are contiguous, so exponential search avoids listing."""
        step = 1
        while step:
            if fs.exists(cls.file(path, last_seen + step)):
                last_seen, step = last_seen + step, 2 * step
            else:
                step //= 2
        return (
            cls(**json.loads(fs.read_text(cls.file(path, last_seen))))
            if last_seen
            else cls()
        )


class Table:
    """An output table made up of named parts, each corresponding to one published load."""

    def __init__(self, spark: SparkSession, store_folder: str, spec: TableSpec):
        self.spark = spark
        self.path = f"{store_folder}/{spec.name}"
        self.spec = spec
        self.schema = StructType.fromDDL(spec.schema)
        self._store_folder = store_folder
        self._files = HadoopFileSystem(spark, store_folder)
        self._known_version = 0

    def exists(self) -> bool:
        """Return whether any load has been published."""
        return bool(self._current().parts)

    def parts(self) -> list[str]:
        """Return the names of the table's parts, oldest first."""
        return list(self._current().parts)

    def notes(self) -> TableMetadata:
        """Return the metadata that writers committed with their data."""
        return self._current().notes

    def has(self, stamp: IdempotencyKey | None) -> bool:
        """Return whether the idempotency key was already committed. Always False without a key."""
        if stamp is None:
            return False
        latest_batch = self._current().stamps.get(stamp.writer, -1)
        if latest_batch > stamp.batch:
            # Only the latest batch is ever replayed. Skipping an earlier one would lose its rows.
            raise RuntimeError(
                f"{self.spec.name} is ahead of {stamp}; was its checkpoint reset?"
            )
        return latest_batch == stamp.batch

    def refuse_repeat(self, stamp: IdempotencyKey | None) -> None:
        """Raise if the idempotency key was already committed."""
        if self.has(stamp):
            raise ValueError(f"{self.spec.name} already has the rows of {stamp}")

    def read(self, *parts: str) -> DataFrame:
        """Read a snapshot of the table or the named parts. Later loads do not affect the result."""
        version, keys = self._current(), [*self.spec.keys]
        part_names = list(parts or version.parts)
        folders = [version.parts[name] for name in part_names]
        if not keys or len(folders) < 2:
            return self._scan(folders)
        change_dfs = (self._scan([folder]) for folder in folders[1:])
        changes_df = union_all(
            df.withColumn("_part", F.lit(i)) for i, df in enumerate(change_dfs)
        )
        base_part = self._part(version, part_names[0])
        base_df = (
            base_part.read(self.spark) if base_part.buckets else self._scan(folders[:1])
        )
        base_df = base_df.withColumn("_part", F.lit(-1))
        order_by = [self.spec.precedence, "_part"] if self.spec.precedence else []
        retained_df = drop_superseded(
            base_df, changes_df, keys, order_by, base_part.null_keys
        )
        if order_by:
            # Join before aggregating, or the base would be shuffled to match the aggregate.
            changes_df = drop_superseded(
                changes_df, base_df, keys, order_by, base_part.null_keys
            )
        latest_df = (
            latest_per_key(changes_df, keys, order_by or ["_part"])
            if len(folders) > 2
            else changes_df
        )
        return retained_df.unionByName(latest_df).select(*self.schema.names)

    def stage(self, rows: DataFrame, **measures: Column) -> Load:
        """Write rows with the declared schema without publishing them. Missing columns are null."""
        return self._write(rows, measures)

    def staged(self, folder: str, measures: Mapping[str, object]) -> Load:
        """Return a ``Load`` for data that is already staged, possibly by an interrupted run."""
        return Load(folder, self._scan([folder]), measures)

    def publish(
        self,
        parts: Mapping[str, Load],
        *,
        dropping: Iterable[str] = (),
        stamp: IdempotencyKey | None = None,
        notes: TableMetadata | None = None,
        generation: int = 0,
        listing: TableMetadata | None = None,
    ) -> None:
        """Atomically commit staged loads. Each replaces any existing part with the same name."""
        version = self._current()
        version.number += 1
        version.spec = asdict(self.spec) if parts or not version.spec else version.spec
        for name in dropping:
            del version.parts[name]
            for stats in (
                version.generations,
                version.rows,
                version.buckets,
                version.null_keys,
            ):
                stats.pop(name, None)
        for name, load in parts.items():
            version.parts[name], version.generations[name] = load.folder, generation
            version.rows[name], version.buckets[name] = (
                load.measures["rows"],
                load.buckets,
            )
            version.null_keys[name] = load.measures.get("null_keys", 0)
        version.listing = listing or version.listing
        version.stamps.update([stamp] if stamp else [])
        version.notes.update(notes or {})
        manifest_path = _Version.file(self.path, version.number)
        self._files.create(
            manifest_path, json.dumps(asdict(version), indent=1).encode()
        )
        self._show(version)

    def list_as(self, name: str, hiding: Sequence[str] = ()) -> None:
        """Register the table in the session catalog and refresh the entry on every later commit.

        Call this again to repair an entry after an interrupted run, or to add it to a new catalog.
        """
        version = self._current()
        catalog_entry = {"name": name, "hiding": [*hiding]}
        if version.listing == catalog_entry:
            self._show(version)
        else:
            self.publish({}, listing=catalog_entry)

    def note(self, notes: TableMetadata) -> None:
        """Update the table metadata without changing the data."""
        self.publish({}, notes=notes)

    def replace(
        self,
        rows: DataFrame | Load,
        notes: TableMetadata | None = None,
        stamp: IdempotencyKey | None = None,
    ) -> Load:
        """Overwrite the entire table with ``rows``."""
        load = rows if isinstance(rows, Load) else self._stage_whole(rows)
        self.publish(
            {load.folder: load}, dropping=self.parts(), stamp=stamp, notes=notes
        )
        return load

    def replace_where(self, condition: Column, rows: DataFrame) -> Load:
        """Overwrite the rows that match ``condition`` in a table without keys.

        Parts with no matching rows are not rewritten, and the new rows go into a separate part.
        """
        affected_parts = [
            name
            for name in self.parts()
            if not self.read(name).where(condition).isEmpty()
        ]
        load = self.stage(rows)
        loads = {load.folder: load}
        is_retained = ~condition.eqNullSafe(True)
        if (
            affected_parts
            and not (
                retained_df := self.read(*affected_parts).where(is_retained)
            ).isEmpty()
        ):
            retained_load = self.stage(retained_df)
            loads[retained_load.folder] = retained_load
        self.publish(loads, dropping=affected_parts)
        return load

    def add(
        self,
        rows: DataFrame | Load,
        stamp: IdempotencyKey | None = None,
        notes: TableMetadata | None = None,
    ) -> Load:
        """Incrementally append the rows, or upsert them if the table has keys."""
        self.refuse_repeat(stamp)
        load = rows if isinstance(rows, Load) else self.stage(rows)
        should_add_part = load.measures["rows"] or not self.exists()
        self.publish(
            {load.folder: load} if should_add_part else {}, stamp=stamp, notes=notes
        )
        if self._needs_new_base():
            self.compact()
        self._merge_latest_parts()
        return load

    def compact(self) -> None:
        """Rewrite the table as a single part."""
        self.replace(self.read())

    def load_path(self, folder: str) -> str:
        """Return the path to a load's data files."""
        is_routed = folder.startswith(_ROUTED)
        return (
            f"{self._store_folder}/{folder}"
            if is_routed
            else f"{self.path}/loads/{folder}"
        )

    def unused_folders(self) -> list[str]:
        """List paths of replaced, rejected and interrupted loads for external retention cleanup."""
        active_folders = set(self._current().parts.values())
        all_folders = [
            *self._files.find(f"{self.path}/loads", "*"),
            *self._files.find(self._store_folder, self._routed_folder("*", "*")),
        ]
        return [
            self.load_path(folder)
            for folder in all_folders
            if folder not in active_folders
        ]

    def _stage_whole(self, rows: DataFrame) -> Load:
        if not self.spec.has_base or is_small(rows):
            return self.stage(rows)
        buckets = min(
            ceil(estimated_bytes(rows) / BUCKET_BYTES) or 1, shuffle_partitions(rows)
        )
        null_key_count = F.count_if(violates_any(not_null(self.spec.keys)))
        return replace(
            self._write(rows, {"null_keys": null_key_count}, buckets), buckets=buckets
        )

    def _write(
        self, rows: DataFrame, measures: Mapping[str, Column], buckets: int = 0
    ) -> Load:
        folder = uuid4().hex
        observation = Observation()
        spec = self.spec
        metric_cols = [metric.alias(name) for name, metric in measures.items()]
        rows = rows.to(self.schema)
        if buckets:
            rows = rows.repartition(buckets, *spec.keys)
        elif spec.sort_by:
            rows = rows.sortWithinPartitions(*spec.partition_by, *spec.sort_by)
        observed_df = rows.observe(
            observation, F.count("*").alias("rows"), *metric_cols
        )
        try:
            if buckets:
                self._folder(folder, buckets).write(
                    observed_df, spec.sort_by or spec.keys
                )
            else:
                writer = observed_df.write.format(spec.file_format).options(
                    **spec.options
                )
                writer.partitionBy(*spec.partition_by).save(self.load_path(folder))
        except Exception:
            log.error("%s kept as it was: its new rows could not be written", spec.name)
            raise
        return self.staged(folder, observation.get)

    def _needs_new_base(self) -> bool:
        """Return whether a read would shuffle a large base, or more changed rows than base rows."""
        version = self._current()
        base_part, *change_parts = version.parts
        if not (self.spec.has_base and change_parts):
            return False
        changed_row_count = sum(version.rows.get(name, 0) for name in change_parts)
        if changed_row_count > max(version.rows.get(base_part, 0), MIN_FOLDED_ROWS):
            return True
        return not version.buckets.get(base_part) and not is_small(self.read(base_part))

    def _show(self, version: _Version) -> None:
        if version.listing and version.parts:
            table = Table(self.spark, self._store_folder, TableSpec(**version.spec))
            parts = [table._part(version, name) for name in version.parts]
            columns = [
                name
                for name in table.schema.names
                if name not in version.listing["hiding"]
            ]
            show_as(
                self.spark,
                version.listing["name"],
                parts,
                columns,
                table.spec.precedence,
            )

    def _part(self, version: _Version, name: str) -> ParquetFolder:
        folder = self._folder(version.parts[name], version.buckets.get(name) or 0)
        if not folder.buckets:
            return folder
        null_keys = NullKeys.APART if version.null_keys.get(name) else NullKeys.ABSENT
        return replace(folder, null_keys=null_keys)

    def _folder(self, folder: str, buckets: int) -> ParquetFolder:
        path = self._files.qualified(self.load_path(folder))
        return ParquetFolder(path, self.schema, self.spec.keys, buckets)

    def _merge_latest_parts(self) -> None:
        """Compact the latest parts, excluding the first, which usually holds most of the data."""
        version = self._current()
        latest_parts = list(version.parts)[1:][-PARTS_PER_MERGE:]
        generations = {version.generations.get(name, 0) for name in latest_parts}
        if len(latest_parts) == PARTS_PER_MERGE and len(generations) == 1:
            load = self.stage(self.read(*latest_parts))
            self.publish(
                {load.folder: load},
                dropping=latest_parts,
                generation=generations.pop() + 1,
            )
            self._merge_latest_parts()

    def _routed_folder(self, write_id: str, route: str) -> str:
        return f"{_ROUTED}/{write_id}/table={self.spec.name}/route={route}"

    def _routed_load(self, write_id: str, route: str, rows: int) -> Load:
        folder = self._routed_folder(write_id, route)
        if not rows:
            self._files.make_folder(self.load_path(folder))
        return self.staged(folder, {"rows": rows})

    def _current(self) -> _Version:
        version = _Version.latest(self._files, self.path, self._known_version)
        self._known_version = version.number
        return version

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [self.load_path(folder) for folder in folders]
        if not paths:
            return self.spark.range(0).limit(0).to(self.schema)
        reader = self.spark.read.format(self.spec.file_format).options(
            **self.spec.options
        )
        reader = reader.schema(self.schema)
        if self.spec.partition_by:
            return union_all(reader.load(path) for path in paths).select(
                *self.schema.names
            )
        return reader.load(paths)


class Store:
    """A job's output directory, with one subdirectory per table. Defaults to a new scratch path."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or scratch_folder(spark)

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.folder, spec)

    def read(self, name: str) -> DataFrame:
        """Read a published table by name, using the schema from its most recent write."""
        spec = _Version.latest(
            HadoopFileSystem(self.spark, self.folder), f"{self.folder}/{name}"
        ).spec
        if not spec:
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        return self[TableSpec(**spec)].read()

    def stage_routed(
        self, rows: DataFrame, route: Column, targets: Mapping[str, TableSpec]
    ) -> dict[str, Load]:
        """Stage one load per ``route`` value in a single pass over the rows.

        ``route`` must always evaluate to a key of ``targets``. The targets must be Parquet tables
        with the same partition columns, and each reads only the columns in its own schema. Files
        stay where they were written, because a move requires a copy on object stores.
        """
        (partition_by,) = {spec.partition_by for spec in targets.values()}
        sort_by = dict.fromkeys(
            name for spec in targets.values() for name in spec.sort_by
        )
        predicates = {name: F.col("route") == name for name in targets}
        table_name = F.coalesce(
            *(F.when(predicates[name], spec.name) for name, spec in targets.items())
        )
        write_id = uuid4().hex
        observation = Observation()
        partition_cols = ["table", "route", *partition_by]
        path = f"{_ROUTED}/{write_id}"
        static_partition_cols = []
        if len(targets) == 1:
            # Sorting by route buffers all of a task's rows and is unnecessary for a single route.
            ((route_name, spec),) = targets.items()
            path = self[spec]._routed_folder(write_id, route_name)
            static_partition_cols = ["table", "route"]
            partition_cols = [*partition_by]
        routed_df = rows.withColumn("route", route).withColumn("table", table_name)
        if partition_cols or sort_by:
            routed_df = routed_df.sortWithinPartitions(*partition_cols, *sort_by)
        (
            routed_df.observe(
                observation,
                *(F.count_if(predicates[name]).alias(name) for name in targets),
            )
            .drop(*static_partition_cols)
            .write.parquet(f"{self.folder}/{path}", partitionBy=partition_cols)
        )
        row_counts = observation.get
        return {
            name: self[spec]._routed_load(write_id, name, row_counts[name])
            for name, spec in targets.items()
        }
