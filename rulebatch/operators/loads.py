"""Write-audit-publish loads that replace a table only if the staged rows pass validation."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulebatch.operators.checks import Rules, violates_any
from rulebatch.session import run_concurrently
from rulebatch.sources.tables import Load, TableMetadata, IdempotencyKey, Table

log = logging.getLogger(__name__)


class LoadRejectedError(RuntimeError):
    """Raised when a load fails validation. The target table is left unchanged."""


@dataclass(frozen=True)
class LoadReport:
    """Result of a validated load. ``rows`` holds the staged rows, whether published or not."""

    outcome: str
    rows: DataFrame
    measures: Mapping[str, object]

    @property
    def published(self) -> bool:
        return self.outcome == "published"

    def require_published(self) -> None:
        """Raise if the load was rejected, so that the scheduler sees a failure."""
        if not self.published:
            raise LoadRejectedError(f"{self.outcome}: {self.measures}")

    def result(self, strict: bool) -> DataFrame:
        """Return the staged rows. If ``strict``, raise unless they were published."""
        if strict:
            self.require_published()
        return self.rows


def validate_and_load(
    table: Table,
    df: DataFrame,
    *,
    rules: Rules | None = None,
    unique: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
    notes: TableMetadata | None = None,
    stamp: IdempotencyKey | None = None,
) -> LoadReport:
    """Validate ``df`` and replace the table, unless the outcome is ``empty`` or ``violations``.

    The report counts ``rows``, ``bad_rows``, ``repeated_keys`` and the violations of each rule.
    """
    rules = rules or {}
    violations = {name: F.count_if(is_violated) for name, is_violated in rules.items()}
    load = table.stage(
        df, bad_rows=F.count_if(violates_any(rules)), **violations, **(measures or {})
    )
    count = load.measures["rows"]
    duplicates = (
        count - load.stored.select(*unique).distinct().count()
        if unique and count
        else 0
    )
    if not count:
        outcome = "empty"
    elif load.measures["bad_rows"] or duplicates:
        outcome = "violations"
    else:
        outcome = "published"
        table.replace(load, notes, stamp)
    return _build_report(table, outcome, load, repeated_keys=duplicates)


def reconcile_and_load(
    table: Table,
    df: DataFrame,
    source_df: DataFrame,
    notes: TableMetadata | None = None,
    stamp: IdempotencyKey | None = None,
    *,
    keys: Sequence[str] = (),
    rules: Rules | None = None,
) -> LoadReport:
    """Replace the table if ``df`` has each source row once, by ``keys`` (default: first column).

    The report counts ``source_rows``, output ``rows`` and ``written_rows`` read back from storage.
    The outcome is ``counts_differ`` if these disagree, ``keys_differ`` if a duplicate or unexpected
    row masks a missing one, and otherwise the name of the first violated rule, if any.
    """
    rules, keys = rules or {}, keys or table.schema.names[:1]
    load = table.stage(
        df, **{name: F.count_if(is_violated) for name, is_violated in rules.items()}
    )
    staged_keys = load.stored.select(*keys)
    (source_count, *source_checksums), (written_count, *written_checksums) = (
        run_concurrently(
            table.spark,
            lambda: digest(source_df.select(*keys).to(staged_keys.schema)),
            lambda: digest(staged_keys),
        )
    )
    if not source_count == load.measures["rows"] == written_count:
        outcome = "counts_differ"
    elif written_checksums != source_checksums:
        outcome = "keys_differ"
    else:
        outcome = next((name for name in rules if load.measures[name]), "published")
    if outcome == "published":
        table.replace(load, notes, stamp)
    return _build_report(
        table, outcome, load, source_rows=source_count, written_rows=written_count
    )


def digest(df: DataFrame) -> tuple:
    """Return the row count and two checksums, independent of row order and partitioning.

    Row hashes are summed rather than XORed so that duplicate rows don't cancel out.
    """
    values = [value for name in df.columns for value in (F.isnull(name), F.col(name))]
    checksums = (
        F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(28,0)")) for seed in (1, 2)
    )
    return tuple(df.agg(F.count("*"), *checksums).first())


def _build_report(table: Table, outcome: str, load: Load, **counts: int) -> LoadReport:
    report = LoadReport(outcome, load.stored, {**load.measures, **counts})
    if report.published:
        log.info("%s replaced: %s", table.spec.name, report.measures)
    else:
        log.warning(
            "%s kept as it was (%s): %s", table.spec.name, outcome, report.measures
        )
    return report
