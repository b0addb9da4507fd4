"""Running sums, row numbering and lag/lead lookups over groups of any size.

A window function shuffles each whole group into one task. This module range-partitions rows into
slices instead, so a large group spans many tasks. Windows run within a slice, and the carry-over
from a group's other slices is joined in from a table with at most two rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rulebatch.operators.keyed import join_null_safe
from rulebatch.operators.partitions import task_count_for
from rulebatch.sources.scratch import materialize, materialize_with_measure

# monotonically_increasing_id puts the row offset in this many low bits and the partition id above.
ROW_BITS = 33


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in a fixed order within each group. Immutable: every method returns a new object."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _slices: int
    # Group keys of each slice's first row; only these can span slices. None for a single slice.
    _spanning: DataFrame | None
    # Whether partition i holds slice i. Reading materialized rows splits and coalesces their files.
    _is_aligned: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        partitions: int | None = None,
    ) -> "OrderedGroups":
        """Sort rows within groups (a single group if no keys). ``order_by`` must break all ties.

        Slices are materialized because range boundaries are resampled each time a plan runs.
        ``partitions`` is the number of sort tasks; by default Spark chooses it by data size.
        """
        keyed_df = df.withColumn("_all", F.lit(True))
        sliced_df, num_slices = _materialize_slices(
            keyed_df, [*keys, *order_by], partitions
        )
        group_keys = tuple(keys) or ("_all",)
        boundary_groups = sliced_df.where(F.col("_row") % 2**ROW_BITS == 0).select(
            *group_keys
        )
        return cls(
            sliced_df,
            group_keys,
            num_slices,
            boundary_groups if num_slices > 1 else None,
        )

    def rows(self) -> DataFrame:
        """Return the rows with the columns added so far, dropping internal columns."""
        return self._rows.drop("_row", "_slice", "_all")

    def rows_in_order(self) -> DataFrame:
        """Return ``rows()`` ordered within and across partitions, without another global sort."""
        return replace(self, _rows=self._by_slice().sortWithinPartitions("_row")).rows()

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows, preserving their order."""
        return replace(self, _rows=self._rows.where(condition))

    def pinned(self) -> "OrderedGroups":
        """Materialize the columns added so far if later steps would otherwise recompute them."""
        if self._spanning is None:
            return self
        return replace(self, _rows=materialize(self._rows), _is_aligned=False)

    def running_sums(self, **values: Column) -> "OrderedGroups":
        """Add each value's running sum per group, including the current row. Nulls count as 0."""
        return self._sums(values, Window.currentRow)

    def totals(self, **values: Column) -> "OrderedGroups":
        """Add the sum of each value over the whole group. Nulls count as 0."""
        return self._sums(values, Window.unboundedFollowing)

    def previous(self, **values: Column) -> "OrderedGroups":
        """Add each expression's previous non-null value in the group (lag, ignoring nulls)."""
        return self._nearest(values, 1)

    def following(self, **values: Column) -> "OrderedGroups":
        """Add each expression's next non-null value in the group (lead, ignoring nulls)."""
        return self._nearest(values, -1)

    def _sums(self, values: Mapping[str, Column], frame_end: int) -> "OrderedGroups":
        frame = (Window.unboundedPreceding, frame_end)
        filled = {name: F.coalesce(value, F.lit(0)) for name, value in values.items()}
        window = self._within_slice(F.asc).rowsBetween(*frame)
        df = self._by_slice().withColumns(
            {n: F.sum(v).over(window) for n, v in filled.items()}
        )
        if self._spanning is not None:
            slice_totals = self._per_slice(
                {name: F.sum(value) for name, value in filled.items()}
            )
            carry_window = self._across_slices(F.asc).rowsBetween(*frame)
            carry = F.struct(
                *((F.sum(n).over(carry_window) - F.col(n)).alias(n) for n in values)
            )
            df = self._with_carry(df, slice_totals, carry).withColumns(
                {n: F.col(n) + F.coalesce(F.col("_carry")[n], F.lit(0)) for n in values}
            )
        return replace(self, _rows=df.drop("_carry"), _is_aligned=True)

    def _nearest(self, values: Mapping[str, Column], direction: int) -> "OrderedGroups":
        sort_fn = F.asc if direction > 0 else F.desc
        window = self._within_slice(sort_fn).rowsBetween(Window.unboundedPreceding, -1)
        df = self._by_slice().withColumns(
            {
                name: F.last(value, ignorenulls=True).over(window)
                for name, value in values.items()
            }
        )
        if self._spanning is not None:
            position = F.col("_row") * direction
            boundary_values = self._per_slice(
                {
                    name: F.max_by(v, F.when(v.isNotNull(), position))
                    for name, v in values.items()
                }
            )
            carry_window = self._across_slices(sort_fn).rowsBetween(
                Window.unboundedPreceding, -1
            )
            carry = F.struct(
                *(
                    F.last(n, ignorenulls=True).over(carry_window).alias(n)
                    for n in values
                )
            )
            df = self._with_carry(df, boundary_values, carry).withColumns(
                {name: F.coalesce(name, F.col("_carry")[name]) for name in values}
            )
        return replace(self, _rows=df.drop("_carry"), _is_aligned=True)

    def _by_slice(self) -> DataFrame:
        if self._is_aligned:
            return self._rows
        return self._rows.repartitionById(self._slices, "_slice")

    def _within_slice(self, sort_fn: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(*self._keys, "_slice").orderBy(sort_fn("_row"))

    def _across_slices(self, sort_fn: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(sort_fn("_slice"))

    def _per_slice(self, aggregates: Mapping[str, Column]) -> DataFrame:
        spanning = join_null_safe(
            self._rows, F.broadcast(self._spanning), self._keys, "left_semi"
        )
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return spanning.groupBy(*self._keys, "_slice").agg(*agg_exprs)

    def _with_carry(
        self, df: DataFrame, slice_aggs: DataFrame, carry: Column
    ) -> DataFrame:
        join_keys = [*self._keys, "_slice"]
        carry_df = slice_aggs.select(*join_keys, carry.alias("_carry"))
        return join_null_safe(df, F.broadcast(carry_df), join_keys, "left")


def add_sequential_id(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add a gapless, 1-based row number, globally or per key. See ``OrderedGroups.of``."""
    if keys:
        groups = OrderedGroups.of(df, keys, order_by, partitions)
        return groups.running_sums(**{name: F.lit(1)}).rows()
    # Add the sizes of earlier slices to each row's position, avoiding a window over all rows.
    sliced, _ = _materialize_slices(df, order_by, partitions)
    slice_sizes = sliced.groupBy("_slice").agg(F.count("*").alias("_size"))
    slice_offset = F.sum("_size").over(Window.orderBy("_slice")) - F.col("_size")
    offsets = F.broadcast(slice_sizes.select("_slice", slice_offset.alias("_carry")))
    row_id = F.col("_carry") + F.col("_row") % 2**ROW_BITS + 1
    return (
        sliced.join(offsets, "_slice")
        .withColumn(name, row_id)
        .drop("_row", "_slice", "_carry")
    )


def _materialize_slices(
    df: DataFrame, order_by: Sequence[Column | str], tasks: int | None = None
) -> tuple[DataFrame, int]:
    """Return the sorted rows, with an increasing ``_row`` and a ``_slice``, and the slice count.

    Large partitions are split into several slices to bound the number of rows in each window.
    """
    ranges = (
        df.repartitionByRange(tasks, *order_by)
        if tasks
        else df.repartitionByRange(*order_by)
    )
    sorted_df = ranges.sortWithinPartitions(*order_by)
    indexed_df = sorted_df.withColumn("_row", F.monotonically_increasing_id())
    slice_id = F.shiftright("_row", ROW_BITS).cast("int")
    offset = F.col("_row") % 2**ROW_BITS
    bounds_expr = F.struct(
        F.max(slice_id).alias("last"), F.max(offset).alias("farthest")
    )
    sliced, bounds = materialize_with_measure(indexed_df, bounds_expr)
    partitions, max_partition_rows = ((bound or 0) + 1 for bound in bounds)
    if (num_splits := task_count_for(max_partition_rows)) > 1:
        slice_size = ceil(max_partition_rows / num_splits)
        split_id = slice_id * num_splits + F.call_function(
            "div", offset, F.lit(slice_size)
        )
        sliced = sliced.withColumn(
            "_row", F.shiftleft(split_id, ROW_BITS) + offset % slice_size
        )
    return sliced.withColumn("_slice", slice_id), partitions * num_splits
