"""Column expression helpers for large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulebatch.functions.rows import let


def evaluate_once(value: Column) -> Column:
    """Prevent Spark from inlining an expression into downstream filters and projections."""
    return F.explode(F.array(value))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n) by doubling the stride on each pass."""

    def scan_step(acc, level):
        stride = F.pow(2.0, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array):
        levels = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        )
        return F.aggregate(levels, array, scan_step)

    return let(values, scan)


def positions(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def fingerprint(*values: Column | str) -> Column:
    """Return a 128-bit hash, since 64 bits would collide in a corpus with billions of rows."""
    return F.struct(
        F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b")
    )
