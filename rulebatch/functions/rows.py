"""Helpers for exploding rows and binding intermediate values in column expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(*rows: Sequence[Column | str]) -> Column:
    """Generate one row per sequence of columns. Unlike a union, this scans the input once."""
    return F.stack(F.lit(len(rows)), *(column for row in rows for column in row))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
