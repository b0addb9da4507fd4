"""A cache of counts and other small table statistics, shared by jobs on the same input batch."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Row

_measure_cache: ContextVar[list[tuple[DataFrame, object]]] = ContextVar("measures")


@contextmanager
def shared_measures() -> Iterator[None]:
    """Cache measures within this context. It can be nested; extracts must not change inside it."""
    token = _measure_cache.set(_measure_cache.get([]))
    try:
        yield
    finally:
        _measure_cache.reset(token)


def collect_measures(agg_df: DataFrame) -> list[Row]:
    """Collect a small aggregate. Within ``shared_measures``, equivalent plans run only once."""
    rows = recalled(agg_df)
    if rows is None:
        rows = agg_df.collect()
        cache_measure(agg_df, rows)
    return rows


def cache_measure(plan: DataFrame, measure: object) -> None:
    """Cache a plan's measure until ``shared_measures`` exits. No-op outside that context."""
    _measure_cache.get([]).append((plan, measure))


def recalled(plan: DataFrame) -> object | None:
    """Return the cached measure for a semantically equivalent plan, or None on a cache miss."""
    return next(
        (
            measure
            for cached, measure in _measure_cache.get([])
            if cached.sameSemantics(plan)
        ),
        None,
    )
