"""Runs over the same extracts compute each count only once. All personal data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rulebatch.clinic.fines import get_prior_year_late_payments
from rulebatch.operators import partitions
from rulebatch.operators.measures import recalled, shared_measures
from rulebatch.operators.partitions import profile_subsets, partitions_for_key
from rulebatch.plans.sizing import count_late_payments
from rulebatch.sources.extracts import Extracts
from tests.support import AS_OF, create_df


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_cached_late_payment_counts_match_per_date_counts(spread_spark, source, copies):
    dates = (
        None,
        date(2022, 12, 31),
        date(2023, 1, 1),
        date(2023, 12, 31),
        date(2024, 1, 1),
        AS_OF,
    )
    payments = [
        dict(visit_id=i or None, due_on=due_on, paid_on=paid_on)
        for i, due_on in enumerate(dates)
        for paid_on in dates
    ]
    extracts = Extracts(spread_spark, source(payments=copies * payments))
    as_of_dates = date(2024, 3, 15), AS_OF, date(2005, 3, 15)
    late_payment_dfs = [
        get_prior_year_late_payments(extracts, as_of) for as_of in as_of_dates
    ]
    with shared_measures():
        count_late_payments(extracts, *as_of_dates)
        cached_counts = [recalled(df).row_count for df in late_payment_dfs]
    assert (
        cached_counts
        == [df.count() for df in late_payment_dfs]
        == [3 * copies, 3 * copies, 0]
    )
    assert not any(map(recalled, late_payment_dfs))


@pytest.mark.parametrize("flood", [None, 7])
def test_detects_key_skew_only_in_affected_subset(spread_spark, monkeypatch, flood):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1)
    values = [(i, i % 2) for i in range(2000)] + 500 * [(flood, 1)]
    df = create_df(spread_spark, "id bigint, part int", values)
    subsets = {df.where(F.col("part") == i): F.col("part") == i for i in (0, 1)}
    with shared_measures():
        profile_subsets(df, ["id"], subsets)
        assert [partitions_for_key("id", subset) for subset in subsets] == [1000, None]
