"""Compare approximate aggregations and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from rulebatch.clinic import estimates
from rulebatch.clinic.fine_reports import late_payment_audit_sample
from rulebatch.specs import sql_for
from tests.support import connect_duckdb, sort_rows, rows


@pytest.fixture(params=["sample_source", "odd_source", "source"])
def folder(request):
    value = request.getfixturevalue(request.param)
    return value() if callable(value) else value


def run_reference_query(source_dir, query_name):
    return connect_duckdb(source_dir).sql(sql_for(query_name)).fetchall()


def test_approx_distinct_patients_are_within_five_percent(spark, folder):
    expected = sort_rows(run_reference_query(folder, "exact_distinct_patients"))
    actual = rows(estimates.approx_distinct_patients(spark, folder))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=0.05, abs=2
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    delays = {
        row[:2]: row[2] for row in run_reference_query(folder, "sorted_payment_delays")
    }
    actual = rows(estimates.approx_days_late_quantiles(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(days) for key, days in delays.items()
    }
    for specialty, year, count, *values in actual:
        days = delays[specialty, year]
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            ranks = range(bisect_left(days, value) + 1, bisect_right(days, value) + 1)
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_finds_all_heavy_hitter_keys(spark, folder):
    actual = rows(estimates.approx_heavy_visit_keys(spark, folder))
    assert actual == sort_rows(run_reference_query(folder, "exact_heavy_visit_keys"))


def test_audit_sample_is_uniform_and_weighted_per_stratum(spark, folder):
    fines = (
        connect_duckdb(folder)
        .sql(sql_for("prior_year_fines"))
        .select("specialty_code, visit_id, fine")
    )
    strata = defaultdict(list)
    sample_ranks = defaultdict(list)
    for specialty, visit_id, fine in sort_rows(fines.fetchall()):
        strata[specialty].append((visit_id, fine))
    sample = late_payment_audit_sample(spark, folder)
    for visit_id, specialty, fine, population, weight in rows(sample):
        assert (population, weight) == (
            len(strata[specialty]),
            population / min(50, population),
        )
        sample_ranks[specialty].append(
            (strata[specialty].index((visit_id, fine)) + 0.5) / population
        )
    for specialty, stratum in strata.items():
        assert (
            len(set(sample_ranks[specialty]))
            == len(sample_ranks[specialty])
            == min(50, len(stratum))
        )
        assert 0.3 < sum(sample_ranks[specialty]) / len(sample_ranks[specialty]) < 0.7


def test_audit_sample_depends_on_seed_not_partitioning(spark, spread_spark, odd_source):
    sample = rows(late_payment_audit_sample(spark, odd_source, size=5))
    assert rows(late_payment_audit_sample(spread_spark, odd_source, size=5)) == sample
    assert rows(late_payment_audit_sample(spark, odd_source, size=5, seed=1)) != sample
