"""Extracts partitioned by year produce the same results while scanning fewer files."""

import re
import shutil

import pytest

from rulebatch.bank.loyalty import loyalty_points, prior_year_points
from rulebatch.clinic.fines import late_payment_fines, prior_year_fines
from rulebatch.clinic.roster import community_service_roster, prior_year_postings
from rulebatch.clinic.visits import visits_validated_load
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.yearly import partition_extracts_by_year
from rulebatch.specs import sql_for
from rulebatch.streaming.bank import stream_loyalty_points
from tests.support import AS_OF, assert_matches_sql, physical_plan


@pytest.fixture(scope="module")
def yearly(spark, odd_source, tmp_path_factory):
    return partition_extracts_by_year(
        Extracts(spark, odd_source), str(tmp_path_factory.mktemp("yearly"))
    )


@pytest.mark.parametrize("query", [visits_validated_load, stream_loyalty_points])
def test_full_history_jobs_and_streams_read_all_partitions(
    spark, yearly, odd_source, query
):
    extracts = Extracts(spark, yearly)
    extracts.verify(*extracts.delivered())
    assert_matches_sql(query(spark, yearly), odd_source, sql_for(query.__name__))


@pytest.mark.parametrize(
    "job", [prior_year_points, prior_year_fines, prior_year_postings]
)
def test_year_predicate_is_pushed_down_as_partition_filter(spark, yearly, job):
    plan = physical_plan(job(Extracts(spark, yearly), AS_OF))
    assert re.search(r"PartitionFilters: .*_year#\d+ >= 2024.*_year#\d+ <= 2024", plan)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (loyalty_points, "loans"),
        (late_payment_fines, "payments"),
        (community_service_roster, "visits"),
    ],
)
def test_yearly_job_prunes_other_year_partitions(
    spark, yearly, odd_source, tmp_path, job, name
):
    source_copy = shutil.copytree(yearly, tmp_path / "copy")
    assert Extracts(spark, str(source_copy))[name].columns
    other_year_files = [
        file
        for file in source_copy.glob(f"{name}.parquet/*/*.parquet")
        if "=2024" not in str(file)
    ]
    for file in other_year_files:
        # Corrupt the file so that the job fails if it reads it.
        file.write_bytes(b"not Parquet")
    assert len(other_year_files) > 2
    assert_matches_sql(job(spark, str(source_copy)), odd_source, sql_for(job.__name__))
