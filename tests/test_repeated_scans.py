"""Multi-job runs reuse aggregates they have already computed instead of rescanning the data."""

import re
from collections import Counter

import pytest

from rulebatch.catalog import get_all_queries
from rulebatch.specs import sql_for
from tests.support import assert_matches_sql


@pytest.fixture
def counted(spread_spark, odd_source, monkeypatch):
    """Return a function that checks a query against its reference SQL and counts its scans.

    It returns the number of collect() calls that read each extract or table (by catalog name).
    """
    df_class, scans = type(spread_spark.range(0)), []
    session = spread_spark.newSession()
    original_collect = df_class.collect
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def collect_spy(df):
        if df.sparkSession is session:
            plan = df._jdf.queryExecution().analyzed().toString()
            scans.extend({*re.findall(r"(\w+)_part_[0-9a-f]{32}", plan)})
            scans.extend({*re.findall(r"(\w+)\.parquet/", " ".join(df.inputFiles()))})
        return original_collect(df)

    def count_scans(name):
        assert_matches_sql(
            get_all_queries()[name](session, odd_source), odd_source, sql_for(name)
        )
        return Counter(scans)

    monkeypatch.setattr(df_class, "collect", collect_spy)
    return count_scans


def test_fines_and_roster_share_one_visit_count(counted):
    assert counted("load_ledger")["visits"] == 1


def test_three_publications_reuse_counts_and_aggregate_only_changed_tables(counted):
    scans = counted("catalog_publication")
    # Payments are counted for partition sizing and for the ledger. The last run skips the schedule.
    assert (scans["visits"], scans["payments"], scans["schedule"]) == (1, 2, 2)
