"""Test that a large visit and payment backlog is matched without keeping all of it in state."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rulebatch.specs import sql_for
from rulebatch.streaming.clinic import stream_visit_payment_match
from rulebatch.streaming.runner import Pace
from tests.stops import stop_at
from tests.support import assert_matches_sql, append_extract_file, rows

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def make_daily_records(start_day: int, end_day: int) -> dict:
    """Generate the visits (one per day) and payments recorded in ``[start_day, end_day)``.

    Payment lags include values on and just outside both bounds of the matching window.
    """
    start = datetime(2020, 1, 1)
    lags = (-61, -60, 0, 60, 61)
    feeds = {"visits": [], "payments": []}
    for i in range(1500):
        for name, day in (("visits", i), ("payments", i + lags[i % len(lags)])):
            recorded_at = start + timedelta(day)
            fields = (
                dict(patient_id=-i)
                if name == "visits"
                else dict(paid_on=recorded_at.date())
            )
            if start_day <= day < end_day:
                feeds[name].append(dict(visit_id=i, recorded_at=recorded_at, **fields))
    return feeds


def deliver_days(folder: str, start_day: int, end_day: int) -> None:
    for name, records in make_daily_records(start_day, end_day).items():
        append_extract_file(folder, name, records)


def test_only_backlog_boundary_rows_enter_state_store(spark, source, output):
    folder = source(**make_daily_records(0, 700))
    stream_visit_payment_match(spark, folder, output)
    reader = spark.read.format("statestore").option("batchId", 0)
    state_df = reader.load(f"{output}/_checkpoints/visit_payment_match")
    assert min(rows(state_df.select("key.visit_id"))) > (500,)
    deliver_days(folder, 700, 1400)
    result = stream_visit_payment_match(spark, folder, output)
    assert_matches_sql(result, folder, sql_for("stream_visit_payment_match"))


@pytest.mark.parametrize("pace", [Pace(), Pace(files_per_batch=1)])
def test_replayed_batch_matches_backlog_delivered_after_failure(
    spark, source, output, pace
):
    folder = source(**make_daily_records(0, 700))
    with pytest.raises(StreamingQueryException), stop_at(output, 3):
        stream_visit_payment_match(spark, folder, output, pace)
    deliver_days(folder, 700, 1400)
    result = stream_visit_payment_match(spark, folder, output)
    assert_matches_sql(result, folder, sql_for("stream_visit_payment_match"))


def test_uses_rocksdb_state_store_when_session_has_no_provider(spark, source, output):
    session = spark.newSession()
    session.conf.unset(STATE_STORE_PROVIDER_KEY)
    stream_visit_payment_match(session, source(**make_daily_records(0, 10)), output)
    assert (
        "RocksDB"
        in Path(output, "_checkpoints/visit_payment_match/offsets/0").read_text()
    )
    assert session.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
