"""Partition counts scale with row counts, except for bucketed or heavily duplicated keys."""

import pytest

from rulebatch.operators import partitions
from rulebatch.operators.partitions import partitions_for_key
from rulebatch.sources.external import ParquetFolder
from tests.support import create_df


@pytest.fixture(autouse=True)
def short_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)


def test_partition_count_scales_with_row_count(spread_spark):
    counts = [
        partitions_for_key("id", spread_spark.range(size))
        for size in (10, 10_000, 60_000)
    ]
    assert counts == [None, 1000, 6000]


def test_heavily_duplicated_key_is_left_to_map_side_aggregation(spread_spark):
    skewed_df = create_df(
        spread_spark, "id bigint", [[max(i, 500)] for i in range(1000)]
    )
    assert partitions_for_key("id", skewed_df) is None


def test_input_bucketed_by_key_is_not_repartitioned(spread_spark, output):
    ids_df = spread_spark.range(1000)
    folder = ParquetFolder(output, ids_df.schema, ["id"], 3)
    folder.write(ids_df, ["id"])
    assert partitions_for_key("id", folder.read(spread_spark).where("id > 5")) is None
