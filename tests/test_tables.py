import random
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rulebatch.operators.checks import not_null
from rulebatch.operators.loads import (
    LoadRejectedError,
    validate_and_load,
    reconcile_and_load,
)
from rulebatch.sources import tables
from rulebatch.sources.files import HadoopFileSystem
from rulebatch.sources.scratch import scratch_folder
from rulebatch.sources.tables import IdempotencyKey, Store, TableSpec
from tests.support import (
    collect_by_key,
    create_df,
    sort_rows,
    rows,
    count_shuffled_rows,
    shuffled_scan_paths,
)

SPEC = TableSpec("things", "key int, value string")


@pytest.fixture
def store(spark, output):
    return Store(spark, output)


@pytest.fixture
def things(spark):
    return lambda *values: create_df(spark, SPEC.schema, values)


def test_new_table_reads_as_empty_with_declared_schema(store):
    table = store[SPEC]
    assert not table.exists()
    assert (table.read().columns, rows(table.read())) == (["key", "value"], [])


def test_append_preserves_existing_rows_and_fills_missing_columns_with_null(
    store, things
):
    table = store[SPEC]
    table.add(things((1, "a")))
    load = table.add(things((1, "b")).select(F.lit(0).alias("unknown"), "key"))
    assert rows(load.stored) == [(1, None)]
    assert rows(table.read()) == [(1, None), (1, "a")]


def test_readers_have_snapshot_isolation(store, things):
    table = store[SPEC]
    old_load = table.replace(things((1, "old")))
    snapshot_df = table.read()
    new_load = table.stage(things((2, "new")))
    assert rows(table.read()) == [(1, "old")]
    table.replace(new_load)
    assert (rows(snapshot_df), rows(table.read())) == ([(1, "old")], [(2, "new")])
    assert table.unused_folders() == [table.load_path(old_load.folder)]


def test_table_can_be_overwritten_with_new_schema(store, things):
    store[SPEC].replace(things((1, "a")))
    new_table = store[replace(SPEC, schema="key bigint, note string")]
    new_table.replace(things((2, "b")))
    assert (new_table.read().dtypes[0], rows(new_table.read())) == (
        ("key", "bigint"),
        [(2, None)],
    )


def test_failed_write_commits_no_rows(spark, store, things, caplog):
    table = store[SPEC]
    table.add(things((1, "a")))
    failing_expr = F.when(F.col("id") == 99, F.raise_error("disk full")).otherwise("b")
    with pytest.raises(PySparkException):
        table.add(
            spark.range(100, numPartitions=4).select(failing_expr.alias("value")),
            IdempotencyKey("run"),
        )
    assert rows(table.read()) == [(1, "a")]
    assert not table.has(IdempotencyKey("run"))
    assert "things kept as it was" in caplog.text


def test_idempotency_key_is_accepted_only_once(store, things):
    table = store[SPEC]
    table.add(things((1, "a")), IdempotencyKey("feed", 3))
    with pytest.raises(ValueError, match="already has"):
        table.add(things((1, "a")), IdempotencyKey("feed", 3))
    assert table.has(IdempotencyKey("feed", 3)) and not table.has(
        IdempotencyKey("feed", 4)
    )
    with pytest.raises(RuntimeError, match="checkpoint reset"):
        table.add(things((1, "a")), IdempotencyKey("feed", 2))
    assert rows(table.read()) == [(1, "a")]


def test_keyed_table_upserts_and_auto_compacts(store, things, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 3)
    table = store[replace(SPEC, keys=("key",))]
    expected = {}
    batches = [{1: "a", None: "a"}, {1: "b", 2: "b"}, {1: None}, {None: "d"}]
    for batch_id, changes in enumerate(batches):
        table.add(things(*changes.items()), IdempotencyKey("feed", batch_id))
        expected.update(changes)
        assert set(rows(table.read())) == set(expected.items())
        assert table.read().count() == len(expected)
    assert len(table.parts()) == 2
    table.compact()
    assert set(rows(table.read())) == set(expected.items())
    assert len(table.parts()) == 1 and table.has(IdempotencyKey("feed", 3))


def test_upserts_do_not_rewrite_or_shuffle_base_files(
    spread_spark, output, monkeypatch
):
    def make_range_df(start, end, value):
        return spread_spark.range(start, end).selectExpr(
            "int(id) AS key", f"'{value}' AS value"
        )

    monkeypatch.setattr(tables, "BUCKET_BYTES", 12_000)
    table = Store(spread_spark, output)[replace(SPEC, keys=("key",))]
    base = table.replace(make_range_df(0, 1000, "a"))
    expected = dict.fromkeys(range(1000), "a")
    assert 1 < base.buckets == len(base.stored.inputFiles()) < 4
    for start, end, value in (990, 1010, "b"), (995, 1005, "c"), (0, 3, "d"):
        delta = table.add(make_range_df(start, end, value))
        expected |= dict.fromkeys(range(start, end), value)
        assert collect_by_key(table.read(), "key", "value") == expected
        shuffled_paths = shuffled_scan_paths(table.read())
        assert delta.folder in shuffled_paths and base.folder not in shuffled_paths
        assert (delta.measures["rows"], table.parts()[0]) == (end - start, base.folder)


@pytest.mark.parametrize("precedence", [None, "rank"])
@pytest.mark.parametrize("null_keys", [False, True])
@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_table_and_view_return_same_row_per_key(
    request, output, session, null_keys, precedence
):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    spec = TableSpec(
        "ranked", "a int, b int, rank int, batch int", ("a", "b"), precedence
    )
    table, expected = Store(spark, output)[spec], {}
    keys = [(a, b) for a in [None, *range(5)] for b in [None, *range(5)]]
    for batch_id in range(3):
        sampled_keys = [
            key
            for key in rng.sample(keys, 24)
            if batch_id or null_keys or None not in key
        ]
        new_rows = [(*key, rng.choice([None, 1, 2]), batch_id) for key in sampled_keys]
        for row in new_rows:
            existing = expected.get(row[:2], row)
            expected[row[:2]] = (
                existing if precedence and (existing[2] or 0) > (row[2] or 0) else row
            )
        (table.add if batch_id else table.replace)(
            create_df(spark, spec.schema, new_rows)
        )
        table.list_as("merged.ranked", hiding=["rank"])
        assert rows(table.read()) == sort_rows(expected.values())
        assert rows(spark.table("merged.ranked")) == rows(
            table.read(), "a", "b", "batch"
        )


@pytest.mark.parametrize("precedence", [None, "value"])
def test_base_rows_are_shuffled_only_for_null_keys(spread_spark, output, precedence):
    def make_range_df(end, value):
        return spread_spark.range(end).selectExpr(
            "nullif(int(id), 0) key", f"'{value}' value"
        )

    table = Store(spread_spark, output)[
        replace(SPEC, keys=("key",), precedence=precedence)
    ]
    base = table.replace(make_range_df(1000, "a"))
    table.add(make_range_df(10, "b"))
    table.add(make_range_df(5, "b"))
    table.list_as("merged.things")
    assert base.buckets and base.measures["null_keys"] == 1
    for merged_df in table.read(), spread_spark.table("merged.things"):
        assert collect_by_key(merged_df.groupBy("value").count(), "value", "count") == {
            "a": 990,
            "b": 10,
        }
        assert 0 < count_shuffled_rows(merged_df) < 50


def test_compacts_when_deltas_outgrow_base(store, things, monkeypatch):
    monkeypatch.setattr(tables, "MIN_FOLDED_ROWS", 2)
    table = store[replace(SPEC, keys=("key",))]
    part_counts = []
    for key in range(9):
        table.add(things((key, "a")))
        part_counts.append(len(table.parts()))
    assert part_counts == [1, 2, 3, 1, 2, 3, 4, 5, 1] and table.read().count() == 9


def test_replace_where_preserves_unmatched_rows_and_unaffected_parts(store, things):
    table = store[SPEC]
    unaffected_load = table.add(things((1, "a")))
    table.add(things((2, "b"), (3, "b"), (None, "b")))
    table.replace_where(F.col("key") == 2, things((2, "c")))
    assert rows(table.read()) == [(None, "b"), (1, "a"), (2, "c"), (3, "b")]
    assert table.parts()[0] == unaffected_load.folder and len(table.parts()) == 3


def test_part_count_is_bounded_and_versions_are_never_listed(store, things):
    with patch.object(HadoopFileSystem, "find", side_effect=AssertionError):
        for batch_id in range(50):
            store[SPEC].add(things((batch_id, "a")), IdempotencyKey("feed", batch_id))
            assert len(store[SPEC].parts()) < 2 * tables.PARTS_PER_MERGE
    assert rows(store.read("things"), "key") == [(batch_id,) for batch_id in range(50)]
    assert store[SPEC].has(IdempotencyKey("feed", 49))


def test_routed_loads_are_published_without_moving_files(store, things):
    targets = {name: replace(SPEC, name=name) for name in "ab"}
    loads = store.stage_routed(things((1, "a"), (2, "b")), F.col("value"), targets)
    staged_files = sorted(Path(store.folder).rglob("*.parquet"))
    store[targets["a"]].replace(loads["a"])
    assert len({file.parents[2] for file in staged_files}) == 1
    assert sorted(Path(store.folder).rglob("*.parquet")) == staged_files
    assert rows(store.read("a")) == [(1, "a")]
    unused_dirs = [store[spec].unused_folders() for spec in targets.values()]
    assert unused_dirs == [[], [str(staged_files[1].parent)]]


def test_routing_returns_empty_load_for_unused_route(store, things):
    targets = {name: replace(SPEC, name=name) for name in "abc"}
    loads = store.stage_routed(
        things((1, "a"), (2, "b"), (3, "a")), F.col("value"), targets
    )
    assert {name: rows(load.stored, "key") for name, load in loads.items()} == {
        "a": [(1,), (3,)],
        "b": [(2,)],
        "c": [],
    }


@pytest.mark.parametrize("values", [[], [(1, "a"), (2, None)]])
@pytest.mark.parametrize(
    "spec", [SPEC, replace(SPEC, partition_by=("value",), sort_by=("key",))]
)
def test_single_route_is_staged_like_multiple_routes(store, things, spec, values):
    load = store.stage_routed(things(*values), F.lit("all"), {"all": spec})["all"]
    assert load.measures == {"rows": len(values)}
    assert store[spec].unused_folders() == [store[spec].load_path(load.folder)]
    store[spec].replace(load)
    assert rows(store.read(spec.name)) == values


@pytest.mark.parametrize(
    ("values", "outcome"),
    [
        ([], "empty"),
        ([(2, None)], "violations"),
        ([(2, "b"), (2, "c")], "violations"),
        ([(2, "b")], "published"),
    ],
)
def test_load_overwrites_table_only_when_validation_passes(
    store, things, values, outcome
):
    table = store[SPEC]
    table.replace(things((1, "a")))
    report = validate_and_load(
        table, things(*values), rules=not_null(["value"]), unique=["key"]
    )
    assert (report.outcome, rows(report.rows)) == (outcome, values)
    assert rows(table.read()) == (values if outcome == "published" else [(1, "a")])


def test_reconciliation_rejects_load_with_missing_rows(store, things):
    report = reconcile_and_load(
        store[SPEC], things((1, "a")), things((1, "a"), (2, "b"))
    )
    assert report.measures == {"source_rows": 2, "rows": 1, "written_rows": 1}
    assert not store[SPEC].exists()
    with pytest.raises(LoadRejectedError, match="counts_differ"):
        report.result(strict=True)


def test_scratch_uses_configured_checkpoint_directory():
    cluster_session = Mock(conf={"spark.checkpoint.dir": "/shared/checkpoints/"})
    assert Path(scratch_folder(cluster_session)).parent == Path("/shared/checkpoints")
    cluster_session.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_never_falls_back_to_local_directory():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session)
