"""Catalog tables expose the latest accepted load. All personal data is synthetic."""

from datetime import date
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest

from rulebatch.bank.postings import installment_payment_merge
from rulebatch.operators.loads import LoadRejectedError
from rulebatch.plans.publication import publish_results
from rulebatch.sources import tables
from rulebatch.sources.external import ensure_namespace
from rulebatch.sources.tables import Store, TableSpec
from tests.support import assert_declared_columns, create_df, rows, shuffled_scan_paths
from tests.test_roster import clinic

ROSTER = ["community_service_roster"]


@pytest.fixture
def namespace(spark, tmp_path):
    name = f"results_{uuid4().hex}"
    ensure_namespace(spark, name, str(tmp_path / "namespace"))
    return name


def test_rejected_load_keeps_previous_rows_visible_across_sessions(
    spark, source, namespace
):
    def publish(*doctors, **options):
        source_dir = source(**clinic(*doctors))
        return publish_results(
            spark, source_dir, namespace=namespace, jobs=ROSTER, **options
        )

    name = f"{namespace}.service_roster"
    reader = spark.newSession()
    assert rows(publish(), "refusal") == [
        ("empty",)
    ] and not reader.catalog.tableExists(name)
    publish((200, 1), (200, 5))
    assert rows(reader.table(name), "roster_id", "visit_count") == [(1, 1)]
    with pytest.raises(LoadRejectedError, match="violations"):
        publish((1100, 2), (200, 5), strict=True)
    assert rows(reader.table(name), "roster_id", "visit_count") == [(1, 1)]
    publish((200, 3), (600, 4), (200, 5))
    assert rows(reader.table(name), "roster_id", "visit_count") == [(1, 3), (2, 4)]
    assert len(spark.catalog.listTables(namespace, "service_roster*")) == 2


@pytest.mark.parametrize("kind", ["TABLE", "VIEW"])
def test_roster_replaces_existing_catalog_entry_without_data_loss(
    spark, source, namespace, kind
):
    spark.sql(f"CREATE {kind} {namespace}.service_roster AS SELECT 'old' AS note")
    publish_results(
        spark, source(**clinic((200, 1), (200, 5))), namespace=namespace, jobs=ROSTER
    )
    assert_declared_columns(spark.table(f"{namespace}.service_roster"), ROSTER[0])
    backup_tables = spark.catalog.listTables(namespace, "service_roster_replaced*")
    backup_rows = [
        rows(spark.table(f"{namespace}.{table.name}")) for table in backup_tables
    ]
    assert backup_rows == ([[("old",)]] if kind == "TABLE" else [])


def test_catalog_entry_reflects_updates_from_other_jobs(
    spark, source, output, namespace
):
    key = dict(loan_id=1, installment_no=1)
    paid_on = date(2025, 1, 1)
    posting = dict(posting_id=1, paid_on=paid_on, **key)
    source_dir = source(installments=[key], installment_postings=[posting])
    publish_results(spark, source_dir, output, namespace=namespace, jobs=[])
    assert_declared_columns(
        spark.table(f"{namespace}.schedule"), "installment_deferral"
    )
    installment_payment_merge(spark, source_dir, output)
    assert rows(spark.table(f"{namespace}.schedule"), "paid_on") == [(paid_on,)]


@pytest.mark.parametrize("first_key", [0, None])
def test_keyed_table_catalog_read_matches_direct_read(
    spread_spark, tmp_path, namespace, first_key
):
    spec = TableSpec("things", "key int, value string", keys=("key",))
    table = Store(spread_spark, str(tmp_path / "it's here"))[spec]
    name = f"{namespace}.things"
    table.list_as(name)
    base = table.replace(
        create_df(spread_spark, spec.schema, [(first_key, "a"), (1, "a"), (2, "a")])
    )
    for updates in [(first_key, "b"), (1, "b"), (None if first_key == 0 else 3, "b")], [
        (1, None)
    ]:
        table.add(create_df(spread_spark, spec.schema, updates))
    assert rows(spread_spark.table(name)) == rows(table.read())
    assert rows(table.read(), "value") == [(None,), ("a",), ("b",), ("b",)]
    assert (base.folder in shuffled_scan_paths(spread_spark.table(name))) == (
        first_key is None
    )


def test_interrupted_catalog_update_is_repaired_on_restart(spark, output, namespace):
    table = Store(spark, output)[TableSpec("things", "id bigint")]
    name = f"{namespace}.things"
    table.list_as(name)
    previous_load = table.replace(spark.range(1))
    with patch.object(tables, "show_as", side_effect=InterruptedError), pytest.raises(
        OSError
    ):
        table.replace(spark.range(2))
    assert spark.table(name).count() == 1
    table.list_as(name)
    assert (
        spark.table(name).count() == 2
        and Path(table.load_path(previous_load.folder)).is_dir()
    )
