"""Tests for credential encryption. All keys, employees and passwords are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from rulebatch.cli import main
from rulebatch.functions.sealing import Key
from rulebatch.plans.drills import DRILL_KEYS, sealed_credentials
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.tables import Store
from rulebatch.staff.credentials import (
    ENCRYPTED_CREDENTIALS,
    change_key,
    employee_credentials,
    decrypt_credentials,
    reload_credentials,
)
from tests.support import AS_OF, assert_declared_columns, collect_by_key, codes, rows

OLD = Key(1, b"made-up key for the first loads.")
NEW = Key(2, b"made-up key for the later loads.")
STAFF = dict(
    code_lists=codes("marital_status", {10: "Married", 20: "Single"}),
    employees=[
        dict(employee_id=i, paternal_surname="Rojas", status_code=i) for i in (10, 20)
    ],
)
PASSWORDS = {10: "ro1032025", 20: "rs2032025"}


def decrypt(spark, ciphertext_hex, key, employee_id):
    """Decrypt a password with javax.crypto, independently of Spark's AES functions."""
    crypto = spark._jvm.javax.crypto
    payload = bytes.fromhex(ciphertext_hex)
    cipher = crypto.Cipher.getInstance("AES/GCM/NoPadding")
    gcm_spec = crypto.spec.GCMParameterSpec(128, payload[:12])
    cipher.init(
        crypto.Cipher.DECRYPT_MODE,
        crypto.spec.SecretKeySpec(key.secret, "AES"),
        gcm_spec,
    )
    cipher.updateAAD(b"%d" % employee_id)
    return bytes(cipher.doFinal(payload[12:])).decode()


@pytest.fixture
def table(spark, source, output):
    employee_credentials(spark, source(**STAFF), output, key=OLD, strict=True)
    return Store(spark, output)[ENCRYPTED_CREDENTIALS]


@pytest.mark.parametrize(
    "unlisted", [[], [dict(employee_id=30)]], ids=["published", "refused"]
)
def test_decryption_requires_new_key_and_matching_employee_id(spark, source, unlisted):
    source_dir = source(**STAFF | {"employees": STAFF["employees"] + unlisted})
    result = sealed_credentials(spark, source_dir)
    assert_declared_columns(result, "sealed_credentials")
    (old_key, new_key), ciphertexts = DRILL_KEYS, collect_by_key(
        result, "employee_id", "sealed_password"
    )
    assert {
        i: decrypt(spark, ciphertext, new_key, i)
        for i, ciphertext in ciphertexts.items()
    } == PASSWORDS
    assert (
        rows(result, "key_version") == [(2,), (2,)]
        and ciphertexts[10] == ciphertexts[10].lower()
    )
    for key, employee_id in (old_key, 10), (new_key, 20):
        with pytest.raises(Py4JJavaError, match="AEADBadTag"):
            decrypt(spark, ciphertexts[10], key, employee_id)


def test_files_and_plans_leak_no_secrets_and_nonces_are_unique(
    spark, source, output, table
):
    incomplete_source = source(**STAFF | {"code_lists": STAFF["code_lists"][:1]})
    employee_credentials(spark, incomplete_source, output, key=OLD)
    assert change_key(table, OLD, NEW).published
    stored_rows = pq.read_table(list(Path(output).rglob("*.parquet"))).to_pylist()
    assert (
        len({row["sealed_password"][:24] for row in stored_rows})
        == len(stored_rows)
        == 2 + 1 + 2
    )

    decrypted_df = decrypt_credentials(table.read(), NEW)
    assert collect_by_key(decrypted_df, "employee_id", "initial_password") == PASSWORDS
    metadata = [file.read_text() for file in Path(output).rglob("*.json")]
    exposed_text = f"{stored_rows} {metadata} {decrypted_df._jdf.queryExecution().toString()} {NEW}".lower()
    secrets = [
        key_text
        for key in (OLD, NEW)
        for key_text in (key.secret.hex(), key.secret.decode())
    ]
    assert not any(secret in exposed_text for secret in [*PASSWORDS.values(), *secrets])


def test_key_rotation_rejects_wrong_key_or_tampered_row(table):
    original_rows = rows(table.read())
    for wrong_key in Key(1, bytes(32)), Key(0, OLD.secret):
        assert change_key(table, wrong_key, NEW).outcome == "wrong_key"
    assert rows(table.read()) == original_rows
    table.replace(
        table.read().withColumn("sealed_password", F.lit(original_rows[0][-1]))
    )
    report = change_key(table, OLD, NEW)
    assert (report.outcome, report.measures["wrong_key"]) == ("wrong_key", 1)
    with pytest.raises(ValueError, match="higher version"):
        change_key(table, NEW, OLD)


@pytest.mark.parametrize(
    "key", [None, Key(0, bytes(32))], ids=["no key", "an older key"]
)
def test_encrypted_table_is_not_staged_without_current_key(
    spark, source, output, table, key
):
    assert rows(employee_credentials(spark, source(**STAFF), output, key=key)) == []
    assert table.unused_folders() == [] and table.read().count() == 2


@pytest.mark.parametrize("key", [None, OLD], ids=["plain", "sealed"])
def test_rejects_load_with_one_missing_and_one_duplicate_employee(
    spark, source, output, key
):
    extracts = Extracts(
        spark, source(**STAFF | {"code_lists": STAFF["code_lists"][:1] * 2})
    )
    employees = extracts["employees"]
    statuses = extracts.codes("marital_status")
    report = reload_credentials(
        Store(spark, output), employees, statuses, AS_OF, key=key
    )
    assert report.outcome == "keys_differ" and set(report.measures.values()) == {2}
    assert not Store(spark, output)[ENCRYPTED_CREDENTIALS].exists()


def test_cli_reads_keys_from_files(spark, source, output, tmp_path):
    old_key_path, new_key_path = (str(tmp_path / name) for name in ("old", "new"))
    for path, key in (old_key_path, OLD), (new_key_path, NEW):
        Path(path).write_text(f"{key.version}:{key.secret.hex()}\n")
    run_args = [
        "run",
        "load_ledger",
        "--job",
        "employee_credentials",
        "--source",
        source(**STAFF),
    ]
    rotate_args = [
        "change-key",
        "--old-key-file",
        old_key_path,
        "--new-key-file",
        new_key_path,
    ]
    commands = (
        [*run_args, "--key-file", old_key_path],
        rotate_args,
        rotate_args,
        run_args,
    )
    assert [main([*command, "--output", output], spark) for command in commands] == [
        0,
        0,
        1,
        1,
    ]
    decrypted_df = decrypt_credentials(Store(spark, output).read("credentials"), NEW)
    assert collect_by_key(decrypted_df, "employee_id", "initial_password") == PASSWORDS
