"""Tests for warehouse publishing, CSV extracts, ad report parsing and scratch storage."""

import datetime
import itertools
import json
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from studyloom.session import run_in_parallel
from studyloom.sources import scratch, warehouse
from studyloom.sources.ad_reports import (
    parse_exports,
    rejected_lines,
    select_valid_records,
)
from studyloom.sources.extracts import read_extract, write_extract
from studyloom.sources.schemas import CAMPAIGN_EXPORTS
from studyloom.sources.tables import stream_input
from studyloom.sources.warehouse import MissingTableError, Warehouse
from tests.support import create_df, sort_records, rows


@pytest.fixture
def store(spark, target):
    return Warehouse(spark, target)


@pytest.fixture
def table(spark):
    return lambda *records: create_df(spark, records, "id string, value int")


def test_replace_is_idempotent_and_append_is_not(store, table):
    for _ in range(2):
        with store.publish() as txn:
            txn.replace("replaced", table(("a", 1)))
            txn.append("appended", table(("a", 1)))
    assert rows(store.current().read("replaced")) == [("a", 1)]
    assert rows(store.current().read("appended")) == [("a", 1), ("a", 1)]


def test_uncommitted_and_failed_writes_are_invisible_to_readers(store, table):
    with store.publish() as txn:
        txn.replace("first", table(("a", 1)))
    with pytest.raises(KeyboardInterrupt), store.publish() as txn:
        txn.append("first", table(("b", 2)))
        txn.replace("second", table(("c", 3)))
        assert len(rows(txn.read("first"))) == 2
        assert len(rows(store.current().read("first"))) == 1
        raise KeyboardInterrupt
    assert store.current().number == 1
    assert rows(store.current().read("first")) == [("a", 1)]
    with pytest.raises(MissingTableError):
        store.current().read("second")


def test_reader_snapshot_is_isolated_from_later_commits(store, table):
    with store.publish() as txn:
        txn.replace("numbers", table(("a", 1)))
    snapshot_df = store.current().read("numbers")
    with store.publish() as txn:
        txn.replace("numbers", table(("a", 2)))
    assert rows(snapshot_df) == [("a", 1)]


def test_conflicting_commit_fails_without_overwriting_first_commit(
    store, table, target
):
    with pytest.raises(FileExistsError), store.publish() as slow_txn:
        slow_txn.replace("numbers", table(("slow", 1)))
        with store.publish() as fast_txn:
            fast_txn.replace("numbers", table(("fast", 1)))
    assert rows(store.current().read("numbers")) == [("fast", 1)]
    assert not list(Path(target, "_versions").glob("_pending*"))


@pytest.mark.parametrize("max_patches", [2, 16])
def test_upsert_replaces_all_rows_with_matching_keys(
    store, table, monkeypatch, max_patches
):
    monkeypatch.setattr(warehouse, "MAX_PATCHES", max_patches)
    with store.publish() as txn:
        txn.replace("numbers", table(("a", 0), ("a", 0), ("b", 0), ("b", 0), (None, 0)))
    for updates in ([("a", 9), (None, 9)], [("a", 2), ("c", 2)], [(None, 3)]):
        with store.publish() as txn:
            txn.upsert("numbers", table(*updates), ["id"])
    snapshot = store.current()
    assert rows(snapshot.read("numbers")) == [
        (None, 3),
        ("a", 2),
        ("b", 0),
        ("b", 0),
        ("c", 2),
    ]
    assert len(snapshot.tables["numbers"].patches) == 3 % max_patches


def test_table_is_compacted_only_at_max_parts(store, table, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_PARTS", 4)
    with store.publish() as txn:
        txn.replace("numbers", table(("a", 0)))
    [base_part], snapshots = txn.tables["numbers"].parts, []
    for value in range(1, 6):
        with store.publish() as txn:
            assert rows(txn.append("numbers", table(("a", value)))) == [("a", value)]
        snapshots.append(store.current())
    parts = [snapshot.tables["numbers"].parts for snapshot in snapshots]
    assert [len(folders) for folders in parts] == [2, 3, 1, 2, 3]
    assert [folders[0] for folders in parts] == [base_part] * 2 + parts[2] * 3
    for max_value, snapshot in enumerate(snapshots, 1):
        assert rows(snapshot.read("numbers")) == [
            ("a", value) for value in range(max_value + 1)
        ]


def test_manifest_with_appends_field_is_still_readable(spark, target, table):
    store = Warehouse(spark, target)
    with store.publish() as txn:
        txn.append("numbers", table(("a", 1)))
    [manifest_path] = Path(target, "_versions").glob("*.json")
    manifest = json.loads(manifest_path.read_text()) | {"number": 2}
    manifest["tables"]["numbers"]["appends"] = 1
    manifest_path.with_name(f"{2:012d}.json").write_text(json.dumps(manifest))
    assert store.current().number == 2
    assert rows(store.current().read("numbers")) == [("a", 1)]


def test_upsert_does_not_mask_later_appends(store, table):
    with store.publish() as txn:
        txn.append("numbers", table(("a", 1)))
        txn.upsert("numbers", table(("a", 2)), ["id"])
        txn.append("numbers", table(("a", 3), ("b", 4)))
    assert rows(store.current().read("numbers")) == [("a", 2), ("a", 3), ("b", 4)]


def test_stream_input_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(MissingTableError):
        stream_input(spark, str(tmp_path), "raw_applications")


def test_append_allows_new_columns_but_rejects_missing_or_retyped_columns(store, table):
    with store.publish() as txn:
        txn.append("numbers", table(("a", 1)).drop("value"))
        txn.append("numbers", table(("b", 2)))
        for invalid_df in (
            table().drop("id"),
            table().selectExpr("id", "string(value) AS value"),
        ):
            with pytest.raises(ValueError, match="lack the column"):
                txn.append("numbers", invalid_df)
    assert rows(store.current().read("numbers")) == [("a", None), ("b", 2)]


def test_csv_extract_round_trip_preserves_values(spark, tmp_path):
    tokens = [
        "",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "é",
        "\\N",
        "NULL",
    ]
    texts = [
        None,
        "x" * 50_000,
        *{"".join(parts) for parts in itertools.product(tokens, repeat=3)},
    ]
    records = [
        row for text in texts for row in ((text, text), (text, None), (None, text))
    ]
    original_df = create_df(spark, records, "one string, two string")
    extract_path = str(tmp_path / "extract")
    write_extract(original_df, extract_path)
    assert rows(read_extract(spark, extract_path, original_df.schema)) == sort_records(
        records
    )


def test_read_extract_handles_mixed_line_endings_and_embedded_newlines(spark, tmp_path):
    lines = ["one,two", "a,b", '"c\r\nd\ne","f\r"', ",", '"",""', "last,line"]
    for name, line_ending in (("lf", "\n"), ("crlf", "\r\n")):
        (tmp_path / f"{name}.csv").write_bytes(line_ending.join(lines).encode())
    records = [
        ("a", "b"),
        ("c\r\nd\ne", "f\r"),
        (None, None),
        ("", ""),
        ("last", "line"),
    ]
    schema = create_df(spark, [], "one string, two string").schema
    assert rows(read_extract(spark, str(tmp_path), schema)) == sort_records(records * 2)


@pytest.mark.parametrize(
    "content", ["value,id\n1,a\n", "id,value\na,1,extra\n", "id,value\na\n"]
)
def test_read_extract_fails_on_schema_mismatch(spark, tmp_path, table, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_extract(spark, str(tmp_path), table().schema).collect()


def test_report_lines_are_parsed_strictly_and_rejected_with_a_reason(spark):
    # The malformed lines are synthetic test data.
    name = 'say "hi", ' * 20_000
    escaped_name = name.replace('"', '""')
    reasons = {
        "\ufeffany header": None,
        f'"","{escaped_name}",, x ,-1,"2",,,,1.5,,,2024-02-29': None,
        "": None,
        'a,"open,,,,,,,,,,,': "broken quoting",
        'a,b"c,,,,,,,,,,,': "broken quoting",
        "a,b,c": "wrong field count",
        "," * 13: "wrong field count",
        ',,,,"12,400",,,,,,,,': "invalid reach",
        ',,,,,"",,,,,,,': "invalid outbound_clicks",
        ",,,,,,,,,,AED 5,,": "invalid amount_spent",
        ",,,,,,,,,,,,2023-02-29": "invalid reporting_starts",
    }
    exported_at = datetime.datetime(2024, 3, 1)
    duplicate_exports = [(7, exported_at, "\r\n".join(reasons))] * 2
    parsed_df = parse_exports(
        create_df(spark, duplicate_exports, CAMPAIGN_EXPORTS.toDDL())
    )
    metrics = (
        -1,
        2,
        None,
        None,
        None,
        Decimal("1.5"),
        None,
        None,
        datetime.datetime(2024, 2, 29),
    )
    assert rows(select_valid_records(parsed_df)) == [
        (7, exported_at, 2, "", name, None, " x ", *metrics)
    ]
    assert rows(rejected_lines(parsed_df)) == [
        (7, number, line, reasons[line])
        for number, line in enumerate(reasons, 1)
        if reasons[line]
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    configured_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, None)
    checkpoint_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    assert all(
        str(Path(checkpoint_dir.removeprefix("file:"))) in file
        for file in materialized_df.inputFiles()
    )
    assert rows(materialized_df) == [(0,), (1,), (2,)]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def files_exist(df):
        return [Path(urlparse(file).path).exists() for file in df.inputFiles()]

    outer_df = scratch.materialize(spark.range(1, numPartitions=1))
    with scratch.scratch_scope(spark):
        [scoped_df] = run_in_parallel(spark, [lambda: scratch.materialize(outer_df)])
        assert files_exist(scoped_df) == [True]
    assert (files_exist(scoped_df), files_exist(outer_df)) == ([False], [True])


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
