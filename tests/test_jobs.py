"""Tests for batch job guarantees: idempotency, failure recovery, strict mode and merge order."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from studyloom.jobs import campaigns, dashboard, exports, queries, refresh, updates
from studyloom.jobs.landing import land_extracts, land_reports, landed_totals
from studyloom.jobs.staging import RejectedRowsError, load_staging
from studyloom.plans.master import master_rows
from studyloom.sources.ad_reports import REPORT_HEADER
from studyloom.sources.extracts import write_extract
from studyloom.sources.schemas import LEARNER_SOURCES, MASTER_SCHEMA, RAW_CAMPAIGNS
from studyloom.sources.tables import read_input
from studyloom.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.examples import EXAMPLE_TABLES, account, report
from tests.support import (
    assert_matches_definition,
    append_source_file,
    sort_records,
    rows,
    write_source,
)

ANOTHER_APPLICATION = ("L#u2", "O#2", "C2", "2024-01-01", "10")


def stop(*_):
    raise InterruptedError("stopped by the test")


def test_master_index_is_contiguous_from_one(spark, sample_source, target):
    master_df = refresh.refresh_learners(spark, sample_source, target).read("master")
    assert master_df.schema == MASTER_SCHEMA
    assert rows(master_df.select("index_no")) == [
        (i + 1,) for i in range(master_df.count())
    ]
    assert_matches_definition(master_df.drop("index_no"), sample_source, "master_rows")


def test_interrupted_refresh_is_atomic_and_succeeds_on_retry(
    spark, example_source, target, monkeypatch
):
    refresh.refresh_learners(spark, example_source, target)
    append_source_file(example_source, "raw_applications", [ANOTHER_APPLICATION])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "require_primary_key", stop)
        refresh.refresh_learners(spark, example_source, target)
    snapshot = Warehouse(spark, target).current()
    assert (snapshot.read("applications").count(), snapshot.read("master").count()) == (
        7,
        4,
    )

    retry_snapshot = refresh.refresh_learners(spark, example_source, target)
    assert rows(refresh.reconcile_row_counts(retry_snapshot, example_source)) == [
        ("accounts", 6, 1, 0, 5),
        ("applications", 9, 1, 0, 8),
        ("cohorts", 4, 1, 0, 3),
        ("master", 8, 3, 0, 5),
        ("opportunities", 3, 1, 0, 2),
        ("profiles", 5, 0, 0, 5),
    ]


def test_strict_refresh_allows_filtered_rows_and_counts_all_blocking_rows(
    spark, example_source, target
):
    assert (
        refresh.refresh_learners(spark, example_source, target, strict=True).number == 1
    )
    append_source_file(example_source, "raw_applications", [ANOTHER_APPLICATION])
    append_source_file(
        example_source,
        "raw_profiles",
        [("no separator", "BSc", "North", "Math", "India")],
    )
    append_source_file(example_source, "raw_cohorts", [("H", None, None, None, None)])
    assert rows(refresh.try_strict_refresh(spark, example_source, target)) == [
        ("accounts", 0, 1, 5),
        ("applications", 0, 1, 7),
        ("cohorts", 1, 1, 3),
        ("master", 0, 1, 4),
        ("opportunities", 0, 1, 2),
        ("profiles", 2, 1, 5),
    ]


@pytest.mark.parametrize(
    ("table", "record", "blocking_rows"),
    [
        ("accounts", account("u1", "", "Male", None, "Pune", "1", "MH"), 2),
        ("accounts", account("u9", "", "Male", "31-02-2001", "Pune", "1", "MH"), 1),
        ("accounts", account("u9", "", "Male", None, "Pune", "9" * 20, "MH"), 1),
        ("applications", ("L#u1", "O#1", "C1", "", "10"), 1),
        ("applications", ("L#u1", "O#1", "C1", None, " NULL "), 1),
        ("opportunities", EXAMPLE_TABLES["raw_opportunities"][0], 1),
    ],
)
def test_single_invalid_row_aborts_strict_load(
    spark, example_source, target, table, record, blocking_rows
):
    append_source_file(example_source, f"raw_{table}", [record])
    with pytest.raises(RejectedRowsError) as exc_info:
        load_staging(spark, example_source, target, [table], strict=True)
    assert exc_info.value.blocking_rows == {table: blocking_rows}
    assert Warehouse(spark, target).current().tables == {}


def test_campaign_load_appends_unless_load_id_repeats_or_load_fails(
    spark, example_source, target
):
    for load_id in ("monday", "monday", None):
        campaigns.load_campaigns(spark, example_source, target, load_id=load_id)
    append_source_file(
        example_source, "raw_campaigns", [report("x" * 151, "active", 1, 1, "1")]
    )
    with pytest.raises(RejectedRowsError):
        campaigns.load_campaigns(spark, example_source, target, strict=True)
    snapshot = campaigns.publish_duplicates(spark, target)
    assert snapshot.read("campaigns").count() == 8
    assert (
        rows(snapshot.read("campaign_duplicates").select("duplicate_count"))
        == [(2,)] * 4
    )

    non_strict_snapshot = campaigns.load_campaigns(spark, example_source, target)
    quarantine_df = non_strict_snapshot.read("campaigns_quarantine")
    assert rows(quarantine_df.select("reason", "row_count")) == [
        ("campaign_name too long", 1)
    ]


def test_dashboard_job_appends_campaigns_exactly_once_across_failures_and_reruns(
    spark, example_source, target, monkeypatch
):
    failing_page = dashboard.DashboardPage("fifth", stop, "master", "applications")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dashboard, "PAGES", [*dashboard.PAGES, failing_page])
        dashboard.publish_dashboard(spark, example_source, target)
    assert Warehouse(spark, target).current().tables == {}
    for _ in range(2):
        snapshot = dashboard.publish_dashboard(spark, example_source, target)
        assert rows(dashboard.extract_totals(snapshot)) == [
            (1, "learner_kpis", 1, 4),
            (2, "learners_by_country", 3, 4),
            (3, "cohort_trend", 2, 4),
            (4, "campaign_cost_efficiency", 2, 43),
        ]


def test_report_ingestion_is_idempotent_and_identifies_malformed_input(
    spark, tmp_path, target
):
    # The malformed files are synthetic test data.
    reports_dir = tmp_path / "reports"
    header = ",".join(REPORT_HEADER)
    quoted_header = ",".join(f'"{column}"' for column in REPORT_HEADER)
    valid_row = (
        '"","a ""b"",\r\nc\n",NULL, x ,-1,,,,,0.0000000001,,,"2024-02-29 10:11:12.5"'
    )
    files = {
        "lf.csv": f"{header}\n{valid_row}\n\ntoo,short\n{header}\n{',' * 12}",
        "crlf.csv": f"\ufeff{quoted_header}\r\n{valid_row}\r\n\r\n{',' * 12}\r\n,,,,1.5{',' * 8}\r\n",
        "other.csv": f"{header.replace('Reach', 'Impressions')}\n{valid_row}\n",
        "empty.csv": f"{header}\r\n",
    }
    reports_dir.mkdir()
    for filename, content in files.items():
        (reports_dir / filename).write_bytes(content.encode())
    with pytest.raises(RejectedRowsError):
        land_reports(spark, str(reports_dir), target, strict=True)
    for _ in range(2):
        snapshot = land_reports(spark, str(reports_dir), target)

    timestamp = datetime.datetime(2024, 2, 29, 10, 11, 12, 500_000)
    typed_values = (-1, None, None, None, None, Decimal("1e-10"), None, None, timestamp)
    records = [("", 'a "b",\r\nc\n', "NULL", " x ", *typed_values), (None,) * 13]
    assert rows(read_input(spark, target, "raw_campaigns")) == sort_records(records * 2)
    quarantine_df = snapshot.read("raw_campaigns_quarantine")
    assert rows(quarantine_df.select(F.substring_index("file", "/", -1), "reason")) == [
        ("crlf.csv", "invalid reach"),
        ("lf.csv", "invalid reach"),
        ("lf.csv", "wrong field count"),
        *[("other.csv", "wrong header")] * 2,
    ]

    (reports_dir / "broken.csv").write_text(f'{header}\n"a"b{"," * 12}\n')
    with pytest.raises(Exception, match="broken.csv"):
        land_reports(spark, str(reports_dir), target)
    assert Warehouse(spark, target).current().number == snapshot.number


def test_loads_handle_unicode_casing_and_uncommon_timestamp_formats(spark, tmp_path):
    timestamps = [
        " 20240201",
        "20240201T100000Z",
        "2024-02-01T10:00:00,5Z",
        "2024-02-01T11Z",
    ]
    source = write_source(
        tmp_path,
        raw_campaigns=[{"campaign_name": "ßeta ǆungla ﬁn აბ"}],
        raw_applications=[("L#u", "O#1", "C1", ts, "10") for ts in timestamps],
    )
    assert (
        queries.clean_campaigns(spark, source).first().campaign_name
        == "SSeta Ǆungla FIn Აბ"
    )
    loaded_rows = rows(queries.clean_applications(spark, source).select("apply_date"))
    seconds = [
        (ts - datetime.datetime(2024, 2, 1)).total_seconds() for (ts,) in loaded_rows
    ]
    assert seconds == [0, 36_000, 36_000.5, 39_600]


def test_landed_extracts_round_trip_and_are_readable_as_source(
    spark, awkward_source, tmp_path, target
):
    extracts_dir = tmp_path / "extracts"
    for name in LEARNER_SOURCES:
        write_extract(read_input(spark, awkward_source, name), str(extracts_dir / name))
    snapshot = land_extracts(spark, str(extracts_dir), target)
    source_tables = generate_edge_case_tables()
    for name in LEARNER_SOURCES:
        assert rows(read_input(spark, target, name)) == sort_records(
            source_tables[name]
        )

    sizes = [cohort[-1] for cohort in source_tables["raw_cohorts"]]
    non_null_sizes = [size for size in sizes if size is not None]
    char_count = len("".join(non_null_sizes))
    totals = (
        len(sizes),
        sizes.count(None),
        sizes.count(""),
        len(set(non_null_sizes)),
        char_count,
    )
    assert ("raw_cohorts", "size", *totals) in rows(landed_totals(snapshot))


def test_out_of_order_and_replayed_account_updates_match_full_rebuild(
    spark, awkward_source, tmp_path, target
):
    before_df = refresh.refresh_learners(spark, awkward_source, target).read("master")
    update_rows = sorted(
        generate_edge_case_tables()["account_updates"], key=lambda update: -update[0]
    )
    for batch_index, batch in enumerate([update_rows[:80], update_rows[70:]]):
        source = write_source(tmp_path / str(batch_index), account_updates=batch)
        updates.merge_account_updates(spark, source, target)
    snapshot = updates.merge_account_updates(spark, awkward_source, target)

    assert snapshot.read("master_changes").isEmpty()
    assert_matches_definition(
        snapshot.read("accounts"), awkward_source, "upsert_accounts"
    )
    rejected_ids = rows(snapshot.read("account_updates_quarantine").select("update_id"))
    assert 0 < len(rejected_ids) == len(set(rejected_ids))

    after_df = snapshot.read("master")
    assert rows(after_df.drop("index_no")) == rows(
        master_rows(refresh.read_staged_tables(snapshot))
    )
    assert rows(after_df.select("index_no")) == [
        (i + 1,) for i in range(after_df.count())
    ]
    key_columns = ["index_no", "learner_id", "apply_date", "cohort_code"]
    assert set(rows(before_df.select(*key_columns))) < set(
        rows(after_df.select(*key_columns))
    )


def test_export_ingestion_handles_out_of_order_and_duplicate_files(
    spark, awkward_source, tmp_path, target
):
    tables = generate_edge_case_tables()
    files = sorted(
        tables["campaign_exports"], key=lambda export: export[1], reverse=True
    )
    for batch_index, batch in enumerate([files[:12], files[20:], files]):
        source = write_source(
            tmp_path / str(batch_index),
            campaign_exports=batch,
            raw_campaigns=tables["raw_campaigns"],
        )
        exports.ingest_exports(spark, source, target)
        snapshot = exports.merge_restatements(spark, source, target)
    records_df = snapshot.read("export_records").drop("exported_at")
    assert_matches_definition(records_df, awkward_source, "ingest_campaign_exports")
    restated_df = snapshot.read("restated_campaigns").select(
        *RAW_CAMPAIGNS.names, "export_id"
    )
    assert_matches_definition(
        restated_df, awkward_source, "upsert_campaign_restatements"
    )

    malformed_rows = rows(snapshot.read("export_records_quarantine"))
    quarantined_rows = rows(snapshot.read("restated_campaigns_quarantine"))
    assert malformed_rows == [
        row for row in quarantined_rows if not row[-1].startswith("missing")
    ]
    assert 0 < len(malformed_rows) < len(quarantined_rows)
