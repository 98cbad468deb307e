"""Test that streams match their batch definitions across batches, late data, crashes and restarts."""

import datetime

import pytest
from pyspark.sql import functions as F

from studyloom.jobs.campaigns import load_campaigns
from studyloom.jobs.refresh import refresh_learners
from studyloom.jobs.staging import load_staging
from studyloom.sources.files import Folder
from studyloom.sources.tables import stream_input
from studyloom.sources.warehouse import Warehouse
from studyloom.streaming import applications, exports, totals
from studyloom.streaming.copies import deduplicate_locally
from tests.support import (
    assert_matches_definition,
    append_source_file,
    rows,
    count_shuffled_rows,
    write_source,
)

FILES = ["campaign_exports"]
APPLICATIONS = ["raw_applications"]
STREAMS = {
    "stream_campaign_load": (
        exports.load_arriving_exports,
        FILES,
        "exported_campaigns",
    ),
    "stream_export_quality": (exports.maintain_export_quality, FILES, "export_quality"),
    "stream_campaign_totals": (
        totals.maintain_campaign_totals,
        ["raw_campaigns"],
        "campaign_totals",
    ),
    "stream_application_counts": (
        totals.maintain_application_counts,
        APPLICATIONS,
        "application_counts",
    ),
    "stream_master_rows": (applications.append_master_rows, APPLICATIONS, "master"),
    "stream_current_applications": (
        applications.maintain_current_applications,
        APPLICATIONS,
        "current_applications",
    ),
    "stream_signup_applications": (
        applications.match_early_applications,
        ["raw_accounts", *APPLICATIONS],
        "early_applications",
    ),
}


def inject_publish_failure(monkeypatch, after_commit):
    """Make the next micro-batch fail just before or just after its version is committed."""
    original_create_text = Folder.create_text

    def failing_create_text(folder, name, text):
        if after_commit:
            original_create_text(folder, name, text)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(Folder, "create_text", failing_create_text)


def test_streamed_applications_append_to_refreshed_master(
    spark, example_source, tmp_path, target
):
    refresh_learners(spark, example_source, target)
    new_applications = [
        ("L#u2", "O#2", "", "2025-01-01", None),
        ("L#nobody", "O#2", "C2", "2025-01-01", "10"),
        ("L#u2", "O#2", "C2", "soon", "10"),
    ]
    source = write_source(tmp_path / "arriving", raw_applications=new_applications)
    stream = stream_input(spark, source, "raw_applications")
    applications.append_master_rows(stream, target).awaitTermination()

    snapshot = Warehouse(spark, target).current()
    appended_df = snapshot.read("master").filter("year(apply_date) = 2025")
    assert rows(appended_df.select("index_no", "cohort_code", "status")) == [
        (5, "C1", 10)
    ]
    columns = ["learner_id", "has_account", "has_cohort"]
    assert rows(snapshot.read("unmatched_applications").select(*columns)) == [
        ("nobody", False, True)
    ]
    quarantine_df = snapshot.read("applications_quarantine")
    assert rows(quarantine_df.select("reason")) == [("invalid apply_date",)]
    assert snapshot.read("applications").count() == 9


def test_batch_refresh_and_stream_can_share_a_source(spark, example_source, target):
    def run_stream_and_verify():
        stream = stream_input(spark, example_source, "raw_applications")
        applications.append_master_rows(stream, target).awaitTermination()
        master_df = Warehouse(spark, target).current().read("master")
        assert_matches_definition(
            master_df.drop("index_no"), example_source, "master_rows"
        )
        return [index_no for (index_no,) in rows(master_df.select("index_no"))]

    for expected_count in (6, 8):
        append_source_file(
            example_source,
            "raw_applications",
            [("L#u2", "O#1", "C1", "2024-01-01", "10")],
        )
        refresh_learners(spark, example_source, target)
        append_source_file(
            example_source,
            "raw_applications",
            [("L#u2", "O#1", "C1", "2024-01-01", "10")],
        )
        assert run_stream_and_verify() == list(range(1, expected_count + 1))


@pytest.mark.parametrize(
    ("max_delay", "learners"), [(None, ["late", "u1"]), ("30 days", ["u1"])]
)
def test_late_matches_are_dropped_only_with_max_delay(
    spark, tmp_path, target, max_delay, learners
):
    source = write_source(tmp_path / "arriving")
    streams = [
        stream_input(spark, source, name)
        for name in ("raw_accounts", "raw_applications")
    ]
    query = applications.match_early_applications(
        *streams, target, every="0 seconds", max_delay=max_delay
    )
    try:
        for learner, year in (("u1", 2025), ("late", 2020)):
            signup = {"user_id": learner, "user_create_date": f"{year}-01-01T12:00:00Z"}
            times = ["01T11:59:59.999Z", "08T11:59:59.999Z", "08T12:00:00Z"]
            append_source_file(source, "raw_accounts", [signup])
            append_source_file(
                source,
                "raw_applications",
                [
                    (f"L#{learner}", None, None, f"{year}-01-{time}", None)
                    for time in times
                ],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    matches = rows(Warehouse(spark, target).current().read("early_applications"))
    expected_gap = datetime.timedelta(days=7, milliseconds=-1)
    assert [
        (key, applied_at - created_at) for key, created_at, _, applied_at in matches
    ] == [(learner, expected_gap) for learner in learners]


def test_deduplicates_within_partitions_before_shuffle(spark):
    duplicates_df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "nullif(id % 2, 0) AS value"
    )
    assert rows(deduplicate_locally(duplicates_df)) == [(None,)] * 3 + [(1,)] * 3


def test_salted_join_replicates_signups_only_for_skewed_keys(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    start = F.lit(datetime.datetime(2024, 1, 1))
    num_learners = 5000
    signups_df = (
        spark.range(num_learners).select("id", start).toDF("user_id", "created")
    )
    learner_id = F.when(F.col("id") < num_learners, F.col("id")).otherwise(0)
    apply_date = start + F.make_dt_interval(mins="id")
    applications_df = spark.range(2 * num_learners).select(learner_id, "id", apply_date)
    applications_df = applications_df.toDF(
        "enrollment_id", "opportunity_id", "apply_date"
    )
    matches_df = applications.join_within_interval(
        signups_df, applications_df, datetime.timedelta(days=7), salts=8
    )
    assert count_shuffled_rows(matches_df) == 2 * num_learners + 2 * (
        num_learners - 1 + 8
    )
    assert len(rows(matches_df)) == 2 * num_learners


def test_stream_join_ignores_arrival_order_and_duplicates(spark, tmp_path, target):
    source = write_source(tmp_path / "arriving")
    created_at = datetime.datetime(2024, 1, 1)
    applied_at = datetime.datetime(2024, 1, 7, 23, 59, 59)
    steps = [
        ("a", "", ""),
        ("", "ab", "a"),
        ("ab", "", "ab"),
        ("", "", "ab"),
        ("aab", "abb", "ab"),
    ]
    for signup_keys, application_keys, expected_keys in steps:
        signup = {"user_create_date": f"{created_at.isoformat()}Z"}
        append_source_file(
            source, "raw_accounts", [{"user_id": key, **signup} for key in signup_keys]
        )
        application = {"apply_date": applied_at.isoformat()}
        new_applications = [
            {"enrollment_id": f"L#{key}", **application} for key in application_keys
        ]
        append_source_file(source, "raw_applications", new_applications)
        streams = [
            stream_input(spark, source, name)
            for name in ("raw_accounts", *APPLICATIONS)
        ]
        query = applications.match_early_applications(*streams, target)
        query.awaitTermination()
        matches_df = Warehouse(spark, target).current().read("early_applications")
        assert rows(matches_df) == [
            (key, created_at, None, applied_at) for key in expected_keys
        ]
        assert not query.lastProgress.stateOperators
