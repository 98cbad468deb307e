"""Streaming jobs for applications: master table appends, latest state, and first-week matches."""

import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from studyloom.functions.dates import epoch_micros
from studyloom.functions.predicates import all_of, has_text
from studyloom.jobs.refresh import MASTER, assign_master_row_numbers, read_staged_tables
from studyloom.jobs.staging import (
    filter_unstaged_rows,
    quarantine_table_name,
    load_fill_values,
    with_source_file,
)
from studyloom.operators.cleaning import TableCleaner, TableRules
from studyloom.operators.keys import keep_latest_per_key
from studyloom.operators.projection import union_all
from studyloom.operators.skew import find_keys_to_salt, salted_lookup_join
from studyloom.plans.applications import (
    rename_opportunity_key,
    drop_missing_learners,
    drop_imputed_dates,
)
from studyloom.plans.learner_rules import ACCOUNTS, APPLICATIONS
from studyloom.plans.master import (
    MASTER_COLUMNS,
    DIMENSION_MATCH_FLAGS,
    flag_dimension_matches,
    filter_to_learners,
)
from studyloom.session import run_in_parallel
from studyloom.sources.schemas import MASTER_SCHEMA
from studyloom.sources.scratch import materialize
from studyloom.sources.sifting import EXCLUDED_FLAG, retained_partition_path
from studyloom.sources.warehouse import Draft
from studyloom.streaming.copies import deduplicate_locally
from studyloom.streaming.sinks import append_stream, publish_batches, upsert_stream

CURRENT_APPLICATIONS = "current_applications"
EARLY_APPLICATIONS = "early_applications"
ARRIVAL_HISTORY = "early_applications_arrivals"
UNMATCHED_APPLICATIONS = "unmatched_applications"

_MATCH_SCHEMA = (
    StructType()
    .add("user_id", "string")
    .add("user_create_date", "timestamp_ntz")
    .add("opportunity_id", "string")
    .add("apply_date", "timestamp")
)
_MICROSECOND = datetime.timedelta(microseconds=1)


def append_master_rows(
    raw_applications: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append incoming applications to staging and, if they match all dimensions, to the master.

    The warehouse must contain the other four staging tables and the application fill values. Each
    micro-batch reads their latest version. Files processed by the last refresh are skipped, so
    batch refreshes and the stream can share one source.
    """
    applications = with_source_file(raw_applications)
    return publish_batches(
        applications, target, MASTER, _append_applications, MASTER_SCHEMA, every=every
    )


def maintain_current_applications(
    raw_applications: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest application per learner and opportunity, without imputing missing values.

    Ties are broken by the highest status, then by the greatest cohort code.
    """
    key_columns = ["enrollment_id", "opportunity_id"]
    applications = _prepare_dated_applications(raw_applications).filter(
        has_text(F.col("opportunity_id"))
    )
    applications = applications.select(
        *key_columns, "assigned_cohort", "apply_date", "status"
    )
    latest_df = keep_latest_per_key(
        applications, key_columns, ["apply_date", "status", "assigned_cohort"]
    )
    return upsert_stream(latest_df, target, CURRENT_APPLICATIONS, key_columns, every)


def match_early_applications(
    raw_accounts: DataFrame,
    raw_applications: DataFrame,
    target: str,
    every: str | None = None,
    within: datetime.timedelta = datetime.timedelta(days=7),
    max_delay: str | None = None,
    salts: int = 8,
) -> StreamingQuery:
    """Append each distinct application made in the ``within`` interval after its learner's sign-up.

    Either side may arrive first. By default, both sides are retained indefinitely in a history
    table published with the matches. Setting ``max_delay`` (e.g. ``"90 days"``) uses streaming
    state bounded by a watermark instead, at the cost of dropping rows that arrive later than that.
    That state stores each sign-up once per salt. Neither ``salts`` nor the choice between history
    table and streaming state can change after the stream's first run.
    """
    signups = deduplicate_locally(_extract_signups(raw_accounts))
    applications = _prepare_dated_applications(raw_applications)
    applications = deduplicate_locally(
        applications.select("enrollment_id", "opportunity_id", "apply_date")
    )
    if not max_delay:
        stream = _union_arrivals(signups, applications)
        write_batch = partial(_match_arrivals, within, salts)
        return publish_batches(
            stream, target, EARLY_APPLICATIONS, write_batch, _MATCH_SCHEMA, every=every
        )
    signups = signups.withWatermark("created", max_delay).dropDuplicates()
    applications = applications.withWatermark("apply_date", max_delay)
    stream = join_within_interval(signups, applications, within, salts).select(
        *_MATCH_SCHEMA.names
    )
    # Deduplicate after the join, so only the few matching applications enter the dedup state.
    return append_stream(stream.dropDuplicates(), target, EARLY_APPLICATIONS, every)


def join_within_interval(
    signups: DataFrame, applications: DataFrame, within: datetime.timedelta, salts: int
) -> DataFrame:
    """Range join each sign-up to its learner's applications in the ``within`` interval after it.

    A match falls in the sign-up's time bucket or the next one. Adding the bucket to the join key
    avoids comparing a row with its learner's entire history, and salting spreads a skewed bucket
    across partitions. Batch joins salt only the hot keys. Streaming joins salt every key, because
    the hot keys are not known in advance.
    """

    def time_bucket(time_column: str) -> Column:
        return F.floor(epoch_micros(time_column) / (within // _MICROSECOND))

    candidate_buckets = F.explode(
        F.array(time_bucket("created"), time_bucket("created") + 1)
    )
    max_salt = F.lit(salts - 1)
    application_salt = F.pmod(F.hash("opportunity_id", "apply_date"), F.lit(salts))
    if not applications.isStreaming:
        hot_keys = find_keys_to_salt(applications, F.col("enrollment_id"), signups)
        max_salt = F.when(F.col("user_id").isin(hot_keys), max_salt).otherwise(0)
        application_salt = F.when(
            F.col("enrollment_id").isin(hot_keys), application_salt
        ).otherwise(0)
    join_conditions = [
        F.col("user_id") == F.col("enrollment_id"),
        F.col("period") == time_bucket("apply_date"),
        F.col("salt") == application_salt,
        F.col("apply_date") >= F.col("created"),
        F.col("apply_date") < F.col("created") + within,
    ]
    all_salts = F.explode(F.sequence(F.lit(0), max_salt))
    salted_signups = signups.withColumn("period", candidate_buckets).withColumn(
        "salt", all_salts
    )
    return salted_signups.join(applications, join_conditions)


def _union_arrivals(signups: DataFrame, applications: DataFrame) -> DataFrame:
    """Union sign-ups and applications into one stream.

    Timestamps are stored as epoch microseconds so Parquet data skipping works in any session.
    """

    def common_columns(
        learner_column: str, time_column: str, is_signup: bool
    ) -> list[Column]:
        signup_flag = F.lit(is_signup).alias("is_signup")
        return [
            signup_flag,
            F.col(learner_column).alias("learner"),
            epoch_micros(time_column).alias("micros"),
        ]

    return union_all(
        [
            signups.select(*common_columns("user_id", "created", True)),
            applications.select(
                *common_columns("enrollment_id", "apply_date", False), "opportunity_id"
            ),
        ]
    )


def _match_arrivals(
    within: datetime.timedelta, salts: int, draft: Draft, batch: DataFrame
) -> None:
    """Add a micro-batch to the history table and append matches not emitted by earlier batches."""
    history = draft.read(ARRIVAL_HISTORY) if ARRIVAL_HISTORY in draft else None
    events = draft.append(ARRIVAL_HISTORY, batch).withColumn("seen", F.lit(False))
    if history is not None:
        events = events.unionByName(
            _filter_relevant_history(history, events, within).withColumn(
                "seen", F.lit(True)
            )
        )
    learner = F.col("learner")
    event_time = F.timestamp_micros("micros")
    signups = (
        events.filter("is_signup")
        .groupBy(learner.alias("user_id"), event_time.alias("created"))
        .agg(F.max("seen").alias("signup_seen"))
    )
    applications = events.filter("NOT is_signup").select(
        learner.alias("enrollment_id"),
        "opportunity_id",
        event_time.alias("apply_date"),
        "seen",
    )
    matches = (
        join_within_interval(signups, applications, within, salts)
        .withColumn("user_create_date", F.col("created").cast("timestamp_ntz"))
        .groupBy(*_MATCH_SCHEMA.names)
        .agg(F.max(F.col("signup_seen") & F.col("seen")).alias("seen"))
    )
    draft.append(EARLY_APPLICATIONS, matches.filter("NOT seen").drop("seen"))


def _filter_relevant_history(
    history: DataFrame, new_events: DataFrame, within: datetime.timedelta
) -> DataFrame:
    """Filter history to the learners and time range of ``new_events``, padded by ``within``."""
    min_micros, max_micros = new_events.agg(F.min("micros"), F.max("micros")).first()
    if min_micros is None:
        return history.limit(0)
    interval_micros = within // _MICROSECOND
    in_range_df = history.filter(
        F.col("micros").between(
            min_micros - interval_micros, max_micros + interval_micros
        )
    )
    learners = materialize(new_events.select("learner").distinct())
    return salted_lookup_join(in_range_df, learners, "learner", ["micros"], "left_semi")


def _append_applications(draft: Draft, batch: DataFrame) -> None:
    unstaged_df = filter_unstaged_rows(draft, "applications", batch)
    fill_values = load_fill_values(draft, "applications")
    folder = draft.new_folder("applications")
    cleaned_df, rejected_df = TableCleaner(
        unstaged_df, APPLICATIONS, fill_values
    ).split(f"{draft.location}/{folder}")
    appended_df = draft.append(
        "applications", cleaned_df, written=retained_partition_path(folder)
    )
    write_tasks = [
        lambda: _append_matches(draft, appended_df),
        lambda: draft.append(quarantine_table_name("applications"), rejected_df),
    ]
    run_in_parallel(draft.spark, write_tasks)


def _append_matches(draft: Draft, applications: DataFrame) -> None:
    applicants = materialize(applications.select("enrollment_id").distinct())
    staged_tables = filter_to_learners(
        read_staged_tables(draft), applicants, "enrollment_id"
    )
    tables = staged_tables._replace(applications=applications)
    is_fully_matched = all_of(F.col(flag) for flag in DIMENSION_MATCH_FLAGS)
    unmatched_columns = [
        "learner_id",
        "opportunity_id",
        "cohort_code",
        "apply_date",
        "status",
        *DIMENSION_MATCH_FLAGS,
    ]
    joined_df = flag_dimension_matches(tables).select(
        *dict.fromkeys([*MASTER_COLUMNS, *unmatched_columns])
    )
    numbered_df = assign_master_row_numbers(
        draft, joined_df.withColumn(EXCLUDED_FLAG, ~is_fully_matched), sifted=True
    )
    write_tasks = [
        lambda: draft.append(
            MASTER,
            numbered_df.filter(~F.col(EXCLUDED_FLAG)).select(*MASTER_SCHEMA.names),
        ),
        lambda: draft.append(
            UNMATCHED_APPLICATIONS,
            numbered_df.filter(EXCLUDED_FLAG).select(*unmatched_columns),
        ),
    ]
    run_in_parallel(draft.spark, write_tasks)


def _prepare_dated_applications(raw_applications: DataFrame) -> DataFrame:
    applications = TableCleaner(raw_applications, APPLICATIONS, fills={}).loaded()
    return rename_opportunity_key(
        drop_missing_learners(drop_imputed_dates(applications))
    )


def _extract_signups(raw_accounts: DataFrame) -> DataFrame:
    """Return a sign-up for each row with a user ID and valid creation time, ignoring other columns."""
    columns = ["user_id", "user_create_date"]
    rules = TableRules([ACCOUNTS[column] for column in columns], required=columns)
    signups = TableCleaner(raw_accounts.select(*columns), rules, fills={}).loaded()
    created_at = F.col("user_create_date").cast("timestamp")
    return signups.filter(F.col("user_id") != "").withColumn("created", created_at)
