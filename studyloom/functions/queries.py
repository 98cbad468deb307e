"""Queries that apply each column function to a raw column and return raw and transformed values."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.functions import arithmetic, parsing, text
from studyloom.plans.learner_rules import GENDER_SPELLINGS, JUNK_MAJORS
from studyloom.sources.tables import read_input


def trim_text(spark: SparkSession, source: str) -> DataFrame:
    """Trim leading and trailing spaces from account keys."""
    return _select_raw_and_transformed(
        read_input(spark, source, "raw_accounts"), "user_id", text.trim_text
    )


def normalize_case(spark: SparkSession, source: str) -> DataFrame:
    """Trim and upper-case city names."""
    return _select_raw_and_transformed(
        read_input(spark, source, "raw_accounts"), "city", text.normalize_case
    )


def title_case(spark: SparkSession, source: str) -> DataFrame:
    """Convert campaign names to title case."""
    return _select_raw_and_transformed(
        read_input(spark, source, "raw_campaigns"), "campaign_name", text.title_case
    )


def extract_key(spark: SparkSession, source: str) -> DataFrame:
    """Strip the prefix from profile keys."""
    return _select_raw_and_transformed(
        read_input(spark, source, "raw_profiles"), "learner_id", text.extract_key
    )


def null_if_token(spark: SparkSession, source: str) -> DataFrame:
    """Replace application statuses that are empty or the exact string NULL with null."""
    null_if_placeholder = partial(text.null_if_token, tokens=("", "NULL"))
    return _select_raw_and_transformed(
        read_input(spark, source, "raw_applications"), "status", null_if_placeholder
    )


def recode_values(spark: SparkSession, source: str) -> DataFrame:
    """Normalise genders and map the URL-encoded value to its decoded form."""
    return _select_raw_and_transformed(
        read_input(spark, source, "raw_accounts"),
        "gender",
        lambda gender: text.recode_values(
            text.normalize_case(gender), GENDER_SPELLINGS
        ),
    )


def replace_junk(spark: SparkSession, source: str) -> DataFrame:
    """Normalise majors and replace junk values with ``UNKNOWN``."""
    clean_major = partial(text.replace_junk, junk=JUNK_MAJORS)
    return _select_raw_and_transformed(
        read_input(spark, source, "raw_profiles"), "major", clean_major
    )


def parse_iso_timestamp(spark: SparkSession, source: str) -> DataFrame:
    """Parse sign-up times as ``timestamp_ntz``, returning null for malformed values."""
    accounts = read_input(spark, source, "raw_accounts")
    return _select_raw_and_transformed(
        accounts, "user_create_date", parsing.parse_iso_timestamp
    )


def parse_guarded_date(spark: SparkSession, source: str) -> DataFrame:
    """Parse birthdates, returning null unless they are valid ``dd-mm-yyyy`` dates."""
    accounts = read_input(spark, source, "raw_accounts")
    return _select_raw_and_transformed(
        accounts, "birthdate", parsing.parse_guarded_date
    )


def parse_instant(spark: SparkSession, source: str) -> DataFrame:
    """Parse application times as timestamps, applying their UTC offsets."""
    applications = read_input(spark, source, "raw_applications")
    return _select_raw_and_transformed(
        applications, "apply_date", parsing.parse_instant
    )


def parse_epoch_millis(spark: SparkSession, source: str) -> DataFrame:
    """Convert cohort start dates from epoch milliseconds to timestamps."""
    cohorts = read_input(spark, source, "raw_cohorts")
    return _select_raw_and_transformed(
        cohorts, "start_date", parsing.parse_epoch_millis
    )


def parse_digits(spark: SparkSession, source: str) -> DataFrame:
    """Parse postal codes as numbers, returning null unless they are all digits."""
    return _select_raw_and_transformed(
        read_input(spark, source, "raw_accounts"), "zip", parsing.parse_digits
    )


def parse_integer(spark: SparkSession, source: str) -> DataFrame:
    """Parse application statuses as integers, returning null for invalid values."""
    return _select_raw_and_transformed(
        read_input(spark, source, "raw_applications"), "status", parsing.parse_integer
    )


def round_number(spark: SparkSession, source: str) -> DataFrame:
    """Round cost per click to two decimal places, with ties rounded away from zero."""
    round_to_cents = partial(arithmetic.round_number, scale=2)
    return _select_raw_and_transformed(
        read_input(spark, source, "raw_campaigns"), "cpc", round_to_cents
    )


def _select_raw_and_transformed(
    df: DataFrame, column: str, transform: Callable[[Column], Column]
) -> DataFrame:
    return df.select(
        F.col(column).alias("raw_value"), transform(F.col(column)).alias(column)
    )
