"""Cleaning rules for the five learner source tables.

Missing-value definitions deliberately vary by column: the string NULL is missing in ``gender`` but
valid in ``city``, and the reverse holds for blanks. Published metrics depend on these differences.
Modes are computed on raw values, so case and whitespace variants are counted separately, and the
resulting mode is never trimmed.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyloom.functions.parsing import (
    DAY_FIRST_DATE,
    DIGITS,
    parse_digits,
    parse_epoch_millis,
    parse_guarded_date,
    parse_instant,
    parse_integer,
    parse_iso_timestamp,
)
from studyloom.functions.predicates import (
    is_blank,
    is_null_text,
    is_placeholder,
    matches,
)
from studyloom.functions.text import (
    UNKNOWN,
    extract_key,
    normalize_case,
    recode_values,
    replace_junk,
    trim_text,
)
from studyloom.operators.cleaning import ColumnRule, TableRules
from studyloom.operators.filters import (
    drop_all_missing,
    drop_all_placeholder,
    require_fields,
)
from studyloom.operators.imputation import Constant, Latest, Median, Mode, null_when

# Placeholders that the sign-up form stores for omitted fields.
ACCOUNT_PLACEHOLDERS = ("", "NULL", "null")
# The only gender value that arrives URL-encoded from the sign-up form.
GENDER_SPELLINGS = {"DON%27T WANT TO SPECIFY": "DO NOT WANT TO SPECIFY"}
# Junk values that learners enter to skip the question about their major.
JUNK_MAJORS = (
    "NA",
    "N A",
    "NIL",
    "NOT",
    "NONE",
    "NO",
    "NOU",
    "NTG",
    "XYZ",
    "JOB",
    "HII",
    "HEY",
    "NULL",
)


def _clean_gender(text: Column) -> Column:
    return recode_values(normalize_case(text), GENDER_SPELLINGS)


def _is_not_digits(text: Column) -> Column:
    return ~matches(F.trim(text), DIGITS)


def _is_malformed_date(text: Column) -> Column:
    return ~matches(text, DAY_FIRST_DATE)


def _is_missing_status(text: Column) -> Column:
    return is_blank(text) | (text == "NULL")


_is_uppercase_null = partial(is_placeholder, tokens=("NULL",))
_is_unanswered = partial(is_placeholder, tokens=("", "NULL"))

_ACCOUNT_MODE = Mode(ballot=null_when(is_null_text), finish=F.upper)
_PROFILE_MODE = Mode(ballot=null_when(_is_unanswered), finish=F.upper)

ACCOUNTS = TableRules(
    key="user_id",
    keep=partial(
        drop_all_placeholder,
        columns=("gender", "city", "zip", "state"),
        tokens=ACCOUNT_PLACEHOLDERS,
    ),
    columns=(
        ColumnRule("user_id", trim_text),
        ColumnRule("email", normalize_case, is_blank, Constant(UNKNOWN)),
        ColumnRule("gender", _clean_gender, is_null_text, _ACCOUNT_MODE),
        ColumnRule("user_create_date", parse_iso_timestamp, converts=True),
        ColumnRule("user_last_modified_date", parse_iso_timestamp, converts=True),
        # The median is computed lexicographically on day-first strings, including placeholders.
        ColumnRule(
            "birthdate",
            parse_guarded_date,
            _is_malformed_date,
            Median(finish=parse_guarded_date),
            converts=True,
        ),
        ColumnRule("city", normalize_case, is_blank, _ACCOUNT_MODE),
        ColumnRule(
            "zip",
            parse_digits,
            _is_not_digits,
            Mode(ballot=null_when(_is_not_digits), finish=parse_digits),
            converts=True,
        ),
        ColumnRule("state", normalize_case, is_blank, _ACCOUNT_MODE),
    ),
)

PROFILES = TableRules(
    key="learner_id",
    columns=(
        ColumnRule("learner_id", extract_key),
        ColumnRule("degree", normalize_case, is_null_text, _PROFILE_MODE),
        ColumnRule("institution", normalize_case, is_null_text, _PROFILE_MODE),
        ColumnRule(
            "major", partial(replace_junk, junk=JUNK_MAJORS), fill=_PROFILE_MODE
        ),
        ColumnRule("country", normalize_case, is_null_text, Constant(UNKNOWN)),
    ),
)

# The flags let reports identify imputed values, which would distort any time series.
APPLICATIONS = TableRules(
    keep=partial(
        drop_all_missing,
        tests={
            "enrollment_id": _is_uppercase_null,
            "learner_id": _is_uppercase_null,
            "assigned_cohort": _is_uppercase_null,
            "apply_date": is_null_text,
            "status": is_blank,
        },
    ),
    columns=(
        ColumnRule("enrollment_id", extract_key),
        ColumnRule("learner_id", trim_text),
        ColumnRule(
            "assigned_cohort",
            trim_text,
            is_blank,
            Mode(ballot=null_when(is_blank), finish=F.upper),
            flag="cohort_filled",
        ),
        ColumnRule(
            "apply_date",
            parse_instant,
            is_null_text,
            Latest(ballot=parse_instant),
            converts=True,
            flag="date_filled",
        ),
        ColumnRule(
            "status",
            parse_integer,
            _is_missing_status,
            Mode(finish=parse_integer),
            converts=True,
            flag="status_filled",
        ),
    ),
)

COHORTS = TableRules(
    key="cohort_code",
    keep=partial(
        drop_all_missing,
        tests={
            "cohort_id": is_blank,
            "cohort_code": is_blank,
            "start_date": F.isnull,
            "end_date": F.isnull,
            "size": F.isnull,
        },
    ),
    columns=(
        ColumnRule("cohort_code"),
        ColumnRule("start_date", parse_epoch_millis, converts=True),
        ColumnRule("end_date", parse_epoch_millis, converts=True),
        ColumnRule("size", parse_integer, converts=True),
    ),
)

OPPORTUNITIES = TableRules(
    key="opportunity_id",
    keep=partial(
        require_fields,
        columns=(
            "opportunity_id",
            "opportunity_name",
            "category",
            "tracking_questions",
        ),
    ),
    columns=(
        ColumnRule("opportunity_id"),
        ColumnRule("opportunity_name", normalize_case),
        ColumnRule("category", normalize_case),
        ColumnRule("opportunity_code", normalize_case, fill=Constant(UNKNOWN)),
        ColumnRule("tracking_questions", normalize_case),
    ),
)

# Rules keyed by staging table name; each table is built from the input table ``raw_<name>``.
STAGING_RULES = {
    "accounts": ACCOUNTS,
    "profiles": PROFILES,
    "applications": APPLICATIONS,
    "cohorts": COHORTS,
    "opportunities": OPPORTUNITIES,
}
