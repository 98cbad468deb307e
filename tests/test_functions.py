"""Edge-case tests for column functions."""

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studyloom.functions import arithmetic, dates, parsing, predicates, text
from studyloom.sources.schemas import MONEY
from tests.support import create_df, rows

parse_datetime = datetime.datetime.fromisoformat
day = datetime.date.fromisoformat

CASES = {
    "trim_text": (text.trim_text, {" a b ": "a b", "\ta\u00a0": "\ta\u00a0", "  ": ""}),
    "upper_case": (text.normalize_case, {" école ": "ÉCOLE", "набор": "НАБОР"}),
    "lower_case": (partial(text.normalize_case, case="lower"), {" NuLL ": "null"}),
    "squeeze_whitespace": (text.squeeze_whitespace, {"a \t\r\n\u00a0b\t": "a b "}),
    "title_case": (
        text.title_case,
        {
            "not_delivering 2ND": "Not_Delivering 2nd",
            "don't miss E-MAIL": "Don'T Miss E-Mail",
            " ÉTÉ | набор ": " Été | Набор ",
            "ßeta ǆungla ﬁn აბ ⓐⒷ": "SSeta Ǆungla FIn Აბ ⓐⒷ",
            "a_ b__c_": "A_ B__C_",
            "a\tb\nc$d\\e": "A\tB\nC$D\\E",
            "": "",
        },
    ),
    "extract_key": (
        text.extract_key,
        {
            "L#u1": "u1",
            "L#u1#x": "u1",
            "L# u1 ": " u1 ",
            "u1": "",
            "L#": "",
            "##x": "",
            "": "",
        },
    ),
    "null_if_token": (
        partial(text.null_if_token, tokens=["NULL"]),
        {"NULL": None, "null": "null"},
    ),
    "recode_values": (
        partial(text.recode_values, mapping={"a": "b", "b": "c"}),
        {"a": "b", "b": "c", "ab": "ab"},
    ),
    "replace_junk": (
        partial(text.replace_junk, junk=["nil"]),
        {" Nil ": "UNKNOWN", "nile": "NILE"},
    ),
    "text_shape": (
        text.text_shape,
        {"05-01-2000": "99-99-9999", "aé1٢ Z": "Aé9٢ A", "": ""},
    ),
    "parse_digits": (
        parsing.parse_digits,
        {
            " 00501 ": 501,
            "0" * 30 + "7": 7,
            "9" * 19: None,
            "-5": None,
            "5\n": None,
            "١٢": None,
        },
    ),
    "parse_integer": (
        parsing.parse_integer,
        {
            " -7 ": -7,
            "+7": 7,
            "2147483647": 2**31 - 1,
            "2147483648": None,
            "2.0": None,
            "7\t": None,
        },
    ),
    "parse_decimal": (
        partial(parsing.parse_decimal, target=MONEY),
        {
            "-1.50": Decimal("-1.5"),
            "0.000000000100": Decimal("1e-10"),
            "0.00000000001": None,
            "9" * 19: None,
            "1e3": None,
            "1,200": None,
            ".": None,
            "": None,
        },
    ),
    "parse_iso_date": (
        parsing.parse_iso_date,
        {
            "2024-02-29": day("2024-02-29"),
            "2023-02-29": None,
            "2024-2-1": None,
            "2024": None,
        },
    ),
    "parse_guarded_date": (
        parsing.parse_guarded_date,
        {
            "05-01-2000": day("2000-01-05"),
            "10-10-1582": day("1582-10-10"),
            "31-02-2001": None,
            "01-01-0000": None,
            " 05-01-2000": None,
            "05-01-2000\n": None,
        },
    ),
    "parse_iso_timestamp": (
        parsing.parse_iso_timestamp,
        {
            "2024-03-01T10:11:12.123Z": parse_datetime("2024-03-01 10:11:12.123"),
            "2024-03-01T10:11:12Z": parse_datetime("2024-03-01 10:11:12"),
            "2024-03-01T10:11:12": None,
            "2024-03-01T24:00:00Z": None,
            "": None,
        },
    ),
    "parse_instant": (
        parsing.parse_instant,
        {
            "2024-02-01T10:00:00+05:30": parse_datetime("2024-02-01 04:30"),
            "2024-02-01T23:00-0500": parse_datetime("2024-02-02 04:00"),
            "2024-02-01T10:00Z": parse_datetime("2024-02-01 10:00"),
            "2024-02-01 10:00:00.000001": parse_datetime("2024-02-01 10:00:00.000001"),
            "2024-02-01": parse_datetime("2024-02-01"),
            " 20240201 ": parse_datetime("2024-02-01"),
            "20240201T100000Z": parse_datetime("2024-02-01 10:00"),
            "2024-02-01T10:00:00,5Z": parse_datetime("2024-02-01 10:00:00.5"),
            "2024-02-01T10+02": parse_datetime("2024-02-01 08:00"),
            "2024-0201": None,
            "20240230": None,
            "2024-02-01\t": None,
            "2024-02-01T10:00:61Z": None,
            "2024-02-01 10:00:00 CET": None,
            "2024-02": None,
            "now": None,
        },
    ),
    "parse_epoch_millis": (
        parsing.parse_epoch_millis,
        {
            "1.67E+12": parse_datetime("2022-12-02 16:53:20"),
            " 1700000000123 ": parse_datetime("2023-11-14 22:13:20.123"),
            "-1": parse_datetime("1969-12-31 23:59:59.999"),
            "253402300799999": parse_datetime("9999-12-31 23:59:59.999"),
            "253402300800000": None,
            "-62135596800001": None,
            "Infinity": None,
            "1f": None,
        },
    ),
}


def applied(spark, column_fn, values, data_type="string"):
    input_df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        rows(input_df.select("value", column_fn(F.col("value")).alias("result")))
    )


@pytest.mark.parametrize("name", CASES)
def test_function_returns_expected_values_and_preserves_null(spark, name):
    column_fn, expected = CASES[name]
    assert applied(spark, column_fn, [*expected, None]) == {**expected, None: None}


@pytest.mark.parametrize(
    ("test", "holds_for"),
    [
        (predicates.is_blank, {None, "", " "}),
        (predicates.is_null_text, {None, "NULL", " Null "}),
        (
            partial(predicates.is_placeholder, tokens=["", "NULL"]),
            {None, "", " ", "NULL"},
        ),
        (predicates.has_text, {" ", "\t", "NULL", " Null "}),
        (partial(predicates.matches, pattern="NU|NULL"), {"NULL"}),
    ],
)
def test_missing_value_predicates_never_return_null(spark, test, holds_for):
    values = [None, "", " ", "\t", "NULL", " Null "]
    assert applied(spark, test, values) == {
        value: value in holds_for for value in values
    }


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text("aB1éЖ生ßǆǅﬁა _-'\t$\\\U0001f600"), min_size=50))
def test_title_case_capitalises_each_alphanumeric_token(spark, values):
    def capitalise(token):
        return token[0].upper() + token[1:].lower()

    token_re = re.compile(r"[^\W_]+")
    expected = {
        value: token_re.sub(lambda match: capitalise(match[0]), value)
        for value in values
    }
    assert applied(spark, text.title_case, values) == expected


def test_rounds_half_away_from_zero(spark):
    expected = {Decimal("2.5"): 3, Decimal("-2.5"): -3, Decimal("2.4"): 2}
    assert applied(spark, arithmetic.round_number, expected, "decimal(2,1)") == expected


@pytest.mark.parametrize("scale", [0, 2, 6])
def test_quotient_avoids_double_rounding_near_midpoint(spark, scale):
    count, step = 3_000_001, Decimal(1).scaleb(-scale)
    midpoint = count * step * Decimal("7.5")
    offsets = [Decimal("-1e-10"), 0, Decimal("1e-10")]
    amounts = [sign * (midpoint + offset) for sign in (1, -1) for offset in offsets]
    with localcontext(prec=60):
        expected = {
            amount: (amount / count).quantize(step, ROUND_HALF_UP) for amount in amounts
        }
    divide = partial(
        arithmetic.rounded_quotient, count=F.lit(count).cast("bigint"), scale=scale
    )
    assert applied(spark, divide, amounts, "decimal(38,10)") == expected


def test_rate_comparison_is_exact_beyond_double_precision(spark):
    baseline = Decimal(10**15)
    expected = {
        3 * baseline: False,
        3 * baseline + Decimal("1e-10"): True,
        Decimal(10**27): True,
    }

    def exceeds_baseline(amount):
        return arithmetic.exceeds_rate(amount, F.lit(21), F.lit(baseline), F.lit(7))

    assert applied(spark, exceeds_baseline, expected, "decimal(38,10)") == expected


@pytest.mark.parametrize(
    ("usual", "count"), [(9 * 10**18, 4 * 10**9), (-(10**27), 2**61)]
)
def test_rate_comparison_is_exact_when_products_overflow_decimal(spark, usual, count):
    with localcontext(prec=60):
        expected = {
            3 * usual + Decimal(offset).scaleb(-10): offset > 0 for offset in (-1, 0, 1)
        }

    def exceeds_baseline(amount):
        counts = F.lit(3 * count), F.lit(count)
        return arithmetic.exceeds_rate(
            amount, counts[0], F.lit(Decimal(usual)), counts[1]
        )

    expected[None] = None
    assert applied(spark, exceeds_baseline, expected, "decimal(38,10)") == expected


def test_week_start_and_month_index_at_year_boundary(spark):
    sunday = day("2024-12-29")
    monday = day("2024-12-30")
    assert applied(spark, dates.week_start, [sunday, monday], "date") == {
        sunday: day("2024-12-23"),
        monday: monday,
    }

    def get_next_month_start(date):
        return dates.from_month_index(dates.to_month_index(date) + 1)

    assert applied(spark, get_next_month_start, [monday], "date") == {
        monday: day("2025-01-01")
    }


def test_age_increments_on_birthday(spark):
    expected = {day("2000-06-15"): 25, day("2000-06-16"): 24, day("2025-06-16"): -1}
    compute_age = partial(dates.age_in_years, on=F.lit(day("2025-06-15")))
    assert applied(spark, compute_age, expected, "date") == expected
