"""Strict string parsers that return null for invalid input.

Spark's casts accept tabs, partial dates and time zone names, so each cast is guarded by a format
check. These parsers never raise: the cleaning rules decide whether a null is imputed or rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from studyloom.functions.predicates import matches

DIGITS = r"\d+"
DAY_FIRST_DATE = r"\d\d-\d\d-\d{4}"

_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_UTC_TIME = _ISO_DATE + r"T\d\d:\d\d:\d\d(?:\.\d{3})?Z"
_COMMON_ISO_TIMESTAMP = (
    _ISO_DATE + r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?"
)
_GENERAL_ISO_TIMESTAMP = (
    r"(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>\d\d)(?::?(?<minute>\d\d)(?::?(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?<offset>Z|[+-]\d\d(?::?\d\d)?)?)?"
)
_TIMESTAMP_NTZ = r"[+-]?\d{4,6}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6}0*)?)?)?"

# The first and last millisecond of the years 1 to 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def parse_digits(text: Column) -> Column:
    """Parse ASCII digits, optionally space-padded, as a bigint; leading zeros are lost."""
    digits = F.trim(text)
    return F.when(matches(digits, DIGITS), digits.try_cast("bigint"))


def parse_integer(text: Column, allow_padding: bool = True) -> Column:
    """Parse a signed 32-bit integer."""
    number = F.trim(text) if allow_padding else text
    return F.when(matches(number, _INTEGER), number.try_cast("int"))


def parse_decimal(text: Column, target: DecimalType) -> Column:
    """Parse a plain decimal number that fits the ``target`` type without rounding."""
    pattern = rf"[+-]?(?=\.?\d)\d*+(?:\.\d{{0,{target.scale}}}+0*+)?"
    return F.when(matches(text, pattern), text.try_cast(target))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid ``yyyy-mm-dd`` date."""
    return F.when(matches(text, _ISO_DATE), text.try_cast("date"))


def parse_guarded_date(text: Column) -> Column:
    """Parse a valid ``dd-mm-yyyy`` date with no surrounding whitespace."""
    day = F.substring(text, 1, 2)
    month = F.substring(text, 4, 2)
    year = F.substring(text, 7, 4)
    date = F.concat_ws("-", year, month, day).try_cast("date")
    return F.when(matches(text, DAY_FIRST_DATE) & (year != "0000"), date)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-mm-ddThh:mm:ss[.fff]Z`` as a ``timestamp_ntz``."""
    return F.when(matches(text, _ISO_UTC_TIME), text.try_cast("timestamp_ntz"))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse ``yyyy-mm-dd`` with an optional time of day and no time zone."""
    return F.when(matches(text, _TIMESTAMP_NTZ), text.try_cast("timestamp_ntz"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 calendar date or date-time as a timestamp, in UTC if it has no offset.

    The input may be padded, omit separators, end after the hour or minute, or use a decimal comma.
    The session time zone must be UTC, as set by ``session.configure_session``.
    """
    trimmed = F.trim(text)
    canonical_format = (
        "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}0${offset}"
    )
    reformatted = F.regexp_replace(
        trimmed, rf"\A{_GENERAL_ISO_TIMESTAMP}\z", canonical_format
    )
    zero_filled = F.regexp_replace(reformatted, "(?<=[T:])(?=[:.])", "00")
    fast_path = F.when(matches(text, _COMMON_ISO_TIMESTAMP), text)
    return fast_path.when(
        matches(trimmed, _GENERAL_ISO_TIMESTAMP), zero_filled
    ).try_cast("timestamp")


def parse_epoch_millis(text: Column) -> Column:
    """Parse epoch milliseconds, plain or scientific (``1.67E+12``), as a UTC ``timestamp_ntz``."""
    number = F.trim(text)
    millis = number.try_cast("double")
    is_valid = matches(number, _NUMBER) & millis.between(
        _MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS
    )
    # Scale as a decimal: in this range a double is exact for milliseconds but not microseconds.
    micros = (millis.try_cast("decimal(18,3)") * 1000).cast("bigint")
    return F.when(is_valid, F.timestamp_micros(micros).cast("timestamp_ntz"))
