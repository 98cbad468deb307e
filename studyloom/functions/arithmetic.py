"""Ratio and rounding helpers that avoid precision loss in Spark's decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE = 10
# Two numbers of this many digits can be multiplied without overflow.
_PART_DIGITS = 19


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a zero denominator or a null operand."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def round_number(number: Column, scale: int = 0) -> Column:
    """Round to ``scale`` decimal places, with ties rounded away from zero."""
    return F.round(number, scale)


def rounded_quotient(amount: Column, count: Column, scale: int) -> Column:
    """Divide an amount by an integer and round the exact quotient to ``scale`` places (at most 8).

    Decimal division already rounds, so rounding its result can cause a double-rounding error.
    Subtracting the remainder first truncates the quotient to ``scale + 1`` decimal places.
    """
    amount = amount.cast(f"decimal(38,{MONEY_SCALE})")
    remainder = F.try_mod(amount, count * F.lit(Decimal(1).scaleb(-scale - 1)))
    return round_number(F.try_divide(amount - remainder, count), scale)


def to_money_units(amount: Column) -> Column:
    """Scale an amount to integer units so that multiplying it by a count loses no precision."""
    return F.try_multiply(amount, F.lit(Decimal(10**MONEY_SCALE))).cast("decimal(38,0)")


def exceeds_rate(
    amount: Column, count: Column, other_amount: Column, other_count: Column
) -> Column:
    """Check whether ``amount / count`` exceeds ``other_amount / other_count``, for positive counts.

    The fractions are cross-multiplied exactly, regardless of magnitude.
    """
    return _wide_multiply(amount, other_count) > _wide_multiply(other_amount, count)


def _wide_multiply(amount: Column, count: Column) -> Column:
    """Return money units times a count as a (high, low) struct, since it can exceed 38 digits."""

    def split_high_low(number: Column, digits: int) -> tuple[Column, Column]:
        base = F.lit(Decimal(10**digits))
        low = F.pmod(number, base)
        return ((number - low) / base).cast("decimal(20,0)"), low

    high, low = split_high_low(
        amount.cast(f"decimal(38,{MONEY_SCALE})"), _PART_DIGITS - MONEY_SCALE
    )
    carry, product_low = split_high_low(to_money_units(low) * count, _PART_DIGITS)
    product_high = (high * count + carry).cast("decimal(38,0)")
    return F.when(
        product_high.isNotNull(),
        F.struct(product_high.alias("high"), product_low.alias("low")),
    )


def _as_double(number: Column | str) -> Column:
    return (F.col(number) if isinstance(number, str) else number).cast("double")
