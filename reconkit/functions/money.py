"""Exact monetary arithmetic. All amounts are decimals, so totals do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


def total_or_null(amount: Column) -> Column:
    """Sum amounts at maximum precision to avoid overflow; null for empty or all-null input."""
    return F.sum(amount.cast(TOTAL))


def total(amount: Column) -> Column:
    """Sum amounts at maximum precision to avoid overflow; 0 for empty or all-null input."""
    return coalesce(total_or_null(amount), lit(0).cast(TOTAL))


def signed_amount(direction: str = "direction", amount: str = "amount") -> Column:
    """Return the amount for BUY, and its negation for any other direction, including unknowns."""
    return when(col(direction) == "BUY", col(amount)).otherwise(-col(amount))


def amount_in_lots(amount: Column, lot_size: Column) -> Column:
    """Divide an amount by the lot size, rounding HALF_UP to two places; null if the size is 0."""
    return F.round(try_divide(amount, lot_size), 2).cast(MONEY_TYPE)


def total_in_lots(amount: Column, lot_size: Column) -> Column:
    """Convert a 38-digit total to lots, rounding like ``amount_in_lots``.

    At this precision Spark limits the quotient to six decimal places, which could misround near a
    half cent. Whole lots are therefore computed first, so only the remainder is divided inexactly.
    """
    remainder = try_mod(amount, lot_size)
    whole_lots = try_divide(amount - remainder, lot_size).cast(TOTAL)
    return (whole_lots + amount_in_lots(remainder, lot_size)).cast(TOTAL)
