"""Expressions for monetary amounts, kept as exact decimals from source to report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.logic import as_column
from ordermart.functions.ratios import divide_rounded
from ordermart.schemas.types import MONEY_TOTAL, WIDE_INTEGER


def item_amount() -> Column:
    """Return an item's billed amount (price plus freight), or null if either is null."""
    return F.col("price") + F.col("freight_value")


def money_sum(amount: Column | str) -> Column:
    """Aggregate: sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def revenue() -> Column:
    """Aggregate: sum the billed amounts of items with both a price and a freight value."""
    return money_sum(item_amount())


def coalesce_zero(total: Column) -> Column:
    """Replace a null total with 0.00."""
    return F.coalesce(total, F.lit(0).cast(MONEY_TOTAL))


def to_cents(amount: Column | str) -> Column:
    """Convert a decimal amount to integer cents."""
    return (as_column(amount) * 100).cast(WIDE_INTEGER)


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(20,0)") / 100).cast(MONEY_TOTAL)


def divide_amount(total: Column | str, count: Column | str) -> Column:
    """Return `total / count` rounded to cents, with ties away from zero."""
    return from_cents(divide_rounded(to_cents(total), as_column(count)))
