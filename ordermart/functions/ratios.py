"""Percentages and means. Rounding uses integer arithmetic to avoid floating-point error on ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.logic import as_column
from ordermart.schemas.types import WIDE_INTEGER


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, divisor)


def divide_rounded(
    dividend: Column, divisor: Column, *, ties_to_even: bool = False
) -> Column:
    """Round `dividend / divisor` to the nearest integer; null unless the divisor is positive.

    Both inputs must be integer-valued. Ties round away from zero unless `ties_to_even` is set.
    """
    divisor = F.when(divisor > 0, divisor.cast(WIDE_INTEGER))
    adjusted_dividend = F.abs(dividend).cast(WIDE_INTEGER) * 2 + divisor
    quotient = integer_divide(adjusted_dividend, divisor * 2)
    if ties_to_even:
        quotient -= F.when(
            adjusted_dividend % (divisor * 2) == 0, quotient % 2
        ).otherwise(0)
    return quotient * F.when(dividend < 0, -1).otherwise(1)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return `100 * part / total` without rounding, or null if `total` is 0."""
    return F.try_divide(
        as_column(part).cast("double") * 100, as_column(total).cast("double")
    )


def rounded_percentage(
    part: Column | str, total: Column | str, *, ties_to_even: bool = False
) -> Column:
    """Return a count as a percentage of `total`, to two decimal places; null if `total` is 0."""
    scaled = as_column(part).cast(WIDE_INTEGER) * 10_000
    return divide_rounded(scaled, as_column(total), ties_to_even=ties_to_even) / 100


def pass_percentage(rule: Column) -> Column:
    """Aggregate: return the percentage of all rows that pass a rule, to two decimal places."""
    return rounded_percentage(F.count_if(rule), F.count("*"))


def true_percentage(condition: Column) -> Column:
    """Aggregate: return the unrounded percentage of non-null values that are true."""
    return percentage(F.count_if(condition), F.count(condition))


def exact_mean(value: Column | str) -> Column:
    """Aggregate: return the mean of decimals as a double, avoiding the six-place limit of `avg`."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate: return the weighted mean of the non-null values."""
    total_weight = F.sum(F.when(value.isNotNull(), weight))
    return F.try_divide(F.sum(value * weight).cast("double"), total_weight)
