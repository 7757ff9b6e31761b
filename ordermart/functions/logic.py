"""Helpers for combining boolean conditions and reshaping rows."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a `Column`; return an existing `Column` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(column_names: Iterable[str]) -> Column:
    """Check whether any of the named columns is null."""
    return any_of(F.isnull(name) for name in column_names)


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((holds(condition).cast("int") for condition in conditions), F.lit(0))


def implies(premise: Column, conclusion: Column) -> Column:
    """Evaluate logical implication, treating a null premise or conclusion as false."""
    return ~holds(premise) | holds(conclusion)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def unpivot_metrics(
    label_column: str, metrics: Mapping[str, Sequence[Column]]
) -> Column:
    """Generate one row per label, containing the label and its metric columns.

    Use inside `agg` to unpivot any number of metrics in a single scan.
    """
    structs = [
        F.struct(F.lit(label).alias(label_column), *values)
        for label, values in metrics.items()
    ]
    return F.inline(F.array(*structs))
