"""Table-agnostic data quality metrics.

Each metric function scans its table once and returns rows of `metric` and `value`. Metrics are
computed per group when `group_cols` is given, and over the whole table otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.logic import unpivot_metrics
from ordermart.functions.ratios import pass_percentage


def compute_metrics(
    df: DataFrame, aggregates: Mapping[str, Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the named aggregates and unpivot them into `metric` and `value` rows."""
    values = {
        label: [aggregate.alias("value")] for label, aggregate in aggregates.items()
    }
    return df.groupBy(*group_cols).agg(unpivot_metrics("metric", values))


def compute_pass_rates(
    df: DataFrame, rules: Mapping[str, Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the percentage of rows passing each rule, to two decimals, or null for empty input."""
    return compute_metrics(
        df, {label: pass_percentage(rule) for label, rule in rules.items()}, group_cols
    )


def compute_fill_rates(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return the percentage of non-null values in each column, labelled `table.column`."""
    return compute_pass_rates(
        df, {f"{table_name}.{name}": F.isnotnull(name) for name in columns}
    )


def format_key_label(table_name: str, key: Sequence[str]) -> str:
    """Return `table.column` for a single-column key or `table(a,b)` for a composite key."""
    return (
        f"{table_name}.{key[0]}" if len(key) == 1 else f"{table_name}({','.join(key)})"
    )


def count_duplicates(
    df: DataFrame, table_name: str, key: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count duplicates as total rows minus distinct keys, using standard SQL null semantics.

    Every row with a null single-column key counts as a duplicate. Composite keys containing nulls
    are treated like any other key.
    """
    key_expr = F.col(key[0]) if len(key) == 1 else F.struct(*key)
    duplicate_count = F.count("*") - F.count_distinct(key_expr)
    return compute_metrics(
        df, {format_key_label(table_name, key): duplicate_count}, group_cols
    )
