"""Deduplicate rows by natural key and record why invalid keys are rejected."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.logic import all_of, first_matching_label
from ordermart.functions.sql_text import format_column_list, quoted
from ordermart.operators.joins import split_duplicate_candidates

ACCEPTED = "accepted"
REASON = "reason"

NULL_KEY = "null_key"
CONFLICTING_ROWS = "conflicting_rows"


def resolve_keys(
    rows: DataFrame, key: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one row per key, adding an `accepted` flag and a rejection `reason`.

    Exact duplicates are collapsed. A key is rejected if it contains a null or its rows conflict.
    In that case no version is chosen, and the row's other columns should not be used. Keys are
    deduplicated separately for each value of the `scope` columns.

    A key's rows are identical if and only if their min and max are equal. Both support partial
    aggregation, so each task shuffles one pair per key regardless of skew. Supports streaming.
    """
    group_cols = [*scope, *key]
    row_sql = f"struct({format_column_list(name for name in rows.columns if name not in group_cols)})"
    min_max = [F.expr(f"min({row_sql}) AS _low"), F.expr(f"max({row_sql}) AS _high")]
    has_null = " OR ".join(f"{quoted(name)} IS NULL" for name in key)
    reason = (
        f"if({has_null}, '{NULL_KEY}', if(_low = _high, NULL, '{CONFLICTING_ROWS}'))"
    )
    status_cols = [
        f"NOT ({has_null}) AND _low = _high AS {ACCEPTED}",
        f"{reason} AS {REASON}",
    ]
    return (
        rows.groupBy(*group_cols)
        .agg(*min_max)
        .selectExpr(*map(quoted, group_cols), "_low.*", *status_cols)
    )


def resolve_repeated_keys(
    rows: DataFrame, key: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Apply `resolve_keys` to a large materialized table, shuffling only possible duplicates."""
    candidates, unique_df = split_duplicate_candidates(rows, [*scope, *key])
    is_complete = all_of(F.isnotnull(quoted(name)) for name in key)
    status_cols = {ACCEPTED: is_complete, REASON: F.when(~is_complete, NULL_KEY)}
    return resolve_keys(candidates, key, scope).unionByName(
        unique_df.withColumns(status_cols)
    )


def mark_rejected(rows: DataFrame, rejection_rules: Mapping[str, Column]) -> DataFrame:
    """Mark resolved rows that match any rule as rejected, keeping each row's first reason."""
    return rows.withColumns(
        {
            ACCEPTED: F.col(ACCEPTED)
            & all_of(~rule for rule in rejection_rules.values()),
            REASON: F.coalesce(REASON, first_matching_label(rejection_rules)),
        }
    )


def filter_accepted(rows: DataFrame) -> DataFrame:
    """Return the accepted rows without the status columns.

    `accepted` is a plain conjunction, so unlike a filter on `reason` it is pushed down to the scans
    and turns outer joins into inner joins.
    """
    return rows.filter(F.col(ACCEPTED)).drop(ACCEPTED, REASON)


def standardize_key_columns(key: Sequence[str]) -> list[Column]:
    """Map a key to the common `entity_id` and `position` columns, the latter null if absent."""
    position = F.col(key[1]) if len(key) > 1 else F.lit(None).cast("int")
    return [F.col(key[0]).alias("entity_id"), position.alias("position")]
