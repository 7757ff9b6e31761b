"""Upsert a batch of rows into a keyed table, expressed as a DataFrame transformation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.sql_text import format_column_list, quoted
from ordermart.operators.keys import REASON
from ordermart.schemas.types import KeyedTable

OUTCOME = "outcome"
BEFORE = "before"

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
REJECTED = "rejected"
ACCEPTED_OUTCOMES = (INSERTED, UPDATED, UNCHANGED)
OUTCOMES = (*ACCEPTED_OUTCOMES, REJECTED)

_STORED = "_stored"


def merge_rows(target: DataFrame, source: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the merged row and its `outcome` for each source row.

    `source` must have one row per key, so the join cannot be skewed. Rows with a `reason` are
    rejected. Updated rows keep their previous mutable values in `before`. Unmatched target rows
    are not returned, and inserted rows have no surrogate key yet.
    """
    if REASON not in source.columns:
        source = source.withColumn(REASON, F.lit(None).cast("string"))
    value_cols = format_column_list(
        name for name in table.columns if name not in table.key
    )
    existing = target.selectExpr(
        *map(quoted, table.key), f"struct({value_cols}) AS {_STORED}"
    )

    new_values = {name: _merged_value_sql(name, table) for name in table.columns}
    unchanged_checks = [
        f"{new_values[name]} <=> {_stored(name)}" for name in table.mutable
    ]
    outcome = f"""CASE
        WHEN {REASON} IS NOT NULL THEN '{REJECTED}'
        WHEN {_STORED} IS NULL THEN '{INSERTED}'
        WHEN {" AND ".join(["true", *unchanged_checks])} THEN '{UNCHANGED}'
        ELSE '{UPDATED}'
    END"""
    output_exprs = {**new_values, OUTCOME: outcome, REASON: REASON}
    if table.mutable:
        old_values = ", ".join(map(_stored, table.mutable))
        output_exprs[BEFORE] = (
            f"if({outcome} = '{UPDATED}', struct({old_values}), NULL)"
        )
    joined = source.join(existing, list(table.key), "left")
    return joined.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in output_exprs.items())
    )


def assign_surrogate_keys(merged: DataFrame, name: str, last_key: int) -> DataFrame:
    """Assign a unique surrogate key above `last_key` to each inserted row that lacks one.

    Each partition uses its own ID range, which avoids a shuffle but leaves gaps. The keys are
    non-deterministic until written, so read them back before using them.
    """
    new_key = F.monotonically_increasing_id() + F.lit(last_key + 1)
    return merged.withColumn(
        name, F.coalesce(name, F.when(F.col(OUTCOME) == INSERTED, new_key))
    )


def _stored(name: str) -> str:
    return f"{_STORED}.{quoted(name)}"


def _merged_value_sql(name: str, table: KeyedTable) -> str:
    new, old = quoted(name), _stored(name)
    if name == table.surrogate_key:
        return old
    if name in table.key or name in table.overwritten:
        return new
    if name in table.filled_in:
        return f"coalesce({new}, {old})"
    return f"if({_STORED} IS NULL, {new}, {old})"
