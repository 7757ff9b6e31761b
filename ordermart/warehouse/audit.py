"""Constraint checks for the audit step of write-audit-publish."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.constraints import (
    Constraint,
    broken_constraints,
    constraint_report,
    foreign_key,
    not_null,
    unique,
)
from ordermart.operators.keys import CONFLICTING_ROWS, NULL_KEY, REASON
from ordermart.operators.merge import ACCEPTED_OUTCOMES, INSERTED, REJECTED, UPDATED
from ordermart.schemas.staging import PRODUCTS, TRANSLATIONS
from ordermart.schemas.types import KeyedTable
from ordermart.sources.exports import StagingTables
from ordermart.sources.merged_tables import MergedTable
from ordermart.warehouse.proposals import resolve_staged_keys

MAX_EXAMPLES_IN_ERROR = 5


class ConstraintError(Exception):
    """Raised when a load violates a key constraint. Nothing from the load is published."""


def get_declared_constraints(tables: Iterable[KeyedTable]) -> list[Constraint]:
    """Return the not-null, natural key and foreign key constraints of the given tables."""
    constraints = []
    for table in tables:
        constraints += [not_null(table.name, column) for column in table.not_null]
        constraints += [
            unique(table.name, table.key),
            *_build_foreign_key_constraints(table.name, table.parents),
        ]
    return constraints


def _build_foreign_key_constraints(
    table_name: str, parents: Mapping[str, KeyedTable]
) -> list[Constraint]:
    return [
        foreign_key(table_name, column, parent.name, *parent.primary_key)
        for column, parent in parents.items()
    ]


def enforce_constraints(drafts: Collection[MergedTable], load_id: str) -> None:
    """Raise `ConstraintError` if a load's unpublished table versions violate their constraints.

    `drafts` must include every referenced parent table. Only rows accepted by this load are read,
    so the check scales with the export rather than the warehouse. This is sufficient because new
    foreign keys reference rows in the same export, unchanged fact values were already validated,
    and existing keys are never reinserted. Surrogate keys come from a counter, so only
    `run_full_audit` checks them for duplicates. A parent table that is not part of the load, as in
    a replay, is read in full.
    """
    dfs_by_table = {}
    constraints = get_declared_constraints(draft.definition for draft in drafts)
    for draft in drafts:
        table = draft.definition
        outcomes = [INSERTED] if table.parents else ACCEPTED_OUTCOMES
        is_in_load = draft.has(load_id)
        dfs_by_table[table.name] = (
            draft.journal(outcomes, [load_id]) if is_in_load else draft.read()
        )
        if mutable_fks := {
            name: table.parents[name] for name in table.mutable & table.parents.keys()
        }:
            dfs_by_table[f"updated {table.name}"] = draft.journal([UPDATED], [load_id])
            constraints += _build_foreign_key_constraints(
                f"updated {table.name}", mutable_fks
            )
    if violations := broken_constraints(dfs_by_table, constraints):
        details = "; ".join(
            f"{rule.kind} {rule.subject}: {n} rows" for rule, n in violations.items()
        )
        raise ConstraintError(f"load {load_id} breaks {details}")


def run_full_audit(stored_tables: Collection[MergedTable]) -> DataFrame:
    """Check every constraint against all rows of the given tables and report the violations."""
    definitions = [table.definition for table in stored_tables]
    surrogate_constraints = [
        unique(table.name, table.primary_key)
        for table in definitions
        if table.surrogate_key
    ]
    dfs_by_table = {table.definition.name: table.read() for table in stored_tables}
    return constraint_report(
        dfs_by_table, get_declared_constraints(definitions) + surrogate_constraints
    )


def check_no_invalid_keys(draft: MergedTable, load_id: str) -> None:
    """Raise if a load had to drop rows of this table for a null or conflicting key."""
    rejected = draft.journal([REJECTED], [load_id])
    invalid_rows = rejected.filter(F.col(REASON).isin(NULL_KEY, CONFLICTING_ROWS))
    _raise_on_invalid_keys(
        invalid_rows.select(*draft.definition.key, REASON), draft.definition.name
    )


def check_no_ambiguous_translations(staging: StagingTables) -> None:
    """Raise if a category used by any product has conflicting translations."""
    key_cols = list(TRANSLATIONS.key)
    ambiguous = resolve_staged_keys(staging, TRANSLATIONS).filter(
        F.col(REASON) == CONFLICTING_ROWS
    )
    referenced = ambiguous.join(
        staging[PRODUCTS].select(key_cols).distinct(), key_cols, "left_semi"
    )
    _raise_on_invalid_keys(referenced.select(*key_cols, REASON), TRANSLATIONS.name)


def _raise_on_invalid_keys(invalid_keys: DataFrame, table_name: str) -> None:
    if examples := [tuple(row) for row in invalid_keys.take(MAX_EXAMPLES_IN_ERROR)]:
        raise ConstraintError(
            f"strict load refused keys of {table_name}, such as {examples}"
        )
