"""Validate not-null, unique and foreign key constraints, which Parquet does not enforce.

Each table is scanned once and its values are shuffled once, regardless of the constraint count.
Foreign keys are matched to parent values with an aggregation instead of a join, so hot keys do
not cause skew.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from ordermart.functions.sql_text import format_column_list, quoted
from ordermart.operators.frames import union_all
from ordermart.operators.stacking import stack_columns, get_value_columns

NOT_NULL = "not_null"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"

_ANY_NUMBER = 2**62

# Roles of an encoded value: unique key, foreign key reference, or parent key.
_ONCE, _NEEDED, _PRESENT = range(3)


class TableColumns(NamedTuple):
    """A table name and a subset of its columns."""

    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Constraint:
    """A constraint on the columns in `on`, identified in reports by `kind` and `subject`."""

    kind: str
    subject: str
    on: TableColumns
    parent: TableColumns | None = None


def not_null(table: str, column: str) -> Constraint:
    """Create a not-null constraint. Each row with a null in the column is a violation."""
    return Constraint(NOT_NULL, f"{table}.{column}", TableColumns(table, (column,)))


def unique(table: str, key: Sequence[str], subject: str | None = None) -> Constraint:
    """Create a unique constraint. Each extra row for a fully non-null key is a violation."""
    subject = subject or f"{table}({','.join(key)})"
    return Constraint(UNIQUE, subject, TableColumns(table, tuple(key)))


def foreign_key(table: str, column: str, parent: str, parent_column: str) -> Constraint:
    """Create a foreign key between same-typed columns. Each non-null orphan row is a violation."""
    child = TableColumns(table, (column,))
    target = TableColumns(parent, (parent_column,))
    return Constraint(FOREIGN_KEY, f"{table}.{column}", child, target)


def constraint_report(
    tables: Mapping[str, DataFrame], constraints: Sequence[Constraint]
) -> DataFrame:
    """Return one row per constraint with its `kind`, `subject` and `violations` (possibly 0)."""
    violations = _violations_by_value(tables, constraints)
    constraint_ids = violations.sparkSession.range(
        len(constraints), numPartitions=1
    ).toDF("number")
    constraint_id = F.col("number").cast("int")
    return (
        union_all([constraint_ids, violations])
        .groupBy("number")
        .agg(
            F.lit([c.kind for c in constraints])[constraint_id].alias("kind"),
            F.lit([c.subject for c in constraints])[constraint_id].alias("subject"),
            F.zeroifnull(F.sum("violations")).alias("violations"),
        )
        .drop("number")
    )


def broken_constraints(
    tables: Mapping[str, DataFrame], constraints: Sequence[Constraint]
) -> dict[Constraint, int]:
    """Return the violation count for each violated constraint."""
    if _passes_fast_validation(tables, constraints):
        return {}
    totals = (
        _violations_by_value(tables, constraints).groupBy("number").sum("violations")
    )
    return {
        constraints[constraint_id]: count
        for constraint_id, count in sorted(totals.collect())
    }


def _passes_fast_validation(
    tables: Mapping[str, DataFrame], constraints: Sequence[Constraint]
) -> bool:
    """Return True if an integer-only check proves all constraints hold. False is inconclusive.

    Unique hashes imply unique keys. Integer and date foreign keys are checked against their
    parent values using bitmaps, where each word covers 64 consecutive values.
    """
    entries = defaultdict(set)
    not_null_cols = defaultdict(list)
    groups = {}
    for constraint in constraints:
        table, columns = constraint.on
        group = groups.setdefault(constraint.parent or constraint, len(groups))
        if constraint.kind == NOT_NULL:
            not_null_cols[table] += columns
        elif constraint.kind == UNIQUE:
            entries[table].add(
                (group, _ONCE, f"xxhash64({format_column_list(columns)})")
            )
        else:
            for role, (name, (column,)) in (_NEEDED, constraint.on), (
                _PRESENT,
                constraint.parent,
            ):
                if not (value_sql := _as_number(tables[name], column)):
                    return False
                entries[name].add((group, role, value_sql))
    for table, columns in not_null_cols.items():
        # Encode a null as a reference to an empty parent group, so it always fails the check.
        has_null = " OR ".join(f"{quoted(name)} IS NULL" for name in columns)
        entries[table].add((-1, _NEEDED, f"if({has_null}, 0L, NULL)"))

    def encode_table(table: str) -> DataFrame:
        fields = zip(*sorted(entries[table]), strict=True)
        group, role, value_sql = (
            f"array({', '.join(map(str, field))})" for field in fields
        )
        stacked = tables[table].selectExpr(
            f"posexplode({value_sql}) AS (entry, number)"
        )
        return stacked.filter("number IS NOT NULL").selectExpr(
            f"{group}[entry] AS group", f"{role}[entry] AS role", "number"
        )

    def mask_sql(role: int) -> str:
        return f"bit_or(if(role = {role}, shiftleft(1L, int(number & 63)), 0L))"

    word_index = F.expr(f"if(role = {_ONCE}, number, shiftright(number, 6))")
    may_violate = f"count_if(role = {_ONCE}) > 1 OR ({mask_sql(_NEEDED)} & ~{mask_sql(_PRESENT)}) != 0 AS doubt"
    checks = (
        union_all(map(encode_table, entries))
        .groupBy("group", word_index)
        .agg(F.expr(may_violate))
    )
    return checks.filter("doubt").count() == 0


def _as_number(df: DataFrame, column: str) -> str | None:
    data_type = df.schema[column].dataType
    if isinstance(data_type, DateType):
        return f"bigint(unix_date({quoted(column)}))"
    return f"bigint({quoted(column)})" if isinstance(data_type, IntegralType) else None


def _violations_by_value(
    tables: Mapping[str, DataFrame], constraints: Sequence[Constraint]
) -> DataFrame:
    """Return the constraint index (`number`) and `violations` count for each violating value."""
    # Rows beyond a value's `allowed` count are violations. The limit is 0 for a null or an orphan
    # foreign key, 1 for a unique key, and unbounded for a value present in the parent table.
    entries = defaultdict(list)
    for constraint_id, constraint in enumerate(constraints):
        tags = {"number": constraint_id, "of_nulls": constraint.kind == NOT_NULL}
        table, columns = constraint.on
        entries[table].append(
            (columns, {**tags, "allowed": int(constraint.kind == UNIQUE)})
        )
        if constraint.parent:
            table, columns = constraint.parent
            entries[table].append((columns, {**tags, "allowed": _ANY_NUMBER}))

    stacked = union_all(
        stack_columns(tables[name], specs) for name, specs in entries.items()
    )
    return (
        stacked.filter(F.col("has_null") == F.col("of_nulls"))
        .groupBy("number", *get_value_columns(stacked))
        .agg((F.count("*") - F.max("allowed")).alias("violations"))
        .filter(F.col("violations") > 0)
        .select("number", "violations")
    )
