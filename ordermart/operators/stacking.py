"""Unpivot columns of different types so that they can be processed in a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegralType, StructType

from ordermart.functions.sql_text import quoted

# The source columns to unpivot together, and the constants that identify their output rows.
Entry = tuple[Sequence[str], Mapping[str, int | bool]]

_VALUE_PREFIX = "value_"


def stack_columns(df: DataFrame, entries: Sequence[Entry]) -> DataFrame:
    """Return one row per input row and entry, with the entry's constants, values and `has_null`.

    Unlike `unpivot`, this needs no common type, so nothing is cast to string. Values are placed in
    type-specific columns (see `get_value_columns`), where they compare equal if and only if the
    original values did.
    """
    assignments = [_assign_value_columns(df.schema, columns) for columns, _ in entries]
    value_cols = sorted(set().union(*assignments))
    structs = []
    for (columns, constants), value_exprs in zip(entries, assignments, strict=True):
        has_null = " OR ".join(f"{quoted(name)} IS NULL" for name in columns)
        fields = {
            **constants,
            "has_null": has_null,
            **dict.fromkeys(value_cols, "NULL"),
            **value_exprs,
        }
        fields_sql = ", ".join(f"{expr} AS {name}" for name, expr in fields.items())
        structs.append(f"struct({fields_sql})")
    return df.selectExpr(f"inline(array({', '.join(structs)}))")


def get_value_columns(stacked_df: DataFrame) -> list[str]:
    """Return the columns of a stacked DataFrame that hold the original values."""
    return [name for name in stacked_df.columns if name.startswith(_VALUE_PREFIX)]


def _assign_value_columns(schema: StructType, columns: Sequence[str]) -> dict[str, str]:
    """Map each target value column to its SQL expression. Dates and integers share columns."""
    value_exprs = {}
    for name in columns:
        data_type = schema[name].dataType
        expr = quoted(name)
        type_name = data_type.typeName()
        if isinstance(data_type, DateType):
            type_name, expr = "number", f"unix_date({expr})"
        elif isinstance(data_type, IntegralType):
            type_name = "number"
        next_index = sum(
            value_col.startswith(_VALUE_PREFIX + type_name) for value_col in value_exprs
        )
        value_exprs[f"{_VALUE_PREFIX}{type_name}_{next_index}"] = expr
    return value_exprs
