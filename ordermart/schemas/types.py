"""Column type aliases, schema helpers and table definition classes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(38, 2)
WIDE_INTEGER = DecimalType(38, 0)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extended(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


@dataclass(frozen=True, eq=False)
class StagingTable:
    """Definition of a raw source table: typed, with no primary or foreign key enforcement.

    Attributes:
        key: the natural key columns, expected to identify a row.
        export_field: the struct column that holds the table's rows in a later export.
        unused: columns not loaded into the warehouse and ignored when detecting conflicts.
        parents: maps each foreign key column to the table it references by the same column name.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    export_field: str | None = None
    unused: tuple[str, ...] = ()
    parents: Mapping[str, StagingTable] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """Definition of a table with one row per key, maintained by upserts.

    Columns not listed in `overwritten` or `filled_in` are never updated after insert.

    Attributes:
        key: the natural key, unique and never null.
        surrogate_key: an immutable numeric key assigned on insert.
        overwritten: columns updated with the incoming value, even if it is null.
        filled_in: columns updated with the incoming value unless it is null.
        required: non-key columns that must not be null.
        parents: maps each foreign key column to the table whose primary key it references.
        sorted_by: the sort order within each data file, which lets filters skip row groups.
        keeps_last_load_only: whether each merge starts from an empty table (full refresh).
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    surrogate_key: str | None = None
    overwritten: tuple[str, ...] = ()
    filled_in: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: Mapping[str, KeyedTable] = field(default_factory=dict)
    sorted_by: tuple[str, ...] = ()
    keeps_last_load_only: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def mutable(self) -> tuple[str, ...]:
        return self.overwritten + self.filled_in

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (self.surrogate_key,) if self.surrogate_key else self.key

    @property
    def not_null(self) -> list[str]:
        return list(dict.fromkeys(self.primary_key + self.key + self.required))
