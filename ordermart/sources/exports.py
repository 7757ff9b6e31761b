"""Read marketplace exports from a data directory using their declared schemas.

A data directory holds one `<name>.parquet` file or directory per table: the eight staging tables
of the first export, `later_exports` with the rows of all subsequent exports, and `csv_records`.
"""

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.operators.frames import union_all
from ordermart.schemas.staging import CSV_RECORDS_SCHEMA, LATER_EXPORTS_SCHEMA
from ordermart.schemas.types import StagingTable
from ordermart.session import increase_initial_partitions

LATER_EXPORTS = "later_exports"
CSV_RECORDS = "csv_records"

FIRST_LOAD_ID = "first"


class StagingTables:
    """The staging tables of an export, each opened lazily on first access.

    To process several exports in one pass, their rows are combined and distinguished by the
    `scope` columns. Duplicate detection, conflict detection and joins then apply per scope.
    """

    def __init__(
        self, open_table: Callable[[StagingTable], DataFrame], scope: Sequence[str] = ()
    ) -> None:
        self.scope = tuple(scope)
        self.large: frozenset[StagingTable] = frozenset()
        self._counts: dict[StagingTable, int] = {}
        self._open_table = open_table
        self._opened: dict[StagingTable, DataFrame] = {}

    def __getitem__(self, table: StagingTable) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    def count(self, table: StagingTable) -> int:
        """Return a table's row count, cached after the first call."""
        if table not in self._counts:
            self._counts[table] = self[table].count()
        return self._counts[table]

    def with_large(self, table: StagingTable) -> Self:
        """Return a copy with `table` marked as large, to find duplicate keys before shuffling."""
        updated = copy(self)
        updated.large |= {table}
        return updated


@dataclass(frozen=True)
class Export:
    """A batch of source data and the load ID that the warehouse uses to track it.

    If the export is redelivered with different rows, they are merged on top of the previous load.
    If `replaces_earlier` is set, the previous load is rolled back first.
    """

    load_id: str
    staging: StagingTables
    replaces_earlier: bool = False


def read_staging(spark: SparkSession, data_dir: str) -> StagingTables:
    """Read the staging tables of the first export."""
    return StagingTables(
        lambda table: _read_table(spark, data_dir, table.name, table.schema)
    )


def read_later_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all later exports."""
    return _read_table(spark, data_dir, LATER_EXPORTS, LATER_EXPORTS_SCHEMA)


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an export stored as unparsed CSV text, one record per row."""
    return _read_table(spark, data_dir, CSV_RECORDS, CSV_RECORDS_SCHEMA)


def get_export_dates(later_rows: DataFrame) -> list[date]:
    """Return the later export dates in ascending order. There is at most one export per day."""
    return sorted(
        row.export_date for row in later_rows.select("export_date").distinct().collect()
    )


def unpack_exports(
    later_rows: DataFrame, first_staging: StagingTables, scope: Sequence[str] = ()
) -> StagingTables:
    """Unpack later exports into staging tables, reusing the first export's translations."""

    def open_table(table: StagingTable) -> DataFrame:
        if table.export_field is None:
            return first_staging[table]
        table_rows = later_rows.filter(F.isnotnull(table.export_field))
        return table_rows.select(*scope, f"{table.export_field}.*")

    return StagingTables(open_table, scope)


def read_first_export(spark: SparkSession, data_dir: str) -> Export:
    """Read the first export from a data directory."""
    return Export(FIRST_LOAD_ID, read_staging(spark, data_dir))


def get_later_export(
    later_rows: DataFrame, first_staging: StagingTables, export_date: date
) -> Export:
    """Return one date's export, with that date as its load ID. The date filter is pushed down."""
    staging = unpack_exports(
        later_rows.filter(F.col("export_date") == export_date), first_staging
    )
    return Export(export_date.isoformat(), staging, replaces_earlier=True)


def parse_export_date(load_id: Column) -> Column:
    """Parse the date prefix of a later export's load ID; return null for any other load."""
    return F.regexp_extract(load_id, r"^\d{4}-\d\d-\d\d", 0).try_cast("date")


def read_all_exports(spark: SparkSession, data_dir: str) -> list[Export]:
    """Read all exports in load order: the first export, then the later ones by date."""
    first_export = read_first_export(spark, data_dir)
    later_rows = read_later_exports(spark, data_dir)
    dates = get_export_dates(later_rows)
    return [
        first_export,
        *(get_later_export(later_rows, first_export.staging, day) for day in dates),
    ]


def build_staging_by_load(
    first_staging: StagingTables, later_rows: DataFrame, dates: Sequence[date]
) -> StagingTables:
    """Combine all exports, scoped by `load_no`: 0 for the first, then 1, 2, ... for `dates`."""
    load_no = F.array_position(
        F.lit(list(dates)).cast("array<date>"), F.col("export_date")
    )
    later_staging = unpack_exports(
        later_rows.withColumn("load_no", load_no.cast("int")),
        first_staging,
        ["load_no"],
    )

    def open_table(table: StagingTable) -> DataFrame:
        if table.export_field is None:
            return first_staging[table]
        return union_all(
            [
                first_staging[table].select(F.lit(0).alias("load_no"), "*"),
                later_staging[table],
            ]
        )

    return StagingTables(open_table, later_staging.scope)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    increase_initial_partitions(spark, path)
    return spark.read.schema(schema).parquet(path)
