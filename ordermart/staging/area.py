"""Persisted staging tables, which hold the latest export for auditing and reprocessing."""

from dataclasses import dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.logic import count_true
from ordermart.operators.frames import union_all
from ordermart.operators.joins import split_duplicate_candidates
from ordermart.schemas.staging import STAGING_TABLES
from ordermart.schemas.types import BIGINT, TEXT, StagingTable, build_schema
from ordermart.session import run_in_parallel
from ordermart.sources.exports import StagingTables
from ordermart.sources.files import resolve_hadoop_path
from ordermart.sources.tables import UnkeyedTable

QUARANTINE_SCHEMA = build_schema(
    record_id=BIGINT,
    target_table=TEXT,
    file_name=TEXT,
    record_no=BIGINT,
    record=TEXT,
    reason=TEXT,
    bad_column=TEXT,
)


@dataclass(frozen=True)
class StagingArea:
    """The eight staging tables under `<root>/staging`."""

    spark: SparkSession
    root: str
    _own_folders: list[str] = field(default_factory=list, init=False, compare=False)

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Self:
        """Open the area for reading. Raises if empty, so a missing export cannot pass as clean."""
        area = cls(spark, root)
        if area.is_empty():
            raise FileNotFoundError(f"no export has been staged in {root}")
        return area

    def is_empty(self) -> bool:
        """Return True if no export has been staged."""
        return not any(
            self.table(definition).folders() for definition in STAGING_TABLES
        )

    def table(self, definition: StagingTable) -> UnkeyedTable:
        """Open the published version of a table; empty if it was never loaded."""
        path = f"{self.root}/staging/{definition.name}"
        return UnkeyedTable.open(self.spark, path, definition.schema)

    def quarantine(self) -> UnkeyedTable:
        """Open the table of malformed records, with their location, raw text and failure reason."""
        return UnkeyedTable.open(
            self.spark, f"{self.root}/quarantine/csv_records", QUARANTINE_SCHEMA
        )

    def read(self) -> StagingTables:
        """Read the published staging tables."""
        return StagingTables(lambda definition: self.table(definition).read())

    def create_views(self) -> None:
        """Register each published table as a temporary view with the same name."""
        for definition in STAGING_TABLES:
            self.table(definition).read().createOrReplaceTempView(definition.name)

    def replace(self, staging: StagingTables) -> StagingTables:
        """Overwrite all eight tables, publishing only after every write has succeeded.

        The version previously written by this instance is then deleted. Versions from earlier runs
        may still have readers and are retained; `unused_folders` lists them.
        """

        def write(definition: StagingTable) -> UnkeyedTable:
            return self.table(definition).replaced(staging[definition])

        drafts = run_in_parallel(
            self.spark, [partial(write, table) for table in STAGING_TABLES]
        )
        published = run_in_parallel(self.spark, [draft.publish for draft in drafts])
        for folder in self._own_folders:
            file_system, stale_path = resolve_hadoop_path(self.spark, folder)
            file_system.delete(stale_path, True)
        self._own_folders[:] = [
            folder for draft in drafts for folder in draft.folders()
        ]
        return StagingTables(
            lambda definition: published[STAGING_TABLES.index(definition)].read()
        )

    def unused_folders(self) -> list[str]:
        """List the superseded or uncommitted directories that are still in storage."""
        tables = map(self.table, STAGING_TABLES)
        return [
            f"{table.path}/{name}"
            for table in tables
            for name in table.unused_folders()
        ]


def null_cells(table: StagingTable) -> Column:
    """Count the null values in each row of `table`."""
    return count_true(F.isnull(name) for name in table.columns)


def summarize_content(staging: StagingTables) -> DataFrame:
    """Compute per-table control totals for detecting lost, duplicated or altered data.

    The totals count rows, distinct rows, null values, empty strings and text characters.
    """
    return union_all(
        _compute_content_totals(staging[table], table) for table in STAGING_TABLES
    ).fillna(0)


def _compute_content_totals(df: DataFrame, table: StagingTable) -> DataFrame:
    text_columns = [
        F.col(column.name) for column in table.schema if column.dataType == TEXT
    ]
    char_count = sum(F.zeroifnull(F.length(col)).cast("bigint") for col in text_columns)
    occurrences = F.col("count")
    candidates, unique = split_duplicate_candidates(
        df.select(*table.columns), table.columns
    )
    counted_dfs = [
        candidates.groupBy(*table.columns).count(),
        unique.withColumn("count", F.lit(1)),
    ]
    return union_all(counted_dfs).agg(
        F.lit(table.name).alias("table_name"),
        F.sum(occurrences).alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(occurrences * null_cells(table)).alias("null_values"),
        F.sum(occurrences * count_true(col == "" for col in text_columns)).alias(
            "empty_strings"
        ),
        F.sum(occurrences * char_count).alias("text_chars"),
    )
