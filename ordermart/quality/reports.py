"""CSV reports for the data quality monitor. Each has a fixed path holding only the latest run.

A report is written to a temporary directory and moved into place once complete, so a failed run
leaves the previous report readable. The previous report is archived when it is replaced.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart.sources.files import find_last_match, move_folder
from ordermart.sources.scratch import resolve_output_dir

log = logging.getLogger(__name__)

ARCHIVE_DIR = "report_archive"

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Column headers for each quality dimension's report.
REPORT_HEADERS = {
    "completeness": ("feature", "completeness_pct"),
    "uniqueness": ("entity", "duplicates"),
    "validity": ("rule", "pass_pct"),
    "consistency": ("rule", "pass_pct"),
}


@dataclass(frozen=True)
class ReportStore:
    """Stores reports under `<root>/reports`. Write methods return the report read back from CSV."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Create a store at `root`, defaulting to a new subdirectory of the shared directory."""
        return cls(spark, resolve_output_dir(spark, root))

    def folder(self, name: str) -> str:
        """Return the fixed directory for a report's CSV files."""
        return f"{self.root}/reports/{name}"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read all CSV files in a report's directory."""
        return self.spark.read.options(**CSV_OPTIONS).csv(self.folder(name), schema)

    def write_rows(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report whose size scales with the data, using one file per partition."""
        path = self.folder(name)
        archive_prefix = f"{self.root}/{ARCHIVE_DIR}/{name}/{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid4().hex[:8]}"
        df.write.options(**CSV_OPTIONS).csv(f"{archive_prefix}-draft")
        if find_last_match(self.spark, path):
            move_folder(self.spark, path, f"{archive_prefix}-replaced")
        move_folder(self.spark, f"{archive_prefix}-draft", path)
        log.info("wrote report %s", path)
        return self.read(name, df.schema)

    def write_summary(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report with one row per rule or bin, as a single sorted file."""
        return self.write_rows(
            name, df.repartition(1).sortWithinPartitions(*df.columns)
        )

    def write_dimension(self, dimension: str, metrics: DataFrame) -> DataFrame:
        """Write the (metric, value) rows of a quality dimension using its `REPORT_HEADERS`."""
        return self.write_summary(dimension, metrics.toDF(*REPORT_HEADERS[dimension]))

    def write_bar_chart(self, name: str, df: DataFrame) -> DataFrame:
        """Write a two-column DataFrame as chart data with `label` and `value` headers."""
        return self.write_summary(f"charts/{name}", df.toDF("label", "value"))
