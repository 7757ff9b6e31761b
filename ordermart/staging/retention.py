"""Stage successive exports in the same location without accumulating old versions."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.frames import literal_frame, union_all
from ordermart.schemas.staging import STAGING_TABLES
from ordermart.schemas.types import BIGINT, INT, TEXT, build_schema
from ordermart.sources.exports import read_all_exports
from ordermart.sources.scratch import resolve_output_dir
from ordermart.staging.area import StagingArea, null_cells

RETENTION_SCHEMA = build_schema(
    load_no=INT,
    table_name=TEXT,
    row_count=BIGINT,
    null_values=BIGINT,
    discarded_rows=BIGINT,
    stored_rows=BIGINT,
)

_EMPTY_USAGE = Row(row_count=0, null_values=0, stored_rows=0)


def get_storage_usage(area: StagingArea) -> dict[str, Row]:
    """Return each table's current `row_count` and `null_values`, and all-version `stored_rows`."""
    null_counts = union_all(
        area.table(table)
        .all_stored()
        .select(
            F.lit(table.name).alias("name"),
            F.when(F.col("is_current"), null_cells(table)),
        )
        .toDF("name", "nulls")
        for table in STAGING_TABLES
    )
    totals = null_counts.groupBy("name").agg(
        F.count("nulls").alias("row_count"),
        F.zeroifnull(F.sum("nulls")).alias("null_values"),
        F.count("*").alias("stored_rows"),
    )
    usage_by_table = {row.name: row for row in totals.collect()}
    return {
        table.name: usage_by_table.get(table.name, _EMPTY_USAGE)
        for table in STAGING_TABLES
    }


def staging_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each export in order and report storage usage to show only the latest is retained."""
    area = StagingArea(spark, resolve_output_dir(spark, output_dir))
    report = []
    usage = get_storage_usage(area)
    for load_no, export in enumerate(read_all_exports(spark, data_dir)):
        area.replace(export.staging)
        previous, usage = usage, get_storage_usage(area)
        report += [
            (
                load_no,
                name,
                row.row_count,
                row.null_values,
                previous[name].row_count,
                row.stored_rows,
            )
            for name, row in usage.items()
        ]
    return literal_frame(spark, report, RETENTION_SCHEMA)
