"""Stream CSV records into staging, quarantining malformed records rather than whole files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.frames import union_all
from ordermart.schemas.staging import CSV_RECORDS_SCHEMA, STAGING_TABLES
from ordermart.session import run_in_parallel
from ordermart.sources.exports import CSV_RECORDS
from ordermart.sources.scratch import resolve_output_dir
from ordermart.sources.tables import UnkeyedTable
from ordermart.staging.area import StagingArea, null_cells
from ordermart.staging.records import (
    validate_records,
    malformed,
    to_typed_rows,
    filter_well_formed,
)
from ordermart.streaming.runner import CATCH_UP_TRIGGER, Pace, read_stream, run_stream


def append_records(area: StagingArea, checked: DataFrame, label: str) -> None:
    """Append validated records to staging or quarantine, skipping tables that have `label`."""

    def append(table: UnkeyedTable, df: DataFrame) -> None:
        table.appended(df, label).publish()

    valid_records = filter_well_formed(checked)
    targets = [
        (area.table(table), to_typed_rows(valid_records, table))
        for table in STAGING_TABLES
    ]
    targets.append((area.quarantine(), malformed(checked)))
    run_in_parallel(area.spark, [partial(append, *target) for target in targets])


def count_staged_rows(area: StagingArea) -> DataFrame:
    """Count staged rows, quarantined rows and null values for each table that received data."""
    staged = [
        area.read()[table].select(
            F.lit(table.name).alias("target_table"),
            null_cells(table).alias("null_cells"),
        )
        for table in STAGING_TABLES
    ]
    quarantined = area.quarantine().read().select("target_table", "reason")
    return (
        union_all([*staged, quarantined])
        .groupBy("target_table")
        .agg(
            F.count("null_cells").alias("staged_rows"),
            F.count("reason").alias("quarantined_rows"),
            F.zeroifnull(F.sum("null_cells")).alias("null_values"),
        )
    )


def stream_csv_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Stream `csv_records` into staging and return the counts for each table."""
    area = StagingArea(spark, resolve_output_dir(spark, output_dir))
    records = read_stream(spark, data_dir, CSV_RECORDS, CSV_RECORDS_SCHEMA, pace)
    validated_records = validate_records(records)
    write_batch = partial(append_records, area)
    checkpoint_dir = f"{area.root}/checkpoints/staging"
    run_stream(
        validated_records,
        write_batch,
        checkpoint_dir,
        pace,
        partition_by=["target_table"],
    )
    return count_staged_rows(area)
