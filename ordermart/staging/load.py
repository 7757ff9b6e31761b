"""Load a CSV export into the staging tables, accepting or rejecting each file as a whole."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup
from ordermart.sources.csv_files import (
    DEFAULT_MANIFEST,
    FILE_KEY,
    Manifest,
    read_csv_files,
)
from ordermart.sources.exports import StagingTables, read_csv_records
from ordermart.sources.parquet import COMPRESSION_OPTIONS
from ordermart.sources.scratch import Scratch, resolve_output_dir
from ordermart.sources.tables import overwrite_table
from ordermart.staging.area import StagingArea
from ordermart.staging.records import (
    value_for_target_table,
    validate_records,
    is_data_record,
    malformed,
    to_typed_rows,
    parse_fields,
)

log = logging.getLogger(__name__)

FILE_REPORT = "audit/staged_files"
MAX_FILES_IN_ERROR = 5


class MalformedFileError(Exception):
    """Raised when a strict load finds a malformed record. The staging tables are unchanged."""


def stage_records(
    records: DataFrame, area: StagingArea, *, strict: bool = False
) -> DataFrame:
    """Overwrite the staging tables with the fully valid files and return a per-file report.

    Rows are staged as is, including duplicates and null keys. The report and the malformed
    records are also persisted, even when `strict` aborts the load.
    """
    with Scratch(area.spark) as scratch:
        # Scan the input once; each table then reads only its own partition.
        validated = scratch.materialize(validate_records(records), ["target_table"])
        return _stage_validated_records(validated, area, strict)


def stage_files(
    input_dir: str,
    area: StagingArea,
    manifest: Manifest = DEFAULT_MANIFEST,
    *,
    strict: bool = True,
) -> DataFrame:
    """Stage a directory of CSV files like `stage_records`, allowing fractional-second timestamps.

    A missing file always aborts the load; a malformed file does so unless `strict` is False.
    """
    with Scratch(area.spark, COMPRESSION_OPTIONS) as scratch:
        records = read_csv_files(input_dir, manifest, scratch)
        return _stage_validated_records(
            validate_records(records, fractional_seconds=True), area, strict
        )


def _stage_validated_records(
    validated: DataFrame, area: StagingArea, strict: bool
) -> DataFrame:
    report = overwrite_table(
        file_report(validated), f"{area.root}/{FILE_REPORT}"
    ).read()
    rejected_files = report.filter(F.col("status") == "rejected").select(FILE_KEY)
    examples = [file.file_name for file in rejected_files.take(MAX_FILES_IN_ERROR)]
    quarantine = area.quarantine().replaced(
        malformed(validated) if examples else validated.limit(0)
    )
    quarantine.publish()
    accepted = validated
    if examples:
        message = f"malformed records in files such as {', '.join(examples)}; see {quarantine.path}"
        if strict:
            raise MalformedFileError(message)
        log.warning(message)
        accepted = lookup(validated, rejected_files, FILE_KEY, "left_anti")
    area.replace(StagingTables(lambda table: to_typed_rows(accepted, table)))
    return report


def file_report(validated: DataFrame) -> DataFrame:
    """Return one row per file with its record counts, load status and staged data totals."""
    is_loaded = F.count("reason") == 0

    def sum_if_loaded(per_record: Column) -> Column:
        return F.zeroifnull(
            F.when(is_loaded, F.sum(F.when(is_data_record(), per_record)))
        )

    def count_fields_equal_to(raw_text: str) -> Column:
        return F.array_size("fields") - F.array_size(F.array_remove("fields", raw_text))

    parsed = parse_fields(
        validated, value_for_target_table(lambda table: F.lit(len(table.columns)))
    )
    return parsed.groupBy(FILE_KEY).agg(
        F.count_if(is_data_record()).alias("data_records"),
        F.count("reason").alias("malformed_records"),
        F.when(is_loaded, "loaded").otherwise("rejected").alias("status"),
        sum_if_loaded(F.lit(1)).alias("staged_rows"),
        sum_if_loaded(count_fields_equal_to("")).alias("null_values"),
        sum_if_loaded(count_fields_equal_to('""')).alias("empty_strings"),
    )


def staging_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Stage the `csv_records` in `data_dir` and return a per-file report."""
    area = StagingArea(spark, resolve_output_dir(spark, output_dir))
    return stage_records(read_csv_records(spark, data_dir), area, strict=strict)
