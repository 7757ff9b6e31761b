"""End-to-end warehouse loads from an input location to an output location.

If `output_dir` holds a warehouse from earlier runs, loading continues from that state. If it is
omitted, the run creates an empty warehouse in the shared checkpoint directory.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.csv_files import DEFAULT_MANIFEST, Manifest
from ordermart.sources.exports import (
    Export,
    read_all_exports,
    parse_export_date,
    read_first_export,
    read_csv_records,
)
from ordermart.staging.area import StagingArea
from ordermart.staging.load import stage_files, stage_records
from ordermart.warehouse.load import ExportLoad, pair_with_successors
from ordermart.warehouse.store import Warehouse


def load_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    manifest: Manifest = DEFAULT_MANIFEST,
    load_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage a folder of CSV files, merge it into the warehouse and summarize the stored tables.

    Malformed files and rows with invalid keys are quarantined, or fail the run if `strict`. Pass
    the `load_id` of an interrupted run to resume it; by default every run is a new load.
    """
    warehouse = Warehouse.at(spark, output_dir)
    staging_area = StagingArea(spark, warehouse.root)
    stage_files(csv_dir, staging_area, manifest, strict=strict)
    return _load_staged(staging_area, warehouse, load_id, strict)


def load_typed_folder(
    spark: SparkSession, data_dir: str, output_dir: str, *, strict: bool = False
) -> str:
    """Stage and merge a folder's typed tables if they are new or changed; return the load id."""
    load = ExportLoad(
        Warehouse(spark, output_dir), read_first_export(spark, data_dir), strict=strict
    )
    _stage_and_load(load, StagingArea(spark, output_dir), is_newest=True)
    return load.load_id


def warehouse_load_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    load_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the `csv_records` of `data_dir`, merge them into the warehouse and summarize it.

    Equivalent to `load_csv_folder` for an export whose files are already split into records.
    """
    warehouse = Warehouse.at(spark, output_dir)
    staging_area = StagingArea(spark, warehouse.root)
    stage_records(read_csv_records(spark, data_dir), staging_area, strict=strict)
    return _load_staged(staging_area, warehouse, load_id, strict)


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Build the star schema from the typed first export and summarize the stored tables."""
    warehouse = Warehouse.at(spark, output_dir)
    ExportLoad(warehouse, read_first_export(spark, data_dir), strict=strict).run()
    return warehouse.summary()


def warehouse_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Stage and merge each export that has not been loaded yet, oldest first.

    A late-arriving or changed export is applied in chronological order, and the newer exports are
    then merged again.
    Returns, for each table and each export after the first, the number of keys that were inserted,
    updated, unchanged, or retained but absent from the export.
    """
    warehouse = Warehouse.at(spark, output_dir)
    staging_area = StagingArea(spark, warehouse.root)
    for export, successors in pair_with_successors(read_all_exports(spark, data_dir)):
        load = ExportLoad(warehouse, export, strict=strict, supersedes=successors)
        _stage_and_load(load, staging_area, is_newest=not successors)

    export_date = parse_export_date(F.col("load_id")).alias("export_date")
    history_df = warehouse.load_history().select(export_date, "*")
    return history_df.filter(F.isnotnull("export_date")).drop("load_id", "rejected")


def _stage_and_load(
    load: ExportLoad, staging_area: StagingArea, *, is_newest: bool
) -> None:
    # Another job may have merged the newest export without staging it.
    if load.is_needed or (is_newest and staging_area.is_empty()):
        load.stage_in(staging_area)
    load.run()


def _load_staged(
    staging_area: StagingArea, warehouse: Warehouse, load_id: str | None, strict: bool
) -> DataFrame:
    export = Export(load_id or f"csv-{uuid4().hex[:12]}", staging_area.read())
    ExportLoad(warehouse, export, strict=strict).run()
    return warehouse.summary()
