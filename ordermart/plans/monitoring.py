"""Data quality pipelines for a stored warehouse, from an input location to an output location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.quality.monitor import compute_lead_time_totals, run_monitor
from ordermart.quality.reports import ReportStore
from ordermart.quality.rules import CRITICAL_COLUMNS
from ordermart.schemas.types import DOUBLE, INT, TEXT, build_schema
from ordermart.schemas.warehouse import FACT_ORDER_ITEM
from ordermart.sources.exports import read_all_exports, read_first_export
from ordermart.sources.tables import UnkeyedTable
from ordermart.staging.area import StagingArea
from ordermart.warehouse.audit import run_full_audit
from ordermart.warehouse.load import ExportLoad, pair_with_successors
from ordermart.warehouse.store import Warehouse

RUNS_PATH = "quality/runs"
RUNS_SCHEMA = build_schema(load_no=INT, dimension=TEXT, metric=TEXT, value=DOUBLE)


def monitor_stored_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the quality monitor on the existing staging tables and warehouse under `root`."""
    staging = StagingArea.existing(spark, root).read()
    return run_monitor(
        staging, Warehouse.existing(spark, root).star(), ReportStore(spark, root)
    )


def quality_monitor_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the quality monitor on the first export of `data_dir` and the warehouse in `output_dir`.

    The export is merged first unless its current version is already loaded, so that completeness
    and the other metrics always describe the same data.
    """
    warehouse = Warehouse.at(spark, output_dir)
    export = read_first_export(spark, data_dir)
    ExportLoad(warehouse, export, CRITICAL_COLUMNS).run()
    return run_monitor(
        export.staging, warehouse.star(), ReportStore(spark, warehouse.root)
    )


def load_and_monitor_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Stage and merge each new export, overwriting the quality reports after each load.

    This is the entry point for scheduled runs. Each run's metrics are persisted, and the history
    for all loads so far is returned.
    """
    warehouse = Warehouse.at(spark, output_dir)
    prior_load_ids = []
    staging_area = StagingArea(spark, warehouse.root)
    report_store = ReportStore(spark, warehouse.root)
    runs_table = UnkeyedTable.open(spark, f"{warehouse.root}/{RUNS_PATH}", RUNS_SCHEMA)
    for export, successors in pair_with_successors(read_all_exports(spark, data_dir)):
        load = ExportLoad(warehouse, export, strict=strict, supersedes=successors)
        if load.is_needed or not runs_table.has(load.load_id):
            staging = load.stage_in(staging_area)
            load.run()
            metrics_df = run_monitor(
                staging, warehouse.star(after=load.load_id), report_store
            )
            all_metrics_df = metrics_df.union(compute_lead_time_totals(report_store))
            run_df = all_metrics_df.withColumn("load_no", F.lit(len(prior_load_ids)))
            runs_table = (
                runs_table.following(prior_load_ids)
                .appended(run_df, load.load_id)
                .publish()
            )
        prior_load_ids.append(load.load_id)
    return runs_table.read()


def warehouse_constraint_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check every stored row of the warehouse in `output_dir` against the declared constraints.

    Loads validate only the rows they write; this also detects later corruption, such as missing or
    duplicated files. A warehouse without facts is first loaded from the first export of `data_dir`.
    """
    warehouse = Warehouse.at(spark, output_dir)
    if not warehouse.table(FACT_ORDER_ITEM).merges():
        ExportLoad(warehouse, read_first_export(spark, data_dir)).run()
    return run_full_audit(warehouse.tables())
