"""Operational drills that verify idempotency, restart recovery and compaction on real exports."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.frames import compare_rows, union_all
from ordermart.schemas.warehouse import FACT_ORDER_ITEM
from ordermart.session import run_in_parallel
from ordermart.sources.exports import Export, read_all_exports, read_first_export
from ordermart.warehouse.load import ExportLoad, load_exports
from ordermart.warehouse.store import Warehouse


def warehouse_rerun(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the first export twice and compare the table snapshots to check idempotency.

    `changed_rows` counts rows present in only one snapshot. Surrogate keys are compared too.
    """
    warehouse = Warehouse.at(spark, output_dir)
    export = read_first_export(spark, data_dir)
    ExportLoad(warehouse, export).run()
    before_rerun = _snapshot_tables(warehouse)
    # Use a new load id; with the original one, the export would be skipped instead of merged.
    ExportLoad(
        warehouse, Export(f"{export.load_id}-again-{uuid4().hex[:8]}", export.staging)
    ).run()
    return _compare_snapshots(spark, before_rerun, _snapshot_tables(warehouse))


def warehouse_restart_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all exports, interrupt the last between the two fact tables, restart and summarize.

    The restart gets only the input and output directories, and determines the remaining work from
    the stored tables.
    """
    *earlier_exports, last_export = read_all_exports(spark, data_dir)
    warehouse = load_exports(Warehouse.at(spark, output_dir), earlier_exports)
    ExportLoad(warehouse, last_export).run(stop_after=FACT_ORDER_ITEM)
    return load_exports(
        Warehouse(spark, warehouse.root), read_all_exports(spark, data_dir)
    ).summary()


def warehouse_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all exports, compact each table into one part, and compare snapshots before and after.

    The output schema matches `warehouse_rerun`. Compaction must not change any row or surrogate key.
    """
    warehouse = load_exports(
        Warehouse.at(spark, output_dir), read_all_exports(spark, data_dir)
    )
    before_compaction = _snapshot_tables(warehouse)
    warehouse.compact()
    return _compare_snapshots(spark, before_compaction, _snapshot_tables(warehouse))


def _snapshot_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return a snapshot of the currently published tables, unaffected by later writes."""
    return {table.definition.name: table.read() for table in warehouse.tables()}


def _compare_snapshots(
    spark: SparkSession, before: dict[str, DataFrame], after: dict[str, DataFrame]
) -> DataFrame:
    def compare_table(name: str) -> DataFrame:
        return compare_rows(before[name], after[name]).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(
        run_in_parallel(spark, [partial(compare_table, name) for name in before])
    )
