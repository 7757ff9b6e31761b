"""Control totals that reconcile a load's staged row counts and amounts with the stored data.

Every staged row must be a duplicate, quarantined or loaded. The three categories are counted
independently, and any remainder is reported as `unaccounted`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.logic import unpivot_metrics
from ordermart.functions.money import item_amount, money_sum, coalesce_zero
from ordermart.operators.frames import union_all
from ordermart.operators.merge import ACCEPTED_OUTCOMES
from ordermart.schemas.staging import ITEMS, PAYMENTS
from ordermart.schemas.types import StagingTable
from ordermart.sources.exports import Export, read_first_export
from ordermart.warehouse.load import load_exports
from ordermart.warehouse.steps import LOAD_STEPS, LoadStep
from ordermart.warehouse.store import Warehouse


def control_totals(warehouse: Warehouse, export: Export) -> DataFrame:
    """Return `row_count` and `amount` by `heading` for each keyed table of a loaded export.

    The headings are `staged`, `repeated`, `quarantined`, `loaded` and `unaccounted`. The last is
    0 if the load reconciles, positive if rows were lost and negative if rows were duplicated.
    Tables other than items and payments have an amount of 0.
    """
    steps = [step for step in LOAD_STEPS if step.source]
    return union_all(
        _compute_control_totals(
            _count_row_occurrences(warehouse, export, step), step.source
        )
        for step in steps
    )


def _count_row_occurrences(
    warehouse: Warehouse, export: Export, step: LoadStep
) -> DataFrame:
    """Count how many times each distinct row was `staged`, `quarantined` and `loaded`.

    Rows are duplicates only if they match on every column the warehouse retains. Loaded rows
    have a different schema, so they are grouped by `amount` alone.
    """
    source = step.source
    load_id = warehouse.last_load_of(export.load_id)
    compare_cols = [name for name in source.columns if name not in source.unused]
    amount = _amount_column(source).alias("amount")
    dfs_by_status = {
        "staged": export.staging[source].select(*compare_cols, amount),
        "quarantined": warehouse.dropped_rows(source, load_id).select(
            *compare_cols, amount
        ),
        "loaded": warehouse.table(step.table)
        .journal(ACCEPTED_OUTCOMES, [load_id])
        .select(amount),
    }
    combined = union_all(
        df.withColumn("place", F.lit(status)) for status, df in dfs_by_status.items()
    )
    counts = [
        F.count_if(F.col("place") == status).alias(status) for status in dfs_by_status
    ]
    return combined.groupBy(*compare_cols, "amount").agg(*counts)


def _amount_column(source: StagingTable) -> Column:
    return {ITEMS: item_amount(), PAYMENTS: F.col("payment_value")}.get(
        source, F.lit(0)
    )


def _compute_control_totals(occurrences: DataFrame, source: StagingTable) -> DataFrame:
    staged = F.col("staged")
    quarantined = F.col("quarantined")
    loaded = F.col("loaded")
    duplicates = F.greatest(staged - quarantined - 1, F.lit(0))
    counts_by_heading = {
        "staged": staged,
        "repeated": duplicates,
        "quarantined": quarantined,
        "loaded": loaded,
        "unaccounted": staged - duplicates - quarantined - loaded,
    }
    totals = {
        heading: [
            F.zeroifnull(F.sum(count)).alias("row_count"),
            coalesce_zero(money_sum(F.when(count != 0, count * F.col("amount")))).alias(
                "amount"
            ),
        ]
        for heading, count in counts_by_heading.items()
    }
    return occurrences.agg(
        F.lit(source.name).alias("table_name"), unpivot_metrics("heading", totals)
    )


def load_control_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the first export and reconcile its staged row counts and amounts with the warehouse."""
    export = read_first_export(spark, data_dir)
    return control_totals(
        load_exports(Warehouse.at(spark, output_dir), [export]), export
    )
