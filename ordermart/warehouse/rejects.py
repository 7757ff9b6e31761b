"""Report rejected staging rows and the rejections that remain unresolved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.frames import union_all
from ordermart.operators.joins import prefilter
from ordermart.operators.keys import REASON, standardize_key_columns
from ordermart.operators.merge import OUTCOMES, REJECTED
from ordermart.schemas.staging import ITEMS, PAYMENTS
from ordermart.sources.exports import read_all_exports, read_first_export
from ordermart.sources.merged_tables import MergedTable
from ordermart.warehouse.load import load_exports
from ordermart.warehouse.steps import LOAD_STEPS
from ordermart.warehouse.store import Warehouse

FACT_SOURCES = {"item": ITEMS, "payment": PAYMENTS}


def rejected_facts(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return each item or payment key that a load quarantined, with its reason and row count."""
    rejected_dfs = []
    for name, source in FACT_SOURCES.items():
        quarantined_df = warehouse.dropped_rows(source, load_id)
        position_col = F.col(source.key[-1]).alias("position")
        rejected_dfs.append(
            quarantined_df.select(
                F.lit(name).alias("source"), "order_id", position_col, REASON
            )
        )
    keys_df = union_all(rejected_dfs)
    return keys_df.groupBy(*keys_df.columns).agg(F.count("*").alias("staged_rows"))


def open_rejects(warehouse: Warehouse) -> DataFrame:
    """Return the keys that were rejected when last received, which the source must resend.

    Loads are numbered from 0. If `last_accepted_load` is null, the key is missing from its table;
    otherwise its stored row may be stale. Null keys identify no record and are excluded. Orders,
    which have no table in the star schema, are listed under `loaded_orders`.
    """
    tables = [warehouse.table(step.table) for step in LOAD_STEPS if step.source]
    return union_all(get_latest_reject_reasons(table) for table in tables).filter(
        F.isnotnull(REASON)
    )


def get_latest_reject_reasons(table: MergedTable) -> DataFrame:
    """Return every non-null key ever rejected, with its latest `reason` (null if accepted).

    The prefilter is approximate, so the result may also include keys that were never rejected.
    """
    key_cols = list(table.definition.key)
    rejected_keys_df = table.journal([REJECTED]).select(key_cols)
    outcomes_df = prefilter(
        table.journal(OUTCOMES), rejected_keys_df, table.total(REJECTED)
    )
    return (
        outcomes_df.dropna(subset=key_cols)
        .withColumn("load_no", table.load_number())
        .groupBy(
            F.lit(table.definition.name).alias("table_name"),
            *standardize_key_columns(key_cols)
        )
        .agg(
            F.max_by(REASON, "load_no").alias(REASON),
            F.count(REASON).alias("times_rejected"),
            F.max("load_no").alias("last_sent_load"),
            F.max(F.when(F.isnull(REASON), F.col("load_no"))).alias(
                "last_accepted_load"
            ),
        )
    )


def fact_load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the first export and return its quarantined fact keys.

    The reason is the first match among `null_key`, `conflicting_rows`, `no_order` and, for items,
    `no_customer`, `no_seller` and `no_product`. All other keys are loaded as fact rows.
    """
    export = read_first_export(spark, data_dir)
    warehouse = load_exports(Warehouse.at(spark, output_dir), [export])
    return rejected_facts(warehouse, warehouse.last_load_of(export.load_id))


def quarantine_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every export and return the rejected keys that no later export has corrected."""
    return open_rejects(
        load_exports(Warehouse.at(spark, output_dir), read_all_exports(spark, data_dir))
    )
