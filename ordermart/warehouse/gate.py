"""Dry run of an atomic load, as a relational database would execute it.

Such a load joins the staged rows without cleaning them and aborts on a null or duplicate key.
Duplicate rows cause those joins to fan out, so the joined rows are never materialized here.
Instead, each table is aggregated to a count per key and the counts are multiplied.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.logic import any_null
from ordermart.operators.frames import union_all
from ordermart.operators.joins import lookup
from ordermart.schemas import warehouse
from ordermart.schemas.staging import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
)
from ordermart.schemas.types import KeyedTable
from ordermart.sources.exports import (
    StagingTables,
    get_export_dates,
    read_later_exports,
    read_staging,
    build_staging_by_load,
)

# Intermediate sums and products of counts saturate at this value on overflow.
_OVERFLOW_COUNT = 2**63 - 1


def abort_report(staging_by_load: StagingTables, load_count: int) -> DataFrame:
    """Report candidate rows, null and duplicate keys, and `would_abort` per load and table.

    `staging_by_load` is scoped by `load_no`. Counts that overflow bigint are returned as null.
    """
    fanout_by_table = _compute_join_fanout(staging_by_load)
    load_numbers = staging_by_load[ITEMS].sparkSession.range(
        load_count, numPartitions=1
    )
    load_table_pairs = load_numbers.select(
        F.col("id").cast("int").alias("load_no"),
        F.explode(F.lit([table.name for table in fanout_by_table])).alias("table_name"),
    )
    key_counts = union_all(
        [
            load_table_pairs,
            *(_count_copies_per_key(*entry) for entry in fanout_by_table.items()),
        ]
    )
    row_count = F.col("copies")
    is_null = F.col("is_null")
    report = key_counts.groupBy("load_no", "table_name").agg(
        _total(row_count).alias("proposed_rows"),
        _total(F.when(is_null, row_count)).alias("null_key_rows"),
        F.count_if(~is_null & (row_count > 1)).alias("repeated_keys"),
    )
    flagged = report.withColumn(
        "would_abort", F.greatest("null_key_rows", "repeated_keys") > 0
    )
    count_cols = ("proposed_rows", "null_key_rows")
    return flagged.withColumns(
        {name: F.nullif(name, F.lit(_OVERFLOW_COUNT)) for name in count_cols}
    )


def _compute_join_fanout(staging_by_load: StagingTables) -> dict[KeyedTable, DataFrame]:
    """Return the staged rows for each target table, with their join fan-out in `copies`."""
    customers, sellers, products, orders, items, payments = (
        staging_by_load[table].drop(*table.unused).withColumn("copies", F.lit(1))
        for table in (CUSTOMERS, SELLERS, PRODUCTS, ORDERS, ITEMS, PAYMENTS)
    )
    translation_counts = (
        staging_by_load[TRANSLATIONS].distinct().groupBy(*TRANSLATIONS.key).count()
    )
    translated = lookup(
        products.distinct(), translation_counts, TRANSLATIONS.key, "left"
    )
    items = _apply_parent_fanout(
        _apply_parent_fanout(items, sellers, "seller_id"), products, "product_id"
    )
    items = _apply_parent_fanout(
        items, _apply_parent_fanout(orders, customers, "customer_id"), "order_id"
    )
    return {
        warehouse.DIM_CUSTOMER: customers.distinct(),
        warehouse.DIM_SELLER: sellers.distinct(),
        warehouse.DIM_PRODUCT: translated.withColumn(
            "copies", F.coalesce("count", "copies")
        ),
        warehouse.FACT_ORDER_ITEM: items,
        warehouse.FACT_PAYMENT: _apply_parent_fanout(payments, orders, "order_id"),
    }


def _apply_parent_fanout(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    match_counts = parent_df.groupBy("load_no", join_key).agg(
        _total(F.col("copies")).alias("matches")
    )
    fanout = _saturate_on_overflow(F.try_multiply("copies", "matches"))
    return (
        lookup(child_df, match_counts, ["load_no", join_key])
        .withColumn("copies", fanout)
        .drop("matches")
    )


def _count_copies_per_key(table: KeyedTable, df: DataFrame) -> DataFrame:
    key_counts = df.groupBy("load_no", *table.key).agg(
        _total(F.col("copies")).alias("copies")
    )
    table_name = F.lit(table.name).alias("table_name")
    return key_counts.select(
        "load_no", table_name, "copies", any_null(table.key).alias("is_null")
    )


def _total(row_count: Column) -> Column:
    return _saturate_on_overflow(F.try_sum(F.zeroifnull(row_count)))


def _saturate_on_overflow(nullable_count: Column) -> Column:
    return F.coalesce(nullable_count, F.lit(_OVERFLOW_COUNT))


def strict_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether loading uncleaned data would abort, per table and export in `data_dir`."""
    later_rows = read_later_exports(spark, data_dir)
    export_dates = get_export_dates(later_rows)
    staging_by_load = build_staging_by_load(
        read_staging(spark, data_dir), later_rows, export_dates
    )
    return abort_report(staging_by_load, load_count=len(export_dates) + 1)
