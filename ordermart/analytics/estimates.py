"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.analytics.buyers import CUSTOMER_KEY, get_customer_purchases
from ordermart.functions.dates import extract_date_parts, seconds_between
from ordermart.functions.logic import any_null
from ordermart.operators.frames import union_all
from ordermart.operators.joins import lookup
from ordermart.operators.measures import format_key_label
from ordermart.schemas.staging import (
    CUSTOMERS,
    DELIVERED_AT,
    ENTITY_TABLES,
    ITEMS,
    ORDERS,
    PURCHASED_AT,
)
from ordermart.schemas.types import StagingTable
from ordermart.sources.exports import StagingTables, read_staging
from ordermart.sources.scratch import resolve_output_dir
from ordermart.sources.tables import overwrite_table
from ordermart.warehouse.proposals import get_deduplicated_rows

# 2**16 HyperLogLog registers: at most 64 KiB per sketch, with a standard error of 0.4%.
HLL_LG_CONFIG_K = 16

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)

BUYER_SKETCHES_PATH = "summaries/monthly_buyers"


def estimate_key_cardinality(df: DataFrame, table: StagingTable) -> DataFrame:
    """Return one row with exact row and null-key counts and an approximate distinct key count."""
    has_null_key = any_null(table.key)
    sketch = _build_hll_sketch(F.when(~has_null_key, F.xxhash64(*table.key)))
    return df.agg(
        F.lit(format_key_label(table.name, table.key)).alias("entity"),
        F.count("*").alias("row_count"),
        F.count_if(has_null_key).alias("null_key_rows"),
        F.least(F.hll_sketch_estimate(sketch), F.count_if(~has_null_key)).alias(
            "approx_keys"
        ),
    )


def build_monthly_buyer_sketches(staging: StagingTables) -> DataFrame:
    """Compute the order count and a mergeable HLL sketch of `buyers` per `year` and `month`."""
    date_parts = extract_date_parts("purchase_month")
    return (
        get_customer_purchases(staging)
        .groupBy(*(date_parts[name].alias(name) for name in ("year", "month")))
        .agg(
            F.count("*").alias("order_count"),
            _build_hll_sketch(F.xxhash64(CUSTOMER_KEY)).alias("buyers"),
        )
    )


def active_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up sketches to monthly, yearly and total order and approximate distinct buyer counts."""
    period_totals = sketches.rollup("year", "month").agg(
        F.lit(["month", "year", "total"])[F.bit_count(F.grouping_id())].alias("level"),
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
    )
    return period_totals.select(
        "level", "year", "month", "order_count", "approx_buyers"
    )


def estimate_lead_time_percentiles(staging: StagingTables) -> DataFrame:
    """Count deliveries and estimate lead time `PERCENTILES` in seconds per customer state."""
    seconds = F.floor(seconds_between(PURCHASED_AT, DELIVERED_AT)).cast("bigint")
    delivered_orders = (
        get_deduplicated_rows(staging, ORDERS)
        .select("customer_id", seconds.alias("seconds"))
        .dropna()
    )
    estimates = F.percentile_approx(
        "seconds", [pct / 100 for pct in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        lookup(
            delivered_orders, get_deduplicated_rows(staging, CUSTOMERS), "customer_id"
        )
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("deliveries"),
            *(
                estimates[i].alias(f"p{pct}_seconds")
                for i, pct in enumerate(PERCENTILES)
            ),
        )
    )


def find_frequent_values(
    df: DataFrame, column: str, support: float = 0.005
) -> DataFrame:
    """Find all values whose share of a column's non-null rows is at least `support`.

    Values below `support / 2` are never returned. The sketch has enough counters to keep its error
    under `support / 8`, so a threshold midway between the two bounds satisfies both guarantees.
    """
    top_k = F.lit(round(2 / support))
    max_items_tracked = F.lit(round(32 / support))
    candidates = df.filter(F.isnotnull(column)).agg(
        F.count("*").alias("total_rows"),
        F.inline(
            F.call_function("approx_top_k", F.col(column), top_k, max_items_tracked)
        ),
    )
    return candidates.filter(
        F.col("count") >= F.col("total_rows") * support * 0.75
    ).select(
        F.col("item").alias("entity_id"),
        F.col("count").alias("approx_rows"),
        "total_rows",
    )


def _build_hll_sketch(key_hash: Column) -> Column:
    # Keys are hashed first because the sketch accepts only one column and ignores empty strings.
    return F.hll_sketch_agg(key_hash, HLL_LG_CONFIG_K)


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an approximate key uniqueness check on the first export without shuffling keys."""
    staging = read_staging(spark, data_dir)
    return union_all(
        estimate_key_cardinality(staging[table], table) for table in ENTITY_TABLES
    )


def approx_active_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches for the first export and estimate active buyers from them."""
    sketches = build_monthly_buyer_sketches(read_staging(spark, data_dir))
    sketch_table = overwrite_table(
        sketches, f"{resolve_output_dir(spark, output_dir)}/{BUYER_SKETCHES_PATH}"
    )
    return active_buyers(sketch_table.read())


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery lead time percentiles per customer state in the first export."""
    return estimate_lead_time_percentiles(read_staging(spark, data_dir))


def approx_top_sellers_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which sellers and products account for at least 0.5% of the first export's items."""
    items = read_staging(spark, data_dir)[ITEMS]
    return union_all(
        find_frequent_values(items, f"{kind}_id").select(F.lit(kind).alias("kind"), "*")
        for kind in ("seller", "product")
    )
