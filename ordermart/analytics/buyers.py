"""Buyer analytics. A buyer (`customer_unique_id`) may have multiple customer accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import truncate_to_month
from ordermart.functions.money import coalesce_zero, revenue
from ordermart.functions.ratios import percentage, integer_divide
from ordermart.operators.components import connected_components
from ordermart.operators.frames import union_all
from ordermart.operators.joins import lookup
from ordermart.operators.running import add_running_totals
from ordermart.schemas.staging import CUSTOMERS, ORDERS, PURCHASED_AT
from ordermart.schemas.warehouse import DIM_CUSTOMER, FACT_ORDER_ITEM
from ordermart.sources.exports import (
    StagingTables,
    read_later_exports,
    read_staging,
    unpack_exports,
)
from ordermart.sources.scratch import materialize
from ordermart.warehouse.proposals import get_deduplicated_rows
from ordermart.warehouse.star import Star
from ordermart.warehouse.store import open_star

CUSTOMER_KEY = "customer_unique_id"


def get_customer_purchases(staging: StagingTables) -> DataFrame:
    """Return the buyer and `purchase_month` of each order with both, even if it has no items."""
    orders = lookup(
        get_deduplicated_rows(staging, ORDERS),
        get_deduplicated_rows(staging, CUSTOMERS),
        "customer_id",
    )
    valid_orders = orders.filter(F.isnotnull(CUSTOMER_KEY) & F.isnotnull(PURCHASED_AT))
    return valid_orders.select(
        CUSTOMER_KEY, truncate_to_month(PURCHASED_AT).alias("purchase_month")
    )


def cohort_retention(staging: StagingTables) -> DataFrame:
    """Compute buyer retention by first purchase month (`cohort_month`) and `months_since`."""
    # Pre-aggregate so that even high-volume buyers, such as resellers, have one row per month.
    active_months = (
        get_customer_purchases(staging).groupBy(CUSTOMER_KEY, "purchase_month").count()
    )
    first_month = F.min("purchase_month").over(Window.partitionBy(CUSTOMER_KEY))
    months_since = F.months_between("purchase_month", "cohort_month").cast("int")
    cohort_activity = (
        active_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_buyers"), F.sum("count").alias("order_count"))
    )
    # Every buyer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumns(
        {
            "cohort_size": cohort_size,
            "retention_pct": percentage("active_buyers", cohort_size),
        }
    )


def buyer_values(star: Star) -> DataFrame:
    """Compute order count, first and last purchase, recency, revenue and `quintile` per buyer.

    Recency is relative to the latest purchase across all buyers. Quintile 5 has the highest spend,
    and buyers with equal revenue share a quintile.
    """
    buyers = materialize(_aggregate_by_buyer(star))
    revenue_counts = buyers.groupBy("revenue").count()
    cumulative_counts = add_running_totals(
        revenue_counts, ["revenue"], {"buyers": F.col("count")}
    )
    lower_spend_count = F.col("buyers") - F.col("count")
    quintile = integer_divide(lower_spend_count * 5, F.col("buyers_total")) + 1
    quintiles = cumulative_counts.select(
        "revenue", quintile.cast("int").alias("quintile")
    )
    latest_purchase = buyers.agg(F.max("last_purchase")).scalar()
    return lookup(buyers, quintiles, "revenue").select(
        CUSTOMER_KEY,
        "order_count",
        "first_purchase",
        "last_purchase",
        F.datediff(latest_purchase, "last_purchase").alias("recency_days"),
        "revenue",
        "quintile",
    )


def _aggregate_by_buyer(star: Star) -> DataFrame:
    facts = star.describe(star.dated(FACT_ORDER_ITEM), DIM_CUSTOMER, CUSTOMER_KEY)
    return (
        facts.filter(F.isnotnull(CUSTOMER_KEY))
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.min("purchase_date_id").alias("first_purchase"),
            F.max("purchase_date_id").alias("last_purchase"),
            coalesce_zero(revenue()).alias("revenue"),
        )
    )


def identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a shared buyer ID.

    Returns one row per `customer_id` with its group's minimum account ID as `group_id` and the
    group's account and buyer ID counts. Null or empty buyer IDs do not link accounts.

    Graph nodes are buyer IDs, and edges come from accounts that have had multiple IDs. This keeps
    nearly all accounts out of the graph, and an ID shared by many accounts is still a single node.
    """
    account_links = customers.filter(F.isnotnull("customer_id")).select(
        "customer_id", F.nullif(CUSTOMER_KEY, F.lit("")).alias("person")
    )
    accounts = materialize(
        account_links.groupBy("customer_id").agg(
            F.min("person").alias("node"),
            (F.min("person") != F.max("person")).alias("has_several"),
        )
    )
    edges = lookup(account_links, accounts.filter("has_several"), "customer_id").select(
        "node", "person"
    )
    components = connected_components(edges)

    account_components = lookup(accounts, components, "node", "left").select(
        "customer_id", F.coalesce("component", "node").alias("component")
    )
    groups = (
        union_all([account_components, components])
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("group_id"),
            F.count("customer_id").alias("group_size"),
            F.greatest(F.count("node"), F.lit(1)).alias("person_ids"),
        )
    )
    return lookup(account_components, groups, "component", "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.zeroifnull("person_ids").alias("person_ids"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyer retention in the first export by month of first purchase."""
    return cohort_retention(read_staging(spark, data_dir))


def customer_value_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each buyer's recency, frequency and monetary value (RFM) across all their accounts."""
    return buyer_values(
        open_star(spark, data_dir, warehouse_dir, described=[DIM_CUSTOMER])
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that belong to the same buyer, even if buyer IDs differ across exports."""
    first_export = read_staging(spark, data_dir)
    later_exports = unpack_exports(read_later_exports(spark, data_dir), first_export)
    return identity_groups(
        union_all([first_export[CUSTOMERS], later_exports[CUSTOMERS]])
    )
